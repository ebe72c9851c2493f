"""CLI entry point for ``python -m barloom`` and spark-submit."""

from barloom.cli import main

if __name__ == "__main__":
    main()
