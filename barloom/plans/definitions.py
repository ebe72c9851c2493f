"""Reference SQL implementations of the queries, in the DuckDB dialect.

These favor readability over scalability, and the tests compare each query with its reference SQL.
Statements refer to input tables by name and can include other statements using ``${name}``.
"""

from functools import cache
from importlib import resources
from string import Template


@cache
def _load_templates() -> dict[str, Template]:
    topic_dirs = (
        entry for entry in resources.files(__package__).iterdir() if entry.is_dir()
    )
    return {
        file.name.removesuffix(".sql"): Template(file.read_text(encoding="utf-8"))
        for topic_dir in topic_dirs
        for file in topic_dir.iterdir()
        if file.name.endswith(".sql")
    }


def is_defined(name: str) -> bool:
    """Return whether a SQL template with this name exists."""
    return name in _load_templates()


def render_sql(name: str) -> str:
    """Render the named SQL template, recursively expanding includes as subqueries."""
    template = _load_templates()[name]
    subqueries = {ref: f"(\n{render_sql(ref)})" for ref in template.get_identifiers()}
    return template.safe_substitute(subqueries)
