"""Built-in queries. Each takes a SparkSession and a data directory and returns a DataFrame.

Additional arguments are query parameters. Writes go to the store at ``root``, which defaults to a
new store under ``spark.checkpoint.dir``; the data directory is never modified. Read-only queries
use the company, price and flow tables from the store at ``root`` if they exist there. A query's
``.sql`` file provides its reference implementation; see :mod:`barloom.plans.definitions`.
"""
