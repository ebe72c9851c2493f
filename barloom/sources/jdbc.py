"""Parallel reads and writes of SQL database tables over JDBC."""

import datetime as dt
from collections.abc import Mapping, Sequence
from contextlib import closing
from dataclasses import dataclass, field
from typing import Self
from urllib.parse import urlparse

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barloom.schemas import TEXT
from barloom.session import is_local, materialize, new_work_folder

URL_SETTING = "spark.barloom.jdbc.url"

# SQLSTATE class for integrity constraint violations.
_INTEGRITY_VIOLATION_SQLSTATE_CLASS = "23"


@dataclass(frozen=True)
class Database:
    """A database reachable from all executors, limited to ``connections`` concurrent tasks.

    ``options`` are Spark's JDBC options, such as the user and password.
    """

    spark: SparkSession
    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 4

    @classmethod
    def of_session(cls, spark: SparkSession) -> Self:
        """Return the database at ``spark.barloom.jdbc.url``, or a new embedded one if unset."""
        url = spark.conf.get(URL_SETTING, None)
        return cls(spark, url) if url else cls.embedded(spark)

    @classmethod
    def embedded(cls, spark: SparkSession) -> Self:
        """Return a new Derby database in the shared directory, accessible only to Spark's JVM."""
        if not is_local(spark):
            raise ValueError(
                f"executors cannot reach an embedded database; set {URL_SETTING}"
            )
        # Derby would otherwise leave a log file in the working directory.
        spark._jvm.System.setProperty(
            "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
        )
        location = urlparse(new_work_folder(spark, "database"))
        if location.scheme not in ("", "file"):
            raise ValueError(
                f"an embedded database needs a local folder; set {URL_SETTING}"
            )
        return cls(spark, f"jdbc:derby:{location.path};create=true")

    def quoted(self, column: str) -> str:
        """Quote a column name for this database's SQL dialect."""
        dialect = self.spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url)
        return dialect.quoteIdentifier(column)

    def replace_table(
        self, table: str, df: DataFrame, keys: Sequence[str], retries: int = 2
    ) -> None:
        """Drop and recreate ``table`` from ``df``, then add a unique index on ``keys``.

        A task that fails just after committing is retried and inserts duplicate rows. Creating
        the unique index detects this, and the table is reloaded up to ``retries`` times.
        """
        self._fill(table, df, keys)
        try:
            self._add_unique_index(table, keys)
        except Py4JJavaError as error:
            if not retries or not str(error.java_exception.getSQLState()).startswith(
                _INTEGRITY_VIOLATION_SQLSTATE_CLASS
            ):
                raise
            self.replace_table(table, df, keys, retries - 1)

    def query(
        self,
        sql: str,
        partition_column: str | None = None,
        bounds: tuple[dt.date, dt.date] | None = None,
    ) -> DataFrame:
        """Read a query's result, in parallel if a date ``partition_column`` is given.

        ``bounds`` only determines the partition stride; rows outside it are still read.
        """
        options = {"dbtable": f"({sql}) result", "fetchsize": 10_000}
        if partition_column:
            start, end = bounds
            options |= {
                "partitionColumn": partition_column,
                "lowerBound": start.isoformat(),
                "upperBound": end.isoformat(),
                "numPartitions": self.connections,
            }
        reader = self.spark.read.format("jdbc")
        return reader.options(url=self.url, **{**options, **self.options}).load()

    def _fill(self, table: str, df: DataFrame, keys: Sequence[str]) -> None:
        options = {
            "dbtable": table,
            "numPartitions": self.connections,
            "batchsize": 10_000,
        }
        # A database's default string type does not always support indexes or joins.
        if string_keys := [key for key in keys if df.schema[key].dataType == TEXT]:
            df = materialize(df)
            max_lengths = df.agg(
                *(F.max(F.octet_length(key)) for key in string_keys)
            ).first()
            column_types = (
                f"{key} VARCHAR({length or 1})"
                for key, length in zip(string_keys, max_lengths)
            )
            options["createTableColumnTypes"] = ", ".join(column_types)
        # Without a shuffle, the connection limit would also cap the upstream stage's parallelism.
        writer = df.repartition(self.connections).write.format("jdbc").mode("overwrite")
        writer.options(url=self.url, **{**options, **self.options}).save()

    def _add_unique_index(self, table: str, keys: Sequence[str]) -> None:
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for name, value in self.options.items():
            properties.setProperty(name, value)
        columns = ", ".join(map(self.quoted, keys))
        statement = f"CREATE UNIQUE INDEX {table}_key ON {table} ({columns})"
        with closing(
            java.sql.DriverManager.getConnection(self.url, properties)
        ) as connection:
            connection.prepareStatement(statement).execute()
