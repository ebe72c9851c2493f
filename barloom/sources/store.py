"""The store: company, price and flow tables, plus job output tables, under a single root."""

import hashlib
import math
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barloom import schemas
from barloom.operators.projection import union_with_label
from barloom.schemas import BAR_KEY
from barloom.session import new_work_folder
from barloom.sources import session_catalog
from barloom.sources.keyed_table import KeyedTable, TableSpec
from barloom.sources.last_bars import LAST_BARS, LastBars
from barloom.sources.published import VersionedFolder
from barloom.sources.tables import Tables

COMPANIES = TableSpec("company_info", schemas.COMPANY_INFO, ("code",))
PRICES = TableSpec(
    "daily_price", schemas.DAILY_PRICE, BAR_KEY, "date", revision="feed_id"
)
FLOWS = TableSpec(
    "daily_agent", schemas.DAILY_AGENT, BAR_KEY, "date", revision="fetch_id"
)
TABLE_SPECS = {spec.name: spec for spec in (COMPANIES, PRICES, FLOWS)}

# Indicators and rules sort a task's bars up to ten times, using about 2 kB per bar. Much smaller
# tasks are slower because each one pays the setup cost of every window.
BARS_PER_TASK = 250_000

# Ticker codes to select; None selects all.
Codes = Sequence[str] | None
# Query parameters: a mapping for ``:name`` placeholders, or a sequence for ``?``.
SqlParameters = Mapping[str, Any] | Sequence[Any] | None


class Store:
    """Keyed tables under ``root``, on a file system shared by all executors.

    Without a root, a scratch store is created in a new folder under ``spark.checkpoint.dir``.
    ``starts_as`` provides existing company, price and flow tables to adopt as initial data.

    With ``buckets``, new tables split each date partition into that many buckets by code. A lookup
    then reads a single bucket, and per-ticker processing needs no shuffle. Bucketing is worthwhile
    once a date partition fills several reasonably sized files.

    ``database`` is the session catalog database for the three core tables; its default name is
    derived from the root.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        starts_as: Tables | None = None,
        buckets: int | None = None,
        database: str | None = None,
    ):
        self.spark = spark
        self.root = root.rstrip("/") if root else new_work_folder(spark, "store")
        self._stored = {
            name: KeyedTable(
                spark, self.root, spec, starts_as, buckets, self._follow_change
            )
            for name, spec in TABLE_SPECS.items()
        }
        self.companies, self.prices, self.flows = self._stored.values()
        self.last_bars = LastBars(self.prices, self.table(LAST_BARS))
        digest = hashlib.sha256(self.prices.folder.path.encode()).hexdigest()
        self.database = database or f"barloom_{digest[:16]}"

    def __getitem__(self, name: str) -> DataFrame:
        """Read the company, price or flow table through the catalog to enable pruning.

        A table that has not been written yet returns its initial data, or no rows if it has none.
        """
        table = self._stored[name]
        if not table.exists():
            return table.read()
        return self.spark.table(session_catalog.register_table(table, self.database))

    def create_tables(self) -> None:
        """Create any missing core tables and register all three in the session catalog."""
        for table in self._stored.values():
            table.create()
            session_catalog.register_table(table, self.database)

    def inventory(self) -> DataFrame:
        """Return the row count, distinct code count and date range of each core table."""

        def summarize(spec: TableSpec) -> DataFrame:
            date = F.col(spec.dated_by) if spec.dated_by else F.lit(None).cast("date")
            return self[spec.name].agg(
                F.count("*").alias("row_count"),
                F.count_distinct("code").alias("codes"),
                F.min(date).alias("first_date"),
                F.max(date).alias("last_date"),
            )

        return union_with_label(
            "table_name",
            **{name: summarize(spec) for name, spec in TABLE_SPECS.items()},
        )

    def sql(
        self,
        query: str,
        params: SqlParameters = None,
        further: Iterable[TableSpec] = (),
    ) -> DataFrame:
        """Run a SQL query against ``company_info``, ``daily_price`` and ``daily_agent``.

        ``params`` are bound to the placeholders and never interpreted as SQL. The three names
        resolve to this store's tables, shadowing any session tables of the same name. Non-query
        statements are rejected. The query may also use the additional store tables in ``further``,
        which are empty until written; their files are listed only if the query mentions them.
        """
        if params is not None:
            params = dict(params) if isinstance(params, Mapping) else list(params)
        tables = {name: self[name] for name in TABLE_SPECS}
        referenced_specs = (spec for spec in further if spec.name in query.lower())
        tables |= {spec.name: self.table(spec).read() for spec in referenced_specs}
        ctes = ", ".join(f"{name} AS (SELECT * FROM {{{name}}})" for name in tables)
        escaped_query = query.rstrip().rstrip(";").replace("{", "{{").replace("}", "}}")
        return self.spark.sql(
            f"WITH {ctes} (\n{escaped_query}\n)", args=params, **tables
        )

    def table(self, spec: TableSpec) -> KeyedTable:
        """Return an additional table in the store, such as a report."""
        return KeyedTable(self.spark, self.root, spec)

    def _follow_change(self, table: KeyedTable) -> None:
        if session_catalog.is_registered(table, self.database):
            session_catalog.register_table(table, self.database)
        if table is self.prices:
            self.last_bars.refresh()


@dataclass(frozen=True)
class OverlayTables(Tables):
    """A data folder's tables, overridden by any that the store at ``root`` has written.

    Without a root, the folder itself may be a store root.
    """

    root: str | None = None

    def __getitem__(self, name: str) -> DataFrame:
        if name not in TABLE_SPECS:
            return super().__getitem__(name)
        return open_overlay_store(self.spark, self.folder, self.root)[name]


def open_overlay_store(
    spark: SparkSession, folder: str, root: str | None = None
) -> Store:
    """Open the store at ``root`` for reading, falling back to ``folder`` for missing tables.

    Without a root, ``folder`` may itself be a store, in which case tables not yet loaded are empty.
    """
    if root is None:
        candidate_names = ",".join(
            name + suffix for name in TABLE_SPECS for suffix in ("", ".parquet")
        )
        existing_names = set(
            VersionedFolder(spark, folder).folders("{" + candidate_names + "}")
        )
        if existing_names and existing_names <= TABLE_SPECS.keys():
            return Store(spark, folder)
    return Store(spark, root or folder, Tables(spark, folder))


def take_over(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> tuple[Store, Tables]:
    """Return a store initialized from the tables in ``data_dir``, along with those tables."""
    tables = Tables(spark, data_dir)
    return Store(spark, root, starts_as=tables), tables


def read_stored_table(
    spark: SparkSession, folder: str, spec: TableSpec, codes: Codes = None
) -> DataFrame:
    """Read a core table from a store root or data folder, optionally filtered to ``codes``."""
    df = OverlayTables(spark, folder)[spec.name]
    return df if codes is None else df.filter(F.col("code").isin(list(codes)))


def read_price_histories(
    spark: SparkSession, folder: str, codes: Codes = None
) -> DataFrame:
    """Read prices partitioned by ticker, with up to roughly ``BARS_PER_TASK`` rows per task.

    Spark sizes tasks by shuffle bytes, about 1% of the memory that a long chain of windows uses.
    Sizing by row count gives a larger market more tasks instead of larger ones, and windows by code
    need no further shuffle. A bucketed table is not repartitioned: each bucket remains one task.
    """
    prices_df = read_stored_table(spark, folder, PRICES, codes)
    if open_overlay_store(spark, folder).prices.version().buckets:
        return prices_df
    num_partitions = math.ceil(prices_df.count() / BARS_PER_TASK)
    if num_partitions <= 1:
        return prices_df
    return prices_df.repartition(
        max(num_partitions, spark.sparkContext.defaultParallelism), "code"
    )


def filter_by_codes(
    df: DataFrame, tickers_df: DataFrame, max_pushdown_codes: int = 1_000
) -> DataFrame:
    """Filter a stored table to the rows whose ``code`` appears in ``tickers_df``.

    Up to ``max_pushdown_codes`` codes are pushed down as an IN filter so the scan can skip Parquet
    pages and buckets. Larger sets would prune little, so they use a semi join instead.
    """
    codes_df = tickers_df.select("code").dropna().distinct()
    collected_codes = [
        code for (code,) in codes_df.limit(max_pushdown_codes + 1).collect()
    ]
    if len(collected_codes) > max_pushdown_codes:
        return df.join(codes_df, "code", "left_semi")
    return df.filter(F.col("code").isin(collected_codes))
