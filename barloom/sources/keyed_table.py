"""Parquet tables with a primary key, supporting upsert, insert, and partition or full overwrite.

A table is partitioned by its date column, if it has one. Every write rewrites the affected
partitions and is atomic and idempotent.
"""

import datetime as dt
import uuid
from collections.abc import Callable, Collection
from dataclasses import dataclass, replace
from functools import cached_property, lru_cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from barloom.operators.calendars import is_in_dates
from barloom.operators.skew import fits_broadcast
from barloom.operators.versions import get_latest_rows
from barloom.schemas import LONG, TEXT
from barloom.session import materialize
from barloom.sources.published import UNDATED_PARTITION, WRITE, VersionedFolder, Version
from barloom.sources.tables import Tables

# Files are sorted by key, so Parquet's page index narrows a lookup to one page per date. These set
# the target number of pages per date partition and the minimum and maximum rows per page.
_PAGES_PER_DATE = 16
_FEWEST_PAGE_ROWS = 8
_MOST_PAGE_ROWS = 20_000

# A selection of date partitions; None selects the whole table.
Days = Collection[dt.date] | None


@dataclass(frozen=True)
class TableSpec:
    """A table's name, schema, primary key and partitioning.

    ``dated_by`` names the date partition column. Its values are never null, and a key never moves
    between partitions. ``revision`` names an extra stored column holding the ID of each row's
    source delivery.
    """

    name: str
    schema: StructType
    keys: tuple[str, ...]
    dated_by: str | None = None
    revision: str | None = None

    @property
    def stored_schema(self) -> StructType:
        """The declared schema plus the revision column, if any."""
        revision_fields = [StructField(self.revision, LONG)] if self.revision else []
        return StructType([*self.schema, *revision_fields])

    @property
    def layout(self) -> str:
        """A description of the schema and partitioning, stored in the table metadata."""
        return f"{self.stored_schema.simpleString()} by {self.dated_by or 'no date'}"


@dataclass(frozen=True)
class Change:
    """The result of merging a batch into a table. The table's files are listed lazily."""

    loaded: DataFrame
    table: "KeyedTable"
    days: Days
    old: Version
    new: Version

    @property
    def replaced(self) -> DataFrame:
        """The loaded rows whose key already existed in the table."""
        existing = self.table.read_dates(self.days, self.old)
        return self.loaded.join(existing, list(self.table.spec.keys), "left_semi")

    @property
    def after(self) -> DataFrame:
        """A snapshot of the table immediately after the write."""
        return self.table.read(self.new)


class KeyedTable:
    """One table under ``root``. Upserts and inserts refuse a batch with null or repeated keys.

    With ``starts_as`` it takes over the table of its name in another folder. That is read where it
    lies until the first change, which copies it along in the same pass. A table that is first
    written with ``buckets`` keeps that many for good, by its first key column. ``on_change`` is
    called after every write.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        spec: TableSpec,
        starts_as: Tables | None = None,
        buckets: int | None = None,
        on_change: Callable[["KeyedTable"], None] | None = None,
    ):
        self.spark = spark
        self.spec = spec
        self.folder = VersionedFolder(spark, f"{root}/{spec.name}")
        self._keys = list(spec.keys)
        self._starts_as = starts_as
        self._buckets = buckets
        self._on_change = on_change
        # Published directories are immutable, so their file listings can be cached.
        self._listed = lru_cache(maxsize=2)(self._read_folders)

    def version(self) -> Version:
        """Return the current published version, validating its layout and bucket count."""
        version = self.folder.current()
        if not version.number:
            return Version(
                0, self.spec.layout, buckets=self._buckets, table_id=uuid.uuid4().hex
            )
        if version.layout != self.spec.layout:
            raise ValueError(
                f"{self.folder.path} holds {version.layout}, not {self.spec.layout}"
            )
        if self._buckets not in (None, version.buckets):
            raise ValueError(
                f"{self.folder.path} was created with {version.buckets or 0} buckets"
            )
        return version

    def exists(self) -> bool:
        """Return whether the table has a published version."""
        return self.version().number > 0

    def create(self) -> None:
        """Create the table if it does not exist, either empty or from its seed data."""
        if not self.exists():
            self.replace(self.read())

    def read(self, version: Version | None = None) -> DataFrame:
        """Read a snapshot of the whole table. Later writes do not affect the returned DataFrame."""
        return self.read_dates(None, version)

    def read_dates(self, dates: Days, version: Version | None = None) -> DataFrame:
        """Read the given date partitions without listing the files of any others."""
        return self._scan(version or self.version(), dates).select(
            *self.spec.schema.names
        )

    def dates(self) -> list[dt.date]:
        """Return the sorted dates that have data. No scan is needed once the table is written."""
        version = self.version()
        if version.number:
            return sorted(map(dt.date.fromisoformat, version.partitions))
        return sorted(self._taken_over_sizes)

    def latest_date(self) -> dt.date | None:
        """Return the latest date that has data, or None if the table is empty."""
        return max(self.dates(), default=None)

    def unused_folders(self) -> list[str]:
        """List superseded and unpublished directories for a retention job to clean up."""
        all_dirs = self._partition_folders(f"{WRITE}=*")
        unused_dirs = set(all_dirs) - set(self.version().partitions.values())
        return [f"{self.folder.path}/{name}" for name in sorted(unused_dirs)]

    def replace(
        self, df: DataFrame, rebalance: bool = True, mark: str | None = None
    ) -> None:
        """Overwrite the table with ``df``. Evenly partitioned input does not need ``rebalance``."""
        df = self._conform(df)
        self._write(self._sized_for(df, self.version()), df, None, mark, rebalance)

    def replace_dates(self, df: DataFrame, dates: Collection[dt.date]) -> None:
        """Overwrite the given date partitions with the matching rows of ``df``."""
        filtered = self._conform(df).filter(is_in_dates(dates, self.spec.dated_by))
        self._replace_dates(filtered, dates, mark=None)

    def replace_between(
        self,
        df: DataFrame,
        start: dt.date,
        end: dt.date = dt.date.max,
        mark: str | None = None,
    ) -> None:
        """Overwrite partitions from ``start`` through ``end`` with the matching rows of ``df``."""
        filtered = self._conform(df).filter(
            F.col(self.spec.dated_by).between(start, end)
        )
        self._replace_dates(
            filtered, [date for date in self.dates() if start <= date <= end], mark
        )

    def upsert(
        self,
        df: DataFrame,
        newer_only: bool = False,
        delete_where: Column | None = None,
        keys_checked: bool = False,
    ) -> Change:
        """Upsert ``df`` by primary key, replacing matched rows in full and inserting the rest.

        With ``newer_only``, rows with a lower revision than the stored row are ignored. Rows
        matching ``delete_where`` delete their key instead. Set ``keys_checked`` if ``df`` was
        already checked for null and duplicate keys, to skip that check and its shuffle.
        """
        version = self.version()
        batch, row_count, dates = self._stage(df, keys_checked)
        dates_to_rewrite = dates if version.number else None
        existing = self._scan(version, dates_to_rewrite)
        is_delete = (
            F.lit(False) if delete_where is None else delete_where.eqNullSafe(True)
        )
        if newer_only and version.number:
            merged = self._newest(existing, batch).filter(
                ~(F.col("_is_new") & is_delete)
            )
        else:
            keys = batch.select(*self._keys)
            keys = F.broadcast(keys) if fits_broadcast(row_count) else keys
            merged = existing.join(keys, self._keys, "left_anti").unionByName(
                batch.filter(~is_delete)
            )
        partition_sizes = (
            [version.rows_per_date]
            if version.number
            else self._taken_over_sizes.values()
        )
        resized_version = replace(
            version,
            rows_per_date=max(
                [*partition_sizes, row_count // len(dates) if dates else 0]
            ),
        )
        new_version = self._write(
            resized_version, self._conform(merged), dates_to_rewrite
        )
        return Change(batch.filter(~is_delete), self, dates, version, new_version)

    def insert(self, df: DataFrame) -> Change:
        """Insert rows whose key does not exist yet, rewriting only partitions that gain rows."""
        version = self.version()
        batch, _, dates = self._stage(df)
        new_rows = batch.join(self._scan(version, dates), self._keys, "left_anti")
        return self.upsert(new_rows, keys_checked=True)

    @cached_property
    def _taken_over_sizes(self) -> dict[dt.date, int]:
        """Row counts per date in the seed data. One scan provides both the dates and page size."""
        if self._starts_as is None or not self.spec.dated_by:
            return {}
        return dict(
            self._scan(Version(), None).groupBy(self.spec.dated_by).count().collect()
        )

    def _sized_for(self, df: DataFrame, version: Version) -> Version:
        if not self.spec.dated_by:
            return version
        (max_rows_per_date,) = (
            df.groupBy(self.spec.dated_by).count().agg(F.max("count")).first()
        )
        return replace(version, rows_per_date=max_rows_per_date or 0)

    def _conform(self, df: DataFrame) -> DataFrame:
        """Match columns by name and cast them to the stored schema."""
        if self.spec.revision and self.spec.revision not in df.columns:
            df = df.withColumn(self.spec.revision, F.lit(None))
        return df.to(self.spec.stored_schema)

    def _stage(
        self, df: DataFrame, keys_checked: bool = False
    ) -> tuple[DataFrame, int, Days]:
        """Materialize a batch, validate its keys and return it with its row count and dates."""
        df = materialize(self._conform(df))
        partition_column = self.spec.dated_by
        key_count = F.count("*") if keys_checked else F.count_distinct(*self._keys)
        counts_df = (df.groupBy(partition_column) if partition_column else df).agg(
            F.count("*").alias("rows"), key_count.alias("keys")
        )
        counts = counts_df.collect()
        if any(count.rows != count.keys for count in counts):
            raise ValueError(
                f"the batch for {self.spec.name} has a null or repeated key"
            )
        dates = (
            [count[partition_column] for count in counts] if partition_column else None
        )
        return df, sum(count.rows for count in counts), dates

    def _newest(self, existing: DataFrame, batch: DataFrame) -> DataFrame:
        """Return the row with the highest revision per key, preferring the batch on ties."""
        combined = existing.withColumn("_is_new", F.lit(False)).unionByName(
            batch.withColumn("_is_new", F.lit(True))
        )
        return get_latest_rows(combined, self._keys, self.spec.revision, "_is_new")

    def _replace_dates(
        self, df: DataFrame, dates: Collection[dt.date], mark: str | None
    ) -> None:
        version = self.version()
        if not version.number:
            seed_rows = self._scan(version, None)
            df = df.unionByName(
                seed_rows.filter(~is_in_dates(dates, self.spec.dated_by))
            )
        if not version.partitions:
            version = self._sized_for(df, version)
        self._write(version, df, dates, mark)

    def _scan(self, version: Version, dates: Days) -> DataFrame:
        """Read the given date partitions with the stored schema."""
        if not version.number and self._starts_as is not None:
            df = self._conform(self._starts_as[self.spec.name])
            return (
                df
                if dates is None
                else df.filter(is_in_dates(dates, self.spec.dated_by))
            )
        partitions = version.partitions
        names = (
            partitions.keys()
            if dates is None
            else partitions.keys() & set(map(str, dates))
        )
        if not names:
            null_columns = (f"NULL AS `{name}`" for name in self.spec.schema.names)
            return self._conform(self.spark.range(0).limit(0).selectExpr(*null_columns))
        return self._conform(
            self._listed(*(partitions[name] for name in sorted(names)))
        )

    def _read_folders(self, *folders: str) -> DataFrame:
        reader = self.spark.read.schema(self.spec.stored_schema.add(WRITE, TEXT))
        paths = (f"{self.folder.path}/{folder}" for folder in folders)
        return reader.option("basePath", self.folder.path).parquet(*paths)

    def _write(
        self,
        base_version: Version,
        df: DataFrame,
        dates: Days,
        mark: str | None = None,
        rebalance: bool = True,
    ) -> Version:
        """Publish a new version with ``df`` replacing the given partitions of ``base_version``."""
        output_dir = self.folder.fresh_folder(base_version.number + 1)
        self._save(df, f"{self.folder.path}/{output_dir}", base_version, rebalance)
        overwritten = (
            base_version.partitions.keys() if dates is None else set(map(str, dates))
        )
        partitions = {
            name: path
            for name, path in base_version.partitions.items()
            if name not in overwritten
        }
        for path in self._partition_folders(output_dir):
            partitions[
                path.rpartition("=")[2] if self.spec.dated_by else UNDATED_PARTITION
            ] = path
        version = replace(
            base_version,
            number=base_version.number + 1,
            partitions=partitions,
            mark=mark or base_version.mark,
        )
        self.folder.publish(version)
        if self._on_change:
            self._on_change(self)
        return version

    def _save(
        self, df: DataFrame, path: str, version: Version, rebalance: bool
    ) -> None:
        """Write ``df`` to ``path`` as Parquet files sorted by key.

        Rebalancing splits a large date partition across tasks and keeps a small one in one file.
        """
        partition_columns = [self.spec.dated_by] if self.spec.dated_by else []
        buckets = version.buckets
        if buckets:
            df = df.repartition(buckets, self._keys[0])
        elif partition_columns or rebalance:
            df = df.hint("rebalance", *partition_columns)
        if sort_columns := dict.fromkeys([*partition_columns, *self._keys]):
            df = df.sortWithinPartitions(*sort_columns)
        writer = df.write.format("parquet").partitionBy(*partition_columns)
        if partition_columns:
            rows_per_page = max(
                version.rows_per_date // _PAGES_PER_DATE, _FEWEST_PAGE_ROWS
            )
            writer.option(
                "parquet.page.row.count.limit", min(rows_per_page, _MOST_PAGE_ROWS)
            )
            writer.option("parquet.page.size.row.check.min", _FEWEST_PAGE_ROWS)
        if not buckets:
            writer.save(path)
            return
        # Bucketed writes require saveAsTable. The table is external, so dropping it keeps the files.
        temp_table = f"default.barloom_write_{uuid.uuid4().hex}"
        writer.bucketBy(buckets, self._keys[0]).sortBy(self._keys[0]).saveAsTable(
            temp_table, path=path
        )
        self.spark.sql(f"DROP TABLE {temp_table}")

    def _partition_folders(self, dir_pattern: str) -> list[str]:
        partition_column = self.spec.dated_by
        return self.folder.folders(
            f"{dir_pattern}/{partition_column}=*" if partition_column else dir_pattern
        )
