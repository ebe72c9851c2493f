"""Incrementally maintained summary of each ticker's latest stored date and close.

The summary records which version of the price table it reflects. A refresh reads only the date
partitions written since that version, so it also recovers from a job that failed after updating the
price table but before updating the summary.
"""

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.operators.calendars import is_in_dates
from barloom.schemas import BAR_KEY, DATE, BOOLEAN, LONG, TEXT, schema_of
from barloom.sources.keyed_table import KeyedTable, TableSpec

# ``deleted`` marks a row whose bar was removed from the price table with no later bar to replace
# it. ``since`` is the earliest date seen for the ticker; deleting that bar does not change it.
LAST_BARS = TableSpec(
    "last_bars",
    schema_of(code=TEXT, date=DATE, close=LONG, deleted=BOOLEAN, since=DATE),
    keys=("code",),
)


class LastBars:
    """Maintains a ``summary`` table with the latest bar per ticker in ``prices``."""

    def __init__(self, prices: KeyedTable, summary: KeyedTable):
        self._prices, self._summary = prices, summary

    def refresh(self) -> None:
        """Merge in the price partitions that were written or deleted since the last refresh."""
        version = self._prices.version()
        synced_stamp = self._summary.version().mark
        if synced_stamp == version.stamp:
            return
        changed_partitions = version.written_after(synced_stamp)
        is_unchanged = is_in_dates(
            _parse_sorted_dates(version.partitions.keys() - changed_partitions)
        )
        existing_df = self._summary.read().withColumn(
            "deleted", F.col("deleted") | ~is_unchanged
        )
        updates_df = _to_summary_entries(
            self._prices.read_dates(_parse_sorted_dates(changed_partitions), version)
        )
        self._summary.replace(
            _get_latest_entries(existing_df.unionByName(updates_df)),
            False,
            version.stamp,
        )

    def read(self) -> DataFrame:
        """Return the ``code``, ``date`` and ``close`` of each ticker's latest bar."""
        return self.spans().drop("since")

    def spans(self) -> DataFrame:
        """Return each ticker's latest bar with ``since``, a lower bound on its bar dates.

        History is rescanned only for tickers whose latest bar was deleted, and only once. An
        adopted price table that was never modified has no summary yet, so it is scanned in full.
        """
        if not self._prices.exists():
            return _get_latest_entries(_to_summary_entries(self._prices.read())).drop(
                "deleted"
            )
        self.refresh()
        summary_df = self._summary.read()
        if not (deleted_df := summary_df.filter("deleted")).isEmpty():
            recomputed_df = _get_latest_entries(
                _to_summary_entries(
                    self._prices.read().join(deleted_df, "code", "left_semi")
                )
            )
            self._summary.replace(
                summary_df.filter("NOT deleted").unionByName(recomputed_df)
            )
        return self._summary.read().drop("deleted")


def _parse_sorted_dates(partition_names: set[str]) -> list[dt.date]:
    return sorted(map(dt.date.fromisoformat, partition_names))


def _to_summary_entries(prices: DataFrame) -> DataFrame:
    bars_df = prices.select(*BAR_KEY, "close")
    return bars_df.withColumns({"deleted": F.lit(False), "since": F.col("date")})


def _get_latest_entries(entries_df: DataFrame) -> DataFrame:
    """Return the latest entry per ticker, preferring the non-deleted one when dates tie."""
    rank = 2 * F.unix_date("date") - F.col("deleted").cast("int")
    latest_columns = (
        F.max_by(name, rank).alias(name) for name in ("date", "close", "deleted")
    )
    return entries_df.groupBy("code").agg(
        *latest_columns, F.min("since").alias("since")
    )
