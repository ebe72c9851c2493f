"""Idempotent backfills of the stored tables from sources other than the daily load."""

import datetime as dt
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.jobs.exchange import FIRST_DATE
from barloom.jobs.validation import BAR_FILE_REJECTS
from barloom.operators import investor_trades
from barloom.operators.calendars import between, collect_distinct_dates, is_in_dates
from barloom.operators.feed import (
    exchange_deliveries,
    get_latest_deliveries,
    portal_bars,
)
from barloom.operators.projection import union_with_label
from barloom.operators.quality import find_missing_date_ranges
from barloom.operators.skew import fits_broadcast
from barloom.schemas import BAR_KEY
from barloom.session import materialize
from barloom.sources import provider_files
from barloom.sources.keyed_table import Change, KeyedTable
from barloom.sources.quote_pages import parse_quote_bars
from barloom.sources.store import Store
from barloom.sources.tables import Tables


class Gaps:
    """The (code, date) keys missing from a table, with helpers to prefilter input data by them.

    Filtering never shuffles the input rows, which may be skewed. If there are too many gaps to
    broadcast, only the date filter is applied.
    """

    def __init__(self, keys: DataFrame):
        self.keys = materialize(keys.select(*BAR_KEY))
        counts_by_date = dict(self.keys.groupBy("date").count().collect())
        self._days = list(counts_by_date)
        self._few = fits_broadcast(sum(counts_by_date.values()))

    def rows_for(self, df: DataFrame) -> DataFrame:
        """Return a superset of the rows whose code and date match a gap."""
        return self._narrowed(df.filter(is_in_dates(self._days)), *BAR_KEY)

    def documents_for(self, df: DataFrame) -> DataFrame:
        """Return a superset of the files or pages for codes that have a gap."""
        return self._narrowed(df, "code")

    def _narrowed(self, df: DataFrame, *join_keys: str) -> DataFrame:
        keys_df = F.broadcast(self.keys.select(*join_keys))
        return df.join(keys_df, list(join_keys), "left_semi") if self._few else df


def load_bar_files(
    store: Store, files_df: DataFrame, start: dt.date = FIRST_DATE
) -> Change:
    """Upsert bars dated ``start`` or later from downloaded files; save invalid rows as rejects.

    Some file layouts have no price change column. Their bars keep the stored ``chg`` if their
    close matches the stored close.
    """
    lines_df = materialize(provider_files.checked_bar_lines(files_df))
    bars_df = materialize(_extract_file_bars(lines_df, start))
    out_of_range_df = bars_df.filter("NOT fits").withColumn(
        "reason", F.lit("out_of_range")
    )
    validation_df = lines_df.unionByName(out_of_range_df, allowMissingColumns=True)
    store.table(BAR_FILE_REJECTS).replace(
        provider_files.rejected_bar_lines(validation_df)
    )

    stored_df = store.prices.read_dates(
        collect_distinct_dates(bars_df.filter("fits AND chg IS NULL"))
    )
    stored_chg_df = stored_df.select(
        *BAR_KEY, "close", F.col("chg").alias("stored_chg")
    )
    joined_df = bars_df.filter("fits").join(stored_chg_df, [*BAR_KEY, "close"], "left")
    return store.prices.upsert(
        joined_df.withColumn("chg", F.coalesce("chg", "stored_chg"))
    )


def backfill_missing_bars(store: Store, input_tables: Tables) -> DataFrame:
    """Insert a bar for each missing trading day from the first source that has one.

    Existing bars are unchanged. Returns every missing day with its ``source`` and bar, both null
    if no bar was found.
    """
    gap_ranges_df = find_missing_date_ranges(
        store["daily_price"], store["company_info"]
    )
    gap_dates_df = gap_ranges_df.select(
        "code", F.explode(F.sequence("gap_start", "gap_end")).alias("date")
    )

    def read_exchange(gaps: Gaps) -> DataFrame:
        return get_latest_deliveries(
            exchange_deliveries(gaps.rows_for(input_tables["price_feed"]))
        )

    def read_portal(gaps: Gaps) -> DataFrame:
        return portal_bars(gaps.rows_for(input_tables["price_feed"]))

    def read_files(gaps: Gaps) -> DataFrame:
        lines_df = provider_files.checked_bar_lines(
            gaps.documents_for(input_tables["provider_files"])
        )
        return _extract_file_bars(lines_df).filter("fits")

    def read_pages(gaps: Gaps) -> DataFrame:
        pages_df = gaps.documents_for(input_tables["quote_pages"])
        return parse_quote_bars(pages_df).withColumn("chg", F.lit(None))

    sources = dict(
        exchange=read_exchange, portal=read_portal, file=read_files, page=read_pages
    )
    return _fill(
        store.prices, gap_dates_df.filter(is_in_dates(store.prices.dates())), sources
    )


def backfill_missing_flows(
    store: Store, input_tables: Tables, base_date: dt.date
) -> DataFrame:
    """Insert missing flows for stored bars, from the first stored flow date through ``base_date``.

    The latest complete fetch of investor trades takes precedence over downloaded files. Returns
    every gap with its ``source`` and values, all null if unfilled. Existing rows are unchanged.
    """
    start = min(store.flows.dates(), default=FIRST_DATE)
    bars_df = between(store["daily_price"], start, base_date)
    missing = bars_df.join(
        between(store["daily_agent"], start, base_date), list(BAR_KEY), "left_anti"
    )

    def read_trades(gaps: Gaps) -> DataFrame:
        fetches_df = investor_trades.aggregate_fetches(
            gaps.rows_for(input_tables["investor_trades"])
        )
        return investor_trades.get_latest_fetches(
            investor_trades.filter_complete_fetches(fetches_df)
        )

    def read_files(gaps: Gaps) -> DataFrame:
        files_df = gaps.documents_for(input_tables["provider_files"])
        return between(provider_files.daily_flows(files_df), FIRST_DATE)

    return _fill(store.flows, missing, dict(trades=read_trades, file=read_files))


def _fill(
    table: KeyedTable,
    missing: DataFrame,
    sources: Mapping[str, Callable[[Gaps], DataFrame]],
) -> DataFrame:
    """Query the sources in priority order for keys still missing, and insert the matching rows."""
    matches_by_source = {}
    for name, read_source in sources.items():
        gaps = Gaps(missing)
        candidates_df = read_source(gaps).to(table.spec.schema)
        matches_by_source[name] = materialize(
            candidates_df.join(gaps.keys, list(BAR_KEY), "left_semi")
        )
        missing = gaps.keys.join(matches_by_source[name], list(BAR_KEY), "left_anti")
    filled_df = union_with_label("source", **matches_by_source)
    table.insert(filled_df)
    return missing.unionByName(filled_df, allowMissingColumns=True)


def _extract_file_bars(lines_df: DataFrame, start: dt.date = FIRST_DATE) -> DataFrame:
    return provider_files.cast_to_stored_types(
        between(provider_files.accepted_bars(lines_df), start)
    )
