"""Jobs that validate landed data and write invalid records to reject tables."""

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.functions.numeric import all_present
from barloom.operators import feed as price_feed
from barloom.operators.casts import cast_numeric, first_invalid_value
from barloom.operators.skew import join_lookup_table
from barloom.schemas import (
    DATE,
    DOUBLE,
    INPUT_TABLES,
    INT,
    LONG,
    OHLCV,
    TEXT,
    schema_of,
)
from barloom.session import materialize
from barloom.sources import provider_files
from barloom.sources.keyed_table import TableSpec
from barloom.sources.store import Store

FEED_REJECTS = TableSpec(
    "feed_rejects", schema_of(feed_id=LONG, code=TEXT, date=DATE, reason=TEXT), keys=()
)
FEED_ACCEPTED = TableSpec(
    "feed_accepted", INPUT_TABLES["price_feed"], keys=("feed_id",)
)
BAR_FILE_REJECTS = TableSpec(
    "bar_file_rejects",
    schema_of(file_id=LONG, line_no=INT, code=TEXT, reason=TEXT, line=TEXT),
    keys=(),
)
CONVERTED_BARS = TableSpec(
    "converted_bars",
    schema_of(
        file_id=LONG, line_no=INT, code=TEXT, date=DATE, **dict.fromkeys(OHLCV, DOUBLE)
    ),
    keys=("file_id", "line_no"),
)


def validate_feed(
    store: Store, feed: DataFrame, universe: DataFrame, base_date: dt.date
) -> None:
    """Write every exchange delivery to either ``feed_accepted`` or ``feed_rejects``."""
    validated = price_feed.validate_deliveries(feed, universe)
    store.table(FEED_ACCEPTED).replace(
        price_feed.get_accepted_deliveries(validated), rebalance=False
    )
    store.table(FEED_REJECTS).replace(
        price_feed.get_rejected_deliveries(validated, universe, base_date)
    )


def validate_bar_files(store: Store, files: DataFrame) -> DataFrame:
    """Return valid bars from the downloaded price files; write rejects to ``bar_file_rejects``."""
    lines = materialize(provider_files.checked_bar_lines(files))
    store.table(BAR_FILE_REJECTS).replace(provider_files.rejected_bar_lines(lines))
    return provider_files.accepted_bars(lines).drop("row_no")


def convert_bar_files(store: Store, files: DataFrame) -> DataFrame:
    """Write the lines of every price file that converts without errors to ``converted_bars``.

    Returns each file's ``status``: ``converted``, with its number of ``complete_bars``; ``failed``,
    with the line, column and value of its first error; or ``unreadable``, if it has no header.
    """
    lines = materialize(
        provider_files.extract_raw_bar_lines(files).withColumn(
            "bad", first_invalid_value(OHLCV)
        )
    )
    is_readable = F.col("known_header")
    error = F.when(
        is_readable & all_present("bad"), F.struct("line_no", "bad.column", "bad.value")
    )
    files = cast_numeric(lines, OHLCV, strict=False).groupBy(
        "file_id", "code", is_readable
    )
    files = files.agg(
        F.min(error).alias("fault"), F.count_if(all_present(*OHLCV)).alias("bars")
    )
    status = F.when(~is_readable, "unreadable").when(all_present("fault"), "failed")
    files = materialize(files.withColumn("status", status.otherwise("converted")))

    rejected_files = files.filter("status != 'converted'").select("file_id", "status")
    lines_with_status = join_lookup_table(
        lines.filter(all_present("line_no")), rejected_files, ["file_id"], "line_no"
    )
    store.table(CONVERTED_BARS).replace(
        cast_numeric(lines_with_status.filter("status IS NULL"), OHLCV)
    )
    return files.select(
        "file_id",
        "code",
        "status",
        F.when(F.col("status") == "converted", F.col("bars")).alias("complete_bars"),
        F.col("fault.line_no").alias("bad_line"),
        F.col("fault.column").alias("bad_column"),
        F.col("fault.value").alias("bad_value"),
    )
