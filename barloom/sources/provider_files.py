"""Typed readers for downloaded CSV files, which are landed as one table row per file."""

from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barloom.functions import csv
from barloom.functions.numeric import all_present
from barloom.functions.text import parse_date, parse_decimal, parse_integer
from barloom.operators.versions import get_latest_rows
from barloom.schemas import BAR_KEY, INVESTOR_LABELS, LONG, OHLCV, PERCENT
from barloom.sources.headed_rows import Field, explode_rows

RECORDS_PER_PART = 5_000


def _text(field: Column) -> Column:
    return F.nullif(field, F.lit(""))


def _parse_bar_date(field: Column) -> Column:
    return F.coalesce(parse_date(field, "-"), parse_date(field, ""))


# Column headers used in the providers' listing, price and flow files.
LISTING_LAYOUT = (
    Field("code", ("Code", "Symbol"), _text),
    Field("name", ("Name",), _text, required=False),
    Field("market", ("Market",), _text, required=False),
    Field("sector", ("Sector",), _text, required=False),
    Field("industry", ("Industry",), _text, required=False),
)

_BAR_DATE_FIELD = Field("date", ("Date", "날짜"), _parse_bar_date)
BAR_LAYOUT = (
    _BAR_DATE_FIELD,
    Field("open", ("Open", "시가"), parse_decimal),
    Field("high", ("High", "고가"), parse_decimal),
    Field("low", ("Low", "저가"), parse_decimal),
    Field("close", ("Close", "종가"), parse_decimal),
    Field("volume", ("Volume", "거래량"), parse_decimal),
    Field("adj_close", ("Adj Close",), parse_decimal, required=False),
    Field("change_percent", ("등락률",), parse_decimal, required=False),
    Field("change_fraction", ("Change",), parse_decimal, required=False),
)

FLOW_LAYOUT = (
    Field("date", ("날짜",), partial(parse_date, separator="-")),
    *(Field(name, labels, parse_integer) for name, labels in INVESTOR_LABELS.items()),
)


def read_csv_folder(spark: SparkSession, folder: str, kind: str) -> DataFrame:
    """Read the ``listing``, ``bars`` or ``flows`` CSV files under ``folder``, one row per file.

    Price and flow files are named after their ticker, e.g. ``000020.csv``. File IDs increase with
    download time; a hash of the path distinguishes files from the same millisecond.
    """
    files_df = spark.read.text(
        folder, wholetext=True, recursiveFileLookup=True, pathGlobFilter="*.csv"
    )
    downloaded_at = F.unix_millis("_metadata.file_modification_time")
    file_id = downloaded_at * 2**20 + F.pmod(F.xxhash64("_metadata.file_path"), 2**20)
    # The file name is percent-encoded. Escape "+" first so that it is not decoded as a space.
    file_name = F.url_decode(F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B")))
    stem = F.regexp_replace(file_name, r"\.csv\z", "")
    return files_df.select(
        file_id.alias("file_id"),
        F.lit(kind).alias("kind"),
        F.when(F.lit(kind != "listing"), stem).alias("code"),
        F.col("value").alias("body"),
    )


def listing_records(files: DataFrame) -> DataFrame:
    """Return the well-formed listing records that have a code, numbered within each file."""
    records_df = _parse_records(
        files.drop("code"), "listing", LISTING_LAYOUT, multiline=True
    )
    return records_df.filter(F.col("well_formed") & all_present("code")).select(
        "file_id",
        F.col("row_no").alias("record_no"),
        *(field.name for field in LISTING_LAYOUT),
    )


def checked_bar_lines(files: DataFrame) -> DataFrame:
    """Parse and validate each price file line, setting a rejection ``reason`` on invalid lines.

    A file-level error produces a single row with a null ``row_no``.
    """
    lines_df = _parse_records(files, "bars", BAR_LAYOUT)
    date_index = F.col(_BAR_DATE_FIELD.position) - 1
    non_numeric_cells = F.filter(
        "cells",
        lambda cell, index: (index != date_index) & parse_decimal(cell).isNull(),
    )
    file_error = (
        F.when(F.col("code").isNull(), "missing_code")
        .when(~F.col("known_header"), "unreadable_file")
        .when(F.col("row_no").isNull(), "no_lines")
    )
    line_error = (
        F.when(~F.col("well_formed"), "field_count")
        .when(F.col("date").isNull(), "bad_date")
        .when(F.size(non_numeric_cells) > 0, "bad_number")
    )
    validated_df = lines_df.filter(
        file_error.isNull() | (F.zeroifnull("row_no") <= 1)
    ).select(
        "file_id",
        F.when(file_error.isNull(), F.col("row_no")).alias("row_no"),
        *BAR_KEY,
        *OHLCV,
        "adj_close",
        F.coalesce("change_percent", F.col("change_fraction") * 100).alias("chg"),
        F.coalesce(file_error, line_error).alias("reason"),
        "cells",
    )
    rejected_line = F.when(all_present("reason", "row_no"), F.array_join("cells", ","))
    return validated_df.withColumn("line", rejected_line).drop("cells")


def extract_raw_bar_lines(files: DataFrame) -> DataFrame:
    """Return each price file line with a parsed date and its OHLCV values as raw strings.

    Missing fields are null. A file with no data lines produces one row with a null ``line_no``;
    ``known_header`` indicates whether the file has all the required columns.
    """
    layout = [
        _BAR_DATE_FIELD,
        *(replace(f, parse=lambda text: text) for f in BAR_LAYOUT if f.name in OHLCV),
    ]
    lines_df = _parse_records(files, "bars", layout, split=csv.fields_or_pieces)
    return lines_df.select(
        "file_id", F.col("row_no").alias("line_no"), *BAR_KEY, *OHLCV, "known_header"
    )


def accepted_bars(lines_df: DataFrame) -> DataFrame:
    """Return one bar per code and date, keeping the last valid line of the latest file."""
    valid_df = lines_df.filter(F.col("reason").isNull()).drop("reason", "line")
    return _deduplicate_lines(valid_df).select(
        *BAR_KEY, *OHLCV, "adj_close", "chg", "file_id", "row_no"
    )


def cast_to_stored_types(bars: DataFrame) -> DataFrame:
    """Cast bars to the stored types, rounding half away from zero; ``fits`` is false on overflow."""
    integer_columns = {
        name: F.col(name).try_cast("decimal(20,0)").try_cast(LONG) for name in OHLCV
    }
    chg = F.col("chg").try_cast(PERCENT)
    is_in_range = all_present(*OHLCV) & (F.col("chg").isNull() | chg.isNotNull())
    return (
        bars.withColumns(integer_columns)
        .withColumn("fits", is_in_range)
        .withColumn("chg", chg)
    )


def rejected_bar_lines(lines_df: DataFrame) -> DataFrame:
    """Return the lines and files that failed validation."""
    invalid_df = lines_df.filter(F.col("reason").isNotNull())
    return invalid_df.select(
        "file_id", F.col("row_no").alias("line_no"), "code", "reason", "line"
    )


def daily_flows(files: DataFrame) -> DataFrame:
    """Return net buying per code and date, keeping the last valid line of the latest flow file."""
    lines_df = _parse_records(files.filter(all_present("code")), "flows", FLOW_LAYOUT)
    valid_df = lines_df.filter(
        F.col("well_formed") & all_present("date", *INVESTOR_LABELS)
    )
    return _deduplicate_lines(
        valid_df.select(*BAR_KEY, *INVESTOR_LABELS, "file_id", "row_no")
    ).select(*BAR_KEY, *INVESTOR_LABELS)


def _parse_records(
    files: DataFrame,
    kind: str,
    layout: Sequence[Field],
    multiline: bool = False,
    split: Callable[[Column], Column] = csv.fields,
) -> DataFrame:
    """Parse files of the given kind into typed records, chunking them first for parallelism."""
    filtered_df = files.filter(F.col("kind") == kind)
    records = csv.split_records(F.col("body"), multiline)
    chunks_df = _split_into_chunks(
        filtered_df.withColumn("records", records).drop("kind", "body")
    )
    grids_df = chunks_df.withColumn("grid", F.transform("records", split)).drop(
        "records"
    )
    rows_df = explode_rows(grids_df, layout)
    return rows_df.withColumn("row_no", F.col("row_no") + F.col("skipped")).drop(
        "skipped"
    )


def _split_into_chunks(files: DataFrame) -> DataFrame:
    """Split ``records`` into chunks, each with the header and its row offset in ``skipped``."""
    last_offset = F.greatest(F.size("records") - 2, F.lit(0))
    offsets = F.sequence(F.lit(0), last_offset, F.lit(RECORDS_PER_PART))
    chunk_records = F.slice("records", F.col("skipped") + 2, RECORDS_PER_PART)
    return (
        files.withColumn("skipped", F.explode_outer(offsets))
        .withColumn("records", F.concat(F.slice("records", 1, 1), chunk_records))
        .repartition("file_id", "skipped")
    )


def _deduplicate_lines(lines_df: DataFrame) -> DataFrame:
    return get_latest_rows(lines_df, BAR_KEY, "file_id", "row_no")
