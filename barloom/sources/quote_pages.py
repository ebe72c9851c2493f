"""Daily bars and fetch plans from scraped quote pages, landed as one table row per page."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.functions import html
from barloom.functions.numeric import all_present
from barloom.functions.text import number_after_last, parse_date, parse_grouped_digits
from barloom.operators.versions import get_latest_rows
from barloom.schemas import BAR_KEY, OHLCV
from barloom.session import materialize
from barloom.sources.headed_rows import Field, explode_rows
from barloom.sources.tables import ensure_parallelism

# Column headers of a quote page's HTML table.
QUOTE_FIELDS = (
    Field("date", ("날짜",), partial(parse_date, separator=".")),
    Field("close", ("종가",), parse_grouped_digits),
    Field("change", ("전일비",), parse_grouped_digits),
    Field("open", ("시가",), parse_grouped_digits),
    Field("high", ("고가",), parse_grouped_digits),
    Field("low", ("저가",), parse_grouped_digits),
    Field("volume", ("거래량",), parse_grouped_digits),
)

# CSS class of the pagination cell that links to a ticker's last page.
LAST_PAGE_CELL = "pgRR"

_PAGE_KEY = ["code", "page"]
_PAGES_PER_CHUNK = 10_000


def parse_quote_bars(pages_df: DataFrame) -> DataFrame:
    """Return one bar per code and date: the first complete row of the latest fetch that has one.

    Skips blocked, empty and truncated pages, spacer rows and rows with missing values.
    """
    tables_df = ensure_parallelism(pages_df).select(
        "fetch_id", "code", "page", html.parse_first_table(F.col("html")).alias("grid")
    )
    is_well_formed = F.col("well_formed") & (F.size("cells") == len(QUOTE_FIELDS))
    is_complete = all_present(*(field.name for field in QUOTE_FIELDS))
    valid_df = explode_rows(tables_df, QUOTE_FIELDS).filter(
        is_well_formed & is_complete
    )
    bars_df = valid_df.select(*BAR_KEY, *OHLCV, "page", "fetch_id", "row_no")
    return get_latest_rows(bars_df, BAR_KEY, "fetch_id", -F.col("row_no")).drop(
        "fetch_id", "row_no"
    )


def build_fetch_plan(pages_df: DataFrame) -> DataFrame:
    """List each ticker's page URLs, using the pagination link on its latest valid first page.

    ``landed`` indicates whether a valid copy of the page has already been fetched. Page numbers are
    generated in chunks so that a very large page count does not overload a single task.
    """
    page = F.col("page")
    last_page = F.col("last_page")
    link = F.when(
        page == 1, html.extract_cell_link(F.col("html"), LAST_PAGE_CELL)
    ).alias("link")
    valid_df = pages_df.filter(html.has_table(F.col("html")))
    landed_df = materialize(
        get_latest_rows(
            valid_df.select("code", "page", "fetch_id", "url", link),
            _PAGE_KEY,
            "fetch_id",
        )
    )
    linked_page = F.greatest(number_after_last(F.col("link"), "="), F.lit(1))
    pagination_df = landed_df.filter(page == 1).select(
        "code", "url", linked_page.alias("last_page")
    )
    chunk_starts = F.sequence(F.lit(1), last_page.cast("long"), F.lit(_PAGES_PER_CHUNK))
    chunks_df = pagination_df.withColumn("start", F.explode(chunk_starts)).repartition(
        "code", "start"
    )
    page_numbers = F.sequence(
        "start", F.least(F.col("start") + (_PAGES_PER_CHUNK - 1), last_page)
    )
    plan_df = chunks_df.withColumn("page", F.explode(page_numbers.cast("array<int>")))
    return plan_df.join(
        landed_df.select(*_PAGE_KEY, "fetch_id"), _PAGE_KEY, "left"
    ).select(
        "code",
        "page",
        "last_page",
        F.regexp_replace("url", F.lit(r"=[^=]*+\z"), F.concat(F.lit("="), page)).alias(
            "url"
        ),
        F.col("fetch_id").isNotNull().alias("landed"),
    )
