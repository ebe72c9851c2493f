"""Aggregate fetched traded values per investor label into net buying per ticker and day.

A *fetch* returns one row per label for a single code and date. The same key may be fetched many
times; values from different fetches are never mixed. Repeated rows are exact duplicates, so
``max`` deduplicates them.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barloom.functions.investors import MAJOR_INVESTORS
from barloom.functions.numeric import all_present, sum_ignoring_nulls
from barloom.operators.versions import get_latest_rows
from barloom.schemas import BAR_KEY, INVESTOR_LABELS

# Maps each label to a column name: its investor class, with a numeric suffix for alternate labels.
LABEL_COLUMNS = {
    label: f"{name}_{index + 1}" if index else name
    for name, labels in INVESTOR_LABELS.items()
    for index, label in enumerate(labels)
}


def pivot_net_buying_by_label(trades: DataFrame) -> DataFrame:
    """Move each row's net buying into the ``LABEL_COLUMNS`` column for its label."""
    net_cols = (
        F.when(F.col("investor") == label, F.col("net")).alias(name)
        for label, name in LABEL_COLUMNS.items()
    )
    return trades.select(*BAR_KEY, "fetch_id", *net_cols)


def merge_by_fetch(partial_rows: DataFrame) -> DataFrame:
    """Merge :func:`pivot_net_buying_by_label` rows, or already merged rows, into one per fetch."""
    value_cols = (
        name for name in partial_rows.columns if name not in (*BAR_KEY, "fetch_id")
    )
    return partial_rows.groupBy(*BAR_KEY, "fetch_id").agg(
        *(F.max(name).alias(name) for name in value_cols)
    )


def sum_labels_by_class(fetches: DataFrame) -> DataFrame:
    """Sum the label columns of each investor class in the output of :func:`merge_by_fetch`."""
    for name, labels in INVESTOR_LABELS.items():
        if len(labels) > 1:
            net_cols = [LABEL_COLUMNS[label] for label in labels]
            class_total = F.when(
                F.coalesce(*net_cols).isNotNull(), sum_ignoring_nulls(*net_cols)
            )
            fetches = fetches.withColumn(name, class_total).drop(*net_cols[1:])
    return fetches


def aggregate_fetches(trades: DataFrame) -> DataFrame:
    """Return one row per fetch with a net-buying column per investor class."""
    return sum_labels_by_class(merge_by_fetch(pivot_net_buying_by_label(trades)))


def get_latest_fetches(fetches: DataFrame) -> DataFrame:
    """Return the latest :func:`aggregate_fetches` row per code and date."""
    return get_latest_rows(fetches, BAR_KEY, "fetch_id")


def filter_complete_fetches(fetches: DataFrame) -> DataFrame:
    """Keep the fetches that have a value for every investor class."""
    return fetches.filter(all_present(*INVESTOR_LABELS))


def major_net_buying(trades: DataFrame) -> DataFrame:
    """Compute ``major_net`` from the latest fetch per code and date; missing values count as zero.

    Each label's latest value is included only if it belongs to the latest fetch. This needs just
    one aggregation, so streaming state is one row per code and date.
    """
    latest_fetch_id = F.max("fetch_id")
    net_cols = []
    for label in (label for name in MAJOR_INVESTORS for label in INVESTOR_LABELS[name]):
        label_fetch_id = F.when(F.col("investor") == label, F.col("fetch_id"))
        net_cols.append(
            F.when(
                F.max(label_fetch_id) == latest_fetch_id,
                F.max_by("net", label_fetch_id),
            )
        )
    return trades.groupBy(*BAR_KEY).agg(
        latest_fetch_id.alias("fetch_id"),
        sum_ignoring_nulls(*net_cols).alias("major_net"),
    )


def totals_by_investor(trades: DataFrame) -> DataFrame:
    """Sum selling, buying and net buying per code and label, using each day's latest fetch."""
    latest_per_label = get_latest_rows(
        trades, [*BAR_KEY, "investor"], "fetch_id"
    ).repartition("code")
    latest_fetch_id = F.max("fetch_id").over(Window.partitionBy(*BAR_KEY))
    flagged = latest_per_label.withColumn(
        "counts", F.col("fetch_id") == latest_fetch_id
    )
    canonical_labels = {
        label: labels[0] for labels in INVESTOR_LABELS.values() for label in labels
    }
    return (
        flagged.filter("counts")
        .replace(canonical_labels, subset=["investor"])
        .groupBy("code", "investor")
        .agg(
            *(F.sum(name).alias(name) for name in ("sell", "buy", "net")),
            F.count_distinct("date").alias("days"),
        )
    )


def unpivot_investor_classes(flows: DataFrame) -> DataFrame:
    """Unpivot the per-class flow columns into one row per code, date and ``investor_class``."""
    return flows.unpivot(list(BAR_KEY), list(INVESTOR_LABELS), "investor_class", "net")
