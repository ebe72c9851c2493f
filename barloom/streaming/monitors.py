"""Streaming jobs that monitor the price feed.

They must detect duplicate deliveries however late they arrive, and a batch may be heavily skewed
toward one ticker. State is therefore kept in store tables, and each micro-batch runs as a job
distributed across the whole cluster.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from barloom.functions.numeric import all_present, is_finite
from barloom.operators.feed import EXCHANGE, classify_arrivals, filter_by_provider
from barloom.schemas import BAR_KEY, DATE, BOOLEAN, LONG, OHLCV, TEXT, TIME, schema_of
from barloom.session import materialize
from barloom.sources.keyed_table import TableSpec
from barloom.sources.store import Store
from barloom.streaming import runs

FEED_HEALTH = TableSpec(
    "feed_health",
    schema_of(
        provider=TEXT,
        hour_start=TIME,
        deliveries=LONG,
        incomplete=LONG,
        backdated=LONG,
        newest_date=DATE,
    ),
    keys=("provider", "hour_start"),
)
LATE_BARS = TableSpec(
    "late_bars",
    schema_of(feed_id=LONG, code=TEXT, date=DATE),
    keys=("feed_id",),
    dated_by="date",
)
ARRIVALS = TableSpec(
    "arrivals",
    schema_of(
        code=TEXT,
        fresh_rows=LONG,
        resent_rows=LONG,
        late_rows=LONG,
        last_date=DATE,
        recompute_from=DATE,
        last_feed_id=LONG,
    ),
    keys=("code",),
)

_HOUR_SECONDS, _DAY_SECONDS = 3_600, 86_400


def _epoch_bucket(bucket_seconds: int) -> Column:
    """Return the bucket index of ``fetched_at`` since the epoch, ignoring the session time zone."""
    return F.floor(F.unix_seconds("fetched_at") / bucket_seconds)


def watch_health(
    store: Store, feed: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Maintain ``feed_health``: hourly counts of deliveries, incomplete bars and backdated bars.

    Deliveries are appended to the ``seen_deliveries`` log, which is partitioned by hour. The hours
    in each batch are then deduplicated and re-aggregated from the log, so replaying a batch is
    idempotent. Other hours are neither read nor recomputed.
    """
    log_path = f"{store.root}/seen_deliveries"
    health_table = store.table(FEED_HEALTH)

    def upsert_hourly_counts(batch_df: DataFrame, _batch_id: int) -> None:
        batch_df = materialize(batch_df)
        # Collects at most 24 rows per calendar day, regardless of batch size.
        partition_paths = [
            f"{log_path}/hour={hour}"
            for (hour,) in batch_df.select("hour").distinct().collect()
        ]
        if not partition_paths:
            return
        batch_df.hint("rebalance", "hour").write.parquet(
            log_path, "append", partitionBy="hour"
        )
        reader = store.spark.read.schema(batch_df.schema).option("basePath", log_path)
        hour_start = F.timestamp_seconds(F.col("hour") * _HOUR_SECONDS)
        deduplicated_df = (
            reader.parquet(*partition_paths)
            .distinct()
            .withColumn("hour_start", hour_start)
        )
        health_table.upsert(
            deduplicated_df.groupBy("provider", "hour_start").agg(
                F.count("*").alias("deliveries"),
                F.count_if("incomplete").alias("incomplete"),
                F.count_if(F.col("date") < F.col("day")).alias("backdated"),
                F.max("date").alias("newest_date"),
            )
        )

    deliveries_df = feed.select(
        "feed_id",
        "provider",
        F.date_from_unix_date(_epoch_bucket(_DAY_SECONDS).cast("int")).alias("day"),
        _epoch_bucket(_HOUR_SECONDS).alias("hour"),
        "date",
        (~(all_present(*BAR_KEY, *OHLCV) & is_finite("chg"))).alias("incomplete"),
    )
    writer = deliveries_df.writeStream.foreachBatch(upsert_hourly_counts)
    return runs.start(store, "feed_health", writer, interval)


def watch_late_bars(
    store: Store, feed: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Maintain per-ticker ``arrivals`` statistics and write out-of-order bars to ``late_bars``.

    Batches must arrive in ``feed_id`` order. ``recompute_from`` is the earliest date whose
    indicators were invalidated by a late bar. ``arrivals`` is written last and records each
    ticker's high-water mark, so a replayed batch is either reprocessed or skipped.
    """
    arrivals_table = store.table(ARRIVALS)
    late_bars_table = store.table(LATE_BARS)
    is_late = F.col("arrival") == "late"
    counters = {f"{kind}_rows": kind for kind in ("fresh", "resent", "late")}

    def update_arrivals(batch_df: DataFrame, _batch_id: int) -> None:
        existing_df = arrivals_table.read()
        classified_df = materialize(classify_arrivals(batch_df, existing_df))
        late_bars_table.insert(classified_df.filter(is_late))
        increments_df = classified_df.select(
            "code",
            *(
                (F.col("arrival") == kind).cast("long").alias(name)
                for name, kind in counters.items()
            ),
            F.col("date").alias("last_date"),
            F.when(is_late, F.col("date")).alias("recompute_from"),
            F.col("feed_id").alias("last_feed_id"),
        )
        arrivals_table.replace(
            increments_df.unionByName(existing_df)
            .groupBy("code")
            .agg(
                *(F.sum(name).alias(name) for name in counters),
                F.max("last_date").alias("last_date"),
                F.min("recompute_from").alias("recompute_from"),
                F.max("last_feed_id").alias("last_feed_id"),
            )
        )

    bar_keys_df = (
        filter_by_provider(feed, EXCHANGE)
        .filter(all_present(*BAR_KEY))
        .select("feed_id", *BAR_KEY)
    )
    return runs.start(
        store,
        "late_bars",
        bar_keys_df.writeStream.foreachBatch(update_arrivals),
        interval,
    )
