"""Start streaming queries with their checkpoint location, state store and trigger configured."""

import threading
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from barloom.session import is_local
from barloom.sources.store import Store

# State grows with the market, so keep it off the heap in RocksDB and checkpoint it as a changelog.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_SESSION_CONF_LOCK = threading.Lock()


def start(
    store: Store, name: str, writer: DataStreamWriter, interval: str | None = None
) -> StreamingQuery:
    """Start or resume the stream ``name``, checkpointing under the store's root.

    With a trigger ``interval`` such as ``"1 minute"``, the query runs indefinitely. Without one, it
    processes all available data and stops.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = writer.option(
        "checkpointLocation", f"{store.root}/progress/{name}"
    ).trigger(**trigger)
    with _temporary_conf_defaults(
        store.spark, _STATE_SETTINGS | _state_partition_settings(store.spark)
    ):
        return writer.start()


def _state_partition_settings(spark: SparkSession) -> dict[str, str]:
    """Return the settings for one state partition per core.

    The count cannot change once checkpointed, so clusters get at least 200 to allow scaling out.
    """
    num_cores = spark.sparkContext.defaultParallelism
    return {
        "spark.sql.shuffle.partitions": str(
            num_cores if is_local(spark) else max(num_cores, 200)
        )
    }


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` not already set. A stream retains its startup config."""
    with _SESSION_CONF_LOCK:
        missing_keys = [key for key in settings if spark.conf.get(key, None) is None]
        try:
            for key in missing_keys:
                spark.conf.set(key, settings[key])
            yield
        finally:
            for key in missing_keys:
                spark.conf.unset(key)
