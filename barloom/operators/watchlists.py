"""Watchlist joins and correlations. Keys are skewed: one ticker may be on nearly every list."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.functions.numeric import all_present
from barloom.operators.skew import salted_join
from barloom.operators.tiles import BLOCK_KEY, assign_blocks
from barloom.session import materialize

# Each watchlist entry fans out to a full price history, so use far fewer rows per task than usual.
_ENTRIES_PER_SLICE = 2_000
_ENTRIES_PER_BATCH = 4_000
_MAX_CELLS_PER_CHUNK = 1 << 16


def get_watchlist_members(watchlists: DataFrame) -> DataFrame:
    """Return the distinct codes in each watchlist."""
    return watchlists.where(all_present("code")).select("list_id", "code").distinct()


def filter_by_watchlists(df: DataFrame, watchlists: DataFrame) -> DataFrame:
    """Keep rows whose code appears in any watchlist."""
    return df.join(watchlists.select("code").distinct(), "code", "left_semi")


def join_to_watchlists(watchlists: DataFrame, df: DataFrame) -> DataFrame:
    """Join precomputed per-code rows to every watchlist that contains the code."""
    joined = salted_join(
        get_watchlist_members(watchlists),
        df,
        ["code"],
        "list_id",
        rows_per_slice=_ENTRIES_PER_SLICE,
    )
    return joined.select("list_id", *df.columns)


def correlation_matrices(
    watchlists: DataFrame, bars: DataFrame, tile_size: int = 256
) -> DataFrame:
    """Compute the upper triangle (with diagonal) of each watchlist's close correlation matrix.

    Each pair is correlated over the ``n`` dates common to both tickers. Watchlists, or blocks of
    large watchlists, are grouped into batches. Each price history is shuffled once per batch and
    each pair is computed once per batch, regardless of how many watchlists contain them.
    """
    entries = materialize(
        assign_blocks(get_watchlist_members(watchlists), ["list_id"], tile_size)
    )
    parallelism = watchlists.sparkSession.sparkContext.defaultParallelism
    num_batches = max(parallelism, entries.count() // _ENTRIES_PER_BATCH)
    entries = entries.withColumn(
        "batch", F.pmod(F.xxhash64("list_id", *BLOCK_KEY), F.lit(num_batches))
    )
    histories = (
        filter_by_watchlists(bars, watchlists)
        .groupBy("code")
        .agg(F.sort_array(F.collect_list(F.struct("date", "close"))).alias("bars"))
        .select("code", "bars.date", "bars.close")
    )
    batch_codes = entries.select(F.col("batch").alias("wanted_by"), "code").distinct()
    batch_histories = salted_join(
        batch_codes, histories, ["code"], "wanted_by", rows_per_slice=_ENTRIES_PER_SLICE
    )
    batch_histories = batch_histories.withColumnRenamed("code", "owner")
    correlations = entries.groupBy("batch").cogroup(
        batch_histories.groupBy("wanted_by")
    )
    correlations = correlations.applyInArrow(
        _correlate_batch, "list_id long, one string, other string, n long, r double"
    )
    return correlations.select(
        "list_id",
        F.least("one", "other").alias("code_a"),
        F.greatest("one", "other").alias("code_b"),
        "n",
        "r",
        (F.col("r") * F.col("r")).alias("r_squared"),
    )


def _correlate_batch(entries: pa.Table, histories: pa.Table) -> pa.Table:
    ticker_idx = pc.index_in(entries["code"], histories["owner"].combine_chunks()).cast(
        pa.int64()
    )
    entries = entries.append_column("ticker", ticker_idx).filter(ticker_idx.is_valid())
    pairs = entries.join(
        entries, ["list_id", *BLOCK_KEY], join_type="inner", right_suffix="_b"
    )
    in_block = (pc.field("tile") == pc.field(BLOCK_KEY[0])) & (
        pc.field("tile_b") == pc.field(BLOCK_KEY[1])
    )
    is_canonical = (pc.field("tile") != pc.field("tile_b")) | (
        pc.field("ticker") <= pc.field("ticker_b")
    )
    pairs = pairs.filter(in_block & is_canonical)

    left, right = np.sort(
        [pairs["ticker"].to_numpy(), pairs["ticker_b"].to_numpy()], axis=0
    )
    _, unique_idx, inverse_idx = np.unique(
        left * len(histories) + right, return_index=True, return_inverse=True
    )
    closes = _build_close_matrix(histories)
    n = np.zeros(len(unique_idx), np.int64)
    r = np.zeros(len(unique_idx))
    chunk_size = _MAX_CELLS_PER_CHUNK // (closes.shape[1] + 1) + 1
    for start in range(0, len(unique_idx), chunk_size):
        chunk = slice(start, start + chunk_size)
        n[chunk], r[chunk] = _correlations(
            closes[left[unique_idx[chunk]]], closes[right[unique_idx[chunk]]]
        )
    key_columns = {
        "list_id": pairs["list_id"],
        "one": pairs["code"],
        "other": pairs["code_b"],
    }
    return pa.table(
        key_columns
        | {"n": n[inverse_idx], "r": pa.array(r[inverse_idx], from_pandas=True)}
    )


def _correlations(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return row-wise common date counts and correlations (NaN if undefined) of ``x`` and ``y``.

    Sums include only common dates, so a pair's result is identical across batches.
    """
    valid_mask = ~np.isnan(x + y)
    n = valid_mask.sum(axis=1)
    r = np.full(len(x), np.nan)
    counts = n[n > 0]
    offsets = np.cumsum(counts) - counts

    def demean(closes: np.ndarray) -> np.ndarray:
        # Subtract the first close so that a constant series becomes exactly zero.
        deltas = closes - np.repeat(closes[offsets], counts)
        return deltas - np.repeat(np.add.reduceat(deltas, offsets) / counts, counts)

    x, y = demean(x[valid_mask]), demean(y[valid_mask])
    xx, yy, xy = (np.add.reduceat(terms, offsets) for terms in (x * x, y * y, x * y))
    r[n > 0] = xy / np.sqrt(np.where(xx * yy > 0, xx * yy, np.nan))
    return n, np.clip(r, -1, 1)


def _build_close_matrix(histories: pa.Table) -> np.ndarray:
    """Build a ticker-by-date matrix of closes, with NaN for missing values."""
    dates = histories["date"].combine_chunks()
    unique_dates, date_idx = np.unique(np.asarray(dates.flatten()), return_inverse=True)
    closes = np.full((len(histories), len(unique_dates)), np.nan)
    closes[np.asarray(dates.value_parent_indices()), date_idx] = pc.list_flatten(
        histories["close"]
    )
    return closes
