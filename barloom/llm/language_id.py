"""Language identification with a byte-level convolutional network.

Filters of several widths are convolved over a fixed-length window of one-hot bytes, each filter's
activations are max-pooled, and a softmax layer predicts the language (as in Kim, "Convolutional
Neural Networks for Sentence Classification", 2014). Predictions are averaged over a text's windows.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barloom.llm.adam import Adam
from barloom.llm.frames import text_bytes, unwrap_rows, wrap_rows
from barloom.llm.tasks import map_texts
from barloom.session import materialize

UNDETERMINED = "und"
WINDOW_BYTES = 128

_BATCH_WINDOWS = 64


@dataclass(frozen=True)
class LanguageNetwork:
    """Model weights: a filter bank per width, indexed by offset and byte, and a softmax layer."""

    languages: list[str]
    banks: list[np.ndarray]
    dense: np.ndarray
    bias: np.ndarray

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return the language probabilities for each window in a batch."""
        pooled = [_convolve(bank, windows).max(axis=0) for bank in self.banks]
        return self._softmax(np.maximum(np.hstack(pooled), 0))

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Return a batch's mean cross-entropy gradients for the banks, dense weights and bias."""
        feature_maps = [_convolve(bank, windows) for bank in self.banks]
        features = np.maximum(
            np.hstack([feature_map.max(axis=0) for feature_map in feature_maps]), 0
        )
        logit_grads = self._softmax(features)
        logit_grads[np.arange(len(labels)), labels] -= 1
        logit_grads /= len(labels)
        pooled_grads = np.hsplit(
            (logit_grads @ self.dense.T) * (features > 0), len(self.banks)
        )
        bank_grads = [np.zeros_like(bank) for bank in self.banks]
        for bank_grad, feature_map, pooled_grad in zip(
            bank_grads, feature_maps, pooled_grads
        ):
            max_positions = feature_map.argmax(axis=0)
            for offset, table in enumerate(bank_grad):
                input_bytes = np.take_along_axis(
                    windows, max_positions + offset, axis=1
                )
                np.add.at(table, (input_bytes, np.arange(table.shape[1])), pooled_grad)
        return [*bank_grads, features.T @ logit_grads, logit_grads.sum(axis=0)]

    def vote(self, texts: list[bytes]) -> np.ndarray:
        """Average each text's window probabilities, weighted by unpadded byte length."""
        windows, text_indices, lengths = _split_into_windows(texts)
        votes = np.zeros((len(texts), len(self.languages)))
        for start in range(0, len(windows), _BATCH_WINDOWS):
            batch = slice(start, start + _BATCH_WINDOWS)
            weighted = self.probabilities(windows[batch]) * lengths[batch, None]
            np.add.at(votes, text_indices[batch], weighted)
        return votes / np.maximum(votes.sum(axis=1, keepdims=True), 0.5)

    def _softmax(self, features: np.ndarray) -> np.ndarray:
        logits = features @ self.dense + self.bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def train_language_network(
    labelled: DataFrame,
    texts_per_language: int = 1_000,
    max_texts: int = 50_000,
    widths: Sequence[int] = (2, 3, 4),
    filters: int = 16,
    steps: int = 600,
) -> LanguageNetwork:
    """Train a network with ``filters`` filters per width on the ``lang`` of labelled documents.

    Whole texts are sampled by id hash: about ``texts_per_language`` per language, and at most about
    ``max_texts`` in total. The batches for the training ``steps`` are sampled from all windows of
    those texts, and only the sampled windows are collected to the driver. Rows with no language or
    no letters are skipped, and identical texts are deduplicated. Training is deterministic for the
    same input rows.
    """
    texts = _stratified_sample(labelled, texts_per_language, max_texts)
    examples = _sample_windows(texts, steps * _BATCH_WINDOWS)
    languages = sorted({lang for lang, _ in examples})
    rng = np.random.default_rng(0)

    def init_weights(*shape: int) -> np.ndarray:
        return rng.normal(0, 0.1, shape).astype(np.float32)

    banks = [init_weights(width, 256, filters) for width in widths]
    dense = init_weights(len(widths) * filters, len(languages))
    bias = init_weights(len(languages))
    network = LanguageNetwork(languages, banks, dense, bias)
    if len(languages) > 1:
        windows, text_indices, _ = _split_into_windows(
            [window for _, window in examples]
        )
        labels = np.array([languages.index(lang) for lang, _ in examples])[text_indices]
        optimizer = Adam([*banks, dense, bias], rate=0.03, steps=steps)
        for batch in rng.integers(len(windows), size=(steps, _BATCH_WINDOWS)):
            optimizer.step(network.gradients(windows[batch], labels[batch]))
    return network


def identify_language(documents: DataFrame, network: LanguageNetwork) -> DataFrame:
    """Add ``lang_pred`` and its mean probability, ``score``, predicted from the full text alone.

    Ties go to the language that sorts first. Texts that are null or have no letters get ``und`` and
    0, as do all texts if the network had no training data. Rows are classified independently,
    including duplicates, and each text needs about five times its size in task memory.
    """
    if not network.languages:
        return documents.withColumns(
            {"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0)}
        )

    def predict_batch(texts: list[bytes]) -> pa.Array:
        votes = network.vote(texts)
        predicted_langs = pa.array(network.languages).take(votes.argmax(axis=1))
        return pa.StructArray.from_arrays(
            [predicted_langs, votes.max(axis=1)], ["lang", "score"]
        )

    prediction = map_texts(predict_batch, "lang string, score double")
    return unwrap_rows(
        wrap_rows(documents, guess=prediction, legible=_has_letter()),
        lang_pred=F.when(F.col("legible"), F.col("guess.lang")).otherwise(UNDETERMINED),
        score=F.when(F.col("legible"), F.col("guess.score")).otherwise(0.0),
    )


def _has_letter() -> Column:
    return F.col("text").rlike(r"\p{L}")


def _stratified_sample(
    labelled: DataFrame, per_language: int, max_texts: int
) -> DataFrame:
    """Downsample each language to its quota map-side, so no task receives an entire language."""
    valid_df = labelled.filter(F.col("lang").isNotNull() & _has_letter())
    counts = (
        valid_df.groupBy("lang")
        .count()
        .orderBy(F.desc("count"), "lang")
        .limit(max_texts)
    )
    counts = materialize(counts)
    quota = min(per_language, max_texts // max(counts.count(), 1))
    uniform_hash = F.shiftrightunsigned(F.xxhash64("doc_id"), 11) / 2.0**53
    with_counts = valid_df.select("doc_id", "lang", "text").join(
        F.broadcast(counts), "lang"
    )
    return (
        with_counts.filter(uniform_hash * F.col("count") < quota)
        .select("lang", "text")
        .distinct()
    )


def _sample_windows(texts: DataFrame, sample_size: int) -> list[tuple[str, bytes]]:
    """Sample windows from anywhere in the texts, about equally from each text that has enough."""
    num_windows = (
        F.ceil(F.octet_length("text") / WINDOW_BYTES).cast("int").alias("windows")
    )
    with_counts = texts.select(
        "lang",
        text_bytes().alias("bytes"),
        F.xxhash64("text").alias("hash"),
        num_windows,
    )
    exploded = with_counts.withColumn(
        "place", F.explode(F.sequence(F.lit(0), F.col("windows") - 1))
    )
    sort_key = (
        F.shiftrightunsigned(F.xxhash64("hash", "place"), 11)
        / 2.0**53
        * F.col("windows")
    )
    window = F.substring("bytes", F.col("place") * WINDOW_BYTES + 1, WINDOW_BYTES)
    ordered = exploded.select(
        sort_key.alias("turn"), "lang", window.alias("window")
    ).orderBy("turn", "lang")
    return [
        (row.lang, bytes(row.window)) for row in ordered.limit(sample_size).collect()
    ]


def _split_into_windows(
    texts: list[bytes],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return space-padded windows, with each window's source text index and unpadded length."""
    sizes = np.array([len(text) for text in texts])
    counts = -(-sizes // WINDOW_BYTES)
    padded = b"".join(
        text.ljust(count * WINDOW_BYTES) for text, count in zip(texts, counts)
    )
    lengths = np.full(counts.sum(), float(WINDOW_BYTES))
    lengths[np.cumsum(counts)[sizes > 0] - 1] = (
        sizes[sizes > 0] - 1
    ) % WINDOW_BYTES + 1
    windows = np.frombuffer(padded, np.uint8).reshape(-1, WINDOW_BYTES)
    return windows, np.repeat(np.arange(len(texts)), counts), lengths


def _convolve(bank: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """Return activations indexed by position, window and filter.

    The input bytes are one-hot, so each product reduces to a table lookup.
    """
    columns = np.ascontiguousarray(windows.T, np.intp)
    num_positions = WINDOW_BYTES - len(bank) + 1
    activations = bank[0].take(columns[:num_positions], axis=0)
    for offset in range(1, len(bank)):
        activations += bank[offset].take(
            columns[offset : offset + num_positions], axis=0
        )
    return activations
