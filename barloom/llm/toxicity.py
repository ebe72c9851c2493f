"""Toxicity scoring based on clause matches from a weighted finite-state grammar.

A lexicon maps words to the token classes of ``abuse_grammar``. A match's weight is its cue's lexicon
weight times its arc weight, which reflects whether the cue is targeted, negated or only reported.
A text is scored by the larger of its strongest targeted match and its overall match density.
Training on labelled documents adds insults (words or stems in any language) and tunes the weights.
"""

import re
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from itertools import chain, compress
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barloom.llm import abuse_grammar as grammar
from barloom.llm.adam import Adam
from barloom.llm.arrays import (
    from_lists,
    batch_slices,
    concat_ranges,
    runs,
    start_offsets,
)
from barloom.llm.frames import text_bytes, unwrap_rows, wrap_rows
from barloom.llm.pieces import factorize_pieces
from barloom.llm.tasks import BATCH_BYTES, map_texts
from barloom.session import materialize_as_table
from barloom.sources.tables import ensure_parallelism

_PUNCTUATION = '.!?;¶,"“”„«»'
_TOKEN = re.compile(rf"[^\W\d_]+(?:'[^\W\d_]+)?|[{_PUNCTUATION}]")
_TEXT_REPLACEMENTS = {"’": "'", "\n": grammar.LINE_END} | {
    mark: f" {mark} " for mark in _PUNCTUATION
}
_CLASS_BY_WORD = {
    word: token_class
    for token_class, words in grammar.WORDS_BY_CLASS.items()
    for word in words.split()
}
_CLASS_BY_WORD |= dict.fromkeys(grammar.CLAUSE_ENDS, grammar.END)
_STEM_LENGTHS = (4, 5, 6, 7)
_TERMS_PER_WORD = 1 + len(_STEM_LENGTHS)
_QUOTED_TOKENS, _PASSAGE_TOKENS = 6, 100
# Arrow's regular expressions slow down sharply once their automaton (about one state per cue byte)
# exceeds its cache. A lexicon that needs many searches costs as much as tokenizing every text.
_BYTES_PER_SEARCH = 2_000
_MOST_SEARCHED_BYTES = 16_000

# In the untrained model, a single targeted insult makes a text toxic but an untargeted one does not.
_PRIOR_THRESHOLD, _PRIOR_STEEPNESS = 4 / 3, 3.0
# These bounds preserve that behaviour for built-in cues and stop any word from outweighing negation.
_LEAST_THRESHOLD, _MOST_THRESHOLD = 1.2, 1.6
_STRONGEST_WORD, _MOST_REPETITION = 8.0, 4.0
# Prior standard deviations, in units of one untargeted insult, or on a log scale for factors.
_SPREAD, _PEAK_SPREAD = 1.0, 0.3
_FIT_STEPS = 500
# A candidate term's toxic rate must be at least this fraction of the way from the base rate to 1.
_MIN_ASSOCIATION = 0.25


def _default_cues() -> dict[str, float]:
    return {
        word: 1.0
        for word, token_class in _CLASS_BY_WORD.items()
        if token_class in grammar.CUES
    }


@dataclass(frozen=True)
class ToxicityModel:
    """Grammar weights in units of one untargeted insult. The defaults work without training.

    ``cues`` maps words and stems (ending in ``*``) to weights. A word that is not built in gets the
    sum of its matching cues. A text's evidence is the larger of two values. The first is its
    strongest targeted match times ``peak``, independent of text length and with word weights capped
    at 1. The second is its strongest match plus ``repetition`` times the remaining matches, all
    divided by the passage count to the power ``dilution``; a short text counts as one passage.
    Evidence equal to ``threshold`` scores 0.5. Repeating a text never lowers its score.
    """

    cues: Mapping[str, float] = field(default_factory=_default_cues)
    factors: tuple[float, ...] = grammar.PRIOR_FACTORS
    threshold: float = _PRIOR_THRESHOLD
    steepness: float = _PRIOR_STEEPNESS
    dilution: float = 0.0
    peak: float = 1.0
    repetition: float = 1.0


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``score`` from 0 to 1 for the whole text and a ``worst_match`` excerpt.

    Ties for the worst match go to the first one. Texts without a match, including null and empty
    ones, get the model's low base score. Rows are scored independently, including duplicates.
    A task needs memory of about 30 times the size of a text.
    """
    matcher = _Matcher(model)

    def score_matches(passages: float, matches: list[_Match]) -> tuple:
        worst = max(
            matches,
            key=lambda match: match.weight,
            default=_Match(0.0, 0.0, None, [], 0),
        )
        remaining_weight = sum(match.weight for match in matches) - worst.weight
        density = (
            worst.weight + model.repetition * remaining_weight
        ) / passages**model.dilution
        targeted_weights = (
            min(match.weight, match.arc)
            for match in matches
            if match.marks & grammar.AIMED
        )
        evidence = max(model.peak * max(targeted_weights, default=0.0), density)
        return _sigmoid(model.steepness * (evidence - model.threshold)), worst.excerpt

    def score_batch(texts: list[bytes]) -> pa.Array:
        result_type = pa.struct({"score": pa.float64(), "worst": pa.string()})
        return pa.array(
            [score_matches(*result) for result in matcher.scan(texts)], result_type
        )

    scored = wrap_rows(
        documents, judged=map_texts(score_batch, "score double, worst string")
    )
    return unwrap_rows(
        scored, score=F.col("judged.score"), worst_match=F.col("judged.worst")
    )


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the documents that score below ``threshold``, with their columns unchanged."""
    scored = score_toxicity(wrap_rows(documents, text=F.col("text")), model)
    return unwrap_rows(scored.filter(F.col("score") < threshold))


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 50_000,
    min_evidence: float = 6.0,
) -> ToxicityModel:
    """Learn insults and weights from the documents whose ``toxic`` value in ``labels`` is 0 or 1.

    At most ``max_examples`` documents are sampled by hash. Words and stems associated with toxic
    texts are added to the lexicon if their log-likelihood ratio is at least ``min_evidence``.
    Duplicate texts count once, and an id with both labels is treated as toxic. Returns the
    untrained model unless both classes are present.
    """
    examples = ensure_parallelism(
        _sample_training_examples(documents, labels, max_examples)
    )
    (toxic_rate,) = examples.agg(F.avg("toxic")).first()
    if toxic_rate in (None, 0, 1):
        return ToxicityModel()
    terms = _select_candidate_terms(examples, toxic_rate, min_evidence).collect()
    # Terms with stronger evidence get a wider prior, so their weights are regularized less.
    prior_std_by_term = {
        term: (evidence - min_evidence + 1) ** 0.5 / 4
        for term, evidence in sorted(terms)
    }
    cues = dict.fromkeys(prior_std_by_term, 0.0) | _default_cues()
    prior = ToxicityModel(cues, dilution=1.0, repetition=_MOST_REPETITION**0.5)
    encoded = examples.select("doc_id", "toxic", _encode_matches(prior).alias("found"))
    encoded = encoded.select("doc_id", "toxic", "found.*").toArrow().sort_by("doc_id")
    return _fit_weights(prior, prior_std_by_term, encoded)


class _Match(NamedTuple):
    weight: float
    arc: float
    excerpt: str | None
    terms: list[str]
    marks: int


class _Matcher:
    """Runs the composed grammar on clauses that contain a cue, since no others can match."""

    def __init__(self, model: ToxicityModel):
        self._cues = model.cues
        self._arcs = grammar.compile_grammar(model.factors)
        self._searches = _build_cue_patterns({*model.cues, *_default_cues()})

    def scan(self, texts: list[bytes]) -> Iterator[tuple[float, list[_Match]]]:
        """Yield the passage count and the matches for each text.

        Length is only used to normalize match weights, so texts without a cue skip tokenization.
        """
        candidate_mask = self._may_hold_cue(texts)
        results = self._scan_words(list(compress(texts, candidate_mask)))
        return (
            next(results) if is_candidate else (1.0, [])
            for is_candidate in candidate_mask
        )

    def _may_hold_cue(self, texts: list[bytes]) -> np.ndarray:
        """Return a mask that flags every text containing a cue. False positives are possible."""
        if not self._searches:
            return np.ones(len(texts), bool)
        lowercased = pa.array(map(_decode_lowercase, texts), pa.string())
        hits = [
            np.asarray(pc.match_substring_regex(lowercased, pattern))
            for pattern in self._searches
        ]
        return np.any(hits, axis=0)

    def _scan_words(self, texts: list[bytes]) -> Iterator[tuple[float, list[_Match]]]:
        words, encoded_texts = _tokenize(texts)
        classes = self._classes(words)
        line_end_id = pc.index(words, grammar.LINE_END).as_py()
        for token_ids in encoded_texts:
            matches = []
            for position, marks, arc_weight in self._transduce(
                classes[token_ids], token_ids == line_end_id
            ):
                start = max(0, position - _QUOTED_TOKENS)
                context = [
                    words[i].as_py()
                    for i in token_ids[start : position + _QUOTED_TOKENS]
                ]
                terms = [
                    term
                    for term in _expand_word_to_terms(context[position - start])
                    if term in self._cues
                ]
                weight = arc_weight * min(
                    sum(self._cues[term] for term in terms), _STRONGEST_WORD
                )
                matches.append(
                    _Match(weight, arc_weight, " ".join(context), terms, marks)
                )
            yield max(len(token_ids) / _PASSAGE_TOKENS, 1.0), matches

    def _classes(self, words: pa.Array) -> np.ndarray:
        """Return each word's token class, stemming only the few that share a prefix with a cue."""
        builtin_indices = pc.index_in(words, pa.array(list(_CLASS_BY_WORD)))
        cues = pa.array(list(self._cues), pa.string())
        candidates = np.flatnonzero(
            pc.is_in(_term_prefixes(words), _term_prefixes(cues))
        )
        is_cue = np.asarray(pc.is_in(_all_terms(words.take(candidates)), cues))
        fallback = np.full(len(words), grammar.WORD)
        fallback[
            candidates[is_cue.reshape(_TERMS_PER_WORD, len(candidates)).any(axis=0)]
        ] = grammar.INSULT
        return np.asarray(
            pc.coalesce(
                pa.array(_CLASS_BY_WORD.values()).take(builtin_indices), fallback
            ),
            np.int8,
        )

    def _transduce(
        self, classes: np.ndarray, is_line_end: np.ndarray
    ) -> Iterator[tuple[int, int, float]]:
        """Yield the cue position, marks and arc weight of each match."""
        cue_positions = np.flatnonzero(
            (classes == grammar.INSULT) | (classes == grammar.VIOLENCE)
        )
        if not len(cue_positions):
            return
        classes = np.append(classes, grammar.END)
        classes[_find_unclosed_quotes(classes, is_line_end)] = grammar.PAUSE
        quote_positions = np.flatnonzero(classes == grammar.QUOTE)
        clause_bounds = np.append(0, np.flatnonzero(classes == grammar.END) + 1)
        position_iter = iter(cue_positions.tolist())
        for clause in np.unique(np.searchsorted(clause_bounds, cue_positions, "right")):
            start, stop = clause_bounds[clause - 1 : clause + 1]
            state = (
                self._arcs[0][grammar.QUOTE][0]
                if quote_positions.searchsorted(start) % 2
                else 0
            )
            for token_class in classes[start:stop].tolist():
                state, output, weight = self._arcs[state][token_class]
                for (match, marks), position in zip(output, position_iter):
                    if match != grammar.HARMLESS:
                        yield position, marks, weight


def _build_cue_patterns(cues: Iterable[str]) -> list[str]:
    """Build regexes that together find every cue in lowercase text, or none if cues are too many."""
    cues = sorted(cues)
    sizes = np.array([len(cue.encode()) for cue in cues])
    if sizes.sum() > _MOST_SEARCHED_BYTES:
        return []

    def cue_to_pattern(cue: str) -> str:
        escaped = re.escape(cue.removesuffix("*")).replace("'", "['’]")
        return escaped if cue.endswith("*") else f"{escaped}(?:[^a-z]|$)"

    groups = (
        "|".join(map(cue_to_pattern, cues[batch]))
        for batch in batch_slices(sizes, _BYTES_PER_SEARCH)
    )
    return [f"(?:^|[^a-z])(?:{group})" for group in groups]


def _find_unclosed_quotes(classes: np.ndarray, is_line_end: np.ndarray) -> np.ndarray:
    """Find quotes left unclosed on their line, so the text after them is not treated as quoted."""
    quote_positions = np.flatnonzero(classes == grammar.QUOTE)
    starts, counts = runs(np.flatnonzero(is_line_end).searchsorted(quote_positions))
    return quote_positions[(starts + counts - 1)[counts % 2 == 1]]


def _tokenize(texts: list[bytes]) -> tuple[pa.Array, list[np.ndarray]]:
    """Return a vocabulary, which may contain duplicates, and each text as indices into it.

    For speed, texts are first split on whitespace and punctuation. Alphabetic chunks are used as
    words directly, and the token regex runs only once per distinct remaining chunk.
    """
    chunks = pc.ascii_split_whitespace(
        pa.array(map(_normalize_text, texts), pa.string())
    )
    encoded = chunks.flatten().dictionary_encode()
    distinct_chunks = np.asarray(encoded.dictionary)
    is_word = np.fromiter(map(str.isalpha, distinct_chunks), bool, len(distinct_chunks))
    plain_words = encoded.dictionary.filter(is_word)
    tokens = list(map(_TOKEN.findall, distinct_chunks[~is_word]))
    regex_words, (regex_word_ids,) = factorize_pieces([chain.from_iterable(tokens)])
    words = pa.concat_arrays([plain_words, pa.array(regex_words, pa.string())])

    counts = np.ones(len(distinct_chunks), np.int64)
    counts[~is_word] = list(map(len, tokens))
    starts = start_offsets(counts)
    is_plain = np.repeat(is_word, counts)
    token_ids = np.empty(len(is_plain), np.int32)
    token_ids[is_plain], token_ids[~is_plain] = (
        np.arange(len(plain_words)),
        len(plain_words) + regex_word_ids,
    )
    chunk_ids_by_text = np.split(
        np.asarray(encoded.indices), np.asarray(chunks.offsets)[1:-1]
    )
    return words, [
        token_ids[concat_ranges(starts[ids], counts[ids])] for ids in chunk_ids_by_text
    ]


def _decode_lowercase(text: bytes) -> str:
    return text.decode(errors="replace").lower()


def _normalize_text(text: bytes) -> str:
    """Lowercase the text and pad punctuation and line endings with spaces."""
    normalized = _decode_lowercase(text)
    for character, replacement in _TEXT_REPLACEMENTS.items():
        normalized = normalized.replace(character, replacement)
    return normalized


def _expand_word_to_terms(word: str) -> list[str]:
    if word in _CLASS_BY_WORD:
        return [word]
    return [
        word,
        *[word[:length] + "*" for length in _STEM_LENGTHS if length <= len(word)],
    ]


def _term_prefixes(terms: pa.Array) -> pa.Array:
    """Return each term's prefix, which is the same for a word and all of its stems."""
    return pc.utf8_slice_codeunits(terms, 0, min(_STEM_LENGTHS))


def _all_terms(words: pa.Array) -> pa.Array:
    """Return the words followed by their stems of each length, using the word itself if too short."""
    lengths = pc.utf8_length(words)

    def build_stems(length: int) -> pa.Array:
        stems = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(words, 0, length), "*", ""
        )
        return pc.if_else(pc.greater_equal(lengths, length), stems, words)

    return pa.concat_arrays([words, *map(build_stems, _STEM_LENGTHS)])


def _sigmoid(log_odds: np.ndarray | float) -> np.ndarray | float:
    return np.exp(-np.logaddexp(0, -log_odds))


def _sample_training_examples(
    documents: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    valid_labels = labels.filter(F.col("toxic").cast("int").isin(0, 1)).groupBy(
        "doc_id"
    )
    valid_labels = valid_labels.agg(F.max(F.col("toxic").cast("int")).alias("toxic"))
    matched_labels = valid_labels.join(
        documents.select("doc_id"), "doc_id", "left_semi"
    )
    sampled_labels = F.broadcast(
        matched_labels.orderBy(F.xxhash64("doc_id")).limit(max_examples)
    )
    texts = (
        documents.select("doc_id", "text")
        .join(sampled_labels, "doc_id")
        .groupBy("text", "toxic")
    )
    return materialize_as_table(texts.agg(F.min("doc_id").alias("doc_id")), "examples")


def _select_candidate_terms(
    examples: DataFrame, toxic_rate: float, min_evidence: float
) -> DataFrame:
    """Return the words and stems associated with toxic texts, with their log-likelihood ratios."""

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in batch_slices(
                np.asarray(pc.binary_length(batch["text"])), BATCH_BYTES
            ):
                yield _count_terms_by_label(
                    *(column[row_slice].to_pylist() for column in batch.columns)
                )

    counts = examples.select(text_bytes().alias("text"), "toxic").mapInArrow(
        count_terms, "term string, clean long, toxic long"
    )
    counts = counts.groupBy("term").agg(
        *(F.sum(label).alias(label) for label in ("clean", "toxic"))
    )
    doc_count = F.col("clean") + F.col("toxic")

    def log_likelihood_term(label: str, base_rate: float) -> Column:
        return F.coalesce(
            F.col(label) * F.log(F.col(label) / doc_count / base_rate), F.lit(0.0)
        )

    evidence = log_likelihood_term("toxic", toxic_rate) + log_likelihood_term(
        "clean", 1 - toxic_rate
    )
    is_associated = F.col("toxic") >= doc_count * (
        toxic_rate + (1 - toxic_rate) * _MIN_ASSOCIATION
    )
    candidates = counts.filter(is_associated).select("term", evidence.alias("evidence"))
    return candidates.filter(F.col("evidence") >= min_evidence)


def _count_terms_by_label(texts: list[bytes], labels: list[int]) -> pa.RecordBatch:
    words, encoded_texts = _tokenize(texts)
    encoded_terms = _all_terms(words).dictionary_encode()
    terms = encoded_terms.dictionary
    term_ids_by_word = (
        np.asarray(encoded_terms.indices).reshape(_TERMS_PER_WORD, len(words)).T.copy()
    )
    counts = np.zeros((2, len(terms)), np.int64)
    for token_ids, label in zip(encoded_texts, labels):
        # Fancy indexing increments a repeated index only once, so this gives document frequencies.
        counts[label][term_ids_by_word[token_ids]] += 1
    return pa.record_batch([terms, *counts], ["term", "clean", "toxic"])


def _encode_matches(model: ToxicityModel) -> Column:
    """Encode each text as its passage count and, per match, the marks and term ids padded with -1."""
    matcher = _Matcher(model)
    term_ids = {term: term_id for term_id, term in enumerate(model.cues)}

    def encode_match(match: _Match) -> list[int]:
        return [
            match.marks,
            *map(term_ids.get, match.terms),
            *[-1] * (_TERMS_PER_WORD - len(match.terms)),
        ]

    def encode_batch(texts: list[bytes]) -> pa.Array:
        result_type = pa.struct(
            {"passages": pa.float64(), "matches": pa.list_(pa.int32())}
        )
        results = matcher.scan(texts)
        return pa.array(
            [
                (n, [*chain.from_iterable(map(encode_match, matches))])
                for n, matches in results
            ],
            result_type,
        )

    return map_texts(encode_batch, "passages double, matches array<int>")


class _LogisticLoss:
    """Logistic loss over labelled texts, computed from the output of ``_encode_matches``."""

    def __init__(self, examples: pa.Table):
        self._toxic = examples["toxic"].to_numpy()
        self._passages = examples["passages"].to_numpy()
        flat_values, sizes = from_lists(examples["matches"])
        matches = flat_values.reshape(-1, 1 + _TERMS_PER_WORD).astype(np.intp)
        self._text = np.repeat(np.arange(len(sizes)), sizes // matches.shape[1])
        self._has_mark = (matches[:, :1] & grammar.MARKS) > 0
        self._match, slot = np.nonzero(matches[:, 1:] >= 0)
        self._term = matches[self._match, slot + 1]

    def slopes(
        self, cues: np.ndarray, log_factors: np.ndarray, score_params: np.ndarray
    ) -> tuple:
        """Return the gradient of the loss with respect to each argument.

        ``score_params`` holds threshold, dilution, peak, log steepness and log repetition.
        """
        text_index = self._text
        num_texts = len(self._toxic)
        threshold, dilution, peak, steepness, repetition = *score_params[:3], *np.exp(
            score_params[3:]
        )
        arc_weight = np.exp(self._has_mark @ log_factors)
        word_weight = np.bincount(self._match, cues[self._term], len(text_index))
        weight = arc_weight * np.minimum(word_weight, _STRONGEST_WORD)
        targeted_weight = (
            np.minimum(weight, arc_weight)
            * self._has_mark[:, grammar.MARKS.index(grammar.AIMED)]
        )
        (worst, is_worst), (worst_targeted, is_worst_targeted) = map(
            self._largest, (weight, targeted_weight)
        )

        length_norm = self._passages**-dilution
        repetition_term = (
            repetition
            * (np.bincount(text_index, weight, num_texts) - worst)
            * length_norm
        )
        density = worst * length_norm + repetition_term
        margin = np.maximum(peak * worst_targeted, density) - threshold
        error = (_sigmoid(steepness * margin) - self._toxic) * steepness
        targeted_error = error * (peak * worst_targeted > density)
        density_error = error - targeted_error

        grad_weight = (density_error * length_norm)[text_index] * np.where(
            is_worst, 1, repetition
        )
        grad_targeted = targeted_error[text_index] * peak * is_worst_targeted
        grad_word = arc_weight * (
            grad_weight * (word_weight < _STRONGEST_WORD)
            + grad_targeted * (word_weight <= 1)
        )
        grad_dilution = -(density_error * density) @ np.log(self._passages)
        grad_peak = targeted_error @ worst_targeted
        grad_repetition = density_error @ repetition_term
        return (
            np.bincount(self._term, grad_word[self._match], len(cues)),
            (grad_weight * weight + grad_targeted * targeted_weight) @ self._has_mark,
            np.array(
                [
                    -error.sum(),
                    grad_dilution,
                    grad_peak,
                    error @ margin,
                    grad_repetition,
                ]
            ),
        )

    def _largest(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the maximum value per text and a mask of the first match that attains it."""
        maxima = np.zeros(len(self._toxic))
        is_first = np.zeros(len(values), bool)
        np.maximum.at(maxima, self._text, values)
        max_indices = np.flatnonzero(values == maxima[self._text])
        is_first[max_indices[runs(self._text[max_indices])[0]]] = True
        return maxima, is_first


def _fit_weights(
    prior: ToxicityModel, prior_std_by_term: Mapping[str, float], examples: pa.Table
) -> ToxicityModel:
    """Fit bounded maximum a posteriori (MAP) weights, with normal priors centred on ``prior``."""
    score_params = (
        prior.threshold,
        prior.dilution,
        prior.peak,
        *np.log([prior.steepness, prior.repetition]),
    )
    means = (
        np.array(list(prior.cues.values())),
        np.log(prior.factors),
        np.array(score_params),
    )
    stds = (
        np.array([prior_std_by_term.get(term, _SPREAD) for term in prior.cues]),
        _SPREAD,
        np.array([_SPREAD, _SPREAD, _PEAK_SPREAD, _SPREAD, _SPREAD]),
    )
    bounds = (
        (0, [1 if term in _CLASS_BY_WORD else _STRONGEST_WORD for term in prior.cues]),
        (np.log(grammar.LEAST_FACTORS), np.log(grammar.MOST_FACTORS)),
        (
            [_LEAST_THRESHOLD, 0, 0, 0, 0],
            [_MOST_THRESHOLD, 1, 1, np.inf, np.log(_MOST_REPETITION)],
        ),
    )
    cues, log_factors, score_params = params = [mean.copy() for mean in means]
    loss = _LogisticLoss(examples)
    optimizer = Adam(params, rate=0.05, steps=_FIT_STEPS)
    for _ in range(_FIT_STEPS):
        prior_grads = (
            (param - mean) / std**2 for param, mean, std in zip(params, means, stds)
        )
        optimizer.step(
            [
                grad + prior_grad
                for grad, prior_grad in zip(loss.slopes(*params), prior_grads)
            ]
        )
        for param, (lower, upper) in zip(params, bounds):
            np.clip(param, lower, upper, out=param)
    param_names = "threshold", "dilution", "peak", "steepness", "repetition"
    return ToxicityModel(
        cues={
            term: weight
            for term, weight in zip(prior.cues, cues.tolist())
            if weight > 0
        },
        factors=tuple(np.exp(log_factors).tolist()),
        **dict(
            zip(
                param_names,
                [*score_params[:3].tolist(), *np.exp(score_params[3:]).tolist()],
            )
        ),
    )
