"""URL filtering with allow and block rules, falling back to boosted trees on lexical features.

Parsing, statistics, training and scoring all run in Spark SQL.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barloom.llm.boosted_trees import Tree, fit_trees, predict_probability
from barloom.llm.frames import unwrap_rows, wrap_rows
from barloom.operators.skew import join_lookup_table
from barloom.session import materialize_as_table

ALLOW, BLOCK = "allow", "block"

_URL_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"
_SUFFIX_KINDS = ("top_level", "domain", "extension")
_SUFFIX_FEATURES = [
    f"{kind}_{name}" for kind in _SUFFIX_KINDS for name in ("share", "block_rate")
]
# Pseudocount that smooths each suffix's block rate towards the rate across all labelled URLs.
_SMOOTHING = 5


class UrlRule(NamedTuple):
    """An allow or block rule for a host and its subdomains, matching ``path`` as a prefix."""

    verdict: str
    host: str
    path: str


@dataclass(frozen=True)
class UrlModel:
    """Boosted trees and the lookup table of statistics used for their suffix features."""

    trees: list[Tree]
    suffixes: DataFrame
    block_rate: float


def apply_rules(pages: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Add the ``host`` and ``path`` of ``url``, the longest matching ``rule`` and its ``verdict``.

    The host runs from the first ``://`` to a ``/``, ``?`` or ``#``, with A-Z lowercased, and the
    path from there to a ``?`` or ``#``. Both are empty if the URL is null or has no ``://``. Ties
    go to the longer host, then to block rules. If no rule matches, rule and verdict are null.
    """
    host, path = F.col("host"), F.col("path")

    def match_rule(rule: UrlRule) -> Column:
        is_match = F.concat(F.lit("."), host).endswith(
            f".{rule.host}"
        ) & path.startswith(rule.path)
        return F.when(is_match, F.lit([rule.host + rule.path, rule.verdict]))

    ranked_rules = sorted(
        rules, key=lambda r: (-len(r.host + r.path), -len(r.host), r.verdict != BLOCK)
    )
    best_match = F.coalesce(
        *map(match_rule, ranked_rules), F.lit(None).cast("array<string>")
    )
    matched = wrap_rows(
        pages, host=_extract_host(), path=_extract_url_part(2)
    ).withColumn("best", best_match)
    return unwrap_rows(
        matched, host=host, path=path, rule=F.col("best")[0], verdict=F.col("best")[1]
    )


def label_by_words(pages: DataFrame, blocked_words: Sequence[str]) -> DataFrame:
    """Add an allow or block ``verdict`` as a weak label for when no labelled URLs are available.

    A URL is blocked if any of the lowercase ``blocked_words`` equals a complete run of letters in
    its host. The verdict is null if the URL is null or has no host.
    """
    has_blocked_word = F.arrays_overlap(
        F.split(_extract_host(), "[^a-z]+"),
        F.lit(list(blocked_words)).cast("array<string>"),
    )
    return pages.withColumn(
        "verdict",
        F.when(has_blocked_word, BLOCK).when(_extract_url_part(1) != "", ALLOW),
    )


def train_url_model(
    pages: DataFrame, max_examples: int = 50_000, **boosting_params: float
) -> UrlModel:
    """Train a model on the rows of ``pages`` whose ``verdict`` is allow or block.

    Suffix statistics cover all rows, including duplicates. The trees are fitted on at most
    ``max_examples`` labelled rows, sampled by hash. Their block rates use two-fold, out-of-fold
    target encoding to avoid label leakage. ``boosting_params`` are passed to ``fit_trees``.
    """
    label = F.when(F.col("verdict") == BLOCK, 1).when(F.col("verdict") == ALLOW, 0)
    urls = pages.select(
        "url", label.alias("label"), (F.xxhash64("url") < 0).alias("half")
    )
    url_count, block_rate = urls.agg(
        F.count("*"), F.coalesce(F.avg("label"), F.lit(0.0))
    ).first()

    def smoothed_rate(labels: Column) -> Column:
        blocked_count = F.coalesce(F.sum(labels), F.lit(0)) + _SMOOTHING * block_rate
        return blocked_count / (F.count(labels) + _SMOOTHING)

    suffixes = urls.withColumn(
        "suffix", F.explode(F.array(*_extract_suffixes().values()))
    )
    suffixes = suffixes.groupBy("suffix").agg(
        (F.count("*") / max(url_count, 1)).alias("share"),
        smoothed_rate(F.col("label")).alias("rate"),
        smoothed_rate(F.when(F.col("half"), F.col("label"))).alias("rate_in_half"),
        smoothed_rate(F.when(~F.col("half"), F.col("label"))).alias("rate_in_rest"),
    )
    suffixes = materialize_as_table(suffixes, "url-suffixes")

    labelled = urls.filter(F.col("label").isNotNull())
    sample = labelled.orderBy(F.xxhash64(F.lit("sample"), "url"), "label").limit(
        max_examples
    )
    out_of_fold_rate = F.when(F.col("half"), F.col("rate_in_rest")).otherwise(
        F.col("rate_in_half")
    )
    examples = _with_features(
        sample, suffixes, F.coalesce(out_of_fold_rate, F.lit(block_rate))
    )
    trees = fit_trees(
        examples, [*lexical_features(), *_SUFFIX_FEATURES], **boosting_params
    )
    return UrlModel(trees, suffixes, block_rate)


def classify_urls(
    pages: DataFrame, model: UrlModel, rules: Sequence[UrlRule] = ()
) -> DataFrame:
    """Run ``apply_rules``, add the model's ``block_score`` and block URLs that score above 0.5.

    A matching rule overrides the model. A null URL is scored as an empty string, and a model
    trained without labels allows everything. Rows are scored independently, including duplicates.
    """
    with_rules = wrap_rows(apply_rules(pages, rules), url=F.col("url"))
    features = _with_features(
        with_rules, model.suffixes, F.coalesce("rate", F.lit(model.block_rate))
    )
    scored = features.select("row", predict_probability(model.trees).alias("score"))
    prediction = F.when(F.col("score") > 0.5, BLOCK).otherwise(ALLOW)
    return unwrap_rows(
        scored,
        verdict=F.coalesce("row.verdict", prediction),
        block_score=F.col("score"),
    )


def lexical_features() -> dict[str, Column]:
    """Return the features derived from ``url`` alone, including its character entropy in bits."""
    url = F.coalesce("url", F.lit(""))
    length = F.greatest(F.length(url), F.lit(1))

    def add_entropy_term(entropy: Column, character: Column) -> Column:
        probability = (F.length(url) - F.length(F.replace(url, character))) / length
        return entropy - F.coalesce(probability * F.log2(probability), F.lit(0.0))

    return {
        "length": F.length(url),
        "host_length": F.length(_extract_url_part(1)),
        "host_depth": F.regexp_count(_extract_url_part(1), F.lit("[^.]+")),
        "host_hyphens": F.regexp_count(_extract_url_part(1), F.lit("-")),
        "path_depth": F.regexp_count(_extract_url_part(2), F.lit("[^/]+")),
        "parameters": F.regexp_count(_extract_url_part(3), F.lit("[^&]+")),
        "digit_ratio": F.regexp_count(url, F.lit("[0-9]")) / length,
        "entropy": F.aggregate(
            F.array_distinct(F.split(url, "")), F.lit(0.0), add_entropy_term
        ),
    }


def _extract_url_part(group: int) -> Column:
    return F.coalesce(F.regexp_extract("url", _URL_PATTERN, group), F.lit(""))


def _extract_host() -> Column:
    return F.translate(
        _extract_url_part(1), string.ascii_uppercase, string.ascii_lowercase
    )


def _extract_suffixes() -> dict[str, Column]:
    """Return hashed join keys for the top-level domain, last two host labels and file extension."""
    filename = F.substring_index(_extract_url_part(2), "/", -1)
    extension = F.when(
        filename.contains("."), F.substring_index(filename, ".", -1)
    ).otherwise("")
    suffixes = (
        F.substring_index(_extract_host(), ".", -1),
        F.substring_index(_extract_host(), ".", -2),
        extension,
    )
    return {
        kind: F.xxhash64(F.lit(kind), suffix)
        for kind, suffix in zip(_SUFFIX_KINDS, suffixes)
    }


def _with_features(
    urls: DataFrame, suffix_stats: DataFrame, block_rate: Column
) -> DataFrame:
    for kind, suffix in _extract_suffixes().items():
        urls = join_lookup_table(
            urls.withColumn("suffix", suffix), suffix_stats, ["suffix"], "url"
        ).select(
            *urls.columns,
            F.coalesce("share", F.lit(0.0)).alias(f"{kind}_share"),
            block_rate.alias(f"{kind}_block_rate"),
        )
    return urls.withColumns(lexical_features())
