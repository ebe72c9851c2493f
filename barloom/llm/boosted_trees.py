"""Gradient-boosted trees for binary classification, trained with aggregations and scored in SQL.

Each tree level needs one gradient histogram per node and feature; only these are collected.
Splits and leaf values follow Chen and Guestrin, "XGBoost: A Scalable Tree Boosting System" (2016).
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field
from itertools import groupby

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from barloom.session import materialize

_L2_REGULARIZATION = 1.0
_ROWS_PER_TASK = 100_000


@dataclass
class Tree:
    """A decision tree rooted at node 1.

    Node ``n`` routes values at or below its threshold to ``2n`` and all others to ``2n + 1``.
    """

    splits: dict[int, tuple[str, float]] = field(default_factory=dict)
    values: dict[int, float] = field(default_factory=dict)

    def sql(self, leaf_expr: Callable[[int], str], node: int = 1) -> str:
        """Build a SQL expression that routes a row to a leaf and evaluates ``leaf_expr`` for it."""
        if node not in self.splits:
            return leaf_expr(node)
        feature, threshold = self.splits[node]
        left = self.sql(leaf_expr, 2 * node)
        right = self.sql(leaf_expr, 2 * node + 1)
        return f"if(`{feature}` <= {threshold!r}D, {left}, {right})"


def predict_probability(trees: Sequence[Tree]) -> Column:
    """Predict the probability of label 1 from the feature columns; 0.5 if there are no trees."""
    terms = (
        tree.sql(lambda leaf, bound_tree=tree: f"{bound_tree.values[leaf]!r}D")
        for tree in trees
    )
    return F.expr(f"1 / (1 + exp(-({' + '.join(terms) or '0D'})))")


def fit_trees(
    examples: DataFrame,
    features: Sequence[str],
    count: int = 8,
    depth: int = 3,
    rate: float = 0.5,
    num_bins: int = 32,
    min_gain: float = 1.0,
) -> list[Tree]:
    """Fit ``count`` trees to minimize logistic loss on ``label``; features must not be null."""
    binned = _bin_features(examples, features, num_bins)
    if not (num_rows := binned.count()):
        return []
    binned = binned.coalesce(1 + num_rows // _ROWS_PER_TASK)
    trees = []
    for _ in range(count):
        tree = Tree()
        scored = binned.withColumn("chance", predict_probability(trees))
        for level in range(depth):
            for node, histogram in groupby(
                _collect_histograms(scored, tree, features), lambda row: row.node
            ):
                _split_node(tree, node, list(histogram), features, rate, min_gain)
            if max(tree.splits, default=0) < 1 << level:
                break
        trees.append(tree)
    return trees


def _bin_features(
    examples: DataFrame, features: Sequence[str], num_bins: int
) -> DataFrame:
    """Bin features by quantile and count identical rows.

    Values are rounded up to their bin edge, so a threshold applies to both raw and binned rows.
    """
    examples = materialize(
        examples.select("label", *(F.col(n).cast("double") for n in features))
    )
    quantiles = [(i + 1) / num_bins for i in range(num_bins)]
    bin_edges = examples.agg(
        *(F.percentile(name, quantiles) for name in features)
    ).first()

    def build_bin_expr(name: str, edges: list[float] | None) -> str:
        cases = (
            f"when `{name}` <= {edge!r}D then {edge!r}D"
            for edge in sorted(set(edges or [0.0]))
        )
        return f"case {' '.join(cases)} else `{name}` end as `{name}`"

    binned = examples.selectExpr("label", *map(build_bin_expr, features, bin_edges))
    return materialize(binned.groupBy(*binned.columns).count())


def _collect_histograms(
    scored: DataFrame, tree: Tree, features: Sequence[str]
) -> list[Row]:
    gradients = scored.selectExpr(
        f"{tree.sql(str)} as node",
        "count * (chance - label) as slope",
        "count * chance * (1 - chance) as curve",
        f"array({', '.join(f'`{name}`' for name in features)}) as cuts",
    ).selectExpr("node", "posexplode(cuts) as (feature, cut)", "slope", "curve")
    histograms = gradients.groupBy("node", "feature", "cut").sum("slope", "curve")
    return sorted(histograms.toDF("node", "feature", "cut", "slope", "curve").collect())


def _split_node(
    tree: Tree,
    node: int,
    histogram: list[Row],
    features: Sequence[str],
    rate: float,
    min_gain: float,
) -> None:
    """Set a leaf's value from its histograms and split it if the gain is at least ``min_gain``."""
    totals = [
        sum(row[stat] for row in histogram if not row.feature)
        for stat in ("slope", "curve")
    ]
    tree.values[node] = rate * _newton_step(*totals)
    gain, row, child_sums = max(
        _candidate_splits(histogram, totals), key=lambda split: round(split[0], 6)
    )
    if gain >= min_gain:
        tree.splits[node] = features[row.feature], row.cut
        for child, sums in enumerate(child_sums, 2 * node):
            tree.values[child] = rate * _newton_step(*sums)


def _candidate_splits(histogram: list[Row], totals: list[float]) -> Iterator[tuple]:
    for _, feature_bins in groupby(histogram, lambda row: row.feature):
        gradient = hessian = 0.0
        for row in feature_bins:
            gradient = gradient + row.slope
            hessian = hessian + row.curve
            child_sums = (gradient, hessian), (
                totals[0] - gradient,
                totals[1] - hessian,
            )
            yield sum(_leaf_score(*sums) for sums in child_sums) - _leaf_score(
                *totals
            ), row, child_sums


def _newton_step(gradient: float, hessian: float) -> float:
    return -gradient / (hessian + _L2_REGULARIZATION)


def _leaf_score(gradient: float, hessian: float) -> float:
    return gradient * gradient / (hessian + _L2_REGULARIZATION) / 2
