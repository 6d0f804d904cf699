"""A random forest trained with DataFrame aggregations and evaluated as a single column expression.

All trees are trained together, one level per query. Each query counts labels by tree, node, feature and
value, selects each node's best split from cumulative sums, and returns one row per node.
"""

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# CDF of Poisson(1), used to draw the number of times a row appears in a bootstrap sample.
_BOOTSTRAP_QUANTILES = (0.3679, 0.7358, 0.9197, 0.9810, 0.9963)


@dataclass
class DecisionTree:
    """A binary tree rooted at node 1, where node ``n`` has children ``2n`` (value <= threshold) and ``2n + 1``."""

    cuts: dict[int, tuple[str, float]] = field(default_factory=dict)
    shares: dict[int, float] = field(default_factory=dict)

    def as_sql(self, leaf_sql: Callable[[int], str], node: int = 1) -> str:
        """Compile the tree to a nested SQL ``IF`` expression, rendering each leaf with ``leaf_sql``."""
        if node not in self.cuts:
            return leaf_sql(node)
        feature, threshold = self.cuts[node]
        return f"IF(`{feature}` <= {threshold!r}D, {self.as_sql(leaf_sql, 2 * node)}, {self.as_sql(leaf_sql, 2 * node + 1)})"


@dataclass(frozen=True)
class RandomForest:
    """An ensemble of decision trees over numeric feature columns referenced by name."""

    trees: list[DecisionTree]

    def probability(self) -> Column:
        """Return the positive rate of the row's leaf averaged over all trees; a tree with no examples gives 0.5."""
        votes = [
            F.expr(
                tree.as_sql(lambda node, tree=tree: f"{tree.shares.get(node, 0.5)!r}D")
            )
            for tree in self.trees
        ]
        return sum(votes) / len(votes)


def _build_histograms(
    examples: DataFrame,
    features: list[str],
    forest: RandomForest,
    depth: int,
    seed: int,
) -> DataFrame:
    """Compute bootstrap-weighted counts per value for the sampled features of each node at ``depth``."""
    nodes = F.array(*(F.expr(tree.as_sql(str)) for tree in forest.trees))
    values = F.array(*(F.col(name).cast("double") for name in features))
    assignments = examples.select(
        "example",
        "label",
        values.alias("values"),
        F.posexplode(nodes).alias("tree", "node"),
    )
    uniform_draw = (
        F.pmod(F.xxhash64(F.lit(seed), "example", "tree"), F.lit(10_000)) / 10_000
    )
    sample_weight = sum(
        (uniform_draw >= quantile).cast("long") for quantile in _BOOTSTRAP_QUANTILES
    )
    sampled = assignments.withColumn("draws", sample_weight).filter(
        (F.col("draws") > 0) & (F.col("node") >= 2**depth)
    )
    feature_rows = sampled.select(
        "tree",
        "node",
        "label",
        "draws",
        F.posexplode("values").alias("feature", "value"),
    )
    is_candidate = (
        F.pmod(F.xxhash64(F.lit(seed), "tree", "node", "feature"), F.lit(len(features)))
        < 2 * len(features) ** 0.5
    )
    return (
        feature_rows.filter(is_candidate)
        .groupBy("tree", "node", "feature", "value")
        .agg(
            F.sum("draws").alias("rows"),
            F.sum(F.col("draws") * F.col("label")).alias("positives"),
        )
    )


def _find_best_splits(histograms: DataFrame) -> DataFrame:
    """Find the split that most reduces Gini impurity at each node, breaking ties by feature index, then threshold."""
    by_feature = Window.partitionBy("tree", "node", "feature")
    cumulative = by_feature.orderBy("value")
    rows = F.sum("rows").over(by_feature)
    positives = F.sum("positives").over(by_feature)
    left_rows = F.sum("rows").over(cumulative)
    left_positives = F.sum("positives").over(cumulative)
    left_rate = left_positives / left_rows
    right_rate = F.try_divide(positives - left_positives, rows - left_rows)
    candidate_splits = histograms.repartition("tree", "node").select(
        "tree",
        "node",
        (positives / rows).alias("share"),
        F.coalesce(
            -left_rows / rows * (rows - left_rows) * (left_rate - right_rate) ** 2,
            F.lit(0.0),
        ).alias("change"),
        "feature",
        ((F.col("value") + F.lead("value").over(cumulative)) / 2).alias("cut"),
        left_rate.alias("low"),
        right_rate.alias("high"),
    )
    best_split = F.min(
        F.struct("change", "feature", "cut", "share", "low", "high")
    ).alias("best")
    return (
        candidate_splits.groupBy("tree", "node")
        .agg(best_split)
        .select("tree", "node", "best.*")
    )


def fit_random_forest(
    examples: DataFrame, features: list[str], trees: int, depth: int, seed: int
) -> RandomForest:
    """Fit a random forest on rows with an ``example`` key, a 0/1 ``label`` and feature columns, all non-null.

    Each tree uses a bootstrap sample and each node a random feature subset, both sampled by hashing.
    """
    forest = RandomForest([DecisionTree() for _ in range(trees)])
    for level in range(depth):
        splits = _find_best_splits(
            _build_histograms(examples, features, forest, level, seed)
        ).collect()
        for split in splits:
            tree = forest.trees[split.tree]
            tree.shares[split.node] = split.share
            if split.change < 0:
                tree.cuts[split.node] = features[split.feature], split.cut
                tree.shares |= {
                    2 * split.node: split.low,
                    2 * split.node + 1: split.high,
                }
        if all(split.change == 0 for split in splits):
            break
    return forest
