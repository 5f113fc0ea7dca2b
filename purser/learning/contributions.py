"""Feature contributions to a forest's scores, computed from each row's decision paths."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from purser.learning.forest import Forest
from purser.learning.nodes import (
    NODE_KEY,
    with_feature_arrays,
    route_to_leaves,
    build_node_table,
    with_ancestors,
)
from purser.sources.scratch import stage


def _with_leaf_contributions(nodes: DataFrame, n_features: int) -> DataFrame:
    """Add to each leaf the per-feature sum of probability changes along its root-to-leaf path."""
    parent_renames = {"node_id": "parent_id", "probability": "old"}
    parents = nodes.select(*NODE_KEY, "input_no", "probability").withColumnsRenamed(
        parent_renames
    )
    children = nodes.select(
        *NODE_KEY, F.shiftright("node_id", 1).alias("parent_id"), "probability"
    )
    edges = children.join(parents, ["tree_no", "parent_id"]).select(
        "tree_no",
        F.col("node_id").alias("ancestor_id"),
        "input_no",
        (F.col("probability") - F.col("old")).alias("change"),
    )
    leaves = nodes.where(F.col("input_no").isNull()).select(*NODE_KEY, "depth")
    paths = with_ancestors(leaves).join(edges, ["tree_no", "ancestor_id"])
    sums = (
        F.sum(F.when(F.col("input_no") == i, F.col("change")))
        for i in range(n_features)
    )
    contributions = paths.groupBy(*NODE_KEY).agg(F.array(*sums).alias("credits"))
    return stage(nodes.join(contributions, NODE_KEY, "left"), "credits")


def path_contributions(
    forest: Forest, df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return ``*key_cols, probability, baseline, contributions`` per row. Keys must be unique.

    The baseline is the mean root probability across trees. At each split, the change in probability
    is attributed to the split feature. ``contributions`` holds each feature's mean contribution
    across trees, in layout order. The baseline and contributions sum to the probability.
    """
    n_features = len(forest.layout.inputs)
    nodes = _with_leaf_contributions(
        build_node_table(df.sparkSession, forest), n_features
    )
    baseline = nodes.where(F.col("depth") == 0).agg(F.avg("probability")).first()[0]
    features_df = with_feature_arrays(
        forest.binned(df, key_cols), forest.layout
    ).select("*", "_kept.*")
    votes = route_to_leaves(features_df, nodes, ["probability", "credits"])
    n_trees = F.count("probability")
    means = (
        F.zeroifnull(F.sum(F.col("credits")[i])) / n_trees for i in range(n_features)
    )
    return votes.groupBy(*key_cols).agg(
        F.avg("probability").alias("probability"),
        F.lit(baseline).alias("baseline"),
        F.array(*means).alias("contributions"),
    )
