"""Export a forest as an auditable rules table that any SQL engine can use for scoring."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from purser.learning.forest import Forest, tally
from purser.learning.nodes import (
    NODE_KEY,
    with_feature_arrays,
    route_to_leaves,
    build_node_table,
    with_ancestors,
)
from purser.operators.encode import VectorLayout
from purser.sources.tables import create_literal_table, union_all


def _count_rows_per_node(
    forest: Forest, nodes_df: DataFrame, df: DataFrame, label: str
) -> DataFrame:
    """Count the total and positive rows that pass through each node."""
    features_df = with_feature_arrays(
        tally(df, forest.layout, forest.binning, [label]), forest.layout
    )
    counts_df = features_df.withColumn(
        "n_positive", F.col("n_rows") * F.col(label)
    ).drop(label)
    sums = [F.sum(name).alias(name) for name in ("n_rows", "n_positive")]
    leaf_counts_df = (
        route_to_leaves(counts_df, nodes_df, ["depth"])
        .groupBy(*NODE_KEY, "depth")
        .agg(*sums)
    )
    ancestors_df = with_ancestors(leaf_counts_df).withColumn(
        "node_id", F.col("ancestor_id")
    )
    return ancestors_df.groupBy(*NODE_KEY).agg(*sums)


def _build_category_lookup(nodes_df: DataFrame, layout: VectorLayout) -> DataFrame:
    """Build a ``feature, category, name`` lookup table from category index to category name."""
    empty_df = create_literal_table(
        nodes_df.sparkSession, [], "feature string, category bigint, name string"
    )
    lookup_dfs = (
        index.table.select(F.lit(feature), "category_index", "category").toDF(
            *empty_df.columns
        )
        for feature, index in layout.one_hot.items()
    )
    return union_all([empty_df, *lookup_dfs])


def extract_forest_rules(forest: Forest, df: DataFrame, label: str) -> DataFrame:
    """Return one row per tree node, with the number of rows in ``df`` that reach it.

    Node n routes a row to node 2n if its split condition holds, otherwise to node 2n + 1. The
    split uses the column named by ``feature``, or a 0/1 indicator of whether it equals
    ``category``. The condition holds if that value is at most ``threshold`` (in the column's
    original units) or is in ``left_values``. Leaves have no feature. A row's score is the mean
    ``probability`` of the leaves it reaches.
    """
    spark = df.sparkSession
    nodes_df = build_node_table(spark, forest)
    feature_rows = (
        (input_no, name, forest.binning.edges.get(name))
        for input_no, name in enumerate(forest.layout.inputs)
    )
    features_df = create_literal_table(
        spark, feature_rows, "input_no int, feature string, edges array<double>"
    )
    bin_upper_edge = F.get("edges", F.floor("threshold").cast("int"))
    return (
        nodes_df.join(features_df, "input_no", "left")
        .join(
            _build_category_lookup(nodes_df, forest.layout),
            ["feature", "category"],
            "left",
        )
        .join(_count_rows_per_node(forest, nodes_df, df, label), NODE_KEY, "left")
        .select(
            *NODE_KEY,
            "depth",
            "feature",
            F.col("name").alias("category"),
            F.coalesce(bin_upper_edge, "threshold").alias("threshold"),
            "left_values",
            "gain",
            "probability",
            F.zeroifnull("n_rows").alias("n_rows"),
            F.zeroifnull("n_positive").alias("n_positive"),
        )
    )


def score_by_rules(df: DataFrame, rules_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return ``*key, probability`` using the ``extract_forest_rules`` table, without the model."""
    split_features_df = (
        rules_df.dropna(subset="feature")
        .select("feature", F.isnotnull("category"))
        .distinct()
    )
    is_categorical = dict(sorted(split_features_df.collect()))
    position = F.array_position(
        F.lit(list(is_categorical)).cast("array<string>"), F.col("feature")
    )
    nodes_df = rules_df.withColumn("input_no", (position - 1).cast("int"))
    numbers = F.array(
        *(F.lit(None) if is_cat else name for name, is_cat in is_categorical.items())
    )
    categories = F.array(
        *(name if is_cat else F.lit(None) for name, is_cat in is_categorical.items())
    )
    features_df = df.select(
        *key,
        numbers.cast("array<double>").alias("numbers"),
        categories.cast("array<string>").alias("categories"),
    )
    votes_df = route_to_leaves(features_df, nodes_df, ["probability"])
    return votes_df.groupBy(*key).agg(F.avg("probability").alias("probability"))
