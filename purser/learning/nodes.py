"""Flatten a forest into a node table and score rows against it using only joins.

Node 1 is the root, and node n has left child 2n and right child 2n + 1. A node splits on the
feature at ``input_no``, using its value or, if the node has a ``category``, a 0/1 indicator for
that category. A row goes left if the value is at most ``threshold`` or is in ``left_values``.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from purser.functions.flags import flag
from purser.learning.forest import Forest
from purser.operators.encode import VectorLayout
from purser.operators.joins import choose_join_strategy
from purser.sources.scratch import scratch_path, stage

# Together these columns fit in 64 bits, so Spark can pack them into a single join key.
NODE_KEY = ["tree_no", "node_id"]

_NODES_SCHEMA = """
    tree_no int, node_id int, depth int, input_no int, category bigint, threshold double,
    left_values array<double>, gain double, probability double
"""

# The subset of MLlib's saved model schema that this module reads.
_SAVED_NODES_SCHEMA = """
    treeID int,
    nodeData struct<
        id int, impurityStats array<double>, gain double, leftChild int, rightChild int,
        split struct<featureIndex int, leftCategoriesOrThreshold array<double>, numCategories int>
    >
"""


def _flatten_trees(saved_df: DataFrame, layout: VectorLayout) -> DataFrame:
    schema = StructType.fromDDL(_NODES_SCHEMA)
    arrow_schema = to_arrow_schema(schema)
    features = [(slots, name in layout.one_hot) for name, slots in layout.slots.items()]

    # Nested so that it is pickled by value and executors do not need to import this package.
    def flatten(tree: pa.Table) -> pa.Table:
        nodes_by_id = {node["id"]: node for node in tree.to_pylist()}

        def parse_split(node: dict) -> dict:
            slot = node["featureIndex"]
            values = node["leftCategoriesOrThreshold"]
            input_no = next(n for n, (slots, _) in enumerate(features) if slot in slots)
            slots, is_one_hot = features[input_no]
            condition = (
                {"threshold": values[0]}
                if node["numCategories"] < 0
                else {"left_values": values}
            )
            category = slot - slots.start if is_one_hot else None
            return {"input_no": input_no, "category": category, **condition}

        def visit(node: dict, node_id: int):
            counts = node["impurityStats"]
            depth = node_id.bit_length() - 1
            probability = counts[1] / sum(counts) if sum(counts) else None
            row = {
                **node,
                "node_id": node_id,
                "depth": depth,
                "probability": probability,
            }
            if node["leftChild"] < 0:
                yield {**row, "gain": None}
                return
            yield {**row, **parse_split(node)}
            yield from visit(nodes_by_id[node["leftChild"]], 2 * node_id)
            yield from visit(nodes_by_id[node["rightChild"]], 2 * node_id + 1)

        return pa.Table.from_pylist(list(visit(nodes_by_id[0], 1)), arrow_schema)

    return saved_df.groupBy("tree_no").applyInArrow(flatten, schema)


def build_node_table(spark: SparkSession, forest: Forest) -> DataFrame:
    """Return one row per node, with the positive rate of its bootstrap rows as ``probability``.

    ``input_no`` is null for leaves, and ``category`` holds the category index.
    """
    model_path = scratch_path(spark, "trees")
    forest.model.write().session(spark).save(model_path)
    saved_df = spark.read.schema(_SAVED_NODES_SCHEMA).parquet(f"{model_path}/data")
    flat_df = saved_df.select(
        F.col("treeID").alias("tree_no"), "nodeData.*", "nodeData.split.*"
    )
    return stage(_flatten_trees(flat_df.drop("split"), forest.layout), "nodes")


def with_feature_arrays(binned_df: DataFrame, layout: VectorLayout) -> DataFrame:
    """Pack binned features into arrays for ``route_to_leaves``, in ``build_node_table`` order."""
    features = F.array(*layout.columns).cast("array<double>")
    return binned_df.withColumns({"numbers": features, "categories": features}).drop(
        *layout.columns
    )


def with_ancestors(nodes_df: DataFrame) -> DataFrame:
    """Explode each node into one row per ``ancestor_id``, from the node itself to the root."""
    exploded_df = nodes_df.withColumn(
        "_levels", F.explode(F.sequence(F.lit(0), "depth"))
    )
    ancestor_id = F.call_function("shiftright", F.col("node_id"), F.col("_levels"))
    return exploded_df.withColumn("ancestor_id", ancestor_id).drop("_levels")


def route_to_leaves(
    df: DataFrame, nodes_df: DataFrame, leaf_columns: Sequence[str]
) -> DataFrame:
    """Route rows through every tree, indexing ``numbers`` and ``categories`` by ``input_no``.

    Returns one row per input row and tree, with ``tree_no`` and the leaf's ``node_id`` and
    ``leaf_columns``. Each tree level takes one join, and all joins run in a single stage.
    """
    max_tree_no, max_depth = nodes_df.agg(F.max("tree_no"), F.max("depth")).first()
    split_cols = ["input_no", "category", "threshold", "left_values"]
    input_no = F.col("input_no")
    splits_df = nodes_df.where(input_no.isNotNull()).select(*NODE_KEY, *split_cols)
    leaves_df = nodes_df.where(input_no.isNull()).select(*NODE_KEY, *leaf_columns)
    splits_df, leaves_df = (
        table.hint(choose_join_strategy(table)) for table in (splits_df, leaves_df)
    )

    is_category = (
        F.get("categories", input_no).eqNullSafe(F.col("category")).cast("double")
    )
    value = F.when(F.col("category").isNull(), F.get("numbers", input_no)).otherwise(
        is_category
    )
    goes_left = F.coalesce(
        value <= F.col("threshold"), F.array_contains("left_values", value)
    )
    node_id = F.col("node_id")
    child_id = F.when(input_no.isNull(), node_id).otherwise(
        2 * node_id + flag(~goes_left)
    )
    tree_ids = F.sequence(F.lit(0), F.lit(max_tree_no))
    routed_df = df.withColumn("tree_no", F.explode(tree_ids)).withColumn(
        "node_id", F.lit(1)
    )
    for _ in range(max_depth):
        routed_df = (
            routed_df.join(splits_df, NODE_KEY, "left")
            .withColumn("node_id", child_id)
            .drop(*split_cols)
        )
    return routed_df.drop("numbers", "categories").join(leaves_df, NODE_KEY, "left")
