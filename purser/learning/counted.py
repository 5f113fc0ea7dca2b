"""Random forest training on distinct rows and their counts, without expanding the duplicates.

Each tree samples every row Poisson(1) times, so n identical rows are sampled Poisson(n) times in
total. One draw per distinct row therefore gives the same bootstrap as one per row, and the cost
scales with the number of distinct rows. MLlib's ``weightCol`` is not equivalent: it includes or
excludes all n rows together.

Trees grow level by level. Bootstrap weights are drawn once and cached with the rows. Each task
builds label histograms for its blocks of rows, the histograms are shuffled by tree, and only the
best splits are collected. A forest can be evaluated directly and is converted to a standard MLlib
model on demand.
"""

from __future__ import annotations

import json
import math
from collections import deque
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from purser.learning.histograms import (
    BLOCKS_SCHEMA,
    HISTOGRAMS_SCHEMA,
    SCORES_SCHEMA,
    SPLITS_SCHEMA,
    find_best_splits,
    build_label_histograms,
    count_scores,
    impurity,
    pack,
)
from purser.operators.encode import VectorLayout
from purser.operators.ordering import running_totals
from purser.operators.quantiles import unpivot_numeric_columns
from purser.sources.files import write_bytes
from purser.sources.scratch import scratch_path, scratch_scope

# Fixed rather than derived from the cluster size, because the random draws depend on the blocks.
_ROWS_PER_BLOCK = 50_000
_BINS_PER_BLOCK = 20_000_000

# Task startup costs about as much as building the histograms for one block.
_BLOCKS_PER_TASK = 3

# A level takes multiple passes if its histogram for a single tree would exceed this size.
_CELLS_PER_PASS = 2_000_000

_SAVED_TREES_SCHEMA = "treeID int, metadata string, weights double"
_SAVED_NODES_SCHEMA = """
    treeID int,
    nodeData struct<
        id int, prediction double, impurity double, impurityStats array<double>, rawCount bigint,
        gain double, leftChild int, rightChild int,
        split struct<featureIndex int, leftCategoriesOrThreshold array<double>, numCategories int>
    >
"""


class _FeatureSlot(NamedTuple):
    """A feature vector slot: one-hot for a ``category``, numeric with thresholds, or nominal."""

    column: str
    n_bins: int
    category: int | None = None
    thresholds: Sequence[float] | None = None


@dataclass
class _Node:
    depth: int
    counts: Sequence[float] = (0.0, 0.0)
    slot: int = 0
    left_bins: Sequence[int] = ()
    gain: float = 0.0
    children: Sequence[int] = ()

    @property
    def prediction(self) -> float:
        return float(self.counts[1] > self.counts[0])


class _Tree:
    """A tree being trained. Nodes are split breadth-first, so no level depends on ``max_depth``."""

    def __init__(
        self, seed: tuple[int, int], criterion: str, sample: int, max_depth: int
    ) -> None:
        self._sample = sample
        self._measure = criterion
        self._max_depth = max_depth
        self._random = np.random.default_rng([*seed, 0])
        self._nodes = [_Node(0)]
        self.waiting = deque([0])

    def routes(self, n_bins: int) -> dict:
        """Build the routing table for executors: each node's split slot and its child per bin."""
        split_slots = np.array([node.slot for node in self._nodes])
        child_pairs = [
            node.children or (node_id, node_id)
            for node_id, node in enumerate(self._nodes)
        ]
        left, right = np.array(child_pairs, np.min_scalar_type(len(child_pairs))).T
        node_ids = np.repeat(
            np.arange(len(child_pairs)), [len(node.left_bins) for node in self._nodes]
        )
        children = np.repeat(right[:, None], n_bins, axis=1)
        children[node_ids, [b for node in self._nodes for b in node.left_bins]] = left[
            node_ids
        ]
        return {
            "depth": self._nodes[-1].depth,
            "tested": split_slots,
            "children": children,
        }

    def open_nodes(self, n_slots: int, n_candidates: int, n_bins: int) -> dict:
        """Dequeue the next nodes and return them with sampled candidate slots and routing data."""
        n_open = min(
            len(self.waiting), max(_CELLS_PER_PASS // (2 * n_bins * n_candidates), 1)
        )
        node_ids = [self.waiting.popleft() for _ in range(n_open)]
        return self.routes(n_bins) | {
            "sample": self._sample,
            "impurity": self._measure,
            "open": node_ids,
            "depth": self._nodes[node_ids[-1]].depth,
            "candidates": self._random.random((n_open, n_slots)).argsort()[
                :, :n_candidates
            ],
        }

    def split(self, best_split: dict) -> None:
        node = self._nodes[best_split["node"]]
        node.counts = [
            left + right for left, right in zip(best_split["left"], best_split["right"])
        ]
        if best_split["gain"] <= 0:
            return
        node.slot, node.left_bins, node.gain = (
            best_split["slot"],
            best_split["left_bins"],
            best_split["gain"],
        )
        node.children = len(self._nodes), len(self._nodes) + 1
        for child, counts in zip(
            node.children, (best_split["left"], best_split["right"])
        ):
            self._nodes.append(_Node(node.depth + 1, counts))
            if node.depth + 1 < self._max_depth and all(counts):
                self.waiting.append(child)

    def pruned(self, max_depth: int, number: int = 0) -> list[tuple[_Node, int]]:
        """Return the nodes up to ``max_depth`` in preorder, each with its left subtree size.

        As in MLlib, sibling leaves that predict the same label are merged.
        """
        node = self._nodes[number]
        if not node.children or node.depth == max_depth:
            return [(node, 0)]
        left, right = (self.pruned(max_depth, child) for child in node.children)
        if (
            len(left) == len(right) == 1
            and left[0][0].prediction == right[0][0].prediction
        ):
            return [(node, 0)]
        return [(node, len(left)), *left, *right]

    def votes(self, max_depth: int) -> np.ndarray:
        """Return the ``pruned`` tree's class probabilities, indexed by a row's unpruned leaf."""
        internal_nodes = {id(node) for node, n_left in self.pruned(max_depth) if n_left}
        counts = [node.counts for node in self._nodes]
        for node_id, node in enumerate(self._nodes):
            if id(node) not in internal_nodes:
                for child in node.children:
                    counts[child] = counts[node_id]
        label_counts = np.array(counts)
        return label_counts / np.maximum(label_counts.sum(axis=1, keepdims=True), 1)


def _find_split_thresholds(
    counts_df: DataFrame, columns: list[str], max_bins: int
) -> dict[str, list[float]]:
    """Return each numeric column's candidate split thresholds: the midpoints between its values.

    At most ``max_bins`` distinct values are used per column. If there are more, quantiles are
    selected first, followed by the most frequent values.
    """
    if not columns:
        return {}
    long_df = unpivot_numeric_columns(counts_df, columns, ["_count"]).withColumnRenamed(
        "column_name", "name"
    )
    value_counts = long_df.groupBy("name", "value").agg(F.sum("_count").alias("n"))
    rank = F.row_number().over(Window.partitionBy("name").orderBy(F.desc("n"), "value"))
    ranked = value_counts.withColumn("place", rank).where(
        F.col("place") <= max_bins + 1
    )
    candidates = sorted(ranked.collect(), key=lambda row: row.place)
    if high_cardinality_cols := [
        row.name for row in candidates if row.place > max_bins
    ]:
        totals = running_totals(
            value_counts.where(F.col("name").isin(high_cardinality_cols)),
            ["name"],
            "value",
            ["n"],
        )
        start_bin, end_bin = (
            F.floor(cumulative_count * max_bins / F.col("n_total"))
            for cumulative_count in (F.col("n_so_far") - F.col("n"), F.col("n_so_far"))
        )
        candidates = totals.where(start_bin < end_bin).collect() + candidates

    def compute_midpoints(name: str) -> list[float]:
        values = list(
            dict.fromkeys(row.value for row in candidates if row.name == name)
        )[:max_bins]
        pairs = pairwise(sorted(values))
        return [
            mid if (mid := low / 2 + high / 2) < high else low for low, high in pairs
        ]

    return {name: compute_midpoints(name) for name in columns}


def _build_feature_slots(
    counts_df: DataFrame, layout: VectorLayout, max_bins: int
) -> list[_FeatureSlot]:
    numeric_cols = [
        c for c in layout.inputs if c not in layout.one_hot and c not in layout.nominal
    ]
    thresholds = _find_split_thresholds(counts_df, numeric_cols, max_bins)
    slots = []
    for (name, indices), column in zip(layout.slots.items(), layout.columns):
        if name in layout.one_hot:
            slots += [
                _FeatureSlot(column, 2, category) for category in range(len(indices))
            ]
        elif name in layout.nominal:
            slots.append(_FeatureSlot(column, layout.nominal[name]))
        else:
            slots.append(
                _FeatureSlot(
                    column, len(thresholds[name]) + 1, thresholds=thresholds[name]
                )
            )
    return slots


def _split_next_nodes(
    blocks: DataFrame,
    n_tasks: int,
    trees: Sequence[_Tree],
    slots: Sequence[_FeatureSlot],
    feature_fraction: float,
) -> None:
    n_bins = max(slot.n_bins for slot in slots)
    is_nominal = np.array([slot.thresholds is None for slot in slots])
    frontiers = [
        tree.open_nodes(len(slots), math.ceil(feature_fraction * len(slots)), n_bins)
        for tree in trees
    ]
    splits = (
        blocks.mapInArrow(
            lambda batches: build_label_histograms(batches, frontiers, n_bins),
            HISTOGRAMS_SCHEMA,
        )
        .repartition(min(n_tasks, len(trees)), "tree")
        .groupBy("tree")
        .applyInArrow(
            lambda table: find_best_splits(table, frontiers, n_bins, is_nominal),
            SPLITS_SCHEMA,
        )
    )
    for best_split in sorted(splits.toArrow().to_pylist(), key=lambda row: row["node"]):
        trees[best_split["tree"]].split(best_split)


def _serialize_nodes(
    nodes: Sequence[tuple[_Node, int]], slots: Sequence[_FeatureSlot], criterion: str
) -> list[tuple]:
    impurities = impurity(
        np.array([node.counts for node, _ in nodes]).T, criterion
    ).tolist()

    def serialize_node(number: int, node: _Node, n_left: int) -> tuple:
        node_fields = (
            number,
            node.prediction,
            impurities[number],
            node.counts,
            int(sum(node.counts)),
        )
        if not n_left:
            return *node_fields, -1.0, -1, -1, (-1, [], -1)
        slot = slots[node.slot]
        if slot.thresholds is None:
            split_fields = sorted(map(float, node.left_bins)), slot.n_bins
        else:
            split_fields = [slot.thresholds[node.left_bins[-1]]], -1
        return (
            *node_fields,
            node.gain,
            number + 1,
            number + 1 + n_left,
            (node.slot, *split_fields),
        )

    return [serialize_node(node_id, *entry) for node_id, entry in enumerate(nodes)]


@scratch_scope()
def _to_mllib_model(
    spark: SparkSession,
    forest: RandomForestClassifier,
    trees: Sequence[_Tree],
    slots: Sequence[_FeatureSlot],
) -> RandomForestClassificationModel:
    """Convert via a scratch directory, since MLlib only accepts external trees as a saved model."""
    model_dir = scratch_path(spark, "forest")
    criterion = forest.getImpurity().lower()
    params = {param.name: value for param, value in forest.extractParamMap().items()}

    def build_metadata(
        model_type: str, param_names: Sequence[str], **sizes: int
    ) -> str:
        metadata = {
            "class": f"org.apache.spark.ml.classification.{model_type}ClassificationModel",
            "timestamp": 0,
            "sparkVersion": spark.version,
            "uid": forest.uid,
            "paramMap": {name: params[name] for name in param_names},
            "defaultParamMap": {},
        }
        return json.dumps(metadata | sizes)

    def write_parquet(name: str, records: list[tuple], schema: str) -> None:
        fields = to_arrow_schema(StructType.fromDDL(schema))
        sink = pa.BufferOutputStream()
        pq.write_table(
            pa.Table.from_struct_array(pa.array(records, pa.struct(fields))), sink
        )
        write_bytes(
            spark, f"{model_dir}/{name}/part-0.parquet", sink.getvalue().to_pybytes()
        )

    nodes = [
        (tree_id, node)
        for tree_id, tree in enumerate(trees)
        for node in _serialize_nodes(
            tree.pruned(forest.getMaxDepth()), slots, criterion
        )
    ]
    write_parquet("data", nodes, _SAVED_NODES_SCHEMA)
    tree_metadata = build_metadata(
        "DecisionTree", ["impurity", "maxBins", "maxDepth", "seed"]
    )
    write_parquet(
        "treesMetadata",
        [(tree_id, tree_metadata, 1.0) for tree_id in range(len(trees))],
        _SAVED_TREES_SCHEMA,
    )
    sizes = {"numFeatures": len(slots), "numClasses": 2, "numTrees": len(trees)}
    forest_metadata = build_metadata("RandomForest", list(params), **sizes)
    write_bytes(spark, f"{model_dir}/metadata/part-0", forest_metadata.encode())
    return RandomForestClassificationModel.read().session(spark).load(model_dir)


@dataclass(frozen=True, eq=False)
class HistogramForest:
    """A trained forest that delegates public attribute access to its MLlib ``model``.

    The model is loaded lazily because loading it triggers several Spark jobs.
    """

    spark: SparkSession
    estimator: RandomForestClassifier
    grown: Sequence[_Tree]
    slots: Sequence[_FeatureSlot]

    @cached_property
    def model(self) -> RandomForestClassificationModel:
        return _to_mllib_model(self.spark, self.estimator, self.grown, self.slots)

    def __getattr__(self, name: str) -> Any:
        if name.startswith("_") or name == "model":
            raise AttributeError(name)
        return getattr(self.model, name)


def score_histogram_forests(
    rows: DataFrame, label: str, count: str, forests: Mapping[str, HistogramForest]
) -> DataFrame:
    """Score pre-aggregated rows with named forests that were trained together.

    Returns ``forest, label, n_rows, probability``. All forests are scored in a single pass, and
    the probabilities exactly match those of their MLlib models.
    """
    slots = next(iter(forests.values())).slots
    if any(forest.slots != slots for forest in forests.values()):
        raise ValueError("forests that are scored together must have the same bins")
    slot_tuples = list(map(tuple, slots))
    n_bins = max(slot.n_bins for slot in slots)
    trees = dict.fromkeys(tree for forest in forests.values() for tree in forest.grown)
    tree_indices = {tree: i for i, tree in enumerate(trees)}

    def get_tree_votes(forest: HistogramForest) -> list[tuple[int, np.ndarray]]:
        max_depth = forest.estimator.getMaxDepth()
        return [(tree_indices[tree], tree.votes(max_depth)) for tree in forest.grown]

    votes = {name: get_tree_votes(forest) for name, forest in forests.items()}
    routes = [tree.routes(n_bins) for tree in trees]
    input_df = rows.withColumns(
        {"_label": F.col(label).cast("int"), "_count": F.col(count)}
    )
    return input_df.mapInArrow(
        lambda batches: count_scores(batches, votes, routes, slot_tuples, n_bins),
        SCORES_SCHEMA,
    )


@scratch_scope()
def fit_counted(
    rows: DataFrame,
    layout: VectorLayout,
    label: str,
    count: str,
    forests: Sequence[RandomForestClassifier],
) -> list[HistogramForest]:
    """Fit forests on pre-aggregated rows, each representing ``count`` identical rows.

    The forests may differ in depth, impurity, seed and number of trees, but must have the same
    ``maxBins`` and feature subset fraction. They share all passes over the data, and each result
    is identical to fitting that forest alone.
    """
    ((max_bins, feature_fraction),) = {
        (f.getMaxBins(), float(f.getFeatureSubsetStrategy())) for f in forests
    }

    def get_tree_keys(forest: RandomForestClassifier) -> list[tuple]:
        seed = forest.getSeed() % 2**64
        criterion = forest.getImpurity().lower()
        return [((seed, tree_id), criterion) for tree_id in range(forest.getNumTrees())]

    by_depth = sorted(forests, key=RandomForestClassifier.getMaxDepth)
    depths = {
        key: forest.getMaxDepth()
        for forest in by_depth
        for key in get_tree_keys(forest)
    }
    seeds = sorted({seed for seed, _ in depths})
    trees = {
        key: _Tree(*key, seeds.index(key[0]), depths[key]) for key in sorted(depths)
    }

    key_cols = [*layout.columns, "_label"]
    input_df = rows.withColumns({"_label": F.col(label), "_count": F.col(count)})
    counts_df = input_df.where(F.col("_count") > 0).select(*key_cols, "_count")
    # The estimate is only used to size the blocks and is independent of row order and partitioning.
    n_distinct = counts_df.agg(F.approx_count_distinct(F.xxhash64(*key_cols))).first()[
        0
    ]
    if not n_distinct:
        raise ValueError("there are no rows to train on")
    slots = _build_feature_slots(counts_df, layout, max_bins)
    slot_tuples = list(map(tuple, slots))
    n_bins = max(slot.n_bins for slot in slots)
    n_blocks = math.ceil(
        n_distinct / min(_ROWS_PER_BLOCK, _BINS_PER_BLOCK / len(slots))
    )
    blocks = (
        counts_df.repartition(n_blocks, *key_cols)
        .withColumn("_block", F.spark_partition_id())
        .mapInArrow(
            lambda batches: pack(batches, slot_tuples, n_bins, seeds), BLOCKS_SCHEMA
        )
        .persist()
    )
    n_tasks = math.ceil(n_blocks / _BLOCKS_PER_TASK)
    try:
        while active_trees := [tree for tree in trees.values() if tree.waiting]:
            _split_next_nodes(
                blocks.coalesce(n_tasks), n_tasks, active_trees, slots, feature_fraction
            )
    finally:
        blocks.unpersist()
    return [
        HistogramForest(
            rows.sparkSession,
            forest,
            [trees[key] for key in get_tree_keys(forest)],
            slots,
        )
        for forest in forests
    ]
