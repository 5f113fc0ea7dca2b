"""Tests for random forests trained on aggregated counts of identical rows. All data is synthetic."""

import math
import random
from dataclasses import replace
from itertools import product
from statistics import fmean, pvariance

import numpy as np
import pyarrow as pa
import pytest

from purser.learning import counted, forest, histograms
from purser.learning.forest import (
    ForestConfig,
    grow,
    fit_from_counts,
    build_training_set,
    with_probability,
)
from purser.operators.encode import VectorLayout, fit_vocabularies
from purser.sources.scratch import stage
from purser.sources.tables import create_literal_table

# Disable row-level training so a small table takes the same code path as one with millions of rows.
COUNTED_FOREST_SETTING = ForestConfig(max_single_rows=0)


@pytest.fixture(scope="module")
def widgets(spark):
    """Return aggregated counts representing about 20,000 rows, and their feature vector layout."""
    rng, rows = random.Random(1), []
    for colour, length, grade, noise in product("rgb", range(10), range(4), range(2)):
        odds = math.exp(2 * (colour == "r") + 2 * (grade % 2) + length / 2 - 4)
        n_rows = rng.randrange(1, 170)
        n_positive = sum(rng.random() * (1 + odds) > 1 for _ in range(n_rows))
        features = colour, length, grade, noise
        rows += [(*features, 1, n_positive), (*features, 0, n_rows - n_positive)]
    schema = (
        "colour string, length int, grade int, noise int, good int, n_sampled bigint"
    )
    counts_df = create_literal_table(spark, rows, schema)
    layout = VectorLayout(
        counts_df.columns[:4], fit_vocabularies(counts_df, ["colour"]), {"grade": 4}
    )
    return stage(layout.indexed(counts_df), "widgets"), layout


def trees(model) -> list[str]:
    return model.toDebugString.splitlines()[1:]


def predict_probabilities(model, counts_df, layout) -> list[float]:
    return [
        row.probability
        for row in with_probability(model, layout.assemble(counts_df)).collect()
    ]


@pytest.mark.parametrize("impurity", ["gini", "entropy"])
def test_fit_from_counts_matches_mllib_row_level_training(widgets, impurity):
    counts_df, layout = widgets
    config = ForestConfig(impurity=impurity, num_trees=100)
    (model,) = fit_from_counts(counts_df, layout, "good", [config])
    mllib_model = grow(build_training_set(counts_df, layout, "good"), layout, config)
    pairs = zip(
        predict_probabilities(model, *widgets),
        predict_probabilities(mllib_model, *widgets),
    )
    assert fmean(abs(actual - expected) for actual, expected in pairs) < 0.025
    importances = mllib_model.featureImportances.toArray()
    assert model.featureImportances.toArray() == pytest.approx(importances, abs=0.05)
    param_maps = [
        {p.name: value for p, value in m.extractParamMap().items()}
        for m in (model, mllib_model)
    ]
    assert param_maps[0] == param_maps[1]


def test_predictions_are_independent_of_blocks_per_task(widgets, monkeypatch):
    counts_df, layout = widgets
    monkeypatch.setattr(counted, "_ROWS_PER_BLOCK", 200)

    def fit_and_predict(blocks_per_task: int) -> list[float]:
        monkeypatch.setattr(counted, "_BLOCKS_PER_TASK", blocks_per_task)
        (model,) = fit_from_counts(
            counts_df, layout, "good", [ForestConfig(max_depth=3)]
        )
        return predict_probabilities(model, *widgets)

    assert fit_and_predict(1) == fit_and_predict(10)


def test_training_pass_reuses_bootstrap_samples_and_emits_one_histogram_per_tree(
    monkeypatch,
):
    n_rows = 10**6
    seeds = [(1, tree_index) for tree_index in range(40)]

    def pack_block(block_id: int) -> list[pa.RecordBatch]:
        data = {
            "x": [0, 1],
            "_label": [0, 1],
            "_count": [n_rows] * 2,
            "_block": [block_id] * 2,
        }
        return list(
            histograms.pack([pa.record_batch(data)], [("x", 2, None, None)], 2, seeds)
        )

    blocks = (
        pa.Table.from_batches(pack_block(0) + pack_block(1))
        .combine_chunks()
        .to_batches()
    )
    roots = [
        counted._Tree(seed, "gini", n, 1).open_nodes(1, 1, 2)
        for n, seed in enumerate(seeds)
    ]
    monkeypatch.setattr(
        np.random, "default_rng", lambda *_: pytest.fail("rows were drawn again")
    )
    rows = pa.Table.from_batches(
        histograms.build_label_histograms(blocks, roots, 2)
    ).to_pylist()
    assert [row["tree"] for row in rows] == list(range(40))
    assert len({row["sums"] for row in rows}) == 40
    assert all(
        np.frombuffer(row["sums"]) == pytest.approx([2 * n_rows] * 2, 0.01)
        for row in rows
    )


def test_bootstrap_samples_identical_rows_independently_at_large_counts(
    spark, tmp_path
):
    n_rows = 10**10
    counts_df = create_literal_table(
        spark, [(0, 0, n_rows), (4, 1, n_rows)], "x int, y int, n_sampled bigint"
    )
    (model,) = fit_from_counts(
        counts_df, VectorLayout(["x"]), "y", [ForestConfig(num_trees=200)]
    )
    model.save(f"{tmp_path}/model")
    nodes = spark.read.parquet(f"{tmp_path}/model/data").select("nodeData.*").collect()
    assert {
        node.split.leftCategoriesOrThreshold[0] for node in nodes if node.id == 0
    } == {2}
    sample_counts = [node.rawCount for node in nodes if node.id > 0]
    assert fmean(sample_counts) == pytest.approx(n_rows, rel=1e-5)
    assert pvariance(sample_counts) == pytest.approx(n_rows, rel=0.25)


def test_feature_with_more_values_than_bins_is_split_between_quantiles(spark):
    counts_df = spark.range(1, 101).selectExpr(
        "id AS x", "int(id > 62) AS y", "1000L AS n_sampled"
    )
    layout = VectorLayout(["x"])
    (model,) = fit_from_counts(counts_df, layout, "y", [ForestConfig(max_bins=4)])
    assert predict_probabilities(model, counts_df, layout) == [0] * 62 + [1] * 38
