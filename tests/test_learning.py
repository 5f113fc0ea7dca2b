"""Tests for the learning package, using synthetic data independent of the passenger schema."""

import math
import random
from dataclasses import replace
from statistics import fmean

import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import functions as F
from purser.learning.contributions import path_contributions
from purser.learning.flag_tree import grow_flag_tree
from purser.learning.forest import (
    Forest,
    ForestConfig,
    grow,
    fit_binnings,
    build_sample_filter,
)
from purser.learning.importance import eliminate_inputs, build_permuted_copies
from purser.learning.rules import extract_forest_rules, score_by_rules
from purser.operators.encode import VectorLayout, fit_vocabularies
from purser.operators.split import fold_by_key, split_by_key
from purser.sources.scratch import stage
from purser.sources.tables import create_literal_table
from tests.support import (
    LARGE_DATA_CONF,
    assert_same_rows,
    reference_pr_auc,
    session_settings,
)

COLOURS = ["red", "green", "blue"]


def widgets(spark, n_rows: int, seed: int):
    """Generate rows with a mostly positive label that depends on all features except ``noise``."""
    rng = random.Random(seed)
    rows = []
    for row_id in range(n_rows):
        colour = rng.choice(COLOURS)
        length = rng.lognormvariate(0, 1)
        grade = rng.randrange(4)
        odds = math.exp(2 * (colour == "red") + 2 * (grade % 2) - 1) * length**2
        noise = rng.randrange(2)
        label = int(rng.random() * (1 + odds) > 1)
        rows.append((row_id, colour, length, grade, noise, label))
    schema = "id bigint, colour string, length double, grade int, noise int, good int"
    return stage(create_literal_table(spark, rows, schema), "widgets")


@pytest.fixture(scope="module")
def train(spark):
    return widgets(spark, 1_500, seed=1)


@pytest.fixture(scope="module")
def unseen(spark):
    return widgets(spark, 3_000, seed=2)


@pytest.fixture(scope="module")
def layout(train) -> VectorLayout:
    return VectorLayout(
        inputs=["colour", "length", "grade", "noise"],
        one_hot=fit_vocabularies(train, ["colour"]),
        nominal={"grade": 4},
        continuous=["length"],
    )


@pytest.fixture(scope="module")
def forest(train, layout) -> Forest:
    return Forest.fit(train, layout, "good", "id")


def area(forest: Forest, df) -> float:
    return reference_pr_auc(
        forest.score(df, ["good"]).select("probability", "good").collect()
    )


def test_binned_forest_matches_unbinned_mllib_pr_auc(spark, layout, unseen):
    train_df = widgets(spark, 40_000, seed=3)
    mllib_model = RandomForestClassifier(labelCol="good", maxDepth=8, seed=1).fit(
        layout.assemble(train_df)
    )
    predictions = mllib_model.transform(layout.assemble(unseen)).collect()
    expected = reference_pr_auc((row.probability[1], row.good) for row in predictions)
    binned_model = Forest.fit(train_df, layout, "good", "id")
    assert area(binned_model, unseen) == pytest.approx(expected, abs=0.005)
    assert expected > 0.9


@pytest.mark.parametrize("max_rows", [30_000, 10**9, 2_000])
def test_training_uses_unweighted_rows_up_to_max_training_rows(
    spark, layout, max_rows, monkeypatch
):
    train_df = widgets(spark, 30_000, seed=4)
    captured = []

    def grow_spy(df, layout, config):
        captured.extend([df.columns, df.count()])
        return grow(df, layout, config)

    monkeypatch.setattr("purser.learning.forest.grow", grow_spy)
    model = Forest.fit(
        train_df, layout, "good", "id", ForestConfig(max_training_rows=max_rows)
    )
    columns, n_train = captured
    assert columns == ["features", "label"]
    assert (
        n_train == train_df.where(build_sample_filter(train_df, "id", max_rows)).count()
    )
    assert n_train == (
        30_000 if max_rows >= 30_000 else pytest.approx(max_rows, rel=0.1)
    )

    assert model.binning == fit_binnings(train_df, layout, [32])[32]
    scores_df = model.scores_for_metrics(train_df, "good", [])
    assert (
        scores_df.agg(F.sum("n_rows")).first()[0] == 30_000
        and area(model, train_df) > 0.9
    )


def test_forest_is_independent_of_row_order_and_partitioning(
    spark, forest, layout, train, unseen
):
    with session_settings(spark, LARGE_DATA_CONF):
        refitted = Forest.fit(
            train.repartition(5, "noise", "length"), layout, "good", "id"
        )
    assert (
        refitted.score(unseen, ["id"]).collect()
        == forest.score(unseen, ["id"]).collect()
    )


def test_reloaded_forest_preserves_scores_and_passthrough_columns(
    spark, forest, unseen, tmp_path
):
    forest.save(spark, str(tmp_path / "a forest"))
    scored_df = Forest.load(spark, str(tmp_path / "a forest")).score(
        unseen, ["id", "length"]
    )
    assert_same_rows(scored_df, forest.score(unseen, ["id", "length"]))
    assert_same_rows(scored_df.select("id", "length"), unseen.select("id", "length"))


def test_fit_accepts_two_single_class_rows_and_rejects_empty_input(train, layout):
    single_class_df = train.where("id < 2").withColumns(
        {"good": F.lit(0), "length": F.lit(math.inf)}
    )
    scored_df = Forest.fit(single_class_df, layout, "good", "id").score(train, ["id"])
    assert {row.probability for row in scored_df.collect()} == {0}
    with pytest.raises(ValueError, match="no rows"):
        Forest.fit(train.limit(0), layout, "good", "id")


def test_rules_counts_and_contributions_match_tree_traversal(forest, train, unseen):
    rules_df = stage(extract_forest_rules(forest, train, "good"), "rules")
    for df in (train, unseen):
        assert_same_rows(score_by_rules(df, rules_df, ["id"]), forest.score(df, ["id"]))

    nodes = {(node.tree_no, node.node_id): node for node in rules_df.collect()}
    labels_by_node = {key: [] for key in nodes}
    explanations = {
        row.id: row for row in path_contributions(forest, train, ["id"]).collect()
    }
    for row in train.collect():
        contributions = dict.fromkeys(forest.layout.inputs, 0.0)
        for tree_no in range(20):
            node = nodes[tree_no, 1]
            labels_by_node[tree_no, 1].append(row.good)
            while node.feature:
                value = (
                    row[node.feature] == node.category
                    if node.category
                    else row[node.feature]
                )
                go_left = (
                    value in node.left_values
                    if node.left_values
                    else value <= node.threshold
                )
                parent, node = node, nodes[tree_no, 2 * node.node_id + (not go_left)]
                labels_by_node[tree_no, node.node_id].append(row.good)
                contributions[parent.feature] += (
                    node.probability - parent.probability
                ) / 20
        assert explanations[row.id].contributions == pytest.approx(
            list(contributions.values())
        )
    expected_counts = {
        key: (len(labels), sum(labels)) for key, labels in labels_by_node.items()
    }
    assert {
        key: (node.n_rows, node.n_positive) for key, node in nodes.items()
    } == expected_counts


def test_each_copy_permutes_only_one_column(spark):
    df = spark.range(500, numPartitions=5).selectExpr("id", "id AS a", "id AS b")
    permuted_rows = build_permuted_copies(df, ["a", "b"]).collect()
    for permuted_col in (None, "a", "b"):
        copy_rows = [row for row in permuted_rows if row.shuffled == permuted_col]
        for column in ("a", "b"):
            assert sorted(row[column] for row in copy_rows) == list(range(500))
            mean_distance = fmean(abs(row[column] - row.id) for row in copy_rows)
            assert mean_distance > 140 if column == permuted_col else mean_distance == 0


def test_feature_elimination_drops_noise_first(train, layout):
    split_df = train.withColumn("part", split_by_key("id"))
    steps = eliminate_inputs(split_df, layout, "good", "id", "part")
    assert [len(step.inputs) for step in steps] == [4, 3, 2, 1]
    assert (steps[0].weakest, steps[-1].inputs) == ("noise", ["length"])
    holdout_aucs = [step.areas["holdout"] for step in steps]
    assert holdout_aucs[1] == pytest.approx(holdout_aucs[0], abs=0.02)
    assert holdout_aucs[-1] < holdout_aucs[1]


def test_flag_tree_stops_at_zero_gain_and_breaks_ties_by_flag_order(spark):
    df = spark.range(8).selectExpr("id % 2 = 1 AS a", "id % 4 > 1 AS b")
    conditions = {"b": F.col("b"), "not_a": ~F.col("a"), "a": F.col("a")}

    def fit_tree(label_expr: str):
        return grow_flag_tree(
            df.withColumn("y", F.expr(f"int({label_expr})")), conditions, "y", 4
        )

    assert_same_rows(fit_tree("a <> b"), [(1, None, 8, 4, 0.5)])
    expected = [(1, "not_a", 8, 4, 0.5), (2, None, 4, 4, 1.0), (3, None, 4, 0, 0.0)]
    assert_same_rows(fit_tree("a"), expected)
