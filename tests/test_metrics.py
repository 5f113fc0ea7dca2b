import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.ml.evaluation import BinaryClassificationEvaluator

from purser.operators import metrics
from purser.sources.tables import create_literal_table
from tests.support import assert_same_rows, reference_pr_auc


def make_scores_df(spark, scores_by_model: dict):
    rows = [
        (str(name), *pair) for name, pairs in scores_by_model.items() for pair in pairs
    ]
    df = create_literal_table(spark, rows, "model string, score double, label int")
    return metrics.filter_valid_scores(df, "score", "label")


def areas(metrics_df) -> dict:
    return dict(metrics_df.select("model", "area").collect())


def test_pr_auc_matches_hand_computed_values(spark):
    scores_by_model = {
        "tie in the middle": [(0.9, 1), (0.8, 0), (0.8, 1), (0.4, 1), (0.1, 0)],
        "tie at the top": [(0.9, 1), (0.9, 0), (0.4, 1), (0.1, 0)],
        "no ones": [(0.9, 0)],
    }
    expected = {
        "tie in the middle": 61 / 72,
        "tie at the top": 13 / 24,
        "no ones": None,
    }
    actual = areas(
        metrics.precision_recall_area(make_scores_df(spark, scores_by_model), ["model"])
    )
    assert actual == pytest.approx(expected)


@pytest.mark.parametrize(
    "measure, name",
    [
        (metrics.precision_recall_area, "areaUnderPR"),
        (metrics.roc_area, "areaUnderROC"),
    ],
)
def test_auc_matches_mllib(spark, measure, name):
    rng = random.Random(3)
    probabilities = [rng.randrange(2_000) / 2_000 for _ in range(5_000)]
    scores_df = make_scores_df(
        spark, {"m": [(p, int(rng.random() < p)) for p in probabilities]}
    )
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="score", metricName=name, numBins=0
    )
    assert measure(scores_df, []).first().area == pytest.approx(
        evaluator.evaluate(scores_df), abs=1e-12
    )


finite_floats = st.floats(allow_nan=False, allow_infinity=False)
score_lists = st.lists(
    st.sampled_from([0.0, -0.0, 0.5, 1.0]) | finite_floats, min_size=1, max_size=8
)


@settings(max_examples=5, deadline=None, derandomize=True, database=None)
@given(st.lists(st.tuples(score_lists, score_lists), min_size=10, max_size=20))
def test_auc_matches_reference_for_arbitrary_scores(spark, class_scores):
    scores_by_model = {}
    expected_pr = {}
    expected_roc = {}
    for i, (pos_scores, neg_scores) in enumerate(class_scores):
        name = str(i)
        scores_by_model[name] = [(score, 1) for score in pos_scores] + [
            (score, 0) for score in neg_scores
        ]
        expected_pr[name] = reference_pr_auc(scores_by_model[name])
        concordance = [
            (pos > neg) + (pos == neg) / 2 for pos in pos_scores for neg in neg_scores
        ]
        expected_roc[name] = sum(concordance) / len(concordance)
    scores_df = make_scores_df(spark, scores_by_model)
    assert areas(metrics.precision_recall_area(scores_df, ["model"])) == pytest.approx(
        expected_pr
    )
    assert areas(metrics.roc_area(scores_df, ["model"])) == pytest.approx(expected_roc)


def test_average_precision_is_robust_to_one_row_above_tied_scores(spark):
    tied_scores = [(0.5, 1)] * 50 + [(0.5, 0)] * 50
    scores_df = make_scores_df(
        spark, {"right": [(0.9, 1), *tied_scores], "wrong": [(0.9, 0), *tied_scores]}
    )
    expected = {"right": (1 + 50 * 51 / 101) / 51, "wrong": 50 / 101}
    assert areas(metrics.average_precision(scores_df, ["model"])) == pytest.approx(
        expected
    )


def test_weighted_rows_match_repeated_rows(spark):
    weighted_rows = [
        ("m", 0.9, 1, 3),
        ("m", 0.9, 0, 2),
        ("m", 0.5, 1, 4),
        ("m", 0.2, 0, 7),
    ]
    df = create_literal_table(
        spark, weighted_rows, "model string, p double, label int, n int"
    )
    weighted_df = metrics.with_score_counts(df, "p", "label", "n")
    repeated_df = make_scores_df(
        spark, {"m": [(p, y) for _, p, y, n in weighted_rows for _ in range(n)]}
    )
    for metric_fn in (metrics.area_and_accuracy, metrics.calibration):
        assert_same_rows(
            metric_fn(weighted_df, ["model"]), metric_fn(repeated_df, ["model"])
        )
    assert metrics.area_and_accuracy(weighted_df, []).first().accuracy == 10 / 16


def test_downsampling_preserves_pr_auc_with_rare_labels_and_heavy_ties(spark):
    rng = random.Random(4)
    samples = [rng.random() for _ in range(30_000)]
    scores_by_model = {
        "rare": [(x, int(x > 0.999 and rng.random() < 0.6)) for x in samples],
        "narrow": [(0.5 + x * 1e-9, int(rng.random() < x)) for x in samples],
        "tied": [
            (0.5, 1) if rng.random() < 0.3 else (x, int(rng.random() < 0.1))
            for x in samples
        ],
    }
    downsampled_df = metrics.downsample_scores(
        make_scores_df(spark, scores_by_model), "model"
    )
    point_counts_df = (
        downsampled_df.select("model", "score").distinct().groupBy("model").count()
    )
    assert max(row["count"] for row in point_counts_df.collect()) <= 1_001
    exact = {name: reference_pr_auc(pairs) for name, pairs in scores_by_model.items()}
    estimated = areas(metrics.precision_recall_area(downsampled_df, ["model"]))
    assert estimated == pytest.approx(exact, abs=0.002)


def test_best_f1_breaks_ties_by_highest_threshold(spark):
    scores_df = make_scores_df(spark, {"m": [(0.9, 1), (0.8, 0), (0.7, 0), (0.6, 1)]})
    assert_same_rows(
        metrics.best_f1(scores_df, ["model"]), [("m", 0.9, 1.0, 0.5, 2 / 3)]
    )


def test_model_comparison_breaks_ties_by_name(spark):
    rows = [
        (name, 0, score, label)
        for name in "ba"
        for score, label in [(0.9, 1), (0.1, 0)]
    ]
    rows += [("a", 1, 0.3, 1), ("A", 0, 0.3, 0)]
    df = create_literal_table(
        spark, rows, "model string, fold int, score double, label int"
    )
    result_df = metrics.compare_models_across_folds(
        metrics.with_score_counts(df, "score", "label"), "model", "fold"
    )
    assert_same_rows(
        result_df, [("a", 1, 1.0, True), ("b", 1, 1.0, False), ("A", 0, None, False)]
    )
