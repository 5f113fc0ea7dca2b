"""Binary classification metrics for evaluating multiple models at once.

``with_score_counts`` prepares scored rows for the other functions, which compute their metrics per
``by`` group, such as a model or a model and fold. Curves and areas are exact: rows are counted per
distinct score and the counts are accumulated over score ranges in parallel, which scales to models
with billions of distinct scores.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from purser.functions.flags import flag
from purser.functions.numeric import bucket, is_finite
from purser.operators.joins import lookup
from purser.operators.ordering import running_totals
from purser.operators.partitions import limit_sketch_partitions
from purser.operators.quantiles import SKETCH_ACCURACY
from purser.sources.scratch import stage

DECISION_THRESHOLD = 0.5
CONFUSION_MATRIX_COLUMNS = ("true_pos", "false_pos", "true_neg", "false_neg")


def predicted_label(score_col: str) -> Column:
    """Return 1 if the score exceeds the decision threshold, otherwise 0."""
    return flag(F.col(score_col) > DECISION_THRESHOLD)


def with_score_counts(
    df: DataFrame, score_col: str, label_col: str, count_col: str | None = None
) -> DataFrame:
    """Add ``score, positives, negatives`` to rows with a finite score and label 0 or 1.

    The last two are per-class sample counts. Each row is weighted by ``count_col``, or 1 if omitted.
    """
    weight = (F.col(count_col) if count_col else F.lit(1)).cast("bigint")
    return df.withColumns(
        {
            "score": F.col(score_col),
            "positives": weight * flag(F.col(label_col) == 1),
            "negatives": weight * flag(F.col(label_col) == 0),
        }
    )


def filter_valid_scores(df: DataFrame, score_col: str, label_col: str) -> DataFrame:
    """Keep rows with a finite score and label 0 or 1, then apply ``with_score_counts``.

    Intended for stored scores. Direct model output needs no filter, and adding one would make Spark
    compute the scores twice.
    """
    return with_score_counts(
        df.where(is_finite(score_col) & F.col(label_col).isin(0, 1)),
        score_col,
        label_col,
    )


def _total_count() -> Column:
    return F.col("positives") + F.col("negatives")


def _cumulative_counts_by_threshold(scores: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return class counts at each distinct score and cumulative counts at or above it."""
    counts = scores.groupBy(*by, F.col("score").alias("threshold")).agg(
        F.sum("positives").alias("positives"), F.sum("negatives").alias("negatives")
    )
    totals = running_totals(
        counts, by, "threshold", ["positives", "negatives"], descending=True
    )
    renamed_df = totals.withColumnsRenamed(
        {
            "positives_so_far": "true_pos",
            "negatives_so_far": "false_pos",
            "positives_total": "n_positive",
        }
    )
    return renamed_df.withColumns(
        {
            "precision": F.col("true_pos") / (F.col("true_pos") + F.col("false_pos")),
            "recall": F.try_divide("true_pos", "n_positive"),
        }
    )


def precision_recall_curve(scores: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return one point per distinct score, grouping ties. Recall is null without positives."""
    columns = ["threshold", "true_pos", "false_pos", "precision", "recall"]
    return _cumulative_counts_by_threshold(scores, by).select(*by, *columns)


def precision_recall_area(scores: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return PR AUC as ``*by, n_rows, n_positive, area``. The area is null without positives.

    Uses the trapezoidal rule, starting at recall 0 with the precision of the highest score, to
    match MLlib's ``areaUnderPR`` with ``numBins=0``. This differs from average precision.
    """
    return area_and_accuracy(scores, by).drop("accuracy")


def area_and_accuracy(scores: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the ``precision_recall_area`` columns plus ``accuracy`` at the decision threshold."""
    n_correct = F.when(
        F.col("threshold") > DECISION_THRESHOLD, F.col("positives")
    ).otherwise(F.col("negatives"))
    # Derive the previous point by subtracting this threshold's counts to avoid a second sort.
    prev_true_pos = F.col("true_pos") - F.col("positives")
    prev_predicted_pos = F.col("true_pos") + F.col("false_pos") - _total_count()
    prev_precision = F.coalesce(
        F.try_divide(prev_true_pos, prev_predicted_pos), "precision"
    )
    trapezoid = F.col("positives") * (prev_precision + F.col("precision")) / 2
    return (
        _cumulative_counts_by_threshold(scores, by)
        .groupBy(*by)
        .agg(
            F.sum(_total_count()).alias("n_rows"),
            F.sum("positives").alias("n_positive"),
            F.try_divide(F.sum(trapezoid), F.sum("positives")).alias("area"),
            F.try_divide(F.sum(n_correct), F.sum(_total_count())).alias("accuracy"),
        )
    )


def average_precision(scores: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return average precision, the area under the stepwise PR curve, as ``*by, area``.

    Prefer this for models with few distinct scores. The trapezoidal rule interpolates across a large
    tie from the previous point, so a few higher-scoring rows can shift that area by 0.1 or more.
    """
    area = F.try_divide(
        F.sum(F.col("positives") * F.col("precision")), F.sum("positives")
    )
    return (
        _cumulative_counts_by_threshold(scores, by).groupBy(*by).agg(area.alias("area"))
    )


def roc_area(scores: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return ROC AUC as ``*by, n_positive, n_negative, area``, counting tied pairs as half."""
    positives_above = F.col("true_pos") - F.col("positives") / 2
    n_pairs = F.sum("positives").cast("double") * F.sum("negatives")
    return (
        _cumulative_counts_by_threshold(scores, by)
        .groupBy(*by)
        .agg(
            F.sum("positives").alias("n_positive"),
            F.sum("negatives").alias("n_negative"),
            F.try_divide(F.sum(F.col("negatives") * positives_above), n_pairs).alias(
                "area"
            ),
        )
    )


def best_f1(scores: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return ``*by, threshold, precision, recall, f1`` at the highest threshold maximizing F1."""
    f1 = (
        2
        * F.col("true_pos")
        / (F.col("true_pos") + F.col("false_pos") + F.col("n_positive"))
    )
    candidates = _cumulative_counts_by_threshold(scores, by).where(
        F.col("n_positive") > 0
    )
    best = F.max(F.struct(f1.alias("f1"), "threshold", "precision", "recall")).alias(
        "best"
    )
    columns = ["best.threshold", "best.precision", "best.recall", "best.f1"]
    return candidates.groupBy(*by).agg(best).select(*by, *columns)


def downsample_scores(scores: DataFrame, key: str, n_points: int = 1000) -> DataFrame:
    """Bin adjacent scores into about ``n_points`` distinct values per ``key``.

    Counting binned scores needs very little shuffling. Bin edges are quantiles of the positive
    class's scores, so each bin covers the same small recall step regardless of class imbalance.
    A score equal to an edge gets its own bin, which keeps large ties exact. Each row must
    represent a single sample.
    """
    n_edges = n_points // 2
    probabilities = [i / (n_edges - 1) for i in range(n_edges)]
    quantiles = F.array_distinct(
        F.percentile_approx("score", probabilities, SKETCH_ACCURACY)
    )
    positives_df = scores.where(F.col("positives") > 0).select(key, "score")
    edges_df = (
        limit_sketch_partitions(positives_df).groupBy(key).agg(quantiles.alias("_cuts"))
    )
    search_df = lookup(scores, stage(edges_df, "cuts"), key).withColumn(
        "_reached", F.lit(0)
    )

    # Binary search for the number of edges at or below the score, one projection per step.
    edges = F.col("_cuts")
    position = F.col("_reached")
    score = F.col("score")
    for power in reversed(range(n_edges.bit_length())):
        candidate = position + 2**power
        next_position = F.when(
            F.get(edges, candidate - 1) <= score, candidate
        ).otherwise(position)
        search_df = search_df.withColumn("_reached", next_position)
    bin_index = 2 * position - flag(F.get(edges, position - 1) == score)
    return search_df.withColumn("score", bin_index.cast("double")).drop(
        "_cuts", "_reached"
    )


def confusion_matrix(scores: DataFrame, by: Sequence[Column | str]) -> DataFrame:
    """Return ``*by, true_pos, false_pos, true_neg, false_neg`` at the decision threshold.

    Also supports streaming DataFrames.
    """
    prediction = predicted_label("score")
    return scores.groupBy(*by).agg(
        F.sum(F.col("positives") * prediction).alias("true_pos"),
        F.sum(F.col("negatives") * prediction).alias("false_pos"),
        F.sum(F.col("negatives") * (1 - prediction)).alias("true_neg"),
        F.sum(F.col("positives") * (1 - prediction)).alias("false_neg"),
    )


def with_classification_metrics(confusion_df: DataFrame) -> DataFrame:
    """Add ``n_rows, n_positive, accuracy, precision, recall`` to confusion matrix counts."""
    true_pos, false_pos, true_neg, false_neg = map(F.col, CONFUSION_MATRIX_COLUMNS)
    n_rows = true_pos + false_pos + true_neg + false_neg
    return confusion_df.withColumns(
        {
            "n_rows": n_rows,
            "n_positive": true_pos + false_neg,
            "accuracy": (true_pos + true_neg) / n_rows,
            "precision": F.try_divide(true_pos, true_pos + false_pos),
            "recall": F.try_divide(true_pos, true_pos + false_neg),
        }
    )


def calibration(scores: DataFrame, by: Sequence[str], n_bands: int = 10) -> DataFrame:
    """Return ``*by, band, n_rows, mean_score, positive_rate`` for equal-width bins over [0, 1]."""
    band = bucket("score", [i / n_bands for i in range(n_bands)])
    n_rows = F.sum(_total_count())
    return (
        scores.where(F.col("score").between(0, 1))
        .groupBy(*by, band.alias("band"))
        .agg(
            n_rows.alias("n_rows"),
            (F.sum(F.col("score") * _total_count()) / n_rows).alias("mean_score"),
            (F.sum("positives") / n_rows).alias("positive_rate"),
        )
    )


def compare_models_across_folds(
    scores: DataFrame, model_col: str, fold_col: str
) -> DataFrame:
    """Compare models by mean PR AUC over the folds that contain both classes.

    Returns ``<model_col>, n_folds, mean_area, is_best``. Means are compared to nine decimal places,
    with ties broken by ascending model name.
    """
    areas = precision_recall_area(scores, [model_col, fold_col])
    area = F.when(F.col("n_positive") < F.col("n_rows"), F.col("area"))
    means = areas.groupBy(model_col).agg(
        F.count(area).cast("int").alias("n_folds"), F.avg(area).alias("mean_area")
    )
    means = stage(means, "mean-areas")
    best = (
        means.dropna(subset="mean_area")
        .orderBy(F.round("mean_area", 9).desc(), model_col)
        .first()
    )
    is_best = F.col(model_col).eqNullSafe(best[model_col]) if best else F.lit(False)
    return means.withColumn("is_best", is_best)
