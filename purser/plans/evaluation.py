"""Jobs that evaluate candidate models from their logged scores.

All jobs use the rows with a finite score and a label of 0 or 1, including duplicates.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from purser.operators import metrics
from purser.operators.joins import preaggregate_hot_keys
from purser.operators.partitions import get_shuffle_partitions
from purser.operators.split import fold_by_key
from purser.passengers.rules import LABELLED
from purser.passengers.tables import KEY, LABEL, read_passengers, read_table

_MODEL_GROUP_COLUMNS = ["scorer"]


def _read_candidate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.filter_valid_scores(
        read_table(spark, data_dir, "candidate_scores"), "score", LABEL
    )


def area_under_pr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact area under the precision-recall curve."""
    return metrics.precision_recall_area(
        _read_candidate_scores(spark, data_dir), _MODEL_GROUP_COLUMNS
    )


def area_under_pr_binned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model's area under the precision-recall curve from about 1,000 points."""
    binned_scores = metrics.downsample_scores(
        _read_candidate_scores(spark, data_dir), "scorer"
    )
    return metrics.precision_recall_area(binned_scores, _MODEL_GROUP_COLUMNS)


def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every point on each model's precision-recall curve."""
    return metrics.precision_recall_curve(
        _read_candidate_scores(spark, data_dir), _MODEL_GROUP_COLUMNS
    )


def area_under_roc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact ROC AUC, which is insensitive to class balance."""
    return metrics.roc_area(
        _read_candidate_scores(spark, data_dir), _MODEL_GROUP_COLUMNS
    )


def best_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the threshold that maximises each model's F1 score."""
    return metrics.best_f1(
        _read_candidate_scores(spark, data_dir), _MODEL_GROUP_COLUMNS
    )


def select_best_scorer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the best model by mean area under the precision-recall curve over ten folds."""
    scores = _read_candidate_scores(spark, data_dir).withColumn(
        "fold", fold_by_key(KEY)
    )
    return metrics.compare_models_across_folds(scores, "scorer", "fold")


def confusion_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each model's confusion matrix, accuracy, precision and recall at threshold 0.5."""
    metrics_df = metrics.with_classification_metrics(
        metrics.confusion_matrix(
            _read_candidate_scores(spark, data_dir), _MODEL_GROUP_COLUMNS
        )
    )
    return metrics_df.select(
        "scorer", *metrics.CONFUSION_MATRIX_COLUMNS, "accuracy", "precision", "recall"
    )


def calibration_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each model's probability calibration over ten score bins."""
    return metrics.calibration(
        _read_candidate_scores(spark, data_dir), _MODEL_GROUP_COLUMNS
    )


def accuracy_by_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each model's error counts and accuracy by passenger sex and travel class."""
    # Each side is shuffled once, on the passenger key. Only the thresholded score is needed.
    predicted = metrics.predicted_label("score").alias("predicted")
    predictions = _read_candidate_scores(spark, data_dir).select(
        KEY, "scorer", LABEL, predicted
    )
    # Rows with the same id are exact duplicates, so max() returns the passenger's only value.
    passenger_attributes = (
        read_passengers(spark, data_dir, LABELLED)
        .groupBy(KEY)
        .agg(F.max("sex").alias("sex"), F.max("pclass").alias("pclass"))
        .withColumn("is_matched", F.lit(True))
    )
    preaggregated = preaggregate_hot_keys(predictions, KEY, "n_copies")
    # Pin the partition count: these rows compress so well that size-based coalescing would
    # give each task more to sort.
    joined = preaggregated.repartition(get_shuffle_partitions(spark), KEY).join(
        passenger_attributes, KEY, "left"
    )

    slice_columns = ["scorer", "is_matched", "sex", "pclass"]
    scores = metrics.with_score_counts(
        joined.fillna({"is_matched": False}), "predicted", LABEL, "n_copies"
    )
    metrics_df = metrics.with_classification_metrics(
        metrics.confusion_matrix(scores, slice_columns)
    )
    return metrics_df.select(
        *slice_columns, "n_rows", "false_pos", "false_neg", "accuracy"
    )


JOBS = (
    area_under_pr,
    area_under_pr_binned,
    pr_curve,
    area_under_roc,
    best_threshold,
    select_best_scorer,
    confusion_metrics,
    calibration_bins,
    accuracy_by_slice,
)
