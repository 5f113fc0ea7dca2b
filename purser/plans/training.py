"""Jobs that train random forests and evaluate them on held-out passengers.

Each model fits its imputer, encoders and bins on its own training rows only.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from purser.learning.forest import ForestConfig
from purser.learning.parallel import run_concurrently
from purser.operators import split
from purser.operators.metrics import (
    area_and_accuracy,
    precision_recall_area,
    predicted_label,
)
from purser.operators.split import HOLDOUT, TRAIN
from purser.passengers.model import (
    PassengerModel,
    PassengerImputer,
    count_input_values,
    read_training_examples,
)
from purser.passengers.rules import TRAVEL_CLASSES
from purser.passengers.tables import KEY, LABEL
from purser.sources.scratch import scratch_scope, stage
from purser.sources.tables import create_literal_table, union_all


def _train_and_score(
    train_df: DataFrame,
    value_counts: DataFrame,
    holdout_df: DataFrame,
    keep_columns: Sequence[str],
) -> DataFrame:
    """Fit a model and return ``*keep_columns, probability`` for each distinct holdout row.

    The probability is null if the training set is empty. ``value_counts`` is the output of
    ``count_input_values`` filtered to the training rows, which lets all models share one scan.
    """
    if value_counts.isEmpty():
        return holdout_df.select(
            *keep_columns, F.lit(None).cast("double").alias("probability")
        ).distinct()
    model = PassengerModel.fit(
        train_df, replacements=PassengerImputer.from_counts(value_counts)
    )
    return stage(model.score(holdout_df.distinct(), keep_columns), "scores")


@scratch_scope()
def train_holdout_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a forest on 80% of the passengers and report training and holdout metrics."""
    examples = read_training_examples(spark, data_dir, subset=split.split_by_key(KEY))
    model = PassengerModel.fit(examples.where(F.col("subset") == TRAIN))
    report = area_and_accuracy(
        model.scores_for_metrics(examples, ["subset"]), ["subset"]
    )
    return create_literal_table(spark, report.collect(), report.schema.toDDL())


def forest_holdout_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a forest and return the prediction and true label for each held-out passenger."""
    examples = read_training_examples(spark, data_dir, subset=split.split_by_key(KEY))
    is_train = F.col("subset") == TRAIN
    model = PassengerModel.fit(examples.where(is_train))
    scored = model.score(examples.where(~is_train).distinct(), [KEY, LABEL])
    return scored.withColumn("predicted", predicted_label("probability"))


def out_of_fold_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every labelled passenger with a model trained on the other nine folds."""
    examples = read_training_examples(spark, data_dir, fold=split.fold_by_key(KEY))
    value_counts = count_input_values(examples, ["fold"])

    def score_fold(fold: int) -> DataFrame:
        is_train = F.col("fold") != fold
        keep_columns = [KEY, "fold", LABEL]
        train_df = examples.where(is_train)
        holdout_df = examples.where(~is_train)
        return _train_and_score(
            train_df, value_counts.where(is_train), holdout_df, keep_columns
        )

    return union_all(run_concurrently(spark, score_fold, range(split.N_FOLDS)))


def forest_per_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a separate forest for each travel class, and score the class's held-out passengers."""
    examples = read_training_examples(spark, data_dir, subset=split.split_by_key(KEY))
    is_train = F.col("subset") == TRAIN
    value_counts = count_input_values(examples.where(is_train), ["pclass"])

    def score_class(pclass: int) -> DataFrame:
        in_class = F.col("pclass") == pclass
        keep_columns = [KEY, "pclass", LABEL]
        train_df = examples.where(in_class & is_train)
        holdout_df = examples.where(in_class & ~is_train)
        return _train_and_score(
            train_df, value_counts.where(in_class), holdout_df, keep_columns
        )

    return union_all(run_concurrently(spark, score_class, TRAVEL_CLASSES))


@scratch_scope()
def learning_curve(
    spark: SparkSession, data_dir: str, percents: Sequence[int] = (5, 10, 20, 40, 80)
) -> DataFrame:
    """Report PR AUC by training set size to show whether more data would help.

    The training sets are nested and evaluated on the same holdout. Since size is the variable
    under test, each forest trains on all its ``n_train`` rows, without the default row limit.
    """
    if max(percents) > split.TRAIN_PERCENT:
        raise ValueError(f"more than {split.TRAIN_PERCENT}% would include holdout rows")
    examples = read_training_examples(spark, data_dir, number=split.split_bucket(KEY))
    is_holdout = F.col("number") >= split.TRAIN_PERCENT

    def train_and_evaluate(percent: int) -> tuple:
        is_train = F.col("number") < percent
        n_train, n_holdout = examples.agg(
            F.count_if(is_train), F.count_if(is_holdout)
        ).first()
        auc_by_subset = {}
        if n_train:
            config = ForestConfig(max_training_rows=n_train)
            model = PassengerModel.fit(examples.where(is_train), config)
            subset = F.when(is_train, TRAIN).otherwise(HOLDOUT)
            eval_df = examples.where(is_train | is_holdout).withColumn("subset", subset)
            scores = model.scores_for_metrics(eval_df, ["subset"])
            auc_df = precision_recall_area(scores, ["subset"])
            auc_by_subset = dict(auc_df.select("subset", "area").collect())
        return (
            percent,
            n_train,
            n_holdout,
            auc_by_subset.get(TRAIN),
            auc_by_subset.get(HOLDOUT),
        )

    return create_literal_table(
        spark,
        run_concurrently(spark, train_and_evaluate, percents),
        "train_percent int, n_train bigint, n_holdout bigint, "
        "train_area double, holdout_area double",
    )


JOBS = (
    train_holdout_scores,
    forest_holdout_predictions,
    out_of_fold_scores,
    forest_per_class,
    learning_curve,
)
