"""Jobs that split the labelled passengers into training and validation sets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from purser.operators import split
from purser.passengers.rules import LABELLED
from purser.passengers.tables import KEY, LABEL, has_valid_label, read_passengers
from purser.sources.scratch import scratch_path
from purser.sources.tables import write_parquet_table

_HOLDOUT_FOLD = -1


def _with_subset_and_fold(passengers: DataFrame) -> DataFrame:
    fold = F.when(F.col("subset") == split.TRAIN, split.fold_by_key(KEY))
    return passengers.withColumn("subset", split.split_by_key(KEY)).withColumn(
        "fold", fold
    )


def train_holdout_split(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write an 80/20 split with ten training folds, reproducible from the key in any engine.

    All columns are written to ``out_dir``, partitioned as ``subset=train`` and ``subset=holdout``.
    """
    split_df = _with_subset_and_fold(read_passengers(spark, data_dir, LABELLED))
    stored_df = write_parquet_table(
        split_df, out_dir or scratch_path(spark, "split"), partition_by=["subset"]
    )
    return stored_df.select(KEY, LABEL, "subset", "fold")


def random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the rows about 80/20 at random, without relying on a key."""
    subset = split.split_randomly().alias("subset")
    return read_passengers(spark, data_dir, LABELLED).select(KEY, LABEL, subset)


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the passengers to ten folds, stratified by label."""
    valid_df = read_passengers(spark, data_dir, LABELLED).where(has_valid_label())
    return split.assign_stratified_folds(
        valid_df.select(KEY, LABEL).distinct(), KEY, LABEL
    )


def fold_class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each fold and the holdout (fold -1) contain both labels."""
    split_df = _with_subset_and_fold(read_passengers(spark, data_dir, LABELLED))
    fold = F.coalesce("fold", F.lit(_HOLDOUT_FOLD))
    return split.count_labels_by_fold(
        split_df, fold, LABEL, range(_HOLDOUT_FOLD, split.N_FOLDS)
    )


def ticket_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the passengers about 80/20, keeping those who share a ticket in the same subset."""
    passengers = (
        read_passengers(spark, data_dir, LABELLED).select(KEY, "ticket").distinct()
    )
    return split.split_by_group(passengers, KEY, "ticket")


JOBS = (
    train_holdout_split,
    random_split,
    stratified_folds,
    fold_class_balance,
    ticket_split,
)
