"""Jobs that profile the passenger tables to guide imputation and encoding."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from purser.functions.numeric import is_missing, nan_to_null
from purser.operators import profile
from purser.operators.checks import explode_problems
from purser.operators.ordering import with_row_index
from purser.operators.quantiles import approx_medians
from purser.passengers import features
from purser.passengers.rules import AGE_FILLS, LABELLED, UNLABELLED
from purser.passengers.tables import (
    KEY,
    LABEL,
    union_datasets,
    has_valid_label,
    read_all_passengers,
    read_passengers,
)

FARE_GROUP_COLUMNS = ["pclass", "embarked"]


def sorted_fare_profile(passengers: DataFrame) -> DataFrame:
    """Return fare statistics grouped and sorted by class and port, nulls first, numbered from 1."""
    summary = profile.profile_groups(passengers, FARE_GROUP_COLUMNS, "fare")
    indexed = with_row_index(summary, FARE_GROUP_COLUMNS, "position")
    row_no = (F.col("position") + 1).cast("int").alias("row_no")
    return indexed.select(row_no, *summary.columns).orderBy("row_no")


def fare_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the labelled passengers' fares by travel class and port, before imputation."""
    return sorted_fare_profile(read_passengers(spark, data_dir, LABELLED))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing and distinct counts for every column, and ranges for numeric columns."""
    return union_datasets(
        lambda dataset: profile.summarize_columns(
            read_passengers(spark, data_dir, dataset)
        )
    )


def category_cardinalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of each string column, per dataset and combined as 'both'."""
    passengers = features.with_salutation(read_all_passengers(spark, data_dir))
    columns = ["name", "sex", "ticket", "cabin", "embarked", "salutation"]
    return profile.estimate_cardinalities(
        passengers, "dataset", columns, overall="both"
    )


def preview_rows(spark: SparkSession, data_dir: str, n_rows: int = 20) -> DataFrame:
    """Return the first unlabelled passengers by id, with ports and fares imputed."""
    first_rows = profile.preview(
        read_passengers(spark, data_dir, UNLABELLED), KEY, n_rows
    )
    imputed = features.fill_fare(features.fill_port(first_rows), UNLABELLED)
    return features.with_salutation(imputed).withColumn("age", nan_to_null("age"))


def null_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the passengers with a missing port or fare, along with their salutations."""
    missing_checks = {
        "embarked": F.when(F.isnull("embarked"), "missing"),
        "fare": F.when(is_missing("fare"), "missing"),
    }
    passengers = features.with_salutation(read_all_passengers(spark, data_dir))
    violations = explode_problems(
        passengers, missing_checks, ["dataset", KEY, "salutation"]
    )
    return violations.select("dataset", KEY, "column_name", "salutation")


def missing_ages_by_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing ages by dataset and salutation to show where imputation is needed."""
    missing_ages = read_all_passengers(spark, data_dir).where(is_missing("age"))
    grouped = features.with_salutation(missing_ages).groupBy("dataset", "salutation")
    return grouped.agg(F.count("*").alias("null_ages"))


def median_fare_by_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median fare by salutation for unlabelled passengers, after imputation."""
    imputed = features.fill_fare(
        read_passengers(spark, data_dir, UNLABELLED), UNLABELLED
    )
    medians = approx_medians(features.with_salutation(imputed), ["salutation"], "fare")
    return medians.withColumnsRenamed({"n_values": "n_rows", "median": "median_fare"})


def median_age_listed_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median age per dataset for each salutation listed in ``AGE_FILLS``."""

    def read_passengers_with_listed_titles(dataset: str) -> DataFrame:
        passengers = features.with_salutation(read_passengers(spark, data_dir, dataset))
        return passengers.where(F.col("salutation").isin(*AGE_FILLS[dataset]))

    medians = approx_medians(
        union_datasets(read_passengers_with_listed_titles),
        ["dataset", "salutation"],
        "age",
    )
    return medians.withColumnsRenamed({"n_values": "n_ages", "median": "median_age"})


def title_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each salutation's counts and title flag to find salutations that no rule covers."""
    passengers = features.with_salutation(read_all_passengers(spark, data_dir))
    counts = passengers.groupBy("salutation").agg(
        F.count_if(F.col("dataset") == LABELLED).alias("n_labelled"),
        F.count_if(F.col("dataset") == UNLABELLED).alias("n_unlabelled"),
    )
    flag = features.title_flag_name().alias("flag")
    return counts.select("salutation", flag, "n_labelled", "n_unlabelled")


def survival_by_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the positive label rate for each value of the categorical and binned features."""
    valid_df = read_passengers(spark, data_dir, LABELLED).where(has_valid_label())
    conditions = {"n_rows": F.lit(True), "n_positive": F.col(LABEL) == 1}
    counts = profile.count_categories(valid_df, features.binned_features(), conditions)
    return counts.withColumn("rate", F.col("n_positive") / F.col("n_rows"))


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare feature distributions between the labelled and unlabelled passengers."""
    passengers = read_all_passengers(spark, data_dir)
    binned_features = features.binned_features()
    return profile.compute_category_drift(
        passengers, binned_features, "dataset", LABELLED, UNLABELLED
    )


JOBS = (
    fare_profile,
    column_profile,
    category_cardinalities,
    preview_rows,
    null_rows,
    missing_ages_by_title,
    median_fare_by_title,
    median_age_listed_titles,
    title_coverage,
    survival_by_feature,
    feature_drift,
)
