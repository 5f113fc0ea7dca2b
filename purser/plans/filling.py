"""Jobs that impute missing values. Imputers are fitted on labelled passengers only."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from purser.functions.flags import translate
from purser.functions.numeric import is_finite, is_missing
from purser.operators.impute import GroupImputer, fit_group_medians, fit_group_modes
from purser.operators.split import HOLDOUT, TRAIN, split_by_key
from purser.passengers.features import prepare, with_salutation
from purser.passengers.rules import AGE_FILLS, LABELLED, CONTINUOUS_COLUMNS, PORT_FILL
from purser.passengers.tables import (
    KEY,
    union_datasets,
    read_all_passengers,
    read_passengers,
)
from purser.sources.scratch import scratch_path, stage


def _is_imputed(column: str) -> Column:
    return F.col(f"{column}_origin") != "given"


def fill_constants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing ports, fares and ages with per-dataset constants in a single scan."""
    imputed = union_datasets(
        lambda dataset: prepare(read_passengers(spark, data_dir, dataset), dataset)
    )
    return imputed.select("dataset", KEY, "salutation", "age", "fare", "embarked")


def fill_group_median(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit and save a median age and fare imputer by salutation, and apply it to both datasets."""
    out_dir = out_dir or scratch_path(spark, "medians")
    labelled = with_salutation(read_passengers(spark, data_dir, LABELLED))
    fit_group_medians(labelled, "salutation", CONTINUOUS_COLUMNS).save(out_dir)

    passengers = with_salutation(read_all_passengers(spark, data_dir))
    imputed = GroupImputer.load(spark, out_dir).apply(passengers)
    missing_flags = [
        _is_imputed(name).alias(f"{name}_missing") for name in CONTINUOUS_COLUMNS
    ]
    return imputed.select(
        "dataset", KEY, "salutation", *CONTINUOUS_COLUMNS, *missing_flags
    )


def fill_fare_by_ticket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing fares with the ticket median, falling back to the overall labelled median.

    ``origin`` is 'given', 'ticket' or 'overall'. Null tickets never match.
    """
    passengers = read_all_passengers(spark, data_dir)
    missing_fares = passengers.where(is_missing("fare") & F.col("ticket").isNotNull())
    labelled = read_passengers(spark, data_dir, LABELLED)
    imputed = fit_group_medians(
        labelled, "ticket", ["fare"], for_keys=missing_fares
    ).apply(passengers)
    return imputed.select("dataset", KEY, "fare", F.col("fare_origin").alias("origin"))


def fill_port_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing ports with the most frequent port in the passenger's travel class."""
    imputer = fit_group_modes(
        read_passengers(spark, data_dir, LABELLED), "pclass", "embarked", PORT_FILL
    )
    imputed = imputer.apply(read_all_passengers(spark, data_dir))
    was_missing = _is_imputed("embarked").alias("was_missing")
    return imputed.select("dataset", KEY, "pclass", "embarked", was_missing)


def age_fill_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean absolute error of each age imputation method on held-out known ages."""
    known_ages = with_salutation(
        read_passengers(spark, data_dir, LABELLED).where(is_finite("age"))
    )
    ages = stage(
        known_ages.select("salutation", "age", split_by_key(KEY).alias("subset")),
        "ages",
    )
    imputer = fit_group_medians(
        ages.where(F.col("subset") == TRAIN), "salutation", ["age"]
    )

    holdout = ages.where(F.col("subset") == HOLDOUT)
    masked = holdout.withColumns(
        {"true_age": F.col("age"), "age": F.lit(None).cast("double")}
    )
    overall_median = F.lit(imputer.fallbacks["age"]).cast("double")
    constant = F.coalesce(
        translate(F.col("salutation"), AGE_FILLS[LABELLED]), overall_median
    )
    estimates = {
        "overall_median": overall_median,
        "title_median": F.col("age"),
        # Without training rows there is no fallback. Return null to avoid evaluating this
        # method on only part of the holdout.
        "constant": F.when(overall_median.isNotNull(), constant),
    }
    errors = imputer.apply(masked).agg(
        F.count("*").alias("n_rows"),
        *(
            F.avg(F.abs(estimate - F.col("true_age"))).alias(method)
            for method, estimate in estimates.items()
        ),
    )
    errors_by_method = errors.unpivot(
        "n_rows", list(estimates), "method", "mean_abs_error"
    )
    return errors_by_method.select("method", "n_rows", "mean_abs_error")


JOBS = (
    fill_constants,
    fill_group_median,
    fill_fare_by_ticket,
    fill_port_by_class,
    age_fill_error,
)
