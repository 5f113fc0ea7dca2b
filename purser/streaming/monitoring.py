"""Streaming jobs that maintain summary tables and correct them for late-arriving data."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from purser.functions.numeric import is_missing
from purser.operators import metrics
from purser.operators.encode import is_unseen, fit_vocabularies, add_category_indexes
from purser.operators.profile import merge_partial_profiles, compute_partial_profiles
from purser.passengers.rules import CATEGORICAL_COLUMNS, LABELLED
from purser.passengers.tables import LABEL, RECORD_COLUMNS, read_passengers
from purser.plans.profiling import FARE_GROUP_COLUMNS
from purser.plans.updating import create_passenger_upsert_table
from purser.sources.scratch import scratch_path
from purser.streaming.runner import (
    TriggerConfig,
    SummaryTable,
    deduplicate_stream,
    for_each_batch,
    write_summary_stream,
    read_table_stream,
    utc_date,
)

LATENESS_THRESHOLD = timedelta(hours=1)


def stream_fare_profile(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain fare statistics by class and port from a stream of bookings and corrections.

    A correction can retract a group's minimum or maximum, which a running aggregate cannot handle.
    Instead, each passenger's latest class, port and fare are upserted into a narrow table, with
    partial aggregates per bucket. Each micro-batch recomputes only the affected buckets.
    """
    out_dir = out_dir or scratch_path(spark, "fares")
    columns = {name: RECORD_COLUMNS[name] for name in (*FARE_GROUP_COLUMNS, "fare")}
    fares = create_passenger_upsert_table(spark, f"{out_dir}/fares", columns)
    partials = SummaryTable(spark, f"{out_dir}/buckets")
    summary = SummaryTable(spark, out_dir)

    def profile_buckets(buckets: list[int]) -> DataFrame:
        current_fares = fares.read(buckets).withColumn("bucket", fares.bucket())
        return compute_partial_profiles(
            current_fares, ["bucket", *FARE_GROUP_COLUMNS], "fare"
        )

    schema = profile_buckets([]).schema

    def build_summary() -> DataFrame:
        profile = merge_partial_profiles(
            partials.read(schema), FARE_GROUP_COLUMNS, "fare"
        )
        return profile.withColumnRenamed("n_rows", "n_passengers")

    def process_batch(updates: DataFrame, batch_name: str) -> None:
        fares.merge(batch_name, updates)
        affected_buckets = [
            row[0] for row in updates.select(fares.bucket()).distinct().collect()
        ]
        unchanged = partials.read(schema).where(~F.col("bucket").isin(affected_buckets))
        partials.publish(
            unchanged.unionByName(profile_buckets(affected_buckets)), batch_name
        )
        summary.publish(build_summary(), batch_name)

    for_each_batch(
        read_table_stream(spark, data_dir, "passenger_updates", pace),
        process_batch,
        out_dir,
        pace,
    )
    return summary.read(build_summary().schema)


def stream_daily_gaps(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Count updates with missing values, unseen categories or late arrival, by change date."""
    updates = read_table_stream(spark, data_dir, "passenger_updates", pace)
    labelled = read_passengers(spark, data_dir, LABELLED)
    delay_micros = F.unix_micros("received_at") - F.unix_micros("changed_at")
    conditions = {
        "missing_age": is_missing("age"),
        "missing_fare": is_missing("fare"),
        "missing_port": F.isnull("embarked"),
        "n_unseen": is_unseen("sex") | is_unseen("embarked"),
        "n_late": delay_micros > LATENESS_THRESHOLD // timedelta(microseconds=1),
    }
    quality_flags = add_category_indexes(
        updates, fit_vocabularies(labelled, CATEGORICAL_COLUMNS)
    ).select(
        "update_id",
        utc_date("changed_at").alias("change_date"),
        *(condition.alias(name) for name, condition in conditions.items()),
    )
    grouped_by_date = deduplicate_stream(quality_flags, "update_id").groupBy(
        "change_date"
    )
    counts = grouped_by_date.agg(
        F.count("*").alias("n_updates"),
        *(F.count_if(name).alias(name) for name in conditions),
    )
    return write_summary_stream(counts, out_dir or scratch_path(spark, "gaps"), pace)


def stream_daily_accuracy(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Track each candidate model's daily accuracy from its score log as entries arrive."""
    scores = read_table_stream(spark, data_dir, "candidate_scores", pace)
    group_keys = ["scorer", utc_date("scored_at").alias("score_date")]
    confusion_counts = metrics.confusion_matrix(
        metrics.filter_valid_scores(scores, "score", LABEL), group_keys
    )
    accuracy = metrics.with_classification_metrics(confusion_counts).select(
        "scorer",
        "score_date",
        "n_rows",
        "n_positive",
        "false_pos",
        "false_neg",
        "accuracy",
    )
    return write_summary_stream(
        accuracy, out_dir or scratch_path(spark, "accuracy"), pace
    )


JOBS = (stream_fare_profile, stream_daily_gaps, stream_daily_accuracy)
