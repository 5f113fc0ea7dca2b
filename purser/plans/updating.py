"""Jobs that incrementally upsert new bookings and corrections into stored tables.

Rerun a job with the same ``out_dir`` to process new updates or resume an interrupted run.
"""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from purser.operators.upsert import UpsertTable, iter_unmerged_batches
from purser.passengers.rules import UNLABELLED
from purser.passengers.tables import (
    KEY,
    LABEL,
    RECORD_COLUMNS,
    UPDATE_VERSION_COLUMNS,
    read_passengers,
    read_table,
)
from purser.plans.scoring import standing_model
from purser.sources.scratch import scratch_path, scratch_scope
from purser.sources.tables import ColumnTypes

_PREDICTION_COLUMNS = {"probability": "double", LABEL: "string"}


def create_passenger_upsert_table(
    spark: SparkSession, path: str, columns: ColumnTypes
) -> UpsertTable:
    """Create an upsert table that stores ``columns`` from each passenger's latest update."""
    schema = {KEY: "bigint", **UPDATE_VERSION_COLUMNS, **columns}
    return UpsertTable(spark, path, schema, KEY, list(UPDATE_VERSION_COLUMNS))


def _read_initial_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the unlabelled passengers with a null version, so that any update supersedes them."""
    null_version = {
        name: F.lit(None).cast(data_type)
        for name, data_type in UPDATE_VERSION_COLUMNS.items()
    }
    return read_passengers(spark, data_dir, UNLABELLED).withColumns(null_version)


@scratch_scope()
def _merge_feed(
    table: UpsertTable,
    updates: DataFrame,
    period: timedelta,
    prepare: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> None:
    merged_batches = table.merged_batches()
    for batch_name, batch in iter_unmerged_batches(
        updates, "update_id", "received_at", period, merged_batches, prepare
    ):
        table.merge(batch_name, batch)


def upsert_passengers(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    period: timedelta = timedelta(weeks=1),
) -> DataFrame:
    """Upsert the update feed into the passenger table, one batch per ``period`` of arrival time."""
    table = create_passenger_upsert_table(
        spark, out_dir or scratch_path(spark, "passengers"), RECORD_COLUMNS
    )
    table.start(_read_initial_records(spark, data_dir))
    _merge_feed(table, read_table(spark, data_dir, "passenger_updates"), period)
    return table.read().drop("changed_at")


def rescore_changed(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    period: timedelta = timedelta(weeks=1),
) -> DataFrame:
    """Update stored predictions incrementally by scoring only new and changed passengers.

    The first run saves a model and scores all passengers. Later runs read and score only the
    updates in arrival periods that have received new rows since the previous run.
    """
    out_dir = out_dir or scratch_path(spark, "rescoring")
    model = standing_model(spark, data_dir, f"{out_dir}/model")
    table = create_passenger_upsert_table(
        spark, f"{out_dir}/predictions", _PREDICTION_COLUMNS
    )
    keep_columns = [KEY, *UPDATE_VERSION_COLUMNS]
    table.start(model.predict(_read_initial_records(spark, data_dir), keep_columns))

    updates = read_table(spark, data_dir, "passenger_updates")
    _merge_feed(
        table,
        updates,
        period,
        lambda df: model.predict(df, [*keep_columns, "received_at"]),
    )
    return table.read().drop("changed_at")


JOBS = (upsert_passengers, rescore_changed)
