"""Streaming jobs that write each incoming manifest line or passenger update exactly once."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from purser.passengers import features
from purser.passengers.manifests import (
    LoadedManifests,
    as_manifest_lines,
    manifest_text,
)
from purser.passengers.model import MODEL_COLUMNS
from purser.passengers.rules import UNLABELLED
from purser.passengers.tables import KEY
from purser.plans.scoring import standing_model
from purser.sources.ledger import CommitLog
from purser.sources.scratch import scratch_path, scratch_scope
from purser.sources.tables import read_parquet_dirs
from purser.streaming.runner import (
    TriggerConfig,
    append_to_table,
    deduplicate_stream,
    for_each_batch,
    read_table_stream,
)

_LOAD_REPORT_SCHEMA = (
    "file_id bigint, n_accepted bigint, n_rejected bigint, n_skipped bigint"
)


def _open_load_log(spark: SparkSession, out_dir: str) -> CommitLog:
    return CommitLog(spark, f"{out_dir}/loads")


def _write_load(lines: DataFrame, folder: str) -> None:
    LoadedManifests.write(lines, f"{folder}/lines").report().write.parquet(
        f"{folder}/report"
    )


def read_streamed_manifests(spark: SparkSession, out_dir: str) -> LoadedManifests:
    """Return the typed tables and quarantined lines committed so far by a manifest stream."""
    batch_dirs = _open_load_log(spark, out_dir).finished().values()
    return LoadedManifests(spark, [f"{batch_dir}/lines" for batch_dir in batch_dirs])


def _load_batches(
    stream: DataFrame,
    write_batch: Callable[[DataFrame, str], None],
    out_dir: str,
    pace: TriggerConfig,
) -> DataFrame:
    """Write each micro-batch exactly once and return the load counts aggregated by file."""
    spark = stream.sparkSession
    commit_log = _open_load_log(spark, out_dir)
    for_each_batch(
        stream,
        lambda df, name: commit_log.once(name, partial(write_batch, df)),
        out_dir,
        pace,
    )
    report_paths = [
        f"{batch_dir}/report" for batch_dir in commit_log.finished().values()
    ]
    reports = read_parquet_dirs(spark, report_paths, _LOAD_REPORT_SCHEMA)
    return reports.groupBy("file_id").agg(
        *(F.sum(c).alias(c) for c in reports.columns[1:])
    )


def stream_ingest_manifests(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Ingest incoming manifests and return accepted, rejected and skipped line counts per file.

    Each micro-batch commits its typed rows, rejected lines and counts atomically.
    """
    lines = read_table_stream(spark, data_dir, "manifest_lines", pace)
    return _load_batches(
        lines, _write_load, out_dir or scratch_path(spark, "manifests"), pace
    )


def watch_csv_folders(
    spark: SparkSession,
    labelled_dir: str,
    unlabelled_dir: str,
    out_dir: str,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Ingest CSV files from two landing directories, as in ``stream_ingest_manifests``."""

    def write_batch(batch_df: DataFrame, folder: str) -> None:
        with scratch_scope():
            _write_load(as_manifest_lines(batch_df), folder)

    text_stream = manifest_text(pace.reader(spark), labelled_dir, unlabelled_dir)
    report = _load_batches(text_stream, write_batch, out_dir, pace)
    return read_streamed_manifests(spark, out_dir).file_paths().join(report, "file_id")


def stream_prepare_updates(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Derive features, impute missing values and write each incoming update exactly once."""
    updates = read_table_stream(spark, data_dir, "passenger_updates", pace)
    prepared = features.prepare(updates, UNLABELLED).select(
        "update_id",
        KEY,
        "salutation",
        "total_fam_size",
        "child",
        "age",
        "fare",
        "embarked",
        "fare_bucket",
    )
    out_dir = out_dir or scratch_path(spark, "prepared")
    return append_to_table(deduplicate_stream(prepared, "update_id"), out_dir, pace)


def stream_score_updates(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Score incoming updates with a saved random forest and write one prediction per update."""
    out_dir = out_dir or scratch_path(spark, "scored")
    model = standing_model(spark, data_dir, f"{out_dir}/model")
    updates = features.with_salutation(
        read_table_stream(spark, data_dir, "passenger_updates", pace)
    )
    id_columns = ["update_id", KEY]
    deduplicated = deduplicate_stream(
        updates.select(*id_columns, *MODEL_COLUMNS), "update_id"
    )
    return append_to_table(model.predict(deduplicated, id_columns), out_dir, pace)


JOBS = (stream_ingest_manifests, stream_prepare_updates, stream_score_updates)
