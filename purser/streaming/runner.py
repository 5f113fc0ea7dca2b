"""Shared Structured Streaming utilities: sources, triggers, deduplication and sinks."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter
from pyspark.sql.types import StructType

from purser.passengers.tables import table_path, table_schema
from purser.session import session_defaults
from purser.sources.files import require_present
from purser.sources.ledger import CommitLog
from purser.sources.tables import read_parquet_dirs

# Deduplication state holds every key ever seen, which is too large for the executor heaps.
_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger and rate limit settings for a streaming query.

    Attributes:
        every: Processing-time interval, such as '1 minute', at which to poll for new files until
            stopped. If unset, the query processes all available data and terminates.
        files_per_batch: Maximum files per micro-batch, which bounds reprocessing after a restart.
    """

    every: str | None = None
    files_per_batch: int | None = None

    def reader(self, spark: SparkSession) -> DataStreamReader:
        rate_limit = (
            {"maxFilesPerTrigger": self.files_per_batch} if self.files_per_batch else {}
        )
        # By default Spark ignores files more than a week older than the latest one it has seen.
        return spark.readStream.options(maxFileAge="36500d", **rate_limit)

    def trigger(self) -> dict:
        return {"processingTime": self.every} if self.every else {"availableNow": True}


def read_table_stream(
    spark: SparkSession, data_dir: str, table_name: str, trigger_config: TriggerConfig
) -> DataFrame:
    """Read an input table's existing and newly added files as a stream."""
    require_present(spark, table_path(data_dir, table_name))
    # Use a glob because a plain source path must be a directory, not a single file.
    path_glob = table_path(data_dir, f"{{{table_name}}}")
    return (
        trigger_config.reader(spark).schema(table_schema(table_name)).parquet(path_glob)
    )


def utc_date(timestamp_col: str) -> Column:
    """Return the UTC date of a timestamp column, regardless of the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp_col) / 86_400).cast("int")
    )


def deduplicate_stream(stream: DataFrame, key: str) -> DataFrame:
    """Keep one row per key, no matter how late its duplicates arrive."""

    # Streaming deduplication has no map-side step, so all duplicates of a key would go to one task.
    def deduplicate_arrow_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pc.index_in(pc.unique(batch[key]), batch[key]))

    return stream.mapInArrow(deduplicate_arrow_batches, stream.schema).dropDuplicates(
        [key]
    )


def _run_query(
    spark: SparkSession,
    writer: DataStreamWriter,
    out_dir: str,
    trigger_config: TriggerConfig,
) -> None:
    writer = writer.option("checkpointLocation", f"{out_dir}/checkpoint").trigger(
        **trigger_config.trigger()
    )
    with session_defaults(spark, _ROCKSDB_STATE_STORE_CONF):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def append_to_table(
    stream: DataFrame, out_dir: str, trigger_config: TriggerConfig
) -> DataFrame:
    """Append each row exactly once to the Parquet table ``<out_dir>/rows`` and return the table."""
    spark = stream.sparkSession
    path = f"{out_dir}/rows"
    _run_query(
        spark,
        stream.writeStream.format("parquet").option("path", path),
        out_dir,
        trigger_config,
    )
    return spark.read.schema(stream.schema).parquet(path)


def for_each_batch(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, str], object],
    out_dir: str,
    trigger_config: TriggerConfig,
    output_mode: str = "append",
) -> None:
    """Call ``process_batch`` with each micro-batch and its name.

    The last micro-batch may be replayed after a restart.
    """
    writer = stream.writeStream.outputMode(output_mode)
    batch_writer = writer.foreachBatch(
        lambda df, batch_id: process_batch(df, f"batch{batch_id:010d}")
    )
    _run_query(stream.sparkSession, batch_writer, out_dir, trigger_config)


class SummaryTable:
    """A small table in ``<out_dir>/summary`` that is fully replaced by each micro-batch."""

    def __init__(self, spark: SparkSession, out_dir: str) -> None:
        self._spark = spark
        self._ledger = CommitLog(spark, f"{out_dir}/summary")

    def publish(self, summary: DataFrame, batch_name: str) -> None:
        with self._ledger.attempt(batch_name) as batch_dir:
            summary.write.parquet(batch_dir)

    def read(self, schema: StructType) -> DataFrame:
        latest = list(self._ledger.finished().values())[-1:]
        return read_parquet_dirs(self._spark, latest, schema.toDDL())


def write_summary_stream(
    aggregated: DataFrame, out_dir: str, trigger_config: TriggerConfig
) -> DataFrame:
    """Write a streaming aggregation after every micro-batch and return the latest snapshot."""
    summary = SummaryTable(aggregated.sparkSession, out_dir)
    for_each_batch(aggregated, summary.publish, out_dir, trigger_config, "complete")
    return summary.read(aggregated.schema)
