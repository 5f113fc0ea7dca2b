"""Helpers for partition sizing and sampling."""

import math

from pyspark.sql import DataFrame, SparkSession

SAMPLES_PER_PARTITION = 100
_MAX_SKETCH_PARTITIONS = 10_000
_NARROW_ROWS_PER_FILE = 1_000_000


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def sample_for_partitioning(df: DataFrame, column: str) -> DataFrame:
    """Sample about ``SAMPLES_PER_PARTITION`` values of a column per shuffle partition.

    As in Spark's range partitioner, the sample only determines how rows are assigned to tasks.
    Every row is still processed, and results do not depend on the sample.
    """
    n_samples = SAMPLES_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
    return df.select(column).sample(
        fraction=n_samples / max(df.count(), n_samples), seed=0
    )


def limit_sketch_partitions(df: DataFrame) -> DataFrame:
    """Cap the partition count before a sketch aggregation.

    Each partition produces one sketch per group, and a single task merges a group's sketches. A
    table with a million file splits would send that task tens of gigabytes.
    """
    return df.coalesce(
        max(_MAX_SKETCH_PARTITIONS, df.sparkSession.sparkContext.defaultParallelism)
    )


def estimate_file_count(spark: SparkSession, n_rows: int) -> int:
    """Return the output file count for ``n_rows`` narrow rows, with at least one file per core.

    A shuffle partition count tuned for wide rows would produce too many small files.
    """
    return max(
        spark.sparkContext.defaultParallelism, math.ceil(n_rows / _NARROW_ROWS_PER_FILE)
    )


def partition_for_write(df: DataFrame, n_rows: int = 0) -> DataFrame:
    """Coalesce to the file count for about ``n_rows`` narrow rows (a small table by default)."""
    return df.coalesce(estimate_file_count(df.sparkSession, n_rows))
