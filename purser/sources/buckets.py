"""Parquet directories bucketed and sorted by a join key to avoid shuffles.

Spark stores bucketing metadata in the catalog rather than in the files, so each directory is
registered as an external table just long enough to write it or plan a scan.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from purser.sources.files import qualify_path


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    table_name = f"purser_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def bucket_id(key: str, n_buckets: int) -> Column:
    return F.pmod(F.hash(key), F.lit(n_buckets))


def write_buckets(
    df: DataFrame, path: str, key: str, n_buckets: int, *, shuffle: bool = True
) -> None:
    """Write a new directory with one file per bucket, sorted by the key.

    Input that is already bucketed this way needs no ``shuffle``; each task then writes its own
    files.
    """
    partitioned_df = (
        df.repartitionById(n_buckets, bucket_id(key, n_buckets)) if shuffle else df
    )
    writer = partitioned_df.write.bucketBy(n_buckets, key).sortBy(key)
    with _temporary_table_name(df.sparkSession) as table_name:
        writer.saveAsTable(
            table_name, format="parquet", path=qualify_path(df.sparkSession, path)
        )


def read_buckets(
    spark: SparkSession, path: str, schema: str, key: str, n_buckets: int
) -> DataFrame:
    """Read a directory written by ``write_buckets``. The key and bucket count must match."""
    location = qualify_path(spark, path).replace("\\", "\\\\").replace("'", "\\'")
    with _temporary_table_name(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({schema}) USING parquet "
            f"CLUSTERED BY (`{key}`) SORTED BY (`{key}`) INTO {n_buckets} BUCKETS "
            f"LOCATION '{location}'"
        )
        return spark.table(table_name)
