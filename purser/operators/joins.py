"""Skew-aware joins of a lookup table of fitted values onto a large table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField

from purser.operators.partitions import (
    SAMPLES_PER_PARTITION,
    sample_for_partitioning,
    get_shuffle_partitions,
)

BROADCAST = "broadcast"

_WORD_BYTES = 8
_HASH_JOIN_PARTITION_BYTES = 64 * 2**20


def _estimate_field_bytes(field: StructField) -> Column:
    if isinstance(field.dataType, StringType):
        payload_bytes = F.octet_length(field.name)
    elif isinstance(field.dataType, ArrayType):
        payload_bytes = F.array_size(field.name) * _WORD_BYTES
    else:
        payload_bytes = F.lit(0)
    return F.coalesce(payload_bytes, F.lit(0)).cast("bigint") + _WORD_BYTES


def _get_broadcast_threshold(spark: SparkSession) -> int:
    return spark._jconf.autoBroadcastJoinThreshold()


def choose_join_strategy(df: DataFrame) -> str:
    """Choose a join hint by size for a materialized table of numbers, strings and numeric arrays.

    Uses a broadcast join if the table is within ``spark.sql.autoBroadcastJoinThreshold``, a shuffle
    hash join if each partition fits in memory, and otherwise a sort-merge join, which can spill.
    The size is computed from the rows because Spark's own estimate uses the Parquet file size,
    which can be far smaller than the uncompressed data.
    """
    spark = df.sparkSession
    row_bytes = sum(map(_estimate_field_bytes, df.schema), F.lit(_WORD_BYTES))
    total_bytes = df.agg(F.sum(row_bytes)).first()[0] or 0
    if total_bytes <= _get_broadcast_threshold(spark):
        return BROADCAST
    fits_hash_join = total_bytes <= _HASH_JOIN_PARTITION_BYTES * get_shuffle_partitions(
        spark
    )
    return "shuffle_hash" if fits_hash_join else "merge"


def _find_hot_keys(df: DataFrame, key: str) -> list:
    """Return keys that would fill half a shuffle partition (at most about two per partition)."""
    if df.isStreaming:
        return []
    sample_counts = sample_for_partitioning(df, key).dropna().groupBy(key).count()
    return [
        row[key]
        for row in sample_counts.where(
            F.col("count") >= SAMPLES_PER_PARTITION / 2
        ).collect()
    ]


def preaggregate_hot_keys(df: DataFrame, key: str, count_col: str) -> DataFrame:
    """Aggregate duplicate rows of hot keys, adding each row's frequency as ``count_col``.

    This removes join skew if the other columns have low cardinality. Only hot keys, detected by
    sampling, are aggregated, which avoids an extra shuffle of the whole table.
    """
    weighted_df = df.withColumn(count_col, F.lit(1).cast("bigint"))
    hot_keys = _find_hot_keys(df, key)
    if not hot_keys:
        return weighted_df
    is_hot = F.col(key).isin(hot_keys)
    aggregated_df = (
        df.where(is_hot).groupBy(*df.columns).agg(F.count("*").alias(count_col))
    )
    return weighted_df.where(~is_hot.eqNullSafe(True)).unionByName(aggregated_df)


def _left_join(
    df: DataFrame, lookup_df: DataFrame, key: str, *extra_conditions: Column
) -> DataFrame:
    keys_match = F.col(key).eqNullSafe(F.col("_table_key"))
    right_df = lookup_df.withColumnRenamed(key, "_table_key")
    return df.join(right_df, [keys_match, *extra_conditions], "left").drop("_table_key")


def _salted_join(
    df: DataFrame, lookup_df: DataFrame, key: str, strategy: str, hot_keys: list | None
) -> DataFrame:
    n_salts = get_shuffle_partitions(df.sparkSession)
    hot_keys = _find_hot_keys(df, key) if hot_keys is None else hot_keys
    is_hot = F.col(key).isNull() | F.col(key).isin(hot_keys)
    # Salt by input partition ID: unlike a row hash it also distributes exact duplicates, and
    # unlike a random number it is stable across task retries.
    row_salt = F.when(is_hot, F.spark_partition_id() % n_salts).otherwise(0)
    exploded_salts = F.explode(
        F.sequence(F.lit(0), F.when(is_hot, n_salts - 1).otherwise(0))
    )
    salted_df = df.withColumn("_salt", row_salt)
    salted_lookup_df = lookup_df.withColumn("_table_salt", exploded_salts).hint(
        strategy
    )
    salts_match = F.col("_salt") == F.col("_table_salt")
    return _left_join(salted_df, salted_lookup_df, key, salts_match).drop(
        "_salt", "_table_salt"
    )


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    *,
    needed: Column | None = None,
    strategy: str | None = None,
    hot_keys: list | None = None,
) -> DataFrame:
    """Left join ``df`` to ``lookup_df``, a materialized table with one row per join key.

    The join is null-safe. A small lookup table is broadcast. Otherwise both sides are shuffled,
    with hot keys salted across all partitions. Hot keys are detected by sampling unless passed in
    ``hot_keys``; streams must pass them explicitly. Rows where ``needed`` is not true bypass the
    shuffle, so their lookup columns may be null. Pass a ``strategy`` from ``choose_join_strategy``
    to skip size estimation.
    """
    strategy = strategy or choose_join_strategy(lookup_df)
    if strategy == BROADCAST:
        return _left_join(df, F.broadcast(lookup_df), key)
    if needed is None:
        return _salted_join(df, lookup_df, key, strategy, hot_keys)
    joined_df = _salted_join(df.where(needed), lookup_df, key, strategy, hot_keys)
    return joined_df.unionByName(
        df.where(~needed.eqNullSafe(True)), allowMissingColumns=True
    )
