"""Distributed row numbering and running totals that avoid sorting a table or group in one task.

A standard window sorts each window partition in a single task. These operators split the sort order
into ranges, process them in parallel, and offset each by the totals of the preceding ranges.
"""

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from purser.operators.partitions import sample_for_partitioning, get_shuffle_partitions
from purser.sources.scratch import stage

# Range buckets are hash-partitioned, so several per partition are needed to balance the load.
_RANGE_BUCKETS_PER_PARTITION = 4


def with_row_index(
    df: DataFrame, order_by: Sequence[Column | str], index_col: str
) -> DataFrame:
    """Add a consecutive, zero-based bigint row index in the given sort order."""
    id_columns = {
        "_slice": F.spark_partition_id(),
        "_place": F.monotonically_increasing_id(),
    }
    # Materialize the sorted rows so their IDs stay stable if executors are lost later.
    sorted_df = stage(df.orderBy(*order_by).withColumns(id_columns), "sorted")
    partition_stats = (
        sorted_df.groupBy("_slice").agg(F.count("*"), F.min("_place")).collect()
    )

    n_partitions = 1 + max(
        (partition_id for partition_id, _, _ in partition_stats), default=0
    )
    sizes = [0] * n_partitions
    min_ids = [0] * n_partitions
    for partition_id, size, min_id in partition_stats:
        sizes[partition_id], min_ids[partition_id] = size, min_id
    offsets = [
        start - base_id for start, base_id in zip(accumulate(sizes, initial=0), min_ids)
    ]
    row_index = F.col("_place") + F.lit(offsets)[F.col("_slice")]
    return sorted_df.withColumn(index_col, row_index).drop(*id_columns)


def _with_range_buckets(df: DataFrame, order_col: str) -> DataFrame:
    """Add ``_slice``, the index of roughly equal-sized buckets in ascending ``order_col`` order."""
    n_buckets = _RANGE_BUCKETS_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
    probabilities = [i / n_buckets for i in range(1, n_buckets)]
    edges = sample_for_partitioning(df, order_col).approxQuantile(
        order_col, probabilities, 0.25 / n_buckets
    )
    # Always include zero in the splits because Bucketizer needs at least two buckets.
    splits = sorted({-math.inf, 0.0, *edges, math.inf})
    bucketed_df = Bucketizer(
        splits=splits, inputCol=order_col, outputCol="_slice"
    ).transform(df)
    return bucketed_df.withColumn("_slice", F.col("_slice").cast("int"))


def running_totals(
    df: DataFrame,
    by: Sequence[str],
    order_col: str,
    value_cols: Sequence[str],
    *,
    descending: bool = False,
) -> DataFrame:
    """Compute cumulative sums of ``value_cols`` per ``by`` group, ordered by ``order_col``.

    ``order_col`` must be numeric, have no missing values and be unique within each group, as after
    a ``groupBy``. For each value column ``n``, adds ``n_so_far``, the running total including the
    current row, and ``n_total``, the group total.
    """
    bucketed_df = _with_range_buckets(stage(df, "totals"), order_col)
    direction = F.desc_nulls_first if descending else F.asc_nulls_first
    total_cols = {name: f"{name}_total" for name in value_cols}

    # Add one offset row per group and bucket, holding the sums of the preceding buckets. Its sort
    # key is null, so it sorts first within the bucket.
    group_window = Window.partitionBy(*by).orderBy(direction("_slice"))
    preceding_buckets = group_window.rowsBetween(Window.unboundedPreceding, -1)
    all_buckets = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    bucket_totals = bucketed_df.groupBy(*by, "_slice").agg(
        *(F.sum(c).alias(c) for c in value_cols)
    )
    offsets_df = bucket_totals.select(
        *by,
        "_slice",
        *(F.sum(name).over(preceding_buckets).alias(name) for name in value_cols),
        *(
            F.sum(name).over(all_buckets).alias(total_col)
            for name, total_col in total_cols.items()
        ),
    )

    running_window = (
        Window.partitionBy("_slice", *by)
        .orderBy(direction(order_col))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    cumulative_df = bucketed_df.unionByName(
        offsets_df, allowMissingColumns=True
    ).select(
        *df.columns,
        *(
            F.sum(name).over(running_window).alias(f"{name}_so_far")
            for name in value_cols
        ),
        *(
            F.first(total_col).over(running_window).alias(total_col)
            for total_col in total_cols.values()
        ),
    )
    return cumulative_df.where(F.col(order_col).isNotNull())
