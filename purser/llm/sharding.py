"""Shard a table along a Hilbert curve over several clustering columns.

Rows that are close on the curve are close in every dimension, so each shard covers a narrow range
of each column and a filter on any of them can skip most shards.

The layout is computed from only the dimensions and the key. Other columns are read, shuffled and
written once each, and no step requires a Python worker.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate
from operator import and_
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from purser.llm.columns import (
    bind,
    search_sorted,
    quantile_bucket,
    hash_to_unit_interval,
    make_temp_column_names,
    with_exclusive_cumsum,
)
from purser.operators.partitions import get_shuffle_partitions
from purser.sources.files import read_json, require_absent, write_json
from purser.sources.scratch import scratch_scope, stage

# The index and its fractional tie-breaker are summed in a double, so they share its precision.
_MAX_INDEX_BITS = 36


def hilbert_index(coords: Sequence[Column], n_bits: int) -> Column:
    """Return the Hilbert index of a point with ``n_bits`` bits per coordinate.

    Uses Skilling's algorithm (2004): undo the curve's reflections and axis swaps from the coarsest
    level down. The interleaved bits are then the Gray code of the index.
    """
    steps = F.sequence(F.lit(0), F.lit(n_bits * len(coords) - 1))

    def get_axis_and_bit(step: Column) -> tuple[Column, Column]:
        level = F.floor(step / len(coords)).cast("int")
        return step % len(coords), F.call_function(
            "shiftright", F.lit(1 << n_bits - 1), level
        )

    def reflect_or_swap(point: Column, step: Column) -> Column:
        axis, bit = get_axis_and_bit(step)
        is_reflected = point[axis].bitwiseAND(bit) != 0
        swap_mask = point[0].bitwiseXOR(point[axis]).bitwiseAND(bit - 1)

        def update_coordinate(coordinate: Column, i: Column) -> Column:
            mask = F.when(is_reflected, F.when(i == 0, bit - 1)).when(
                i.isin(0, axis), swap_mask
            )
            return coordinate.bitwiseXOR(F.coalesce(mask, F.lit(0)))

        return F.transform(point, update_coordinate)

    def decode(point: Column) -> Column:
        def append_bit(index: Column, step: Column) -> Column:
            axis, bit = get_axis_and_bit(step)
            return (
                2 * index + (index + (point[axis].bitwiseAND(bit) != 0).cast("int")) % 2
            )

        return F.aggregate(steps, F.lit(0).cast("bigint"), append_bit)

    return bind(
        F.aggregate(steps, F.array(*coords).cast("array<bigint>"), reflect_or_swap),
        decode,
    )


@scratch_scope()
def _compute_cell_edges(
    rows: DataFrame, dimensions: Sequence[str], n_cells: int
) -> list[dict[int, Any]]:
    """Return the lower bound of each non-empty cell per dimension, using exact value counts.

    A value is assigned to a cell by the quantile of its midpoint rank, with nulls ordered first.
    """
    names = [f"value_{i}" for i in range(len(dimensions))]
    values = rows.select(*dimensions).toDF(*names)
    grouping_set_idx = F.array_position(F.array(*map(F.grouping, names)), 0) - 1
    counts = values.groupingSets([[name] for name in names], *names).agg(
        grouping_set_idx.alias("dimension"), F.count("*").alias("n")
    )
    # Each dimension counts every row once, so cell ids run consecutively across dimensions.
    ranked = with_exclusive_cumsum(counts, ["dimension", *names], "n", "before")
    midpoint = (F.col("before") + F.col("n") / 2) / max(rows.count(), 1)
    cell_mins = ranked.groupBy(F.floor(midpoint * n_cells).alias("cell")).agg(
        *map(F.min, names)
    )

    edges: list[dict[int, Any]] = [{} for _ in dimensions]
    for global_cell, *min_values in sorted(
        cell_mins.collect(), key=lambda row: row.cell
    ):
        dimension, cell = divmod(global_cell, n_cells)
        if min_values[dimension] is not None:
            edges[dimension][cell] = min_values[dimension]
    return edges


def _curve_index(rows: DataFrame, dimensions: Sequence[str], n_bits: int) -> Column:
    coords = []
    for name, edges in zip(
        dimensions, _compute_cell_edges(rows, dimensions, 2**n_bits)
    ):
        bounds = F.lit(list(edges.values())).cast(
            ArrayType(rows.select(name).schema[0].dataType)
        )
        coords.append(
            F.lit([0, *edges])[search_sorted(bounds, len(edges), F.col(name))]
        )
    return hilbert_index(coords, n_bits)


@scratch_scope()
def _partition_curve(
    rows: DataFrame, position: str, n_tasks: int
) -> tuple[Column, list[int]]:
    """Split the curve into one range per task; return the range id and row offsets (total last)."""
    positions = stage(rows.select(position), "positions")
    range_id = quantile_bucket(positions, position, n_tasks)
    sizes = dict(positions.groupBy(range_id).count().collect())
    return range_id, list(
        accumulate((sizes.get(i, 0) for i in range(n_tasks)), initial=0)
    )


def assign_shards(
    rows: DataFrame,
    dimensions: Sequence[str],
    n_shards: int,
    *,
    key: str = "doc_id",
    n_bits: int = 6,
) -> DataFrame:
    """Add ``curve_index``, ``shard`` and ``slot`` (the zero-based position within the shard).

    Each dimension, of any orderable type, is binned into ``2 ** n_bits`` equal-frequency cells,
    with nulls in the lowest. Shards are contiguous curve ranges whose row counts differ by at most
    one, so a skewed cell is split across shards by a hash of the key. Rows with the same cell and
    key, including null keys, get adjacent positions in arbitrary order.
    """
    if n_shards < 1 or not 0 < n_bits * len(dimensions) <= _MAX_INDEX_BITS:
        raise ValueError(
            f"there must be a shard, and 1 to {_MAX_INDEX_BITS} bits in all"
        )
    index, position, range_id, rank = make_temp_column_names(
        rows, "index", "position", "stretch", "rank"
    )
    indexed = rows.withColumn(index, _curve_index(rows, dimensions, n_bits))
    positioned = indexed.withColumn(position, F.col(index) + hash_to_unit_interval(key))
    n_tasks = get_shuffle_partitions(rows.sparkSession)
    range_expr, row_offsets = _partition_curve(positioned, position, n_tasks)

    partitioned = positioned.withColumn(range_id, range_expr).repartitionById(
        n_tasks, range_id
    )
    local_rank = (
        F.row_number().over(Window.partitionBy(range_id).orderBy(position, index, key))
        - 1
    )
    range_offset = F.lit(row_offsets).cast("array<bigint>")[F.col(range_id)]
    ranked = partitioned.withColumn(rank, range_offset + local_rank)
    size, remainder = divmod(row_offsets[-1], n_shards)
    shard = F.greatest(
        F.floor(F.col(rank) / (size + 1)),
        F.floor((F.col(rank) - remainder) / max(size, 1)),
    )
    slot = F.col(rank) - shard * size - F.least(shard, F.lit(remainder))
    output_cols = {
        "curve_index": F.col(index),
        "shard": shard.cast("int"),
        "slot": slot,
    }
    return ranked.withColumns(output_cols).drop(index, position, range_id, rank)


@dataclass(frozen=True)
class Shards:
    """A Parquet dataset partitioned by shard, with a manifest of per-shard min/max statistics."""

    spark: SparkSession
    path: str

    @classmethod
    def write(
        cls,
        rows: DataFrame,
        path: str,
        dimensions: Sequence[str],
        n_shards: int,
        **options: Any,
    ) -> "Shards":
        """Write the result of ``assign_shards`` to a new directory, sorting each file by slot."""
        shards = cls(rows.sparkSession, path)
        require_absent(shards.spark, path)
        assigned = assign_shards(rows, dimensions, n_shards, **options)
        ordered = assigned.sortWithinPartitions("shard", "slot")
        ordered.write.parquet(f"{path}/rows", partitionBy="shard")
        write_json(shards.spark, f"{path}/schema.json", assigned.schema.jsonValue())
        ranges = [
            F.struct(F.min(name).alias("low"), F.max(name).alias("high")).alias(name)
            for name in dimensions
        ]
        stats = [F.count("*").alias("n_rows"), F.struct(*ranges).alias("ranges")]
        shards.rows().groupBy("shard").agg(*stats).write.parquet(f"{path}/manifest")
        return shards

    def rows(self) -> DataFrame:
        schema = StructType.fromJson(read_json(self.spark, f"{self.path}/schema.json"))
        return self.spark.read.schema(schema).parquet(f"{self.path}/rows")

    def manifest(self) -> DataFrame:
        """Return ``shard, n_rows, ranges``, with ``low`` and ``high`` bounds for each dimension."""
        return self.spark.read.parquet(f"{self.path}/manifest")

    def overlapping(self, bounds: Mapping[str, tuple[Any, Any]]) -> list[int]:
        """Return the shards that may contain rows within the inclusive per-dimension ``bounds``."""
        ranges = F.col("ranges")
        overlaps = (
            (ranges[name]["low"] <= high) & (ranges[name]["high"] >= low)
            for name, (low, high) in bounds.items()
        )
        candidates = (
            self.manifest().where(reduce(and_, overlaps, F.lit(True))).select("shard")
        )
        return sorted(row.shard for row in candidates.collect())

    def within(self, bounds: Mapping[str, tuple[Any, Any]]) -> DataFrame:
        """Return the rows within the inclusive ``bounds``, reading only ``overlapping`` shards."""
        filters = (
            F.col(name).between(low, high) for name, (low, high) in bounds.items()
        )
        return self.rows().where(
            reduce(and_, filters, F.col("shard").isin(self.overlapping(bounds)))
        )
