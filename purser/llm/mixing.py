"""Mix sources to target weights using Sainte-Laguë apportionment of fixed-size blocks.

The mix consists of blocks with the same token count. Blocks are allocated to sources by highest
quotient, one shard at a time, so every shard has a whole number of blocks from each source and
approximates the target mix on its own.

Block selection is seeded. Each source's documents are shuffled onto a ring, and its quota is read
from consecutive blocks, starting at a random block. As a result, no token is repeated until all
others have been used, and at most two documents per source are split.

Planning needs only per-source totals. Each ring is split into arcs (ranges of the ordering hash),
so a source of any size is distributed across all tasks.
"""

import math
import random
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate, pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from purser.llm.apportion import allocate_capped_shares, sainte_lague
from purser.llm.columns import (
    WORD_PATTERN,
    search_sorted,
    count_matches,
    hash_to_unit_interval,
    make_temp_column_names,
    text_or_empty,
)
from purser.operators.joins import choose_join_strategy
from purser.operators.partitions import partition_for_write, get_shuffle_partitions
from purser.sources.scratch import stage
from purser.sources.tables import create_literal_table

Source = str | None

_ARCS_PER_PARTITION = 4
_MIN_BLOCKS_PER_TARGET = 200


class Allocation(NamedTuple):
    """A source's available token count, target token count, and block quota for each shard."""

    size: int
    target: float
    quotas: tuple[int, ...]


@dataclass(frozen=True)
class MixPlan:
    block_size: int
    n_shards: int
    allocations: dict[Source, Allocation]


def plan_mix(
    sizes: Mapping[Source, int],
    weights: Mapping[Source, float],
    *,
    budget: int | None = None,
    max_epochs: int = 3,
    max_block_size: int = 2048,
    n_shards: int = 16,
) -> MixPlan:
    """Allocate ``budget`` tokens (by default, the total available) across the sources.

    Each target is capped at ``max_epochs`` times the source size, and sources without a weight get
    no tokens. The block size is chosen so that the smallest target spans a few hundred blocks,
    which limits the error from rounding to whole blocks.
    """
    if any(weight < 0 for weight in weights.values()):
        raise ValueError("weights must not be negative")
    token_caps = [Fraction(max_epochs * size) for size in sizes.values()]
    source_weights = [Fraction(weights.get(source, 0)) for source in sizes]
    total_tokens = sum(sizes.values()) if budget is None else budget
    targets = allocate_capped_shares(Fraction(total_tokens), source_weights, token_caps)

    min_target = min(filter(None, targets), default=0)
    block_size = max(1, min(max_block_size, min_target // _MIN_BLOCKS_PER_TARGET))
    n_blocks = round(sum(targets) / block_size)
    block_caps = [cap // block_size for cap in token_caps]
    cum_blocks = [
        sainte_lague(targets, n_blocks * n // n_shards, block_caps)
        for n in range(n_shards + 1)
    ]
    allocations = {
        source: Allocation(
            size, float(target), tuple(b - a for a, b in pairwise(blocks))
        )
        for (source, size), target, blocks in zip(
            sizes.items(), targets, zip(*cum_blocks)
        )
    }
    return MixPlan(block_size, n_shards, allocations)


def word_count() -> Column:
    return count_matches(text_or_empty(), WORD_PATTERN)


def _integer_divide(dividend: Column, divisor: Column) -> Column:
    return F.call_function("div", dividend, divisor)


class SourceRings:
    """Documents shuffled onto one ring per ``source`` for block sampling.

    ``size`` returns a row's token count and defaults to the word count. Null is treated as a
    separate source. Every row is a document, including duplicates and rows with a null id, but rows
    of size 0 are never selected. Results depend on the data and seed, not on the partitioning.
    """

    def __init__(
        self, docs: DataFrame, *, size: Callable[[], Column] = word_count, seed: int = 0
    ) -> None:
        self._seed = seed
        self._working = make_temp_column_names(
            docs, "size", "draw", "arc", "ring", "start"
        )
        size_col, hash_col, arc_col, _, _ = self._working
        n_arcs = _ARCS_PER_PARTITION * get_shuffle_partitions(docs.sparkSession)
        unit_hash = hash_to_unit_interval(F.lit(seed), "doc_id", "text")
        source = F.col("source").cast("string")
        arc_index = F.floor(unit_hash * n_arcs)
        self._rows = docs.withColumns(
            {
                size_col: F.coalesce(size(), F.lit(0)).cast("bigint"),
                hash_col: unit_hash,
                arc_col: F.struct(source.alias("source"), arc_index.alias("number")),
            }
        )
        arcs = self._rows.groupBy(arc_col).agg(F.sum(size_col).alias("size"))
        self._arcs = stage(
            partition_for_write(arcs.select(f"{arc_col}.*", "size")), "arcs"
        )

    def sizes(self) -> dict[Source, int]:
        """Return the token count per source, sorted by name in code point order, nulls last."""
        totals = self._arcs.groupBy("source").agg(F.sum("size")).collect()
        return dict(sorted(totals, key=lambda row: (row.source is None, row.source)))

    def _arc_table(self, plan: MixPlan) -> DataFrame:
        """Return each arc with its source's allocation and its offset from the starting block."""
        records = []
        for source, (size, target, quotas) in plan.allocations.items():
            n_blocks = max(1, math.ceil(size / plan.block_size))
            first_block = random.Random(f"{self._seed} {source!r}").randrange(n_blocks)
            shard_ends = [blocks * plan.block_size for blocks in accumulate(quotas)]
            records.append(
                (source, size, target, first_block * plan.block_size, shard_ends)
            )
        schema = "name string, length bigint, target double, first bigint, shard_ends array<bigint>"
        rings = create_literal_table(self._arcs.sparkSession, records, schema)
        running_total = F.sum("size").over(
            Window.partitionBy("source").orderBy("number")
        )
        arcs = self._arcs.withColumn("before", running_total - F.col("size"))
        joined = arcs.join(rings, F.col("source").eqNullSafe(F.col("name")))
        arc_start = (F.col("before") - F.col("first")).alias("opening")
        columns = ["source", "number", "length", "target", "shard_ends", arc_start]
        return stage(partition_for_write(joined.select(*columns)), "rings")

    def _placed(self, plan: MixPlan) -> DataFrame:
        """Return each row with its ring metadata and its token offset from the starting block."""
        size_col, hash_col, arc_col, ring_col, start_col = self._working
        arcs = self._arc_table(plan)
        arc_lookup = arcs.select(
            F.struct("source", "number").alias(arc_col),
            F.struct("length", "target", "shard_ends", "opening").alias(ring_col),
        )
        window = Window.partitionBy(arc_col).orderBy(hash_col, "doc_id", size_col)
        offset_in_arc = F.sum(size_col).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ) - F.col(size_col)
        position = F.pmod(
            F.col(ring_col)["opening"] + offset_in_arc, self._ring_length()
        )
        return self._rows.join(
            arc_lookup.hint(choose_join_strategy(arcs)), arc_col
        ).withColumn(start_col, position)

    def _ring_length(self) -> Column:
        return F.greatest(F.col(self._working[3])["length"], F.lit(1))

    def selection(self, plan: MixPlan) -> DataFrame:
        """Return every row with ``size``, ``source_size``, its source's ``target``, and ``taken``.

        ``taken`` counts the row's tokens in the selected blocks, including repeats.
        """
        size, _, _, ring, start = map(F.col, self._working)
        length = self._ring_length()
        n_selected = F.element_at(ring["shard_ends"], -1)
        full_epochs = _integer_divide(n_selected, length)
        remainder = n_selected % length

        def count_remainder_before(position: Column) -> Column:
            wrapped_tokens = _integer_divide(position, length) * remainder
            return wrapped_tokens + F.least(position % length, remainder)

        taken = (
            full_epochs * size
            + count_remainder_before(start + size)
            - count_remainder_before(start)
        )
        output_cols = {
            "size": size,
            "source_size": ring["length"],
            "target": ring["target"],
        }
        return (
            self._placed(plan)
            .withColumns(output_cols | {"taken": taken})
            .drop(*self._working)
        )

    def documents(self, plan: MixPlan) -> DataFrame:
        """Return the mix as whole documents, one row per occurrence, with ``epoch`` and ``shard``.

        Each document is assigned to the block that contains its middle token.
        """
        size, _, _, ring, start = map(F.col, self._working)
        length = self._ring_length()
        n_selected = F.element_at(ring["shard_ends"], -1)
        midpoint = (start + F.shiftright(size, 1)) % length
        selected = self._placed(plan).where((size > 0) & (midpoint < n_selected))
        (position_col,) = make_temp_column_names(selected, "use")
        exploded = selected.withColumn(
            position_col, F.explode(F.sequence(midpoint, n_selected - 1, length))
        )
        output_cols = {
            "epoch": _integer_divide(F.col(position_col), length).cast("int"),
            "shard": search_sorted(
                ring["shard_ends"], plan.n_shards, F.col(position_col)
            ),
        }
        return exploded.withColumns(output_cols).drop(*self._working, position_col)
