"""Group near-duplicate documents using SimHash fingerprints and multi-index hashing.

If two fingerprints differ in at most ``d`` bits, one of their ``m`` segments differs in at most
``d // m`` (Norouzi et al., 2012). Each segment therefore indexes a hash table, which is probed with
the small Hamming ball around each segment value. Candidates are then verified on all 64 bits, with
no false negatives.

Fingerprints are deduplicated before the search. Skewed buckets are salted into cells that go to
different tasks, and each task emits only the edges needed to connect the components it finds.
"""

from collections.abc import Iterator
from itertools import chain, combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from purser.llm.columns import bind, select_id_and_text, lower_ascii, words
from purser.llm.components import (
    EDGES_SCHEMA,
    connected_components,
    contract_edge_chunks,
)
from purser.llm.workers import (
    slice_by_budget,
    offsets_of,
    positions_in_runs,
    ship_library,
)
from purser.operators.joins import choose_join_strategy, lookup
from purser.operators.partitions import partition_for_write
from purser.sources.scratch import scratch_path, scratch_scope, stage
from purser.sources.tables import write_parquet_table

_BITS = 64
_HALF = _BITS // 2
_COMPARISONS_PER_BATCH = 2**20


def _shingle_hashes(all_words: Column, shingle_words: int) -> Column:
    starts = F.sequence(
        F.lit(1), F.greatest(F.size(all_words) - shingle_words + 1, F.lit(1))
    )
    hashes = F.transform(
        starts,
        lambda start: F.xxhash64(
            F.concat_ws(" ", F.slice(all_words, start, shingle_words))
        ),
    )
    return F.when(F.size(all_words) > 0, hashes)


def _majority_bits(votes: Column, n_shingles: Column) -> Column:
    def compute_bit_pair(packed_counts: Column, bit: Column) -> Column:
        low = packed_counts.bitwiseAND(2**_HALF - 1)
        high = F.shiftright(packed_counts, _HALF)
        low_bit, high_bit = (
            (2 * count > n_shingles).cast("bigint") for count in (low, high)
        )
        return F.call_function("shiftleft", low_bit + F.shiftleft(high_bit, _HALF), bit)

    zero = F.lit(0).cast("bigint")
    bits = F.aggregate(
        F.transform(votes, compute_bit_pair), zero, lambda acc, x: acc.bitwiseOR(x)
    )
    return F.coalesce(bits, zero)


def fingerprints(docs: DataFrame, *, shingle_words: int = 3) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and the row count ``n_rows`` per distinct (id, text) pair.

    A bit of the bigint fingerprint is set if it is set in the XXH64 of more than half the shingles.
    Shingles are n-grams of ``shingle_words`` words, with ASCII letters lowercased. A shorter text
    is a single shingle, and a text that is null or has no words gets fingerprint 0.
    """
    hashes = bind(
        words(lower_ascii(F.col("text"))), lambda w: _shingle_hashes(w, shingle_words)
    )
    hashed = select_id_and_text(docs).select(
        "doc_id", F.xxhash64("text").alias("text"), hashes.alias("h")
    )
    shingles = hashed.select(
        "doc_id", "text", F.posexplode_outer("h").alias("place", "hash")
    )
    # Each sum packs two bit counters, one in each half of a bigint. Shingles are aggregated
    # map-side, so only one row per document is shuffled.
    votes = [
        F.expr(f"sum(shiftright(hash, {bit}) & {1 + 2**_HALF})") for bit in range(_HALF)
    ]
    counts = shingles.groupBy("doc_id", "text").agg(
        F.array(*votes).alias("votes"),
        F.count("hash").alias("n_shingles"),
        F.count_if(F.coalesce("place", F.lit(0)) == 0).alias("n_rows"),
    )
    fingerprint = _majority_bits(F.col("votes"), F.col("n_shingles"))
    return counts.select("doc_id", fingerprint.alias("fingerprint"), "n_rows")


def _hamming_ball(n_bits: int, radius: int) -> list[int]:
    """Return all masks of width ``n_bits`` with at most ``radius`` bits set."""
    choices = chain.from_iterable(
        combinations(range(n_bits), n) for n in range(radius + 1)
    )
    return [sum(1 << bit for bit in bits) for bits in choices]


def _build_bucket_entries(nodes: DataFrame, n_segments: int) -> DataFrame:
    """Return ``bucket, member`` per segment. A bucket is the segment index followed by its bits."""
    width = _BITS // n_segments
    buckets = [
        F.shiftright("fingerprint", i * width).bitwiseAND(2**width - 1) + (i << width)
        for i in range(n_segments)
    ]
    member = F.struct("fingerprint", "node")
    return nodes.select(
        F.explode(F.array(*buckets)).alias("bucket"), member.alias("member")
    )


def _find_candidate_cell_pairs(
    entries: DataFrame, masks: list[int], cell_size: int
) -> DataFrame:
    """Return ``seekers, members`` for each cell pair whose buckets differ by one of ``masks``."""
    sizes = entries.groupBy("bucket").agg(
        F.ceil(F.count("*") / cell_size).alias("n_cells")
    )
    n_entries = entries.count()
    skewed = stage(
        partition_for_write(sizes.where(F.col("n_cells") > 1), n_entries), "crowded"
    )
    n_cells = F.coalesce("n_cells", F.lit(1))
    salt = F.pmod(F.xxhash64("member"), n_cells).alias("cell")
    by_cell = lookup(entries, skewed, "bucket").groupBy("bucket", salt)
    cell_members = by_cell.agg(F.collect_list("member").alias("members"))
    cells = stage(partition_for_write(cell_members, n_entries), "cells")

    # Distance is symmetric, so a cell probes only lower buckets, plus its own if not a singleton.
    probe = F.col("bucket").bitwiseXOR(F.col("mask"))
    bucket = F.col("bucket")
    needs_self_probe = (F.size("members") > 1) | (F.col("cell") > 0)
    probes = (
        cells.withColumn("mask", F.explode(F.lit(masks).cast("array<bigint>")))
        .where((probe < bucket) | ((probe == bucket) & needs_self_probe))
        .select(probe.alias("bucket"), F.col("members").alias("seekers"))
    )
    all_salts = F.explode(F.sequence(F.lit(0).cast("bigint"), n_cells - 1))
    salted = lookup(probes, skewed, "bucket").select(
        "bucket", all_salts.alias("cell"), "seekers"
    )
    return salted.join(cells.hint("merge"), ["bucket", "cell"]).select(
        "seekers", "members"
    )


def _unpack(cells: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    members = cells.flatten()
    bits = members.field("fingerprint").to_numpy().view(np.uint64)
    return (
        cells.value_lengths().to_numpy().astype(np.int64),
        bits,
        members.field("node").to_numpy(),
    )


def _iter_verified_edges(
    batch: pa.RecordBatch, max_distance: int
) -> Iterator[np.ndarray]:
    n_left, left_bits, left_nodes = _unpack(batch["seekers"])
    n_right, right_bits, right_nodes = _unpack(batch["members"])
    left_offsets = offsets_of(n_left)
    right_offsets = offsets_of(n_right)
    n_comparisons = n_left * n_right
    for chunk in slice_by_budget(n_comparisons, _COMPARISONS_PER_BATCH):
        row = np.repeat(np.arange(chunk.start, chunk.stop), n_comparisons[chunk])
        left_idx, right_idx = np.divmod(
            positions_in_runs(n_comparisons[chunk]), n_right[row]
        )
        left_idx = left_idx + left_offsets[row]
        right_idx = right_idx + right_offsets[row]
        is_match = (
            np.bitwise_count(left_bits[left_idx] ^ right_bits[right_idx])
            <= max_distance
        )
        yield np.stack(
            [left_nodes[left_idx[is_match]], right_nodes[right_idx[is_match]]]
        )


def group_fingerprints(
    fingerprinted: DataFrame,
    *,
    max_distance: int = 3,
    n_segments: int = 2,
    cell_size: int = 512,
) -> DataFrame:
    """Add ``component_id`` to the output of ``fingerprints`` and materialize the result.

    ``component_id`` is the minimum id in the connected component, where edges join fingerprints
    within Hamming distance ``max_distance``. Rows with the same id count as one document. Rows with
    a null id are not linked and get a null component. Two segments suit corpora of up to about ten
    billion documents; more segments mean smaller Hamming balls but larger buckets. Neither
    ``n_segments`` nor ``cell_size`` affects the result.
    """
    if n_segments < 2 or _BITS % n_segments:
        raise ValueError(f"n_segments must be at least 2 and divide {_BITS}")
    spark = fingerprinted.sparkSession
    masks = _hamming_ball(_BITS // n_segments, max_distance // n_segments)

    def build_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return contract_edge_chunks(
            chain.from_iterable(_iter_verified_edges(b, max_distance) for b in batches)
        )

    ship_library(spark)
    result_path = scratch_path(spark, "components")
    with scratch_scope():
        staged = stage(
            fingerprinted.select("doc_id", "fingerprint", "n_rows"), "fingerprints"
        )
        representatives = staged.groupBy("fingerprint").agg(
            F.min("doc_id").alias("node")
        )
        n_rows = staged.count()
        nodes = stage(partition_for_write(representatives.dropna(), n_rows), "nodes")
        candidates = _find_candidate_cell_pairs(
            _build_bucket_entries(nodes, n_segments), masks, cell_size
        )
        edges = candidates.mapInArrow(build_edges, EDGES_SCHEMA).distinct()
        components = connected_components(partition_for_write(edges, n_rows))
        with_parents = nodes.join(
            components.hint(choose_join_strategy(components)), "node", "left"
        )
        roots = with_parents.select(
            "fingerprint", F.coalesce("parent", "node").alias("root")
        )
        labelled = lookup(staged, stage(roots, "roots"), "fingerprint")
        component_id = F.when(F.col("doc_id").isNotNull(), F.col("root"))
        return write_parquet_table(
            labelled.withColumn("component_id", component_id).drop("root"), result_path
        )


def drop_near_duplicates(
    docs: DataFrame, *, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Drop near-duplicates, keeping one row with the minimum id from each group.

    Texts with no words are deduplicated as one group. All rows with a null id are kept.
    """
    fingerprinted = fingerprints(docs, shingle_words=shingle_words)
    grouped = group_fingerprints(fingerprinted, max_distance=max_distance).dropna()
    counts = grouped.groupBy("doc_id", "component_id").agg(
        F.sum("n_rows").alias("n_rows")
    )
    is_root = F.col("doc_id") == F.col("component_id")
    affected = stage(counts.where(~is_root | (F.col("n_rows") > 1)), "affected")

    def filter_docs(ids: DataFrame, how: str) -> DataFrame:
        keys = ids.select("doc_id")
        return docs.join(
            keys.hint(choose_join_strategy(keys)), docs["doc_id"] == keys["doc_id"], how
        )

    unaffected = filter_docs(affected, "left_anti")
    duplicated_roots = affected.where(is_root)
    if duplicated_roots.isEmpty():
        return unaffected
    return unaffected.union(
        filter_docs(duplicated_roots, "left_semi").dropDuplicates(["doc_id"])
    )
