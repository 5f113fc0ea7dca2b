"""Embedding table utilities and exact top-k ranking by inner product."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from purser.llm.workers import (
    to_list_array,
    slice_by_budget,
    offsets_of,
    positions_in_runs,
    ship_library,
)

SHORTLISTS_SCHEMA = pa.schema(
    {
        "query_id": pa.int64(),
        "vec_ids": pa.list_(pa.int64()),
        "scores": pa.list_(pa.float64()),
    }
)
_NEIGHBOURS_SCHEMA = pa.schema(
    {
        "query_id": pa.int64(),
        "rank": pa.int32(),
        "vec_id": pa.int64(),
        "score": pa.float64(),
    }
)
_SCORES_PER_BATCH = 2**20


def filter_valid_vectors(embeddings_df: DataFrame) -> DataFrame:
    """Return distinct ``vec_id, embedding`` rows with an id and a finite, non-zero vector."""
    is_finite = F.forall("embedding", lambda x: F.abs(x) < float("inf"))
    is_valid = (
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda x: x != 0)
    )
    vec_id = F.col("vec_id").cast("bigint").alias("vec_id")
    return embeddings_df.where(is_valid).select(vec_id, "embedding").distinct()


def contenders(df: DataFrame, k: int) -> DataFrame:
    """Drop duplicate vectors that cannot appear in any query's top ``k``.

    Identical vectors tie for every query, and ties go to the smaller id, so only the first
    ``k + 1`` duplicates can be returned, even if the query is one of them. Spark applies this limit
    in every task before the shuffle, so a large group of duplicates does not cause skew.
    """
    window = Window.partitionBy(F.xxhash64("embedding"), "embedding").orderBy("vec_id")
    ranked_df = df.withColumn("_copy", F.row_number().over(window))
    return ranked_df.where(F.col("_copy") <= k + 1).drop("_copy")


class Vectors(NamedTuple):
    ids: np.ndarray
    matrix: np.ndarray

    @classmethod
    def of(cls, batch: pa.Table | pa.RecordBatch, dimension: int) -> "Vectors":
        """Load the embeddings as float64 vectors, zero-padded or truncated to ``dimension``."""
        embeddings = pa.chunked_array(batch["embedding"]).combine_chunks()
        lengths = embeddings.value_lengths().to_numpy()
        matrix = np.zeros((len(embeddings), lengths.max(initial=dimension)))
        matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = (
            embeddings.flatten().to_numpy()
        )
        return cls(batch["vec_id"].to_numpy(), matrix[:, :dimension])


class Matches(NamedTuple):
    query_ids: np.ndarray
    vec_ids: np.ndarray
    scores: np.ndarray

    @classmethod
    def joined(cls, parts: Iterable["Matches"]) -> "Matches":
        empty = cls(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))
        return cls(*map(np.concatenate, zip(empty, *parts)))

    def take(self, indexer: np.ndarray) -> "Matches":
        return Matches(*(column[indexer] for column in self))

    def ranks(self) -> np.ndarray:
        return 1 + positions_in_runs(np.unique(self.query_ids, return_counts=True)[1])

    def best(self, k: int) -> "Matches":
        """Return each query's top ``k`` distinct matches in order; ties go to the smaller id."""
        ordered = self.take(np.lexsort((self.vec_ids, -self.scores, self.query_ids)))
        is_first_occurrence = np.ones(len(ordered.scores), bool)
        is_first_occurrence[1:] = np.any(
            [column[1:] != column[:-1] for column in ordered], axis=0
        )
        distinct = ordered.take(is_first_occurrence)
        return distinct.take(distinct.ranks() <= k)

    def shortlists(self) -> pa.RecordBatch:
        """Group the matches into one row per query. They must already be sorted by query id."""
        query_ids, lengths = np.unique(self.query_ids, return_counts=True)
        list_arrays = [
            to_list_array(column, lengths) for column in (self.vec_ids, self.scores)
        ]
        return pa.record_batch([query_ids, *list_arrays], schema=SHORTLISTS_SCHEMA)


class Probes(NamedTuple):
    """Contiguous row ranges to score each query against, sorted by query index."""

    query: np.ndarray
    first_row: np.ndarray
    n_rows: np.ndarray


def _compute_approximate_scores(
    queries: Vectors, candidates: Vectors, probes: Probes
) -> tuple[np.ndarray, np.ndarray]:
    """Return each query's candidate scores and row indices, using one matrix product per range."""
    offsets = offsets_of(probes.n_rows)[:-1]
    first_column = offsets - offsets[np.searchsorted(probes.query, probes.query)]
    shape = len(queries.ids), (first_column + probes.n_rows).max()
    scores = np.full(shape, -np.inf)
    indices = np.zeros(shape, np.intp)
    probe_order = np.argsort(probes.first_row)
    for group in np.split(
        probe_order, 1 + np.flatnonzero(np.diff(probes.first_row[probe_order]))
    ):
        query_idx = probes.query[group]
        steps = np.arange(probes.n_rows[group[0]])
        row_idx = probes.first_row[group[0]] + steps
        col_idx = first_column[group, None] + steps
        scores[query_idx[:, None], col_idx] = (
            queries.matrix[query_idx] @ candidates.matrix[row_idx].T
        )
        indices[query_idx[:, None], col_idx] = row_idx
    scores[candidates.ids[indices] == queries.ids[:, None]] = -np.inf
    return scores, indices


def _rerank_block(
    queries: Vectors, candidates: Vectors, probes: Probes, k: int
) -> Matches:
    approx_scores, indices = _compute_approximate_scores(queries, candidates, probes)
    n_best = min(k, approx_scores.shape[1])
    kth_score = np.partition(approx_scores, -n_best, axis=1)[:, -n_best]
    # Rounding in a matrix product varies by position, which would break ties arbitrarily. Rescore
    # every candidate that could be in the top k, summing its components from first to last.
    score_bound = np.abs(queries.matrix).sum(axis=1) * np.abs(candidates.matrix).max()
    tolerance = 4 * queries.matrix.shape[1] * np.finfo(float).eps * score_bound
    query_idx, col_idx = np.nonzero(
        (approx_scores >= (kth_score - tolerance)[:, None]) & (approx_scores > -np.inf)
    )
    row_idx = indices[query_idx, col_idx]
    scores = np.zeros(len(query_idx))
    for query_component, candidate_component in zip(
        queries.matrix.T, candidates.matrix.T
    ):
        scores += query_component[query_idx] * candidate_component[row_idx]
    return Matches(queries.ids[query_idx], candidates.ids[row_idx], scores).best(k)


def rerank(
    queries: Vectors, candidates: Vectors, probes: Probes, k: int
) -> Iterator[pa.RecordBatch]:
    """Yield each query's top ``k`` candidates from its probed ranges, excluding its own id.

    Output batches follow ``SHORTLISTS_SCHEMA``.
    """
    probes = Probes(*(column[probes.n_rows > 0] for column in probes))
    max_candidates = np.bincount(probes.query, probes.n_rows, minlength=1).max()
    for block in slice_by_budget(
        np.full(len(queries.ids), int(max_candidates)), _SCORES_PER_BATCH
    ):
        probe_slice = slice(*np.searchsorted(probes.query, [block.start, block.stop]))
        if probe_slice.start < probe_slice.stop:
            query_idx, first_row, n_rows = (column[probe_slice] for column in probes)
            block_probes = Probes(query_idx - block.start, first_row, n_rows)
            block_queries = Vectors(queries.ids[block], queries.matrix[block])
            yield _rerank_block(block_queries, candidates, block_probes, k).shortlists()


def merge_shortlists(shortlists_df: DataFrame, k: int) -> DataFrame:
    """Merge each query's shortlists into its top ``k`` rows of ``query_id, rank, vec_id, score``.

    Shortlists are merged incrementally in query order, so a query may have any number of them.
    """

    def to_ranked_batch(matches: Matches) -> pa.RecordBatch:
        columns = [matches.query_ids, matches.ranks(), matches.vec_ids, matches.scores]
        return pa.record_batch(columns, schema=_NEIGHBOURS_SCHEMA)

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = Matches.joined([])
        for batch in batches:
            query_ids = batch["query_id"].take(batch["vec_ids"].value_parent_indices())
            columns = (query_ids, batch["vec_ids"].flatten(), batch["scores"].flatten())
            top_k = Matches.joined([pending, Matches(*map(np.asarray, columns))]).best(
                k
            )
            is_last_query = top_k.query_ids == top_k.query_ids[-1]
            yield to_ranked_batch(top_k.take(~is_last_query))
            pending = top_k.take(is_last_query)
        yield to_ranked_batch(pending)

    sorted_df = shortlists_df.repartition("query_id").sortWithinPartitions("query_id")
    return sorted_df.mapInArrow(merge_partition, from_arrow_schema(_NEIGHBOURS_SCHEMA))


def find_exact_neighbours(df: DataFrame, queries: Vectors, k: int) -> DataFrame:
    """Find the exact nearest neighbours of a small query set by brute force.

    The queries are sent to every task and scored in blocks against all rows of ``df``, the output
    of ``filter_valid_vectors``.
    """

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query_idx = np.arange(len(queries.ids))
        for batch in batches:
            probes = Probes(
                query_idx, np.zeros_like(query_idx), np.full_like(query_idx, len(batch))
            )
            yield from rerank(
                queries, Vectors.of(batch, queries.matrix.shape[1]), probes, k
            )

    ship_library(df.sparkSession)
    return merge_shortlists(
        df.mapInArrow(scan_partition, from_arrow_schema(SHORTLISTS_SCHEMA)), k
    )
