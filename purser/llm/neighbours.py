"""Approximate maximum inner product search using multiprobe cross-polytope LSH.

Each vector is hashed to one bucket per table. A query probes its most promising buckets in each
table, and the candidates are reranked exactly using the original vectors. The number of probes is
calibrated by measuring recall against brute-force search, so it adapts to the dataset.

Buckets are grouped into cells sized for about one task, and a query is sent once to each cell it
probes. Skewed cells are salted on both sides, so task size stays bounded as the data grows. Among
identical vectors, only those that can win the tie-break are scored, so duplicates add linear work.
"""

import math
from collections.abc import Iterator
from dataclasses import asdict, dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from purser.llm.columns import seeded_sample
from purser.llm.cross_polytope import CrossPolytopeHash
from purser.llm.vectors import (
    SHORTLISTS_SCHEMA,
    Probes,
    Vectors,
    contenders,
    find_exact_neighbours,
    merge_shortlists,
    rerank,
    filter_valid_vectors,
)
from purser.llm.workers import to_list_array, slice_by_budget, ship_library
from purser.operators.joins import choose_join_strategy, lookup
from purser.operators.partitions import partition_for_write
from purser.sources.files import read_json, require_absent, write_json
from purser.sources.scratch import scratch_path, scratch_scope, stage
from purser.sources.tables import write_parquet_table

_PROBES_PER_BATCH = 2**17


def _extend_schema(df: DataFrame, columns_ddl: str) -> StructType:
    return StructType([*df.schema, *StructType.fromDDL(columns_ddl)])


@dataclass(frozen=True)
class NeighbourIndex:
    """An LSH index. ``rows`` stores ``vec_id, embedding, buckets``, one bucket per hash table."""

    rows: DataFrame
    n_rows: int
    hashes: CrossPolytopeHash
    cell_rows: int

    @classmethod
    def build(
        cls,
        embeddings: DataFrame,
        path: str | None = None,
        *,
        n_tables: int = 16,
        bucket_rows: int = 128,
        cell_rows: int = 16_384,
        seed: int = 0,
    ) -> "NeighbourIndex":
        """Build an index over ``vec_id, embedding`` with about ``bucket_rows`` rows per bucket.

        Rows are dropped if the id is null or the vector is null, zero, or has a null or non-finite
        component. Exact duplicates count once, shorter vectors are zero-padded, and other columns
        are ignored. The index is written to the new directory ``path``, where other applications
        can ``load`` it, or to scratch space if no path is given.
        """
        spark = embeddings.sparkSession
        path = path or scratch_path(spark, "index")
        require_absent(spark, path)
        ship_library(spark)
        with scratch_scope():
            vectors = stage(filter_valid_vectors(embeddings), "vectors")
            n_rows, max_length = vectors.agg(
                F.count("*"), F.max(F.size("embedding"))
            ).first()
            dimension = 1 << ((max_length or 1) - 1).bit_length()
            n_bits = max(
                dimension.bit_length(), round(math.log2(1 + n_rows / bucket_rows))
            )
            hashes = CrossPolytopeHash(dimension, n_tables, n_bits, seed)

            def assign_buckets(
                batches: Iterator[pa.RecordBatch],
            ) -> Iterator[pa.RecordBatch]:
                for batch in batches:
                    matrix = Vectors.of(batch, dimension).matrix
                    buckets = np.hstack(
                        [hashes.buckets(matrix, n) for n in range(n_tables)]
                    )
                    bucket_lists = to_list_array(
                        buckets.ravel(), np.full(len(batch), n_tables)
                    )
                    yield batch.append_column("buckets", bucket_lists)

            hashed = vectors.mapInArrow(
                assign_buckets, _extend_schema(vectors, "buckets array<bigint>")
            )
            rows = write_parquet_table(hashed, f"{path}/rows")
        metadata = {"n_rows": n_rows, "hashes": asdict(hashes), "cell_rows": cell_rows}
        write_json(spark, f"{path}/index.json", metadata)
        return cls(rows, n_rows, hashes, cell_rows)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "NeighbourIndex":
        metadata = read_json(spark, f"{path}/index.json")
        hashes = CrossPolytopeHash(**metadata["hashes"])
        return cls(spark.read.parquet(f"{path}/rows"), **metadata | {"hashes": hashes})

    @property
    def _n_buckets(self) -> int:
        return 2**self.hashes.n_bits

    @property
    def _cells_per_table(self) -> int:
        # Use an odd modulus so that a bucket's cell depends on all of its polytopes.
        return math.ceil(self.n_rows / self.cell_rows) | 1

    def calibrate(
        self, queries: DataFrame, k: int, *, recall: float = 0.96, n_samples: int = 200
    ) -> tuple[int, float]:
        """Return a probe count per table that meets the target ``recall``, and the measured recall.

        Ground truth comes from exact search on a hash-based sample of up to ``n_samples`` queries.
        """
        dimension = self.hashes.dimension
        vectors = self.rows.drop("buckets")
        sample_df = seeded_sample(
            filter_valid_vectors(queries), "vec_id", n_samples, self.hashes.seed
        )
        sample = Vectors.of(sample_df.toArrow().sort_by("vec_id"), dimension)
        ground_truth = find_exact_neighbours(vectors, sample, k).select(
            "query_id", "vec_id"
        )
        neighbours = (
            self.rows.drop("embedding")
            .join(F.broadcast(ground_truth), "vec_id")
            .collect()
        )
        if not neighbours:
            return 1, 1.0
        query_idx = np.searchsorted(sample.ids, [row.query_id for row in neighbours])
        true_buckets = (
            np.array([row.buckets for row in neighbours])
            + self._n_buckets * query_idx[:, None]
        )
        offsets = self._n_buckets * np.arange(len(sample.ids))[:, None]

        def measure_recall(n_probes: int) -> float:
            hits = [
                np.isin(
                    buckets,
                    self.hashes.buckets(sample.matrix, table, n_probes) + offsets,
                )
                for table, buckets in enumerate(true_buckets.T)
            ]
            return float(np.any(hits, axis=0).mean())

        n_probes = 1
        while (
            sample_recall := measure_recall(n_probes)
        ) < recall and n_probes < self._n_buckets:
            n_probes = min(math.ceil(1.2 * n_probes), self._n_buckets)
        return n_probes, sample_recall

    def _entries(self) -> DataFrame:
        cell = F.col("table").cast("bigint") * self._cells_per_table
        cell += F.col("bucket") % self._cells_per_table
        entries = self.rows.select(
            "*", F.posexplode("buckets").alias("table", "bucket")
        )
        return entries.select("vec_id", "embedding", "bucket", cell.alias("cell"))

    def _visits(self, queries: DataFrame, n_probes: int) -> DataFrame:
        """Return one row per query and probed ``cell``, with the ``buckets`` to probe there."""
        hashes = self.hashes
        n_cells = self._cells_per_table

        def build_visits(
            table: int, query_batch: pa.RecordBatch, matrix: np.ndarray
        ) -> pa.RecordBatch:
            buckets = hashes.buckets(matrix, table, n_probes)
            keys = (
                np.arange(len(query_batch))[:, None] * n_cells + buckets % n_cells
            ).ravel()
            unique_keys, counts = np.unique(keys, return_counts=True)
            query_idx, cell = np.divmod(unique_keys, n_cells)
            rows = query_batch.take(query_idx).append_column(
                "cell", pa.array(table * n_cells + cell)
            )
            return rows.append_column(
                "buckets", to_list_array(buckets.take(np.argsort(keys)), counts)
            )

        def route_queries(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for chunk in slice_by_budget(
                    np.full(len(batch), n_probes), _PROBES_PER_BATCH
                ):
                    matrix = Vectors.of(batch[chunk], hashes.dimension).matrix
                    yield from (
                        build_visits(n, batch[chunk], matrix)
                        for n in range(hashes.n_tables)
                    )

        return queries.mapInArrow(
            route_queries, _extend_schema(queries, "cell bigint, buckets array<bigint>")
        )

    def _crowded_cells(self, entries: DataFrame, visits: DataFrame) -> DataFrame:
        """Return cells with too many entries or visits for one task, with split counts per side."""
        entry_splits, visit_splits = (
            df.groupBy("cell").agg(
                F.ceil(F.count("*") / (2 * self.cell_rows)).alias(name)
            )
            for df, name in ((entries, "n_entry_parts"), (visits, "n_visit_parts"))
        )
        split_counts = entry_splits.join(visit_splits, "cell", "full")
        skewed_cells = split_counts.where(
            F.greatest("n_entry_parts", "n_visit_parts") > 1
        )
        return stage(partition_for_write(skewed_cells), "crowded")

    def _probe(self, queries: DataFrame, k: int, n_probes: int) -> DataFrame:
        dimension = self.hashes.dimension

        def search_cell(entries: pa.Table, visits: pa.Table) -> pa.Table:
            entries = entries.sort_by("bucket")
            buckets = visits["buckets"].combine_chunks()
            start, stop = (
                np.searchsorted(
                    entries["bucket"].to_numpy(), buckets.flatten().to_numpy(), side
                )
                for side in ("left", "right")
            )
            probes = Probes(
                buckets.value_parent_indices().to_numpy(), start, stop - start
            )
            batches = rerank(
                Vectors.of(visits, dimension), Vectors.of(entries, dimension), probes, k
            )
            return pa.Table.from_batches(batches, SHORTLISTS_SCHEMA)

        path = scratch_path(queries.sparkSession, "found")
        with scratch_scope():
            entries = self._entries()
            visits = self._visits(queries, n_probes)
            skewed_cells = self._crowded_cells(entries, visits)
            entry_tiles = _group_by_tile(entries, skewed_cells, "entry", "visit")
            cogrouped = entry_tiles.cogroup(
                _group_by_tile(visits, skewed_cells, "visit", "entry")
            )
            shortlists = cogrouped.applyInArrow(
                search_cell, from_arrow_schema(SHORTLISTS_SCHEMA)
            )
            return write_parquet_table(
                partition_for_write(
                    merge_shortlists(shortlists, k), k * queries.count()
                ),
                path,
            )

    def search(
        self, queries: DataFrame, k: int = 20, *, n_probes: int | None = None
    ) -> DataFrame:
        """Return ``query_id, rank, vec_id, score`` for each query's approximate top ``k`` matches.

        Queries have ``vec_id, embedding``, follow the same rules as indexed rows, and never match
        their own id. Scores are exact double-precision inner products; ties go to the smaller id.
        ``n_probes`` defaults to the result of ``calibrate``. Queries with too few matches are
        retried with more probes, so each gets ``k`` rows, or all rows if there are fewer.
        """
        if k < 1:
            raise ValueError("k must be at least 1")
        path = scratch_path(queries.sparkSession, "neighbours")
        with scratch_scope():
            valid_queries = stage(filter_valid_vectors(queries), "queries")
            index = replace(self, rows=stage(contenders(self.rows, k), "contenders"))
            return write_parquet_table(
                index._search(
                    valid_queries, k, n_probes or index.calibrate(valid_queries, k)[0]
                ),
                path,
            )

    def _search(self, queries: DataFrame, k: int, n_probes: int) -> DataFrame:
        n_probes = min(n_probes, self._n_buckets)
        matches = self._probe(queries, k, n_probes)
        if n_probes == self._n_buckets:
            return matches
        completed_ids = matches.where(F.col("rank") == k).select("query_id")
        completed_ids = completed_ids.hint(choose_join_strategy(completed_ids))
        retry_queries = queries.join(
            completed_ids, F.col("vec_id") == F.col("query_id"), "left_anti"
        )
        if retry_queries.isEmpty():
            return matches
        n_retry_probes = self._n_buckets if self.n_rows <= k else 8 * n_probes
        return matches.join(completed_ids, "query_id", "left_semi").union(
            self._search(stage(retry_queries, "queries"), k, n_retry_probes)
        )


def _group_by_tile(
    df: DataFrame, skewed_cells: DataFrame, this_side: str, other_side: str
) -> GroupedData:
    """Salt one side of the cogroup, replicate it across the other's salts, and group by tile."""
    n_salts, n_replicas = (
        F.coalesce(f"n_{side}_parts", F.lit(1)) for side in (this_side, other_side)
    )
    salted = lookup(df, skewed_cells, "cell").select(
        *(F.col(name).alias(name) for name in df.columns),
        F.pmod(F.xxhash64("vec_id"), n_salts).alias(f"{this_side}_part"),
        F.explode(F.sequence(F.lit(0).cast("bigint"), n_replicas - 1)).alias(
            f"{other_side}_part"
        ),
    )
    return salted.groupBy("cell", "entry_part", "visit_part")
