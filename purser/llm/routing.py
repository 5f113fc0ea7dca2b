"""Compute text measures against ``hash_arrays`` too large to memory-map on every worker.

Lookup hashes are shuffled instead of broadcasting the tables. Distinct texts are hash-partitioned
into blocks, each block sends one request per shard for the hashes it needs, and the responses are
shuffled back to the block. An executor therefore maps only the shards that its own tasks serve.
Even a hot hash that makes up a third of the input costs only one lookup per block, and duplicate
texts are measured once.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from purser.llm.columns import make_temp_column_names, text_or_empty, with_struct_fields
from purser.llm.hash_arrays import HashArrays
from purser.llm.workers import TEXT_BYTES_PER_BATCH, to_list_array, slice_by_budget
from purser.operators.joins import lookup
from purser.operators.partitions import get_shuffle_partitions
from purser.sources.scratch import scratch_path, scratch_scope, stage
from purser.sources.tables import write_parquet_table

LookupFn = Callable[[np.ndarray], np.ndarray]
"""Returns the sums for the given hashes, like ``HashArrays.lookup``."""

RequiredHashesFn = Callable[[pa.Array], Sequence[np.ndarray]]
"""Returns the hashes to look up in each table for the given texts."""

MeasureFn = Callable[[pa.Array, Sequence[LookupFn]], pa.StructArray]
"""Returns one struct per text, using one ``LookupFn`` per table."""

_REQUESTS_SCHEMA = pa.schema(
    {
        "block": pa.int64(),
        "table": pa.int32(),
        "shard": pa.int32(),
        "hashes": pa.list_(pa.int64()),
    }
)
_RESPONSES_SCHEMA = _REQUESTS_SCHEMA.append(pa.field("sums", pa.list_(pa.float64())))
_HASHES_PER_BATCH = 2**19


def _build_lookup_requests(
    block: pa.Table, tables: Sequence[HashArrays], hashes_fn: RequiredHashesFn
) -> pa.Table:
    batches = []
    for table_idx, required_hashes in enumerate(
        hashes_fn(block["text"].combine_chunks())
    ):
        hashes = np.unique(required_hashes)
        shard_ids = tables[table_idx].shards_of(hashes)
        shards, lengths = np.unique(shard_ids, return_counts=True)
        lists = to_list_array(
            hashes[np.argsort(shard_ids, kind="stable")].view(np.int64), lengths
        )
        key_cols = (
            np.full(len(shards), value)
            for value in (block["block"][0].as_py(), table_idx)
        )
        batches.append(
            pa.record_batch([*key_cols, shards, lists], schema=_REQUESTS_SCHEMA)
        )
    return pa.Table.from_batches(batches)


def _serve_lookup_requests(
    requests: pa.RecordBatch, tables: Sequence[HashArrays]
) -> Iterator[pa.RecordBatch]:
    for table_idx, table in enumerate(tables):
        batch = requests.filter(pc.equal(requests["table"], table_idx))
        lengths = batch["hashes"].value_lengths().to_numpy()
        for chunk in slice_by_budget(lengths, _HASHES_PER_BATCH):
            sums = table.lookup(
                batch["hashes"][chunk].flatten().to_numpy().view(np.uint64)
            )
            lists = to_list_array(sums.T.ravel(), lengths[chunk] * table.n_columns)
            yield pa.record_batch(
                [*batch[chunk].columns, lists], schema=_RESPONSES_SCHEMA
            )


def _lookup_in_responses(
    answers: pa.Table, table: int, hashes: np.ndarray
) -> np.ndarray:
    table_responses = answers.filter(pc.equal(answers["table"], table))
    requested_hashes = (
        pc.list_flatten(table_responses["hashes"]).to_numpy().view(np.uint64)
    )
    sums = (
        pc.list_flatten(table_responses["sums"])
        .to_numpy()
        .reshape(len(requested_hashes), -1)
    )
    order = np.argsort(requested_hashes)
    return sums[order[np.searchsorted(requested_hashes[order], hashes)]].T


def with_routed_measures(
    docs: DataFrame,
    tables: Sequence[HashArrays],
    hashes_fn: RequiredHashesFn,
    measure_fn: MeasureFn,
    fields: pa.Schema,
) -> DataFrame:
    """Add the ``fields`` computed by ``measure_fn`` for each row, treating null text as empty."""
    spark = docs.sparkSession
    digest = F.sha2(text_or_empty(), 256).alias("digest")
    schema = fields.insert(0, pa.field("digest", pa.string()))

    def build_requests(block: pa.Table) -> pa.Table:
        return _build_lookup_requests(block, tables, hashes_fn)

    def serve_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _serve_lookup_requests(batch, tables)

    def measure_block(block: pa.Table, answers: pa.Table) -> pa.Table:
        lookup_fns = [
            partial(_lookup_in_responses, answers, i) for i in range(len(tables))
        ]
        block_measures = measure_fn(block["text"].combine_chunks(), lookup_fns)
        return pa.table([block["digest"], *block_measures.flatten()], schema=schema)

    path = scratch_path(spark, "measures")
    with scratch_scope():
        texts = stage(docs.select(text_or_empty().alias("text")).distinct(), "texts")
        # Add a per-row overhead, since even very short texts use memory.
        n_bytes = texts.agg(F.sum(F.octet_length("text") + 8)).first()[0] or 0
        n_tasks = get_shuffle_partitions(spark)
        n_blocks = n_tasks + n_bytes // TEXT_BYTES_PER_BATCH
        block_id = F.pmod(F.xxhash64("text"), F.lit(n_blocks)).alias("block")
        blocks = texts.select("text", digest, block_id).repartition(n_tasks, "block")
        requests = blocks.groupBy("block").applyInArrow(
            build_requests, from_arrow_schema(_REQUESTS_SCHEMA)
        )
        by_shard = requests.repartitionById(
            max(len(table.files) for table in tables), "shard"
        )
        responses = by_shard.mapInArrow(
            serve_requests, from_arrow_schema(_RESPONSES_SCHEMA)
        )
        cogrouped = blocks.groupBy("block").cogroup(responses.groupBy("block"))
        measures = write_parquet_table(
            cogrouped.applyInArrow(measure_block, from_arrow_schema(schema)), path
        )

    (measures_col,) = make_temp_column_names(docs, "measures")
    joined = lookup(docs.select(F.struct("*").alias("row"), digest), measures, "digest")
    enriched = joined.select("row.*", F.struct(*fields.names).alias(measures_col))
    return with_struct_fields(enriched, F.col(measures_col)).drop(measures_col)
