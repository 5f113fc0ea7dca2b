"""Pack documents into fixed-length sequences using bounded-space online best-fit bin packing.

Each task tokenizes and packs its partition in a single pass with no shuffle. A task keeps only
one batch of texts and a bounded number of open sequences in memory.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import islice
from typing import Generic, NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from purser.llm.columns import select_id_and_text
from purser.llm.tokens import ID_TYPE, Vocabulary
from purser.llm.workers import ship_library

Item = TypeVar("Item")

_PACKED_PIECE_TYPE = pa.struct(
    {
        "doc_id": pa.int64(),
        "piece": pa.int32(),
        "start": pa.int64(),
        "length": pa.int64(),
        "offset": pa.int64(),
    }
)
_SEQUENCES_SCHEMA = pa.schema(
    {
        "sequence_id": pa.int64(),
        "n_tokens": pa.int64(),
        "ids": pa.binary(),
        "pieces": pa.list_(_PACKED_PIECE_TYPE),
    }
)
_TOKENS_PER_BATCH = 2**20
_SEQUENCES_PER_PARTITION = 2**32


def _lowest_set_bit(bits: int) -> int:
    return (bits & -bits).bit_length() - 1


class _OpenBins(Generic[Item]):
    """Open bins indexed by free space. Bit ``n`` of the bitset is set if any bin has ``n`` free."""

    def __init__(self) -> None:
        self._by_free: defaultdict[int, list[list[Item]]] = defaultdict(list)
        self._bits = 0
        self.count = 0

    def put(self, items: list[Item], free_space: int) -> None:
        self._by_free[free_space].append(items)
        self._bits |= 1 << free_space
        self.count += 1

    def has_room(self, size: int) -> bool:
        return self._bits >> size != 0

    def take_fullest(self, min_free: int = 0) -> tuple[list[Item], int]:
        """Pop the fullest bin with at least ``min_free`` space; return its items and free space."""
        free_space = min_free + _lowest_set_bit(self._bits >> min_free)
        items = self._by_free[free_space].pop()
        if not self._by_free[free_space]:
            self._bits ^= 1 << free_space
        self.count -= 1
        return items, free_space


def pack_best_fit(
    sized_items: Iterable[tuple[int, Item]], capacity: int, max_open: int
) -> Iterator[list[Item]]:
    """Assign each item, in input order, to the fullest open bin it fits; yield bins as they close.

    A bin closes when it is full. If a new bin would exceed ``max_open``, the fullest is evicted.
    """
    bins: _OpenBins[Item] = _OpenBins()
    for size, item in sized_items:
        items, free_space = (
            bins.take_fullest(size) if bins.has_room(size) else ([], capacity)
        )
        items.append(item)
        if free_space == size:
            yield items
            continue
        if bins.count == max_open:
            yield bins.take_fullest()[0]
        bins.put(items, free_space - size)
    while bins.count:
        yield bins.take_fullest()[0]


class _Piece(NamedTuple):
    doc_id: int | None
    number: int
    start: int
    length: int
    ids: bytes


def _split_documents(
    documents: Iterable[tuple[int | None, np.ndarray]], capacity: int
) -> Iterator[_Piece]:
    for doc_id, token_ids in documents:
        for piece_idx, stop in enumerate(reversed(range(len(token_ids), 0, -capacity))):
            start = max(stop - capacity, 0)
            yield _Piece(
                doc_id, piece_idx, start, stop - start, token_ids[start:stop].tobytes()
            )


def _build_sequence(sequence_id: int, pieces: list[_Piece]) -> dict:
    piece_rows, offset = [], 0
    for piece in pieces:
        piece_rows.append(
            (piece.doc_id, piece.number, piece.start, piece.length, offset)
        )
        offset += piece.length
    token_ids = b"".join(piece.ids for piece in pieces)
    return {
        "sequence_id": sequence_id,
        "n_tokens": offset,
        "ids": token_ids,
        "pieces": piece_rows,
    }


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    *,
    capacity: int = 2048,
    max_open: int = 1024,
) -> DataFrame:
    """Tokenize and pack documents into rows of ``sequence_id, n_tokens, ids, pieces``.

    ``ids`` holds up to ``capacity`` token ids, unpadded, as ``tokens.ID_TYPE``. ``pieces`` records
    their provenance: ``doc_id, piece, start, length, offset``. A document is split only if it
    exceeds the capacity, in which case only its first piece may be shorter than the capacity.

    Null or empty text yields only the end token. Every row is packed, including duplicates and rows
    with a null id; other columns are ignored. Which documents share a sequence depends on input
    order and partitioning. ``max_open`` trades task memory for packing efficiency.
    """
    if capacity < 1 or max_open < 1:
        raise ValueError("capacity and max_open must be at least 1")

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _split_documents(vocabulary.encode_documents(batches), capacity)
        sized_pieces = ((piece.length, piece) for piece in pieces)
        first_id = TaskContext.get().partitionId() * _SEQUENCES_PER_PARTITION
        sequences = enumerate(pack_best_fit(sized_pieces, capacity, max_open), first_id)
        while chunk := list(islice(sequences, max(1, _TOKENS_PER_BATCH // capacity))):
            yield pa.RecordBatch.from_pylist(
                [_build_sequence(*seq) for seq in chunk], _SEQUENCES_SCHEMA
            )

    ship_library(docs.sparkSession)
    return select_id_and_text(docs).mapInArrow(
        pack_partition, from_arrow_schema(_SEQUENCES_SCHEMA)
    )


def list_pieces(sequences: DataFrame) -> DataFrame:
    """Explode packed sequences into one row per piece, with its token ``ids`` and their CRC-32."""
    byte_offset, n_bytes = (
        F.col(name) * ID_TYPE.itemsize for name in ("offset", "length")
    )
    pieces = sequences.select("sequence_id", "ids", F.inline("pieces"))
    sliced = pieces.withColumn("ids", F.substring("ids", byte_offset + 1, n_bytes))
    piece_cols = ["doc_id", "piece", "start", "length"]
    return sliced.select(
        *piece_cols, F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset", "ids"
    )
