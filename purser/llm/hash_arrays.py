"""Sums keyed by 64-bit hash, aggregated in Spark and stored as sorted, memory-mapped arrays.

Tasks pre-aggregate their input and emit one compressed block per shard and batch, so even a hot key
that makes up a third of the input costs one entry per batch. The task that merges a shard writes
its file in this layout:

    header      the number of entries, distinct rows of sums, and columns
    rows        the dictionary of distinct rows, which is small because most counts are low
    directory   the start offset of the entries for each 16-bit fingerprint prefix
    tails       the low 32 bits of each fingerprint, sorted by full fingerprint
    codes       the dictionary index of each fingerprint's row

A hash is identified by its shard and a 48-bit fingerprint. With two million entries in a shard, the
false positive rate is about one in a hundred million.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard

from purser.llm.workers import make_attempt_filename, create_file, map_file, offsets_of

MAX_SHARDS = 2**16
BLOCKS_SCHEMA = "shard int, gaps binary, sums binary"

_FINGERPRINT_BITS = 48
_TAIL_BITS = 32
_DIRECTORY_SIZE = 2 ** (_FINGERPRINT_BITS - _TAIL_BITS)
_SHARD_CACHE_SIZE = 2**14


def combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Hash each ordered pair of hashes using the SplitMix64 constants and finalizer."""
    mixed = first * np.uint64(0x9E3779B97F4A7C15) + second
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(multiplier)
    return mixed ^ (mixed >> np.uint64(31))


def _split_hashes(hashes: np.ndarray, n_shards: int) -> tuple[np.ndarray, np.ndarray]:
    return hashes % np.uint64(n_shards), hashes >> np.uint64(64 - _FINGERPRINT_BITS)


def _runs(shards: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Yield each non-empty shard's id and its slice of the values when sorted by shard."""
    sizes = np.bincount(shards.astype(np.intp))
    offsets = offsets_of(sizes).tolist()
    return (
        (i, slice(offsets[i], offsets[i + 1])) for i in np.flatnonzero(sizes).tolist()
    )


def _sum_by_key(
    keys: np.ndarray, columns: Sequence[np.ndarray], dtype: str
) -> tuple[np.ndarray, np.ndarray]:
    unique_keys, group_ids = np.unique(keys, return_inverse=True)
    sums = np.empty((len(unique_keys), len(columns)), dtype)
    for i, column in enumerate(columns):
        sums[:, i] = np.bincount(group_ids, column, len(unique_keys))
    return unique_keys, sums


def compute_partial_sums(
    hashes: np.ndarray, columns: Sequence[np.ndarray], n_shards: int
) -> pa.RecordBatch:
    """Sum each column of a batch by hash and return compressed ``BLOCKS_SCHEMA`` rows."""
    shards, fingerprints = _split_hashes(hashes, n_shards)
    keys, sums = _sum_by_key(
        shards << np.uint64(_FINGERPRINT_BITS) | fingerprints, columns, "<f4"
    )
    fingerprints = keys & np.uint64(2**_FINGERPRINT_BITS - 1)
    compress = zstandard.ZstdCompressor(level=1).compress
    blocks = []
    for shard, shard_slice in _runs(keys >> np.uint64(_FINGERPRINT_BITS)):
        deltas = np.diff(fingerprints[shard_slice], prepend=np.uint64(0)).astype("<u8")
        # Split the deltas into byte planes for better compression: the high bytes are mostly zero.
        planes = deltas.view(np.uint8).reshape(-1, 8).T
        blocks.append(
            (shard, compress(planes.tobytes()), compress(sums[shard_slice].tobytes()))
        )
    block_type = pa.struct(
        {"shard": pa.int32(), "gaps": pa.binary(), "sums": pa.binary()}
    )
    return pa.RecordBatch.from_struct_array(pa.array(blocks, block_type))


def merge_partial_sums(blocks: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Merge a shard's ``BLOCKS_SCHEMA`` rows into sorted fingerprints and integer-rounded sums."""
    decompress = zstandard.ZstdDecompressor().decompress
    fingerprints, sums = [], []
    for deltas, partial in zip(blocks["gaps"], blocks["sums"]):
        planes = np.frombuffer(decompress(deltas.as_py()), np.uint8).reshape(8, -1)
        fingerprints.append(planes.T.copy().view("<u8").cumsum())
        sums.append(
            np.frombuffer(decompress(partial.as_py()), "<f4").reshape(
                planes.shape[1], -1
            )
        )
    fingerprints = np.concatenate(fingerprints)
    sums = np.concatenate(sums)
    unique_fingerprints, totals = _sum_by_key(fingerprints, sums.T, "<f8")
    return unique_fingerprints, np.rint(totals, out=totals)


def _choose_code_dtype(n_rows: int) -> str:
    return "<u2" if n_rows <= 2**16 else "<u4"


def write_shard(
    output_dir: str, shard: int, fingerprints: np.ndarray, sums: np.ndarray
) -> tuple[str, int]:
    """Write the output of ``merge_partial_sums`` to a new file; return its name and byte size."""
    row_hashes = np.zeros(len(sums), np.uint64)
    for column in sums.T:
        row_hashes = combine_hashes(row_hashes, column.astype(np.uint64))
    encoded = pa.array(row_hashes).dictionary_encode()
    codes = encoded.indices.to_numpy()
    unique_row_indices = np.empty(len(encoded.dictionary), np.intp)
    unique_row_indices[codes] = np.arange(len(codes))
    prefixes = (fingerprints >> np.uint64(_TAIL_BITS)).astype(np.intp)
    sections = (
        np.array([len(fingerprints), len(unique_row_indices), sums.shape[1]], "<i8"),
        sums[unique_row_indices],
        offsets_of(np.bincount(prefixes, minlength=_DIRECTORY_SIZE)).astype("<i4"),
        fingerprints.astype("<u4"),
        codes.astype(_choose_code_dtype(len(unique_row_indices))),
    )
    filename = make_attempt_filename(f"shard-{shard:05d}", ".bin")
    with create_file(f"{output_dir}/{filename}") as sink:
        for section in sections:
            sink.write(section.tobytes())
    return filename, sum(section.nbytes for section in sections)


class _Shard:
    def __init__(self, path: str) -> None:
        self._content, self._offset = map_file(path), 0
        n_entries, n_rows, n_columns = self._section("<i8", 3).tolist()
        self._rows = self._section("<f8", n_rows * n_columns).reshape(n_rows, n_columns)
        self._directory = self._section("<i4", _DIRECTORY_SIZE + 1)
        self._tails = self._section("<u4", n_entries)
        self._codes = self._section(_choose_code_dtype(n_rows), n_entries)

    def _section(self, dtype: str, n_items: int) -> np.ndarray:
        section = np.frombuffer(self._content, dtype, n_items, self._offset)
        self._offset += section.nbytes
        return section

    def find(self, fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a presence mask and the matching rows, using a vectorized binary search."""
        prefixes = (fingerprints >> np.uint64(_TAIL_BITS)).astype(np.intp)
        tails = fingerprints.astype(np.uint32)
        pos = self._directory[prefixes].astype(np.intp)
        end = self._directory[prefixes + 1]
        n_remaining = end - pos
        for _ in range(int(n_remaining.max() - 1).bit_length()):
            half = n_remaining >> 1
            pos += half * (self._tails.take(pos + half, mode="clip") <= tails)
            n_remaining -= half
        is_present = (pos < end) & (self._tails.take(pos, mode="clip") == tails)
        return is_present, self._rows.take(self._codes[pos[is_present]], axis=0)


_get_mapped_shard = lru_cache(maxsize=_SHARD_CACHE_SIZE)(_Shard)


@dataclass(frozen=True)
class HashArrays:
    """A lookup table stored as one file per shard. Empty shards have no file."""

    folder: str
    files: Sequence[str | None]
    n_columns: int

    def shards_of(self, hashes: np.ndarray) -> np.ndarray:
        return _split_hashes(hashes, len(self.files))[0].astype(np.int32)

    def lookup(self, hashes: np.ndarray) -> np.ndarray:
        """Return the sums for the hashes as one array per column, with zeros for missing hashes.

        Shards are memory-mapped lazily and shared by all workers on a machine. A lookup touches
        only a few pages, and the operating system decides which of them stay in memory.
        """
        shards, fingerprints = _split_hashes(hashes, len(self.files))
        order = np.argsort(shards.astype(np.uint16), kind="stable")
        sums = np.zeros((len(hashes), self.n_columns))
        for shard, shard_slice in _runs(shards):
            if filename := self.files[shard]:
                indices = order[shard_slice]
                is_present, rows = _get_mapped_shard(f"{self.folder}/{filename}").find(
                    fingerprints[indices]
                )
                sums[indices[is_present]] = rows
        return sums.T
