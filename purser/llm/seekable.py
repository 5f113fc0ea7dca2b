"""Read and write token ids in the Zstandard seekable format. All integers are little-endian.

    one frame per document    token ids, 2 or 4 bytes each; frames are compressed independently
    skippable frame           bytes per token id, number of null doc ids, the non-null doc ids
    skippable frame           seek table: each preceding frame's compressed size, uncompressed size
                              and low 32 bits of the XXH64 of its raw bytes; then the footer

Any Zstandard tool can decompress the file to the raw stream of token ids.
"""

import struct
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard

from purser.llm.workers import offsets_of

# Magic numbers and flag from the seekable format spec, plus a magic number for the doc id frame.
_SEEK_TABLE_MAGIC = 0x184D2A5E
_FOOTER_MAGIC = 0x8F92EAB1
_HAS_CHECKSUMS = 0x80
_DOCUMENTS_MAGIC = 0x184D2A50

_SKIPPABLE_HEADER = struct.Struct("<II")
_DOCUMENTS_HEADER = struct.Struct("<II")
_ENTRY = struct.Struct("<III")
_FOOTER = struct.Struct("<IBI")


class CorruptFileError(OSError):
    """Raised when a token file is truncated or contains a corrupt frame."""


def _compute_checksum(data: bytes) -> int:
    return xxhash.xxh64_intdigest(data) & 0xFFFFFFFF


def _build_skippable_frame(magic: int, payload: bytes) -> bytes:
    return _SKIPPABLE_HEADER.pack(magic, len(payload)) + payload


class SeekableWriter:
    """Writes a token file. Documents must be added in ascending id order, nulls first."""

    def __init__(self, sink: pa.NativeFile, largest_id: int, level: int) -> None:
        self._sink = sink
        self._id_type = np.dtype("<u2" if largest_id < 2**16 else "<u4")
        self._compressor = zstandard.ZstdCompressor(level=level)
        self._entries = bytearray()
        self.doc_ids = array("q")
        self.n_documents = 0
        self.n_tokens = 0

    def _write_frame(self, frame: bytes, uncompressed: bytes) -> None:
        self._sink.write(frame)
        self._entries += _ENTRY.pack(
            len(frame), len(uncompressed), _compute_checksum(uncompressed)
        )

    def add(self, doc_id: int | None, token_ids: np.ndarray) -> None:
        uncompressed = token_ids.astype(self._id_type).tobytes()
        self._write_frame(self._compressor.compress(uncompressed), uncompressed)
        if doc_id is not None:
            self.doc_ids.append(doc_id)
        self.n_documents += 1
        self.n_tokens += len(token_ids)

    def finish(self) -> None:
        n_null_ids = self.n_documents - len(self.doc_ids)
        header = _DOCUMENTS_HEADER.pack(self._id_type.itemsize, n_null_ids)
        doc_ids = np.asarray(self.doc_ids, "<i8").tobytes()
        self._write_frame(
            _build_skippable_frame(_DOCUMENTS_MAGIC, header + doc_ids), b""
        )
        footer = _FOOTER.pack(self.n_documents + 1, _HAS_CHECKSUMS, _FOOTER_MAGIC)
        self._sink.write(
            _build_skippable_frame(_SEEK_TABLE_MAGIC, bytes(self._entries) + footer)
        )


class SeekableReader:
    """Loads the metadata at the end of a token file, then reads frames on demand."""

    def __init__(self, source: pa.NativeFile) -> None:
        self._source = source
        self._decompressor = zstandard.ZstdDecompressor()
        frame_sizes, uncompressed_sizes, self._checksums = self._seek_table().T
        self._offsets = offsets_of(frame_sizes)

        metadata = self._stored(len(frame_sizes) - 1, len(frame_sizes))[
            _SKIPPABLE_HEADER.size :
        ]
        bytes_per_token, self._n_unnamed = _DOCUMENTS_HEADER.unpack_from(metadata)
        self._id_type = np.dtype(f"<u{bytes_per_token}")
        self._doc_ids = np.frombuffer(metadata, "<i8", offset=_DOCUMENTS_HEADER.size)
        self.n_tokens = uncompressed_sizes[:-1].astype(np.int64) // bytes_per_token

    def _seek_table(self) -> np.ndarray:
        end = self._source.size() - _FOOTER.size
        footer = (
            self._source.read_at(_FOOTER.size, end) if end > 0 else bytes(_FOOTER.size)
        )
        n_frames, flags, magic = _FOOTER.unpack(footer)
        n_bytes = n_frames * _ENTRY.size
        if (flags, magic) != (_HAS_CHECKSUMS, _FOOTER_MAGIC) or n_bytes > end:
            raise CorruptFileError("the file does not end in a seek table")
        table = np.frombuffer(
            self._source.read_at(n_bytes, end - n_bytes), "<u4"
        ).reshape(-1, 3)
        if int(table[:, 0].sum()) + _SKIPPABLE_HEADER.size + n_bytes != end:
            raise CorruptFileError("the seek table does not match the size of the file")
        return table

    def _stored(self, start_frame: int, stop_frame: int) -> memoryview:
        offset = int(self._offsets[start_frame])
        return memoryview(
            self._source.read_at(int(self._offsets[stop_frame]) - offset, offset)
        )

    def _unpack(self, frame: int, compressed: memoryview) -> np.ndarray:
        try:
            uncompressed = self._decompressor.decompress(compressed)
        except zstandard.ZstdError as error:
            raise CorruptFileError(f"frame {frame} cannot be decompressed") from error
        if _compute_checksum(uncompressed) != self._checksums[frame]:
            raise CorruptFileError(f"frame {frame} does not match its checksum")
        return np.frombuffer(uncompressed, self._id_type)

    def frames_of(self, doc_ids: np.ndarray | None) -> np.ndarray:
        """Return the sorted frame indices for ``doc_ids``, or for all documents if None."""
        if doc_ids is None:
            return np.arange(len(self.n_tokens))
        return self._n_unnamed + np.flatnonzero(np.isin(self._doc_ids, doc_ids))

    def doc_id(self, frame: int) -> int | None:
        return (
            None
            if frame < self._n_unnamed
            else int(self._doc_ids[frame - self._n_unnamed])
        )

    def read(self, frames: np.ndarray) -> Iterator[np.ndarray]:
        """Yield checksum-verified token ids for one or more frames, coalescing adjacent reads."""
        for run in np.split(frames, 1 + np.flatnonzero(np.diff(frames) != 1)):
            compressed = self._stored(run[0], run[-1] + 1)
            bounds = (
                self._offsets[run[0] : run[-1] + 2] - self._offsets[run[0]]
            ).tolist()
            for frame, start, stop in zip(run.tolist(), bounds, bounds[1:]):
                yield self._unpack(frame, compressed[start:stop])
