"""Store a corpus as compressed token files with efficient random access to documents.

The directory contains ``seekable`` files, each covering a range of document ids, and a Parquet
``manifest`` that lists them in order. Unlisted files are ignored, so task retries are safe.
"""

from collections.abc import Collection, Iterable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from purser.llm.columns import select_id_and_text, with_exclusive_cumsum
from purser.llm.seekable import SeekableReader, SeekableWriter
from purser.llm.tokens import ID_TYPE, Vocabulary
from purser.llm.workers import (
    make_attempt_filename,
    slice_by_budget,
    create_file,
    offsets_of,
    open_file,
    ship_library,
)
from purser.operators.partitions import partition_for_write, get_shuffle_partitions
from purser.sources.files import qualify_path, require_absent
from purser.sources.scratch import scratch_scope, stage

_FILES_SCHEMA = pa.schema(
    {
        "part": pa.int32(),
        "number": pa.int32(),
        "file": pa.string(),
        "first_doc_id": pa.int64(),
        "last_doc_id": pa.int64(),
        "n_documents": pa.int64(),
        "n_tokens": pa.int64(),
    }
)
_DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "n_tokens": pa.int64(),
        "ids": pa.binary(),
    }
)
_TOKENS_PER_BATCH = 2**20


def _write_file(
    path: str,
    documents: Iterable[tuple[int | None, np.ndarray]],
    largest_id: int,
    file_tokens: int,
    level: int,
) -> dict:
    """Write documents until the file reaches ``file_tokens`` tokens, and return its statistics."""
    with create_file(path) as sink:
        writer = SeekableWriter(sink, largest_id, level)
        for doc_id, token_ids in documents:
            writer.add(doc_id, token_ids)
            if writer.n_tokens >= file_tokens:
                break
        writer.finish()
    return {
        "first_doc_id": min(writer.doc_ids, default=None),
        "last_doc_id": max(writer.doc_ids, default=None),
        "n_documents": writer.n_documents,
        "n_tokens": writer.n_tokens,
    }


def _read_file(
    path: str, start: int, doc_ids: np.ndarray | None
) -> Iterator[pa.RecordBatch]:
    with open_file(path) as source:
        reader = SeekableReader(source)
        token_offsets = start + offsets_of(reader.n_tokens)
        requested_frames = reader.frames_of(doc_ids)
        for chunk in slice_by_budget(
            reader.n_tokens[requested_frames], _TOKENS_PER_BATCH
        ):
            frames = requested_frames[chunk]
            batch_doc_ids = [reader.doc_id(frame) for frame in frames.tolist()]
            token_bytes = [
                token_ids.astype(ID_TYPE).tobytes() for token_ids in reader.read(frames)
            ]
            columns = [
                batch_doc_ids,
                token_offsets[frames],
                reader.n_tokens[frames],
                token_bytes,
            ]
            yield pa.record_batch(columns, schema=_DOCUMENTS_SCHEMA)


def _slice_id_range(
    doc_ids: np.ndarray, min_id: int | None, max_id: int | None
) -> np.ndarray:
    if min_id is None:
        return doc_ids[:0]
    return doc_ids[
        np.searchsorted(doc_ids, min_id) : np.searchsorted(doc_ids, max_id, "right")
    ]


@dataclass(frozen=True)
class TokenFiles:
    """A directory of token files on a file system accessible to both Spark and ``pyarrow.fs``."""

    spark: SparkSession
    path: str

    @classmethod
    def write(
        cls,
        docs: DataFrame,
        path: str,
        vocabulary: Vocabulary,
        *,
        file_tokens: int = 2**27,
        level: int = 1,
    ) -> "TokenFiles":
        """Tokenize the documents and write them to a new directory in ascending id order.

        Files roll over once they reach ``file_tokens`` tokens, and documents are never split. Null
        or empty text is encoded as just the EOS token. All rows are written: null ids sort first,
        and duplicate ids are ordered by a hash of the text. Other columns are ignored.
        """
        spark = docs.sparkSession
        require_absent(spark, path)
        base_dir = qualify_path(spark, path)

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            partition_id = TaskContext.get().partitionId()
            documents = vocabulary.encode_documents(batches)
            for file_idx, first_doc in enumerate(documents):
                name = make_attempt_filename(
                    f"tokens-{partition_id:06d}-{file_idx:04d}", ".zst"
                )
                remaining = chain([first_doc], documents)
                largest_id = vocabulary.largest_id()
                stats = _write_file(
                    f"{base_dir}/{name}", remaining, largest_id, file_tokens, level
                )
                entry = {
                    "part": partition_id,
                    "number": file_idx,
                    "file": name,
                    **stats,
                }
                yield pa.RecordBatch.from_pylist([entry], _FILES_SCHEMA)

        ship_library(spark)
        sort_keys = ["doc_id", "text_hash"]
        keyed = select_id_and_text(docs).withColumn("text_hash", F.xxhash64("text"))
        ordered = keyed.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
        with scratch_scope():
            files = stage(
                ordered.mapInArrow(write_partition, from_arrow_schema(_FILES_SCHEMA)),
                "files",
            )
            manifest = with_exclusive_cumsum(
                files, ["part", "number"], "n_tokens", "start"
            )
            partition_for_write(manifest.drop("part", "number")).write.parquet(
                f"{base_dir}/manifest"
            )
        return cls(spark, base_dir)

    def manifest(self) -> DataFrame:
        """Return ``file, first_doc_id, last_doc_id, n_documents, n_tokens, start`` per file."""
        return self.spark.read.parquet(f"{self.path}/manifest")

    def read(self, doc_ids: Collection[int] | None = None) -> DataFrame:
        """Return ``doc_id, start, n_tokens, ids`` for ``doc_ids``, or for all documents if None.

        ``start`` is the document's token offset in the corpus, and ``ids`` is binary, encoded as
        ``tokens.ID_TYPE``. Only the requested documents are fetched and decompressed. Unknown ids
        are ignored, and a corrupt frame raises an error.
        """
        base_dir = qualify_path(self.spark, self.path)
        requested = (
            None if doc_ids is None else np.unique(np.fromiter(doc_ids, np.int64))
        )

        def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
                path = f"{base_dir}/{entry['file']}"
                start = entry["start"]
                if requested is None:
                    yield from _read_file(path, start, None)
                elif len(
                    ids_in_range := _slice_id_range(
                        requested, entry["first_doc_id"], entry["last_doc_id"]
                    )
                ):
                    yield from _read_file(path, start, ids_in_range)

        ship_library(self.spark)
        entries = self.manifest()
        n_tasks = max(1, min(entries.count(), get_shuffle_partitions(self.spark)))
        partitioned = entries.repartitionByRange(n_tasks, "start")
        return partitioned.mapInArrow(read_files, from_arrow_schema(_DOCUMENTS_SCHEMA))
