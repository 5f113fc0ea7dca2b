from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
import zstandard

from purser.llm.queries import load_bpe_vocabulary, read_table, stored_tokens
from purser.llm.seekable import CorruptFileError, SeekableReader, SeekableWriter
from purser.llm.token_files import TokenFiles
from tests.llm.corpus import (
    INVALID_KEY_DOCS,
    EDGE_CASE_DOCS,
    crc_of_ids,
    generate_docs,
    table,
    with_conflicting_columns,
)
from tests.support import LARGE_DATA_CONF, session_settings

TOKENIZED_DOCS = [(None, [5]), (3, [1, 70_000, 2]), (8, list(range(500))), (9, [4, 4])]


def make_token_file_bytes() -> bytes:
    sink = pa.BufferOutputStream()
    writer = SeekableWriter(sink, largest_id=70_000, level=1)
    for doc_id, ids in TOKENIZED_DOCS:
        writer.add(doc_id, np.array(ids))
    writer.finish()
    return sink.getvalue().to_pybytes()


def read(content: bytes, *doc_ids: int):
    reader = SeekableReader(pa.BufferReader(content))
    frames = reader.frames_of(np.array(doc_ids) if doc_ids else None)
    return [
        (reader.doc_id(frame), ids.tolist())
        for frame, ids in zip(frames, reader.read(frames))
    ]


def test_reader_returns_all_or_requested_documents():
    assert read(make_token_file_bytes()) == TOKENIZED_DOCS
    assert read(make_token_file_bytes(), 3, 4, 9) == [
        TOKENIZED_DOCS[1],
        TOKENIZED_DOCS[3],
    ]


def test_standard_zstd_decompresses_file_to_raw_token_ids():
    stream = zstandard.ZstdDecompressor().stream_reader(
        make_token_file_bytes(), read_across_frames=True
    )
    assert np.frombuffer(stream.read(), "<u4").tolist() == sum(
        (ids for _, ids in TOKENIZED_DOCS), []
    )


def test_corruption_is_detected_and_intact_frames_remain_readable():
    # Document 3 is too short to compress, so one of its token IDs can be modified in place.
    corrupted = make_token_file_bytes().replace(
        (70_000).to_bytes(4, "little"), (70_001).to_bytes(4, "little")
    )
    assert read(corrupted, 8, 9) == TOKENIZED_DOCS[2:]
    with pytest.raises(CorruptFileError, match="checksum"):
        read(corrupted, 3)
    for truncated in (make_token_file_bytes()[:-1], make_token_file_bytes()[1:], b""):
        with pytest.raises(CorruptFileError, match="seek table"):
            read(truncated)


def test_multi_file_round_trip_is_ordered_by_doc_id(spark, tmp_path, plain_ids):
    docs = EDGE_CASE_DOCS + generate_docs(60)[::-1] + INVALID_KEY_DOCS
    df = with_conflicting_columns(table(spark, docs), "text_hash", "start")
    path = str(tmp_path / "token files")
    with session_settings(spark, LARGE_DATA_CONF):
        TokenFiles.write(df, path, load_bpe_vocabulary(end_id=2), file_tokens=1500)
    # An orphan file from a failed task attempt is not in the manifest, so it is never read.
    (tmp_path / "token files" / "tokens-000000-0000-lost.zst").write_bytes(
        b"half written"
    )
    token_files = TokenFiles(spark, path)

    rows = sorted(token_files.read().collect(), key=lambda row: row.start)
    contents = Counter(
        (row.doc_id, *np.frombuffer(row.ids, "<u4").tolist()) for row in rows
    )
    assert contents == Counter((doc.doc_id, *plain_ids(doc.text), 2) for doc in docs)
    non_null_ids = sorted(doc.doc_id for doc in docs if doc.doc_id is not None)
    assert [row.doc_id for row in rows] == [None, None, *non_null_ids]
    assert [row.start for row in rows] == [
        0,
        *accumulate(row.n_tokens for row in rows[:-1]),
    ]
    assert token_files.manifest().count() > 8

    selected_rows = sorted(
        token_files.read([2000, 7, 555, 1003]).collect(), key=lambda row: row.start
    )
    assert selected_rows == [row for row in rows if row.doc_id in (7, 1003, 2000)]
    with pytest.raises(FileExistsError):
        TokenFiles.write(df, path, load_bpe_vocabulary(end_id=2))


def test_empty_input_writes_no_token_files(spark, tmp_path):
    token_files = TokenFiles.write(
        table(spark, []), f"{tmp_path}/none", load_bpe_vocabulary(end_id=2)
    )
    assert token_files.manifest().isEmpty() and token_files.read().collect() == []


def test_stored_tokens_query_returns_metadata_for_every_document(
    spark, data_dir, plain_ids
):
    expected, offset = [], 0
    for doc in read_table(spark, data_dir, "documents").orderBy("doc_id").collect():
        ids = [*plain_ids(doc.text), 2]
        expected.append((doc.doc_id, offset, len(ids), crc_of_ids(ids)))
        offset += len(ids)
    assert sorted(map(tuple, stored_tokens(spark, data_dir).collect())) == expected
