from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from purser.llm.packing import pack_best_fit, list_pieces, pack_documents
from purser.llm.queries import load_bpe_vocabulary, packed_pieces
from tests.llm.corpus import (
    INVALID_KEY_DOCS,
    EDGE_CASE_DOCS,
    Doc,
    crc_of_ids,
    generate_docs,
    table,
    with_conflicting_columns,
)
from tests.support import physical_plan


def reference_bin_loads(sizes, capacity, max_open):
    open_loads, closed_loads = [], []
    for size in sizes:
        load = max((load for load in open_loads if load + size <= capacity), default=0)
        if load:
            open_loads.remove(load)
        if load + size == capacity:
            closed_loads.append(capacity)
            continue
        if len(open_loads) == max_open:
            closed_loads.append(max(open_loads))
            open_loads.remove(closed_loads[-1])
        open_loads.append(load + size)
    return closed_loads + sorted(open_loads, reverse=True)


@given(st.lists(st.integers(1, 12)), st.integers(1, 4))
def test_bitset_best_fit_matches_linear_scan(sizes, max_open):
    bins = pack_best_fit(((size, size) for size in sizes), 12, max_open)
    assert [sum(items) for items in bins] == reference_bin_loads(sizes, 12, max_open)


def test_closes_fullest_bin_first():
    items = [(6, "a"), (8, "b"), (7, "c"), (2, "d"), (4, "e")]
    assert list(pack_best_fit(items, 10, 2)) == [["b"], ["a", "e"], ["c", "d"]]


def test_packs_every_token_exactly_once(spark, plain_ids):
    boundary_docs = [Doc(3000, " a" * 63), Doc(3001, " a" * 64), Doc(3002, " a" * 127)]
    docs = generate_docs(40, 60) + EDGE_CASE_DOCS + INVALID_KEY_DOCS + boundary_docs
    df = with_conflicting_columns(table(spark, docs), "ids", "pieces", "offset")
    sequences = pack_documents(
        df, load_bpe_vocabulary(end_id=0), capacity=64, max_open=5
    )
    pieces = list_pieces(sequences).collect()

    expected = Counter()
    for doc in docs:
        token_ids = [*plain_ids(doc.text), 0]
        starts = sorted({0, *range(len(token_ids) % 64, len(token_ids), 64)})
        for piece_index, (start, stop) in enumerate(
            zip(starts, [*starts[1:], len(token_ids)])
        ):
            expected[
                doc.doc_id,
                piece_index,
                start,
                stop - start,
                crc_of_ids(token_ids[start:stop]),
            ] += 1
    assert Counter(tuple(piece[:5]) for piece in pieces) == expected

    spans_by_sequence = defaultdict(list)
    for piece in pieces:
        assert crc_of_ids(np.frombuffer(piece.ids, "<u4").tolist()) == piece.ids_crc32
        spans_by_sequence[piece.sequence_id].append((piece.offset, piece.length))
    for spans in spans_by_sequence.values():
        offsets, lengths = zip(*sorted(spans))
        assert (
            list(offsets) == list(accumulate(lengths[:-1], initial=0))
            and sum(lengths) <= 64
        )
    assert "Exchange" not in physical_plan(sequences)


def test_sequence_count_is_near_optimal(spark, data_dir):
    pieces = packed_pieces(spark, data_dir).collect()
    lower_bound = sum(piece.length for piece in pieces) / 2048
    assert len({piece.sequence_id for piece in pieces}) <= 1.04 * lower_bound


def test_empty_input_returns_no_sequences(spark):
    assert (
        pack_documents(table(spark, []), load_bpe_vocabulary(end_id=0)).collect() == []
    )
