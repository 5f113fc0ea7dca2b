from collections import Counter
from fractions import Fraction

import pytest
from hypothesis import given
from hypothesis import strategies as st

from purser.llm.apportion import allocate_capped_shares, sainte_lague
from purser.llm.mixing import SourceRings, plan_mix
from purser.llm.queries import source_mix, build_staggered_plan
from tests.llm.corpus import (
    INVALID_KEY_DOCS,
    EDGE_CASE_DOCS,
    Doc,
    generate_docs,
    table,
    with_conflicting_columns,
    split_words,
)
from tests.support import LARGE_DATA_CONF, session_settings


@given(
    st.lists(st.tuples(st.integers(0, 20), st.integers(0, 40)), max_size=7),
    st.integers(0, 90),
)
def test_sainte_lague_matches_sequential_allocation(parties, n_seats):
    seats = [0] * len(parties)
    for _ in range(n_seats):
        eligible = [
            n for n, (votes, limit) in enumerate(parties) if votes and seats[n] < limit
        ]
        if eligible:
            seats[
                max(eligible, key=lambda n: Fraction(parties[n][0], 2 * seats[n] + 1))
            ] += 1
    assert (
        sainte_lague([v for v, _ in parties], n_seats, [limit for _, limit in parties])
        == seats
    )


def test_excess_is_redistributed_within_caps():
    assert allocate_capped_shares(Fraction(120), [1, 2, 3, 0], [500, 45, 30, 9]) == [
        45,
        45,
        30,
        0,
    ]
    assert allocate_capped_shares(Fraction(120), [1, 1], [10, 20]) == [10, 20]


def test_shard_block_quotas_are_balanced_and_proportional():
    plan = plan_mix({"a": 10**12, "b": 10**12, "c": 5}, {"a": 1, "b": 3}, n_shards=7)
    assert plan.block_size == 2048 and plan.allocations["c"].quotas == (0,) * 7
    shard_quotas = list(zip(plan.allocations["a"].quotas, plan.allocations["b"].quotas))
    assert all(abs(3 * a - b) <= 4 for a, b in shard_quotas)
    assert max(map(sum, shard_quotas)) - min(map(sum, shard_quotas)) <= 1
    assert sum(map(sum, shard_quotas)) == round((2 * 10**12 + 5) / 2048)


def make_edge_case_corpus():
    small_sources = [
        Doc(4000, "two words", source="tiny"),
        Doc(4001, "", source="empty"),
    ]
    return generate_docs(400) + EDGE_CASE_DOCS + INVALID_KEY_DOCS + small_sources


def test_sources_meet_targets_regardless_of_partitioning(spark):
    docs = make_edge_case_corpus()
    df = with_conflicting_columns(table(spark, docs), "size", "arc", "taken", "start")
    rings = SourceRings(df)
    plan = build_staggered_plan(rings)
    assert (
        list(plan.allocations)[:3] == ["", "empty", "hot"]
        and list(plan.allocations)[-1] is None
    )
    selection = rings.selection(plan).collect()

    assert Counter((row.doc_id, row.size) for row in selection) == Counter(
        (doc.doc_id, len(split_words(doc.text))) for doc in docs
    )
    assert sum(
        allocation.target for allocation in plan.allocations.values()
    ) == pytest.approx(sum(row.size for row in selection))
    for source, (size, target, quotas) in plan.allocations.items():
        source_rows = [row for row in selection if row.source == source]
        assert {(r.source_size, r.target, r["_size"]) for r in source_rows} == {
            (size, target, "mine")
        }
        assert sum(row.taken for row in source_rows) == sum(quotas) * plan.block_size
        assert sum(row.taken for row in source_rows) == pytest.approx(target, rel=0.01)
        assert all(0 <= row.taken <= 3 * row.size for row in source_rows)
        assert sum(row.taken % row.size > 0 for row in source_rows if row.size) <= 2

    with session_settings(
        spark, LARGE_DATA_CONF | {"spark.sql.shuffle.partitions": "3"}
    ):
        repartitioned_selection = (
            SourceRings(df.repartition(5)).selection(plan).collect()
        )
    assert Counter(repartitioned_selection) == Counter(selection)
    assert Counter(SourceRings(df, seed=1).selection(plan).collect()) != Counter(
        selection
    )


def test_sampled_documents_match_selection_and_shard_quotas(spark):
    rings = SourceRings(
        with_conflicting_columns(table(spark, generate_docs(600, 60)), "use", "shard")
    )
    plan = plan_mix(
        rings.sizes(), {"hot": 1, "site1": 1, "site2": 2}, budget=12_000, n_shards=3
    )
    mixed = rings.documents(plan).collect()
    doc_counts = Counter(row.doc_id for row in mixed)
    assert max(doc_counts.values()) == 3 and len(
        {(row.doc_id, row.epoch) for row in mixed}
    ) == len(mixed)
    assert all(
        abs(doc_counts[r.doc_id] - r.taken / r.size) < 1
        for r in rings.selection(plan).collect()
    )
    for source, allocation in plan.allocations.items():
        for shard, quota in enumerate(allocation.quotas):
            shard_rows = [
                row for row in mixed if (row.source, row.shard) == (source, shard)
            ]
            assert (
                abs(
                    sum(len(split_words(row.text)) for row in shard_rows)
                    - quota * plan.block_size
                )
                <= 60
            )


@pytest.mark.parametrize("docs", [[], [Doc(1, None, None, None)]])
def test_empty_corpus_produces_empty_mix(spark, docs):
    rings = SourceRings(table(spark, docs))
    plan = build_staggered_plan(rings)
    assert [(r.target, r.taken) for r in rings.selection(plan).collect()] == [
        (0, 0)
    ] * len(docs)
    assert rings.documents(plan).collect() == []


def test_query_meets_all_source_targets(spark, data_dir):
    totals = (
        source_mix(spark, data_dir).groupBy("source", "target").sum("taken").collect()
    )
    assert all(
        n_sampled == pytest.approx(target, rel=0.01) for _, target, n_sampled in totals
    )
