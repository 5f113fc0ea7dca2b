import random
import re
from collections import Counter
from itertools import pairwise, product

import pytest
from pyspark.sql import functions as F

from purser.llm.queries import curve_shards, read_table
from purser.llm.sharding import Shards, assign_shards, hilbert_index
from purser.sources.tables import create_literal_table
from tests.llm.corpus import (
    INVALID_KEY_DOCS,
    EDGE_CASE_DOCS,
    Doc,
    generate_docs,
    table,
    with_conflicting_columns,
)
from tests.support import LARGE_DATA_CONF, physical_plan, session_settings

DIMENSIONS = ["source", "lang", "n_chars"]


@pytest.mark.parametrize(("n_axes", "n_bits"), [(1, 3), (2, 4), (3, 3), (4, 2), (3, 1)])
def test_hilbert_curve_visits_every_cell_once_in_unit_steps(spark, n_axes, n_bits):
    axes = "abcd"[:n_axes]
    cells = list(product(range(2**n_bits), repeat=n_axes))
    grid_df = create_literal_table(
        spark, cells, ", ".join(f"{axis} int" for axis in axes)
    )
    curve = sorted(
        grid_df.select(
            hilbert_index([F.col(axis) for axis in axes], n_bits), *axes
        ).collect()
    )
    assert [row[0] for row in curve] == list(range(len(cells)))
    assert all(
        sum(abs(x - y) for x, y in zip(a[1:], b[1:])) == 1 for a, b in pairwise(curve)
    )
    first_subcube = curve[: len(cells) >> n_axes]
    assert all(max(row[1:]) < 2 ** (n_bits - 1) for row in first_subcube)


@pytest.mark.parametrize("n_shards", [1, 7, 500])
def test_shards_are_balanced_contiguous_hilbert_ranges(spark, n_shards):
    same_cell_docs = [Doc(3000 + n, "a copy") for n in range(100)]
    docs = generate_docs(200) + EDGE_CASE_DOCS + INVALID_KEY_DOCS + same_cell_docs
    df = with_conflicting_columns(table(spark, docs), "shard", "rank", "position")
    sharded_df = assign_shards(df, DIMENSIONS, n_shards)
    rows = sorted(sharded_df.collect(), key=lambda row: (row.shard, row.slot))

    assert Counter(row[:4] for row in rows) == Counter(docs)
    sizes = [sum(row.shard == shard for row in rows) for shard in range(n_shards)]
    assert max(sizes) - min(sizes) <= 1
    assert [row.slot for row in rows] == [
        slot for size in sizes for slot in range(size)
    ]
    assert all(a.curve_index <= b.curve_index for a, b in pairwise(rows))
    plan = physical_plan(sharded_df).partition("Initial Plan")[0]
    assert len(re.findall(r"\bExchange ", plan)) == 1 and not re.search(
        "Python|Arrow", plan
    )

    with session_settings(
        spark, LARGE_DATA_CONF | {"spark.sql.shuffle.partitions": "3"}
    ):
        repartitioned_rows = assign_shards(
            df.repartition(4), DIMENSIONS, n_shards
        ).collect()
    assert Counter(repartitioned_rows) == Counter(rows)


def test_filter_on_any_dimension_prunes_most_shards(spark, tmp_path):
    rng = random.Random(7)
    points = [
        (n, rng.lognormvariate(0, 3), f"{rng.randrange(100):02d}") for n in range(4000)
    ]
    df = create_literal_table(spark, points, "id bigint, skewed double, label string")
    shards = Shards.write(df, f"{tmp_path}/shards", ["skewed", "label"], 64, key="id")
    for bounds in ({"skewed": (0.5, 0.7)}, {"label": ("40", "44")}):
        ((column, (low, high)),) = bounds.items()
        assert len(shards.overlapping(bounds)) <= 24
        expected = df.where(F.col(column).between(low, high)).collect()
        assert sorted(shards.within(bounds).select(*df.columns).collect()) == sorted(
            expected
        )
    assert len(shards.overlapping({"skewed": (0.5, 0.7), "label": ("40", "44")})) <= 6


@pytest.mark.parametrize("docs", [[], [Doc(None, None, None, None)]])
def test_sharding_handles_empty_and_all_null_input(spark, tmp_path, docs):
    shards = Shards.write(table(spark, docs), f"{tmp_path}/shards", DIMENSIONS, 4)
    assert [(row.shard, row.slot) for row in shards.rows().collect()] == [(0, 0)] * len(
        docs
    )
    assert shards.within({"lang": ("a", "z")}).collect() == []


def test_curve_shards_query_returns_document_sizes_and_balanced_shards(spark, data_dir):
    rows = curve_shards(spark, data_dir).collect()
    docs = read_table(spark, data_dir, "documents").collect()
    assert {r.doc_id: r.size for r in rows} == {
        d.doc_id: len(d.text.encode()) + 16 for d in docs
    }
    assert Counter(row.shard for row in rows) == dict.fromkeys(
        range(40), len(docs) // 40
    )
