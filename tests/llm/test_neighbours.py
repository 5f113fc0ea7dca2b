from collections import defaultdict

import numpy as np
import pytest

from purser.llm.cross_polytope import CrossPolytopeHash, hadamard
from purser.llm.neighbours import NeighbourIndex
from purser.llm.queries import nearest_embeddings, read_table
from purser.llm.vectors import contenders
from purser.sources.tables import create_literal_table
from tests.llm.corpus import with_conflicting_columns
from tests.support import LARGE_DATA_CONF, physical_plan, session_settings

EMBEDDING_SCHEMA = "vec_id bigint, embedding array<double>"


def inner_product(left, right):
    total = 0.0
    for a, b in zip(left, right):
        total += a * b
    return total


def brute_force_top_k(vectors, query_id, k):
    candidates = (item for item in vectors.items() if item[0] != query_id)
    scored = [
        (vec_id, inner_product(vectors[query_id], vector))
        for vec_id, vector in candidates
    ]
    return sorted(scored, key=lambda item: (-item[1], item[0]))[:k]


def collect_neighbours(df):
    neighbours = defaultdict(list)
    for row in sorted(df.collect()):
        neighbours[row.query_id].append((row.vec_id, row.score))
        assert row.rank == len(neighbours[row.query_id])
    return neighbours


def recall_at_k(neighbours, vectors, k):
    hits = 0
    for query_id, retrieved in neighbours.items():
        vector_subset = {
            vec_id: vectors[vec_id] for vec_id in [query_id, *dict(retrieved)]
        }
        assert len(retrieved) == k and retrieved == brute_force_top_k(
            vector_subset, query_id, k
        )
        hits += len(set(retrieved) & set(brute_force_top_k(vectors, query_id, k)))
    return hits / (k * len(neighbours))


def test_fast_transform_matches_hadamard_matrix():
    h2 = np.array([[1, 1], [1, -1]])
    assert np.allclose(hadamard(np.eye(8)) * 8**0.5, np.kron(h2, np.kron(h2, h2)))


def test_probe_sequence_starts_at_query_bucket_and_covers_all_buckets():
    lsh = CrossPolytopeHash(dimension=8, n_tables=1, n_bits=6, seed=0)
    vectors = np.random.default_rng(0).normal(size=(30, 8))
    all_probes = lsh.buckets(vectors, 0, 64)
    assert (np.sort(all_probes) == np.arange(64)).all()
    assert (lsh.buckets(4 * vectors, 0) == all_probes[:, :1]).all()
    assert (lsh.buckets(vectors, 0, 9) == all_probes[:, :9]).all()


@pytest.mark.parametrize("spread_of_lengths", [0, 1])
def test_recall_with_many_duplicate_vectors(spark, spread_of_lengths):
    rng = np.random.default_rng(1)
    matrix = rng.normal(size=(1500, 24)) * rng.lognormal(
        0, spread_of_lengths, (1500, 1)
    )
    matrix[::3] = matrix[0]
    vectors = dict(enumerate(matrix.tolist()))
    df = create_literal_table(spark, vectors.items(), EMBEDDING_SCHEMA)
    with session_settings(spark, LARGE_DATA_CONF):
        index = NeighbourIndex.build(df, n_tables=8, bucket_rows=8, cell_rows=10)
        n_probes, measured_recall = index.calibrate(df.where("vec_id % 20 = 0"), 10)
        neighbours = collect_neighbours(
            index.search(df.where("vec_id % 20 = 0"), 10, n_probes=n_probes)
        )
    assert len(neighbours) == 75 and n_probes < 2**index.hashes.n_bits / 4
    assert (
        recall_at_k(neighbours, vectors, 10) == pytest.approx(measured_recall)
        and measured_recall >= 0.96
    )
    if not spread_of_lengths:
        assert [vec_id for vec_id, _ in neighbours[60]] == list(range(0, 30, 3))


def test_prunes_excess_duplicates_without_changing_results(spark):
    vectors = {n: [[2.0, 1.0], [1.0, 2.0], [n / 50, -1.0]][n % 3] for n in range(90)}
    df = create_literal_table(spark, vectors.items(), EMBEDDING_SCHEMA).repartition(4)
    candidates = contenders(df, 5)
    assert {row.vec_id for row in candidates.collect()} == {
        *range(18),
        *range(2, 90, 3),
    }
    assert "row_number(), 6, Partial" in physical_plan(candidates)

    index = NeighbourIndex.build(df, n_tables=1)
    neighbours = collect_neighbours(
        index.search(df, 5, n_probes=2**index.hashes.n_bits)
    )
    assert index.rows.count() == 90
    assert neighbours == {
        vec_id: brute_force_top_k(vectors, vec_id, 5) for vec_id in vectors
    }


def test_skips_invalid_rows_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_vectors = {
        0: [1, 2, 3],
        1: [-1, -2, -3],
        2: [1],
        3: [1, 0, 0],
        4: [0, 1e-200],
    }
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    records = [
        *valid_vectors.items(),
        *enumerate(invalid_vectors, 10),
        (None, [1.0]),
        (3, valid_vectors[3]),
    ]
    df = with_conflicting_columns(
        create_literal_table(spark, records, EMBEDDING_SCHEMA),
        "buckets",
        "cell",
        "score",
    )
    neighbours = collect_neighbours(
        NeighbourIndex.build(df, n_tables=2).search(df, 20, n_probes=1)
    )
    assert neighbours == {
        vec_id: brute_force_top_k(valid_vectors, vec_id, 20) for vec_id in valid_vectors
    }


def test_saved_index_supports_queries_from_another_table(spark, tmp_path):
    rng = np.random.default_rng(2)
    vectors = dict(enumerate(rng.normal(size=(200, 4)).tolist()))
    df = create_literal_table(spark, vectors.items(), EMBEDDING_SCHEMA)
    original = NeighbourIndex.build(
        df, f"{tmp_path}/index", n_tables=2, bucket_rows=8, seed=5
    )
    index = NeighbourIndex.load(spark, f"{tmp_path}/index")
    assert (index.n_rows, index.hashes, index.cell_rows) == (
        200,
        original.hashes,
        original.cell_rows,
    )

    # The last query is zero in every indexed dimension, so all rows get the same score.
    queries = {
        1000: [1.0, -2.0],
        1001: [0.5, 1.0, 0.0, -1.0, 9.0],
        1002: [0.0] * 4 + [1.0],
    }
    queries_df = create_literal_table(spark, queries.items(), EMBEDDING_SCHEMA)
    neighbours = collect_neighbours(
        index.search(queries_df, 3, n_probes=2**index.hashes.n_bits)
    )
    assert neighbours == {
        n: brute_force_top_k(vectors | {n: query}, n, 3) for n, query in queries.items()
    }
    with pytest.raises(FileExistsError):
        NeighbourIndex.build(df, f"{tmp_path}/index")


@pytest.mark.parametrize("records", [[], [(0, [1.0])]])
def test_empty_or_single_row_index_returns_no_neighbours(spark, records):
    df = create_literal_table(spark, records, EMBEDDING_SCHEMA)
    assert NeighbourIndex.build(df).search(df).collect() == []


def test_query_recall_is_at_least_90_percent(spark, data_dir):
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = dict(embeddings.select("vec_id", "embedding").collect())
    neighbours = collect_neighbours(nearest_embeddings(spark, data_dir))
    assert set(neighbours) == {vec_id for vec_id in vectors if vec_id % 20 == 0}
    assert recall_at_k(neighbours, vectors, 20) >= 0.9
