import random
from collections import Counter
from itertools import combinations

import pytest
import xxhash

from purser.llm.components import EDGES_SCHEMA, connected_components
from purser.llm.queries import near_duplicate_groups, read_table
from purser.llm.simhash import drop_near_duplicates, fingerprints, group_fingerprints
from purser.sources.tables import create_literal_table
from tests.llm.corpus import (
    INVALID_KEY_DOCS,
    EDGE_CASE_DOCS,
    Doc,
    lower_ascii,
    generate_docs,
    generate_text,
    table,
    with_conflicting_columns,
    split_words,
)
from tests.support import LARGE_DATA_CONF, session_settings


def reference_simhash(text):
    words = split_words(lower_ascii(text))
    shingles = [
        " ".join(words[n : n + 3]) for n in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def reference_simhash_clusters(simhashes, max_distance=3):
    pairs = combinations(simhashes, 2)
    edges = (
        (a, b)
        for a, b in pairs
        if (simhashes[a] ^ simhashes[b]).bit_count() <= max_distance
    )
    return reference_connected_components(simhashes, edges)


def test_fingerprints_match_reference(spark):
    docs = (
        generate_docs(10)
        + EDGE_CASE_DOCS
        + INVALID_KEY_DOCS
        + [Doc(3000, "a tie of votes")]
    )
    rows = fingerprints(
        with_conflicting_columns(table(spark, docs), "hash", "fingerprint")
    ).collect()
    assert {
        (row.doc_id, row.fingerprint % 2**64): row.n_rows for row in rows
    } == Counter((doc.doc_id, reference_simhash(doc.text)) for doc in docs)


@pytest.mark.parametrize(
    ("max_distance", "n_segments", "cell_size"), [(3, 2, 7), (5, 4, 512)]
)
def test_groups_all_pairs_within_max_hamming_distance(
    spark, max_distance, n_segments, cell_size
):
    rng = random.Random(4)
    values = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(20))]
    for _ in range(400):
        flipped_bits = rng.sample(range(64), rng.randint(0, max_distance + 2))
        values.append(rng.choice(values) ^ sum(1 << bit for bit in flipped_bits))
    # Skew one bucket: a third of the fingerprints share their upper 32 bits.
    values += [values[5] >> 32 << 32 | rng.getrandbits(18) for _ in range(200)]
    simhashes = dict(zip(rng.sample(range(-100, 10_000), len(values)), values))
    signed_rows = [
        (doc_id, value - (value >> 63 << 64), 1) for doc_id, value in simhashes.items()
    ]
    df = create_literal_table(
        spark, signed_rows, "doc_id bigint, fingerprint bigint, n_rows bigint"
    )
    with session_settings(spark, LARGE_DATA_CONF):
        grouped_df = group_fingerprints(
            df, max_distance=max_distance, n_segments=n_segments, cell_size=cell_size
        )
    actual = {row.doc_id: row.component_id for row in grouped_df.collect()}
    assert actual == reference_simhash_clusters(simhashes, max_distance)


def test_connected_components_converges_on_path_and_star_graphs_across_tasks(spark):
    nodes = random.Random(5).sample(range(1000), 600)
    edges = [
        *zip(nodes[:399], nodes[1:400]),
        *((nodes[400], node) for node in nodes[401:]),
    ]
    edges_df = create_literal_table(
        spark, [(max(edge), min(edge)) for edge in edges], EDGES_SCHEMA
    )
    with session_settings(spark, LARGE_DATA_CONF):
        actual = sorted(
            map(tuple, connected_components(edges_df, links_per_task=50).collect())
        )
    roots = reference_connected_components(nodes, edges)
    assert actual == sorted(
        (node, root) for node, root in roots.items() if node != root
    )


def test_deduplication_keeps_one_row_per_group(spark):
    original = generate_text("original", 3000)
    duplicates = [
        Doc(3002, original),
        Doc(3001, original + " more"),
        Doc(3003, original.swapcase()),
    ]
    duplicates[2] = duplicates[2]._replace(text=duplicates[2].text.replace("Ü", "ü"))
    docs = generate_docs(10) + EDGE_CASE_DOCS + INVALID_KEY_DOCS + duplicates
    df = with_conflicting_columns(table(spark, docs), "component_id", "n_rows")
    deduped_df = drop_near_duplicates(df)
    dropped_ids = Counter([1001, 1002, 1011, 2000, 3002, 3003])
    assert (
        Counter(row.doc_id for row in deduped_df.collect())
        == Counter(d.doc_id for d in docs) - dropped_ids
    )
    assert deduped_df.columns == df.columns


def test_deduplication_handles_empty_input(spark):
    assert drop_near_duplicates(table(spark, [])).collect() == []


def test_near_duplicate_groups_query_matches_brute_force(spark, data_dir):
    docs = read_table(spark, data_dir, "documents").collect()
    simhashes = {doc.doc_id: reference_simhash(doc.text) for doc in docs}
    expected = [
        (doc_id, f"{simhashes[doc_id]:016x}", root)
        for doc_id, root in reference_simhash_clusters(simhashes).items()
    ]
    assert sorted(
        map(tuple, near_duplicate_groups(spark, data_dir).collect())
    ) == sorted(expected)
