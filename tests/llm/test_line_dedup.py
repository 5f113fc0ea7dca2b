import random
from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F

from purser.llm.line_dedup import deduplicate_lines, drop_seen_lines
from purser.llm.line_index import LineIndex, Run
from purser.llm.queries import DEDUPLICATED_LINES_SQL, deduplicated_lines
from tests.llm.corpus import (
    INVALID_KEY_DOCS,
    EDGE_CASE_DOCS,
    Doc,
    lower_ascii,
    table,
    with_conflicting_columns,
)
from tests.support import LARGE_DATA_CONF, physical_plan, session_settings

LINES = [
    *(f"shared line number {n}" for n in range(25)),
    " SHARED line number 1\t\r",
    "\u00a0shared line number 2",
    "Élan in capitals",
    "élan in capitals",
    "😀" * 9,
    "😀" * 10,
    "  nine long  ",
    "",
]


def make_docs(n_docs):
    rng = random.Random(3)
    return [
        Doc(n, "\n".join(rng.choices(LINES, k=rng.randint(1, 6))))
        for n in range(n_docs)
    ]


def reference_line_dedup(docs):
    def normalize(line):
        return lower_ascii(line.strip(" \t\n\x0b\x0c\r"))

    first_doc_ids = {}
    for doc in sorted(doc[:2] for doc in docs if doc.doc_id is not None and doc.text):
        for line in doc[1].split("\n"):
            first_doc_ids.setdefault(normalize(line), doc[0])
    results = Counter()
    for doc_id, text, *_ in docs:
        lines = (text or "").split("\n")
        retained_lines = [
            s
            for s in lines
            if doc_id is None
            or len(normalize(s)) < 10
            or first_doc_ids[normalize(s)] == doc_id
        ]
        results[
            doc_id,
            text and "\n".join(retained_lines),
            len(lines),
            len(lines) - len(retained_lines),
        ] += 1
    return results


def collect_results(df):
    return Counter(
        map(tuple, df.select("doc_id", "text", "n_lines", "n_dropped").collect())
    )


@pytest.mark.parametrize(("n_batches", "settings"), [(1, {}), (5, LARGE_DATA_CONF)])
def test_keeps_duplicate_lines_only_in_first_document(spark, n_batches, settings):
    duplicate_id_docs = [Doc(20, "own first line\n" + LINES[0]), Doc(None, LINES[0])]
    docs = make_docs(40)[::-1] + EDGE_CASE_DOCS + INVALID_KEY_DOCS + duplicate_id_docs
    df = with_conflicting_columns(
        table(spark, docs), "places", "text_hash", "n_lines", "batch"
    )
    with session_settings(spark, settings):
        result = deduplicate_lines(df, n_batches=n_batches)
        assert collect_results(result) == reference_line_dedup(docs)
    assert result.columns == [*df.columns, "n_dropped"]


def test_incremental_dedup_across_restarts_and_compactions(spark, tmp_path):
    docs, actual = make_docs(30), Counter()
    for batch in range(5):
        index = LineIndex(spark, str(tmp_path), fanout=2, n_buckets=3 + batch)
        actual += collect_results(
            drop_seen_lines(table(spark, docs[6 * batch :][:6]), index, batch)
        )
    assert actual == reference_line_dedup(docs)
    assert index.live_runs() == [Run(2, 0, 3), Run(0, 4, 4)]
    assert all(
        len(index.read(run).inputFiles()) <= 3 for run in (Run(2, 0, 3), Run(0, 1, 1))
    )

    replayed = collect_results(drop_seen_lines(table(spark, docs[6:12]), index, 1))
    assert replayed <= actual and index.n_batches == 5
    with pytest.raises(ValueError, match="next batch is 5"):
        drop_seen_lines(table(spark, docs), index, 6)

    batch = spark.range(9).select(
        F.unhex(F.hex("id")).alias("line_hash"), F.lit(1).alias("doc_id")
    )
    plan = physical_plan(index.unseen(batch))
    assert plan.count("SortMergeJoin") == plan.count("Bucketed: true") == 2
    assert spark.catalog.listTables(pattern="purser_*") == []


def test_empty_input_returns_no_rows(spark):
    assert deduplicate_lines(table(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, data_dir):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{data_dir}/documents.parquet").create_view("documents")
        expected = conn.sql(DEDUPLICATED_LINES_SQL).fetchall()
    assert sorted(map(tuple, deduplicated_lines(spark, data_dir).collect())) == sorted(
        expected
    )
