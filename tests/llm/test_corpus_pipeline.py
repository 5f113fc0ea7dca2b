from collections import Counter

import pytest

import corpus_pipeline
from purser.sources.ledger import CommitLog
from purser.sources.tables import create_literal_table
from tests.llm.corpus import (
    INVALID_KEY_DOCS,
    EDGE_CASE_DOCS,
    Doc,
    generate_docs,
    generate_text,
    table,
    with_conflicting_columns,
)

BOILERPLATE = "Subscribe to our made-up newsletter"


def make_raw_docs():
    # Deliberately make every tenth document low quality.
    docs = [
        doc._replace(
            text=doc.text + "\n" + (BOILERPLATE if doc.doc_id % 10 else "#" * 999)
        )
        for doc in generate_docs(120)
    ]
    single_line = generate_text("near copy", 3000).replace("\n", " ")
    near_duplicates = [Doc(3000, single_line), Doc(3001, single_line + " more")]
    return docs + near_duplicates + EDGE_CASE_DOCS + INVALID_KEY_DOCS


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("corpus")
    df = with_conflicting_columns(
        table(spark, make_raw_docs()), "kept", "n_dropped", "size"
    )
    df.write.parquet(f"{input_dir}/documents.parquet")
    label_rows = [(n, min(n % 10, 1)) for n in range(80)]
    labels = create_literal_table(spark, label_rows, "doc_id bigint, quality int")
    labels.write.parquet(f"{input_dir}/labels.parquet")
    return str(input_dir)


def test_pipeline_applies_every_stage(spark, corpus_dir, tmp_path, plain_ids):
    pieces = corpus_pipeline.run(spark, corpus_dir, str(tmp_path)).collect()
    stage_dirs = CommitLog(spark, str(tmp_path)).finished()
    stage_dfs = [
        spark.read.parquet(stage_dirs[name]) for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(df.dtypes == table(spark, []).dtypes for df in stage_dfs)
    filtered, line_deduped, doc_deduped, mixed = (df.collect() for df in stage_dfs)

    def count_ids(rows):
        return Counter(row.doc_id for row in rows)

    clean_ids = [n for n in range(120) if n % 10]
    assert count_ids(filtered) == Counter(
        [*clean_ids, 3000, 3001, 1008, 1010, 1011, None, 2000, 2000]
    )
    assert count_ids(line_deduped) == count_ids(filtered) and all(
        row.n_chars == len(row.text) for row in line_deduped
    )
    assert [row.doc_id for row in line_deduped if BOILERPLATE in row.text] == [1]
    assert count_ids(doc_deduped) == count_ids(line_deduped) - Counter([3001, 2000])
    assert set(mixed) < set(doc_deduped) and max(count_ids(mixed).values()) == 3
    n_tokens = Counter()
    for row in mixed:
        n_tokens[row.doc_id] += len(plain_ids(row.text)) + 1
    for piece in pieces:
        n_tokens[piece.doc_id] -= piece.length
    assert set(n_tokens.values()) == {0}

    assert corpus_pipeline.run(spark, corpus_dir, str(tmp_path)).count() == len(pieces)
    assert CommitLog(spark, str(tmp_path)).finished() == stage_dirs


@pytest.mark.parametrize(("name", "apply_stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_cases_and_empty_input(
    spark, corpus_dir, name, apply_stage
):
    edge_cases = with_conflicting_columns(
        table(spark, EDGE_CASE_DOCS + INVALID_KEY_DOCS),
        "kept",
        "n_lines",
        "ids",
        "epoch",
    )
    result, empty_result = (
        apply_stage(spark, df, corpus_dir) for df in (edge_cases, table(spark, []))
    )
    assert 1008 in {row.doc_id for row in result.collect()}
    assert empty_result.collect() == [] and empty_result.dtypes == result.dtypes
