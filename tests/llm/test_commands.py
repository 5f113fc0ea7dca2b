import os
from collections import Counter

import pytest

from purser.llm.cli import main
from purser.llm.sharding import Shards
from purser.llm.token_files import TokenFiles
from purser.sources.tables import create_literal_table
from tests.llm.corpus import Doc, generate_docs, generate_text, table, split_words

FOOTER = "A made-up footer on every page"


@pytest.fixture
def run(spark, tmp_path):
    """Provide a CLI runner that resolves paths under ``tmp_path`` and returns the output path."""

    def run_command(command, source, target, *options):
        main(
            [
                command,
                f"{tmp_path}/{source}",
                f"{tmp_path}/{target}",
                *map(str, options),
            ]
        )
        return f"{tmp_path}/{target}"

    return run_command


@pytest.fixture
def docs(spark, tmp_path):
    """Write a ``docs`` table where every tenth row is low quality and the last is a duplicate."""
    rows = [
        doc._replace(text=doc.text + "\n" + (FOOTER if doc.doc_id % 10 else "#" * 999))
        for doc in generate_docs(90)
    ]
    rows.append(rows[1]._replace(doc_id=91))
    table(spark, rows).write.parquet(f"{tmp_path}/docs")
    return rows


def read_texts_by_id(spark, path):
    return dict(spark.read.parquet(path).select("doc_id", "text").collect())


def test_cleaning_commands_can_be_chained(spark, tmp_path, docs, run, capsys):
    labels = [(n, min(n % 10, 1)) for n in range(70)]
    create_literal_table(spark, labels, "doc_id bigint, quality int").write.parquet(
        f"{tmp_path}/labels"
    )
    rules_path = run(
        "learn-rules", "docs", "rules.json", "--labels", tmp_path / "labels"
    )
    assert "7 junk, 0 good" in capsys.readouterr().out
    classified_path = run("judge", "docs", "judged", "--rules", rules_path)
    assert read_texts_by_id(spark, f"{classified_path}/kept=false").keys() == set(
        range(0, 90, 10)
    )

    run("drop-copies", "judged/kept=true", "distinct")
    texts = read_texts_by_id(spark, run("drop-lines", "distinct", "clean"))
    assert texts.keys() == {n for n in range(90) if n % 10}
    assert [doc_id for doc_id, text in texts.items() if FOOTER in text] == [1]


def test_drop_seen_lines_deduplicates_across_batches(spark, tmp_path, run):
    options = ["--index", tmp_path / "seen", "--batch"]
    for batch_id, doc in enumerate(
        [Doc(7, f"old\n{FOOTER}"), Doc(3, f"new\n{FOOTER}")]
    ):
        table(spark, [doc]).write.parquet(f"{tmp_path}/in{batch_id}")
        output_path = run(
            "drop-seen-lines", f"in{batch_id}", f"out{batch_id}", *options, batch_id
        )
    assert read_texts_by_id(spark, output_path) == {3: "new"}


def test_redact_removes_pii(spark, tmp_path, run):
    # The email address is synthetic.
    rows = [
        Doc(1, "write to nobody@example.org today"),
        Doc(2, generate_text("clean", 30)),
        Doc(3, None),
    ]
    table(spark, rows).write.parquet(f"{tmp_path}/docs")
    redacted = spark.read.parquet(run("redact", "docs", "redacted"))
    assert sorted(redacted.drop("lang", "source", "n_chars").collect()) == [
        (1, "write to [EMAIL] today", 1),
        (2, rows[1].text, 0),
        (3, None, 0),
    ]


def test_saved_model_scores_every_document(spark, docs, run):
    model_path = run("train-model", "docs", "model", "--order", 2)
    scored = spark.read.parquet(
        run("perplexity", "docs", "scored", "--model", model_path)
    )
    expected = {doc.doc_id: len(split_words(doc.text)) + 1 for doc in docs}
    assert dict(scored.select("doc_id", "n_known").collect()) == expected


def test_mix_is_sharded_packed_and_tokenized_without_data_loss(
    spark, docs, run, plain_ids
):
    mix_path = run(
        "mix", "docs", "mix", "--weights", "hot=3", "site1=1", "--words", 12_000
    )
    mixed = spark.read.parquet(mix_path).collect()
    n_words = Counter()
    for row in mixed:
        n_words[row.source] += len(split_words(row.text))
    assert dict(n_words) == pytest.approx({"hot": 9000, "site1": 3000}, abs=310)

    shards = Shards(
        spark, run("shard", "mix", "shards", "--by", "source", "lang", "--shards", 4)
    )
    assert (shards.rows().count(), shards.manifest().count()) == (len(mixed), 4)

    n_tokens = sum(len(plain_ids(row.text)) + 1 for row in mixed)
    options = [
        "--tokenizer",
        f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json",
        "--end-id",
        0,
    ]
    packed = spark.read.parquet(run("pack", "mix", "packed", *options))
    tokenized = TokenFiles(spark, run("tokenize", "mix", "tokens", *options)).read()
    for result in (packed, tokenized):
        assert sum(row.n_tokens for row in result.collect()) == n_tokens


def test_search_uses_saved_index(spark, tmp_path, run):
    vectors = [(1, [1.0, 0.0]), (2, [2.0, 1.0]), (3, [0.0, 3.0])]
    df = create_literal_table(spark, vectors, "vec_id bigint, embedding array<float>")
    df.write.parquet(f"{tmp_path}/vectors")
    output_path = run(
        "search", "vectors", "found", "--index", run("index", "vectors", "index")
    )
    nearest = spark.read.parquet(output_path).where("rank = 1").drop("rank")
    assert sorted(nearest.collect()) == [(1, 2, 2.0), (2, 3, 3.0), (3, 2, 3.0)]


@pytest.mark.parametrize(
    ("arguments", "message"),
    [
        (["judge", "absent", "out"], "does not exist"),
        (["judge", "docs", "docs"], "already exists"),
        (
            ["mix", "docs", "out", "--weights", "hot=1", "hto=2"],
            "no document comes from hto",
        ),
    ],
)
def test_invalid_arguments_exit_with_clear_error(
    docs, run, tmp_path, arguments, message
):
    with pytest.raises(SystemExit, match=message):
        run(*arguments)
    assert not (tmp_path / "out").exists()
