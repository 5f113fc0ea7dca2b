import random
import re
from collections import Counter

from pyspark.sql import functions as F

from purser.llm.decision_list import first_match, learn_rules
from purser.llm.quality import QualityFilter, with_statistics
from purser.llm.queries import quality_verdicts, read_table
from purser.sources.tables import create_literal_table
from tests.llm.corpus import (
    INVALID_KEY_DOCS,
    EDGE_CASE_DOCS,
    Doc,
    generate_docs,
    table,
    with_conflicting_columns,
    split_words,
)
from tests.support import physical_plan

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
LABEL_SCHEMA = "doc_id bigint, quality int"


def reference_quality_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(8)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def test_statistics_match_reference(spark):
    rng = random.Random(1)
    repetitive_texts = [
        "".join(rng.choices(["a ", "b ", "a\n"], k=n)) for n in range(5, 90)
    ]
    texts = [
        *repetitive_texts,
        "x " * 8,
        "x " * 9,
        "# <b>\n# <b>\n# <b> \n \n \n100% & $|*",
    ]
    docs = (
        EDGE_CASE_DOCS
        + INVALID_KEY_DOCS
        + [Doc(n, text) for n, text in enumerate(texts)]
    )
    rows = with_statistics(
        with_conflicting_columns(table(spark, docs), "n_words", "n_symbols")
    ).collect()
    assert Counter(
        (row.doc_id, *(row[name] for name in COUNT_COLUMNS)) for row in rows
    ) == Counter((doc.doc_id, *reference_quality_counts(doc.text)) for doc in docs)
    assert {(row["_n_words"], row["_FIELDS"], row["a.b"]) for row in rows} == {
        ("mine",) * 3
    }


def test_base_filter_threshold_boundaries(spark):
    def make_text(n_unique, repeated=""):
        return " ".join([repeated, *(f"w{n}" for n in range(n_unique)), repeated])

    nine_words = "a b c d e f g h i"
    texts = [
        make_text(19),
        make_text(20),
        make_text(41, nine_words),
        make_text(42, nine_words),
        None,
    ]
    result_df = QualityFilter().judge(
        table(spark, [Doc(*fields) for fields in enumerate(texts)])
    )
    actual = [
        (row.base_failed, row.kept) for row in result_df.orderBy("doc_id").collect()
    ]
    assert actual == [
        (True, False),
        (False, True),
        (True, False),
        (False, True),
        (True, False),
    ]


def test_learns_conjunctions_from_noisy_labels(spark):
    rng = random.Random(2)
    points = [(rng.random(), rng.random(), rng.random()) for _ in range(4000)]
    true_labels = [(x > 0.6 and y <= 0.4) or z > 0.9 for x, y, z in points]
    records = [
        (true_label != (rng.random() < 0.02), n % 3 == 0, true_label, n >= 3000, *point)
        for n, (true_label, point) in enumerate(zip(true_labels, points))
    ]
    flag_schema = ", ".join(
        f"{name} boolean" for name in ["is_positive", "is_for_pruning", "t", "held"]
    )
    df = create_literal_table(
        spark, records, f"{flag_schema}, x double, y double, z double"
    )
    rules = learn_rules(df.where("NOT held"), ["x", "y", "z"])
    assert any(
        {"x", "y"} <= {condition.feature for condition in rule.conditions}
        for rule in rules
    )
    prediction = first_match(rules, {name: F.col(name) for name in "xyz"}).isNotNull()
    assert df.where("held").where(prediction != F.col("t")).count() <= 25


def test_learned_rules_generalize_to_unlabelled_documents(spark, tmp_path):
    # Every fifth document is corrupted on purpose, in one of two ways.
    corruptions = {0: lambda text: text.replace(" ", " ### "), 5: str.upper}
    docs = [
        doc._replace(text=corruptions.get(doc.doc_id % 10, str)(doc.text))
        for doc in generate_docs(300)
    ]
    labels = [(n, int(n % 5 > 0)) for n in range(150)] + [
        (1, 0),
        (2, None),
        (None, 0),
        (9999, 0),
    ]
    df = with_conflicting_columns(
        table(spark, docs + INVALID_KEY_DOCS), "quality", "kept", "is_positive"
    )
    fitted = QualityFilter().fit(
        df, create_literal_table(spark, labels, LABEL_SCHEMA), max_examples=140
    )
    assert len(fitted.rules) == 2
    assert sum(rule.n_positive for rule in fitted.rules) <= 30

    fitted.save(spark, f"{tmp_path}/rules.json")
    assert QualityFilter.load(spark, f"{tmp_path}/rules.json") == fitted
    accepted_df = fitted.judge(df).where("kept")
    expected = [n for n in range(300) if n % 5] + [None, 2000, 2000]
    assert Counter(row.doc_id for row in accepted_df.collect()) == Counter(expected)
    assert not re.search("Exchange|Python|Arrow", physical_plan(accepted_df))


def test_learns_rule_for_rare_defect(spark):
    # Two synthetic defects: excess symbols (10% of documents) and repeated words (0.1%).
    def make_text(n):
        words = [f"w{n}x{position}" for position in range(24)]
        if n % 1000 == 1:
            return " ".join(word for word in words[:6] for _ in range(4))
        return (" " if n % 10 else " #").join(words)

    low_quality_ids = {n for n in range(12_000) if n % 10 == 0 or n % 1000 == 1}
    docs_df = table(spark, [Doc(n, make_text(n)) for n in range(12_000)])
    labels_df = create_literal_table(
        spark, [(n, int(n not in low_quality_ids)) for n in range(10_000)], LABEL_SCHEMA
    )
    fitted = QualityFilter().fit(docs_df, labels_df)
    assert [(rule.n_positive, rule.n_negative) for rule in fitted.rules] == [
        (1000, 0),
        (10, 0),
    ]
    assert {
        row.doc_id for row in fitted.judge(docs_df).where("NOT kept").collect()
    } == low_quality_ids


def test_fit_handles_empty_labels_or_documents(spark):
    no_labels_df, one_label_df = (
        create_literal_table(spark, rows, LABEL_SCHEMA) for rows in ([], [(1, 0)])
    )
    assert QualityFilter().fit(table(spark, generate_docs(5)), no_labels_df).rules == ()
    assert (
        QualityFilter()
        .fit(table(spark, []), one_label_df)
        .judge(table(spark, []))
        .collect()
        == []
    )


def test_quality_verdicts_query_matches_labels(spark, data_dir):
    labels_df = read_table(spark, data_dir, "labels")
    labelled_df = quality_verdicts(spark, data_dir).join(labels_df, "doc_id")
    rows = labelled_df.where("NOT base_failed").collect()
    assert {row.quality for row in rows} == {0, 1}
    assert all(row.kept == bool(row.quality) for row in rows)
