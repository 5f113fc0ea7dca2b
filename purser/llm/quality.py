"""Filter out low-quality documents using two fixed thresholds and learned, interpretable rules.

Statistics and rules are row-level Spark expressions, so evaluating a corpus takes a single scan,
with no shuffle and no Python workers.
"""

from dataclasses import asdict, dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from purser.llm.columns import (
    WORD_PATTERN,
    bind,
    count_matches,
    select_id_and_text,
    seeded_sample,
    text_or_empty,
    with_struct_fields,
    words,
)
from purser.llm.decision_list import Condition, Rule, first_match, learn_rules
from purser.operators.partitions import partition_for_write
from purser.sources.files import read_json, write_json
from purser.sources.scratch import scratch_scope, stage

WINDOW_WORDS = 8

_CHARACTER_CLASSES = {
    "n_symbols": "[#*$%&|<>]",
    "n_capitals": r"\p{Lu}",
    "n_digits": "[0-9]",
    "n_sentence_marks": "[.!?]",
}

# Ratio features available to rules in addition to the word count, as (numerator, denominator).
_RATIOS = {
    "word_length": ("word_chars", "n_words"),
    "line_length": ("n_words", "n_lines"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "marks_per_word": ("n_sentence_marks", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
}


def _find_repeat_starts(windows: Column) -> Column:
    """Return ascending start positions of repeated n-grams. ``windows`` must be sorted by words."""

    def is_repeated(window: Column, index: Column) -> Column:
        return window["words"].isin(
            *(F.get(windows, index + step)["words"] for step in (-1, 1))
        )

    return F.sort_array(F.filter(windows, is_repeated)["start"])


def _count_covered_words(starts: Column) -> Column:
    def count_newly_covered(start: Column, index: Column) -> Column:
        return F.least(start - F.get(starts, index - 1), F.lit(WINDOW_WORDS))

    return F.aggregate(
        F.transform(starts, count_newly_covered), F.lit(0), lambda acc, n: acc + n
    )


def _count_repeated_words(all_words: Column) -> Column:
    n_windows = F.size(all_words) - (WINDOW_WORDS - 1)
    starts = F.sequence(F.lit(1), n_windows)

    def build_window(start: Column) -> Column:
        ngram = F.concat_ws(" ", F.slice(all_words, start, WINDOW_WORDS))
        return F.struct(ngram.alias("words"), start.alias("start"))

    # Fast path: most texts have no repeated n-grams, which unique hashes prove without a string sort.
    hashes = F.transform(
        starts, lambda start: F.xxhash64(F.slice(all_words, start, WINDOW_WORDS))
    )
    repeat_starts = bind(
        F.sort_array(F.transform(starts, build_window)), _find_repeat_starts
    )
    return (
        F.when(n_windows < 2, 0)
        .when(F.size(F.array_distinct(hashes)) == n_windows, 0)
        .otherwise(bind(repeat_starts, _count_covered_words))
    )


def _build_counts_struct(**counts: Column) -> Column:
    return F.struct(
        *(count.cast("bigint").alias(name) for name, count in counts.items())
    )


def _word_counts(all_words: Column) -> Column:
    return _build_counts_struct(
        n_words=F.size(all_words),
        word_chars=F.length(F.concat_ws("", all_words)),
        n_distinct_words=F.size(F.array_distinct(all_words)),
        n_repeat_words=_count_repeated_words(all_words),
    )


def _line_counts(lines: Column) -> Column:
    n_lines = F.size(lines)
    return _build_counts_struct(
        n_lines=n_lines, n_dup_lines=n_lines - F.size(F.array_distinct(lines))
    )


def with_statistics(docs: DataFrame) -> DataFrame:
    """Add count columns computed over each document's full text. All are 0 for null or empty text.

    - ``n_words``, ``n_distinct_words`` and ``word_chars`` (the number of code points in words).
    - ``n_repeat_words``: words covered by any repeated n-gram of ``WINDOW_WORDS`` words.
    - ``n_lines`` (lines with a word) and ``n_dup_lines`` (those that duplicate an earlier line).
    - ``n_symbols``, ``n_capitals``, ``n_digits`` and ``n_sentence_marks``.
    """
    text = text_or_empty()
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    word_stats_df = with_struct_fields(docs, bind(words(text), _word_counts))
    return with_struct_fields(word_stats_df, bind(lines, _line_counts)).withColumns(
        {
            name: count_matches(text, pattern)
            for name, pattern in _CHARACTER_CLASSES.items()
        }
    )


def _features() -> dict[str, Column]:
    ratios = {
        name: F.col(numerator) / F.greatest(F.col(denominator), F.lit(1))
        for name, (numerator, denominator) in _RATIOS.items()
    }
    return {"n_words": F.col("n_words").cast("double"), **ratios}


@dataclass(frozen=True)
class QualityFilter:
    """Rejects documents that are too short, are too repetitive or match a rule."""

    min_words: int = 20
    max_repeat_percent: int = 30
    rules: tuple[Rule, ...] = ()

    def _fails_base(self) -> Column:
        n_words = F.col("n_words")
        is_repetitive = (
            100 * F.col("n_repeat_words") > self.max_repeat_percent * n_words
        )
        return (n_words < self.min_words) | is_repetitive

    @scratch_scope()
    def fit(
        self,
        docs: DataFrame,
        labels: DataFrame,
        *,
        max_examples: int = 50_000,
        seed: int = 0,
    ) -> "QualityFilter":
        """Return a copy with rules learned from the labelled documents that pass the thresholds.

        ``labels`` has ``doc_id`` and ``quality`` columns, where 0 means low quality. Rows with a
        null in either are ignored, and a document with conflicting labels counts as good. At most
        ``max_examples`` labelled ids are sampled using a seeded hash. If there are no labels, no
        rules are learned.
        """
        texts_df = select_id_and_text(docs)
        doc_labels_df = labels.groupBy("doc_id").agg(
            (F.max("quality") == 0).alias("is_positive")
        )
        valid_labels_df = doc_labels_df.dropna().join(
            texts_df.select("doc_id"), "doc_id", "left_semi"
        )
        staged_labels_df = stage(
            partition_for_write(valid_labels_df, labels.count()), "labels"
        )
        sampled_labels_df = seeded_sample(
            staged_labels_df, "doc_id", max_examples, seed
        )
        stats_df = with_statistics(
            texts_df.join(F.broadcast(sampled_labels_df), "doc_id")
        )
        features = _features()
        examples_df = stats_df.where(~self._fails_base()).select(
            "is_positive",
            (F.pmod(F.hash("doc_id", F.lit(seed)), F.lit(3)) == 0).alias(
                "is_for_pruning"
            ),
            *(value.alias(name) for name, value in features.items()),
        )
        staged_examples_df = stage(
            partition_for_write(examples_df.hint("rebalance"), max_examples), "examples"
        )
        return replace(
            self, rules=tuple(learn_rules(staged_examples_df, list(features)))
        )

    def judge(self, docs: DataFrame) -> DataFrame:
        """Add the statistics columns, ``base_failed``, ``rule`` (the first match) and ``kept``.

        Each row is evaluated on its text alone, so duplicate rows and null ids need no special
        handling. Null or empty text fails the minimum word count.
        """
        base_failed = self._fails_base()
        rule = first_match(self.rules, _features())
        result_columns = {
            "base_failed": base_failed,
            "rule": rule,
            "kept": ~base_failed & rule.isNull(),
        }
        return with_statistics(docs).withColumns(result_columns)

    def save(self, spark: SparkSession, path: str) -> None:
        write_json(spark, path, asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "QualityFilter":
        config = read_json(spark, path)
        rules = tuple(
            Rule(
                **rule
                | {
                    "conditions": tuple(
                        Condition(*condition) for condition in rule["conditions"]
                    )
                }
            )
            for rule in config["rules"]
        )
        return cls(**config | {"rules": rules})
