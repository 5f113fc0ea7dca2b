"""Permutation importance and recursive feature elimination for random forests."""

from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from purser.learning.forest import (
    Forest,
    ForestConfig,
    cached,
    grow,
    fit_binnings,
    tally,
    build_sample_filter,
    build_training_set,
)
from purser.learning.parallel import run_concurrently
from purser.operators.encode import VectorLayout
from purser.operators.metrics import with_score_counts, average_precision
from purser.operators.ordering import with_row_index
from purser.operators.split import SEED, TRAIN
from purser.sources.scratch import scratch_scope, stage


def build_permuted_copies(
    rows: DataFrame, columns: Sequence[str], seed: int = SEED
) -> DataFrame:
    """Return the original rows plus one copy per column, with that column permuted across rows.

    ``shuffled`` names the permuted column and is null in the unchanged copy. Rows are randomly
    ordered and values are cyclically shifted by one row, so a single join covers all columns.
    """
    randomized_df = rows.withColumn("_draw", F.rand(seed))
    indexed_df = with_row_index(randomized_df, ["_draw"], "_position")
    prev_position = F.pmod(F.col("_position") - 1, F.lit(max(indexed_df.count(), 1)))
    shifted_df = indexed_df.select(
        prev_position.alias("_position"), F.struct(*columns).alias("_next")
    )

    shuffled_col = F.explode(F.lit([None, *columns]))
    copies_df = indexed_df.join(shifted_df, "_position").withColumn(
        "shuffled", shuffled_col
    )
    replacements = {
        name: F.when(F.col("shuffled") == name, F.col("_next")[name]).otherwise(
            F.col(name)
        )
        for name in columns
    }
    return copies_df.withColumns(replacements).select("shuffled", *rows.columns)


class EliminationStep(NamedTuple):
    """A forest's features, least important feature, and average precision per held-out subset."""

    inputs: Sequence[str]
    weakest: str
    areas: Mapping[str, float | None]


def _find_least_important_feature(forest: Forest) -> str:
    importances = forest.importances()
    return min(importances, key=importances.get)


@scratch_scope()
def eliminate_inputs(
    rows: DataFrame,
    layout: VectorLayout,
    label: str,
    key: str,
    subset: str,
    setting: ForestConfig = ForestConfig(),
) -> list[EliminationStep]:
    """Run recursive feature elimination down to one feature, fitting where ``subset`` is 'train'.

    The input is aggregated once. Forests with few features produce many tied scores, so all are
    evaluated with ``average_precision``.
    """
    is_train = F.col(subset) == TRAIN
    binning = fit_binnings(rows.where(is_train), layout, [setting.max_bins])[
        setting.max_bins
    ]
    sample_filter = build_sample_filter(
        rows.where(is_train), key, setting.max_training_rows
    )
    counts_df = stage(
        tally(rows, layout, binning, [subset, label], sample_filter), "tally"
    )

    def fit_forests(remaining: VectorLayout) -> Iterator[Forest]:
        while any(remaining.slots.values()):
            with cached(
                build_training_set(counts_df.where(is_train), remaining, label)
            ) as train_df:
                forest = Forest(remaining, binning, grow(train_df, remaining, setting))
            yield forest
            remaining = remaining.without(_find_least_important_feature(forest))

    def evaluate(forest: Forest) -> EliminationStep:
        scored_df = forest.score_binned(counts_df.where(~is_train))
        metrics_df = average_precision(
            with_score_counts(scored_df, "probability", label, "n_rows"), [subset]
        )
        by_subset = dict(metrics_df.select(subset, "area").collect())
        return EliminationStep(
            forest.layout.inputs, _find_least_important_feature(forest), by_subset
        )

    return run_concurrently(rows.sparkSession, evaluate, fit_forests(layout))
