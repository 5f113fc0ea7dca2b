"""Random forests and other MLlib classifiers for binary (0/1) labels.

Continuous features are discretized into at most ``max_bins`` quantile bins, so rows with the same
bins and other feature values are indistinguishable to a classifier. Rows are binned and aggregated
in one pass. The counts are sufficient to evaluate a classifier on every row and to fit a forest on
a large dataset. For MLlib training, they are exploded back into individual rows.
"""

from __future__ import annotations

import math
import sys
from collections import defaultdict
from collections.abc import Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from fractions import Fraction
from typing import Protocol

from pyspark.ml import Estimator, Model, PipelineModel
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.feature import Bucketizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from purser.learning.counted import HistogramForest, fit_counted
from purser.operators.encode import VectorLayout, with_nominal_metadata
from purser.operators.metrics import with_score_counts
from purser.operators.quantiles import exact_quantiles, unpivot_numeric_columns
from purser.operators.split import SEED
from purser.sources.files import read_json, write_json
from purser.sources.scratch import scratch_scope, stage
from purser.sources.tables import create_literal_table

MAX_TRAINING_ROWS = 1_000_000
ALL_ROWS = sys.maxsize

# Fixed rather than derived from cluster size, because partitioning affects random sampling.
_ROWS_PER_TASK = 20_000


class ClassifierConfig(Protocol):
    """Training configuration for a classifier."""

    max_bins: int
    max_training_rows: int

    def estimator(self, layout: VectorLayout) -> Estimator: ...


@dataclass(frozen=True)
class ForestConfig:
    """Random forest hyperparameters. Unlisted parameters use MLlib's defaults.

    Training uses at most roughly ``max_training_rows`` rows, sampled by key hash. Binning,
    imputation, encoding, metrics and scoring always use all rows.

    Up to ``max_single_rows`` rows are passed to MLlib individually. Above that, the same type of
    forest is fitted from aggregated counts, which drops no rows but uses different random draws.
    """

    max_bins: int = 32
    max_depth: int = 8
    impurity: str = "gini"
    num_trees: int = 20
    seed: int = SEED
    max_training_rows: int = MAX_TRAINING_ROWS
    max_single_rows: int = 200_000

    def estimator(self, layout: VectorLayout) -> RandomForestClassifier:
        return RandomForestClassifier(
            maxBins=self.max_bins,
            maxDepth=self.max_depth,
            impurity=self.impurity,
            numTrees=self.num_trees,
            seed=self.seed,
            # Apply the usual sqrt rule to input features rather than vector slots. Otherwise, many
            # rare one-hot categories could dominate a node's split candidates.
            featureSubsetStrategy=str(len(layout.inputs) ** -0.5),
        )


@dataclass(frozen=True)
class Binning:
    """Inclusive upper bin edges for each continuous column, excluding the last bin."""

    edges: Mapping[str, Sequence[float]]

    def apply(self, rows: DataFrame) -> DataFrame:
        """Replace each continuous value with its bin index."""
        for name, edges in self.edges.items():
            # Bucketizer's upper bounds are exclusive, so shift each edge up to the next float.
            splits = [
                -math.inf,
                *(math.nextafter(edge, math.inf) for edge in edges),
                math.inf,
            ]
            bucketizer = Bucketizer(splits=splits, inputCol=name, outputCol="_bin")
            binned_df = bucketizer.transform(rows)
            rows = binned_df.withColumn(name, F.col("_bin").cast("int")).drop("_bin")
        return rows


def fit_binnings(
    rows: DataFrame, layout: VectorLayout, bin_counts: Collection[int]
) -> dict[int, Binning]:
    """Fit equal-frequency bins to the continuous features for each bin count, in one pass."""
    columns = list(layout.continuous)
    levels_by_count = {n: {Fraction(i, n) for i in range(1, n)} for n in bin_counts}
    levels = sorted(set().union(*levels_by_count.values()))
    quantiles = defaultdict(dict)
    if columns:
        values_df = unpivot_numeric_columns(rows, columns)
        for row in exact_quantiles(
            values_df, ["column_name"], "value", levels
        ).collect():
            if abs(row.value) < sys.float_info.max:
                quantiles[row.column_name][levels[row.share_no]] = row.value

    def get_edges(name: str, n: int) -> list[float]:
        edges = {
            value
            for level, value in quantiles[name].items()
            if level in levels_by_count[n]
        }
        return sorted(edges) or [0.0]

    return {
        n: Binning({name: get_edges(name, n) for name in columns}) for n in bin_counts
    }


def build_sample_filter(rows: DataFrame, key: str, max_rows: int) -> Column:
    """Build a key-hash predicate that selects about ``max_rows`` rows, or all if there are fewer."""
    fraction = max_rows / max(rows.count(), 1)
    return F.shiftrightunsigned(F.xxhash64(key, F.lit(SEED)), 11) < fraction * 2**53


def tally(
    rows: DataFrame,
    layout: VectorLayout,
    binning: Binning,
    by: Sequence[str],
    sample: Column | None = None,
) -> DataFrame:
    """Group by ``by`` and all binned features, and count the rows as ``n_rows``.

    Rows matching ``sample`` (see ``build_sample_filter``) are also counted as ``n_sampled``.
    """
    sample_aggs = [] if sample is None else [F.count_if(sample).alias("n_sampled")]
    grouped = binning.apply(layout.indexed(rows)).groupBy(*by, *layout.columns)
    return grouped.agg(F.count("*").alias("n_rows"), *sample_aggs)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def build_training_set(
    counts_df: DataFrame,
    layout: VectorLayout,
    label: str,
    keep_cols: Sequence[str] = (),
) -> DataFrame:
    """Return ``features, label, *keep_cols`` for each sampled row in a staged ``tally`` result.

    MLlib's random sampling depends on input order, so rows are partitioned and sorted by value.
    The same data then produces the same forest on any cluster.
    """
    n_rows = counts_df.agg(F.sum("n_sampled")).first()[0]
    if not n_rows:
        raise ValueError("there are no rows to train on")
    # MLlib needs as many rows as a nominal feature has categories, so replicate tiny datasets.
    n_copies = F.col("n_sampled") * math.ceil(
        max([2, *layout.nominal.values()]) / n_rows
    )
    columns = [*layout.columns, label, *keep_cols]
    exploded_df = counts_df.where(n_copies > 0).select(
        *columns, F.explode(F.sequence(F.lit(1), n_copies)).alias("_copy")
    )
    partitioned_df = exploded_df.repartition(
        math.ceil(n_rows / _ROWS_PER_TASK), *columns, "_copy"
    )
    assembled_df = layout.assemble(partitioned_df.sortWithinPartitions(*columns))
    # Declaring both classes saves MLlib a pass and guarantees two output probabilities.
    return assembled_df.select(
        "features", with_nominal_metadata(F.col(label), "label", 2), *keep_cols
    )


def grow(training: DataFrame, layout: VectorLayout, setting: ClassifierConfig) -> Model:
    """Fit an MLlib model on the output of ``build_training_set``."""
    return setting.estimator(layout).fit(training)


def should_fit_from_counts(setting: ClassifierConfig, n_rows: int) -> bool:
    """Return whether to use ``fit_from_counts`` instead of ``grow`` for this training set size."""
    return isinstance(setting, ForestConfig) and n_rows > setting.max_single_rows


def fit_from_counts(
    counts_df: DataFrame,
    layout: VectorLayout,
    label: str,
    settings: Sequence[ForestConfig],
) -> list[HistogramForest]:
    """Fit forests with the same bin count on the sampled rows of a ``tally`` result."""
    return fit_counted(
        counts_df, layout, label, "n_sampled", [s.estimator(layout) for s in settings]
    )


def with_probability(model: Model, assembled_df: DataFrame) -> DataFrame:
    """Replace ``features`` with the predicted ``probability`` of label 1.

    If the model only outputs margins, apply the logistic function to the margin.
    """
    scored_df = model.transform(assembled_df)
    if "probability" in scored_df.columns:
        probability = vector_to_array(F.col("probability"))[1]
    else:
        probability = 1 / (1 + F.exp(-vector_to_array(F.col("rawPrediction"))[1]))
    return scored_df.select(
        *assembled_df.drop("features").columns, probability.alias("probability")
    )


@dataclass(frozen=True)
class Classifier:
    """A fitted forest or MLlib pipeline, with its feature layout and binning."""

    layout: VectorLayout
    binning: Binning
    model: RandomForestClassificationModel | PipelineModel

    @staticmethod
    def of(layout: VectorLayout, binning: Binning, model: Model) -> Classifier:
        """Wrap a random forest model in a ``Forest``, and any other model in a ``Classifier``."""
        wrapper_cls = (
            Forest if isinstance(model, RandomForestClassificationModel) else Classifier
        )
        return wrapper_cls(layout, binning, model)

    def score(self, rows: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
        """Return ``keep_cols`` and the predicted ``probability`` of label 1 for every row."""
        return self.score_binned(self.binned(rows, keep_cols)).select(
            "_kept.*", "probability"
        )

    def binned(self, rows: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
        """Index and bin the features, passing ``keep_cols`` through in the ``_kept`` struct."""
        passthrough = F.struct(*keep_cols).alias("_kept")
        return self.binning.apply(
            self.layout.indexed(rows).select(passthrough, *self.layout.columns)
        )

    def score_binned(self, binned_df: DataFrame) -> DataFrame:
        """Add ``probability`` to rows whose continuous features are already binned."""
        return with_probability(self.model, self.layout.assemble(binned_df))

    def scores_for_metrics(
        self, rows: DataFrame, label: str, by: Sequence[str]
    ) -> DataFrame:
        """Return score counts for evaluation metrics, scoring identical binned rows only once."""
        counts_df = tally(rows, self.layout, self.binning, [*by, label])
        return with_score_counts(
            self.score_binned(counts_df), "probability", label, "n_rows"
        )

    def parameters(self, spark: SparkSession) -> DataFrame:
        """Return ``parameter, value`` for the classifier's MLlib parameters, including defaults."""
        model = (
            self.model.stages[-1]
            if isinstance(self.model, PipelineModel)
            else self.model
        )
        params = sorted(
            (param.name, str(value)) for param, value in model.extractParamMap().items()
        )
        return create_literal_table(spark, params, "parameter string, value string")

    def save(self, spark: SparkSession, path: str) -> None:
        self.model.write().session(spark).save(f"{path}/fitted")
        self.layout.save(spark, path)
        metadata = {
            "is_forest": isinstance(self, Forest),
            "bin_edges": self.binning.edges,
        }
        write_json(spark, f"{path}/classifier.json", metadata)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Classifier:
        metadata = read_json(spark, f"{path}/classifier.json")
        model_cls = (
            RandomForestClassificationModel if metadata["is_forest"] else PipelineModel
        )
        model = model_cls.read().session(spark).load(f"{path}/fitted")
        return cls.of(
            VectorLayout.load(spark, path), Binning(metadata["bin_edges"]), model
        )


class Forest(Classifier):
    """A random forest classifier."""

    @classmethod
    @scratch_scope()
    def fit(
        cls,
        rows: DataFrame,
        layout: VectorLayout,
        label: str,
        key: str,
        setting: ForestConfig = ForestConfig(),
    ) -> Forest:
        """Fit a forest. Features must have no missing values, and labels must be 0 or 1."""
        binning = fit_binnings(rows, layout, [setting.max_bins])[setting.max_bins]
        sample_filter = build_sample_filter(rows, key, setting.max_training_rows)
        counts_df = stage(tally(rows, layout, binning, [label], sample_filter), "tally")
        if should_fit_from_counts(
            setting, counts_df.agg(F.sum("n_sampled")).first()[0] or 0
        ):
            (histogram_forest,) = fit_from_counts(counts_df, layout, label, [setting])
            return cls(layout, binning, histogram_forest.model)
        with cached(build_training_set(counts_df, layout, label)) as train_df:
            return cls(layout, binning, grow(train_df, layout, setting))

    def importances(self) -> dict[str, float]:
        """Return each feature's impurity-based importance, summed over its one-hot slots."""
        by_slot = self.model.featureImportances.toArray()
        return {
            name: float(by_slot[slots].sum())
            for name, slots in self.layout.slots.items()
        }
