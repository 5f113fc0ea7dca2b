"""A model that scores any passenger record, including records with missing values."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from purser.functions.flags import translate
from purser.learning.forest import Classifier, Forest, ForestConfig
from purser.operators.encode import (
    VectorLayout,
    index_column_name,
    vocabularies_from_counts,
    add_category_indexes,
)
from purser.operators.impute import fit_group_medians_from_counts
from purser.operators.metrics import predicted_label
from purser.passengers import features, rules
from purser.passengers.pipeline import FeaturePipeline
from purser.passengers.tables import KEY, LABEL, has_valid_label, read_passengers
from purser.sources.files import exists, read_json, write_json
from purser.sources.scratch import scratch_scope, stage

# The only columns that affect a score. The name is used only to extract the salutation.
MODEL_COLUMNS = (
    "pclass",
    "salutation",
    "sex",
    "age",
    "sibsp",
    "parch",
    "fare",
    "embarked",
)


def stage_training_examples(labelled: DataFrame, **extra_columns: Column) -> DataFrame:
    """Stage passengers labelled 0 or 1 as a narrow scratch table, adding ``extra_columns``.

    Training scans the rows several times; staging ensures names are parsed and keys hashed once.
    """
    valid = features.with_salutation(labelled.where(has_valid_label()))
    extra_exprs = [expr.alias(name) for name, expr in extra_columns.items()]
    return stage(valid.select(KEY, LABEL, *MODEL_COLUMNS, *extra_exprs), "examples")


def read_training_examples(
    spark: SparkSession, data_dir: str, **extra_columns: Column
) -> DataFrame:
    return stage_training_examples(
        read_passengers(spark, data_dir, rules.LABELLED), **extra_columns
    )


def _nullify_out_of_range_values(passengers: DataFrame) -> DataFrame:
    in_range_values = {
        name: F.when(F.col(name).between(low, high), F.col(name))
        for name, (low, high) in rules.VALID_RANGES.items()
    }
    with_salutations = features.with_salutation(passengers)
    return with_salutations.withColumns(
        {**in_range_values, "title": features.title_flag_name()}
    )


def count_input_values(
    training: DataFrame, group_columns: Sequence[str] = ()
) -> DataFrame:
    """Compute and stage the value counts needed to fit ``PassengerImputer``, in one scan.

    The output columns are ``*group_columns, column_name, title, value, category, n``. Numeric
    values are counted per title flag.
    """

    def build_struct(name: str, title=None, value=None, category=None) -> Column:
        return F.struct(
            F.lit(name).alias("column_name"),
            F.lit(title).cast("string").alias("title"),
            F.lit(value).cast("double").alias("value"),
            F.lit(category).cast("string").alias("category"),
        )

    numeric = [
        build_struct(name, F.col("title"), F.col(name)) for name in rules.VALID_RANGES
    ]
    categorical = [
        build_struct(name, category=F.col(name)) for name in rules.CATEGORICAL_COLUMNS
    ]
    cleaned = _nullify_out_of_range_values(training)
    unpivoted = cleaned.select(
        *group_columns, F.inline(F.array(*numeric, *categorical))
    )
    return stage(
        unpivoted.groupBy(*unpivoted.columns).agg(F.count("*").alias("n")), "counts"
    )


@dataclass(frozen=True)
class PassengerImputer:
    """Imputes missing, unseen and out-of-range values using statistics from the training data.

    Numeric columns use the median for the row's title flag, such as ``mr`` or ``nob``, falling back
    to the overall median. Categorical columns use the mode.
    """

    FILE = "replacements.json"

    layout: VectorLayout
    title_medians: Mapping[str, Mapping[str, float]]
    overall_medians: Mapping[str, float]

    @classmethod
    @scratch_scope()
    def fit(cls, training: DataFrame) -> PassengerImputer:
        return cls.from_counts(count_input_values(training))

    @classmethod
    @scratch_scope()
    def from_counts(cls, counts: DataFrame) -> PassengerImputer:
        """Fit the imputer on any subset of the groups returned by ``count_input_values``."""
        ranges = rules.VALID_RANGES
        medians = fit_group_medians_from_counts(counts, "title", list(ranges))
        median_rows = sorted(medians.values.dropna(subset="title").collect())
        return cls(
            layout=features.build_vector_layout(
                vocabularies_from_counts(counts, rules.CATEGORICAL_COLUMNS)
            ),
            title_medians={
                name: {
                    row.title: row[name] for row in median_rows if row[name] is not None
                }
                for name in ranges
            },
            overall_medians={
                name: float(ranges[name][0]) if median is None else median
                for name, median in medians.fallbacks.items()
            },
        )

    def apply(self, passengers: DataFrame) -> DataFrame:
        """Impute values and derive features so that every row has all model inputs."""
        imputed_integers = {
            name: self._number(name).cast("int")
            for name in self.overall_medians
            if name not in rules.CONTINUOUS_COLUMNS
        }
        indexed = add_category_indexes(
            _nullify_out_of_range_values(passengers), self.layout.one_hot
        )
        imputed = indexed.withColumns(imputed_integers | self._categories())
        return (
            features.with_features(imputed.drop("name"))
            .withColumns(
                {name: self._number(name) for name in rules.CONTINUOUS_COLUMNS}
            )
            .withColumn("fare_bucket", features.fare_bucket())
        )

    def save_beside_layout(self, spark: SparkSession, path: str) -> None:
        medians = {
            "title_medians": self.title_medians,
            "overall_medians": self.overall_medians,
        }
        write_json(spark, f"{path}/{self.FILE}", medians)

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, layout: VectorLayout | None = None
    ) -> PassengerImputer:
        medians = read_json(spark, f"{path}/{cls.FILE}")
        return cls(layout or VectorLayout.load(spark, path), **medians)

    def _number(self, name: str) -> Column:
        title_median = translate(F.col("title"), self.title_medians[name])
        return F.coalesce(name, title_median, F.lit(self.overall_medians[name]))

    def _categories(self) -> dict[str, Column]:
        imputed = {}
        for name, vocabulary in self.layout.one_hot.items():
            index = index_column_name(name)
            imputed[name] = F.when(F.isnull(index), vocabulary.commonest).otherwise(
                F.col(name)
            )
            imputed[index] = F.zeroifnull(index)
        return imputed


@dataclass(frozen=True)
class PassengerModel:
    """Imputation, encoders and a classifier, saved and applied as a single model.

    With a fitted ``PassengerImputer`` it scores every row. With a ``FeaturePipeline`` it drops rows
    that are still invalid after constant imputation.
    """

    preparation: PassengerImputer | FeaturePipeline
    classifier: Classifier

    @classmethod
    def fit(
        cls,
        training: DataFrame,
        config: ForestConfig = ForestConfig(),
        replacements: PassengerImputer | None = None,
    ) -> PassengerModel:
        """Fit a random forest on rows labelled 0 or 1, first fitting an imputer if none is given."""
        replacements = replacements or PassengerImputer.fit(training)
        forest = Forest.fit(
            replacements.apply(training), replacements.layout, LABEL, KEY, config
        )
        return cls(replacements, forest)

    def score(self, passengers: DataFrame, keep_columns: Sequence[str]) -> DataFrame:
        """Return ``*keep_columns, probability`` per row. Stateless, so it supports streaming."""
        # Copy the passthrough columns into a struct so that imputation does not overwrite them.
        prepared = self.preparation.apply(
            passengers.withColumn("_given", F.struct(*keep_columns))
        )
        return self.classifier.score(prepared, ["_given"]).select(
            "_given.*", "probability"
        )

    def predict(self, passengers: DataFrame, keep_columns: Sequence[str]) -> DataFrame:
        """Return the output of ``score`` plus the predicted label as a string in ``survived``."""
        return with_predicted_label(self.score(passengers, keep_columns))

    def transform(
        self, passengers: DataFrame, keep_columns: Sequence[str]
    ) -> DataFrame:
        """Return ``keep_columns`` and the standard MLlib prediction columns.

        These are ``rawPrediction, probability, prediction, predictedLabel``. Both vectors are
        indexed by label, 0 and 1. A forest's raw prediction is the sum over its trees.
        """
        n_votes = (
            self.classifier.model.getNumTrees
            if isinstance(self.classifier, Forest)
            else 1
        )
        positive_prob = F.col("probability")
        label = predicted_label("probability")
        class_probs = [1 - positive_prob, positive_prob]
        return self.score(passengers, keep_columns).select(
            *keep_columns,
            array_to_vector(F.array(*(n_votes * p for p in class_probs))).alias(
                "rawPrediction"
            ),
            array_to_vector(F.array(*class_probs)).alias("probability"),
            label.cast("double").alias("prediction"),
            label.cast("string").alias("predictedLabel"),
        )

    def quarantine(self, passengers: DataFrame, path: str) -> None:
        """Write the rows that ``score`` drops. A no-op unless using a ``FeaturePipeline``."""
        if isinstance(self.preparation, FeaturePipeline):
            self.preparation.set_aside(passengers).write.parquet(path)

    def scores_for_metrics(
        self, labelled: DataFrame, group_columns: Sequence[str]
    ) -> DataFrame:
        return self.classifier.scores_for_metrics(
            self.preparation.apply(labelled), LABEL, group_columns
        )

    def save(self, spark: SparkSession, path: str) -> None:
        self.classifier.save(spark, path)
        self.preparation.save_beside_layout(spark, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> PassengerModel:
        classifier = Classifier.load(spark, path)
        preprocessor_cls = (
            PassengerImputer
            if exists(spark, f"{path}/{PassengerImputer.FILE}")
            else FeaturePipeline
        )
        return cls(preprocessor_cls.load(spark, path, classifier.layout), classifier)


def with_predicted_label(scored: DataFrame) -> DataFrame:
    """Add ``survived`` as '1' or '0', derived from the probability rather than label frequencies."""
    return scored.withColumn(LABEL, predicted_label("probability").cast("string"))
