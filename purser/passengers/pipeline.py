"""Feature rules, constant imputation and encoders, fitted once and saved as a single pipeline."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from purser.operators.checks import filter_invalid_rows, filter_valid_rows
from purser.operators.encode import VectorLayout, fit_vocabularies, add_category_indexes
from purser.passengers import features
from purser.passengers.rules import CATEGORICAL_COLUMNS, UNLABELLED, FeatureRules
from purser.sources.files import read_json, require_absent, write_json


@dataclass(frozen=True)
class FeaturePipeline:
    """Converts raw passengers to model inputs, rejecting rows still invalid after imputation."""

    FILE = "feature_rules.json"

    layout: VectorLayout
    rules: FeatureRules

    @classmethod
    def fit(
        cls, labelled: DataFrame, rules: FeatureRules = FeatureRules()
    ) -> FeaturePipeline:
        vocabularies = fit_vocabularies(
            features.fill_port(labelled, rules), CATEGORICAL_COLUMNS
        )
        return cls(features.build_vector_layout(vocabularies, rules), rules)

    def prepare(self, passengers: DataFrame, dataset: str) -> DataFrame:
        """Derive features, apply the dataset's fill values and index categories for every row."""
        return add_category_indexes(
            features.prepare(passengers, dataset, self.rules), self.layout.one_hot
        )

    def apply(self, passengers: DataFrame) -> DataFrame:
        """Return the unlabelled passengers that can be encoded, with all model inputs."""
        return filter_valid_rows(
            self.prepare(passengers, UNLABELLED), features.input_validation_errors()
        )

    def set_aside(self, passengers: DataFrame) -> DataFrame:
        """Return the unlabelled passengers that fail validation, with errors in ``problems``."""
        return filter_invalid_rows(
            self.prepare(passengers, UNLABELLED), features.input_validation_errors()
        )

    def encode(self, passengers: DataFrame, keep_columns: Sequence[str]) -> DataFrame:
        """Return ``*keep_columns, features, bad_columns`` for all unlabelled passengers.

        The feature vector is null if any column fails validation.
        """
        checks = features.input_validation_errors()
        failures = F.array(
            *(F.when(check.isNotNull(), name) for name, check in checks.items())
        )
        validated = self.prepare(passengers, UNLABELLED).select(
            F.struct(*keep_columns).alias("_kept"),
            F.array_compact(failures).alias("bad_columns"),
            *self.layout.columns,
        )
        assembled = self.layout.assemble(validated.fillna(0, self.layout.columns))
        vector = F.when(F.size("bad_columns") == 0, F.col("features"))
        features_column = vector.alias(
            "features", metadata=assembled.schema["features"].metadata
        )
        return assembled.select("_kept.*", features_column, "bad_columns")

    def save_beside_layout(self, spark: SparkSession, path: str) -> None:
        write_json(spark, f"{path}/{self.FILE}", asdict(self.rules))

    def save(self, spark: SparkSession, path: str) -> None:
        require_absent(spark, path)
        self.layout.save(spark, path)
        self.save_beside_layout(spark, path)

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, layout: VectorLayout | None = None
    ) -> FeaturePipeline:
        rules = FeatureRules(**read_json(spark, f"{path}/{cls.FILE}"))
        return cls(layout or VectorLayout.load(spark, path), rules)
