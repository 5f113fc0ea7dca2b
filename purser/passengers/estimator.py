"""``PassengerModel`` as a stage for MLlib pipelines and tuners.

With this stage, MLlib's ``CrossValidator`` refits the imputer and encoders in every fold. That is
stricter and far more expensive than ``learning.search``, which fits them once on all training rows.
MLlib evaluators fail on null labels, so filter a tuner's input with ``has_valid_label``.
"""

from __future__ import annotations

from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasSeed
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
)
from pyspark.sql import DataFrame

from purser.learning.forest import ForestConfig
from purser.passengers.model import PassengerModel, stage_training_examples
from purser.passengers.tables import LABEL
from purser.sources.scratch import scratch_scope

# Maps each MLlib parameter to its ForestConfig field.
_FIELDS = {
    "maxBins": "max_bins",
    "maxDepth": "max_depth",
    "impurity": "impurity",
    "numTrees": "num_trees",
    "seed": "seed",
}


class PassengerClassifier(
    Estimator, HasSeed, DefaultParamsReadable, DefaultParamsWritable
):
    """Fits a model on raw labelled passengers, skipping rows whose label is not 0 or 1."""

    maxBins = Param(
        Params._dummy(), "maxBins", "most bins per input", TypeConverters.toInt
    )
    maxDepth = Param(
        Params._dummy(), "maxDepth", "most levels per tree", TypeConverters.toInt
    )
    impurity = Param(
        Params._dummy(), "impurity", "entropy or gini", TypeConverters.toString
    )
    numTrees = Param(
        Params._dummy(), "numTrees", "trees in the forest", TypeConverters.toInt
    )

    def __init__(self, **params: int | str) -> None:
        super().__init__()
        defaults = ForestConfig()
        self._setDefault(
            **{name: getattr(defaults, field) for name, field in _FIELDS.items()}
        )
        self._set(**params)

    @scratch_scope()
    def _fit(self, dataset: DataFrame) -> PassengerClassificationModel:
        params = {field: self.getOrDefault(name) for name, field in _FIELDS.items()}
        fitted = PassengerModel.fit(
            stage_training_examples(dataset), ForestConfig(**params)
        )
        return PassengerClassificationModel(fitted)


class PassengerClassificationModel(Model, DefaultParamsReadable, DefaultParamsWritable):
    """Adds ``rawPrediction, probability, prediction, predictedLabel`` to raw passengers.

    Labelled input also gets a ``label`` column, so MLlib evaluators work with their defaults.
    """

    def __init__(self, fitted: PassengerModel | None = None) -> None:
        super().__init__()
        self.fitted = fitted

    def _transform(self, dataset: DataFrame) -> DataFrame:
        scored = self.fitted.transform(dataset, dataset.columns)
        if LABEL in dataset.columns and "label" not in dataset.columns:
            return scored.withColumn("label", scored[LABEL].cast("double"))
        return scored

    def write(self) -> _PassengerModelWriter:
        return _PassengerModelWriter(self)

    @classmethod
    def read(cls) -> _PassengerModelReader:
        return _PassengerModelReader(cls)


class _PassengerModelWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        self.instance.fitted.save(self.sparkSession, path)


class _PassengerModelReader(DefaultParamsReader):
    def load(self, path: str) -> PassengerClassificationModel:
        stage = super().load(path)
        stage.fitted = PassengerModel.load(self.sparkSession, path)
        return stage
