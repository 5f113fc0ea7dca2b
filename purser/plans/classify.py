"""End-to-end classification, from raw passenger manifests to a CSV file of predicted labels."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from purser.learning.forest import ForestConfig
from purser.learning.search import DEFAULT_GRID, cross_validate
from purser.operators.checks import quarantine_invalid_rows
from purser.operators.metrics import area_and_accuracy
from purser.operators.split import TRAIN, split_by_key
from purser.passengers import features
from purser.passengers.manifests import LoadedManifests, write_predictions
from purser.passengers.model import PassengerModel, with_predicted_label
from purser.passengers.pipeline import FeaturePipeline
from purser.passengers.rules import LABELLED, UNLABELLED
from purser.passengers.tables import KEY, LABEL, read_table
from purser.plans.profiling import sorted_fare_profile
from purser.sources.csv import read_csv, write_csv
from purser.sources.files import require_absent
from purser.sources.scratch import scratch_path

REPORTS = ("fare_profile", "search", "parameters", "quality")


def read_report(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """Read one of the ``REPORTS`` from a completed run."""
    return read_csv(spark, f"{out_dir}/reports/{name}", multi_line=True)


def classify_lines(
    lines: DataFrame,
    out_dir: str,
    *,
    settings: Sequence[ForestConfig] = DEFAULT_GRID,
    trials_dir: str | None = None,
    single_file: bool = True,
) -> DataFrame:
    """Train on the labelled lines, then write and return predictions for the unlabelled lines.

    ``out_dir`` must not exist. The job writes these outputs to it:

    * ``manifests``: the typed tables, and the rejected lines with their reasons,
    * ``unusable``: rows that cannot be encoded after imputation, or whose label is not 0 or 1,
    * ``reports``: the fare profile, search results, and the best model's parameters and metrics,
    * ``model``: the best model, refitted on the 80% training split, with its feature pipeline,
    * ``predictions``: CSV with the header ``PassengerId,Survived``.

    Pass ``trials_dir`` so an interrupted hyperparameter search can resume. Disable ``single_file``
    when the predictions are too large for one file.
    """
    spark = lines.sparkSession
    require_absent(spark, out_dir)

    def write_report(name: str, df: DataFrame) -> None:
        write_csv(df, f"{out_dir}/reports/{name}")

    manifests = LoadedManifests.write(lines, f"{out_dir}/manifests")
    write_report("fare_profile", sorted_fare_profile(manifests.table(LABELLED)))
    pipeline = FeaturePipeline.fit(manifests.table(LABELLED))

    def prepare_and_validate(
        dataset: str, checks: Mapping[str, Column], *keep_columns: str
    ) -> DataFrame:
        prepared = pipeline.prepare(manifests.table(dataset), dataset)
        columns = [*keep_columns, *pipeline.layout.columns]
        return quarantine_invalid_rows(
            prepared, checks, f"{out_dir}/unusable/{dataset}", columns
        )

    labelled = prepare_and_validate(
        LABELLED,
        features.input_validation_errors() | features.label_validation_errors(),
        KEY,
        LABEL,
    )
    unlabelled = prepare_and_validate(
        UNLABELLED, features.input_validation_errors(), KEY
    )

    examples = labelled.withColumn("subset", split_by_key(KEY))
    search_result = cross_validate(
        examples.where(F.col("subset") == TRAIN),
        pipeline.layout,
        LABEL,
        KEY,
        settings,
        trials_dir or scratch_path(spark, "trials"),
    )
    forest = search_result.forest
    PassengerModel(pipeline, forest).save(spark, f"{out_dir}/model")
    write_report("search", search_result.report(spark))
    write_report("parameters", forest.parameters(spark))
    scores = forest.scores_for_metrics(examples, LABEL, ["subset"])
    write_report("quality", area_and_accuracy(scores, ["subset"]))

    predictions = with_predicted_label(forest.score(unlabelled, [KEY]))
    return write_predictions(
        predictions, f"{out_dir}/predictions", single_file=single_file
    )


def classify_end_to_end(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Sequence[ForestConfig] = DEFAULT_GRID,
) -> DataFrame:
    """Predict labels from raw passenger manifests with a cross-validated random forest."""
    lines = read_table(spark, data_dir, "manifest_lines")
    return classify_lines(
        lines, out_dir or scratch_path(spark, "classified"), settings=settings
    )


JOBS = (classify_end_to_end,)
