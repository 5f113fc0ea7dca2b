import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.tuning import ParamGridBuilder, TrainValidationSplit

from purser.passengers.estimator import PassengerClassifier
from purser.passengers.tables import has_valid_label, read_passengers
from tests.support import assert_same_rows


def test_classifier_supports_mllib_pipeline_tuning_and_persistence(
    spark, data_dir, tmp_path
):
    classifier = PassengerClassifier(numTrees=5)
    drop_cabin_stage = SQLTransformer(statement="SELECT * EXCEPT (cabin) FROM __THIS__")
    tuned_model = TrainValidationSplit(
        estimator=Pipeline(stages=[drop_cabin_stage, classifier]),
        estimatorParamMaps=ParamGridBuilder()
        .addGrid(classifier.maxDepth, [0, 4])
        .build(),
        evaluator=BinaryClassificationEvaluator(),
        parallelism=2,
        seed=1,
    ).fit(read_passengers(spark, data_dir, "labelled").where(has_valid_label()))
    forest_model = tuned_model.bestModel.stages[-1].fitted.classifier.model
    assert (forest_model.getMaxDepth(), forest_model.getNumTrees) == (4, 5)

    tuned_model.bestModel.save(str(tmp_path / "best"))
    unlabelled_df = read_passengers(spark, data_dir, "unlabelled")
    scored_df = PipelineModel.load(str(tmp_path / "best")).transform(unlabelled_df)
    assert_same_rows(scored_df, tuned_model.transform(unlabelled_df))
    output_columns = ["rawPrediction", "probability", "prediction", "predictedLabel"]
    assert_same_rows(scored_df.drop(*output_columns), unlabelled_df.drop("cabin"))
    for raw_prediction, probability, prediction, label in scored_df.select(
        *output_columns
    ).collect():
        assert list(raw_prediction) == pytest.approx(list(5 * probability))
        assert prediction == int(label) == (probability[1] > 0.5)
