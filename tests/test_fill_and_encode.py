import math

from pyspark.ml import Pipeline
from pyspark.ml.feature import Bucketizer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.sql import functions as F
from purser.operators.checks import filter_valid_rows
from purser.operators.encode import CategoryIndex, VectorLayout, fit_vocabularies
from purser.operators.impute import GroupImputer, fit_group_medians, fit_group_modes
from purser.passengers import features, rules
from purser.passengers.pipeline import FeaturePipeline
from purser.passengers.tables import read_passengers
from purser.plans.encoding import (
    build_feature_matrix,
    index_categories,
    reuse_feature_pipeline,
)
from purser.sources.tables import create_literal_table
from tests.support import (
    assert_same_rows,
    with_read_counter,
    physical_plan,
)


def test_saved_median_imputer_fills_new_rows(spark, tmp_path):
    schema = "kind string, x double, y double"
    train_rows = [("a", 1, None), ("a", 2, None), (None, 9, None), (None, 8, None)]
    train_df = create_literal_table(spark, [*train_rows, ("b", None, math.nan)], schema)
    fit_group_medians(train_df, "kind", ["x", "y"]).save(str(tmp_path / "fill"))

    incomplete_rows = [
        ("a", math.nan, 5),
        (None, None, None),
        ("b", None, None),
        ("a", -7, math.nan),
    ]
    imputed_df = GroupImputer.load(spark, str(tmp_path / "fill")).apply(
        create_literal_table(spark, incomplete_rows, schema)
    )
    expected = [
        ("a", 1.0, 5.0, "kind", "given"),
        (None, 8.0, None, "kind", "overall"),
        ("b", 2.0, None, "overall", "overall"),
        ("a", -7.0, None, "given", "overall"),
    ]
    assert_same_rows(imputed_df, expected)


def test_mode_imputation_breaks_ties_by_smallest_value(spark):
    schema = "kind int, port string"
    train_df = create_literal_table(
        spark, [(1, "b"), (1, "B"), (1, None), (1, None), (2, None)], schema
    )
    imputed_df = fit_group_modes(train_df, "kind", "port", "C").apply(
        train_df.where("port IS NULL")
    )
    assert_same_rows(imputed_df.select("kind", "port"), [(1, "B"), (1, "B"), (2, "C")])


def test_label_encoding_round_trips_with_positive_majority_class(spark):
    labels_df = create_literal_table(spark, zip([1, 1, 1, 0, None]), "label int")
    index = CategoryIndex.fit(labels_df, "label")
    decoded_df = index.decode(
        index.encode(labels_df, "number"), "number", "text"
    ).distinct()
    assert_same_rows(decoded_df, [(1, 0, "1"), (0, 1, "0"), (None, None, None)])

    unlabelled_df = spark.range(3)
    assert index.encode(unlabelled_df, "number") is unlabelled_df


def test_saved_category_index_encodes_new_data(spark, data_dir, tmp_path):
    index_categories(spark, data_dir, str(tmp_path / "indexes"))
    index = CategoryIndex.load(spark, str(tmp_path / "indexes"), "sex")
    encoded_df = index.encode(
        create_literal_table(spark, zip(["female", "male", "new"]), "sex string"), "n"
    )
    assert_same_rows(encoded_df, [("male", 0), ("female", 1), ("new", None)])


def test_high_cardinality_encoding_keeps_plan_small_and_vectors_sparse(spark):
    tickets_df = spark.range(20_000).withColumn("ticket", F.format_string("%05d", "id"))
    layout = VectorLayout(["ticket", "id"], fit_vocabularies(tickets_df, ["ticket"]))
    assembled_df = layout.assemble(tickets_df.where("id IN (7, 19998, 19999)"))
    assert len(physical_plan(assembled_df)) < 5_000
    vectors = {row.id: row.features for row in assembled_df.collect()}
    assert {row_id: (v.size, v.indices.tolist()) for row_id, v in vectors.items()} == {
        7: (20_000, [7, 19_999]),
        19_998: (20_000, [19_998, 19_999]),
        19_999: (20_000, [19_999]),
    }


def test_group_and_global_medians_use_single_scan(spark):
    df, read_counter = with_read_counter(
        spark.range(100).selectExpr("id % 3 AS kind", "id AS x")
    )
    assert fit_group_medians(df, "kind", ["x"]).fallbacks == {"x": 49}
    assert read_counter.value == 100


def get_attribute_types(df, column: str) -> dict[int, str]:
    attrs_by_type = df.schema[column].metadata["ml_attr"]["attrs"]
    return {
        attr["idx"]: attr_type
        for attr_type, attrs in attrs_by_type.items()
        for attr in attrs
    }


def test_feature_vectors_match_mllib_pipeline(spark, data_dir):
    labelled_df = read_passengers(spark, data_dir, rules.LABELLED)
    train_df = labelled_df.where(
        "sex IN ('male', 'female') AND embarked IN ('S', 'C', 'Q')"
    )
    pipeline = FeaturePipeline.fit(train_df)
    valid_df = filter_valid_rows(
        pipeline.prepare(train_df, rules.LABELLED), features.input_validation_errors()
    )

    column_mapping = {
        "sex": "sex_slots",
        "embarked": "port_slots",
        "fare_bucket": "band",
    }
    stages = [
        StringIndexer(inputCols=["sex", "embarked"], outputCols=["sex_no", "port_no"]),
        OneHotEncoder(
            inputCols=["sex_no", "port_no"], outputCols=["sex_slots", "port_slots"]
        ),
        Bucketizer(
            splits=[*rules.FARE_BUCKET_EDGES, math.inf],
            inputCol="fare",
            outputCol="band",
        ),
        VectorAssembler(
            inputCols=[column_mapping.get(c, c) for c in rules.INPUT_COLUMNS],
            outputCol="expected",
        ),
    ]
    mllib_df = Pipeline(stages=stages).fit(valid_df).transform(valid_df)
    comparison_df = pipeline.layout.assemble(mllib_df).select("features", "expected")

    assert len(get_attribute_types(comparison_df, "features")) == 23
    assert get_attribute_types(comparison_df, "features") == get_attribute_types(
        mllib_df, "expected"
    )
    assert all(actual == expected for actual, expected in comparison_df.collect())
