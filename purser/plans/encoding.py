"""Feature encoding jobs. Encoders are fitted on labelled passengers only."""

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from purser.functions.numeric import is_finite, is_missing
from purser.operators.checks import (
    filter_invalid_rows,
    explode_problems,
    filter_valid_rows,
)
from purser.operators.encode import (
    CategoryIndex,
    index_column_name,
    add_category_indexes,
    one_hot_encode,
)
from purser.operators.quantiles import approx_bucket_edges, unpivot_numeric_columns
from purser.passengers import features
from purser.passengers.model import MODEL_COLUMNS
from purser.passengers.pipeline import FeaturePipeline
from purser.passengers.rules import (
    CATEGORICAL_COLUMNS,
    FARE_BUCKET_EDGES,
    LABELLED,
    CONTINUOUS_COLUMNS,
    UNLABELLED,
)
from purser.passengers.tables import (
    KEY,
    LABEL,
    union_datasets,
    read_all_passengers,
    read_passengers,
    read_table,
)
from purser.sources.scratch import scratch_path
from purser.sources.tables import union_all, write_parquet_table


def _fit_pipeline(spark: SparkSession, data_dir: str) -> FeaturePipeline:
    return FeaturePipeline.fit(read_passengers(spark, data_dir, LABELLED))


def index_categories(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Index sex and port values by descending frequency, and save the indexes for reuse."""
    out_dir = out_dir or scratch_path(spark, "indexes")
    labelled = features.fill_port(read_passengers(spark, data_dir, LABELLED))

    def build_index(column: str) -> DataFrame:
        CategoryIndex.fit(labelled, column).save(out_dir)
        return CategoryIndex.load(spark, out_dir, column).table.select(
            F.lit(column).alias("column_name"),
            "category",
            "n_rows",
            F.col("category_index").cast("int"),
        )

    return union_all(map(build_index, CATEGORICAL_COLUMNS))


def index_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the k distinct labelled tickets by frequency. Null and unseen tickets get index k."""
    index = CategoryIndex.fit(read_passengers(spark, data_dir, LABELLED), "ticket")
    return index.encode(read_all_passengers(spark, data_dir), "number").select(
        "dataset",
        KEY,
        "ticket",
        F.coalesce("number", F.lit(index.table.count())).alias("ticket_index"),
        F.col("number").isNotNull().alias("is_known"),
    )


def index_and_decode_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each label as its frequency-ordered index, then decode it back to a string."""
    labelled = read_passengers(spark, data_dir, LABELLED)
    index = CategoryIndex.fit(labelled, LABEL)
    decoded = index.decode(
        index.encode(labelled, "label_index"), "label_index", "decoded_label"
    )
    return decoded.select(KEY, F.col("label_index").cast("int"), "decoded_label")


def one_hot_keep_unseen(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode sex and port for scoring, keeping unseen categories distinct from known ones.

    Each category in the labelled data has its own slot; null and unseen values encode as all zeros.
    """
    vocabularies = _fit_pipeline(spark, data_dir).layout.one_hot
    passengers = features.fill_port(read_passengers(spark, data_dir, UNLABELLED))
    encoded = add_category_indexes(passengers, vocabularies)
    for name, vocabulary in vocabularies.items():
        encoded = one_hot_encode(
            encoded, index_column_name(name), vocabulary.size, f"{name}_vec"
        )
    vector_columns = [f"{name}_vec" for name in vocabularies]
    return encoded.select(
        KEY, *(vector_to_array(F.col(name)).alias(name) for name in vector_columns)
    )


def bucketize_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each fare to one of seven fixed buckets, and flag missing or negative fares."""
    status = F.when(is_missing("fare"), "missing").when(F.col("fare") < 0, "negative")
    return read_all_passengers(spark, data_dir).select(
        "dataset",
        KEY,
        features.fare_bucket().alias("fare_bucket"),
        status.otherwise("ok").alias("status"),
    )


def learn_bucket_edges(
    spark: SparkSession, data_dir: str, n_buckets: int = len(FARE_BUCKET_EDGES)
) -> DataFrame:
    """Estimate equal-frequency bucket edges for finite ages and fares."""
    values = unpivot_numeric_columns(
        read_passengers(spark, data_dir, LABELLED), CONTINUOUS_COLUMNS
    )
    return approx_bucket_edges(
        values.where(is_finite("value")), ["column_name"], "value", n_buckets
    )


def unencodable_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every value that would still prevent encoding or training after constant imputation."""
    pipeline = _fit_pipeline(spark, data_dir)
    labelled, unlabelled = (
        pipeline.prepare(read_passengers(spark, data_dir, dataset), dataset)
        for dataset in (LABELLED, UNLABELLED)
    )
    scoring_checks = features.input_validation_errors()
    training_checks = scoring_checks | features.label_validation_errors()
    errors_by_dataset = {
        LABELLED: explode_problems(labelled, training_checks, [KEY]).distinct(),
        UNLABELLED: explode_problems(unlabelled, scoring_checks, [KEY]),
    }
    return union_datasets(errors_by_dataset.get)


def build_feature_matrix(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write model-ready feature vectors for both datasets, and return them as arrays.

    ``out_dir`` receives the ``labelled`` and ``unlabelled`` tables, a ``quarantine`` table of rows
    that cannot be encoded, and the fitted ``pipeline``. The MLlib vector metadata names each slot
    and identifies the categorical ones.
    """
    out_dir = out_dir or scratch_path(spark, "features")
    pipeline = fit_feature_pipeline(spark, data_dir, f"{out_dir}/pipeline")
    checks = features.input_validation_errors()

    def prepare_dataset(dataset: str) -> DataFrame:
        return pipeline.prepare(read_passengers(spark, data_dir, dataset), dataset)

    def encode_and_write(dataset: str) -> DataFrame:
        keep_columns = [KEY, LABEL] if dataset == LABELLED else [KEY]
        assembled = pipeline.layout.assemble(
            filter_valid_rows(prepare_dataset(dataset), checks)
        )
        stored = write_parquet_table(
            assembled.select(*keep_columns, "features"), f"{out_dir}/{dataset}"
        )
        return stored.withColumn("features", vector_to_array(F.col("features")))

    invalid = union_datasets(
        lambda dataset: filter_invalid_rows(prepare_dataset(dataset), checks)
    )
    invalid.write.parquet(f"{out_dir}/quarantine")
    return union_datasets(encode_and_write)


def fit_feature_pipeline(
    spark: SparkSession, data_dir: str, pipeline_dir: str
) -> FeaturePipeline:
    """Fit the encoders on labelled passengers, and save them with the rules and fill values."""
    pipeline = _fit_pipeline(spark, data_dir)
    pipeline.save(spark, pipeline_dir)
    return pipeline


def encode_updates(spark: SparkSession, data_dir: str, pipeline_dir: str) -> DataFrame:
    """Deduplicate updates and encode them with a saved pipeline. No labelled table is required."""
    updates = features.with_salutation(read_table(spark, data_dir, "passenger_updates"))
    keep_columns = ["update_id", KEY]
    deduplicated = updates.select(*keep_columns, *MODEL_COLUMNS).distinct()
    return FeaturePipeline.load(spark, pipeline_dir).encode(deduplicated, keep_columns)


def reuse_feature_pipeline(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit and save the feature pipeline, then reload it to encode the update feed.

    Records that cannot be encoded have null ``features``; ``bad_columns`` lists the invalid columns.
    """
    out_dir = out_dir or scratch_path(spark, "pipeline")
    fit_feature_pipeline(spark, data_dir, out_dir)
    encoded = encode_updates(spark, data_dir, out_dir)
    vector = F.col("features")
    return encoded.withColumn(
        "features", F.when(vector.isNotNull(), vector_to_array(vector))
    )


JOBS = (
    index_categories,
    index_tickets,
    index_and_decode_label,
    one_hot_keep_unseen,
    bucketize_fares,
    learn_bucket_edges,
    unencodable_rows,
    build_feature_matrix,
    reuse_feature_pipeline,
)
