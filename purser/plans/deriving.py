"""Jobs that derive name and family features and use them to query passengers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from purser.passengers import features
from purser.passengers.rules import AGE_FILLS, LABELLED, UNLABELLED
from purser.passengers.tables import (
    KEY,
    LABEL,
    union_datasets,
    has_valid_label,
    read_all_passengers,
    read_passengers,
)
from purser.sources.scratch import scratch_path
from purser.sources.tables import write_parquet_table

_REJECTED = "set_aside"


def _with_all_features(passengers: DataFrame) -> DataFrame:
    return features.with_features(passengers.withColumn("surname", features.surname()))


def derive_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the 16 name, family and age features for every passenger, without imputation."""
    derived = _with_all_features(read_all_passengers(spark, data_dir))
    return derived.select("dataset", KEY, *features.DERIVED_COLUMNS)


def query_features(spark: SparkSession, data_dir: str, sql: str) -> DataFrame:
    """Run SQL against the temporary views ``labelled_features`` and ``unlabelled_features``.

    The views contain all passenger columns, with null ports imputed, and the derived features.
    """
    for dataset in (LABELLED, UNLABELLED):
        derived = _with_all_features(read_passengers(spark, data_dir, dataset))
        features.fill_port(derived).createOrReplaceTempView(f"{dataset}_features")
    return spark.sql(sql)


def sql_other_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use SQL to select passengers with a salutation that has no age fill value."""
    queries = (f"""
        SELECT '{dataset}' AS dataset, passenger_id, salutation, nanvl(age, NULL) AS age, embarked
        FROM {dataset}_features
        WHERE salutation NOT IN ({", ".join(map(repr, age_by_salutation))})
        """ for dataset, age_by_salutation in AGE_FILLS.items())
    return query_features(spark, data_dir, "UNION ALL".join(queries))


def title_segments(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each dataset in six partitions by salutation, and read them back as one table.

    Each salutation with an age fill value gets its own partition, and the rest go to 'other'. A
    single partition can be read from ``dataset=<name>/segment=<name>``. Passengers without a name
    are written separately to ``segment=set_aside`` and excluded from the result.
    """

    def assign_segments(dataset: str) -> DataFrame:
        title = F.col("salutation")
        segment = (
            F.when(title.isNull(), _REJECTED)
            .when(title.isin(*AGE_FILLS[dataset]), title)
            .otherwise("other")
        )
        passengers = features.with_salutation(read_passengers(spark, data_dir, dataset))
        return passengers.withColumn("segment", segment)

    out_dir = out_dir or scratch_path(spark, "segments")
    stored = write_parquet_table(
        union_datasets(assign_segments), out_dir, partition_by=["dataset", "segment"]
    )
    valid = stored.where(F.col("segment") != _REJECTED)
    return valid.select("dataset", "segment", KEY, "salutation")


def family_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group passengers by ticket and surname, and compare member counts to the declared size."""

    def read_members(dataset: str) -> DataFrame:
        df = read_passengers(spark, data_dir, dataset).withColumn(
            "surname", features.surname()
        )
        valid = df.where(F.col("ticket").isNotNull() & (F.col("surname") != ""))
        columns = [KEY, "ticket", "surname", features.family_size().alias("size")]
        if dataset == LABELLED:
            return valid.select(*columns, LABEL).distinct()
        # Unlabelled passengers are already unique, so they need no deduplication.
        return valid.select(*columns)

    families = union_datasets(read_members).groupBy("ticket", "surname")
    return families.agg(
        F.count("*").alias("n_members"),
        F.count_if(has_valid_label()).alias("n_labelled"),
        F.count_if(F.col(LABEL) == 1).alias("n_survived"),
        F.max("size").alias("declared_size"),
    ).withColumn("is_complete", F.col("n_members").eqNullSafe(F.col("declared_size")))


JOBS = (derive_features, sql_other_titles, title_segments, family_groups)
