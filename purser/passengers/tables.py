"""Input tables. Each is a Parquet file or directory ``<name>.parquet`` in the data directory."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from purser.passengers.rules import LABELLED, UNLABELLED
from purser.sources.tables import to_ddl

KEY = "passenger_id"
LABEL = "survived"

# Passenger attribute columns, excluding the key and the label.
RECORD_COLUMNS = {
    "pclass": "int",
    "name": "string",
    "sex": "string",
    "age": "double",
    "sibsp": "int",
    "parch": "int",
    "ticket": "string",
    "fare": "double",
    "cabin": "string",
    "embarked": "string",
}

# The columns that order a passenger's updates. Greater values mean a newer version.
UPDATE_VERSION_COLUMNS = {"changed_at": "timestamp", "update_id": "bigint"}

TABLE_SCHEMAS = {
    "passengers_labelled": {KEY: "bigint", LABEL: "int", **RECORD_COLUMNS},
    "passengers_unlabelled": {KEY: "bigint", **RECORD_COLUMNS},
    "passenger_updates": {
        **UPDATE_VERSION_COLUMNS,
        "received_at": "timestamp",
        KEY: "bigint",
        **RECORD_COLUMNS,
    },
    "manifest_lines": {
        "file_id": "bigint",
        "line_no": "bigint",
        "dataset": "string",
        "line_text": "string",
    },
    "candidate_scores": {
        KEY: "bigint",
        "scorer": "string",
        "scored_at": "timestamp",
        "score": "double",
        LABEL: "int",
    },
}

# Lines loaded from CSV files also carry the field count and positions from their file's header.
LINE_LAYOUT_COLUMNS = {"n_fields": "int", "positions": "array<int>"}


def table_schema(name: str) -> str:
    return to_ddl(
        TABLE_SCHEMAS[name] | (LINE_LAYOUT_COLUMNS if name == "manifest_lines" else {})
    )


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(table_schema(name)).parquet(table_path(data_dir, name))


def read_passengers(spark: SparkSession, data_dir: str, dataset: str) -> DataFrame:
    """Read the 'labelled' or 'unlabelled' passenger table."""
    return read_table(spark, data_dir, f"passengers_{dataset}")


def union_datasets(build_df: Callable[[str], DataFrame]) -> DataFrame:
    """Build a DataFrame per dataset and union them, with the dataset name as the first column."""
    labelled, unlabelled = (
        build_df(dataset).select(F.lit(dataset).alias("dataset"), "*")
        for dataset in (LABELLED, UNLABELLED)
    )
    return labelled.unionByName(unlabelled, allowMissingColumns=True)


def read_all_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union both passenger tables, adding a ``dataset`` column. Unlabelled rows get a null label."""
    return union_datasets(lambda dataset: read_passengers(spark, data_dir, dataset))


def has_valid_label() -> Column:
    return F.col(LABEL).isin(0, 1)
