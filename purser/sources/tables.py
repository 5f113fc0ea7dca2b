"""Helpers for Parquet tables and small DataFrames built from Python values."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

ColumnTypes = Mapping[str, str]
"""Mapping of column names to SQL types, in schema order."""


def to_ddl(columns: ColumnTypes) -> str:
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())


def write_parquet_table(
    df: DataFrame, path: str, *, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write the DataFrame to a new Parquet directory and read it back."""
    df.write.parquet(path, partitionBy=list(partition_by))
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def read_parquet_dirs(
    spark: SparkSession, paths: Sequence[str], schema: str
) -> DataFrame:
    """Read the given Parquet directories, returning an empty DataFrame if ``paths`` is empty."""
    if not paths:
        return create_literal_table(spark, [], schema)
    return spark.read.schema(schema).parquet(*paths)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames with the same columns by name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def create_literal_table(
    spark: SparkSession, records: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame embedded in the query plan, so no Python worker is needed."""
    struct_type = StructType.fromDDL(schema)
    row_dicts = [
        dict(zip(struct_type.names, record, strict=True)) for record in records
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, to_arrow_schema(struct_type)), struct_type
    )
