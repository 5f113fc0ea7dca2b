"""Row-level validation. A check is a column expression giving a problem name, or null if valid."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from purser.sources.scratch import stage


def _passes(checks: Mapping[str, Column]) -> Column:
    return F.coalesce(*checks.values()).isNull()


def _build_problems_array(checks: Mapping[str, Column]) -> Column:
    results = [
        F.struct(F.lit(name).alias("column_name"), check.alias("problem"))
        for name, check in checks.items()
    ]
    return F.filter(F.array(*results), lambda result: result["problem"].isNotNull())


def filter_valid_rows(df: DataFrame, checks: Mapping[str, Column]) -> DataFrame:
    """Return the rows that pass every check."""
    return df.where(_passes(checks))


def filter_invalid_rows(df: DataFrame, checks: Mapping[str, Column]) -> DataFrame:
    """Return rows that fail any check, with a ``problems`` array of ``column_name, problem``."""
    return df.where(~_passes(checks)).withColumn(
        "problems", _build_problems_array(checks)
    )


def quarantine_invalid_rows(
    df: DataFrame, checks: Mapping[str, Column], path: str, keep_cols: Sequence[str]
) -> DataFrame:
    """Write invalid rows to a new directory and return ``keep_cols`` of the valid rows.

    The written rows match ``filter_invalid_rows``. The input is computed once and staged in a
    scratch table that stores the full record only for invalid rows.
    """
    checked_df = df.withColumn("_passes", _passes(checks))
    invalid_record = F.when(~F.col("_passes"), F.struct(*df.columns))
    staged_df = stage(
        checked_df.select(*keep_cols, "_passes", invalid_record.alias("_whole")),
        "checked",
    )
    invalid_df = staged_df.where(~F.col("_passes")).select("_whole.*")
    invalid_df.withColumn("problems", _build_problems_array(checks)).write.parquet(path)
    return staged_df.where("_passes").select(*keep_cols)


def explode_problems(
    df: DataFrame, checks: Mapping[str, Column], keep_cols: Sequence[str]
) -> DataFrame:
    """Return one ``*keep_cols, column_name, problem`` row per failed check of each input row."""
    # inline_outer stops Spark from adding an empty-array filter on every input row.
    return filter_invalid_rows(df, checks).select(
        *keep_cols, F.inline_outer("problems")
    )
