"""Impute missing values using per-group statistics fitted on training data."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import FractionalType

from purser.functions.numeric import nan_to_null
from purser.operators.joins import lookup
from purser.operators.quantiles import exact_medians, unpivot_numeric_columns
from purser.sources.files import read_json, write_json
from purser.sources.scratch import stage


@dataclass(frozen=True)
class GroupImputer:
    """Imputes columns with per-group fill values, using a fallback for groups that have none.

    ``values`` holds the key and one column per imputed column. It stays a DataFrame, so the key may
    have any cardinality. A null key is treated as its own group.
    """

    key: str
    values: DataFrame
    fallbacks: Mapping[str, Any]

    def apply(self, df: DataFrame) -> DataFrame:
        """Impute null and NaN values, preserving all rows and non-missing values.

        ``<column>_origin`` records each value's source: 'given', the name of the key column,
        or 'overall' for the fallback.
        """

        def get_observed_value(name: str) -> Column:
            may_be_nan = isinstance(df.schema[name].dataType, FractionalType)
            return nan_to_null(name) if may_be_nan else F.col(name)

        fill_cols = {name: f"_learned_{name}" for name in self.fallbacks}
        has_missing = F.array_contains(
            F.array(*(get_observed_value(name).isNull() for name in fill_cols)), True
        )
        joined_df = lookup(
            df, self.values.withColumnsRenamed(fill_cols), self.key, needed=has_missing
        )

        imputed_cols = {}
        for name, fallback in self.fallbacks.items():
            imputed_cols[name] = F.coalesce(
                get_observed_value(name), fill_cols[name], F.lit(fallback)
            )
            imputed_cols[f"{name}_origin"] = (
                F.when(get_observed_value(name).isNotNull(), "given")
                .when(F.col(fill_cols[name]).isNotNull(), self.key)
                .otherwise("overall")
            )
        return joined_df.withColumns(imputed_cols).drop(*fill_cols.values())

    def save(self, path: str) -> None:
        self.values.write.parquet(f"{path}/values")
        settings = {"key": self.key, "fallbacks": self.fallbacks}
        write_json(self.values.sparkSession, f"{path}/settings.json", settings)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> GroupImputer:
        settings = read_json(spark, f"{path}/settings.json")
        return cls(values=spark.read.parquet(f"{path}/values"), **settings)


def fit_group_medians(
    df: DataFrame,
    key: str,
    columns: Sequence[str],
    *,
    for_keys: DataFrame | None = None,
) -> GroupImputer:
    """Fit an imputer on exact lower medians per group, falling back to the global medians.

    When few groups have missing values, pass a DataFrame of their keys as ``for_keys`` to avoid
    sorting the other groups. All rows still count towards the fallbacks.
    """
    flagged_df = df.select(key, *columns)
    if for_keys is None:
        flagged_df = flagged_df.withColumn("is_wanted", F.lit(True))
    else:
        keys_df = for_keys.select(key).distinct().withColumn("is_wanted", F.lit(True))
        flagged_df = lookup(flagged_df, stage(keys_df, "keys"), key)
    masked_df = flagged_df.withColumn(key, F.when(F.col("is_wanted"), F.col(key)))
    unpivoted_df = unpivot_numeric_columns(masked_df, columns, [key, "is_wanted"])
    counts_df = unpivoted_df.groupBy(*unpivoted_df.columns).agg(F.count("*").alias("n"))
    return fit_group_medians_from_counts(counts_df, key, columns, F.col("is_wanted"))


def fit_group_medians_from_counts(
    counts_df: DataFrame,
    key: str,
    columns: Sequence[str],
    group_filter: Column | bool = True,
) -> GroupImputer:
    """Like ``fit_group_medians``, but from pre-aggregated ``<key>, column_name, value, n`` rows.

    Global counts are rolled up from the per-group counts, so the data is scanned only once.
    """
    levels = F.when(F.lit(group_filter), F.lit([False, True])).otherwise(F.lit([True]))
    exploded_df = counts_df.withColumn("is_overall", F.explode(levels))
    rollup_df = exploded_df.withColumn(key, F.when(~F.col("is_overall"), F.col(key)))
    medians_df = exact_medians(
        rollup_df, ["is_overall", key, "column_name"], "value", "n"
    )
    pivot_exprs = [
        F.max(F.when(F.col("column_name") == name, F.col("value"))).alias(name)
        for name in columns
    ]
    pivoted_df = stage(
        medians_df.groupBy("is_overall", key).agg(*pivot_exprs), "medians"
    )
    overall_row = pivoted_df.where("is_overall").first()
    fallbacks = {name: overall_row[name] if overall_row else None for name in columns}
    return GroupImputer(
        key, pivoted_df.where(~F.col("is_overall")).drop("is_overall"), fallbacks
    )


def fit_group_modes(
    df: DataFrame, key: str, column: str, fallback: Any
) -> GroupImputer:
    """Fit an imputer on each group's most frequent non-null value; ties go to the smallest."""
    counts_df = df.where(F.col(column).isNotNull()).groupBy(key, column).count()
    mode = F.min_by(column, F.struct(-F.col("count"), column)).alias(column)
    return GroupImputer(
        key, stage(counts_df.groupBy(key).agg(mode), "modes"), {column: fallback}
    )
