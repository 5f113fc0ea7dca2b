"""Data profiling statistics for inspecting a table before imputation or encoding."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, NumericType, StructField

from purser.functions.numeric import finite_or_null, nan_to_null
from purser.operators.partitions import limit_sketch_partitions
from purser.sources.scratch import stage
from purser.sources.tables import create_literal_table

# 2**14 registers give a standard error below 1%.
_SKETCH_REGISTER_BITS = 14


def profile_groups(df: DataFrame, by: Sequence[str], measure: str) -> DataFrame:
    """Return each group's row count and the mean, min, max and sample stddev of its finite values."""
    value = finite_or_null(measure)
    return df.groupBy(*by).agg(
        F.count("*").alias("n_rows"),
        F.avg(value).alias(f"mean_{measure}"),
        F.min(value).alias(f"min_{measure}"),
        F.max(value).alias(f"max_{measure}"),
        F.stddev_samp(value).alias(f"stddev_{measure}"),
    )


def compute_partial_profiles(
    df: DataFrame, by: Sequence[str], measure: str
) -> DataFrame:
    """Compute per-group partial aggregates that ``merge_partial_profiles`` can roll up."""
    value = finite_or_null(measure)
    return df.groupBy(*by).agg(
        F.count("*").alias("n_rows"),
        F.count(value).alias("n_values"),
        F.avg(value).alias("mean"),
        F.min(value).alias("low"),
        F.max(value).alias("high"),
        F.var_pop(value).alias("variance"),
    )


def merge_partial_profiles(
    partials: DataFrame, by: Sequence[str], measure: str
) -> DataFrame:
    """Roll up ``compute_partial_profiles`` output into a coarser ``profile_groups`` result."""
    n_values = F.col("n_values")
    window = Window.partitionBy(*by)
    mean = F.try_divide(
        F.sum(n_values * F.col("mean")).over(window), F.sum(n_values).over(window)
    )
    sum_squares = F.sum(
        n_values * (F.col("variance") + (F.col("mean") - F.col("overall")) ** 2)
    )
    stddev = F.when(F.sum(n_values) > 1, F.sqrt(sum_squares / (F.sum(n_values) - 1)))
    return (
        partials.withColumn("overall", mean)
        .groupBy(*by)
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.max("overall").alias(f"mean_{measure}"),
            F.min("low").alias(f"min_{measure}"),
            F.max("high").alias(f"max_{measure}"),
            stddev.alias(f"stddev_{measure}"),
        )
    )


def preview(df: DataFrame, key: str, n_rows: int) -> DataFrame:
    """Return the first ``n_rows`` rows by key with a one-based ``row_no``, avoiding a full sort."""
    head_df = df.orderBy(key).limit(n_rows)
    return head_df.select(F.row_number().over(Window.orderBy(key)).alias("row_no"), "*")


def _to_value_struct(field: StructField) -> Column:
    """Wrap any column in a common struct type, keeping integers as bigint to preserve precision."""
    typed_values = {
        dtype: F.lit(None).cast(dtype) for dtype in ("bigint", "double", "string")
    }
    if isinstance(field.dataType, IntegralType):
        typed_values["bigint"] = F.col(field.name).cast("bigint")
    elif isinstance(field.dataType, NumericType):
        typed_values["double"] = nan_to_null(field.name)
    else:
        typed_values["string"] = F.col(field.name).cast("string")
    struct_fields = [
        value.alias(f"as_{dtype}") for dtype, value in typed_values.items()
    ]
    return F.struct(F.lit(field.name).alias("column_name"), *struct_fields)


def summarize_columns(df: DataFrame) -> DataFrame:
    """Return exact ``n_rows, n_missing, n_distinct, min_value, max_value`` per column in one scan."""
    unpivoted_df = df.select(F.inline(F.array(*map(_to_value_struct, df.schema))))
    counts = unpivoted_df.groupBy(*unpivoted_df.columns).agg(F.count("*").alias("n"))
    # Add a zero count per column so every column is reported even when the table is empty.
    zero_counts = [(name, 0) for name in df.columns]
    zero_counts_df = create_literal_table(
        df.sparkSession, zero_counts, "column_name string, n bigint"
    )

    numeric_value = F.coalesce(F.col("as_bigint").cast("double"), "as_double")
    is_present = numeric_value.isNotNull() | F.col("as_string").isNotNull()
    return (
        counts.unionByName(zero_counts_df, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            F.sum("n").alias("n_rows"),
            F.sum(F.when(is_present, 0).otherwise(F.col("n"))).alias("n_missing"),
            F.count_if(is_present).alias("n_distinct"),
            F.min(numeric_value).alias("min_value"),
            F.max(numeric_value).alias("max_value"),
        )
    )


def estimate_cardinalities(
    df: DataFrame, by: str, columns: Sequence[str], overall: str
) -> DataFrame:
    """Estimate per-group distinct counts of string columns using HyperLogLog sketches.

    Returns ``<by>, column_name, n_present, approx_distinct``. Totals across all groups use
    ``overall`` as their group name and come from merging the sketches, avoiding a second scan.
    """

    def build_sketch_struct(name: str) -> Column:
        # Hash first because the sketch ignores empty strings.
        hashed = F.when(F.col(name).isNotNull(), F.xxhash64(name))
        sketch = F.hll_sketch_agg(hashed, _SKETCH_REGISTER_BITS).alias("sketch")
        return F.struct(
            F.lit(name).alias("column_name"), F.count(name).alias("n"), sketch
        )

    grouped = limit_sketch_partitions(df.select(by, *columns)).groupBy(by)
    sketches = grouped.agg(
        F.array(*map(build_sketch_struct, columns)).alias("summaries")
    )
    return (
        sketches.select(by, F.inline("summaries"))
        .withColumn(by, F.explode(F.array(F.col(by), F.lit(overall))))
        .groupBy(by, "column_name")
        .agg(
            F.sum("n").alias("n_present"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_distinct"),
        )
    )


def count_categories(
    df: DataFrame, features: Mapping[str, Column], conditions: Mapping[str, Column]
) -> DataFrame:
    """Count the rows matching each condition for every observed ``feature, category`` pair.

    Rows are aggregated by category combination first, so only the combinations, which are usually
    few, need to be unpivoted.
    """
    combinations = df.groupBy(
        *(value.alias(name) for name, value in features.items())
    ).agg(
        *(F.count_if(condition).alias(name) for name, condition in conditions.items())
    )
    string_df = combinations.withColumns(
        {name: F.col(name).cast("string") for name in features}
    )
    unpivoted_df = string_df.unpivot(
        list(conditions), list(features), "feature", "category"
    )
    return unpivoted_df.groupBy("feature", "category").agg(
        *(F.sum(name).alias(name) for name in conditions)
    )


def compute_category_drift(
    df: DataFrame,
    features: Mapping[str, Column],
    subset_col: str,
    first: str,
    second: str,
) -> DataFrame:
    """Compare category distributions between two subsets identified by ``subset_col``.

    Returns ``feature, category, <first>_share, <second>_share, distance``. The distance is each
    feature's total variation distance: 0 for identical distributions and 1 for disjoint ones.
    """
    subsets = (first, second)
    conditions = {f"n_{name}": F.col(subset_col) == name for name in subsets}
    counts = stage(count_categories(df, features, conditions), "categories")

    # Both broadcast tables have one row per feature.
    sizes = counts.groupBy("feature").agg(
        *(F.sum(f"n_{s}").alias(f"size_{s}") for s in subsets)
    )
    shares = counts.join(F.broadcast(sizes), "feature").select(
        "feature",
        "category",
        *(
            F.zeroifnull(F.try_divide(f"n_{s}", f"size_{s}")).alias(f"{s}_share")
            for s in subsets
        ),
    )
    abs_diff = F.abs(F.col(f"{first}_share") - F.col(f"{second}_share"))
    distances = shares.groupBy("feature").agg((F.sum(abs_diff) / 2).alias("distance"))
    return shares.join(F.broadcast(distances), "feature")
