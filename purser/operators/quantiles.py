"""Exact and approximate quantiles by group. Results are always input values, never interpolated."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from purser.functions.numeric import is_missing
from purser.operators.ordering import running_totals
from purser.operators.partitions import limit_sketch_partitions

# An approximate quantile of n values has a rank error of at most n / SKETCH_ACCURACY.
SKETCH_ACCURACY = 10_000


def unpivot_numeric_columns(
    df: DataFrame, columns: Sequence[str], id_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``columns`` to ``*id_cols, column_name, value``, dropping null and NaN values."""
    numeric_df = df.select(*id_cols, *(F.col(name).cast("double") for name in columns))
    unpivoted_df = numeric_df.unpivot(
        list(id_cols), list(columns), "column_name", "value"
    )
    return unpivoted_df.where(~is_missing("value"))


def exact_quantiles(
    df: DataFrame,
    by: Sequence[str],
    column: str,
    probabilities: Sequence[Fraction],
    count_col: str | None = None,
) -> DataFrame:
    """Compute the value at rank ``ceil(p * n)`` for each group and probability ``p``.

    Returns ``*by, share_no, <column>``, where ``share_no`` is the index into ``probabilities``.
    Missing values are ignored. Duplicate values are aggregated before sorting, and no single task
    has to hold an entire group. The result does not depend on row order or partitioning. Each row
    is weighted by ``count_col``, or 1 if omitted.
    """
    n_values = F.sum(count_col) if count_col else F.count("*")
    counts = df.where(~is_missing(column)).groupBy(*by, column).agg(n_values.alias("n"))
    ranked_df = running_totals(counts, by, column, ["n"])

    numerators = F.lit([p.numerator for p in probabilities])
    denominators = F.lit([p.denominator for p in probabilities])
    exploded_df = ranked_df.select(
        "*", F.posexplode(numerators).alias("share_no", "_top")
    )
    # Cross-multiply so ranks are compared using exact integer arithmetic.
    target = F.col("n_total") * F.col("_top")
    scale = denominators[F.col("share_no")]
    n_below = F.col("n_so_far") - F.col("n")
    n_at_or_below = F.col("n_so_far")
    contains_rank = (n_below * scale < target) & (target <= n_at_or_below * scale)
    return exploded_df.where(contains_rank).select(*by, "share_no", column)


def exact_medians(
    df: DataFrame, by: Sequence[str], column: str, count_col: str | None = None
) -> DataFrame:
    """Return each group's lower median as ``*by, <column>``, e.g. 2 for the values 1, 2, 3, 4."""
    return exact_quantiles(df, by, column, [Fraction(1, 2)], count_col).drop("share_no")


def approx_medians(df: DataFrame, by: Sequence[str], column: str) -> DataFrame:
    """Estimate medians as ``*by, n_values, median`` in a single pass using mergeable sketches."""
    median = F.percentile_approx(column, 0.5, SKETCH_ACCURACY)
    grouped = limit_sketch_partitions(
        df.select(*by, column).where(~is_missing(column))
    ).groupBy(*by)
    return grouped.agg(F.count("*").alias("n_values"), median.alias("median"))


def approx_bucket_edges(
    df: DataFrame, by: Sequence[str], column: str, n_buckets: int
) -> DataFrame:
    """Estimate the edges between equal-frequency buckets.

    Returns ``*by, edge_no, n_values, edge``, where ``edge_no`` starts at 1.
    """
    probabilities = [i / n_buckets for i in range(1, n_buckets)]
    edges = F.percentile_approx(column, probabilities, SKETCH_ACCURACY)
    grouped = limit_sketch_partitions(
        df.select(*by, column).where(~is_missing(column))
    ).groupBy(*by)
    edges_df = grouped.agg(F.count("*").alias("n_values"), edges.alias("edges"))
    exploded_df = edges_df.select("*", F.posexplode("edges").alias("position", "edge"))
    return exploded_df.select(
        *by, (F.col("position") + 1).alias("edge_no"), "n_values", "edge"
    )
