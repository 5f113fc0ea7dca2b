"""Missing-value handling and bucketing for numeric columns.

Spark sorts NaN above every number, so ``age > 15`` is true for a NaN age. Pass a column through
``nan_to_null`` or ``finite_or_null`` before comparing or aggregating it.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def nan_to_null(value: Column | str) -> Column:
    """Return the value as a double, replacing NaN with null."""
    return F.nanvl(value, F.lit(None).cast("double"))


def is_missing(value: Column | str) -> Column:
    """Return true if the value is null or NaN. The result is never null."""
    return F.isnull(value) | F.isnan(value)


def is_finite(value: Column | str) -> Column:
    """Return true only if the value is not null, NaN or infinite."""
    return F.abs(value) < math.inf


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(is_finite(value), _to_column(value))


def bucket(value: Column | str, lower_edges: Sequence[float]) -> Column:
    """Return the value's zero-based bucket index, given ascending, inclusive lower edges.

    The last bucket has no upper bound. Missing values and values below the first edge return null.
    """
    column = _to_column(value)
    bucket_expr = F.when(is_missing(column) | (column < lower_edges[0]), None)
    for bucket_idx, upper_edge in enumerate(lower_edges[1:]):
        bucket_expr = bucket_expr.when(column < upper_edge, bucket_idx)
    return bucket_expr.otherwise(len(lower_edges) - 1)
