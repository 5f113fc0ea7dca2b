"""Column expressions and naming helpers shared by the operators."""

from collections.abc import Callable, Sequence
from itertools import accumulate
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from purser.operators.partitions import limit_sketch_partitions
from purser.sources.scratch import stage

WHITESPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty() -> Column:
    return F.coalesce(F.col("text"), F.lit(""))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` as a bigint and ``text`` with nulls replaced by empty strings."""
    doc_id = F.col("doc_id").cast("bigint")
    return docs.select(doc_id.alias("doc_id"), text_or_empty().alias("text"))


def words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def count_matches(text: Column, pattern: str) -> Column:
    return F.regexp_count(text, F.lit(pattern)).cast("bigint")


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters only, using the much faster ``lower`` for pure ASCII text."""
    is_ascii = F.octet_length(text) == F.length(text)
    translated = F.translate(text, ascii_uppercase, ascii_lowercase)
    return F.when(is_ascii, F.lower(text)).otherwise(translated)


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once.

    Spark re-evaluates an expression inside a higher-order function for every array element, which
    takes quadratic time on long texts.
    """
    return F.transform(F.array(value), lambda x: func(x))[0]


def search_sorted(boundaries: Column, n_boundaries: int, value: Column) -> Column:
    """Count the ascending ``boundaries`` <= ``value`` by binary search. Return 0 for null."""
    steps = F.lit(
        [1 << bit for bit in reversed(range(max(n_boundaries, 1).bit_length()))]
    )

    def advance(index: Column, step: Column) -> Column:
        return F.when(
            F.get(boundaries, index + step - 1) <= value, index + step
        ).otherwise(index)

    return F.aggregate(steps, F.lit(0), advance)


def quantile_bucket(df: DataFrame, column: str, n_buckets: int) -> Column:
    """Return the quantile bucket index for each value of a numeric column.

    The boundaries are approximate, so use the buckets only to distribute work.
    """
    probs = [i / n_buckets for i in range(1, n_buckets)]
    boundaries = probs and limit_sketch_partitions(df.select(column)).approxQuantile(
        column, probs, 0.1 / n_buckets
    )
    return search_sorted(
        F.lit(boundaries).cast("array<double>"), len(boundaries), F.col(column)
    )


def make_temp_column_names(df: DataFrame, *base_names: str) -> list[str]:
    """Return temporary column names that do not collide with existing ones, ignoring case."""
    existing_names = {name.lower() for name in df.columns}
    prefix = "_"
    while any(prefix + name in existing_names for name in base_names):
        prefix += "_"
    return [prefix + name for name in base_names]


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of an expensive struct expression as top-level columns.

    The struct passes through a generator, so Spark evaluates it once per row regardless of
    downstream filters and projections.
    """
    (temp_col,) = make_temp_column_names(df, "fields")
    exploded = df.withColumn(temp_col, F.explode(F.array(struct)))
    names = exploded.schema[temp_col].dataType.names
    return exploded.withColumns({name: F.col(temp_col)[name] for name in names}).drop(
        temp_col
    )


def with_exclusive_cumsum(
    df: DataFrame, order_by: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Add the sum of ``value_col`` over all preceding rows, avoiding a single-partition window."""
    (partition_col,) = make_temp_column_names(df, "part")
    # Materialize the sorted rows so that partition ids stay stable if executors are lost.
    staged = stage(
        df.orderBy(*order_by).withColumn(partition_col, F.spark_partition_id()),
        "sorted",
    )
    totals = dict(staged.groupBy(partition_col).agg(F.sum(value_col)).collect())
    ordered_totals = (totals.get(i, 0) for i in range(max(totals, default=0)))
    offsets = F.lit(list(accumulate(ordered_totals, initial=0))).cast("array<bigint>")
    window = (
        Window.partitionBy(partition_col)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    cumsum = (
        offsets[F.col(partition_col)] + F.sum(value_col).over(window) - F.col(value_col)
    )
    return staged.withColumn(output_col, cumsum).drop(partition_col)


def hash_to_unit_interval(*cols: Column | str) -> Column:
    """Hash the columns to a deterministic pseudorandom number in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(*cols), 11) / float(2**53)


def seeded_sample(df: DataFrame, key: str, n_rows: int, seed: int) -> DataFrame:
    """Sample up to ``n_rows`` rows by taking those with the smallest seeded key hashes."""
    key_hash = hash_to_unit_interval(key, F.lit(seed))
    # Pre-filter so that the input to the final task does not grow with the table.
    fraction = (2 * n_rows + 100) / max(df.count(), 1)
    return df.where(key_hash < fraction).orderBy(key_hash, *df.columns).limit(n_rows)
