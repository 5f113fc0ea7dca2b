"""Parse a DataFrame of raw CSV lines into typed rows.

The input has the columns ``file_id``, ``line_no`` and ``line_text``; line 1 of each file is its
header. Lines are validated independently, so one huge file costs no more than many small ones.
"""

from collections.abc import Collection, Sequence
from functools import reduce
from operator import or_
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from purser.functions import csv_fields
from purser.sources.tables import ColumnTypes


def _with_pushdown_barrier(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column through a generator to block predicate pushdown.

    Otherwise Spark would rewrite filters on it in terms of the raw text and parse each line again.
    """
    return df.withColumn(name, F.explode(F.array(expr)))


def _with_split_fields(lines_df: DataFrame) -> DataFrame:
    """Add ``_text`` (carriage return stripped), its ``_fields`` and an ``_intact`` parse flag."""
    text, fields = F.col("_text"), F.col("_fields")
    stripped_df = lines_df.withColumn(
        "_text", csv_fields.without_carriage_return(F.col("line_text"))
    )
    split_df = _with_pushdown_barrier(
        stripped_df, "_fields", csv_fields.split_fields(text)
    )
    return split_df.withColumn("_intact", csv_fields.is_whole_line(fields, text))


def parse_lines(
    lines_df: DataFrame,
    columns: ColumnTypes,
    key: str,
    positions: Column,
    n_fields: Column,
) -> DataFrame:
    """Add typed fields and a validation status to every line. No line is dropped.

    A line must have ``n_fields`` fields. The ``positions`` array gives each column's zero-based
    field index; columns without a position and empty fields become null. Each line is split once
    for both validation and parsing. ``is_skipped`` marks headers and empty lines. Any other line is
    valid if ``reason`` is null. Otherwise ``reason`` is the first of these that applies:

    * ``shape``: malformed quoting or the wrong number of fields,
    * ``number``: a numeric field that is not plain digits or does not fit its type,
    * ``no_id``: an empty ``key`` field.
    """
    is_well_formed = F.col("_intact") & F.array_size("_fields").eqNullSafe(n_fields)
    selected_fields = F.array(
        *(F.get("_fields", positions[i]) for i in range(len(columns)))
    )
    split_df = _with_pushdown_barrier(
        _with_split_fields(lines_df), "_picked", F.when(is_well_formed, selected_fields)
    )
    unquoted = {
        name: csv_fields.unquote(F.col("_picked")[i]) for i, name in enumerate(columns)
    }

    # Only fields needed for validation go through generators, so Spark can prune all others.
    checked_cols = [
        name for name, dtype in columns.items() if dtype != "string" or name == key
    ]
    split_df = _with_pushdown_barrier(
        split_df, "_texts", F.array(*(unquoted[name] for name in checked_cols))
    )
    text = unquoted | {name: F.col("_texts")[i] for i, name in enumerate(checked_cols)}
    typed = {
        name: csv_fields.typed(text[name], dtype).alias(name)
        for name, dtype in columns.items()
    }
    parsed_df = _with_pushdown_barrier(
        split_df, "_record", F.struct(*(typed[name] for name in checked_cols))
    )
    record = F.col("_record")
    values = typed | {name: record[name].alias(name) for name in checked_cols}
    cast_failures = (
        (text[name] != "") & record[name].isNull() for name in checked_cols
    )
    is_skipped = (F.col("line_no") == 1) | F.col("line_text").isin("", "\r")
    reason = (
        F.when(is_skipped, None)
        .when(F.col("_picked").isNull(), "shape")
        .when(reduce(or_, cast_failures, F.lit(False)), "number")
        .when(record[key].isNull(), "no_id")
    )
    status_cols = [is_skipped.alias("is_skipped"), reason.alias("reason")]
    return parsed_df.select(*lines_df.columns, *values.values(), *status_cols)


def read_headers(
    lines_df: DataFrame, column_aliases: Sequence[Collection[str]]
) -> DataFrame:
    """Return each file's header line with its ``n_fields`` and column ``matches``.

    ``column_aliases`` lists the accepted names for each column, and ``matches`` holds the positions
    where they occur, ignoring ASCII case. A header with malformed quoting matches nothing.
    """

    def normalize_name(field: Column) -> Column:
        return F.translate(csv_fields.unquote(field), ascii_uppercase, ascii_lowercase)

    def find_positions(aliases: Collection[str]) -> Column:
        def position_if_match(name: Column, position: Column) -> Column:
            return F.when(
                F.col("_intact") & name.isin(*map(str.lower, aliases)), position
            )

        return F.array_compact(F.transform("_names", position_if_match))

    headers_df = _with_split_fields(lines_df.where(F.col("line_no") == 1))
    return headers_df.withColumn(
        "_names", F.transform("_fields", normalize_name)
    ).select(
        *lines_df.columns,
        F.array_size("_fields").alias("n_fields"),
        F.array(*map(find_positions, column_aliases)).alias("matches"),
    )


def _explode_fields(lines_df: DataFrame) -> DataFrame:
    """Return ``file_id, n_fields, position, value`` per field of non-empty, well-formed lines."""
    valid_df = _with_split_fields(lines_df).where(
        (F.col("_text") != "") & F.col("_intact")
    )
    counted_df = valid_df.withColumn("n_fields", F.array_size("_fields"))
    exploded_df = counted_df.select(
        "*", F.posexplode("_fields").alias("position", "field")
    )
    value = csv_fields.unquote(F.col("field")).alias("value")
    return exploded_df.select("file_id", "n_fields", "position", value)


def infer_columns(lines_df: DataFrame) -> DataFrame:
    """Infer each file's column names and narrowest types from all lines that match its header.

    Returns ``file_id, field_no, column_name, data_type, n_empty``. Lines are aggregated by field
    count before the join with the header, so only aggregates are shuffled and joined.
    """
    join_keys = ["file_id", "n_fields", "position"]
    headers_df = _explode_fields(lines_df.where(F.col("line_no") == 1))
    stats_df = (
        _explode_fields(lines_df.where(F.col("line_no") != 1))
        .groupBy(*join_keys)
        .agg(
            F.max(csv_fields.narrowest_type(F.col("value"))).alias("type_no"),
            F.count_if(F.col("value") == "").alias("n_empty"),
        )
    )
    data_type = F.get(F.lit(list(csv_fields.WIDENING_TYPES)), F.col("type_no"))
    return headers_df.join(stats_df, join_keys, "left").select(
        "file_id",
        (F.col("position") + 1).alias("field_no"),
        F.col("value").alias("column_name"),
        F.coalesce(data_type, F.lit("string")).alias("data_type"),
        F.zeroifnull("n_empty").alias("n_empty"),
    )
