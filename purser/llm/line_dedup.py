"""Line-level deduplication: remove lines that already appear in an earlier document.

Texts are split on line feeds. Lines are compared after trimming whitespace and lowercasing ASCII
letters, and trimmed lines shorter than ``min_length`` are always kept. The first document that
contains a line keeps all of its occurrences.

The output has the same rows as the input, with deduplicated ``text``, ``n_lines`` (the original
line count) and ``n_dropped``. A null or empty text counts as one empty line and is left unchanged.
Rows that share an id count as one document. Rows with a null id are left unchanged and not indexed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from purser.llm.columns import (
    WHITESPACE,
    bind,
    quantile_bucket,
    select_id_and_text,
    lower_ascii,
    make_temp_column_names,
    text_or_empty,
)
from purser.llm.line_index import LineIndex
from purser.operators.joins import choose_join_strategy
from purser.operators.partitions import estimate_file_count, partition_for_write
from purser.sources.scratch import scratch_path, scratch_scope, stage
from purser.sources.tables import union_all, write_parquet_table

# Long enough to make a hash collision unlikely even among a trillion lines.
_HASH_BYTES = 16


def _hash_lines(docs: DataFrame, min_length: int) -> DataFrame:
    """Return ``doc_id, text_hash, place, line_hash`` for each line that meets ``min_length``."""

    def hash_line(trimmed: Column) -> Column:
        line_hash = F.substring(
            F.unhex(F.sha2(lower_ascii(trimmed), 256)), 1, _HASH_BYTES
        )
        return F.when(F.length(trimmed) >= min_length, line_hash)

    lines = F.split("text", "\n")
    hashes = F.transform(
        lines, lambda line: bind(F.btrim(line, F.lit(WHITESPACE)), hash_line)
    )
    keyed_docs = (
        select_id_and_text(docs).dropna().withColumn("text_hash", F.xxhash64("text"))
    )
    return keyed_docs.select(
        "doc_id", "text_hash", F.posexplode(hashes).alias("place", "line_hash")
    ).where(F.col("line_hash").isNotNull())


def _find_duplicate_positions(
    lines: DataFrame, first_occurrences: DataFrame
) -> DataFrame:
    # Including doc_id in the join key avoids skew by spreading very common lines across tasks.
    duplicates = lines.join(
        first_occurrences.hint("merge"), ["line_hash", "doc_id"], "left_anti"
    )
    positions = duplicates.groupBy("doc_id", "text_hash").agg(
        F.collect_set("place").alias("places")
    )
    return partition_for_write(positions, lines.count())


def _remove_lines(docs: DataFrame, duplicates: DataFrame) -> DataFrame:
    doc_id, text_hash, positions = make_temp_column_names(
        docs, "doc_id", "text_hash", "places"
    )
    join_condition = [
        F.col("doc_id") == F.col(doc_id),
        F.xxhash64(text_or_empty()) == F.col(text_hash),
    ]
    lookup_df = duplicates.toDF(doc_id, text_hash, positions).hint(
        choose_join_strategy(duplicates)
    )

    def rebuild_text(lines: Column) -> Column:
        retained_positions = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), positions
        )
        return F.concat_ws(
            "\n", F.transform(retained_positions, lambda pos: lines[pos])
        )

    all_lines = F.split(text_or_empty(), "\n")
    deduplicated_text = F.when(
        F.col(positions).isNotNull(), bind(all_lines, rebuild_text)
    )
    output_cols = {
        "text": F.coalesce(deduplicated_text, F.col("text")),
        "n_lines": F.size(all_lines).cast("bigint"),
        "n_dropped": F.coalesce(F.array_size(positions), F.lit(0)).cast("bigint"),
    }
    return (
        docs.join(lookup_df, join_condition, "left")
        .withColumns(output_cols)
        .drop(doc_id, text_hash, positions)
    )


def drop_seen_lines(
    docs: DataFrame, index: LineIndex, batch_id: int, *, min_length: int = 10
) -> DataFrame:
    """Incrementally deduplicate one batch of a corpus and add its new lines to the index.

    A line is dropped if it appears in an earlier batch, or under a smaller id in this batch.
    """
    duplicates_path = scratch_path(docs.sparkSession, "drops")
    with scratch_scope():
        lines = stage(_hash_lines(docs, min_length), "lines")
        duplicates = write_parquet_table(
            _find_duplicate_positions(lines, index.add(batch_id, lines)),
            duplicates_path,
        )
    return _remove_lines(docs, duplicates)


def deduplicate_lines(
    docs: DataFrame, *, min_length: int = 10, n_batches: int = 4
) -> DataFrame:
    """Deduplicate a whole table, keeping each line only in the smallest ``doc_id`` containing it.

    Documents are added to a new index in ``n_batches`` ascending id ranges of roughly equal size.
    The result does not depend on ``n_batches``.
    """
    spark = docs.sparkSession
    batch_id = quantile_bucket(select_id_and_text(docs), "doc_id", n_batches)
    duplicates_path = scratch_path(spark, "drops")
    with scratch_scope():
        batched = _hash_lines(docs, min_length).withColumn("batch", batch_id)
        lines = write_parquet_table(
            batched, scratch_path(spark, "lines"), partition_by=["batch"]
        )
        n_buckets = estimate_file_count(spark, lines.count())
        index = LineIndex(spark, scratch_path(spark, "index"), n_buckets=n_buckets)
        first_occurrences = [
            index.add(i, lines.where(F.col("batch") == i)) for i in range(n_batches)
        ]
        duplicates = write_parquet_table(
            _find_duplicate_positions(lines, union_all(first_occurrences)),
            duplicates_path,
        )
    return _remove_lines(docs, duplicates)
