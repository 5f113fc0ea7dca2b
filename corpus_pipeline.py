"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the data directory. All but
the last return only the columns of ``documents``. Null text is treated as empty, other nulls pass
through, and empty input produces an empty result.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from purser.llm.line_dedup import deduplicate_lines
from purser.llm.mixing import SourceRings
from purser.llm.packing import list_pieces, pack_documents
from purser.llm.quality import QualityFilter
from purser.llm.queries import load_bpe_vocabulary, read_table, build_staggered_plan
from purser.llm.simhash import drop_near_duplicates
from purser.sources.ledger import CommitLog
from purser.sources.scratch import scratch_path, scratch_scope

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are short, repetitive, or fail the rules learned from ``labels``."""
    evaluated_df = (
        QualityFilter().fit(docs, read_table(spark, sf_dir, "labels")).judge(docs)
    )
    return evaluated_df.where("kept").select(*DOCUMENT_COLUMNS)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that also appear under a lower ``doc_id``. Documents left empty are kept."""
    n_chars = F.when(F.col("n_dropped") > 0, F.length("text")).otherwise(
        F.col("n_chars")
    )
    return (
        deduplicate_lines(docs).withColumn("n_chars", n_chars).select(*DOCUMENT_COLUMNS)
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping the row with the lowest ``doc_id`` in each group."""
    return drop_near_duplicates(
        docs.select(*DOCUMENT_COLUMNS), shingle_words=3, max_distance=3
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample sources to their weights, with one row per whole-document sample."""
    rings = SourceRings(docs)
    return rings.documents(build_staggered_plan(rings)).select(*DOCUMENT_COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, including duplicates, into 2048-token sequences, with one row per piece."""
    return list_pieces(
        pack_documents(docs, load_bpe_vocabulary(end_id=0), capacity=2048)
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", drop_repeated_lines),
    ("simhash_near_dedup", drop_near_copies),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the pipeline on ``documents``, materializing each stage as Parquet for the next.

    Rerunning with the same ``out_dir`` resumes after the last completed stage.
    """
    commit_log = CommitLog(spark, out_dir or scratch_path(spark, "corpus"))
    docs = read_table(spark, sf_dir, "documents")
    for name, apply_stage in STAGES:
        if name not in commit_log.finished():
            with commit_log.attempt(name) as stage_dir, scratch_scope():
                apply_stage(spark, docs, sf_dir).write.parquet(stage_dir)
        docs = spark.read.parquet(commit_log.finished()[name])
    return docs
