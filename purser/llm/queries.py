"""Queries that run each operator on a full table in a data directory and return comparable results.

Text, token ids and spans are reported as checksums of the operator's output.
"""

import os
from importlib.resources import files
from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from purser.llm.columns import text_or_empty
from purser.llm.kneser_ney import LanguageModel
from purser.llm.line_dedup import deduplicate_lines
from purser.llm.mixing import MixPlan, SourceRings, plan_mix
from purser.llm.neighbours import NeighbourIndex
from purser.llm.packing import list_pieces, pack_documents
from purser.llm.pii import SemiMarkovCRF, find_personal_data, synthetic_examples
from purser.llm.pii.spans import PATTERN_KINDS
from purser.llm.quality import QualityFilter
from purser.llm.sharding import Shards
from purser.llm.simhash import fingerprints, group_fingerprints
from purser.llm.token_files import TokenFiles
from purser.llm.tokens import Vocabulary
from purser.sources.scratch import scratch_path

DEDUPLICATED_LINES_SQL = (files("purser.llm") / "sql/deduplicated_lines.sql").read_text(
    "utf-8"
)
"""DuckDB equivalent of ``deduplicated_lines``, run against the ``documents`` table."""

_VOCABULARY_FILE = "byte_bpe_50k.json"
_RECORD_HEADER_BYTES = 16


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def load_bpe_vocabulary(end_id: int, tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the byte-level BPE vocabulary from ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    vocab_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return Vocabulary.from_file(os.path.join(vocab_dir, _VOCABULARY_FILE), end_id)


def build_staggered_plan(rings: SourceRings) -> MixPlan:
    """Plan a corpus-sized mix with source weights cycling through 1, 2, 3 in name order."""
    sizes = rings.sizes()
    return plan_mix(sizes, dict(zip(sizes, cycle([1, 2, 3]))), max_epochs=3)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents (EOS id 0) into 2048-token sequences and return the pieces."""
    docs = read_table(spark, data_dir, "documents")
    sequences = pack_documents(docs, load_bpe_vocabulary(end_id=0), capacity=2048)
    return list_pieces(sequences).drop("ids")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a quality filter on ``labels`` and return each document's statistics and decision."""
    docs = read_table(spark, data_dir, "documents")
    classified = (
        QualityFilter().fit(docs, read_table(spark, data_dir, "labels")).judge(docs)
    )
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return classified.select("doc_id", *count_cols, "base_failed", "kept", "rule")


def stored_tokens(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all documents (EOS id 2) to token files, then read them back and summarize each."""
    docs = read_table(spark, data_dir, "documents")
    path = out_dir or scratch_path(spark, "tokens")
    stored = TokenFiles.write(docs, path, load_bpe_vocabulary(end_id=2)).read()
    return stored.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix sources with ``build_staggered_plan`` and return each document's sampled word count."""
    rings = SourceRings(read_table(spark, data_dir, "documents"))
    selection = rings.selection(build_staggered_plan(rings))
    return selection.select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def language_scores(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train a trigram model on about 6/7 of the documents, then score all of them."""
    fold = F.crc32(F.col("doc_id").cast("string")) % 7
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", fold.eqNullSafe(2)
    )
    path = out_dir or scratch_path(spark, "model")
    model = LanguageModel.train(docs.where(~F.col("held_out")), path, order=3)
    return model.score(docs).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        F.lit(model.n_training_tokens).cast("bigint").alias("train_tokens"),
        F.col("unigram_score").alias("base_score"),
        "score",
        "perplexity",
    )


def curve_shards(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write 40 shards clustered by source, language and length, and list their documents.

    The ``law`` value ``rows`` means that shard row counts differ by at most one.
    """
    docs = read_table(spark, data_dir, "documents")
    path = out_dir or scratch_path(spark, "shards")
    stored = Shards.write(docs, path, ["source", "lang", "n_chars"], 40).rows()
    return stored.select(
        "doc_id",
        (F.octet_length(text_or_empty()).cast("bigint") + _RECORD_HEADER_BYTES).alias(
            "size"
        ),
        F.crc32(text_or_empty()).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "curve_index",
    )


def _format_spans(spans: Column) -> Column:
    parts = F.transform(
        spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
    )
    return F.array_join(parts, ",")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect PII spans in each document. The counts and checksum cover only pattern matches."""
    docs = read_table(spark, data_dir, "documents")
    detected = find_personal_data(docs, SemiMarkovCRF.fit(synthetic_examples(docs)))
    pattern_spans = F.filter("spans", lambda span: span.by_pattern)

    def count_spans(kind: str) -> Column:
        return F.size(F.filter(pattern_spans, lambda span: span.kind == kind)).cast(
            "bigint"
        )

    return detected.select(
        "doc_id",
        *(count_spans(kind).alias(f"n_{kind}") for kind in PATTERN_KINDS),
        F.sha2(_format_spans(pattern_spans), 256).alias("base_sha256"),
        _format_spans(F.col("spans")).alias("spans"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines of ten or more characters, keeping each only in its lowest ``doc_id``."""
    deduplicated = deduplicate_lines(
        read_table(spark, data_dir, "documents"), min_length=10
    )
    checksum = F.sha2(text_or_empty(), 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_lines", "n_dropped", checksum)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose SimHashes of three-word shingles are within Hamming distance 3."""
    fingerprinted = fingerprints(
        read_table(spark, data_dir, "documents"), shingle_words=3
    )
    grouped = group_fingerprints(fingerprinted, max_distance=3)
    fingerprint_hex = F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias(
        "fingerprint"
    )
    return grouped.select("doc_id", fingerprint_hex, "component_id")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbours by inner product for every 20th ``vec_id``, excluding itself."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return NeighbourIndex.build(embeddings).search(
        embeddings.where(F.col("vec_id") % 20 == 0), 20
    )
