"""CLI for preparing training data: ``python -m purser.llm COMMAND INPUT OUTPUT``.

Every command reads one Parquet table and writes to a path that must not already exist. Commands
that output a document table can be chained.
"""

import argparse
from collections.abc import Callable, Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from purser.llm.kneser_ney import MAX_MAPPED_BYTES, LanguageModel
from purser.llm.line_dedup import deduplicate_lines, drop_seen_lines
from purser.llm.line_index import LineIndex
from purser.llm.mixing import SourceRings, plan_mix
from purser.llm.neighbours import NeighbourIndex
from purser.llm.packing import pack_documents
from purser.llm.pii import SemiMarkovCRF, find_personal_data, redact, synthetic_examples
from purser.llm.quality import QualityFilter
from purser.llm.sharding import Shards
from purser.llm.simhash import drop_near_duplicates
from purser.llm.token_files import TokenFiles
from purser.llm.tokens import Vocabulary
from purser.session import session_builder
from purser.sources.files import require_absent, require_present
from purser.sources.scratch import scratch_scope

Action = Callable[[DataFrame, argparse.Namespace], None]


def _learn_rules(docs: DataFrame, args: argparse.Namespace) -> None:
    spark = docs.sparkSession
    require_present(spark, args.labels)
    quality_filter = QualityFilter().fit(docs, spark.read.parquet(args.labels))
    quality_filter.save(spark, args.output)
    for rule in quality_filter.rules:
        print(f"{rule}: {rule.n_positive} junk, {rule.n_negative} good")


def _classify_quality(docs: DataFrame, args: argparse.Namespace) -> None:
    quality_filter = (
        QualityFilter.load(docs.sparkSession, args.rules)
        if args.rules
        else QualityFilter()
    )
    quality_filter.judge(docs).write.parquet(args.output, partitionBy="kept")


def _dedup_lines(docs: DataFrame, args: argparse.Namespace) -> None:
    deduplicate_lines(docs, min_length=args.min_length).write.parquet(args.output)


def _dedup_lines_incremental(docs: DataFrame, args: argparse.Namespace) -> None:
    index = LineIndex(docs.sparkSession, args.index)
    drop_seen_lines(docs, index, args.batch, min_length=args.min_length).write.parquet(
        args.output
    )


def _drop_near_duplicates(docs: DataFrame, args: argparse.Namespace) -> None:
    drop_near_duplicates(docs, max_distance=args.max_distance).write.parquet(
        args.output
    )


def _redact(docs: DataFrame, args: argparse.Namespace) -> None:
    if args.model:
        model = SemiMarkovCRF.load(docs.sparkSession, args.model)
    else:
        model = SemiMarkovCRF.fit(synthetic_examples(docs))
    output_cols = {"text": redact(), "n_redacted": F.size("spans")}
    find_personal_data(docs, model).withColumns(output_cols).drop(
        "spans"
    ).write.parquet(args.output)


def _train_model(docs: DataFrame, args: argparse.Namespace) -> None:
    model = LanguageModel.train(docs, args.output, order=args.order)
    print(f"{model.n_training_tokens} tokens counted into {model.n_bytes} bytes")


def _score_perplexity(docs: DataFrame, args: argparse.Namespace) -> None:
    model = LanguageModel.load(docs.sparkSession, args.model)
    model.score(docs, max_mapped_bytes=args.max_mapped_bytes).write.parquet(args.output)


def _mix(docs: DataFrame, args: argparse.Namespace) -> None:
    sampler = SourceRings(docs, seed=args.seed)
    weights = dict(args.weights)
    sizes = sampler.sizes()
    if unknown_sources := weights.keys() - sizes.keys():
        raise ValueError(f"no document comes from {', '.join(sorted(unknown_sources))}")
    plan = plan_mix(sizes, weights, budget=args.words, max_epochs=args.max_epochs)
    sampler.documents(plan).write.parquet(args.output)


def _shard(docs: DataFrame, args: argparse.Namespace) -> None:
    Shards.write(docs, args.output, args.by, args.shards)


def _pack(docs: DataFrame, args: argparse.Namespace) -> None:
    vocabulary = Vocabulary.from_file(args.tokenizer, args.end_id)
    pack_documents(docs, vocabulary, capacity=args.capacity).write.parquet(args.output)


def _tokenize(docs: DataFrame, args: argparse.Namespace) -> None:
    TokenFiles.write(
        docs, args.output, Vocabulary.from_file(args.tokenizer, args.end_id)
    )


def _index(embeddings: DataFrame, args: argparse.Namespace) -> None:
    NeighbourIndex.build(embeddings, args.output)


def _search(queries: DataFrame, args: argparse.Namespace) -> None:
    index = NeighbourIndex.load(queries.sparkSession, args.index)
    index.search(queries, args.nearest).write.parquet(args.output)


def weight(text: str) -> tuple[str, Fraction]:
    """Parse ``SOURCE=WEIGHT`` into a ``(source, weight)`` tuple."""
    source, value = text.rsplit("=", 1)
    return source, Fraction(value)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="purser.llm", description="Prepare training data."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, action: Action, summary: str
    ) -> Callable[..., argparse.Action]:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.add_argument("input", help="Parquet file or folder")
        subparser.add_argument("output", help="a path that does not exist yet")
        subparser.set_defaults(action=action)
        return subparser.add_argument

    add_arg = add_command(
        "learn-rules", _learn_rules, "learn rules for junk, and save them as JSON"
    )
    add_arg(
        "--labels",
        required=True,
        help="Parquet table of doc_id and quality, 0 for junk",
    )

    add_arg = add_command(
        "judge",
        _classify_quality,
        "sort documents into the folders kept=true and kept=false",
    )
    add_arg(
        "--rules", help="output of learn-rules; without it only the fixed limits apply"
    )

    add_dedup_arg = add_command(
        "drop-lines", _dedup_lines, "drop the lines that a smaller doc_id holds"
    )
    add_incremental_arg = add_command(
        "drop-seen-lines",
        _dedup_lines_incremental,
        "also drop the lines of earlier batches",
    )
    add_incremental_arg(
        "--index", required=True, help="folder that remembers the lines of all batches"
    )
    add_incremental_arg(
        "--batch", type=int, required=True, help="this batch's number, counted from 0"
    )
    for add_arg in (add_dedup_arg, add_incremental_arg):
        add_arg("--min-length", type=int, default=10, help="shorter lines always stay")

    add_arg = add_command(
        "drop-copies",
        _drop_near_duplicates,
        "keep one document of each group of near copies",
    )
    add_arg(
        "--max-distance",
        type=int,
        default=3,
        help="bits in which near copies may differ",
    )

    add_arg = add_command(
        "redact", _redact, "replace personal data by tags such as [EMAIL]"
    )
    add_arg(
        "--model",
        help="a saved span model; without it one learns from invented entities",
    )

    add_arg = add_command("train-model", _train_model, "count an n-gram language model")
    add_arg("--order", type=int, default=3, help="words in the longest n-grams")

    add_arg = add_command(
        "perplexity", _score_perplexity, "score documents with a language model"
    )
    add_arg("--model", required=True, help="output of train-model")
    add_arg(
        "--max-mapped-bytes", type=int, default=MAX_MAPPED_BYTES, help="per executor"
    )

    add_arg = add_command(
        "mix", _mix, "repeat and thin out sources to meet their weights"
    )
    add_arg("--weights", type=weight, nargs="+", required=True, metavar="SOURCE=WEIGHT")
    add_arg("--words", type=int, help="size of the mix; by default that of the input")
    add_arg("--max-epochs", type=int, default=3, help="the most uses of one document")
    add_arg("--seed", type=int, default=0, help="another seed chooses other documents")

    add_arg = add_command(
        "shard", _shard, "write shards that readers can skip by several columns"
    )
    add_arg("--by", nargs="+", required=True, metavar="COLUMN")
    add_arg("--shards", type=int, required=True, help="how many")

    add_pack_arg = add_command("pack", _pack, "pack token ids into sequences")
    add_pack_arg(
        "--capacity", type=int, default=2048, help="the most tokens in a sequence"
    )
    add_tokenize_arg = add_command(
        "tokenize", _tokenize, "write token ids to seekable, compressed files"
    )
    for add_arg in (add_pack_arg, add_tokenize_arg):
        add_arg(
            "--tokenizer", required=True, help="JSON file of the library tokenizers"
        )
        add_arg("--end-id", type=int, required=True, help="the id that ends a document")

    add_command("index", _index, "index a table of vec_id and embedding")

    add_arg = add_command(
        "search", _search, "find the largest inner products for each input vector"
    )
    add_arg("--index", required=True, help="output of index")
    add_arg("--nearest", type=int, default=20, help="how many for each")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    spark = session_builder(f"purser.llm {args.command}").getOrCreate()
    try:
        require_present(spark, args.input)
        require_absent(spark, args.output)
        with scratch_scope():
            args.action(spark.read.parquet(args.input), args)
    except (FileExistsError, FileNotFoundError, ValueError) as exc:
        raise SystemExit(f"purser.llm: {exc}") from None
