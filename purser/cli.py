"""Command-line interface. Run ``python -m purser`` or pass ``__main__.py`` to ``spark-submit``."""

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from purser.catalog import jobs
from purser.passengers.manifests import as_manifest_lines, manifest_text
from purser.passengers.tables import read_table
from purser.plans.classify import REPORTS, classify_lines, read_report
from purser.plans.deriving import query_features
from purser.plans.encoding import encode_updates, fit_feature_pipeline
from purser.plans.ingest import load_csv_files, load_passenger_csv
from purser.plans.scoring import score_lines, score_passengers, train_model
from purser.session import session_builder
from purser.sources.csv import located_lines, number_lines
from purser.sources.files import require_absent, require_present
from purser.sources.tables import write_parquet_table
from purser.streaming.loading import watch_csv_folders
from purser.streaming.runner import TriggerConfig

_MAX_DISPLAY_ROWS = 40


def _get_spark_session(args: argparse.Namespace) -> SparkSession:
    return session_builder(f"purser {args.command}").getOrCreate()


def _output_result(df: DataFrame, path: str | None) -> None:
    (write_parquet_table(df, path) if path else df).show(_MAX_DISPLAY_ROWS, truncate=60)


def _classify(args: argparse.Namespace) -> None:
    spark = _get_spark_session(args)
    require_absent(spark, args.out_dir)
    if args.csv:
        lines = as_manifest_lines(manifest_text(spark.read, *args.csv))
    else:
        lines = read_table(spark, args.data_dir, "manifest_lines")
    classify_lines(
        lines, args.out_dir, trials_dir=args.trials_dir, single_file=not args.many_files
    )
    for name in REPORTS:
        print(name)
        read_report(spark, args.out_dir, name).show(_MAX_DISPLAY_ROWS, truncate=False)


def _load(args: argparse.Namespace) -> None:
    load_csv_files(_get_spark_session(args), *args.csv, args.data_dir)


def _load_table(args: argparse.Namespace) -> None:
    load_passenger_csv(_get_spark_session(args), args.csv, args.out_dir)


def _watch(args: argparse.Namespace) -> None:
    _output_result(
        watch_csv_folders(
            _get_spark_session(args), *args.csv, args.out_dir, TriggerConfig(args.every)
        ),
        None,
    )


def _train(args: argparse.Namespace) -> None:
    train_model(_get_spark_session(args), args.data_dir, args.model_dir)


def _score(args: argparse.Namespace) -> None:
    spark = _get_spark_session(args)
    score_passengers(
        spark, args.data_dir, args.model_dir, args.out_dir, overwrite=args.overwrite
    )


def _score_lists(args: argparse.Namespace) -> None:
    spark = _get_spark_session(args)
    if args.csv:
        require_present(spark, args.csv)
        lines = number_lines(located_lines(spark.read, args.csv))
    else:
        lines = read_table(spark, args.data_dir, "manifest_lines")
    _output_result(score_lines(lines, args.model_dir, args.out_dir), None)


def _fit_features(args: argparse.Namespace) -> None:
    fit_feature_pipeline(_get_spark_session(args), args.data_dir, args.pipeline_dir)


def _encode(args: argparse.Namespace) -> None:
    spark = _get_spark_session(args)
    require_absent(spark, args.out_dir)
    _output_result(
        encode_updates(spark, args.data_dir, args.pipeline_dir), args.out_dir
    )


def _sql(args: argparse.Namespace) -> None:
    _output_result(
        query_features(_get_spark_session(args), args.data_dir, args.statement),
        args.result,
    )


def _run(args: argparse.Namespace) -> None:
    job = jobs()[args.job]
    options = {}
    if args.out_dir:
        options["out_dir"] = args.out_dir
    if args.every or args.files_per_batch:
        options["pace"] = TriggerConfig(args.every, args.files_per_batch)
    options |= {
        name: True for name in ("single_file", "overwrite") if getattr(args, name)
    }
    unsupported = options.keys() - inspect.signature(job).parameters.keys()
    if unsupported:
        raise SystemExit(f"{args.job} takes no {' and no '.join(sorted(unsupported))}")

    spark = _get_spark_session(args)
    if args.result:
        require_absent(spark, args.result)
    _output_result(job(spark, args.data_dir, **options), args.result)


def _print_jobs(_: argparse.Namespace) -> None:
    for name, job in sorted(jobs().items()):
        print(f"{name:28}{inspect.getdoc(job).splitlines()[0]}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="purser", description="Passenger classification jobs."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(name: str, handler, summary: str) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(action=handler)
        return subparser

    csv_kwargs = {"nargs": 2, "metavar": ("LABELLED", "UNLABELLED")}

    classify = add_command(
        "classify", _classify, "go from raw CSV lists to a CSV of predicted labels"
    )
    source = classify.add_mutually_exclusive_group(required=True)
    source.add_argument("--csv", **csv_kwargs, help="CSV files or folders")
    source.add_argument("--data-dir", help="folder with the table manifest_lines")
    classify.add_argument("--out-dir", required=True, help="new folder for all output")
    classify.add_argument(
        "--trials-dir", help="folder from which a stopped search can resume"
    )
    classify.add_argument(
        "--many-files", action="store_true", help="write predictions in parallel"
    )

    load = add_command(
        "load", _load, "turn CSV lists into the tables that the other jobs read"
    )
    load.add_argument("--csv", **csv_kwargs, required=True, help="CSV files or folders")
    load.add_argument("--data-dir", required=True, help="folder for the new tables")

    load_table = add_command(
        "load-table", _load_table, "load CSV files of any layouts into one table"
    )
    load_table.add_argument("--csv", required=True, help="CSV file or folder")
    load_table.add_argument(
        "--out-dir", required=True, help="new folder for the Parquet table"
    )

    watch = add_command(
        "watch", _watch, "load the CSV lists that have arrived since the last time"
    )
    watch.add_argument(
        "--csv", **csv_kwargs, required=True, help="folders that CSV files arrive in"
    )
    watch.add_argument(
        "--out-dir", required=True, help="folder for the tables and the checkpoint"
    )
    watch.add_argument(
        "--every", help="keep running at this interval, such as '1 minute'"
    )

    train = add_command("train", _train, "train a model and save it")
    train.add_argument(
        "--data-dir", required=True, help="folder with passengers_labelled"
    )
    train.add_argument("--model-dir", required=True, help="new folder for the model")

    score = add_command("score", _score, "predict labels with a saved model")
    score.add_argument(
        "--data-dir", required=True, help="folder with passengers_unlabelled"
    )
    score.add_argument("--model-dir", required=True, help="folder of a saved model")
    score.add_argument("--out-dir", required=True, help="new folder for the CSV files")
    score.add_argument(
        "--overwrite", action="store_true", help="replace earlier predictions"
    )

    score_lists = add_command(
        "score-lists", _score_lists, "score raw CSV lists with a saved model"
    )
    source = score_lists.add_mutually_exclusive_group(required=True)
    source.add_argument("--csv", help="CSV file or folder")
    source.add_argument("--data-dir", help="folder with the table manifest_lines")
    score_lists.add_argument(
        "--model-dir", required=True, help="folder of a saved model"
    )
    score_lists.add_argument(
        "--out-dir", required=True, help="new folder for scores and rejected lines"
    )

    fit = add_command(
        "fit-features", _fit_features, "fit the feature pipeline and save it"
    )
    fit.add_argument(
        "--data-dir", required=True, help="folder with passengers_labelled"
    )
    fit.add_argument(
        "--pipeline-dir", required=True, help="new folder for the pipeline"
    )

    encode = add_command(
        "encode", _encode, "turn the feed into vectors with a saved feature pipeline"
    )
    encode.add_argument(
        "--data-dir", required=True, help="folder with passenger_updates"
    )
    encode.add_argument(
        "--pipeline-dir", required=True, help="folder of a saved pipeline"
    )
    encode.add_argument("--out-dir", required=True, help="new folder for the vectors")

    sql = add_command(
        "sql", _sql, "query the views labelled_features and unlabelled_features"
    )
    sql.add_argument("statement")
    sql.add_argument(
        "--data-dir", required=True, help="folder with both passenger tables"
    )
    sql.add_argument("--result", help="new folder for the whole result, as Parquet")

    run = add_command("run", _run, "run any job and show the start of its result")
    run.add_argument(
        "job", choices=sorted(jobs()), metavar="job", help="see the command 'jobs'"
    )
    run.add_argument("--data-dir", required=True, help="folder with the input tables")
    run.add_argument("--result", help="new folder for the whole result, as Parquet")
    run.add_argument(
        "--out-dir", help="folder for what the job stores, if it stores anything"
    )
    run.add_argument(
        "--every", help="streams: keep running at this interval, such as '1 minute'"
    )
    run.add_argument(
        "--files-per-batch", type=int, help="streams: the most files in one batch"
    )
    run.add_argument(
        "--single-file", action="store_true", help="export_csv: write one file"
    )
    run.add_argument(
        "--overwrite", action="store_true", help="export_csv: replace an earlier one"
    )

    add_command("jobs", _print_jobs, "list the jobs")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("purser").setLevel(logging.INFO)
    try:
        args.action(args)
    except (FileExistsError, FileNotFoundError) as exc:
        raise SystemExit(f"purser: {exc}") from None
