"""Jobs that ingest passenger CSV files into typed tables and export them back to CSV."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from purser.operators.csv_lines import infer_columns
from purser.passengers.manifests import (
    CSV_NAMES,
    LoadedManifests,
    as_manifest_lines,
    manifest_text,
    parse_manifests,
)
from purser.passengers.rules import LABELLED, UNLABELLED
from purser.passengers.tables import (
    TABLE_SCHEMAS,
    read_passengers,
    read_table,
    table_path,
)
from purser.sources.csv import LINE_END, read_csv, read_csv_by_header, write_csv
from purser.sources.files import require_absent
from purser.sources.scratch import scratch_path
from purser.sources.tables import write_parquet_table


def load_csv_files(
    spark: SparkSession, labelled_path: str, unlabelled_path: str, data_dir: str
) -> None:
    """Create ``manifest_lines`` and both passenger tables in ``data_dir`` from CSV files.

    Rejected lines remain in ``manifest_lines`` and can be listed with ``csv_rejected_lines``.
    """
    table_names = {
        dataset: f"passengers_{dataset}" for dataset in (LABELLED, UNLABELLED)
    }
    for name in ("manifest_lines", *table_names.values()):
        require_absent(spark, table_path(data_dir, name))
    lines = as_manifest_lines(manifest_text(spark.read, labelled_path, unlabelled_path))
    stored_lines = write_parquet_table(lines, table_path(data_dir, "manifest_lines"))
    for dataset, name in table_names.items():
        parsed = parse_manifests(stored_lines.where(F.col("dataset") == dataset))
        accepted = parsed.where(F.col("outcome") == dataset).select(
            *TABLE_SCHEMAS[name]
        )
        accepted.write.parquet(table_path(data_dir, name))


def load_passenger_csv(spark: SparkSession, csv_path: str, out_dir: str) -> DataFrame:
    """Load CSV files into one new typed table, allowing reordered, extra or missing columns.

    Unlike ``load_csv_files``, this supports multiline values and fails on a malformed line.
    """
    require_absent(spark, out_dir)
    schema = TABLE_SCHEMAS["passengers_labelled"]
    return write_parquet_table(
        read_csv_by_header(spark, csv_path, schema, CSV_NAMES), out_dir
    )


def ingest_manifests(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load raw passenger manifests into typed tables and return the accepted rows.

    Writes one table per outcome to ``out_dir``: labelled, unlabelled, rejected (with the reason)
    and skipped.
    """
    lines = read_table(spark, data_dir, "manifest_lines")
    return LoadedManifests.write(
        lines, out_dir or scratch_path(spark, "manifests")
    ).accepted()


def csv_rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """List rejected raw lines with the rejection reason, so they can be corrected upstream."""
    parsed = parse_manifests(read_table(spark, data_dir, "manifest_lines"))
    rejected = parsed.where(F.col("reason").isNotNull())
    return rejected.select("file_id", "line_no", "reason", "line_text")


def csv_infer_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each raw file's column names and types from its header and all its lines."""
    return infer_columns(read_table(spark, data_dir, "manifest_lines"))


def export_csv(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    single_file: bool = False,
    overwrite: bool = False,
) -> DataFrame:
    """Export the unlabelled passengers to CSV and return the rows read back from the export."""
    out_dir = out_dir or scratch_path(spark, "export")
    passengers = read_passengers(spark, data_dir, UNLABELLED)
    write_csv(passengers, out_dir, single_file=single_file, overwrite=overwrite)
    return read_csv(
        spark, out_dir, passengers.schema, multi_line=True, line_end=LINE_END
    )


JOBS = (ingest_manifests, csv_rejected_lines, csv_infer_schema, export_csv)
