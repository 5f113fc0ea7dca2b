"""End-to-end CLI tests for the classify job, using the full grid search and two CSV layouts."""

import csv
from collections import defaultdict
from pathlib import Path
from statistics import fmean

import pytest

from purser.catalog import sql_definitions
from purser.cli import main
from purser.plans.classify import classify_end_to_end, read_report
from tests.support import (
    assert_matches_sql,
    load_rows,
    run_sql,
    write_csv_files,
    write_tables,
)


def records(data_dir: str, job: str) -> list[dict]:
    columns, rows = run_sql(data_dir, sql_definitions()[job])
    return [dict(zip(columns, row)) for row in rows]


@pytest.fixture(scope="module")
def out_dir(spark, data_dir, tmp_path_factory) -> str:
    root = tmp_path_factory.mktemp("classify")
    lines = load_rows(data_dir, "manifest_lines")
    for line in lines:
        if line["file_id"] % 2 and line["line_text"].strip():
            line["line_text"] = f"Remark,{line['line_text']}"
    csv_dirs = write_csv_files(root, lines)
    main(["classify", "--csv", *csv_dirs, "--out-dir", f"{root}/out"])
    return f"{root}/out"


@pytest.fixture(scope="module")
def typed_dir(data_dir, tmp_path_factory) -> str:
    """Return a data directory with both passenger tables built from DuckDB-parsed manifests."""
    tables = defaultdict(list)
    for row in records(data_dir, "ingest_manifests"):
        tables[f"passengers_{row['dataset']}"].append(row)
    return write_tables(tmp_path_factory.mktemp("typed"), tables)


@pytest.fixture(scope="module")
def predictions(out_dir) -> list[tuple[int, str]]:
    (file,) = Path(out_dir, "predictions").glob("*.csv")
    header, *rows = csv.reader(file.read_text().splitlines())
    assert header == ["PassengerId", "Survived"]
    return [(int(passenger_id), label) for passenger_id, label in rows]


def test_every_encodable_unlabelled_row_gets_a_prediction(predictions, typed_dir):
    encodable = records(typed_dir, "build_feature_matrix")
    expected = [
        row["passenger_id"] for row in encodable if row["dataset"] == "unlabelled"
    ]
    assert sorted(passenger_id for passenger_id, _ in predictions) == sorted(expected)
    assert {label for _, label in predictions} == {"0", "1"}


@pytest.mark.parametrize("sex, pclass, label", [("female", 1, "1"), ("male", 3, "0")])
def test_predicts_majority_label_for_strongly_predictive_groups(
    predictions, typed_dir, sex, pclass, label
):
    passengers = load_rows(typed_dir, "passengers_unlabelled")
    group_ids = {
        p["passenger_id"]
        for p in passengers
        if (p["sex"], p["pclass"]) == (sex, pclass)
    }
    assert (
        fmean(
            predicted == label
            for passenger_id, predicted in predictions
            if passenger_id in group_ids
        )
        > 0.8
    )


def test_every_row_is_used_or_quarantined(
    spark, out_dir, predictions, data_dir, typed_dir
):
    def count_output_rows(subdir: str) -> int:
        return spark.read.parquet(f"{out_dir}/{subdir}").count()

    n_labelled = sum(
        row.n_rows for row in read_report(spark, out_dir, "quality").collect()
    )
    for dataset, n_used in [("labelled", n_labelled), ("unlabelled", len(predictions))]:
        n_loaded = len(load_rows(typed_dir, f"passengers_{dataset}"))
        assert n_used + count_output_rows(f"unusable/{dataset}") == n_loaded
    assert count_output_rows("manifests/outcome=rejected") == len(
        records(data_dir, "csv_rejected_lines")
    )


def test_fare_profile_is_reported_before_imputation(spark, out_dir, typed_dir):
    report_df = read_report(spark, out_dir, "fare_profile")
    assert_matches_sql(report_df, typed_dir, sql_definitions()["fare_profile"])


def test_reports_best_model_parameters_and_metrics(spark, out_dir):
    search_results = read_report(spark, out_dir, "search").collect()
    (best,) = (row for row in search_results if row.is_best)
    assert len({row[:3] for row in search_results}) == 18
    assert best.mean_area == max(row.mean_area for row in search_results)

    parameters = dict(read_report(spark, out_dir, "parameters").collect())
    assert [parameters[n] for n in ("maxBins", "maxDepth", "impurity")] == list(
        map(str, best[:3])
    )
    metrics = {
        row.subset: row for row in read_report(spark, out_dir, "quality").collect()
    }
    assert metrics["train"].n_rows == best.n_rows
    assert (
        metrics["holdout"].area
        > metrics["holdout"].n_positive / metrics["holdout"].n_rows + 0.2
    )


def test_fails_fast_when_output_directory_exists(spark, data_dir, tmp_path):
    with pytest.raises(FileExistsError):
        classify_end_to_end(spark, data_dir, str(tmp_path))
    assert list(tmp_path.iterdir()) == []
