import re
from pathlib import Path

import pytest

from purser.catalog import jobs, sql_definitions
from purser.cli import main
from purser.passengers.tables import read_all_passengers
from purser.streaming.loading import read_streamed_manifests
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    load_rows,
    run_sql,
    write_csv_files,
)


def test_jobs_lists_every_job_with_description(capsys):
    main(["jobs"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == jobs().keys()
    assert all(description.endswith(".") for description in descriptions.values())


def test_readme_lists_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert jobs().keys() <= set(re.findall(r"`(\w+)`", readme))


@pytest.mark.parametrize(
    "name, options",
    [
        ("export_csv", ["--single-file"]),
        ("stream_daily_accuracy", ["--files-per-batch", "1"]),
    ],
)
def test_run_writes_job_output_and_result(spark, data_dir, tmp_path, name, options):
    output_args = [
        "--out-dir",
        str(tmp_path / "out"),
        "--result",
        str(tmp_path / "result"),
    ]
    main(["run", name, "--data-dir", data_dir, *output_args, *options])
    assert any((tmp_path / "out").iterdir())
    result_df = spark.read.parquet(str(tmp_path / "result"))
    assert_matches_sql(result_df, data_dir, sql_definitions()[name])


def test_load_creates_input_tables_from_csv_files(spark, data_dir, tmp_path):
    csv_dirs = write_csv_files(tmp_path, load_rows(data_dir, "manifest_lines"))
    target_dir = str(tmp_path / "data")
    main(["load", "--csv", *csv_dirs, "--data-dir", target_dir])

    _, accepted = run_sql(data_dir, sql_definitions()["ingest_manifests"])
    assert_same_rows(
        read_all_passengers(spark, target_dir), [row[2:] for row in accepted]
    )
    _, rejected = run_sql(data_dir, sql_definitions()["csv_rejected_lines"])
    rejected_df = jobs()["csv_rejected_lines"](spark, target_dir)
    assert_same_rows(rejected_df.drop("file_id"), [row[1:] for row in rejected])


def test_watch_ingests_each_new_csv_file_exactly_once(spark, data_dir, tmp_path):
    lines = load_rows(data_dir, "manifest_lines")
    out_dir = str(tmp_path / "out")
    for is_first_batch in (True, False):
        batch_lines = [
            line for line in lines if (line["file_id"] <= 2) == is_first_batch
        ]
        main(
            [
                "watch",
                "--csv",
                *write_csv_files(tmp_path, batch_lines),
                "--out-dir",
                out_dir,
            ]
        )
    _, accepted = run_sql(data_dir, sql_definitions()["ingest_manifests"])
    manifests = read_streamed_manifests(spark, out_dir)
    source_file_ids = {
        file_id: int(Path(path).stem)
        for file_id, path in manifests.file_paths().collect()
    }
    actual = [
        (source_file_ids[row.file_id], *row[1:])
        for row in manifests.accepted().collect()
    ]
    assert_same_rows(actual, accepted)


def test_run_rejects_unsupported_job_option():
    with pytest.raises(SystemExit, match="fare_profile takes no out_dir"):
        main(["run", "fare_profile", "--data-dir", "unused", "--out-dir", "unused"])


@pytest.mark.parametrize(
    "command",
    [
        ["run", "stream_daily_accuracy"],
        ["score", "--model-dir", "missing", "--out-dir", "unused"],
    ],
)
def test_missing_input_fails_instead_of_returning_empty_result(
    spark, tmp_path, command
):
    with pytest.raises(SystemExit, match="does not exist"):
        main([*command, "--data-dir", str(tmp_path)])


def test_sql_prints_query_result(spark, data_dir, capsys):
    statement = "SELECT DISTINCT salutation FROM labelled_features WHERE mstr = 1"
    main(["sql", statement, "--data-dir", data_dir])
    assert "Master" in capsys.readouterr().out
