import csv
import gzip
import math
from itertools import product

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from purser.cli import main
from purser.operators.csv_lines import parse_lines
from purser.passengers.tables import read_all_passengers
from purser.plans.ingest import csv_rejected_lines, export_csv, ingest_manifests
from purser.sources.tables import create_literal_table
from tests.support import assert_same_rows

SPECIAL_CHARACTERS = [
    '"',
    ",",
    "\\",
    "\r",
    "\n",
    "\t",
    " ",
    "#",
    "\0",
    "\ufeff",
    "\uffff",
    "é",
]
SPECIAL_TEXTS = [
    "".join(chars)
    for n in (1, 2, 3, 4)
    for chars in product(SPECIAL_CHARACTERS, repeat=n)
]


@pytest.mark.parametrize(
    "name", ["notes.txt", "list.csv", "part-0.parquet", ".profile", "_mine"]
)
def test_export_refuses_to_overwrite_non_export_files(spark, data_dir, tmp_path, name):
    (tmp_path / name).write_text("precious")
    for target in (tmp_path, tmp_path / name):
        with pytest.raises(FileExistsError, match=name):
            export_csv(spark, data_dir, str(target), overwrite=True)
    assert [file.read_text() for file in tmp_path.iterdir()] == ["precious"]


def reference_parse_csv_line(line: str) -> list[str | None] | None:
    """Parse a CSV line into fields character by character. Return None if quoting is malformed."""
    fields, state = [""], "start"
    for character in line:
        if character == "," and state != "quoted":
            fields, state = [*fields, ""], "start"
        elif character == '"' and state in ("start", "quoted"):
            state = "quoted" if state == "start" else "closed"
        elif (character == '"') != (state == "closed"):
            return None
        else:
            fields[-1] += character
            state = "quoted" if state in ("quoted", "closed") else "plain"
    return None if state == "quoted" else [field or None for field in fields]


def test_parse_lines_matches_strict_reference_on_special_characters(spark):
    templates = ["1,{}", "1,{},x", "1,x,{}", '1,"{}",x', '1,x,"{}"']
    texts = [template.format(text) for template in templates for text in SPECIAL_TEXTS]
    expected = []
    for line_no, text in enumerate(texts, 2):
        fields = reference_parse_csv_line(text.removesuffix("\r")) or []
        parse_result = (
            (*fields[1:], None) if len(fields) == 3 else (None, None, "shape")
        )
        expected.append((line_no, text, *parse_result))

    lines_df = create_literal_table(
        spark, enumerate(texts, 2), "line_no bigint, line_text string"
    )
    schema = {"id": "int", "a": "string", "b": "string"}
    parsed_df = parse_lines(lines_df, schema, "id", F.lit([0, 1, 2]), F.lit(3))
    assert_same_rows(
        parsed_df.select("line_no", "line_text", "a", "b", "reason"), expected
    )


def test_export_replaces_existing_directory_only_with_overwrite(
    spark, data_dir, tmp_path
):
    out_dir = tmp_path / "export"
    n_rows = export_csv(spark, data_dir, str(out_dir)).count()
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        export_csv(spark, data_dir, str(out_dir))
    reexported_df = export_csv(
        spark, data_dir, str(out_dir), single_file=True, overwrite=True
    )
    assert reexported_df.count() == n_rows
    assert len(list(out_dir.glob("*.csv"))) == 1


def test_load_maps_columns_by_header_name(spark, tmp_path):
    labelled_csv = tmp_path / "labelled.csv"
    unlabelled_csv = tmp_path / "unlabelled.csv"
    header = '\ufeffparch,Note,"SURVIVED",sibsp,passenger_id'
    labelled_csv.write_text(
        f'{header}\r\n2,"a,b",1,3,7\r\n2,1,3,8\r\n', encoding="utf-8"
    )
    unlabelled_csv.write_text("Survived,SibSp,PassengerId\nnot known,4,9\n")
    main(
        [
            "load",
            "--csv",
            str(labelled_csv),
            str(unlabelled_csv),
            "--data-dir",
            f"{tmp_path}/data",
        ]
    )

    columns = ["dataset", "passenger_id", "survived", "sibsp", "parch", "name"]
    expected = [("labelled", 7, 1, 3, 2, None), ("unlabelled", 9, None, 4, None, None)]
    assert_same_rows(
        read_all_passengers(spark, f"{tmp_path}/data").select(columns), expected
    )
    assert_same_rows(
        ingest_manifests(spark, f"{tmp_path}/data").select(columns), expected
    )
    rejected_df = csv_rejected_lines(spark, f"{tmp_path}/data")
    assert_same_rows(rejected_df.drop("file_id"), [(3, "shape", "2,1,3,8\r")])
