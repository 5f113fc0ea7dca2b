"""Tests for the passenger training jobs, evaluated on held-out rows."""

import csv
import hashlib
import math
from dataclasses import astuple
from itertools import product
from statistics import fmean

import pytest

from purser.cli import main
from purser.learning import forest
from purser.passengers import rules
from purser.passengers.model import (
    PassengerModel,
    PassengerImputer,
    read_training_examples,
)
from purser.passengers.tables import RECORD_COLUMNS, read_passengers
from purser.plans import training
from purser.plans.updating import rescore_changed
from purser.sources.tables import to_ddl, create_literal_table
from purser.streaming.loading import stream_score_updates
from tests.support import assert_same_rows, load_rows, reference_pr_auc, write_tables


def hash_bucket(salt: str, row: dict, n_buckets: int) -> int:
    digest = hashlib.md5(f"{salt}:12345:{row['passenger_id']}".encode()).hexdigest()
    return int(digest[:8], 16) % n_buckets


def is_holdout(row: dict) -> bool:
    return hash_bucket("split", row, 100) >= 80


def positive_rate(rows) -> float:
    return fmean(row["survived"] for row in rows)


@pytest.fixture(scope="module")
def usable(data_dir) -> list[dict]:
    return [
        row
        for row in load_rows(data_dir, "passengers_labelled")
        if row["survived"] in (0, 1)
    ]


def write_flipped_labels(output_dir, rows: list[dict], predicate) -> str:
    flipped = [
        {**row, "survived": 1 - row["survived"]} if predicate(row) else row
        for row in rows
    ]
    return write_tables(output_dir, {"passengers_labelled": flipped[::-1]})


def assert_beats_sex_baseline(predictions, labelled_rows: list[dict]) -> None:
    is_female = {row["passenger_id"]: row["sex"] == "female" for row in labelled_rows}
    baseline_auc = reference_pr_auc(
        (is_female[row.passenger_id], row.survived) for row in predictions
    )
    assert (
        reference_pr_auc((row.probability, row.survived) for row in predictions)
        > baseline_auc
    )


def assert_within_group_bounds(
    predictions: list[tuple[dict, float]], labelled_rows: list[dict]
) -> None:
    """Assert that the mean score per sex and class is within 0.2 of the observed positive rate."""
    for group in product(("male", "female"), (1, 2, 3)):
        scores = [
            score
            for record, score in predictions
            if (record["sex"], record["pclass"]) == group
        ]
        observed_rate = positive_rate(
            row for row in labelled_rows if (row["sex"], row["pclass"]) == group
        )
        assert len(scores) >= 20 and fmean(scores) == pytest.approx(
            observed_rate, abs=0.2
        )


def test_imputer_replaces_missing_and_invalid_values(spark):
    def make_df(*records):
        return create_literal_table(spark, records, to_ddl(RECORD_COLUMNS))

    # Synthetic passenger records.
    imputer = PassengerImputer.fit(
        make_df(
            (3, "Orr, Master. Al", "male", 4, 2, 1, "1", 21, None, "Q"),
            (1, "Orr, Mr. Bo", "male", 40, 0, 0, "2", 70, None, "S"),
            (2, "Orr, Mrs. Cy", "female", 30, 1, 0, "3", 30, None, "S"),
            (2, "Orr, Master. Di", "male", -1, 2, 1, "4", -5, None, None),
        )
    )
    incomplete_df = make_df(
        (0, "Vale, Master. Ed", "M", 999, -1, 99, None, math.inf, None, "?"),
        (None,) * len(RECORD_COLUMNS),
    )
    columns = [
        "pclass",
        "sex",
        "age",
        "total_fam_size",
        "child",
        "fare",
        "fare_bucket",
        "embarked",
    ]
    expected = [
        (2, "male", 4.0, 4, 0, 21.0, 2, "S"),
        (2, "male", 30.0, 2, 0, 30.0, 3, "S"),
    ]
    assert_same_rows(imputer.apply(incomplete_df).select(*columns), expected)


def test_train_and_holdout_scores(spark, data_dir, usable):
    report = {
        row.subset: row
        for row in training.train_holdout_scores(spark, data_dir).collect()
    }
    for subset in ("train", "holdout"):
        subset_rows = [
            row for row in usable if is_holdout(row) == (subset == "holdout")
        ]
        assert report[subset][1:3] == (
            len(subset_rows),
            sum(row["survived"] for row in subset_rows),
        )
        assert positive_rate(subset_rows) + 0.25 <= report[subset].area <= 1
        assert 1 - positive_rate(subset_rows) + 0.05 <= report[subset].accuracy <= 1


def test_holdout_predictions_beat_baseline_without_label_leakage(
    spark, data_dir, usable, tmp_path
):
    predictions_df = training.forest_holdout_predictions(spark, data_dir)
    rows = predictions_df.collect()
    holdout = {
        (row["passenger_id"], row["survived"]) for row in usable if is_holdout(row)
    }
    assert_same_rows([row[:2] for row in rows], holdout)
    assert all(row.predicted == (row.probability > 0.5) for row in rows)
    assert_beats_sex_baseline(rows, usable)

    flipped_dir = write_flipped_labels(tmp_path, usable, is_holdout)
    flipped_predictions_df = training.forest_holdout_predictions(spark, flipped_dir)
    assert_same_rows(
        flipped_predictions_df.drop("survived"), predictions_df.drop("survived")
    )


def test_out_of_fold_models_train_only_on_other_folds(
    spark, data_dir, usable, tmp_path
):
    rows = training.out_of_fold_scores(spark, data_dir).collect()
    expected = {
        (row["passenger_id"], hash_bucket("fold", row, 10), row["survived"])
        for row in usable
    }
    assert_same_rows([row[:3] for row in rows], expected)
    assert_beats_sex_baseline(rows, usable)

    train_rows = [row for row in usable if hash_bucket("fold", row, 10) != 3]
    train_dir = write_tables(tmp_path, {"passengers_labelled": train_rows})
    model = PassengerModel.fit(read_training_examples(spark, train_dir))
    passengers_df = read_passengers(spark, data_dir, rules.LABELLED)
    scores = dict(model.score(passengers_df, ["passenger_id"]).collect())
    assert all(
        row.probability == scores[row.passenger_id] for row in rows if row.fold == 3
    )


def test_fits_one_forest_per_class_with_training_rows(spark, usable, tmp_path):
    input_rows = [row for row in usable if row["pclass"] != 2 or is_holdout(row)]
    input_dir = write_tables(tmp_path, {"passengers_labelled": input_rows})
    rows = training.forest_per_class(spark, input_dir).collect()
    holdout = [
        row for row in input_rows if is_holdout(row) and row["pclass"] in (1, 2, 3)
    ]
    expected = {
        (row["passenger_id"], row["pclass"], row["survived"]) for row in holdout
    }
    assert_same_rows([row[:3] for row in rows], expected)
    assert {row.probability for row in rows if row.pclass == 2} == {None}
    for pclass in (1, 3):
        neg_mean, pos_mean = (
            fmean(r.probability for r in rows if r[1:3] == (pclass, y)) for y in (0, 1)
        )
        assert pos_mean >= neg_mean + 0.05


def test_learning_curve(spark, data_dir, usable):
    rows = training.learning_curve(spark, data_dir).collect()
    holdout = list(filter(is_holdout, usable))
    assert [row.train_percent for row in rows] == [5, 10, 20, 40, 80]
    for row in rows:
        n_train = sum(
            hash_bucket("split", record, 100) < row.train_percent for record in usable
        )
        assert (row.n_train, row.n_holdout) == (n_train, len(holdout))
        assert row.train_area > row.holdout_area > positive_rate(holdout) + 0.2
    assert rows[-1].holdout_area > rows[0].holdout_area


def test_learning_curve_trains_on_all_reported_rows(spark, data_dir, monkeypatch):
    # Lower the default training row limit to simulate a table with millions of rows.
    capped_config = forest.ForestConfig(max_training_rows=50)
    monkeypatch.setattr(
        forest.ForestConfig.__init__, "__defaults__", astuple(capped_config)
    )
    monkeypatch.setattr(
        PassengerModel.fit.__func__, "__defaults__", (capped_config, None)
    )
    original_grow, train_counts = forest.grow, []

    def grow_spy(df, layout, config):
        train_counts.append(df.count())
        return original_grow(df, layout, config)

    monkeypatch.setattr(forest, "grow", grow_spy)
    rows = training.learning_curve(spark, data_dir, percents=(20, 80)).collect()
    assert sorted(train_counts) == [row.n_train for row in rows]
    assert min(train_counts) > capped_config.max_training_rows


def read_predictions(output_dir) -> list[tuple]:
    rows = []
    for part_file in output_dir.glob("*.csv"):
        header, *records = csv.reader(part_file.read_text().splitlines())
        assert header == ["PassengerId", "Survived"]
        rows += [(int(passenger_id), label) for passenger_id, label in records]
    return rows


def test_train_and_score_commands_require_only_their_input_table(
    spark, data_dir, usable, tmp_path
):
    unlabelled = load_rows(data_dir, "passengers_unlabelled")
    train_dir = write_tables(tmp_path / "learn", {"passengers_labelled": usable})
    score_dir = write_tables(tmp_path / "score", {"passengers_unlabelled": unlabelled})
    model_args = ["--model-dir", str(tmp_path / "model")]
    score_args = [
        "score",
        "--data-dir",
        score_dir,
        *model_args,
        "--out-dir",
        str(tmp_path / "out"),
    ]

    main(["train", "--data-dir", train_dir, *model_args])
    main(score_args)
    with pytest.raises(SystemExit, match="already exists"):
        main(score_args)
    main([*score_args, "--overwrite"])
    assert len(read_predictions(tmp_path / "out")) == len(unlabelled)


@pytest.mark.parametrize("job", [rescore_changed, stream_score_updates])
def test_update_scores_stay_within_group_bounds(spark, data_dir, usable, job):
    updates = {
        row["update_id"]: row for row in load_rows(data_dir, "passenger_updates")
    }
    rows = job(spark, data_dir).dropna().collect()
    assert_within_group_bounds(
        [(updates[row.update_id], row.probability) for row in rows], usable
    )
