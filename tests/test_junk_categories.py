"""Test that jobs never drop, merge or reject categories when junk values inflate cardinality."""

import pytest
from pyspark.sql import functions as F

from purser.catalog import jobs
from purser.learning.forest import ForestConfig
from purser.plans.classify import classify_end_to_end
from tests.support import assert_same_rows, write_tables

N_JUNK_CATEGORIES = 10_001


def make_passenger(
    passenger_id: int, sex: str, port: str, label: int | None = None
) -> dict:
    """Build a synthetic passenger record with no missing feature values."""
    defaults = {
        "pclass": 3,
        "name": "Orr, Mr. Al",
        "age": 30,
        "sibsp": 0,
        "parch": 0,
        "fare": 8,
    }
    return {
        "passenger_id": passenger_id,
        "survived": label,
        "sex": sex,
        "embarked": port,
        **defaults,
    }


def test_one_hot_encoding_keeps_categories_distinct(spark, tmp_path):
    labelled = [
        make_passenger(n, f"junk {n:05d}", "S") | {"fare": -1}
        for n in range(N_JUNK_CATEGORIES)
    ]
    sexes = ["junk 00000", "junk 09999", "junk 10000", "unseen"]
    unlabelled = [make_passenger(n, sex, "S") for n, sex in enumerate(sexes)]
    input_dir = write_tables(
        tmp_path, {"passengers_labelled": labelled, "passengers_unlabelled": unlabelled}
    )

    def get_one_hot_positions(job_name: str, vector_col: str, start: int, length: int):
        position = F.array_position(F.slice(vector_col, start, length), 1.0)
        return jobs()[job_name](spark, input_dir).select(
            "passenger_id", F.size(vector_col), position
        )

    expected = [
        (0, N_JUNK_CATEGORIES, 1),
        (1, N_JUNK_CATEGORIES, 10_000),
        (2, N_JUNK_CATEGORIES, N_JUNK_CATEGORIES),
        (3, N_JUNK_CATEGORIES, 0),
    ]
    assert_same_rows(
        get_one_hot_positions("one_hot_keep_unseen", "sex_vec", 1, N_JUNK_CATEGORIES),
        expected,
    )
    expected = [(0, 10_020, 1), (1, 10_020, 10_000), (2, 10_020, 0)]
    assert_same_rows(
        get_one_hot_positions(
            "build_feature_matrix", "features", 2, N_JUNK_CATEGORIES - 1
        ),
        expected,
    )
