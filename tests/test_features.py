import math
import re
from itertools import product

import pytest
from pyspark.sql import functions as F

from purser.functions.numeric import bucket
from purser.passengers import features, rules
from purser.plans.deriving import title_segments
from purser.sources.tables import create_literal_table, union_all
from tests.support import assert_same_rows

INPUT_SCHEMA = "name string, sex string, age double, sibsp int, parch int, fare double"

# Synthetic passengers with expected (surname, salutation, family size, fare bucket, active flags).
EDGE_CASES = [
    (("Ash-Vale, Mr. Al", "male", 30, 0, 0, 0), ("Vale", "Mr", 1, 0, "mr singleton")),
    (
        ("O'Fenn, Ms. Bo", "female", 40, 0, 1, 10),
        ("O'Fenn", "Ms", 2, 1, "miss small_fam"),
    ),
    (
        ("van Orr, the Countess. of (Cy)", "female", 33, 2, 1, 120),
        ("van Orr", "Countess", 4, 6, "nob small_fam mother"),
    ),
    (
        ("Brook, Mme. Di", "female", 16, 3, 1, 59.99),
        ("Brook", "Mme", 5, 4, "mrs large_fam child mother"),
    ),
    (
        ("Brook, Mrs. Eve", "female", 15, 0, 1, 60),
        ("Brook", "Mrs", 2, 5, "mrs small_fam child"),
    ),
    (
        ("Brook, Mrs. Eve", "female", math.nan, 0, 1, -1),
        ("Brook", "Mrs", 2, None, "mrs small_fam"),
    ),
    (
        ("Brook, Master. Fin", "male", None, 1, 1, 20),
        ("Brook", "Master", 3, 2, "mstr small_fam"),
    ),
    (
        ("Müller, Dr. Ed", "male", 18, 0, 0, None),
        ("ller", "Dr", 1, None, "doc singleton child"),
    ),
    (("Orr, Rev. Gil", "male", 18.5, 0, 0, 30), ("Orr", "Rev", 1, 3, "rev singleton")),
    (
        ("Orr, Capt. Hal", "male", 70, 0, 0, 119.99),
        ("Orr", "Capt", 1, 5, "mil singleton"),
    ),
    (("St.Brook, Mr. Ian", "male", None, 0, 0, 5), ("Brook", "St", 1, 0, "singleton")),
    (("Vale, MR. Jo", "male", 25, 0, 0, math.inf), ("Vale", "MR", 1, 6, "singleton")),
    (("no title here", "male", 50, None, 0, 40), ("", "", None, 4, "")),
    ((None, "female", 30, 0, 2, 9.99), (None, None, 3, 0, "small_fam mother")),
]


@pytest.fixture(scope="module")
def passengers(spark):
    df = create_literal_table(spark, [record for record, _ in EDGE_CASES], INPUT_SCHEMA)
    return df.withColumn("embarked", F.lit(None).cast("string"))


def test_derived_features_handle_edge_cases(passengers):
    extra_columns = {"surname": features.surname(), "bucket": features.fare_bucket()}
    flags = [*rules.TITLES_BY_FLAG, *rules.FAMILY_BANDS, "child", "mother"]
    rows = features.with_features(passengers).withColumns(extra_columns).collect()
    for row, (_, expected) in zip(rows, EDGE_CASES, strict=True):
        assert {row[name] for name in flags} <= {0, 1}
        active_flags = " ".join(name for name in flags if row[name])
        assert (
            row.surname,
            row.salutation,
            row.total_fam_size,
            row.bucket,
            active_flags,
        ) == expected


def test_name_parsing_matches_reference_regex_on_short_strings(spark):
    texts = ["".join(chars) for chars in product("a .,'-é", repeat=5)]
    names_df = create_literal_table(spark, zip(texts), "name string")

    def extract_first_match(pattern: str, text: str) -> str:
        match = re.search(pattern, text, re.ASCII)
        return match[1] if match else ""

    expected = [
        (
            text,
            extract_first_match(r"([\w ']+),", text),
            extract_first_match(r"(\w+)[.]", text),
        )
        for text in texts
    ]
    assert_same_rows(
        names_df.select("name", features.surname(), features.salutation()), expected
    )


def test_name_parsing_handles_million_character_prefix(spark):
    names_df = create_literal_table(
        spark, [("x" * 1_000_000 + "-Orr, Mr. Al",)], "name string"
    )
    assert names_df.select(features.surname(), features.salutation()).first() == (
        "Orr",
        "Mr",
    )


def test_imputed_age_does_not_set_child_flag(passengers):
    master_row = (
        features.prepare(passengers, rules.UNLABELLED).where("mstr = 1").first()
    )
    assert (master_row.age, master_row.child, master_row.embarked) == (7, 0, "C")


def test_constant_imputation_keeps_rows_with_null_name(passengers):
    assert features.prepare(passengers, rules.LABELLED).count() == len(EDGE_CASES)


def test_fill_age_matches_per_salutation_fillna(passengers):
    age_by_title = rules.AGE_FILLS[rules.LABELLED]
    titled_df = features.with_salutation(passengers).dropna(subset="name")
    title = F.col("salutation")
    segments = [
        titled_df.where(title == name).fillna({"age": age})
        for name, age in age_by_title.items()
    ]
    expected_df = union_all([*segments, titled_df.where(~title.isin(*age_by_title))])
    assert_same_rows(features.fill_age(titled_df, age_by_title), expected_df)


def test_bucket_supports_integers_and_negative_edges(spark):
    buckets_df = spark.range(-3, 3).select(bucket("id", [-2, 0, 2]))
    assert [row[0] for row in buckets_df.collect()] == [None, 0, 0, 1, 1, 2]
