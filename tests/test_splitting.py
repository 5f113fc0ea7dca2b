import math
from collections import defaultdict

import pytest

from purser.operators.split import assign_stratified_folds, split_by_group
from purser.plans.splitting import (
    random_split,
    stratified_folds,
    ticket_split,
    train_holdout_split,
)
from purser.sources.tables import create_literal_table
from tests.support import LARGE_DATA_CONF, assert_same_rows, load_rows, session_settings


def train_fraction(rows) -> float:
    return sum(row.subset == "train" for row in rows) / len(rows)


def test_random_split_preserves_all_rows_and_is_deterministic(spark, data_dir):
    input_rows = load_rows(data_dir, "passengers_labelled")
    rows = random_split(spark, data_dir).collect()
    assert_same_rows(
        [row[:2] for row in rows],
        [(r["passenger_id"], r["survived"]) for r in input_rows],
    )
    assert train_fraction(rows) == pytest.approx(0.8, abs=2 / math.sqrt(len(rows)))
    assert random_split(spark, data_dir).collect() == rows

    records_by_id = {record["passenger_id"]: record for record in input_rows}
    groups = defaultdict(list)
    for row in rows:
        for column in ("survived", "sex", "pclass"):
            groups[column, records_by_id[row.passenger_id][column]].append(row)
    for group_rows in groups.values():
        assert abs(train_fraction(group_rows) - 0.8) * len(
            group_rows
        ) <= 2 + 2 * math.sqrt(len(group_rows))


def test_stratified_folds_are_independent_of_partitioning_and_id_ranges(spark):
    df = spark.range(1_000).selectExpr("id", "int(id % 3 = 0) AS label")
    assignments = assign_stratified_folds(df, "id", "label").collect()
    assert len({(row.fold, row.id // 250) for row in assignments}) == 40
    with session_settings(spark, LARGE_DATA_CONF):
        assert_same_rows(
            assign_stratified_folds(df.repartition(7), "id", "label"), assignments
        )


@pytest.mark.parametrize(
    "sizes, n_alone, best_share",
    [
        ([330], 670, 0.8),
        ([750, 190], 60, 0.8),
        ([370, 300, 130, 110, 90], 0, 0.8),
        ([900], 100, 0.9),
        ([], 1_000, 0.8),
    ],
)
def test_group_split_reaches_closest_train_fraction_with_large_groups(
    spark, sizes, n_alone, best_share
):
    group_ids = [
        group_id for group_id, size in enumerate(sizes) for _ in range(size)
    ] + [None] * n_alone
    df = create_literal_table(spark, enumerate(group_ids), "id bigint, booking int")
    assert train_fraction(split_by_group(df, "id", "booking").collect()) == best_share
