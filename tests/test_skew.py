"""Test that skew-aware operators return exact results and spread hot keys across partitions."""

import math
import random
from collections import Counter, defaultdict
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from purser.catalog import sql_definitions
from purser.operators.encode import fit_vocabularies, add_category_indexes
from purser.operators.joins import preaggregate_hot_keys, choose_join_strategy, lookup
from purser.operators.ordering import with_row_index, running_totals
from purser.operators.quantiles import exact_medians, exact_quantiles
from purser.plans.evaluation import accuracy_by_slice
from purser.sources.scratch import stage
from purser.sources.tables import create_literal_table
from purser.streaming.runner import TriggerConfig, append_to_table
from tests.support import (
    LARGE_DATA_CONF,
    assert_matches_sql,
    assert_same_rows,
    physical_plan,
    session_settings,
    write_tables,
)


@pytest.fixture
def as_if_large(spark):
    with session_settings(spark, LARGE_DATA_CONF):
        yield


def max_task_fraction(df) -> float:
    partition_sizes = Counter(
        row.task for row in df.withColumn("task", F.spark_partition_id()).collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


@pytest.mark.parametrize("hot_key", [7, None])
def test_lookup_spreads_duplicate_hot_key_rows_across_partitions(
    spark, as_if_large, hot_key
):
    join_key = F.when(F.col("id") % 10 > 0, hot_key).otherwise(F.col("id")).alias("key")
    df = spark.range(20_000, numPartitions=16).select(join_key)
    values = {key: str(key) for key in [None, 7, *range(0, 10_000, 10)]}
    joined_df = lookup(
        df,
        create_literal_table(spark, values.items(), "key bigint, value string"),
        "key",
    )
    assert_same_rows(
        joined_df, [(row.key, values.get(row.key)) for row in df.collect()]
    )
    assert "Broadcast" not in physical_plan(joined_df)
    assert max_task_fraction(joined_df) < 0.4


def test_hot_key_preaggregation_merges_duplicates_and_preserves_counts(
    spark, as_if_large
):
    key = (
        F.when(F.col("id") % 5 == 0, 7)
        .when(F.col("id") % 1000 > 1, F.col("id"))
        .alias("key")
    )
    df = spark.range(20_000, numPartitions=16).select(
        key, (F.col("id") % 2).alias("label")
    )
    aggregated_rows = preaggregate_hot_keys(df, "key", "n").collect()
    totals = Counter()
    for row in aggregated_rows:
        totals[row.key, row.label] += row.n
    assert totals == Counter(map(tuple, df.collect()))
    assert sum(row.key == 7 for row in aggregated_rows) == 2


@pytest.mark.parametrize("hot_ids", [[], [3], [3, -1], [None]])
@pytest.mark.parametrize("n_passengers", [0, 300])
def test_accuracy_by_slice_counts_each_score_once(
    spark, as_if_large, tmp_path, n_passengers, hot_ids
):
    rng = random.Random(3)
    sexes = ["male", "Male", "male ", "", None]
    classes = [0, 1, None]
    passengers = [
        {
            "passenger_id": i or None,
            "sex": rng.choice(sexes),
            "pclass": rng.choice(classes),
        }
        for i in range(n_passengers)
    ]
    scores = [
        {
            "passenger_id": passenger_id,
            "scorer": rng.choice(["a", "", None]),
            "score": rng.choice([-1.0, 0.5, 0.51, 7.0, math.nan, math.inf, None]),
            "survived": rng.choice([0, 0, 1, 1, 9, None]),
        }
        for passenger_id in [None, *range(400), *hot_ids * 200]
    ]
    tables = {
        "passengers_labelled": passengers + passengers[:50],
        "candidate_scores": scores * 2,
    }
    input_dir = write_tables(tmp_path, tables)
    sql = sql_definitions()["accuracy_by_slice"]
    assert_matches_sql(accuracy_by_slice(spark, input_dir), input_dir, sql)


def test_stream_indexing_detects_hot_category_from_vocabulary(
    spark, as_if_large, tmp_path
):
    sex = F.when(F.col("id") % 10 > 0, "male").otherwise("female").alias("sex")
    df = spark.range(8_000, numPartitions=16).select(sex)
    df.write.parquet(f"{tmp_path}/feed")
    stream_df = spark.readStream.schema(df.schema).parquet(f"{tmp_path}/feed")
    indexed_df = add_category_indexes(stream_df, fit_vocabularies(df, ["sex"]))
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "1m"}):
        tagged_df = indexed_df.withColumn("task", F.spark_partition_id())
        output_df = append_to_table(tagged_df, f"{tmp_path}/out", TriggerConfig())
    partition_sizes = Counter(
        row.task for row in output_df.where("sex = 'male' AND sex_index = 0").collect()
    )
    assert (
        partition_sizes.total() == 7_200
        and max(partition_sizes.values()) <= 0.5 * partition_sizes.total()
    )


def test_lookup_preserves_rows_excluded_from_matching(spark, as_if_large):
    df = create_literal_table(
        spark, [(1, True), (1, False), (1, None)], "key int, wanted boolean"
    )
    lookup_df = create_literal_table(spark, [(1, "one")], "key int, value string")
    joined_df = lookup(df, lookup_df, "key", needed=F.col("wanted"))
    assert_same_rows(joined_df, [(1, True, "one"), (1, False, None), (1, None, None)])


def test_table_with_large_uncompressed_size_is_not_broadcast(spark):
    lookup_df = stage(
        spark.range(2_000).withColumn("text", F.repeat(F.lit("x"), 10_000)), "wide"
    )
    assert choose_join_strategy(lookup_df.select("id")) == "broadcast"
    assert choose_join_strategy(lookup_df) == "shuffle_hash"
    assert "Broadcast" not in physical_plan(lookup(spark.range(10), lookup_df, "id"))


def test_lookup_uses_sort_merge_join_when_partitions_are_too_large_to_hash(spark):
    lookup_df = spark.range(10_000).withColumn("text", F.repeat(F.lit("x"), 10_000))
    with session_settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        joined_df = lookup(spark.range(-1, 2), lookup_df, "id").select(
            "id", F.length("text")
        )
        assert "SortMergeJoin" in physical_plan(joined_df)
        assert_same_rows(joined_df, [(-1, None), (0, 10_000), (1, 10_000)])


@pytest.mark.parametrize("n_rows", [0, 1, 5_000])
def test_row_index_follows_sort_order_across_partitions(spark, as_if_large, n_rows):
    df = spark.range(n_rows, numPartitions=5).withColumn("band", F.col("id") % 3)
    expected = sorted(range(n_rows), key=lambda n: (-(n % 3), n))
    indexed_df = with_row_index(df, [F.desc("band"), "id"], "position")
    assert_same_rows(indexed_df.select("position", "id"), enumerate(expected))


@pytest.mark.parametrize("descending", [False, True])
def test_running_totals_match_reference_and_split_skewed_group(
    spark, as_if_large, descending
):
    rng = random.Random(1)
    # The skewed group's values are too close together for fixed-width buckets to separate them.
    rows = [("hot", 0.5 + n * 1e-13, rng.randrange(5)) for n in range(5_000)]
    rows += [
        (rng.choice(["a", "", None]), rng.gauss(0, 9), rng.randrange(5))
        for _ in range(300)
    ]
    rows += [("a", math.inf, 1), ("a", -math.inf, 2)]
    df = create_literal_table(spark, rows, "name string, x double, n bigint")

    cumulative = Counter()
    totals = Counter()
    expected = []
    for name, _, n in rows:
        totals[name] += n
    for name, x, n in sorted(rows, key=lambda row: row[1], reverse=descending):
        cumulative[name] += n
        expected.append((name, x, n, cumulative[name], totals[name]))

    result_df = running_totals(df, ["name"], "x", ["n"], descending=descending)
    assert_same_rows(result_df, expected)
    assert max_task_fraction(result_df) < 0.4


def test_exact_quantiles_match_sorted_reference(spark, as_if_large):
    rng = random.Random(2)
    rows = [
        (rng.choice([0, 0, rng.randrange(60)]), rng.randrange(90) / 4)
        for _ in range(1_000)
    ]
    probabilities = [Fraction(1, 7), Fraction(1, 2), Fraction(7, 25), Fraction(1)]
    groups = defaultdict(list)
    for key, value in sorted(rows):
        groups[key].append(value)
    expected = [
        (key, i, values[math.ceil(probability * len(values)) - 1])
        for key, values in groups.items()
        for i, probability in enumerate(probabilities)
    ]
    df = create_literal_table(
        spark, [*rows, (0, math.nan), (99, None)], "key int, x double"
    )
    assert_same_rows(exact_quantiles(df, ["key"], "x", probabilities), expected)


def test_exact_medians_returns_lower_median_for_even_count(spark):
    assert exact_medians(spark.range(1, 5), [], "id").collect() == [(2,)]
