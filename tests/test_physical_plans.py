"""Tests for physical plan properties that affect performance at scale but not results."""

import re

import pytest

from purser.catalog import jobs
from purser.passengers.tables import KEY, read_table
from tests.support import LARGE_DATA_CONF, physical_plan, session_settings

# HotSpot does not JIT-compile larger methods, making per-row processing several times slower.
JIT_METHOD_SIZE_LIMIT = 8_000


@pytest.fixture
def plan_of(spark, data_dir):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        yield lambda job_name: physical_plan(jobs()[job_name](spark, data_dir))


@pytest.mark.parametrize(
    "name",
    [
        "derive_features",
        "fill_constants",
        "bucketize_fares",
        "null_rows",
        "sql_other_titles",
    ],
)
def test_row_wise_jobs_scan_each_table_once_without_shuffles_or_python_udfs(
    plan_of, name
):
    plan = plan_of(name)
    assert plan.count("FileScan") == 2
    assert not re.search("Exchange|Python|Arrow", plan)


@pytest.mark.parametrize(
    "name", ["fill_group_median", "fill_port_by_class", "index_tickets"]
)
def test_small_lookup_tables_are_broadcast_without_shuffling_passengers(plan_of, name):
    plan = plan_of(name)
    assert "BroadcastHashJoin" in plan
    assert "hashpartitioning" not in plan


@pytest.mark.parametrize(
    "name", ["pr_curve", "area_under_roc", "stratified_folds", "feature_drift"]
)
def test_jobs_avoid_single_partition_exchanges_and_cross_joins(plan_of, name):
    assert not re.search("SinglePartition|Cartesian|NestedLoop", plan_of(name))


def test_scans_use_column_pruning_and_predicate_pushdown(plan_of):
    plan = plan_of("confusion_metrics")
    assert "ReadSchema: struct<scorer:string,score:double,survived:int>" in plan
    assert re.search(r"PushedFilters: .*In\(survived, \[0,1\]\)", plan)
    assert plan_of("missing_ages_by_title").count("struct<name:string,age:double>") == 2


def test_accuracy_by_slice_shuffles_each_input_once(spark, plan_of):
    with session_settings(spark, LARGE_DATA_CONF):
        plan = plan_of("accuracy_by_slice")
    assert plan.count(f"Exchange hashpartitioning({KEY}") == 2
    assert "Broadcast" not in plan


def test_preview_avoids_global_sort(plan_of):
    plan = plan_of("preview_rows")
    assert "TakeOrderedAndProject" in plan
    assert "Exchange" not in plan


def test_csv_rejected_lines_parses_each_line_once(plan_of):
    assert plan_of("csv_rejected_lines").count("regexp_extract_all") == 1


def max_generated_method_size(spark, df) -> int:
    code = spark._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "codegen")
    return max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", code)))
