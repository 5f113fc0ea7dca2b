from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from purser.operators.upsert import UpsertTable, iter_unmerged_batches
from purser.plans.updating import rescore_changed, upsert_passengers
from purser.sources.ledger import CommitLog
from purser.sources.tables import to_ddl, create_literal_table
from tests.support import (
    LARGE_DATA_CONF,
    assert_same_rows,
    with_read_counter,
    physical_plan,
    session_settings,
)

COLUMNS = {"id": "int", "version": "int", "value": "string"}


@pytest.fixture
def rows(spark):
    return lambda *records: create_literal_table(spark, records, to_ddl(COLUMNS))


@pytest.fixture
def table(spark, tmp_path, rows) -> UpsertTable:
    table = UpsertTable(
        spark, str(tmp_path / "table"), COLUMNS, "id", ["version"], compact_after=3
    )
    table.start(rows((1, None, "original"), (2, None, "original")))
    return table


def test_read_returns_latest_version_before_and_after_compaction(table, rows):
    table.merge("a", rows((1, 5, None), (1, 4, "older"), (3, 1, "new")))
    table.merge("b", rows((1, 3, "late")))
    expected = [(1, 5, None), (2, None, "original"), (3, 1, "new")]
    assert_same_rows(table.read(), expected)
    assert table.superseded_folders() == []

    table.merge("a-again", rows((1, 5, None), (3, 1, "new")))
    assert len(table.superseded_folders()) == 4
    table.merge("c", rows((1, 2, "later still")))
    assert_same_rows(table.read(), expected)


def test_failed_merge_leaves_table_unchanged(table, rows):
    batch_df = rows((1, 1, "changed"))
    with pytest.raises(Exception, match="stopped"):
        table.merge(
            "a", batch_df.withColumn("value", F.raise_error("stopped").cast("string"))
        )
    assert_same_rows(table.read(), [(1, None, "original"), (2, None, "original")])
    table.merge("a", batch_df)
    assert_same_rows(table.read(), [(1, 1, "changed"), (2, None, "original")])


def test_small_batches_do_not_rewrite_or_shuffle_snapshot(spark, tmp_path, rows):
    table = UpsertTable(
        spark, str(tmp_path), COLUMNS, "id", ["version"], compact_after=2
    )
    table.start(rows(*((row_id, 5, "original") for row_id in range(100))))
    for row_id, version in enumerate([6, 4, 7, 8]):
        table.merge(f"batch{row_id}", rows((row_id, version, "changed")))
    assert (
        sum("snapshot" in step for step in CommitLog(spark, str(tmp_path)).finished())
        == 1
    )

    with session_settings(
        spark, LARGE_DATA_CONF | {"spark.sql.adaptive.enabled": "false"}
    ):
        current_df = table.read()
        assert sorted(
            row.id for row in current_df.collect() if row.value == "changed"
        ) == [0, 2, 3]
        assert current_df.count() == 100
        # A scan stays bucketed only if there is no shuffle between it and the downstream join.
        assert physical_plan(current_df).count("Bucketed: true") == 2
        assert "Bucketed: false" not in physical_plan(current_df)
    assert_same_rows(table.read([1, 3]), current_df.where(table.bucket().isin(1, 3)))


def test_feed_is_scanned_twice_regardless_of_batch_count(spark):
    daily_df = spark.range(-3, 9).withColumn(
        "at", F.timestamp_seconds(F.col("id") * 86_400 - 0.5)
    )
    feed_df, rows_read = with_read_counter(daily_df)
    batches = dict(
        iter_unmerged_batches(feed_df, "id", "at", timedelta(days=1), merged=())
    )
    assert [
        row.id for batch_df in batches.values() for row in sorted(batch_df.collect())
    ] == list(range(-3, 9))
    assert len(batches) > 10 and rows_read.value == 2 * 12
    *merged, last = batches
    assert list(
        dict(iter_unmerged_batches(feed_df, "id", "at", timedelta(days=1), merged))
    ) == [last]


def test_commit_log_ignores_output_of_interrupted_step(spark, tmp_path):
    commit_log = CommitLog(spark, str(tmp_path))
    with pytest.raises(InterruptedError), commit_log.attempt(
        "step"
    ) as uncommitted_path:
        Path(uncommitted_path).mkdir()
        raise InterruptedError
    assert commit_log.finished() == {}

    written_paths = []
    committed_paths = {commit_log.once("step", written_paths.append) for _ in range(2)}
    assert list(committed_paths) == written_paths != [uncommitted_path]
