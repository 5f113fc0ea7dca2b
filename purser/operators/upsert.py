"""Incremental batch upserts that keep the latest version of each record."""

from collections.abc import Callable, Collection, Iterator, Sequence
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from purser.operators.joins import choose_join_strategy
from purser.operators.partitions import get_shuffle_partitions
from purser.sources.buckets import bucket_id, read_buckets, write_buckets
from purser.sources.files import read_json, write_json
from purser.sources.ledger import CommitLog
from purser.sources.scratch import scratch_path
from purser.sources.tables import (
    ColumnTypes,
    to_ddl,
    read_parquet_dirs,
    write_parquet_table,
)

_SNAPSHOT = "snapshot"
_CHANGES = "changes"
_FOLDED = "folded"

# Periods this far apart share a batch, so outlier timestamps cannot create unlimited batches.
_PERIODS_PER_CYCLE = 520


def get_latest_records(df: DataFrame, key: str, version: Sequence[str]) -> DataFrame:
    """Return the row with the highest ``version`` columns for each key, treating null as oldest.

    Uses an aggregate rather than a window so that partial aggregation reduces a hot key to one row
    per task before the shuffle.
    """
    record = F.struct(*(name for name in df.columns if name != key))
    latest_df = df.groupBy(key).agg(
        F.max_by(record, F.struct(*version)).alias("_record")
    )
    return latest_df.select(key, "_record.*").select(*df.columns)


def iter_unmerged_batches(
    feed_df: DataFrame,
    id_col: str,
    timestamp_col: str,
    period: timedelta,
    merged: Collection[str],
    prepare: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> Iterator[tuple[str, DataFrame]]:
    """Split a feed into one named batch per time period and yield those not in ``merged``.

    Batch names include the row count and a checksum of the row IDs, so a period whose rows have
    changed since it was merged is treated as new. The feed is scanned twice regardless of the batch
    count: once for IDs and timestamps, then for the new rows, which go through one ``prepare`` call.
    """
    seconds = F.unix_seconds(timestamp_col)
    period_no = F.pmod(
        F.floor(seconds / int(period.total_seconds())), F.lit(_PERIODS_PER_CYCLE)
    )
    batch_name = F.format_string(
        "period%d-rows%d-%x",
        F.col("number"),
        F.count("*"),
        F.bit_xor(F.xxhash64(id_col)),
    )
    periods = feed_df.withColumn("number", period_no).groupBy("number")
    batches = periods.agg(
        batch_name.alias("name"), F.min(seconds).alias("first")
    ).collect()
    pending = sorted(
        (batch for batch in batches if batch.name not in merged),
        key=lambda batch: batch.first,
    )
    if not pending:
        return
    is_recent = F.col(timestamp_col) >= F.timestamp_seconds(F.lit(pending[0].first - 1))
    pending_df = prepare(
        feed_df.where(is_recent & period_no.isin([batch.number for batch in pending]))
    )
    path = scratch_path(feed_df.sparkSession, "batches")
    staged_df = write_parquet_table(
        pending_df.withColumn("period_no", period_no), path, partition_by=["period_no"]
    )
    for batch in pending:
        yield batch.name, staged_df.where(F.col("period_no") == batch.number)


class _Commit(NamedTuple):
    number: str
    kind: str
    batch: str
    folder: str


class UpsertTable:
    """A merge-on-read Parquet table with one row per key: a bucketed snapshot plus later changes.

    A merge writes only its own batch. Reads return the highest version of each key, so late and
    duplicate rows are safe. Changes are applied with a bucketed join, so the snapshot is never
    shuffled. Changes are compacted every ``compact_after`` merges, and the snapshot is rewritten
    only when they reach half its row count. Each write is a ``CommitLog`` commit, so a failure at
    any point leaves the last committed state readable.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: ColumnTypes,
        key: str,
        version: Sequence[str],
        compact_after: int = 8,
    ) -> None:
        """Open the table at ``path``. A new table gets one bucket per shuffle partition."""
        self._spark = spark
        self._ledger = CommitLog(spark, path)
        self._columns = columns
        self._stored_schema = to_ddl({**columns, "_bucket": "int"})
        self._key = key
        self._version = version
        self._compact_after = compact_after
        n_partitions = get_shuffle_partitions(spark)
        settings_folder = CommitLog(spark, f"{path}/settings").once(
            "buckets",
            lambda folder: write_json(spark, f"{folder}/n.json", n_partitions),
        )
        self._n_buckets = read_json(spark, f"{settings_folder}/n.json")

    def exists(self) -> bool:
        return bool(self._steps())

    def bucket(self) -> Column:
        """Return the bucket ID for each row's key."""
        return bucket_id(self._key, self._n_buckets)

    def merged_batches(self) -> set[str]:
        return {commit.batch for commit in self._steps() if commit.kind == _CHANGES}

    def superseded_folders(self) -> list[str]:
        """List folders that new readers no longer use, for a retention job to delete."""
        snapshot, changes = self._live_folders()
        return [
            commit.folder
            for commit in self._steps()
            if commit.folder not in (snapshot, *changes)
        ]

    def start(self, df: DataFrame) -> None:
        """Write the initial snapshot unless the table exists. Keys in ``df`` must be unique."""
        if not self.exists():
            self._write(_SNAPSHOT, "start", df)

    def merge(self, batch_name: str, df: DataFrame) -> None:
        """Upsert a batch, skipping it if one with the same name has already been merged."""
        if batch_name not in self.merged_batches():
            self._write(_CHANGES, batch_name, self._newest(df.select(*self._columns)))
        if len(self._live_folders()[1]) >= self._compact_after:
            self._compact()

    def read(self, buckets: Collection[int] | None = None) -> DataFrame:
        """Return the latest row for each key, optionally pruning the scan to ``buckets``."""
        snapshot_folder, change_folders = self._live_folders()
        bucket_filter = (
            F.lit(True) if buckets is None else F.col("_bucket").isin(list(buckets))
        )
        changes_df = self._changes(change_folders).where(bucket_filter).drop("_bucket")
        if snapshot_folder is None:
            return self._newest(changes_df)
        snapshot_df = (
            self._snapshot(snapshot_folder).where(bucket_filter).drop("_bucket")
        )
        if not change_folders:
            return snapshot_df
        keys_match = F.col(self._key) == F.col("_key")
        row_version = F.struct(*self._version)
        strategy = choose_join_strategy(changes_df.select(self._key, *self._version))
        change_versions = self._versions(changes_df).hint(strategy)
        unchanged_df = snapshot_df.join(
            change_versions,
            keys_match & (row_version <= F.col("_version")),
            "left_anti",
        )
        snapshot_versions = self._versions(
            snapshot_df.dropna("all", subset=list(self._version))
        ).hint("merge")
        upserts_df = self._newest(changes_df).join(
            snapshot_versions,
            keys_match & (row_version < F.col("_version")),
            "left_anti",
        )
        return unchanged_df.unionByName(upserts_df)

    def _versions(self, df: DataFrame) -> DataFrame:
        return df.select(self._key, F.struct(*self._version)).toDF("_key", "_version")

    def _compact(self) -> None:
        snapshot_folder, change_folders = self._live_folders()
        changes_df = self._changes(change_folders)
        if (
            snapshot_folder
            and 2 * changes_df.count() < self._snapshot(snapshot_folder).count()
        ):
            self._write(_FOLDED, "changes", self._newest(changes_df))
        else:
            self._write(
                _SNAPSHOT, "compacted", self.read(), shuffle=snapshot_folder is None
            )

    def _newest(self, df: DataFrame) -> DataFrame:
        return get_latest_records(df, self._key, self._version)

    def _steps(self) -> list[_Commit]:
        committed = self._ledger.finished()
        return [
            _Commit(*name.split("-", 2), folder) for name, folder in committed.items()
        ]

    def _live_folders(self) -> tuple[str | None, list[str]]:
        snapshot, changes = None, []
        for commit in self._steps():
            if commit.kind == _SNAPSHOT:
                snapshot, changes = commit.folder, []
            else:
                changes = (
                    [commit.folder]
                    if commit.kind == _FOLDED
                    else [*changes, commit.folder]
                )
        return snapshot, changes

    def _snapshot(self, folder: str) -> DataFrame:
        return read_buckets(
            self._spark, folder, self._stored_schema, self._key, self._n_buckets
        )

    def _changes(self, folders: Sequence[str]) -> DataFrame:
        return read_parquet_dirs(self._spark, folders, self._stored_schema)

    def _write(
        self, kind: str, batch_name: str, df: DataFrame, *, shuffle: bool = True
    ) -> None:
        output_df = df.select(*self._columns, self.bucket().alias("_bucket"))
        with self._ledger.attempt(
            f"{len(self._steps()):08d}-{kind}-{batch_name}"
        ) as folder:
            if kind == _SNAPSHOT:
                write_buckets(
                    output_df, folder, self._key, self._n_buckets, shuffle=shuffle
                )
            else:
                output_df.write.parquet(folder)
