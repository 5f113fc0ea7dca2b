"""Index of previously seen line hashes, stored as LSM-style sorted runs with tiered compaction.

A run stores ``line_hash, doc_id`` for the lines first seen in a range of consecutive batches. All
runs share the same bucketing and are sorted by hash, so a batch can be sort-merge joined to them
without shuffling any run. Each batch adds a run to level 0. Once a level has ``fanout`` runs, they
are compacted into one run at the next level, so the run count is logarithmic in the batch count.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from purser.operators.partitions import get_shuffle_partitions
from purser.sources.buckets import read_buckets, write_buckets
from purser.sources.files import read_json, write_json
from purser.sources.ledger import CommitLog
from purser.sources.tables import union_all

_RUN_SCHEMA = "line_hash binary, doc_id bigint"


class Run(NamedTuple):
    level: int
    first_batch: int
    last_batch: int

    @property
    def name(self) -> str:
        return f"{self.level}-{self.first_batch}-{self.last_batch}"


class LineIndex:
    """A single-writer line index, stored in a directory that is created on first use.

    A run becomes visible only once committed, so an interrupted job can retry its last batch.
    Compacted runs are not deleted, because DataFrames from earlier batches may still read them.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        *,
        fanout: int = 3,
        n_buckets: int | None = None,
    ) -> None:
        """``n_buckets`` defaults to the session's shuffle partitions and is fixed on first use."""
        if fanout < 2:
            raise ValueError("fanout must be at least 2")
        self._spark = spark
        self._fanout = fanout
        self._runs = CommitLog(spark, f"{path}/runs")
        initial_buckets = n_buckets or get_shuffle_partitions(spark)
        settings_dir = CommitLog(spark, path).once(
            "settings",
            lambda out_dir: write_json(
                spark, f"{out_dir}/n_buckets.json", initial_buckets
            ),
        )
        self._n_buckets = read_json(spark, f"{settings_dir}/n_buckets.json")

    def live_runs(self) -> list[Run]:
        """Return runs not superseded by compaction, oldest first. Hashes are unique across them."""
        runs = (Run(*map(int, name.split("-"))) for name in self._runs.finished())
        live: list[Run] = []
        for run in sorted(runs, key=lambda run: (run.first_batch, -run.level)):
            if not live or run.first_batch > live[-1].last_batch:
                live.append(run)
        return live

    @property
    def n_batches(self) -> int:
        return max((run.last_batch + 1 for run in self.live_runs()), default=0)

    def read(self, run: Run) -> DataFrame:
        run_dir = self._runs.finished()[run.name]
        return read_buckets(
            self._spark, run_dir, _RUN_SCHEMA, "line_hash", self._n_buckets
        )

    def _write(self, run: Run, df: DataFrame, *, shuffle: bool = True) -> None:
        with self._runs.attempt(run.name) as run_dir:
            write_buckets(df, run_dir, "line_hash", self._n_buckets, shuffle=shuffle)

    def _compact(self) -> None:
        level = 0
        while (
            len(runs := [run for run in self.live_runs() if run.level == level])
            >= self._fanout
        ):
            level += 1
            merged_run = Run(level, runs[0].first_batch, runs[-1].last_batch)
            self._write(merged_run, union_all(map(self.read, runs)))

    def unseen(self, lines: DataFrame) -> DataFrame:
        """Return each ``line_hash`` that is not yet indexed, with its minimum ``doc_id``.

        Aggregating before the join avoids skew: a very common line is reduced to one row per task.
        """
        new_lines = lines.groupBy("line_hash").agg(F.min("doc_id").alias("doc_id"))
        if runs := self.live_runs():
            new_lines = new_lines.repartition(self._n_buckets, "line_hash")
        for run in runs:
            new_lines = new_lines.join(
                self.read(run).hint("merge"), "line_hash", "left_anti"
            )
        return new_lines

    def add(self, batch_id: int, lines: DataFrame) -> DataFrame:
        """Store and return a batch's ``unseen`` lines. Batch ids must be consecutive from 0.

        Idempotent: adding a batch again leaves the index unchanged and returns the original result.
        """
        if not 0 <= batch_id <= self.n_batches:
            raise ValueError(f"the next batch is {self.n_batches}, not {batch_id}")
        run = Run(0, batch_id, batch_id)
        if batch_id == self.n_batches:
            self._compact()
            # After joining with existing runs, the output is already partitioned by bucket.
            self._write(run, self.unseen(lines), shuffle=batch_id == 0)
        return self.read(run)
