"""A commit log for named steps whose output becomes visible only after it is fully written."""

import re
import uuid
from collections.abc import Callable, Collection, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession

from purser.sources.files import list_names, write_bytes

# Id prefix for a multi-step attempt, whose directory has one partition per step.
_COMBINED_PREFIX = "joint-"


class CommitLog:
    """Tracks committed steps in a directory so that an interrupted job can resume.

    Each attempt at a step writes to its own directory, then creates an empty commit marker in
    ``_finished``. Readers rely on the markers, so they never see partial output. Nothing is ever
    renamed, overwritten or deleted.

    The log supports one writer at a time. Markers are listed once, when the log is opened; reopen
    it to see later commits from another writer.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._path = path
        markers = list_names(spark, f"{path}/_finished")
        self._folders = {
            marker.rpartition(".")[0]: self._folder(marker) for marker in markers
        }

    def finished(self) -> dict[str, str]:
        """Return the output directory of each committed step, sorted by step name."""
        return dict(sorted(self._folders.items()))

    @contextmanager
    def attempt(self, step: str) -> Iterator[str]:
        """Yield a new output directory and commit the step if the block exits without an error."""
        if "/" in step:
            raise ValueError(f"a step name must be usable as a file name: {step}")
        marker = f"{step}.{uuid.uuid4().hex[:12]}"
        yield self._folder(marker)
        self._finish(marker)

    def write_together(
        self, steps: Collection[str], df: DataFrame, step_column: Column
    ) -> None:
        """Commit several steps with a single Parquet write, partitioned by ``step_column``.

        No directory is created for a step with no rows.
        """
        if invalid_steps := [
            step for step in steps if not re.fullmatch(r"[\w.-]+", step, re.ASCII)
        ]:
            raise ValueError(
                f"a step name must be usable as a partition name: {invalid_steps[0]}"
            )
        attempt_id = f"{_COMBINED_PREFIX}{uuid.uuid4().hex[:12]}"
        df.withColumn("of", step_column).write.partitionBy("of").parquet(
            f"{self._path}/{attempt_id}"
        )
        for step in steps:
            self._finish(f"{step}.{attempt_id}")

    def once(self, step: str, write: Callable[[str], object]) -> str:
        """Return the step's output directory, calling ``write`` first if it is not committed."""
        if step not in self._folders:
            with self.attempt(step) as out_dir:
                write(out_dir)
        return self._folders[step]

    def _folder(self, marker: str) -> str:
        step, _, attempt_id = marker.rpartition(".")
        relative_path = (
            f"{attempt_id}/of={step}"
            if attempt_id.startswith(_COMBINED_PREFIX)
            else marker
        )
        return f"{self._path}/{relative_path}"

    def _finish(self, marker: str) -> None:
        write_bytes(self._spark, f"{self._path}/_finished/{marker}", b"")
        self._folders[marker.rpartition(".")[0]] = self._folder(marker)
