"""Python worker utilities: library distribution, size-limited batching and shared file access."""

import io
import os
import shutil
import uuid
from collections.abc import Iterator
from pathlib import Path
from urllib.parse import quote
from weakref import WeakSet
from zipfile import ZipFile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import SparkContext, SparkFiles
from pyspark.sql import SparkSession

import purser
from purser.sources.files import write_bytes
from purser.sources.scratch import application_scratch_path

# Processing a batch uses roughly 20 times its text size in memory.
TEXT_BYTES_PER_BATCH = 4 * 2**20

_contexts_with_library: WeakSet[SparkContext] = WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Distribute this library so Python workers can import it even where it is not installed."""
    package_dir = Path(purser.__file__).parent
    if spark.sparkContext in _contexts_with_library or not package_dir.is_dir():
        return
    archive = io.BytesIO()
    with ZipFile(archive, "w", strict_timestamps=False) as zip_file:
        for module in package_dir.rglob("*.py"):
            zip_file.write(module, module.relative_to(package_dir.parent))
    path = application_scratch_path(spark, f"purser-{uuid.uuid4().hex}.zip")
    write_bytes(spark, path, archive.getvalue())
    spark.sparkContext.addPyFile(path)
    _contexts_with_library.add(spark.sparkContext)


def offsets_of(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to offsets: the start of each run, followed by the end of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_list_array(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(offsets_of(lengths), values)


def positions_in_runs(lengths: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its run, given the run lengths."""
    offsets = offsets_of(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def slice_by_budget(costs: np.ndarray, budget: int) -> Iterator[slice]:
    """Yield consecutive slices that each cost at most ``budget`` or contain a single item."""
    cum_costs, start = offsets_of(costs), 0
    while start < len(costs):
        stop = max(
            start + 1,
            int(np.searchsorted(cum_costs, cum_costs[start] + budget, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def slice_text_batches(texts: pa.Array) -> Iterator[slice]:
    """Yield slices of about ``TEXT_BYTES_PER_BATCH`` bytes each, without splitting any text.

    Texts must not be null.
    """
    for chunk in slice_by_budget(
        pc.binary_length(texts).to_numpy(), TEXT_BYTES_PER_BATCH
    ):
        yield chunk
        # Arrow's pool would otherwise retain this memory, even while the worker is idle.
        pa.default_memory_pool().release_unused()


def _resolve_path(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a fully qualified Hadoop path to a file system and a location within it."""
    scheme, _, location = path.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + location.lstrip("/")
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(location, '/:@')}"
    )


def make_attempt_filename(stem: str, suffix: str) -> str:
    """Return a file name unique to this task attempt.

    Tasks return their file names and Spark keeps the result of only one attempt, so files written
    by lost or redundant speculative attempts are never read.
    """
    return f"{stem}-{uuid.uuid4().hex}{suffix}"


def create_file(path: str) -> pa.NativeFile:
    file_system, location = _resolve_path(path)
    file_system.create_dir(location.rpartition("/")[0])
    return file_system.open_output_stream(location, compression=None, buffer_size=2**20)


def open_file(path: str) -> pa.NativeFile:
    file_system, location = _resolve_path(path)
    return file_system.open_input_file(location)


def map_file(path: str) -> pa.Buffer:
    """Memory-map a file, which must be immutable and uniquely named.

    Locally mounted files are mapped in place. Remote files are downloaded once per executor into
    the ``SparkFiles`` root directory.
    """
    file_system, location = _resolve_path(path)
    if not isinstance(file_system, fs.LocalFileSystem):
        location = os.path.join(
            SparkFiles.getRootDirectory(), location.rpartition("/")[2]
        )
        if not os.path.exists(location):
            temp_path = make_attempt_filename(location, ".partial")
            with open_file(path) as source, open(temp_path, "wb") as destination:
                shutil.copyfileobj(source, destination, 2**22)
            os.replace(temp_path, location)
    with pa.memory_map(location) as mapped_file:
        return mapped_file.read_buffer()
