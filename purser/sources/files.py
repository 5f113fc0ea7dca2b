"""Helpers for directories and small config files on any Hadoop-compatible file system."""

import json
import uuid
from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing
from typing import Any

from pyspark.sql import SparkSession

_BYTE_ORDER_MARK = "\ufeff"
# Open files concurrently, since remote storage access is latency-bound.
_MAX_OPEN_FILES = 16


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the scheme, so it is unambiguous on every node."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def require_absent(spark: SparkSession, path: str) -> None:
    """Fail fast if an output path already exists, before any expensive work starts."""
    if exists(spark, path):
        raise FileExistsError(f"output path already exists: {path}")


def require_present(spark: SparkSession, path: str) -> None:
    if not exists(spark, path):
        raise FileNotFoundError(f"input path does not exist: {path}")


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Sorted names of a folder's entries; none if the folder does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, directory)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        entry.getPath().getName() for entry in file_system.listStatus(hadoop_path)
    )


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a small file and its parent directories. Fails if the file exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(file_system.create(hadoop_path, False)) as stream:
        stream.write(content)


def write_json(spark: SparkSession, path: str, value: Any) -> None:
    write_bytes(spark, path, json.dumps(value, indent=2).encode())


def read_json(spark: SparkSession, path: str) -> Any:
    require_present(spark, path)
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return json.loads(bytes(stream.readAllBytes()))


def read_first_lines(spark: SparkSession, paths: Sequence[str]) -> Iterator[str | None]:
    """Read only the first LF-delimited line of each file, yielding None for an empty file.

    As in Spark's readers, compressed files are decompressed and a byte order mark is stripped.
    """
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    hadoop = spark._jvm.org.apache.hadoop
    path_cls = hadoop.fs.Path
    text_cls = hadoop.io.Text
    reader_cls = hadoop.util.LineReader
    open_file = (
        spark._jvm.org.apache.spark.sql.execution.datasources.CodecStreams.createInputStream
    )

    def read_first_line(path: str) -> str | None:
        line = text_cls()
        with closing(open_file(hadoop_conf, path_cls(path))) as stream:
            n_bytes = reader_cls(stream, b"\n").readLine(line)
        text = line.toString()
        is_empty = text in ("", _BYTE_ORDER_MARK) and n_bytes == len(text.encode())
        return None if is_empty else text.removeprefix(_BYTE_ORDER_MARK)

    with ThreadPoolExecutor(_MAX_OPEN_FILES) as pool:
        yield from pool.map(read_first_line, paths)


class TemporaryFolder:
    """A new, uniquely named directory under ``parent`` that is deleted on application exit."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        self.path = f"{parent.rstrip('/')}/purser-{uuid.uuid4().hex}"
        self._file_system, self._location = _resolve_hadoop_path(spark, self.path)
        self._file_system.mkdirs(self._location)
        self._file_system.deleteOnExit(self._location)

    def remove(self) -> None:
        self._file_system.delete(self._location, True)
        self._file_system.cancelDeleteOnExit(self._location)
