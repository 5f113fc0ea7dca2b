"""SparkSession setup for standalone jobs. The library also works with any other session."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Performance tuning only; none of these settings affects results.
_SPARK_CONF = {
    # Reduce planning overhead, since the jobs run many small queries alongside a few large ones.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # The JVM does not JIT-compile larger methods, making them far slower than skipping codegen.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}


def session_builder(app_name: str) -> SparkSession.Builder:
    """Return a builder that leaves the master, memory and partition counts to ``spark-submit``."""
    return SparkSession.builder.appName(app_name).config(map=_SPARK_CONF)


@contextmanager
def session_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply ``settings`` to queries started in the block, skipping keys that are already set."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
