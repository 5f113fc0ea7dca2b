"""Tests for quarantining invalid rows."""

import pytest
from pyspark.sql import functions as F

from purser.operators.checks import filter_invalid_rows, quarantine_invalid_rows
from tests.support import with_read_counter


@pytest.mark.parametrize("n_rows", [0, 1, 30])
def test_quarantine_scans_input_once_and_preserves_all_rows(spark, tmp_path, n_rows):
    size = F.when(F.col("id") % 5 != 4, F.col("id") % 3)
    df = spark.range(n_rows).select(
        "id", size.alias("size"), F.lit("wide").alias("remark")
    )
    checks = {
        "size": F.when(F.isnull("size"), "missing").when(F.col("size") > 1, "large")
    }
    instrumented_df, n_read = with_read_counter(df)

    valid_df = quarantine_invalid_rows(
        instrumented_df, checks, f"{tmp_path}/bad", ["id"]
    )

    assert sorted(valid_df.collect()) == [
        (n,) for n in range(n_rows) if n % 5 != 4 and n % 3 < 2
    ]
    quarantined_df = spark.read.parquet(f"{tmp_path}/bad")
    assert quarantined_df.columns == [*df.columns, "problems"]
    assert sorted(quarantined_df.collect()) == sorted(
        filter_invalid_rows(df, checks).collect()
    )
    assert n_read.value == n_rows
