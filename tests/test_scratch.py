import os
import subprocess
import sys
from pathlib import Path
from unittest.mock import Mock

import pytest
from purser.sources.scratch import scratch_path, stage


def test_scratch_tables_use_unique_paths_under_checkpoint_dir(spark):
    checkpoint_uri = Path(spark.conf.get("spark.checkpoint.dir")).as_uri()
    first_df, second_df = (stage(spark.range(3), "same name") for _ in range(2))
    assert all(
        file_uri.startswith(checkpoint_uri) for file_uri in first_df.inputFiles()
    )
    assert set(first_df.inputFiles()).isdisjoint(second_df.inputFiles())


LOCAL_APP_SCRIPT = """
from purser.session import session_builder
from purser.sources.scratch import stage

spark = session_builder("local").master("local[1]").config("spark.ui.enabled", False).getOrCreate()
print(stage(spark.range(3), "numbers").inputFiles()[0], spark.sparkContext.getCheckpointDir())
"""


def test_local_mode_without_checkpoint_dir_cleans_up_temp_files(tmp_path):
    stdout = subprocess.check_output(
        [sys.executable, "-c", LOCAL_APP_SCRIPT],
        cwd=Path(__file__).parents[1],
        env=os.environ | {"TMPDIR": str(tmp_path), "SPARK_CONF_DIR": str(tmp_path)},
        text=True,
        timeout=300,
    )
    file_uri, checkpoint_dir = stdout.split()[-2:]
    assert file_uri.startswith(tmp_path.as_uri()) and checkpoint_dir == "None"
    assert list(tmp_path.glob("purser-*")) == []


def test_scratch_path_raises_on_cluster_without_checkpoint_dir():
    cluster_session = Mock()
    cluster_session.conf.get.return_value = None
    cluster_session.sparkContext.getCheckpointDir.return_value = None
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_path(cluster_session, "anything")
