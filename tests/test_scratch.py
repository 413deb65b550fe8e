"""Tests for scratch storage of intermediate results."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlsplit

import pytest

from offblock.scratch import materialize, materialize_steps, get_shared_folder


def session(master: str, conf: dict[str, str]) -> SimpleNamespace:
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=spark_context)


def test_uses_configured_checkpoint_dir():
    assert (
        get_shared_folder(session("yarn", {"spark.checkpoint.dir": "hdfs:/ck/"}))
        == "hdfs:/ck"
    )


def test_only_local_session_falls_back_to_temp_dir():
    assert Path(get_shared_folder(session("local[2]", {}))).is_dir()
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(session("yarn", {}))


def test_materialized_dataframe_is_read_from_shared_folder(spark):
    files = materialize(spark.range(3), "numbers").inputFiles()
    assert files
    assert all(get_shared_folder(spark).removeprefix("file:") in path for path in files)


def test_materialize_steps_deletes_only_its_intermediate_files(spark):
    existing_df = materialize(spark.range(3), "earlier")
    files = []

    def run_steps():
        intermediate_df = materialize(existing_df.groupBy("id").count(), "between")
        files.extend(intermediate_df.inputFiles())
        return intermediate_df

    assert (
        materialize_steps(spark, "result", run_steps).count()
        == existing_df.count()
        == 3
    )
    assert files and not any(Path(urlsplit(path).path).exists() for path in files)
