"""Tests that the scratch directory is on shared storage."""

from types import SimpleNamespace

import pytest

from tariffloom.sources.workspace import (
    SHARED_FOLDER_SETTING,
    materialize,
    get_shared_folder,
)


def mock_cluster_session(master: str, conf: dict) -> SimpleNamespace:
    sc = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(sparkContext=sc, conf=conf)


def test_uses_shared_folder_from_cluster_config():
    session = mock_cluster_session("yarn", {SHARED_FOLDER_SETTING: "hdfs:///scratch"})
    assert get_shared_folder(session) == "hdfs:///scratch"


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_does_not_fall_back_to_local_folder(master):
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        get_shared_folder(mock_cluster_session(master, {}))


def test_materialized_rows_are_read_from_shared_folder(spark):
    materialized_df = materialize(spark.range(5), "numbers")
    shared_dir = get_shared_folder(spark).split(":")[-1]
    assert materialized_df.count() == 5
    assert {shared_dir in file for file in materialized_df.inputFiles()} == {True}
