"""Tests that temporary data uses the shared checkpoint directory and writers only overwrite previous outputs."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from shelfrank.errors import ShelfrankError
from shelfrank.sources.csv_files import write_csv
from shelfrank.sources.stages import write_stage
from shelfrank.workspace import materialize, drop_materialized, shared_folder


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    df = materialize(spark.range(3), "numbers")
    assert sorted(row.id for row in df.collect()) == [0, 1, 2]
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path for path in df.inputFiles()
    )


def test_drop_materialized_deletes_only_temporary_tables(spark, tmp_path):
    dfs = [
        materialize(spark.range(3), "numbers"),
        write_stage(spark.range(3), str(tmp_path)),
    ]
    files = [Path(df.inputFiles()[0].removeprefix("file:")) for df in dfs]
    drop_materialized(*dfs)
    assert [file.exists() for file in files] == [False, True]


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    mock_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(ShelfrankError, match="spark.checkpoint.dir"):
        shared_folder(mock_spark)


@pytest.mark.parametrize("write", [write_stage, write_csv])
def test_directory_with_unrelated_files_is_not_overwritten(spark, tmp_path, write):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(ShelfrankError, match="notes.txt"):
        write(spark.range(1), str(tmp_path))
    assert (tmp_path / "notes.txt").read_text() == "keep me"
