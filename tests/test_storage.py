"""Tests for scratch storage and publishing staged output."""

from types import SimpleNamespace

import pytest

from listingloom.storage import (
    CHECKPOINT_SETTING,
    Folder,
    materialize,
    scratch_folder,
    staged,
)


def test_materialize_writes_to_session_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(5))
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert materialized_df.count() == 5
    assert all(
        checkpoint_dir.removeprefix("file:") in file
        for file in materialized_df.inputFiles()
    )


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        scratch_folder(cluster_session, "step")


def test_replaced_output_is_backed_up(spark, tmp_path):
    (tmp_path / "table").mkdir()
    (tmp_path / "table/earlier.txt").write_text("kept")
    with staged(Folder(spark, tmp_path / "table")) as staging_dir:
        (staging_dir / "newer").create()
        assert (tmp_path / "table/earlier.txt").exists()
    assert [entry.name for entry in (tmp_path / "table").iterdir()] == ["newer"]
    assert [file.read_text() for file in tmp_path.glob("_replaced/table-*/*")] == [
        "kept"
    ]
