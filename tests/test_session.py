"""Tests for the shared folder, workspaces, session settings and concurrent jobs."""

from contextlib import ExitStack
from pathlib import Path
from unittest.mock import Mock

import pytest

from rowferry.session import (
    session_settings,
    get_shared_folder,
    run_concurrently,
    workspace,
)


def session_without_shared_folder(master):
    session = Mock()
    session.conf.get.return_value = None
    session.sparkContext.getCheckpointDir.return_value = None
    session.sparkContext.master = master
    return session


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(session_without_shared_folder("yarn"))


def test_shared_folder_falls_back_to_temp_dir_in_local_mode(tmp_path, monkeypatch):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    session = session_without_shared_folder("local[2]")
    get_shared_folder(session)
    (folder,) = tmp_path.iterdir()
    session.sparkContext.setCheckpointDir.assert_called_once_with(str(folder))


def test_workspace_uses_shared_folder_and_cleans_up_only_its_own_files(spark):
    shared_folder = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(shared_folder.iterdir())
    with workspace(spark) as ws:
        materialized_df = ws.keep(spark.range(5))
        assert materialized_df.count() == 5
        assert all(
            path.startswith(shared_folder.as_uri())
            for path in materialized_df.inputFiles()
        )
    assert set(shared_folder.iterdir()) == paths_before


def test_settings_are_restored_when_last_overlapping_context_exits(spark):
    first, second = (
        session_settings(spark, {"some.setting": "changed"}) for _ in range(2)
    )
    with ExitStack() as stack:
        with first:
            stack.enter_context(second)
        assert spark.conf.get("some.setting") == "changed"
    assert spark.conf.get("some.setting", None) is None


def test_failed_job_does_not_cancel_other_jobs(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda n: results.append(6 // n), [0, 2, 3], at_once=1)
    assert results == [3, 2]
