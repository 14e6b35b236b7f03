import types
from pathlib import Path

import pytest

from pithead.storage import SharedPath, materialize, create_scratch_folder, staging


def local_path(uri):
    return Path(uri.removeprefix("file:")).resolve()


def test_materialize_writes_to_session_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(3), "numbers")
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    assert all(
        local_path(file).is_relative_to(checkpoint_dir)
        for file in materialized_df.inputFiles()
    )
    assert materialized_df.count() == 3


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = types.SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(
            types.SimpleNamespace(conf={}, sparkContext=context), "anything"
        )


def test_staged_files_are_deleted_on_context_exit(spark):
    with staging(spark) as stage:
        files = [local_path(file) for file in stage(spark.range(3)).inputFiles()]
        assert all(file.exists() for file in files)
    assert not any(file.exists() for file in files)


def test_externally_created_folders_are_not_removed(spark, tmp_path):
    SharedPath(spark, str(tmp_path)).remove_if_temporary()
    assert tmp_path.exists()
