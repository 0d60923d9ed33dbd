"""Session helpers: shared folders and local paths."""

from __future__ import annotations

import os

from junta.session import checkpoint_dir, list_names, local_path, path_exists, work_dir


def test_local_path_drops_the_file_scheme():
    assert local_path("file:/tmp/x") == "/tmp/x"
    assert local_path("file:///tmp/x") == "/tmp/x"
    assert local_path("/tmp/x") == "/tmp/x"
    assert local_path("hdfs://nn/x") == "hdfs://nn/x"


def test_work_dirs_are_new_folders_under_the_checkpoint_folder(spark):
    base = checkpoint_dir(spark)
    a, b = work_dir(spark, "job"), work_dir(spark, "job")
    assert a != b and a.startswith(base) and b.startswith(base)


def test_listing_and_existence(spark, scratch):
    os.makedirs(os.path.join(scratch, "x", "y"))
    assert path_exists(spark, os.path.join(scratch, "x"))
    assert not path_exists(spark, os.path.join(scratch, "nope"))
    assert list_names(spark, os.path.join(scratch, "x")) == ["y"]
    assert list_names(spark, os.path.join(scratch, "nope")) == []
