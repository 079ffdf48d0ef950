"""The shared work folder comes from the session; each run gets a fresh folder under it."""

from __future__ import annotations

import os

from tableflow.session import new_work_dir, shared_root


def test_work_dirs_live_under_the_checkpoint_folder(spark):
    root = shared_root(spark)
    assert root == spark.conf.get("spark.checkpoint.dir").rstrip("/")
    a, b = new_work_dir(spark, "probe"), new_work_dir(spark, "probe")
    assert a != b and a.startswith(root) and b.startswith(root)
    assert os.path.isdir(a) and os.path.isdir(b)
