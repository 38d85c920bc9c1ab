"""Work folders live under the session's shared checkpoint folder."""

from __future__ import annotations

from tripflow.session import checkpoint_root, work_dir


def test_work_dirs_are_unique_and_under_the_checkpoint_folder(spark):
    root = checkpoint_root(spark)
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir")
    assert root.removeprefix("file:").startswith(configured)
    first, second = work_dir(spark, "job"), work_dir(spark, "job")
    assert first != second and first.startswith(root.rstrip("/") + "/job-")
