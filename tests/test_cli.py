"""The command line runs a job and writes its result."""

from __future__ import annotations

import os
import uuid

from tests.conftest import data_root
from tripflow import cli


def test_jobs_are_listed_and_run(spark, scratch_dir, capsys):
    assert cli.main(["--list"]) == 0
    listed = capsys.readouterr().out
    assert "hourly_volume_by_zone:" in listed and "append_table_to" not in listed
    out = os.path.join(scratch_dir, f"cli-{uuid.uuid4().hex[:8]}")
    folder = os.path.join(data_root(), "sf0.001")
    assert cli.main(["hourly_volume", folder, out]) == 0
    written = spark.read.parquet(out)
    assert written.columns == ["hour_start", "trips"] and written.count() > 0
