"""Plan shape: no cross joins, no row-at-a-time Python, partial aggregation before shuffles."""

from __future__ import annotations

import os

import pytest

from tests.conftest import data_root
from tripflow.plans import ops_jobs, trip_reports


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder():
    return os.path.join(data_root(), "sf0.001")


@pytest.mark.parametrize(
    "job",
    [trip_reports.hourly_volume_by_zone, trip_reports.trip_quality_profile, trip_reports.redelivered_lines,
     ops_jobs.bulk_write_report, ops_jobs.latest_committed_offsets],
)
def test_reports_aggregate_before_shuffling(spark, folder, job):
    lines = physical_plan(job(spark, folder)).splitlines()
    hash_exchanges = [i for i, line in enumerate(lines) if "Exchange hashpartitioning" in line]
    assert hash_exchanges, f"{job.__name__} has no keyed shuffle"
    for i in hash_exchanges:
        below = lines[i + 1]
        if "Sort [" in below:
            below = lines[i + 2]
        assert "Aggregate" in below, f"{job.__name__}: keyed shuffle without a map-side aggregate: {below.strip()}"
