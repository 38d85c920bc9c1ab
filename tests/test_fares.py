"""Fare estimates on trips the model has not seen."""

from __future__ import annotations

import datetime as dt
import os

import duckdb
import pytest

from tests.conftest import data_root
from tripflow.operators import fares
from tripflow.plans import trip_reports

USABLE = """
SELECT DISTINCT msg_id, CAST(a[11] AS DECIMAL(11, 2)) AS fare, a[2] < '2020-03-01' AS earlier
FROM (SELECT msg_id, string_split(value, ',') AS a FROM '{0}/trip_messages.parquet')
WHERE regexp_full_match(a[2], '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') AND try_strptime(a[2], '%Y-%m-%d %H:%M:%S') IS NOT NULL
  AND regexp_full_match(a[5], '-?([0-9]{{1,9}}([.][0-9]{{1,2}})?|[.][0-9]{{1,2}})') AND regexp_full_match(a[11], '-?([0-9]{{1,9}}([.][0-9]{{1,2}})?|[.][0-9]{{1,2}})')
"""


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_estimates_are_far_better_than_the_mean(spark, folder):
    path = os.path.join(data_root(), folder)
    usable = duckdb.sql(USABLE.format(path)).fetchall()
    known = [float(fare) for _, fare, earlier in usable if earlier]
    found = {r.msg_id: (r.fare, r.estimate) for r in trip_reports.fare_model(spark, path).collect()}
    assert {m: fare for m, (fare, _) in found.items()} == {m: fare for m, fare, earlier in usable if not earlier}
    error = sum(abs(float(fare) - estimate) for fare, estimate in found.values())
    mean = sum(known) / len(known)
    assert error < 0.3 * sum(abs(float(fare) - mean) for fare, _ in found.values())


def line(time="2020-01-01 08:00:00", miles="1", fare="5", zone="7", end="x"):
    return f"1,{time},{end},1,{miles},1,N,{zone},9,1,{fare}"


def test_zones_with_surcharges_and_odd_rows(spark):
    trips = lambda values: fares.metered_trips(spark.createDataFrame(list(enumerate(values)), "msg_id long, value string"))
    usual = [line(miles=str(m), fare=str(3 + 2 * m)) for m in range(1, 11) for _ in range(40)]
    airport = [line(miles=str(m), fare=str(8 + 2 * m), zone="airport") for m in range(1, 11) for _ in range(40)]
    junk = [None, "", "a,b", line(time="2020-01-01 24:00:00"), line(miles="1e2"), line(fare=" 5"), line(miles="999999999.99", fare="4")]
    earlier, later = trips(usual + airport + junk), trips([line(), line(zone="airport"), line(miles="-1", end=""), line(miles="999999999")])
    assert earlier.count() == 801
    found = [r.estimate for r in fares.estimate_fares(earlier, later).orderBy("msg_id").collect()]
    assert found[0] == found[2] == pytest.approx(5, abs=0.5) and found[1] == pytest.approx(10, abs=0.5) and found[3] < 300
    assert fares.estimate_fares(earlier.limit(0), later).count() == 0
    assert fares.estimate_fares(trips([line()]), later).first().estimate == pytest.approx(5)
    assert earlier.first().pickup_at == dt.datetime(2020, 1, 1, 8)
