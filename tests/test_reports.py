"""Approximate reports against exact answers, and parsers against brute force."""

from __future__ import annotations

import datetime as dt
import json
import os

import numpy as np
import pytest

from tests.conftest import data_root
from tripflow.plans import ops_jobs


@pytest.fixture(scope="module")
def folder():
    return os.path.join(data_root(), "sf0.01")


def test_distinct_docs_within_five_percent(spark, folder):
    approx = {r.index_name: r for r in ops_jobs.approx_distinct_docs_per_index(spark, folder).collect()}
    exact = {r.index_name: r for r in ops_jobs.bulk_write_report(spark, folder).collect()}
    assert approx.keys() == exact.keys()
    for name, r in approx.items():
        assert r.writes == exact[name].writes
        assert abs(r.approx_docs - exact[name].distinct_docs) <= 0.05 * exact[name].distinct_docs


def test_out_lines_against_python(spark, folder):
    months = "Jan Feb Mar Apr May Jun Jul Aug Sep Oct Nov Dec".split()
    raw = spark.read.parquet(os.path.join(folder, "out_messages.parquet")).select("msg_id", "value").distinct().collect()

    def parse_time(text):
        parts = text.split(" ")
        if len(parts) != 6 or parts[4] != "UTC" or parts[1] not in months:
            return None
        try:
            return dt.datetime.strptime(f"{parts[5]}-{months.index(parts[1]) + 1}-{parts[2]} {parts[3]}", "%Y-%m-%d %H:%M:%S")
        except ValueError:
            return None

    expected = {}
    for r in raw:
        if r.value is None:
            continue
        f = r.value.split(",")
        if len(f) != 8:
            continue
        pu, do = parse_time(f[1]), parse_time(f[2])
        try:
            minutes = int(f[3])
            floats = (float(f[4]), float(f[5])) if all(x.replace(".", "", 1).lstrip("-").isdigit() or x == "NaN" for x in f[4:6]) else None
        except ValueError:
            continue
        if pu and do and floats:
            expected[r.msg_id] = (f[0], pu, do, minutes, f[6], f[7])
    got = {r.msg_id: (r.vendor_id, r.pickup_at, r.dropoff_at, r.trip_minutes, r.pickup_zone, r.dropoff_zone)
           for r in ops_jobs.parse_out_lines(spark, folder).collect()}
    assert got == expected


def test_index_docs_against_json(spark, folder):
    rows = spark.read.parquet(os.path.join(folder, "doc_writes.parquet")).where("doc is not null").collect()
    got = {r.write_id: r for r in ops_jobs.parse_index_docs(spark, folder).collect()}
    assert len(got) == len(rows)
    for r in rows:
        doc = json.loads(r.doc)
        parsed = got[r.write_id]
        assert parsed.vendor_id == doc.get("vendorID") and parsed.pickup_zone == doc.get("puLID")
        assert parsed.ts == doc.get("ts") and parsed.trip_minutes == doc.get("diffDT")
        assert parsed.pickup_at == dt.datetime.strptime(doc["puDT"], "%Y-%m-%dT%H:%M:%SZ")
        assert np.float32(parsed.avg_speed) == np.float32(doc["avgSpeed"])
