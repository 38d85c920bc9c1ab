"""Golden cases of the trip rules on small hand-built raw lines."""

from __future__ import annotations

import datetime as dt
import json
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tripflow.functions.trip import trip_json
from tripflow.functions.trip import format_trip_line
from tripflow.operators import records as rec

NOW = dt.datetime(2020, 1, 2, 0, 0, 0)
HEADER = (
    "VendorID,tpep_pickup_datetime,tpep_dropoff_datetime,passenger_count,trip_distance,"
    "RatecodeID,store_and_fwd_flag,PULocationID,DOLocationID,payment_type,fare_amount,extra,"
    "mta_tax,tip_amount,tolls_amount,improvement_surcharge,total_amount,congestion_surcharge"
)
TAIL = "1,N,238,239,1,6,3,0.5,1.47,0,0.3,11.27,2.5"


def line(pickup="2020-01-01 00:28:15", dropoff="2020-01-01 00:33:03", distance="1.20", vendor="1", tail=TAIL):
    return f"{vendor},{pickup},{dropoff},1,{distance},{tail}"


def records(spark, values):
    rows = [(i, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "msg_id bigint, value string")


def trips_of(spark, values):
    return {r.msg_id: r for r in rec.to_trips(records(spark, values), NOW).collect()}


def test_sample_trip(spark):
    t = trips_of(spark, [line()])[0]
    assert t.vendor_id == "1"
    assert t.pickup_at == dt.datetime(2020, 1, 1, 0, 28, 15)
    assert t.trip_minutes == 4
    assert t.distance == pytest.approx(1.2)
    assert t.avg_speed == 18.0
    assert (t.pickup_zone, t.dropoff_zone) == ("238", "239")
    assert t.ingested_at == 1577923200


@pytest.mark.parametrize(
    "distance,seconds,minutes,speed",
    [
        ("1.20", 288, 4, 18.0),
        ("1.20", 59, 0, 0.0),
        ("1.20", -59, 0, 0.0),
        ("1.20", -90, -1, -72.0),
        ("0", -120, -2, -0.0),
        (".60", 419, 6, 6.0),
        ("2.50", 450, 7, 21.428572),
        ("-1.50", 600, 10, -9.0),
        ("2.40", 300, 5, 28.800001),
        ("3.70", 420, 7, 31.714285),
    ],
)
def test_minutes_and_speed(spark, distance, seconds, minutes, speed):
    start = dt.datetime(2020, 1, 1, 12, 0, 0)
    end = start + dt.timedelta(seconds=seconds)
    t = trips_of(spark, [line(start.strftime("%Y-%m-%d %H:%M:%S"), end.strftime("%Y-%m-%d %H:%M:%S"), distance)])[0]
    assert t.trip_minutes == minutes
    assert np.float32(t.avg_speed) == np.float32(speed)


@pytest.mark.parametrize(
    "text,expected",
    [
        ("2020-02-30 00:00:00", dt.datetime(2020, 3, 1)),
        ("2020-01-01 24:00:00", dt.datetime(2020, 1, 2)),
        ("2020-1-1 0:28:15", dt.datetime(2020, 1, 1, 0, 28, 15)),
        ("2020-01-01 00:28:15.5", dt.datetime(2020, 1, 1, 0, 28, 15)),
        ("2020-02-25 15:14:36 EST", dt.datetime(2020, 2, 25, 15, 14, 36)),
        ("2020-13-01 00:00:00", dt.datetime(2021, 1, 1)),
        ("2020-00-10 00:00:00", dt.datetime(2019, 12, 10)),
        ("2020-01-00 00:00:00", dt.datetime(2019, 12, 31)),
        ("2020-01-01 00:00:60", dt.datetime(2020, 1, 1, 0, 1, 0)),
        ("2020-01-01T00:28:15", None),
        ("03/06/2020 11:17:01", None),
        (" 2020-01-01 00:28:15", None),
        ("NULL", None),
        ("", None),
    ],
)
def test_lenient_pickup_time(spark, text, expected):
    from tripflow.functions.timestamps import parse_trip_time

    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(parse_trip_time("t").alias("ts")).first().ts == expected


def outcomes(spark, values):
    classified = rec.classify_records(records(spark, values)).select("msg_id", "outcome")
    return {r.msg_id: r.outcome for r in classified.collect()}


def test_line_shapes(spark):
    values = [
        HEADER,  # header
        "﻿" + HEADER,  # header with a byte-order mark
        HEADER.lower(),  # lower-case header is no header
        line(tail="1,VendorID,238,239,1,6,3,0.5,1.47,0,0.3,11.27,2.5"),  # marker in a discarded field
        "1,2020-01-01 00:28:15,2020-01-01 00:33:03,1,1.20,1,N,238,239",  # exactly nine fields
        line(tail=TAIL + ",extra,fields"),  # more than 18 fields
        line(vendor=""),  # empty vendor
        "",  # empty line
        "1,2020-01-01 00:28:15,2020-01-01 00:33:03,1,1.20",  # too few fields
        "1,2020-01-01 00:28:15,2020-01-01 00:33:03,1,1.20,1,N,238,",  # empty drop-off zone
        line(distance=""),
        line(distance="abc"),
        line(distance="inf"),
        line(distance="NaN"),
        line(distance="-Infinity"),
        line(distance="1e2"),
        line(distance=" 2.40 "),
        line(pickup="2020-01-01T00:28:15"),
        None,
    ]
    got = outcomes(spark, values)
    assert got == {
        0: "header",
        1: "header",
        2: "bad_time",
        3: "good",
        4: "good",
        5: "good",
        6: "good",
        7: "short",
        8: "short",
        9: "empty_dropoff_zone",
        10: "bad_distance",
        11: "bad_distance",
        12: "bad_distance",
        13: "bad_distance",
        14: "bad_distance",
        15: "good",
        16: "good",
        17: "bad_time",
        18: "short",
    }
    quarantined = rec.quarantine_bad_lines(records(spark, values)).collect()
    assert sorted(r.msg_id for r in quarantined) == [2, 7, 8, 9, 10, 11, 12, 13, 14, 17, 18]
    assert {r.msg_id: r.value for r in quarantined}[18] is None


def test_typing_is_short_enough_to_be_compiled(spark, capsys):
    rec.to_trips(records(spark, [""])).explain("codegen")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < 8000  # the JVM interprets longer methods for ever


def test_same_line_twice_is_two_trips(spark):
    assert len(trips_of(spark, [line(), line()])) == 2


def test_output_line_and_document(spark):
    trips = rec.to_trips(records(spark, [line()]), NOW)
    row = trips.select(format_trip_line().alias("line"), trip_json().alias("doc")).first()
    assert row.line == "1,Wed Jan 01 00:28:15 UTC 2020,Wed Jan 01 00:33:03 UTC 2020,4,1.2,18.0,238,239"
    doc = json.loads(row.doc)
    assert doc == {
        "vendorID": "1",
        "puDT": "2020-01-01T00:28:15Z",
        "doDT": "2020-01-01T00:33:03Z",
        "diffDT": 4,
        "distance": 1.2,
        "avgSpeed": 18.0,
        "puLID": "238",
        "doLID": "239",
        "ts": 1577923200,
    }


@settings(max_examples=60, deadline=None)
@given(
    cents=st.integers(min_value=-300_000, max_value=300_000),
    seconds=st.integers(min_value=-200_000, max_value=200_000),
)
def test_speed_matches_float32_arithmetic(spark, cents, seconds):
    distance = f"{cents / 100:.2f}"
    start = dt.datetime(2020, 1, 15, 12, 0, 0)
    end = start + dt.timedelta(seconds=seconds)
    t = trips_of(spark, [line(start.strftime("%Y-%m-%d %H:%M:%S"), end.strftime("%Y-%m-%d %H:%M:%S"), distance)])[0]
    minutes = int(seconds / 60)
    d = np.float32(float(distance))
    expected = np.float32(0) if minutes == 0 else np.float32(np.float32(d / np.float32(minutes)) * np.float32(60))
    assert t.trip_minutes == minutes
    assert np.float32(t.avg_speed) == expected


def test_distance_grammar(spark):
    from tripflow.functions.numbers import parse_distance

    texts = ["1.20", ".60", "-1.50", "1e2", " 2.40 ", "", "abc", "inf", "NaN", "Infinity", "1.5f", "0x1p3", "１.２", "2,40", "1e40"]
    df = spark.createDataFrame([(t,) for t in texts], "t string").select("t", parse_distance("t").alias("d"))
    got = {r.t: r.d for r in df.collect()}
    assert got["1.20"] == pytest.approx(1.2) and got[".60"] == pytest.approx(0.6)
    assert got["-1.50"] == -1.5 and got["1e2"] == 100.0 and got[" 2.40 "] == pytest.approx(2.4)
    for bad in ["", "abc", "inf", "NaN", "Infinity", "1.5f", "0x1p3", "１.２", "2,40", "1e40"]:
        assert got[bad] is None, bad


def test_fail_fast_on_bad_lines(spark):
    good_only = records(spark, [line(), HEADER])
    assert rec.to_trips(good_only, NOW, on_error="fail").count() == 1
    with pytest.raises(Exception, match="bad trip line at 1: bad_distance"):
        rec.to_trips(records(spark, [line(), line(distance="abc")]), NOW, on_error="fail").collect()
