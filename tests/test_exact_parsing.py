"""Parsers and writers at the edges of what their inputs allow."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tripflow.functions.numbers import parse_distance, parse_grouped_int
from tripflow.functions.timestamps import parse_doc_time, parse_feed_time, parse_trip_time, sheet_hour_of_day
from tripflow.functions.trip import trip_minutes
from tripflow.operators.records import quarantine_bad_lines
from tripflow.operators.trend import fit_trend, series_moments
from tripflow.sinks import archive
from tripflow.sources.objects import read_volume_csv
from tripflow.sources.topic import position_id


def one(spark, text, parse):
    return spark.createDataFrame([(text,)], "t string").select(parse("t")).first()[0]


@pytest.mark.parametrize(
    "text, expected",
    [
        ("2020-01-01 00:00:12345", dt.datetime(2020, 1, 1, 3, 25, 45)),
        ("2020-01-01 00:12345:00", dt.datetime(2020, 1, 9, 13, 45)),
        ("02020-01-01 00:00:00", dt.datetime(2020, 1, 1)),
        ("2020-00025-01 00:00:00", dt.datetime(2022, 1, 1)),
        ("2020-01-01 00:00:" + "9" * 40, None),
        ("2020-01-01 00:00:" + "9" * 18, None),
        ("0002020-01-01 00:00:00", dt.datetime(2020, 1, 1)),
        ("9999999-01-01 00:00:00", None),
        ("300000-01-01 00:00:00", None),
        ("2020-" + "9" * 12 + "-01 00:00:00", None),
        ("9" * 30 + "-01-01 00:00:00", None),
    ],
)
def test_digit_runs_of_any_length(spark, text, expected):
    assert one(spark, text, parse_trip_time) == expected


def test_far_years_never_fail_a_job(spark):
    assert one(spark, "+300000-01-01T00:00:00Z", parse_doc_time) is None
    assert one(spark, "2020-01-01T00:00:00Z", parse_doc_time) == dt.datetime(2020, 1, 1)
    assert one(spark, "Wed Jan 01 00:28:15 UTC +300000", parse_feed_time) is None
    assert one(spark, "Wed Jan 01 00:28:15 UTC 2020", parse_feed_time) == dt.datetime(2020, 1, 1, 0, 28, 15)
    line = "1,9999999-01-01 00:00:00,2020-01-01 00:00:00,1,1.2,1,N,5,6,1"
    bad = quarantine_bad_lines(spark.createDataFrame([(1, line)], "msg_id long, value string")).collect()
    assert [(r.value, r.reason) for r in bad] == [(line, "bad_time")]


def test_a_sum_beyond_64_bits_is_null_for_its_series_only(spark):
    points = spark.createDataFrame([("a", 2, 2**63 - 1), ("a", 3, 2**63 - 1), ("b", 1, 3), ("b", 2, 5)], "series string, x int, y long")
    found = {r.series: (r.sum_x, r.sum_y, r.sum_xy, r.mean_y) for r in series_moments(points).collect()}
    assert found == {"a": (5, None, None, float(2**63)), "b": (3, 8, 13, 4.0)}


@pytest.mark.parametrize("end", ["\n", "\r", "\r\n"])
def test_line_ends_are_not_part_of_numbers_or_hours(spark, end):
    assert one(spark, "1.20" + end, parse_distance) is None
    assert one(spark, "3,415" + end, parse_grouped_int) is None
    assert one(spark, "2020/1/1 8:00" + end, sheet_hour_of_day) is None


def test_minutes_are_never_null_for_far_drop_offs(spark):
    row = spark.sql("SELECT timestamp'2020-01-01 00:00:00' AS a, timestamp'9999-12-31 00:00:00' AS b")
    minutes = (dt.datetime(9999, 12, 31) - dt.datetime(2020, 1, 1)) // dt.timedelta(minutes=1)
    assert row.select(trip_minutes("a", "b")).first()[0] == (minutes + 2**31) % 2**32 - 2**31


def test_trend_of_the_largest_volumes(spark):
    points = spark.createDataFrame([("a", 22, 2**63 - 1), ("a", 23, 2**63 - 1), ("b", 1, 3), ("b", 2, 5)], "series string, x int, y long")
    fits = {r.series: r.slope for r in fit_trend(points).collect()}
    assert fits == {"a": pytest.approx(0, abs=1e5), "b": 2.0}


def test_offsets_beyond_32_bits_stay_apart(spark):
    rows = spark.createDataFrame([(0, 2**32 + 5), (1, 5)], "p int, o long")
    assert rows.select(position_id(F.col("p"), F.col("o"))).distinct().count() == 2


def test_archive_keeps_every_line_as_it_is(spark):
    values = ["a,b\rc,1", "x\ny", "q\u0001r", '"quoted",2', archive.HEADER_LINE] + [f"{i},z" for i in range(250)]
    uri = tempfile.mkdtemp(prefix="tripflow-archive-") + "/out"
    archive.export_csv(spark.createDataFrame([(v,) for v in values] + [(None,), ("",)], "value string").coalesce(1), uri)
    lines = []
    for name in sorted(f for f in os.listdir(uri) if f.startswith("part-")):
        with open(os.path.join(uri, name), newline="") as file:
            header, *rest, end = file.read().split("\r\n")
        assert header == archive.HEADER_LINE and end == "" and 0 < len(rest) <= 100
        lines += rest
    assert sorted(lines) == sorted(values)
    assert archive.read_archive(spark, uri).count() == len(values)


def test_doubled_quotes_in_the_volume_sheet(spark):
    uri = tempfile.mkdtemp(prefix="tripflow-sheet-")
    with open(uri + "/a.csv", "w") as file:
        file.write('Hourly,Trading volume\n2020/1/1 8:00,"3,""4""15"\n')
    assert read_volume_csv(spark, uri).first().trading_volume == '3,"4"15'
