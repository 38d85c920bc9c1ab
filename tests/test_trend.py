"""Trend fits on the sheet sample and small hand-built series."""

from __future__ import annotations

import os

import pytest

from tests.conftest import data_root
from tripflow.operators import trend
from tripflow.plans import trend_jobs

SHEET = [
    ("s", "2020/1/1 8:00", "2,286"),
    ("s", "2020/1/1 9:00", "3,187"),
    ("s", "2020/1/1 10:00", "4,510"),
    ("s", "2020/1/1 11:00", "6,262"),
    ("s", "2020/1/1 12:00", "8,002"),
]


def points(spark, rows):
    sheet = spark.createDataFrame(rows, "series string, hourly string, trading_volume string")
    return trend.usable_points(trend.to_series(sheet))


def test_sheet_sample(spark):
    pts = points(spark, SHEET)
    m = trend.series_moments(pts).first()
    assert (m.sum_x, m.sum_y, m.sum_xx, m.sum_xy) == (50, 24247, 510, 256977)
    assert m.mean_y == pytest.approx(4849.4)
    fit = trend.fit_trend(pts).first()
    assert fit.slope == pytest.approx(1450.7) and fit.intercept == pytest.approx(-9657.6)
    lib = trend.fit_linear_model(pts, at=13).first()
    assert lib.prediction == pytest.approx(9201.5)
    ext = trend.series_extent(pts).first()
    assert (ext.min_x, ext.max_x, ext.min_y, ext.max_y) == (8, 12, 2286, 8002)
    fitted = sorted(r.fitted for r in trend.fitted_values(pts, trend.fit_trend(pts)).collect())
    assert fitted == pytest.approx([1948.0, 3398.7, 4849.4, 6300.1, 7750.8])


def test_small_series_and_constant_x(spark):
    rows = [("a", "2020/1/1 1:00", "10"), ("a", "2020/1/2 2:00", "12"), ("a", "2020/1/3 3:00", "17"),
            ("c", "2020/1/1 8:00", "1"), ("c", "2020/1/2 8:00", "3"),
            ("c", "2020/1/2 24:00", "5"), ("c", "2020-01-02 08:00", "5"), ("c", "2020/1/3 8:00", "n/a")]
    pts = points(spark, rows)
    fits = {r.series: r for r in trend.fit_trend(pts).collect()}
    assert fits["a"].slope == pytest.approx(3.5) and fits["a"].intercept == pytest.approx(6.0)
    assert fits["c"].slope is None and fits["c"].intercept is None and fits["c"].points == 2
    lib = {r.series: r for r in trend.fit_linear_model(pts, at=13).collect()}
    assert lib["a"].prediction == pytest.approx(51.5)
    assert lib["c"].slope == 0 and lib["c"].intercept == pytest.approx(2.0)
    preds = trend.predict_trend(trend.fit_trend(pts)).where("series = 'a'").collect()
    assert len(preds) == 24 and {r.x for r in preds} == set(range(24))
    report = {r.series: r for r in trend.volume_parse_report(trend.to_series(
        spark.createDataFrame(rows, "series string, hourly string, trading_volume string"))).collect()}
    assert (report["c"].rows, report["c"].bad_hour, report["c"].bad_volume, report["c"].usable) == (5, 2, 1, 2)


@pytest.mark.parametrize(
    "text,value",
    [("3,415", 3415), (" 3415 ", 3415), ("-12", -12), ("+7", 7), ("", None), ("n/a", None), ("2.5k", None),
     ("99999999999999999999", None)],
)
def test_grouped_int(spark, text, value):
    from tripflow.functions.numbers import parse_grouped_int

    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(parse_grouped_int("t").alias("v")).first().v == value


@pytest.mark.parametrize(
    "text,hour",
    [("2020/1/3 7:00", 7), ("2020/01/03 07:05", 7), ("2020/2/30 7:00", None), ("2020/1/1 24:00", None),
     ("2020-01-01 08:00", None), (" 2020/1/3 7:00", None), ("2020/1/3 7:60", None), ("", None)],
)
def test_sheet_hour(spark, text, hour):
    from tripflow.functions.timestamps import sheet_hour_of_day

    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(sheet_hour_of_day("t").alias("h")).first().h == hour


from hypothesis import given, settings
from hypothesis import strategies as st


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 23), st.integers(-5000, 5000)), min_size=2, max_size=40))
def test_closed_form_equals_library_fit(spark, pts):
    import numpy as np

    df = spark.createDataFrame([("s", x, y) for x, y in pts], "series string, x int, y long")
    closed = trend.fit_trend(df).first()
    library = trend.fit_linear_model(df, at=13).first()
    xs = np.array([x for x, _ in pts], dtype=float)
    ys = np.array([y for _, y in pts], dtype=float)
    if xs.min() == xs.max():
        assert closed.slope is None and library.slope == 0 and library.intercept == pytest.approx(ys.mean())
    else:
        slope, intercept = np.polyfit(xs, ys, 1)
        assert closed.slope == pytest.approx(library.slope) and closed.intercept == pytest.approx(library.intercept)
        assert library.slope == pytest.approx(slope, rel=1e-6, abs=1e-6)
        assert library.intercept == pytest.approx(intercept, rel=1e-6, abs=1e-4)


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_the_shape_of_the_day_beats_the_mean(spark, folder):
    path = os.path.join(data_root(), folder)
    earlier, later = trend_jobs._split_points(spark, path, trend_jobs.SPLIT_DATE)
    mean = earlier.agg({"y": "avg"}).first()[0]
    rows = trend_jobs.volume_model_forecast(spark, path).collect()
    assert len(rows) == later.count() > 100 and all(r.forecast is not None for r in rows)
    error = sum(abs(r.volume - r.forecast) for r in rows) / len(rows)
    assert error <= 0.8 * sum(abs(r.volume - mean) for r in rows) / len(rows)
    again = trend_jobs.volume_model_forecast(spark, path).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, rows))


def test_forecasts_follow_a_series_once_it_has_points(spark):
    shape = [10 * (x + 1) for x in range(24)]
    usual = [(s, x, shape[x]) for s in "abc" for x in range(24) for _ in range(20)]
    busy = [("busy", x, 3 * shape[x] + (500 if x == 4 else 0)) for x in range(24) for _ in range(200)]
    points = spark.createDataFrame(usual + busy + [("rare", 5, 600)], "series string, x int, y long")
    model = trend.fit_day_shape(points)
    asked = spark.createDataFrame([("busy", 4), ("busy", 5), ("a", 5), ("rare", 5), ("new", 5)], "series string, x int")
    found = {(r.series, r.x): r.forecast for r in trend.forecast_day_shape(asked, model).collect()}
    assert found["busy", 4] == pytest.approx(650, rel=0.1) and found["busy", 5] == pytest.approx(180, rel=0.1)
    # One point moves a forecast a little, and a new series gets the mean day.
    assert found["a", 5] < found["new", 5] < found["rare", 5] < 300
    nothing = trend.forecast_day_shape(asked, trend.fit_day_shape(points.limit(0))).collect()
    assert [r.forecast for r in nothing] == [0.0] * 5
