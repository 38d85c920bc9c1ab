"""Trend jobs over the hourly volume sheet.

The sheet has one row per series and hour: ``series``, ``hourly`` text such as
``2020/1/3 7:00`` and ``trading_volume`` text such as ``3,415``. Each row is a
point (x = hour of day, y = volume); rows with an unusable hour or volume are
skipped. Every fit is one grouped aggregation of sums per series.

Reference SQL for each job sits next to it as ``<JOB>_SQL``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.functions.numbers import parse_grouped_int as grouped_int
from tripflow.functions.timestamps import sheet_hour_of_day
from tripflow.operators import trend
from tripflow.plans.tables import read_table

# Hour of day the sheet forecasts.
FORECAST_HOUR = 13

# Forecasts are tested on, and made for, days from here on.
SPLIT_DATE = dt.date(2020, 3, 1)

# Series key of the sheet.
KEYS = ("series",)

# x and y of every sheet row (NULL when unusable), repeats kept.
SHEET_POINTS_CTE = r"""
WITH raw AS (
    SELECT series, hourly, trading_volume,
           regexp_extract(hourly, '^([0-9]{4})/([0-9]{1,2})/([0-9]{1,2}) ([0-9]{1,2}):([0-9]{1,2})$',
                          ['y', 'mo', 'd', 'h', 'mi']) AS p,
           trim(replace(trading_volume, ',', '')) AS v
    FROM volume_rows
), series_rows AS (
    SELECT series, hourly, trading_volume,
           TRY_CAST(p.y || '-' || lpad(p.mo, 2, '0') || '-' || lpad(p.d, 2, '0') AS DATE) AS day,
           CASE WHEN p.y <> '' AND TRY_CAST(p.h AS INTEGER) BETWEEN 0 AND 23
                     AND TRY_CAST(p.mi AS INTEGER) BETWEEN 0 AND 59
                     AND TRY_CAST(p.y || '-' || lpad(p.mo, 2, '0') || '-' || lpad(p.d, 2, '0') AS DATE) IS NOT NULL
                THEN TRY_CAST(p.h AS INTEGER) END AS x,
           CASE WHEN regexp_full_match(v, '[+-]?[0-9]+') THEN TRY_CAST(v AS BIGINT) END AS y
    FROM raw
), pts AS (
    SELECT series, x, y FROM series_rows WHERE x IS NOT NULL AND y IS NOT NULL
)
"""


def sheet_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sheet row as a point, unusable coordinates null."""
    return trend.to_series(read_table(spark, data_dir, "volume_rows"), KEYS)


def _points(spark: SparkSession, data_dir: str) -> DataFrame:
    return trend.usable_points(sheet_points(spark, data_dir))


TO_SERIES_SQL = SHEET_POINTS_CTE + """
SELECT series, x, y FROM series_rows
"""


def to_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sheet row as an (hour of day, volume) point of its series, without grouping."""
    return sheet_points(spark, data_dir)


HOUR_OF_DAY_SQL = SHEET_POINTS_CTE + """
SELECT DISTINCT hourly AS text, x AS hour FROM series_rows WHERE hourly IS NOT NULL
"""


def hour_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct hour text of the sheet and its hour of day (null when unusable)."""
    texts = read_table(spark, data_dir, "volume_rows").select(F.col("hourly").alias("text"))
    return texts.where(F.col("text").isNotNull()).distinct().select("text", sheet_hour_of_day("text").alias("hour"))


PARSE_GROUPED_INT_SQL = SHEET_POINTS_CTE + """
SELECT DISTINCT trading_volume AS text, y AS value FROM series_rows WHERE trading_volume IS NOT NULL
"""


def parse_grouped_int(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct volume text of the sheet as an integer (null when unusable)."""
    texts = read_table(spark, data_dir, "volume_rows").select(F.col("trading_volume").alias("text"))
    return texts.where(F.col("text").isNotNull()).distinct().select("text", grouped_int("text").alias("value"))


SERIES_MOMENTS_SQL = SHEET_POINTS_CTE + """
SELECT series, count(*) AS points, avg(x) AS mean_x, avg(y) AS mean_y,
       CAST(sum(x) AS BIGINT) AS sum_x, CAST(sum(y) AS BIGINT) AS sum_y,
       CAST(sum(x * x) AS BIGINT) AS sum_xx, CAST(sum(x * y) AS BIGINT) AS sum_xy
FROM pts GROUP BY 1
"""


def series_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series: points, means and the sums of the least-squares trend."""
    return trend.series_moments(_points(spark, data_dir), KEYS)


FIT_TREND_SQL = SHEET_POINTS_CTE + """
, m AS (
    SELECT series, count(*) AS points, avg(x) AS mx, avg(y) AS my, sum(x) AS sx, sum(y) AS sy,
           sum(x * x) AS sxx, sum(x * y) AS sxy, min(x) AS lo, max(x) AS hi
    FROM pts GROUP BY 1
), f AS (
    SELECT series, points, CASE WHEN lo <> hi THEN (sxy - mx * sy) / (sxx - mx * sx) END AS slope, mx, my
    FROM m
)
SELECT series, points, slope, my - slope * mx AS intercept FROM f
"""


def fit_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closed-form least-squares line of volume on hour of day for every series."""
    return trend.fit_trend(_points(spark, data_dir), KEYS)


FIT_LINEAR_MODEL_SQL = SHEET_POINTS_CTE + """
, m AS (
    SELECT series, count(*) AS points, avg(x) AS mx, avg(y) AS my, sum(x) AS sx, sum(y) AS sy,
           sum(x * x) AS sxx, sum(x * y) AS sxy, min(x) AS lo, max(x) AS hi
    FROM pts GROUP BY 1
), f AS (
    SELECT series, points, mx, my,
           CASE WHEN lo = hi THEN 0 ELSE (sxy - mx * sy) / (sxx - mx * sx) END AS slope, lo, hi
    FROM m
), g AS (
    SELECT series, points, CASE WHEN lo = hi THEN my ELSE my - slope * mx END AS intercept, slope FROM f
)
SELECT series, points, intercept, slope, intercept + 13 * slope AS prediction FROM g
"""


def fit_linear_model(spark: SparkSession, data_dir: str, at: int = FORECAST_HOUR) -> DataFrame:
    """Ordinary least squares with intercept per series, predicted at ``at``."""
    return trend.fit_linear_model(_points(spark, data_dir), KEYS, at)


PREDICT_TREND_SQL = FIT_TREND_SQL.replace(
    "SELECT series, points, slope, my - slope * mx AS intercept FROM f",
    """, model AS (SELECT series, slope, my - slope * mx AS intercept FROM f)
SELECT series, CAST(h.x AS INTEGER) AS x, intercept + slope * h.x AS predicted
FROM model, range(24) AS h(x)""",
)


def predict_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each series' fitted line applied to every hour of the day."""
    return trend.predict_trend(trend.fit_trend(_points(spark, data_dir), KEYS), KEYS, range(24))


FITTED_VALUES_SQL = FIT_TREND_SQL.replace(
    "SELECT series, points, slope, my - slope * mx AS intercept FROM f",
    """, model AS (SELECT series, slope, my - slope * mx AS intercept FROM f)
SELECT p.series, p.x, p.y, m.intercept + m.slope * p.x AS fitted
FROM pts p JOIN model m USING (series)""",
)


def fitted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed and fitted volume at every observed point."""
    points = _points(spark, data_dir)
    return trend.fitted_values(points, trend.fit_trend(points, KEYS), KEYS)


SERIES_EXTENT_SQL = SHEET_POINTS_CTE + """
SELECT series, min(x) AS min_x, max(x) AS max_x, min(y) AS min_y, max(y) AS max_y FROM pts GROUP BY 1
"""


def series_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smallest and largest hour and volume per series, each taken independently."""
    return trend.series_extent(_points(spark, data_dir), KEYS)


VOLUME_PARSE_REPORT_SQL = SHEET_POINTS_CTE + """
SELECT series, count(*) AS rows, count(*) FILTER (WHERE x IS NULL) AS bad_hour,
       count(*) FILTER (WHERE y IS NULL) AS bad_volume,
       count(*) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL) AS usable
FROM series_rows GROUP BY 1
"""


def volume_parse_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series: rows, rows with an unusable hour or volume, usable rows."""
    return trend.volume_parse_report(sheet_points(spark, data_dir), KEYS)


TREND_FORECAST_CLOSED_FORM_SQL = FIT_TREND_SQL.replace(
    "SELECT series, points, slope, my - slope * mx AS intercept FROM f",
    "SELECT series, points, slope, my - slope * mx AS intercept, my - slope * mx + 13 * slope AS forecast FROM f",
)


def trend_forecast_closed_form(spark: SparkSession, data_dir: str, at: int = FORECAST_HOUR) -> DataFrame:
    """Closed-form trend per series of the sheet and its forecast for hour ``at``."""
    model = trend.fit_trend(_points(spark, data_dir), KEYS)
    return model.withColumn("forecast", F.col("intercept") + F.col("slope") * F.lit(float(at)))


TREND_FORECAST_LIBRARY_SQL = FIT_LINEAR_MODEL_SQL


def trend_forecast_library(spark: SparkSession, data_dir: str, at: int = FORECAST_HOUR) -> DataFrame:
    """Ordinary least squares per series of the sheet, predicted at hour ``at``."""
    return trend.fit_linear_model(_points(spark, data_dir), KEYS, at).select(
        *KEYS, "points", "slope", "intercept", "prediction"
    )


def _split_points(spark: SparkSession, data_dir: str, split_date: dt.date) -> tuple[DataFrame, DataFrame]:
    """Usable sheet points of days before the date, and all others."""
    points = trend.usable_points(trend.to_dated_series(read_table(spark, data_dir, "volume_rows"), KEYS))
    return points.where(F.col("day") < F.lit(split_date)), points.where(F.col("day") >= F.lit(split_date))


VOLUME_FORECAST_BACKTEST_SQL = SHEET_POINTS_CTE + """
, dated AS (SELECT series, x, CAST(y AS DOUBLE) AS y, day FROM series_rows WHERE x IS NOT NULL AND y IS NOT NULL),
m AS (
    SELECT series, count(*) AS n, avg(x) AS mx, avg(y) AS my, sum(x) AS sx, sum(y) AS sy, sum(x * x) AS sxx, sum(x * y) AS sxy, min(x) AS lo, max(x) AS hi
    FROM dated WHERE day < DATE '2020-03-01' GROUP BY 1
), fitted AS (SELECT series, n, mx, my, CASE WHEN lo <> hi THEN (sxy - mx * sy) / (sxx - mx * sx) END AS slope FROM m)
SELECT series, n AS train_points, count(*) AS test_points, slope, my - slope * mx AS intercept,
       avg(abs(y - (my - slope * mx) - slope * x)) AS trend_error, avg(abs(y - my)) AS average_error
FROM fitted JOIN dated USING (series) WHERE day >= DATE '2020-03-01' GROUP BY series, n, slope, my, mx
"""


def volume_forecast_backtest(spark: SparkSession, data_dir: str, split_date: dt.date = SPLIT_DATE) -> DataFrame:
    """Per series: how far the trend of the days before a date is from the days after, and how far their mean is."""
    return trend.backtest_trend(*_split_points(spark, data_dir, split_date), KEYS)


def volume_model_forecast(spark: SparkSession, data_dir: str, split_date: dt.date = SPLIT_DATE) -> DataFrame:
    """Forecast each volume from a date on with a model of the day's shape that learns from the days before."""
    earlier, later = _split_points(spark, data_dir, split_date)
    forecast = trend.forecast_day_shape(later, trend.fit_day_shape(earlier, KEYS), KEYS)
    return forecast.select("series", "day", "x", F.col("y").alias("volume"), "forecast")
