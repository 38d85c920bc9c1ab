"""Reports over good trips: hourly volumes, quality profile, reconciliation, trends.

Every report is classification (a narrow map), a de-duplication of the few
columns it needs by record position, and one grouped aggregation with a
map-side partial step. A hot pickup zone or vendor therefore costs one partial
row per task, never a task holding all of its trips.

Reference SQL for each job sits next to it as ``<JOB>_SQL``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.functions.numbers import parse_amount
from tripflow.operators import fares, feed
from tripflow.operators import records as rec
from tripflow.operators import trend
from tripflow.operators import volume as vol
from tripflow.plans.tables import raw_records
from tripflow.plans.trip_sql import CLASSIFIED_RECORDS_CTE

# Hour of day the trend jobs forecast.
FORECAST_HOUR = 13


def _good(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Good trips reduced to ``msg_id`` and ``columns``, one row per record."""
    records = raw_records(spark, data_dir).select("msg_id", "value", "published_at")
    trips = rec.to_trips(records, keep=("published_at",))
    return rec.distinct_records(trips.select("msg_id", *columns))


HOURLY_VOLUME_SQL = CLASSIFIED_RECORDS_CTE + """
SELECT date_trunc('hour', pickup_at) AS hour_start, count(*) AS trips FROM good GROUP BY 1
"""


def hourly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Good trips per UTC calendar hour of pickup."""
    return vol.hourly_volume(_good(spark, data_dir, "pickup_at"))


HOURLY_VOLUME_BY_ZONE_SQL = CLASSIFIED_RECORDS_CTE + """
SELECT f7 AS pickup_zone, date_trunc('hour', pickup_at) AS hour_start, count(*) AS trips
FROM good GROUP BY 1, 2
"""


def hourly_volume_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Good trips per pickup zone and UTC calendar hour of pickup."""
    return vol.hourly_volume(_good(spark, data_dir, "pickup_zone", "pickup_at"), ("pickup_zone",))


HOURLY_VOLUME_BY_VENDOR_SQL = CLASSIFIED_RECORDS_CTE + """
SELECT f0 AS vendor_id, date_trunc('hour', pickup_at) AS hour_start, count(*) AS trips
FROM good GROUP BY 1, 2
"""


def hourly_volume_by_vendor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Good trips per vendor and UTC calendar hour of pickup."""
    return vol.hourly_volume(_good(spark, data_dir, "vendor_id", "pickup_at"), ("vendor_id",))


TRIPS_TO_SERIES_SQL = CLASSIFIED_RECORDS_CTE + """
SELECT f7 AS pickup_zone, date_trunc('hour', pickup_at) AS hour_start,
       CAST(hour(date_trunc('hour', pickup_at)) AS INTEGER) AS x, count(*) AS y
FROM good GROUP BY 1, 2
"""


def trips_to_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-zone hourly counts as (hour of day, volume) regression points."""
    return vol.trips_to_series(hourly_volume_by_zone(spark, data_dir), ("pickup_zone",))


TRIP_QUALITY_PROFILE_SQL = CLASSIFIED_RECORDS_CTE + """
SELECT f0 AS vendor_id, count(*) AS trips,
       count(*) FILTER (WHERE trip_minutes = 0) AS zero_minutes,
       count(*) FILTER (WHERE trip_minutes < 0) AS negative_minutes,
       count(*) FILTER (WHERE distance = 0) AS zero_distance,
       count(*) FILTER (WHERE distance < 0) AS negative_distance,
       CAST(sum(trip_minutes) AS BIGINT) AS sum_minutes
FROM good GROUP BY 1
"""


def trip_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vendor: trips, zero and negative minutes and distances, total minutes."""
    return feed.trip_quality_profile(_good(spark, data_dir, "vendor_id", "trip_minutes", "distance"))


QUARANTINE_REASON_COUNTS_SQL = CLASSIFIED_RECORDS_CTE + """
, outcomes(outcome) AS (
    VALUES ('good'), ('header'), ('short'), ('bad_time'), ('bad_distance'), ('empty_dropoff_zone')
)
SELECT o.outcome, count(c.msg_id) AS records
FROM outcomes o LEFT JOIN classified c ON c.outcome = o.outcome
GROUP BY 1
"""


def quarantine_reason_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per outcome (good, header, each quarantine reason), all six always present."""
    records = raw_records(spark, data_dir).select("msg_id", "value")
    outcomes = rec.distinct_records(rec.classify_records(records).select("msg_id", "outcome"))
    return feed.outcome_counts(outcomes)


REDELIVERED_LINES_SQL = """
WITH rec AS (SELECT DISTINCT msg_id, value FROM trip_messages WHERE value IS NOT NULL AND value <> '')
SELECT value, count(*) AS copies, min(msg_id) AS first_msg_id
FROM rec GROUP BY value HAVING count(*) >= 2
"""


def redelivered_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines found at two or more topic positions, such as producer retries."""
    return feed.redelivered_lines(raw_records(spark, data_dir).select("msg_id", "value"))


LATE_ARRIVALS_BY_PICKUP_DATE_SQL = CLASSIFIED_RECORDS_CTE + """
SELECT CAST(pickup_at AS DATE) AS pickup_date, count(*) AS trips,
       count(*) FILTER (WHERE CAST(published_at AS TIMESTAMP) > dropoff_at + INTERVAL 1 HOUR) AS late,
       count(*) FILTER (WHERE CAST(published_at AS TIMESTAMP) < pickup_at) AS early
FROM good GROUP BY 1
"""


def late_arrivals_by_pickup_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pickup date: good trips, those published over an hour after drop-off, and those published before pickup."""
    trips = _good(spark, data_dir, "pickup_at", "dropoff_at", "published_at")
    return feed.late_arrivals(trips)


def approx_trip_minutes_quantiles_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of trip minutes per pickup zone."""
    return feed.minutes_quantiles(_good(spark, data_dir, "pickup_zone", "trip_minutes"), ("pickup_zone",))


def _zone_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return trips_to_series(spark, data_dir).select("pickup_zone", "x", "y")


TRIP_VOLUME_FORECAST_SQL = CLASSIFIED_RECORDS_CTE + """
, pts AS (
    SELECT f7 AS pickup_zone, hour(date_trunc('hour', pickup_at)) AS x, count(*) AS y
    FROM good GROUP BY f7, date_trunc('hour', pickup_at)
), m AS (
    SELECT pickup_zone, count(*) AS points, avg(x) AS mx, avg(y) AS my, sum(x) AS sx,
           sum(y) AS sy, sum(x * x) AS sxx, sum(x * y) AS sxy, min(x) AS lo, max(x) AS hi
    FROM pts GROUP BY 1
), f AS (
    SELECT pickup_zone, points,
           CASE WHEN lo <> hi THEN (sxy - mx * sy) / (sxx - mx * sx) END AS slope, my, mx
    FROM m
)
SELECT pickup_zone, points, slope, my - slope * mx AS intercept,
       my - slope * mx + 13 * slope AS forecast
FROM f
"""


def trip_volume_forecast(spark: SparkSession, data_dir: str, at: int = FORECAST_HOUR) -> DataFrame:
    """Per pickup zone: closed-form trend of hourly trips on hour of day and its forecast."""
    model = trend.fit_trend(_zone_points(spark, data_dir), ("pickup_zone",))
    return model.withColumn("forecast", F.col("intercept") + F.col("slope") * F.lit(float(at)))


ZONE_TREND_LIBRARY_SQL = CLASSIFIED_RECORDS_CTE + """
, pts AS (
    SELECT f7 AS pickup_zone, hour(date_trunc('hour', pickup_at)) AS x, count(*) AS y
    FROM good GROUP BY f7, date_trunc('hour', pickup_at)
), m AS (
    SELECT pickup_zone, count(*) AS points, avg(x) AS mx, avg(y) AS my, sum(x) AS sx, sum(y) AS sy,
           sum(x * x) AS sxx, sum(x * y) AS sxy, min(x) AS lo, max(x) AS hi
    FROM pts GROUP BY 1
), f AS (
    SELECT pickup_zone, points, mx, my, lo, hi,
           CASE WHEN lo = hi THEN 0 ELSE (sxy - mx * sy) / (sxx - mx * sx) END AS slope
    FROM m
), g AS (
    SELECT pickup_zone, points, CASE WHEN lo = hi THEN my ELSE my - slope * mx END AS intercept, slope FROM f
)
SELECT pickup_zone, points, intercept, slope, intercept + 13 * slope AS prediction FROM g
"""


def zone_trend_library(spark: SparkSession, data_dir: str, at: int = FORECAST_HOUR) -> DataFrame:
    """Per pickup zone: ordinary least-squares line of hourly trips on hour of day, predicted at 13."""
    return trend.fit_linear_model(_zone_points(spark, data_dir), ("pickup_zone",), at)


def zone_speed_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pickup zone and hour of day: moving trips and approximate median and 90th percentile speed.

    Only trips with positive minutes count (a zero-minute trip has speed 0 by
    definition and a negative one is a clock error). Quantiles come from
    mergeable sketches, so a hot zone is summarised per task before the
    shuffle.
    """
    trips = _good(spark, data_dir, "pickup_zone", "pickup_at", "trip_minutes", "avg_speed")
    moving = trips.where(F.col("trip_minutes") > 0)
    q = F.percentile_approx("avg_speed", [0.5, 0.9], feed.QUANTILE_ACCURACY)
    return (
        moving.groupBy("pickup_zone", F.hour("pickup_at").alias("hour_of_day"))
        .agg(F.count(F.lit(1)).alias("trips"), q.alias("_q"))
        .select(
            "pickup_zone",
            "hour_of_day",
            "trips",
            F.col("_q")[0].alias("p50_speed"),
            F.col("_q")[1].alias("p90_speed"),
        )
    )


ZONE_TAXI_BALANCE_SQL = CLASSIFIED_RECORDS_CTE + """
, moves AS (
    SELECT f7 AS zone, date_trunc('hour', pickup_at) AS hour_start, 1 AS departures, 0 AS arrivals FROM good
    UNION ALL
    SELECT f8, date_trunc('hour', dropoff_at), 0, 1 FROM good
), hours AS (
    SELECT zone, hour_start, CAST(sum(departures) AS BIGINT) AS departures, CAST(sum(arrivals) AS BIGINT) AS arrivals FROM moves GROUP BY 1, 2
)
SELECT *, arrivals - departures AS surplus,
       CAST(sum(arrivals - departures) OVER (PARTITION BY zone, CAST(hour_start AS DATE) ORDER BY hour_start) AS BIGINT) AS day_surplus
FROM hours
"""


def zone_taxi_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per zone and hour: taxis leaving, taxis arriving, and the day's running surplus."""
    return vol.zone_balance(_good(spark, data_dir, "pickup_zone", "pickup_at", "dropoff_zone", "dropoff_at"))


# 0-based raw fields that hold money: what the meter showed, the tip, and all that was paid.
MONEY_FIELDS = {"fare": 10, "tip": 13, "total": 16}

_AMOUNT = "CASE WHEN regexp_full_match(trim(a[{0}]), '[+-]?([0-9]{{1,12}}([.][0-9]{{1,2}})?|[.][0-9]{{1,2}})') THEN CAST(trim(a[{0}]) AS DECIMAL(14, 2)) END"

DAILY_REVENUE_BY_ZONE_SQL = CLASSIFIED_RECORDS_CTE + f"""
, once AS (SELECT DISTINCT value, f7, CAST(pickup_at AS DATE) AS pickup_date, string_split(value, ',') AS a FROM good),
priced AS (SELECT f7, pickup_date, {_AMOUNT.format(11)} AS fare, {_AMOUNT.format(14)} AS tip, {_AMOUNT.format(17)} AS total FROM once)
SELECT f7 AS pickup_zone, pickup_date, count(*) AS trips, count(total) AS priced_trips,
       coalesce(sum(fare), 0) AS fares, coalesce(sum(tip), 0) AS tips, coalesce(sum(total), 0) AS revenue
FROM priced GROUP BY 1, 2
"""


def daily_revenue_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pickup zone and day: trips, fares, tips and all that was paid, lines sent twice counted once."""
    fields = rec.split_fields("value")
    money = {name: parse_amount(F.get(fields, i)) for name, i in MONEY_FIELDS.items()}
    lines = raw_records(spark, data_dir).select("msg_id", "value").withColumns(money)
    return feed.daily_revenue(rec.to_trips(lines, keep=("value", *MONEY_FIELDS)))


UNUSUAL_ZONE_HOURS_SQL = CLASSIFIED_RECORDS_CTE + """
, hourly AS (SELECT f7 AS zone, date_trunc('hour', pickup_at) AS hour_start, count(*) AS trips FROM good GROUP BY 1, 2),
asked AS (SELECT DISTINCT zone, hour_start + to_days(7 * CAST(week AS INTEGER)) AS hour_start FROM hourly, range(5) r(week))
SELECT zone, hour_start, CAST(coalesce(max(trips) FILTER (WHERE week = 0), 0) AS BIGINT) AS trips,
       coalesce(sum(trips) FILTER (WHERE week > 0), 0) / 4 AS usual,
       coalesce(max(trips) FILTER (WHERE week = 0), 0) - coalesce(sum(trips) FILTER (WHERE week > 0), 0) / 4 AS change
FROM (
    SELECT a.zone, a.hour_start, h.trips, r.week FROM asked a CROSS JOIN range(5) r(week)
    LEFT JOIN hourly h ON h.zone = a.zone AND h.hour_start = a.hour_start - to_days(7 * CAST(r.week AS INTEGER))
)
WHERE CAST(hour_start AS DATE) IN (SELECT CAST(pickup_at AS DATE) FROM good) GROUP BY 1, 2
"""


def unusual_zone_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pickup zone and hour: trips against the mean of the same hour in the four weeks before."""
    hourly = vol.hourly_volume(_good(spark, data_dir, "pickup_zone", "pickup_at"), ("pickup_zone",))
    return vol.unusual_hours(hourly.withColumnRenamed("pickup_zone", "zone"))


PEAK_TAXIS_BY_DAY_SQL = CLASSIFIED_RECORDS_CTE + """
, started AS (SELECT CAST(pickup_at AS DATE) AS day, count(*) AS trips FROM good GROUP BY 1),
moves AS (
    SELECT pickup_at AS moment, 1 AS change FROM good WHERE dropoff_at > pickup_at
    UNION ALL SELECT dropoff_at, -1 FROM good WHERE dropoff_at > pickup_at
    UNION ALL SELECT CAST(day AS TIMESTAMP), 0 FROM started
), seconds AS (SELECT moment, sum(change) AS change FROM moves GROUP BY 1),
levels AS (SELECT moment, CAST(moment AS DATE) AS day, CAST(sum(change) OVER (ORDER BY moment) AS BIGINT) AS level FROM seconds)
SELECT day, any_value(trips) AS trips, max(level) AS peak, arg_min(moment, (-level, moment)) AS peak_at FROM levels JOIN started USING (day) GROUP BY 1
"""


def peak_taxis_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: the most taxis under way with passengers at one moment, and when that was first."""
    return vol.peak_by_day(_good(spark, data_dir, "pickup_at", "dropoff_at"))


def fare_model(spark: SparkSession, data_dir: str, split_date: dt.date = dt.date(2020, 3, 1)) -> DataFrame:
    """Estimate the fare of each trip from a date on, with a model that learns from the trips before."""
    trips = fares.metered_trips(rec.distinct_records(raw_records(spark, data_dir).select("msg_id", "value")))
    is_earlier = F.col("pickup_at") < F.lit(split_date).cast("timestamp")
    return fares.estimate_fares(trips.where(is_earlier), trips.where(~is_earlier))
