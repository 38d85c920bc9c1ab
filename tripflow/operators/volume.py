"""Hourly trip volume: counting good trips per calendar hour of pickup.

Counts are one grouped aggregation. Spark computes a partial count on the map
side before the shuffle, so a hot key (one pickup zone carries about a tenth of
all trips) only sends one partial row per task and hour, not its raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def hour_start(ts: F.Column | str = "pickup_at") -> F.Column:
    """The UTC calendar hour a timestamp falls in."""
    return F.date_trunc("hour", F.col(ts) if isinstance(ts, str) else ts)


def hourly_volume(trips: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Good trips per ``keys`` and pickup hour: ``*keys, hour_start, trips``.

    ``trips`` holds one row per trip (a line at two topic positions is two
    trips). Hours without trips are absent.
    """
    return trips.groupBy(*keys, hour_start("pickup_at").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("trips")
    )


def trips_to_series(hourly: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Hourly counts as regression points: ``x`` = hour of day, ``y`` = trips."""
    return hourly.select(
        *keys,
        "hour_start",
        F.hour("hour_start").alias("x"),
        F.col("trips").alias("y"),
    )


def zone_balance(trips: DataFrame) -> DataFrame:
    """Taxis that leave and reach each zone per hour, and the surplus since the day began.

    A trip is two events: it leaves its pickup zone in the hour of pickup and
    reaches its drop-off zone in that of drop-off. Both are counted in one
    aggregation; the running sum goes over hours, at most 24 rows a zone and day.
    """
    left = F.struct(F.col("pickup_zone").alias("zone"), hour_start("pickup_at").alias("hour_start"), F.lit(1).alias("left"))
    reached = F.struct(F.col("dropoff_zone").alias("zone"), hour_start("dropoff_at").alias("hour_start"), F.lit(0).alias("left"))
    hours = trips.select(F.inline(F.array(left, reached))).groupBy("zone", "hour_start").agg(
        F.sum("left").alias("departures"), F.sum(1 - F.col("left")).alias("arrivals")
    )
    so_far = Window.partitionBy("zone", F.to_date("hour_start")).orderBy("hour_start").rowsBetween(Window.unboundedPreceding, 0)
    surplus = hours.withColumn("surplus", F.col("arrivals") - F.col("departures"))
    return surplus.withColumn("day_surplus", F.sum("surplus").over(so_far))


def unusual_hours(hourly: DataFrame, keys: tuple[str, ...] = ("zone",), weeks: int = 4) -> DataFrame:
    """Each hour's trips against the mean of the same hour in the ``weeks`` before.

    ``hourly`` has ``*keys, hour_start, trips``. Every count is handed on to the
    hours it is compared with, so silent hours with earlier trips have a row too.
    Only days on which anything happened count, so the result ends with the data.
    """
    later = F.explode(F.sequence(F.lit(0), F.lit(weeks))).alias("_weeks")
    handed = hourly.select(*keys, "hour_start", "trips", later)
    handed = handed.withColumn("hour_start", F.col("hour_start") + F.make_dt_interval(F.col("_weeks") * 7))
    now = F.col("_weeks") == 0
    compared = handed.groupBy(*keys, "hour_start").agg(
        F.coalesce(F.sum(F.when(now, F.col("trips"))), F.lit(0)).alias("trips"),
        (F.coalesce(F.sum(F.when(~now, F.col("trips"))), F.lit(0)) / weeks).alias("usual"),
    )
    days = hourly.select(F.to_date("hour_start").alias("_day")).distinct()
    known = compared.join(days, F.to_date("hour_start") == F.col("_day"), "left_semi")
    return known.withColumn("change", F.col("trips") - F.col("usual"))


def peak_by_day(trips: DataFrame) -> DataFrame:
    """Per day of pickup: its trips, the most under way at one moment, and the first such moment.

    A trip is under way from pickup until just before drop-off. Trips are first
    added up by second. The level at midnight follows from the sums of all days
    before, so each day is then worked through by itself.
    """
    moves = F.array(
        F.struct(F.col("pickup_at").alias("at"), F.lit(1).alias("change")), F.struct(F.col("dropoff_at").alias("at"), F.lit(-1).alias("change"))
    )
    driven = trips.where(F.col("dropoff_at") > F.col("pickup_at")).select(F.inline(moves))
    by_second = driven.groupBy("at").agg(F.sum("change").alias("change")).withColumn("day", F.to_date("at"))
    started = trips.groupBy(F.to_date("pickup_at").alias("day")).agg(F.count("*").alias("trips"))
    midnights = started.select(F.col("day").cast("timestamp").alias("at"), F.lit(0).cast("long").alias("change"), "day")
    # One row per day, in one task.
    before = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = by_second.unionByName(midnights).groupBy("day").agg(F.sum("change").alias("change"))
    days = days.select("day", F.coalesce(F.sum("change").over(before), F.lit(0)).alias("at_midnight")).join(started, "day")
    # Rows of the same second count together, also at midnight.
    so_far = Window.partitionBy("day").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    levels = by_second.unionByName(midnights).withColumn("level", F.sum("change").over(so_far))
    best = levels.groupBy("day").agg(F.max(F.struct("level", (-F.unix_micros("at")).alias("earliest"))).alias("best"))
    return days.join(best, "day").select(
        "day", "trips", (F.col("at_midnight") + F.col("best.level")).alias("peak"), F.timestamp_micros(-F.col("best.earliest")).alias("peak_at")
    )
