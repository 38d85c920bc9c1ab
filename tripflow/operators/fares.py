"""Estimating fares from distance, pickup zone and time of day.

The model is a line of fare on distance, with what trips from a zone and trips
of an hour cost more or less than that on average. All of it follows from exact
sums of cents, so the same trips always give the same model.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.operators.records import split_fields
from tripflow.operators.trend import fit_trend

# A price or a distance: optional minus, up to nine digits and up to two decimals.
METERED = r"^-?([0-9]{1,9}(\.[0-9]{1,2})?|\.[0-9]{1,2})\z"
EXACT_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"

#: Longer trips are typing errors more often than not; the line is drawn without them.
LONGEST_MILES = 100
#: Trips that a zone or an hour must outweigh before its own mean counts more than none.
PRIOR = 50


def metered_trips(records: DataFrame) -> DataFrame:
    """Records with an exact pickup time, a distance and a fare: ``msg_id, pickup_at, miles, fare, zone, hour``."""

    def number(i: int) -> Column:
        text = F.get("_fields", i)
        return F.when(text.rlike(METERED), text.try_cast("decimal(11,2)"))

    time = F.get("_fields", 1)
    read = records.select("msg_id", split_fields("value").alias("_fields")).select(
        "msg_id",
        F.when(time.rlike(EXACT_TIME), F.try_to_timestamp(time, F.lit("yyyy-MM-dd HH:mm:ss"))).alias("pickup_at"),
        # A meter that runs backwards has still gone that far.
        F.abs(number(4)).alias("miles"),
        number(10).alias("fare"),
        F.coalesce(F.get("_fields", 7), F.lit("")).alias("zone"),
    )
    usable = read.where("pickup_at IS NOT NULL AND miles IS NOT NULL AND fare IS NOT NULL")
    return usable.withColumn("hour", F.hour("pickup_at"))


def _surcharge(trips: DataFrame, key: str, off: Column) -> DataFrame:
    """What trips of one zone or hour cost beyond the line, drawn towards nothing while they are few."""
    return trips.groupBy(key).agg((F.sum(off).cast("double") / (F.count("*") + PRIOR)).alias(f"{key}_surcharge"))


def estimate_fares(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """The fares that ``earlier`` trips suggest for ``later`` ones: ``msg_id, fare, estimate``.

    Both are :func:`metered_trips`. Without earlier trips there are no estimates.
    """
    # Whole hundredths, as the fit adds up integers.
    cents = earlier.where(F.col("miles") <= LONGEST_MILES).select((F.col("miles") * 100).cast("int").alias("x"), (F.col("fare") * 100).cast("long").alias("y"))
    mean = earlier.agg(F.avg("fare").cast("double").alias("mean"), F.count("*").alias("n")).first()
    if not mean.n:
        return later.select("msg_id", "fare", F.lit(None).cast("double").alias("estimate")).limit(0)
    line = fit_trend(cents, ()).first()
    # Trips of one length only: no line, but a mean.
    slope, start = (0.0, mean.mean) if line.slope is None else (line.slope, line.intercept / 100)
    by_distance = F.lit(start) + F.lit(slope) * F.least("miles", F.lit(LONGEST_MILES))
    off = F.col("fare") - by_distance.cast("decimal(11,2)")
    sane = earlier.where(F.col("miles") <= LONGEST_MILES)
    zones, hours = _surcharge(sane, "zone", off), _surcharge(sane, "hour", off)
    known = later.join(zones, "zone", "left").join(F.broadcast(hours), "hour", "left")
    surcharges = F.coalesce("zone_surcharge", F.lit(0.0)) + F.coalesce("hour_surcharge", F.lit(0.0))
    return known.select("msg_id", "fare", (by_distance + surcharges).alias("estimate"))
