"""Feed health reports: quality profile, reconciliation, redelivery, lateness.

All reports are grouped aggregations with map-side partial aggregation, so a
hot key (a busy vendor or zone) is combined per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.operators.records import BAD_REASONS, OUTCOMES, classify_records

# Relative rank error of the approximate quantiles: 1 / accuracy, here 0.1%,
# ten times inside the 1% the reports promise. A sketch grows with its
# accuracy, and every group of every task keeps one.
QUANTILE_ACCURACY = 1_000


def trip_quality_profile(trips: DataFrame, keys: tuple[str, ...] = ("vendor_id",)) -> DataFrame:
    """Zero and negative durations and distances that pass unfiltered, per vendor."""
    m, d = F.col("trip_minutes"), F.col("distance")
    return trips.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("trips"),
        F.count(F.when(m == 0, 1)).alias("zero_minutes"),
        F.count(F.when(m < 0, 1)).alias("negative_minutes"),
        F.count(F.when(d == 0, 1)).alias("zero_distance"),
        F.count(F.when(d < 0, 1)).alias("negative_distance"),
        F.sum(m.cast("long")).alias("sum_minutes"),
    )


def outcome_counts(outcomes: DataFrame) -> DataFrame:
    """Records per outcome, one row for each of the six outcomes (zero allowed).

    One global aggregation of six conditional counts (each task sends six
    numbers), then unpivoted into rows; no join with a list of outcomes.
    """
    o = F.col("outcome")
    totals = outcomes.agg(*[F.count(F.when(o == name, 1)).alias(name) for name in OUTCOMES])
    stacked = ", ".join(f"'{name}', `{name}`" for name in OUTCOMES)
    return totals.select(F.expr(f"stack({len(OUTCOMES)}, {stacked}) AS (outcome, records)"))


def redelivered_lines(records: DataFrame) -> DataFrame:
    """Lines delivered at two or more distinct positions: ``value, copies, first_msg_id``.

    A record dumped twice under the same ``msg_id`` is one copy. Values compare
    exactly (case, spaces, carriage returns and byte-order marks count).
    """
    lines = records.where(F.col("value").isNotNull() & (F.col("value") != "")).select("msg_id", "value")
    # Few lines come twice. They are found by a hash; only their texts are shuffled and compared.
    hashed = F.xxhash64("value").alias("_hash")
    twice = lines.select("msg_id", hashed).distinct().groupBy("_hash").agg(F.count("*").alias("_n")).where("_n > 1")
    return (
        lines.withColumn("_hash", hashed)
        .join(twice, "_hash", "left_semi")
        .select("msg_id", "value")
        .distinct()
        .groupBy("value")
        .agg(F.count(F.lit(1)).alias("copies"), F.min("msg_id").alias("first_msg_id"))
        .where(F.col("copies") >= 2)
    )


def late_arrivals(trips: DataFrame, lateness_seconds: int = 3600) -> DataFrame:
    """Per UTC pickup date: trips, trips published over ``lateness_seconds`` after
    drop-off (``late``), and trips published before pickup (``early``)."""
    published = F.col("published_at")
    late = published > F.col("dropoff_at") + F.make_dt_interval(secs=F.lit(lateness_seconds))
    return trips.groupBy(F.to_date("pickup_at").alias("pickup_date")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.count(F.when(late, 1)).alias("late"),
        F.count(F.when(published < F.col("pickup_at"), 1)).alias("early"),
    )


def minutes_quantiles(trips: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Exact trip count and approximate median and 90th percentile of minutes.

    ``percentile_approx`` keeps a mergeable sketch per group and task, so a hot
    zone is summarised before the shuffle; each value is an observed one whose
    rank is within ``1 / QUANTILE_ACCURACY`` of the target.
    """
    q = F.percentile_approx("trip_minutes", [0.5, 0.9], QUANTILE_ACCURACY)
    return (
        trips.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("trips"), q.alias("_q"))
        .select(
            *keys,
            "trips",
            F.col("_q")[0].cast("int").alias("p50_minutes"),
            F.col("_q")[1].cast("int").alias("p90_minutes"),
        )
    )


def daily_revenue(lines: DataFrame) -> DataFrame:
    """What passengers paid per pickup zone and day, each raw line counted once.

    ``lines`` has a good trip's ``value``, ``pickup_zone``, ``pickup_at`` and the
    decimals ``fare``, ``tip`` and ``total`` (null where the text is no amount).
    A producer that tries again sends the same line at another position. Lines
    are told apart by 128 bits of hashes, so their texts are not shuffled.
    """
    once = lines.select(
        F.xxhash64("value").alias("_h1"),
        F.xxhash64(F.reverse("value"), "value").alias("_h2"),
        "pickup_zone",
        F.to_date("pickup_at").alias("pickup_date"),
        "fare",
        "tip",
        "total",
    ).distinct()

    def exact_sum(column: str, name: str) -> Column:
        return F.coalesce(F.sum(column), F.lit(0)).cast("decimal(38,2)").alias(name)

    return once.groupBy("pickup_zone", "pickup_date").agg(
        F.count("*").alias("trips"),
        F.count("total").alias("priced_trips"),
        exact_sum("fare", "fares"),
        exact_sum("tip", "tips"),
        exact_sum("total", "revenue"),
    )


def check_uploads(bodies: DataFrame) -> DataFrame:
    """What each uploaded file holds: lines, headers, good trips, bad lines, and trips that another file has too.

    ``bodies`` has one row per ``object_key`` with its ``body``. Lines end in a
    line feed, a carriage return or both. A file that could not be fetched (null
    body) has null counts. Lines of different files are compared by 128 bits of
    hashes, and a line that a file repeats counts each time.
    """
    split = F.split("body", "\r\n|\r|\n", -1)
    ended = F.when(F.element_at(split, -1) == "", F.slice(split, F.lit(1), F.size(split) - 1)).otherwise(split)
    lines = bodies.select("object_key", F.explode(ended).alias("value"))
    read = classify_records(lines).select(
        "object_key", "outcome", F.xxhash64("value").alias("_h1"), F.xxhash64(F.reverse("value"), "value").alias("_h2")
    )
    alike = read.groupBy("object_key", "outcome", "_h1", "_h2").agg(F.count("*").alias("n"))
    # A line is shared if the first and the last of its files differ.
    files = alike.where("outcome = 'good'").groupBy("_h1", "_h2").agg(F.min("object_key").alias("_first"), F.max("object_key").alias("_last"))
    shared = files.where("_first != _last").select("_h1", "_h2", F.lit("good").alias("outcome"), F.lit(True).alias("_shared"))
    n = F.col("n")
    counts = (
        alike.join(shared, ["_h1", "_h2", "outcome"], "left")
        .groupBy("object_key")
        .agg(
            F.sum(n).alias("lines"),
            F.sum(F.when(F.col("outcome") == "header", n)).alias("headers"),
            F.sum(F.when(F.col("outcome") == "good", n)).alias("trips"),
            F.sum(F.when(F.col("outcome").isin(*BAD_REASONS), n)).alias("bad_lines"),
            F.sum(F.when(F.col("_shared"), n)).alias("shared_trips"),
        )
    )
    known = bodies.select("object_key", F.when(F.col("body").isNotNull(), F.lit(0).cast("long")).alias("_none"))
    names = ("lines", "headers", "trips", "bad_lines", "shared_trips")
    return known.join(counts, "object_key", "left").select("object_key", *[F.coalesce(c, "_none").alias(c) for c in names])
