"""Per-zone hourly trip counts over the raw stream.

Two forms:

- :func:`start_hourly_volume` keeps every (zone, hour) count up to date and
  never drops a late line. Counts live in the checkpointed state store; each
  micro-batch appends the counts it changed to a changelog folder under the
  batch's own sub-folder (a replay rewrites that sub-folder), and
  :func:`read_hourly_volume` gives the latest count per key.
- :func:`start_hourly_volume_watermarked` finalises each hour once the
  watermark on pickup time passes it plus a lateness allowance, emits it once
  to a file sink, and drops lines that arrive after that. Pickup clocks can be
  junk (years in the future), which would drag the watermark forward; a trip
  whose pickup lies more than ``max_clock_skew`` after its publish time is
  therefore treated as a clock error and not counted;
  :func:`start_clock_errors` keeps those trips with the reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripflow.operators.records import classify_records, good_trips
from tripflow.operators.volume import hour_start
from tripflow.streaming.etl import raw_stream

KEYS = ("pickup_zone", "hour_start")


def _good_stream(spark: SparkSession, source: str, dedupe: bool = True, **read) -> DataFrame:
    """Position, zone and times of every good trip, each position once.

    Lines are typed before copies are dropped, so that few columns are shuffled
    and not the text. Copies of a record are equal, so the order does not matter.
    """
    records = raw_stream(spark, source, dedupe=False, **read)
    trips = good_trips(classify_records(records), F.col("_clock"), keep=("published_at",))
    trips = trips.select("msg_id", "pickup_zone", "pickup_at", "published_at")
    return trips.dropDuplicates(["msg_id"]) if dedupe and read.get("kafka_options") is None else trips


def start_hourly_volume(
    spark: SparkSession, source: str, changelog: str, checkpoint: str, available_now: bool = False,
    trigger: str = "3 seconds", **read,
) -> StreamingQuery:
    """Start the always-current per-zone hourly counts."""
    counts = (
        _good_stream(spark, source, **read)
        .groupBy("pickup_zone", hour_start("pickup_at").alias("hour_start"))
        .agg(F.count(F.lit(1)).alias("trips"))
    )

    def append_changes(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite").parquet(
            f"{changelog.rstrip('/')}/batch_id={batch_id}"
        )

    writer = counts.writeStream.outputMode("update").foreachBatch(append_changes).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)
    return writer.start()


def read_hourly_volume(spark: SparkSession, changelog: str) -> DataFrame:
    """The latest count of every (zone, hour) in a changelog folder."""
    changes = spark.read.parquet(changelog)
    return changes.groupBy(*KEYS).agg(F.max(F.struct("batch_id", "trips")).alias("_c")).select(
        *KEYS, F.col("_c.trips").alias("trips")
    )


def _is_clock_error(max_clock_skew: str) -> Column:
    return F.col("pickup_at") > F.col("published_at") + F.expr(f"INTERVAL {max_clock_skew}")


def start_clock_errors(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    max_clock_skew: str = "1 day",
    available_now: bool = False,
    trigger: str = "3 seconds",
    **read,
) -> StreamingQuery:
    """Start writing the trips that the finalised counts set aside: position, times, zone and reason.

    Run it beside :func:`start_hourly_volume_watermarked` with the same
    ``max_clock_skew``; together they account for every good trip but late ones.
    """
    trips = _good_stream(spark, source, **read).where(_is_clock_error(max_clock_skew))
    writer = (
        trips.select("msg_id", "pickup_zone", "pickup_at", "published_at", F.lit("pickup_after_publishing").alias("reason"))
        .writeStream.format("parquet")
        .option("path", output)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)
    return writer.start()


def start_hourly_volume_watermarked(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    lateness: str = "2 hours",
    max_clock_skew: str = "1 day",
    available_now: bool = False,
    trigger: str = "3 seconds",
    **read,
) -> StreamingQuery:
    """Start the finalised per-zone hourly counts with a lateness allowance."""
    trips = _good_stream(spark, source, **read).where(~_is_clock_error(max_clock_skew))
    counts = (
        trips.withWatermark("pickup_at", lateness)
        .groupBy("pickup_zone", F.window("pickup_at", "1 hour").alias("w"))
        .agg(F.count(F.lit(1)).alias("trips"))
        .select("pickup_zone", F.col("w.start").alias("hour_start"), "trips")
    )
    writer = (
        counts.writeStream.outputMode("append")
        .format("parquet")
        .option("path", output)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)
    return writer.start()
