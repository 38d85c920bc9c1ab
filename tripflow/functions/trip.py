"""Trip arithmetic and rendering as column expressions.

Minutes truncate toward zero and speed is computed in 32-bit float steps, as
the feed's consumers expect. Spark widens float arithmetic to double, so each
step is cast back to float; for division and multiplication of float32
operands this gives exactly the float32 result.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripflow.functions.timestamps import DOC_TIME_FORMAT, format_feed_time

# Field names of the search document, in document order, as the index
# consumers know them, with the trip column each one carries.
DOC_FIELDS = (
    ("vendorID", "vendor_id"),
    ("puDT", "pickup_at"),
    ("doDT", "dropoff_at"),
    ("diffDT", "trip_minutes"),
    ("distance", "distance"),
    ("avgSpeed", "avg_speed"),
    ("puLID", "pickup_zone"),
    ("doLID", "dropoff_zone"),
    ("ts", "ingested_at"),
)

# Header of the eight-field output line and of every archive file.
LINE_HEADER = (
    "vendorID",
    "pickup_datetime",
    "dropoff_datetime",
    "trip_time",
    "distance",
    "average_speed",
    "PULocationID",
    "DOLocationID",
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trip_minutes(pickup: Column | str, dropoff: Column | str) -> Column:
    """Whole minutes from pickup to drop-off, truncated toward zero.

    -90 s gives -1 and -59 s gives 0; negative and multi-day trips are kept.
    Beyond 32 bits (some four thousand years) the count wraps around, so a trip
    always has minutes.
    """
    elapsed = F.unix_seconds(_col(dropoff)) - F.unix_seconds(_col(pickup))
    minutes = (elapsed / F.lit(60)).cast("long")
    return (F.pmod(minutes + F.lit(2**31), F.lit(2**32)) - F.lit(2**31)).cast("int")


def avg_speed(distance: Column | str, minutes: Column | str) -> Column:
    """Miles per hour from the truncated minutes, in float32 steps.

    0 when minutes is 0, else float32(float32(distance / minutes) * 60).
    """
    distance, minutes = _col(distance), _col(minutes)
    per_minute = (distance / minutes).cast("float")
    return F.when(minutes == 0, F.lit(0.0).cast("float")).otherwise(
        (per_minute * F.lit(60.0)).cast("float")
    )


def now_literal(now: dt.datetime | None) -> Column:
    """The batch clock: a fixed instant when given, else the query's current time.

    ``current_timestamp()`` is evaluated once per query (once per micro-batch in
    streaming), so every row of a batch carries the same reading. A naive
    ``datetime`` is taken as UTC.
    """
    if now is None:
        return F.current_timestamp()
    if now.tzinfo is None:
        now = now.replace(tzinfo=dt.timezone.utc)
    return F.timestamp_seconds(F.lit(int(now.timestamp())))


def ingest_epoch(now: Column) -> Column:
    """Whole epoch seconds of the batch clock."""
    return F.unix_seconds(now)


def daily_index_name(prefix: str, now: Column) -> Column:
    """Search index of a batch: prefix plus the UTC date of the batch clock."""
    return F.concat(F.lit(prefix), F.date_format(now, "yyyyMMdd"))


def format_trip_line() -> Column:
    """The eight-field output line of a typed trip (columns named as in a trip row).

    Fields are joined by commas without quoting; times read like
    ``Wed Jan 01 00:28:15 UTC 2020``; floats use the shortest text that reads
    back as the same float32 (``5.0``, ``28.800001``, ``1.5E-4``), which is
    what Spark's float-to-string cast produces. Good trips have no null
    field, so no field is skipped.
    """
    return F.concat_ws(
        ",",
        F.col("vendor_id"),
        format_feed_time("pickup_at"),
        format_feed_time("dropoff_at"),
        F.col("trip_minutes").cast("string"),
        F.col("distance").cast("string"),
        F.col("avg_speed").cast("string"),
        F.col("pickup_zone"),
        F.col("dropoff_zone"),
    )


def trip_json() -> Column:
    """The search document of a typed trip as JSON text.

    Keys follow the index's field names; times are ``yyyy-MM-ddTHH:mm:ssZ``.
    """
    doc = F.struct(*[F.col(src).alias(key) for key, src in DOC_FIELDS])
    return F.to_json(doc, {"timestampFormat": DOC_TIME_FORMAT, "timeZone": "UTC"})
