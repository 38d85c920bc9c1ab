"""Raw trip lines to typed trips: projection, header removal, typing, quarantine.

A raw record carries one line of a trip CSV file in ``value``. The line is
split on every comma (quotes are not special, empty fields are kept) and six
fields are kept: 0 vendor, 1 pickup time, 2 drop-off time, 4 distance,
7 pickup zone, 8 drop-off zone.

Every distinct record gets exactly one outcome:

- ``header``: the kept fields that exist, joined by commas, contain the marker;
- ``good``: 9+ fields, both times parse, the distance is finite and the
  drop-off zone is non-empty;
- otherwise the first reason that applies: ``short`` (null value or fewer than
  nine fields), ``bad_time``, ``bad_distance``, ``empty_dropoff_zone``.

No quality filter applies to good trips: negative or zero minutes and
distances, empty vendors and empty pickup zones all pass.

All of it is one narrow projection of built-in expressions: no shuffle, no
Python, and the same code serves batch and streaming plans.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.functions.numbers import parse_distance
from tripflow.functions.timestamps import parse_trip_time
from tripflow.functions.trip import avg_speed, ingest_epoch, now_literal, trip_minutes

# The marker that identifies a CSV header line in the kept fields.
HEADER_MARKER = "VendorID"

# 0-based positions of the raw fields a trip needs.
KEPT_FIELDS = (0, 1, 2, 4, 7, 8)

# A raw line needs at least this many fields to become a trip.
MIN_TRIP_FIELDS = 9

# Outcomes of a record, in reporting order.
OUTCOMES = ("good", "header", "short", "bad_time", "bad_distance", "empty_dropoff_zone")
BAD_REASONS = OUTCOMES[2:]

# Columns of a typed trip, in warehouse-table order.
TRIP_COLUMNS = (
    "vendor_id",
    "pickup_at",
    "dropoff_at",
    "trip_minutes",
    "distance",
    "avg_speed",
    "pickup_zone",
    "dropoff_zone",
    "ingested_at",
)


def distinct_records(records: DataFrame) -> DataFrame:
    """One row per record position.

    Rows equal in ``msg_id`` are whole copies (overlapping dumps), so a plain
    ``distinct`` over the selected columns is an exact de-duplication by
    ``msg_id``. It plans as a hash aggregate with a map-side partial step, and
    callers apply it to the narrowest projection they need so that the
    shuffle moves as few bytes as possible.
    """
    return records.distinct()


def split_fields(value: Column | str = "value") -> Column:
    """Split a raw line on every comma, keeping empty and trailing fields."""
    value = F.col(value) if isinstance(value, str) else value
    return F.split(value, ",", -1)


def _with_fields(records: DataFrame) -> DataFrame:
    return records.withColumn("_fields", split_fields("value"))


def _field(i: int) -> Column:
    return F.get(F.col("_fields"), i)


def _is_header(marker: str) -> Column:
    kept = F.concat_ws(",", *[_field(i) for i in KEPT_FIELDS])
    # The raw line is scanned first; the kept fields are only joined for the
    # rare lines that contain the marker at all.
    return F.when(F.col("value").contains(marker), kept.contains(marker)).otherwise(F.lit(False))


def project_trip_fields(records: DataFrame) -> DataFrame:
    """The six kept fields as text (null when the line is too short), and the field count."""
    with_fields = _with_fields(records.where(F.col("value").isNotNull()))
    return with_fields.select(
        "msg_id",
        *[_field(i).alias(f"f{i}") for i in KEPT_FIELDS],
        F.size("_fields").alias("n_fields"),
    )


def drop_headers(records: DataFrame, marker: str = HEADER_MARKER) -> DataFrame:
    """Records whose kept fields do not contain the header marker.

    Headers can occur anywhere in the stream (every file that was appended
    begins with one). A marker in a discarded field does not make a header.
    """
    with_fields = _with_fields(records.where(F.col("value").isNotNull()))
    return with_fields.where(~_is_header(marker)).drop("_fields")


def classify_records(records: DataFrame, marker: str = HEADER_MARKER) -> DataFrame:
    """Add ``outcome`` and the parsed trip fields to every record.

    Added columns: ``outcome``, ``vendor_id``, ``pickup_at``, ``dropoff_at``,
    ``distance``, ``pickup_zone``, ``dropoff_zone``. Parsed values are only
    meaningful on ``good`` rows.
    """
    parsed = _with_fields(records).select(
        "*",
        _is_header(marker).alias("_header"),
        F.size("_fields").alias("_n"),
        _field(0).alias("vendor_id"),
        parse_trip_time(_field(1)).alias("pickup_at"),
        parse_trip_time(_field(2)).alias("dropoff_at"),
        parse_distance(_field(4)).alias("distance"),
        _field(7).alias("pickup_zone"),
        _field(8).alias("dropoff_zone"),
    )
    outcome = (
        F.when(F.col("value").isNull(), F.lit("short"))
        .when(F.col("_header"), F.lit("header"))
        .when(F.col("_n") < MIN_TRIP_FIELDS, F.lit("short"))
        .when(F.col("pickup_at").isNull() | F.col("dropoff_at").isNull(), F.lit("bad_time"))
        .when(F.col("distance").isNull(), F.lit("bad_distance"))
        .when(F.col("dropoff_zone") == "", F.lit("empty_dropoff_zone"))
        .otherwise(F.lit("good"))
    )
    return parsed.withColumn("outcome", outcome).drop("_fields", "_header", "_n")


def good_trips(
    classified: DataFrame, now: Column | None = None, keep: tuple[str, ...] = (), on_error: str = "quarantine"
) -> DataFrame:
    """Typed trips of the ``good`` rows of a classified frame.

    Returns ``msg_id``, ``*keep`` and the trip columns. ``now`` is the batch
    clock; ``ingested_at`` is its epoch seconds. With ``on_error="fail"`` a
    line that is neither good nor a header fails the query with its reason
    instead of being left to the quarantine.

    Good rows are emitted with ``inline`` over a one-element array that is
    null for other rows (explode used as a flat map) rather than a filter on
    ``outcome``: the optimizer would push such a filter below the projection
    and evaluate every parse twice, while a generator keeps the parsed columns
    computed once.
    """
    now = F.current_timestamp() if now is None else now
    minutes = trip_minutes("pickup_at", "dropoff_at")
    with_minutes = classified.select(
        "msg_id",
        *keep,
        "vendor_id",
        "pickup_at",
        "dropoff_at",
        minutes.alias("trip_minutes"),
        "distance",
        "pickup_zone",
        "dropoff_zone",
        ingest_epoch(now).alias("ingested_at"),
        "outcome",
    )
    trip = F.struct(
        "msg_id",
        *keep,
        "vendor_id",
        "pickup_at",
        "dropoff_at",
        "trip_minutes",
        "distance",
        avg_speed(F.col("distance"), F.col("trip_minutes")).alias("avg_speed"),
        "pickup_zone",
        "dropoff_zone",
        "ingested_at",
    )
    emitted = F.when(F.col("outcome") == "good", F.array(trip))
    if on_error == "fail":
        failure = F.raise_error(F.concat(F.lit("bad trip line at "), F.col("msg_id").cast("string"), F.lit(": "), F.col("outcome")))
        emitted = emitted.when(F.col("outcome").isin(*BAD_REASONS) & failure.isNull(), F.lit(None))
    elif on_error != "quarantine":
        raise ValueError(f"on_error must be 'quarantine' or 'fail', not {on_error!r}")
    return with_minutes.select(F.inline(emitted))


def to_trips(
    records: DataFrame,
    now: dt.datetime | Column | None = None,
    marker: str = HEADER_MARKER,
    keep: tuple[str, ...] = (),
    on_error: str = "quarantine",
) -> DataFrame:
    """Type and derive every good raw record.

    ``now`` is the processing clock (a ``datetime`` or a timestamp column);
    every row of one query or micro-batch carries the same ``ingested_at``.
    Bad lines are skipped (see :func:`quarantine_bad_lines`), or fail the query
    with ``on_error="fail"``.
    """
    clock = now if isinstance(now, Column) else now_literal(now)
    return good_trips(classify_records(records, marker), clock, keep, on_error)


def quarantine_bad_lines(records: DataFrame, marker: str = HEADER_MARKER) -> DataFrame:
    """Records that are neither headers nor good trips, with the reason.

    The value is kept unchanged, null included, so bad lines can be inspected
    and replayed instead of failing the job.
    """
    classified = classify_records(records, marker).select("msg_id", "value", "outcome")
    # Emitted through a generator, like good trips, so the parse runs once.
    bad = F.struct("msg_id", "value", F.col("outcome").alias("reason"))
    return classified.select(F.inline(F.when(F.col("outcome").isin(*BAD_REASONS), F.array(bad))))
