"""Reading the eight-field lines of the output topic and archive.

A line is ``vendorID, pickup, drop-off, minutes, distance, speed, pickup zone,
drop-off zone`` joined by commas, times as ``EEE MMM dd HH:mm:ss UTC yyyy``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.functions.numbers import parse_float_text, parse_int_text
from tripflow.functions.timestamps import parse_feed_time
from tripflow.functions.trip import LINE_HEADER
from tripflow.operators.records import split_fields

LINE_FIELDS = len(LINE_HEADER)


def parse_out_lines(records: DataFrame, id_column: str = "msg_id") -> DataFrame:
    """Accepted output lines as typed trips.

    A line is accepted when it has exactly eight fields, both times read in
    UTC, the minutes are an integer and distance and speed are decimal float
    text (``NaN`` allowed). Null, empty and rejected lines give no row.
    """
    a = split_fields("value")
    fields = records.where(F.col("value").isNotNull()).select(id_column, a.alias("a"))

    def f(i: int) -> F.Column:
        return F.get(F.col("a"), i)

    typed = fields.select(
        id_column,
        F.size("a").alias("_n"),
        f(0).alias("vendor_id"),
        parse_feed_time(f(1)).alias("pickup_at"),
        parse_feed_time(f(2)).alias("dropoff_at"),
        parse_int_text(f(3)).alias("trip_minutes"),
        parse_float_text(f(4)).alias("distance"),
        parse_float_text(f(5)).alias("avg_speed"),
        f(6).alias("pickup_zone"),
        f(7).alias("dropoff_zone"),
    )
    accepted = (
        (F.col("_n") == LINE_FIELDS)
        & F.col("pickup_at").isNotNull()
        & F.col("dropoff_at").isNotNull()
        & F.col("trip_minutes").isNotNull()
        & F.col("distance").isNotNull()
        & F.col("avg_speed").isNotNull()
    )
    return typed.where(accepted).drop("_n")


def split_archive_line(value: F.Column | str = "value") -> list[F.Column]:
    """The eight header columns of an archive line: texts unchanged, missing fields null."""
    a = split_fields(value)
    return [F.get(a, i).alias(name) for i, name in enumerate(LINE_HEADER)]
