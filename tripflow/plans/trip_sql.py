"""Reference SQL (DuckDB dialect) for the trip-record rules.

These statements restate the record rules independently of the Spark code so
that tests can compare the two over the same tables, registered as views under
their table names. The shared part is :data:`CLASSIFIED_RECORDS_CTE`: one row
per distinct record with its outcome and parsed trip fields.
"""

from __future__ import annotations

# Lenient yyyy-MM-dd HH:mm:ss prefix: six unsigned digit runs.
_TIME_RE = "^([0-9]{1,4})-([0-9]{1,4})-([0-9]{1,4}) ([0-9]{1,4}):([0-9]{1,4}):([0-9]{1,4})"

# Decimal float text with optional sign, point and exponent.
_FLOAT_RE = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def _group(col: str, i: int) -> str:
    return f"TRY_CAST(regexp_extract({col}, '{_TIME_RE}', {i}) AS BIGINT)"


def lenient_time_sql(col: str) -> str:
    """SQL expression: lenient timestamp of a text column, or NULL."""
    month0 = f"({_group(col, 2)} - 1)"
    return (
        f"CASE WHEN regexp_matches({col}, '{_TIME_RE}') THEN "
        f"make_timestamp({_group(col, 1)} + CAST(floor({month0} / 12) AS BIGINT), "
        f"(({month0} % 12) + 12) % 12 + 1, 1, 0, 0, 0)"
        f" + to_days(CAST({_group(col, 3)} - 1 AS INTEGER))"
        f" + to_hours({_group(col, 4)}) + to_minutes({_group(col, 5)})"
        f" + to_seconds({_group(col, 6)}) END"
    )


def distance_sql(col: str) -> str:
    """SQL expression: float32 distance of a text column, or NULL."""
    t = f"trim({col})"
    return (
        f"CASE WHEN regexp_full_match({t}, '{_FLOAT_RE}') AND isfinite(TRY_CAST({t} AS FLOAT))"
        f" THEN TRY_CAST({t} AS FLOAT) END"
    )


# One row per distinct record: msg_id, value, published_at, n (field count),
# f0 f1 f2 f4 f7 f8, pickup_at, dropoff_at, distance, trip_minutes, avg_speed,
# outcome.
FEED_RECORDS = "SELECT DISTINCT msg_id, value, published_at FROM trip_messages"
CLASSIFIED_RECORDS_CTE = f"""
WITH rec AS (
    {FEED_RECORDS}
), fields AS (
    SELECT msg_id, value, published_at, string_split(value, ',') AS a FROM rec
), kept AS (
    SELECT msg_id, value, published_at, len(a) AS n,
           a[1] AS f0, a[2] AS f1, a[3] AS f2, a[5] AS f4, a[8] AS f7, a[9] AS f8
    FROM fields
), parsed AS (
    SELECT *,
           {lenient_time_sql('f1')} AS pickup_at,
           {lenient_time_sql('f2')} AS dropoff_at,
           {distance_sql('f4')} AS distance,
           contains(value, 'VendorID')
             AND contains(concat_ws(',', f0, f1, f2, f4, f7, f8), 'VendorID') AS is_header
    FROM kept
), derived AS (
    SELECT *,
           CAST(trunc(date_diff('second', pickup_at, dropoff_at) / 60) AS INTEGER) AS trip_minutes
    FROM parsed
), classified AS (
    SELECT *,
           CASE WHEN trip_minutes = 0 THEN CAST(0 AS FLOAT)
                ELSE CAST(CAST(CAST(distance AS DOUBLE) / trip_minutes AS FLOAT) * CAST(60 AS FLOAT) AS FLOAT)
           END AS avg_speed,
           CASE WHEN value IS NULL THEN 'short'
                WHEN is_header THEN 'header'
                WHEN n < 9 THEN 'short'
                WHEN pickup_at IS NULL OR dropoff_at IS NULL THEN 'bad_time'
                WHEN distance IS NULL THEN 'bad_distance'
                WHEN f8 = '' THEN 'empty_dropoff_zone'
                ELSE 'good' END AS outcome
    FROM derived
), good AS (
    SELECT * FROM classified WHERE outcome = 'good'
)
"""
