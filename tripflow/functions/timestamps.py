"""Timestamp parsing and formatting as column expressions.

Everything here is a built-in Spark expression, so it runs inside whole-stage
codegen on the executors and works the same in batch and streaming plans.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Pickup and drop-off text of the raw feed: yyyy-MM-dd HH:mm:ss, read leniently.
# Six unsigned digit runs with the separators '-', '-', ' ', ':', ':'; text
# after the seconds is ignored.
LENIENT_TRIP_TIME = r"^([0-9]+)-([0-9]+)-([0-9]+) ([0-9]+):([0-9]+):([0-9]+)"

# The usual form, which a plain cast reads; dates that don't exist give null there.
FULL_TRIP_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"

# The lenient form with a year of at most five digits. Spark's parser fails the job, even
# in its "try" form, on a year that a timestamp cannot hold (after 294247).
NEAR_TRIP_TIME = r"^([0-9]{1,5})-([0-9]+)-([0-9]+) ([0-9]+):([0-9]+):([0-9]+)"

# Years further than this from year 0 are beyond any timestamp.
MAX_YEAR = 1_000_000

# Seconds from the epoch that a timestamp in microseconds can hold.
MAX_EPOCH_SECONDS = (2**63 - 1) // 1_000_000

# Hour column of the volume sheet: yyyy/M/d H:m, matched exactly.
SHEET_HOUR = r"^([0-9]{4})/([0-9]{1,2})/([0-9]{1,2}) ([0-9]{1,2}):([0-9]{1,2})\z"

# Times on the output topic and in the archive, in English, always UTC:
# 'EEE MMM dd HH:mm:ss UTC yyyy', e.g. Wed Jan 01 00:28:15 UTC 2020.
FEED_TIME_FORMAT = "EEE MMM dd HH:mm:ss 'UTC' yyyy"
FEED_TIME_PARSE = "MMM dd HH:mm:ss 'UTC' yyyy"

# Times in search documents: yyyy-MM-ddTHH:mm:ssZ in UTC.
DOC_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss'Z'"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_trip_time(text: Column | str) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` leniently into a UTC timestamp.

    Out-of-range fields roll over the way a lenient calendar does: day 30 of
    February is March 1st, hour 24 is the next day, month 13 is January of the
    next year. Unpadded numbers are accepted and anything after the seconds is
    ignored (``.5``, `` EST``). Other shapes (``T`` separator, slashes, empty,
    leading spaces) give null.

    The session time zone must be UTC (jobs set it with
    :func:`tripflow.session.use_utc`).
    """
    text = _col(text)
    # Nearly every row is in the usual form and is cast, which is several times as fast
    # as a parser with a pattern. The rest is read inside a lambda: its long expression
    # then stays out of the code generated for all rows, which is compiled only if short.
    usual = F.when(text.rlike(FULL_TRIP_TIME), text.try_cast("timestamp"))
    return F.coalesce(usual, F.get(F.transform(F.array(text), _parse_unusual), F.lit(0)))


def _parse_unusual(text: Column) -> Column:
    """Timestamp of text with unpadded or out-of-range fields, or with more after the seconds."""
    # In-range values parse directly, referencing the extracted prefix once;
    # only out-of-range fields take the roll-over path.
    near = F.try_to_timestamp(F.regexp_extract(text, NEAR_TRIP_TIME, 0), F.lit("y-M-d H:m:s"))
    return F.coalesce(near, _rolled_over(F.regexp_extract(text, LENIENT_TRIP_TIME, 0)))


def _rolled_over(prefix: Column) -> Column:
    """Timestamp of a matched prefix with out-of-range fields rolled over.

    The first day of the normalised month plus days, hours, minutes and
    seconds as offsets. Numbers too large for a timestamp give null.
    """
    # One separator character lets split take its non-regex fast path.
    parts = F.split(F.translate(prefix, "- :", ",,,"), ",")
    year = F.get(parts, 0).try_cast("long")
    month0 = F.get(parts, 1).try_cast("long") - 1
    day = F.get(parts, 2).try_cast("long")
    hour = F.get(parts, 3).try_cast("long")
    minute = F.get(parts, 4).try_cast("long")
    second = F.get(parts, 5).try_cast("long")
    years = F.try_add(year, F.floor(month0 / 12).cast("long"))
    first_of_month = F.make_date(
        F.when(years.between(-MAX_YEAR, MAX_YEAR), years).cast("int"), (F.pmod(month0, F.lit(12)) + 1).cast("int"), F.lit(1)
    )
    seconds = F.unix_date(first_of_month).cast("long") * 86400
    for count, size in ((day - 1, 86400), (hour, 3600), (minute, 60), (second, 1)):
        seconds = F.try_add(seconds, F.try_multiply(count, F.lit(size)))
    # A text that does not match leaves every part null, hence a null result.
    return F.timestamp_seconds(F.when(seconds.between(-MAX_EPOCH_SECONDS, MAX_EPOCH_SECONDS), seconds))


def _sheet_time(text: Column | str) -> tuple[Column, Column]:
    """The instant that volume-sheet text ``yyyy/M/d H:m`` names, or null, and its hour."""
    parts = F.split(F.translate(F.regexp_extract(_col(text), SHEET_HOUR, 0), "/ :", ",,,"), ",")
    year, month, day, hour, minute = (F.get(parts, i).try_cast("int") for i in range(5))
    return F.try_make_timestamp(year, month, day, hour, minute, F.lit(0), F.lit("UTC")), hour


def sheet_hour_of_day(text: Column | str) -> Column:
    """Hour of day of volume-sheet text ``yyyy/M/d H:m``, or null.

    The text must match exactly: a 4-digit year, 1-2 digit month, day, hour and
    minute, a real calendar date, hour 0-23 and minute 0-59.
    """
    valid, hour = _sheet_time(text)
    return F.when(valid.isNotNull(), hour)


def sheet_day(text: Column | str) -> Column:
    """Date of volume-sheet text, null where :func:`sheet_hour_of_day` is null."""
    return F.to_date(_sheet_time(text)[0])


def format_feed_time(ts: Column | str) -> Column:
    """Render a timestamp as ``EEE MMM dd HH:mm:ss UTC yyyy`` (session zone UTC)."""
    return F.date_format(_col(ts), FEED_TIME_FORMAT)


def parse_feed_time(text: Column | str) -> Column:
    """Parse ``EEE MMM dd HH:mm:ss UTC yyyy`` back into a timestamp.

    Spark formats the weekday but does not parse it, so the first four
    characters (weekday and space) are skipped unchecked. Any zone other than
    ``UTC`` gives null, as does a year of more than five digits.
    """
    text = _col(text)
    return F.when(
        (F.substring(text, 4, 1) == " ") & (F.length(text) <= len("Wed Jan 01 00:00:00 UTC +99999")),
        F.try_to_timestamp(F.substring(text, 5, 1 << 20), F.lit(FEED_TIME_PARSE)),
    )


def parse_doc_time(text: Column | str) -> Column:
    """Parse ``yyyy-MM-ddTHH:mm:ssZ`` search-document text into a timestamp.

    Other shapes, and years of more than five digits, give null.
    """
    text = _col(text)
    return F.when(F.length(text) <= len("+99999-01-01T00:00:00Z"), F.try_to_timestamp(text, F.lit(DOC_TIME_FORMAT)))
