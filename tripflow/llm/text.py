"""Word splitting and small column helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.session import work_dir

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# What separates words: white space only, or everything in ASCII but letters and digits.
WHITE_SPACE = r"[\x20\x09-\x0D]+"
NOT_ALPHANUMERIC = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def words(text: Column, separators: str = WHITE_SPACE) -> Column:
    """The words of a text in order; none for a null or blank text."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), separators), lambda w: w != "")


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z and leave every other character as it is."""
    return F.translate(text, UPPER, UPPER.lower())


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, also if ``body`` uses it in a lambda."""
    return F.element_at(F.transform(F.array(value), body), 1)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a frame to the shared work folder and read it back.

    Later steps then survive the loss of an executor without computing it
    again, and a frame that is used twice is computed once.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
