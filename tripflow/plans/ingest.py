"""Ingest: load the trip bucket into the raw topic.

Reads every line of the readable data objects under the trip prefix (see
:func:`tripflow.sources.objects.is_readable`) and publishes each line unchanged
as a keyless message. Whether an object is read depends only on its path and
size, which Spark knows before it opens a file, so nothing is joined or shuffled.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.sinks.topic import write_topic
from tripflow.sources.objects import TRIP_PREFIX, is_readable

_SCHEME = r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?"


def bucket_lines(spark: SparkSession, bucket_uri: str, prefix: str = TRIP_PREFIX) -> DataFrame:
    """Every line (``value``) of every readable object under ``prefix``."""
    root = re.sub(_SCHEME, "", bucket_uri).rstrip("/")
    # The reader reports file paths URI-encoded (a space as %20); decode them,
    # keeping a literal '+' as it is.
    encoded = F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))
    key = F.substring(F.regexp_replace(F.try_url_decode(encoded), _SCHEME, ""), len(root) + 2, 1 << 30)
    lines = spark.read.option("recursiveFileLookup", True).text(f"{bucket_uri.rstrip('/')}/{prefix}")
    return lines.where(is_readable(key, F.col("_metadata.file_size"), prefix)).select("value")


def ingest_bucket_to_topic(
    spark: SparkSession,
    bucket_uri: str,
    topic: str,
    prefix: str = TRIP_PREFIX,
    kafka_options: dict[str, str] | None = None,
) -> None:
    """Publish every line of every readable object under ``prefix`` to ``topic``."""
    write_topic(bucket_lines(spark, bucket_uri, prefix), topic, "value", None, kafka_options)
