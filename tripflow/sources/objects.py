"""Object storage: text objects as lines, listings as tables of files.

Paths are any Hadoop URI (``s3a://bucket/prefix``, ``hdfs://``, a local
folder); Spark splits large objects across tasks by itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Default key prefix of the trip files in the bucket.
TRIP_PREFIX = "raw/yellow/"

LISTING_COLUMNS = ("object_key", "size_bytes", "modified_at")


def read_lines(spark: SparkSession, uri: str, streaming: bool = False, max_files_per_trigger: int | None = None) -> DataFrame:
    """Every line of the text objects under ``uri`` as ``value``, headers included.

    Lines end at ``\\n``, ``\\r\\n`` or a lone ``\\r``; the terminator is
    removed and everything else is kept, byte-order marks inside the object
    and empty lines included. A byte-order mark as the very first bytes of an
    object is consumed by the line reader. As a stream, new objects under
    ``uri`` become new lines.
    """
    schema = T.StructType([T.StructField("value", T.StringType())])
    if streaming:
        reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
        if max_files_per_trigger is not None:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        return reader.text(uri)
    return spark.read.schema(schema).option("recursiveFileLookup", True).text(uri)


def list_objects(spark: SparkSession, uri: str, glob: str | None = None) -> DataFrame:
    """The data objects under ``uri`` as ``object_key, size_bytes, modified_at``.

    Uses the ``binaryFile`` source for its file metadata only: the content
    column is never selected, so no object is read. Spark itself skips empty
    files and names starting with ``_`` or ``.``.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    if glob is not None:
        reader = reader.option("pathGlobFilter", glob)
    files = reader.load(uri)
    return files.select(
        F.col("path").alias("object_key"),
        F.col("length").alias("size_bytes"),
        F.col("modificationTime").alias("modified_at"),
    )


def is_readable(key: Column, size_bytes: Column, prefix: str = TRIP_PREFIX) -> Column:
    """Whether an object of a bucket is data to read, by its key and size alone.

    It is when its key starts with ``prefix`` (byte for byte), it is non-empty
    and no folder marker, and no path segment after the prefix starts with
    ``_`` or ``.`` (``_SUCCESS``, hidden uploads).
    """
    rest = F.substring(key, len(prefix) + 1, 1 << 30)
    return key.startswith(prefix) & (size_bytes > 0) & ~key.endswith("/") & ~rest.rlike("(^|/)[_.]")


def readable_objects(listing: DataFrame, prefix: str = TRIP_PREFIX) -> DataFrame:
    """Readable data objects of a bucket listing under ``prefix`` (see :func:`is_readable`).

    Listed-twice keys are whole copies and collapse to one row.
    """
    return listing.where(is_readable(F.col("object_key"), F.col("size_bytes"), prefix)).select(*LISTING_COLUMNS).distinct()


def read_volume_csv(spark: SparkSession, uri: str) -> DataFrame:
    """The hourly volume sheet as text: ``hourly``, ``trading_volume``.

    Columns are taken by header name (``Hourly``, ``Trading volume``), both as
    strings: quoted volumes keep their thousands commas and spaces, a doubled
    quote inside quotes is one quote, and empty
    fields read as null.
    """
    sheet = spark.read.option("header", True).option("inferSchema", False).option(
        "enforceSchema", False
    ).option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).option("escape", '"').csv(uri)
    return sheet.select(
        F.nullif(F.col("`Hourly`"), F.lit("")).alias("hourly"),
        F.nullif(F.col("`Trading volume`"), F.lit("")).alias("trading_volume"),
    )
