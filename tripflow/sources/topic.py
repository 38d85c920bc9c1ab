"""Reading a message topic, batch or streaming, with an explicit schema.

Two physical forms carry the same records:

- a Kafka topic, read with Spark's ``kafka`` source when ``kafka_options`` are
  given (``kafka.bootstrap.servers`` and friends);
- a topic dump: a folder (or file) of Parquet records with the columns of
  :data:`TOPIC_DUMP_SCHEMA`, read with the file source. This is the offline
  form used for backfills and tests; a new file in the folder is new records
  for a stream.

Both come out as :data:`RECORD_COLUMNS`. ``msg_id`` identifies the record's
position: dumps bring it along as ``topic_partition * 2^32 + msg_offset``, and
Kafka records get one with more room for offsets; keys are never set by the producers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Stored columns of a topic dump.
TOPIC_DUMP_SCHEMA = T.StructType(
    [
        T.StructField("msg_id", T.LongType()),
        T.StructField("topic", T.StringType()),
        T.StructField("topic_partition", T.IntegerType()),
        T.StructField("msg_offset", T.LongType()),
        T.StructField("msg_key", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("published_at", T.TimestampNTZType()),
    ]
)

# Columns of a record as every reader returns it.
RECORD_COLUMNS = ("msg_id", "topic", "topic_partition", "msg_offset", "key", "value", "published_at")

# Offsets per partition in the ids that topic dumps bring along.
PARTITION_STRIDE = 1 << 32

# Offsets that one partition of a Kafka topic can have before ids meet the next one's.
KAFKA_STRIDE = 1 << 46


def position_id(partition: F.Column, offset: F.Column) -> F.Column:
    """Id of a Kafka record's partition and offset, unique within its topic."""
    return partition.cast("long") * F.lit(KAFKA_STRIDE) + offset.cast("long")


def read_topic(
    spark: SparkSession,
    location: str,
    *,
    streaming: bool = False,
    dedupe: bool = False,
    kafka_options: dict[str, str] | None = None,
    starting_offsets: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Records of a topic as :data:`RECORD_COLUMNS`.

    ``location`` is the topic name when ``kafka_options`` are given, else the
    path of a topic dump. With ``dedupe`` the result has one row per
    ``msg_id``; dumps may overlap, and copies of a record are equal in every
    column. Values are kept exactly as stored (null, byte-order marks and
    carriage returns included).
    """
    if kafka_options is not None:
        reader = spark.readStream if streaming else spark.read
        reader = reader.format("kafka").options(**kafka_options).option("subscribe", location)
        if starting_offsets is not None:
            reader = reader.option("startingOffsets", starting_offsets)
        raw = reader.load()
        records = raw.select(
            position_id(F.col("partition"), F.col("offset")).alias("msg_id"),
            "topic",
            F.col("partition").alias("topic_partition"),
            F.col("offset").alias("msg_offset"),
            F.col("key").cast("string").alias("key"),
            F.col("value").cast("string").alias("value"),
            F.col("timestamp").alias("published_at"),
        )
    else:
        if streaming:
            reader = spark.readStream.schema(TOPIC_DUMP_SCHEMA)
            if max_files_per_trigger is not None:
                reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
            raw = reader.parquet(location)
        else:
            raw = spark.read.schema(TOPIC_DUMP_SCHEMA).parquet(location)
        records = raw.select(
            "msg_id",
            "topic",
            "topic_partition",
            "msg_offset",
            F.col("msg_key").alias("key"),
            "value",
            F.col("published_at").cast("timestamp").alias("published_at"),
        )
    if dedupe:
        records = records.dropDuplicates(["msg_id"]) if streaming else records.distinct()
    return records
