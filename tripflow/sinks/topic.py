"""Writing messages to a topic.

With ``kafka_options`` the rows go to Kafka through Spark's ``kafka`` sink; a
failed send fails the task and therefore the batch. Without them the topic is
a folder of Parquet files of ``key, value`` rows (the offline form used for
backfills and tests); every write appends new files, and the folder can be
read back in batch or as a stream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripflow.sources.objects import read_lines

MESSAGE_SCHEMA = T.StructType(
    [T.StructField("key", T.StringType()), T.StructField("value", T.StringType())]
)


def messages(df: DataFrame, value: Column | str = "value", key: Column | str | None = None) -> DataFrame:
    """Rows as ``key, value`` text messages; the key is null unless given."""
    v = F.col(value) if isinstance(value, str) else value
    k = F.lit(None).cast("string") if key is None else (F.col(key) if isinstance(key, str) else key)
    return df.select(k.cast("string").alias("key"), v.cast("string").alias("value"))


def write_topic(
    df: DataFrame,
    topic: str,
    value: Column | str = "value",
    key: Column | str | None = None,
    kafka_options: dict[str, str] | None = None,
) -> None:
    """Send one message per row to ``topic`` (a Kafka topic or a topic folder)."""
    out = messages(df, value, key)
    if kafka_options is not None:
        out.write.format("kafka").options(**kafka_options).option("topic", topic).save()
    else:
        out.write.mode("append").parquet(topic)


def read_messages(spark: SparkSession, topic: str) -> DataFrame:
    """The messages of a topic folder."""
    return spark.read.schema(MESSAGE_SCHEMA).parquet(topic)


def publish_lines(
    spark: SparkSession, uri: str, topic: str, kafka_options: dict[str, str] | None = None
) -> None:
    """Publish every line of the text objects under ``uri`` unchanged as a keyless message.

    Headers and empty lines are published too. The read is split across tasks
    by Spark, so large objects load in parallel.
    """
    write_topic(read_lines(spark, uri), topic, "value", None, kafka_options)
