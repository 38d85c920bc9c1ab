"""Loading the feed's tables from a data folder.

A data folder holds one Parquet dataset per table, named ``<table>.parquet``.
Every job takes the folder as an argument and reads only the columns it uses;
Parquet column pruning and filter pushdown keep the scans narrow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.session import use_utc
from tripflow.sources.topic import read_topic

# Topics of the feed and the tables that hold their records.
RAW_TOPIC = "trips-raw"
OUT_TOPIC = "trips-clean"

# Consumer groups: the ETL job reads the raw topic, the archiver the output topic.
ETL_GROUP = "trip-etl"
ARCHIVER_GROUP = "trip-archiver"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A table of the folder, with timestamp columns as UTC instants."""
    use_utc(spark)
    df = spark.read.parquet(table_path(data_dir, name))
    casts = [
        F.col(f.name).cast("timestamp").alias(f.name)
        if f.dataType.typeName() == "timestamp_ntz"
        else F.col(f.name)
        for f in df.schema.fields
    ]
    return df.select(*casts)


def raw_records(spark: SparkSession, data_dir: str, dedupe: bool = False) -> DataFrame:
    """Records of the raw trip topic (``trip_messages``)."""
    use_utc(spark)
    return read_topic(spark, table_path(data_dir, "trip_messages"), dedupe=dedupe)


def out_records(spark: SparkSession, data_dir: str, dedupe: bool = False) -> DataFrame:
    """Records of the output topic (``out_messages``)."""
    use_utc(spark)
    return read_topic(spark, table_path(data_dir, "out_messages"), dedupe=dedupe)
