"""Delivering a batch of raw records to every sink of the trip feed.

One call handles one batch (a micro-batch of the stream, or a whole backfill):

1. good trips go to the warehouse table under the batch's own partition
   (``batch_id``, then ``pickup_date``), replacing that partition if the batch
   is replayed;
2. the trips of that batch partition are read back (partition pruning makes
   this a narrow read) and sent as eight-field lines to the output topic and
   as JSON documents to the daily search index, under ids derived from their
   source position so a replay overwrites its own documents;
3. bad records go to the quarantine table with their reason, under the same
   batch partition.

Sinks are skipped for an empty batch. A batch is classified once for all
sinks: a micro-batch keeps the result in memory, a backfill writes it to a
staging table in the shared work location.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.functions.trip import daily_index_name, format_trip_line, trip_json
from tripflow.operators.records import BAD_REASONS, HEADER_MARKER, TRIP_COLUMNS, classify_records, good_trips
from tripflow.operators.records import quarantine_bad_lines
from tripflow.sinks.search import bulk_index, source_doc_id
from tripflow.sinks.table import create_partitioned_table, replace_batch
from tripflow.sinks.topic import write_topic
from tripflow.sources.topic import KAFKA_STRIDE, PARTITION_STRIDE

TRIP_TABLE_SCHEMA = (
    "msg_id bigint, vendor_id string, pickup_at timestamp, dropoff_at timestamp, trip_minutes int, "
    "distance float, avg_speed float, pickup_zone string, dropoff_zone string, ingested_at bigint, "
    "batch_id bigint, pickup_date date"
)
QUARANTINE_TABLE_SCHEMA = "msg_id bigint, value string, reason string, batch_id bigint"

# Columns the warehouse table returns for a trip.
TABLE_TRIP_COLUMNS = ("msg_id",) + TRIP_COLUMNS


@dataclass
class TripTargets:
    """Where a batch of trips goes.

    ``out_topic`` is a Kafka topic when ``kafka_options`` are set, else a topic
    folder. ``index`` is a bulk sender (see :mod:`tripflow.sinks.search`).
    ``source_topic`` names the raw topic in document ids.
    """

    out_topic: str
    table: str
    quarantine_table: str
    index: object
    index_prefix: str = "tripdocs_"
    source_topic: str = "trips-raw"
    kafka_options: dict[str, str] | None = field(default=None)


def create_trip_tables(spark: SparkSession, targets: TripTargets, location: str | None = None) -> None:
    """Create the warehouse and quarantine tables if they do not exist."""

    def where(name: str) -> str | None:
        return f"{location.rstrip('/')}/{name}" if location else None

    create_partitioned_table(spark, targets.table, TRIP_TABLE_SCHEMA, ["batch_id", "pickup_date"], where("trips"))
    create_partitioned_table(
        spark, targets.quarantine_table, QUARANTINE_TABLE_SCHEMA, ["batch_id"], where("quarantine")
    )


def batch_trips(spark: SparkSession, table: str, batch_id: int) -> DataFrame:
    """The trips one batch wrote to the warehouse table."""
    return spark.table(table).where(F.col("batch_id") == F.lit(batch_id))


def read_table_fresh(spark: SparkSession, table: str) -> DataFrame:
    """A table as it is now, after writes from other sessions (a stream's batches)."""
    spark.catalog.refreshTable(table)
    return spark.table(table)


def deliver_batch(
    records: DataFrame,
    batch_id: int,
    targets: TripTargets,
    clock: Column,
    marker: str = HEADER_MARKER,
    cache: bool = False,
    staging: str | None = None,
) -> None:
    """Deliver one batch of distinct raw records (``msg_id, value`` and the clock's inputs).

    ``clock`` is the batch's processing time; every row carries the same value,
    so ``ingested_at`` and the daily index name agree across sinks and a
    replayed micro-batch repeats its first run's values.

    The batch is classified once and every sink reads that result:

    - ``cache``: kept in memory (micro-batches, small by construction);
    - ``staging``: written as Parquet to this folder of the shared work
      location and read back (backfills of any size). Raw text is kept only
      for bad lines, and the written table cuts the lineage, so a lost
      executor costs a re-read rather than a re-run of the whole batch.

    With neither, good and bad rows are each derived from the records.
    """
    spark = records.sparkSession
    classified = classify_records(records, marker)
    if staging is not None:
        keep_text = F.when(F.col("outcome") != "good", F.col("value")).alias("value")
        columns = [keep_text if c == "value" else F.col(c) for c in classified.columns]
        classified.select(*columns).write.parquet(staging)
        classified = spark.read.parquet(staging)
    elif cache:
        classified = classified.persist()
    materialized = staging is not None or cache
    try:
        if materialized:
            counts = {r.outcome: r["count"] for r in classified.groupBy("outcome").count().collect()}
            if not counts:
                return
        elif records.isEmpty():
            return
        trips = good_trips(classified, clock).withColumn("pickup_date", F.to_date("pickup_at"))
        replace_batch(trips, targets.table, "batch_id", batch_id, ["pickup_date"])
        written = batch_trips(spark, targets.table, batch_id)
        has_trips = counts.get("good", 0) > 0 if materialized else not written.isEmpty()
        if has_trips:
            write_topic(written, targets.out_topic, format_trip_line(), None, targets.kafka_options)
            processed_at = F.timestamp_seconds(F.col("ingested_at"))
            docs = written.select(
                daily_index_name(targets.index_prefix, processed_at).alias("index_name"),
                source_doc_id(targets.source_topic, stride=KAFKA_STRIDE if targets.kafka_options else PARTITION_STRIDE).alias("doc_id"),
                trip_json().alias("doc"),
            )
            bulk_index(docs, targets.index, doc_id="doc_id")
        # Written without an emptiness probe: an insert of no rows leaves the
        # batch's quarantine partition empty, which is what a replay would do.
        if materialized:
            bad_rows = classified.where(F.col("outcome").isin(*BAD_REASONS)).select(
                "msg_id", "value", F.col("outcome").alias("reason")
            )
        else:
            bad_rows = quarantine_bad_lines(records, marker)
        replace_batch(bad_rows, targets.quarantine_table, "batch_id", batch_id, [])
    finally:
        if cache:
            classified.unpersist()
