"""The trip stream: raw topic in, every good trip to the output topic, table and index.

Each micro-batch is delivered by :func:`tripflow.sinks.delivery.deliver_batch`
from ``foreachBatch``. Progress is checkpointed: offsets are committed only
after the batch function returns, so a failure replays the batch, and the
sinks make a replay harmless (the table and quarantine partitions of the batch
are replaced, documents are re-indexed under the same ids). The output topic
stays at-least-once.

The batch clock is ``current_timestamp()`` evaluated in the streaming plan, so
it is the micro-batch's timestamp recorded in the offset log: a replay uses
the same processing time, hence the same ``ingested_at`` and daily index.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripflow.sinks.delivery import TripTargets, deliver_batch
from tripflow.sources.topic import read_topic

DEFAULT_TRIGGER = "3 seconds"


def raw_stream(
    spark: SparkSession,
    source: str,
    kafka_options: dict[str, str] | None = None,
    starting_offsets: str | None = None,
    max_files_per_trigger: int | None = None,
    dedupe: bool = True,
) -> DataFrame:
    """Distinct raw records of the topic as a stream, with the batch clock ``_clock``.

    With ``dedupe`` a record seen again under the same position (overlapping
    topic dumps) is dropped. This keeps one state entry per
    position for the life of the stream, which is exact whatever the arrival
    order. Kafka never repeats a position, so its records need no such state.
    """
    records = read_topic(
        spark,
        source,
        streaming=True,
        kafka_options=kafka_options,
        starting_offsets=starting_offsets,
        max_files_per_trigger=max_files_per_trigger,
    ).select("msg_id", "value", "published_at")
    if dedupe and kafka_options is None:
        records = records.dropDuplicates(["msg_id"])
    return records.withColumn("_clock", F.current_timestamp())


def stored_batch_id(spark: SparkSession, batch_id: int) -> int:
    """The number of a micro-batch among those of all streams that write to a table.

    Batches of every checkpoint count from 0. The id that Spark stores in the
    checkpoint goes in front, so a new checkpoint never replaces the batches of
    an older one, while a replayed batch still replaces itself.
    """
    query = uuid.UUID(spark.sparkContext.getLocalProperty("sql.streaming.queryId"))
    return (query.int % 2**31 << 32) + batch_id


def _trigger(writer, trigger: str | None, available_now: bool):
    if available_now:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=trigger or DEFAULT_TRIGGER)


def start_trip_stream(
    spark: SparkSession,
    source: str,
    targets: TripTargets,
    checkpoint: str,
    trigger: str | None = DEFAULT_TRIGGER,
    available_now: bool = False,
    kafka_options: dict[str, str] | None = None,
    starting_offsets: str | None = None,
    max_files_per_trigger: int | None = None,
    dedupe: bool = True,
) -> StreamingQuery:
    """Start the trip stream from ``source`` into ``targets``."""

    def deliver(batch: DataFrame, batch_id: int) -> None:
        deliver_batch(batch, stored_batch_id(batch.sparkSession, batch_id), targets, F.col("_clock"), cache=True)

    stream = raw_stream(
        spark, source, kafka_options, starting_offsets, max_files_per_trigger, dedupe
    )
    writer = stream.writeStream.foreachBatch(deliver).option("checkpointLocation", checkpoint)
    return _trigger(writer, trigger, available_now).start()
