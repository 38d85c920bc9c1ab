"""Continuous CSV archive of the output topic.

The stream reads the output topic from its earliest offset and writes every
non-empty line through Spark's file sink, which records committed files in its
own metadata log: after a stop, the query resumes from its checkpoint and no
record is lost or archived twice. Files carry the header, CRLF endings and at
most ``rows_per_file`` records, as in the batch export.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from tripflow.sinks.archive import ROWS_PER_FILE, archivable, archive_options
from tripflow.sources.topic import read_topic


def start_archive(
    spark: SparkSession,
    source: str,
    uri: str,
    checkpoint: str,
    rows_per_file: int = ROWS_PER_FILE,
    trigger: str | None = "1 second",
    available_now: bool = False,
    kafka_options: dict[str, str] | None = None,
    max_files_per_trigger: int | None = None,
    dedupe: bool = True,
) -> StreamingQuery:
    """Start draining ``source`` into the CSV archive at ``uri``."""
    records = read_topic(
        spark,
        source,
        streaming=True,
        kafka_options=kafka_options,
        starting_offsets="earliest" if kafka_options is not None else None,
        max_files_per_trigger=max_files_per_trigger,
    ).select("msg_id", "value")
    if dedupe and kafka_options is None:
        records = records.dropDuplicates(["msg_id"])
    writer = (
        archivable(records, rows_per_file)
        .writeStream.format("text")
        .options(**archive_options(rows_per_file))
        .option("checkpointLocation", checkpoint)
        .option("path", uri)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)
    return writer.start()
