"""Commands that keep running or move data between systems.

    python -m tripflow stream-trips trips-raw --out-topic trips-clean --table trips \\
        --quarantine-table bad_lines --index http://search:9200 --checkpoint s3a://bucket/checkpoints/trips \\
        --kafka broker:9092
    python -m tripflow archive-topic trips-clean s3a://bucket/archive --checkpoint s3a://bucket/checkpoints/archive
    python -m tripflow ingest-bucket s3a://bucket trips-raw --kafka broker:9092

Without ``--kafka`` topics are folders of Parquet records. With
``--available-now`` a stream handles what is there and ends.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from tripflow.operators.offsets import resume_positions, starting_offsets_json
from tripflow.plans.ingest import ingest_bucket_to_topic
from tripflow.plans.tables import ETL_GROUP
from tripflow.session import use_utc
from tripflow.sinks import compaction
from tripflow.sinks.delivery import TRIP_TABLE_SCHEMA, TripTargets, create_trip_tables
from tripflow.sinks.search import FolderIndex, HttpBulkSender
from tripflow.sinks.table import create_partitioned_table
from tripflow.sources.objects import TRIP_PREFIX
from tripflow.streaming.archive import start_archive
from tripflow.streaming.etl import start_trip_stream


def _kafka(args: argparse.Namespace) -> dict[str, str] | None:
    return {"kafka.bootstrap.servers": args.kafka} if args.kafka else None


def starting_offsets(spark: SparkSession, args: argparse.Namespace) -> str | None:
    """Where a new stream starts: as given, or where a consumer group stopped by its commit log."""
    if not args.commits:
        return args.starting_offsets
    if not args.partitions:
        raise SystemExit("--commits needs --partitions, the number of partitions of the topic")
    positions = resume_positions(spark.read.parquet(args.commits), args.group, args.source)
    return starting_offsets_json(positions, args.source, args.partitions)


def stream_trips(spark: SparkSession, args: argparse.Namespace) -> None:
    """Deliver every good trip of a raw topic to the output topic, table and index."""
    index = HttpBulkSender(args.index) if args.index.startswith(("http://", "https://")) else FolderIndex(args.index)
    targets = TripTargets(args.out_topic, args.table, args.quarantine_table, index, source_topic=args.source, kafka_options=_kafka(args))
    create_trip_tables(spark, targets, args.table_location)
    start_trip_stream(
        spark, args.source, targets, args.checkpoint, args.trigger, args.available_now, _kafka(args), starting_offsets(spark, args)
    ).awaitTermination()


def archive_topic(spark: SparkSession, args: argparse.Namespace) -> None:
    """Archive every line of an output topic as CSV text."""
    start_archive(
        spark, args.source, args.target, args.checkpoint, trigger=args.trigger, available_now=args.available_now, kafka_options=_kafka(args)
    ).awaitTermination()


def ingest_bucket(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish every line of a bucket's trip files to a raw topic."""
    ingest_bucket_to_topic(spark, args.source, args.target, args.prefix, _kafka(args))


def merge_batches(spark: SparkSession, args: argparse.Namespace) -> None:
    """Move a trip stream's finished batches into a table by day with few files."""
    create_partitioned_table(spark, args.target, TRIP_TABLE_SCHEMA, ["pickup_date"], args.table_location)
    compaction.merge_batches(spark, args.source, args.target).orderBy("pickup_date").show(1000, truncate=False)
    if args.view:
        compaction.create_merged_view(spark, args.view, args.source, args.target)


COMMANDS = {"stream-trips": stream_trips, "archive-topic": archive_topic, "ingest-bucket": ingest_bucket, "merge-batches": merge_batches}


def parser() -> argparse.ArgumentParser:
    """The arguments of every command."""
    top = argparse.ArgumentParser(prog="tripflow")
    commands = top.add_subparsers(dest="command", required=True)
    made = {name: commands.add_parser(name, help=run.__doc__) for name, run in COMMANDS.items()}
    for command in made.values():
        command.add_argument("source", help="topic, topic folder, bucket or table to read")
        command.add_argument("--kafka", help="bootstrap servers, if topics are Kafka topics")
    for name in ("archive-topic", "ingest-bucket", "merge-batches"):
        made[name].add_argument("target", help="archive folder, topic to publish to, or table by day")
    made["merge-batches"].add_argument("--table-location", help="folder for the table's files, if it does not exist yet")
    made["merge-batches"].add_argument("--view", help="create this view of both tables for readers")
    made["ingest-bucket"].add_argument("--prefix", default=TRIP_PREFIX, help="key prefix of the files")
    for name, trigger in (("stream-trips", "3 seconds"), ("archive-topic", "1 second")):
        made[name].add_argument("--checkpoint", required=True, help="folder that keeps the stream's progress")
        made[name].add_argument("--trigger", default=trigger, help="time between batches")
        made[name].add_argument("--available-now", action="store_true", help="end after what is there now")
    trips = made["stream-trips"]
    for option in ("--out-topic", "--table", "--quarantine-table", "--index"):
        trips.add_argument(option, required=True)
    trips.add_argument("--table-location", help="folder for the tables' files, if they do not exist yet")
    trips.add_argument("--starting-offsets", help="where a new stream starts in Kafka: earliest, latest or JSON")
    trips.add_argument("--commits", help="Parquet commit log; a new stream starts in Kafka where --group stopped")
    trips.add_argument("--group", default=ETL_GROUP, help="consumer group to resume from --commits")
    trips.add_argument("--partitions", type=int, help="partitions of the topic, needed with --commits")
    return top


def main(argv: list[str]) -> int:
    """Run one command."""
    args = parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"tripflow-{args.command}").getOrCreate()
    use_utc(spark)
    COMMANDS[args.command](spark, args)
    return 0
