"""Delivery jobs: good trips to the output topic, tables, files, index and archive.

Each job writes under a new folder of the session's shared work location
(``spark.checkpoint.dir``) and returns what the sink holds afterwards, read
back with Spark.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.functions.trip import daily_index_name, format_trip_line, now_literal, trip_json
from tripflow.operators import index_writes as iw
from tripflow.operators import records as rec
from tripflow.plans.tables import ETL_GROUP, RAW_TOPIC, out_records, raw_records, read_table
from tripflow.plans.trip_sql import CLASSIFIED_RECORDS_CTE
from tripflow.session import work_dir
from tripflow.sinks import archive, resend, search, table, topic
from tripflow.sinks.delivery import TABLE_TRIP_COLUMNS, TripTargets, batch_trips, create_trip_tables, deliver_batch

INDEX_PREFIX = "tripdocs_"

PARTITIONED_TRIPS_SCHEMA = (
    "vendor_id string, pickup_at timestamp, dropoff_at timestamp, trip_minutes int, distance float, "
    "avg_speed float, pickup_zone string, dropoff_zone string, ingested_at bigint, pickup_date date"
)


def _trips(spark: SparkSession, data_dir: str, now: dt.datetime | None = None) -> DataFrame:
    lines = rec.distinct_records(raw_records(spark, data_dir).select("msg_id", "value"))
    return rec.to_trips(lines, now)


def _table_name(prefix: str) -> str:
    return f"{prefix}_{uuid.uuid4().hex[:10]}"


def write_topic(spark: SparkSession, data_dir: str, now: dt.datetime | None = None) -> DataFrame:
    """Send each good trip as a keyless eight-field line to the output topic; return its messages."""
    out = work_dir(spark, "out-topic")
    topic.write_topic(_trips(spark, data_dir, now), out, format_trip_line())
    return topic.read_messages(spark, out)


def append_partitioned(spark: SparkSession, data_dir: str, now: dt.datetime | None = None) -> DataFrame:
    """Append good trips to a table partitioned by pickup date; return the table."""
    name = _table_name("trips_by_date")
    table.create_partitioned_table(
        spark, name, PARTITIONED_TRIPS_SCHEMA, ["pickup_date"], work_dir(spark, "trips-by-date")
    )
    trips = _trips(spark, data_dir, now).withColumn("pickup_date", F.to_date("pickup_at"))
    table.append_partitioned(trips, name, ["pickup_date"])
    return spark.table(name)


def append_table_to(spark: SparkSession, data_dir: str, name: str, now: dt.datetime | None = None) -> DataFrame:
    """Append good trips to the existing table ``name`` in its column order; return the table."""
    table.append_table(_trips(spark, data_dir, now), name)
    return spark.table(name)


def write_compressed(
    spark: SparkSession, data_dir: str, codec: str = "snappy", fmt: str = "parquet", now: dt.datetime | None = None
) -> DataFrame:
    """Write good trips as ``fmt`` files compressed with ``codec``; return the files read back."""
    target = work_dir(spark, f"trips-{codec}")
    trips = _trips(spark, data_dir, now).select(*rec.TRIP_COLUMNS)
    table.write_compressed(trips, target, fmt, codec)
    return spark.read.format(fmt).schema(trips.schema).load(target)


def bulk_index(
    spark: SparkSession, data_dir: str, prefix: str = INDEX_PREFIX, now: dt.datetime | None = None
) -> DataFrame:
    """Bulk-index every good trip into the daily index of the run time; return the indexed documents."""
    clock = now_literal(now or dt.datetime.now(dt.timezone.utc))
    root = work_dir(spark, "index")
    docs = _trips(spark, data_dir, now).select(
        daily_index_name(prefix, clock).alias("index_name"), trip_json().alias("doc")
    )
    search.bulk_index(docs, search.FolderIndex(root))
    return search.read_index(spark, root).select("index_name", "doc")


UPSERT_DOCS_SQL = """
SELECT index_name, doc_id,
       arg_max(doc, (written_at, write_id)) AS doc,
       max(written_at) AS written_at,
       arg_max(write_id, (written_at, write_id)) AS write_id
FROM doc_writes WHERE doc IS NOT NULL GROUP BY 1, 2
"""


def upsert_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the latest write of each document id under that id; return the winning writes.

    The winners are computed once and written to the work location; the index
    is fed from that table and the same table is returned. A failed item
    fails the job, so every returned winner is indexed.
    """
    staging = work_dir(spark, "winners")
    iw.latest_docs(read_table(spark, data_dir, "doc_writes")).write.parquet(staging)
    winners = spark.read.parquet(staging)
    search.bulk_index(winners, search.FolderIndex(work_dir(spark, "index-upserts")), doc_id="doc_id")
    return winners


RETRY_REJECTED_WRITES_SQL = """
WITH counted AS (
    SELECT *, row_number() OVER (PARTITION BY index_name, doc_id ORDER BY written_at DESC, write_id DESC) AS age
    FROM doc_writes WHERE doc IS NOT NULL AND (status IS NULL OR status IN (200, 201, 429))
)
SELECT index_name, doc_id, write_id, doc, status FROM counted WHERE age = 1 AND (status IS NULL OR status = 429)
"""


def retry_rejected_writes(
    spark: SparkSession, data_dir: str, sender=None, refused_table: str | None = None, attempts: int = 3, batch_id: int = 0
) -> DataFrame:
    """Send index writes again that met a busy index, and write refused ones to a table; return those sent.

    Without a ``sender`` or a ``refused_table``, the documents go to an offline
    index and the refused writes to a new table, both in the work location.
    """
    refused_table = refused_table or _table_name("refused_writes")
    resend.create_refused_table(spark, refused_table, work_dir(spark, "refused-writes"))
    sender = sender or search.FolderIndex(work_dir(spark, "index-retries"))
    return resend.resend_writes(read_table(spark, data_dir, "doc_writes"), sender, refused_table, attempts, batch_id=batch_id)


REINDEX_MISSING_TRIPS_SQL = CLASSIFIED_RECORDS_CTE + """
, placed AS (SELECT DISTINCT msg_id, topic, topic_partition, msg_offset FROM trip_messages),
passed AS (SELECT topic, topic_partition, max(committed_offset) AS passed FROM committed_offsets WHERE group_id = 'trip-etl' GROUP BY 1, 2),
due AS (
    SELECT msg_id, concat_ws('-', topic, topic_partition, msg_offset) AS doc_id
    FROM good JOIN placed USING (msg_id) JOIN passed USING (topic, topic_partition) WHERE msg_offset < passed
)
SELECT * FROM due WHERE doc_id NOT IN (SELECT doc_id FROM doc_writes WHERE doc IS NOT NULL AND status IN (200, 201))
"""


def reindex_missing_trips(
    spark: SparkSession, data_dir: str, now: dt.datetime | None = None, sender=None, write_log: str | None = None
) -> DataFrame:
    """Index the trips again that the stream has passed but no search index accepted; return their ids.

    A trip counts as indexed once any index accepted a document under its id.
    Each of the others becomes a document of the day's index under that id.
    With the ``write_log`` (a Parquet folder) of earlier runs, their accepted
    documents count too, so a second run finds nothing to do; without it, or
    without a ``sender``, new ones in the work location serve.
    """
    positions = ["topic", "topic_partition", "msg_offset"]
    commits = read_table(spark, data_dir, "committed_offsets").where(F.col("group_id") == ETL_GROUP)
    passed = commits.groupBy(*positions[:2]).agg(F.max("committed_offset").alias("_passed"))
    records = raw_records(spark, data_dir).select("msg_id", "value", *positions)
    clock = now_literal(now or dt.datetime.now(dt.timezone.utc))
    due = rec.to_trips(rec.distinct_records(records), clock, keep=tuple(positions)).join(passed, positions[:2]).where("msg_offset < _passed")
    docs = due.select("msg_id", F.concat_ws("-", *positions).alias("doc_id"), daily_index_name(INDEX_PREFIX, clock).alias("index_name"), trip_json().alias("doc"))
    writes = read_table(spark, data_dir, "doc_writes").select("doc_id", "doc", "status")
    if write_log is None:
        write_log = work_dir(spark, "index-writes")
    log_schema = "index_name string, doc_id string, doc string, status int"
    spark.createDataFrame([], log_schema).write.mode("append").parquet(write_log)  # a first run finds an empty log
    writes = writes.unionByName(spark.read.schema(log_schema).parquet(write_log).drop("index_name"))
    accepted = writes.where(F.col("doc").isNotNull() & F.col("status").isin(*iw.ACCEPTED_STATUSES)).select("doc_id").distinct()
    # Written first, so that what is sent and what is returned are the same trips.
    folder = work_dir(spark, "missing-trips")
    docs.join(accepted, "doc_id", "left_anti").write.parquet(folder)
    missing = spark.read.parquet(folder)
    answered = search.kept_answers(missing, sender or search.FolderIndex(work_dir(spark, "index-again")), doc_id="doc_id")
    answered.select("index_name", "doc_id", "doc", "status").write.mode("append").parquet(write_log)
    return missing.select("msg_id", "doc_id")


EXPORT_CSV_SQL = """
WITH rec AS (SELECT DISTINCT msg_id, value FROM out_messages WHERE value IS NOT NULL AND value <> ''),
s AS (SELECT string_split(value, ',') AS a FROM rec)
SELECT a[1] AS vendorID, a[2] AS pickup_datetime, a[3] AS dropoff_datetime, a[4] AS trip_time,
       a[5] AS distance, a[6] AS average_speed, a[7] AS PULocationID, a[8] AS DOLocationID
FROM s
"""


def export_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive output-topic lines as CSV files of at most 100 records; return the archive read back."""
    target = work_dir(spark, "archive")
    lines = out_records(spark, data_dir).select("msg_id", "value").distinct()
    archive.export_csv(lines, target)
    return archive.read_archive(spark, target)


def trip_targets(spark: SparkSession, name: str) -> TripTargets:
    """Fresh sinks for one run: topic folder, tables and offline index under the work location."""
    root = work_dir(spark, name)
    suffix = uuid.uuid4().hex[:10]
    targets = TripTargets(
        out_topic=f"{root}/out-topic",
        table=f"trips_{suffix}",
        quarantine_table=f"quarantine_{suffix}",
        index=search.FolderIndex(f"{root}/index"),
        index_prefix=INDEX_PREFIX,
        source_topic=RAW_TOPIC,
    )
    create_trip_tables(spark, targets, f"{root}/tables")
    return targets


def trip_batch_etl(
    spark: SparkSession, data_dir: str, now: dt.datetime | None = None, targets: TripTargets | None = None, batch_id: int = 0
) -> DataFrame:
    """Backfill: type the whole raw topic as one batch and deliver it to every sink.

    Without ``targets`` the sinks are new ones in the work location. With sinks
    that hold other batches, give each backfill a ``batch_id`` of its own:
    running it again replaces that batch and no other. Returns the warehouse
    rows of the run (one per good record).
    """
    targets = targets or trip_targets(spark, "backfill")
    lines = rec.distinct_records(raw_records(spark, data_dir).select("msg_id", "value"))
    clock = now_literal(now or dt.datetime.now(dt.timezone.utc))
    deliver_batch(lines, batch_id, targets, clock, staging=work_dir(spark, "classified"))
    return batch_trips(spark, targets.table, batch_id).select(*TABLE_TRIP_COLUMNS)


def restart_trip_stream(
    spark: SparkSession,
    data_dir: str,
    now: dt.datetime | None = None,
    targets: TripTargets | None = None,
    commit_log: str | None = None,
) -> DataFrame:
    """Resume the raw topic after a stop at the ETL group's latest commits and deliver what follows.

    Records at or above each partition's committed offset (0 where the group
    never committed) are delivered to all three sinks as one batch; the new
    offsets are committed only after every sink succeeded. With the ``targets``
    and the ``commit_log`` (a Parquet folder) of earlier restarts, commits in
    that log count too, so only new records are delivered; a restart that failed
    before its commit is replaced by the next one. Returns the warehouse rows. Against Kafka, the same positions
    become the stream's ``startingOffsets`` (see
    :func:`tripflow.operators.offsets.starting_offsets_json`).
    """
    from tripflow.operators import offsets

    records = raw_records(spark, data_dir).select("msg_id", "topic_partition", "msg_offset", "value")
    commits = read_table(spark, data_dir, "committed_offsets")
    if commit_log is None:
        commit_log = work_dir(spark, "commits")
    else:
        commits.limit(0).write.mode("append").parquet(commit_log)  # a first restart finds an empty log
        commits = commits.unionByName(spark.read.schema(commits.schema).parquet(commit_log))
    positions = offsets.resume_positions(commits, ETL_GROUP, RAW_TOPIC)
    resumed = rec.distinct_records(offsets.records_after_commit(records, positions))
    targets = targets or trip_targets(spark, "resume")
    staging = work_dir(spark, "classified")
    clock = now_literal(now or dt.datetime.now(dt.timezone.utc))
    deliver_batch(resumed, offsets.positions_id(positions), targets, clock, staging=staging)
    offsets.commits_after(spark.read.parquet(staging), ETL_GROUP, RAW_TOPIC).write.mode("append").parquet(commit_log)
    return spark.table(targets.table).select(*TABLE_TRIP_COLUMNS)
