"""Streams: same final rows as the batch jobs, across a stop and restart."""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import functions as F

from tripflow.operators import index_writes as iw
from tripflow.operators import records as rec
from tripflow.operators import volume as vol
from tripflow.sinks import archive, search
from tripflow.sinks.delivery import TripTargets, create_trip_tables, read_table_fresh
from tripflow.sources.topic import TOPIC_DUMP_SCHEMA
from tripflow.streaming import archive as archive_stream
from tripflow.streaming import etl, index, volume
from tripflow.streaming.index import WRITE_LOG_SCHEMA

T0 = dt.datetime(2020, 1, 1, 8, 0, 0)


def fresh(scratch_dir, name):
    return os.path.join(scratch_dir, f"{name}-{uuid.uuid4().hex[:8]}")


def raw_line(pickup: dt.datetime, zone: str, minutes: int = 5) -> str:
    fmt = "%Y-%m-%d %H:%M:%S"
    return f"1,{pickup.strftime(fmt)},{(pickup + dt.timedelta(minutes=minutes)).strftime(fmt)},1,1.20,1,N,{zone},7,1,6,3,0.5,1,0,0.3,11,2.5"


def dump(spark, folder, rows):
    """Append topic records (msg_offset, value, published_at) to a dump folder as one new file."""
    data = [
        (off, "trips-raw", 0, off, None, value, published)
        for off, value, published in rows
    ]
    spark.createDataFrame(data, TOPIC_DUMP_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def first_rows():
    rows = [(i, raw_line(T0 + dt.timedelta(minutes=7 * i), "161" if i % 3 else "4"), T0 + dt.timedelta(minutes=7 * i + 6)) for i in range(30)]
    rows.append((30, "VendorID,tpep_pickup_datetime,tpep_dropoff_datetime,a,trip_distance,b,c,PULocationID,DOLocationID", T0))
    rows.append((31, "1,2020-01-01T08:00:00,2020-01-01 08:05:00,1,1.20,1,N,4,7", T0))
    rows.append((32, None, T0))
    return rows


def second_rows():
    late = [(40 + i, raw_line(T0 + dt.timedelta(minutes=3 * i), "161"), T0 + dt.timedelta(days=2)) for i in range(5)]
    again = [(50, first_rows()[0][1], T0 + dt.timedelta(days=2))]
    return late + again + [first_rows()[5]]


def test_hourly_volume_stream_keeps_late_lines(spark, scratch_dir):
    source, checkpoint, changelog = fresh(scratch_dir, "raw"), fresh(scratch_dir, "ckpt"), fresh(scratch_dir, "counts")
    for rows in (first_rows(), second_rows()):
        dump(spark, source, rows)
        volume.start_hourly_volume(spark, source, changelog, checkpoint, available_now=True).awaitTermination()
    got = sorted(tuple(r) for r in volume.read_hourly_volume(spark, changelog).collect())
    all_rows = {r[0]: r for r in first_rows() + second_rows()}
    records = spark.createDataFrame([(k, v[1]) for k, v in all_rows.items()], "msg_id long, value string")
    expected = sorted(tuple(r) for r in vol.hourly_volume(rec.to_trips(records), ("pickup_zone",)).collect())
    assert got == expected


def test_hourly_volume_streams_drop_copies_without_their_text(spark, scratch_dir):
    source = fresh(scratch_dir, "raw")
    dump(spark, source, first_rows())
    trips = volume._good_stream(spark, source)
    assert trips.columns == ["msg_id", "pickup_zone", "pickup_at", "published_at"]
    # The plan is printed from its last step to its first.
    plan = trips._jdf.queryExecution().analyzed().toString()
    assert plan.count("Deduplicate") == 1 and plan.index("Deduplicate") < plan.index("Generate")


def test_watermark_drops_lines_after_the_allowance(spark, scratch_dir):
    source, checkpoint, output = fresh(scratch_dir, "raw"), fresh(scratch_dir, "ckpt"), fresh(scratch_dir, "final")
    early = [(i, raw_line(T0 + dt.timedelta(minutes=10 * i), "161"), T0 + dt.timedelta(minutes=10 * i + 6)) for i in range(30)]
    dump(spark, source, early)
    volume.start_hourly_volume_watermarked(spark, source, output, checkpoint, lateness="1 hour", available_now=True).awaitTermination()
    too_late = [(100, raw_line(T0 + dt.timedelta(minutes=1), "161"), T0 + dt.timedelta(hours=6)),
                (101, raw_line(T0 + dt.timedelta(days=400), "161"), T0 + dt.timedelta(hours=6))]
    dump(spark, source, too_late)
    volume.start_hourly_volume_watermarked(spark, source, output, checkpoint, lateness="1 hour", available_now=True).awaitTermination()
    final = {r.hour_start: r.trips for r in spark.read.parquet(output).collect()}
    assert final[T0] == 6
    assert all(h < T0 + dt.timedelta(days=2) for h in final)
    errors = fresh(scratch_dir, "errors")
    volume.start_clock_errors(spark, source, errors, fresh(scratch_dir, "ckpt"), available_now=True).awaitTermination()
    assert [(r.msg_id, r.reason) for r in spark.read.parquet(errors).collect()] == [(101, "pickup_after_publishing")]


def test_index_upsert_stream_is_order_independent(spark, scratch_dir):
    source, checkpoint, changelog = fresh(scratch_dir, "writes"), fresh(scratch_dir, "ckpt"), fresh(scratch_dir, "log")
    sender = search.FolderIndex(fresh(scratch_dir, "index"))
    t = dt.datetime(2020, 2, 1, 12, 0, 0)
    newer = [(2, "tripdocs_20200201", "trips-raw-0-1", t + dt.timedelta(seconds=5), '{"v": 2}', 201),
             (3, "tripdocs_20200201", "trips-raw-0-1", t + dt.timedelta(seconds=5), '{"v": 3}', 200)]
    older = [(1, "tripdocs_20200201", "trips-raw-0-1", t, '{"v": 1}', 201),
             (4, "tripdocs_20200201", "trips-raw-0-1", t + dt.timedelta(seconds=9), None, None),
             (5, "tripdocs_20200201", "TRIPS-raw-0-1", t, '{"v": 5}', 400)]
    for rows in (newer, older):
        spark.createDataFrame(rows, WRITE_LOG_SCHEMA).coalesce(1).write.mode("append").parquet(source)
        index.start_index_upsert(spark, source, sender, changelog, checkpoint, available_now=True).awaitTermination()
    got = {r.doc_id: (r.doc, r.write_id) for r in index.read_index_state(spark, changelog).collect()}
    assert got == {"trips-raw-0-1": ('{"v": 3}', 3), "TRIPS-raw-0-1": ('{"v": 5}', 5)}
    batch = iw.latest_docs(spark.read.parquet(source).withColumn("written_at", F.col("written_at").cast("timestamp")))
    assert {r.doc_id: (r.doc, r.write_id) for r in batch.collect()} == got


def test_index_stream_runs_no_python_per_document(spark, scratch_dir):
    source, changelog = fresh(scratch_dir, "writes"), fresh(scratch_dir, "log")
    spark.createDataFrame([(i, "i", f"d{i % 50}", T0, f"v{i}", 200) for i in range(100)], WRITE_LOG_SCHEMA).coalesce(1).write.parquet(source)
    query = index.start_index_upsert(spark, source, search.FolderIndex(fresh(scratch_dir, "index")), changelog, fresh(scratch_dir, "ckpt"), available_now=True)
    query.awaitTermination()
    assert {s["operatorName"] for p in query.recentProgress for s in p["stateOperators"]} == {"stateStoreSave"}
    assert {r.doc for r in index.read_index_state(spark, changelog).collect()} == {f"v{i}" for i in range(50, 100)}


def test_index_stream_keeps_no_texts_in_its_state(spark, scratch_dir):
    source, checkpoint, changelog = fresh(scratch_dir, "writes"), fresh(scratch_dir, "ckpt"), fresh(scratch_dir, "log")
    # A made-up text that does not compress.
    text = os.urandom(400_000).hex()
    for i in range(2):
        rows = [(i, "i", "a", T0 + dt.timedelta(seconds=i), text + str(i), 200), (5 + i, "i", f"b{i}", T0, text, 200)]
        spark.createDataFrame(rows, WRITE_LOG_SCHEMA).coalesce(1).write.mode("append").parquet(source)
        index.start_index_upsert(spark, source, search.FolderIndex(fresh(scratch_dir, "index")), changelog, checkpoint, available_now=True).awaitTermination()
    assert {r.doc_id: r.write_id for r in index.read_index_state(spark, changelog).collect()} == {"a": 1, "b0": 5, "b1": 6}
    kept = sum(os.path.getsize(os.path.join(folder, name)) for folder, _, names in os.walk(checkpoint) for name in names)
    assert kept < 200_000


def test_archive_stream_restart_neither_loses_nor_repeats(spark, scratch_dir):
    source, checkpoint, target = fresh(scratch_dir, "out"), fresh(scratch_dir, "ckpt"), fresh(scratch_dir, "archive")
    line = "2,Wed Jan 01 08:00:00 UTC 2020,Wed Jan 01 08:05:00 UTC 2020,5,1.2,14.4,161,7"
    first = [(i, line, T0) for i in range(150)] + [(150, "", T0), (151, None, T0)]
    second = [(200 + i, line, T0) for i in range(70)] + [first[3]]
    for rows in (first, second):
        dump(spark, source, rows)
        archive_stream.start_archive(spark, source, target, checkpoint, available_now=True).awaitTermination()
    assert archive.read_archive(spark, target).count() == 220


def test_stream_drops_copies_and_keeps_late_records(spark, scratch_dir):
    source, checkpoint, root = fresh(scratch_dir, "raw"), fresh(scratch_dir, "ckpt"), fresh(scratch_dir, "sinks")
    suffix = uuid.uuid4().hex[:8]
    targets = TripTargets(
        out_topic=f"{root}/topic", table=f"b_{suffix}", quarantine_table=f"bq_{suffix}",
        index=search.FolderIndex(f"{root}/index"),
    )
    create_trip_tables(spark, targets, f"{root}/tables")
    rows = first_rows()
    dump(spark, source, rows)
    dump(spark, source, rows[:10])
    etl.start_trip_stream(spark, source, targets, checkpoint, available_now=True,
                          max_files_per_trigger=1).awaitTermination()
    assert read_table_fresh(spark, targets.table).count() == 30


class FlakyIndex(search.FolderIndex):
    """An index that is down on its first request, as after a node loss, then recovers."""

    def __init__(self, root, marker):
        super().__init__(root)
        self.marker = marker

    def send(self, index, ids, docs, request_key=None):
        if not os.path.exists(self.marker):
            open(self.marker, "w").close()
            raise ConnectionError("index unavailable")
        return super().send(index, ids, docs, request_key)


def test_failed_sink_replays_batch_with_one_copy(spark, scratch_dir):
    import pytest
    from pyspark import cloudpickle
    import sys

    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    source, checkpoint, root = fresh(scratch_dir, "raw"), fresh(scratch_dir, "ckpt"), fresh(scratch_dir, "sinks")
    suffix = uuid.uuid4().hex[:8]
    targets = TripTargets(
        out_topic=f"{root}/topic", table=f"f_{suffix}", quarantine_table=f"fq_{suffix}",
        index=FlakyIndex(f"{root}/index", f"{root}/index-was-down"),
    )
    create_trip_tables(spark, targets, f"{root}/tables")
    dump(spark, source, first_rows())
    with pytest.raises(Exception):
        etl.start_trip_stream(spark, source, targets, checkpoint, available_now=True).awaitTermination()
    assert read_table_fresh(spark, targets.table).count() == 30
    etl.start_trip_stream(spark, source, targets, checkpoint, available_now=True).awaitTermination()
    assert read_table_fresh(spark, targets.table).count() == 30
    assert read_table_fresh(spark, targets.quarantine_table).count() == 2
    docs = search.read_index(spark, f"{root}/index")
    assert docs.count() == 30 and docs.select("doc_id").distinct().count() == 30


def _drain(spark, stream, name):
    query = stream.writeStream.format("memory").queryName(name).trigger(availableNow=True).start()
    query.awaitTermination()
    return spark.table(name)


def test_read_lines_stream_equals_batch(spark, scratch_dir):
    from tripflow.sources.objects import read_lines

    folder = fresh(scratch_dir, "objects")
    os.makedirs(os.path.join(folder, "part=0"))
    with open(os.path.join(folder, "part=0", "a.csv"), "w", newline="") as f:
        f.write("first\n﻿VendorID,x\n\nline,with,cr\r\nlone\rcr\nlast\n")
    with open(os.path.join(folder, "b.csv"), "w", newline="") as f:
        f.write("other\n")
    batch = sorted(r.value for r in read_lines(spark, folder).collect())
    assert batch == sorted(["first", "﻿VendorID,x", "", "line,with,cr", "lone", "cr", "last", "other"])
    name = f"lines_{uuid.uuid4().hex[:8]}"
    streamed = sorted(r.value for r in _drain(spark, read_lines(spark, folder, streaming=True), name).collect())
    assert streamed == batch


def test_read_topic_stream_equals_batch(spark, scratch_dir):
    from tripflow.sources.topic import read_topic

    folder = fresh(scratch_dir, "dump")
    dump(spark, folder, first_rows())
    dump(spark, folder, first_rows()[:5])
    batch = sorted(tuple(r) for r in read_topic(spark, folder, dedupe=True).collect())
    name = f"topic_{uuid.uuid4().hex[:8]}"
    streamed = sorted(tuple(r) for r in _drain(spark, read_topic(spark, folder, streaming=True, dedupe=True), name).collect())
    assert streamed == batch and len(batch) == 33
    assert all(r[4] is None for r in batch)


def test_new_checkpoint_keeps_the_batches_of_an_older_one(spark, scratch_dir):
    root, suffix = fresh(scratch_dir, "sinks"), uuid.uuid4().hex[:8]
    targets = TripTargets(
        out_topic=f"{root}/topic", table=f"n_{suffix}", quarantine_table=f"nq_{suffix}",
        index=search.FolderIndex(f"{root}/index"),
    )
    create_trip_tables(spark, targets, f"{root}/tables")
    rows = first_rows()
    for part in (rows[:10], rows[10:]):
        source = fresh(scratch_dir, "raw")
        dump(spark, source, part)
        etl.start_trip_stream(spark, source, targets, fresh(scratch_dir, "ckpt"), available_now=True).awaitTermination()
    assert read_table_fresh(spark, targets.table).count() == 30
