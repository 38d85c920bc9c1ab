"""Sinks: archive layout, codecs, replay-safe tables, bulk indexing, topics."""

from __future__ import annotations

import datetime as dt
import glob
import gzip
import os
import sys
import uuid

import pyarrow.parquet as pq
import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from tripflow.functions.trip import now_literal
from tripflow.operators import records as rec
from tripflow.sinks import archive, resend, search, table, topic
from tripflow.sinks.delivery import TripTargets, create_trip_tables, deliver_batch

LINE = "1,Wed Jan 01 00:28:15 UTC 2020,Wed Jan 01 00:33:03 UTC 2020,4,1.2,18.0,238,239"
RAW = "1,2020-01-01 00:28:15,2020-01-01 00:33:03,1,1.20,1,N,238,239,1,6,3,0.5,1.47,0,0.3,11.27,2.5"


def fresh(scratch_dir, name):
    return os.path.join(scratch_dir, f"{name}-{uuid.uuid4().hex[:8]}")


def test_archive_files(spark, scratch_dir):
    values = [LINE] * 230 + [",Wed Jan 01 00:28:15 UTC 2020,x", "  spaced , \"quoted\" ", "", None]
    lines = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "msg_id long, value string").coalesce(1)
    target = fresh(scratch_dir, "archive")
    archive.export_csv(lines, target)
    files = sorted(glob.glob(os.path.join(target, "part-*")))
    assert len(files) == 3
    counts = []
    for path in files:
        raw = open(path, "rb").read()
        assert raw.startswith((archive.HEADER_LINE + "\r\n").encode())
        assert raw.endswith(b"\r\n") and b"\n" not in raw.replace(b"\r\n", b"")
        counts.append(raw.count(b"\r\n") - 1)
    assert sorted(counts) == [32, 100, 100]
    back = archive.read_archive(spark, target).collect()
    assert len(back) == 232
    short = [r for r in back if r.vendorID == ""][0]
    assert short.pickup_datetime == "Wed Jan 01 00:28:15 UTC 2020" and short.dropoff_datetime == "x"
    assert short.trip_time is None and short.DOLocationID is None
    assert any(r.vendorID == '  spaced ' and r.pickup_datetime == ' "quoted" ' for r in back)


def test_codecs(spark, scratch_dir):
    df = spark.createDataFrame([(1, "a")] * 10, "x int, y string")
    target = fresh(scratch_dir, "gz")
    table.write_compressed(df, target, "csv", "gzip")
    files = glob.glob(os.path.join(target, "*.csv.gz"))
    assert files and gzip.open(files[0]).read()
    target = fresh(scratch_dir, "zstd")
    table.write_compressed(df, target, "parquet", "zstd")
    meta = pq.ParquetFile(glob.glob(os.path.join(target, "*.parquet"))[0]).metadata
    assert meta.row_group(0).column(0).compression == "ZSTD"
    missing = fresh(scratch_dir, "lzo")
    with pytest.raises(ValueError):
        table.write_compressed(df, missing, "parquet", "lzo")
    assert not os.path.exists(missing)


# Python workers import nothing from the tests folder; ship this module's senders by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class FailingIndex:
    """A sender that rejects every item, as a search engine does under overload."""

    def send(self, index, ids, docs, request_key=None):
        return [429] * len(docs)


def test_bulk_index_bounded_requests_and_failures(spark, scratch_dir):
    docs = spark.createDataFrame([("idx_a" if i % 3 else "idx_b", f'{{"n": {i}}}') for i in range(250)], "index_name string, doc string")
    root = fresh(scratch_dir, "index")
    report = search.bulk_index(docs.repartition(4), search.FolderIndex(root), max_docs=20)
    assert sum(r.sent for r in report) == 250 and all(r.failed == 0 for r in report)
    files = glob.glob(os.path.join(root, "*", "*.parquet"))
    assert files and all(pq.ParquetFile(f).metadata.num_rows <= 20 for f in files)
    assert search.read_index(spark, root).count() == 250
    with pytest.raises(RuntimeError):
        search.bulk_index(docs, FailingIndex())
    report = search.bulk_index(docs, FailingIndex(), fail_on_error=False)
    assert sum(r.failed for r in report) == 250
    assert search.bulk_index(docs.where("false"), FailingIndex()) == []


class CountingIndex:
    """Answers each document with the size of its request."""

    def send(self, index, ids, docs, request_key=None):
        assert all(i is None or i.startswith(index) for i in ids)
        return [len(docs)] * len(docs)


def test_requests_hold_one_index_and_bounded_bytes(spark):
    # Each text counts 64 bytes more than its own, which has 36 in UTF-8; the long one is over the limit alone.
    rows = [("a", f"a{i}", "é" * 18) for i in range(5)] + [("b", None, "x" * 900), ("b", "b1", "x" * 36)]
    docs = spark.createDataFrame(rows, "index_name string, doc_id string, doc string").coalesce(1)
    found = search.answers(docs, CountingIndex(), doc_id="doc_id", max_bytes=200).collect()
    assert [tuple(r) for r in found] == [(*row, n) for row, n in zip(rows, [2, 2, 2, 2, 1, 1, 1])]
    with pytest.raises(Exception, match="a document has no text"):
        search.answers(docs.withColumn("doc", F.lit(None).cast("string")), CountingIndex()).collect()


def test_offline_index_has_few_files_for_many_documents(spark, scratch_dir):
    root = fresh(scratch_dir, "index")
    docs = spark.range(0, 9000, 1, 2).selectExpr("'idx' AS index_name", "string(id) AS doc_id", "'{}' AS doc")
    assert [tuple(r) for r in search.bulk_index(docs, search.FolderIndex(root), doc_id="doc_id")] == [("idx", 9000, 0)]
    assert len(glob.glob(os.path.join(root, "*", "*.parquet"))) == 2
    assert search.read_index(spark, root).count() == 9000


def test_upserts_keep_latest_per_id(spark, scratch_dir):
    root = fresh(scratch_dir, "upserts")
    first = spark.createDataFrame([("i", "d1", "old")], "index_name string, doc_id string, doc string")
    second = spark.createDataFrame([("i", "d1", "new"), ("i", "D1", "other")], "index_name string, doc_id string, doc string")
    search.bulk_index(first, search.FolderIndex(root), doc_id="doc_id")
    search.bulk_index(second, search.FolderIndex(root), doc_id="doc_id")
    got = {r.doc_id: r.doc for r in search.read_index(spark, root).collect()}
    assert got == {"d1": "new", "D1": "other"}


def test_replayed_batch_leaves_one_copy(spark, scratch_dir):
    root = fresh(scratch_dir, "delivery")
    suffix = uuid.uuid4().hex[:8]
    targets = TripTargets(
        out_topic=f"{root}/topic", table=f"t_{suffix}", quarantine_table=f"q_{suffix}",
        index=search.FolderIndex(f"{root}/index"),
    )
    create_trip_tables(spark, targets, f"{root}/tables")
    rows = [(1, RAW), (2, RAW), (3, "short,line"), (4, RAW.replace("2020-01-01 00:28:15", "2020-02-30 00:00:00"))]
    batch0 = spark.createDataFrame(rows[:2], "msg_id long, value string")
    batch1 = spark.createDataFrame(rows[2:], "msg_id long, value string")
    clock = now_literal(dt.datetime(2020, 1, 2))
    deliver_batch(batch0, 0, targets, clock)
    deliver_batch(batch1, 1, targets, clock)
    deliver_batch(batch1, 1, targets, clock)
    trips = spark.table(targets.table)
    assert sorted(r.msg_id for r in trips.collect()) == [1, 2, 4]
    assert {str(r.pickup_date) for r in trips.collect()} == {"2020-01-01", "2020-03-01"}
    assert [(r.msg_id, r.reason) for r in spark.table(targets.quarantine_table).collect()] == [(3, "short")]
    docs = search.read_index(spark, f"{root}/index").collect()
    assert sorted(r.doc_id for r in docs) == ["trips-raw-0-1", "trips-raw-0-2", "trips-raw-0-4"]
    assert {r.index_name for r in docs} == {"tripdocs_20200102"}
    lines = topic.read_messages(spark, targets.out_topic).collect()
    assert LINE in {r.value for r in lines} and all(r.key is None for r in lines)


def test_append_table_matches_table_order(spark, scratch_dir):
    name = f"ordered_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE TABLE {name} (b string, a int) USING parquet LOCATION '{fresh(scratch_dir, 'ordered')}'")
    table.append_table(spark.createDataFrame([(1, "x")], "a int, b string"), name)
    table.append_table(spark.createDataFrame([("y", 2)], "b string, a int"), name)
    assert sorted((r.a, r.b) for r in spark.table(name).collect()) == [(1, "x"), (2, "y")]


def test_publish_lines_keeps_every_line(spark, scratch_dir):
    folder = fresh(scratch_dir, "objects")
    os.makedirs(folder)
    with open(os.path.join(folder, "a.csv"), "w", newline="") as f:
        f.write("VendorID,x\n\nline with cr\r\nlast\n")
    out = fresh(scratch_dir, "topic")
    topic.publish_lines(spark, folder, out)
    values = sorted(r.value for r in topic.read_messages(spark, out).collect())
    assert values == sorted(["VendorID,x", "", "line with cr", "last"])


def test_classify_plan_has_no_python_and_no_exchange(spark):
    df = spark.createDataFrame([(1, RAW)], "msg_id long, value string")
    plan = rec.to_trips(df)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Python" not in plan and "ArrowEval" not in plan


def test_http_sender_body_and_statuses(monkeypatch):
    import io
    import json
    import urllib.request

    seen = {}

    class Answer(io.BytesIO):
        def __enter__(self):
            return self

        def __exit__(self, *exc):
            return False

    def fake_urlopen(request, timeout):
        seen["url"], seen["body"], seen["timeout"] = request.full_url, request.data.decode(), timeout
        # A made-up bulk response: one accepted item, one rejected.
        items = [{"index": {"status": 201}}, {"index": {"status": 429}}]
        return Answer(json.dumps({"errors": True, "items": items}).encode())

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    sender = search.HttpBulkSender("http://search.example:9200/", timeout=5)
    statuses = sender.send("tripdocs_20200102", [None, "trips-raw-0-7"], ['{"a": 1}', '{"b": 2}'])
    assert statuses == [201, 429]
    assert seen["url"] == "http://search.example:9200/_bulk" and seen["timeout"] == 5
    lines = seen["body"].split("\n")
    assert lines == [
        '{"index": {"_index": "tripdocs_20200102"}}',
        '{"a": 1}',
        '{"index": {"_index": "tripdocs_20200102", "_id": "trips-raw-0-7"}}',
        '{"b": 2}',
        "",
    ]


class DownForSecond(search.FolderIndex):
    """An index that takes the first documents of a run and then is gone."""

    def send(self, index, ids, docs, request_key=None):
        if "second" in docs:
            raise ConnectionError("index unavailable")
        return super().send(index, ids, docs, request_key)


def test_a_failed_run_leaves_no_documents(spark, scratch_dir):
    root = fresh(scratch_dir, "retry")
    docs = spark.createDataFrame([("i", "first"), ("i", "second")], "index_name string, doc string").coalesce(1)
    with pytest.raises(Exception, match="index unavailable"):
        search.bulk_index(docs, DownForSecond(root), max_docs=1)
    search.bulk_index(docs, search.FolderIndex(root), max_docs=1)
    assert sorted(r.doc for r in search.read_index(spark, root).collect()) == ["first", "second"]


def test_the_offline_index_lies_on_any_storage_of_spark(spark, scratch_dir):
    # A file system that only Spark knows: its checksummed local one by URI, with a blank in the path.
    root = "file://" + fresh(scratch_dir, "on storage")
    search.bulk_index(spark.createDataFrame([("i", "a")], "index_name string, doc string"), search.FolderIndex(root))
    assert search.read_index(spark, root).count() == 1


def test_a_busy_engine_is_asked_again(monkeypatch):
    import io
    import json
    import urllib.error
    import urllib.request

    replies = [429, 503, None, [201, 429], [200]]

    def fake_urlopen(request, timeout):
        # Made-up replies: two for the whole request, no reply, then one for each item.
        reply = replies.pop(0)
        if reply is None:
            raise TimeoutError
        if isinstance(reply, int):
            raise urllib.error.HTTPError(request.full_url, reply, "busy", {}, None)
        return io.BytesIO(json.dumps({"items": [{"index": {"status": s}} for s in reply]}).encode())

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    sender = search.HttpBulkSender("http://search.example:9200")
    assert search.send_request(sender, "i", ["a", "b"], ["{}", "{}"], "k", 4, 0) == [201, 200] and not replies
    replies += [None, 429, 429]
    # Without an id, what may have been indexed is not sent again; and attempts end.
    assert search.send_request(sender, "i", [None], ["{}"], "k", 4, 0) == [None]
    assert search.send_request(sender, "i", ["a"], ["{}"], "k", 1, 0) == [429] and not replies
    replies += [400]
    with pytest.raises(urllib.error.HTTPError):
        sender.send("i", ["a"], ["{}"])


class PickyIndex:
    """Takes documents that say so, answers others as they say, and notes each request."""

    def __init__(self, folder):
        self.folder = folder

    def send(self, index, ids, docs, request_key=None):
        with open(os.path.join(self.folder, request_key), "w") as f:
            f.write(" ".join(ids))
        return [{"ok": 201, "late": 429 if "retry" not in request_key else 201, "bad": 400, "busy": 429}[d] for d in docs]


def test_only_writes_that_can_succeed_are_sent_again(spark, scratch_dir):
    t = dt.datetime(2020, 2, 1)
    hour = dt.timedelta(hours=1)
    # Made-up write log: id, document, time, text, first status.
    log = [
        (1, "a", t, "ok", 429), (2, "b", t, "ok", None), (3, "b", t - hour, "bad", 201), (4, "c", t, "ok", 429), (5, "c", t + hour, "ok", 200),
        (6, "d", t, "bad", 400), (7, "e", t, "ok", 429), (8, "e", t + hour, "bad", 409), (9, "e", t + hour, None, 429), (10, "A", t, "late", 429),
        (11, "f", t, "busy", None), (12, "g", t, "bad", 429), (13, "h", t, "ok", 200), (14, "h", t, "late", 429),
    ]
    writes = spark.createDataFrame([("i", d, n, at, text, s) for n, d, at, text, s in log], "index_name string, doc_id string, write_id long, written_at timestamp, doc string, status int")
    requests, refused = fresh(scratch_dir, "requests"), f"refused_{uuid.uuid4().hex[:8]}"
    os.makedirs(requests)
    resend.create_refused_table(spark, refused, fresh(scratch_dir, "refused"))
    for _ in range(2):
        sent = resend.resend_writes(writes.coalesce(1), PickyIndex(requests), refused, attempts=2, wait=0)
        assert {r.write_id: r.status for r in sent.collect()} == {1: 429, 2: None, 7: 429, 10: 429, 11: None, 12: 429, 14: 429}
        # Running the batch again replaces its refused writes.
        assert {r.write_id: r.status for r in spark.table(refused).collect()} == {6: 400, 8: 409, 11: 429, 12: 400}
        assert spark.table(refused).count() == 4
    again = [set(open(os.path.join(requests, name)).read().split()) for name in os.listdir(requests) if "retry" in name]
    assert set().union(*again) == {"A", "f", "h"} and not any("retry2" in name for name in os.listdir(requests))


def test_bucket_ingest_keeps_odd_keys_and_skips_junk(spark, scratch_dir):
    from tripflow.plans.ingest import ingest_bucket_to_topic

    bucket = fresh(scratch_dir, "bucket")
    files = {
        "raw/yellow/2020/01/trip data é+1.csv": "VendorID,a\nline one\n",
        "raw/yellow/2020/01/plain.csv": "line two\n\n",
        "raw/yellow/2020/01/.upload.csv.tmp": "hidden\n",
        "raw/yellow/2020/01/load/_SUCCESS": "marker\n",
        "raw/yellow/2020/01/empty.csv": "",
        "exports/other.csv": "elsewhere\n",
    }
    for key, body in files.items():
        path = os.path.join(bucket, key)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8") as f:
            f.write(body)
    os.makedirs(os.path.join(bucket, "raw/yellow/2020/02/folder"), exist_ok=True)
    out = fresh(scratch_dir, "topic")
    ingest_bucket_to_topic(spark, bucket, out)
    values = sorted(r.value for r in topic.read_messages(spark, out).collect())
    assert values == sorted(["VendorID,a", "line one", "line two", ""])


def test_batches_without_adaptive_execution_leave_few_files(spark, scratch_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    name, folder = f"few_files_{uuid.uuid4().hex[:8]}", f"{scratch_dir}/{uuid.uuid4().hex}"
    table.create_partitioned_table(session, name, "id bigint, batch_id bigint, day int", ["batch_id", "day"], folder)
    rows = session.range(0, 4000, 1, 16).selectExpr("id", "cast(id % 20 as int) AS day")
    table.replace_batch(rows, name, "batch_id", 3, ["day"])
    written = session.table(name)
    assert sorted(r.id for r in written.collect()) == list(range(4000))
    assert len(written.inputFiles()) <= 20 + 8
