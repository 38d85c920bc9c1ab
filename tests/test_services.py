"""Restarts, retries and the commands that start streams."""

from __future__ import annotations

import datetime as dt
import json
import os
import uuid

import pytest

from tests.conftest import data_root
from tripflow import services
from tripflow.operators import offsets
from tripflow.plans import delivery_jobs
from tripflow.sinks import search


class BusyOnce:
    """Rejects every second item of a request the first time, as a busy engine does."""

    def __init__(self, folder: str):
        self.folder = folder

    def send(self, index, ids, docs, request_key=None):
        with open(os.path.join(self.folder, request_key), "w") as f:
            f.write("\n".join(docs))
        return [201 if "retry" in request_key or i % 2 else 429 for i in range(len(docs))]


def test_only_rejected_items_are_sent_again(tmp_path):
    docs = list("abcde")
    assert search.send_request(BusyOnce(str(tmp_path)), "i", [None] * 5, docs, "k", 3, 0) == [201] * 5
    assert (tmp_path / "k-retry1").read_text().split() == ["a", "c", "e"]


def test_a_document_without_index_name_fails(spark, tmp_path):
    docs = spark.createDataFrame([(None, "{}")], "index_name string, doc string")
    with pytest.raises(Exception, match="no index name"):
        search.bulk_index(docs, search.FolderIndex(str(tmp_path)))


def test_every_partition_has_a_starting_offset(spark):
    positions = spark.createDataFrame([(1, 7)], "topic_partition int, resume_offset long")
    assert json.loads(offsets.starting_offsets_json(positions, "t", 3)) == {"t": {"0": -2, "1": 7, "2": -2}}


def test_a_new_stream_starts_where_a_group_stopped(spark, tmp_path):
    t = dt.datetime(2020, 1, 1)
    rows = [("g", "raw", 0, 5, t, 1), ("g", "raw", 0, 3, t, 2), ("g", "raw", 2, 9, t, 3), ("other", "raw", 1, 7, t, 4)]
    spark.createDataFrame(rows, "group_id string, topic string, topic_partition int, committed_offset long, committed_at timestamp, commit_id long").write.parquet(f"{tmp_path}/log")
    start = ["stream-trips", "raw", "--out-topic", "o", "--table", "t", "--quarantine-table", "q", "--index", "i", "--checkpoint", "c"]
    args = services.parser().parse_args([*start, "--commits", f"{tmp_path}/log", "--group", "g", "--partitions", "3"])
    assert json.loads(services.starting_offsets(spark, args)) == {"raw": {"0": 3, "1": -2, "2": 9}}
    assert services.starting_offsets(spark, services.parser().parse_args([*start, "--starting-offsets", "latest"])) == "latest"


def test_second_restart_delivers_nothing_twice(spark, scratch_dir):
    # The same raw topic, but with no commits yet.
    given, folder = os.path.join(data_root(), "sf0.001"), os.path.join(scratch_dir, f"feed-{uuid.uuid4().hex[:8]}")
    spark.read.parquet(f"{given}/trip_messages.parquet").write.parquet(f"{folder}/trip_messages.parquet")
    spark.read.parquet(f"{given}/committed_offsets.parquet").limit(0).write.parquet(f"{folder}/committed_offsets.parquet")
    targets = delivery_jobs.trip_targets(spark, "restarts")
    log = os.path.join(scratch_dir, f"commits-{uuid.uuid4().hex[:8]}")
    first = delivery_jobs.restart_trip_stream(spark, folder, targets=targets, commit_log=log).count()
    ids = spark.read.parquet(targets.out_topic).count()
    again = delivery_jobs.restart_trip_stream(spark, folder, targets=targets, commit_log=log).count()
    assert first == again > 0 and spark.read.parquet(targets.out_topic).count() == ids
