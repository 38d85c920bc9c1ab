"""Delivery jobs read back exactly what they were given."""

from __future__ import annotations

import datetime as dt
import json
import os
import sys
import uuid

import pytest
from pyspark import cloudpickle

from tests.conftest import data_root
from tripflow.plans import delivery_jobs
from tripflow.sinks import search

NOW = dt.datetime(2020, 1, 2, 0, 0, 0)


@pytest.fixture(scope="module")
def folder():
    return os.path.join(data_root(), "sf0.01")


def rows(df, columns):
    return sorted(tuple(r) for r in df.select(*columns).collect())


def test_backfills_into_the_same_sinks_keep_each_other(spark):
    folder = os.path.join(data_root(), "sf0.001")
    targets = delivery_jobs.trip_targets(spark, "backfills")
    first = delivery_jobs.trip_batch_etl(spark, folder, targets=targets, batch_id=1).count()
    for _ in range(2):
        assert delivery_jobs.trip_batch_etl(spark, folder, targets=targets, batch_id=2).count() == first
    assert spark.table(targets.table).count() == 2 * first


class DownForSome(search.FolderIndex):
    """An index that takes only some documents while it is in trouble."""

    def send(self, index, ids, docs, request_key=None):
        return [429 if i.endswith("1") else 201 for i in ids]


def test_missing_trips_are_indexed_until_none_is_left(spark, scratch_dir):
    folder = os.path.join(data_root(), "sf0.001")
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    log, root = os.path.join(scratch_dir, f"writes-{uuid.uuid4().hex[:8]}"), os.path.join(scratch_dir, f"index-{uuid.uuid4().hex[:8]}")
    run = lambda sender: {r.doc_id for r in delivery_jobs.reindex_missing_trips(spark, folder, NOW, sender, log).collect()}
    first = run(DownForSome(root))
    second = run(search.FolderIndex(root))
    assert second == {i for i in first if i.endswith("1")} and 0 < len(second) < len(first)
    assert run(search.FolderIndex(root)) == set()
    docs = search.read_index(spark, root).collect()
    assert {r.doc_id for r in docs} == first and len(docs) == len(first) and {r.index_name for r in docs} == {"tripdocs_20200102"}
    assert all(json.loads(r.doc)["puDT"] for r in docs)
