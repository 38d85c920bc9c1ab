"""Compaction keeps every row, whatever happens midway."""

from __future__ import annotations

import uuid
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tripflow.sinks import compaction, table


@pytest.fixture
def trips(spark, scratch_dir):
    """A table of four days that was written in five batches of several files."""
    name = f"small_files_{uuid.uuid4().hex[:8]}"
    table.create_partitioned_table(spark, name, "zone string, miles float, pickup_date date", ["pickup_date"], f"{scratch_dir}/{name}")
    for batch in range(5):
        rows = spark.range(0, 400, 1, 3).select(
            F.concat(F.lit("zone "), (F.col("id") % 7).cast("string")).alias("zone"),
            F.when(F.col("id") % 5 > 0, F.col("id") % 3).cast("float").alias("miles"),
            F.date_add(F.lit("2020-02-28").cast("date"), (F.col("id") % (4 if batch else 3)).cast("int")).alias("pickup_date"),
        )
        rows.write.insertInto(name)
    return name


def contents(spark, name):
    return Counter(tuple(r) for r in spark.table(name).collect())


def report(found):
    return {str(r.pickup_date): (r.trips, r.files_before, r.files_after) for r in found.collect()}


def test_one_file_a_day_and_every_row(spark, trips):
    rows = contents(spark, trips)
    first = report(compaction.compact_table(spark, trips))
    days = Counter()
    for (_, _, day), n in rows.items():
        days[str(day)] += n
    assert {day: n for day, (n, _, _) in first.items()} == days and len(days) == 4
    assert all(before > 10 and after == 1 for _, before, after in first.values())
    assert contents(spark, trips) == rows
    assert report(compaction.compact_table(spark, trips)) == {day: (n, 1, 1) for day, n in days.items()}
    # The table can be written to as before.
    spark.createDataFrame([("new", 1.0)], "zone string, miles float").withColumn("pickup_date", F.lit("2020-02-28").cast("date")).write.insertInto(trips)
    assert contents(spark, trips).total() == rows.total() + 1
    assert report(compaction.compact_table(spark, trips))["2020-02-28"][1:] == (2, 1)


def test_large_days_keep_several_files(spark, trips):
    rows = contents(spark, trips)
    # Small partitions would be merged into one task, which large ones are not.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    found = report(compaction.compact_table(spark, trips, target_bytes=4000))
    assert all(1 < after < before for _, before, after in found.values()), found
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert contents(spark, trips) == rows


def test_a_stopped_run_loses_and_doubles_nothing(spark, trips, monkeypatch):
    rows, switch, done = contents(spark, trips), compaction.point_day_at, []

    def stops(*args):
        if len(done) == 2:
            raise ConnectionError("catalog unavailable")
        switch(*args)
        done.append(args)

    monkeypatch.setattr(compaction, "point_day_at", stops)
    with pytest.raises(ConnectionError):
        compaction.compact_table(spark, trips)
    assert contents(spark, trips) == rows
    monkeypatch.setattr(compaction, "point_day_at", switch)
    found = report(compaction.compact_table(spark, trips))
    assert sorted(before == 1 for _, before, _ in found.values()) == [False, False, True, True]
    assert all(after == 1 for _, _, after in found.values()) and contents(spark, trips) == rows


def test_a_day_written_to_meanwhile_is_left_for_the_next_run(spark, trips, monkeypatch):
    rows, listed, calls = contents(spark, trips), compaction.files_by_day, []

    def another_writer(spark, name, day):
        calls.append(name)
        if len(calls) == 2:
            spark.sql(f"INSERT INTO {name} VALUES ('late', 1.0, DATE'2020-02-29')")
        return listed(spark, name, day)

    monkeypatch.setattr(compaction, "files_by_day", another_writer)
    found = report(compaction.compact_table(spark, trips))
    assert {day for day, (_, _, after) in found.items() if after > 1} == {"2020-02-29"}
    assert contents(spark, trips).total() == rows.total() + 1


def test_an_empty_table_stays_empty(spark, scratch_dir):
    name = f"no_files_{uuid.uuid4().hex[:8]}"
    table.create_partitioned_table(spark, name, "zone string, pickup_date date", ["pickup_date"], f"{scratch_dir}/{name}")
    assert compaction.compact_table(spark, name).count() == 0


@pytest.fixture
def streamed(spark, scratch_dir):
    """A stream's table with six batches of one stream and two of another, an empty table by day, and a view of both."""
    name = f"streamed_{uuid.uuid4().hex[:8]}"
    columns = "msg_id bigint, zone string, batch_id bigint, pickup_date date"
    table.create_partitioned_table(spark, name, columns, ["batch_id", "pickup_date"], f"{scratch_dir}/{name}")
    table.create_partitioned_table(spark, f"{name}_by_day", columns, ["pickup_date"], f"{scratch_dir}/{name}_by_day")
    compaction.create_merged_view(spark, f"{name}_all", name, f"{name}_by_day")
    for batch in [0, 1, 2, 3, 4, 5, 2**32, 2**32 + 1]:
        write_batch(spark, name, batch)
    return name


def write_batch(spark, name, batch):
    days = F.date_add(F.lit("2020-02-28").cast("date"), (F.col("id") % 3).cast("int"))
    rows = spark.range(0, 60, 1, 2).select((F.col("id") + batch * 100).alias("msg_id"), F.lit("z").alias("zone"), days.alias("pickup_date"))
    table.replace_batch(rows, name, "batch_id", batch, ["pickup_date"])


def ids(spark, name):
    for part in (name, f"{name}_by_day"):
        spark.catalog.refreshTable(part)
    return sorted(r.msg_id for r in spark.table(f"{name}_all").collect())


def test_finished_batches_move_to_the_table_by_day(spark, streamed):
    rows = ids(spark, streamed)
    assert len(rows) == 480
    first = report(compaction.merge_batches(spark, streamed, f"{streamed}_by_day"))
    # The newest batch of each stream stays.
    assert {r.batch_id for r in spark.table(streamed).select("batch_id").distinct().collect()} == {5, 2**32 + 1}
    assert all(trips == 160 and before >= 8 and after < before for trips, before, after in first.values())
    assert compaction.files_by_day(spark, f"{streamed}_by_day", "pickup_date").where("files > 1").count() == 0
    assert ids(spark, streamed) == rows
    again = report(compaction.merge_batches(spark, streamed, f"{streamed}_by_day"))
    assert all(before == after for _, before, after in again.values()) and ids(spark, streamed) == rows
    # Later batches join the days that are there; a replay of a moved batch is not seen twice.
    write_batch(spark, streamed, 6)
    write_batch(spark, streamed, 3)
    rows = sorted(rows + list(range(600, 660)))
    assert ids(spark, streamed) == rows
    compaction.merge_batches(spark, streamed, f"{streamed}_by_day")
    assert ids(spark, streamed) == rows
    assert {r.batch_id for r in spark.table(streamed).select("batch_id").distinct().collect()} == {6, 2**32 + 1}


def test_a_stopped_merge_loses_and_doubles_nothing(spark, streamed, monkeypatch):
    rows, switch, done = ids(spark, streamed), compaction.point_day_at, []

    def stops(*args):
        if done:
            raise ConnectionError("catalog unavailable")
        switch(*args)
        done.append(args)

    monkeypatch.setattr(compaction, "point_day_at", stops)
    with pytest.raises(ConnectionError):
        compaction.merge_batches(spark, streamed, f"{streamed}_by_day")
    assert ids(spark, streamed) == rows
    monkeypatch.setattr(compaction, "point_day_at", switch)
    compaction.merge_batches(spark, streamed, f"{streamed}_by_day")
    assert ids(spark, streamed) == rows and spark.table(f"{streamed}_by_day").count() == 360
