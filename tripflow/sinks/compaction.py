"""Merging the small files of a warehouse table into few files per day.

Rows are written to new files beside the table, and then the catalog is pointed
at them, one day at a time. Each such step is atomic: a reader sees a day's old
files or its new ones, and a run that stops midway leaves every day whole. The
next run goes on with the days that are left. Old files are not deleted; once no
query reads them any more, they can be removed by a lifecycle rule.

:func:`compact_table` serves tables by day. A trip stream writes a partition per
micro-batch and day, so that a replay can replace it; :func:`merge_batches` moves
those into a table by day, and :func:`create_merged_view` gives readers both as
one, exact at any moment.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.session import work_dir

#: Size that a merged file should have, about.
TARGET_BYTES = 128 * 1024 * 1024


def files_by_day(spark: SparkSession, table: str, day: str) -> DataFrame:
    """One row per day of the table: ``rows``, ``files``, ``bytes``, and ``held``, a hash of the files' names."""
    spark.catalog.refreshTable(table)
    per_file = (
        spark.table(table)
        .groupBy(day, F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_size").alias("size"))
        .agg(F.count("*").alias("n"))
    )
    return per_file.groupBy(day).agg(
        F.sum("n").alias("rows"),
        F.count("*").alias("files"),
        F.sum("size").alias("bytes"),
        F.sum(F.xxhash64("file").cast("decimal(20,0)")).alias("held"),
    )


def point_day_at(spark: SparkSession, table: str, day: str, value: object, folder: str) -> None:
    """Let the table read a day's rows from another folder from now on."""
    partition = f"PARTITION ({day} = '{value}')"
    spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {partition} LOCATION '{folder}'")
    spark.sql(f"ALTER TABLE {table} {partition} SET LOCATION '{folder}'")


def _about(spark: SparkSession, table: str, what: str) -> str:
    return spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where(F.col("col_name") == what).first().data_type


def _rewrite_days(table: str, rows: DataFrame, days: DataFrame, day: str, location: str | None) -> None:
    """Write the rows of ``days`` to new files and let the table read those.

    ``days`` has for each date how many files it needs, its ``rows``, and
    ``held``, the table's files for it when they were read (null for none).
    """
    spark = rows.sparkSession
    folder = f"{(location or _about(spark, table, 'Location') + '-merged').rstrip('/')}/{uuid.uuid4().hex}"
    columns = [c for c in spark.table(table).columns if c != day]
    # A row's file follows from its values, so a task that runs again writes the same rows.
    file = F.pmod(F.xxhash64(*columns), F.col("needed"))
    placed = rows.select(*columns, day).join(days.select(day, "needed"), day).withColumn("_file", file)
    placed.repartition(day, "_file").select(*columns, day).write.partitionBy(day).parquet(folder)
    merged = spark.read.parquet(folder).groupBy(day).agg(F.count("*").alias("rows"))
    now = files_by_day(spark, table, day).select(day, F.col("held").alias("_now"))
    whole = days.join(merged, [day, "rows"]).join(now, day, "left").where(F.col("held").eqNullSafe(F.col("_now")))
    # One row per day of the table at most.
    for done in whole.orderBy(day).select(day).collect():
        point_day_at(spark, table, day, done[0], f"{folder}/{day}={done[0]}")


def _kept(df: DataFrame, name: str) -> DataFrame:
    """The frame as it is now, whatever happens to its tables."""
    folder = work_dir(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def compact_table(spark: SparkSession, table: str, day: str = "pickup_date", target_bytes: int = TARGET_BYTES, location: str | None = None) -> DataFrame:
    """Merge each day's files into as few as ``target_bytes`` allows; every row stays, repeats included.

    ``table`` is a Parquet table partitioned by the date column ``day`` alone.
    New files go below ``location``, by default a folder beside the table's own.
    Days that have no more files than they need are left alone, so running
    again changes nothing. A day that another job writes to in the meantime is
    left for the next run; only a write in the very moment of the switch can be
    missed, so stop writers of old days first. Returns one row per day: the
    date, ``trips`` (its rows), ``files_before`` and ``files_after``.
    """
    before = _kept(files_by_day(spark, table, day).withColumn("needed", F.ceil(F.col("bytes") / target_bytes)), "files-by-day")
    chosen = before.where(F.col(day).isNotNull() & (F.col("files") > F.col("needed")))
    if not chosen.isEmpty():
        _rewrite_days(table, spark.table(table), chosen, day, location)
    after = files_by_day(spark, table, day).select(day, F.col("files").alias("files_after"))
    return before.join(after, day).select(day, F.col("rows").alias("trips"), F.col("files").alias("files_before"), "files_after")


def _unmerged(spark: SparkSession, stream_table: str, day_table: str, day: str) -> DataFrame:
    """Rows of the stream's table whose batch is not in the table by day yet."""
    merged = spark.table(day_table).select("batch_id", day).distinct()
    return spark.table(stream_table).join(merged, ["batch_id", day], "left_anti")


def merge_batches(
    spark: SparkSession, stream_table: str, day_table: str, day: str = "pickup_date", target_bytes: int = TARGET_BYTES, location: str | None = None
) -> DataFrame:
    """Move finished micro-batches of a stream's table into a table by day, each day in few files.

    ``stream_table`` is partitioned by ``batch_id`` and ``day``; ``day_table`` has
    the same columns, partitioned by ``day`` alone. The newest batch of each
    stream stays where it is, as it may still be replayed. A day's new files hold
    its earlier rows and the new batches, which are known by their ``batch_id``:
    no run moves a batch twice, and a run that stops midway leaves the rest to
    the next. What was moved leaves the stream's table if that is external; a
    managed table would delete the files, so its readers need the view. Only one
    such job may run at a time. Returns one row per day: the date, ``trips``,
    ``files_before`` and ``files_after`` over both tables.
    """
    spark.catalog.refreshTable(stream_table)
    here, there = files_by_day(spark, day_table, day), files_by_day(spark, stream_table, day)
    stream = F.shiftright("batch_id", 32)
    newest = spark.table(stream_table).groupBy(stream.alias("_stream")).agg(F.max("batch_id").alias("batch_id")).select("batch_id")
    waiting = _unmerged(spark, stream_table, day_table, day).join(F.broadcast(newest), "batch_id", "left_anti")
    parts = _kept(waiting.groupBy("batch_id", day).agg(F.count("*").alias("n")), "waiting-batches")
    before = here.select(day, "rows", "files", "bytes", "held").join(
        there.select(day, F.col("files").alias("more_files"), F.col("bytes").alias("more_bytes")), day, "full"
    )
    none = F.lit(0)
    before = _kept(before.join(parts.groupBy(day).agg(F.sum("n").alias("added")), day, "left"), "files-by-day")
    touched = before.where("added > 0").select(
        day,
        (F.coalesce("rows", none) + F.col("added")).alias("rows"),
        F.ceil((F.coalesce("bytes", none) + F.col("more_bytes")) / target_bytes).alias("needed"),
        "held",
    )
    if not parts.isEmpty():
        earlier = spark.table(day_table).join(touched.select(day), day, "left_semi")
        new = spark.table(stream_table).join(parts.select("batch_id", day), ["batch_id", day], "left_semi")
        _rewrite_days(day_table, earlier.unionByName(new), touched, day, location)
    _forget_merged(spark, stream_table, day_table, day)
    after = files_by_day(spark, day_table, day).select(day, "rows", "files").unionByName(files_by_day(spark, stream_table, day).select(day, "rows", "files"))
    after = after.groupBy(day).agg(F.sum("rows").alias("trips"), F.sum("files").alias("files_after"))
    files_before = (F.coalesce("files", none) + F.coalesce("more_files", none)).alias("files_before")
    return before.select(day, files_before).join(after, day).select(day, "trips", "files_before", "files_after")


def _forget_merged(spark: SparkSession, stream_table: str, day_table: str, day: str) -> None:
    """Take partitions that the table by day holds out of the stream's table."""
    if _about(spark, stream_table, "Type") != "EXTERNAL":
        return
    spark.catalog.refreshTable(day_table)
    both = spark.table(stream_table).select("batch_id", day).distinct().join(spark.table(day_table).select("batch_id", day).distinct(), ["batch_id", day])
    partitions = [f"PARTITION (batch_id = {r[0]}, {day} = '{r[1]}')" for r in both.toLocalIterator()]
    for at in range(0, len(partitions), 500):
        spark.sql(f"ALTER TABLE {stream_table} DROP IF EXISTS {', '.join(partitions[at : at + 500])}")
    spark.catalog.refreshTable(stream_table)


def create_merged_view(spark: SparkSession, view: str, stream_table: str, day_table: str, day: str = "pickup_date") -> None:
    """A view of all rows of both tables, each once, also while batches are being merged."""
    columns = ", ".join(spark.table(stream_table).columns)
    spark.sql(
        f"CREATE OR REPLACE VIEW {view} AS SELECT {columns} FROM {day_table} UNION ALL "
        f"SELECT {columns} FROM {stream_table} s LEFT ANTI JOIN (SELECT DISTINCT batch_id AS b, {day} AS d FROM {day_table}) m "
        f"ON s.batch_id = m.b AND s.{day} = m.d"
    )
