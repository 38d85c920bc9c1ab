"""Consumer progress: latest commits, resume positions and lag.

A consumer group commits, per topic partition, the next offset it will read.
The latest commit (greatest commit time, ties by greatest commit id) is where
the group resumes, even when it is lower than an earlier one (a rewind).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Offsets that are matched with commits in one group.
OFFSETS_AT_ONCE = 65_536

PARTITION_KEYS = ("group_id", "topic", "topic_partition")


def latest_commits(commits: DataFrame, keys: tuple[str, ...] = PARTITION_KEYS) -> DataFrame:
    """The winning commit per group and partition.

    ``max`` over a struct ordered (committed_at, commit_id) picks the latest
    commit; it aggregates partially before the shuffle, so a partition with
    millions of idle re-commits costs one partial row per task.
    """
    latest = commits.groupBy(*keys).agg(
        F.max(F.struct("committed_at", "commit_id", "committed_offset")).alias("_c")
    )
    return latest.select(
        *keys,
        F.col("_c.committed_offset").alias("committed_offset"),
        F.col("_c.committed_at").alias("committed_at"),
        F.col("_c.commit_id").alias("commit_id"),
    )


def end_offsets(records: DataFrame) -> DataFrame:
    """Per topic partition: the offset after the last record (``end_offset``)."""
    return records.groupBy("topic_partition").agg((F.max("msg_offset") + 1).alias("end_offset"))


def consumer_lag(records: DataFrame, commits: DataFrame, group_id: str, topic: str) -> DataFrame:
    """Per partition of ``topic``: end offset, the group's latest commit (0 if none) and the lag.

    Both sides are one row per partition, so the join is between two small
    aggregates.
    """
    ends = end_offsets(records)
    latest = latest_commits(
        commits.where((F.col("group_id") == group_id) & (F.col("topic") == topic))
    ).select("topic_partition", "committed_offset")
    joined = ends.join(latest, "topic_partition", "left")
    committed = F.coalesce(F.col("committed_offset"), F.lit(0).cast("long"))
    return joined.select(
        F.lit(group_id).alias("group_id"),
        "topic_partition",
        "end_offset",
        committed.alias("committed_offset"),
        (F.col("end_offset") - committed).alias("lag"),
    )


def resume_positions(commits: DataFrame, group_id: str, topic: str) -> DataFrame:
    """Per partition: the offset the group resumes from after a stop."""
    mine = commits.where((F.col("group_id") == group_id) & (F.col("topic") == topic))
    return latest_commits(mine).select("topic_partition", F.col("committed_offset").alias("resume_offset"))


def positions_id(positions: DataFrame) -> int:
    """A non-negative number that names these positions; resuming from them again gives the same one."""
    ordered = F.sort_array(F.collect_list(F.struct("topic_partition", "resume_offset")))
    return positions.agg(F.xxhash64(ordered).alias("id")).first().id % 2**63


def records_after_commit(records: DataFrame, positions: DataFrame) -> DataFrame:
    """Records at or above their partition's resume offset (0 where none was committed).

    ``positions`` has one row per topic partition; adaptive execution
    broadcasts it when its measured size is small.
    """
    joined = records.join(positions, "topic_partition", "left")
    return joined.where(F.col("msg_offset") >= F.coalesce(F.col("resume_offset"), F.lit(0))).drop(
        "resume_offset"
    )


def starting_offsets_json(positions: DataFrame, topic: str, partitions: int) -> str:
    """Kafka ``startingOffsets`` JSON for resume positions (one row per partition).

    Spark wants every one of the topic's ``partitions`` listed; those without a
    commit start at their earliest record (-2).

    A topic has a bounded number of partitions, so collecting one offset per
    partition to build the option is safe.
    """
    import json

    offsets = {r.topic_partition: int(r.resume_offset) for r in positions.collect()}
    return json.dumps({topic: {str(p): offsets.get(p, -2) for p in range(partitions)}})


def commits_after(records: DataFrame, group_id: str, topic: str) -> DataFrame:
    """Commit rows for processed records: per partition, the next offset to read."""
    return records.groupBy("topic_partition").agg((F.max("msg_offset") + 1).alias("committed_offset")).select(
        F.lit(group_id).alias("group_id"),
        F.lit(topic).alias("topic"),
        "topic_partition",
        "committed_offset",
        F.current_timestamp().alias("committed_at"),
        # Later commits have higher ids.
        F.unix_micros(F.current_timestamp()).alias("commit_id"),
    )


def consumer_stalls(records: DataFrame, commits: DataFrame, group_id: str, topic: str) -> DataFrame:
    """Per partition of ``topic``: the group's progress and whether it stalled.

    A partition is stalled when records remain unread and the group's latest
    commit is older than the newest record's publish time (or the group never
    committed there). Both sides are one row per partition before the join.
    """
    ends = records.groupBy("topic_partition").agg(
        (F.max("msg_offset") + 1).alias("end_offset"), F.max("published_at").alias("last_published_at")
    )
    latest = latest_commits(
        commits.where((F.col("group_id") == group_id) & (F.col("topic") == topic))
    ).select("topic_partition", "committed_offset", F.col("committed_at").alias("last_committed_at"))
    joined = ends.join(latest, "topic_partition", "left")
    committed = F.coalesce(F.col("committed_offset"), F.lit(0).cast("long"))
    lag = F.col("end_offset") - committed
    behind = F.col("last_committed_at").isNull() | (F.col("last_committed_at") < F.col("last_published_at"))
    return joined.select(
        F.lit(group_id).alias("group_id"),
        "topic_partition",
        "end_offset",
        committed.alias("committed_offset"),
        lag.alias("lag"),
        "last_published_at",
        "last_committed_at",
        ((lag > 0) & behind).alias("stalled"),
    )


def start_offsets(records: DataFrame, commits: DataFrame, group_id: str, topic: str) -> DataFrame:
    """Where a group resumes a topic, as one row with the text that Kafka sources take.

    Every partition of the topic's ``records`` is listed in ascending order: at
    the group's latest commit, or at its first record if there is none. The
    result is empty if the topic has no records.
    """
    known = records.groupBy("topic_partition").agg(F.min("msg_offset").alias("first"))
    starts = known.join(resume_positions(commits, group_id, topic), "topic_partition", "left")
    # A topic has few partitions, so their list fits in a row.
    start = F.struct("topic_partition", F.coalesce("resume_offset", "first").alias("offset"))
    listed = starts.agg(F.count("*").alias("partitions"), F.sort_array(F.collect_list(start)).alias("starts")).where("partitions > 0")
    by_partition = F.map_from_entries(
        F.transform("starts", lambda s: F.struct(s["topic_partition"].cast("string"), s["offset"]))
    )
    return listed.select(
        F.lit(group_id).alias("group_id"),
        F.lit(topic).alias("topic"),
        "partitions",
        F.to_json(F.create_map(F.lit(topic), by_partition)).alias("starting_offsets"),
    )


def _first_past(commits: DataFrame) -> DataFrame:
    """From which offset on each commit is the earliest that has gone past it.

    Only commits that go beyond all earlier ones matter. A row with a null time
    ends each partition: no commit has gone past it.
    """
    at_once = commits.groupBy("topic_partition", "committed_at").agg(F.max("committed_offset").alias("end"))
    earlier = Window.partitionBy("topic_partition").orderBy("committed_at").rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.max("end").over(earlier), F.lit(0))
    covered = at_once.withColumn("start", start).where(F.col("end") > F.col("start"))
    ends = covered.groupBy("topic_partition").agg(F.max("end").alias("start"))
    return covered.unionByName(ends, allowMissingColumns=True)


def processing_times(records: DataFrame, commits: DataFrame) -> DataFrame:
    """Each record with the time of the earliest commit past it (``processed_at``, null if there is none).

    Records and commits of one topic meet in order of offset, a bounded number
    of offsets at a time: a commit that covers several such groups stands in each.
    """
    width = F.lit(OFFSETS_AT_ONCE)
    marks = _first_past(commits)
    first, last = F.floor(F.col("start") / width), F.floor((F.coalesce("end", F.col("start") + 1) - 1) / width)
    marks = marks.withColumn("_group", F.explode(F.sequence(first, last))).select(
        "topic_partition",
        "_group",
        F.greatest("start", F.col("_group") * width).alias("msg_offset"),
        # Never null itself, so that the end of what is covered counts as well.
        F.struct("committed_at").alias("_commit"),
    )
    both = records.withColumn("_group", F.floor(F.col("msg_offset") / width)).unionByName(
        marks.withColumn("_is_mark", F.lit(True)), allowMissingColumns=True
    )
    before = Window.partitionBy("topic_partition", "_group").orderBy("msg_offset", F.asc_nulls_last("_is_mark")).rowsBetween(Window.unboundedPreceding, 0)
    matched = both.withColumn("processed_at", F.last("_commit", ignorenulls=True).over(before)["committed_at"])
    return matched.where("_is_mark IS NULL").select(*records.columns, "processed_at")


def processing_delay(processed: DataFrame, target: float = 3.0) -> DataFrame:
    """Per hour of publication: records, how many are unprocessed or met the ``target`` in seconds, and their delays."""
    late = F.unix_micros("processed_at") - F.unix_micros("published_at")
    # Whole microseconds are added up, so the result does not depend on their order.
    delays = processed.withColumn("_delay", F.greatest(late, F.when(late.isNotNull(), F.lit(0))))
    return delays.groupBy(F.date_trunc("hour", "published_at").alias("hour_start")).agg(
        F.count("*").alias("records"),
        F.count_if(F.col("_delay").isNull()).alias("unprocessed"),
        F.count_if(F.col("_delay") <= F.lit(round(target * 1_000_000))).alias("on_time"),
        (F.sum("_delay") / F.count("_delay") / 1_000_000).alias("avg_delay"),
        (F.max("_delay") / 1_000_000).alias("max_delay"),
    )
