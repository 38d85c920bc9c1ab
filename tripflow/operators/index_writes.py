"""Search-index writes: latest document per id, write accounting, document parsing.

A write log row is one indexing request for ``(index_name, doc_id)``. The
index holds, per id, the document of the latest write: greatest
``written_at``, ties broken by greatest ``write_id``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripflow.functions.timestamps import parse_doc_time

# Item statuses that mean the write was accepted.
ACCEPTED_STATUSES = (200, 201)

# The item status of a busy index. Like no answer at all, it means: try again.
BUSY_STATUS = 429

# Relative standard deviation of the distinct-document estimate.
DISTINCT_RSD = 0.01

# Explicit schema of a search document; times are read as text and parsed.
DOC_SCHEMA = T.StructType(
    [
        T.StructField("vendorID", T.StringType()),
        T.StructField("puDT", T.StringType()),
        T.StructField("doDT", T.StringType()),
        T.StructField("diffDT", T.IntegerType()),
        T.StructField("distance", T.FloatType()),
        T.StructField("avgSpeed", T.FloatType()),
        T.StructField("puLID", T.StringType()),
        T.StructField("doLID", T.StringType()),
        T.StructField("ts", T.LongType()),
    ]
)

DOC_KEYS = ("index_name", "doc_id")


def latest_docs(writes: DataFrame) -> DataFrame:
    """One row per (index_name, doc_id): the winning write's doc, written_at, write_id.

    Writes without a document are ignored. ``max`` over the struct
    (written_at, write_id, doc) aggregates partially on the map side, so an id
    rewritten hundreds of times contributes one partial row per task. The
    result does not depend on arrival order.
    """
    present = writes.where(F.col("doc").isNotNull())
    best = present.groupBy(*DOC_KEYS).agg(F.max(F.struct("written_at", "write_id", "doc")).alias("_w"))
    return best.select(
        *DOC_KEYS,
        F.col("_w.doc").alias("doc"),
        F.col("_w.written_at").alias("written_at"),
        F.col("_w.write_id").alias("write_id"),
    )


def _is_accepted() -> Column:
    return F.coalesce(F.col("status").isin(*ACCEPTED_STATUSES), F.lit(False))


def _can_be_retried() -> Column:
    return F.col("status").isNull() | (F.col("status") == BUSY_STATUS)


def writes_to_resend(writes: DataFrame) -> DataFrame:
    """Writes that were turned away for the moment and are still the latest of their document.

    Refused writes and writes without a document do not count. Of the rest, the
    latest write of a document decides: if it was accepted, nothing is sent
    again, so no document replaces a newer one. One row per ``index_name`` and
    ``doc_id`` with ``write_id``, ``doc`` and the first ``status``.
    """
    counted = writes.where(F.col("doc").isNotNull() & (_is_accepted() | _can_be_retried()))
    # Accepted documents are not needed any more, so their texts stay out of the shuffle.
    text = F.when(_can_be_retried(), F.col("doc")).alias("doc")
    last = counted.groupBy(*DOC_KEYS).agg(F.max(F.struct("written_at", "write_id", text, "status")).alias("_w"))
    return last.where(F.col("_w.doc").isNotNull()).select(*DOC_KEYS, "_w.write_id", "_w.doc", "_w.status")


def refused_writes(writes: DataFrame) -> DataFrame:
    """Writes that the index will never take as they are, with its status."""
    return writes.where(~_is_accepted() & ~_can_be_retried()).select(*DOC_KEYS, "write_id", "doc", "status")


def bulk_write_report(writes: DataFrame) -> DataFrame:
    """Per index: writes, accepted, rejected, unanswered and distinct documents."""
    status = F.col("status")
    return writes.groupBy("index_name").agg(
        F.count(F.lit(1)).alias("writes"),
        F.count(F.when(status.isin(*ACCEPTED_STATUSES), 1)).alias("accepted"),
        F.count(F.when(status.isNotNull() & ~status.isin(*ACCEPTED_STATUSES), 1)).alias("rejected"),
        F.count(F.when(status.isNull(), 1)).alias("unanswered"),
        F.countDistinct("doc_id").alias("distinct_docs"),
    )


def approx_distinct_docs(writes: DataFrame) -> DataFrame:
    """Per index: exact write count and a HyperLogLog estimate of distinct documents."""
    return writes.groupBy("index_name").agg(
        F.count(F.lit(1)).alias("writes"),
        F.approx_count_distinct("doc_id", DISTINCT_RSD).alias("approx_docs"),
    )


def parse_index_docs(writes: DataFrame, id_column: str = "write_id") -> DataFrame:
    """Search documents back into typed trip columns, with an explicit schema.

    White space and unknown keys do not matter; a missing or unreadable value
    is null without losing the rest of the document.
    """
    d = F.from_json(F.col("doc"), DOC_SCHEMA).alias("d")
    parsed = writes.where(F.col("doc").isNotNull()).select(id_column, d)
    return parsed.select(
        id_column,
        F.col("d.vendorID").alias("vendor_id"),
        parse_doc_time(F.col("d.puDT")).alias("pickup_at"),
        parse_doc_time(F.col("d.doDT")).alias("dropoff_at"),
        F.col("d.diffDT").alias("trip_minutes"),
        F.col("d.distance").alias("distance"),
        F.col("d.avgSpeed").alias("avg_speed"),
        F.col("d.puLID").alias("pickup_zone"),
        F.col("d.doLID").alias("dropoff_zone"),
        F.col("d.ts").alias("ts"),
    )
