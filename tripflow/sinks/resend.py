"""Sending index writes again that a busy search index turned away."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.operators.index_writes import ACCEPTED_STATUSES, DOC_KEYS, refused_writes, writes_to_resend
from tripflow.session import work_dir
from tripflow.sinks.search import kept_answers
from tripflow.sinks.table import create_partitioned_table, replace_batch

REFUSED_TABLE_SCHEMA = "index_name string, doc_id string, write_id bigint, doc string, status int, batch_id bigint"


def create_refused_table(spark: SparkSession, table: str, location: str | None = None) -> None:
    """Create the table of refused writes if it does not exist."""
    create_partitioned_table(spark, table, REFUSED_TABLE_SCHEMA, ["batch_id"], location)


def resend_writes(writes: DataFrame, sender, refused_table: str, attempts: int = 3, wait: float = 0.1, batch_id: int = 0) -> DataFrame:
    """Send the writes again that can still succeed, and set the others aside.

    ``writes`` is a write log with the index's first answers. What is sent again
    goes out under its document id, at most ``attempts`` times, with ``wait``
    seconds in between that double each time. The refused table gets, under
    ``batch_id``, the log's refused writes and those that were sent again
    without success, with their last status (null if no answer came); running
    the same batch again replaces them. Returns the writes that were sent again.
    """
    spark, folder = writes.sparkSession, work_dir(writes.sparkSession, "resent-writes")
    # Written first, so that what is sent and what is returned are the same rows.
    writes_to_resend(writes).write.parquet(folder)
    resent = spark.read.parquet(folder)
    answered = kept_answers(resent, sender, doc_id="doc_id", retries=attempts - 1, retry_wait=wait)
    failed = answered.where(~F.coalesce(F.col("status").isin(*ACCEPTED_STATUSES), F.lit(False)))
    aside = resent.drop("doc", "status").join(failed.select(*DOC_KEYS, "doc", "status"), list(DOC_KEYS))
    replace_batch(refused_writes(writes).unionByName(aside), refused_table, "batch_id", batch_id, [])
    return resent
