"""Applying the stream of index writes, latest write per document winning.

For each (index, document id) the state store keeps when its latest write
happened and which file holds it, not its text. If a micro-batch brings a newer
write, its text is read from that file, indexed under its id and appended to a
changelog under the batch's own sub-folder. Since the kept time never goes back,
an older write arriving late never replaces a newer one, whatever the arrival order.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tripflow.operators.index_writes import DOC_KEYS, latest_docs
from tripflow.sinks.search import bulk_index

WRITE_LOG_SCHEMA = T.StructType(
    [
        T.StructField("write_id", T.LongType()),
        T.StructField("index_name", T.StringType()),
        T.StructField("doc_id", T.StringType()),
        T.StructField("written_at", T.TimestampNTZType()),
        T.StructField("doc", T.StringType()),
        T.StructField("status", T.IntegerType()),
    ]
)


def start_index_upsert(
    spark: SparkSession,
    source: str,
    sender,
    changelog: str,
    checkpoint: str,
    available_now: bool = False,
    trigger: str = "3 seconds",
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start applying the write log under ``source`` (a folder of Parquet files)."""
    reader = spark.readStream.schema(WRITE_LOG_SCHEMA)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # Of two copies of a write the first one to arrive counts, hence the minus.
    now = -F.unix_micros(F.current_timestamp())
    write = F.struct(F.col("written_at").cast("timestamp"), "write_id", now.alias("arrived"), F.col("_metadata.file_path").alias("file"))
    latest = reader.parquet(source).where(F.col("doc").isNotNull()).select(*DOC_KEYS, write.alias("w")).groupBy(*DOC_KEYS).agg(F.max("w").alias("w"))
    winners = latest.where(F.col("w.arrived") == now).select(*DOC_KEYS, "w.file")

    def apply(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        folder = f"{changelog.rstrip('/')}/batch_id={batch_id}"
        # Kept, so that the state is read once, and dealt as the join needs it; the files are those of one micro-batch.
        batch = batch.repartition(*DOC_KEYS).persist(StorageLevel.MEMORY_AND_DISK)
        files = [r["file"] for r in batch.select("file").distinct().collect()]
        log = session.read.schema(WRITE_LOG_SCHEMA).parquet(source).where(F.col("_metadata.file_path").isin(files))
        newest = latest_docs(log.withColumn("written_at", F.col("written_at").cast("timestamp")))
        # Written once, then indexed from the written files; a replay rewrites the same sub-folder.
        newest.join(batch, list(DOC_KEYS), "left_semi").select(*DOC_KEYS, "doc", "written_at", "write_id").write.mode("overwrite").parquet(folder)
        batch.unpersist()
        if files:
            bulk_index(session.read.parquet(folder), sender, doc_id="doc_id")

    writer = winners.writeStream.outputMode("update").foreachBatch(apply).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)
    return writer.start()


def read_index_state(spark: SparkSession, changelog: str) -> DataFrame:
    """The winning write of every document in a changelog folder."""
    changes = spark.read.option("basePath", changelog).parquet(changelog)
    best = changes.groupBy(*DOC_KEYS).agg(F.max(F.struct("written_at", "write_id", "doc")).alias("_w"))
    return best.select(
        *DOC_KEYS,
        F.col("_w.doc").alias("doc"),
        F.col("_w.written_at").alias("written_at"),
        F.col("_w.write_id").alias("write_id"),
    )
