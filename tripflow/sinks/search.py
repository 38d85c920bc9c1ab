"""Bulk indexing of search documents.

Documents are sent from the executors, partition by partition, in requests of
at most ``max_docs`` documents and ``max_bytes`` bytes; an empty partition
sends nothing. Each request returns one status per item, and the job reports
per index how many items were sent and how many failed. By default a failed
item fails the job.

The transport is a *sender*: an object with ``send(index, ids, docs,
request_key) -> statuses``; the key names the request the same way in every
attempt of a task. :class:`HttpBulkSender` posts the standard newline-delimited
``_bulk`` body to a search endpoint. :class:`FolderIndex` is the offline index:
Spark writes the documents it accepts to a folder on any storage that Spark can
write, readable with :func:`read_index`.
"""

from __future__ import annotations

import json
import sys
import time
import uuid
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pyspark import cloudpickle

from tripflow.session import work_dir
from tripflow.sources.topic import PARTITION_STRIDE

# The send function and senders run in executor Python workers, which may not
# have this package installed; ship this module's code with the task instead.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_DOCS_PER_REQUEST = 1000
MAX_BYTES_PER_REQUEST = 5 * 1024 * 1024

# Item statuses that count as success.
OK_STATUSES = (200, 201)

# Statuses, of items or of whole requests, of an engine that is busy for now.
RETRY_STATUSES = (429, 503)

# One row per document with the engine's last answer, null if none came.
ANSWERS_SCHEMA = "index_name string, doc_id string, doc string, status int"


class FolderIndex:
    """Offline search index: a folder of Parquet files that Spark writes.

    Rows are ``index_name, doc_id, doc, status, indexed_at``; a document indexed
    again under the same id replaces the earlier one when read with
    :func:`read_index`. Documents appear when their run has ended, so a task
    that is run again, or a run that fails, leaves no copies.
    """

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def send(
        self, index: str, ids: Sequence[str | None], docs: Sequence[str], request_key: str | None = None
    ) -> list[int | None]:
        """Accept every document."""
        return [201] * len(docs)


class HttpBulkSender:
    """Posts newline-delimited bulk requests to ``<endpoint>/_bulk``."""

    def __init__(self, endpoint: str, timeout: float = 10.0, headers: dict[str, str] | None = None):
        self.endpoint = endpoint.rstrip("/")
        self.timeout = timeout
        self.headers = {"Content-Type": "application/x-ndjson", **(headers or {})}

    def send(
        self, index: str, ids: Sequence[str | None], docs: Sequence[str], request_key: str | None = None
    ) -> list[int | None]:
        """The status of every document; null for all of them if no answer came."""
        import urllib.error
        import urllib.request

        lines = []
        for doc_id, doc in zip(ids, docs):
            action = {"_index": index} if doc_id is None else {"_index": index, "_id": doc_id}
            lines.append(json.dumps({"index": action}))
            lines.append(doc)
        body = ("\n".join(lines) + "\n").encode("utf-8")
        request = urllib.request.Request(f"{self.endpoint}/_bulk", data=body, headers=self.headers, method="POST")
        try:
            with urllib.request.urlopen(request, timeout=self.timeout) as response:
                answer = json.loads(response.read())
        except urllib.error.HTTPError as error:
            # A busy engine turns the whole request away; anything else is a fault.
            if error.code not in RETRY_STATUSES:
                raise
            return [error.code] * len(docs)
        except (urllib.error.URLError, TimeoutError):
            return [None] * len(docs)
        return [int(next(iter(item.values())).get("status", 0)) for item in answer.get("items", [])]


def _requests(rows: pa.RecordBatch, max_docs: int, max_bytes: int) -> Iterator[tuple[str, pa.RecordBatch]]:
    """Split rows into requests of one index, bounded by count and bytes."""
    names = rows["index_name"].unique()
    for name in names:
        group = rows if len(names) == 1 else rows.filter(pc.equal(rows["index_name"], name))
        ends = np.cumsum(pc.binary_length(group["doc"]).to_numpy(zero_copy_only=False).astype("int64") + 64)
        start = 0
        while start < len(ends):
            most = max_bytes + (ends[start - 1] if start else 0)
            end = max(start + 1, min(start + max_docs, int(np.searchsorted(ends, most, "right"))))
            yield name.as_py(), group.slice(start, end - start)
            start = end


def send_request(
    sender, index: str, ids: Sequence[str | None], docs: Sequence[str], key: str, retries: int, wait: float
) -> list[int | None]:
    """Send one request, then only the items turned away for now again; return each item's last status.

    An item without an answer may have been indexed, so it is sent again only
    under an id.
    """
    last: list[int | None] = [None] * len(docs)
    left = list(range(len(docs)))
    for attempt in range(retries + 1):
        # The first request keeps its plain name; each retry gets one of its own.
        name = f"{key}-retry{attempt}" if attempt else key
        statuses = list(sender.send(index, [ids[i] for i in left], [docs[i] for i in left], request_key=name))
        for i, status in zip(left, statuses + [None] * len(left)):
            last[i] = status
        left = [i for i in left if last[i] in RETRY_STATUSES or (last[i] is None and ids[i] is not None)]
        if not left or attempt == retries:
            break
        time.sleep(wait * 2**attempt)
    return last


def answers(
    docs: DataFrame,
    sender,
    index: Column | str = "index_name",
    doc: Column | str = "doc",
    doc_id: Column | str | None = None,
    max_docs: int = MAX_DOCS_PER_REQUEST,
    max_bytes: int = MAX_BYTES_PER_REQUEST,
    retries: int = 3,
    retry_wait: float = 0.1,
) -> DataFrame:
    """Every document with the status it got; reading the result sends the documents.

    Runs without a shuffle: every task sends the documents of its own partition.
    Write the result once and read that, as each use of it sends them again.
    """

    def col(c):
        return F.col(c) if isinstance(c, str) else c

    rows = docs.select(
        F.coalesce(col(index), F.raise_error(F.lit("a document has no index name"))).alias("index_name"),
        (F.lit(None).cast("string") if doc_id is None else col(doc_id).cast("string")).alias("doc_id"),
        F.coalesce(col(doc), F.raise_error(F.lit("a document has no text"))).alias("doc"),
    )
    run = uuid.uuid4().hex[:12]

    def send_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        task = TaskContext.get()
        prefix = f"{run}-{task.stageId()}-{task.partitionId()}" if task else uuid.uuid4().hex
        sent = 0
        for batch in batches:
            for name, part in _requests(batch, max_docs, max_bytes):
                ids, texts = part["doc_id"].to_pylist(), part["doc"].to_pylist()
                statuses = send_request(sender, name, ids, texts, f"{prefix}-{sent}", retries, retry_wait)
                sent += 1
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(statuses, pa.int32())], [*part.schema.names, "status"])

    return rows.mapInArrow(send_partition, ANSWERS_SCHEMA)


def kept_answers(docs: DataFrame, sender, max_docs: int | None = None, **options) -> DataFrame:
    """Send every document once and keep what :func:`answers` returns.

    The answers of the offline index are its documents; those of other engines
    go to the session's work location. Files hold at most ``max_docs`` documents
    if that is given. By default only requests are bounded and each task writes one
    file, as a large feed would otherwise leave a file for every thousand documents.
    """
    spark = docs.sparkSession
    folder = f"{sender.root}/run={uuid.uuid4().hex}" if isinstance(sender, FolderIndex) else work_dir(spark, "index-answers")
    rows = answers(docs, sender, max_docs=max_docs or MAX_DOCS_PER_REQUEST, **options).withColumn("indexed_at", F.lit(time.time_ns()))
    rows.write.option("maxRecordsPerFile", max_docs or 0).parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


def bulk_index(docs: DataFrame, sender, fail_on_error: bool = True, **options) -> list:
    """Index every document; return per-index ``(index_name, sent, failed)`` rows.

    ``options`` are those of :func:`answers`: the columns that hold ``index``,
    ``doc`` and ``doc_id``, ``max_docs``, ``max_bytes``, and ``retries`` with their
    ``retry_wait`` in seconds, which doubles each time. The report has one row
    per index. A document without an index name fails the job.
    """
    send = kept_answers if isinstance(sender, FolderIndex) else answers
    answered = send(docs, sender, **options)
    accepted = F.coalesce(F.col("status").isin(*OK_STATUSES), F.lit(False))
    report = answered.groupBy("index_name").agg(F.count("*").alias("sent"), F.count_if(~accepted).alias("failed")).collect()
    failed = sum(r.failed for r in report)
    if fail_on_error and failed:
        raise RuntimeError(f"{failed} bulk items failed: {[(r.index_name, r.failed) for r in report if r.failed]}")
    return report


def read_index(spark: SparkSession, root: str) -> DataFrame:
    """Documents of a :class:`FolderIndex`: ``index_name, doc_id, doc``.

    A document indexed under an id keeps only its latest version; documents
    indexed without an id are all kept.
    """
    rows = spark.read.parquet(root).where(F.col("status").isin(*OK_STATUSES))
    with_id = rows.where(F.col("doc_id").isNotNull())
    latest = with_id.groupBy("index_name", "doc_id").agg(
        F.max(F.struct("indexed_at", "doc")).alias("_v")
    ).select("index_name", "doc_id", F.col("_v.doc").alias("doc"))
    return latest.unionByName(rows.where(F.col("doc_id").isNull()).select("index_name", "doc_id", "doc"))


def source_doc_id(topic: str, msg_id: Column | str = "msg_id", stride: int = PARTITION_STRIDE) -> Column:
    """Document id of a record position: ``<topic>-<partition>-<offset>``.

    ``stride`` is the number of offsets that a partition has among record ids.

    Derived from the source position, never from the content, so two equal
    trips at different positions stay two documents and a replayed batch
    overwrites its own documents.
    """
    m = F.col(msg_id) if isinstance(msg_id, str) else msg_id
    partition = F.floor(m / F.lit(stride)).cast("long")
    offset = m - partition * F.lit(stride)
    return F.concat_ws("-", F.lit(topic), partition.cast("string"), offset.cast("string"))
