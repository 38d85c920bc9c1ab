"""Operations jobs: consumer progress, index writes, output lines, the bucket listing.

Reference SQL for each job sits next to it as ``<JOB>_SQL``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.operators import feed
from tripflow.operators import index_writes as iw
from tripflow.operators import offsets
from tripflow.operators.out_lines import parse_out_lines as parse_lines
from tripflow.plans.tables import (
    ARCHIVER_GROUP,
    ETL_GROUP,
    OUT_TOPIC,
    RAW_TOPIC,
    out_records,
    raw_records,
    read_table,
)
from tripflow.plans.trip_sql import CLASSIFIED_RECORDS_CTE, FEED_RECORDS
from tripflow.sources.objects import TRIP_PREFIX, readable_objects

LATEST_COMMITTED_OFFSETS_SQL = """
SELECT group_id, topic, topic_partition,
       arg_max(committed_offset, (committed_at, commit_id)) AS committed_offset,
       max(committed_at) AS committed_at,
       arg_max(commit_id, (committed_at, commit_id)) AS commit_id
FROM committed_offsets GROUP BY 1, 2, 3
"""


def latest_committed_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each consumer group resumes, per topic partition."""
    return offsets.latest_commits(read_table(spark, data_dir, "committed_offsets"))


CONSUMER_LAG_SQL = """
WITH latest AS (
    SELECT group_id, topic, topic_partition,
           arg_max(committed_offset, (committed_at, commit_id)) AS committed_offset
    FROM committed_offsets GROUP BY 1, 2, 3
), ends AS (
    SELECT 'trip-etl' AS group_id, 'trips-raw' AS topic, topic_partition, max(msg_offset) + 1 AS end_offset
    FROM trip_messages GROUP BY topic_partition
    UNION ALL
    SELECT 'trip-archiver', 'trips-clean', topic_partition, max(msg_offset) + 1
    FROM out_messages GROUP BY topic_partition
)
SELECT e.group_id, e.topic_partition, e.end_offset,
       coalesce(l.committed_offset, 0) AS committed_offset,
       e.end_offset - coalesce(l.committed_offset, 0) AS lag
FROM ends e LEFT JOIN latest l
  ON l.group_id = e.group_id AND l.topic = e.topic AND l.topic_partition = e.topic_partition
"""


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records left unread per consumer group and partition after its latest commit."""
    commits = read_table(spark, data_dir, "committed_offsets")
    etl = offsets.consumer_lag(raw_records(spark, data_dir), commits, ETL_GROUP, RAW_TOPIC)
    archiver = offsets.consumer_lag(out_records(spark, data_dir), commits, ARCHIVER_GROUP, OUT_TOPIC)
    return etl.unionByName(archiver)


BULK_WRITE_REPORT_SQL = """
SELECT index_name, count(*) AS writes,
       count(*) FILTER (WHERE status IN (200, 201)) AS accepted,
       count(*) FILTER (WHERE status IS NOT NULL AND status NOT IN (200, 201)) AS rejected,
       count(*) FILTER (WHERE status IS NULL) AS unanswered,
       count(DISTINCT doc_id) AS distinct_docs
FROM doc_writes GROUP BY 1
"""


def bulk_write_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per daily index: writes accepted, rejected and unanswered, and distinct documents."""
    return iw.bulk_write_report(read_table(spark, data_dir, "doc_writes"))


def approx_distinct_docs_per_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per daily index: exact writes and an estimate of distinct documents."""
    return iw.approx_distinct_docs(read_table(spark, data_dir, "doc_writes"))


PARSE_INDEX_DOCS_SQL = """
WITH d AS (SELECT write_id, doc FROM doc_writes WHERE doc IS NOT NULL)
SELECT write_id,
       json_extract_string(doc, '$.vendorID') AS vendor_id,
       try_strptime(json_extract_string(doc, '$.puDT'), '%Y-%m-%dT%H:%M:%SZ') AS pickup_at,
       try_strptime(json_extract_string(doc, '$.doDT'), '%Y-%m-%dT%H:%M:%SZ') AS dropoff_at,
       TRY_CAST(json_extract(doc, '$.diffDT') AS INTEGER) AS trip_minutes,
       TRY_CAST(TRY_CAST(json_extract(doc, '$.distance') AS DOUBLE) AS FLOAT) AS distance,
       TRY_CAST(TRY_CAST(json_extract(doc, '$.avgSpeed') AS DOUBLE) AS FLOAT) AS avg_speed,
       json_extract_string(doc, '$.puLID') AS pickup_zone,
       json_extract_string(doc, '$.doLID') AS dropoff_zone,
       TRY_CAST(json_extract(doc, '$.ts') AS BIGINT) AS ts
FROM d
"""


def parse_index_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search documents of the write log back into typed trip columns."""
    return iw.parse_index_docs(read_table(spark, data_dir, "doc_writes"))


PARSE_OUT_LINES_SQL = r"""
WITH rec AS (SELECT DISTINCT msg_id, value FROM out_messages WHERE value IS NOT NULL),
s AS (SELECT msg_id, string_split(value, ',') AS a FROM rec),
p AS (
    SELECT msg_id, len(a) AS n, a[1] AS vendor_id,
           CASE WHEN substr(a[2], 4, 1) = ' ' THEN try_strptime(substr(a[2], 5), '%b %d %H:%M:%S UTC %Y') END AS pickup_at,
           CASE WHEN substr(a[3], 4, 1) = ' ' THEN try_strptime(substr(a[3], 5), '%b %d %H:%M:%S UTC %Y') END AS dropoff_at,
           CASE WHEN regexp_full_match(a[4], '[+-]?[0-9]+') THEN TRY_CAST(a[4] AS INTEGER) END AS trip_minutes,
           CASE WHEN regexp_full_match(a[5], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') OR a[5] = 'NaN'
                THEN TRY_CAST(a[5] AS FLOAT) END AS distance,
           CASE WHEN regexp_full_match(a[6], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') OR a[6] = 'NaN'
                THEN TRY_CAST(a[6] AS FLOAT) END AS avg_speed,
           a[7] AS pickup_zone, a[8] AS dropoff_zone
    FROM s
)
SELECT msg_id, vendor_id, pickup_at, dropoff_at, trip_minutes, distance, avg_speed, pickup_zone, dropoff_zone
FROM p
WHERE n = 8 AND pickup_at IS NOT NULL AND dropoff_at IS NOT NULL AND trip_minutes IS NOT NULL
  AND distance IS NOT NULL AND avg_speed IS NOT NULL
"""


def parse_out_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Output-topic lines back into typed trips."""
    lines = out_records(spark, data_dir).select("msg_id", "value").distinct()
    return parse_lines(lines)


LIST_OBJECTS_SQL = r"""
SELECT DISTINCT object_key, size_bytes, modified_at FROM bucket_objects
WHERE starts_with(object_key, 'raw/yellow/') AND size_bytes > 0 AND NOT ends_with(object_key, '/')
  AND NOT regexp_matches(substr(object_key, 12), '(^|/)[_.]')
"""


def list_objects(spark: SparkSession, data_dir: str, prefix: str = TRIP_PREFIX) -> DataFrame:
    """Readable trip objects of the bucket listing under ``prefix``."""
    return readable_objects(read_table(spark, data_dir, "bucket_objects"), prefix)


def _delivery_reconciliation_sql() -> str:
    from tripflow.plans.delivery_jobs import UPSERT_DOCS_SQL
    from tripflow.plans.trip_sql import CLASSIFIED_RECORDS_CTE

    good = CLASSIFIED_RECORDS_CTE + " SELECT pickup_at FROM good"
    return f"""
WITH t AS (
    SELECT CAST(pickup_at AS DATE) AS pickup_date, count(*) AS trips FROM ({good}) g
    WHERE pickup_at IS NOT NULL GROUP BY 1
), o AS (
    SELECT CAST(pickup_at AS DATE) AS pickup_date, count(*) AS out_lines FROM ({PARSE_OUT_LINES_SQL}) l GROUP BY 1
), x AS (
    SELECT pickup_date, count(*) AS index_docs FROM (
        SELECT CAST(try_strptime(json_extract_string(doc, '$.puDT'), '%Y-%m-%dT%H:%M:%SZ') AS DATE) AS pickup_date
        FROM ({UPSERT_DOCS_SQL}) w
    ) WHERE pickup_date IS NOT NULL GROUP BY 1
)
SELECT pickup_date, coalesce(trips, 0) AS trips, coalesce(out_lines, 0) AS out_lines,
       coalesce(index_docs, 0) AS index_docs
FROM t FULL JOIN o USING (pickup_date) FULL JOIN x USING (pickup_date)
"""


def delivery_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pickup date: good trips in the raw topic against what reached each sink.

    ``trips`` counts good raw records, ``out_lines`` accepted lines of the
    output topic and ``index_docs`` documents in the index after applying
    every write (latest write per id), all by the UTC date of their pickup.
    A date absent on one side counts 0 there. Each side is one partial
    aggregation down to one row per date before the two small joins.
    """
    from tripflow.operators import records as rec

    def per_date(df: DataFrame, name: str) -> DataFrame:
        dated = df.select(F.to_date("pickup_at").alias("pickup_date")).where(F.col("pickup_date").isNotNull())
        return dated.groupBy("pickup_date").agg(F.count(F.lit(1)).alias(name))

    good = rec.to_trips(raw_records(spark, data_dir).select("msg_id", "value")).select("msg_id", "pickup_at")
    trips = per_date(rec.distinct_records(good), "trips")
    out = per_date(parse_out_lines(spark, data_dir), "out_lines")
    docs = per_date(iw.parse_index_docs(iw.latest_docs(read_table(spark, data_dir, "doc_writes")), "doc_id"), "index_docs")
    joined = trips.join(out, "pickup_date", "full").join(docs, "pickup_date", "full")
    zero = F.lit(0).cast("long")
    return joined.select(
        "pickup_date",
        F.coalesce("trips", zero).alias("trips"),
        F.coalesce("out_lines", zero).alias("out_lines"),
        F.coalesce("index_docs", zero).alias("index_docs"),
    )


CONSUMER_STALLS_SQL = """
WITH latest AS (
    SELECT group_id, topic, topic_partition,
           arg_max(committed_offset, (committed_at, commit_id)) AS committed_offset,
           max(committed_at) AS last_committed_at
    FROM committed_offsets GROUP BY 1, 2, 3
), ends AS (
    SELECT 'trip-etl' AS group_id, 'trips-raw' AS topic, topic_partition, max(msg_offset) + 1 AS end_offset,
           max(published_at) AS last_published_at
    FROM trip_messages GROUP BY topic_partition
    UNION ALL
    SELECT 'trip-archiver', 'trips-clean', topic_partition, max(msg_offset) + 1, max(published_at)
    FROM out_messages GROUP BY topic_partition
), joined AS (
    SELECT e.group_id, e.topic_partition, e.end_offset, coalesce(l.committed_offset, 0) AS committed_offset,
           e.last_published_at, l.last_committed_at
    FROM ends e LEFT JOIN latest l
      ON l.group_id = e.group_id AND l.topic = e.topic AND l.topic_partition = e.topic_partition
)
SELECT group_id, topic_partition, end_offset, committed_offset, end_offset - committed_offset AS lag,
       last_published_at, last_committed_at,
       end_offset - committed_offset > 0 AND coalesce(last_committed_at < last_published_at, true) AS stalled
FROM joined
"""


def consumer_stalls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per consumer group and partition: progress, lag, and whether the group stalled."""
    commits = read_table(spark, data_dir, "committed_offsets")
    etl = offsets.consumer_stalls(raw_records(spark, data_dir), commits, ETL_GROUP, RAW_TOPIC)
    archiver = offsets.consumer_stalls(out_records(spark, data_dir), commits, ARCHIVER_GROUP, OUT_TOPIC)
    return etl.unionByName(archiver)


DELIVERY_RECONCILIATION_SQL = _delivery_reconciliation_sql()


GROUP_START_OFFSETS_SQL = """
WITH latest AS (
    SELECT group_id, topic, topic_partition, arg_max(committed_offset, (committed_at, commit_id)) AS committed_offset
    FROM committed_offsets GROUP BY 1, 2, 3
), known AS (
    SELECT 'trip-etl' AS group_id, 'trips-raw' AS topic, topic_partition, min(msg_offset) AS first FROM trip_messages GROUP BY 3
    UNION ALL
    SELECT 'trip-archiver', 'trips-clean', topic_partition, min(msg_offset) FROM out_messages GROUP BY 3
)
SELECT group_id, topic, count(*) AS partitions,
       '{"' || topic || '":{' || string_agg('"' || topic_partition || '":' || coalesce(committed_offset, first), ',' ORDER BY topic_partition) || '}}'
           AS starting_offsets
FROM known LEFT JOIN latest USING (group_id, topic, topic_partition) GROUP BY 1, 2
"""


def group_start_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """From where each consumer group resumes its topic, as text for a stream's starting offsets."""
    commits = read_table(spark, data_dir, "committed_offsets")
    etl = offsets.start_offsets(raw_records(spark, data_dir), commits, ETL_GROUP, RAW_TOPIC)
    return etl.unionByName(offsets.start_offsets(out_records(spark, data_dir), commits, ARCHIVER_GROUP, OUT_TOPIC))


PROCESSING_DELAY_BY_HOUR_SQL = """
WITH rec AS (SELECT DISTINCT msg_id, topic_partition, msg_offset, published_at FROM trip_messages),
done AS (
    SELECT r.msg_id, any_value(r.published_at) AS published_at, min(c.committed_at) AS processed_at
    FROM rec r LEFT JOIN committed_offsets c
      ON c.group_id = 'trip-etl' AND c.topic = 'trips-raw' AND c.topic_partition = r.topic_partition AND c.committed_offset > r.msg_offset
    GROUP BY 1
), delays AS (
    SELECT published_at,
           CASE WHEN processed_at IS NOT NULL
                THEN greatest(epoch_us(CAST(processed_at AS TIMESTAMP)) - epoch_us(CAST(published_at AS TIMESTAMP)), 0) END AS delay
    FROM done
)
SELECT date_trunc('hour', CAST(published_at AS TIMESTAMP)) AS hour_start, count(*) AS records, count(*) - count(delay) AS unprocessed,
       count(*) FILTER (WHERE delay <= 3000000) AS on_time, sum(delay) / count(delay) / 1000000 AS avg_delay, max(delay) / 1000000 AS max_delay
FROM delays GROUP BY 1
"""


def processing_delay_by_hour(spark: SparkSession, data_dir: str, target: float = 3.0) -> DataFrame:
    """Per hour: how long raw records waited until the trip stream had committed past them, in seconds."""
    records = raw_records(spark, data_dir).select("msg_id", "topic_partition", "msg_offset", "published_at").distinct()
    commits = read_table(spark, data_dir, "committed_offsets").where((F.col("group_id") == ETL_GROUP) & (F.col("topic") == RAW_TOPIC))
    return offsets.processing_delay(offsets.processing_times(records, commits), target)


_UPLOADED_LINES = r"""
    SELECT object_key AS msg_id, unnest(CASE WHEN a[len(a)] = '' THEN a[1:len(a) - 1] ELSE a END) AS value, NULL AS published_at
    FROM (SELECT object_key, regexp_split_to_array(body, '\r\n|\r|\n') AS a FROM object_bodies WHERE body <> '')
"""
CHECK_UPLOADS_SQL = CLASSIFIED_RECORDS_CTE.replace(FEED_RECORDS, _UPLOADED_LINES) + """
, shared AS (SELECT value FROM good GROUP BY 1 HAVING count(DISTINCT msg_id) > 1),
counts AS (
    SELECT msg_id, count(*) AS lines, count(*) FILTER (WHERE outcome = 'header') AS headers, count(*) FILTER (WHERE outcome = 'good') AS trips,
           count(*) FILTER (WHERE outcome = 'good' AND value IN (SELECT value FROM shared)) AS shared_trips
    FROM classified GROUP BY 1
)
SELECT object_key, CASE WHEN body IS NOT NULL THEN coalesce(lines, 0) END AS lines, CASE WHEN body IS NOT NULL THEN coalesce(headers, 0) END AS headers,
       CASE WHEN body IS NOT NULL THEN coalesce(trips, 0) END AS trips,
       CASE WHEN body IS NOT NULL THEN coalesce(lines - headers - trips, 0) END AS bad_lines,
       CASE WHEN body IS NOT NULL THEN coalesce(shared_trips, 0) END AS shared_trips
FROM object_bodies LEFT JOIN counts ON object_key = msg_id
"""


def check_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per uploaded trip file: its lines, headers, good and bad lines, and trips that another file has too."""
    return feed.check_uploads(read_table(spark, data_dir, "object_bodies"))
