"""Writing good trips to warehouse tables and table files.

Writes go through the session catalog (a Hive metastore when the session has
Hive support) or straight to files. Partitioned writes are rebalanced on the
partition columns first: adaptive execution splits a partition value that
holds a large share of the rows into several tasks, so one hot date never
becomes one straggler task, and each task writes few partition folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Codecs each file format can write with Spark's built-in writers. LZO is left
# out for Parquet because its codec is not bundled.
SUPPORTED_CODECS = {
    "parquet": {"none", "uncompressed", "snappy", "gzip", "lz4", "lz4_raw", "zstd"},
    "orc": {"none", "uncompressed", "snappy", "zlib", "lzo", "lz4", "zstd"},
    "csv": {"none", "uncompressed", "bzip2", "deflate", "gzip", "lz4", "snappy", "zstd"},
    "json": {"none", "uncompressed", "bzip2", "deflate", "gzip", "lz4", "snappy", "zstd"},
}

# Partitions one write may create, as the feed's warehouse allows.
MAX_DYNAMIC_PARTITIONS = 100_000


def table_columns(spark: SparkSession, table: str) -> list[str]:
    """Column names of a catalog table in the table's own order."""
    return spark.table(table).columns


def append_table(df: DataFrame, table: str) -> None:
    """Append rows to an existing table.

    ``insertInto`` matches columns by position, so the frame is first put in
    the table's own column order; earlier rows are kept.
    """
    spark = df.sparkSession
    df.select(*table_columns(spark, table)).write.insertInto(table)


def create_partitioned_table(
    spark: SparkSession, table: str, schema: str, partition_by: list[str], location: str | None = None
) -> None:
    """Create a Parquet table partitioned by ``partition_by`` if it does not exist."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} ({schema}) USING parquet "
        f"PARTITIONED BY ({', '.join(partition_by)}){where}"
    )


def append_partitioned(df: DataFrame, table: str, partition_by: list[str]) -> None:
    """Append rows, creating partition folders from the rows' own values.

    Partition columns go last, as Spark expects; up to
    :data:`MAX_DYNAMIC_PARTITIONS` partitions are allowed in one write.
    """
    spark = df.sparkSession
    spark.conf.set("hive.exec.dynamic.partition", "true")
    spark.conf.set("hive.exec.dynamic.partition.mode", "nonstrict")
    spark.conf.set("hive.exec.max.dynamic.partitions", str(MAX_DYNAMIC_PARTITIONS))
    columns = table_columns(spark, table)
    balanced = df.hint("rebalance", *partition_by)
    balanced.select(*columns).write.insertInto(table)


def replace_batch(df: DataFrame, table: str, batch_column: str, batch_id: int, partition_by: list[str]) -> None:
    """Write one micro-batch so that a replay of it leaves exactly one copy.

    The table is partitioned by ``batch_column`` first, then ``partition_by``.
    The statement names the batch as a static partition and overwrites only
    partitions under it; other batches are untouched.
    """
    spark = df.sparkSession
    columns = [c for c in table_columns(spark, table) if c != batch_column and c not in partition_by]
    view = f"batch_rows_{abs(hash((table, batch_id))) % 10**12}"
    if partition_by and spark.conf.get("spark.sql.adaptive.enabled") == "false":
        # Streams with state run without adaptive execution, which ignores the hint. By ranges,
        # a partition's rows go to few tasks, and those of a large one to several.
        df = df.repartitionByRange(*partition_by, F.xxhash64(*columns))
    elif partition_by:
        df = df.hint("rebalance", *partition_by)
    df.createOrReplaceTempView(view)
    spec = ", ".join([f"{batch_column} = {int(batch_id)}", *partition_by])
    spark.sql(
        f"INSERT OVERWRITE TABLE {table} PARTITION ({spec}) "
        f"SELECT {', '.join(columns + partition_by)} FROM {view}"
    )
    spark.catalog.dropTempView(view)
    spark.catalog.refreshTable(table)


def check_codec(fmt: str, codec: str) -> str:
    """The codec name, or ValueError when ``fmt`` cannot write with it."""
    name = codec.lower()
    if name not in SUPPORTED_CODECS.get(fmt, set()):
        raise ValueError(f"codec {codec!r} is not supported for {fmt} files")
    return name


def write_compressed(df: DataFrame, target: str, fmt: str = "parquet", codec: str = "snappy", mode: str = "append") -> None:
    """Write table files compressed with ``codec``; an unsupported codec fails before writing."""
    name = check_codec(fmt, codec)
    df.write.mode(mode).format(fmt).option("compression", name).save(target)
