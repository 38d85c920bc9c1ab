"""The CSV archive of the output topic.

Each archived record is one eight-field line, written unchanged and unquoted by
Spark's text writer. Every file starts with the header line, lines end in CRLF,
and a file holds at most ``rows_per_file`` records (the archive's header
period): each task puts a header before every so many of its lines, which is
where the writer begins a new file.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.functions.trip import LINE_HEADER
from tripflow.operators.out_lines import split_archive_line

HEADER_LINE = ",".join(LINE_HEADER)
ROWS_PER_FILE = 100


def _with_headers(lines: DataFrame, rows_per_file: int) -> DataFrame:
    """Put a header before every so many lines of each task.

    The low 33 bits of the ids that Spark gives out number a task's rows from 0.
    """
    in_task = F.monotonically_increasing_id().bitwiseAND(F.lit(2**33 - 1))
    begins_file = lines.select("value", (in_task % rows_per_file == 0).alias("_first"))
    header = F.lit(HEADER_LINE)
    return begins_file.select(F.explode(F.when(F.col("_first"), F.array(header, "value")).otherwise(F.array("value"))).alias("value"))


def _with_headers_in_stream(lines: DataFrame, rows_per_file: int) -> DataFrame:
    """The same for a stream, where Spark gives out no ids."""

    def with_headers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = 0
        for batch in batches:
            out = []
            for value in batch.column("value").to_pylist():
                if seen % rows_per_file == 0:
                    out.append(HEADER_LINE)
                out.append(value)
                seen += 1
            yield pa.RecordBatch.from_arrays([pa.array(out, pa.string())], names=["value"])

    return lines.mapInArrow(with_headers, "value string")


def archivable(lines: DataFrame, rows_per_file: int = ROWS_PER_FILE) -> DataFrame:
    """Records with a non-null, non-empty value, and the header before each file's share of them."""
    v = F.col("value")
    kept = lines.where(v.isNotNull() & (v != "")).select("value")
    return (_with_headers_in_stream if lines.isStreaming else _with_headers)(kept, rows_per_file)


def archive_options(rows_per_file: int = ROWS_PER_FILE) -> dict[str, str]:
    return {"lineSep": "\r\n", "maxRecordsPerFile": str(rows_per_file + 1)}


def export_csv(lines: DataFrame, uri: str, rows_per_file: int = ROWS_PER_FILE, mode: str = "append") -> None:
    """Write output-topic lines as CSV files with a header in each and CRLF endings."""
    archivable(lines, rows_per_file).write.mode(mode).options(**archive_options(rows_per_file)).text(uri)


def read_archive(spark: SparkSession, uri: str) -> DataFrame:
    """Archived records back as the eight header columns.

    Texts are unchanged; fields missing from a short line are null. The first
    line of each file is its header. Files are small, so each is read as one.
    """
    files = spark.read.schema("value string").text(uri, wholetext=True)
    lines = F.split("value", "\r\n")
    # What follows the last line's ending is not a line.
    return files.select(F.explode(F.slice(lines, 2, F.greatest(F.size(lines) - 2, F.lit(0)))).alias("value")).select(*split_archive_line("value"))
