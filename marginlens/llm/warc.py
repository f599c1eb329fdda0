"""Write web pages as WARC 1.1 archives and read archives in parallel, with multiple splits per file.

Each record is a separate gzip member. A read task scans its split for the gzip magic bytes, accepts a candidate
offset only if it decodes to a WARC record, and reads the records that start inside the split.

Tasks open files through pyarrow, so a path may be on a shared local file system, HDFS, S3 or GCS.
"""

import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import length
from pyspark.sql.pandas.types import from_arrow_schema

from marginlens.errors import SettingsError
from marginlens.llm.warc_records import (
    RECORD_SCHEMA,
    encode_page,
    read_records_in_range,
)
from marginlens.operators.frames import aggregate, with_columns
from marginlens.operators.lookup import lookup
from marginlens.sources import files
from marginlens.sources.scratch import stage_as_parquet

_BATCH_BYTES = 2**23


def write_warc(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 0,
    date: datetime | None = None,
) -> int:
    """Write one record per (``page_id``, ``url``, ``html``) row to a new or empty directory; return the record count.

    The payload is the UTF-8 encoded html, with null treated as empty. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: the page with the largest id is written as a response and the others as
    revisit records. Null ids sort lowest, and rows tied for the largest id are all responses. Characters that are
    invalid in a URI are percent-encoded, and a null url is written as about:blank. ``date`` is the capture time and
    defaults to now.

    Each file is written under a temporary name and renamed on completion, so task retries do not duplicate records.
    """
    spark = pages.sparkSession
    if files.glob_exists(spark, f"{path}/*"):
        raise SettingsError(f"{path} is not empty")
    output_uri = files.qualify_path(spark, path)
    captured_at = (date or datetime.now(UTC)).astimezone(UTC)

    rows = pages.selectExpr(
        "bigint(page_id)", "string(url)", "binary(coalesce(html, '')) AS payload"
    )
    rows = with_columns(rows, digest="unhex(sha2(payload, 256))")
    candidates = rows.where(length("payload") >= min_revisit_bytes)
    originals = aggregate(
        candidates, ["digest"], original="max(struct(page_id, url))", n="count(*)"
    ).where("n > 1")
    records = lookup(
        rows, stage_as_parquet(originals.drop("n")), "digest", spread_by="page_id"
    )
    records = with_columns(
        records, original="if(page_id <=> original.page_id, NULL, original)"
    ).drop("digest")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        file_system, output_dir = _resolve_path(output_uri)
        file_system.create_dir(output_dir)
        temp_path = f"{output_dir}/_attempt-{uuid.uuid4().hex}"
        n_written = 0
        with file_system.open_output_stream(
            temp_path, compression=None, buffer_size=2**20
        ) as archive:
            for batch in chain([first_batch], batches):
                for page in batch.to_pylist():
                    archive.write(encode_page(**page, captured=captured_at))
                n_written += len(batch)
        file_system.move(
            temp_path,
            f"{output_dir}/part-{TaskContext.get().partitionId():05d}.warc.gz",
        )
        yield pa.record_batch({"written": [n_written]})

    return (
        records.mapInArrow(write_partition, "written long")
        .agg(F.sum("written"))
        .first()[0]
        or 0
    )


def read_warc(spark: SparkSession, path: str, split_bytes: int = 2**25) -> DataFrame:
    """Read the .warc.gz files at ``path`` into one row per record, with the columns of ``RECORD_SCHEMA``.

    A response's size and digest are computed from its payload. A revisit has no payload and reports the size and
    digest of the original. Corruption, such as a truncated file or a checksum mismatch, fails the job with an error
    that gives the file and offset.
    """
    listing = (
        spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.gz").load(path)
    )
    start_expr = f"explode(sequence(0L, length - 1, {split_bytes}L)) AS start"
    splits = listing.where("length > 0").selectExpr("path", start_expr)

    def read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for split in chain.from_iterable(batch.to_pylist() for batch in batches):
            file_system, file_path = _resolve_path(split["path"])
            with file_system.open_input_file(file_path) as archive:
                buffer, buffered_bytes = [], 0
                for record in read_records_in_range(
                    archive, split["path"], split["start"], split["start"] + split_bytes
                ):
                    buffer.append(record)
                    buffered_bytes += len(record["payload"] or b"") + 1000
                    if buffered_bytes >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(buffer, RECORD_SCHEMA)
                        buffer, buffered_bytes = [], 0
                yield pa.RecordBatch.from_pylist(buffer, RECORD_SCHEMA)

    return splits.repartition(max(splits.count(), 1)).mapInArrow(
        read_splits, from_arrow_schema(RECORD_SCHEMA)
    )


def _resolve_path(path: str) -> tuple[fs.FileSystem, str]:
    """Convert a Hadoop-style URI to a pyarrow file system and path."""
    if path.startswith("file:"):
        return fs.LocalFileSystem(), re.sub("^file:/*", "/", path)
    return fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", path))
