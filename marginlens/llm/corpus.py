"""Shared helpers for keying documents, reading their text and joining operator results back to the rows.

Results are computed on narrow tables and joined back on ``document_key``. The join key includes a text hash
as well as the id, so a null or duplicate id never matches one text with the result for another.
"""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    spark_partition_id,
    struct,
    try_add,
    xxhash64,
)

from marginlens.llm.arrays import CHUNK_BYTES, chunk_slices
from marginlens.operators.lookup import lookup

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Minimum number of documents per range when computing running totals.
RANGE_ROWS = 1000


def document_key(*extra_cols: str) -> Column:
    """Build the non-null join key ``doc``, which is equal for rows with the same id, text and ``extra_cols``."""
    # Make this field nullable to match stored fields. Otherwise, joins cast the key and shuffle the texts again.
    content_hash = try_add(xxhash64("text", *extra_cols), lit(0))
    return struct("doc_id", content_hash.alias("content")).alias("doc")


def pack_rows(docs: DataFrame, *extra_cols: str) -> DataFrame:
    """Select the key ``doc`` and pack all columns into a ``row`` struct to avoid collisions with temporary columns."""
    return docs.select(document_key(*extra_cols), struct("*").alias("row"))


def unpack_rows(rows: DataFrame, /, **new_cols: Column) -> DataFrame:
    """Expand the ``row`` struct into columns and append ``new_cols``, replacing any columns of the same name."""
    replaced = {name.lower() for name in new_cols}
    fields = [
        name
        for name in rows.schema["row"].dataType.names
        if name.lower() not in replaced
    ]
    return rows.select(
        *(col("row")[name].alias(name) for name in fields),
        *(new_cols[name].alias(name) for name in new_cols),
    )


def limit_rows_per_key(rows: DataFrame, max_rows: int = 1) -> DataFrame:
    """Keep at most ``max_rows`` rows per ``doc`` key. Excess rows in each partition are dropped before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy("doc").orderBy("doc"))
    return (
        rows.withColumn("copy", row_number).filter(col("copy") <= max_rows).drop("copy")
    )


def drop_rejected(docs: DataFrame, rejected: DataFrame, *extra_cols: str) -> DataFrame:
    """Anti-join ``docs`` against the ``doc`` keys in the materialized table ``rejected``."""
    rows = pack_rows(docs, *extra_cols).withColumn("spread", spark_partition_id())
    return lookup(
        rows, rejected.select("doc"), "doc", "left_anti", spread_by="spread"
    ).select("row.*")


def sanitize_utf8(column: str = "text") -> Column:
    """Make text safe to decode in Python by replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def map_texts(
    func: Callable[[Iterator[pa.Array]], Iterator[pa.Array]],
    schema: str,
    column: str = "text",
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply ``func`` as an Arrow UDF. It receives a task's chunks of whole texts and yields one array per chunk."""

    def apply_in_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return func(
            texts[chunk]
            for texts in batches
            for chunk in chunk_slices(texts, chunk_bytes)
        )

    return arrow_udf(apply_in_chunks, schema)(sanitize_utf8(column))
