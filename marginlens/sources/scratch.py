"""Checkpoint and stage intermediate results so that they survive executor loss.

Results are stored in the shared folder configured by ``spark.checkpoint.dir``.
"""

import re
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from marginlens.errors import SettingsError
from marginlens.sources import files

# Codec for staged copies of full tables. Slower than snappy, but produces smaller files.
HIGH_COMPRESSION_CODEC = "zstd"

_staged_folders: ContextVar[list[str]] = ContextVar("staged_folders")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. Only local mode may fall back to local disk."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise SettingsError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        folder = files.make_temporary_folder(
            spark, Path(tempfile.gettempdir()).as_uri()
        )
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder


def make_scratch_folder(spark: SparkSession) -> str:
    """Create an empty folder on shared storage that is deleted when the application exits."""
    return files.make_temporary_folder(spark, get_shared_folder(spark))


def checkpointed(summary: DataFrame) -> DataFrame:
    """Eagerly checkpoint a narrow or aggregated DataFrame to truncate its lineage."""
    get_shared_folder(summary.sparkSession)
    return in_one_partition_if_small(summary.checkpoint())


def in_one_partition_if_small(stored: DataFrame) -> DataFrame:
    """Apply ``coalesce(1)`` if Spark already reads ``stored`` as one partition, so later steps skip their shuffles."""
    return stored.coalesce(1) if stored.rdd.getNumPartitions() == 1 else stored


def stage_as_parquet(df: DataFrame, compression: str | None = None) -> DataFrame:
    """Materialize a wide DataFrame as Parquet, so that downstream reads benefit from column pruning."""
    spark = df.sparkSession
    folder = make_scratch_folder(spark)
    _staged_folders.get([]).append(folder)
    df.write.parquet(f"{folder}/rows", compression=compression)
    return spark.read.schema(df.schema).parquet(f"{folder}/rows")


@contextmanager
def releasing_staged(spark: SparkSession) -> Iterator[None]:
    """Delete data staged inside the block when the block exits, rather than at application exit."""
    folders: list[str] = []
    token = _staged_folders.set(folders)
    try:
        yield
    finally:
        _staged_folders.reset(token)
        for folder in folders:
            files.remove_owned_folder(spark, folder)


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files after each action in the block, instead of waiting for garbage collection.

    Useful for a sequence of large steps that each stage their output.
    """
    conf_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    previous_value = spark.conf.get(conf_key)
    spark.conf.set(conf_key, "true")
    try:
        yield
    finally:
        spark.conf.set(conf_key, previous_value)
