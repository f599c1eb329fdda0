"""Pipeline from raw documents to training shards: filter, deduplicate, decontaminate, mix and shard.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory and ``docs`` is
the full output of the previous stage. Every stage preserves its input columns, and the last stage adds more. Null texts
have no words, null ids, languages and sources are treated as regular values, and empty input produces empty output.
"""

import argparse
import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    input_file_block_start,
    input_file_name,
    monotonically_increasing_id,
    regexp_extract,
    struct,
)

from marginlens.console import run_command
from marginlens.llm.decontamination import drop_contaminated
from marginlens.llm.mixing import mix_sources
from marginlens.llm.quality_rules import drop_low_quality
from marginlens.llm.queries import SHARDS, read_benchmark_items, build_source_schedules
from marginlens.llm.sharding import assign_shards, write_shards
from marginlens.llm.simhash import SimHashSettings, drop_near_duplicates
from marginlens.operators.frames import repartition_if_small
from marginlens.session import build_session
from marginlens.sources.scratch import (
    releasing_shuffles,
    releasing_staged,
    make_scratch_folder,
)
from marginlens.sources.tables import read_table, store


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive, or outside the fertility range for their language."""
    return drop_low_quality(repartition_if_small(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group. Exact duplicate rows are also removed."""
    return drop_near_duplicates(docs, SimHashSettings(shingle_words=3, radius=3))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that quote an item from the ``benchmark`` table."""
    return drop_contaminated(docs, read_benchmark_items(spark, sf_dir))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Order documents by the standard curriculum, with one row each time a document is sampled (up to three)."""
    return mix_sources(docs, build_source_schedules(docs), position=None)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split rows in stored order into shards of similar byte size, adding or replacing ``size``, ``shard`` and ``slot``.

    Identical texts are kept together, so repeats of a document move next to its first occurrence.
    """
    part_number = regexp_extract(input_file_name(), r"/part-(\d+)[^/]*$", 1).try_cast(
        "int"
    )
    stored_order = struct(
        part_number, input_file_block_start(), monotonically_increasing_id()
    )
    return assign_shards(docs, SHARDS, order=stored_order)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet in the shared scratch directory."""
    docs = read_table(spark, sf_dir, "documents")
    scratch_dir = make_scratch_folder(spark)
    for name, stage in STAGES:
        with releasing_staged(spark), releasing_shuffles(spark):
            docs = store(stage(spark, docs, sf_dir), f"{scratch_dir}/{name}")
    return docs


def main(argv: Sequence[str] | None = None) -> int:
    """CLI entry point: run all stages and write the shards."""
    parser = argparse.ArgumentParser(
        description="From raw documents to training shards."
    )
    parser.add_argument(
        "--data",
        required=True,
        help="folder with documents.parquet and benchmark.parquet",
    )
    parser.add_argument("--out", required=True, help="new folder for the shards")
    return run_command(
        lambda args: write_shards(run(build_session(), args.data), args.out),
        parser.parse_args(argv),
    )


if __name__ == "__main__":
    sys.exit(main())
