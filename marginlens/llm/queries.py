"""Queries that run the corpus operators with production settings, as functions of ``(spark, data_dir)``.

``data_dir`` contains the tables ``documents``, ``labels``, ``benchmark`` and ``pages``. Each query returns one row per
input row, with digests in place of texts and spans.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, expr

from marginlens.llm.decontamination import flag_contaminated, split_items
from marginlens.llm.mixing import plan_mix
from marginlens.llm.pii import RULES, find_pii
from marginlens.llm.quality_classifier import fit_quality
from marginlens.llm.quality_rules import evaluate_quality
from marginlens.llm.repeats import remove_repeats
from marginlens.llm.sharding import assign_shards
from marginlens.llm.simhash import group_near_duplicates
from marginlens.llm.toxicity import fit_toxicity
from marginlens.llm.warc import read_warc, write_warc
from marginlens.operators.frames import with_columns, repartition_if_small
from marginlens.operators.running import with_row_number
from marginlens.sources.scratch import checkpointed, make_scratch_folder
from marginlens.sources.tables import read_table

SHARDS = 16
TOXICITY_THRESHOLD = 0.5
QUALITY_THRESHOLD = 0.3


def build_source_schedules(docs: DataFrame) -> DataFrame:
    """Build the standard curriculum. Sources sorted by name, nulls last, get overall weights 1, 2, 3, 1, ...

    Each schedule starts halfway between its overall weight and a uniform mix, and ends equally far on the other side.
    """
    sources = checkpointed(
        docs.selectExpr("source IS NULL AS unnamed", "source").distinct()
    )
    weighted = with_columns(
        with_row_number(sources, ["unnamed", "source"], "number"),
        weight="(number - 1) % 3 + 1",
    )
    return weighted.selectExpr(
        "source", "array((weight + 2) / 2, (3 * weight - 2) / 2) AS weights"
    )


def read_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the benchmark table and split its items into questions and answers."""
    return split_items(read_table(spark, data_dir, "benchmark"))


def curriculum_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the standard curriculum samples from each document, in training order."""
    docs = read_table(spark, data_dir, "documents")
    mix_plan = plan_mix(
        repartition_if_small(docs), build_source_schedules(docs)
    ).selectExpr(
        "doc.doc_id",
        "size",
        "source_size",
        "target",
        "size * size(positions) AS taken",
        "size(positions) AS readings",
        "array_min(positions) AS first_position",
        "array_max(positions) AS last_position",
    )
    return mix_plan.orderBy(asc_nulls_last("first_position"), "doc_id")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents contaminated by a benchmark item, with supporting evidence."""
    return flag_contaminated(
        _read_documents(spark, data_dir), read_benchmark_items(spark, data_dir)
    )


def fertility_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word counts and tokenizer fertility, and whether it passes the quality rules."""
    return evaluate_quality(_read_documents(spark, data_dir))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII match counts per rule, and all its PII spans formatted as kind:start:end."""
    rule_kinds = f"array({', '.join(map(repr, RULES))})"

    def format_spans(spans_expr: str) -> str:
        kind_rank = f"coalesce(nullif(array_position({rule_kinds}, s.kind), 0), {len(RULES) + 1})"
        sorted_spans = f"sort_array(transform({spans_expr}, s -> struct({kind_rank} AS place, s.kind, s.start, s.end)))"
        return f"array_join(transform({sorted_spans}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    return find_pii(_read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(spans, s -> s.by_rule AND s.kind = '{kind}'))) AS n_{kind}"
            for kind in RULES
        ),
        f"sha2({format_spans('filter(spans, s -> s.by_rule)')}, 256) AS base_sha256",
        f"{format_spans('spans')} AS spans",
        "bigint(size(filter(spans, s -> NOT s.by_rule))) AS n_learned",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability, with its nearest labelled examples as id:label:similarity."""
    model = fit_toxicity(
        read_table(spark, data_dir, "documents"),
        _read_training_labels(spark, data_dir, "toxic"),
    )
    neighbour_expr = "concat_ws(':', e.example_id, e.label, round(e.similarity, 3))"
    evidence = expr(
        f"array_join(transform(evidence, e -> {neighbour_expr}), ',') AS evidence"
    )
    return model.score(_read_documents(spark, data_dir)).select(
        *_prediction_columns(TOXICITY_THRESHOLD), evidence
    )


def minimax_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot, balancing shards by byte size and co-locating identical texts."""
    docs = with_columns(
        read_table(spark, data_dir, "documents"),
        text_crc32="crc32(binary(coalesce(text, '')))",
    )
    return assign_shards(docs, SHARDS, keep=["doc_id", "text_crc32"]).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics for the removal of all repeated substrings of at least 400 bytes."""
    return remove_repeats(
        _read_documents(spark, data_dir).select("doc_id", "text"), min_bytes=400
    ).selectExpr(
        "doc_id",
        "bigint(coalesce(octet_length(text), 0)) AS n_bytes",
        "aggregate(removed, 0L, (total, run) -> total + run.end - run.start) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality, according to the subword classifier."""
    model = fit_quality(
        read_table(spark, data_dir, "documents"),
        _read_training_labels(spark, data_dir, "quality"),
    )
    return model.score(_read_documents(spark, data_dir)).select(
        *_prediction_columns(QUALITY_THRESHOLD)
    )


def warc_round_trip(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the pages as WARC, using revisit records for duplicate payloads, and read the records back."""
    warc_dir = out_dir or make_scratch_folder(spark)
    write_warc(read_table(spark, data_dir, "pages"), warc_dir)
    return read_warc(spark, warc_dir).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = group_near_duplicates(_read_documents(spark, data_dir))
    return with_columns(groups, fingerprint="lower(lpad(hex(fingerprint), 16, '0'))")


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(read_table(spark, data_dir, "documents"))


def _is_held_out() -> Column:
    """Return a predicate for the 20% holdout set excluded from training. Null ids have no label and are not held out."""
    return expr("coalesce(crc32(binary(string(doc_id))) % 5 = 0, false)")


def _read_training_labels(
    spark: SparkSession, data_dir: str, label_col: str
) -> DataFrame:
    return (
        read_table(spark, data_dir, "labels")
        .filter(~_is_held_out())
        .select("doc_id", col(label_col).alias("label"))
    )


def _prediction_columns(threshold: float) -> list[Column | str]:
    predicted = (col("score") >= threshold).cast("int")
    return [
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    ]
