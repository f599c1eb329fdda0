"""Sample a bounded number of labelled documents for classifier training."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, xxhash64

from marginlens.llm.corpus import sanitize_utf8
from marginlens.operators.frames import aggregate
from marginlens.sources.scratch import stage_as_parquet


def sample_training_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Return a staged, deterministic sample of up to ``max_examples`` rows of ``doc_id``, ``label`` and ``text``.

    ``labels`` must have ``doc_id`` and ``label``. Rows with a null id or a label other than 0 or 1 are ignored, and
    conflicting labels for an id resolve to 1. Texts are deduplicated per label, keeping the smallest id, so a heavily
    duplicated document cannot dominate training. Only the sampled ids are broadcast; the corpus is not shuffled.
    """
    int_labels = labels.select("doc_id", col("label").try_cast("int").alias("label"))
    valid_labels = aggregate(
        int_labels.filter("doc_id IS NOT NULL AND label IN (0, 1)"),
        ["doc_id"],
        label="max(label)",
    )
    matched_labels = stage_as_parquet(
        valid_labels.join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
    )
    # Sample the ids with the lowest hashes. Filter out those far above the expected cutoff to avoid sorting them.
    sample_key = xxhash64("doc_id") / 2.0**64 + 0.5
    candidates = matched_labels.filter(
        sample_key * matched_labels.count() <= 2 * max_examples + 100
    )
    sampled = candidates.orderBy(sample_key, "doc_id").limit(max_examples)
    examples = (
        docs.select("doc_id", "text")
        .join(broadcast(sampled), "doc_id")
        .withColumn("text", sanitize_utf8())
    )
    deduped_by_id = aggregate(examples, ["doc_id", "label"], text="min(text)")
    return stage_as_parquet(
        aggregate(deduped_by_id, ["label", "text"], doc_id="min(doc_id)")
    )
