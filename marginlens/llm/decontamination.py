"""Detect benchmark contamination in training documents using BM25 retrieval and n-gram overlap verification.

Benchmark items are indexed, and every document passage is a query. Passages overlap by at least the longest item's
length, so a quoted item is always fully contained in one passage. Document text is never shuffled.

Terms are case-insensitive alphanumeric sequences, so matching ignores changes to punctuation and line breaks. Null or
empty texts have no passages and are never flagged. Items without terms match nothing, duplicate items count once, and
an empty benchmark flags no documents. Duplicate documents all get the same result.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    col,
    concat,
    get,
    greatest,
    inline_outer,
    lit,
    monotonically_increasing_id,
    pmod,
    size,
    split,
    trim,
    xxhash64,
)

from marginlens.llm.arrays import (
    to_list_array,
    unique_counts,
    lookup_indices,
    concat_ranges,
    hash_search_terms,
)
from marginlens.llm.block_max import BlockMaxIndex, SparseVectors
from marginlens.llm.corpus import document_key, map_texts, drop_rejected
from marginlens.operators.frames import aggregate, union_by_name
from marginlens.sources.scratch import stage_as_parquet

_ITEM_FIELDS = ("question", "answer")
_EVIDENCE_COLUMNS = ["bm25", "question_overlap", "answer_overlap"]
# Relative tolerance on a field's score threshold, so an exact match passes regardless of summation order.
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class LeakSettings:
    """Thresholds and index settings for leak detection.

    An item is retrieved when a passage reaches ``min_score_share`` of the item's BM25 score against itself, or the
    score of its question or answer alone, provided that field has at least ``min_terms`` terms. This allows a short
    question to be retrieved without its long answer.

    A field's overlap is the fraction of its terms covered by n-grams of size ``ngram`` shared with the passage. An
    item has leaked if the fields that reach ``min_overlap`` together match at least ``min_terms`` terms, or the whole
    item. Each index shard holds about ``index_terms`` terms and requires one pass over the corpus.
    """

    min_score_share: float = 0.4
    min_overlap: float = 0.5
    min_terms: int = 8
    ngram: int = 4
    passage_stride: int = 64
    k1: float = 1.2
    b: float = 0.75
    index_terms: int = 1_000_000


def split_items(benchmark: DataFrame) -> DataFrame:
    """Return ``item_id``, ``question`` and ``answer``, using the last sentence of each ``text`` as the answer."""
    sentences = split(trim("text"), r"(?<=[.?!])\s+(?=\S)")
    answer_index = greatest(size(sentences) - 1, lit(1))
    question = array_join(F.slice(sentences, 1, answer_index), " ")
    return benchmark.select(
        "item_id",
        question.alias("question"),
        get(sentences, answer_index).alias("answer"),
    )


def find_leaks(
    docs: DataFrame, items: DataFrame, settings: LeakSettings = LeakSettings()
) -> DataFrame:
    """Return one row per document key ``doc`` and leaked ``item_id``, with the scores of the best-matching passage.

    ``items`` must have the columns ``item_id``, ``question`` and ``answer``. An empty field has a null overlap.
    """
    token_cols = [
        map_texts(_tokenize_chunks, "array<long>", field).alias(field)
        for field in _ITEM_FIELDS
    ]
    terms = stage_as_parquet(
        items.select("item_id", *token_cols)
        .distinct()
        .withColumn("item", monotonically_increasing_id())
    )
    terms = terms.withColumn("terms", concat("question", "answer")).filter(
        "size(terms) > 0"
    )
    n_items, total_terms, max_length = terms.selectExpr(
        "count(*)", "sum(size(terms))", "max(size(terms))"
    ).first()
    n_shards = math.ceil((total_terms or 1) / settings.index_terms)
    terms = terms.withColumn("shard", pmod(xxhash64("item"), lit(n_shards)))
    postings = terms.selectExpr("shard", "explode(array_distinct(terms)) AS term")
    frequencies = aggregate(
        postings, ["term"], items="count(*)", shards="collect_set(shard)"
    )

    def search_shard(shard: int) -> DataFrame:
        index = _ItemIndex(
            terms.filter(col("shard") == shard)
            .select("item", "question", "answer", "terms")
            .toArrow(),
            frequencies.filter(array_contains("shards", shard))
            .select("term", "items")
            .toArrow(),
            n_items,
            mean_length=(total_terms or 1) / max(n_items, 1),
            stride=max(settings.passage_stride, max_length or 0),
            settings=settings,
        )
        schema = f"array<struct<item long, {', '.join(f'{name} double' for name in _EVIDENCE_COLUMNS)}>>"
        matches = map_texts(
            lambda chunks: map(index.leaks, chunks), schema, chunk_bytes=2**20
        )
        # Use inline_outer so Spark does not evaluate the search a second time to filter out empty arrays.
        return docs.select(document_key(), inline_outer(matches))

    leaks = union_by_name(map(search_shard, range(n_shards))).filter("item IS NOT NULL")
    return (
        leaks.join(terms.select("item", "item_id"), "item")
        .select("doc", "item_id", *_EVIDENCE_COLUMNS)
        .distinct()
    )


def flag_contaminated(
    docs: DataFrame, items: DataFrame, settings: LeakSettings = LeakSettings()
) -> DataFrame:
    """Return each row's ``doc_id``, ``contaminated`` flag, leak count ``n_items``, and top item with its scores."""
    best_match_expr = f"max(struct({', '.join(_EVIDENCE_COLUMNS)}, item_id))"
    leaks = aggregate(
        find_leaks(docs, items, settings),
        ["doc"],
        n_items="count(*)",
        best=best_match_expr,
    )
    flagged = docs.select(document_key()).join(leaks, "doc", "left")
    return flagged.selectExpr(
        "doc.doc_id",
        "n_items IS NOT NULL AS contaminated",
        "coalesce(n_items, 0) AS n_items",
        "best.*",
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, settings: LeakSettings = LeakSettings()
) -> DataFrame:
    """Drop the rows of ``docs`` that contain a leaked item, preserving all columns."""
    return drop_rejected(docs, stage_as_parquet(find_leaks(docs, items, settings)))


def _tokenize_chunks(chunks: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for texts in chunks:
        terms, offsets = hash_search_terms(texts)
        yield to_list_array(offsets, terms)


class _ItemIndex:
    """BM25 index over one shard of items, weighted using statistics from the full benchmark."""

    def __init__(
        self,
        items: pa.Table,
        frequencies: pa.Table,
        n_items: int,
        mean_length: float,
        stride: int,
        settings: LeakSettings,
    ):
        self._settings, self._stride = settings, stride
        self._vocabulary = frequencies["term"].to_numpy()
        self._width = max(len(self._vocabulary), 1)
        doc_freq = frequencies["items"].to_numpy()
        idf = np.log1p((n_items - doc_freq + 0.5) / (doc_freq + 0.5))

        occurrences, lengths = self._uses(items["terms"])
        pairs, term_freq = unique_counts(occurrences)
        item_indices, term_indices = np.divmod(pairs, self._width)
        saturation = settings.k1 * (
            1 - settings.b + settings.b * lengths[item_indices] / mean_length
        )
        impact = (
            idf[term_indices] * term_freq * (settings.k1 + 1) / (term_freq + saturation)
        )

        thresholds = settings.min_score_share * np.bincount(
            item_indices, impact, len(items)
        )
        for name in _ITEM_FIELDS:
            field_pairs, field_lengths = self._uses(items[name])
            field_scores = (1 - _ROUNDING_TOLERANCE) * np.bincount(
                item_indices, impact * np.isin(pairs, field_pairs), len(items)
            )
            np.minimum(
                thresholds,
                field_scores,
                out=thresholds,
                where=field_lengths >= max(settings.min_terms, 1),
            )

        # Number items in threshold order so thresholds are non-decreasing along each posting list.
        order = np.argsort(thresholds)
        self._ids = items["item"].to_numpy()[order].tolist()
        self._parts = {name: items[name].to_numpy()[order] for name in _ITEM_FIELDS}
        self._thresholds = thresholds[order]
        self._index = BlockMaxIndex(
            SparseVectors(np.argsort(order)[item_indices], term_indices, impact),
            len(items),
            self._width,
        )

    def leaks(self, texts: pa.Array) -> pa.Array:
        """Return the list of leaked items for each text."""
        terms, offsets = hash_search_terms(texts)
        passage_counts = np.maximum(-(-np.diff(offsets) // self._stride) - 1, 1)
        text_indices = np.repeat(np.arange(len(texts)), passage_counts)
        starts = offsets[text_indices] + self._stride * concat_ranges(
            np.zeros_like(passage_counts), passage_counts
        )
        ends = np.minimum(starts + 2 * self._stride, offsets[text_indices + 1])

        hits = self._index.above(self._queries(terms, starts, ends), self._thresholds)
        leaks_by_text = [{} for _ in range(len(texts))]
        for passage, item_index, score in sorted(
            hits, key=lambda hit: (-hit[2], hit[0])
        ):
            text_leaks = leaks_by_text[text_indices[passage]]
            if item_index not in text_leaks and (
                leak := self._verify(
                    item_index, terms[starts[passage] : ends[passage]].tolist()
                )
            ):
                text_leaks[item_index] = {**leak, "bm25": score}
        fields = [
            ("item", pa.int64()),
            *((name, pa.float64()) for name in _EVIDENCE_COLUMNS),
        ]
        return pa.array(
            [list(text_leaks.values()) for text_leaks in leaks_by_text],
            pa.list_(pa.struct(fields)),
        )

    def _uses(self, term_lists: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
        """Return each (item, term) occurrence encoded as a single integer, and the term count per item."""
        terms = term_lists.combine_chunks()
        lengths = terms.value_lengths().to_numpy()
        item_indices = np.repeat(np.arange(len(terms)), lengths)
        return (
            item_indices * self._width
            + lookup_indices(self._vocabulary, terms.flatten().to_numpy()),
            lengths,
        )

    def _queries(
        self, terms: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> SparseVectors:
        """Build a sparse query vector from the distinct in-vocabulary terms of each passage."""
        term_indices = lookup_indices(self._vocabulary, terms)[
            concat_ranges(starts, ends - starts)
        ]
        passage_indices = np.repeat(np.arange(len(starts)), ends - starts)
        pairs, _ = unique_counts(
            (passage_indices * self._width + term_indices)[term_indices >= 0]
        )
        return SparseVectors(*np.divmod(pairs, self._width), np.ones(len(pairs)))

    def _verify(self, item_index: int, passage_terms: list[int]) -> dict | None:
        """Return the item's per-field overlap with the passage, or None if it does not qualify as a leak."""
        leak = {"item": self._ids[item_index]}
        n_matched = 0
        n_terms = 0
        for name, term_lists in self._parts.items():
            if field_terms := term_lists[item_index].tolist():
                n_terms += len(field_terms)
                n_shared = _count_overlapping_terms(
                    field_terms,
                    passage_terms,
                    min(self._settings.ngram, len(field_terms)),
                )
                leak[f"{name}_overlap"] = n_shared / len(field_terms)
                if n_shared >= self._settings.min_overlap * len(field_terms):
                    n_matched += n_shared
        return leak if n_matched >= min(self._settings.min_terms, n_terms) else None


def _count_overlapping_terms(
    field_terms: list[int], passage_terms: list[int], n: int
) -> int:
    """Count the terms in ``field_terms`` covered by an n-gram that also occurs in the passage."""
    shared = set(_ngrams(field_terms, n)).intersection(_ngrams(passage_terms, n))
    return len(
        {
            start + i
            for start, ngram in enumerate(_ngrams(field_terms, n))
            if ngram in shared
            for i in range(n)
        }
    )


def _ngrams(terms: list[int], n: int) -> Iterator[tuple[int, ...]]:
    return zip(*(terms[offset:] for offset in range(n)), strict=False)
