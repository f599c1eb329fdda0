"""Tests for block-max WAND against exhaustive scoring and for benchmark contamination detection."""

import random

import numpy as np
import pyarrow as pa
import pytest

from marginlens.llm import block_max
from marginlens.llm.arrays import hash_search_terms
from marginlens.llm.block_max import BlockMaxIndex, SparseVectors
from marginlens.llm.decontamination import (
    LeakSettings,
    drop_contaminated,
    flag_contaminated,
    split_items,
)
from tests.llm.corpora import collect_by_id, make_documents, generate_text

ITEM_SCHEMA = "item_id long, question string, answer string"


def to_sparse_vectors(matrix):
    row, term = np.nonzero(matrix)
    return SparseVectors(row, term, matrix[row, term])


@pytest.fixture(params=[1, 3, 8, 64])
def search(request, monkeypatch):
    """Return an index, queries and the full score matrix. Weights are multiples of 0.25, so there are many ties."""
    monkeypatch.setattr(block_max, "_CURSORS_PER_BATCH", 200)
    monkeypatch.setattr(
        block_max, "_MAX_SKIP_TABLE", 0 if request.param == 3 else 10**6
    )
    rng = np.random.default_rng(request.param)
    density = np.linspace(0, 0.5, 40)
    items, queries = (
        rng.integers(1, 9, (n, 40)) / 4 * (rng.random((n, 40)) < density)
        for n in (300, 80)
    )
    items[7] = queries[5] = 0
    return (
        BlockMaxIndex(to_sparse_vectors(items), 300, 40, request.param),
        to_sparse_vectors(queries),
        queries @ items.T,
    )


def test_retrieves_all_items_at_or_above_threshold(search):
    index, queries, scores = search
    thresholds = np.repeat([4.0, 8.0, 11.5], 100)
    expected = [
        (query, item, scores[query, item])
        for query, item in zip(*np.nonzero(scores >= thresholds))
    ]
    assert sorted(index.above(queries, thresholds)) == expected


@pytest.mark.parametrize("k", [1, 7, 300])
def test_top_k_is_exact_and_breaks_ties_by_lowest_index(search, k):
    index, queries, scores = search
    top_k = np.argsort(-scores, axis=1, kind="stable")[:, :k]
    expected_scores = np.take_along_axis(scores, top_k, axis=1)
    items, actual_scores = index.top(queries, 80, k)
    assert (actual_scores == expected_scores).all() and (
        items == np.where(expected_scores > 0, top_k, -1)
    ).all()


def test_term_hashes_ignore_case_punctuation_and_position():
    terms, offsets = hash_search_terms(
        pa.array(["", "Straße, 雪国x", "?!", "STRASSE\n雪 国 X."])
    )
    assert offsets.tolist() == [0, 0, 4, 4, 8]
    assert terms[:4].tolist() == terms[4:].tolist() and len(set(terms)) == 4


@pytest.mark.parametrize("index_terms", [10**6, 500])
def test_detects_contamination_at_any_offset_without_false_positives(
    spark, index_terms
):
    rng = random.Random(9)
    items = [
        (item_id, generate_text(rng, rng.randint(15, 50)), generate_text(rng, 4))
        for item_id in range(30)
    ]
    items += [
        items[0],
        (30, None, None),
        (31, "", "!"),
        (32, generate_text(rng, 150), None),
    ]
    question, answer = items[0][1:]
    words = question.split()
    contaminated = [
        f"{generate_text(rng, offset)} {question} {answer} {generate_text(rng, 40)}"
        for offset in range(0, 330, 11)
    ]
    contaminated += [
        f"{generate_text(rng, 30_000)} {question}\n{answer}",
        "\n".join(f"{question} {answer}".upper().replace(",", "").split()),
        f"{generate_text(rng, 99)} {' '.join(words[:7])} changed {' '.join(words[8:])} {answer}",
        f"{generate_text(rng, 99)} {question}",
        f"{generate_text(rng, 140)} {items[-1][1]} {generate_text(rng, 9)}",
    ]
    clean = [
        None,
        "",
        answer,
        " ".join(reversed(words)),
        *(generate_text(rng, 400) for _ in range(30)),
    ]
    docs = make_documents(spark, contaminated + clean)
    benchmark = spark.createDataFrame(items, ITEM_SCHEMA)
    settings = LeakSettings(index_terms=index_terms)

    results = collect_by_id(flag_contaminated(docs, benchmark, settings))
    assert [results[doc_id].n_items for doc_id in sorted(results)] == [1] * len(
        contaminated
    ) + [0] * len(clean)
    evidence = [
        (row.item_id, row.question_overlap, row.answer_overlap)
        for row in map(results.get, (0, 33, 34))
    ]
    assert evidence == [(0, 1, 1), (0, 1, 0), (32, 1, None)]
    assert collect_by_id(drop_contaminated(docs, benchmark, settings)).keys() == set(
        range(len(contaminated), len(results))
    )


def test_detects_short_question_or_answer_of_long_item(spark):
    rng = random.Random(10)
    items = [
        (0, generate_text(rng, 10), generate_text(rng, 200)),
        (1, generate_text(rng, 200), generate_text(rng, 8)),
    ]
    items.append((2, generate_text(rng, 7), generate_text(rng, 200)))
    texts = [
        f"{generate_text(rng, 300)} {part} {generate_text(rng, 50)}"
        for part in (items[0][1], items[1][2], items[2][1])
    ]
    docs = make_documents(spark, [*texts, items[0][1]])
    results = collect_by_id(
        flag_contaminated(docs, spark.createDataFrame(items, ITEM_SCHEMA))
    )
    evidence = [
        (row.item_id, row.question_overlap, row.answer_overlap)
        for row in map(results.get, range(4))
    ]
    assert evidence == [(0, 1, 0), (1, 0, 1), (None, None, None), (0, 1, 0)]


def test_score_matches_bm25_formula(spark):
    items = spark.createDataFrame(
        [(1, "a a b", None), (2, "b c d e f", None)], ITEM_SCHEMA
    )
    (row,) = flag_contaminated(make_documents(spark, ["a a b z"]), items).collect()
    saturation = 1.2 * (0.25 + 0.75 * 3 / 4)
    expected = np.log(2) * 2 * 2.2 / (2 + saturation) + np.log(1.2) * 2.2 / (
        1 + saturation
    )
    assert (row.item_id, row.bm25) == (1, pytest.approx(expected))


def test_empty_benchmark_flags_no_documents(spark):
    (row,) = flag_contaminated(
        make_documents(spark, ["some text"]), spark.createDataFrame([], ITEM_SCHEMA)
    ).collect()
    assert not row.contaminated


def test_split_items_uses_last_of_multiple_sentences_as_answer(spark):
    rows = [(1, "Look. What is 2.5?\nA number. "), (2, "Just this."), (3, None)]
    items = spark.createDataFrame(rows, "item_id long, text string")
    assert sorted(map(tuple, split_items(items).collect())) == [
        (1, "Look. What is 2.5?", "A number."),
        (2, "Just this.", None),
        (3, None, None),
    ]
