"""Tests for repeated substring removal against a brute-force sliding-window reference."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from marginlens.errors import SettingsError
from marginlens.llm import repeats, suffix_sort
from marginlens.llm.anchors import find_anchored_segments
from tests.llm.corpora import make_documents, make_edge_case_documents, generate_text


def remove_repeats_in_python(texts, window):
    """Yield the removed spans and remaining bytes of each text."""
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        data[start : start + window]
        for data in encoded
        for start in range(len(data) - window + 1)
    )
    for data in encoded:
        removed_mask = np.zeros(len(data) + 2, bool)
        for start in range(len(data) - window + 1):
            if counts[data[start : start + window]] > 1:
                removed_mask[start + 1 : start + window + 1] = True
        spans = np.flatnonzero(removed_mask[1:] != removed_mask[:-1]).reshape(-1, 2)
        yield tuple(map(tuple, spans.tolist())), np.frombuffer(data, np.uint8)[
            ~removed_mask[1:-1]
        ].tobytes()


def assert_matches_reference(docs, window):
    rows = repeats.remove_repeats(docs, window).collect()
    assert len(rows) == docs.count()
    expected = list(remove_repeats_in_python([row.text for row in rows], window))
    assert [
        (tuple(map(tuple, row.removed)), bytes(row.kept)) for row in rows
    ] == expected
    return {row.doc_id: spans for row, (spans, _) in zip(rows, expected)}


def test_duplicates_shared_passages_and_boundary_cases_match_reference(spark):
    rng = random.Random(2)
    passage = generate_text(rng, 300)
    original = generate_text(rng, 400)
    texts = [
        original,
        original,
        original[:900] + "é" + original[900:],
        generate_text(rng, 200),
    ]
    texts += [
        f"{generate_text(rng, 30)}<{passage[start : start + 500]}>{generate_text(rng, 30)}"
        for start in range(0, 900, 90)
    ]
    for length in (399, 400, 401):
        shared = generate_text(rng, 100)[:length]
        texts += [f"1{shared}2", f"3{shared}4"]
    window_text = generate_text(rng, 100)[:400]
    texts += [
        window_text[:200],
        window_text[200:],
        window_text,
        "ab" * 201,
        "cd" * 200,
        "x" * 5000,
        "雪" * 300 + "雨",
        "😀 " * 500,
    ]
    removed_spans = assert_matches_reference(make_documents(spark, texts), 400)
    assert [removed_spans[doc_id] for doc_id in (14, 16, 18, 22)] == [
        (),
        ((1, 401),),
        ((1, 402),),
        (),
    ]


@pytest.mark.parametrize("pieces_per_task", [8192, 12])
def test_random_fragments_and_hot_keys_match_reference(
    spark, monkeypatch, pieces_per_task
):
    monkeypatch.setattr(repeats, "PIECES_PER_TASK", pieces_per_task)
    rng = random.Random(3)
    fragments = [
        generate_text(rng, 12),
        generate_text(rng, 5),
        "ab" * 30,
        "a" * 45,
        "abc" * 9,
    ]
    fragments += ["".join(rng.choices("ab", k=50)) for _ in range(3)]

    def concat_fragments():
        return "".join(
            rng.choice(fragments)[rng.randrange(9) :]
            + rng.choice(["", "x", generate_text(rng, 1)])
            for _ in range(3)
        )

    assert_matches_reference(
        make_documents(
            spark, [concat_fragments() for _ in range(70)] + [fragments[0]] * 40
        ),
        40,
    )


def test_handles_edge_case_rows_and_rejects_small_window(spark):
    assert_matches_reference(make_edge_case_documents(spark), 400)
    with pytest.raises(SettingsError):
        repeats.remove_repeats(make_edge_case_documents(spark), 5)


@pytest.mark.parametrize(
    "text",
    ["a" * 100_000, "spam " * 20_000, generate_text(random.Random(4), 15_000)],
    ids=len,
)
def test_anchored_segment_count_is_bounded(text):
    doc_indices, _ = find_anchored_segments(pa.array([text]), 400)
    assert len(doc_indices) < len(text) / 100


@pytest.mark.parametrize("spoilt_attempts", [0, 2])
def test_suffix_sort_matches_byte_order_despite_hash_collisions(
    monkeypatch, spoilt_attempts
):
    original_cls = suffix_sort._HashedSuffixes
    attempts = []

    def force_initial_collisions(suffixes, lengths, base):
        attempts.append(base)
        return original_cls(
            suffixes, lengths, 1 if len(attempts) <= spoilt_attempts else base
        )

    monkeypatch.setattr(suffix_sort, "_HashedSuffixes", force_initial_collisions)
    rng = np.random.default_rng(5)
    rows = rng.integers(0, 2, (700, 12), np.uint8)
    lengths = rng.integers(0, 13, 700)
    groups = np.repeat(np.arange(5), [1, 2, 3, 181, 513])
    result = suffix_sort.sort_suffixes(rows, lengths, groups)
    expected = sorted(
        range(700), key=lambda row: (groups[row], rows[row, : lengths[row]].tobytes())
    )
    assert result.order.tolist() == expected
    assert len(attempts) == spoilt_attempts + 1
