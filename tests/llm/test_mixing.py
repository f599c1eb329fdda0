"""Tests that mixing targets match an iterative redistribution and that positions follow the schedules."""

import random
from collections import Counter

import pytest

from marginlens.llm.mixing import MixSettings, mix_sources, plan_mix
from marginlens.llm.queries import build_source_schedules
from tests.llm.corpora import SCHEMA

SCHEDULE_SCHEMA = "source string, weights array<double>"


def make_corpus(spark, sizes):
    """Build a documents DataFrame from a mapping of source to document word counts."""
    pairs = [
        (source, size) for source, doc_sizes in sizes.items() for size in doc_sizes
    ]
    rows = [
        (doc_id, "w " * size, "en", source)
        for doc_id, (source, size) in enumerate(pairs)
    ]
    return spark.createDataFrame(rows, SCHEMA)


def redistribute_targets(totals, weights):
    targets = {}
    while True:
        remaining = sum(totals.values()) - sum(targets.values())
        uncapped_weight = sum(
            weights[source] for source in totals if source not in targets
        )
        shares = {
            source: remaining * weights[source] / uncapped_weight
            for source in totals
            if source not in targets
        }
        capped_targets = {
            source: 3 * totals[source]
            for source in shares
            if shares[source] > 3 * totals[source]
        }
        if not capped_targets:
            return targets | shares
        targets |= capped_targets


def test_sources_reach_their_capped_targets(spark, as_if_large):
    rng = random.Random(15)
    counts = {"B": 200, "a": 2, "c": 17, "d": 60, "wordless": 0, None: 40}
    sizes = {
        source: [0, *(rng.randint(1, 30) for _ in range(count))]
        for source, count in counts.items()
    }
    totals = {source: sum(doc_sizes) for source, doc_sizes in sizes.items()}
    targets = redistribute_targets(totals, dict(zip(sizes, [1, 2, 3, 1, 2, 3])))
    assert [source for source in sizes if targets[source] == 3 * totals[source]] == [
        "a",
        "c",
        "wordless",
        None,
    ]

    docs = make_corpus(spark, sizes)
    source_by_id = dict(docs.select("doc_id", "source").collect())
    rows = plan_mix(docs, build_source_schedules(docs)).collect()
    sampled_words = Counter()
    for row in rows:
        source = source_by_id[row.doc.doc_id]
        assert (row.source_size, row.target) == (
            totals[source],
            pytest.approx(targets[source]),
        )
        assert len(row.positions) <= 3 and all(
            0 < position < 1 for position in row.positions
        )
        sampled_words[source] += row.size * len(row.positions)
    assert len(rows) == len(source_by_id) and all(
        abs(sampled_words[source] - targets[source]) <= 15 for source in sizes
    )
    assert sorted(
        plan_mix(docs.repartition(5), build_source_schedules(docs)).collect()
    ) == sorted(rows)


def test_output_order_follows_schedules(spark):
    docs = make_corpus(
        spark,
        {
            source: [5] * 400
            for source in ("falls", "rises", "late", "unlisted", "barred")
        },
    )
    schedules = [
        ("falls", [2.0, 0.0]),
        ("rises", [0.0, 2.0]),
        ("late", [0.0, None, 4.0]),
        ("barred", [-1.0]),
    ]
    rows = mix_sources(
        docs, spark.createDataFrame(schedules, SCHEDULE_SCHEMA), MixSettings(budget=0.9)
    ).collect()
    assert [row.position for row in rows] == sorted(row.position for row in rows)
    assert Counter(Counter(row.doc_id for row in rows).values()) == {1: 600, 2: 600}
    for progress in (0.1, 0.5, 0.8, 1):
        demand = {
            "falls": 2 * progress - progress**2,
            "rises": progress**2,
            "late": max(2 * progress - 1, 0) ** 2,
        }
        counts = Counter(row.source for row in rows if row.position <= progress)
        assert counts.keys() <= demand.keys() and all(
            abs(counts[source] - 600 * demand[source]) <= 1 for source in demand
        )


def test_oversized_budget_repeats_every_row_for_max_epochs(spark):
    docs = make_corpus(spark, {"a": [3, 4], "b": [5]})
    duplicated_docs = docs.union(docs)
    rows = mix_sources(
        duplicated_docs,
        build_source_schedules(docs),
        MixSettings(budget=10, max_epochs=2),
    ).collect()
    assert Counter(row.doc_id for row in rows) == {0: 4, 1: 4, 2: 4}
