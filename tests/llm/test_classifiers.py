"""Tests for the toxicity and quality classifiers, evaluated on held-out documents."""

import random

import numpy as np
import pyarrow as pa
import pytest

from marginlens.llm.arrays import hash_search_terms
from marginlens.llm.labelled import sample_training_examples
from marginlens.llm.quality_classifier import (
    ClassifierSettings,
    fit_quality,
    hashed_features,
)
from marginlens.llm.toxicity import TermSpace, fit_toxicity
from tests.llm.corpora import collect_by_id, make_documents, generate_text

LABEL_SCHEMA = "doc_id long, label int"

# Synthetic insults; the "skrunk" variants share a stem.
INSULTS = [
    "zorblat",
    "gnashwit",
    "flumph",
    *(f"skrunk{suffix}" for suffix in "abcdefghijklmnop"),
]


def make_labelled_corpus(spark, corrupt_fn, corrupted_label):
    """Return 600 texts (every fifth one corrupted), training labels for the first 450 and true labels for all."""
    rng = random.Random(12)
    texts = [generate_text(rng, rng.randint(30, 200)) for _ in range(600)]
    texts = [
        corrupt_fn(rng, text.split()) if doc_id % 5 == 0 else text
        for doc_id, text in enumerate(texts)
    ]
    y_true = [
        corrupted_label if doc_id % 5 == 0 else 1 - corrupted_label
        for doc_id in range(600)
    ]
    return (
        texts,
        spark.createDataFrame(list(enumerate(y_true[:450])), LABEL_SCHEMA),
        y_true,
    )


def held_out_accuracy(scored, y_true):
    return np.mean(
        [(scored[doc_id].score >= 0.5) == y_true[doc_id] for doc_id in range(450, 600)]
    )


def insult(rng, words):
    for _ in range(3):
        words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
    return " ".join(words)


def test_detects_toxic_documents_with_exact_nearest_neighbours_as_evidence(spark):
    texts, labels, y_true = make_labelled_corpus(spark, insult, 1)
    long_text = generate_text(random.Random(0), 5000)
    texts += [
        None,
        "",
        f"{long_text} zorblat",
        long_text + " ZORBLAT, gnashwit, skrunkz flumph!" * 300,
    ]
    docs = make_documents(spark, texts)
    model = fit_toxicity(docs, labels)
    scored = collect_by_id(model.score(docs))
    assert held_out_accuracy(scored, y_true) >= 0.98
    assert (
        np.mean(
            [(scored[doc_id].score - y_true[doc_id]) ** 2 for doc_id in range(450, 600)]
        )
        < 0.02
    )
    assert scored[600].score == scored[601].score < 0.1 and scored[600].evidence == []
    assert scored[602].score < 0.5 < scored[603].score

    vectors = np.zeros((600, len(model.space.terms)))
    for row, entries in enumerate(
        model.space.vectors(pa.array(texts[:600])).to_pylist()
    ):
        for entry in entries:
            vectors[row, entry["term"]] = entry["weight"]
    for doc_id, cosines in enumerate(vectors @ vectors[:450].T):
        evidence = scored[doc_id].evidence
        assert [match.similarity for match in evidence] == pytest.approx(
            sorted(cosines[cosines > 0], reverse=True)[:9]
        )
        assert all(
            cosines[match.example_id] == pytest.approx(match.similarity)
            for match in evidence
        )


def test_vectors_use_tf_idf_of_words_and_stems():
    terms, _ = hash_search_terms(pa.array(["bad skrunk"]))
    (vector,) = (
        TermSpace(terms, np.array([2.0, 3.0]))
        .vectors(pa.array(["Skrunkish and bad, so BAD"]))
        .to_pylist()
    )
    weights = np.array([2 * (1 + np.log(2)), 3, 1, 1])
    assert [entry["weight"] for entry in vector] == pytest.approx(
        weights[:2] / np.linalg.norm(weights)
    )


def test_toxic_near_duplicates_do_not_make_benign_words_toxic(spark):
    texts, _, y_true = make_labelled_corpus(spark, insult, 1)
    benign_text = "quarterly rainfall exceeded every published forecast again"
    texts += [f"flumph zorblat so {benign_text} they said {i}" for i in range(60)]
    model = fit_toxicity(
        make_documents(spark, texts),
        spark.createDataFrame(list(enumerate(y_true + [1] * 60)), LABEL_SCHEMA),
    )
    assert model.score(make_documents(spark, [benign_text])).first().score < 0.1


def test_detects_low_quality_text_regardless_of_partitioning(spark):
    def corrupt_text(rng, words):
        # Synthetic, deliberately corrupted text.
        return rng.choice(
            [
                " | ".join(words),
                "!! ".join(words).upper(),
                " ".join(sorted(words[:5] * 20)),
            ]
        )

    texts, labels, y_true = make_labelled_corpus(spark, corrupt_text, 0)
    settings = ClassifierSettings(bucket_bits=14, epochs=3)
    first_run, second_run = (
        collect_by_id(fit_quality(docs, labels, settings).score(docs))
        for docs in (
            make_documents(spark, [*texts, None, " "], num_partitions)
            for num_partitions in (2, 5)
        )
    )
    assert held_out_accuracy(first_run, y_true) >= 0.97
    assert (
        first_run == second_run and 0 < first_run[600].score == first_run[601].score < 1
    )


def test_features_are_unigrams_bigrams_and_subword_ngrams():
    features = list(
        hashed_features(pa.array(["ab c", "", " ab\t"]), ClassifierSettings())
    )
    counts = [np.diff(offsets).tolist() for _, offsets in features]
    assert counts == [[2, 0, 1], [1, 0, 0], [3, 0, 2], [1, 0, 1], [0, 0, 0]]
    assert (
        features[0][0][0] == features[0][0][2]
        and features[2][0][:2].tolist() == features[2][0][3:].tolist()
    )


@pytest.mark.parametrize("fit", [fit_toxicity, fit_quality])
def test_scores_default_to_one_half_without_labels(spark, fit):
    docs = make_documents(spark, ["some text", None])
    assert [
        row.score
        for row in fit(docs, spark.createDataFrame([], LABEL_SCHEMA))
        .score(docs)
        .collect()
    ] == [0.5, 0.5]


def test_training_sample_respects_limit_and_ignores_invalid_labels(spark):
    docs = make_documents(spark, ["a", "a", "b", "c", None, "d"])
    label_rows = [
        (0, 1),
        (1, 1),
        (2, 0),
        (2, 1),
        (3, None),
        (4, 0),
        (5, 7),
        (None, 1),
        (99, 1),
    ]
    labels = spark.createDataFrame(label_rows, LABEL_SCHEMA)
    sample_df = sample_training_examples(docs, labels, 10).select(
        "doc_id", "label", "text"
    )
    assert sorted(map(tuple, sample_df.collect())) == [
        (0, 1, "a"),
        (2, 1, "b"),
        (4, 0, ""),
    ]
    assert sample_training_examples(docs, labels, 1).count() == 1
