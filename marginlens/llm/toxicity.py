"""Toxicity scoring with a k-nearest-neighbours classifier that returns the neighbours as evidence.

Texts are TF-IDF vectors over the words and stems associated with toxicity in the labelled examples. With a full
vocabulary, topic words would outweigh a text's few abusive words, and its neighbours would match on topic only.
Out-of-vocabulary words match nothing but add to the vector norm, so a single toxic term in a long text has little
weight. The search is exact: block-max WAND finds the examples with the highest cosine similarity.

Each neighbour's vote is weighted by its cosine similarity, and Platt scaling converts the vote margin to a
probability. Calibration uses examples that were held out from vocabulary selection.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, expr, inline_outer, lit, pmod, xxhash64

from marginlens.llm.arrays import (
    HASH_MULTIPLIER,
    to_list_array,
    chunk_slices,
    unique_counts,
    lookup_indices,
    hash_search_terms,
)
from marginlens.llm.block_max import BlockMaxIndex, SparseVectors
from marginlens.llm.corpus import map_texts
from marginlens.llm.labelled import sample_training_examples
from marginlens.operators.frames import aggregate

_CALIBRATION_FOLDS = 5
_SEARCH_BYTES = 2**25
# Also index each word's four- and six-character prefixes as language-independent stems, to match inflected forms.
_STEMS = (4, 6)
_CONTEXT_WORDS = 2


@dataclass(frozen=True)
class ToxicitySettings:
    """Model hyperparameters. Training uses at most ``max_examples`` sampled labelled rows and ``max_terms`` terms.

    A term must be at least ``min_lift`` times as frequent in toxic examples as in non-toxic ones, with a G statistic
    of at least ``min_evidence``; 20 is about p = 0.00001.
    """

    neighbours: int = 9
    max_examples: int = 20_000
    max_terms: int = 500
    min_evidence: float = 20.0
    min_lift: float = 5.0


@dataclass(frozen=True)
class TermSpace:
    """The hashed terms of the vocabulary and their inverse document frequencies."""

    terms: np.ndarray
    idf: np.ndarray

    def vectors(self, texts: pa.Array) -> pa.ListArray:
        """Return each text's L2-normalised TF-IDF vector as (term, weight) pairs.

        Each out-of-vocabulary word contributes to the norm with weight 1.
        """
        return pa.concat_arrays(
            [self._vectors(texts[chunk]) for chunk in chunk_slices(texts)]
        )

    def _vectors(self, texts: pa.Array) -> pa.ListArray:
        term_hashes, offsets = hash_search_terms(texts, _STEMS)
        doc_idx = np.repeat(np.arange(len(texts)), np.diff(offsets))
        term_idx = lookup_indices(self.terms, term_hashes.ravel()).reshape(
            term_hashes.shape
        )
        width = max(len(self.terms), 1)
        in_vocab = (term_idx >= 0) & _is_distinct(term_hashes)
        oov_counts = np.bincount(doc_idx[~in_vocab.any(axis=1)], minlength=len(texts))
        doc_term_keys, term_freq = unique_counts(
            (doc_idx[:, None] * width + term_idx)[in_vocab]
        )
        row, term_idx = np.divmod(doc_term_keys, width)
        weight = (1 + np.log(term_freq)) * self.idf[term_idx]
        weight /= np.sqrt(np.bincount(row, weight**2, len(texts)) + oov_counts)[row]
        entries = pa.StructArray.from_arrays([term_idx, weight], ["term", "weight"])
        return to_list_array(np.searchsorted(row, np.arange(len(texts) + 1)), entries)


class _ExampleIndex:
    """A block-max index of labelled vectors, numbered in ``doc_id`` order."""

    def __init__(self, examples: pa.Table, n_terms: int, k: int):
        examples = examples.sort_by("doc_id")
        self.ids = examples["doc_id"].combine_chunks()
        self.labels = examples["label"].to_numpy()
        self._index = BlockMaxIndex(
            _to_sparse_vectors(examples["vector"].combine_chunks()),
            len(examples),
            n_terms,
        )
        self._k = k

    def vote(self, vectors: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each vector's vote margin in [-1, 1], its neighbours and their cosine similarities."""
        nearest, similarities = self._index.top(
            _to_sparse_vectors(vectors), len(vectors), self._k
        )
        signed_labels = np.append(2 * self.labels - 1, 0)
        return (
            (similarities * signed_labels[nearest]).mean(axis=1),
            nearest,
            similarities,
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted classifier: the vocabulary, the example index and the Platt scaling parameters."""

    space: TermSpace
    examples: _ExampleIndex
    slope: float
    intercept: float
    id_type: str

    def score(self, docs: DataFrame) -> DataFrame:
        """Add or replace ``score`` (0 to 1) and ``evidence`` (each neighbour's id, label and similarity).

        Neighbours are ordered by descending similarity, with ties broken by smallest id. A text with no vocabulary
        terms, including a null or empty one, has no neighbours and is scored with a vote margin of zero. Rows are
        scored independently, without a shuffle.
        """
        schema = f"score double, evidence array<struct<example_id {self.id_type}, label int, similarity double>>"
        prediction = map_texts(
            lambda chunks: map(self._verdicts, chunks),
            schema,
            chunk_bytes=_SEARCH_BYTES,
        )
        return docs.withColumn("score", prediction).withColumns(
            {"score": col("score.score"), "evidence": col("score.evidence")}
        )

    def _verdicts(self, texts: pa.Array) -> pa.Array:
        margins, nearest, similarities = self.examples.vote(self.space.vectors(texts))
        found = nearest >= 0
        columns = [
            self.examples.ids.take(nearest[found]),
            self.examples.labels[nearest[found]],
            similarities[found],
        ]
        neighbours = pa.StructArray.from_arrays(
            columns, ["example_id", "label", "similarity"]
        )
        evidence = to_list_array(np.append(0, np.cumsum(found.sum(axis=1))), neighbours)
        score = _sigmoid(self.slope * margins + self.intercept)
        return pa.StructArray.from_arrays([score, evidence], ["score", "evidence"])


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> ToxicityModel:
    """Fit a model on the labelled documents selected by ``sample_training_examples``; label 1 is toxic.

    With no examples, every score is 0.5. With a single class, every score is the smoothed base rate.
    """
    sample = sample_training_examples(docs, labels, settings.max_examples)
    sample = sample.withColumn(
        "calibrates", pmod(xxhash64("text"), lit(_CALIBRATION_FOLDS)) == 0
    )
    space = _select_terms(sample.filter("NOT calibrates"), settings)
    vector = map_texts(
        lambda chunks: map(space.vectors, chunks),
        "array<struct<term long, weight double>>",
    )
    examples = (
        sample.select("doc_id", "label", "calibrates", vector.alias("vector"))
        .toArrow()
        .sort_by("doc_id")
    )

    is_holdout = examples["calibrates"].to_numpy()
    train = examples.filter(~is_holdout)
    holdout = examples.filter(is_holdout)
    margins, _, _ = _ExampleIndex(train, len(space.terms), settings.neighbours).vote(
        holdout["vector"].combine_chunks()
    )
    slope, intercept = _calibrate(margins, holdout["label"].to_numpy())
    id_type = sample.schema["doc_id"].dataType.simpleString()
    return ToxicityModel(
        space,
        _ExampleIndex(examples, len(space.terms), settings.neighbours),
        slope,
        intercept,
        id_type,
    )


def _select_terms(examples: DataFrame, settings: ToxicitySettings) -> TermSpace:
    """Select the terms most significantly associated with the toxic label, using the G-test of independence.

    Occurrences are deduplicated by label, term and context, so that ordinary words in a heavily duplicated text are
    not mistaken for discriminative ones.
    """
    n_total, n_toxic = examples.selectExpr("count(*)", "count_if(label = 1)").first()
    occurrences = map_texts(
        lambda chunks: map(_first_occurrences, chunks),
        "array<struct<term long, context int>>",
    )
    deduped = (
        examples.select("label", inline_outer(occurrences))
        .filter("term IS NOT NULL")
        .repartition("term")
        .distinct()
    )
    counts = aggregate(deduped, ["term"], n="count(*)", hits="count_if(label = 1)")

    def log_likelihood(hits: str, n: str) -> str:
        return " + ".join(
            f"if({count} > 0, ({count}) * ln(({count}) / ({n})), 0)"
            for count in (hits, f"{n} - ({hits})")
        )

    split_ll = f"{log_likelihood('hits', 'n')} + {log_likelihood(f'{n_toxic} - hits', f'{n_total} - n')}"
    scored = counts.withColumn(
        "evidence",
        expr(f"2 * ({split_ll} - ({log_likelihood(str(n_toxic), str(n_total))}))"),
    )
    lift_condition = (
        f"hits * {n_total - n_toxic} >= {settings.min_lift} * (n - hits) * {n_toxic}"
    )
    significant = scored.filter(
        f"{lift_condition} AND evidence >= {settings.min_evidence}"
    )
    top_terms = (
        significant.orderBy(desc("evidence"), "term")
        .limit(settings.max_terms)
        .toArrow()
    )
    return TermSpace(
        top_terms["term"].to_numpy(),
        np.log((1 + n_total) / (1 + top_terms["n"].to_numpy())) + 1,
    )


def _is_distinct(term_hashes: np.ndarray) -> np.ndarray:
    """Return a mask that is False where a stem duplicates its full word."""
    return (term_hashes != term_hashes[:, :1]) | (np.arange(term_hashes.shape[1]) == 0)


def _first_occurrences(texts: pa.Array) -> pa.ListArray:
    """Return each text's distinct words and stems, with a hash of the context window at their first occurrence."""
    term_hashes, offsets = hash_search_terms(texts, _STEMS)
    doc_idx = np.repeat(np.arange(len(texts)), np.diff(offsets))
    # Zero-pad between texts so that context windows do not cross text boundaries.
    positions = np.arange(len(term_hashes)) + _CONTEXT_WORDS * doc_idx
    padded = np.zeros(len(term_hashes) + _CONTEXT_WORDS * (len(texts) + 1), np.uint64)
    padded[positions + _CONTEXT_WORDS] = term_hashes[:, 0]
    context_hashes = np.zeros(len(term_hashes), np.uint64)
    for shift in range(2 * _CONTEXT_WORDS + 1):
        context_hashes = (context_hashes + padded[positions + shift]) * np.uint64(
            HASH_MULTIPLIER
        )

    word_idx, form_idx = np.nonzero(_is_distinct(term_hashes))
    terms = term_hashes[word_idx, form_idx]
    _, first_idx = np.unique(
        doc_idx[word_idx] << 32
        | pa.array(terms).dictionary_encode().indices.to_numpy(),
        return_index=True,
    )
    context = (context_hashes[word_idx[first_idx]] >> np.uint64(33)).astype(np.int32)
    occurrences = pa.StructArray.from_arrays(
        [terms[first_idx], context], ["term", "context"]
    )
    return to_list_array(
        np.searchsorted(doc_idx[word_idx[first_idx]], np.arange(len(texts) + 1)),
        occurrences,
    )


def _to_sparse_vectors(vectors: pa.ListArray) -> SparseVectors:
    rows = np.repeat(np.arange(len(vectors)), vectors.value_lengths().to_numpy())
    return SparseVectors(
        rows, *(column.to_numpy() for column in vectors.flatten().flatten())
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _calibrate(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the Platt scaling slope and intercept. Smoothed targets keep both finite under perfect separation."""
    n_toxic = labels.sum()
    targets = np.where(
        labels == 1, (n_toxic + 1) / (n_toxic + 2), 1 / (len(labels) - n_toxic + 2)
    )
    design = np.column_stack([margins, np.ones(len(labels))])
    # A quarter of the Gram matrix is an upper bound on the Hessian, so every step decreases the loss.
    inv_hessian_bound = np.linalg.pinv(design.T @ design / 4)
    coefficients = np.zeros(2)
    for _ in range(2000):
        coefficients += inv_hessian_bound @ (
            design.T @ (targets - _sigmoid(design @ coefficients))
        )
    return float(coefficients[0]), float(coefficients[1])
