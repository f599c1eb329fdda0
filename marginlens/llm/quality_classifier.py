"""A fastText-style quality classifier using learned subword embeddings (Joulin et al., 2016).

The features are words, word bigrams and the character n-grams of each word, all hashed into one embedding table. The
mean embedding is passed through a linear layer and a softmax. Case and punctuation are preserved because they are
strong quality signals.

Training uses stochastic gradient descent (SGD) with parameter mixing: in each epoch, a few tasks each train on one
shard of the examples, and their models are averaged. Scoring does not require a shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from marginlens.llm.arrays import (
    HASH_MULTIPLIER,
    chunk_slices,
    unique_counts,
    concat_code_points,
    span_hashes,
)
from marginlens.llm.corpus import map_texts
from marginlens.llm.labelled import sample_training_examples

_PARAMETERS = ("vectors", "output", "bias")
# Embedding learning rate relative to the linear layer's. Each embedding is averaged with thousands of others, so it
# needs larger updates.
_VECTOR_STEP = 250


@dataclass(frozen=True)
class ClassifierSettings:
    """Hyperparameters for training ``2 ** bucket_bits`` embeddings on up to ``max_examples`` sampled labelled rows."""

    max_examples: int = 10_000
    bucket_bits: int = 17
    dimensions: int = 8
    shortest_ngram: int = 3
    longest_ngram: int = 5
    epochs: int = 5
    learning_rate: float = 0.4
    shares: int = 4
    seed: int = 0


@dataclass(frozen=True)
class QualityModel:
    """Feature embeddings and a linear layer that produces logits for labels 0 and 1."""

    settings: ClassifierSettings
    vectors: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def score(self, docs: DataFrame) -> DataFrame:
        """Add or replace ``score``, the probability of label 1. Rows are scored independently.

        A null, empty or blank text has no features and is scored by the bias alone.
        """
        # The model is linear up to the softmax, so tasks only need each embedding's contribution to the log odds.
        bucket_weights = (
            self.vectors @ (self.output[:, 1] - self.output[:, 0])
        ).astype(np.float64)
        intercept = float(self.bias[1] - self.bias[0])
        settings = self.settings

        def predict_proba(texts: pa.Array) -> pa.Array:
            total = np.zeros(len(texts))
            count = np.zeros(len(texts))
            for buckets, offsets in hashed_features(texts, settings):
                has_features = np.diff(offsets) > 0
                total[has_features] += np.add.reduceat(
                    bucket_weights.take(buckets), offsets[:-1][has_features]
                )
                count += np.diff(offsets)
            return pa.array(
                0.5 + 0.5 * np.tanh((total / np.maximum(count, 1) + intercept) / 2)
            )

        return docs.withColumn(
            "score", map_texts(lambda chunks: map(predict_proba, chunks), "double")
        )


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    settings: ClassifierSettings = ClassifierSettings(),
) -> QualityModel:
    """Train on the labelled documents selected by ``sample_training_examples``. Label 1 means high quality.

    The model does not depend on row order or partitioning. With no training examples, every score is 0.5.
    """
    sample = sample_training_examples(docs, labels, settings.max_examples)
    sharded_examples = sample.withColumn(
        "share", pmod(xxhash64("text"), lit(settings.shares))
    )
    rng = np.random.default_rng(settings.seed)
    output = rng.normal(size=(settings.dimensions, 2)).astype(np.float32)
    vectors = np.zeros((2**settings.bucket_bits, settings.dimensions), np.float32)
    model = QualityModel(
        settings,
        vectors,
        output / np.linalg.norm(output, axis=0),
        np.zeros(2, np.float32),
    )
    for epoch in range(settings.epochs):
        model = _train_epoch(model, sharded_examples, epoch)
    return model


def hashed_features(
    texts: pa.Array, settings: ClassifierSettings
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the concatenated hash buckets of all texts and their per-text offsets, once per feature type."""
    code_points, text_offsets = concat_code_points(texts.to_pylist())
    in_word = (code_points != 32) & ((code_points < 9) | (code_points > 13))
    multiplier = np.uint64(HASH_MULTIPLIER)
    shift = np.uint64(64 - settings.bucket_bits)

    def to_buckets(
        hashes: np.ndarray, positions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        return (hashes >> shift).view(np.int64), np.searchsorted(
            positions, text_offsets
        )

    word_boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    word_starts = word_boundaries[::2]
    word_hashes = span_hashes(code_points, word_starts, word_boundaries[1::2])
    yield to_buckets(word_hashes, word_starts)
    # Bigrams are hashed by the difference of their word hashes, so all repeated-word bigrams share one embedding.
    in_same_text = np.diff(np.searchsorted(text_offsets, word_starts)) == 0
    yield to_buckets(
        np.diff(word_hashes)[in_same_text] * multiplier, word_starts[1:][in_same_text]
    )

    # A character n-gram may begin or end with the whitespace around its word, but never crosses it.
    normalized = np.where(in_word, code_points, 32).astype(np.uint64)
    hashes, is_valid_ngram = normalized * multiplier, in_word[:-1] | in_word[1:]
    for n in range(2, settings.longest_ngram + 1):
        hashes = (hashes[:-1] + normalized[n - 1 :]) * multiplier
        if n >= settings.shortest_ngram:
            positions = np.flatnonzero(is_valid_ngram)
            yield to_buckets(hashes.take(positions), positions)
        is_valid_ngram = is_valid_ngram[:-1] & in_word[n - 1 : -1]


def _train_epoch(
    model: QualityModel, sharded_examples: DataFrame, epoch: int
) -> QualityModel:
    """Run SGD on each shard starting from ``model``, then average the parameters weighted by example count."""

    def train_shard(examples: pa.Table) -> pa.Table:
        shard_model = _run_sgd_pass(model, examples, epoch)
        parameters = {
            name: [getattr(shard_model, name).tobytes()] for name in _PARAMETERS
        }
        return pa.table({"examples": [len(examples)], **parameters})

    schema = f"examples long, {', '.join(f'{name} binary' for name in _PARAMETERS)}"
    results = sorted(
        sharded_examples.groupBy("share").applyInArrow(train_shard, schema).collect()
    )
    if not results:
        return model

    def average_parameter(name: str) -> np.ndarray:
        weighted_sum = sum(
            result.examples * np.frombuffer(result[name], np.float32)
            for result in results
        )
        return (weighted_sum / sum(result.examples for result in results)).reshape(
            getattr(model, name).shape
        )

    return replace(model, **{name: average_parameter(name) for name in _PARAMETERS})


def _run_sgd_pass(model: QualityModel, examples: pa.Table, epoch: int) -> QualityModel:
    """Run one SGD pass on the cross-entropy loss. The learning rate decays linearly to zero over all epochs."""
    settings = model.settings
    vectors, output, bias = (getattr(model, name).copy() for name in _PARAMETERS)
    shuffled = examples.sort_by("doc_id").take(
        np.random.default_rng([settings.seed, epoch]).permutation(len(examples))
    )
    features = _feature_frequencies(shuffled["text"].combine_chunks(), settings)
    for step, (label, (buckets, freqs)) in enumerate(
        zip(shuffled["label"].to_pylist(), features, strict=True)
    ):
        lr = settings.learning_rate * (
            1 - (epoch + step / len(examples)) / settings.epochs
        )
        embeddings = vectors.take(buckets, axis=0)
        pooled = freqs @ embeddings
        logits = pooled @ output + bias
        grad = np.exp(logits - logits.max())
        grad /= grad.sum()
        grad[label] -= 1
        # Normalize updates by each layer's input norm so very short or repetitive texts cannot destabilize training.
        vectors[buckets] = embeddings - np.outer(
            freqs / np.linalg.norm(freqs), _VECTOR_STEP * lr * (output @ grad)
        )
        output -= np.outer(pooled, grad * lr / (1 + pooled @ pooled))
        bias -= grad * lr / (1 + pooled @ pooled)
    return replace(model, vectors=vectors, output=output, bias=bias)


def _feature_frequencies(
    texts: pa.Array, settings: ClassifierSettings
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each text's distinct feature buckets and their relative frequencies."""
    for chunk in chunk_slices(texts):
        buckets_by_type = [
            np.split(buckets, offsets[1:-1])
            for buckets, offsets in hashed_features(texts[chunk], settings)
        ]
        for text_buckets in zip(*buckets_by_type, strict=True):
            buckets, counts = unique_counts(np.concatenate(text_buckets))
            yield buckets, (counts / counts.sum()).astype(np.float32)
