"""Filter low-quality documents using word counts, repetition and fertility metrics from public tokenizers.

Prose in a given language has a stable number of characters per token, few byte-fallback tokens and high token entropy.
Symbol spam, all-caps text, menus and mojibake do not. Thresholds are learned from the whole corpus: each document is
checked against bands around the medians of its peer group, the documents with the same language and script and a
similar length. Small groups fall back to the whole size class, and then to all languages with the same script.

Words are delimited by ASCII whitespace. Null or empty text has no words and fails the base rules. A null language is
treated as a separate language. Documents without enough peers are evaluated on the base rules only. Duplicates get the
same result and count once when computing the bands.
"""

import os
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from marginlens.errors import SettingsError
from marginlens.llm.arrays import unique_counts, concat_ranges
from marginlens.llm.corpus import document_key, map_texts, drop_rejected
from marginlens.llm.vocabularies import Vocabulary, load_vocabulary
from marginlens.operators.frames import aggregate, with_columns
from marginlens.operators.lookup import lookup
from marginlens.sources import files
from marginlens.sources.scratch import stage_as_parquet

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
FERTILITY_COLUMNS = ("chars_per_token", "fallback_share", "token_entropy")

_SYMBOL = "[#*$%&|<>]"
_SCRIPTS = "Latin Cyrillic Han Arabic Devanagari Bengali Hiragana Katakana Hangul Greek Hebrew Thai Tamil".split()
# Entropy grows with text length up to about 2 ** 11 words; longer texts share a size class.
_MAX_SIZE_CLASS = 11
# A size class spans a 2x length range, over which a short text's entropy varies as much as it does between junk and prose.
_STEPS_PER_SIZE_CLASS = 4
# Progressively coarser grouping keys, tried in order when a peer group is too small.
_FALLBACK_PEER_KEYS = (("lang", "script", "size_class"), ("script", "size_class"))
# Each distinct word is tokenized once per chunk, so larger chunks are faster.
_CHUNK_BYTES = 2**22

# Minimum band per metric, relative to the peer median. Bounds are lenient for texts that tokenize better than usual.
_MIN_BANDS = {
    "chars_per_token": ("0.8 * {median}", "2.5 * {median}"),
    "fallback_share": ("0", "{median} + 0.15"),
    "token_entropy": ("0.91 * {median}", "2 * {median}"),
}


@dataclass(frozen=True)
class QualityRules:
    """Quality filter settings: base rule thresholds, vocabulary files, and band width in interquartile ranges.

    ``tokenizer_dir`` defaults to the environment variable TOKENIZER_DIR. Executors do not need access to it.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    repeat_window: int = 8
    tokenizer_dir: str | None = None
    vocabularies: tuple[str, ...] = (
        "byte_bpe_multi_50k.tiktoken",
        "piece_bpe_32k.model",
    )
    band_width: float = 3.0
    min_peers: int = 30


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the ``doc_id``, quality metrics and rule results for each row of ``docs``. Requires a ``lang`` column.

    The metrics are ``COUNT_COLUMNS``, ``script`` and ``FERTILITY_COLUMNS`` (averaged over the vocabularies). The
    results are ``base_failed``, ``out_of_band`` (the names of the metrics outside their bands) and ``kept``.
    """
    evaluated = _evaluate_rules(docs, rules)
    return evaluated.select(
        "doc.doc_id",
        *COUNT_COLUMNS,
        "base_failed",
        "kept",
        "script",
        *FERTILITY_COLUMNS,
        "out_of_band",
    )


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, preserving all columns."""
    return drop_rejected(
        docs,
        stage_as_parquet(_evaluate_rules(docs, rules).filter("NOT kept").select("doc")),
        "lang",
    )


def _evaluate_rules(docs: DataFrame, rules: QualityRules) -> DataFrame:
    log_size = f"least(log2(n_words + 1), {_MAX_SIZE_CLASS})"
    metrics = with_columns(
        stage_as_parquet(_with_quality_metrics(docs, rules)),
        base_failed=f"n_words < {rules.min_words} OR 100 * n_repeat_words > {rules.max_repeat_percent} * n_words",
        peers=f"struct(lang, script, floor({log_size}) AS size_class, floor({_STEPS_PER_SIZE_CLASS} * {log_size}) AS step)",
    )
    with_bands = lookup(
        metrics,
        stage_as_parquet(_compute_bands(metrics, rules)),
        "peers",
        spread_by="doc",
    )
    band_checks = [
        f"if({name} NOT BETWEEN {name}_low AND {name}_high, '{name}', NULL)"
        for name in FERTILITY_COLUMNS
    ]
    flagged = with_columns(
        with_bands, out_of_band=f"concat_ws(',', {', '.join(band_checks)})"
    )
    return with_columns(flagged, kept="NOT base_failed AND out_of_band = ''")


def _compute_bands(metrics: DataFrame, rules: QualityRules) -> DataFrame:
    """Compute the lower and upper bound of each fertility metric per ``peers`` group."""
    baseline = (
        metrics.filter("NOT base_failed").select("peers", *FERTILITY_COLUMNS).distinct()
    )
    # Rounding limits each group to a few thousand distinct values, regardless of its document count.
    quartiles = ", ".join(
        f"percentile(round({name}, 2), array(0.25, 0.5, 0.75)) AS {name}"
        for name in FERTILITY_COLUMNS
    )
    stats_expr = f"if(count(*) >= {rules.min_peers}, struct({quartiles}), NULL)"
    peer_stats = aggregate(baseline, ["peers"], usual=stats_expr)
    for key_fields in _FALLBACK_PEER_KEYS:
        fallback_key = f"struct({', '.join(f'peers.{name}' for name in key_fields)})"
        fallback_stats = aggregate(
            with_columns(baseline, circle=fallback_key), ["circle"], wider=stats_expr
        )
        peer_stats = with_columns(peer_stats, circle=fallback_key).join(
            fallback_stats, "circle"
        )
        peer_stats = peer_stats.selectExpr("peers", "coalesce(usual, wider) AS usual")
    bounds = []
    for name, (low, high) in _MIN_BANDS.items():
        median = f"usual.{name}[1]"
        margin = f"{rules.band_width} * (usual.{name}[2] - usual.{name}[0])"
        bounds.append(
            f"least({median} - {margin}, {low.format(median=median)}) AS {name}_low"
        )
        bounds.append(
            f"greatest({median} + {margin}, {high.format(median=median)}) AS {name}_high"
        )
    return peer_stats.filter("usual IS NOT NULL").selectExpr("peers", *bounds)


def _with_quality_metrics(docs: DataFrame, rules: QualityRules) -> DataFrame:
    tokenizer_dir = rules.tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise SettingsError(
            "name the folder of the vocabulary files in tokenizer_dir or TOKENIZER_DIR"
        )
    vocab_bytes = {
        name: files.read_bytes(docs.sparkSession, f"{_as_uri(tokenizer_dir)}/{name}")
        for name in rules.vocabularies
    }

    def compute_metrics(chunks: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocabularies = []
        for texts in chunks:
            vocabularies = vocabularies or [
                load_vocabulary(name, content) for name, content in vocab_bytes.items()
            ]
            yield _compute_text_metrics(texts, vocabularies, rules.repeat_window)

    fields = [
        *(f"{name} long" for name in COUNT_COLUMNS),
        "script string",
        *(f"{name} double" for name in FERTILITY_COLUMNS),
    ]
    metrics_col = map_texts(
        compute_metrics, ", ".join(fields), chunk_bytes=_CHUNK_BYTES
    ).alias("measures")
    return docs.select(
        document_key("lang"), col("lang").cast("string"), metrics_col
    ).select("doc", "lang", "measures.*")


def _as_uri(path: str) -> str:
    """Convert a path without a scheme to a local file URI, regardless of the cluster's default file system."""
    return path if ":/" in path else f"file://{os.path.abspath(path)}"


def _compute_text_metrics(
    texts: pa.Array, vocabularies: Sequence[Vocabulary], window_size: int
) -> pa.Array:
    split_texts = pc.ascii_split_whitespace(texts)
    is_word = pc.not_equal(split_texts.flatten(), "")
    text_indices = pc.list_parent_indices(split_texts).filter(is_word).to_numpy()
    encoded = split_texts.flatten().filter(is_word).dictionary_encode()
    distinct_words = encoded.dictionary
    word_ids = encoded.indices.to_numpy()

    def sum_per_text(values: np.ndarray) -> np.ndarray:
        return np.bincount(text_indices, values, len(texts)).astype(np.int64)

    word_lengths = pc.utf8_length(distinct_words).to_numpy()[word_ids]
    n_words = np.bincount(text_indices, minlength=len(texts))
    word_chars = sum_per_text(word_lengths)
    n_symbols = pc.count_substring_regex(texts, _SYMBOL).cast(pa.int64())
    n_dup_lines = pa.array(
        [
            _count_duplicate_lines(text)
            for text in texts.cast(pa.large_binary()).to_pylist()
        ],
        pa.int64(),
    )
    counts = [
        n_words,
        word_chars,
        n_symbols,
        n_dup_lines,
        sum_per_text(_in_repeated_window(word_ids, text_indices, window_size)),
    ]

    script_names = pa.array(["Other", *_SCRIPTS])
    script_ids = _detect_scripts(distinct_words)[word_ids]
    script_chars = np.bincount(
        text_indices * len(script_names) + script_ids,
        word_lengths * (script_ids > 0),
        len(texts) * len(script_names),
    )
    dominant_script = script_names.take(
        script_chars.reshape(len(texts), -1).argmax(axis=1)
    )

    word_strings = distinct_words.to_pylist()
    fertility = [
        _compute_fertility(
            vocabulary, word_strings, word_ids, text_indices, word_chars + n_words
        )
        for vocabulary in vocabularies
    ]
    return pa.StructArray.from_arrays(
        [*counts, dominant_script, *np.mean(fertility, axis=0)],
        [*COUNT_COLUMNS, "script", *FERTILITY_COLUMNS],
    )


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _in_repeated_window(
    word_ids: np.ndarray, text_indices: np.ndarray, window_size: int
) -> np.ndarray:
    """Return a mask of the words covered by an n-gram of length ``window_size`` that repeats within the same text."""
    if len(word_ids) < window_size:
        return np.zeros(len(word_ids), bool)
    # Scope word ids to each text, so n-grams only match within a text and those spanning two texts never match.
    scoped_ids = (
        pa.array(text_indices << 32 | word_ids).dictionary_encode().indices.to_numpy()
    )
    singleton_cumsum = np.append(0, np.cumsum(np.bincount(scoped_ids)[scoped_ids] == 1))
    starts = np.flatnonzero(
        singleton_cumsum[window_size:] == singleton_cumsum[:-window_size]
    )
    ngrams = (
        sliding_window_view(scoped_ids, window_size)[starts]
        .view(f"V{scoped_ids.itemsize * window_size}")
        .ravel()
    )
    _, ngram_ids, counts = np.unique(ngrams, return_inverse=True, return_counts=True)
    is_repeated = np.zeros(len(word_ids), bool)
    is_repeated[starts[counts[ngram_ids] > 1, None] + np.arange(window_size)] = True
    return is_repeated


def _detect_scripts(words: pa.Array) -> np.ndarray:
    """Return the script of each word's first letter as a 1-based index into ``_SCRIPTS``, or 0 if none matches."""
    script_ids = np.zeros(len(words), np.int64)
    for script_id, name in enumerate(_SCRIPTS, 1):
        unmatched = np.flatnonzero(script_ids == 0)
        matches = pc.match_substring_regex(words.take(unmatched), rf"^\PL*\p{{{name}}}")
        script_ids[unmatched[matches.to_numpy(zero_copy_only=False)]] = script_id
    return script_ids


def _compute_fertility(
    vocabulary: Vocabulary,
    distinct_words: list[str],
    word_ids: np.ndarray,
    text_indices: np.ndarray,
    n_chars: np.ndarray,
) -> list[np.ndarray]:
    """Compute characters per token, byte-fallback share and token entropy (bits) per text; all 0 if it has no words."""
    tokens, lengths = vocabulary.encode(distinct_words)
    tokens_per_word = lengths[word_ids]
    vocab_size = len(vocabulary.is_fallback)
    pair_keys, counts = unique_counts(
        np.repeat(text_indices * vocab_size, tokens_per_word)
        + tokens[
            concat_ranges((np.cumsum(lengths) - lengths)[word_ids], tokens_per_word)
        ]
    )
    pair_texts, pair_tokens = np.divmod(pair_keys, vocab_size)
    n_tokens = np.maximum(np.bincount(pair_texts, counts, len(n_chars)), 1)
    token_probs = counts / n_tokens[pair_texts]
    fallback_share = np.bincount(
        pair_texts, token_probs * vocabulary.is_fallback[pair_tokens], len(n_chars)
    )
    return [
        n_chars / n_tokens,
        fallback_share,
        np.bincount(pair_texts, -token_probs * np.log2(token_probs), len(n_chars)),
    ]
