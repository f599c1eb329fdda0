"""Tests for base counts against a Python reference and for fertility bands on injected low-quality text."""

import math
import os
import random
import re
import statistics
from collections import Counter, defaultdict

import pytest
import sentencepiece

from marginlens.llm.quality_rules import (
    COUNT_COLUMNS,
    FERTILITY_COLUMNS,
    QualityRules,
    drop_low_quality,
    evaluate_quality,
)
from tests.llm.corpora import SCHEMA, collect_by_id, make_documents, generate_text


def count_in_python(text):
    word_re = r"[^\x20\x09-\x0D]+"
    words = re.findall(word_re, text or "")
    lines = [line for line in (text or "").split("\n") if re.search(word_re, line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    num_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def test_counts_and_base_rules(spark):
    rng = random.Random(10)
    fragments = [
        "a",
        "b",
        " ",
        " ",
        "\n",
        "\r\n",
        "\x0b",
        "\xa0",
        "\x1c",
        "😀",
        "#",
        "<|",
        "a b a b a b a b ",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(80))) for _ in range(300)]
    ngram = "1 2 3 4 5 6 7 8"
    texts += [
        None,
        "",
        "\n\n",
        ngram,
        ngram,
        "a " * 9,
        "x" * 300_000,
        generate_text(rng, 19),
        generate_text(rng, 20),
    ]
    texts += [
        f"{ngram} 9 {' '.join(f'w{i}' for i in range(num_unique))} {ngram} 9"
        for num_unique in (41, 42)
    ]
    results = collect_by_id(evaluate_quality(make_documents(spark, texts)))
    for doc_id, text in enumerate(texts):
        row, expected = results[doc_id], count_in_python(text)
        assert tuple(row[name] for name in COUNT_COLUMNS) == expected
        assert row.base_failed == (
            expected[0] < 20 or 100 * expected[4] > 30 * expected[0]
        )
        assert not (row.base_failed and row.kept)
    assert [results[len(texts) - offset].base_failed for offset in (4, 3, 2, 1)] == [
        True,
        False,
        True,
        False,
    ]


def test_fertility_metrics_match_tokenizer(spark):
    text = "Ein schöner Tag ꙮ 𓀀 in the old old town"
    model_name = "piece_bpe_32k.model"
    tokenizer = sentencepiece.SentencePieceProcessor(
        model_file=f"{os.environ['TOKENIZER_DIR']}/{model_name}"
    )
    tokens = tokenizer.encode(text)
    entropy = -sum(
        count / len(tokens) * math.log2(count / len(tokens))
        for count in Counter(tokens).values()
    )
    expected = [
        (len(text) + 1) / len(tokens),
        sum(map(tokenizer.is_byte, tokens)) / len(tokens),
        entropy,
    ]
    (row,) = evaluate_quality(
        make_documents(spark, [text]), QualityRules(vocabularies=(model_name,))
    ).collect()
    assert [row[name] for name in FERTILITY_COLUMNS] == pytest.approx(
        expected
    ) and expected[1] > 0


def test_low_quality_text_is_out_of_band_for_its_language_and_script(spark):
    rng = random.Random(11)
    to_greek = str.maketrans("abcdefghiklmnopqrstuvw", "αβψδεφγηικλμνοπξρστυωχ")
    rows = [(generate_text(rng, 200), "en") for _ in range(60)] + [
        (generate_text(rng, 200).translate(to_greek), "el") for _ in range(40)
    ]
    rows += [
        (generate_text(rng, 200), None),
        (generate_text(rng, 200), "rare"),
        (generate_text(rng, 3000), "en"),
    ]
    num_clean = len(rows)
    # Synthetic, deliberately corrupted texts.
    spam = " ".join(
        word + rng.choice(["$$$", "%&%", "#*#"])
        for word in generate_text(rng, 200).split()
    )
    mojibake = " ".join(
        word + chr(rng.randrange(0xA000, 0xA400))
        for word in generate_text(rng, 200).split()
    )
    rows += [(spam, "en")] * 100 + [
        (" | ".join(generate_text(rng, 100).split()), "en"),
        (mojibake, "rare"),
    ]
    docs = spark.createDataFrame(
        [(doc_id, *row, "s") for doc_id, row in enumerate(rows)], SCHEMA
    )

    results = collect_by_id(evaluate_quality(docs))
    assert {doc_id for doc_id, row in results.items() if row.kept} == set(
        range(num_clean)
    )
    assert not any(row.base_failed for row in results.values())
    assert (results[0].script, results[60].script) == ("Latin", "Greek")
    for doc_id, metric in zip(
        (num_clean, len(rows) - 1, len(rows) - 2), FERTILITY_COLUMNS
    ):
        assert metric in results[doc_id].out_of_band
    assert collect_by_id(drop_low_quality(docs)).keys() == set(range(num_clean))


def test_bands_use_most_specific_group_with_enough_peers(spark):
    rng = random.Random(13)
    languages = {"en": 400, "de": 50, None: 5}
    rows = [
        (generate_text(rng, rng.randint(63, 126)), lang)
        for lang, count in languages.items()
        for _ in range(count)
    ]
    # Synthetic navigation menus with roughly the entropy of the shortest prose in their size bucket.
    rows += [
        (" | ".join(generate_text(rng, 2) for _ in range(42)), lang)
        for lang in languages
        for _ in range(10)
    ]
    docs = spark.createDataFrame(
        [(doc_id, *row, "s") for doc_id, row in enumerate(rows)], SCHEMA
    )
    results = evaluate_quality(docs).collect()

    def get_group_keys(row):
        log_size = math.log2(row.n_words + 1)
        lang = rows[row.doc_id][1]
        return [
            (int(log_size), lang, int(4 * log_size)),
            (int(log_size), lang),
            (int(log_size),),
        ]

    entropies = defaultdict(list)
    for row in results:
        for key in get_group_keys(row):
            entropies[key].append(round(row.token_entropy, 2))
    for row in results:
        peer_entropies = next(
            entropies[key] for key in get_group_keys(row) if len(entropies[key]) >= 30
        )
        q1, median, q3 = statistics.quantiles(peer_entropies, method="inclusive")
        below_band = row.token_entropy < min(median - 3 * (q3 - q1), 0.91 * median)
        assert ("token_entropy" in row.out_of_band) == below_band
