"""Tests for PII rules against Python regexes and bootstrapping on injected phrases. All identifiers are synthetic."""

import random
import re

from marginlens.llm.pii import BootstrapSettings, find_pii, redact
from tests.llm.corpora import collect_by_id, make_documents, generate_text

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_valid(kind, value):
    digits = [int(digit) for digit in re.findall("[0-9]", value)]
    passes_luhn = (
        sum(
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )
    if kind == "ip":
        return max(map(int, value.split("."))) <= 255
    return {
        "email": True,
        "card": 16 <= len(digits) <= 19 and passes_luhn,
        "phone": 8 <= len(digits) <= 15,
    }[kind]


def match_in_python(text):
    matches = (
        (kind, match)
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
    )
    return sorted(
        (match.start(), match.end(), kind)
        for kind, match in matches
        if is_valid(kind, match[0])
    )


def get_model_spans(row):
    return [
        (span.kind, row.text[span.start : span.end])
        for span in row.spans
        if not span.by_rule
    ]


def test_rules_match_reference_patterns(spark):
    rng = random.Random(13)
    fragments = [
        "a",
        "_",
        "@",
        ".",
        "-",
        " ",
        "+",
        "(",
        "😀",
        "\n",
        "1",
        "25",
        "256",
        "000",
        "x@y.z",
        "1.2.3.4",
        "10.0",
    ]
    fragments += ["4111111111111111", "4111 1111-1111 1111", "+1 (555) 010-9999", "+4"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(1500)]
    texts += [
        None,
        "",
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
        "999.1.2.3.4",
        "0000255.0.00.1",
        "1.2.3.260",
        "1 " * 50_000,
    ]
    results = collect_by_id(find_pii(make_documents(spark, texts)))
    for doc_id, text in enumerate(texts):
        assert [
            span[:3] for span in results[doc_id].spans if span.by_rule
        ] == match_in_python(text), text
    assert {
        span.kind for row in results.values() for span in row.spans
    } == REFERENCE_PATTERNS.keys()


def test_long_inputs_avoid_stack_overflow_and_quadratic_time(spark):
    texts = [
        "a" * 400_000 + " x@y.z",
        "7" * 400_000,
        "x@y" + ".z" * 100_000,
        "write to x@y.z or " * 30_000,
    ]
    results = collect_by_id(find_pii(make_documents(spark, texts)))
    assert len(results[3].spans) == 30_000
    offsets = [[span[:2] for span in results[doc_id].spans] for doc_id in range(3)]
    assert offsets == [[(400_001, 400_006)], [], [(0, 200_003)]]


def test_bootstrapping_finds_identifiers_missed_by_rules(spark, as_if_large):
    rng = random.Random(14)
    lines = [f"ring me on +44 20 7946 000{i}" for i in range(6)]
    lines += [
        f"{context} 020 7946 011{i}"
        for context in ("ring me on", "Mobile:")
        for i in range(3)
    ]
    lines += [
        "mobile 07700-900123",
        "ring me on Monday",
        "order 5550001 left",
        'password = "hunter2hunter2"',
    ]
    # A common word must not be learned as a pattern, however often it precedes a phone number.
    lines += [*(f"the +44 20 7946 022{i}" for i in range(6)), "the 2024-01-05"]
    docs = make_documents(
        spark,
        [f"{generate_text(rng, 40)} {line} {generate_text(rng, 40)}" for line in lines],
    )

    results = collect_by_id(find_pii(docs))
    assert {
        doc_id: get_model_spans(row)
        for doc_id, row in results.items()
        if get_model_spans(row)
    } == {
        **{6 + i: [("phone", f"020 7946 011{i % 3}")] for i in range(6)},
        12: [("phone", "07700-900123")],
        15: [("secret", "hunter2hunter2")],
    }
    assert 1 > results[6].spans[0].confidence > results[12].spans[0].confidence
    assert not get_model_spans(
        collect_by_id(find_pii(docs, settings=BootstrapSettings(iterations=1)))[12]
    )


def test_custom_seeds_bootstrap_new_pii_kind(spark):
    docs = make_documents(spark, [f"patient number P-10{i}" for i in range(10, 15)])
    seed_rows = [(f"P-10{i}", "patient") for i in (10, 11, 12)]
    seeds = spark.createDataFrame(seed_rows, "value string, kind string")
    assert get_model_spans(collect_by_id(find_pii(docs, seeds))[4]) == [
        ("patient", "P-1014")
    ]


def test_known_key_prefixes_bootstrap_detection_of_unprefixed_keys(spark):
    keys = [*(f"AKIA{letter * 16}" for letter in "XYZ"), "made-up-key-4"]
    results = collect_by_id(
        find_pii(make_documents(spark, [f"signed in with {key}." for key in keys]))
    )
    assert [get_model_spans(results[doc_id]) for doc_id in range(4)] == [
        [("secret", key)] for key in keys
    ]


def test_redaction_merges_overlapping_spans_without_python_udfs(spark):
    docs = make_documents(
        spark, ["😀 a@b.cd, 1.2.3.4!", "to me@1.2.3.4.org now", "clean", None]
    )
    redacted_df = redact(find_pii(docs))
    expected = {0: "😀 [email], [ip]!", 1: "to [email] now", 2: "clean", 3: None}
    assert {
        doc_id: row.text for doc_id, row in collect_by_id(redacted_df).items()
    } == expected
    assert not re.search(
        "EvalPython|InArrow|InPandas",
        redacted_df._jdf.queryExecution().executedPlan().toString(),
    )
