"""Detect personally identifiable information (PII) using regex rules and bootstrapped context patterns.

The rules match email addresses, IP addresses, card numbers and phone numbers, which serve as seeds. Each candidate
identifier is linked to its context patterns: the one or two words before it, and those after it. A pattern that mostly
matches known identifiers gains confidence and propagates it to the unknown ones, which support further patterns in
the next iteration (Riloff and Jones, 1999). A pattern is eligible only if most of its occurrences across the corpus
are adjacent to an identifier: "phone" can qualify, but "the" cannot.

All steps are DataFrame operations. Offsets are zero-based, end-exclusive and in code points. Null text is treated as
empty. Duplicate rows get the same spans, and each distinct identifier counts once per pattern.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    inline,
    lit,
    lower,
    regexp_extract_all,
    reverse,
    split,
    struct,
    try_element_at,
    when,
)

from marginlens.llm.corpus import document_key, pack_rows, unpack_rows
from marginlens.operators.frames import aggregate, with_columns, union_by_name
from marginlens.operators.lookup import Lookup, lookup
from marginlens.sources.scratch import stage_as_parquet

# Possessive quantifiers and lookbehinds keep matching time linear and stack depth constant without changing results.
RULES = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9]){15,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}

# Identifiers that follow these keywords become seeds for PII kinds that no rule can recognise.
SEED_WORDS = {
    "secret": ("apikey", "passwd", "password", "secret", "token"),
    "account": ("iban", "passport", "ssn"),
}

# Access keys with a documented prefix, used as seeds of kind 'secret'.
SEED_KEYS = "A[KS]IA[0-9A-Z]{16}|gh[opsu]_[0-9A-Za-z]{36}"

# Candidate identifiers: an access key, six or more grouped digits, or six or more characters including a digit or @.
_IDENTIFIER = (
    r"(?<![\p{L}\p{N}])(?:" + SEED_KEYS + r"|[+(]?[0-9](?:[\x20().-]{0,2}[0-9]){5,30}"
    r"|(?=[\w.%+/-]{0,127}[0-9@])[A-Za-z0-9@][\w.%+/@-]{4,126}[A-Za-z0-9])(?![\p{L}\p{N}@])"
)
_CANDIDATE = "candidate"
_CONTEXT_WORD = r"\p{L}+"
_CONTEXT_CHARS = 80


@dataclass(frozen=True)
class BootstrapSettings:
    """Thresholds for accepting a context pattern.

    The fraction of a pattern's occurrences adjacent to an identifier must reach ``min_specificity``. At least
    ``min_support`` of its distinct identifiers must be known as the same kind, and their summed confidence divided by
    its total number of distinct identifiers must reach ``min_confidence``. Its matches inherit its confidence
    multiplied by ``decay``, so confidence decreases with distance from the seeds.
    """

    iterations: int = 3
    min_support: int = 3
    min_confidence: float = 0.5
    min_specificity: float = 0.5
    decay: float = 0.9


def find_pii(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    settings: BootstrapSettings = BootstrapSettings(),
) -> DataFrame:
    """Add or replace ``spans``, an array of (start, end, kind, by_rule, confidence) sorted by offset.

    ``seeds`` optionally supplies additional known identifiers as ``value`` and ``kind``. Spans from different rules
    may overlap, but a learned span never overlaps another span.
    """
    texts = docs.select(document_key(), col("text").cast("string"))
    matches = stage_as_parquet(_matches(texts))
    rule_matches = matches.filter(col("kind") != _CANDIDATE)
    candidates = matches.filter(col("kind") == _CANDIDATE).drop("kind")

    access_keys = candidates.filter(col("value").rlike(f"^(?:{SEED_KEYS})$"))
    seed_dfs = [
        rule_matches.select("value", "kind"),
        access_keys.selectExpr("value", "'secret' AS kind"),
    ]
    for kind, keywords in SEED_WORDS.items():
        keyword_matches = candidates.filter(
            try_element_at("before", lit(-1)).isin(*keywords)
        )
        seed_dfs.append(keyword_matches.select("value", lit(kind).alias("kind")))
    if seeds is not None:
        seed_dfs.append(seeds.select("value", "kind").dropna())
    identifiers = _bootstrap(
        _build_pattern_graph(candidates, texts, settings),
        union_by_name(seed_dfs),
        settings,
    )

    learned_matches = with_columns(
        lookup(candidates, identifiers, "value", "inner", spread_by="doc, start"),
        by_rule="false",
    )
    fields = ["start", "end", "kind", "by_rule", "confidence"]
    spans = union_by_name(
        df.select("doc", *fields)
        for df in (
            with_columns(rule_matches, by_rule="true", confidence="1D"),
            learned_matches,
        )
    )
    doc_spans = aggregate(
        _drop_overlapping_learned_spans(spans),
        ["doc"],
        spans=f"sort_array(collect_list(struct({', '.join(fields)})))",
    )
    return unpack_rows(
        pack_rows(docs).join(doc_spans, "doc", "left"),
        spans=F.expr("coalesce(spans, array())"),
    )


def redact(docs: DataFrame) -> DataFrame:
    """Replace each ``find_pii`` span in ``text`` with its kind in brackets, merging overlapping spans."""
    # With starts and ends sorted independently, unredacted text lies wherever a start is at or after the previous end.
    chars_and_ends_expr = "struct(split(text, '') AS chars, sort_array(array_append(spans.end, 0)) AS ends)"
    gap_expr = (
        "array_join(slice(cut.chars, cut.ends[i] + 1, span.start - cut.ends[i]), '')"
    )
    parts_expr = f"transform(spans, (span, i) -> if(span.start < cut.ends[i], '', {gap_expr} || '[' || span.kind || ']'))"
    redacted_expr = (
        f"array_join({parts_expr}, '') || substring(text, array_max(cut.ends) + 1)"
    )
    return with_columns(
        docs,
        text=f"if(size(spans) = 0, text, transform(array({chars_and_ends_expr}), cut -> {redacted_expr})[0])",
    )


def _matches(texts: DataFrame) -> DataFrame:
    """Return valid rule matches and all candidates with offsets, ``value``, and the words ``before`` and ``after``."""
    match_structs = [
        struct(
            lit(kind).alias("kind"),
            regexp_extract_all("text", lit(pattern), 0).alias("values"),
            split("text", pattern).alias("gaps"),
        )
        for kind, pattern in {**RULES, _CANDIDATE: _IDENTIFIER}.items()
    ]
    matches_by_kind = texts.filter(col("text").rlike(f"[0-9@]|{SEED_KEYS}")).select(
        "doc", inline(array(*match_structs))
    )
    matches = matches_by_kind.selectExpr(
        "doc", "kind", "gaps", "posexplode(values) AS (number, value)"
    )
    words_before = _extract_words(F.expr(f"right(gaps[number], {_CONTEXT_CHARS})"))
    words_after = _extract_words(F.expr(f"left(gaps[number + 1], {_CONTEXT_CHARS})"))
    with_context = matches.select(
        "doc",
        "kind",
        "number",
        "value",
        F.expr("length(gaps[number]) + length(value) AS advance"),
        reverse(F.slice(reverse(words_before), 1, 2)).alias("before"),
        F.slice(words_after, 1, 2).alias("after"),
    )
    end_expr = "int(sum(advance) OVER (PARTITION BY doc, kind ORDER BY number))"
    with_offsets = with_columns(
        with_columns(with_context.distinct(), end=end_expr), start="end - length(value)"
    )
    return with_offsets.filter(_is_valid_match()).drop("number", "advance")


def _extract_words(text: Column) -> Column:
    return regexp_extract_all(lower(text), lit(_CONTEXT_WORD), 0)


def _is_valid_match() -> Column:
    """Return a predicate that validates IP octets (0-255), card length and Luhn checksum, and phone number length."""
    digits_expr = "regexp_replace(value, '[^0-9]', '')"
    digit_expr = f"int(substring({digits_expr}, -place, 1))"
    weighted_expr = f"if(place % 2 = 1, {digit_expr}, 2 * {digit_expr} - if({digit_expr} > 4, 9, 0))"
    luhn_expr = f"aggregate(sequence(1, length({digits_expr})), 0, (total, place) -> total + {weighted_expr}) % 10 = 0"
    return F.expr(f"""CASE kind
        WHEN 'ip' THEN forall(split(value, '[.]'), part -> part RLIKE '^0*+(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9]?)$')
        WHEN 'card' THEN if(length({digits_expr}) BETWEEN 16 AND 19, {luhn_expr}, false)
        WHEN 'phone' THEN length({digits_expr}) BETWEEN 8 AND 15
        ELSE true END""")


def _build_pattern_graph(
    candidates: DataFrame, texts: DataFrame, settings: BootstrapSettings
) -> DataFrame:
    """Build and stage edges from each eligible ``pattern`` to the ``value`` of each of its ``n_values`` identifiers."""
    exprs_by_side = {
        "before": ("slice(before, -1, 1)", "before"),
        "after": ("slice(after, 1, 1)", "after"),
    }
    context_exprs = [
        f"if(size({expr}) = {n}, struct('{side}' AS side, xxhash64(array_join({expr}, ' ')) AS phrase), NULL)"
        for side, exprs in exprs_by_side.items()
        for n, expr in enumerate(exprs, 1)
    ]
    occurrences = candidates.selectExpr(
        "value", f"explode(array_compact(array({', '.join(context_exprs)}))) AS pattern"
    )
    edges = stage_as_parquet(
        aggregate(occurrences, ["pattern", "value"], uses="count(*)")
    )
    patterns = aggregate(edges, ["pattern"], n_values="count(*)", uses="sum(uses)")
    frequent_patterns = stage_as_parquet(
        with_columns(
            patterns.filter(f"n_values >= {settings.min_support}"),
            phrase="pattern.phrase",
        )
    )
    pattern_counts = frequent_patterns.join(
        _count_phrases(texts, frequent_patterns.select("phrase")), "phrase"
    )
    eligible_patterns = stage_as_parquet(
        pattern_counts.filter(
            f"uses >= {settings.min_specificity} * occurrences"
        ).select("pattern", "n_values")
    )
    return stage_as_parquet(
        lookup(
            edges.drop("uses"), eligible_patterns, "pattern", "inner", spread_by="value"
        )
    )


def _count_phrases(texts: DataFrame, phrases: DataFrame) -> DataFrame:
    """Count the corpus-wide ``occurrences`` of each hashed unigram or bigram ``phrase``."""
    words = texts.select(_extract_words(col("text")).alias("words"))
    words = words.selectExpr("words", "posexplode_outer(words) AS (i, word)")
    bigram_expr = "xxhash64(word || ' ' || get(words, i + 1))"
    ngrams = words.selectExpr(
        f"explode(array(xxhash64(word), {bigram_expr})) AS phrase"
    )
    # Filter before aggregating if the phrases can be broadcast. Otherwise the caller joins them to the counts.
    phrase_lookup = Lookup.measure(phrases, phrases, "phrase", "phrase")
    ngrams = (
        phrase_lookup.join(ngrams, phrases, "left_semi")
        if phrase_lookup.broadcasts
        else ngrams
    )
    return aggregate(ngrams, ["phrase"], occurrences="count(*)")


def _bootstrap(
    graph: DataFrame, seeds: DataFrame, settings: BootstrapSettings
) -> DataFrame:
    """Return ``value``, ``kind`` and ``confidence`` for the seeds and all identifiers inferred from the graph."""

    def keep_most_confident(predictions: DataFrame) -> DataFrame:
        return stage_as_parquet(
            aggregate(
                predictions, ["value"], best="max(struct(confidence, kind))"
            ).select("value", "best.*")
        )

    identifiers = keep_most_confident(with_columns(seeds, confidence="1D"))
    for _ in range(settings.iterations):
        labelled_edges = lookup(
            graph, identifiers, "value", "inner", spread_by="pattern"
        )
        confidence_expr = "round(sum(confidence) / max(n_values), 9)"
        scores = aggregate(
            labelled_edges,
            ["pattern", "kind"],
            support="count(*)",
            confidence=confidence_expr,
        )
        accepted_patterns = stage_as_parquet(
            scores.filter(
                f"support >= {settings.min_support} AND confidence >= {settings.min_confidence}"
            )
        )
        if accepted_patterns.isEmpty():
            break
        matches = lookup(
            graph, accepted_patterns, "pattern", "inner", spread_by="value"
        )
        predictions = matches.selectExpr(
            "value", f"confidence * {float(settings.decay)}D AS confidence", "kind"
        )
        identifiers = keep_most_confident(identifiers.unionByName(predictions))
    return identifiers


def _drop_overlapping_learned_spans(spans: DataFrame) -> DataFrame:
    """Drop learned spans that overlap a rule-based span."""
    doc_window = Window.partitionBy("doc")
    prev_rule_end = F.max(when(col("by_rule"), col("end"))).over(
        doc_window.orderBy("start")
    )
    next_rule_start = F.min(when(col("by_rule"), col("start"))).over(
        doc_window.orderBy(desc("start"))
    )
    overlaps = (prev_rule_end > col("start")) | (next_rule_start < col("end"))
    return (
        spans.withColumn("overlaps", overlaps)
        .filter("by_rule OR overlaps IS NOT TRUE")
        .drop("overlaps")
    )
