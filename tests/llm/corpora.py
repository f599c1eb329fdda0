"""Small test corpora. All texts are synthetic."""

import random

SCHEMA = "doc_id long, text string, lang string, source string"

# Column names that the operators use internally or add to their output.
CONFLICTING_COLUMNS = (
    "doc",
    "row",
    "size",
    "score",
    "spans",
    "kept",
    "removed",
    "position",
    "shard",
    "copy",
    "_salt",
    "a.b",
)

_SYLLABLES = (
    "an ble con der en for ing ion ka lo ment ner or pre qua re sto ter un ver".split()
)
_STOP_WORDS = "the of and to a in is that it was".split()


def generate_text(rng: random.Random, num_words: int) -> str:
    """Generate sentences of random pseudo-words mixed with stop words."""

    def random_word() -> str:
        return (
            rng.choice(_STOP_WORDS)
            if rng.random() < 0.3
            else "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4)))
        )

    return " ".join(
        random_word() + rng.choices(["", ",", "."], [12, 1, 1])[0]
        for _ in range(num_words)
    )


def make_documents(spark, texts, num_partitions=3):
    """Build a documents DataFrame with sequential IDs from 0, one language and three sources."""
    rows = [(doc_id, text, "en", f"s{doc_id % 3}") for doc_id, text in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(num_partitions)


def make_edge_case_rows():
    """Return rows covering nulls in every column, empty, blank and very long texts, and duplicate IDs and rows."""
    rng = random.Random(1)
    duplicate_row = (6, generate_text(rng, 120), "en", "a")
    return [
        (1, None, "en", "a"),
        (2, "", None, None),
        (3, " \t\n ", "en", "b"),
        (None, generate_text(rng, 90), "en", "b"),
        (None, generate_text(rng, 80), None, "a"),
        (5, generate_text(rng, 60_000), "en", None),
        duplicate_row,
        duplicate_row,
        (6, "雪が降る 😀 " + generate_text(rng, 70), "ja", "b"),
        (None, None, None, None),
    ]


def make_edge_case_documents(spark):
    """Build a DataFrame from ``make_edge_case_rows`` with an extra column for each of ``CONFLICTING_COLUMNS``."""
    extra_schema = ", ".join(f"`{name}` string" for name in CONFLICTING_COLUMNS)
    return spark.createDataFrame(
        [(*row, *CONFLICTING_COLUMNS) for row in make_edge_case_rows()],
        f"{SCHEMA}, {extra_schema}",
    )


def collect_by_id(df):
    """Collect a DataFrame into a dict keyed by ``doc_id``, which must be unique."""
    rows = df.collect()
    rows_by_id = {row.doc_id: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id
