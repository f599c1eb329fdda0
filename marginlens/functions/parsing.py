"""Parse raw export strings into typed values. Invalid values become null instead of failing the job."""

from marginlens.functions.sql import literal, string_literals

# Missing-value markers written by spreadsheets, databases and DataFrame libraries.
MISSING_TOKENS = (
    "",
    "N/A",
    "n/a",
    "NA",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Accepted string representations of booleans.
TRUE_TOKENS = ("True", "true", "TRUE", "1")
FALSE_TOKENS = ("False", "false", "FALSE", "0")

# A cast alone is too lenient: it reads '2d' and 'inf' as numbers, and '2026-09' as a date.
_NUMBER = r"\A\s*+[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+\s*+\z"
_DATE = r"\A(?!0000)\d{4}-\d\d?-\d\d?\z"


def is_missing(text: str) -> str:
    """Check whether the text is null, empty or a missing-value token."""
    return f"({text} IS NULL OR {text} IN ({string_literals(MISSING_TOKENS)}))"


def parse_text(text: str) -> str:
    """Return the text unchanged, or null if it is missing."""
    return f"if({is_missing(text)}, NULL, {text})"


def parse_number(text: str) -> str:
    """Parse a finite double from ASCII digits with optional sign, decimal point, exponent and surrounding whitespace."""
    number = f"try_cast({text} AS DOUBLE)"
    return f"if(abs({number}) < double('inf') AND {text} RLIKE {literal(_NUMBER)}, {number}, NULL)"


def parse_date(text: str) -> str:
    """Parse a valid calendar date in year-month-day format only; zero padding is optional."""
    return f"if({text} RLIKE {literal(_DATE)}, try_cast({text} AS DATE), NULL)"


def parse_flag(text: str) -> str:
    """Parse a boolean, returning null for unrecognized tokens."""
    return (
        f"CASE WHEN {text} IN ({string_literals(TRUE_TOKENS)}) THEN true "
        f"WHEN {text} IN ({string_literals(FALSE_TOKENS)}) THEN false END"
    )
