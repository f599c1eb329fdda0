"""SQL expressions for parsing and quoting CSV text.

Spark's CSV readers silently repair malformed quoting and truncate long records, but malformed exports must be rejected.
A field that starts with a quote may contain commas, line breaks and doubled quotes; other quotes are literal text.
"""

from marginlens.functions.sql import literal

# All quantifiers are possessive to avoid backtracking and stack overflows on long fields.
_QUOTED = r'"(?:[^"]++|"")*+"'
_FIELD = rf'(?:{_QUOTED}|(?!"))[^,\n]*+'
_RECORD = rf"\G(?!\z){_FIELD}(?:,{_FIELD})*+(?:\n|\z)"
_COMPLETE_LINE = rf"\A{_FIELD}(?:,{_FIELD})*+\z"
_FIELD_AFTER_COMMA = rf"\G,({_FIELD})"


def strip_byte_order_mark(text: str) -> str:
    """Remove the byte order mark (BOM) that some programs write before the header."""
    return f"if(startswith({text}, '\\uFEFF'), substring({text}, 2), {text})"


def split_lines(text: str) -> str:
    """The logical lines with their line ends. They stop short of a quote that never closes."""
    return f"regexp_extract_all({text}, {literal(_RECORD)}, 0)"


def split_records(lines: str) -> str:
    """Split each non-blank line into an array of fields, preserving quotes."""
    terminator_length = r"CASE WHEN endswith(line, '\r\n') THEN 2 WHEN endswith(line, '\n') THEN 1 ELSE 0 END"
    records = (
        f"transform({lines}, line -> left(line, length(line) - {terminator_length}))"
    )
    return f"transform(filter({records}, record -> trim(record) != ''), record -> {split_fields('record')})"


def split_fields(record: str) -> str:
    """Split a record into fields, preserving quotes. The record must not include its line terminator."""
    return f"""if(contains({record}, '"'),
        regexp_extract_all(',' || {record}, {literal(_FIELD_AFTER_COMMA)}, 1), split({record}, ','))"""


def ends_in_quotes(line: str, begins_in_quotes: bool) -> str:
    """Check whether a physical line ends inside a quoted field, given whether it begins in one."""
    text = f"""'"' || {line}""" if begins_in_quotes else line
    return f"""if(contains({line}, '"'), {text} NOT RLIKE {literal(_COMPLETE_LINE)}, {begins_in_quotes})"""


def unquote(field: str) -> str:
    """Strip enclosing quotes and unescape doubled quotes, keeping any text after the closing quote."""
    quoted_length = f"length(regexp_extract({field}, {literal(_QUOTED)}, 0))"
    unescaped = f"""replace(substring({field}, 2, {quoted_length} - 2), '""', '"')"""
    return f"""if(startswith({field}, '"'), {unescaped} || substring({field}, {quoted_length} + 1), {field})"""


def quote(field: str) -> str:
    """Quote and escape a value only if it contains a comma, a quote or a line break."""
    needs_quoting = " OR ".join(
        f"contains({field}, {literal(character)})" for character in ',"\r\n'
    )
    return (
        f"""if({needs_quoting}, '"' || replace({field}, '"', '""') || '"', {field})"""
    )
