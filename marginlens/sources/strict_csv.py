"""Strict CSV reader that accounts for every line and reads large files in parallel splits.

Files are scanned once, as physical lines. Whether a line ends inside a quoted field depends only on its content and on
whether it started inside one. The end states for both cases are propagated across lines within each split, then across
splits within each file, on a DataFrame without the line text. Only the lines of multiline records are then reassembled.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit, posexplode, split

from marginlens.errors import SchemaError
from marginlens.functions.csv_text import ends_in_quotes, split_fields, unquote
from marginlens.functions.parsing import parse_date
from marginlens.functions.sql import identifier, over
from marginlens.operators.frames import aggregate, with_columns
from marginlens.operators.lookup import lookup, sparse_lookup
from marginlens.operators.running import with_running_aggregates
from marginlens.schema import ORDER_COLUMNS
from marginlens.sources.scratch import (
    HIGH_COMPRESSION_CODEC,
    checkpointed,
    stage_as_parquet,
)

# Expressions that strip the trailing carriage return from a line or record's ``value`` and parse it into fields.
_LINE_TEXT_SQL = r"if(endswith(value, '\r'), left(value, length(value) - 1), value)"
_FIELDS_SQL = f"transform({split_fields(_LINE_TEXT_SQL)}, field -> {unquote('field')})"


def read_strict_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files that share a header into string columns, adding ``line_no`` unless the header includes it.

    Blank lines are skipped, and empty or missing trailing fields become null. Raises ``SchemaError`` with the file and
    line number for an unclosed quote, a record with more fields than the header, a quoted field that contains other
    order records, or a header that differs from the first file's.
    """
    lines = _stage_lines(spark, path)
    header_line_nos = checkpointed(
        aggregate(lines.filter("width > 0"), ["_file"], line_no="min(line_no)").drop(
            "_file"
        )
    )
    header = _parse_header(lines, header_line_nos, path)
    records = (
        _merge_multiline_records(lines, header)
        if not lines.filter("opens").isEmpty()
        else lines
    )
    _raise_if_malformed(
        lines,
        records.filter(f"width > {len(header)}"),
        f"has more than the header's {len(header)} fields",
    )

    data_df = lookup(
        records.filter("width > 0"),
        header_line_nos,
        "line_no",
        "left_anti",
        spread_by="line_no",
    )
    select_exprs = [
        f"nullif(get(fields, {index}), '') AS {identifier(name)}"
        for index, name in enumerate(header)
    ]
    return with_columns(data_df, fields=_FIELDS_SQL).selectExpr(
        *select_exprs, *({"line_no"} - set(header))
    )


def with_line_numbers(df: DataFrame) -> DataFrame:
    """Add ``_file``, ``_split`` and a non-consecutive ``line_no`` ordered by file name and position, without a sort.

    Each file gets its own range of numbers. Within it, a row's number is its split's byte offset plus its index in the
    partition; every row takes at least one byte, so splits never overlap. The gaps depend on how Spark packs files
    into partitions, so stage the result to keep the numbering stable.
    """
    input_files = sorted(df.inputFiles())
    file_numbers = df.sparkSession.range(1).select(
        posexplode(split(lit("\n".join(input_files)), "\n"))
    )
    row_index_expr = (
        "monotonically_increasing_id() - shiftleft(bigint(spark_partition_id()), 33)"
    )
    indexed_df = with_columns(
        df,
        _file="input_file_name()",
        _split="input_file_block_start()",
        _count=row_index_expr,
    )
    indexed_df = lookup(
        indexed_df, file_numbers.toDF("_number", "_file"), "_file", spread_by="_count"
    )
    offset_expr = f"coalesce(_number, raise_error('unlisted export file: ' || _file)) * {2**62 // max(len(input_files), 1)}L"
    return with_columns(
        indexed_df, line_no=f"{offset_expr} + _split + _count + 1"
    ).drop("_number", "_count")


def _stage_lines(spark: SparkSession, path: str) -> DataFrame:
    """Stage every line with its field count (``width``, 0 if blank) and whether it ends inside quotes.

    ``opens`` is the end state if the line starts outside quotes, and ``stays`` if it starts inside them.
    """
    annotated_lines = with_columns(
        with_line_numbers(spark.read.text(path, lineSep="\n")),
        width=f"if(trim({_LINE_TEXT_SQL}) = '', 0, size({split_fields('value')}))",
        opens=ends_in_quotes("value", False),
        stays=ends_in_quotes("value", True),
    )
    return stage_as_parquet(annotated_lines, HIGH_COMPRESSION_CODEC)


def _parse_header(lines: DataFrame, header_line_nos: DataFrame, path: str) -> list[str]:
    """Validate the header and return its column names, suffixing empty or duplicate names with their position."""
    headers = with_columns(
        lookup(lines, header_line_nos, "line_no", "left_semi", spread_by="line_no"),
        names=_FIELDS_SQL,
    )
    distinct_headers = aggregate(headers, ["names"], line_no="min(line_no)").orderBy(
        "line_no"
    )
    header_rows = distinct_headers.take(2)
    if not header_rows:
        raise SchemaError(f"the order export at {path} has no rows")
    if len(header_rows) > 1:
        _raise_if_malformed(
            lines, distinct_headers.offset(1), "is not the header of the first file"
        )
    if missing := [name for name in ORDER_COLUMNS if name not in header_rows[0].names]:
        raise SchemaError(
            f"the order export lacks required columns: {', '.join(missing)}"
        )
    header = []
    for position, name in enumerate(header_rows[0].names, 1):
        header.append(
            name
            if name and name.lower() not in map(str.lower, header)
            else f"{name}_{position}"
        )
    return header


def _merge_multiline_records(lines: DataFrame, header: Sequence[str]) -> DataFrame:
    """Return one row per record, concatenating each multiline record under its first ``line_no``."""
    record_parts = with_running_aggregates(
        _find_partial_lines(lines),
        ["line_no"],
        function="max",
        record="if(inside, NULL, line_no)",
    )
    tagged_lines = sparse_lookup(lines, checkpointed(record_parts), "line_no")
    multiline_df = stage_as_parquet(tagged_lines.filter("record IS NOT NULL"))

    # Two stray quotes can pair up, causing the order records between them to be parsed as a single field.
    date_expr = f"get(split(value, ','), {header.index('order_date')})"
    is_order_expr = f"size(split(value, ',')) >= {len(header)} AND {parse_date(date_expr)} IS NOT NULL"
    record_stats = aggregate(
        multiline_df,
        ["record"],
        closes="any(inside AND NOT stays)",
        orders=f"count_if({is_order_expr})",
    )
    malformed_df = checkpointed(
        record_stats.filter("NOT closes OR orders > 1").withColumnRenamed(
            "record", "line_no"
        )
    )
    _raise_if_malformed(
        lines, malformed_df.filter("NOT closes"), "opens a quote that never closes"
    )
    _raise_if_malformed(lines, malformed_df, "opens a quote that swallows other orders")

    sorted_lines_expr = "sort_array(collect_list(struct(line_no, value))).value"
    merged_df = aggregate(
        multiline_df, ["record"], value=rf"array_join({sorted_lines_expr}, '\n')"
    )
    merged_df = merged_df.selectExpr(
        "record AS line_no", "value", f"size({split_fields('value')}) AS width"
    )
    return (
        tagged_lines.filter("record IS NULL")
        .select(*merged_df.columns)
        .union(merged_df)
    )


def _find_partial_lines(lines: DataFrame) -> DataFrame:
    """Return the ``line_no`` of each line in a multiline record, and whether it starts ``inside`` quotes."""
    split_keys = ["_file", "_split"]
    line_states = _with_quote_states(
        lines.drop("value", "width"), split_keys, "line_no"
    )
    end_state = "max_by(if({}, stays, opens), line_no)"
    splits = aggregate(
        line_states,
        split_keys,
        opens=end_state.format("if_outside"),
        stays=end_state.format("if_inside"),
    )
    split_states = _with_quote_states(splits, ["_file"], "_split")
    joined_df = line_states.join(
        split_states.selectExpr(*split_keys, "if_outside AS split_begins_inside"),
        split_keys,
    )
    resolved_df = with_columns(
        joined_df, inside="if(split_begins_inside, if_inside, if_outside)"
    )
    return checkpointed(
        resolved_df.filter("inside OR opens").select("line_no", "inside")
    )


def _with_quote_states(
    transitions: DataFrame, partition_by: Sequence[str], order_by: str
) -> DataFrame:
    """Add flags for whether each row starts inside quotes, one per initial state of its window partition.

    ``if_outside`` assumes the partition starts outside quotes, and ``if_inside`` that it starts inside them.

    Each row preserves the state, toggles it, or resets it to a fixed value. A row's start state is therefore the last
    reset value (or the partition's initial state), inverted once for each toggle since.
    """
    preceding_window = over(
        partition_by, order_by, "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    toggles_df = with_columns(
        transitions, flips=f"count_if(opens AND NOT stays) {preceding_window}"
    )
    resets_df = with_columns(
        toggles_df,
        last_set=f"last(if(opens = stays, int(opens) + flips, NULL), true) {preceding_window}",
    )
    start_state = "(coalesce(last_set, {}) + flips) % 2 = 1"
    return with_columns(
        resets_df, if_outside=start_state.format(0), if_inside=start_state.format(1)
    )


def _raise_if_malformed(lines: DataFrame, malformed_df: DataFrame, reason: str) -> None:
    """Raise ``SchemaError`` for the first line in ``malformed_df``, if any, with its file and 1-based line number."""
    line_no = malformed_df.selectExpr("min(line_no)").first()[0]
    if line_no is not None:
        line_counts = lines.filter(col("line_no") <= line_no).groupBy("_file").count()
        file_path, file_line_no = line_counts.orderBy(desc("_file")).first()
        raise SchemaError(
            f"the order export is broken: line {file_line_no} of {file_path} {reason}"
        )
