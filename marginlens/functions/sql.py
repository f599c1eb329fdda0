"""Shared helpers for building SQL expressions."""

from collections.abc import Iterable, Sequence


def identifier(name: str) -> str:
    """Quote and escape a column name for use in SQL."""
    return "`" + name.replace("`", "``") + "`"


def literal(text: str) -> str:
    """Quote and escape ``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def string_literals(values: Iterable[str]) -> str:
    """Build comma-separated string literals for ``IN (...)`` and ``array(...)``."""
    return ", ".join(map(literal, values))


def over(partition_cols: Sequence[str] = (), order: str = "", frame: str = "") -> str:
    """Build the ``OVER`` clause of a window function."""
    partition_by = f"PARTITION BY {', '.join(partition_cols)}" if partition_cols else ""
    order_by = f"ORDER BY {order}" if order else ""
    return f"OVER ({partition_by} {order_by} {frame})"


def ratio(numerator: str, denominator: str) -> str:
    """Return ``numerator / denominator`` as a double; null if ``denominator`` is 0.

    A single division of two integers is correctly rounded, so comparisons with a threshold such as
    0.15 are correct even at the boundary.
    """
    return f"(double({numerator}) / nullif(double({denominator}), 0D))"


def percent(numerator: str, denominator: str) -> str:
    """Return ``numerator`` as a percentage of ``denominator``; null if ``denominator`` is 0."""
    return ratio(f"100D * ({numerator})", denominator)


def round_off_float_noise(percentage_points: str) -> str:
    """Remove floating-point noise from a percentage-point difference before checking thresholds or ties."""
    return f"round({percentage_points}, 11)"


def max_by_weight(value: str, weight: str) -> str:
    """Aggregate to the non-null ``value`` with the largest ``weight``, breaking ties by smallest value."""
    return f"min(if({value} IS NULL, NULL, named_struct('lack', -({weight}), 'value', {value}))).value"
