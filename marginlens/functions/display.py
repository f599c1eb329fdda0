"""Number formatting for reports, cards and chart axes. Values are rounded half away from zero."""

from collections.abc import Callable, Mapping

# Displayed in place of a null value.
NULL_PLACEHOLDER = "—"

# Money formats, largest first: (minimum amount, factor, decimals, suffix).
_REPORT_SCALES = (
    (1_000_000, "0.000001", 2, "M"),
    (10_000, "0.001", 0, "K"),
    (1_000, "0.001", 1, "K"),
)
_AXIS_SCALES = ((1_000_000, "0.000001", 1, "M"), (1_000, "0.001", 0, "K"))


def _abs_decimal(value: str) -> str:
    """Cast the absolute value to a decimal to remove floating-point noise before rounding."""
    return f"cast(abs({value}) AS DECIMAL(30, 10))"


def _sign(value: str, minus: str = "-", plus: str = "") -> str:
    return f"if({value} < 0, '{minus}', '{plus}')"


def _format_unsigned_money(
    amount: str, scales: tuple[tuple[int, str, int, str], ...]
) -> str:
    abs_amount = _abs_decimal(amount)
    branches = " ".join(
        f"WHEN {abs_amount} >= {min_amount} THEN string(round({abs_amount} * {factor}, {decimals})) || '{suffix}'"
        for min_amount, factor, decimals, suffix in scales
    )
    return f"'$' || CASE {branches} ELSE {count_text(f'round({abs_amount})')} END"


def dash_if_null(text: str) -> str:
    """Replace null text with a dash."""
    return f"coalesce({text}, '{NULL_PLACEHOLDER}')"


def count_text(count: str) -> str:
    """Format a count as '12,345'."""
    return f"format_number({count}, 0)"


def decimal_text(value: str, decimals: int = 1) -> str:
    """Format a number as '-12.3', preserving nulls."""
    return f"({_sign(value)} || string(round({_abs_decimal(value)}, {decimals})))"


def percent_text(value: str, decimals: int = 1) -> str:
    """Format a value that is already a percentage as '12.3%'."""
    return dash_if_null(f"{decimal_text(value, decimals)} || '%'")


def money_text(amount: str) -> str:
    """Format an amount as '$1.50M', '$45K', '-$1.5K' or '$999'."""
    return dash_if_null(
        f"{_sign(amount)} || {_format_unsigned_money(amount, _REPORT_SCALES)}"
    )


def full_money_text(amount: str) -> str:
    """Format an amount as '$1,234.50'."""
    return dash_if_null(
        f"{_sign(amount)} || '$' || format_number(round({_abs_decimal(amount)}, 2), 2)"
    )


def axis_money_text(amount: str) -> str:
    """Format an amount compactly for chart axes: '$1.5M', '$2K' or '$999'."""
    return dash_if_null(
        f"{_sign(amount)} || {_format_unsigned_money(amount, _AXIS_SCALES)}"
    )


def money_change_text(change: str) -> str:
    """Format a monetary change as '+$1.5K' or '−$1.5K', preserving nulls."""
    return f"({_sign(change, '−', '+')} || {_format_unsigned_money(change, _REPORT_SCALES)})"


def points_change_text(change: str) -> str:
    """Format a percentage-point change as '+1.5pp' or '-1.5pp', preserving nulls."""
    return f"({_sign(change, '', '+')} || {decimal_text(change)} || 'pp')"


def count_change_text(change: str) -> str:
    """Format a change in count as '+1,200' or '-1,200', preserving nulls."""
    return f"({_sign(change, '-', '+')} || {count_text(f'abs({change})')})"


def format_value(value: str, style: str) -> str:
    """Format a value in the style named by the SQL expression ``style``; null for an unknown style."""
    formatters = {
        "usd": money_text,
        "cents": full_money_text,
        "pct": percent_text,
        "count": count_text,
        "number": decimal_text,
    }
    return _format_by_style(value, style, formatters)


def format_change(change: str, style: str) -> str:
    """Format a signed change in a 'usd', 'pct' or 'count' value."""
    return _format_by_style(
        change,
        style,
        {
            "usd": money_change_text,
            "pct": points_change_text,
            "count": count_change_text,
        },
    )


def _format_by_style(
    value: str, style: str, formatters: Mapping[str, Callable[[str], str]]
) -> str:
    branches = " ".join(
        f"WHEN '{name}' THEN {formatter(value)}"
        for name, formatter in formatters.items()
    )
    return f"CASE {style} {branches} END"
