"""Date expressions for months, half-years and seasons. A month is represented by the date of its first day."""

# The holiday season, as month numbers.
PEAK_MONTHS = (11, 12)


def month_start(date_expr: str) -> str:
    """Return the first day of the month."""
    return f"trunc({date_expr}, 'month')"


def year_month(date_expr: str) -> str:
    """Format the month as '2024-01'."""
    return f"date_format({date_expr}, 'yyyy-MM')"


def month_label(date_expr: str) -> str:
    """Format the month as 'Jan 24'."""
    return f"date_format({date_expr}, 'MMM yy')"


def count_months_inclusive(start_date: str, end_date: str) -> str:
    """Return an array of the months between two dates, inclusive; null if the end month precedes the start month."""
    start_month = month_start(start_date)
    end_month = month_start(end_date)
    offsets = f"sequence(0, int(months_between({end_month}, {start_month})))"
    return f"if({start_month} <= {end_month}, transform({offsets}, step -> add_months({start_month}, step)), NULL)"


def is_first_half_year(date_expr: str) -> str:
    """Check whether the date falls in January through June of any year."""
    return f"(month({date_expr}) <= 6)"


def is_peak_season(date_expr: str) -> str:
    """Check whether the date falls in the holiday months of any year."""
    return f"(month({date_expr}) IN {PEAK_MONTHS})"
