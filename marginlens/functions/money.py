"""Exact monetary arithmetic. Amounts are stored as BIGINT cents and converted to dollars only for output.

Integer sums are exact, so totals depend neither on row order nor on partitioning, and integer
arithmetic is several times faster in Spark than wide decimals.
"""

from marginlens.functions.sql import ratio

# Exclusive upper bound on an order's dollar value, leaving headroom for BIGINT sums of cents.
AMOUNT_LIMIT = 10**15


def to_scaled_bigint(value: str, decimals: int, limit: int) -> str:
    """Return ``value * 10^decimals`` as a BIGINT; null if that is not an integer or ``abs(value) >= limit``."""
    number = f"double({value})"
    scaled = f"rint(double({value}) * 1e{decimals}D)"
    return f"if({scaled} / 1e{decimals}D = {number} AND abs({number}) < {limit}D, bigint({scaled}), NULL)"


def line_cents(quantity: str, picodollars: str) -> str:
    """Multiply ``quantity`` by a unit amount in 10^-12 dollars and round to cents, half away from zero.

    Whole cents and the remainder are multiplied separately, so 900 million units do not overflow.
    """
    picos_per_cent = 10**10
    half_cents = (
        f"({quantity} * (({picodollars}) % {picos_per_cent}) div {picos_per_cent // 2})"
    )
    return f"({quantity} * (({picodollars}) div {picos_per_cent}) + {half_cents} - {half_cents} div 2)"


def to_wide_amount(value: str) -> str:
    """Convert dollars, to 18 decimal places, to a DECIMAL(38, 6) in units of 10^-14 dollars.

    Spark keeps six decimals when a product exceeds the maximum precision. In this unit, that is 20 decimals of a dollar.
    """
    return f"(try_cast({value} AS DECIMAL(35, 18)) * {10**14}BD)"


def wide_line_cents(quantity: str, amount: str) -> str:
    """Compute ``line_cents`` from a ``to_wide_amount`` value. Slower, but supports any result that fits a BIGINT."""
    return (
        f"try_cast(round(try_multiply({amount}, {quantity}), -12) * 1e-12BD AS BIGINT)"
    )


def wide_ratio(numerator: str, denominator: str) -> str:
    """Divide two ``to_wide_amount`` values to four decimal places, half away from zero; null if ``denominator`` is 0."""
    approx = ratio(numerator, denominator)
    half_units = f"(try_multiply({numerator}, 20000) div {denominator})"
    # Above this magnitude a double cannot represent the fourth decimal place, so the approximation is sufficient.
    return f"coalesce(if(abs({approx}) < 1e13, ({half_units} - {half_units} div 2) / 10000D, NULL), {approx})"


def round_to_four_places(quotient: str) -> str:
    """Round a quotient of integers to four decimal places, half away from zero.

    The midpoint is also computed as a quotient, so an exact tie compares equal to it.
    """
    scaled_floor = f"floor(abs({quotient}) * 10000)"
    scaled_rounded = f"{scaled_floor} + if(abs({quotient}) >= (2D * {scaled_floor} + 1) / 20000, 1D, 0D)"
    return f"(signum({quotient}) * ({scaled_rounded}) / 10000 + 0D)"


def to_cents(amount: str) -> str:
    """Convert a dollar amount with two decimal places to cents."""
    return f"bigint(rint(double({amount}) * 100))"


def to_dollars(cents: str) -> str:
    """Convert cents to dollars, returning the double nearest to the exact amount."""
    return f"(({cents}) / 100D)"
