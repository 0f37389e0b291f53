"""Exact arithmetic on monetary amounts.

Amounts are stored as doubles and interpreted as their shortest decimal representation. They are
summed and compared as decimals, so totals, ties and thresholds don't depend on partitioning.
Source data can also contain amounts, such as 1e30, that overflow the decimal type. These are summed
separately as doubles, so they neither fail the job nor get dropped from the results.
"""

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

from claimflow.functions import ColumnOrName, as_column

MONEY_TYPE = "decimal(38,9)"

# Amounts below this limit are summed exactly. A sum of 100 billion of them still fits MONEY_TYPE.
EXACT_AMOUNT_LIMIT = 1e18


def to_cents(amount: ColumnOrName) -> Column:
    """Round the amount to two decimal places, with ties rounded away from zero."""
    return F.round(amount, 2)


def exact(amount: str) -> Column:
    """Cast the named amount column to a decimal. Fails for magnitudes of 1e29 or more.

    Spark casts a double to a decimal via a string, which costs more than the sum itself. Nearly all
    amounts are a whole number of cents, so those take a faster path through an integer cast.
    """
    cents = f"rint({amount} * 100)"
    is_whole_cents = f"{cents} / 100 = {amount} AND abs({cents}) < 1e15"
    from_cents = f"(bigint({cents})::decimal(15,0) * 0.01)"
    return F.expr(
        f"if({is_whole_cents}, {from_cents}::{MONEY_TYPE}, {amount}::{MONEY_TYPE})"
    )


def zero_if_null(value: ColumnOrName) -> Column:
    """Replace a null amount or count with 0."""
    return F.coalesce(value, F.lit(0))


def ordinary(amount: str) -> Column:
    """Return the amount as a decimal, or null if it is too large to sum exactly."""
    return F.when(F.abs(amount) < EXACT_AMOUNT_LIMIT, exact(amount))


def extreme(amount: str) -> Column:
    """Return the amount if it is too large to sum exactly, otherwise null."""
    return F.expr(f"if(abs({amount}) < {EXACT_AMOUNT_LIMIT}, NULL, {amount})")


def combine_partial_sums(
    ordinary_sum: ColumnOrName, extreme_sum: ColumnOrName
) -> Column:
    """Add the ``ordinary`` and ``extreme`` partial sums as doubles, treating null as 0."""
    return zero_if_null(as_column(ordinary_sum).cast("double")) + zero_if_null(
        extreme_sum
    )


def total(
    amount: str, where: Column | None = None, over: WindowSpec | None = None
) -> Column:
    """Sum a column, optionally filtered by ``where``. Returns 0 if no rows match.

    The result is the double nearest to the exact sum, so it can be re-aggregated. Pass ``over`` to
    use this as a window function.
    """
    parts = [ordinary(amount), extreme(amount)]
    partial_sums = [
        F.sum(part if where is None else F.when(where, part)) for part in parts
    ]
    return combine_partial_sums(
        *[agg if over is None else agg.over(over) for agg in partial_sums]
    )


def difference(amount: str, deduction: str) -> Column:
    """Return the double nearest to the exact ``amount - deduction``, treating null as 0."""
    return combine_partial_sums(
        *[
            zero_if_null(part(amount)) - zero_if_null(part(deduction))
            for part in (ordinary, extreme)
        ]
    )


def net_total(amount: str, deduction: str) -> Column:
    """Sum ``amount - deduction`` across rows, rounding only the final result."""
    differences = [
        zero_if_null(part(amount)) - zero_if_null(part(deduction))
        for part in (ordinary, extreme)
    ]
    return combine_partial_sums(*map(F.sum, differences))


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return ``numerator / denominator`` as a double, or null if the denominator is 0."""
    return F.try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def rounded_ratio(numerator: str, denominator: str) -> Column:
    """Round the exact quotient of two columns to two decimal places, with ties away from zero.

    Returns null if the denominator is 0. Floating point is accurate enough for nearly every row.
    Only quotients near a tie, which could round the wrong way, fall back to a decimal comparison.
    """
    hundredths = f"(try_divide({numerator}, {denominator}) * 100)"
    floored = f"floor(abs({hundredths}))"
    fits_decimal = (
        f"greatest(abs({numerator}), abs({denominator})) < {EXACT_AMOUNT_LIMIT}"
    )
    is_near_tie = f"abs(abs({hundredths}) - {floored} - 0.5) < 1e-3 AND {fits_decimal}"
    rounds_up = f"abs({numerator}::{MONEY_TYPE}) * 200 >= abs({denominator}::{MONEY_TYPE}) * ({floored} * 2 + 1)"
    exact_rounded = f"signum({hundredths}) * ({floored} + int({rounds_up}))"
    # Adding zero turns -0.0 into 0.0.
    return F.expr(f"if({is_near_tie}, {exact_rounded}, rint({hundredths})) / 100 + 0")
