"""Validation and safe arithmetic for amounts that may be null, NaN, infinite or out of range."""

import operator
from collections.abc import Iterable
from functools import reduce

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

# Amounts at or above this magnitude are point-of-sale errors: doubles lose integer precision there.
AMOUNT_LIMIT = 1e16
# The smallest currency unit. Smaller totals are rounding residue from refunds offsetting sales.
MIN_AMOUNT = 0.01


def is_finite(value: Column | str) -> Column:
    """Return true for finite numbers, false for NaN and infinities, and null for null."""
    return F.abs(value) < float("inf")


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinities with null."""
    return F.when(is_finite(value), value)


def is_plausible_amount(value: Column) -> Column:
    """Check that an amount is finite and within the limit. The range predicate allows pushdown."""
    return (value > -AMOUNT_LIMIT) & (value < AMOUNT_LIMIT)


def zero_if_null(value: Column | str) -> Column:
    """Replace null, such as the result of a SQL sum over no rows, with zero."""
    return F.coalesce(value, F.lit(0))


def sum_where(condition: Column, value: Column | str) -> Column:
    """Sum ``value`` over the rows matching ``condition``, returning null if none match."""
    return F.sum(F.when(condition, F.col(value) if isinstance(value, str) else value))


def divide_by_amount(value: Column, amount: Column) -> Column:
    """Return ``value / amount``, or null if ``amount`` is below ``MIN_AMOUNT``."""
    return F.when(amount >= MIN_AMOUNT, value / amount)


def clamp_non_negative(value: Column) -> Column:
    """Clamp negative values to zero, preserving nulls."""
    return F.when(value < 0, 0.0).otherwise(value)


def clip(value: Column, lower: Column | float, upper: Column | float) -> Column:
    """Clip ``value`` to ``[lower, upper]``, preserving nulls."""
    return F.when(value < lower, lower).when(value > upper, upper).otherwise(value)


def floor_div(value: Column, divisor: int) -> Column:
    """Perform exact integer division, rounding towards negative infinity."""
    return F.call_function("div", value - F.pmod(value, divisor), F.lit(divisor))


def array_literal(values: np.ndarray) -> Column:
    """Build an array literal from a single string to avoid one JVM call per element."""
    element_type = "BIGINT" if values.dtype.kind == "i" else "DOUBLE"
    return F.split(F.lit(",".join(map(repr, values.tolist()))), ",").cast(
        f"ARRAY<{element_type}>"
    )


def sum_columns(columns: Iterable[Column]) -> Column:
    """Return the row-wise sum of ``columns``."""
    return reduce(operator.add, columns)


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine ``conditions`` with a row-wise logical AND."""
    return reduce(operator.and_, conditions)
