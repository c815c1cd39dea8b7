"""Arithmetic expressions that handle nulls, non-finite values and integer overflow."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql.types import DoubleType, FloatType, IntegralType, StructField

from ordinal.functions.sql import double, quote

LONG_MIN, LONG_MAX = -(2**63), 2**63 - 1
WIDE_INTEGER_TYPE = "decimal(38,0)"


def is_finite(value: str) -> str:
    """Test whether a number is neither NaN nor infinite. Evaluates to null for null input."""
    return f"(abs({value}) < double('inf'))"


def normalize_negative_zero(field: StructField) -> str:
    """Replace -0.0 with 0.0 in a floating-point column. Columns of other types are unchanged."""
    name = quote(field.name)
    return (
        f"({name} + 0F)" if isinstance(field.dataType, FloatType | DoubleType) else name
    )


def to_cents(price: str) -> str:
    """Convert a price to integer cents, rounding half away from zero. Non-finite prices become null."""
    return f"if({is_finite(price)}, bigint(round({price} * 100)), NULL)"


def add_ignoring_nulls(left: str, right: str) -> str:
    """Add two values, ignoring nulls. The result is null only if both are null."""
    return f"coalesce({left} + {right}, {left}, {right})"


def ceil_div(dividend: str, divisor: int | str) -> str:
    """Divide two non-negative integers, rounding up."""
    return f"(({dividend} + {divisor} - 1) div {divisor})"


def quantile_rank(n: str, quantile: Fraction) -> str:
    """Return the 1-based rank of a quantile in [0, 1] among `n` values."""
    if not 0 <= quantile <= 1:
        raise ValueError(f"a share must lie from 0 to 1, not {quantile}")
    return (
        f"greatest(1, {ceil_div(f'{n} * {quantile.numerator}', quantile.denominator)})"
    )


def exact_product(value: str, factor: int, max_value: int) -> str:
    """Compute `value * factor` for values up to `max_value`, using decimal only if bigint could overflow."""
    sql_type = "bigint" if max_value * factor <= LONG_MAX else WIDE_INTEGER_TYPE
    return f"(CAST({value} AS {sql_type}) * {factor})"


def checked_bigint(value: str) -> str:
    """Cast a value to bigint, raising an error on overflow regardless of ANSI mode."""
    return (
        f"if({value} NOT BETWEEN {LONG_MIN} AND {LONG_MAX},"
        f" raise_error('integer overflow: a sum does not fit in 64 bits'), bigint({value}))"
    )


def checked_sum(value: str) -> str:
    """Sum an integer expression as a bigint, raising an error on overflow regardless of session settings."""
    return checked_bigint(f"sum(CAST({value} AS {WIDE_INTEGER_TYPE}))")


def overflow_safe_expr(template: str, *operands: StructField) -> str:
    """Fill each `{}` with an operand. If all are integers, evaluate in decimal and check the result fits a bigint."""
    names = [quote(operand.name) for operand in operands]
    if not all(isinstance(operand.dataType, IntegralType) for operand in operands):
        return template.format(*names)
    return checked_bigint(
        template.format(*(f"CAST({name} AS {WIDE_INTEGER_TYPE})" for name in names))
    )


def floor_power_of_two(value: str) -> str:
    """Return the largest power of two that does not exceed a non-negative integer, or 1 for zero."""
    return f"shiftleft(1L, length(bin({value})) - 1)"


def next_power_of_two(value: str) -> str:
    """Return the smallest power of two strictly greater than a non-negative integer."""
    return f"if({value} = 0, 1L, 2 * {floor_power_of_two(value)})"


def all_finite(values: str) -> str:
    """Test that an array is non-empty and has no null, NaN or infinite elements. Otherwise gives false or null."""
    return f"(array_max({values}) < double('inf') AND NOT array_contains({values}, double('-inf')))"


def linear_form(
    values: str, weights: Sequence[float], center: Sequence[float] | None = None
) -> str:
    """Compute the dot product of an array with constant `weights`, first subtracting `center` if given."""
    elements = [f"{values}[{i}]" for i in range(len(weights))]
    if center is not None:
        elements = [
            f"({element} - {double(offset)})"
            for element, offset in zip(elements, center)
        ]
    return " + ".join(
        f"{double(weight)} * {element}" for weight, element in zip(weights, elements)
    )
