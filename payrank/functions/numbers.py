"""Numeric expressions. Arguments are column names or SQL expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def sql_double(value: float) -> str:
    """Format a value as a SQL double expression without losing precision."""
    return f"double('{float(value)!r}')"


def finite_or_null(expr: str) -> Column:
    """Replace NaN and infinite values with null."""
    return F.expr(f"CASE WHEN abs({expr}) < double('inf') THEN {expr} END")


def to_cents(amount: str) -> Column:
    """Convert an amount to whole cents, rounding half away from zero; null if not finite.

    Integer-valued doubles sum exactly in any order up to 2**53 cents, and extreme outliers cannot
    overflow them. Only amounts near a half cent use the slower decimal rounding.
    """
    return F.expr(
        f"""
        CASE WHEN abs({amount} * 100 - rint({amount} * 100)) < 0.49D THEN rint({amount} * 100)
             WHEN abs({amount}) < double('inf') THEN rint(round({amount}, 2) * 100) END"""
    )


def round_half_even(expr: str, decimals: int) -> Column:
    """Round to `decimals` places using banker's rounding; null if the value is not finite."""
    scale = 10**decimals
    return F.expr(f"""
        CASE WHEN NOT abs({expr}) < double('inf') THEN NULL
             WHEN rint({expr} * {scale}) / {scale} = {expr} THEN {expr}
             ELSE bround({expr}, {decimals}) END""")


def deterministic_sum(expr: str) -> Column:
    """Sum doubles so that the result is bit-identical regardless of row order.

    Each value is split into an integer part and two 22-bit fractional limbs. These sum without
    rounding error, so the result does not depend on partitioning.
    """
    high_limb = f"(({expr}) - rint({expr})) * {2**22}"
    low_limb = f"({high_limb} - rint({high_limb})) * {2**22}"
    return F.expr(
        f"sum(rint({expr})) + (sum(rint({high_limb})) + sum(rint({low_limb})) / {2**22}) / {2**22}"
    )
