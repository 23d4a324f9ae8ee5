"""Vector expressions on array columns and constant vectors, unrolled for Spark code generation."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from payrank.functions.numbers import sql_double


def _build_difference_exprs(column: str, origin: Sequence[float]) -> list[str]:
    return [
        f"({column}[{axis}] - {sql_double(value)})" for axis, value in enumerate(origin)
    ]


def _sum_of_squares(terms: Sequence[str]) -> Column:
    return F.expr(" + ".join(f"{term} * {term}" for term in terms) or "0D")


def squared_distance_to(column: str, target: Sequence[float]) -> Column:
    """Return the squared Euclidean distance from an array column to a fixed point."""
    return _sum_of_squares(_build_difference_exprs(column, target))


def squared_distance_between(left: str, right: str, dimensions: int) -> Column:
    """Return the squared Euclidean distance between two array columns."""
    return _sum_of_squares(
        [f"({left}[{axis}] - {right}[{axis}])" for axis in range(dimensions)]
    )


def projection(
    column: str, origin: Sequence[float], direction: Sequence[float]
) -> Column:
    """Subtract `origin` from an array column and return its dot product with `direction`."""
    terms = zip(_build_difference_exprs(column, origin), direction)
    return F.expr(
        " + ".join(f"{offset} * {sql_double(weight)}" for offset, weight in terms)
    )
