"""Numeric and vector helpers built from native Spark expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_max,
    array_min,
    call_function,
    coalesce,
    lit,
    sqrt,
    try_divide,
    zip_with,
)


def is_finite(value: Column) -> Column:
    """Return whether a value is not null, NaN or infinite."""
    # Spark orders NaN above infinity.
    return coalesce(F.abs(value) < float("inf"), lit(False))


def all_finite(values: Column) -> Column:
    """Return whether an array is non-null and has no null, NaN or infinite elements."""
    # Unlike forall, array_contains supports codegen. It returns null if there is no match and the
    # array contains a null.
    has_nan, has_pos_inf, has_neg_inf = (
        array_contains(values, lit(float(literal)).cast("float"))
        for literal in ("nan", "inf", "-inf")
    )
    return coalesce(~(has_nan | has_pos_inf | has_neg_inf), lit(False))


def is_zero(vector: Column) -> Column:
    """Return whether all elements of a vector are zero."""
    return (array_min(vector) == 0) & (array_max(vector) == 0)


def dot(left: Column, right: Column) -> Column:
    """Compute the dot product of two vectors in double precision."""
    products = zip_with(left, right, lambda a, b: a.cast("double") * b.cast("double"))
    return aggregate(products, lit(0.0), lambda acc, x: acc + x)


def cosine(left: Column, right: Column) -> Column:
    """Compute cosine similarity in double precision, or null if either vector is zero."""
    return try_divide(dot(left, right), sqrt(dot(left, left)) * sqrt(dot(right, right)))


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division, which stays exact for values beyond double precision."""
    return call_function("div", dividend, lit(divisor))
