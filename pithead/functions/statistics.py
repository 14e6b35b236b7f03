"""Statistical expressions. For constant input, aggregates return null instead of an error or floating-point noise."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    covar_pop,
    greatest,
    least,
    lit,
    size,
    stddev_pop,
    try_divide,
    when,
)


def has_multiple_values(value: Column) -> Column:
    """Aggregate: check whether there is more than one distinct non-null value.

    Compares min and max because rounding error can make the variance of constant input nonzero.
    """
    return coalesce(F.min(value) < F.max(value), lit(False))


def correlation(x: Column, y: Column) -> Column:
    """Aggregate: compute the Pearson correlation over rows where both are non-null, or null if either is constant."""
    x, y = when(y.isNotNull(), x), when(x.isNotNull(), y)
    pearson_r = try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
    return when(has_multiple_values(x) & has_multiple_values(y), pearson_r)


def array_mean(values: Column) -> Column:
    """Return the mean of a non-empty array of non-null numbers."""
    return aggregate(values, lit(0.0), lambda acc, x: acc + x) / size(values)


def clamp(
    value: Column, lower_bound: Column | float, upper_bound: Column | float
) -> Column:
    """Clamp a non-null value to the range [`lower_bound`, `upper_bound`]."""
    return least(greatest(value, lit(lower_bound)), lit(upper_bound))


def linear_score(
    features: Column, coefficients: Iterable[float], intercept: float
) -> Column:
    """Score a feature array with a fitted linear model, using a native column expression."""
    terms = (
        features[index] * float(coefficient)
        for index, coefficient in enumerate(coefficients)
    )
    return sum(terms, lit(float(intercept)))
