"""Arithmetic helpers that represent missing values as null, never NaN or infinity."""

import math
from collections.abc import Iterable
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

# Added to the numerator and denominator so that the log return is defined for zero volume.
LOG_RETURN_EPSILON = 1e-6


def all_not_null(columns: Iterable[str]) -> Column:
    """Return whether all of the columns are non-null."""
    return reduce(and_, map(F.isnotnull, columns))


def is_finite(value: Column) -> Column:
    # Spark orders NaN above infinity, so one comparison rules out both.
    return F.abs(value) < math.inf


def finite_or_null(value: Column) -> Column:
    """Return the value as a double, or null if it is NaN or infinite."""
    # Modulo infinity preserves finite values and yields NaN otherwise. Unlike a conditional, it references the
    # value only once, so nested calls don't keep doubling the generated code past the JVM's compilation limit.
    return F.nanvl(value % math.inf, F.lit(None))


def safe_divide(dividend: Column, divisor: Column) -> Column:
    """Return the quotient, or null if the divisor is zero or the result is not finite."""
    return finite_or_null(F.try_divide(dividend, divisor))


def pct_change(value: Column, previous: Column) -> Column:
    """Return the relative change as a fraction."""
    return safe_divide(value, previous) - 1


def log_return(value: Column, previous: Column) -> Column:
    """Return the natural log of the growth factor, or null unless the factor is positive and finite."""
    return F.log(safe_divide(value + LOG_RETURN_EPSILON, previous + LOG_RETURN_EPSILON))
