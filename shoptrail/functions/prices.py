"""Column expressions for prices.

Spark orders NaN above infinity, so a single upper bound excludes both. The checks are written as
range predicates so that they are pushed down to Parquet scans.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(column: str = "price") -> Column:
    """Return true where the value is neither NaN nor infinite."""
    return (F.col(column) > -math.inf) & (F.col(column) < math.inf)


def is_valid_price(column: str = "price") -> Column:
    """Return true where the price is finite and non-negative."""
    return (F.col(column) >= 0) & (F.col(column) < math.inf)


def is_positive(column: str = "price") -> Column:
    """Return true where the price is finite and greater than zero."""
    return (F.col(column) > 0) & (F.col(column) < math.inf)


def is_free(column: str = "price") -> Column:
    """Return true where the price is 0.0 or -0.0."""
    return F.col(column) == 0


def normalise_zero(column: str = "price") -> Column:
    """Return the price with -0.0 normalised to 0.0."""
    return F.col(column) + 0.0


def cents(column: str = "price") -> Column:
    """Convert the price to integer cents, rounding half up, so sums are exact in any order."""
    return F.round(F.col(column) * 100).cast("bigint")
