"""Expressions on the dotted category path, such as ``kitchen.cookware.pans``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN = "unknown"
LEVELS = ("main_category", "sub_category", "subsub_category")


def category_levels(column: str = "category_code") -> dict[str, Column]:
    """Return the first three levels of the category path, keyed by column name.

    Missing levels are null, empty levels stay empty and deeper levels are dropped.
    A null path yields ``unknown`` for all three levels.
    """
    path = F.coalesce(column, F.lit(".".join([UNKNOWN] * len(LEVELS))))
    parts = F.split(path, r"\.", len(LEVELS) + 1)
    return {level: F.get(parts, depth) for depth, level in enumerate(LEVELS)}


def first_level(column: str = "category_code") -> Column:
    """Return the top-level category, or null for a null path."""
    return F.substring_index(column, ".", 1)


def main_category(column: str = "category_code") -> Column:
    """Return the top-level category, or ``unknown`` for a null path."""
    return F.coalesce(first_level(column), F.lit(UNKNOWN))
