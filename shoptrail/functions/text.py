"""Column expressions for checking strings. Returned text is never trimmed or case-folded."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches the strings that a floating-point cast parses as NaN.
_NAN_PATTERN = r"\A[\x00-\x20]*(?:[nN][aA][nN]|[+-]NaN)[\x00-\x20]*\z"


def quote_identifier(name: str) -> str:
    """Quote a column name so that it can safely contain dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def is_blank(text: Column | str) -> Column:
    """Return true for empty or space-only strings. Tabs and line breaks do not count as blank."""
    return F.trim(text) == ""


def blank_to_null(text: Column) -> Column:
    """Replace blank strings with null, leaving other values unchanged."""
    return F.when(F.trim(text) != "", text)


def is_nan_string(text: Column) -> Column:
    """Return true for strings that parse as NaN and false for anything else, including null."""
    return text.isNotNull() & text.rlike(_NAN_PATTERN)
