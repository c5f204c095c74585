"""Row-limit parsing for recent-transaction lookups."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_LIMIT = 10
MAX_LIMIT = 50

# An optional sign and ASCII digits, with white space around them.
_INTEGER_TEXT = r"^\s*[+-]?([0-9]+)\s*$"


def limit_is_valid(text: Column) -> Column:
    """False when the text is not an integer numeral; NULL text is valid (default)."""
    return text.isNull() | text.rlike(_INTEGER_TEXT)


def clamp_limit(text: Column, default: int = DEFAULT_LIMIT, cap: int = MAX_LIMIT) -> Column:
    """Effective row count: NULL text gives ``default``; otherwise ``min(|n|, cap)``.

    Invalid text (decimals, words, inner spaces, empty) gives NULL.  The
    digits are compared as text first, so numbers beyond any integer type
    still clamp to ``cap``.
    """
    digits = F.regexp_extract(text, _INTEGER_TEXT, 1)
    significant = F.regexp_replace(digits, "^0+", "")
    width = len(str(cap))
    value = (
        F.when(F.length(significant) == 0, F.lit(0))
        .when(F.length(significant) > width, F.lit(cap))
        .otherwise(F.least(significant.cast("int"), F.lit(cap)))
    )
    return (
        F.when(text.isNull(), F.lit(default))
        .when(text.rlike(_INTEGER_TEXT), value)
        .otherwise(F.lit(None).cast("int"))
        .cast("int")
    )
