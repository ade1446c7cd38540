"""Parsing of identifiers typed by hand, such as customer numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional sign followed by decimal digits, nothing else.
INTEGER_TEXT = r"^[+-]?[0-9]+\z"


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: Column | str) -> Column:
    """Remove leading and trailing U+0020 only; tabs and other spaces stay."""
    return F.btrim(_as_col(c), F.lit(" "))


def is_integer_text(c: Column | str) -> Column:
    """True when the text, after trimming spaces, is a sign and digits (any length)."""
    return trim_spaces(c).rlike(INTEGER_TEXT)


def customer_key(c: Column | str) -> Column:
    """Customer number as a 64-bit integer, or NULL when it cannot be read.

    Readable means: after trimming spaces, an optional sign and decimal digits whose value
    fits in 64 bits. Leading zeros are ignored, so ``'007'`` and ``'7'`` are one customer.
    """
    t = trim_spaces(c)
    return F.when(t.rlike(INTEGER_TEXT), t.try_cast("bigint"))
