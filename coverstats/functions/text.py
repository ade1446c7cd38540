"""Tokeniser and word length, with the semantics of splitting a line on one space.

Splitting on U+0020 keeps empty words before a leading space and between adjacent spaces,
drops empty words at the end, turns an empty line into one empty word and a line of only
spaces into no word. Spark's ``split`` keeps trailing empty strings, so trailing spaces are
trimmed first. Nothing else is normalised: case, punctuation, tabs and other spaces stay.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_words(c: Column | str) -> Column:
    """ARRAY<STRING> of the words of a line; NULL for a NULL line (so it explodes to nothing)."""
    t = _as_col(c)
    stripped = F.rtrim(t)
    return (
        F.when(t == "", F.array(F.lit("")))
        .when(stripped == "", F.array().cast("array<string>"))
        .otherwise(F.split(stripped, " "))
    )


def utf16_length(c: Column | str) -> Column:
    """Length in UTF-16 code units: a character outside the BMP counts 2."""
    return (F.octet_length(F.encode(_as_col(c), "UTF-16BE")) / 2).cast("int")
