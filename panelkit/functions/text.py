"""Text cleaning expressions for names, labels and page text."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


@F.pandas_udf(T.StringType())
def _nfc(texts: pd.Series) -> pd.Series:
    def one(s):
        if s is None or s.isascii():
            return s
        return unicodedata.normalize("NFC", s)

    return texts.map(one)


def nfc(col) -> Column:
    """Unicode NFC form, so composed and decomposed accents compare equal.

    Spark has no built-in normaliser, so this is a vectorised (Arrow) pandas
    UDF; ASCII text, the common case, is returned untouched.
    """
    return _nfc(F.col(col) if isinstance(col, str) else col)


def collapse_spaces(col) -> Column:
    """Collapse every run of white space to one space and trim the ends."""
    c = F.col(col) if isinstance(col, str) else col
    return F.trim(F.regexp_replace(c, r"\s+", " "))


def clean_name(col, normalize: bool = True) -> Column:
    """Player name as a join key: '*' markers removed, spaces collapsed, trimmed, NFC."""
    c = F.col(col) if isinstance(col, str) else col
    cleaned = collapse_spaces(F.regexp_replace(c, r"\*", ""))
    return nfc(cleaned) if normalize else cleaned


def strip_markers(col) -> Column:
    """Remove every '*' and '(Tie)' marker, then trim spaces."""
    c = F.col(col) if isinstance(col, str) else col
    return F.trim(F.regexp_replace(c, r"\*|\(Tie\)", ""))


def first_tokens(col, n: int = 2) -> Column:
    """Keep the first n tokens of text split on single spaces."""
    c = F.col(col) if isinstance(col, str) else col
    return F.substring_index(c, " ", n)


def replace_tags(col, tags) -> Column:
    """Replace each literal tag, in order, by one space."""
    c = F.col(col) if isinstance(col, str) else col
    for tag in tags:
        c = F.replace(c, F.lit(tag), F.lit(" "))
    return c


def drop_suffix(col, n: int = 4) -> Column:
    """Drop the last n characters; shorter text becomes ''."""
    c = F.col(col) if isinstance(col, str) else col
    return F.left(c, F.greatest(F.length(c) - F.lit(n), F.lit(0)))


def period_label(end_year) -> Column:
    """Season label from its end year: 1950 -> '1949-1950'."""
    y = F.col(end_year) if isinstance(end_year, str) else end_year
    return F.format_string("%d-%d", y.cast("int") - 1, y.cast("int"))
