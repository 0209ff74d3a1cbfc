"""Typed views of the raw game-log text, as built-in Spark expressions.

Everything here is a built-in expression that stays inside whole-stage code generation, except
``canonical_name``: Spark SQL has no Unicode normalization.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtcast.spec import SEASON_START_MONTH

# A game date is exactly four digits, dash, two digits, dash, two digits.
DATE_TEXT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

# A decimal number as people write it. Casts alone would also take "7d" and hexadecimal floats.
NUMBER_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_game_date(c: str | Column) -> Column:
    """Midnight of the calendar day written as ``YYYY-MM-DD``, as TIMESTAMP_NTZ.

    NULL for NULL text, text of another shape and impossible days such as 2013-02-30.
    Parsing yields a DATE first, so the session time zone never shifts the result. It is a cast: reading
    by a format takes several times as long, and every job parses every row.
    """
    text = _col(c)
    day = F.when(text.rlike(DATE_TEXT_PATTERN), text.try_cast("date"))
    return day.cast("timestamp_ntz")


def season_start_year(c: str | Column, start_month: int = SEASON_START_MONTH) -> Column:
    """Year in which the season of a game date began, as INT (2013 for 2013-11-02 and 2014-03-01).

    Dates in ``start_month`` or later open a season in their own year; earlier dates belong to
    the season that began the year before. NULL for a NULL date.
    """
    day = _col(c)
    year = F.year(day)
    return F.when(F.month(day) >= F.lit(start_month), year).otherwise(year - 1).cast("int")


def is_missing(c: str | Column) -> Column:
    """True when a double is NULL or NaN: both mean "no value" for a score."""
    x = _col(c)
    return x.isNull() | F.isnan(x)


def is_present(c: str | Column) -> Column:
    """True when a double is neither NULL nor NaN."""
    x = _col(c)
    return x.isNotNull() & ~F.isnan(x)


def whole_number(c: str | Column) -> Column:
    """Integer value of a number written as text ('7', ' 12 ', '41.0'), as BIGINT.

    NULL when the text is NULL, not a decimal number, has a fractional part ('4.5') or exceeds a
    BIGINT. Never raises, so the expression is safe on rows a later filter drops.
    """
    text = F.trim(_col(c).cast("string"))
    digits = F.regexp_replace(F.regexp_extract(text, "^[^eE]*", 0), "[^0-9]", "")
    places = F.length(F.regexp_extract(text, "[.]([0-9]*)", 1))
    exponent = F.coalesce(F.regexp_extract(text, "[eE](.*)$", 1).try_cast("int"), F.lit(0))
    # Digits other than zeros end before the decimal point, wherever the exponent moves it.
    whole = F.length(F.rtrim(digits, F.lit("0"))) <= F.greatest(F.length(digits) - places + exponent, F.lit(0))
    number = F.when(text.rlike(NUMBER_PATTERN) & whole, text.try_cast("decimal(38,10)").try_cast("long"))
    return F.when(text.rlike("^[0-9]{1,18}$"), text.try_cast("long")).otherwise(number)


@F.pandas_udf(T.StringType())
def _canonical_text(names: pd.Series) -> pd.Series:
    return names.map(
        lambda s: None if s is None else unicodedata.normalize("NFC", s).strip().casefold()
    )


def canonical_name(c: str | Column) -> Column:
    """Canonical form of a name: Unicode NFC, outer white space trimmed, then case-folded.

    Spark SQL has no Unicode normalization, so this is an Arrow-batched pandas UDF; apply it
    to distinct names rather than to every row.
    """
    return _canonical_text(_col(c))
