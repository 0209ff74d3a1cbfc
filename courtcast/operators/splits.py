"""Date splits into training and test sides.

A split is a label column rather than two DataFrames, so both sides share one scan and one
set of upstream stages; ``sides`` gives the two filtered views when a caller wants them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtcast.spec import CATEGORICAL, DATE, RANKER, ROW_ID, SPLIT_DATE, TARGET

SPLIT_RULES = ("before", "through")


def cutoff_day(cutoff: str | Column) -> Column:
    """Midnight of a ``YYYY-MM-DD`` cutoff (text or text column) as TIMESTAMP_NTZ."""
    text = F.lit(cutoff) if isinstance(cutoff, str) else cutoff
    return text.cast("date").cast("timestamp_ntz")


def is_train(rule: str = "before", cutoff: str = SPLIT_DATE, col: str = DATE) -> Column:
    """True on the training side of a date split.

    ``before``: train is strictly before the cutoff day, which goes to test.
    ``through``: train runs up to and including the cutoff day.
    """
    day = cutoff_day(cutoff)
    if rule == "before":
        return F.col(col) < day
    if rule == "through":
        return F.col(col) <= day
    raise ValueError(f"unknown split rule {rule!r}; expected one of {SPLIT_RULES}")


def side_label(rule: str = "before", cutoff: str = SPLIT_DATE, col: str = DATE) -> Column:
    """'train' or 'test' for each row of a split."""
    return F.when(is_train(rule, cutoff, col), F.lit("train")).otherwise(F.lit("test"))


def split_before(df: DataFrame, cutoff: str = SPLIT_DATE) -> DataFrame:
    """Add ``side``: train before the cutoff day; the cutoff day itself goes to test."""
    return df.withColumn("side", side_label("before", cutoff))


def split_through(df: DataFrame, cutoff: str = SPLIT_DATE) -> DataFrame:
    """Add ``side``: train up to and including the cutoff day."""
    return df.withColumn("side", side_label("through", cutoff))


def sides(df: DataFrame, rule: str = "before", cutoff: str = SPLIT_DATE):
    """The (train, test) views of a split."""
    train = is_train(rule, cutoff)
    return df.where(train), df.where(~train)


def features_and_label(
    df: DataFrame, target: str = TARGET, numeric=(RANKER,), categorical=CATEGORICAL
) -> DataFrame:
    """Rename the target to ``label`` and keep raw feature columns; date is not a feature.

    ``row_id`` stays as the identifier only.
    """
    cols = [ROW_ID] + (["side"] if "side" in df.columns else [])
    return df.select(*cols, F.col(target).alias("label"), *numeric, *categorical)
