"""Cleaning and typing of the raw game log.

The standard cleaning drops rows without a score, parses the date, keeps games strictly after
each cutoff and converts ``ranker`` to an integer, dropping rows where it is not a whole number.
Every step is a built-in expression, so the whole chain runs in one code-generated stage after
the scan.

Scale note: the cutoff is applied twice. A comparison on the raw ``YYYY-MM-DD`` text is pushed
into the Parquet scan (row groups and date partitions outside the range are skipped); valid date
texts order exactly like dates, and text that fails the strict parse is dropped afterwards anyway.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtcast.functions import is_present, parse_game_date, whole_number
from courtcast.spec import CLEANING_CUTOFFS, DATE, RANKER, ROW_ID, TARGET

CLEAN_COLUMNS = (
    "row_id",
    "date",
    "player",
    "team_id",
    "game_location",
    "opp_id",
    "ranker",
    "FanDuelPts",
)


def _day(text: str) -> Column:
    return F.lit(text).cast("date").cast("timestamp_ntz")


def parse_dates(df: DataFrame, col: str = DATE, out: str | None = None) -> DataFrame:
    """Add (or replace) a TIMESTAMP_NTZ column holding midnight of the ``YYYY-MM-DD`` text."""
    return df.withColumn(out or col, parse_game_date(col))


def drop_missing_target(df: DataFrame, col: str = TARGET) -> DataFrame:
    """Keep rows whose target is neither NULL nor NaN; other columns may hold NULLs."""
    return df.where(is_present(col))


def cast_integer(df: DataFrame, col: str = RANKER, out: str | None = None) -> DataFrame:
    """Convert a text column to its whole-number value and drop rows where that fails."""
    name = out or col
    return df.withColumn(name, whole_number(col)).where(F.col(name).isNotNull())


def filter_after(df: DataFrame, cutoffs: Sequence[str], col: str = DATE) -> DataFrame:
    """Keep rows whose raw date text parses and falls strictly after every cutoff day.

    Returns the same columns with ``col`` still raw text; the strict parse only filters.
    """
    latest = max(cutoffs)
    raw = F.col(col)
    parsed = parse_game_date(raw)
    return df.where((raw > F.lit(latest)) & parsed.isNotNull() & (parsed > _day(latest)))


def clean_game_log(
    raw: DataFrame, cutoffs: Sequence[str] = CLEANING_CUTOFFS, keep: Sequence[str] = CLEAN_COLUMNS
) -> DataFrame:
    """The standard cleaning of a raw game log (see module docstring).

    Text columns are untouched; ``date`` becomes TIMESTAMP_NTZ and ``ranker`` BIGINT.
    Repeated rows, header lines that survive and hot keys stay ordinary rows.
    """
    scored = drop_missing_target(raw)
    recent = filter_after(scored, cutoffs)
    typed = recent.withColumn(DATE, parse_game_date(DATE)).withColumn(RANKER, whole_number(RANKER))
    return typed.where(F.col(RANKER).isNotNull()).select(*keep)


def quarantine_reason(date_col: str = DATE, ranker_col: str = RANKER) -> Column:
    """First failed typing check of a raw row: 'no_date', then 'bad_ranker'; NULL if typeable."""
    return (
        F.when(parse_game_date(date_col).isNull(), F.lit("no_date"))
        .when(whole_number(ranker_col).isNull(), F.lit("bad_ranker"))
    )


def type_game_log(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a raw log into (typed rows, quarantined rows with their reason).

    Typed rows carry date as TIMESTAMP_NTZ, ranker as BIGINT and NaN scores as NULL; no date
    range is applied. Every input row lands on exactly one side.
    """
    flagged = raw.withColumn("_reason", quarantine_reason())
    typed = flagged.where(F.col("_reason").isNull()).select(
        ROW_ID,
        parse_game_date(DATE).alias(DATE),
        "player",
        "team_id",
        "game_location",
        "opp_id",
        whole_number(RANKER).alias(RANKER),
        F.when(~F.isnan(TARGET), F.col(TARGET)).alias(TARGET),
        "ingested_at",
    )
    quarantined = flagged.where(F.col("_reason").isNotNull()).select(
        ROW_ID, F.col("_reason").alias("reason")
    )
    return typed, quarantined


def latest_versions(
    df: DataFrame,
    identity: Sequence[str],
    loaded_at: str = "ingested_at",
    tiebreak: str = ROW_ID,
) -> DataFrame:
    """Keep, per identity, the row with the latest ``loaded_at`` (ties: the larger ``tiebreak``).

    NULL identity values equal each other. Implemented as a max-of-struct aggregate rather than
    a window: the aggregate combines partially on the map side, so a game line copied many times
    (or a hot identity) never gathers all its rows in one task.
    """
    ranked = F.struct(
        F.col(loaded_at).alias("loaded"),
        F.col(tiebreak).alias("tiebreak"),
        F.struct(*[F.col(c) for c in df.columns]).alias("row"),
    )
    # groupBy puts NULL keys in one group, which is exactly "NULL equals NULL".
    best = df.groupBy(*identity).agg(F.max(ranked).alias("_best"))
    return best.select("_best.row.*")
