"""Jobs over the raw game log: scan, typing, cleaning, splits and upserts.

Each job is a function of ``(spark, base_dir)`` that reads the tables in ``base_dir`` and returns
a DataFrame. The ``*_SQL`` constants state the same results in DuckDB SQL over views named after
the tables; the test suite compares each job with its SQL.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtcast.functions import parse_game_date, whole_number
from courtcast.operators import cleaning, merging, splits
from courtcast.sources import (
    DEFAULT_DATABASE,
    check_every_file,
    read_table,
    scan_game_log,
    table_path,
    write_table,
)
from courtcast.spec import CLEANING_CUTOFFS, GAME_LOG_SCHEMA, SPLIT_DATE

# ---------------------------------------------------------------------------------------------
# Reference SQL. Clean rows: a score that is neither NULL nor NaN, a strict YYYY-MM-DD date after
# 2012-01-01, and a ranker text whose numeric value is a whole number.
# ---------------------------------------------------------------------------------------------

def typed_view_sql(source: str = "game_log") -> str:
    """Raw rows of ``source`` with the parsed date and the ranker read as a number."""
    return f"""
SELECT *,
       CASE WHEN regexp_full_match(date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
            THEN CAST(try_strptime(date, '%Y-%m-%d') AS TIMESTAMP) END AS game_date,
       try_cast(trim(ranker) AS DOUBLE) AS ranker_num
FROM {source}
"""


TYPED_VIEW_SQL = typed_view_sql()

WHOLE_RANKER_SQL = "(NOT isnan(ranker_num) AND abs(ranker_num) < 9e15 AND ranker_num = floor(ranker_num))"

def clean_rows_sql(source: str = "game_log") -> str:
    """The standard cleaning of the raw rows of ``source``."""
    return f"""
SELECT row_id, game_date AS date, player, team_id, game_location, opp_id,
       CAST(ranker_num AS BIGINT) AS ranker, FanDuelPts
FROM ({typed_view_sql(source)}) t
WHERE FanDuelPts IS NOT NULL AND NOT isnan(FanDuelPts)
  AND game_date > TIMESTAMP '2012-01-01'
  AND {WHOLE_RANKER_SQL}
"""


CLEAN_ROWS_SQL = clean_rows_sql()

SCAN_GAME_LOG_SQL = "SELECT * FROM game_log"

PARSE_DATES_SQL = f"SELECT row_id, date, game_date FROM ({TYPED_VIEW_SQL}) t"

DROP_MISSING_TARGET_SQL = (
    "SELECT * FROM game_log WHERE FanDuelPts IS NOT NULL AND NOT isnan(FanDuelPts)"
)

CAST_RANKER_SQL = f"""
SELECT row_id, ranker, CAST(ranker_num AS BIGINT) AS ranker_int
FROM ({TYPED_VIEW_SQL}) t
WHERE FanDuelPts IS NOT NULL AND NOT isnan(FanDuelPts) AND {WHOLE_RANKER_SQL}
"""

FILTER_AFTER_CUTOFFS_SQL = f"""
SELECT row_id, game_date, FanDuelPts FROM ({TYPED_VIEW_SQL}) t
WHERE game_date > TIMESTAMP '1995-01-01' AND game_date > TIMESTAMP '2012-01-01'
"""

CLEAN_GAME_LOG_SQL = CLEAN_ROWS_SQL

PROJECT_MODEL_COLUMNS_SQL = f"SELECT row_id, ranker, FanDuelPts, date FROM ({CLEAN_ROWS_SQL}) c"

SPLIT_BEFORE_SQL = f"""
SELECT row_id, date, CASE WHEN date < TIMESTAMP '2014-11-15' THEN 'train' ELSE 'test' END AS side
FROM ({CLEAN_ROWS_SQL}) c
"""

SPLIT_THROUGH_SQL = f"""
SELECT row_id, date, CASE WHEN date <= TIMESTAMP '2014-11-15' THEN 'train' ELSE 'test' END AS side
FROM ({CLEAN_ROWS_SQL}) c
"""

FEATURES_AND_LABEL_SQL = f"""
SELECT row_id, CASE WHEN date < TIMESTAMP '2014-11-15' THEN 'train' ELSE 'test' END AS side,
       FanDuelPts AS label, ranker, player, team_id, game_location, opp_id
FROM ({CLEAN_ROWS_SQL}) c
"""

QUARANTINE_BAD_ROWS_SQL = f"""
SELECT row_id, CASE WHEN game_date IS NULL THEN 'no_date' ELSE 'bad_ranker' END AS reason
FROM ({TYPED_VIEW_SQL}) t
WHERE game_date IS NULL OR ranker_num IS NULL OR NOT {WHOLE_RANKER_SQL}
"""

INGEST_GAME_LOG_SQL = f"""
SELECT row_id, game_date AS date, player, team_id, game_location, opp_id,
       CAST(ranker_num AS BIGINT) AS ranker,
       CASE WHEN isnan(FanDuelPts) THEN NULL ELSE FanDuelPts END AS FanDuelPts, ingested_at
FROM ({TYPED_VIEW_SQL}) t
WHERE game_date IS NOT NULL AND {WHOLE_RANKER_SQL}
"""

UPSERT_GAME_LOG_SQL = """
SELECT row_id, date, player, team_id, game_location, opp_id, ranker, FanDuelPts, ingested_at
FROM (
  SELECT *, row_number() OVER (
      PARTITION BY date, player, team_id, opp_id, game_location, ranker
      ORDER BY ingested_at DESC, row_id DESC) AS version_rank
  FROM game_log) v
WHERE version_rank = 1
"""


# ---------------------------------------------------------------------------------------------
# Jobs
# ---------------------------------------------------------------------------------------------


def clean_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean game rows (the standard cleaning), the input of every modelling job."""
    return cleaning.clean_game_log(scan_game_log(spark, base_dir))


def scan_game_log_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every stored row and column of the raw game log, unchanged."""
    return scan_game_log(spark, base_dir)


def parse_dates_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each row's date text next to its parsed TIMESTAMP_NTZ (NULL when not a valid date)."""
    raw = scan_game_log(spark, base_dir)
    return raw.select("row_id", "date", parse_game_date("date").alias("game_date"))


def drop_missing_target_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw rows that carry a score (neither NULL nor NaN), all columns unchanged."""
    return cleaning.drop_missing_target(scan_game_log(spark, base_dir))


def cast_ranker_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scored rows whose ranker text is a whole number, with that number as BIGINT."""
    scored = cleaning.drop_missing_target(scan_game_log(spark, base_dir))
    typed = scored.select("row_id", "ranker", whole_number("ranker").alias("ranker_int"))
    return typed.where(F.col("ranker_int").isNotNull())


def filter_after_cutoffs_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows dated strictly after both cleaning cutoffs, with the parsed date and raw score."""
    raw = scan_game_log(spark, base_dir)
    recent = cleaning.filter_after(raw, CLEANING_CUTOFFS)
    return recent.select("row_id", parse_game_date("date").alias("game_date"), "FanDuelPts")


def clean_game_log_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The standard cleaning of the game log."""
    return clean_rows(spark, base_dir)


def project_model_columns_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The model's own columns of the clean log: row id, ranker, target and date."""
    return clean_rows(spark, base_dir).select("row_id", "ranker", "FanDuelPts", "date")


def split_before_job(spark: SparkSession, base_dir: str, cutoff: str = SPLIT_DATE) -> DataFrame:
    """Clean rows labelled train (before the cutoff day) or test (the cutoff day and later)."""
    return splits.split_before(clean_rows(spark, base_dir), cutoff).select("row_id", "date", "side")


def split_through_job(spark: SparkSession, base_dir: str, cutoff: str = SPLIT_DATE) -> DataFrame:
    """Clean rows labelled train (up to and including the cutoff day) or test."""
    return splits.split_through(clean_rows(spark, base_dir), cutoff).select("row_id", "date", "side")


def features_and_label_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean rows as label plus raw features, with the side of the standard split."""
    labelled = splits.split_before(clean_rows(spark, base_dir))
    return splits.features_and_label(labelled)


def quarantine_bad_rows_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw rows that cannot be typed, with the first failed check."""
    return cleaning.type_game_log(scan_game_log(spark, base_dir))[1]


def ingest_game_log_job(
    spark: SparkSession, base_dir: str, database: str = DEFAULT_DATABASE
) -> DataFrame:
    """Type the raw log, store typed rows and quarantined rows as tables, return the typed table.

    Fails if any file lacks a declared column. Both tables are replaced on a rerun.
    """
    check_every_file(spark, table_path(base_dir, "game_log"), GAME_LOG_SCHEMA)
    typed, quarantined = cleaning.type_game_log(scan_game_log(spark, base_dir))
    suffix = source_tag(base_dir)
    write_table(quarantined, f"game_log_quarantine_{suffix}", database)
    return write_table(typed, f"game_log_typed_{suffix}", database)


def merge_latest_versions(
    spark: SparkSession, batch: DataFrame, table: str, database: str = DEFAULT_DATABASE
) -> DataFrame:
    """Upsert ``batch`` into a catalog table keyed by game identity, keeping the latest version.

    The merge is idempotent: replaying a batch that was already merged leaves the table as it was,
    and older copies of a line never replace a newer one. The table is partitioned by month, and
    only the months in ``batch`` are read and rewritten; a merge that fails changes nothing.
    """
    qualified = merging.create_log_table(spark, table, batch.schema, database)
    merging.merge_into_log(batch, qualified)
    return spark.table(qualified).select(*batch.columns)


def upsert_game_log_job(
    spark: SparkSession, base_dir: str, database: str = DEFAULT_DATABASE
) -> DataFrame:
    """Merge the log's re-scraped copies into a per-source target table; return the target."""
    raw = scan_game_log(spark, base_dir)
    return merge_latest_versions(spark, raw, f"game_log_latest_{source_tag(base_dir)}", database)


def source_tag(base_dir: str) -> str:
    """A short stable tag of a source folder, so tables built from different sources never mix."""
    return hashlib.sha1(base_dir.rstrip("/").encode()).hexdigest()[:10]


def read_experiments(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "experiments")

