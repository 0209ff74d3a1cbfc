"""Jobs over the clean log's per-player history and its newest-first order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtcast.functions import season_start_year
from courtcast.operators import as_known, cleaning, history, ordering, smoothing, splits
from courtcast.plans.cleaning import CLEAN_ROWS_SQL, UPSERT_GAME_LOG_SQL, clean_rows, clean_rows_sql
from courtcast.sources import scan_game_log
from courtcast.spec import GAME_IDENTITY, HISTORY_SIZES, SEASON_START_MONTH


def _frame(start: str, end: str) -> str:
    return f"PARTITION BY player ORDER BY date, row_id ROWS BETWEEN {start} AND {end}"


def _mean_sql(n: int, start: str, end: str, name: str) -> str:
    frame = _frame(start, end)
    return (
        f"CASE WHEN player IS NOT NULL AND count(*) OVER ({frame}) = {n} "
        f"THEN avg(FanDuelPts) OVER ({frame}) END AS {name}"
    )


_PREV_SQL = (
    "CASE WHEN player IS NOT NULL THEN lag(FanDuelPts) OVER "
    "(PARTITION BY player ORDER BY date, row_id) END AS prev"
)

PREVIOUS_GAME_SQL = f"SELECT row_id, player, date, FanDuelPts, {_PREV_SQL} FROM ({CLEAN_ROWS_SQL}) c"

ROLLING_MEAN_TRAILING_SQL = (
    "SELECT row_id, player, "
    + ", ".join(_mean_sql(n, f"{n} PRECEDING", "1 PRECEDING", f"last{n}") for n in HISTORY_SIZES)
    + f" FROM ({CLEAN_ROWS_SQL}) c"
)

def _forward_sql(n: int) -> str:
    reach, frame = _frame("1 PRECEDING", f"{n - 1} FOLLOWING"), _frame("1 PRECEDING", f"{n - 2} FOLLOWING")
    return (
        f"CASE WHEN player IS NOT NULL AND count(*) OVER ({reach}) = {n + 1} "
        f"THEN avg(FanDuelPts) OVER ({frame}) END AS fwd{n}"
    )


ROLLING_MEAN_FORWARD_SQL = (
    "SELECT row_id, player, "
    + ", ".join(_forward_sql(n) for n in HISTORY_SIZES)
    + f" FROM ({CLEAN_ROWS_SQL}) c"
)

def history_sql(clean_sql: str = CLEAN_ROWS_SQL) -> str:
    """Every clean row with its previous score and trailing means."""
    means = ", ".join(_mean_sql(n, f"{n} PRECEDING", "1 PRECEDING", f"last{n}") for n in HISTORY_SIZES)
    return f"SELECT row_id, player, date, FanDuelPts, {_PREV_SQL}, {means} FROM ({clean_sql}) c"


PLAYER_HISTORY_FEATURES_SQL = f"""
SELECT * FROM ({history_sql()}) h
WHERE prev IS NOT NULL AND last3 IS NOT NULL AND last10 IS NOT NULL AND last30 IS NOT NULL
"""

def _season_frame(start: str, end: str) -> str:
    return f"PARTITION BY player, season ORDER BY date, row_id ROWS BETWEEN {start} AND {end}"


def _season_mean_sql(n: int) -> str:
    frame = _season_frame(f"{n} PRECEDING", "1 PRECEDING")
    return (
        f"CASE WHEN player IS NOT NULL AND count(*) OVER ({frame}) = {n} "
        f"THEN avg(FanDuelPts) OVER ({frame}) END AS last{n}"
    )


PLAYER_FORM_BY_SEASON_SQL = f"""
SELECT row_id, player, season, date, FanDuelPts,
       CASE WHEN player IS NOT NULL THEN lag(FanDuelPts) OVER
         (PARTITION BY player, season ORDER BY date, row_id) END AS prev,
       {", ".join(_season_mean_sql(n) for n in HISTORY_SIZES)}
FROM (
  SELECT *, CAST(CASE WHEN month(date) >= {SEASON_START_MONTH} THEN year(date)
                      ELSE year(date) - 1 END AS INTEGER) AS season
  FROM ({CLEAN_ROWS_SQL}) c
) s
"""

ROW_POSITION_SQL = f"""
SELECT row_id, date, CAST(row_number() OVER (ORDER BY date DESC, row_id DESC) - 1 AS BIGINT) AS pos
FROM ({CLEAN_ROWS_SQL}) c
"""

SORT_NEWEST_FIRST_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY date DESC, row_id DESC) AS BIGINT) AS pos,
       row_id, date, player, FanDuelPts
FROM ({CLEAN_ROWS_SQL}) c
"""

# For every player and day with a game: all versions loaded before that day, the latest of each line, in order.
FEATURES_KNOWN_BEFORE_GAME_SQL = f"""
WITH games AS (SELECT row_id, player, date, FanDuelPts FROM ({clean_rows_sql(f"({UPSERT_GAME_LOG_SQL}) latest")}) c),
versions AS (
    SELECT a.day, v.*, row_number() OVER (
        PARTITION BY a.day, {", ".join(f"v.{c}" for c in GAME_IDENTITY)} ORDER BY v.ingested_at DESC, v.row_id DESC) AS version
    FROM (SELECT DISTINCT player, date AS day FROM games) a
    JOIN game_log v ON v.player = a.player AND v.ingested_at < a.day AND v.date < strftime(a.day, '%Y-%m-%d')
), known AS (
    SELECT day, player, FanDuelPts AS score,
           row_number() OVER (PARTITION BY player, day ORDER BY date DESC, row_id DESC) AS place
    FROM versions WHERE version = 1 AND row_id IN (SELECT row_id FROM ({CLEAN_ROWS_SQL}) c)
), features AS (
    SELECT player, day, count(*) AS known, max(score) FILTER (place = 1) AS prev,
           {", ".join(f"CASE WHEN count(*) >= {n} THEN avg(score) FILTER (place <= {n}) END AS last{n}" for n in HISTORY_SIZES)}
    FROM known GROUP BY player, day
)
SELECT g.*, coalesce(known, 0) AS known, prev, {", ".join(f"last{n}" for n in HISTORY_SIZES)}
FROM games g LEFT JOIN features f ON g.player = f.player AND g.date = f.day
"""


def previous_game_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each clean game with the player's previous score."""
    clean = clean_rows(spark, base_dir).select("row_id", "player", "date", "FanDuelPts")
    return history.previous_game(clean)


def rolling_mean_trailing_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean score of each player's 3, 10 and 30 games before this one."""
    clean = clean_rows(spark, base_dir).select("row_id", "player", "date", "FanDuelPts")
    out = history.rolling_mean_trailing(clean)
    return out.select("row_id", "player", *[f"last{n}" for n in HISTORY_SIZES])


def rolling_mean_forward_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The forward-looking means of the lagged score, as first written (they leak the target)."""
    clean = clean_rows(spark, base_dir).select("row_id", "player", "date", "FanDuelPts")
    out = history.rolling_mean_forward(clean)
    return out.select("row_id", "player", *[f"fwd{n}" for n in HISTORY_SIZES])


def player_history_features_job(
    spark: SparkSession, base_dir: str, sizes=HISTORY_SIZES
) -> DataFrame:
    """Previous score and trailing means per clean game, warm-up rows dropped."""
    clean = clean_rows(spark, base_dir).select("row_id", "player", "date", "FanDuelPts")
    out = history.history_features(clean, sizes)
    return out.select(
        "row_id", "player", "date", "FanDuelPts", "prev", *[f"last{n}" for n in sizes]
    )


def player_form_by_season_job(
    spark: SparkSession, base_dir: str, sizes=HISTORY_SIZES
) -> DataFrame:
    """Previous score and trailing means per clean game, restarting at each season.

    Every clean row is kept; ``prev`` is NULL at a player's first game of a season and
    ``last{N}`` until N earlier games of that season exist.
    """
    clean = clean_rows(spark, base_dir).select("row_id", "player", "date", "FanDuelPts")
    seasons = clean.withColumn("season", season_start_year("date"))
    out = history.season_history(seasons, sizes)
    return out.select(
        "row_id", "player", "season", "date", "FanDuelPts", "prev", *[f"last{n}" for n in sizes]
    )


def features_known_before_game_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each game's history from what had been loaded before its day, so that late games and later
    corrections can't leak into training."""
    raw = scan_game_log(spark, base_dir)
    games = cleaning.clean_game_log(cleaning.latest_versions(raw, GAME_IDENTITY))
    return as_known.history_as_known(games.select("row_id", "player", "date", "FanDuelPts"), raw)


def row_position_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean rows numbered 0 to n-1 newest first (ties by row id descending)."""
    clean = clean_rows(spark, base_dir).select("row_id", "date")
    return ordering.position_newest_first(clean).select("row_id", "date", "pos")


def sort_newest_first_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The clean log sorted newest first, with its position from 1."""
    clean = clean_rows(spark, base_dir).select("row_id", "date", "player", "FanDuelPts")
    return ordering.sort_newest_first(clean).select("pos", "row_id", "date", "player", "FanDuelPts")


def forecast_by_smoothing_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Forecast held-out games by exponential smoothing, each player with the weight that did best on the
    games before the split (0.1 for players without such games)."""
    forecasts = smoothing.smoothed_forecasts(clean_rows(spark, base_dir)).checkpoint()
    train = splits.is_train("before")
    alphas = smoothing.best_weights(forecasts.where(train))
    later = forecasts.where(~train & F.col("forecasts").isNotNull()).join(alphas, "player", "left")
    alpha = F.coalesce("alpha", F.lit(smoothing.WEIGHTS[0]))
    place = F.array_position(F.array(*map(F.lit, smoothing.WEIGHTS)), alpha).cast("int")
    return later.select(
        "row_id",
        "player",
        "date",
        alpha.alias("alpha"),
        F.col("FanDuelPts").alias("label"),
        F.element_at("forecasts", place).alias("prediction"),
    )
