"""Data-quality jobs: profiles, spelling variants, dangling ids, re-scrapes, arrival delays,
hand-kept lists, history sizes, split summaries and team-total consistency.

Every grouping here uses algebraic aggregates (counts, min/max, sums) that Spark combines on the
map side, so the hot player key and the few run ids never concentrate raw rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtcast.functions import canonical_name, is_present, parse_game_date
from courtcast.operators.cleaning import latest_versions
from courtcast.operators.splits import SPLIT_RULES, is_train
from courtcast.plans.cleaning import CLEAN_ROWS_SQL, TYPED_VIEW_SQL, clean_rows
from courtcast.sources import read_table, scan_game_log
from courtcast.spec import GAME_IDENTITY, SPLIT_DATE

# Player text of the team-total lines scraped as if they were players, and of repeated header lines.
TEAM_TOTALS = "Team Totals"
HEADER_PLAYER = "Player"
# Fantasy points are linear in the box-score counts, so a team-total line scores the sum of its
# players' lines; scores carry one decimal, so a larger gap means a missing or changed line.
TOTALS_TOLERANCE = 0.05

GAME_LOG_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, count(*) AS rows, count(*) FILTER (WHERE {c} IS NULL) AS nulls,
       {"count(*) FILTER (WHERE isnan(" + c + "))" if c == "FanDuelPts" else "0"} AS nans,
       count(DISTINCT {c}) AS distinct_values FROM game_log"""
    for c in (
        "row_id",
        "date",
        "player",
        "team_id",
        "game_location",
        "opp_id",
        "ranker",
        "FanDuelPts",
        "ingested_at",
    )
)

DANGLING_REFERENCES_SQL = """
SELECT 'model_predictions.row_id' AS ref, row_id AS id, count(*) AS rows FROM model_predictions
WHERE row_id NOT IN (SELECT row_id FROM game_log) GROUP BY row_id
UNION ALL
SELECT 'model_predictions.experiment_id', experiment_id, count(*) FROM model_predictions
WHERE experiment_id NOT IN (SELECT experiment_id FROM experiments) GROUP BY experiment_id
UNION ALL
SELECT 'row_selections.row_id', row_id, count(*) FROM row_selections
WHERE row_id NOT IN (SELECT row_id FROM game_log) GROUP BY row_id
"""

RESCRAPE_CORRECTIONS_SQL = """
WITH v AS (
  SELECT *,
    row_number() OVER (PARTITION BY date, player, team_id, opp_id, game_location, ranker
                       ORDER BY ingested_at, row_id) AS oldest_first,
    row_number() OVER (PARTITION BY date, player, team_id, opp_id, game_location, ranker
                       ORDER BY ingested_at DESC, row_id DESC) AS newest_first,
    count(*) OVER (PARTITION BY date, player, team_id, opp_id, game_location, ranker) AS versions,
    count(DISTINCT coalesce(CAST(FanDuelPts AS VARCHAR), 'null')) OVER (
      PARTITION BY date, player, team_id, opp_id, game_location, ranker) AS score_values
  FROM game_log)
SELECT f.row_id AS first_row_id, l.row_id AS last_row_id, f.versions,
       f.FanDuelPts AS first_score, l.FanDuelPts AS last_score
FROM v f JOIN v l
  ON f.oldest_first = 1 AND l.newest_first = 1
 AND f.date IS NOT DISTINCT FROM l.date AND f.player IS NOT DISTINCT FROM l.player
 AND f.team_id IS NOT DISTINCT FROM l.team_id AND f.opp_id IS NOT DISTINCT FROM l.opp_id
 AND f.game_location IS NOT DISTINCT FROM l.game_location AND f.ranker IS NOT DISTINCT FROM l.ranker
WHERE f.versions >= 2 AND f.score_values > 1
"""

ARRIVAL_DELAY_PROFILE_SQL = f"""
SELECT CAST(CAST(ingested_at AS DATE) - CAST(game_date AS DATE) AS BIGINT) AS delay_days,
       count(*) AS rows
FROM ({TYPED_VIEW_SQL}) t WHERE game_date IS NOT NULL GROUP BY 1
"""

SELECTION_LIST_SCORES_SQL = """
WITH listed AS (SELECT DISTINCT list_name, row_id FROM row_selections)
SELECT l.list_name,
       count(*) AS listed,
       count(g.row_id) AS found,
       count(*) FILTER (WHERE g.FanDuelPts IS NOT NULL AND NOT isnan(g.FanDuelPts)) AS scored,
       avg(g.FanDuelPts) FILTER (WHERE g.FanDuelPts IS NOT NULL AND NOT isnan(g.FanDuelPts)) AS mean_score,
       (SELECT max(added_at) FROM row_selections s WHERE s.list_name = l.list_name) AS last_added
FROM listed l LEFT JOIN game_log g USING (row_id)
GROUP BY l.list_name
"""

PLAYER_GAME_COUNTS_SQL = f"""
SELECT player, count(*) AS games, min(date) AS first_date, max(date) AS last_date,
       count(DISTINCT team_id) AS teams
FROM ({CLEAN_ROWS_SQL}) c WHERE player IS NOT NULL GROUP BY player
"""

SHARED_PLAYER_DATES_SQL = f"""
SELECT player, date, count(*) AS rows, min(row_id) AS min_row_id, max(row_id) AS max_row_id,
       count(DISTINCT FanDuelPts) AS distinct_scores
FROM ({CLEAN_ROWS_SQL}) c WHERE player IS NOT NULL GROUP BY player, date HAVING count(*) >= 2
"""

HOLDOUT_SUMMARY_SQL = " UNION ALL ".join(
    f"""SELECT * FROM (
  WITH s AS (SELECT *, date {op} TIMESTAMP '2014-11-15' AS is_train FROM ({CLEAN_ROWS_SQL}) c),
  vp AS (SELECT DISTINCT player FROM s WHERE is_train AND player IS NOT NULL),
  vt AS (SELECT DISTINCT team_id FROM s WHERE is_train AND team_id IS NOT NULL),
  vo AS (SELECT DISTINCT opp_id FROM s WHERE is_train AND opp_id IS NOT NULL)
  SELECT '{rule}' AS split,
    (SELECT count(*) FROM s WHERE is_train) AS n_train,
    (SELECT count(*) FROM s WHERE NOT is_train) AS n_test,
    (SELECT count(*) FROM vp) AS train_players,
    (SELECT count(DISTINCT player) FROM s WHERE NOT is_train AND player IS NOT NULL
       AND player NOT IN (SELECT player FROM vp)) AS unseen_test_players,
    (SELECT count(*) FROM s WHERE NOT is_train AND (
       (player IS NOT NULL AND player NOT IN (SELECT player FROM vp))
       OR (team_id IS NOT NULL AND team_id NOT IN (SELECT team_id FROM vt))
       OR (opp_id IS NOT NULL AND opp_id NOT IN (SELECT opp_id FROM vo)))) AS unseen_test_rows,
    (SELECT count(*) FROM s WHERE game_location IS NULL) AS null_location_rows
) x{i}"""
    for i, (rule, op) in enumerate((("before", "<"), ("through", "<=")))
)


def game_log_profile_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per column of the raw log: rows, NULLs, NaNs (float columns only) and distinct values.

    One aggregate pass computes all columns; text is compared exactly and NaN is one value.
    """
    raw = scan_game_log(spark, base_dir)
    floats = {f.name for f in raw.schema.fields if f.dataType.typeName() in ("double", "float")}
    per_column = []
    for c in raw.columns:
        nans = F.count_if(F.isnan(c)) if c in floats else F.lit(0).cast("long")
        per_column.append(
            F.struct(
                F.lit(c).alias("column_name"),
                F.count(F.lit(1)).alias("rows"),
                F.count_if(F.col(c).isNull()).alias("nulls"),
                nans.alias("nans"),
                F.count_distinct(c).alias("distinct_values"),
            )
        )
    return raw.agg(F.array(*per_column).alias("p")).select(F.inline("p"))


def player_spelling_variants_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw player texts that share a canonical form (NFC, trimmed, case-folded) with another text.

    Rows are first reduced to one row per distinct text with its count (map-side combined), so
    the Python normalization runs once per name, not once per game row.
    """
    names = (
        scan_game_log(spark, base_dir)
        .where(F.col("player").isNotNull())
        .groupBy("player")
        .agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("canonical", canonical_name("player"))
    )
    spellings = Window.partitionBy("canonical")
    return (
        names.withColumn("_variants", F.count(F.lit(1)).over(spellings))
        .where(F.col("_variants") >= 2)
        .select("player", "canonical", "rows")
    )


def dangling_references_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ids in predictions and selections that point at no game row or no registered run.

    Each source is first counted per id (map-side combined), then anti-joined with the ids it
    must match, so only distinct ids cross the shuffle.
    """
    games = scan_game_log(spark, base_dir).select("row_id")
    runs = read_table(spark, base_dir, "experiments").select("experiment_id")
    preds = read_table(spark, base_dir, "model_predictions")
    picks = read_table(spark, base_dir, "row_selections")

    def unmatched(source: DataFrame, col: str, target: DataFrame, ref: str) -> DataFrame:
        counts = source.groupBy(col).agg(F.count(F.lit(1)).alias("rows"))
        missing = counts.join(target, counts[col] == target[target.columns[0]], "left_anti")
        return missing.select(F.lit(ref).alias("ref"), F.col(col).alias("id"), "rows")

    return (
        unmatched(preds, "row_id", games, "model_predictions.row_id")
        .unionByName(
            # The registry is fixed and small: a broadcast with a known bound.
            unmatched(preds, "experiment_id", F.broadcast(runs), "model_predictions.experiment_id")
        )
        .unionByName(unmatched(picks, "row_id", games, "row_selections.row_id"))
    )


def rescrape_corrections_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Game lines loaded more than once whose score changed between loads.

    One aggregate per game identity: earliest and latest version by (ingested_at, row_id), the
    version count, and whether the scores differ (NULL equals NULL, NaN equals NaN).
    """
    raw = scan_game_log(spark, base_dir)
    version = F.struct("ingested_at", "row_id", "FanDuelPts")
    lines = raw.groupBy(*GAME_IDENTITY).agg(
        F.min(version).alias("first"),
        F.max(version).alias("last"),
        F.count(F.lit(1)).alias("versions"),
        F.min("FanDuelPts").alias("_lo"),
        F.max("FanDuelPts").alias("_hi"),
        F.max(F.col("FanDuelPts").isNull().cast("int")).alias("_has_null"),
        F.max(F.col("FanDuelPts").isNotNull().cast("int")).alias("_has_value"),
    )
    # Spark orders NaN above every number and treats NaN = NaN, so lo != hi means "values differ".
    changed = (F.col("_lo") != F.col("_hi")) | ((F.col("_has_null") == 1) & (F.col("_has_value") == 1))
    return lines.where((F.col("versions") >= 2) & changed).select(
        F.col("first.row_id").alias("first_row_id"),
        F.col("last.row_id").alias("last_row_id"),
        "versions",
        F.col("first.FanDuelPts").alias("first_score"),
        F.col("last.FanDuelPts").alias("last_score"),
    )


def arrival_delay_profile_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many rows arrived how many days after their game (rows with a valid date only)."""
    raw = scan_game_log(spark, base_dir)
    delays = raw.select(
        F.date_diff(F.to_date("ingested_at"), F.to_date(parse_game_date("date"))).alias("delay_days")
    ).where(F.col("delay_days").isNotNull())
    return delays.groupBy(F.col("delay_days").cast("long").alias("delay_days")).agg(
        F.count(F.lit(1)).alias("rows")
    )


def selection_list_scores_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per hand-kept list: distinct listed ids, how many exist, how many are scored, their mean."""
    picks = read_table(spark, base_dir, "row_selections")
    listed = picks.groupBy("list_name", "row_id").agg(F.max("added_at").alias("added"))
    games = scan_game_log(spark, base_dir).select(
        "row_id", F.lit(True).alias("found"), "FanDuelPts"
    )
    scored = is_present("FanDuelPts")
    return (
        listed.join(games, "row_id", "left")
        .groupBy("list_name")
        .agg(
            F.count(F.lit(1)).alias("listed"),
            F.count("found").alias("found"),
            F.count_if(F.coalesce(scored, F.lit(False))).alias("scored"),
            F.avg(F.when(scored, F.col("FanDuelPts"))).alias("mean_score"),
            F.max("added").alias("last_added"),
        )
    )


def player_game_counts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per non-NULL player text: clean games, first and last dates, distinct teams."""
    clean = clean_rows(spark, base_dir).where(F.col("player").isNotNull())
    return clean.groupBy("player").agg(
        F.count(F.lit(1)).alias("games"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count_distinct("team_id").alias("teams"),
    )


def shared_player_dates_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """(player, date) pairs with two or more clean rows, where history order falls to row_id."""
    clean = clean_rows(spark, base_dir).where(F.col("player").isNotNull())
    return (
        clean.groupBy("player", "date")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.min("row_id").alias("min_row_id"),
            F.max("row_id").alias("max_row_id"),
            F.count_distinct("FanDuelPts").alias("distinct_scores"),
        )
        .where(F.col("rows") >= 2)
    )


def holdout_summary(
    clean: DataFrame, rules=SPLIT_RULES, cutoff: str = SPLIT_DATE
) -> DataFrame:
    """Per split rule: sizes of both sides, training players, and the test values training never saw.

    A value is missing from a rule's training side exactly when its first clean date falls on
    that rule's test side, so one first-date aggregate per column (one row per value, combined on
    the map side) serves every rule, and one conditional-count pass over the rows gives all sizes.
    """
    columns = ("player", "team_id", "opp_id")
    rows = clean.select(*columns, "game_location", "date")
    for c in columns:
        first = clean.where(F.col(c).isNotNull()).groupBy(c).agg(F.min("date").alias(f"_first_{c}"))
        rows = rows.join(first, c, "left")
    per_rule = []
    for rule in rules:
        train = is_train(rule, cutoff)
        unseen = [F.col(c).isNotNull() & ~is_train(rule, cutoff, col=f"_first_{c}") for c in columns]
        per_rule.append(
            F.struct(
                F.lit(rule).alias("split"),
                F.count_if(train).alias("n_train"),
                F.count_if(~train).alias("n_test"),
                F.count_distinct(F.when(train, F.col("player"))).alias("train_players"),
                F.count_distinct(F.when(~train & unseen[0], F.col("player"))).alias(
                    "unseen_test_players"
                ),
                F.count_if(~train & (unseen[0] | unseen[1] | unseen[2])).alias("unseen_test_rows"),
                F.count_if(F.col("game_location").isNull()).alias("null_location_rows"),
            )
        )
    return rows.agg(F.array(*per_rule).alias("_rules")).select(F.inline("_rules"))


def holdout_summary_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Both split rules' sizes, training players, and unseen test players and rows."""
    return holdout_summary(clean_rows(spark, base_dir))


TEAM_TOTALS_CONSISTENCY_SQL = f"""
WITH latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY date, player, team_id, opp_id, game_location, ranker
      ORDER BY ingested_at DESC, row_id DESC) AS rn
    FROM ({TYPED_VIEW_SQL}) t) x
  WHERE rn = 1
),
players AS (
  SELECT game_date, team_id, opp_id, count(*) AS player_lines,
         count(*) FILTER (WHERE FanDuelPts IS NOT NULL AND NOT isnan(FanDuelPts)) AS scored_lines,
         sum(FanDuelPts) FILTER (WHERE FanDuelPts IS NOT NULL AND NOT isnan(FanDuelPts))
           AS player_points
  FROM latest
  WHERE player IS NOT NULL AND player NOT IN ('{TEAM_TOTALS}', '{HEADER_PLAYER}')
  GROUP BY ALL
),
teams AS (
  SELECT row_id, game_date, team_id, opp_id,
         CASE WHEN NOT isnan(FanDuelPts) THEN FanDuelPts END AS team_points
  FROM latest WHERE player = '{TEAM_TOTALS}'
)
SELECT t.row_id, t.game_date AS date, t.team_id, t.opp_id, t.team_points,
       coalesce(p.player_lines, 0) AS player_lines, coalesce(p.scored_lines, 0) AS scored_lines,
       p.player_points, t.team_points - p.player_points AS difference,
       CASE WHEN t.game_date IS NULL OR t.team_id IS NULL OR t.opp_id IS NULL THEN 'incomplete_key'
            WHEN t.team_points IS NULL THEN 'team_score_missing'
            WHEN p.player_lines IS NULL THEN 'no_player_lines'
            WHEN p.scored_lines < p.player_lines THEN 'player_scores_missing'
            WHEN abs(t.team_points - p.player_points) <= {TOTALS_TOLERANCE} THEN 'consistent'
            ELSE 'mismatch' END AS status
FROM teams t LEFT JOIN players p
  ON t.game_date = p.game_date AND t.team_id = p.team_id AND t.opp_id = p.opp_id
"""


def team_totals_consistency_job(
    spark: SparkSession, base_dir: str, tolerance: float = TOTALS_TOLERANCE
) -> DataFrame:
    """Compare each team-total line with the sum of that team's player lines in the same game.

    Re-scraped copies are merged to their latest version first. A game is matched by date, own
    team and opponent (the log carries no game id). ``status`` names the first problem found:
    an incomplete key, a missing team score, no player lines at all, unscored player lines, or a
    points gap above ``tolerance``; otherwise the line is consistent.

    Player lines are summed per (date, team, opponent) with map-side combined aggregates before
    the join, so the hot team-total key never meets a large group of rows.
    """
    raw = scan_game_log(spark, base_dir).select(*GAME_IDENTITY, "row_id", "FanDuelPts", "ingested_at")
    latest = latest_versions(raw, GAME_IDENTITY).withColumn("game_date", parse_game_date("date"))
    key = ["game_date", "team_id", "opp_id"]
    scored = is_present("FanDuelPts")
    players = (
        latest.where(F.col("player").isNotNull() & ~F.col("player").isin(TEAM_TOTALS, HEADER_PLAYER))
        .where(F.col("game_date").isNotNull() & F.col("team_id").isNotNull() & F.col("opp_id").isNotNull())
        .groupBy(*key)
        .agg(
            F.count(F.lit(1)).alias("player_lines"),
            F.count_if(scored).alias("scored_lines"),
            F.sum(F.when(scored, F.col("FanDuelPts"))).alias("player_points"),
        )
    )
    teams = latest.where(F.col("player") == TEAM_TOTALS).select(
        "row_id", *key, F.when(~F.isnan("FanDuelPts"), F.col("FanDuelPts")).alias("team_points")
    )
    joined = teams.join(players, key, "left")
    difference = F.col("team_points") - F.col("player_points")
    status = (
        F.when(
            F.col("game_date").isNull() | F.col("team_id").isNull() | F.col("opp_id").isNull(),
            "incomplete_key",
        )
        .when(F.col("team_points").isNull(), "team_score_missing")
        .when(F.col("player_lines").isNull(), "no_player_lines")
        .when(F.col("scored_lines") < F.col("player_lines"), "player_scores_missing")
        .when(F.abs(difference) <= F.lit(tolerance), "consistent")
        .otherwise("mismatch")
    )
    return joined.select(
        "row_id",
        F.col("game_date").alias("date"),
        "team_id",
        "opp_id",
        "team_points",
        F.coalesce("player_lines", F.lit(0)).alias("player_lines"),
        F.coalesce("scored_lines", F.lit(0)).alias("scored_lines"),
        "player_points",
        difference.alias("difference"),
        status.alias("status"),
    )
