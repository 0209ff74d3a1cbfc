"""Jobs over stored model predictions: error metrics, pairings, coverage and the run report.

Predictions are matched to game rows by ``row_id`` only, never by position. Exact repeated
prediction rows count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtcast.functions import is_present, parse_game_date
from courtcast.operators import evaluation, ordering
from courtcast.operators.splits import cutoff_day
from courtcast.plans.cleaning import CLEAN_ROWS_SQL, clean_rows, source_tag
from courtcast.sources import DEFAULT_DATABASE, read_table, scan_game_log, write_table
from courtcast.spec import ROW_ID, TARGET

DEFAULT_RUN = 1

# Stored pairs of one run: distinct prediction rows joined to their game rows, missing values out.
_PAIRS_SQL = """
SELECT p.experiment_id, p.row_id, g.FanDuelPts AS label, p.prediction, g.player, g.date
FROM (SELECT DISTINCT * FROM model_predictions) p JOIN game_log g USING (row_id)
WHERE p.prediction IS NOT NULL AND NOT isnan(p.prediction)
  AND g.FanDuelPts IS NOT NULL AND NOT isnan(g.FanDuelPts)
"""

MEAN_ABSOLUTE_ERROR_SQL = f"""
SELECT count(*) AS n, avg(abs(label - prediction)) AS mae
FROM ({_PAIRS_SQL}) x WHERE experiment_id = 1
"""

ROOT_MEAN_SQUARED_ERROR_SQL = f"""
SELECT avg((label - prediction) * (label - prediction)) AS mse,
       sqrt(avg((label - prediction) * (label - prediction))) AS rmse
FROM ({_PAIRS_SQL}) x WHERE experiment_id = 1
"""

ACTUAL_VS_PREDICTED_SQL = """
SELECT p.row_id, g.FanDuelPts AS Actual, p.prediction AS Pred
FROM (SELECT DISTINCT row_id, prediction FROM model_predictions WHERE experiment_id = 1) p
JOIN game_log g USING (row_id)
"""

ERROR_BY_PLAYER_SQL = f"""
SELECT player, count(*) AS n, avg(abs(label - prediction)) AS mae,
       sqrt(avg((label - prediction) * (label - prediction))) AS rmse,
       avg(prediction - label) AS bias
FROM ({_PAIRS_SQL}) x WHERE experiment_id = 1
GROUP BY player
"""

EVALUATE_STORED_PREDICTIONS_SQL = f"""
SELECT experiment_id, count(*) AS n, avg(abs(label - prediction)) AS mae,
       avg((label - prediction) * (label - prediction)) AS mse,
       sqrt(avg((label - prediction) * (label - prediction))) AS rmse
FROM ({_PAIRS_SQL}) x
GROUP BY experiment_id
"""

EXPERIMENT_REPORT_SQL = f"""
WITH m AS ({EVALUATE_STORED_PREDICTIONS_SQL})
SELECT e.experiment_id, e.name, e.model, e.split_rule, e.cutoff,
       coalesce(m.n, 0) AS n, m.mae, m.rmse,
       CASE WHEN m.rmse IS NOT NULL THEN
         CAST(dense_rank() OVER (PARTITION BY m.rmse IS NULL ORDER BY m.rmse) AS INTEGER) END AS rank
FROM experiments e LEFT JOIN m USING (experiment_id)
"""

PREDICTION_SERIES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY date DESC, row_id DESC, prediction DESC) AS BIGINT) AS pos,
       row_id, date, label AS Actual, prediction AS Pred
FROM (
  SELECT row_id, label, prediction,
         CAST(try_strptime(date, '%Y-%m-%d') AS TIMESTAMP) AS date
  FROM ({_PAIRS_SQL}) x
  WHERE experiment_id = 1 AND regexp_full_match(date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
) y
WHERE date IS NOT NULL
"""

STORED_PREDICTION_DRIFT_SQL = f"""
WITH x AS (
  SELECT experiment_id, label, prediction,
         CAST(date_trunc('month', CAST(try_strptime(date, '%Y-%m-%d') AS TIMESTAMP)) AS DATE) AS month
  FROM ({_PAIRS_SQL}) p
  WHERE regexp_full_match(date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
    AND try_strptime(date, '%Y-%m-%d') IS NOT NULL
),
m AS (
  SELECT experiment_id, month, count(*) AS n, avg(abs(label - prediction)) AS mae,
         sqrt(avg((label - prediction) * (label - prediction))) AS rmse,
         avg(prediction - label) AS bias
  FROM x GROUP BY experiment_id, month
)
SELECT m.experiment_id, m.month,
       CAST((year(m.month) * 12 + month(m.month)) - (year(e.cut) * 12 + month(e.cut)) AS INTEGER)
         AS months_after_cutoff,
       m.n, m.mae, m.rmse, m.bias
FROM m LEFT JOIN (SELECT experiment_id, CAST(cutoff AS DATE) AS cut FROM experiments) e
  USING (experiment_id)
"""

SELECT_ROWS_BY_ID_SQL = """
SELECT * FROM game_log
WHERE row_id IN (SELECT row_id FROM row_selections WHERE list_name = 'disputed_scores')
"""

PREDICTION_COVERAGE_SQL = f"""
WITH c AS ({CLEAN_ROWS_SQL}),
runs AS (
  SELECT experiment_id, split_rule, CAST(cutoff AS TIMESTAMP) AS cut FROM experiments),
test_side AS (
  SELECT r.experiment_id, c.row_id FROM runs r JOIN c
    ON (r.split_rule = 'before' AND c.date >= r.cut) OR (r.split_rule = 'through' AND c.date > r.cut)),
predicted AS (SELECT DISTINCT experiment_id, row_id FROM model_predictions)
SELECT r.experiment_id,
       (SELECT count(*) FROM test_side t WHERE t.experiment_id = r.experiment_id) AS test_rows,
       (SELECT count(*) FROM test_side t JOIN predicted p USING (experiment_id, row_id)
         WHERE t.experiment_id = r.experiment_id) AS scored_rows,
       (SELECT count(*) FROM predicted p WHERE p.experiment_id = r.experiment_id
         AND NOT EXISTS (SELECT 1 FROM test_side t
                         WHERE t.experiment_id = p.experiment_id AND t.row_id = p.row_id)) AS extra_rows
FROM runs r
"""


def _pairs(spark: SparkSession, base_dir: str, experiment_id: int | None, keep=()) -> DataFrame:
    return evaluation.stored_prediction_pairs(
        read_table(spark, base_dir, "model_predictions"),
        scan_game_log(spark, base_dir),
        experiment_id,
        keep,
    )


def mean_absolute_error_job(
    spark: SparkSession, base_dir: str, experiment_id: int = DEFAULT_RUN
) -> DataFrame:
    """n and mae of one run's stored predictions against the game log."""
    return evaluation.mean_absolute_error(_pairs(spark, base_dir, experiment_id))


def root_mean_squared_error_job(
    spark: SparkSession, base_dir: str, experiment_id: int = DEFAULT_RUN
) -> DataFrame:
    """mse and rmse of one run's stored predictions against the game log."""
    return evaluation.root_mean_squared_error(_pairs(spark, base_dir, experiment_id))


def actual_vs_predicted_job(
    spark: SparkSession, base_dir: str, experiment_id: int = DEFAULT_RUN
) -> DataFrame:
    """Each distinct (row_id, prediction) of one run next to the game's actual score.

    Missing values stay as they are; predictions naming no game row are left out.
    """
    preds = (
        read_table(spark, base_dir, "model_predictions")
        .where(F.col("experiment_id") == F.lit(experiment_id))
        .select("row_id", "prediction")
        .distinct()
    )
    games = scan_game_log(spark, base_dir).select("row_id", "FanDuelPts")
    return preds.join(games, "row_id").select(
        "row_id", F.col("FanDuelPts").alias("Actual"), F.col("prediction").alias("Pred")
    )


def error_by_player_job(
    spark: SparkSession, base_dir: str, experiment_id: int = DEFAULT_RUN
) -> DataFrame:
    """One run's stored-prediction error per exact player text (NULL players form one group)."""
    pairs = _pairs(spark, base_dir, experiment_id, keep=("player",))
    return evaluation.regression_metrics(
        pairs, by=("player",), metrics=("n", "mae", "rmse", "bias")
    )


def stored_prediction_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """n, mae, mse and rmse per run that has at least one valid pair (registered or not)."""
    return evaluation.regression_metrics(
        _pairs(spark, base_dir, None), by=("experiment_id",), metrics=("n", "mae", "mse", "rmse")
    )


def evaluate_stored_predictions_job(
    spark: SparkSession, base_dir: str, database: str = DEFAULT_DATABASE
) -> DataFrame:
    """Stored-prediction metrics per run, written as a table that a rerun replaces."""
    metrics = stored_prediction_metrics(spark, base_dir)
    return write_table(metrics, f"stored_prediction_metrics_{source_tag(base_dir)}", database)


def experiment_report_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The run registry with each run's stored-prediction error, dense-ranked by rmse."""
    runs = read_table(spark, base_dir, "experiments").select(
        "experiment_id", "name", "model", "split_rule", "cutoff"
    )
    metrics = stored_prediction_metrics(spark, base_dir).select("experiment_id", "n", "mae", "rmse")
    # The registry is a fixed, small table: ranking its rows in one window is cheap.
    by_rmse = Window.partitionBy(F.col("rmse").isNull()).orderBy("rmse")
    report = runs.join(metrics, "experiment_id", "left")
    return report.select(
        "experiment_id",
        "name",
        "model",
        "split_rule",
        "cutoff",
        F.coalesce("n", F.lit(0)).cast("long").alias("n"),
        "mae",
        "rmse",
        F.when(F.col("rmse").isNotNull(), F.dense_rank().over(by_rmse)).cast("int").alias("rank"),
    )


def prediction_series_job(
    spark: SparkSession, base_dir: str, experiment_id: int = DEFAULT_RUN
) -> DataFrame:
    """One run's scored test rows, newest first, numbered 1 to n: the data behind the chart."""
    pairs = _pairs(spark, base_dir, experiment_id, keep=("date",))
    dated = pairs.withColumn("date", parse_game_date("date")).where(F.col("date").isNotNull())
    numbered = ordering.position_newest_first(dated, then_desc=("prediction",), start=1)
    return numbered.select(
        "pos", "row_id", "date", F.col("label").alias("Actual"), F.col("prediction").alias("Pred")
    )


def stored_prediction_drift_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored-prediction error per run and calendar month of the game, with the month's distance
    from the run's cutoff, to see whether a run degrades as games move away from its training data.

    Pairs whose game date does not parse are left out; runs missing from the registry keep their
    rows with a NULL distance. Metrics are aggregated first, so the registry join sees one row
    per run and month.
    """
    pairs = _pairs(spark, base_dir, None, keep=("date",))
    monthly = pairs.select(
        "experiment_id", "label", "prediction",
        F.trunc(parse_game_date("date"), "month").alias("month"),
    ).where(F.col("month").isNotNull())
    metrics = evaluation.regression_metrics(
        monthly, by=("experiment_id", "month"), metrics=("n", "mae", "rmse", "bias")
    )
    runs = read_table(spark, base_dir, "experiments").select(
        "experiment_id", F.to_date("cutoff").alias("cut")
    )
    return metrics.join(runs, "experiment_id", "left").select(
        "experiment_id",
        "month",
        (_month_number("month") - _month_number("cut")).cast("int").alias("months_after_cutoff"),
        "n",
        "mae",
        "rmse",
        "bias",
    )


def _month_number(day: str):
    """Months since year 0 of a date column, so month distances are plain differences."""
    return F.year(day) * 12 + F.month(day)


def select_rows_by_id(rows: DataFrame, ids: DataFrame, key: str = "row_id") -> DataFrame:
    """Rows whose ``key`` appears in ``ids`` (each row once, however often its id is listed)."""
    return rows.join(ids.select(key), key, "left_semi")


def select_rows_by_id_job(
    spark: SparkSession, base_dir: str, list_name: str = "disputed_scores"
) -> DataFrame:
    """The game rows named on one hand-kept list, all columns unchanged."""
    picks = read_table(spark, base_dir, "row_selections").where(F.col("list_name") == list_name)
    return select_rows_by_id(scan_game_log(spark, base_dir), picks)


def prediction_coverage_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per registered run: its test-side size, how much of it was scored, and predictions outside it.

    The registry is small and fixed, so its runs become conditional counts in one pass over the
    clean log instead of a join of every run with every row.
    """
    experiments = read_table(spark, base_dir, "experiments")
    registry = experiments.select("experiment_id", "split_rule", "cutoff").collect()
    clean = clean_rows(spark, base_dir).select("row_id", "date")
    per_run_counts = [
        F.struct(
            F.lit(r.experiment_id).cast("long").alias("experiment_id"),
            F.count_if(_on_test_side(F.col("date"), r.split_rule, cutoff_day(r.cutoff))).alias("n"),
        )
        for r in registry
    ]
    test_rows = clean.agg(F.array(*per_run_counts).alias("runs")) if registry else None
    test_rows = (
        test_rows.select(F.inline("runs")).withColumnRenamed("n", "test_rows")
        if registry
        else experiments.select("experiment_id", F.lit(0).cast("long").alias("test_rows"))
    )

    runs = experiments.select(
        "experiment_id", "split_rule", cutoff_day(F.col("cutoff")).alias("cut")
    )
    predicted = (
        read_table(spark, base_dir, "model_predictions").select("experiment_id", "row_id").distinct()
    )
    # The registry is a fixed handful of rows: a broadcast with a known bound.
    tagged = predicted.join(F.broadcast(runs), "experiment_id").join(clean, "row_id", "left")
    on_test = F.coalesce(
        (F.col("split_rule") == "before") & (F.col("date") >= F.col("cut"))
        | (F.col("split_rule") == "through") & (F.col("date") > F.col("cut")),
        F.lit(False),
    )
    per_run = tagged.groupBy("experiment_id").agg(
        F.count_if(on_test).alias("scored_rows"), F.count_if(~on_test).alias("extra_rows")
    )
    return (
        experiments.select("experiment_id")
        .join(test_rows, "experiment_id", "left")
        .join(per_run, "experiment_id", "left")
        .select(
            "experiment_id",
            F.coalesce("test_rows", F.lit(0)).cast("long").alias("test_rows"),
            F.coalesce("scored_rows", F.lit(0)).cast("long").alias("scored_rows"),
            F.coalesce("extra_rows", F.lit(0)).cast("long").alias("extra_rows"),
        )
    )


def _on_test_side(date, rule: str, cut):
    if rule == "before":
        return date >= cut
    if rule == "through":
        return date > cut
    return F.lit(False)


COMPARE_RUNS_PAIRWISE_SQL = """
WITH p AS (
  SELECT experiment_id AS run, row_id, prediction,
         row_number() OVER (PARTITION BY experiment_id, row_id ORDER BY scored_at DESC, prediction DESC) AS version
  FROM model_predictions WHERE prediction IS NOT NULL AND NOT isnan(prediction)),
e AS (
  SELECT run, row_id, prediction - FanDuelPts AS error FROM p JOIN game_log USING (row_id)
  WHERE version = 1 AND FanDuelPts IS NOT NULL AND NOT isnan(FanDuelPts))
SELECT a.run AS run_a, b.run AS run_b, count(*) AS n, avg(abs(a.error)) AS mae_a, avg(abs(b.error)) AS mae_b,
       stddev_samp(abs(a.error) - abs(b.error)) / sqrt(count(*)) AS std_error,
       avg(abs(a.error + b.error) / 2) AS mae_blend
FROM e a JOIN e b ON a.row_id = b.row_id AND a.run < b.run
GROUP BY a.run, b.run
"""


def compare_runs(predictions: DataFrame, game_log: DataFrame) -> DataFrame:
    """(run_a, run_b, n, mae_a, mae_b, std_error, mae_blend) for every two runs, over the games that both
    predicted: their errors, the standard error of the difference, and the error of their average.

    A run's latest prediction of a game counts, of equally late ones the larger. The pairs are formed
    inside one row for each game, which holds an entry for each run, and are added up before they are
    shuffled.
    """
    latest = predictions.where(is_present("prediction")).groupBy("experiment_id", ROW_ID)
    latest = latest.agg(F.max(F.struct("scored_at", "prediction"))["prediction"].alias("prediction"))
    scores = game_log.where(is_present(TARGET)).select(ROW_ID, TARGET)
    entry = F.struct(F.col("experiment_id").alias("run"), (F.col("prediction") - F.col(TARGET)).alias("error"))
    games = latest.join(scores, ROW_ID).groupBy(ROW_ID).agg(F.collect_list(entry).alias("runs"))

    def pairs(a):
        later = F.filter("runs", lambda b: b["run"] > a["run"])
        return F.transform(later, lambda b: F.struct(a.alias("a"), b.alias("b")))

    both = games.select(F.inline(F.flatten(F.transform("runs", pairs))))
    a, b = F.col("a.error"), F.col("b.error")
    return both.groupBy(F.col("a.run").alias("run_a"), F.col("b.run").alias("run_b")).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.abs(a)).alias("mae_a"),
        F.avg(F.abs(b)).alias("mae_b"),
        (F.stddev_samp(F.abs(a) - F.abs(b)) / F.sqrt(F.count(F.lit(1)))).alias("std_error"),
        F.avg(F.abs(a + b) / 2).alias("mae_blend"),
    )


def compare_runs_pairwise_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every two runs with stored predictions, compared on the games that both predicted."""
    return compare_runs(read_table(spark, base_dir, "model_predictions"), scan_game_log(spark, base_dir))
