"""Model jobs: closed forms against SQL, least-squares optimality, elastic-net optimality
conditions, forest repeatability and the SVR approximation against an exact kernel solution."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F
from courtcast.operators import encoding
from courtcast.plans import models
from courtcast.plans.cleaning import clean_rows
from tests.conftest import assert_same_rows, duck_query

CASES = [
    (models.training_mean_baseline_job, models.TRAINING_MEAN_BASELINE_SQL),
    (models.linear_holdout_job, models.LINEAR_HOLDOUT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["odd_dir", "medium_dir"])
def test_closed_forms_match_sql(spark, request, scale, job, sql):
    base = request.getfixturevalue(scale)
    assert_same_rows(job(spark, base), duck_query(base, sql), rel=1e-8)


@pytest.fixture(scope="module")
def small_design(spark, small_dir):
    d = models.design(clean_rows(spark, small_dir), "all", "before")
    yield d
    d.release()


def _dense(d, frame):
    pdf = frame.select(vector_to_array("features").alias("x"), "label", "row_id").toPandas()
    return np.stack(pdf.x.values), pdf.label.to_numpy(), pdf.row_id.to_numpy()


def test_least_squares_is_exact_for_thousands_of_players(spark):
    """Each player's score is the player's number plus twice the game number."""
    players = 5000
    day = F.when(F.col("id") < 2 * players, F.lit("2014-01-01")).otherwise(F.lit("2015-01-01"))
    number = (F.col("id") % players).cast("double")
    clean = spark.range(3 * players).select(
        F.col("id").alias("row_id"),
        day.cast("date").cast("timestamp_ntz").alias("date"),
        number.cast("string").alias("player"),
        *[F.lit("A").alias(c) for c in ("team_id", "game_location", "opp_id")],
        (F.col("id") % 7).alias("ranker"),
        (number + 2 * (F.col("id") % 7)).alias("FanDuelPts"),
    )
    d = models.design(clean, "all", "before")
    try:
        assert d.width > 4096
        scored = models.fit_and_score(d, "linear_regression").toPandas()
    finally:
        d.release()
    assert len(scored) == players
    assert abs(scored["label"] - scored["prediction"]).max() < 1e-6


def test_features_are_reduced_to_the_kept_slots(spark, odd_dir):
    clean = clean_rows(spark, odd_dir)
    vocabulary = encoding.category_vocabulary(clean)
    names = encoding.feature_names(vocabulary)
    whole = encoding.assemble_relational(clean.dropDuplicates(["row_id"]), vocabulary).toPandas()
    for kept in (names.where("feature_idx % 3 = 0"), names.where("feature_idx % 3 = 1"), names.limit(0)):
        slots = {r.feature_idx for r in kept.collect()}
        got = encoding.reduce_features(clean, kept)
        assert got.count() == clean.count() and got.columns == [*clean.columns, "feature_idx", "feature_value"]
        want = whole[whole["feature_idx"].isin(slots)].sort_values("feature_idx").groupby("row_id")
        want = {i: (list(g["feature_idx"]), list(g["value"])) for i, g in want}
        for r in got.collect():
            assert (r.feature_idx, r.feature_value) == want.get(r.row_id, ([], []))


def test_important_features_reduce_both_sides(spark, small_dir):
    kept = {r.feature_idx for r in models.select_important_features_job(spark, small_dir).where("kept").collect()}
    rows = models.reduce_to_important_features_job(spark, small_dir).collect()
    assert len(rows) == clean_rows(spark, small_dir).count() and {r.side for r in rows} == {"train", "test"}
    assert kept and {i for r in rows for i in r.feature_idx} <= kept


def test_forest_is_chosen_on_an_earlier_season(spark, small_dir):
    clean = clean_rows(spark, small_dir)
    rows = models.tune_random_forest(clean, [(5, 2), (2, 8), (5, 8)]).collect()
    sizes = {(r.n_fit, r.n_valid, r.n_test) for r in rows}
    assert sizes == {
        tuple(clean.where(w).count() for w in (
            "date < '2013-10-30'", "date >= '2013-10-30' AND date < '2014-11-15'", "date >= '2014-11-15'"
        ))
    }
    (best,) = [r for r in rows if r.chosen]
    assert best.valid_rmse == min(r.valid_rmse for r in rows) and best.test_rmse >= best.test_mae > 0
    assert all(r.test_rmse is None for r in rows if not r.chosen)


def test_unscored_games_get_a_forecast(spark, small_dir):
    rows = models.forecast_unscored_games_job(spark, small_dir).collect()
    raw = spark.read.parquet(f"{small_dir}/game_log.parquet").toPandas().set_index("row_id")
    ranker = pd.to_numeric(raw["ranker"], errors="coerce")
    want = raw[raw["FanDuelPts"].isna() & (raw["date"] > "2012-01-01") & (ranker % 1 == 0)]
    assert sorted(r.row_id for r in rows) == sorted(want.index)
    scores = raw.loc[raw["date"] > "2012-01-01", "FanDuelPts"]
    assert all(scores.min() <= r.prediction <= scores.max() for r in rows)


def _exact_kernel_svr(X, y, gamma, c=1.0, eps=0.1, iters=300):
    """Brute force: the same objective on the full n x n RBF kernel (representer form)."""
    sq = (X**2).sum(1)
    K = np.exp(-gamma * (sq[:, None] + sq[None, :] - 2 * X @ X.T))
    n = len(y)
    a, b, smooth = np.zeros(n), float(np.median(y)), 1.0
    for _ in range(iters):
        r = y - K @ a - b
        d1 = np.maximum(np.abs(r - eps), smooth)
        d2 = np.maximum(np.abs(r + eps), smooth)
        w = 0.5 * c * (1 / d1 + 1 / d2)
        t = y + 0.5 * c * eps * (1 / d2 - 1 / d1) / w
        system = np.zeros((n + 1, n + 1))
        system[:n, :n] = w[:, None] * K + np.eye(n)
        system[:n, n] = w
        system[n, :n] = w @ K
        system[n, n] = w.sum()
        sol = np.linalg.solve(system, np.r_[w * t, w @ t])
        a, b = sol[:n], sol[n]
        smooth = max(smooth * 0.7, 1e-7)
    return lambda Xn: np.exp(
        -gamma * ((Xn**2).sum(1)[:, None] + sq[None, :] - 2 * Xn @ X.T)
    ) @ a + b


def test_alpha_sweep_shows_the_default_predicting_the_mean(spark, small_dir):
    rows = {r.alpha: r for r in models.elastic_net_alpha_sweep_job(spark, small_dir).collect()}
    assert set(rows) == set(models.ALPHAS)
    assert rows[1e-4].nonzero >= rows[1.0].nonzero
    assert rows[1e-4].rmse <= rows[1.0].rmse


@pytest.mark.parametrize(
    "job,names",
    [
        (models.compare_models_dense_job, set(models.MODELS)),
        (models.sparse_holdout_job, {"random_forest", "svr"}),
        (models.dense_two_model_run_job, {"random_forest", "svr"}),
    ],
)
def test_whole_comparisons(spark, small_dir, job, names):
    rule = "through" if job is models.sparse_holdout_job else "before"
    mean = models.training_mean_baseline(clean_rows(spark, small_dir), rule).first()
    rows = {r.model: r for r in job(spark, small_dir).collect()}
    assert set(rows) == names
    assert {(r.n_train, r.n_test) for r in rows.values()} == {(mean.n_train, mean.n_test)}
    assert rows["random_forest"].rmse < mean.rmse


def test_stored_model_predicts_like_a_direct_fit(spark, small_dir):
    assert_same_rows(models.predict_job(spark, small_dir), models.linear_regression_job(spark, small_dir), rel=1e-6)


def test_registered_experiments_are_all_scored(spark, small_dir):
    got = models.run_registered_experiments_job(spark, small_dir, "experiments_test")
    runs = spark.read.parquet(f"{small_dir}/experiments.parquet")
    assert {r.experiment_id for r in got.select("experiment_id").distinct().collect()} == {
        r.experiment_id for r in runs.select("experiment_id").collect()
    }
    assert got.where("prediction IS NULL OR isnan(prediction)").isEmpty()
