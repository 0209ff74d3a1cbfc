"""Player history windows: reference SQL, hand-computed values, the chunked hot-player path and
the no-look-ahead law."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from courtcast.functions import season_start_year
from courtcast.operators import history, smoothing
from courtcast.operators.ordering import position_newest_first
from courtcast.plans import history as jobs
from courtcast.plans.cleaning import clean_rows
from tests.conftest import assert_same_rows, duck_query

CASES = [
    (jobs.previous_game_job, jobs.PREVIOUS_GAME_SQL),
    (jobs.rolling_mean_trailing_job, jobs.ROLLING_MEAN_TRAILING_SQL),
    (jobs.rolling_mean_forward_job, jobs.ROLLING_MEAN_FORWARD_SQL),
    (jobs.player_history_features_job, jobs.PLAYER_HISTORY_FEATURES_SQL),
    (jobs.player_form_by_season_job, jobs.PLAYER_FORM_BY_SEASON_SQL),
    (jobs.features_known_before_game_job, jobs.FEATURES_KNOWN_BEFORE_GAME_SQL),
    (jobs.row_position_job, jobs.ROW_POSITION_SQL),
    (jobs.sort_newest_first_job, jobs.SORT_NEWEST_FIRST_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_same_rows(job(spark, odd_dir), duck_query(odd_dir, sql))


def _games(spark, scores, player="ann", start_id=0):
    rows = [
        (start_id + i, player, dt.datetime(2014, 1, 1) + dt.timedelta(days=i), float(s))
        for i, s in enumerate(scores)
    ]
    return spark.createDataFrame(rows, "row_id long, player string, date timestamp_ntz, FanDuelPts double")


def test_hand_computed_history(spark):
    df = _games(spark, [10, 20, 30, 40, 80])
    out = history.player_history(df, sizes=(3,), forward=True).orderBy("row_id").collect()
    assert [r.prev for r in out] == [None, 10, 20, 30, 40]
    assert [r.last3 for r in out] == [None, None, None, 20, 30]
    assert [r.fwd3 for r in out] == [None, 20, 30, None, None]


def _plain_history(df, sizes):
    """The same features through a single window per player: the brute-force reference."""
    w = Window.partitionBy("player").orderBy("date", "row_id")
    cols = [F.when(F.col("player").isNotNull(), F.lag("FanDuelPts").over(w)).alias("prev")]
    for n in sizes:
        back = w.rowsBetween(-n, -1)
        fwd = w.rowsBetween(-1, n - 2)
        reach = w.rowsBetween(-1, n - 1)
        cols.append(
            F.when(
                F.col("player").isNotNull() & (F.count("FanDuelPts").over(back) == n),
                F.avg("FanDuelPts").over(back),
            ).alias(f"last{n}")
        )
        cols.append(
            F.when(
                F.col("player").isNotNull() & (F.count("FanDuelPts").over(reach) == n + 1),
                F.avg("FanDuelPts").over(fwd),
            ).alias(f"fwd{n}")
        )
    return df.select("*", *cols)


@pytest.mark.parametrize("hot_rows", [7, 40, 500])
def test_chunked_hot_players_equal_the_plain_window(spark, odd_dir, hot_rows):
    clean = clean_rows(spark, odd_dir).select("row_id", "player", "date", "FanDuelPts")
    sizes = (3, 10, 30)
    got = history.player_history(clean, sizes, forward=True, hot_rows=hot_rows)
    want = _plain_history(clean, sizes)
    cols = ["row_id", "prev"] + [f"{k}{n}" for n in sizes for k in ("last", "fwd")]
    assert_same_rows(got.select(*cols), want.select(*cols))


def test_tiny_chunks_with_ties_and_a_null_player(spark):
    rows = []
    for i in range(60):
        day = dt.datetime(2014, 1, 1) + dt.timedelta(days=i // 3)  # three games share each date
        rows.append((1000 - i, "hot", day, float(i % 7)))
    rows += [(5000, None, dt.datetime(2014, 1, 1), 3.0), (5001, "solo", dt.datetime(2014, 1, 2), 4.0)]
    df = spark.createDataFrame(rows, "row_id long, player string, date timestamp_ntz, FanDuelPts double")
    got = history.player_history(df, (3, 10), forward=True, hot_rows=2)
    want = _plain_history(df, (3, 10))
    cols = ["row_id", "prev", "last3", "last10", "fwd3", "fwd10"]
    assert_same_rows(got.select(*cols), want.select(*cols))


def test_trailing_means_never_look_ahead(spark):
    base = [10, 20, 30, 40, 80, 5, 7]
    changed = base[:4] + [999, 999, 999]  # change game 4 and every later game
    a = history.rolling_mean_trailing(_games(spark, base), sizes=(3,)).orderBy("row_id")
    b = history.rolling_mean_trailing(_games(spark, changed), sizes=(3,)).orderBy("row_id")
    assert [r.last3 for r in a.collect()][:5] == [r.last3 for r in b.collect()][:5]


def test_season_history_restarts_each_season(spark):
    days = [dt.datetime(2013, 11, 1), dt.datetime(2013, 12, 1), dt.datetime(2014, 4, 10),
            dt.datetime(2014, 10, 30), dt.datetime(2014, 11, 2)]
    rows = [(i, "ann", d, float(10 * (i + 1))) for i, d in enumerate(days)]
    df = spark.createDataFrame(rows, "row_id long, player string, date timestamp_ntz, FanDuelPts double")
    df = df.withColumn("season", season_start_year("date"))
    out = history.season_history(df, sizes=(2,)).orderBy("row_id").collect()
    assert [r.season for r in out] == [2013, 2013, 2013, 2014, 2014]
    assert [r.prev for r in out] == [None, 10, 20, None, 40]
    assert [r.last2 for r in out] == [None, None, 15, None, None]


@pytest.mark.parametrize("hot_rows", [5, 60])
def test_chunked_season_history_equals_the_plain_window(spark, odd_dir, hot_rows):
    clean = clean_rows(spark, odd_dir).select("row_id", "player", "date", "FanDuelPts")
    clean = clean.withColumn("season", season_start_year("date"))
    got = history.season_history(clean, (3, 10), hot_rows=hot_rows)
    w = Window.partitionBy("player", "season").orderBy("date", "row_id")
    want = clean.select(
        "row_id",
        F.when(F.col("player").isNotNull(), F.lag("FanDuelPts").over(w)).alias("prev"),
        *[
            F.when(
                F.col("player").isNotNull() & (F.count("FanDuelPts").over(w.rowsBetween(-n, -1)) == n),
                F.avg("FanDuelPts").over(w.rowsBetween(-n, -1)),
            ).alias(f"last{n}")
            for n in (3, 10)
        ],
    )
    assert_same_rows(got.select("row_id", "prev", "last3", "last10"), want)


@pytest.mark.parametrize("hot_rows", [5, None])
def test_rows_without_a_date_stay(spark, hot_rows):
    df = _games(spark, range(50)).withColumn("date", F.when(F.col("row_id") % 5 > 0, F.col("date")))
    got = history.previous_game(df, hot_rows=hot_rows)
    assert_same_rows(got.select("row_id", "prev"), _plain_history(df, ()).select("row_id", "prev"))
    places = position_newest_first(df).orderBy("pos").collect()
    assert [r.pos for r in places] == list(range(50)) and all(r.date is None for r in places[40:])


@pytest.mark.parametrize("hot_rows", [None, 7])
def test_smoothed_forecasts_match_a_plain_loop(spark, odd_dir, hot_rows):
    clean = clean_rows(spark, odd_dir).dropDuplicates(["row_id"])
    got = smoothing.smoothed_forecasts(clean, hot_rows=hot_rows).collect()
    rows = clean.where("player IS NOT NULL").orderBy("player", "date", "row_id").collect()
    levels, want = {}, {}
    for r in rows:
        before = levels.get(r.player)
        want[r.row_id] = before
        y = r.FanDuelPts
        levels[r.player] = [y if before is None else w * y + (1 - w) * before[i] for i, w in enumerate(smoothing.WEIGHTS)]
    assert len(got) == len(want)
    for r in got:
        assert r.forecasts == (want[r.row_id] and pytest.approx(want[r.row_id], abs=1e-9))


def test_series_of_many_players_are_smoothed_together():
    scores, first = np.array([1.0, 2.0, 4.0, 5.0, 6.0, 8.0]), np.array([0, 3, 4])
    before, after = smoothing._levels(scores, first, np.array([[np.nan], [3.0], [np.nan]]), np.array([0.5]))
    np.testing.assert_array_equal(before[:, 0], [np.nan, 1.0, 1.5, 3.0, np.nan, 6.0])
    np.testing.assert_array_equal(after[:, 0], [2.75, 4.0, 7.0])


def test_each_player_has_the_weight_that_did_best(spark, small_dir):
    clean = clean_rows(spark, small_dir)
    series = smoothing.smoothed_forecasts(clean).where("date < '2014-11-15' AND forecasts IS NOT NULL").toPandas()
    alphas = {}
    for player, rows in series.groupby("player"):
        off = np.stack(rows["forecasts"]) - rows["FanDuelPts"].to_numpy()[:, None]
        alphas[player] = smoothing.WEIGHTS[int(np.argmin(np.round((off**2).sum(0), 6)))]
    got = jobs.forecast_by_smoothing_job(spark, small_dir).collect()
    assert got and all(r.alpha == alphas.get(r.player, 0.1) for r in got)
    earlier = clean.toPandas()
    for r in got[:50]:
        scores = earlier[(earlier["player"] == r.player) & (earlier["date"] <= r.date)]["FanDuelPts"]
        assert scores.min() - 1e-9 <= r.prediction <= scores.max() + 1e-9
