"""Data-quality and stored-prediction jobs against their reference SQL, plus laws of each."""

from __future__ import annotations

import datetime as dt

import pytest

from courtcast.operators import ordering
from courtcast.plans import quality, stored
from tests.conftest import assert_same_rows, duck_query

CASES = [
    (quality.game_log_profile_job, quality.GAME_LOG_PROFILE_SQL),
    (quality.dangling_references_job, quality.DANGLING_REFERENCES_SQL),
    (quality.rescrape_corrections_job, quality.RESCRAPE_CORRECTIONS_SQL),
    (quality.arrival_delay_profile_job, quality.ARRIVAL_DELAY_PROFILE_SQL),
    (quality.selection_list_scores_job, quality.SELECTION_LIST_SCORES_SQL),
    (quality.player_game_counts_job, quality.PLAYER_GAME_COUNTS_SQL),
    (quality.shared_player_dates_job, quality.SHARED_PLAYER_DATES_SQL),
    (quality.holdout_summary_job, quality.HOLDOUT_SUMMARY_SQL),
    (stored.mean_absolute_error_job, stored.MEAN_ABSOLUTE_ERROR_SQL),
    (stored.root_mean_squared_error_job, stored.ROOT_MEAN_SQUARED_ERROR_SQL),
    (stored.actual_vs_predicted_job, stored.ACTUAL_VS_PREDICTED_SQL),
    (stored.error_by_player_job, stored.ERROR_BY_PLAYER_SQL),
    (stored.evaluate_stored_predictions_job, stored.EVALUATE_STORED_PREDICTIONS_SQL),
    (stored.experiment_report_job, stored.EXPERIMENT_REPORT_SQL),
    (stored.prediction_series_job, stored.PREDICTION_SERIES_SQL),
    (stored.prediction_coverage_job, stored.PREDICTION_COVERAGE_SQL),
    (stored.select_rows_by_id_job, stored.SELECT_ROWS_BY_ID_SQL),
    (quality.team_totals_consistency_job, quality.TEAM_TOTALS_CONSISTENCY_SQL),
    (stored.stored_prediction_drift_job, stored.STORED_PREDICTION_DRIFT_SQL),
    (stored.compare_runs_pairwise_job, stored.COMPARE_RUNS_PAIRWISE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_same_rows(job(spark, odd_dir), duck_query(odd_dir, sql))


@pytest.mark.parametrize("job,sql", CASES[:8], ids=[c[0].__name__ for c in CASES[:8]])
def test_job_matches_sql_at_small_scale(spark, small_dir, job, sql):
    assert_same_rows(job(spark, small_dir), duck_query(small_dir, sql))


def test_spelling_variants_group_case_blanks_and_unicode_forms(spark, tmp_path):
    from courtcast.spec import GAME_LOG_SCHEMA

    loaded = dt.datetime(2015, 1, 1)
    names = ["Zoë Adams", "Zoë Adams", "ZOË ADAMS ", "zoë adams", "Solo Name", None]
    rows = [(i, "2014-11-01", n, "T1", "H", "T2", "1", 1.0, loaded) for i, n in enumerate(names)]
    base = tmp_path / "tables"
    base.mkdir()
    spark.createDataFrame(rows, GAME_LOG_SCHEMA).write.parquet(str(base / "game_log.parquet"))
    out = quality.player_spelling_variants_job(spark, str(base)).collect()
    assert {r.player for r in out} == set(names[:4])
    assert {r.canonical for r in out} == {"zoë adams"}
    assert all(r.rows == 1 for r in out)


def test_positions_are_dense_across_blocks(spark):
    rows = [(i, dt.datetime(2014, 1, 1 + i % 5), float(i % 3)) for i in range(200)]
    df = spark.createDataFrame(rows, "row_id long, date timestamp_ntz, v double")
    out = ordering.position_newest_first(df, block_ids=16).toPandas()
    expected = sorted(rows, key=lambda r: (r[1], r[0]), reverse=True)
    got = out.sort_values("pos")
    assert list(got.pos) == list(range(200))
    assert list(got.row_id) == [r[0] for r in expected]


def test_sort_newest_first_returns_rows_in_order(spark):
    rows = [(i, dt.datetime(2014, 1, 1 + (7 * i) % 11)) for i in range(50)]
    df = spark.createDataFrame(rows, "row_id long, date timestamp_ntz")
    got = [r.row_id for r in ordering.sort_newest_first(df).collect()]
    assert got == [r[0] for r in sorted(rows, key=lambda r: (r[1], r[0]), reverse=True)]


def test_team_totals_consistency_on_built_rows(spark, tmp_path):
    from courtcast.spec import GAME_LOG_SCHEMA

    # Made-up box-score lines: one game whose team total equals its players' sum (one player
    # re-scraped with a corrected score), one team line whose game has no player lines, and a
    # header line that must be ignored.
    t0 = dt.datetime(2014, 1, 3, 8)
    t1 = dt.datetime(2014, 1, 4, 8)
    rows = [
        (1, "2014-01-02", "Team Totals", "AAA", "H", "BBB", "30", 30.5, t0),
        (2, "2014-01-02", "ann", "AAA", "H", "BBB", "30", 10.0, t0),
        (3, "2014-01-02", "bob", "AAA", "H", "BBB", "30", 15.0, t0),
        (4, "2014-01-02", "bob", "AAA", "H", "BBB", "30", 20.5, t1),
        (5, "2014-01-02", "Player", "Tm", None, "Opp", "Rk", None, t0),
        (6, "2014-01-02", "Team Totals", "BBB", "A", "AAA", "30", 41.0, t0),
    ]
    path = str(tmp_path / "game_log.parquet")
    spark.createDataFrame(rows, GAME_LOG_SCHEMA).write.parquet(path)
    out = {r.row_id: r for r in quality.team_totals_consistency_job(spark, str(tmp_path)).collect()}
    assert sorted(out) == [1, 6]
    assert (out[1].player_lines, out[1].player_points, out[1].status) == (2, 30.5, "consistent")
    assert out[6].status == "no_player_lines" and out[6].player_lines == 0
