"""Cleaning, typing, splits and upserts against their reference SQL and hand-built edge rows."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from courtcast.functions import parse_game_date, whole_number
from courtcast.operators import cleaning, splits
from courtcast.plans import cleaning as jobs
from courtcast.sources import SchemaMismatch, scan_game_log
from courtcast.spec import GAME_IDENTITY, GAME_LOG_SCHEMA
from tests.conftest import Result, assert_same_rows, duck_query

CASES = [
    (jobs.scan_game_log_job, jobs.SCAN_GAME_LOG_SQL),
    (jobs.parse_dates_job, jobs.PARSE_DATES_SQL),
    (jobs.drop_missing_target_job, jobs.DROP_MISSING_TARGET_SQL),
    (jobs.cast_ranker_job, jobs.CAST_RANKER_SQL),
    (jobs.filter_after_cutoffs_job, jobs.FILTER_AFTER_CUTOFFS_SQL),
    (jobs.clean_game_log_job, jobs.CLEAN_GAME_LOG_SQL),
    (jobs.project_model_columns_job, jobs.PROJECT_MODEL_COLUMNS_SQL),
    (jobs.split_before_job, jobs.SPLIT_BEFORE_SQL),
    (jobs.split_through_job, jobs.SPLIT_THROUGH_SQL),
    (jobs.features_and_label_job, jobs.FEATURES_AND_LABEL_SQL),
    (jobs.quarantine_bad_rows_job, jobs.QUARANTINE_BAD_ROWS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_same_rows(job(spark, odd_dir), duck_query(odd_dir, sql))


def test_clean_log_matches_sql_at_medium_scale(spark, medium_dir):
    assert_same_rows(jobs.clean_game_log_job(spark, medium_dir), duck_query(medium_dir, jobs.CLEAN_GAME_LOG_SQL))


def _raw(spark, rows):
    return spark.createDataFrame(rows, GAME_LOG_SCHEMA)


def _row(row_id, date, player, ranker, pts, loc="H", team="T1", opp="T2", loaded=None):
    loaded = loaded or dt.datetime(2015, 1, 1, 0, 0, row_id % 60)
    return (row_id, date, player, team, loc, opp, ranker, pts, loaded)


def test_edge_rows_of_the_standard_cleaning(spark):
    rows = [
        _row(0, "1995-01-01", "ann", "1", 5.0),  # on the first cutoff
        _row(1, "2012-01-01", "ann", "1", 7.0),  # on the second cutoff
        _row(2, "2014-11-01", "ann", "1", 10.0),
        _row(4, "2014-11-05", "ann", "Rk", None),  # header-like ranker without a score
        _row(5, "2014-11-10", "ann", "41.0", 30.0, loc=None),  # decimal-written ranker
        _row(6, "2014-11-12", "ann", "4.5", 30.0),  # fractional ranker
        _row(8, "2014-11-02", "bob", "1", 0.0),  # zero is a score
        _row(9, "2014-11-02", "bob", " 2 ", -1.0),  # blanks around the ranker
        _row(10, "2014-11-18", "bob", "3", math.nan),  # NaN is missing
        _row(11, "2014-02-30", "cy", "1", 12.0),  # impossible day
        _row(12, None, "cy", "1", 12.0),
    ]
    clean = cleaning.clean_game_log(_raw(spark, rows)).orderBy("row_id").collect()
    assert [r.row_id for r in clean] == [2, 5, 8, 9]
    assert [r.ranker for r in clean] == [1, 41, 1, 2]
    assert clean[0].date == dt.datetime(2014, 11, 1)
    assert clean[1].game_location is None


def test_parse_and_whole_number_never_fail(spark):
    df = spark.createDataFrame(
        [("2012-1-5", "NaN"), ("20120-01-05", "Infinity"), (" 2012-01-05", "1e1"), (None, None)],
        "d string, r string",
    )
    out = df.select(parse_game_date("d").alias("d"), whole_number("r").alias("r")).collect()
    assert [r.d for r in out] == [None, None, None, None]
    assert [r.r for r in out] == [None, None, 10, None]


def test_session_time_zone_never_moves_dates(spark):
    df = spark.createDataFrame([("2014-03-09",)], "d string")
    seen = set()
    for zone in ("UTC", "America/Los_Angeles", "Asia/Kolkata"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        seen.add(df.select(parse_game_date("d")).first()[0])
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert seen == {dt.datetime(2014, 3, 9)}


def test_splits_are_disjoint_complete_and_differ_only_on_the_cutoff(spark, medium_dir):
    before = jobs.split_before_job(spark, medium_dir).withColumnRenamed("side", "b")
    through = jobs.split_through_job(spark, medium_dir).withColumnRenamed("side", "t")
    joined = before.join(through, ["row_id", "date"], "full")
    assert joined.where(F.col("b").isNull() | F.col("t").isNull()).count() == 0
    differ = joined.where(F.col("b") != F.col("t"))
    assert differ.where(F.col("date") != F.lit("2014-11-15").cast("timestamp_ntz")).count() == 0
    assert before.count() == jobs.clean_rows(spark, medium_dir).count()


def test_quarantine_and_ingest_partition_the_log(spark, odd_dir):
    typed = jobs.ingest_game_log_job(spark, odd_dir)
    quarantined = jobs.quarantine_bad_rows_job(spark, odd_dir)
    raw = jobs.scan_game_log_job(spark, odd_dir)
    assert typed.count() + quarantined.count() == raw.count()
    assert typed.join(quarantined, "row_id").count() == 0
    assert_same_rows(typed, duck_query(odd_dir, jobs.INGEST_GAME_LOG_SQL))
    stored = typed.count()
    # a rerun replaces the stored tables rather than appending
    assert jobs.ingest_game_log_job(spark, odd_dir).count() == stored


def test_declared_schema_read_fails_on_a_missing_column(spark, tmp_path):
    from courtcast.sources import SchemaMismatch, read_declared

    path = str(tmp_path / "partial.parquet")
    spark.createDataFrame([(1, "x")], "row_id bigint, date string").write.parquet(path)
    with pytest.raises(SchemaMismatch):
        read_declared(spark, path, GAME_LOG_SCHEMA)


def test_latest_versions_keeps_the_newest_copy_and_is_idempotent(spark):
    early, late = dt.datetime(2015, 1, 1), dt.datetime(2015, 1, 3)
    rows = [
        _row(1, "2014-11-01", "ann", "1", 10.0, loaded=early),
        _row(7, "2014-11-01", "ann", "1", None, loaded=late),  # newer copy lost its score
        _row(2, "2014-11-01", None, "1", 3.0, loaded=early, loc=None),
        _row(3, "2014-11-01", None, "1", 4.0, loaded=early, loc=None),  # tie: larger row_id wins
        _row(4, "2014-11-02", "ann", "2", 5.0, loaded=early),
    ]
    raw = _raw(spark, rows)
    once = cleaning.latest_versions(raw, GAME_IDENTITY)
    assert sorted(r.row_id for r in once.collect()) == [3, 4, 7]
    twice = cleaning.latest_versions(once, GAME_IDENTITY)
    assert sorted(r.row_id for r in twice.collect()) == [3, 4, 7]
    older = _raw(spark, [_row(0, "2014-11-01", "ann", "1", 99.0, loaded=dt.datetime(2014, 1, 1))])
    again = cleaning.latest_versions(once.unionByName(older), GAME_IDENTITY)
    assert sorted(r.row_id for r in again.collect()) == [3, 4, 7]


def test_upsert_job_matches_sql_and_replays_cleanly(spark, odd_dir):
    first = jobs.upsert_game_log_job(spark, odd_dir)
    expected = duck_query(odd_dir, jobs.UPSERT_GAME_LOG_SQL)
    assert_same_rows(first, expected)
    replay = jobs.upsert_game_log_job(spark, odd_dir)
    assert_same_rows(replay, expected)


def test_features_and_label_keeps_identifier_but_no_date(spark, small_dir):
    out = jobs.features_and_label_job(spark, small_dir)
    assert "date" not in out.columns and "FanDuelPts" not in out.columns
    assert splits.SPLIT_RULES == ("before", "through")


def test_whole_number_takes_decimal_text_only(spark):
    from courtcast.functions import whole_number

    want = {"7": 7, " 12 ": 12, "41.0": 41, "10000000000000000": 10**16, "-3": -3, "1e3": 1000, "4.1e1": 41, "10e-1": 1}
    want |= {"0.0": 0, ".0e-5": 0, "+3.": 3, "9223372036854775807": 2**63 - 1}
    want |= dict.fromkeys(["4.00000000001", "4.15e1", "15e-1", "1e400", "9223372036854775808", "7d", "0x1p3", "4.5", "Rk", "", "NaN", "99999999999999999999"])
    rows = spark.createDataFrame([(t,) for t in want], "t string")
    for column in ("t", rows["t"]):
        assert {r.t: r.n for r in rows.select("t", whole_number(column).alias("n")).collect()} == want


def test_file_without_a_declared_column_is_named(spark, small_dir, tmp_path):
    raw = scan_game_log(spark, small_dir).limit(20)
    raw.coalesce(1).write.parquet(f"{tmp_path}/game_log.parquet")
    jobs.ingest_game_log_job(spark, str(tmp_path), database="schema_test")
    raw.drop("FanDuelPts").coalesce(1).write.mode("append").parquet(f"{tmp_path}/game_log.parquet")
    with pytest.raises(SchemaMismatch, match="part-.*FanDuelPts"):
        jobs.ingest_game_log_job(spark, str(tmp_path), database="schema_test")


def test_failed_merge_leaves_the_target(spark, small_dir):
    raw = scan_game_log(spark, small_dir)
    merged = jobs.merge_latest_versions(spark, raw, "failing", "merge_test")
    before = Result(merged.columns, [tuple(r) for r in merged.collect()])
    broken = raw.withColumn("FanDuelPts", F.when(F.col("row_id") > 50, F.raise_error(F.lit("broken"))).otherwise(1.0))
    with pytest.raises(Exception, match="broken"):
        jobs.merge_latest_versions(spark, broken, "failing", "merge_test")
    assert_same_rows(spark.table("merge_test.failing").select(*raw.columns), before)
    assert_same_rows(jobs.merge_latest_versions(spark, raw.limit(30), "failing", "merge_test"), before)
