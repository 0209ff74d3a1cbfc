"""Streaming ingest: arrivals in several files and runs, restart from the checkpoint, replay,
and equality with the batch computation."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from courtcast.operators import cleaning, history
from courtcast.plans import streams
from courtcast.sources import scan_game_log
from courtcast.spec import GAME_IDENTITY
from courtcast.streaming import ingest
from tests.conftest import assert_same_rows, duck_query


@pytest.fixture()
def arrivals(spark, small_dir, tmp_path):
    """The small log cut into three files by load time, to arrive one after another."""
    raw = scan_game_log(spark, small_dir)
    cuts = raw.approxQuantile("row_id", [0.4, 0.8], 0.0)
    parts = [
        raw.where(F.col("row_id") <= cuts[0]),
        raw.where((F.col("row_id") > cuts[0]) & (F.col("row_id") <= cuts[1])),
        raw.where(F.col("row_id") > cuts[1]),
    ]
    folder = tmp_path / "incoming"
    folder.mkdir()
    return raw, parts, str(folder)


def _deliver(part, folder, i):
    part.coalesce(1).write.parquet(f"{folder}/staging_{i}")
    import glob
    import shutil

    (src,) = glob.glob(f"{folder}/staging_{i}/*.parquet")
    shutil.copy(src, f"{folder}/batch_{i}.parquet")


def test_stream_with_restart_equals_batch_cleaning_and_history(spark, arrivals):
    raw, parts, folder = arrivals
    database = "stream_test_restart"
    _deliver(parts[0], folder, 0)
    _deliver(parts[1], folder, 1)
    source = lambda: ingest.game_log_stream(spark, folder, pattern="batch_*.parquet", max_files=1)
    ingest.run_ingest(spark, source(), "log", database, with_form=True)
    _deliver(parts[2], folder, 2)  # arrives after a stop: the next run resumes
    lines, form = ingest.run_ingest(spark, source(), "log", database, with_form=True)

    expected_lines = cleaning.latest_versions(raw, GAME_IDENTITY)
    assert_same_rows(spark.table(lines).select(*expected_lines.columns), expected_lines)
    expected_clean = cleaning.clean_game_log(expected_lines)
    assert_same_rows(ingest.clean_lines(spark, lines), expected_clean)
    expected_form = history.player_history(expected_clean.select("row_id", "player", "date", "FanDuelPts"))
    assert_same_rows(ingest.player_form(spark, form), expected_form)

    # A rerun with no new files leaves everything as it was.
    ingest.run_ingest(spark, source(), "log", database, with_form=True)
    assert_same_rows(spark.table(lines).select(*expected_lines.columns), expected_lines)


def test_streaming_jobs_match_sql(spark, small_dir):
    assert_same_rows(
        streams.streaming_clean_game_log_job(spark, small_dir, database="stream_test_jobs"),
        duck_query(small_dir, streams.STREAMING_CLEAN_GAME_LOG_SQL),
    )
    assert_same_rows(
        streams.streaming_player_form_job(spark, small_dir, database="stream_test_jobs"),
        duck_query(small_dir, streams.STREAMING_PLAYER_FORM_SQL),
    )


def test_form_row_goes_with_its_only_game(spark, small_dir, tmp_path):
    """A newer version of a game line without a score takes the player's only game away."""
    raw = scan_game_log(spark, small_dir)
    game = cleaning.clean_game_log(raw).select("row_id").limit(1)
    first = raw.join(game, "row_id", "left_semi").select(*raw.columns)
    later = first.withColumn("row_id", F.col("row_id") + 1_000_000).withColumn("FanDuelPts", F.lit(None).cast("double"))
    later = later.withColumn("ingested_at", F.expr("ingested_at + INTERVAL 1 DAY"))
    folder = tmp_path / "incoming"
    folder.mkdir()
    counts = []
    for i, part in enumerate((first, later)):
        _deliver(part, str(folder), i)
        source = ingest.game_log_stream(spark, str(folder), pattern="batch_*.parquet")
        _, form = ingest.run_ingest(spark, source, "log", "stream_test_removed", with_form=True)
        counts.append(ingest.player_form(spark, form).count())
    assert counts == [1, 0]
