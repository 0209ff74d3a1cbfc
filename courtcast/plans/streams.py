"""Streaming jobs over the game log: continuous clean ingest and always-current player form."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from courtcast.plans.cleaning import UPSERT_GAME_LOG_SQL, clean_rows_sql, source_tag
from courtcast.plans.history import history_sql
from courtcast.sources import DEFAULT_DATABASE
from courtcast.streaming import ingest

STREAMING_CLEAN_GAME_LOG_SQL = clean_rows_sql(f"({UPSERT_GAME_LOG_SQL}) latest")

STREAMING_PLAYER_FORM_SQL = history_sql(STREAMING_CLEAN_GAME_LOG_SQL)


def streaming_clean_game_log_job(
    spark: SparkSession, base_dir: str, database: str = DEFAULT_DATABASE
) -> DataFrame:
    """Stream the log into a latest-version lines table and return its standard cleaning."""
    source = ingest.game_log_stream(spark, base_dir)
    lines, _ = ingest.run_ingest(spark, source, f"stream_{source_tag(base_dir)}", database)
    return ingest.clean_lines(spark, lines)


def streaming_player_form_job(
    spark: SparkSession, base_dir: str, database: str = DEFAULT_DATABASE
) -> DataFrame:
    """Stream the log and keep every clean game's previous score and trailing means current."""
    source = ingest.game_log_stream(spark, base_dir)
    _, form = ingest.run_ingest(
        spark, source, f"stream_form_{source_tag(base_dir)}", database, with_form=True
    )
    return ingest.player_form(spark, form)
