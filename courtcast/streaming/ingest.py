"""Continuous ingest of the game log with Structured Streaming.

New files of the raw log are read as a stream. Each micro-batch is merged into a *lines* table
that keeps the latest loaded version of every game line (identity: the raw texts of date, player,
team, opponent, location and ranker). The lines table is partitioned by month, and a batch reads and
rewrites only the months it touches. Late rows, however late, land in their own month and replace
older versions.

Optionally a *form* table keeps every clean game's player history (previous score and trailing
means) current: after each merge, the history of the players a batch touched is recomputed and
their rows are replaced in the player buckets they live in. A late game therefore updates the
history of that player's later games. The form table already holds these players' other games, so this
step reads only the batch's months of the lines table and the buckets of the batch's players.

Progress lives in a checkpoint under the shared work directory; the merge is idempotent, so a
batch replayed after a failure or restart leaves both tables as they were.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtcast.operators import cleaning, history, merging
from courtcast.sources import (
    DEFAULT_DATABASE,
    create_partitioned_table,
    replace_partitions,
    shared_work_dir,
    table_property,
)
from courtcast.spec import GAME_LOG_SCHEMA, HISTORY_SIZES

CHECKPOINT_PROPERTY = "courtcast.checkpoint"
# Player buckets of the form table: a batch rewrites only the buckets of the players it touched.
FORM_BUCKETS = 64


def game_log_stream(
    spark: SparkSession, folder: str, pattern: str = "game_log[.]parquet", max_files: int | None = None
) -> DataFrame:
    """The raw game log files in ``folder`` matching ``pattern`` as a stream (declared schema)."""
    reader = spark.readStream.schema(GAME_LOG_SCHEMA).option("basePath", folder)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.parquet(f"{folder.rstrip('/')}/{pattern}")


def _bucket(col: str = "player"):
    return F.pmod(F.hash(F.col(col)), F.lit(FORM_BUCKETS)).cast("int")


GAME_COLUMNS = ("row_id", "player", "date", "FanDuelPts")
FORM_SCHEMA = T.StructType(
    [
        T.StructField("row_id", T.LongType()),
        T.StructField("player", T.StringType()),
        T.StructField("date", T.TimestampNTZType()),
        T.StructField("FanDuelPts", T.DoubleType()),
        T.StructField("prev", T.DoubleType()),
        *[T.StructField(f"last{n}", T.DoubleType()) for n in HISTORY_SIZES],
        T.StructField("bucket", T.IntegerType()),
    ]
)


def refresh_form(
    batch: DataFrame, months: Sequence[str], lines: str, form: str, sizes: Sequence[int] = HISTORY_SIZES
) -> None:
    """Recompute the history of the players in ``batch``, whose rows fall in ``months``, and replace
    their rows in ``form``."""
    spark = batch.sparkSession
    players = batch.select("player").distinct()
    buckets = [row[0] for row in players.select(_bucket()).distinct().collect()]  # FORM_BUCKETS at most
    current = spark.table(form).where(F.col("bucket").isin(buckets))
    is_touched = current["player"].eqNullSafe(players["player"])

    clean = cleaning.clean_game_log(spark.table(lines).where(F.col(merging.MONTH).isin(months)))
    fresh = clean.join(players, clean["player"].eqNullSafe(players["player"]), "left_semi")
    other_months = ~F.date_format("date", "yyyy-MM").isin(months)
    earlier = current.join(players, is_touched, "left_semi").where(other_months)
    # The history reads its input several times: keep the few columns of these players' games.
    games = fresh.select(*GAME_COLUMNS).unionByName(earlier.select(*GAME_COLUMNS)).checkpoint()

    rows = history.player_history(games, sizes).withColumn("bucket", _bucket())
    others = current.join(players, is_touched, "left_anti")
    touched = spark.createDataFrame([(b,) for b in buckets], "bucket int")
    replace_partitions(others.unionByName(rows.select(*current.columns)), form, "bucket", touched)


def run_ingest(
    spark: SparkSession,
    source: DataFrame,
    name: str,
    database: str = DEFAULT_DATABASE,
    with_form: bool = False,
) -> tuple[str, str | None]:
    """Run the stream until all available input is processed; return (lines, form) table names.

    The first run creates the tables and a new checkpoint folder recorded on the lines table, so
    a later run resumes from that checkpoint; a rerun with no new files changes nothing.
    """
    lines = merging.create_log_table(spark, f"{name}_lines", GAME_LOG_SCHEMA, database)
    form = (
        create_partitioned_table(spark, f"{name}_form", FORM_SCHEMA, "bucket", database)
        if with_form
        else None
    )
    checkpoint = table_property(spark, lines, CHECKPOINT_PROPERTY)
    if checkpoint is None:
        checkpoint = shared_work_dir(spark, "streams", f"{name}_{uuid.uuid4().hex}")
        spark.sql(f"ALTER TABLE {lines} SET TBLPROPERTIES ('{CHECKPOINT_PROPERTY}' = '{checkpoint}')")

    def per_batch(batch: DataFrame, epoch_id: int) -> None:
        months = merging.merge_into_log(batch, lines)
        if form is not None and months:
            refresh_form(batch, months, lines, form)

    query = (
        source.writeStream.foreachBatch(per_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    # Batches run in a session of their own; this one must list the tables' files anew.
    for table in filter(None, (lines, form)):
        spark.catalog.refreshTable(table)
    return lines, form


def clean_lines(spark: SparkSession, lines: str) -> DataFrame:
    """The standard cleaning applied to the latest version of every game line."""
    return cleaning.clean_game_log(spark.table(lines))


def player_form(spark: SparkSession, form: str) -> DataFrame:
    """The current history of every clean game line."""
    return spark.table(form).drop("bucket")
