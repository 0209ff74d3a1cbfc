"""Column roles of the game log and the fixed parameters of the standard jobs."""

from __future__ import annotations

from pyspark.sql import types as T

ROW_ID = "row_id"
DATE = "date"
PLAYER = "player"
TARGET = "FanDuelPts"
RANKER = "ranker"
LOADED_AT = "ingested_at"

# Categorical feature columns, in the order their indicator blocks appear in a feature vector.
CATEGORICAL = ("player", "team_id", "game_location", "opp_id")

# Raw text columns that together identify one game line across re-scrapes.
GAME_IDENTITY = ("date", "player", "team_id", "opp_id", "game_location", "ranker")

# Date cutoffs of the standard jobs: games strictly after each cleaning cutoff are kept,
# and the holdout split happens at SPLIT_DATE.
CLEANING_CUTOFFS = ("1995-01-01", "2012-01-01")
SPLIT_DATE = "2014-11-15"

# Trailing-window sizes (in games) of the player history features.
HISTORY_SIZES = (3, 10, 30)

# Seasons run from late October to mid April. A game in this month or later belongs to the season
# that starts in its own year; an earlier game belongs to the season that started the year before.
SEASON_START_MONTH = 7

GAME_LOG_SCHEMA = T.StructType(
    [
        T.StructField("row_id", T.LongType()),
        T.StructField("date", T.StringType()),
        T.StructField("player", T.StringType()),
        T.StructField("team_id", T.StringType()),
        T.StructField("game_location", T.StringType()),
        T.StructField("opp_id", T.StringType()),
        T.StructField("ranker", T.StringType()),
        T.StructField("FanDuelPts", T.DoubleType()),
        T.StructField("ingested_at", T.TimestampNTZType()),
    ]
)

EXPERIMENTS_SCHEMA = T.StructType(
    [
        T.StructField("experiment_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("model", T.StringType()),
        T.StructField("split_rule", T.StringType()),
        T.StructField("cutoff", T.StringType()),
        T.StructField("vocab_fit", T.StringType()),
        T.StructField("alpha", T.DoubleType()),
        T.StructField("l1_ratio", T.DoubleType()),
        T.StructField("num_trees", T.IntegerType()),
        T.StructField("max_depth", T.IntegerType()),
        T.StructField("seed", T.LongType()),
        T.StructField("history_sizes", T.ArrayType(T.IntegerType())),
        T.StructField("created_at", T.TimestampNTZType()),
    ]
)

PREDICTIONS_SCHEMA = T.StructType(
    [
        T.StructField("experiment_id", T.LongType()),
        T.StructField("row_id", T.LongType()),
        T.StructField("prediction", T.DoubleType()),
        T.StructField("scored_at", T.TimestampNTZType()),
    ]
)

SELECTIONS_SCHEMA = T.StructType(
    [
        T.StructField("list_name", T.StringType()),
        T.StructField("row_id", T.LongType()),
        T.StructField("added_at", T.TimestampNTZType()),
    ]
)

SCHEMAS = {
    "game_log": GAME_LOG_SCHEMA,
    "experiments": EXPERIMENTS_SCHEMA,
    "model_predictions": PREDICTIONS_SCHEMA,
    "row_selections": SELECTIONS_SCHEMA,
}
