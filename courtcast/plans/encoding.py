"""Encoding jobs: vocabulary, slot names, sparse, relational and dense encodings, normalization.

Two vocabulary fits appear in the standard jobs: over *all* clean rows (the dense jobs) and over the
*training* rows up to and including the split date (the sparse jobs, fitted once and applied to
both sides so train and test share one width).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtcast.operators import encoding, splits
from courtcast.plans.cleaning import CLEAN_ROWS_SQL, clean_rows, source_tag
from courtcast.sources import DEFAULT_DATABASE, write_table
from courtcast.spec import CATEGORICAL, SPLIT_DATE

FIT_ON = ("all", "train")


def _vocab_sql(fit_filter: str) -> str:
    levels = " UNION ".join(
        f"SELECT '{c}' AS source_col, {c} AS level FROM f WHERE {c} IS NOT NULL" for c in CATEGORICAL
    )
    return f"""
SELECT source_col, level,
       CAST(row_number() OVER (PARTITION BY source_col ORDER BY level) - 1 AS BIGINT) AS level_idx
FROM (WITH f AS (SELECT * FROM ({CLEAN_ROWS_SQL}) c WHERE {fit_filter}) {levels}) l
"""


def _slots_sql(vocab_sql: str) -> str:
    order = " ".join(f"WHEN '{c}' THEN {i}" for i, c in enumerate(CATEGORICAL))
    return f"""
SELECT v.source_col, v.level, o.off + v.level_idx AS feature_idx
FROM ({vocab_sql}) v JOIN (
  SELECT source_col, CAST(1 + coalesce(sum(n) OVER (ORDER BY ord ROWS BETWEEN UNBOUNDED PRECEDING
                                                     AND 1 PRECEDING), 0) AS BIGINT) AS off
  FROM (SELECT source_col, count(*) AS n, CASE source_col {order} END AS ord
        FROM ({vocab_sql}) v GROUP BY source_col) k) o USING (source_col)
"""


def _relational_sql(vocab_sql: str) -> str:
    longs = " UNION ALL ".join(
        f"SELECT c.row_id, '{c}' AS source_col, c.{c} AS level FROM ({CLEAN_ROWS_SQL}) c" for c in CATEGORICAL
    )
    return f"""
SELECT c.row_id, CAST(0 AS BIGINT) AS feature_idx, CAST(c.ranker AS DOUBLE) AS value FROM ({CLEAN_ROWS_SQL}) c
UNION ALL
SELECT l.row_id, s.feature_idx, 1.0 AS value
FROM ({longs}) l JOIN ({_slots_sql(vocab_sql)}) s USING (source_col, level)
"""


VOCAB_ALL_SQL = _vocab_sql("true")
VOCAB_TRAIN_SQL = _vocab_sql("date <= TIMESTAMP '2014-11-15'")

CATEGORY_VOCABULARY_SQL = VOCAB_ALL_SQL

FEATURE_NAMES_SQL = f"""
SELECT CAST(0 AS BIGINT) AS feature_idx, 'ranker' AS source_col, CAST(NULL AS VARCHAR) AS level, 'ranker' AS name
UNION ALL
SELECT feature_idx, source_col, level, source_col || '_' || level AS name FROM ({_slots_sql(VOCAB_ALL_SQL)}) s
"""

ONE_HOT_SPARSE_SQL = " UNION ALL ".join(
    f"""SELECT c.row_id, '{col}' AS source_col, v.level_idx
FROM ({CLEAN_ROWS_SQL}) c JOIN ({VOCAB_TRAIN_SQL}) v ON v.source_col = '{col}' AND v.level = c.{col}"""
    for col in CATEGORICAL
)

ASSEMBLE_FEATURES_SQL = _relational_sql(VOCAB_ALL_SQL)

FEATURIZE_SQL = f"""
SELECT r.row_id, CASE WHEN c.date <= TIMESTAMP '2014-11-15' THEN 'train' ELSE 'test' END AS side,
       r.feature_idx, r.value
FROM ({_relational_sql(VOCAB_TRAIN_SQL)}) r JOIN ({CLEAN_ROWS_SQL}) c USING (row_id)
"""

NORMALIZE_FEATURES_SQL = f"""
WITH slots AS (SELECT CAST(0 AS BIGINT) AS feature_idx UNION ALL
               SELECT feature_idx FROM ({_slots_sql(VOCAB_ALL_SQL)}) s),
train AS (SELECT r.* FROM ({ASSEMBLE_FEATURES_SQL}) r JOIN ({CLEAN_ROWS_SQL}) c USING (row_id)
          WHERE c.date < TIMESTAMP '2014-11-15'),
n AS (SELECT count(*) AS n FROM ({CLEAN_ROWS_SQL}) c WHERE c.date < TIMESTAMP '2014-11-15'),
m AS (SELECT s.feature_idx, coalesce(sum(t.value), 0) / (SELECT n FROM n) AS mean,
             count(t.value) AS present
      FROM slots s LEFT JOIN train t USING (feature_idx) GROUP BY s.feature_idx),
ss AS (SELECT m.feature_idx, m.mean,
              coalesce(sum((t.value - m.mean) * (t.value - m.mean)), 0)
                + ((SELECT n FROM n) - m.present) * m.mean * m.mean AS ss
       FROM m LEFT JOIN train t USING (feature_idx) GROUP BY m.feature_idx, m.mean, m.present)
SELECT feature_idx, mean, CASE WHEN sqrt(ss) = 0 THEN 1.0 ELSE sqrt(ss) END AS norm FROM ss
"""


def fitted_vocabulary(clean: DataFrame, fit_on: str = "all", cutoff: str = SPLIT_DATE) -> DataFrame:
    """The vocabulary fitted on all clean rows or on the training rows (on or before the cutoff)."""
    if fit_on == "all":
        return encoding.category_vocabulary(clean)
    if fit_on == "train":
        return encoding.category_vocabulary(clean.where(splits.is_train("through", cutoff)))
    raise ValueError(f"fit_on must be one of {FIT_ON}")


def category_vocabulary_job(spark: SparkSession, base_dir: str, fit_on: str = "all") -> DataFrame:
    """Sorted distinct values of each categorical column, numbered from 0: the encoder's state."""
    return fitted_vocabulary(clean_rows(spark, base_dir), fit_on)


def feature_names_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """A name for every slot of the feature vector (vocabulary over all clean rows)."""
    return encoding.feature_names(fitted_vocabulary(clean_rows(spark, base_dir), "all"))


def one_hot_sparse_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The set indicator of each clean row and column, vocabulary fitted on the training side."""
    clean = clean_rows(spark, base_dir)
    return encoding.one_hot_sparse(clean, fitted_vocabulary(clean, "train"))


def assemble_features_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every clean row's feature vector as (row_id, feature_idx, value), non-zero slots only."""
    clean = clean_rows(spark, base_dir)
    return encoding.assemble_relational(clean, fitted_vocabulary(clean, "all"))


def featurize(
    clean: DataFrame, cutoff: str = SPLIT_DATE
) -> tuple[DataFrame, DataFrame]:
    """Fit the vocabulary once on the training side and encode both sides.

    Returns (features as (row_id, side, feature_idx, value), slot names); both sides share one
    width, equal to 1 plus the vocabulary size.
    """
    vocab = fitted_vocabulary(clean, "train", cutoff)
    labelled = splits.split_through(clean, cutoff)
    features = encoding.assemble_relational(labelled, vocab, keep=("row_id", "side"))
    return features, encoding.feature_names(vocab)


def featurize_job(spark: SparkSession, base_dir: str, database: str = DEFAULT_DATABASE) -> DataFrame:
    """Encode both sides with a training-side vocabulary; store the feature and slot-name tables."""
    features, names = featurize(clean_rows(spark, base_dir))
    tag = source_tag(base_dir)
    write_table(names, f"feature_slots_{tag}", database)
    return write_table(features, f"features_{tag}", database)


def normalize_features(
    features: DataFrame, names: DataFrame, is_training: F.Column
) -> DataFrame:
    """Per slot: training mean and centred L2 norm (1 when zero), absent slots counting as 0.

    ``features`` is relational (row_id, feature_idx, value) with a training flag computable by
    ``is_training``. One aggregate pass: sum and sum of squares per slot.
    """
    train = features.where(is_training)
    # Training rows: every row has slot 0. A scalar subquery, evaluated once.
    n = train.where(F.col("feature_idx") == 0).agg(F.count(F.lit(1))).scalar()
    sums = train.groupBy("feature_idx").agg(
        F.sum("value").alias("s"), F.sum(F.col("value") * F.col("value")).alias("s2")
    )
    # The slot list grows with the vocabulary, not with the games.
    stats = names.select("feature_idx").join(sums, "feature_idx", "left")
    mean = F.coalesce(F.col("s"), F.lit(0.0)) / n
    centred = F.coalesce(F.col("s2"), F.lit(0.0)) - n * mean * mean
    norm = F.sqrt(F.greatest(centred, F.lit(0.0)))
    return stats.select(
        "feature_idx",
        mean.alias("mean"),
        F.when(norm == 0, F.lit(1.0)).otherwise(norm).alias("norm"),
    )


def normalize_features_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Training mean and centred norm per slot (vocabulary over all clean rows, train before cutoff)."""
    clean = clean_rows(spark, base_dir)
    vocab = fitted_vocabulary(clean, "all")
    labelled = clean.withColumn("_train", splits.is_train("before"))
    features = encoding.assemble_relational(labelled, vocab, keep=("row_id", "_train"))
    return normalize_features(features, encoding.feature_names(vocab), F.col("_train"))


def one_hot_dense_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 0/1 table: row id, ranker, score, date and one indicator vector per categorical column,
    with a slot for every level (all clean rows)."""
    clean = clean_rows(spark, base_dir)
    vocabulary = fitted_vocabulary(clean, "all").checkpoint()
    return encoding.one_hot_dense(clean, vocabulary, keep=("row_id", "ranker", "FanDuelPts", "date"))


def join_feature_blocks_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The model columns with the four indicator blocks attached by row identity."""
    clean = clean_rows(spark, base_dir)
    vocabulary = fitted_vocabulary(clean, "all").checkpoint()
    base = clean.select("row_id", "ranker", "FanDuelPts", "date")
    blocks = [encoding.one_hot_dense(clean, vocabulary, cols=(c,)) for c in CATEGORICAL]
    return encoding.join_feature_blocks(base, blocks)
