"""Encoding jobs against reference SQL, plus the laws of the encodings."""

from __future__ import annotations

import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from courtcast.operators import encoding
from courtcast.plans import encoding as jobs
from courtcast.plans.cleaning import clean_rows
from tests.conftest import assert_same_rows, duck_query

CASES = [
    (jobs.category_vocabulary_job, jobs.CATEGORY_VOCABULARY_SQL),
    (jobs.feature_names_job, jobs.FEATURE_NAMES_SQL),
    (jobs.one_hot_sparse_job, jobs.ONE_HOT_SPARSE_SQL),
    (jobs.assemble_features_job, jobs.ASSEMBLE_FEATURES_SQL),
    (jobs.featurize_job, jobs.FEATURIZE_SQL),
    (jobs.normalize_features_job, jobs.NORMALIZE_FEATURES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_same_rows(job(spark, odd_dir), duck_query(odd_dir, sql), rel=1e-9)


def test_training_vocabulary_matches_sql(spark, odd_dir):
    got = jobs.category_vocabulary_job(spark, odd_dir, fit_on="train")
    assert_same_rows(got, duck_query(odd_dir, jobs.VOCAB_TRAIN_SQL))


def test_blocks_sum_to_one_or_zero_and_width_matches_names(spark, small_dir):
    features, names = jobs.featurize(clean_rows(spark, small_dir))
    width = names.count()
    assert features.agg(F.max("feature_idx")).first()[0] < width
    slots = encoding.slot_vocabulary(jobs.fitted_vocabulary(clean_rows(spark, small_dir), "train"))
    per_block = (
        features.where("feature_idx > 0")
        .join(slots, "feature_idx")
        .groupBy("row_id", "source_col")
        .agg(F.sum("value").alias("total"))
    )
    assert per_block.where("total != 1").count() == 0


def test_vector_encoder_equals_the_relational_form_and_the_dense_table(spark, small_dir):
    clean = clean_rows(spark, small_dir)
    vocab = jobs.fitted_vocabulary(clean, "all")
    labels = encoding.vocabulary_labels(vocab)
    vectors = encoding.vector_encoder(labels, clean).transform(clean)
    exploded = vectors.select(
        "row_id", F.posexplode(vector_to_array("features")).alias("feature_idx", "value")
    ).where("value != 0 or feature_idx = 0")
    relational = encoding.assemble_relational(clean, vocab)
    assert_same_rows(exploded.select("row_id", F.col("feature_idx").cast("long"), "value"), relational)

    dense = encoding.one_hot_dense(clean, vocab)
    blocks = [vector_to_array(c) for c in dense.columns[1:]]
    melted = dense.select("row_id", F.posexplode(F.concat(*blocks)).alias("i", "value")).where("value != 0").select("row_id", (F.col("i") + 1).cast("long").alias("feature_idx"), "value")
    assert_same_rows(melted, relational.where("feature_idx > 0"))


def test_null_and_unseen_values_set_no_slot(spark):
    rows = [(1, "ann", "T1", "H", "T2", 3), (2, None, "T9", None, "T2", 4)]
    df = spark.createDataFrame(
        rows, "row_id long, player string, team_id string, game_location string, opp_id string, ranker long"
    )
    vocab = encoding.category_vocabulary(df.where("row_id = 1"))
    out = encoding.assemble_relational(df, vocab).where("row_id = 2").collect()
    assert sorted((r.feature_idx, r.value) for r in out) == [(0, 4.0), (4, 1.0)]


def test_slots_leave_room_for_every_numeric_column(spark):
    from courtcast.operators.encoding import feature_names

    vocabulary = spark.createDataFrame([("player", "A", 0), ("player", "B", 1)], "source_col string, level string, level_idx long")
    names = feature_names(vocabulary, ["player"], ["ranker", "prev"]).orderBy("feature_idx").collect()
    assert [(r.feature_idx, r.name) for r in names] == [(0, "ranker"), (1, "prev"), (2, "player_A"), (3, "player_B")]


def test_blocks_of_any_width(spark):
    """A made-up log with more levels than a table could have columns."""
    rows = spark.range(12_000).select(
        F.col("id").alias("row_id"), F.format_string("p%05d", "id").alias("player"), F.lit("T").alias("team_id")
    )
    vocabulary = encoding.category_vocabulary(rows, ("player", "team_id")).checkpoint()
    blocks = [encoding.one_hot_dense(rows, vocabulary, (c,)) for c in ("player", "team_id")]
    joined = encoding.join_feature_blocks(rows.select("row_id"), blocks)
    got = joined.where("row_id % 4000 = 1").orderBy("row_id").collect()
    assert [(r.player.size, r.player.indices.tolist(), r.team_id.toArray().tolist()) for r in got] == [
        (12_000, [r.row_id], [1.0]) for r in got
    ]
    assert joined.count() == 12_000


def test_joined_blocks_hold_each_row_once(spark, small_dir):
    players = {r.row_id: r.player for r in clean_rows(spark, small_dir).collect()}
    got = jobs.join_feature_blocks_job(spark, small_dir).collect()
    assert sorted(r.row_id for r in got) == sorted(players)
    assert all(r.player.toArray().sum() == (players[r.row_id] is not None) for r in got)


def test_levels_with_a_common_start_are_numbered_by_many_tasks(spark):
    names = spark.range(20_000).select(F.format_string("common start %05d", "id").alias("player"))
    rows = names.withColumn("team_id", F.lit("T")).withColumn("none", F.lit(None).cast("string"))
    found = encoding.category_vocabulary(rows.repartition(5), ("player", "team_id", "none"))
    got = found.where("source_col = 'player'").orderBy("level").select("level_idx").collect()
    assert [r.level_idx for r in got] == list(range(20_000))
    assert [tuple(r) for r in found.where("source_col <> 'player'").collect()] == [("team_id", "T", 0)]


def test_rows_of_a_frequent_level_are_spread_over_tasks(spark):
    games = spark.range(4000).selectExpr("id AS row_id", "'Team Totals' AS player")
    vocabulary = encoding.category_vocabulary(games, ("player",))
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        found = encoding.one_hot_sparse(games, vocabulary, ("player",))
        sizes = [r["count"] for r in found.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert sum(sizes) == 4000 and max(sizes) < 3000
