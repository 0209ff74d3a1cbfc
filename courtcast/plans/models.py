"""Modelling jobs: holdout fits of least squares, elastic net, random forest and approximate SVR,
their comparisons, the registered experiments, and closed-form baselines.

Every job builds one ``Design``: clean rows, an optional player-history block, a date split and a
feature vector from a fitted vocabulary. The design is persisted once and shared by all fits of a
job; only vocabularies, model parameters and metric rows reach the driver.
"""

from __future__ import annotations

import datetime as dt
import math
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtcast.functions import is_missing
from courtcast.ml import forest, linear, svr
from courtcast.ml.grouped import fit_grouped, grouped_rows, predicted
from courtcast.operators import encoding, evaluation, history, splits
from courtcast.operators.cleaning import clean_game_log
from courtcast.plans.cleaning import CLEAN_ROWS_SQL, clean_rows, source_tag
from courtcast.sources import DEFAULT_DATABASE, read_table, scan_game_log, shared_work_dir, write_table
from courtcast.spec import CATEGORICAL, PLAYER, RANKER, SPLIT_DATE, TARGET

MODELS = ("linear_regression", "elastic_net", "random_forest", "svr")
ALPHAS = (1.0, 1e-3, 1e-4)
# Designs hold about this many rows per partition, in eight partitions at least, so their
# number depends on the data alone, never on the machine.
ROWS_PER_PARTITION = 250_000


@dataclass
class Design:
    """An encoded feature table: row_id, label, ``_train``, ``features`` and per-block slots."""

    frame: DataFrame
    width: int
    names: DataFrame
    numeric: tuple[str, ...]

    @property
    def train(self) -> DataFrame:
        return self.frame.where("_train")

    @property
    def test(self) -> DataFrame:
        return self.frame.where(~F.col("_train"))

    @property
    def slots(self) -> tuple[str, ...]:
        return tuple(f"_slot_{c}" for c in CATEGORICAL)

    def release(self) -> None:
        self.frame.unpersist()


def design(
    clean: DataFrame,
    vocab_fit: str = "all",
    split_rule: str = "before",
    cutoff: str = SPLIT_DATE,
    history_sizes: Sequence[int] = (),
    persist: bool = True,
    train: Column | None = None,
    keep: Sequence[str] = (),
) -> Design:
    """Encode clean rows for modelling.

    ``vocab_fit`` 'all' fits the vocabulary on every row of the design, 'train' on its training
    side only (test values it lacks set no slot). ``history_sizes`` adds ``prev`` and ``last{N}``
    as numeric features and drops warm-up rows. ``train`` marks the training side where no date does;
    ``keep`` names further columns of the rows that stay.
    """
    numeric: tuple[str, ...] = (RANKER,)
    rows = clean
    if history_sizes:
        rows = history.history_features(clean, tuple(history_sizes))
        numeric = numeric + ("prev", *[f"last{n}" for n in history_sizes])
    rows = rows.withColumn("_train", splits.is_train(split_rule, cutoff) if train is None else train)
    fit_rows = rows if vocab_fit == "all" else rows.where("_train")
    vocab = encoding.category_vocabulary(fit_rows).checkpoint()
    sizes = encoding.block_sizes(vocab)
    names = encoding.feature_names(vocab, numeric=numeric)
    indexed = encoding.with_level_index(rows.withColumn(RANKER, F.col(RANKER).cast("double")), vocab)
    assembler = VectorAssembler(inputCols=[*numeric, *[f"_{c}_vec" for c in sizes]], outputCol="features")
    encoded = assembler.transform(encoding.with_indicator_vectors(indexed, sizes))
    frame = encoded.select(
        "row_id",
        F.col("FanDuelPts").alias("label"),
        "_train",
        "features",
        *keep,
        *numeric,
        *encoding.slot_columns(sizes, numeric=numeric),
    )
    parts = max(8, math.ceil(clean.count() / ROWS_PER_PARTITION))
    frame = frame.repartition(parts, "row_id").sortWithinPartitions("row_id")
    if persist:
        frame = frame.persist(StorageLevel.MEMORY_AND_DISK)
    return Design(frame, len(numeric) + sum(sizes.values()), names, numeric)


# ---------------------------------------------------------------------------------------------
# Fitting and scoring
# ---------------------------------------------------------------------------------------------


def fit_and_score(
    d: Design,
    model: str,
    alpha: float = 1.0,
    l1_ratio: float = 0.5,
    num_trees: int = 10,
    max_depth: int = forest.MAX_DEPTH_LIMIT,
    seed: int | None = None,
) -> DataFrame:
    """Fit ``model`` on the design's training side; return (row_id, label, prediction) of test rows."""
    if model == "linear_regression":
        return _least_squares_scores(d)
    if model == "elastic_net":
        fitted = linear.fit_elastic_net(d.train, d.width, alpha=alpha, l1_ratio=l1_ratio)
        return fitted.transform(d.test).select("row_id", "label", "prediction")
    if model == "random_forest":
        fitted = forest.fit_forest(d.train, num_trees, max_depth, 42 if seed is None else seed, d.numeric, d.slots)
        return fitted.transform(d.test).select("row_id", "label", "prediction")
    if model == "svr":
        fitted = svr.fit_svr(d.train, d.width, d.numeric, d.slots, seed=7 if seed is None else seed)
        return fitted.predict(d.test, keep=("row_id", "label"))
    raise ValueError(f"unknown model {model!r}; expected one of {MODELS}")


def _least_squares_scores(d: Design) -> DataFrame:
    """Least squares on the slots of the design's feature table. Its passes don't grow in number with the players."""
    player, *others = d.slots
    rows = d.frame.withColumns({c: F.col(c).cast("string") for c in d.slots}).withColumn("block", F.lit(0))
    data = grouped_rows(rows.where("_train"), d.numeric, others, 1, group=player, label="label")
    terms = fit_grouped(data, [[0]]).terms(group=player)
    return predicted(rows.where(~F.col("_train")), terms, d.slots).select("row_id", "label", "prediction")


def holdout_metrics(d: Design, predictions: dict[str, DataFrame]) -> DataFrame:
    """One row per model: model, n_train, n_test, mae, rmse (divisor n_test)."""
    n_train = d.train.count()
    rows = None
    for name, scored in predictions.items():
        m = evaluation.regression_metrics(scored, metrics=("n", "mae", "rmse")).select(
            F.lit(name).alias("model"),
            F.lit(n_train).cast("long").alias("n_train"),
            F.col("n").alias("n_test"),
            "mae",
            "rmse",
        )
        rows = m if rows is None else rows.unionByName(m)
    return rows


def _compare(spark, base_dir, models, vocab_fit, split_rule, table=None, database=DEFAULT_DATABASE):
    d = design(clean_rows(spark, base_dir), vocab_fit, split_rule)
    try:
        scored = {m: fit_and_score(d, m) for m in models}
        metrics = holdout_metrics(d, scored)
        if table:
            return write_table(metrics, f"{table}_{source_tag(base_dir)}", database)
        rows = metrics.collect()  # a handful of metric rows
        return spark.createDataFrame(rows, metrics.schema)
    finally:
        d.release()


def compare_models_dense_job(spark: SparkSession, base_dir: str, database: str = DEFAULT_DATABASE) -> DataFrame:
    """Four regressors on one feature table: vocabulary from all clean rows, split before the
    cutoff; the metrics table is written, one row per model."""
    return _compare(spark, base_dir, MODELS, "all", "before", "model_comparison_dense", database)


def sparse_holdout_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Forest and SVR with the split first (train through the cutoff) and a training-side vocabulary."""
    return _compare(spark, base_dir, ("random_forest", "svr"), "train", "through")


def dense_two_model_run_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Forest and SVR on dense features without history, vocabulary from all rows, split before."""
    return _compare(spark, base_dir, ("random_forest", "svr"), "all", "before")


def _single_model_job(spark, base_dir, model, **kw) -> DataFrame:
    d = design(clean_rows(spark, base_dir), "all", "before")
    try:
        return fit_and_score(d, model, **kw)
    finally:
        d.release()


def _least_squares_terms(train: DataFrame) -> DataFrame:
    """The terms of least squares on the game number, player, team, place and opponent."""
    others = [c for c in CATEGORICAL if c != PLAYER]
    return fit_grouped(grouped_rows(train.withColumn("block", F.lit(0)), [RANKER], others, 1), [[0]]).terms()


def _scored(test: DataFrame, terms: DataFrame) -> DataFrame:
    return predicted(test, terms, CATEGORICAL).select("row_id", F.col(TARGET).alias("label"), "prediction")


def linear_regression_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Least-squares predictions for every held-out game. Of equally good solutions, the one with the
    smallest coefficients is taken, so values without training games add nothing."""
    train, test = splits.sides(clean_rows(spark, base_dir))
    return _scored(test, _least_squares_terms(train))


def elastic_net_job(spark: SparkSession, base_dir: str, alpha: float = 1.0, l1_ratio: float = 0.5) -> DataFrame:
    """Elastic-net predictions for every held-out game at alpha 1, l1_ratio 0.5 by default."""
    return _single_model_job(spark, base_dir, "elastic_net", alpha=alpha, l1_ratio=l1_ratio)


def random_forest_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Forest predictions (10 trees, depth up to 30, seed 42) for every held-out game."""
    return _single_model_job(spark, base_dir, "random_forest")


def support_vector_regression_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate RBF-kernel SVR predictions (C 1, epsilon 0.1, gamma 1/slots) for held-out games."""
    return _single_model_job(spark, base_dir, "svr")


def elastic_net_alpha_sweep_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Test error and non-zero coefficient count of the elastic net at alpha 1, 1e-3 and 1e-4."""
    d = design(clean_rows(spark, base_dir), "all", "before")
    try:
        stats = linear.label_stats(d.train)
        n = stats.n
        summary = d.train.select(Summarizer.metrics("variance").summary(F.col("features")).alias("s"))
        variance = summary.first().s.variance.toArray()  # one value per slot
        norms = (variance * (n - 1)) ** 0.5  # centred L2 norm of each training column
        rows = []
        for alpha in ALPHAS:
            fitted = linear.fit_elastic_net(d.train, d.width, alpha=alpha, stats=stats)
            scaled = fitted.coefficients.toArray() * norms
            nonzero = int((abs(scaled) > 1e-9).sum())
            scored = fitted.transform(d.test).select("label", "prediction")
            m = evaluation.regression_metrics(scored, metrics=("mae", "rmse")).first()
            rows.append((float(alpha), nonzero, m.mae, m.rmse))
        return spark.createDataFrame(rows, "alpha double, nonzero long, mae double, rmse double")
    finally:
        d.release()


def important_features(clean: DataFrame) -> DataFrame:
    """(feature_idx, name, importance, kept, source_col, level) of every slot, by a forest that is fitted
    on the training side. The table is stored in the shared folder."""
    d = design(clean, "all", "before")
    try:
        table = forest.importance_table(clean.sparkSession, forest.fit_forest(d.train), d.names)
        return table.join(d.names.drop("name"), "feature_idx").checkpoint()
    finally:
        d.release()


def select_important_features_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Forest importances per slot and whether each reaches the mean importance."""
    return important_features(clean_rows(spark, base_dir)).select("feature_idx", "name", "importance", "kept")


def reduce_to_important_features_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The feature table of both sides, reduced to the slots of at least the mean importance."""
    clean = clean_rows(spark, base_dir)
    reduced = encoding.reduce_features(splits.split_before(clean), important_features(clean).where("kept"))
    return reduced.select("row_id", "side", F.col("FanDuelPts").alias("label"), "feature_idx", "feature_value")


def forecast_unscored_games_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Forecast the points of every game line without a score, by a forest fitted on all scored games.

    The lines to forecast are cleaned and encoded together with the scored ones; the vocabulary comes
    from the latter and stays a table.
    """
    raw = scan_game_log(spark, base_dir)
    unscored = clean_game_log(raw.where(is_missing(TARGET)).withColumn(TARGET, F.lit(0.0)))
    scored = clean_rows(spark, base_dir).withColumn("_scored", F.lit(True))
    rows = scored.unionByName(unscored.withColumn("_scored", F.lit(False)))
    d = design(rows, "train", train=F.col("_scored"))
    try:
        predictions = forest.fit_forest(d.train).transform(d.test).select("row_id", "prediction").checkpoint()
    finally:
        d.release()
    return unscored.select("row_id", "date", "player").join(predictions, "row_id")


FOREST_SETTINGS = ((10, 10), (10, 30), (30, 10), (30, 30))


def tune_random_forest(
    clean: DataFrame, settings: Sequence[tuple[int, int]] = FOREST_SETTINGS, valid_from: str = "2013-10-30"
) -> DataFrame:
    """Choose a forest's number of trees and depth on the games from ``valid_from`` to the holdout split,
    then fit the chosen one on all games before the split and measure it on the later ones.

    One encoded table serves all fits. Of equally good settings, fewer trees and then less depth win.
    """
    d = design(clean, "all", "before", keep=("date",))
    early = F.col("date") < splits.cutoff_day(valid_from)
    metrics = ("n", "mae", "rmse")
    try:
        fit_rows, valid_rows = d.train.where(early), d.train.where(~early)
        n_fit = fit_rows.count()
        tried = []
        for trees, depth in settings:
            scored = forest.fit_forest(fit_rows, trees, depth).transform(valid_rows)
            tried.append((trees, depth, evaluation.regression_metrics(scored, metrics=metrics).first()))
        best = min(tried, key=lambda t: (t[2].rmse if t[2].n else 0.0, t[0], t[1]))
        scored = forest.fit_forest(d.train, best[0], best[1]).transform(d.test)
        test = evaluation.regression_metrics(scored, metrics=metrics).first()
    finally:
        d.release()
    rows = [
        (trees, depth, n_fit, m.n, test.n, m.rmse, chosen, test.mae if chosen else None, test.rmse if chosen else None)
        for trees, depth, m in tried
        for chosen in [(trees, depth) == best[:2]]
    ]
    schema = (
        "num_trees int, max_depth int, n_fit long, n_valid long, n_test long, valid_rmse double, chosen boolean, "
        "test_mae double, test_rmse double"
    )
    return clean.sparkSession.createDataFrame(rows, schema)


def tune_random_forest_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Forests of 10 and 30 trees and depths, the best of them measured on the held-out games."""
    return tune_random_forest(clean_rows(spark, base_dir))


def predict_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score held-out games with a least-squares model that was fitted, stored and loaded back.

    The model is a table of its terms in a new folder under the shared work directory. It is joined to the
    games, so neither the vocabulary nor the coefficients of the players pass through the driver.
    """
    train, test = splits.sides(clean_rows(spark, base_dir))
    path = shared_work_dir(spark, "models", f"least_squares_{uuid.uuid4().hex}")
    _least_squares_terms(train).write.parquet(path)
    return _scored(test, spark.read.parquet(path))


# ---------------------------------------------------------------------------------------------
# Registered experiments
# ---------------------------------------------------------------------------------------------


def run_registered_experiments_job(
    spark: SparkSession, base_dir: str, database: str = DEFAULT_DATABASE
) -> DataFrame:
    """Run every registered experiment with its own model, split, vocabulary and history settings
    and store its test predictions (experiment_id, row_id, prediction, scored_at) as a table."""
    registry = read_table(spark, base_dir, "experiments").orderBy("experiment_id").collect()
    clean = clean_rows(spark, base_dir)
    scored_at = dt.datetime.now().replace(microsecond=0)
    out = None
    for run in registry:
        d = design(
            clean,
            run.vocab_fit,
            run.split_rule,
            run.cutoff,
            history_sizes=tuple(run.history_sizes or ()),
        )
        try:
            preds = fit_and_score(
                d,
                run.model,
                alpha=1.0 if run.alpha is None else run.alpha,
                l1_ratio=0.5 if run.l1_ratio is None else run.l1_ratio,
                num_trees=run.num_trees or 10,
                max_depth=run.max_depth or forest.MAX_DEPTH_LIMIT,
                seed=run.seed,
            )
            rows = preds.select(
                F.lit(run.experiment_id).cast("long").alias("experiment_id"),
                "row_id",
                "prediction",
                F.lit(scored_at).cast("timestamp_ntz").alias("scored_at"),
            )
            # Materialise each run's predictions before its design is released.
            part = write_table(rows, f"registered_predictions_{run.experiment_id}_{source_tag(base_dir)}", database)
        finally:
            d.release()
        out = part if out is None else out.unionByName(part)
    return write_table(out, f"registered_predictions_{source_tag(base_dir)}", database)


# ---------------------------------------------------------------------------------------------
# Closed-form baselines
# ---------------------------------------------------------------------------------------------

TRAINING_MEAN_BASELINE_SQL = f"""
WITH c AS ({CLEAN_ROWS_SQL}),
m AS (SELECT count(*) AS n_train, avg(FanDuelPts) AS train_mean FROM c WHERE date < TIMESTAMP '2014-11-15')
SELECT m.n_train, count(t.row_id) AS n_test, m.train_mean,
       avg(abs(t.FanDuelPts - m.train_mean)) AS mae,
       sqrt(avg((t.FanDuelPts - m.train_mean) * (t.FanDuelPts - m.train_mean))) AS rmse
FROM m LEFT JOIN (SELECT * FROM c WHERE date >= TIMESTAMP '2014-11-15') t ON true
GROUP BY m.n_train, m.train_mean
"""


def training_mean_baseline(clean: DataFrame, rule: str = "before", cutoff: str = SPLIT_DATE) -> DataFrame:
    """Error of predicting the training mean for every test row: the floor every model must beat."""
    flagged = clean.withColumn("_train", splits.is_train(rule, cutoff))
    train_mean = flagged.where("_train").agg(F.avg("FanDuelPts")).scalar()
    n_train = flagged.where("_train").agg(F.count(F.lit(1))).scalar()
    test = flagged.where(~F.col("_train")).withColumn("_err", F.col("FanDuelPts") - train_mean)
    return test.agg(
        n_train.alias("n_train"),
        F.count(F.lit(1)).alias("n_test"),
        train_mean.alias("train_mean"),
        F.avg(F.abs("_err")).alias("mae"),
        F.sqrt(F.avg(F.col("_err") * F.col("_err"))).alias("rmse"),
    )


def training_mean_baseline_job(spark: SparkSession, base_dir: str, split: str = "before") -> DataFrame:
    """n_train, n_test, the training mean and its test mae and rmse."""
    return training_mean_baseline(clean_rows(spark, base_dir), split)


LINEAR_HOLDOUT_SQL = f"""
WITH c AS ({CLEAN_ROWS_SQL}),
tr AS (SELECT * FROM c WHERE date < TIMESTAMP '2014-11-15'),
g AS (SELECT player, avg(ranker) AS mx, avg(FanDuelPts) AS my FROM tr GROUP BY player),
b AS (SELECT sum((tr.ranker - g.mx) * (tr.FanDuelPts - g.my)) / sum((tr.ranker - g.mx) * (tr.ranker - g.mx)) AS b
      FROM tr JOIN g ON tr.player IS NOT DISTINCT FROM g.player),
te AS (SELECT t.FanDuelPts AS y, g.my + (SELECT b FROM b) * (t.ranker - g.mx) AS p
       FROM c t JOIN g ON t.player = g.player WHERE t.date >= TIMESTAMP '2014-11-15')
SELECT 'linear_regression' AS model, (SELECT count(*) FROM tr) AS n_train, count(*) AS n_test,
       avg(abs(y - p)) AS mae, sqrt(avg((y - p) * (y - p))) AS rmse
FROM te
"""


def linear_holdout(clean: DataFrame, cutoff: str = SPLIT_DATE) -> DataFrame:
    """Least squares on ranker plus player indicators, in closed form.

    With an intercept and one indicator per player, the fit is each player's training mean plus
    one slope shared by all players, estimated on ranker and score centred within each player
    (NULL players form one group). Per-player sums are algebraic aggregates, so the hot player
    never gathers its rows in one task; the test side joins the per-player table.
    """
    flagged = clean.withColumn("_train", splits.is_train("before", cutoff))
    train = flagged.where("_train")
    x, y = F.col("ranker").cast("double"), F.col("FanDuelPts")
    # One pass over the training side: per-player moments. The within-player centred sums follow
    # from them (sum dx*dy = sxy - n*mx*my), so the shared slope needs no second pass or join.
    per_player = train.groupBy("player").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(x).alias("mx"),
        F.avg(y).alias("my"),
        F.sum(x * y).alias("sxy"),
        F.sum(x * x).alias("sxx"),
    )
    moments = per_player.agg(
        F.sum(F.col("sxy") - F.col("n") * F.col("mx") * F.col("my")).alias("cxy"),
        F.sum(F.col("sxx") - F.col("n") * F.col("mx") * F.col("mx")).alias("cxx"),
        F.coalesce(F.sum("n"), F.lit(0)).alias("n_train"),
    )
    slope = moments.select(F.try_divide("cxy", "cxx")).scalar()
    n_train = moments.select("n_train").scalar()
    test = flagged.where(~F.col("_train") & F.col("player").isNotNull())
    scored = test.join(per_player.where(F.col("player").isNotNull()), "player").select(
        y.alias("label"), (F.col("my") + slope * (x - F.col("mx"))).alias("prediction")
    )
    return evaluation.regression_metrics(scored, metrics=("n", "mae", "rmse")).select(
        F.lit("linear_regression").alias("model"),
        n_train.alias("n_train"),
        F.col("n").alias("n_test"),
        "mae",
        "rmse",
    )


def linear_holdout_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The minimum slice: least squares on ranker and player, trained before the cutoff."""
    return linear_holdout(clean_rows(spark, base_dir))
