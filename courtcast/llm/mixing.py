"""Mix sources to target weights by repeating documents.

Words are summed per source, each source gets a target, and target over size is the source's
repetition rate. Every document is taken floor(rate) times, and once more if its hash-seeded draw
falls below the rate's fraction. Draws are compared by words, not by documents: the cutoff lies
where the words of all smaller draws reach the fraction of the source's words. So the chance of
one more copy is the fraction, while a few very long documents can't move the source away from its
target by more than about half a document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtcast.llm.common import checkpointed, read_table

WORD = r"[^\x20\x09-\x0D]+"
DRAWS = 1 << 16  # distinct draws; documents with equal draws are taken or left together


def _words(text: Column) -> Column:
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(WORD)).cast("long")


def source_targets(
    sizes: DataFrame, weights: tuple[float, ...], share: float, most: float
) -> DataFrame:
    """Target words for each row (source, source_size).

    Sources in code-point order, NULL last, take ``weights`` in turn and split ``share`` times the
    total size by weight. No target exceeds ``most`` times its source's size; what is above goes
    to the other sources by weight. One row per source: the table fits one task.
    """
    everything = Window.partitionBy()
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    fullest = Window.orderBy(F.col("cap") / F.col("weight"), F.col("turn"))
    before = fullest.rowsBetween(Window.unboundedPreceding, -1)
    onward = fullest.rowsBetween(0, Window.unboundedFollowing)
    # Sources fill up in the order of cap over weight. The words per unit of weight are settled at
    # the first source that its level doesn't fill.
    rest = F.col("total") * share - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    return (
        sizes.withColumn("turn", turn)
        .withColumn("weight", F.get(F.array(*map(F.lit, map(float, weights))), F.col("turn") % len(weights)))
        .withColumn("total", F.sum("source_size").over(everything))
        .withColumn("cap", F.col("source_size") * float(most))
        .withColumn("level", rest / F.sum("weight").over(onward))
        .withColumn("level", F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.col("level")))
        .withColumn("level", F.max("level").over(everything))
        .withColumn("target", F.least("cap", F.coalesce(F.col("level") * F.col("weight"), "cap")))
        .select("source", "source_size", "target")
    )


def mix_sources(
    documents: DataFrame,
    weights: tuple[float, ...] = (5, 2, 1),
    share: float = 1.5,
    most: float = 2.0,
    seed: int = 7,
    doc_id: str = "doc_id",
    text: str = "text",
    source: str = "source",
) -> DataFrame:
    """How often the mix takes each document: one row per input row with ``doc_id``, ``source``,
    ``size`` (words), ``source_size``, ``target`` and ``copies``.

    NULL sources form one source; a NULL or empty text has no words. A source without words has
    target 0 and its documents are taken 0 times. Repeated rows are taken alike. The same input
    and seed give the same copies.
    """
    if not weights or min(weights) <= 0 or not 0 <= share <= most:
        raise ValueError("weights must be positive and share between 0 and most")
    sized = checkpointed(
        documents.select(
            F.col(doc_id).alias("doc_id"),
            F.col(source).alias("source"),
            _words(F.col(text)).alias("size"),
            F.pmod(F.xxhash64(F.lit(seed), doc_id), F.lit(DRAWS)).alias("draw"),
        )
    )
    by_draw = sized.groupBy("source", "draw").agg(F.sum("size").alias("words"))
    sizes = by_draw.groupBy("source").agg(F.sum("words").alias("source_size"))
    targets = source_targets(sizes, weights, share, most)
    rated = targets.withColumn(
        "rate", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    ).withColumn("fraction", F.col("rate") - F.floor("rate"))

    smaller = Window.partitionBy("source").orderBy("draw")
    middle = F.sum("words").over(smaller) - F.col("words") / 2
    d, r = by_draw.withColumn("middle", middle).alias("d"), rated.alias("r")
    cutoffs = (
        d.join(r, F.col("d.source").eqNullSafe(F.col("r.source")))
        .groupBy("r.source", "r.source_size", "r.target", "r.rate")
        .agg(
            F.max(
                F.when(F.col("middle") <= F.col("fraction") * F.col("r.source_size"), F.col("draw"))
            ).alias("last_draw")
        )
    )
    s, c = sized.alias("s"), cutoffs.alias("c")
    once_more = F.coalesce(F.col("draw") <= F.col("last_draw"), F.lit(False)).cast("int")
    whole = F.col("rate") == F.floor("rate")
    return s.join(c, F.col("s.source").eqNullSafe(F.col("c.source"))).select(
        "doc_id",
        "s.source",
        "size",
        "source_size",
        "target",
        (F.floor("rate") + F.when(whole, 0).otherwise(once_more)).cast("int").alias("copies"),
    )


def repeat_documents(documents: DataFrame, **options) -> DataFrame:
    """Each row of ``documents`` as often as ``mix_sources`` takes it, with unchanged columns.

    ``options`` are those of ``mix_sources``. Rows taken 0 times are left out.
    """
    names = [options.get(c, c) for c in ("doc_id", "text", "source")]
    mixed = mix_sources(documents, **options)
    copies = mixed.groupBy("doc_id", "source", "size").agg(F.first("copies").alias("copies"))
    rows = documents.select(
        F.struct("*").alias("_row"), *[F.col(c).alias(a) for c, a in zip(names, ("_id", "_text", "_source"))]
    )
    same = [F.col("_id").eqNullSafe(F.col("doc_id")), F.col("_source").eqNullSafe(F.col("source"))]
    taken = rows.join(copies, [*same, _words(F.col("_text")) == F.col("size")])
    return taken.select("_row", F.explode(F.array_repeat(F.lit(1), F.col("copies")))).select("_row.*")


def source_mix_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: its words, its source's words and target, and the words the mix takes."""
    mixed = mix_sources(read_table(spark, base_dir, "documents"))
    taken = (F.col("size") * F.col("copies")).alias("taken")
    return mixed.select("doc_id", "size", "source_size", "target", taken)
