"""Draw the documents whose words look most like those of a target corpus.

Features are the words of a text and its pairs of neighbouring words, hashed into buckets. A bucket
is worth more the more common it is in the target than in the documents, a document as much as its
features on average, and documents are drawn without replacement by that weight plus random noise.

Corpora repeat themselves, so texts are cut at line feeds and each distinct line is taken apart only
once: its features count as often as the line occurs, and later their worth is added up once and
handed to every document that holds the line. Pairs of words across line ends are added separately.
"""

from __future__ import annotations

import math
import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtcast.llm.common import read_table, stored

WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
LINE = ["h1", "h2"]  # two 64-bit hashes of a line
COMMON = 4096  # a line with more than one of so many occurrences is joined by broadcast


def _plain(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _hashes(line: Column) -> list[Column]:
    return [F.xxhash64(line).alias("h1"), F.xxhash64(F.lit(1), line).alias("h2")]


def _pairs(left: Column, right: Column) -> Column:
    """Each item of ``left`` but the last with its follower in ``right``, joined by a space."""
    n = F.greatest(F.size(left) - 1, F.lit(0))
    return F.zip_with(F.slice(left, 1, n), F.slice(right, 2, n), lambda a, b: F.concat_ws(" ", a, b))


@dataclass
class Segments:
    """Documents as lines. ``outlines`` has (row, id, lines, across): each document's lines by their
    hashes, and the buckets of its pairs across line ends. ``lines`` has (h1, h2, n, features): each
    distinct line, its occurrences and the buckets of its features. Lines without words are left out."""

    outlines: DataFrame
    lines: DataFrame
    buckets: int

    def totals(self) -> list[int]:
        """How many features of all documents fall into each bucket."""
        inside = self.lines.select("n", F.explode("features").alias("bucket"))
        across = self.outlines.select(F.lit(1).cast("long").alias("n"), F.explode("across").alias("bucket"))
        counts = inside.unionByName(across).groupBy("bucket").agg(F.sum("n").alias("n"))
        found = dict(counts.collect())  # a row for each bucket at most
        return [found.get(b, 0) for b in range(self.buckets)]

    def sums(self, worth: list[int]) -> DataFrame:
        """(id, n_features, total): each document's number of features and the sum of their worth."""
        table = F.split(F.lit(",".join(map(str, worth))), ",").cast("array<long>")

        def total(features: str) -> Column:
            return F.aggregate(features, F.lit(0).cast("long"), lambda sum_, b: sum_ + F.get(table, b))

        size = F.size("features").cast("long").alias("n_features")
        lines = stored(self.lines.select(*LINE, "n", size, total("features").alias("total")), "line-worth")
        # Very common lines are few: at most COMMON of them. All others are joined by their hashes.
        often = F.col("n") * COMMON > (lines.agg(F.sum("n")).first()[0] or 0)
        common, rare = F.broadcast(lines.where(often).drop("n")), lines.where(~often).drop("n")
        held = self.outlines.select("row", "id", F.inline("lines"))
        parts = [
            held.join(common, LINE),
            held.join(common, LINE, "left_anti").join(rare, LINE),
            self.outlines.select("row", "id", F.size("across").cast("long").alias("n_features"), total("across").alias("total")),
        ]
        rows = [part.select("row", "id", "n_features", "total") for part in parts]
        sums = rows[0].unionByName(rows[1]).unionByName(rows[2]).groupBy("row", "id")
        return sums.agg(F.sum("n_features").alias("n_features"), F.sum("total").alias("total")).drop("row")


def segments(documents: DataFrame, id: str, text: str = "text", buckets: int = 10_000) -> Segments:
    """Take texts apart into distinct lines. NULL counts as empty; repeated rows and ids stay apart."""

    def bucket(feature: Column) -> Column:
        return (F.crc32(feature) % buckets).cast("int")

    whole = F.split(F.coalesce(text, F.lit("")), "\n", -1)

    def ends(line: Column) -> Column:
        last = F.reverse(F.regexp_extract(F.reverse(line), WORD, 0))
        return F.struct(*_hashes(line), F.regexp_extract(line, WORD, 0).alias("first"), last.alias("last"))

    held = F.filter(F.transform(whole, ends), lambda line: line["first"] != "")
    across = F.transform(_pairs(F.col("held.last"), F.col("held.first")), lambda pair: bucket(_plain(pair)))
    outlines = documents.select(F.monotonically_increasing_id().alias("row"), F.col(id).alias("id"), held.alias("held"))
    lines = F.transform("held", lambda line: F.struct(line["h1"].alias("h1"), line["h2"].alias("h2")))
    outlines = stored(outlines.select("row", "id", lines.alias("lines"), across.alias("across")), "outlines")

    distinct = documents.select(F.explode(whole).alias("line")).groupBy("line").agg(F.count(F.lit(1)).alias("n"))
    words = F.regexp_extract_all(_plain(F.col("line")), F.lit(WORD), F.lit(0))
    worded = distinct.select("line", "n", words.alias("words")).where(F.size("words") > 0)
    features = F.concat("words", _pairs(F.col("words"), F.col("words")))
    rows = worded.select(*_hashes(F.col("line")), "n", F.transform(features, bucket).alias("features"))
    return Segments(outlines, stored(rows, "distinct-lines"), buckets)


def weigh(documents: DataFrame, target: DataFrame, id: str = "doc_id", target_id: str = "item_id") -> DataFrame:
    """(id, n_features, weight): how much more likely each document's features are in ``target``, in
    thousandths of a natural logarithm, on average and rounded down. Without features: 0."""
    mine, wanted = segments(documents, id), segments(target, target_id)
    s, t = mine.totals(), wanted.totals()
    all_s, all_t = sum(s) + mine.buckets, sum(t) + mine.buckets
    worth = [math.floor(1000 * math.log((b + 1) * all_s / ((a + 1) * all_t))) for a, b in zip(s, t)]
    mean = F.coalesce(F.floor(F.try_divide("total", "n_features")), F.lit(0))
    return mine.sums(worth).select(F.col("id").alias(id), "n_features", mean.cast("long").alias("weight"))


def draw(weighed: DataFrame, percent: int = 25, min_words: int = 20, seed: int = 7, id: str = "doc_id") -> DataFrame:
    """``weighed`` with ``score`` and ``rank``: of the documents with ``min_words`` words at least,
    ``percent`` of a hundred are drawn by the highest scores, ties by the smaller id; others have no
    rank.

    The score adds Gumbel noise, seeded by the id, to the weight, which draws without replacement in
    proportion to the exponential of the weights. Scores are whole thousandths, so a table of their
    frequencies is small, and ranks follow from it without a sort of all documents in one task.
    """
    h = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col(id).cast("string")), 256), 1, 8), 16, 10)
    noise = F.floor(-1000 * F.log(-F.log((h.cast("double") + 0.5) / 4294967296.0)))
    words = F.floor((F.col("n_features") + 1) / 2)  # n words make n - 1 pairs
    scored = stored(
        weighed.withColumns({"score": (F.col("weight") + F.coalesce(noise, F.lit(0))).cast("long"), "_in": words >= min_words}),
        "scores",
    )
    counts = scored.where("_in").groupBy("score").agg(F.count(F.lit(1)).alias("n"))
    higher = Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("n").over(higher), F.lit(0)).alias("_before")
    size = (counts.agg(F.sum("n")).first()[0] or 0) * percent // 100
    drawn = counts.select("score", before, F.lit(True).alias("_in")).where(F.col("_before") < size)
    place = F.col("_before") + F.row_number().over(Window.partitionBy("score", "_in").orderBy(F.col(id).asc_nulls_last()))
    ranked = scored.join(drawn, ["score", "_in"], "left").withColumn("rank", place)
    rank = F.when(F.col("rank") <= size, F.col("rank")).cast("long")
    return ranked.select(*weighed.columns, "score", rank.alias("rank"))


def resampling_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """A quarter of the documents, those most like the benchmark texts being likeliest."""
    documents, target = (read_table(spark, base_dir, name) for name in ("documents", "benchmark"))
    return draw(weigh(documents, target)).select("doc_id", "n_features", "weight", "score", "rank")
