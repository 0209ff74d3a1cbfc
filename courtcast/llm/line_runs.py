"""Drop lines that many documents share.

The number of documents that hold each line is kept in levelled runs: every batch of documents
adds one run of (line hash, documents), sorted by hash, and when a level holds ``fanout`` runs they
are merged into one run of the next level. A line that one run already shows to be common needs no
further counting, so each new batch is anti-joined with those lines before it adds its own run.

A document is an id with its text (a repeated row counts once). Its lines are compared after
stripping ASCII white space at both ends and lower-casing A-Z. A NULL text counts as empty, and an
empty text is one empty line.
"""

from __future__ import annotations

import functools
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtcast.llm.common import read_table, shared_folder, stored

BLANKS = " \t\n\x0b\x0c\r"
HASH = ["h1", "h2"]  # two 64-bit hashes: at 10^12 lines one alone would collide


def line_key(line: Column) -> Column:
    return F.translate(
        F.trim(line, F.lit(BLANKS)), string.ascii_uppercase, string.ascii_lowercase
    )


def text_lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


class LineRuns:
    """Levelled sorted runs of line hashes with the number of documents holding each line.

    ``path`` is a folder that all executors share. Lines found in ``min_docs`` documents or more
    are common.
    """

    def __init__(self, spark: SparkSession, path: str, min_docs: int = 10, fanout: int = 4):
        if min_docs < 1 or fanout < 2:
            raise ValueError("min_docs must be at least 1 and fanout at least 2")
        self.spark, self.path, self.min_docs, self.fanout = spark, path, min_docs, fanout
        self.levels: list[list[DataFrame]] = []
        self._written = 0

    def _write(self, run: DataFrame) -> DataFrame:
        self._written += 1
        path = f"{self.path}/run-{self._written:06d}"
        run.select(*HASH, "n_docs").repartitionByRange(*HASH).sortWithinPartitions(
            *HASH
        ).write.parquet(path)
        return self.spark.read.schema("h1 long, h2 long, n_docs long").parquet(path)

    def runs(self) -> list[DataFrame]:
        return [run for level in self.levels for run in level]

    def add(self, lines: DataFrame) -> None:
        """Count a batch: ``lines`` has one row (h1, h2) for each document and distinct line."""
        batch = lines.groupBy(*HASH).agg(F.count(F.lit(1)).alias("n_docs"))
        for run in self.runs():
            settled = run.where(F.col("n_docs") >= self.min_docs)
            batch = batch.join(settled.select(*HASH), HASH, "left_anti")
        self._put(self._write(batch), 0)

    def _put(self, run: DataFrame, level: int) -> None:
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(run)
        if len(self.levels[level]) == self.fanout:
            merged = self._write(self._totals(self.levels[level]))
            self.levels[level] = []
            self._put(merged, level + 1)

    @staticmethod
    def _totals(runs: list[DataFrame]) -> DataFrame:
        rows = functools.reduce(DataFrame.unionByName, runs)
        return rows.groupBy(*HASH).agg(F.sum("n_docs").alias("n_docs"))

    def common(self) -> DataFrame:
        """Hashes of the lines found in ``min_docs`` documents or more, over all batches."""
        if not self.runs():
            return self.spark.createDataFrame([], "h1 long, h2 long")
        return self._totals(self.runs()).where(F.col("n_docs") >= self.min_docs).select(*HASH)


def drop_common_lines(
    documents: DataFrame,
    min_docs: int = 10,
    min_chars: int = 1,
    batches: int = 4,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Every row of ``documents`` without the lines that ``min_docs`` documents or more share.

    Lines whose key is shorter than ``min_chars`` code points always stay. Adds ``n_lines`` (lines
    before) and ``n_dropped``; kept lines are joined by a line feed, and a text that loses every
    line becomes empty. Other columns pass through; input columns named like the added ones
    are replaced. The input counts in ``batches`` parts, so lines that are common already after
    one part are left out of later runs.
    """
    spark = documents.sparkSession
    others = [c for c in documents.columns if c not in (text, "n_lines", "n_dropped")]

    # A row is found again by its id and text, so NULL or repeated ids do no harm.
    row = [F.col(doc_id).alias("_id"), F.xxhash64(text).alias("_text")]
    line = line_key(F.col("line"))
    lines = (
        documents.select(*row, F.posexplode(text_lines(F.col(text))).alias("at", "line"))
        .where(F.length(line) >= min_chars)
        .select(
            "_id",
            "_text",
            "at",
            F.xxhash64(line).alias("h1"),
            F.xxhash64(F.lit(1), line).alias("h2"),
            F.pmod(F.xxhash64("_id", "_text"), F.lit(batches)).cast("int").alias("batch"),
        )
    )
    lines = stored(lines, "lines", partition_by="batch")

    runs = LineRuns(spark, shared_folder(spark, "line-runs"), min_docs)
    for batch in range(batches):
        part = lines.where(F.col("batch") == batch)
        runs.add(part.select("_id", "_text", *HASH).distinct())
    common = stored(runs.common(), "common-lines")

    gone = (
        lines.join(common, HASH, "left_semi")
        .groupBy("_id", "_text")
        .agg(F.sort_array(F.collect_set("at")).alias("gone"))
    )
    joined = documents.select(*row, F.col(text).alias("_whole"), F.struct(*others).alias("_rest"))
    left, right = joined.alias("d"), gone.alias("g")
    same = F.col("d._id").eqNullSafe(F.col("g._id")) & (F.col("d._text") == F.col("g._text"))
    whole = text_lines(F.col("_whole"))
    # The kept lines are the stretches between dropped ones.
    stops = F.concat(F.array(F.lit(-1)), F.col("gone"), F.array(F.size("_lines")))
    stretches = F.transform(
        F.sequence(F.lit(1), F.size("_stops") - 1),
        lambda i: F.slice(
            F.col("_lines"),
            F.get("_stops", i - 1) + 2,
            F.get("_stops", i) - F.get("_stops", i - 1) - 1,
        ),
    )
    return (
        left.join(right, same, "left")
        .select("_rest", "_whole", "gone", whole.alias("_lines"))
        .withColumn("_stops", F.when(F.col("gone").isNotNull(), stops))
        .select(
            *[F.col("_rest")[c].alias(c) for c in others],
            F.when(F.col("gone").isNull(), F.coalesce("_whole", F.lit("")))
            .otherwise(F.array_join(F.flatten(stretches), "\n"))
            .alias(text),
            F.size("_lines").cast("long").alias("n_lines"),
            F.coalesce(F.size("gone"), F.lit(0)).cast("long").alias("n_dropped"),
        )
    )


def dropped_lines_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: lines, dropped lines and the SHA-256 of what stays, when lines found in ten
    documents or more go."""
    documents = read_table(spark, base_dir, "documents").select("doc_id", "text")
    return drop_common_lines(documents).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


#: Reference SQL for DuckDB.
DROPPED_LINES_SQL = r"""
WITH lines AS (
    SELECT doc_id, unnest(string_split(coalesce(text, ''), chr(10))) AS line,
           generate_subscripts(string_split(coalesce(text, ''), chr(10)), 1) AS place
    FROM documents
), keyed AS (
    SELECT *, translate(trim(line, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM lines
), common AS (
    SELECT key FROM keyed WHERE key <> '' GROUP BY key HAVING count(DISTINCT doc_id) >= 10
), marked AS (
    SELECT keyed.*, common.key IS NOT NULL AS gone FROM keyed LEFT JOIN common USING (key)
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (WHERE gone) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (WHERE NOT gone), ''))
           AS kept_sha256
FROM marked GROUP BY doc_id
"""
