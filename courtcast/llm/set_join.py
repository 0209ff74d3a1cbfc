"""Find near-duplicate documents by a chosen-path join on word shingles.

A text's set holds its runs of five words; texts with equal sets form one class. Each class has a
sketch of 128 min-hashes, which serve as its tokens. In every run, a class picks tokens at random
and joins the bucket of each token it picked; classes that agree on 80% of their tokens meet in one
bucket on average, while unlike ones soon part. Buckets of up to ``SMALL`` classes are compared
pair by pair. Larger ones are split again by further tokens, after a
pivot has taken out the classes that are close to it. Enough runs are made to reach the target recall.

Sketches only bring candidates together. The shingle sets of all candidates are then compared
exactly. The number of rows stays in proportion to the classes, also where thousands of texts are
alike: buckets return one link per class, and exact comparisons return counts.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtcast.llm.common import checkpointed, read_table, stored

WORDS = 5
TOKENS = 128
SMALL = 200  # classes in a bucket that is compared pair by pair
DEPTH = 4  # splits of one bucket; what is left then goes to the exact comparison as a whole
PART = 600_000  # shingles in one part of an exact comparison; each text counts for 500 at least
WORD = re.compile(r"\w+")
ROW = ["id", "h1", "h2"]  # a document: its id and two hashes of its text

_draw = np.random.default_rng(11)
_FACTORS = _draw.integers(1, 2**32, TOKENS, dtype=np.uint64).astype(np.uint32) | np.uint32(1)
_SHIFTS = _draw.integers(0, 2**32, TOKENS, dtype=np.uint64).astype(np.uint32)
_PLACES = _draw.integers(0, 2**63, TOKENS, dtype=np.uint64)
_STEPS = _draw.integers(0, 2**63, WORDS, dtype=np.uint64) | np.uint64(1)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class _WordHashes(dict):
    """Hash of each word. Emptied when it has grown large."""

    def __missing__(self, word: str) -> int:
        if len(self) > 500_000:
            self.clear()
        self[word] = value = xxhash.xxh64_intdigest(word)
        return value


_hashes = _WordHashes()


def shingles(text: str | None) -> np.ndarray:
    """Sorted hashes of a text's runs of five words, in lower case and without punctuation. A
    shorter text is one run; a text without words has none."""
    words = WORD.findall((text or "").lower())
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(_hashes.__getitem__, words), np.uint64, len(words))
    runs = max(1, len(words) - WORDS + 1)
    total = np.zeros(runs, np.uint64)
    for step, factor in enumerate(_STEPS[: len(words)]):
        total += hashes[step : step + runs] * factor
    return np.unique(_mix(total))


def _sketch(found: np.ndarray) -> np.ndarray:
    least = np.full(TOKENS, 2**32 - 1, np.uint32)
    short = (found >> np.uint64(32)).astype(np.uint32)
    for at in range(0, len(short), 1024):
        least = np.minimum(least, (short[at : at + 1024, None] * _FACTORS + _SHIFTS).min(0))
    return least


def _extended(sketches: np.ndarray, paths: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """The buckets that each class goes to next: (row, bucket). A token is picked with probability
    1 / (least * TOKENS), by a hash of the token and of the bucket the class comes from."""
    tokens = sketches.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) ^ _PLACES
    drawn = _mix(tokens ^ paths[:, None])
    row, token = np.nonzero(drawn < np.uint64(2**64 / (least * TOKENS)))
    return row, _mix(drawn[row, token] + paths[row]).view(np.int64)


def _sketches(column: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(column), np.uint32).reshape(-1, TOKENS)


def runs_for(recall: float, depth: int = DEPTH) -> int:
    """Runs after which a pair at the threshold has met with probability ``recall``, if ``depth``
    picked tokens in a row lead to its bucket."""
    meets = 1.0
    for _ in range(depth):
        meets = 1 - math.exp(-meets)
    return math.ceil(math.log(1 - recall) / math.log(1 - meets))


def _smallest_linked(alike: np.ndarray, rank: np.ndarray) -> np.ndarray:
    """For each row of a matrix of links, the smallest rank it is linked to, directly or not."""
    while True:
        heard = np.where(alike, rank, len(rank)).min(1)
        nearer = np.minimum(rank, heard)
        if (nearer == rank).all():
            return rank
        rank = nearer


def _candidates(classes: DataFrame, least: float, recall: float) -> DataFrame:
    """Links (a, b) between classes whose sketches are alike, or that share a link to a third."""
    spark = classes.sparkSession
    runs = _mix(np.arange(1, runs_for(recall) + 1, dtype=np.uint64))
    near = least - 0.12  # sketches of a pair at the threshold stay above this but for 1 in 2000
    linked = near - 0.2  # to a pivot

    def start(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sketches, keys = _sketches(batch["sketch"]), batch["key"].to_numpy()
            for run in runs:
                row, bucket = _extended(sketches, np.full(len(keys), run), least)
                yield pd.DataFrame({"bucket": bucket, "key": keys[row]})

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            a, b = [], []
            for members in batch["members"]:
                keys = np.array([m["key"] for m in members], dtype=object)
                sketches = np.frombuffer(b"".join(m["sketch"] for m in members), np.uint32).reshape(-1, TOKENS)
                alike = np.stack([(sketches == mine).mean(1) >= near for mine in sketches])
                root = _smallest_linked(alike, np.arange(len(keys)))
                a.extend(keys)
                b.extend(keys[root])
            yield pd.DataFrame({"a": a, "b": b})

    def extend(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            paths = batch["bucket"].to_numpy().view(np.uint64)
            row, bucket = _extended(_sketches(batch["sketch"]), paths, least)
            yield pd.DataFrame({"bucket": bucket, "key": batch["key"].to_numpy()[row]})

    @F.pandas_udf("double")
    def agreement(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series((_sketches(a) == _sketches(b)).mean(1))

    open_ = stored(classes.mapInPandas(start, "bucket long, key binary"), "buckets")
    links = []
    for level in range(DEPTH):
        sizes = open_.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"), F.min("key").alias("pivot"))
        sizes = checkpointed(sizes.where("n > 1"))
        small = open_.join(sizes.where(F.col("n") <= SMALL), "bucket").join(classes, "key")
        members = F.collect_list(F.struct("key", "sketch")).alias("members")
        links.append(small.groupBy("bucket").agg(members).select("members").mapInPandas(compare, "a binary, b binary"))
        large = sizes.where(F.col("n") > SMALL)
        if large.isEmpty():
            break
        pivots = large.join(classes.select(F.col("key").alias("pivot"), F.col("sketch").alias("pivot_sketch")), "pivot")
        crowded = open_.join(pivots, "bucket").join(classes.select("key", "sketch"), "key")
        alike = agreement("sketch", "pivot_sketch").alias("alike")
        crowded = stored(crowded.select("bucket", "key", "pivot", "sketch", alike), "crowded")
        final = level == DEPTH - 1
        links.append(crowded.where(F.lit(final) | (F.col("alike") >= linked)).select("key", "pivot").toDF("a", "b"))
        if final:
            break
        # A class must go on only if a class that isn't linked to the pivot may be near it. Shares
        # of equal tokens obey the triangle inequality, so the pivot tells.
        unlinked = crowded.where(F.col("alike") < linked).groupBy("bucket").agg(F.max("alike").alias("most"))
        rest = crowded.join(unlinked, "bucket").where(F.col("alike") <= F.col("most") + 1 - near)
        open_ = stored(rest.select("bucket", "key", "sketch").mapInPandas(extend, "bucket long, key binary"), "buckets")
    found = links[0]
    for more in links[1:]:
        found = found.unionByName(more)
    return found.where("a <> b").distinct()


def connected(links: DataFrame) -> DataFrame:
    """Connected components: (node, root) for every node of ``links`` (a, b); nodes of a component
    share a root. Each round merges every node into its smallest neighbour and keeps only the
    links between merged nodes, so the links soon run out."""
    links = checkpointed(links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    labels = None
    while labels is None or not links.isEmpty():
        both = links.union(links.select("b", "a"))
        up = checkpointed(both.groupBy("a").agg(F.min("b").alias("b")).select("a", F.least("a", "b").alias("up")))
        above = up.select(F.col("a").alias("up"), F.col("up").alias("to"))
        up = checkpointed(up.join(above, "up").select(F.col("a").alias("old"), "to"))
        if labels is None:
            labels = up.toDF("node", "root")
        else:
            moved = labels.join(up, F.col("root") == F.col("old"), "left")
            labels = checkpointed(moved.select("node", F.coalesce("to", "root").alias("root")))
        for end in ("a", "b"):
            other = "b" if end == "a" else "a"
            links = links.join(up, F.col(end) == F.col("old")).select(F.col("to").alias(end), other)
        links = checkpointed(links.where("a <> b").select("a", "b").distinct())
    return labels


def _exact_links(sets: DataFrame, least: float) -> DataFrame:
    """Compare the sets (root, key, copies, n, found) within each candidate group exactly:
    (key, root, texts, docs), one row for each class and part of its group.

    ``texts`` and ``docs`` count the linked classes and their documents; ``root`` is the smallest
    class linked to this one there, directly or not. Large groups are dealt over parts, and every
    two parts meet in one row, so memory is bounded and each pair is compared once.
    """
    weight = F.greatest("n", F.lit(500))
    parts = sets.groupBy("root").agg(F.ceil(F.sum(weight) / PART).cast("int").alias("parts"))
    mine = F.pmod(F.xxhash64("key"), F.col("parts")).cast("int")
    dealt = (
        sets.join(parts, "root")
        .withColumn("part", mine)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .groupBy("root", F.least("part", "other").alias("p"), F.greatest("part", "other").alias("q"))
        .agg(F.collect_list(F.struct("key", "copies", "part", "found")).alias("members"))
    )

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for p, q, members in zip(batch["p"], batch["q"], batch["members"]):
                yield _linked(members, p != q, least)

    return dealt.select("p", "q", "members").mapInPandas(compare, "key binary, root binary, texts long, docs long")


def _linked(members: list[dict], across: bool, least: float) -> pd.DataFrame:
    found = [np.frombuffer(m["found"], np.uint64) for m in members]
    size = np.array([len(f) for f in found])
    owner = np.repeat(np.arange(len(found)), size)
    _, token, count = np.unique(np.concatenate(found), return_inverse=True, return_counts=True)
    column = np.cumsum(count > 1) - 1  # only shingles of several texts matter
    owner, token = owner[count[token] > 1], column[token[count[token] > 1]]
    order = np.argsort(token, kind="stable")
    owner, token = owner[order], token[order]
    shared = np.zeros((len(found), len(found)), np.float32)
    for at in range(0, int(token[-1]) + 1 if len(token) else 0, 4096):
        low, high = np.searchsorted(token, [at, at + 4096])
        rows, place = np.unique(owner[low:high], return_inverse=True)
        has = np.zeros((len(rows), 4096), np.float32)
        has[place, token[low:high] - at] = 1
        shared[np.ix_(rows, rows)] += has @ has.T
    alike = shared >= (least - 1e-6) * (size[:, None] + size - shared)
    np.fill_diagonal(alike, False)
    if across:
        part = np.array([m["part"] for m in members])
        alike &= part[:, None] != part
    keys = np.array([m["key"] for m in members], dtype=object)
    rank = np.argsort(np.argsort(keys))
    root = _smallest_linked(alike, rank)
    copies = np.array([m["copies"] for m in members])
    rows = pd.DataFrame(
        {"key": keys, "root": keys[np.argsort(rank)][root], "texts": alike.sum(1), "docs": alike @ copies}
    )
    return rows[rows["texts"] > 0]


def near_duplicates(
    documents: DataFrame, least: float = 0.8, recall: float = 0.995, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Each document's group of near-duplicates and its number of links.

    Returns one row per input row: (id, h1, h2, group, n_docs, n_texts). ``h1`` and ``h2`` are
    xxhash64 values of the text, so rows can be found again where ids are NULL or repeated.
    Documents whose shingle sets have a Jaccard similarity of ``least`` or more are linked; a group
    is a connected set of them. ``n_docs`` counts the other documents linked to this one and
    ``n_texts`` the different texts among them. Texts without any word (NULL, empty, punctuation)
    count as copies of each other.
    """
    identity = [F.col(doc_id).alias("id"), F.xxhash64(text).alias("h1"), F.xxhash64(F.lit(1), text).alias("h2")]
    rows = documents.select(*identity, F.col(text).alias("text"))
    id_type = dict(rows.dtypes)["id"]

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [shingles(t) for t in batch["text"]]
            yield batch[ROW].assign(
                key=[xxhash.xxh3_128_digest(f.tobytes()) for f in found],
                n=[len(f) for f in found],
                sketch=[_sketch(f).tobytes() for f in found],
            )

    schema = f"id {id_type}, h1 long, h2 long, key binary, n long, sketch binary"
    described = stored(rows.mapInPandas(describe, schema), "sketches")
    classes = described.groupBy("key").agg(
        F.count(F.lit(1)).alias("copies"),
        F.max("n").alias("n"),
        F.first("sketch").alias("sketch"),
        F.min(F.struct("id", "h1", "h2")).alias("row"),
    )
    classes = stored(classes, "classes")

    groups = connected(_candidates(classes.where("n > 0").select("key", "sketch"), least, recall))
    chosen = classes.select("key", "copies", "n", "row.*").join(groups, F.col("key") == F.col("node"))
    texts, wanted = rows.alias("t"), chosen.alias("c")
    same = [F.col(f"t.{c}").eqNullSafe(F.col(f"c.{c}")) for c in ROW]

    def sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [shingles(t).tobytes() for t in batch.pop("text")]
            yield batch.assign(found=found)

    exact = (
        texts.join(wanted, same)
        .select("root", "key", "copies", "n", "text")
        .mapInPandas(sets, "root binary, key binary, copies long, n long, found binary")
        .dropDuplicates(["key"])
    )
    linked = stored(_exact_links(stored(exact, "sets"), least), "links")
    counts = linked.groupBy("key").agg(F.sum("texts").alias("texts"), F.sum("docs").alias("docs"))
    roots = connected(linked.select(F.col("key").alias("a"), F.col("root").alias("b")))
    told = (
        classes.select("key", "copies")
        .join(counts, "key", "left")
        .join(roots.withColumnRenamed("node", "key"), "key", "left")
        .select(
            "key",
            F.coalesce("root", "key").alias("group"),
            (F.col("copies") - 1 + F.coalesce("docs", F.lit(0))).alias("n_docs"),
            F.coalesce("texts", F.lit(0)).alias("n_texts"),
        )
    )
    return described.select(*ROW, "key").join(told, "key").select(*ROW, "group", "n_docs", "n_texts")


def keep_one_of_each(documents: DataFrame, least: float = 0.8) -> DataFrame:
    """``documents`` with one document of each near-duplicate group: the one with the smallest
    doc_id. All columns pass through; of repeated rows with that id and text, one stays."""
    found = near_duplicates(documents, least)
    first = stored(found.groupBy("group").agg(F.min(F.struct(*ROW)).alias("row")).select("row.*"), "kept")
    rows = documents.select(
        F.struct("*").alias("_row"),
        F.col("doc_id").alias("_id"),
        F.xxhash64("text").alias("_h1"),
        F.xxhash64(F.lit(1), "text").alias("_h2"),
    )
    same = [F.col(f"_{c}").eqNullSafe(F.col(c)) for c in ROW]
    return rows.join(first, same, "left_semi").dropDuplicates(["_id", "_h1", "_h2"]).select("_row.*")


def near_duplicates_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: the smallest id of its near-duplicate group, and how many documents and
    different texts are linked to it."""
    found = stored(near_duplicates(read_table(spark, base_dir, "documents")), "groups")
    first = found.groupBy("group").agg(F.min("id").alias("class_id"))
    return found.join(first, "group").select(F.col("id").alias("doc_id"), "class_id", "n_docs", "n_texts")
