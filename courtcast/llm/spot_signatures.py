"""Fingerprint texts by the words that follow very common ones.

Common words (articles, prepositions, auxiliaries) are spread evenly over prose and rare in
navigation, tables and other boilerplate. Each one anchors a signature: the anchor with the next
three words that aren't common. The set of a text's signatures is its fingerprint, and two texts
are as alike as the Jaccard similarity of their sets. The start of a text counts as an anchor, so
only texts without any word have an empty set.
"""

from __future__ import annotations

import functools
import math
import re
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtcast.llm.common import stored

# Common words of English, German, French and Spanish.
ANCHORS = frozenset(
    """
    the of and to in a is that it for on was as with be by at are from an this
    der die das und den von zu mit ist ein eine im für auf nicht des dem
    le la les et un une du que est pour dans qui au ce sur
    el los y en por con para del se las lo su al
    """.split()
)
CHAIN = 3
ROWS = 256  # rows whose texts are compared at once, to hold few texts in memory
WORD = re.compile(r"\w+")


class _WordHashes(dict):
    """Hash of each word; its lowest bit is set for anchors. Emptied when it has grown large."""

    def __missing__(self, word: str) -> int:
        if len(self) > 500_000:
            self.clear()
        self[word] = value = xxhash.xxh64_intdigest(word) & ~1 | (word in ANCHORS)
        return value


_hashes = _WordHashes()


def signatures(text: str | None) -> np.ndarray:
    """Distinct signature hashes of a whole text, sorted (unsigned 32-bit)."""
    words = WORD.findall((text or "").lower())
    if not words:
        return np.empty(0, np.uint32)
    hashes = np.fromiter(map(_hashes.__getitem__, words), np.uint64, len(words))
    common = (hashes & np.uint64(1)).astype(bool)
    content = np.append(hashes[~common], np.zeros(CHAIN, np.uint64))
    at = np.append(0, np.cumsum(~common)[common])  # the first content word after each anchor
    mixed = np.append(np.uint64(0), hashes[common])
    for step in range(CHAIN):
        mixed = (mixed ^ content[at + step]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return np.unique((mixed >> np.uint64(32)).astype(np.uint32))


def fingerprint(found: np.ndarray) -> str:
    """Eight hexadecimal digits for each signature, in ascending order."""
    return found.astype(">u4").tobytes().hex()


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Jaccard similarity; two empty sets are alike."""
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    shared = len(np.intersect1d(a, b, assume_unique=True))
    return shared / (len(a) + len(b) - shared)


def likeness_above(a: np.ndarray, b: np.ndarray, least: float) -> float:
    """``likeness``, or 0 as soon as it can't reach ``least``: by the lengths, then by how many
    signatures one part of the hash range lacks after another."""
    small, large = sorted((len(a), len(b)))
    if small < least * large:
        return 0.0
    spare = (small + large) - math.ceil(least / (1 + least) * (small + large) - 1e-9) * 2
    cuts = np.linspace(0, 2**32, 5)[1:].astype(np.uint64)
    start_a = start_b = shared = 0
    for cut in cuts:
        end_a, end_b = np.searchsorted(a, cut), np.searchsorted(b, cut)
        both = len(np.intersect1d(a[start_a:end_a], b[start_b:end_b], assume_unique=True))
        shared += both
        spare -= (end_a - start_a) + (end_b - start_b) - 2 * both
        if spare < 0:
            return 0.0
        start_a, start_b = end_a, end_b
    return shared / (small + large - shared) if large else 1.0


def spot_fingerprint(text: str = "text") -> Column:
    """The fingerprint of each whole text; NULL counts as empty."""

    @F.pandas_udf("string")
    def of(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: fingerprint(signatures(t)))

    return of(text)


def _sets(fingerprints: pd.Series) -> list[np.ndarray]:
    return [np.frombuffer(bytes.fromhex(f), ">u4").astype(np.uint32) for f in fingerprints]


def near_copies(documents: DataFrame, least: float = 0.8, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """All pairs (a, b, likeness) of documents, ``a`` < ``b``, whose likeness is ``least`` or more.

    Documents with equal fingerprints stand for each other: each is paired with the smallest id
    among them, and only that one is paired with other documents. Ids must be unique and not NULL.

    Sets are partitioned by length, so that a set can only be like those of its own partition and
    of the next. There, two sets meet if they share one of their rarest signatures: sets that are
    alike lack too few of each other's signatures to differ in all of these.
    """
    if not 0 < least <= 1:
        raise ValueError(f"least must be above 0 and at most 1, not {least}")
    found = documents.select(F.col(doc_id).alias("id"), spot_fingerprint(text).alias("fingerprint"))
    found = stored(found, "fingerprints")
    id_type = dict(found.dtypes)["id"]
    classes = stored(found.groupBy("fingerprint").agg(F.min("id").alias("id")), "classes")

    def spread(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for key, one in zip(batch["id"], _sets(batch["fingerprint"])):
                yield pd.DataFrame({"id": key, "n": len(one), "signature": one.astype(np.int64)})

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = zip(_sets(batch.pop("of_a")), _sets(batch.pop("of_b")))
            batch["likeness"] = [likeness_above(a, b, least) for a, b in sets]
            yield batch[batch["likeness"] > 0]

    full = classes.where("fingerprint <> ''")
    each = stored(full.mapInPandas(spread, f"id {id_type}, n long, signature long"), "signatures")
    each = each.join(each.groupBy("signature").agg(F.count(F.lit(1)).alias("sets")), "signature")
    ordered = each.groupBy("id", "n").agg(F.sort_array(F.collect_list(F.struct("sets", "signature"))).alias("all"))
    enough = (F.col("n") - F.ceil(F.col("n") * least - 1e-9) + 1).cast("int")
    width = math.log(1 / least) + 1e-9
    part = F.floor(F.log("n") / width).alias("part")
    rare = ordered.select("id", part, F.explode(F.slice("all", 1, enough)).alias("_s"))
    rare = stored(rare.where("_s.sets > 1").select("id", "part", "_s.signature"), "rare")
    shorter = rare.select("signature", (F.col("part") + 1).alias("part"), F.col("id").alias("b"), F.lit(True).alias("up"))
    same = rare.select("signature", "part", F.col("id").alias("b"), F.lit(False).alias("up"))
    met = rare.join(same.union(shorter), ["signature", "part"]).where("up OR id < b")
    pairs = met.select(F.least("id", "b").alias("a"), F.greatest("id", "b").alias("b")).distinct()
    pairs = pairs.join(full.toDF("of_a", "a"), "a").join(full.toDF("of_b", "b"), "b")
    alike = pairs.select("a", "b", "of_a", "of_b").mapInPandas(compare, f"a {id_type}, b {id_type}, likeness double")
    copies = found.join(classes.toDF("fingerprint", "a"), "fingerprint").where("a <> id")
    return alike.union(copies.select("a", F.col("id").alias("b"), F.lit(1.0).alias("likeness")))


def compare_texts(rows: DataFrame, text: str, others: Sequence[str]) -> DataFrame:
    """``rows`` without their texts, but with ``<column>_fingerprint`` of each text column and
    ``near_<column>``: how alike ``text`` is to each of the ``others``. NULL texts count as empty."""
    columns = [text, *others]
    kept = [f for f in rows.schema.fields if f.name not in columns]
    added = [T.StructField(f"{c}_fingerprint", T.StringType()) for c in columns]
    added += [T.StructField(f"near_{c}", T.DoubleType()) for c in others]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = functools.lru_cache(4)(signatures)  # a text often comes again in the next row
        for batch in batches:
            for at in range(0, len(batch), ROWS):
                part, out = batch.slice(at, ROWS), []
                for texts in zip(*(part.column(c).to_pylist() for c in columns)):
                    sets = [found(t or "") for t in texts]
                    out.append([*map(fingerprint, sets), *(likeness(sets[0], other) for other in sets[1:])])
                arrays = [part.column(f.name) for f in kept]
                arrays += [pa.array(values, types[f.dataType]) for f, values in zip(added, zip(*out))]
                yield pa.RecordBatch.from_arrays(arrays, [f.name for f in [*kept, *added]])

    types = {T.StringType(): pa.string(), T.DoubleType(): pa.float64()}
    return rows.mapInArrow(compare, T.StructType([*kept, *added]))
