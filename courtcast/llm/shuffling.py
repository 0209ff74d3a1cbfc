"""Shuffle documents uniformly into shards of exact sizes.

The input is cut into blocks of rows. How many rows each block sends to each shard is drawn first, as
a table whose rows add up to the blocks' sizes and whose columns add up to the shards' sizes, with the
probabilities that a uniform shuffle of all rows gives such tables (multivariate hypergeometric). Each
block then deals out its rows in a random order by its line of the table, the rows are exchanged, and
each shard puts what it gets in a random order again.

No task needs the whole table: blocks are halved again and again, the numbers of a half are drawn from
a seed of its own, and a block only follows the halves that it lies in.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtcast.llm.common import read_table, stored

BLOCK = 1 << 20  # rows dealt out together
PART = 1 << 12  # rows of a shard that are put in order together, about


def hypergeometric(rng: np.random.Generator, good: int, bad: int, draws: int) -> int:
    """How many of ``draws`` items taken without replacement from ``good`` and ``bad`` ones are good.

    Probabilities are added up around the likeliest number, as far as they matter in double precision,
    so that populations may have any size.
    """
    least, most = max(0, draws - bad), min(draws, good)
    if least == most:
        return least
    total = good + bad
    share = draws / total
    middle = int((draws + 1) * ((good + 1) / (total + 2)))
    reach = int(12 * (share * (1 - share) * good * (bad / total)) ** 0.5) + 40
    k = np.arange(max(least, middle - reach), min(most, middle + reach) + 1, dtype=np.float64)
    up = np.log(good - k[:-1]) + np.log(draws - k[:-1]) - np.log(k[1:]) - np.log(bad - draws + k[1:])
    chances = np.concatenate([[0.0], np.cumsum(up)])
    chances = np.cumsum(np.exp(chances - chances.max()))
    return int(k[np.searchsorted(chances, rng.random() * chances[-1], side="right").clip(0, len(k) - 1)])


def numbers_for(block: int, ends: np.ndarray, room: np.ndarray, seed: int) -> np.ndarray:
    """How many rows a block sends to each shard. ``ends`` are the running totals of the blocks' sizes,
    from 0 on, and ``room`` the sizes of the shards."""
    first, last = 0, len(ends) - 1
    while last - first > 1:
        middle = (first + last) // 2
        rng = np.random.default_rng([seed, first, last])
        half, draws, others = np.zeros_like(room), int(ends[middle] - ends[first]), int(room.sum())
        for shard, places in enumerate(room.tolist()):
            others -= places
            half[shard] = hypergeometric(rng, places, others, draws)
            draws -= int(half[shard])
        if block < middle:
            last, room = middle, half
        else:
            first, room = middle, room - half
    return room


def _blocks(documents: DataFrame) -> tuple[DataFrame, pd.DataFrame]:
    """Rows with their place in their file (_file, _row), and the files' blocks (_file, block, n)."""
    rows = documents.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    block = F.floor(F.col("_row") / BLOCK).alias("block")
    sizes = rows.groupBy("_file", block).agg(F.count(F.lit(1)).alias("n"), F.max("_row").alias("last"))
    sizes = sizes.toPandas().sort_values(["_file", "block"], ignore_index=True)  # one row for a million
    return rows, sizes


def shuffle_into_shards(documents: DataFrame, shards: int = 8, seed: int = 13) -> DataFrame:
    """All rows of ``documents`` with ``shard`` (0 to ``shards`` - 1) and ``slot`` (0, 1, 2 ... in each
    shard). Shards' sizes differ by one row at most, and every order of the rows is equally likely.

    Rows are told apart by their place in the files that they come from, so NULLs, equal rows and
    repeated ids do no harm. Documents that aren't a whole Parquet table are stored as one first.
    Columns named like the added ones are replaced.
    """
    documents = documents.drop("shard", "slot", "_file", "_row")
    try:
        rows, sizes = _blocks(documents)
    except AnalysisException:  # not read from files
        rows, sizes = _blocks(stored(documents, "to-shuffle"))
    if (sizes["last"] + 1 != sizes["block"] * BLOCK + sizes["n"]).any():  # some rows were filtered out
        rows, sizes = _blocks(stored(documents, "to-shuffle"))

    ends = np.concatenate([[0], sizes["n"].cumsum().to_numpy(np.int64)])
    room = np.full(shards, ends[-1] // shards) + (np.arange(shards) < ends[-1] % shards)
    number = {key: at for at, key in enumerate(zip(sizes["_file"], sizes["block"]))}
    shared = documents.sparkSession.sparkContext.broadcast((number, ends, room))

    @F.pandas_udf("int")
    def shard_of(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        number, ends, room = shared.value

        @functools.lru_cache(4)
        def dealt(file: str, block: int) -> np.ndarray:
            at = number[file, block]
            labels = np.repeat(np.arange(len(room), dtype=np.int32), numbers_for(at, ends, room, seed))
            return np.random.default_rng([seed, at]).permutation(labels)

        for files, places in batches:
            out = np.empty(len(files), np.int32)
            for (file, block), part in places.groupby([files, places // BLOCK]):
                out[places.index.get_indexer(part.index)] = dealt(file, block)[part.to_numpy() % BLOCK]
            yield pd.Series(out)

    parts = max(1, -(-int(room[0]) // PART))
    order = F.xxhash64(F.lit(seed), "_file", "_row")
    placed = rows.withColumns({"shard": shard_of("_file", "_row"), "_order": order})
    placed = placed.withColumn("_part", F.pmod("_order", F.lit(parts)))
    # A shard is put in order part by part; the sizes of the parts say where each one starts.
    counts = placed.groupBy("shard", "_part").agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("shard").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("shard", "_part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("_start"))
    within = F.row_number().over(Window.partitionBy("shard", "_part").orderBy("_order", "_file", "_row"))
    return (
        placed.withColumn("_at", within)
        .join(starts, ["shard", "_part"])
        .select(*documents.columns, "shard", (F.col("_start") + F.col("_at") - 1).alias("slot"))
    )


def shuffled_documents_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents in eight shards: each one's place, size in bytes with a separator, and checksum."""
    shuffled = shuffle_into_shards(read_table(spark, base_dir, "documents"))
    text = F.coalesce("text", F.lit(""))
    return shuffled.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
