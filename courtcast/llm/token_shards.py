"""Write token ids as training shards in a keyed random order.

Each task joins its documents into a stream of tokens, each followed by an end mark, and cuts it into
sequences of equal length. A sequence's number (the task, then a count) goes through a Feistel
permutation with a key, which gives it a slot of its own in the training order; results beyond the last
slot are permuted again until they fall inside (cycle-walking). There are far more slots than sequences,
so tokens need no second pass to be counted first: they go straight to the task that writes their
range of slots. Places 0, 1, 2 ... then number the slots that are taken. Each shard holds a range of
places at a fixed stride: place p lies at byte (p - first) * stride, so reading is sequential and
resumes anywhere.
"""

from __future__ import annotations

import base64
import os
import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
import tiktoken
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtcast.llm.common import read_table, shared_folder, stored, text_groups

RANKS_FILE = "byte_bpe_50k.tiktoken"
END = 50256  # free in the vocabulary
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
TYPE = np.dtype("<u2")
TASKS, PER_TASK = 3 << 20, 1 << 40  # slots for so many tasks, and sequences in each


def permuted(places: np.ndarray, count: int, key: int, rounds: int = 6) -> np.ndarray:
    """A keyed permutation of 0 ... count - 1, applied to ``places``."""
    half = max(1, (max(count - 1, 1).bit_length() + 1) // 2)
    mask, shift = np.uint64((1 << half) - 1), np.uint64(half)
    keys = np.random.default_rng(key).integers(0, 2**63, rounds, dtype=np.uint64)
    out = places.astype(np.uint64)
    todo = np.arange(len(out))
    while len(todo):
        left, right = out[todo] >> shift, out[todo] & mask
        for k in keys:
            mixed = (right + k) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
            left, right = right, left ^ ((mixed >> np.uint64(32)) & mask)
        out[todo] = (left << shift) | right
        todo = todo[out[todo] >= count]
    return out.astype(np.int64)


def encoding_of(ranks_file: bytes) -> tiktoken.Encoding:
    """The tokenizer of a file's contents: a line for each token, in base64, and its rank."""
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks_file.splitlines())}
    return tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def token_sequences(
    documents: DataFrame, ranks_path: str, length: int = 1024, key: int = 17, text: str = "text"
) -> DataFrame:
    """(slot, tokens): the texts' ids in sequences of ``length``, with an end mark after each text.

    NULL and empty texts are a mere end mark. The last sequence of each task is filled up with end
    marks.
    """
    with open(ranks_path, "rb") as file:
        shared = documents.sparkSession.sparkContext.broadcast(file.read())

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoding = encoding_of(shared.value)
        number, rest = TaskContext.get().partitionId() * PER_TASK, np.empty(0, TYPE)
        end = np.array([END], TYPE)

        def sequences(ids: np.ndarray) -> pd.DataFrame:
            nonlocal number
            rows = ids.reshape(-1, length)
            slots = permuted(number + np.arange(len(rows)), TASKS * PER_TASK, key)
            number += len(rows)
            return pd.DataFrame({"slot": slots, "tokens": [row.tobytes() for row in rows]})

        for batch in batches:
            for group in text_groups(batch[text]):
                parts = [rest]
                for value in group:
                    parts += [encoding.encode_to_numpy(value, disallowed_special=()).astype(TYPE), end]
                ids = np.concatenate(parts)
                whole = len(ids) // length * length
                rest = ids[whole:]
                yield sequences(ids[:whole])
        if len(rest):
            yield sequences(np.append(rest, np.full(length - len(rest), END, TYPE)))

    return documents.select(text).mapInPandas(encode, "slot long, tokens binary")


def write_shards(sequences: DataFrame, folder: str, per_shard: int = 4096, tasks: int | None = None) -> DataFrame:
    """Write (slot, tokens) in the order of the slots to ``folder``, which all executors share. Returns
    the shards: (shard, first, sequences, path).

    ``tasks`` tasks (the session's shuffle partitions, if not given) write a range of slots each, as
    shards of ``per_shard`` sequences and a last one with what is left. A shard is written under a
    name of its own for each attempt, and the result lists the attempt that counts, so lost executors
    do no harm.
    """
    tasks = tasks or int(sequences.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    width = -(-TASKS * PER_TASK // tasks)

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        task, files, out = TaskContext.get().partitionId(), [], None
        for batch in batches:
            for tokens in batch["tokens"]:
                if out is None or files[-1][2] == per_shard:
                    if out is not None:
                        out.close()
                    name = f"shard-{task:06d}-{len(files):06d}-{uuid.uuid4().hex}.bin"
                    out = store.open_output_stream(f"{root}/{name}")
                    files.append([task, len(files), 0, name])
                out.write(tokens)
                files[-1][2] += 1
        if out is not None:
            out.close()
        yield pd.DataFrame(files, columns=["task", "number", "sequences", "path"])

    ranges = sequences.repartitionById(tasks, F.floor(F.col("slot") / width).cast("int")).sortWithinPartitions("slot")
    files = stored(ranges.select("tokens").mapInPandas(write, "task int, number long, sequences long, path string"), "shards")
    sizes = files.groupBy("task").agg(F.count(F.lit(1)).alias("shards"), F.sum("sequences").alias("n"))
    earlier = Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)  # a row for each task
    before = [F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_before") for c in ("shards", "n")]
    return files.join(F.broadcast(sizes.select("task", *before)), "task").select(
        (F.col("shards_before") + F.col("number")).alias("shard"),
        (F.col("n_before") + F.col("number") * per_shard).alias("first"),
        "sequences",
        "path",
    )


def read_shards(shards: DataFrame, folder: str, length: int = 1024, start: int = 0) -> DataFrame:
    """(place, shard, tokens) of every place from ``start`` on; earlier places aren't read."""
    stride = length * TYPE.itemsize

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for shard, first, sequences, path in batch.itertuples(index=False, name=None):
                with store.open_input_file(f"{root}/{path}") as file:
                    skipped = max(0, start - first)
                    file.seek(skipped * stride)
                    for at in range(skipped, sequences, 512):
                        data = file.read(min(512, sequences - at) * stride)
                        rows = [data[i : i + stride] for i in range(0, len(data), stride)]
                        yield pd.DataFrame({"place": first + at + np.arange(len(rows)), "shard": shard, "tokens": rows})

    wanted = shards.where(F.col("first") + F.col("sequences") > start).select("shard", "first", "sequences", "path")
    return wanted.mapInPandas(read, "place long, shard long, tokens binary")


def training_order_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents as training sequences in their random order, read back from the shards."""
    ranks_path = os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)
    folder = shared_folder(spark, "training")
    sequences = token_sequences(read_table(spark, base_dir, "documents"), ranks_path)
    return read_shards(write_shards(sequences, folder), folder)
