"""Vector search, training shards and web archives."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from courtcast.llm import inner_product, token_shards, warc
from courtcast.llm.common import checkpointed, shared_folder

from ..conftest import assert_same_rows, duck_query


def test_top_products_match_reference(spark, medium_dir):
    sql = inner_product.TOP_PRODUCTS_SQL.replace("FROM embeddings", f"FROM '{medium_dir}/embeddings.parquet'")
    assert_same_rows(inner_product.top_products_job(spark, medium_dir), duck_query(medium_dir, sql))


def test_top_products_with_ties_and_bad_vectors(spark):
    rows = [(i, [1.0, 0.0]) for i in range(5)] + [(5, None), (6, [float("nan"), 1.0]), (7, [None, 1.0])]
    vectors = spark.createDataFrame(rows, "id long, e array<double>")
    vectors = vectors.select("id", inner_product.whole_numbers(F.col("e")).alias("v"))
    got = inner_product.top_inner_products(vectors.where("id = 1"), vectors, k=3).orderBy("rank").collect()
    assert [tuple(r) for r in got] == [(1, 1, 0, 4096), (1, 2, 2, 4096), (1, 3, 3, 4096)]


def test_top_products_of_many_blocks_of_queries(spark, monkeypatch):
    monkeypatch.setattr(inner_product, "BLOCK", 3)
    monkeypatch.setattr(inner_product, "TOGETHER", 2)
    numbers = np.random.default_rng(5).integers(-9, 10, (60, 4)) * np.arange(60)[:, None]
    vectors = spark.createDataFrame([(i, row.astype(float).tolist()) for i, row in enumerate(numbers)], "id long, v array<double>")
    products = numbers @ numbers.T
    expected = {
        (q, rank, i, products[q, i])
        for q in range(60)
        for rank, i in enumerate(sorted(set(range(60)) - {q}, key=lambda i: (-products[q, i], i))[:5], 1)
    }
    assert {tuple(r) for r in inner_product.top_inner_products(vectors, vectors, k=5).collect()} == expected


@pytest.mark.parametrize("count", [1, 2, 5, 1000])
def test_permutation_takes_every_place_once(count):
    assert sorted(token_shards.permuted(np.arange(count), count, key=3)) == list(range(count))


@pytest.mark.parametrize("tasks", [1, 5])
def test_shards_hold_every_text(spark, tasks):
    texts = ["one two three " * i for i in range(40)] + [None, ""]
    docs = spark.createDataFrame([(t,) for t in texts], "text string").repartition(3)
    path = os.path.join(os.environ["TOKENIZER_DIR"], token_shards.RANKS_FILE)
    folder = shared_folder(spark, "shards")
    sequences = checkpointed(token_shards.token_sequences(docs, path, length=16))
    shards = checkpointed(token_shards.write_shards(sequences, folder, per_shard=8, tasks=tasks))
    assert max(r.sequences for r in shards.collect()) == 8
    rows = sorted(token_shards.read_shards(shards, folder, length=16).collect(), key=lambda r: r.place)
    assert [r.place for r in rows] == list(range(len(rows)))
    assert [r.tokens for r in rows] == [r.tokens for r in sequences.orderBy("slot").collect()]

    # Undo the permutation: tasks' streams one after the other, each with end marks at its end.
    slots = {r.slot: r.tokens for r in sequences.collect()}
    numbers = np.array([t * token_shards.PER_TASK + i for t in range(8) for i in range(len(rows))])
    found = token_shards.permuted(numbers, token_shards.TASKS * token_shards.PER_TASK, 17)
    assert set(slots) <= set(found.tolist())
    ids = np.frombuffer(b"".join(slots[s] for s in found.tolist() if s in slots), token_shards.TYPE)
    with open(path, "rb") as file:
        encoding = token_shards.encoding_of(file.read())
    parts = [p[p != token_shards.END] for p in np.split(ids, np.flatnonzero(ids == token_shards.END))]
    assert sorted(t for p in parts if (t := encoding.decode(p.tolist()))) == sorted(t for t in texts if t)

    later = token_shards.read_shards(shards, folder, length=16, start=11).collect()
    assert sorted(r.place for r in later) == list(range(11, len(rows)))


def test_no_documents_make_no_shards(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], token_shards.RANKS_FILE)
    none = spark.createDataFrame([], "text string")
    folder = shared_folder(spark, "shards")
    shards = token_shards.write_shards(token_shards.token_sequences(none, path), folder)
    assert token_shards.read_shards(shards, folder).count() == 0


def test_archives_round_trip(spark):
    big = "<p>" + "x" * 2000
    rows = [(i, f"http://www.example.org/{i}", big) for i in range(4)]
    rows += [(4, None, None), (5, "http://a.example.org/é?q=1", "small"), (6, "not a url", "small")]
    archives, index = shared_folder(spark, "archives"), shared_folder(spark, "index")
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    directory = warc.write_index(warc.write_archives(pages, archives), index)
    got = {r.page_id: r for r in warc.read_captures(directory, archives, index).collect()}
    assert {i: r.refers_to for i, r in got.items()} == {0: 3, 1: 3, 2: 3, 3: None, 4: None, 5: None, 6: None}
    assert got[0].record_type == "revisit" and got[0].payload_bytes == 2003 and got[4].payload_bytes == 0
    blocks = sorted(tuple(r) for r in directory.collect())
    assert [r["payload"] for r in warc.lookup(blocks, archives, index, "http://a.example.org/é?q=1")] == [b"small"]
    assert warc.lookup(blocks, archives, index, "http://nowhere.example.org/") == []
