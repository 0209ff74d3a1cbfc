"""Spelling variants, resampling towards a target and the exact shuffle, against plain Python."""

from __future__ import annotations

import collections
import hashlib
import itertools
import math
import zlib

import numpy as np
import pytest

from courtcast.llm import resampling, shuffling, spelling

SCHEMA = "doc_id long, text string, lang string"


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


@pytest.mark.parametrize("few", [1, 1000])
def test_near_words_match_brute_force(spark, few):
    draw = np.random.default_rng(few)
    words = {"".join(draw.choice(list("abé"), n)) for n in draw.integers(1, 9, 300)}
    words |= {"x" * 12, "x" * 13, "x" * 6 + "y" + "x" * 6, "a"}
    got = spelling.near_words(spark.createDataFrame([(w,) for w in words], "word string"), few).collect()
    want = {(a, b) for a, b in itertools.permutations(words, 2) if one_edit(a, b)}
    assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_forms_lead_to_the_usual_one(spark):
    counts = {"colour": 40, "color": 90, "colr": 9, "colur": 9, "collour": 4, "grey": 5, "gray": 9, "ab": 1}
    got = spelling.group_variants(spark.createDataFrame(list(counts.items()), "word string, n long"))
    rows = {r.word: r for r in got.collect()}
    assert {w: r.form for w, r in rows.items()} == {
        "colour": "color", "color": None, "colr": "color", "colur": "color", "collour": "colour",
        "grey": None, "gray": None, "ab": None,
    }
    assert rows["collour"].root == "color" and rows["ab"].root == "ab" and rows["colr"].form_n == 90
    assert rows["color"].n_near == 3 and rows["ab"].n_near == 0


def test_words_of_odd_texts(spark):
    """Made-up texts: NULL, empty, without letters, and a repeated row."""
    rows = [(1, "Straße ÉTÉ x2y", None), (1, "Straße ÉTÉ x2y", None), (2, None, "a"), (3, "", "a"), (None, "12 _", "a")]
    words = spelling.text_words(spark.createDataFrame(rows, SCHEMA))
    assert sorted(r.word for r in words.collect()) == sorted(["straße", "ÉtÉ", "x", "y"] * 2)
    assert spelling.count_words(words, 5, 2).collect() == [("straße", 2)]
    assert spelling.group_variants(spelling.count_words(words, 50)).count() == 0


def bucket_list(text: str | None) -> list[int]:
    plain = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = "".join(c if ord(c) > 127 or c.isalnum() else " " for c in plain).replace("\xa0", "_").split(" ")
    words = [w for w in words if w]
    return [zlib.crc32(f.encode()) % 10_000 for f in words + [" ".join(p) for p in zip(words, words[1:])]]


def test_weights_match_brute_force(spark):
    common = "this line is in every text"
    texts = [f"{common}\nText {i} has its OWN line {i % 7}\n\n--\nAnd an end" for i in range(60)]
    texts += [None, "", "...", "one", "é è\nÉ", "many words " * 20_000, texts[0], texts[0]]
    docs = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], SCHEMA)
    wanted = ["its own words", None, "an end\nof text"]
    target = spark.createDataFrame(list(enumerate(wanted)), "item_id long, text string")

    features, wished = [bucket_list(t) for t in texts], [b for t in wanted for b in bucket_list(t)]
    s, t = collections.Counter(itertools.chain(*features)), collections.Counter(wished)
    all_s, all_t = s.total() + 10_000, t.total() + 10_000
    gain = [math.floor(1000 * math.log((t[b] + 1) * all_s / ((s[b] + 1) * all_t))) for b in range(10_000)]
    want = {i: (len(f), sum(gain[b] for b in f) // len(f) if f else 0) for i, f in enumerate(features)}
    weighed = resampling.weigh(docs, target)
    assert {r.doc_id: (r.n_features, r.weight) for r in weighed.collect()} == want

    score = {}
    for i, (_, weight) in want.items():
        h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        score[i] = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
    eligible = sorted((i for i in want if want[i][0] >= 5), key=lambda i: (-score[i], i))
    rows = resampling.draw(weighed, percent=50, min_words=3).collect()
    assert {r.doc_id: r.score for r in rows} == score
    assert {r.doc_id: r["rank"] for r in rows if r["rank"]} == {
        i: at + 1 for at, i in enumerate(eligible[: len(eligible) // 2])
    }


def test_resampling_without_rows(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert resampling.draw(resampling.weigh(none, none, target_id="doc_id")).count() == 0


def test_shuffle_keeps_every_row(spark, monkeypatch):
    monkeypatch.setattr(shuffling, "BLOCK", 16)
    monkeypatch.setattr(shuffling, "PART", 5)
    rows = [(i // 2 or None, None if i % 9 == 0 else f"text {i // 4}", "x") for i in range(203)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, slot string").repartition(3)
    got = shuffling.shuffle_into_shards(docs, shards=7)
    assert got.columns == ["doc_id", "text", "shard", "slot"]
    found = got.collect()
    assert sorted(map(repr, (r[:2] for r in found))) == sorted(map(repr, (r[:2] for r in rows)))
    slots = collections.defaultdict(list)
    for r in found:
        slots[r.shard].append(r.slot)
    assert sorted(map(len, slots.values())) == [29] * 7
    assert all(sorted(s) == list(range(29)) for s in slots.values())
    assert shuffling.shuffle_into_shards(docs.limit(0)).count() == 0


def test_tables_of_a_shuffle_add_up():
    sizes, room = np.array([5, 0, 17, 3, 8]), np.array([11, 11, 11])
    ends = np.concatenate([[0], np.cumsum(sizes)])
    for seed in range(20):
        table = np.array([shuffling.numbers_for(b, ends, room, seed) for b in range(5)])
        assert (table.sum(1) == sizes).all() and (table.sum(0) == room).all() and (table >= 0).all()


@pytest.mark.parametrize("good, bad, draws", [(3, 4, 2), (50, 30, 40), (1000, 9000, 300)])
def test_draws_follow_the_hypergeometric_law(good, bad, draws):
    rng = np.random.default_rng(1)
    found = np.array([shuffling.hypergeometric(rng, good, bad, draws) for _ in range(20_000)])
    total = good + bad
    mean = draws * good / total
    spread = (mean * bad / total * (total - draws) / (total - 1)) ** 0.5
    assert found.mean() == pytest.approx(mean, abs=5 * spread / 20_000**0.5)
    assert found.std() == pytest.approx(spread, rel=0.03)
    assert found.min() >= max(0, draws - bad) and found.max() <= min(good, draws)


def test_draws_from_very_large_populations():
    found = [shuffling.hypergeometric(np.random.default_rng(i), 10**11, 7 * 10**11, 4 * 10**11) for i in range(50)]
    spread = (4e11 / 8 * 7 / 8 / 2) ** 0.5
    assert np.mean(found) == pytest.approx(5e10, abs=5 * spread / 50**0.5) and np.std(found) < 2 * spread
