"""Fingerprints, toxicity, licences, subwords, near-duplicates, lines and source mix on small texts."""

from __future__ import annotations

import itertools
import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from sentencepiece import sentencepiece_model_pb2 as model_pb

from courtcast.llm import license_rules, line_runs, mixing, set_join, spot_signatures, toxicity, unigram

from ..conftest import assert_same_rows, duck_query

SCHEMA = "doc_id long, text string, lang string, source string"


def prose(seed: int, words: int = 120) -> str:
    draw = np.random.default_rng(seed)
    return " ".join(f"w{x}" if x % 5 else "the" for x in draw.integers(0, 5000, words))


@pytest.fixture(scope="module")
def odd(spark):
    """Made-up rows: NULLs, an empty and a very long text, copies, a repeated row, a repeated id."""
    base = prose(1)
    rows = [
        (1, base, "en", "a"),
        (2, base, None, None),
        (3, base + " more", "en", "a"),
        (4, None, "en", "b"),
        (5, "", None, "b"),
        (6, prose(2, 60_000), "de", "a"),
        (7, prose(3), "en", None),
        (7, prose(3), "en", None),
        (7, prose(4), "en", None),
        (None, prose(5), "en", "b"),
    ]
    return spark.createDataFrame(rows, SCHEMA)


def test_near_duplicates_match_brute_force(spark):
    texts = [prose(i) for i in range(20)]
    for i in range(12):  # a group of near copies, each with some words of its own
        words = texts[0].split()
        words[i * 9] = f"own{i}"
        texts.append(" ".join(words))
    texts += [texts[3], texts[3], "two words", "two words", ""]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    sets = [set(set_join.shingles(t).tolist()) for t in texts]
    want = {i: 0 for i in range(len(texts))}
    for i, j in itertools.combinations(range(len(texts)), 2):
        if sets[i] and len(sets[i] & sets[j]) / len(sets[i] | sets[j]) >= 0.8:
            want[i] += 1
            want[j] += 1
    got = {r.id: r.n_docs for r in set_join.near_duplicates(docs).collect()}
    assert got == want


def test_crowded_buckets_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(set_join, "SMALL", 3)
    monkeypatch.setattr(set_join, "PART", 2000)  # several parts for one group
    words = prose(1, 300).split()
    texts = [" ".join(words[:i] + [f"own{i}"] + words[i:]) for i in range(0, 300, 20)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    got = set_join.near_duplicates(docs).collect()
    assert {r.n_docs for r in got} == {len(texts) - 1}
    assert len({r.group for r in got}) == 1


def test_runs_reach_the_recall_in_the_deepest_buckets():
    meets = 1.0
    for _ in range(set_join.DEPTH):
        meets = 1 - np.exp(-meets)
    assert 1 - (1 - meets) ** set_join.runs_for(0.995) >= 0.995


def test_one_of_each_group_stays(odd):
    kept = set_join.keep_one_of_each(odd)
    assert kept.columns == odd.columns
    ids = sorted(r.doc_id or 0 for r in kept.collect())
    assert ids == [0, 1, 4, 6, 7, 7]  # NULL and empty texts are copies of each other


def test_lines_match_reference(spark, small_dir, medium_dir):
    for folder in (small_dir, medium_dir):
        got = line_runs.dropped_lines_job(spark, folder)
        sql = line_runs.DROPPED_LINES_SQL.replace("FROM documents", f"FROM '{folder}/documents.parquet'")
        assert_same_rows(got, duck_query(folder, sql))


def test_lines_on_odd_rows(spark, odd):
    named = odd.withColumnRenamed("source", "n_dropped")  # a name that the operator adds itself
    got = line_runs.drop_common_lines(named, min_docs=3)
    assert got.count() == odd.count()
    assert got.where("text IS NULL").isEmpty()
    assert line_runs.drop_common_lines(odd.limit(0)).count() == 0


def test_mix_reaches_targets(spark):
    rows = [(i, "a b c d", None, "abc"[i % 3]) for i in range(3000)]
    mixed = mixing.mix_sources(spark.createDataFrame(rows, SCHEMA))
    # 18000 words by 5 : 2 : 1, but at most 8000 for a source: the excess goes to the others.
    targets = {r.source: r.target for r in mixed.select("source", "target").distinct().collect()}
    assert targets == pytest.approx({"a": 8000, "b": 20000 / 3, "c": 10000 / 3})
    words = mixed.selectExpr("source", "size * copies AS n").groupBy("source").sum("n").collect()
    taken = {source: n for source, n in words}
    assert taken == pytest.approx(targets, rel=0.02)


def test_mix_repeats_rows(odd):
    mixed = mixing.repeat_documents(odd)
    assert mixed.columns == odd.columns
    assert max(r["count"] for r in mixed.groupBy("text").count().collect()) <= 6


def test_signatures_of_odd_texts(spark):
    assert len(spot_signatures.signatures(None)) == len(spot_signatures.signatures(" .,")) == 0
    assert len(spot_signatures.signatures("word")) == 1
    a, b = (spot_signatures.signatures(prose(i)) for i in (1, 2))
    assert spot_signatures.likeness(a, a) == 1 and spot_signatures.likeness(a, b) < 0.1


@pytest.mark.parametrize("least", [0.5, 0.8])
def test_near_copies_match_brute_force(spark, least):
    texts = [prose(i, 200 + 40 * i) for i in range(8)]
    for i in range(24):  # copies that lost up to half of their words, or had some replaced
        words = texts[i % 4].split()
        cut = words[: len(words) - i * 5] if i % 2 else words[: i * 4] + ["own"] * i + words[i * 5 :]
        texts.append(" ".join(cut))
    texts += [texts[2], texts[2], "", None, "one", "one"]
    sets = [spot_signatures.signatures(t) for t in texts]
    first = [next(j for j, other in enumerate(sets) if np.array_equal(mine, other)) for mine in sets]
    want = {(first[i], i): 1.0 for i in range(len(texts)) if first[i] != i}
    for i, j in itertools.combinations(sorted(set(first)), 2):
        if (alike := spot_signatures.likeness(sets[i], sets[j])) >= least:
            want[i, j] = alike
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = spot_signatures.near_copies(docs, least).collect()
    assert len(got) == len(want) > 10
    assert {(r.a, r.b): r.likeness for r in got} == pytest.approx(want)


def test_texts_are_compared_with_others(spark):
    texts = [(1, prose(1), prose(1) + " more"), (2, None, ""), (3, "the one", None), (4, prose(2), prose(3))]
    rows = spark.createDataFrame(texts, "doc_id long, text string, other string")
    got = {r.doc_id: r for r in spot_signatures.compare_texts(rows, "text", ["other"]).collect()}
    for doc_id, text, other in texts:
        a, b = spot_signatures.signatures(text), spot_signatures.signatures(other)
        want = (spot_signatures.fingerprint(a), spot_signatures.fingerprint(b), spot_signatures.likeness(a, b))
        assert got[doc_id][1:] == want
    assert spot_signatures.compare_texts(rows.limit(0), "text", ["other"]).count() == 0


def test_toxicity_on_held_out_labels(spark, data_root):
    got = toxicity.toxicity_job(spark, os.path.join(data_root, "sf0.1"))
    labels = spark.read.parquet(os.path.join(data_root, "sf0.1", "labels.parquet"))
    rows = got.where("held_out").join(labels, "doc_id").where("toxic IS NOT NULL").collect()
    right = np.mean([r.predicted == r.toxic for r in rows])
    assert right > 0.95 and all(0 <= r.score <= 1 for r in rows)


def test_toxicity_of_a_text_is_its_own():
    """A score doesn't depend on the texts around it, and equals what a plain loop gives."""
    model = toxicity.ConvolutionalClassifier()
    texts = ["", prose(1, 5), "one", prose(2), "", "two words", prose(3, 2)]
    together = model.scores(texts)
    assert together == pytest.approx([model.scores([t])[0] for t in texts], abs=1e-6)
    for text, score in zip(texts, together):
        words = toxicity.WORD.findall(text.lower())
        vectors = model.words[toxicity._features(words, model.buckets)].sum(1)[1:]
        vectors = np.concatenate([vectors, np.zeros((3, model.size))])
        logit, tap = model.bias[0], 0
        for k, width in enumerate(toxicity.WIDTHS):
            best = np.zeros(model.filters)
            for at in range(len(words) + 1):
                sums = sum(vectors[at + j] @ model.taps[tap + j] for j in range(width))
                best = np.maximum(best, model.shift[k] + sums)
            logit, tap = logit + best @ model.out[k], tap + width
        assert score == pytest.approx(1 / (1 + np.exp(-logit)), abs=1e-5)


def test_toxicity_on_odd_rows(spark, odd):
    labels = spark.createDataFrame([(1, 1), (4, 0), (7, None)], "doc_id long, toxic int")
    kept = toxicity.drop_toxic(odd, labels)
    assert kept.columns == odd.columns
    assert toxicity.drop_toxic(odd.limit(0), labels).count() == 0


def test_licences():
    assert all(x in license_rules.SENTENCES for _, rule in license_rules.RULES for x in rule)


def test_licence_order_decides(spark):
    full = "\n\n".join(license_rules.SENTENCES[x].capitalize() + "." for x in license_rules.RULES[0][1])
    rows = [
        (1, "Text.\n" + full),
        (2, full.replace("Neither the name", "Whatever the name")),
        (3, "All rights reserved. Released under the MIT  License."),
        (4, "Redistribution and use in source"),
        (5, None),
        (6, ""),
    ]
    got = license_rules.find_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.licences for r in got} == {
        1: ["BSD-3-Clause"],
        2: ["BSD-2-Clause"],
        3: ["MIT", "all-rights-reserved"],
        4: [],
        5: [],
        6: [],
    }


def licences_of(spark, *texts: str) -> list[list[str]]:
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [r.licences for r in license_rules.find_licences(rows).orderBy("doc_id").collect()]


def test_licence_lines_stand_alone(spark):
    """Neither the lines around a licence line nor its own wrapping hide it."""
    wrapped = license_rules.SENTENCES["permission-any-purpose"].replace(" ", "\n * ", 9)
    assert licences_of(
        spark,
        "name | size\nReleased under the MIT License.",
        "A heading\r\nLicensed under CC BY 4.0\r\nno full stop",
        f"/* A heading\n * {wrapped}\n * more */",
        "It was not released under the MIT License.",
    ) == [["MIT"], ["CC-BY-4.0"], ["ISC"], []]


def test_sentences_hold_names_and_introductions(spark):
    bsd = "\n\n".join(license_rules.SENTENCES[x].capitalize() + "." for x in license_rules.RULES[0][1])
    named = bsd.replace("the copyright holder nor", "Example Works Inc. nor\n  ")
    assert licences_of(
        spark,
        named,
        "This project is licensed under the MIT License.",
        "The code and its docs are licensed under the Apache License, Version 2.0 - see the LICENSE file for details",
        "This project is not licensed under the MIT License.",
        "Neither this nor that is licensed under the MIT License.",
    ) == [["BSD-3-Clause"], ["MIT"], ["Apache-2.0"], [], []]


def test_rules_need_neighbouring_sentences(spark):
    """Made-up rules: taking a sentence out doesn't make its neighbours meet."""
    rules = (("inner", ("b",)), ("outer", ("a", "c")))
    matched = license_rules.matched_rules(F.split("text", " "), rules)
    rows = spark.createDataFrame([("a b c",), ("a c b",)], "text string").select(matched.alias("m")).collect()
    assert [(r.m.licences, r.m.left) for r in rows] == [(["inner"], ["a", "c"]), (["inner", "outer"], [])]


APACHE_HEADER = """\
Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software
distributed under the License is distributed on an "AS IS" BASIS."""


def test_apache_header(spark):
    commented = "\n".join(f"# {line}".rstrip() for line in APACHE_HEADER.split("\n"))
    in_one_line = " ".join(APACHE_HEADER.split())
    grant_only = APACHE_HEADER.split("\n")[0]
    texts = [APACHE_HEADER, commented + "\nimport os", in_one_line, grant_only]
    rows = spark.createDataFrame([(t,) for t in texts], "text string")
    found = license_rules.find_licences(rows).collect()
    assert [(r.licences, r.unmatched) for r in found] == [(["Apache-2.0"], [])] * 4


GNU_NOTICE = """\
    This {0} is free software{1} you can redistribute it and/or modify
    it under the terms of the GNU {2} Public License as published by
    the Free Software Foundation{3} either version {4} of the License, or
    (at your option) any later version.

    This {0} is distributed in the hope that it will be useful,"""


def test_common_notices(spark):
    assert licences_of(
        spark,
        GNU_NOTICE.format("program", ":", "General", ",", "3"),
        GNU_NOTICE.format("program", ";", "General", ";", "2"),
        GNU_NOTICE.format("library", ";", "Lesser General", ";", "2.1"),
        GNU_NOTICE.format("program", ":", "Affero General", ",", "3"),
        "/* This Source Code Form is subject to the terms of the Mozilla Public\n"
        " * License, v. 2.0. If a copy of the MPL was not distributed with this\n"
        " * file, You can obtain one at https://mozilla.org/MPL/2.0/. */",
    ) == [["GPL-3.0"], ["GPL-2.0"], ["LGPL-2.1"], ["AGPL-3.0"], ["MPL-2.0"]]


def test_spdx_lines(spark):
    assert licences_of(
        spark,
        "#!/bin/sh\n# SPDX-License-Identifier: BSD-3-Clause\necho",
        "/* SPDX-License-Identifier: (GPL-2.0-only WITH Linux-syscall-note) OR MIT */",
        "// SPDX-License-Identifier: LGPL-3.0-or-later\n// this and that",
        "SPDX-License-Identifier: Apache-2.0 OR MIT OR Zlib",
        "SPDX-License-Identifier: " + "ISC OR " * 100 + "MIT\nthis or that",
    ) == [["BSD-3-Clause"], ["GPL-2.0", "MIT"], ["LGPL-3.0"], ["Apache-2.0", "MIT", "Zlib"], ["ISC", "MIT"]]


@pytest.fixture(scope="module")
def model_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], unigram.MODEL_FILE)


def test_subwords_restore_every_text(model_path):
    codec = unigram.UnigramCodec.load(model_path)
    texts = ["", " ", "  two  spaces ", "line\n\nbreaks\t", "▁ marker", "漢字 and 😀", "x" * 5000, prose(1)]
    assert [codec.decode(ids) for ids in codec.encode(texts)] == texts


def test_encoded_documents(odd):
    got = unigram.encode_documents(odd.withColumnRenamed("lang", "n_ids"), verify=True)
    rows = got.collect()
    assert got.columns == ["doc_id", "text", "source", "ids", "restored", "n_ids"]
    assert len(rows) == odd.count() and all(r.restored for r in rows)
    assert {r.doc_id: r.n_ids for r in rows}[4] == 0


def test_subwords_are_the_best_path(model_path):
    """The library's own unigram search finds no better path over the same scores."""
    codec = unigram.UnigramCodec.load(model_path)
    model = model_pb.ModelProto()
    with open(model_path, "rb") as file:
        model.ParseFromString(file.read())
    model.trainer_spec.model_type = model_pb.TrainerSpec.UNIGRAM
    score = dict(zip(codec.ids.tolist(), codec.scores))
    for i, piece in enumerate(model.pieces):
        piece.score = score.get(i, 0.0)
    library = SentencePieceProcessor(model_proto=model.SerializeToString())
    for text in ["the quick brown fox", "unbelievable antidisestablishment", "Ereintz tztezu im verstand"]:
        mine, theirs = codec.encode([text])[0].tolist(), library.encode(text)
        assert sum(score[i] for i in mine) >= sum(score[i] for i in theirs) - 1e-3
