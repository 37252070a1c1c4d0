"""Trained operators on held-out rows, and fingerprints against a plain search.

All texts are made up for the tests.
"""

from __future__ import annotations

import random
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from eventide.llm import language_model, toxicity
from eventide.llm.fingerprints import differing_bits, documents_near, fingerprints, simhash, within_radius
from eventide.llm.language import identify_languages
from eventide.llm.language_model import score_fluency

SYLLABLES = {"en": "th er on an re he in ed nd ha at en es of or".split(), "de": "sch ei ch ge en ü ß ung lich keit au".split(), "fr": "é eau oi ou eux ai ier tion è que".split()}
ODD = [None, "", " \n", "?! 12", "Ü"]


def text(rng: random.Random, lang: str, n: int) -> list[str]:
    return ["".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(n)]


def test_toxicity_of_unseen_texts(spark):
    rng = random.Random(1)
    rows = []
    for i in range(900):
        words, toxic = text(rng, rng.choice(["en", "de"]), rng.choice([8, 60, 400])), i % 4 == 0
        for _ in range(rng.randint(1, 5) if toxic else 0):
            words.insert(rng.randrange(len(words) + 1), rng.choice(["blarg", "Snork!", "vexo" + rng.choice(SYLLABLES["de"])]))
        rows.append((i, " ".join(words), int(toxic)))
    docs = spark.createDataFrame([(i, t, 1.5) for i, t, _ in rows] + [(-1 - k, t, None) for k, t in enumerate(ODD)], "doc_id long, text string, toxicity_note double")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows if i % 3] + [(3, None), (None, 1)], "doc_id long, toxic int")
    found = {r.doc_id: r for r in toxicity.score_toxicity(docs, toxicity.trained(docs, labels)).collect()}
    held = [(found[i], t, y) for i, t, y in rows if i % 3 == 0]
    assert np.mean([(r.toxicity >= 0.7) == y for r, _, y in held]) > 0.97
    marked = [t[a:b] for r, t, y in held for a, b in r.toxic_spans]
    assert np.mean([w.lower().startswith(("blarg", "snork", "vexo")) for w in marked]) > 0.95
    assert all(found[-1 - k].toxicity < 0.3 and not found[-1 - k].toxic_spans for k in range(len(ODD)))


def test_tag_probabilities_equal_all_taggings():
    rng = np.random.default_rng(0)
    score, first, pull = rng.normal(0, 2, 9), np.array([0, 4, 4, 9]), np.exp(rng.uniform(-0.75, 0.75, (2, 2)))
    p, pairs = toxicity.marginals(score, first, pull)
    expected = np.zeros(9)
    for a, b in ((0, 4), (4, 9)):
        total = 0.0
        for tags in product([0, 1], repeat=b - a):
            weight = np.exp(np.dot(tags, score[a:b])) * np.prod([pull[x, y] for x, y in zip(tags, tags[1:])])
            total += weight
            expected[a:b] += weight * np.array(tags)
        expected[a:b] /= total
    assert p == pytest.approx(expected)
    assert pairs[:, 1::2].sum(axis=1) == pytest.approx(np.delete(expected, [0, 4]))


def test_long_chains_are_exact():
    rng = np.random.default_rng(1)
    score, pull = rng.normal(-1, 2, 3000), np.exp(np.array([[0.75, -0.75], [-0.75, 0.75]]))
    odds = [np.exp(score[0])]
    for s in score[1:]:
        odds.append(np.exp(s) * (odds[-1] * pull[1, 1] + pull[0, 1]) / (odds[-1] * pull[1, 0] + pull[0, 0]))
    assert toxicity._messages(np.exp(score), np.arange(3000) == 0, pull) == pytest.approx(np.array(odds), rel=1e-9)


def test_languages_of_unseen_texts(spark):
    rng = random.Random(2)
    rows = [(i, " ".join(text(rng, lang, rng.choice([3, 40, 300]))), lang) for i, lang in enumerate(["en", "de", "fr"] * 200)]
    docs = spark.createDataFrame([(i, t, "x") for i, t, _ in rows] + [(-1 - k, t, None) for k, t in enumerate(ODD)], "doc_id long, text string, source string")
    labelled = spark.createDataFrame([r for r in rows if r[0] % 4] + [(1, "x", None), (2, None, "en")], "doc_id long, text string, lang string")
    found = {r.doc_id: r for r in identify_languages(docs, labelled).collect()}
    assert np.mean([found[i].lang_pred == lang for i, _, lang in rows if i % 4 == 0]) > 0.97
    assert [found[-1 - k].lang_pred for k in range(4)] == ["und"] * 4 and found[-5].lang_pred in SYLLABLES
    assert all(0 <= r.score <= 1 for r in found.values())


def test_fluency_tells_order_from_salad(spark):
    rng = random.Random(3)
    phrases = [text(rng, "en", 6) for _ in range(12)]
    rows = [(i, " ".join(w for _ in range(40) for w in rng.choice(phrases))) for i in range(300)]
    salad = [(1000 + i, " ".join(rng.sample(t.split(), len(t.split())))) for i, t in rows[:20]]
    docs = spark.createDataFrame([*rows, *salad, *((-1 - k, t) for k, t in enumerate(ODD))], "doc_id long, text string")
    found = {r.doc_id: r for r in score_fluency(docs).collect()}
    assert min(found[i].per_word for i, _ in rows) > max(found[i].per_word for i, _ in salad)
    assert found[-1].log_likelihood == 0 and found[-1].per_word is None and found[-4].n_words == 1


NOTICES = {
    "Licensed under the GNU General Public License, version 2.": "GPL-2.0",
    "Released under the GPLv3": "GPL-3.0",
    "This program is free software: you can redistribute it and/or modify\nit under the terms of the GNU General Public License as published by\n"
    "the Free Software Foundation, either version 3 of the License, or\n(at your option) any later version.": "GPL-3.0",
    "Distributed under the GNU Lesser General Public License v2.1.": "LGPL-2.1",
    "This work is licensed under CC BY-SA 4.0.": "CC-BY-SA-4.0",
    "Licensed under the Creative Commons Attribution 4.0 International License.": "CC-BY-4.0",
    "Released under the BSD 2-Clause License.": "BSD-2-Clause",
    "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that the following conditions are met:\n"
    "1. Redistributions must keep this notice.\n2. Binaries too.\n3. Names may not be used to endorse or promote products.": "BSD-3-Clause",
    "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that conditions are met.": "BSD-2-Clause",
    "This file is subject to the Mozilla Public License, v. 2.0.": "MPL-2.0",
    "Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby granted.": "ISC",
    "Licensed under the Apache License,\nVersion 2.0": "Apache-2.0",
    "She had the right to reserve a room and a license to drive.": "none",
}


def test_fingerprints(spark):
    rng = random.Random(5)
    base = text(rng, "en", 2000)
    texts = [" ".join([*base[:k], "changed", *base[k:]]) for k in range(0, 2000, 100)] + [" ".join(text(rng, "fr", 200)) for _ in range(20)] + [None, "", "one"]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts * 2)], "doc_id long, text string")
    found = fingerprints(docs, "text").collect()
    prints = [r.text_fingerprint for r in found]
    assert prints[:len(texts)] == prints[len(texts):] and prints[-3] == prints[-2] == "0" * 64
    assert prints[:5] == simhash(pa.array(texts[:5])).to_pylist()
    distance = lambda a, b: (int(a, 16) ^ int(b, 16)).bit_count()
    known = spark.createDataFrame([(p,) for p in prints], "fingerprint string")
    for radius, equal in ((3, 1), (12, 2)):
        near = {(r.query, r.fingerprint): r.distance for r in within_radius(known, known, radius, equal).collect()}
        assert near == {(a, b): d for a in set(prints) for b in set(prints) if a != b and (d := distance(a, b)) <= radius}
    pair = known.crossJoin(known.toDF("other").limit(1)).select("fingerprint", "other", differing_bits("fingerprint", "other").alias("d"))
    assert all(r.d == distance(r.fingerprint, r.other) for r in pair.collect())


def test_near_copies_are_found(spark):
    rng = random.Random(6)
    texts = []
    for _ in range(40):
        base = text(rng, "en", 300)
        copies = [list(base) for _ in range(5)]
        for words in copies[2:]:
            for at in rng.sample(range(300), 3):
                words[at] = "changed"
        texts += [" ".join(words) for words in copies]
    prints = simhash(pa.array(texts)).to_pylist()
    known = spark.createDataFrame([(p,) for p in prints], "fingerprint string")
    distance = lambda a, b: (int(a, 16) ^ int(b, 16)).bit_count()
    for radius in (0, 12, 32):
        found = {r.query: r.documents for r in documents_near(known, known, radius).collect()}
        assert found == {a: sum(distance(a, b) <= radius for b in prints) for a in prints}
    near = {r.query: r.documents for r in documents_near(known, known).collect()}
    assert np.mean([near[p] for p in prints]) > 0.95 * 5


def test_rare_words_count_by_their_own_frequency(spark, monkeypatch):
    monkeypatch.setattr(language_model, "AT_HAND", 800)  # the other frequencies are joined
    docs = spark.createDataFrame([(i, f"river stone a{i} b{i % 500}") for i in range(2000)] + [(5000 + k, "river stone a7 b7") for k in range(2)], "doc_id long, text string")
    joined = {r.doc_id: r.log_likelihood for r in score_fluency(docs).collect()}
    monkeypatch.setattr(language_model, "AT_HAND", 1 << 18)
    at_hand = {r.doc_id: r.log_likelihood for r in score_fluency(docs).collect()}
    assert joined == pytest.approx(at_hand) and joined[5000] == pytest.approx(joined[5001])
