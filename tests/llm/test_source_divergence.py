"""Divergences between sources against a plain walk over all terms. All texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from eventide.llm import source_divergence as module
from eventide.llm.source_divergence import source_divergence

COLUMNS = ["lang", "source", "part", "item", "value", "rank"]


def plainly(rows: list[tuple], least: int = 3, top: int = 200) -> set[tuple]:
    counts, documents = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in ((a or "", b or "", c or "") for a, b, c in rows):
        words = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text)
        words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in words]
        counts[lang, source].update(words)
        documents[lang].update(set(words))
    out = set()
    for lang in documents:
        terms = [t for t, n in documents[lang].items() if n >= least]
        own = {s: c for (g, s), c in counts.items() if g == lang}
        everyone = Counter()
        for c in own.values():
            everyone.update(c)
        share = lambda c: {t: 1 + 10**9 * (c[t] + 1) // (sum(c[x] for x in terms) + len(terms)) for t in terms}
        shares, q = {s: share(c) for s, c in own.items()}, share(everyone)
        apart = lambda p, q: (p - q) ** 2 // q
        for s, p in shares.items():
            pairs = [(o, sum(apart(p[t], shares[o][t]) for t in terms)) for o in own if o != s]
            more = [(t, apart(p[t], q[t])) for t in terms if own[s][t] and p[t] > q[t]]
            for part, items, most in (("pair", pairs, None), ("term", more, top)):
                items.sort(key=lambda i: (-i[1], i[0].encode()))
                out |= {(lang, s, part, item, value, rank + 1) for rank, (item, value) in enumerate(items[:most])}
    return out


@pytest.mark.parametrize("block", [4096, 3])
def test_equals_a_plain_walk(spark, monkeypatch, block):
    monkeypatch.setattr(module, "TERMS", block)  # small blocks make a cube of many cells
    monkeypatch.setattr(module, "SOURCES", min(block, 64))
    rng = random.Random(1)
    words = ["river", "River", "stone", "ü", "Ü", "naïve", "x1y", "東京", *(f"w{chr(97 + a)}{chr(97 + b)}" for a in range(9) for b in range(9))]
    rows = [(" ".join(rng.choices(words, k=rng.choice([0, 3, 40]))), rng.choice(["en", "de", None]), f"s{min(rng.randrange(20), 10)}") for _ in range(400)]
    rows += [(None, "en", "empty"), ("", "en", None), ("river 12", "en", None), ("rare", "fr", "alone"), ("?!", "xx", "a"), ("-", "xx", "b"), ("river " * 5000, "en", "s1")]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "text string, lang string, source string, term string, n int").repartition(5)
    found = [tuple(r[c] for c in COLUMNS) for r in source_divergence(docs, top=20).collect()]
    assert len(found) == len(set(found)) and set(found) == plainly(rows, top=20)


def test_empty_table(spark):
    assert source_divergence(spark.createDataFrame([], "text string, lang string, source string")).count() == 0
