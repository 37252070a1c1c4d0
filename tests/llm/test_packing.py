"""Packed sequences against the tokenizer's own ids. All texts are made up for the tests."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from eventide.llm import packing
from eventide.llm.packing import best_fit, packed_sequences

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
ODD = [None, "", " ", "\n\n \t x  y", "naïve 東京 😀 ١٢٣", "it's <|endoftext|> they'LL", "a" * 9000, "word " * 3000]


TOKENIZER = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
TOKENIZER.encode_special_tokens = True


def ids(text: str | None) -> list[int]:
    return [*TOKENIZER.encode(text or "", add_special_tokens=False).ids, 0]


def check(texts: dict[int, str | None], rows: list, capacity: int) -> int:
    """Every document is there once and whole, and no sequence has a gap; returns the number of sequences."""
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    assert pieces.keys() == texts.keys()
    for doc_id, found in pieces.items():
        tokens, at = ids(texts[doc_id]), 0
        for n, r in enumerate(sorted(found, key=lambda r: r.piece)):
            assert (r.piece, r.start) == (n, at) and (n == 0 or r.length == capacity)
            at += r.length
            assert r.ids_crc32 == zlib.crc32(np.array(tokens[r.start:at], dtype="<u4").tobytes())
        assert at == len(tokens) and len(found) == -(-at // capacity)
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= capacity
    return len(sequences)


@pytest.mark.parametrize("pieces", [1 << 20, 100])
def test_documents_stay_whole(spark, monkeypatch, pieces):
    monkeypatch.setattr(packing, "PIECES", pieces)  # the small size makes several groups and levels
    rng = random.Random(1)
    texts = dict(enumerate(ODD + [" ".join(rng.choices(["stone", "river", "Haus,", "7"], k=int(rng.expovariate(1 / 150)))) for _ in range(600)]))
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in texts.items()], "doc_id long, text string, piece int, open string").repartition(6)
    rows = packed_sequences(docs, RANKS, capacity=512).collect()
    n = check(texts, rows, 512)
    assert n <= 1.03 * sum(r.length for r in rows) / 512 + 1


def test_documents_that_never_fit_together_end(spark, monkeypatch):
    monkeypatch.setattr(packing, "PIECES", 20)
    docs = spark.createDataFrame([(i, "river" + " stone" * 60) for i in range(300)], "doc_id long, text string")
    rows = packed_sequences(docs, RANKS, capacity=100).collect()
    assert len({r.sequence_id for r in rows}) == len(rows) == 300


def test_repeated_rows_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "c")], "doc_id long, text string")
    rows = packed_sequences(docs, RANKS).collect()
    assert sorted((r.doc_id or 0, r.length) for r in rows) == [(0, 2), (1, 3), (1, 3)]
    assert len({r.sequence_id for r in rows}) == 1 and sorted(r.offset for r in rows)[0] == 0
    assert packed_sequences(docs.limit(0), RANKS).count() == 0


def test_best_fit_takes_the_fullest_bin():
    bins, starts = best_fit(np.array([6, 5, 4, 3, 2]), 10)
    assert bins.tolist() == [0, 1, 0, 1, 1] and starts.tolist() == [0, 0, 6, 5, 8]
