"""Removal of passages that stand in an earlier document, behind a count-min sketch.

A first pass counts word windows in a count-min sketch for each partition; the
merged sketch overestimates every count and so never calls a repeated window
unique. A second pass takes only the windows estimated to be repeated and groups
them exactly. What stands once, most of a corpus, is never shuffled.

Windows that overlap share most of their words, so the sketch counts a window
through the smallest hash among its ``GRAM``-word runs. All copies of a window
have the same, and dozens of neighbouring windows usually share one entry.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm import words as W
from eventide.llm.scratch import stored

#: Words of the runs whose smallest hash stands for a window.
GRAM = 8
#: Rows and counters of the sketch. Counters stop at 2, so it takes ROWS * COUNTERS / 4 bytes at any input size.
ROWS, COUNTERS = 3, 1 << 24


def _runs(hashes: np.ndarray, words: W.Words, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each text's windows in runs with the same smallest GRAM-word hash: that hash, first window, end.

    A window is named by its first word.
    """
    grams, first = W.window_hashes(words, hashes, GRAM)
    span = size - GRAM + 1
    least, width = grams, 1
    while width < span:  # least[i] is the smallest of grams[i:i + width]
        step = min(width, span - width)
        least = np.concatenate([np.minimum(least[:-step], least[step:]), least[max(len(least) - step, 0):]])
        width += step
    n = np.maximum(words.counts - size + 1, 0)
    ends = np.cumsum(n)
    of_text = np.repeat(np.arange(len(n)), n)
    nth = np.arange(n.sum()) - (ends - n)[of_text]
    least = least[first[of_text] + nth]
    new = np.ones(len(least), dtype=bool)
    new[1:] = (least[1:] != least[:-1]) | (nth[1:] == 0)
    start = np.flatnonzero(new)
    word = words.first[of_text] + nth
    length = np.diff(np.append(start, len(least)))
    return least[start], word[start], word[start] + length


def _cells(anchors: np.ndarray) -> Iterator[np.ndarray]:
    for row in range(ROWS):
        yield (W.mix(anchors + np.uint64(row)) % np.uint64(COUNTERS)).astype(np.int64) + row * COUNTERS


def _sketch(size: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(ROWS * COUNTERS, dtype=np.uint8)
        for rows in W.slices(batches):
            words = W.split(rows.column("text"), fold=False)
            anchors, at, _ = _runs(words.hashes(), words, size)
            text = np.searchsorted(words.first, at, side="right").astype(np.uint64)
            _, own = np.unique(W.mix(anchors ^ W.mix(text)), return_index=True)  # once for each text
            for cells in _cells(anchors[own]):
                cells, times = np.unique(cells, return_counts=True)
                counts[cells] = np.minimum(2, counts[cells] + np.minimum(times, 2))
        yield pa.record_batch({"once": pa.array([np.packbits(counts > 0).tobytes()]), "twice": pa.array([np.packbits(counts > 1).tobytes()])})

    return count


def _merged(a: tuple[bytes, bytes], b: tuple[bytes, bytes]) -> tuple[bytes, bytes]:
    (a1, a2), (b1, b2) = ((np.frombuffer(x, dtype=np.uint8) for x in pair) for pair in (a, b))
    return (a1 | b1).tobytes(), (a2 | b2 | (a1 & b1)).tobytes()


def _digest(kept: list[bytes]) -> str:
    return hashlib.sha256(b" ".join(kept)).hexdigest()


def _candidates(sketch, size: int):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        twice = np.frombuffer(sketch.value, dtype=np.uint8)
        for rows in W.slices(batches):
            words = W.split(rows.column("text"), fold=False)
            hashes = words.hashes()
            anchors, start, end = _runs(hashes, words, size)
            seen = np.ones(len(anchors), dtype=bool)
            for cells in _cells(anchors):
                seen &= (twice[cells >> 3] >> (7 - (cells & 7)).astype(np.uint8)) & 1 > 0
            start, n = start[seen], (end - start)[seen]
            at = np.arange(n.sum()) + np.repeat(start - np.concatenate([[0], np.cumsum(n)[:-1]]).astype(np.int64), n)
            windows = W.range_hashes(hashes, at, at + size)
            first = np.searchsorted(at, words.first)
            own = [np.unique(windows[a:b]) for a, b in zip(first[:-1], first[1:])]
            some = np.diff(first) > 0
            texts = words.data.tobytes()
            digests = [None if s else _digest(texts[a:b].split()) for s, a, b in zip(some, words.text_at[:-1], words.text_at[1:])]
            yield pa.record_batch({
                "doc_id": rows.column("doc_id"),
                "n_words": pa.array(words.counts),
                "kept_sha256": pa.array(digests, pa.string()),
                "text": pa.array(np.where(some, rows.column("text").to_numpy(zero_copy_only=False), None), pa.string()),
                "windows": W.long_lists(np.concatenate([*own, windows[:0]]), np.concatenate([[0], np.cumsum([len(x) for x in own])])),
            })

    return scan


def _without(size: int):
    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in W.slices(batches):
            words = W.split(rows.column("text"), fold=False)
            windows, first = W.window_hashes(words, words.hashes(), size)
            texts, digests, n_removed = words.data.tobytes(), rows.column("kept_sha256").to_pylist(), np.zeros(rows.num_rows, np.int64)
            for i, repeated in enumerate(rows.column("repeated")):
                if digests[i] is not None:
                    continue
                edges = np.zeros(words.counts[i] + 1, dtype=np.int64)
                if repeated.is_valid:
                    at = np.flatnonzero(np.isin(windows[first[i]:first[i + 1]].view(np.int64), repeated.values.to_numpy()))
                    np.add.at(edges, at, 1)
                    np.add.at(edges, at + size, -1)
                keep = np.cumsum(edges)[:-1] == 0
                n_removed[i] = len(keep) - keep.sum()
                digests[i] = _digest(list(compress(texts[words.text_at[i]:words.text_at[i + 1]].split(), keep.tolist())))
            yield pa.record_batch({"doc_id": rows.column("doc_id"), "n_words": rows.column("n_words"), "n_removed": pa.array(n_removed), "kept_sha256": pa.array(digests, pa.string())})

    return remove


def without_repeated_passages(docs: DataFrame, size: int = 50) -> DataFrame:
    """Each document without the passages that an earlier document has.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Words are what
    whitespace separates. A word goes if it lies in ``size`` consecutive words that
    also stand in a document with a smaller doc_id; all documents are judged as
    they came, not by what is left of others.

    Returns a row per input row: ``doc_id``, ``n_words``, ``n_removed`` and
    ``kept_sha256``, the digest of the kept words joined by single spaces. A null,
    empty or short text is kept whole, as is a row without a doc_id, which also
    takes nothing from others. Rows with the same doc_id take nothing from each other.
    """
    spark = docs.sparkSession
    id_type = docs.schema["doc_id"].dataType.simpleString()
    docs = docs.select("doc_id", "text")
    sketches = docs.select("text").mapInArrow(_sketch(size), "once binary, twice binary")
    nothing = bytes(ROWS * COUNTERS // 8)
    _, twice = sketches.rdd.map(lambda row: (bytes(row.once), bytes(row.twice))).treeAggregate((nothing, nothing), _merged, _merged)
    sketch = spark.sparkContext.broadcast(twice)

    scan = docs.mapInArrow(_candidates(sketch, size), f"doc_id {id_type}, n_words bigint, kept_sha256 string, text string, windows array<bigint>")
    scan = stored(scan, "windows")
    windows = scan.where("doc_id IS NOT NULL").select("doc_id", F.explode("windows").alias("window"))
    first = windows.groupBy("window").agg(F.min("doc_id").alias("first"))
    repeated = windows.join(first, "window").where("doc_id > first").groupBy("doc_id").agg(F.collect_list("window").alias("repeated"))
    out = scan.drop("windows").join(repeated, "doc_id", "left")
    return out.mapInArrow(_without(size), f"doc_id {id_type}, n_words bigint, n_removed bigint, kept_sha256 string")
