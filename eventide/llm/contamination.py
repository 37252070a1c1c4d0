"""Benchmark passages in training documents, found by winnowed fingerprints.

Every run of ``WINDOW`` words has a fingerprint: the smallest hash of its
``GRAM``-word runs (Schleimer et al., 2003). A document that shares a whole
window with a benchmark item therefore also shares its fingerprint, so a join on
fingerprints misses no window. Each hit is then extended word by word to both
sides, and counts if the shared run is a window long.

Documents are read once. A bitmap of fixed size tells which of their fingerprints
can occur in the benchmark, and only those leave the task that found them. The
benchmark itself is joined and may have any size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.llm import words as W
from eventide.llm.scratch import stored

#: Words of a passage that counts as shared, and of the runs that are hashed.
WINDOW, GRAM = 10, 5
#: Size of the bitmap of benchmark fingerprints. More fingerprints than bits only let more candidates through.
BITMAP_BITS = 1 << 24

_PRINTS = "array<struct<print: bigint, at: int, length: int, left: array<bigint>, right: array<bigint>>>"


def _winnowed(hashes: np.ndarray, words: W.Words) -> np.ndarray:
    """Word positions of the GRAM-word runs that fingerprint some window."""
    grams, first = W.window_hashes(words, hashes, GRAM)
    span = WINDOW - GRAM + 1
    n = np.maximum(np.diff(first) - span + 1, 0)
    starts = np.arange(n.sum()) + np.repeat(first[:-1] - np.concatenate([[0], np.cumsum(n)[:-1]]), n)
    at, least = starts, grams[starts]
    for step in range(1, span):
        now = grams[starts + step]
        at, least = np.where(now <= least, starts + step, at), np.minimum(now, least)
    at = np.unique(at)
    text = np.searchsorted(first, at, side="right") - 1
    return at - first[text] + words.first[text]


def _sides(hashes: np.ndarray, at: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[pa.Array, pa.Array]:
    """Hashes of the 1, 2, ... words before and after each run; equal hashes mean that many equal words."""
    out = []
    for room, step in ((at - low, -1), (high - at - GRAM, 1)):
        n = np.minimum(room, WINDOW - GRAM)
        first = np.concatenate([[0], np.cumsum(n)])
        far = np.arange(first[-1]) - np.repeat(first[:-1], n) + 1
        edge = np.repeat(at if step < 0 else at + GRAM, n)
        out.append(W.long_lists(W.range_hashes(hashes, np.minimum(edge, edge + step * far), np.maximum(edge, edge + step * far)), first))
    return out[0], out[1]


def _prints(words: W.Words, short: list[int], keep=None) -> tuple[pa.Array, np.ndarray]:
    """The fingerprints of each text as a list column, and its number of words.

    ``short``: lengths of whole items of under WINDOW words, which are looked up as they are.
    """
    hashes = words.hashes()
    found = []
    at = _winnowed(hashes, words)
    found.append((at, np.full(len(at), GRAM)))
    for length in short:
        _, first = W.window_hashes(words, hashes, length)
        n = np.diff(first)
        found.append((np.arange(first[-1]) + np.repeat(words.first[:-1] - first[:-1], n), np.full(first[-1], -length)))
    at, length = (np.concatenate(x) for x in zip(*found))
    prints = W.mix(W.range_hashes(hashes, at, at + np.abs(length)) + (length < 0).astype(np.uint64))
    if keep is not None:
        kept = keep(prints)
        at, length, prints = at[kept], length[kept], prints[kept]
    order = np.argsort(at, kind="stable")
    at, length, prints = at[order], length[order], prints[order]
    text = np.searchsorted(words.first, at, side="right") - 1
    left, right = _sides(hashes, at, words.first[text], np.where(length < 0, at + GRAM, words.first[text + 1]))
    rows = pa.StructArray.from_arrays(
        [pa.array(prints.view(np.int64)), pa.array((at - words.first[text]).astype(np.int32)), pa.array(length.astype(np.int32)), left, right],
        ["print", "at", "length", "left", "right"],
    )
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(at, words.first), pa.int32()), rows), words.counts


def _item_prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in W.slices(batches):
        for length in range(1, WINDOW + 1):
            words = W.split(rows.column("text"), W.PLAIN)
            own = np.flatnonzero(words.counts == length if length < WINDOW else words.counts >= WINDOW)
            items = rows.take(pa.array(own))
            prints, _ = _prints(W.split(items.column("text"), W.PLAIN), [length] if length < WINDOW else [])
            yield pa.record_batch({"item_id": items.column("item_id"), "prints": prints})


def _document_prints(bitmap, short: list[int]):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.frombuffer(bitmap.value, dtype=np.uint8)

        def known(prints: np.ndarray) -> np.ndarray:
            cell = prints % np.uint64(BITMAP_BITS)
            return (bits[cell >> np.uint64(3)] >> (cell & np.uint64(7)).astype(np.uint8)) & 1 > 0

        for rows in W.slices(batches):
            prints, counts = _prints(W.split(rows.column("text"), W.PLAIN), short, known)
            yield pa.record_batch({"doc_id": rows.column("doc_id"), "n_words": pa.array(counts), "prints": prints})

    return scan


def _bitmap(items: DataFrame) -> bytes:
    """Bits of all fingerprints of the items, of fixed size."""
    cell = items.select(F.expr(f"print & {BITMAP_BITS - 1}").alias("cell"))
    byte = cell.groupBy(F.expr("cell div 8").alias("byte")).agg(F.expr("bit_or(shiftleft(1, cast(cell % 8 as int)))").alias("bits"))
    bits = np.zeros(BITMAP_BITS // 8, dtype=np.uint8)
    known = byte.toArrow()  # a row for each byte of the bitmap at most
    bits[known.column("byte").to_numpy()] = known.column("bits").to_numpy()
    return bits.tobytes()


def contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """How much of each document also stands in the benchmark.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and ``text``; other
    columns are ignored. Words are runs of ASCII letters, digits and non-ASCII
    characters, in lower case. A document word is hit if it lies in ten consecutive
    words that some item has too; an item of fewer words counts as a whole.

    Returns a row per row of ``docs``: ``doc_id``, ``n_words``, ``n_hit``, ``n_items``
    (items with a hit), ``items_sha256`` (of their ids, sorted as strings and joined
    by commas) and ``contaminated``. A null or empty text has no words. Items that
    repeat an id count once; items without an id mark words but aren't counted.
    """
    spark = docs.sparkSession
    id_type = benchmark.schema["item_id"].dataType.simpleString()
    items = benchmark.select("item_id", "text").mapInArrow(_item_prints, f"item_id {id_type}, prints {_PRINTS}")
    items = stored(items.select("item_id", F.explode("prints").alias("p")).select("item_id", "p.*").distinct(), "items")
    short = sorted(-row.length for row in items.where("length < 0").select("length").distinct().collect())
    bitmap = spark.sparkContext.broadcast(_bitmap(items.select("print")))

    doc_type = docs.schema["doc_id"].dataType.simpleString()
    scan = docs.select("doc_id", "text").mapInArrow(_document_prints(bitmap, short), f"doc_id {doc_type}, n_words bigint, prints {_PRINTS}")
    scan = stored(scan.withColumn("row", F.monotonically_increasing_id()), "prints")

    ours = scan.select("row", F.explode("prints").alias("p")).select("row", "p.*")
    theirs = items.select("item_id", "print", "length", F.col("left").alias("item_left"), F.col("right").alias("item_right"))
    hits = ours.join(theirs, ["print", "length"]).select(
        "row", "item_id", "length",
        (F.col("at") - F.size(F.array_intersect("left", "item_left"))).alias("start"),
        (F.col("at") + F.abs("length") + F.size(F.array_intersect("right", "item_right"))).alias("end"),
    )
    hits = stored(hits.where((F.col("length") < 0) | (F.col("end") - F.col("start") >= WINDOW)).distinct(), "hits")

    # Passages overlap: each adds what lies behind all that began before it.
    before = Window.partitionBy("row").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    spans = hits.select("row", "start", "end").distinct().withColumn("done", F.coalesce(F.max("end").over(before), "start"))
    n_hit = spans.groupBy("row").agg(F.sum(F.greatest(F.lit(0), F.col("end") - F.greatest("start", "done"))).alias("n_hit"))
    ids = hits.groupBy("row").agg(F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("ids"))
    ids = ids.select("row", F.size("ids").cast("bigint").alias("n_items"), F.concat_ws(",", "ids").alias("ids"))
    out = scan.drop("prints").join(n_hit.join(ids, "row"), "row", "left").withColumn("n_hit", F.coalesce("n_hit", F.lit(0)))
    return out.select(
        "doc_id", "n_words", "n_hit", F.coalesce("n_items", F.lit(0)).alias("n_items"),
        F.sha2(F.coalesce("ids", F.lit("")), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )
