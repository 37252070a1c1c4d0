"""SimHash fingerprints of documents, and the search for fingerprints that differ in few bits.

Every term of a text votes on each bit of the fingerprint with the bits of its
hash, as often as it occurs (Charikar, 2002). Texts that share most terms get
fingerprints that agree in most bits.

The search cuts fingerprints into blocks. If two differ in at most ``radius`` bits,
at least ``blocks - radius`` blocks are equal, so one table for each choice of
that many blocks, keyed by them, brings every such pair together (Manku et al., 2007).
Such tables suit a few bits only. Near copies differ in up to about ``NEAR`` of 256 bits;
they are found through blocks that may differ in a few bits themselves (Norouzi et al., 2012).
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.llm import words as W

#: Bits of a fingerprint.
BITS = 256
#: Consecutive words that make a term.
TERM = 2
#: Bits in which near copies differ at most: 19 of 20 pairs with 85 % of their three-word shingles in
#: common are within 33 bits, while unrelated texts rarely come below 70.
NEAR = 32
#: Where the blocks of the search for near copies begin and end. Each has 24 bits at most.
_EDGES = np.linspace(0, BITS, 12).astype(int)
#: Queries that a task holds, known fingerprints that it looks up at once, and pairs that it compares at once.
QUERIES, KNOWN, PAIRS = 1 << 20, 1 << 14, 1 << 20

#: The eight bits of a byte as eight counters of a byte each.
_LANES = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).copy().view(np.uint64).ravel()


def simhash(texts: pa.Array) -> pa.Array:
    """The fingerprint of each text in hexadecimal; that of a text without words is zero."""
    words = W.split(texts)
    terms, first = W.window_hashes(words, words.hashes(), TERM, whole_if_short=True)
    n = np.diff(first)
    # Counters of a byte hold 255 votes: add up short runs of terms first, then the runs of a text.
    runs = -(-n // 255)
    run_first = np.concatenate([[0], np.cumsum(runs)])
    starts = np.repeat(first[:-1], runs) + 255 * (np.arange(run_first[-1]) - np.repeat(run_first[:-1], runs))
    ones = np.zeros((len(n), BITS), dtype=np.int64)
    if len(starts):
        has = np.flatnonzero(n)
        for part in range(BITS // 64):
            votes = _LANES[W.mix(terms + np.uint64(part)).view(np.uint8).reshape(-1, 8)]
            votes = np.add.reduceat(votes, starts, axis=0).view(np.uint8)
            ones[has, 64 * part:64 * part + 64] = np.add.reduceat(votes, run_first[:-1][has], axis=0, dtype=np.int64)
    bits = np.packbits(2 * ones > n[:, None], axis=1)
    return pa.array([x.tobytes().hex() for x in bits], pa.string())


def fingerprints(docs: DataFrame, *texts: str) -> DataFrame:
    """``docs`` with a column ``<text>_fingerprint`` for each of the named text columns.

    Equal texts get equal fingerprints. A null or empty text counts as one without words.
    Columns of ``docs`` with the new names are replaced.
    """
    names = [f"{name}_fingerprint" for name in texts]
    docs = docs.drop(*names)
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema), *(f"`{n}` string" for n in names)])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in W.slices(batches, texts[0]):
            columns = [*rows.columns, *(simhash(rows.column(name)) for name in texts)]
            yield pa.record_batch(columns, names=[*rows.schema.names, *names])

    return docs.mapInArrow(add, schema)


def _blocks(fingerprint: str, blocks: int) -> list[Column]:
    edges = np.linspace(0, BITS // 4, blocks + 1).astype(int)
    return [F.substring(fingerprint, int(a) + 1, int(b - a)) for a, b in zip(edges[:-1], edges[1:])]


def differing_bits(a: str, b: str) -> Column:
    """Number of bits in which two fingerprint columns differ."""
    parts = [F.conv(F.substring(c, 1 + 8 * i, 8), 16, 10).cast("bigint") for i in range(BITS // 32) for c in (a, b)]
    return sum((F.bit_count(x.bitwiseXOR(y)) for x, y in zip(parts[::2], parts[1::2])), F.lit(0))


def likeness(a: str, b: str) -> Column:
    """Share of the bits in which two fingerprint columns agree: near 1 for near copies, about 0.5 for unrelated texts."""
    return 1 - differing_bits(a, b) / BITS


def within_radius(queries: DataFrame, known: DataFrame, radius: int = 3, equal: int = 1) -> DataFrame:
    """Every known fingerprint that differs from a query in at most ``radius`` bits.

    Both tables have a column ``fingerprint``; repeated ones are searched once. ``equal``
    is the number of blocks that make a table's key: more of them give more tables
    with shorter lists, for larger corpora. Returns ``query``, ``fingerprint`` and ``distance``
    for all pairs of different fingerprints in reach.
    """
    blocks = radius + equal

    def posted(table: DataFrame, name: str) -> DataFrame:
        parts = _blocks("fingerprint", blocks)
        keys = [F.xxhash64(F.lit(i), *chosen) for i, chosen in enumerate(combinations(parts, equal))]
        return table.select("fingerprint").distinct().select(F.col("fingerprint").alias(name), F.explode(F.array(*keys)).alias("key"))

    pairs = posted(queries, "query").join(posted(known, "fingerprint"), "key").where("query <> fingerprint")
    pairs = pairs.withColumn("distance", differing_bits("query", "fingerprint"))
    return pairs.where(F.col("distance") <= radius).select("query", "fingerprint", "distance").distinct()


def _unpacked(fingerprints: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints as four numbers each, and the number that each of their blocks makes."""
    data = np.frombuffer(bytes.fromhex("".join(fingerprints.to_pylist())), dtype=np.uint8).reshape(-1, BITS // 8)
    bits = np.unpackbits(data, axis=1)
    return data.view(np.uint64), np.stack([bits[:, a:b] @ (1 << np.arange(b - a)) for a, b in zip(_EDGES[:-1], _EDGES[1:])])


def _pairs(first: np.ndarray, n: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row ``i`` with each of the places ``first[i]`` to ``first[i] + n[i]``, about PAIRS at once."""
    ends = np.cumsum(n)
    row = 0
    while row < len(n):
        done = ends[row] - n[row]
        stop = max(row + 1, int(np.searchsorted(ends, done + PAIRS, side="right")))
        rows = np.repeat(np.arange(row, stop), n[row:stop])
        yield rows, first[rows] + np.arange(len(rows)) - (ends - n)[rows] + done
        row = stop


def _reached(asked: tuple[np.ndarray, np.ndarray], known: tuple[np.ndarray, np.ndarray], documents: np.ndarray, radius: int) -> np.ndarray:
    """For each query, the documents of the known fingerprints in reach.

    If two fingerprints differ in at most ``radius`` bits, one of their blocks differs in at most
    ``radius // blocks``. A pair counts at the first such block.
    """
    (queries, query_blocks), (prints, blocks) = asked, known
    found, flips = np.zeros(len(queries), dtype=np.int64), radius // len(blocks)
    for k, (own, others) in enumerate(zip(blocks, query_blocks)):
        order = np.argsort(others, kind="stable")
        ranked, taken = others[order], np.zeros(1 << 24, dtype=bool)
        taken[ranked] = True
        width = range(_EDGES[k + 1] - _EDGES[k])
        for flipped in (chosen for n in range(flips + 1) for chosen in combinations(width, n)):
            sought = own ^ sum(1 << bit for bit in flipped)
            hits = np.flatnonzero(taken[sought])
            first = np.searchsorted(ranked, sought[hits])
            for rows, places in _pairs(first, np.searchsorted(ranked, sought[hits], side="right") - first):
                a, b = hits[rows], order[places]
                near = np.bitwise_count(prints[a] ^ queries[b]).sum(axis=1) <= radius
                a, b = a[near], b[near]
                for before in range(k):
                    new = np.bitwise_count(blocks[before][a] ^ query_blocks[before][b]) > flips
                    a, b = a[new], b[new]
                np.add.at(found, b, documents[a])
    return found


def documents_near(queries: DataFrame, known: DataFrame, radius: int = NEAR) -> DataFrame:
    """How many documents have a fingerprint that differs from a query in at most ``radius`` bits.

    Both tables have a column ``fingerprint``, ``known`` with a row for each document. Returns
    ``query`` and ``documents`` for all different queries that reach any. Documents with the
    query's own fingerprint count too.
    """
    spark = known.sparkSession
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    known = known.repartition(tasks, "fingerprint").groupBy("fingerprint").agg(F.count("*").alias("documents"))
    queries = queries.select("fingerprint").distinct()
    turns = max(1, -(-queries.count() // QUERIES))

    def search(shared):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            names, asked = pickle.loads(shared.value), None
            for batch in batches:
                for start in range(0, batch.num_rows, KNOWN):
                    asked = asked or _unpacked(names)
                    rows = batch.slice(start, KNOWN)
                    found = _reached(asked, _unpacked(rows.column("fingerprint")), rows.column("documents").to_numpy(), radius)
                    at = np.flatnonzero(found)
                    yield pa.record_batch({"query": names.take(pa.array(at)), "documents": pa.array(found[at])})

        return run

    parts = []
    for turn in range(turns):
        own = queries.where(F.pmod(F.xxhash64("fingerprint"), F.lit(turns)) == turn).toArrow().column("fingerprint").combine_chunks()
        shared = spark.sparkContext.broadcast(pickle.dumps(own))
        parts.append(known.mapInArrow(search(shared), "query string, documents bigint"))
    return reduce(DataFrame.unionByName, parts).groupBy("query").agg(F.sum("documents").alias("documents"))
