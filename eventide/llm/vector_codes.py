"""Vectors as short codes: product quantisation with exact nearest entries.

A vector is cut into equal parts, and each part becomes the index of the nearest entry in
the codebook of its position. Codebooks are learned by Lloyd's rounds over all vectors.
All arithmetic is on integers, so results don't depend on how the rows are dealt to tasks.

The nearest entry is found in a GNAT (Brin, 1995) over the codebook. Some entries are split points, and
the others hang under the split point nearest to them. Each split point knows how near and how far the entries under every
split point are from it. A query's distances to the split points then rule out whole subtrees.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.scratch import stored

#: Components become whole multiples of 1 / SCALE, and those beyond LIMIT count as LIMIT, so that sums fit a bigint.
SCALE, LIMIT = 1024, 1 << 27
#: Split points of a tree node.
SPLITS = 16
#: Rounding in a square root or a sum of two is far below this. Distances are widened by it before they rule anything out.
WIDER = 1 + 1e-12
#: Vectors that a task compares at once.
ROWS = 4096


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact squared distances between the rows of two integer arrays."""
    # Floats hold all integers below 2**53 and multiply faster.
    most = max(np.abs(a).max(initial=0), np.abs(b).max(initial=0))
    kind = np.float64 if 4 * a.shape[1] * int(most) ** 2 < 2**53 else np.int64
    a, b = a.astype(kind), b.astype(kind)
    return ((a * a).sum(axis=1)[:, None] + (b * b).sum(axis=1) - 2 * (a @ b.T)).astype(np.int64)


@dataclass
class _Node:
    splits: np.ndarray  # entries at this node, ascending
    children: list[_Node | None]  # under each split point; none at a leaf
    low: np.ndarray  # [i, j]: least distance from split point i to an entry under j
    high: np.ndarray


class EntryTree:
    """Finds the entry nearest to a query, the first of them in a tie."""

    def __init__(self, entries: np.ndarray) -> None:
        self.entries = entries
        self.root = self._node(np.arange(len(entries)))

    def _node(self, members: np.ndarray) -> _Node:
        none = np.empty((0, 0))
        if len(members) <= SPLITS:
            return _Node(members, [], none, none)
        apart = squared_distances(self.entries[members], self.entries[members])
        chosen = [0]
        while len(chosen) < SPLITS:  # each split point as far as can be from those before
            nearest = apart[:, chosen].min(axis=1)
            nearest[chosen] = -1
            chosen.append(int(nearest.argmax()))
        chosen.sort()
        others = np.delete(np.arange(len(members)), chosen)
        owner = apart[np.ix_(others, chosen)].argmin(axis=1)
        reach = np.sqrt(apart[np.ix_(chosen, others)])
        low, high = np.full((SPLITS, SPLITS), np.inf), np.full((SPLITS, SPLITS), -np.inf)
        children: list[_Node | None] = [None] * SPLITS
        for j in np.unique(owner):
            low[:, j], high[:, j] = reach[:, owner == j].min(axis=1) / WIDER, reach[:, owner == j].max(axis=1) * WIDER
            children[j] = self._node(members[others[owner == j]])
        return _Node(members[chosen], children, low, high)

    def nearest(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The index of each query's nearest entry, and their squared distance."""
        best = np.full(len(queries), np.iinfo(np.int64).max)
        entry = np.full(len(queries), len(self.entries))
        self._search(self.root, queries, np.arange(len(queries)), best, entry)
        return entry, best

    def _search(self, node: _Node, queries: np.ndarray, rows: np.ndarray, best: np.ndarray, entry: np.ndarray) -> None:
        far = squared_distances(queries[rows], self.entries[node.splits])
        first = far.argmin(axis=1)
        least, found = far[np.arange(len(rows)), first], node.splits[first]
        closer = (least < best[rows]) | ((least == best[rows]) & (found < entry[rows]))
        best[rows[closer]], entry[rows[closer]] = least[closer], found[closer]
        far = np.sqrt(far)
        for j, child in enumerate(node.children):
            if child is None:
                continue
            # An entry under j is farther than the best if some split point says so. An equal one may still come first.
            radius = np.sqrt(best[rows])[:, None]
            out = ((far + radius) * WIDER < node.low[:, j]) | (far / WIDER - radius * WIDER > node.high[:, j])
            inside = rows[~out.any(axis=1)]
            if len(inside):
                self._search(child, queries, inside, best, entry)


def _integers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Usable vectors, as integers."""
    for rows in batches:
        vectors = rows.column("embedding")
        values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)  # a null becomes NaN
        sizes = np.diff(vectors.offsets.to_numpy()) * vectors.is_valid().to_numpy(zero_copy_only=False)
        first = np.concatenate([[0], np.cumsum(sizes)])
        bad = np.concatenate([[0], np.cumsum(~np.isfinite(values))])
        usable = (sizes > 0) & (bad[first[1:]] == bad[first[:-1]])
        whole = np.floor(np.nan_to_num(values[np.repeat(usable, sizes)]) * SCALE).clip(-LIMIT, LIMIT).astype(np.int32)
        kept = rows.filter(pa.array(usable))
        lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes[usable])]), pa.int32()), pa.array(whole))
        yield pa.record_batch({"vec_id": kept.column("vec_id"), "label": kept.column("label"), "vector": lists})


def _matrices(batches: Iterator[pa.RecordBatch], parts: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Some rows at a time, with their vectors as an array [row, part, component]."""
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS):
            rows = batch.slice(at, ROWS)
            yield rows, rows.column("vector").flatten().to_numpy().astype(np.int64).reshape(rows.num_rows, parts, -1)


def _sums(trees: list[EntryTree]):
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """For each entry of each part: how many parts are nearest to it, and their sum."""
        shape = (len(trees), len(trees[0].entries))
        n, total = np.zeros(shape, dtype=np.int64), np.zeros((*shape, trees[0].entries.shape[1]), dtype=np.int64)
        for _, vectors in _matrices(batches, len(trees)):
            for part, tree in enumerate(trees):
                entry, _ = tree.nearest(vectors[:, part])
                n[part] += np.bincount(entry, minlength=shape[1])
                np.add.at(total[part], entry, vectors[:, part])
        part, entry = np.nonzero(n)
        columns = {"part": pa.array(part, pa.int32()), "entry": pa.array(entry, pa.int32()), "n": pa.array(n[part, entry])}
        yield pa.record_batch(columns | {f"s{k}": pa.array(total[part, entry, k]) for k in range(total.shape[2])})

    return add


def _codes(trees: list[EntryTree]):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, vectors in _matrices(batches, len(trees)):
            found = [tree.nearest(vectors[:, part]) for part, tree in enumerate(trees)]
            codes = np.stack([entry for entry, _ in found], axis=1).astype(np.uint8)
            yield pa.record_batch({
                "vec_id": rows.column("vec_id"), "label": rows.column("label"),
                "code": pa.array([c.tobytes() for c in codes], pa.binary()),
                "error": pa.array(sum(distance for _, distance in found), pa.int64()),
            })

    return encode


def vector_codes(vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4) -> tuple[DataFrame, np.ndarray]:
    """A code for each vector, and the codebooks [part, entry, component] that it refers to.

    ``vectors`` has ``vec_id``, ``embedding`` (a list of numbers) and ``label``; other columns are ignored.
    Vectors that are null, empty or hold a null or a number that isn't finite are left out, and so are those whose length isn't
    the most frequent one (the longer in a tie), which ``parts`` must divide. Codebooks start
    with the first ``entries`` (256 at most) vectors by vec_id, then components; with fewer vectors they are smaller.

    Returns ``vec_id``, ``label``, ``code`` (a byte per part) and ``error`` (squared distance from
    the vector to its code's entries, in units of 1 / ``SCALE``). Repeated rows get equal codes.
    An empty table gives no rows and codebooks without entries.
    """
    kept = stored(vectors.select("vec_id", "label", "embedding").mapInArrow(_integers, _schema(vectors, "vector array<int>")), "vectors")
    common = kept.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    length = common.length if common else parts
    if length % parts:
        raise ValueError(f"vectors of {length} components have no {parts} equal parts")
    kept = kept.where(F.size("vector") == length)
    start = np.array([r.vector for r in kept.orderBy("vec_id", "vector").limit(entries).select("vector").collect()], dtype=np.int64)
    books = start.reshape(-1, parts, length // parts).swapaxes(0, 1).copy()
    sums = [f"s{k}" for k in range(length // parts)]
    for _ in range(rounds if len(start) else 0):
        partial = kept.mapInArrow(_sums([EntryTree(book) for book in books]), "part int, entry int, n bigint, " + ", ".join(f"{s} bigint" for s in sums))
        # One row for each entry of a codebook.
        moved = partial.groupBy("part", "entry").agg(*(F.sum(c).alias(c) for c in ["n", *sums])).toPandas()
        books[moved["part"], moved["entry"]] = moved[sums].to_numpy(np.int64) // moved[["n"]].to_numpy(np.int64)
    return kept.mapInArrow(_codes([EntryTree(book) for book in books]), _schema(vectors, "code binary, error bigint")), books


def _schema(vectors: DataFrame, more: str) -> str:
    return f"vec_id {vectors.schema['vec_id'].dataType.simpleString()}, label {vectors.schema['label'].dataType.simpleString()}, {more}"


def digest(books: np.ndarray) -> str:
    """SHA-256 of all components of the codebooks, as decimal numbers between commas."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
