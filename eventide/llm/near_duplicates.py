"""Near-duplicate documents: an inverted join over MinHash signature coordinates.

Every document gets a signature of ``COORDINATES`` minima over its set of word
shingles. Two sets agree in a coordinate with a chance equal to their Jaccard
similarity, so similar documents collide in most coordinates. Documents are
posted under each coordinate-value pair, and a pair of documents is a candidate
if it collides in a minimum number of coordinates. Candidates are then confirmed
on their full sets.

Two rules keep the posting lists short without losing a pair:

- prefix: documents that must share ``t`` of their ``n`` repeated values also
  share one of the ``n - t + 1`` rarest, so only those are posted;
- skip: values that one document alone has are never posted, and a document
  with fewer than ``t`` repeated values has no partner at all.

A group of copies may hold a large part of the corpus, so a posting list is
never expanded into all its pairs. Documents with equal sets are one class and
take part once. The classes of a list are compared with its first class. If all are like
it, the list is done. Otherwise its members are compared in tiles of bounded size,
and a tile returns no pairs but one row for each member at most.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm import words as W
from eventide.llm.components import connected_components
from eventide.llm.scratch import stored

#: Length of a signature.
COORDINATES = 32
#: Most documents, shingles and different shared shingles that a task compares in memory at once.
TILE_NODES, TILE_SHINGLES, TILE_COLUMNS = 512, 1 << 20, 2048
#: Chance that a pair exactly at the similarity asked for collides too rarely to be a candidate.
MISSED = 1e-6

_SEEDS = np.random.default_rng(7).integers(1, 2**63, (2, COORDINATES), dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def least_collisions(percent: int) -> int:
    """Collisions that a pair with this similarity reaches but for a chance of ``MISSED``."""
    p, missed = percent / 100, 0.0
    for t in range(COORDINATES):
        missed += math.comb(COORDINATES, t) * p**t * (1 - p) ** (COORDINATES - t)
        if missed > MISSED:
            return max(t, 1)
    return COORDINATES


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct shingles of each text, end to end, and where each text's set starts.

    A shingle is ``size`` consecutive lower-cased words; fewer words are one shingle.
    """
    words = W.split(texts)
    shingles, first = W.window_hashes(words, words.hashes(), size, whole_if_short=True)
    sets = [np.unique(shingles[a:b]) for a, b in zip(first[:-1], first[1:])]
    return np.concatenate([*sets, shingles[:0]]), np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int64)


def _signatures(size: int):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in W.slices(batches):
            shingles, first = shingle_sets(rows.column("text"), size)
            signature = np.empty((rows.num_rows, COORDINATES), dtype=np.uint64)
            for k in range(COORDINATES):
                signature[:, k] = W.per_text((shingles ^ _SEEDS[0, k]) * _SEEDS[1, k], first, np.minimum)
                signature[:, k] = W.mix(signature[:, k] + np.uint64(k))
            has = np.diff(first) > 0
            yield pa.record_batch({
                "doc_id": rows.column("doc_id"),
                "n_shingles": pa.array(np.diff(first)),
                "set_a": pa.array(W.per_text(shingles, first, np.add).view(np.int64)),
                "set_b": pa.array(W.per_text(W.mix(shingles), first, np.add).view(np.int64)),
                "signature": W.long_lists(signature[has].ravel(), np.concatenate([[0], np.cumsum(has * COORDINATES)])),
            })

    return sign


def _sets(size: int):
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in W.slices(batches):
            yield pa.record_batch({"node": rows.column("doc_id"), "shingles": W.long_lists(*shingle_sets(rows.column("text"), size))})

    return sets


def _postings(classes: DataFrame, collisions: int) -> DataFrame:
    """(value, node): each class under the rarest of the values that it shares with any other."""
    values = classes.select("node", F.explode("signature").alias("value"))
    shared = values.groupBy("value").agg(F.count("*").alias("n")).where("n > 1")
    # A class has at most COORDINATES values, so this is a short list for each.
    own = values.join(shared, "value").groupBy("node").agg(F.sort_array(F.collect_list(F.struct("n", "value"))).alias("own"))
    own = own.where(F.size("own") >= collisions)
    return own.select("node", F.explode(F.slice("own", F.lit(1), F.size("own") - (collisions - 1))).alias("p")).select("node", "p.value")


def _similar(pairs: DataFrame, sets: DataFrame, percent: int, collisions: int) -> DataFrame:
    """The pairs (u, v) that collide often enough and whose full sets are similar enough."""
    def side(x: str, column: str) -> DataFrame:
        return sets.select(F.col("node").alias(x), F.col(column).alias(f"{column}_{x}"))

    near = pairs.join(side("u", "signature"), "u").join(side("v", "signature"), "v")
    near = near.where(F.size(F.array_intersect("signature_u", "signature_v")) >= collisions).select("u", "v")
    both = near.join(side("u", "shingles"), "u").join(side("v", "shingles"), "v")
    common = F.size(F.array_intersect("shingles_u", "shingles_v"))
    both = both.select("u", "v", common.alias("common"), (F.size("shingles_u") + F.size("shingles_v")).alias("total"))
    return both.where(100 * F.col("common") >= percent * (F.col("total") - F.col("common"))).select("u", "v")


def _tile_links(percent: int):
    def link(tile: pa.Table) -> pa.Table:
        """Join the sets of one tile: each node with the first of those that similar sets connect it to."""
        shingles = tile.column("shingles").combine_chunks()
        sizes = np.diff(shingles.offsets.to_numpy())
        owner = np.repeat(np.arange(len(sizes)), sizes)
        _, column, times = np.unique(shingles.flatten().to_numpy(), return_inverse=True, return_counts=True)
        shared = times[column] > 1
        owner, column = owner[shared], (np.cumsum(times > 1) - 1)[column[shared]]
        order = np.argsort(column, kind="stable")
        owner, column = owner[order], column[order]
        common = np.zeros((len(sizes), len(sizes)), dtype=np.float32)
        for at in range(0, int(column[-1]) + 1 if len(column) else 0, TILE_COLUMNS):
            a, b = np.searchsorted(column, [at, at + TILE_COLUMNS])
            has = np.zeros((len(sizes), TILE_COLUMNS), dtype=np.float32)
            has[owner[a:b], column[a:b] - at] = 1
            common += has @ has.T
        linked = 100 * common >= percent * (sizes[:, None] + sizes - common)
        np.fill_diagonal(linked, True)
        least, before = np.arange(len(sizes)), None
        while before is None or (least != before).any():
            before, least = least, np.where(linked, least, len(sizes)).min(axis=1)
        nodes = tile.column("node").to_numpy()
        joined = np.flatnonzero(least != np.arange(len(sizes)))
        return pa.table({"u": nodes[joined], "v": nodes[least[joined]]})

    return link


def _links_within(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (u, v) that connect all similar members (head, node) of each head.

    The members of a head are dealt into blocks of bounded size. Every two blocks
    meet in a task of their own, which compares them in memory and returns at
    most one row for each member.
    """
    members = members.join(sets.select("node", "shingles"), "node")
    size = members.groupBy("head").agg(F.greatest(F.count("*") / TILE_NODES, F.sum(F.size("shingles")) / TILE_SHINGLES).alias("size"))
    blocks = members.join(size, "head").withColumn("n", F.ceil("size")).withColumn("own", F.pmod(F.xxhash64("node"), F.col("n")))
    tiles = blocks.withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("n") - 1)))
    tiles = tiles.select("head", F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b"), "node", "shingles")
    return tiles.groupBy("head", "a", "b").applyInArrow(_tile_links(percent), "u bigint, v bigint").distinct()


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents that near-duplicate links connect.

    ``docs`` has ``doc_id`` (bigint) and ``text``; other columns are ignored. Two documents
    are linked if their sets of ``size``-word shingles have ``100 * common >= percent * all``.

    Returns a row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the
    smallest doc_id that links reach, its own included) and ``kept`` (it is that
    document). A null, empty or blank text has no shingles and no links. Rows that
    repeat a doc_id count as one document if their texts are equal; rows
    without a doc_id are linked with nothing and kept.
    """
    collisions = least_collisions(percent)
    docs = docs.select(F.col("doc_id").cast("bigint"), "text")
    signed = stored(docs.mapInArrow(_signatures(size), "doc_id bigint, n_shingles bigint, set_a bigint, set_b bigint, signature array<bigint>"), "signatures")
    filled = signed.where("n_shingles > 0 AND doc_id IS NOT NULL")
    classes = stored(
        filled.groupBy("set_a", "set_b", "n_shingles").agg(F.min("doc_id").alias("node"), F.count("*").alias("members"), F.first("signature").alias("signature")),
        "classes",
    )
    postings = stored(_postings(classes, collisions), "postings")
    posted = classes.join(postings.select("node").distinct(), "node", "left_semi").select("node", "signature")
    sets = docs.join(posted.select(F.col("node").alias("doc_id")), "doc_id", "left_semi").mapInArrow(_sets(size), "node bigint, shingles array<bigint>")
    sets = stored(sets.dropDuplicates(["node"]).join(posted, "node"), "sets")

    heads = postings.groupBy("value").agg(F.min("node").alias("head"))
    members = stored(postings.join(heads, "value").where("node <> head").select("head", "node").distinct(), "members")
    links = stored(_similar(members.toDF("v", "u"), sets, percent, collisions), "links")

    # Members that aren't like their head may still be like each other.
    linked = members.join(links.select(F.col("v").alias("head"), F.col("u").alias("node"), F.lit(1).alias("linked")), ["head", "node"], "left")
    apart = linked.groupBy("head").agg(F.count("*").alias("n"), F.count("linked").alias("linked")).where("n > linked AND n > 1")
    more = _links_within(members.join(apart.select("head"), "head", "left_semi"), sets, percent)
    groups = connected_components(stored(links.unionByName(more), "all_links"))

    # Documents with equal sets follow their class; those alone in theirs need no look-up.
    found = classes.join(groups, "node", "left").where("members > 1 OR component IS NOT NULL")
    found = found.select("set_a", "set_b", "n_shingles", F.coalesce("component", "node").alias("component_id"))
    out = signed.drop("signature").join(found, ["set_a", "set_b", "n_shingles"], "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return out.select("doc_id", "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"))
