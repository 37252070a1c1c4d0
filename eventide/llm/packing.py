"""Documents packed into token sequences of a fixed length, with little padding.

Every document becomes token ids and an end mark. Only documents longer than a
sequence are cut. Packing goes up a tree:

- each partition of the documents packs its own pieces, the longest first, each into
  the fullest sequence that still takes it (best fit), and sets sequences that are nearly
  full aside as done;
- the sequences left open are dealt into groups of bounded size, and each group packs
  them again, now as whole items, until one group is left or packing again gains next to nothing.

Tasks return pieces, not texts, so all levels above the first move little data.
"""

from __future__ import annotations

import base64
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm import words as W
from eventide.llm.scratch import stored

#: How the vocabulary's tokenizer splits a text before it merges bytes.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: A sequence with this share of its tokens free, or less, is done.
SLACK = 1 / 256
#: Pieces that a task packs at once.
PIECES = 1 << 20
#: Packing goes on while it lowers the number of open sequences by at least this share.
GAIN = 0.02

COLUMNS = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, sequence_id bigint, offset bigint, open boolean"


@cache
def _encoding(ranks: bytes) -> tiktoken.Encoding:
    lines = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding("documents", pat_str=PATTERN, mergeable_ranks={base64.b64decode(a): int(b) for a, b in lines}, special_tokens={})


def best_fit(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The bin of each item and where it starts there; bins are numbered from 0 and have no gaps.

    Items (of 1 to ``capacity``) are taken from the largest down. Each goes to the fullest bin with room for it.
    """
    bins, starts = np.empty(len(sizes), dtype=np.int64), np.empty(len(sizes), dtype=np.int64)
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = used = 0  # bit r of rooms: some bin has room for exactly r
    for item in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[item])
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            chosen = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
        else:
            room, chosen, used = capacity, used, used + 1
        bins[item], starts[item] = chosen, capacity - room
        if room > size:
            with_room[room - size].append(chosen)
            rooms |= 1 << (room - size)
    return bins, starts


def _pieces(rows: pa.RecordBatch, encoding: tiktoken.Encoding, end: int, capacity: int) -> dict[str, np.ndarray]:
    """The pieces of each document, as one array for each column."""
    out: list[tuple[int, int, int, int, int]] = []
    for row, text in enumerate(rows.column("text").to_pylist()):
        ids = np.append(encoding.encode_to_numpy(text or "", disallowed_special=()), end).astype("<u4")
        cuts = [0, *range(len(ids) % capacity or capacity, len(ids) + 1, capacity)]
        out += [(row, n, a, b - a, zlib.crc32(ids[a:b].tobytes())) for n, (a, b) in enumerate(zip(cuts, cuts[1:]))]
    return dict(zip(("row", "piece", "start", "length", "ids_crc32"), np.array(out, dtype=np.int64).reshape(-1, 5).T))


def _pack_documents(ranks: bytes, end: int, capacity: int):
    def packed(pieces: pa.Table, first: int) -> tuple[pa.RecordBatch, int]:
        bins, starts = best_fit(pieces.column("length").to_numpy(), capacity)
        return _result(pieces, first + bins, starts, capacity), first + int(bins.max(initial=-1)) + 1

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _encoding(ranks)
        # Each partition numbers its sequences in a range of its own.
        number = TaskContext.get().partitionId() << 40
        waiting: list[pa.Table] = []
        for rows in W.slices(batches):
            found = _pieces(rows, encoding, end, capacity)
            columns = {"doc_id": rows.column("doc_id").take(pa.array(found.pop("row"))), **found}
            waiting.append(pa.table(columns))
            if sum(map(len, waiting)) >= PIECES:
                out, number = packed(pa.concat_tables(waiting), number)
                waiting = []
                yield out
        if waiting:
            yield packed(pa.concat_tables(waiting), number)[0]

    return pack


def _result(pieces: pa.Table, sequence: np.ndarray, offset: np.ndarray, capacity: int) -> pa.RecordBatch:
    """The pieces with their places, and whether their sequence is open."""
    length = pieces.column("length").to_numpy()
    _, at = np.unique(sequence, return_inverse=True)
    filled = np.bincount(at, length)
    columns = {name: pieces.column(name).combine_chunks() for name in ("doc_id", "piece", "start", "length", "ids_crc32")}
    columns |= {"sequence_id": pa.array(sequence), "offset": pa.array(offset), "open": pa.array((capacity - filled > SLACK * capacity)[at])}
    columns["piece"] = columns["piece"].cast(pa.int32())
    return pa.record_batch(columns)


def _pack_again(capacity: int):
    def pack(pieces: pa.Table) -> pa.Table:
        """Best fit over open sequences. A sequence moves as a whole and takes the number of the first one in its place."""
        ids, at = np.unique(pieces.column("sequence_id").to_numpy(), return_inverse=True)
        bins, starts = best_fit(np.bincount(at, pieces.column("length").to_numpy()).astype(np.int64), capacity)
        numbers = ids[np.unique(bins, return_index=True)[1]]
        offset = pieces.column("offset").to_numpy() + starts[at]
        return pa.Table.from_batches([_result(pieces, numbers[bins[at]], offset, capacity)])

    return pack


def _open(level: DataFrame) -> tuple[int, int]:
    """How many pieces, and sequences, are in open sequences."""
    return level.where("open").agg(F.count("*"), F.count_if(F.col("offset") == 0)).first()


def packed_sequences(docs: DataFrame, ranks_file: str, capacity: int = 2048, end: int = 0) -> DataFrame:
    """Where the tokens of each document go in sequences of at most ``capacity`` tokens.

    ``docs`` has ``doc_id`` (bigint) and ``text``; other columns are ignored. ``ranks_file``
    holds the tokenizer's byte sequences with their ids and is read here, not on the executors. A document is its ids
    followed by ``end``. Special tokens written in a text are ordinary text. A longer document is cut into
    pieces of ``capacity`` ids, only the first of which may be shorter.

    Returns a row per piece: ``doc_id``, ``piece`` (from 0), ``start`` (ids of the document before it),
    ``length``, ``ids_crc32`` (of the ids as little-endian 32-bit numbers), ``sequence_id``, and ``offset`` (ids before it in
    the sequence, without gaps). A null or empty text is the end mark alone. Every row is packed, also those that
    repeat a doc_id or have none. Very long texts are encoded whole, one at a time. An empty table gives no rows.
    """
    with open(ranks_file, "rb") as file:
        ranks = file.read()
    docs = docs.select(F.col("doc_id").cast("bigint"), "text")
    levels = [stored(docs.mapInArrow(_pack_documents(ranks, end, capacity), COLUMNS), "packed")]
    pieces, sequences = _open(levels[0])
    while sequences > 1:
        groups, before = -(-pieces // PIECES), sequences
        # Each level deals the sequences anew, so that others meet.
        dealt = levels[-1].where("open").groupBy(F.pmod(F.xxhash64("sequence_id", F.lit(len(levels))), F.lit(groups)).alias("dealt_to"))
        levels.append(stored(dealt.applyInArrow(_pack_again(capacity), COLUMNS), "packed"))
        pieces, sequences = _open(levels[-1])
        if groups == 1 or sequences > (1 - GAIN) * before:
            break
    out = levels.pop()
    for level in levels:
        out = out.unionByName(level.where("NOT open"))
    return out.drop("open")
