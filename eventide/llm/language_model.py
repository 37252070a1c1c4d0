"""Scoring documents by how well a masked language model predicts their words.

A network sees the two words on each side of a gap and predicts the one in it.
The summed log-probabilities of all words of a text, each given its neighbours, are its
pseudo-log-likelihood (Besag, 1975; Salazar et al., 2020): fluent text scores high per
word, word salad and damaged text low.

Everything is learned from all documents. The network predicts tokens: the most frequent words, and groups of the others.
Each neighbour adds a weight to every token, which starts from how often the two stand at that distance. How far to trust
each neighbour is then trained by gradient steps: every task goes on from the current model over all
words of its part, and the results are averaged. Within its token, a word counts
by its own frequency, however rare it is.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm import words as W
from eventide.llm.scratch import stored

#: Predicted tokens: the most frequent words, and groups that the others are hashed into. They are
#: predicted in two steps, first one of CLASSES, then one of its members.
CLASSES, MEMBERS, GROUPS = 32, 32, 256
TOKENS = CLASSES * MEMBERS
FREQUENT = TOKENS - GROUPS
#: Words whose frequency every task has at hand. Those of all others are joined in Spark.
AT_HAND = 1 << 18
#: Distances at which the network sees words, on both sides of the gap.
DISTANCES = (1, 2)
NEIGHBOURS = (*(-d for d in DISTANCES), *DISTANCES)
#: Counts that smooth those of each neighbour, gaps in a gradient step, and the size of the step.
SMOOTH, BATCH, RATE = 20, 1 << 13, 0.02


@dataclass
class Vocabulary:
    words: np.ndarray  # sorted hashes of the words at hand
    tokens: np.ndarray  # their tokens
    logs: np.ndarray  # log of their times
    times: np.ndarray  # of each token

    def encode(self, words: W.Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The token of each word, the log of its times (0 if that isn't at hand), and the words for which it isn't."""
        hashes = words.hashes()
        group = FREQUENT + (hashes % np.uint64(GROUPS)).astype(np.int64)
        if not len(self.words):
            return group, np.zeros(len(hashes)), np.ones(len(hashes), dtype=bool)
        at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        known = self.words[at] == hashes
        return np.where(known, self.tokens[at], group), np.where(known, self.logs[at], 0), ~known


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words of a partition with their numbers; a table that gets large is handed on and started anew."""
    words, times = np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)

    def out() -> pa.RecordBatch:
        return pa.record_batch({"word": pa.array(words.view(np.int64)), "times": pa.array(times)})

    for rows in W.slices(batches):
        new, n = np.unique(W.split(rows.column("text"), W.PLAIN).hashes(), return_counts=True)
        words, at = np.unique(np.concatenate([words, new]), return_inverse=True)
        times = np.bincount(at, np.concatenate([times, n]), len(words)).astype(np.int64)
        if len(words) > 1 << 20:
            yield out()
            words, times = words[:0], times[:0]
    yield out()


def vocabulary(counts: DataFrame) -> Vocabulary:
    """The words at hand and the tokens, from the table (word, times)."""
    top = counts.orderBy(F.desc("times"), "word").limit(AT_HAND).toArrow()
    words, times = top.column("word").to_numpy().view(np.uint64), top.column("times").to_numpy().astype(float)
    tokens = np.where(np.arange(len(words)) < FREQUENT, np.arange(len(words)), FREQUENT + (words % np.uint64(GROUPS)).astype(np.int64))
    of_token = np.bincount(tokens[:FREQUENT], times[:FREQUENT], TOKENS)
    groups = counts.groupBy(F.expr(f"word & {GROUPS - 1}").alias("group")).agg(F.sum("times").alias("times")).toArrow()
    of_token[FREQUENT + groups.column("group").to_numpy()] = groups.column("times").to_numpy()
    # Frequent words have tokens of their own.
    np.subtract.at(of_token, FREQUENT + (words[:FREQUENT] % np.uint64(GROUPS)).astype(np.int64), times[:FREQUENT])
    order = np.argsort(words)
    return Vocabulary(words[order], tokens[order], np.log(times[order]), of_token)


def _meetings(shared):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """How often token a stands right before b, two before it, and so on; a cell for each distance, a and b."""
        known = pickle.loads(shared.value)
        times = np.zeros(len(DISTANCES) * TOKENS**2, dtype=np.int64)
        for rows in W.slices(batches):
            words = W.split(rows.column("text"), W.PLAIN)
            tokens, text = known.encode(words)[0], np.repeat(np.arange(rows.num_rows), words.counts)
            for k, d in enumerate(DISTANCES):
                cell = (k * TOKENS + tokens[:-d]) * TOKENS + tokens[d:]
                times += np.bincount(cell[text[:-d] == text[d:]], minlength=len(times))
        cells = np.flatnonzero(times)
        yield pa.record_batch({"cell": pa.array(cells), "times": pa.array(times[cells])})

    return count


class Network:
    """Predicts a token from its neighbours."""

    def __init__(self, times: np.ndarray, meetings: np.ndarray) -> None:
        """``times`` of each token, and of each two at each distance: [distance, first, second]."""
        share = (times + 1) / (times.sum() + TOKENS)
        by_class = share.reshape(CLASSES, MEMBERS)
        self.class_bias = np.log(by_class.sum(axis=1)).astype(np.float32)
        self.member_bias = np.log(by_class / by_class.sum(axis=1, keepdims=True)).astype(np.float32)
        # The last row stands for the end of a text, which says nothing.
        self.to_class = np.zeros((len(NEIGHBOURS), TOKENS + 1, CLASSES), dtype=np.float32)
        self.to_member = np.zeros((len(NEIGHBOURS), TOKENS + 1, CLASSES, MEMBERS), dtype=np.float32)
        for k, seen in enumerate([*meetings, *(m.T for m in meetings)]):
            given = ((seen + SMOOTH * share) / (seen.sum(axis=1, keepdims=True) + SMOOTH)).reshape(TOKENS, CLASSES, MEMBERS)
            self.to_class[k, :-1] = np.log(given.sum(axis=2)) - self.class_bias
            self.to_member[k, :-1] = np.log(given / given.sum(axis=2, keepdims=True)) - self.member_bias
        self.trust = np.full((2, len(NEIGHBOURS)), 0.5, dtype=np.float32)  # in classes, and in members

    def predict(self, tokens: np.ndarray, first: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Log-probability of the token at each position, and the gradient of their mean by ``trust``."""
        text = np.searchsorted(first, at, side="right") - 1
        places = at + np.array(NEIGHBOURS)[:, None]
        inside = (places >= first[text]) & (places < first[text + 1])
        seen, side = np.where(inside, tokens[np.clip(places, 0, len(tokens) - 1)], TOKENS), np.arange(len(NEIGHBOURS))[:, None]
        own, member = tokens[at] // MEMBERS, tokens[at] % MEMBERS
        a, slope_a = _choice(self.class_bias, self.to_class[side, seen], self.trust[0], own)
        b, slope_b = _choice(self.member_bias[own], self.to_member[side, seen, own], self.trust[1], member)
        return a + b, np.stack([slope_a, slope_b])


def _choice(bias: np.ndarray, evidence: np.ndarray, trust: np.ndarray, truth: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log-probability of the true option of each row, and the gradient of their mean by ``trust`` in each neighbour."""
    rows = np.arange(len(truth))
    z = bias + np.tensordot(trust, evidence, 1)
    z -= z.max(axis=1, keepdims=True)
    p = np.exp(z)
    total = p.sum(axis=1)
    slope = evidence[:, rows, truth].sum(axis=1) - np.einsum("kno,no->k", evidence, p / total[:, None])
    return z[rows, truth] - np.log(total), slope / max(len(truth), 1)


def _train(shared):
    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, network = pickle.loads(shared.value)
        pace, n = np.full_like(network.trust, 1e-4), 0
        for rows in W.slices(batches):
            words = W.split(rows.column("text"), W.PLAIN)
            tokens = known.encode(words)[0]
            for start in range(0, len(tokens), BATCH):
                at = np.arange(start, min(start + BATCH, len(tokens)))
                _, slope = network.predict(tokens, words.first, at)
                pace += slope**2  # AdaGrad
                network.trust += RATE * slope / np.sqrt(pace)
            n += len(tokens)
        yield pa.record_batch({"words": pa.array([n]), "trust": pa.array([(network.trust.ravel() * float(n)).tolist()], pa.list_(pa.float64()))})

    return train


def trained(docs: DataFrame, known: Vocabulary) -> Network:
    """A network that has seen every word of every text."""
    spark = docs.sparkSession
    cells = docs.mapInArrow(_meetings(spark.sparkContext.broadcast(pickle.dumps(known))), "cell bigint, times bigint")
    # One row for each cell of a table of fixed size.
    cells = cells.groupBy("cell").agg(F.sum("times").alias("times")).toArrow()
    meetings = np.zeros(len(DISTANCES) * TOKENS**2)
    meetings[cells.column("cell").to_numpy()] = cells.column("times").to_numpy()
    network = Network(known.times, meetings.reshape(-1, TOKENS, TOKENS))
    parts = docs.mapInArrow(_train(spark.sparkContext.broadcast(pickle.dumps((known, network)))), "words bigint, trust array<double>")
    sums = parts.agg(F.sum("words"), *(F.sum(F.col("trust")[k]) for k in range(network.trust.size))).first()
    if sums[0]:
        network.trust = (np.array(sums[1:]) / sums[0]).astype(np.float32).reshape(network.trust.shape)
    return network


def _score(shared):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Scores that lack only the words whose frequency isn't at hand; these come along."""
        known, network = pickle.loads(shared.value)
        row = TaskContext.get().partitionId() << 40
        within = np.log(np.maximum(known.times, 1))
        for rows in W.slices(batches):
            words = W.split(rows.column("text"), W.PLAIN)
            tokens, logs, rare = known.encode(words)
            logs -= within[tokens]
            for start in range(0, len(tokens), BATCH):
                at = np.arange(start, min(start + BATCH, len(tokens)))
                logs[at] += network.predict(tokens, words.first, at)[0]
            yield pa.record_batch({
                "row": pa.array(row + np.arange(rows.num_rows)), "doc_id": rows.column("doc_id"), "n_words": pa.array(words.counts),
                "score": pa.array(W.per_text(logs, words.first, np.add)),
                "rare": W.long_lists(words.hashes()[rare], np.concatenate([[0], np.cumsum(rare)])[words.first]),
            })
            row += rows.num_rows

    return score


def score_fluency(docs: DataFrame) -> DataFrame:
    """The pseudo-log-likelihood of each text under a model of all texts.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Words are runs of ASCII
    letters, digits and non-ASCII characters, in lower case. Returns a row per input
    row: ``doc_id``, ``n_words``, ``log_likelihood`` (the sum over all words, natural
    logarithm) and ``per_word``, its mean. Texts without words, null ones too, have a sum of 0 and no mean.
    Repeated rows get equal scores. Very long texts are scored whole. An empty table gives no rows.
    """
    docs = docs.select("doc_id", "text")
    counts = stored(docs.select("text").mapInArrow(_count, "word bigint, times bigint").groupBy("word").agg(F.sum("times").alias("times")), "words")
    known = vocabulary(counts)
    network = trained(docs.select("text"), known)
    shared = docs.sparkSession.sparkContext.broadcast(pickle.dumps((known, network)))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    scored = stored(docs.mapInArrow(_score(shared), f"row bigint, doc_id {id_type}, n_words bigint, score double, rare array<bigint>"), "scores")

    rare = scored.select("row", F.explode("rare").alias("word")).join(counts, "word").groupBy("row").agg(F.sum(F.ln("times")).alias("rest"))
    total = F.col("score") + F.coalesce("rest", F.lit(0.0))
    return scored.drop("rare").join(rare, "row", "left").select(
        "doc_id", "n_words", total.alias("log_likelihood"), F.when(F.col("n_words") > 0, total / F.col("n_words")).alias("per_word")
    )
