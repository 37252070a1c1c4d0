"""Toxic spans and toxicity scores from a linear-chain conditional random field.

The field tags every word as toxic or not. A word is described by itself and its
first letters, so that inflected forms count too, and neighbours influence each
other through the chain. Forward and backward messages give the probability of
each tag; words above one half form the offending spans, and how many there are
and how sure the surest is give the score of the text.

Labels exist for texts, not words. A word of a toxic text is labelled toxic if it, or
its beginning, stands in several toxic texts and next to never in others.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm import words as W
from eventide.llm.fitting import fitted, sampled
from eventide.llm.scratch import stored

#: Labelled texts of either class that the model is fitted on, about, chosen by a hash of their ids.
SAMPLE = 2_000
BUCKETS = 1 << 18
#: Bytes of the word beginnings that describe a word, besides the whole word.
PREFIXES = (3, 4, 5, 6, 7)
#: A word is labelled toxic if it is this much more frequent in toxic texts, and if a word that is as frequent in
#: both kinds would only meet so many toxic texts and no other with this chance.
RATIO, CHANCE = 20.0, 1e-4
STEPS, RATE, DECAY = 30, 0.5, 1e-3
#: Messages are passed along pieces of this many words at once, each after a run-up that settles them.
PIECE, RUN_UP = 256, 128
#: Bound on how strongly neighbours pull together. With it, a message forgets its start within the run-up.
PULL = 3.0


def features(words: W.Words) -> np.ndarray:
    """(feature, word) ids of each word and its beginnings."""
    codes = W.BYTE_CODES[words.data]
    ends = [words.ends, *(np.minimum(words.starts + n, words.ends) for n in PREFIXES)]
    ids = [W.mix(W.range_hashes(codes, words.starts, end) + np.uint64(k)) % np.uint64(BUCKETS) for k, end in enumerate(ends)]
    return np.stack(ids).astype(np.int32)


def _total(weights: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Sum of the weights of each word's features."""
    return sum(weights[own] for own in ids)


def _spread(values: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Sum over the words that have it, for each feature."""
    return sum(np.bincount(own, values, BUCKETS) for own in ids)


def _messages(gain: np.ndarray, first: np.ndarray, pull: np.ndarray) -> np.ndarray:
    """Odds of "toxic" for each word given all before it, and the word itself.

    ``gain``: odds from the word alone; ``first``: whether a text starts there; ``pull``: 2 x 2 factors (before, now).
    """
    n = len(gain)
    pieces = -(-n // PIECE)
    padded = np.ones(RUN_UP + pieces * PIECE)
    starts = np.ones(len(padded), dtype=bool)
    padded[RUN_UP:RUN_UP + n], starts[RUN_UP:RUN_UP + n] = gain, first
    at = np.arange(pieces) * PIECE
    odds, out = np.ones(pieces), np.empty((PIECE, pieces))
    for step in range(RUN_UP + PIECE):
        carried = (odds * pull[1, 1] + pull[0, 1]) / (odds * pull[1, 0] + pull[0, 0])
        odds = padded[at + step] * np.where(starts[at + step], 1.0, carried)
        if step >= RUN_UP:
            out[step - RUN_UP] = odds
    return out.T.ravel()[:n]


def marginals(score: np.ndarray, text_first: np.ndarray, pull: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """P(toxic) of each word, and P(tags of the word before and this one) for words that follow another."""
    gain = np.exp(np.clip(score, -30, 30))
    starts, ends = np.zeros(len(score) + 1, dtype=bool), np.zeros(len(score) + 1, dtype=bool)
    starts[text_first] = True
    ends[text_first - 1] = True
    ahead = _messages(gain, starts[:-1], pull)
    back = _messages(gain[::-1], ends[:-1][::-1], pull.T)[::-1]
    odds = ahead * back / gain
    left, right = ahead[:-1], back[1:]
    pairs = np.stack([np.full(len(left), pull[0, 0]), pull[0, 1] * right, pull[1, 0] * left, pull[1, 1] * left * right], axis=1)
    pairs = pairs / np.maximum(pairs.sum(axis=1, keepdims=True), 1e-300)
    return odds / (1 + odds), pairs[~starts[1:-1]]


@dataclass
class ToxicityModel:
    weights: np.ndarray
    bias: float
    pull: np.ndarray
    scale: np.ndarray  # from (1, surest, number) to the log-odds of a toxic text

    def tag(self, words: W.Words) -> np.ndarray:
        score = _total(self.weights, features(words)) + self.bias
        return marginals(score, words.first, self.pull)[0]

    def summary(self, p: np.ndarray, first: np.ndarray) -> np.ndarray:
        surest = np.clip(W.per_text(p, first, np.maximum), 1e-4, 1 - 1e-4)
        number = W.per_text(np.where(p >= 0.5, p, 0.0), first, np.add)
        return np.stack([np.ones(len(surest)), np.log(surest / (1 - surest)), np.log1p(number)], axis=1)

    def score(self, p: np.ndarray, first: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.summary(p, first) @ self.scale, -30, 30)))


def _word_labels(ids: np.ndarray, first: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Whether each word is labelled toxic."""
    times = np.zeros((2, BUCKETS))
    for label, a, b in zip(toxic, first[:-1], first[1:]):
        times[label, np.unique(ids[:, a:b])] += 1
    share = (times + 0.5) / (np.array([[len(toxic) - toxic.sum()], [toxic.sum()]]) + 1)
    support = np.log(CHANCE) / np.log(max(toxic.mean(), 1e-3)) if 0 < toxic.sum() < len(toxic) else np.inf
    telling = (times[1] >= support) & (share[1] >= RATIO * share[0])
    return telling[ids].any(axis=0) & np.repeat(toxic, np.diff(first)).astype(bool)


def train(sample: pa.Table) -> ToxicityModel:
    """Fit the field to the words of labelled texts (text, toxic), then the score to the texts."""
    words = W.split(sample.column("text").combine_chunks(), W.PLAIN)
    # Near copies mostly share their smallest shingle. One of them stays, or all words of a copied text would look telling.
    shingles, at = W.window_hashes(words, words.hashes(), 3, whole_if_short=True)
    _, own = np.unique(W.per_text(shingles, at, np.minimum), return_index=True)
    sample = sample.take(pa.array(np.sort(own)))
    toxic = sample.column("toxic").to_numpy().astype(np.int64)
    words = W.split(sample.column("text").combine_chunks(), W.PLAIN)
    ids, first = features(words), words.first
    tags = _word_labels(ids, first, toxic).astype(float)
    starts = np.zeros(len(tags) + 1, dtype=bool)
    starts[first] = True
    pair = (2 * tags[:-1] + tags[1:]).astype(int)[~starts[1:-1]]
    seen = np.bincount(pair, minlength=4) / max(len(pair), 1)
    weights, bias, pull = np.zeros(BUCKETS), -4.0, np.zeros(4)
    # Gradient ascent on the likelihood of the tags; each weight's step is scaled by how many words it describes.
    often = _spread(np.ones(len(tags)), ids) + 1
    for _ in range(STEPS if tags.any() else 0):
        p, pairs = marginals(_total(weights, ids) + bias, first, np.exp(pull).reshape(2, 2))
        weights += RATE * (_spread(tags - p, ids) / often - DECAY * weights)
        pull = np.clip(pull + RATE * (seen - pairs.mean(axis=0)) / (seen + 1e-3), -PULL / 4, PULL / 4)
    model = ToxicityModel(weights.astype(np.float32), bias, np.exp(pull).reshape(2, 2), np.array([-5.0, 0.0, 0.0]))

    seen = model.summary(model.tag(words), first)
    for _ in range(5000 if 0 < toxic.sum() < len(toxic) else 0):  # a logistic regression of three numbers
        miss = toxic - 1 / (1 + np.exp(-seen @ model.scale))
        model.scale = model.scale + 0.02 * (seen.T @ miss / len(toxic) - 1e-3 * model.scale)
    return model


def trained(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """The model for the texts of ``docs`` that ``labels`` (doc_id, toxic: 0 or 1) covers; other labels are ignored."""
    labels = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).where("toxic IN (0, 1)").distinct()
    chosen = stored(sampled(labels, "doc_id", SAMPLE, "toxic"), "labels")
    # About 2 * SAMPLE rows whatever the input, so every task can hold them.
    return fitted(docs.select("doc_id", "text").dropna().join(F.broadcast(chosen), "doc_id").select("text", "toxic"), train)


def _spans(words: W.Words, toxic: np.ndarray) -> pa.Array:
    """Runs of toxic words of each text, as code points from its start."""
    at = np.flatnonzero(toxic)
    text = np.searchsorted(words.first, at, side="right") - 1
    begins = np.ones(len(at), dtype=bool)
    begins[1:] = (np.diff(at) > 1) | (np.diff(text) > 0)
    ends = np.append(begins[1:], True) if len(at) else begins
    points = np.concatenate([[0], np.cumsum((words.data & 0xC0) != 0x80)]) if len(at) else np.zeros(1, dtype=np.int64)
    zero = points[words.text_at[:-1][text]]
    start, end = points[words.starts[at]] - zero, points[words.ends[at]] - zero
    rows = pa.StructArray.from_arrays([pa.array(start[begins].astype(np.int32)), pa.array(end[ends].astype(np.int32))], ["start", "end"])
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(text[begins], np.arange(len(words.first))), pa.int32()), rows)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with the columns ``toxicity`` (0 to 1) and ``toxic_spans``.

    Spans are code points from the start of the text, end exclusive. Null and empty
    texts have no spans and the lowest score. Columns of ``docs`` with these names are replaced.
    """
    docs = docs.drop("toxicity", "toxic_spans")
    shared = docs.sparkSession.sparkContext.broadcast(model)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in W.slices(batches):
            words = W.split(rows.column("text"), W.PLAIN)
            p = shared.value.tag(words)
            columns = [*rows.columns, pa.array(shared.value.score(p, words.first)), _spans(words, p >= 0.5)]
            yield pa.record_batch(columns, names=[*rows.schema.names, "toxicity", "toxic_spans"])

    return docs.mapInArrow(score, f"{schema}, toxicity double, toxic_spans array<struct<start: int, end: int>>")
