"""Language identification with averaged embeddings of hashed subwords.

A text is the average of the embeddings of its character runs, and a linear
softmax turns that into probabilities (Joulin et al., 2017). Averaging and the
linear layer commute, so the trained model folds into one table with a score for
each subword and language, and a text costs one look-up for each of its bytes.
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

#: Labelled texts of each language that a model is fitted on, about, chosen by a hash of their ids.
SAMPLE = 1_500
BUCKETS, WIDTH, EPOCHS, BATCH, RATE = 1 << 16, 16, 4, 16, 0.5
#: Share of texts in known languages that may be called unsure.
UNSURE = 0.01
UNKNOWN = "und"


@dataclass
class LanguageModel:
    languages: list[str]
    scores: np.ndarray  # (language, subword)
    bias: np.ndarray
    least: float  # below this probability a prediction is unsure

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        ids, first = subwords(texts)
        n = np.maximum(np.diff(first), 1)
        logits = np.stack([W.per_text(row[ids], first, np.add) / n for row in self.scores], axis=1) + self.bias
        p = np.exp(logits - logits.max(axis=1, keepdims=True))
        return p / p.sum(axis=1, keepdims=True)


def subwords(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Ids of the four bytes from each byte of a text on. All but letters, and what lies behind the end, counts as a gap."""
    words = W.split(texts)
    data = words.data.astype(np.uint32)
    data[(data < ord("a")) | ((data > ord("z")) & (data < 0x80))] = 0x20
    runs, starts, ends = data.copy(), words.text_at[:-1], words.text_at[1:]
    for step in (1, 2, 3):
        ahead = np.full(len(data), 0x20, dtype=np.uint32)
        ahead[:-step] = data[step:]
        for back in range(1, step + 1):
            ahead[(ends - back)[ends - back >= starts]] = 0x20
        runs = runs * np.uint32(0x01000193) ^ ahead
    return ((runs * np.uint32(0x9E3779B1)) >> np.uint32(16)).astype(np.int64), words.text_at


def train(sample: pa.Table, seed: int = 1) -> LanguageModel:
    """Fit by stochastic gradient descent on four fifths of the texts, calibrate on the rest."""
    names = sorted(set(sample.column("lang").to_pylist()))
    if not names:
        return LanguageModel([UNKNOWN], np.zeros((1, BUCKETS), np.float32), np.zeros(1), 0.0)
    truth = np.array([names.index(x) for x in sample.column("lang").to_pylist()])
    texts = sample.column("text").combine_chunks()
    ids, first = subwords(texts)
    bags = [np.unique(ids[a:b], return_counts=True) for a, b in zip(first[:-1], first[1:])]
    rng = np.random.default_rng(seed)
    embed = rng.normal(0, 1 / WIDTH, (BUCKETS, WIDTH)).astype(np.float32)
    out, bias = np.zeros((WIDTH, len(names)), dtype=np.float32), np.zeros(len(names), dtype=np.float32)
    fitted = np.flatnonzero(np.arange(len(bags)) % 5 > 0) if len(bags) >= 50 else np.arange(len(bags))
    held = np.setdiff1d(np.arange(len(bags)), fitted) if len(fitted) < len(bags) else fitted
    for epoch in range(EPOCHS):
        for i in rng.permutation(fitted):
            own, times = bags[i]
            if not len(own):
                continue
            share = (times / times.sum()).astype(np.float32)
            hidden = share @ embed[own]
            p = np.exp((z := hidden @ out + bias) - z.max())
            p /= p.sum()
            p[truth[i]] -= 1
            rate = np.float32(RATE * (1 - epoch / EPOCHS))
            back = out @ p
            out -= rate * np.outer(hidden, p)
            bias -= rate * np.float32(0.1) * p
            # Each subword's step is scaled to the text's length, so that long texts teach as much as short ones.
            embed[own] -= rate * np.minimum(share * len(own), 4)[:, None] * back
    model = LanguageModel(names, np.ascontiguousarray((embed @ out).T), bias.astype(float), 0.0)

    # One temperature makes held-back probabilities honest; the lowest of them bound what counts as sure.
    texts, truth = texts.take(pa.array(held)), truth[held]
    logits = np.log(np.maximum(model.probabilities(texts), 1e-30))

    def loss(heat: float) -> float:
        z = logits * heat
        return float(np.mean(np.log(np.exp(z - z.max(axis=1, keepdims=True)).sum(axis=1)) + z.max(axis=1) - z[np.arange(len(z)), truth]))

    heat = min(np.geomspace(0.25, 4, 17), key=loss)
    model.scores, model.bias = (model.scores * heat).astype(np.float32), model.bias * heat
    model.least = float(np.quantile(model.probabilities(texts).max(axis=1), UNSURE))
    return model


def identify_languages(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """The language of each text, by a model trained on the rows (doc_id, text, lang) of ``labelled``.

    Returns ``docs`` with ``lang_pred``, ``score`` (its probability) and ``sure``, which is false
    where the probability is lower than for nearly all texts in known languages.
    Texts that are null or have no letter get ``und`` with score 0. Without labelled
    rows every text does. Columns of ``docs`` with the new names are replaced.
    """
    docs = docs.drop("lang_pred", "score", "sure")
    sample = sampled(labelled.select("doc_id", "text", "lang").dropna(), "doc_id", SAMPLE, "lang").select("text", "lang")
    model = docs.sparkSession.sparkContext.broadcast(fitted(sample, train))
    docs = docs.withColumn("lettered", F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = model.value
        names = np.array(known.languages, dtype=object)
        for rows in W.slices(batches):
            p = known.probabilities(rows.column("text"))
            lettered = rows.column("lettered").to_numpy(zero_copy_only=False)
            best, score = names[p.argmax(axis=1)], np.where(lettered, p.max(axis=1), 0.0)
            best = pa.array(np.where(lettered, best, UNKNOWN), pa.string())
            kept = [(n, c) for n, c in zip(rows.schema.names, rows.columns) if n != "lettered"]
            columns = [*(c for _, c in kept), best, pa.array(score), pa.array(lettered & (score >= known.least))]
            yield pa.record_batch(columns, names=[*(n for n, _ in kept), "lang_pred", "score", "sure"])

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema if f.name != "lettered"]
    return docs.mapInArrow(predict, ", ".join([*fields, "lang_pred string", "score double", "sure boolean"]))
