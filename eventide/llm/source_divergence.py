"""How the words of each source differ from those of the other sources in its language.

Each pair of sources is compared over all terms of the language. This work fills a cube of
(source, other source, term), which is cut into blocks along all three axes. A task owns one
cell of blocks: it gets the slices of both source blocks for its terms and returns a partial sum for each pair.
The partial sums are then added along the term axis. So neither a language with many sources
nor one with many terms meets in one task, and no pair is ever joined term by term.

Frequencies are whole billionths, and sums are exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.llm import words as W
from eventide.llm.scratch import stored

#: Bytes of terms: ASCII letters, and every non-ASCII character.
LETTERS = W.PLAIN.copy()
LETTERS[ord("0"):ord("9") + 1] = False
#: Sources and terms in a block.
SOURCES, TERMS = 64, 4096
#: What frequencies are multiples of the inverse of.
UNIT = 1_000_000_000


def _strings(words: W.Words, which: np.ndarray) -> pa.Array:
    """Some of the words as strings."""
    starts, sizes = words.starts[which], words.ends[which] - words.starts[which]
    at = np.concatenate([[0], np.cumsum(sizes)])
    data = words.data[np.arange(at[-1]) + np.repeat(starts - at[:-1], sizes)]
    return pa.StringArray.from_buffers(len(which), pa.py_buffer(at.astype(np.int32)), pa.py_buffer(data))


def _term_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Terms of each group (lang, source): occurrences and documents. A row without a term says that the group occurs."""
    for rows in W.slices(batches):
        lang, source = (rows.column(c).dictionary_encode() for c in ("lang", "source"))
        group = lang.indices.to_numpy().astype(np.int64) * len(source.dictionary) + source.indices.to_numpy()
        groups, group = np.unique(group, return_inverse=True)
        words = W.split(rows.column("text"), LETTERS)
        _, example, term = np.unique(words.hashes(), return_index=True, return_inverse=True)
        terms = max(len(example), 1)
        # Occurrences in each document, then in each group.
        own, n = np.unique(np.repeat(np.arange(rows.num_rows), words.counts) * terms + term, return_counts=True)
        found, where = np.unique(group[own // terms] * terms + own % terms, return_inverse=True)
        of, none = np.concatenate([found // terms, np.arange(len(groups))]), np.zeros(len(groups), dtype=np.int64)
        yield pa.record_batch({
            "lang": lang.dictionary.take(pa.array(groups[of] // len(source.dictionary))),
            "source": source.dictionary.take(pa.array(groups[of] % len(source.dictionary))),
            "term": pa.concat_arrays([_strings(words, example[found % terms]), pa.nulls(len(groups), pa.string())]),
            "n": pa.array(np.concatenate([np.bincount(where, n, len(found)).astype(np.int64), none])),
            "documents": pa.array(np.concatenate([np.bincount(where, minlength=len(found)), none])),
        })


def _frequency(n: Column | str, total: Column | str, terms: Column | str) -> Column:
    """A term's share of all occurrences, one added for each term, as whole billionths and never 0."""
    n, total, terms = (F.coalesce(F.col(c) if isinstance(c, str) else c, F.lit(0)).cast("decimal(27,0)") for c in (n, total, terms))
    return F.floor((n + 1) * F.lit(UNIT) / F.greatest(total + terms, F.lit(1))).cast("bigint") + 1


def _cell(cell: pa.Table) -> pa.Table:
    """Partial divergences of the pairs of sources in one cell, over its terms.

    A row without a term holds a source's frequency of the terms that it hasn't got. ``terms`` counts those that were
    compared; ``rest`` is what each of the others adds.
    """
    term = cell.column("term").combine_chunks().dictionary_encode()
    source, block, p = cell.column("source").combine_chunks().dictionary_encode(), cell.column("block").to_numpy(), cell.column("p").to_numpy()
    is_base, at = term.indices.is_null().to_numpy(zero_copy_only=False), source.indices.to_numpy()
    base, of_block = np.zeros(len(source.dictionary), dtype=np.int64), np.zeros(len(source.dictionary), dtype=np.int64)
    base[at[is_base]], of_block[at[is_base]] = p[is_base], block[is_base]
    each = np.repeat(base[:, None], len(term.dictionary), axis=1)
    each[at[~is_base], term.indices.drop_null().to_numpy()] = p[~is_base]
    one_block = cell.column("a")[0] == cell.column("b")[0]
    out = []
    for u in range(len(base)):
        others = np.flatnonzero((of_block != of_block[u]) | one_block)
        others = others[others != u]
        apart, rest = each[u] - each[others], base[u] - base[others]
        out.append((np.full(len(others), u), others, (apart * apart // each[others]).sum(axis=1), rest * rest // base[others]))
    u, v, value, rest = (np.concatenate(c) for c in zip(*out))
    return pa.table({
        "lang": pa.array([cell.column("lang")[0].as_py()] * len(u), pa.string()),
        "source": source.dictionary.take(pa.array(u)), "item": source.dictionary.take(pa.array(v)),
        "value": pa.array(value), "rest": pa.array(rest), "terms": pa.array(np.full(len(u), len(term.dictionary))),
    })


def _between_sources(counts: DataFrame, groups: DataFrame, langs: DataFrame) -> DataFrame:
    """(lang, source, item, value) for each two sources of a language."""
    langs = langs.select("lang", "terms", F.ceil(F.col("sources") / SOURCES).alias("source_blocks"), F.greatest(F.ceil(F.col("terms") / TERMS), F.lit(1)).alias("term_blocks"))
    base = groups.select("lang", "source", F.lit(None).cast("string").alias("term"), "base").join(langs, "lang")
    base = base.withColumn("term_block", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("term_blocks") - 1))).withColumnRenamed("base", "p")
    slices = counts.select("lang", "source", "term", "p").join(langs, "lang").withColumn("term_block", F.pmod(F.xxhash64("term"), "term_blocks"))
    slices = slices.unionByName(base).withColumn("block", F.pmod(F.xxhash64("source"), "source_blocks"))
    # Each slice goes to the cells of its own block with every block.
    copies = slices.withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("source_blocks") - 1)))
    cells = copies.select("lang", "source", "term", "p", "block", "term_block", F.least("block", "other").alias("a"), F.greatest("block", "other").alias("b"))
    partial = cells.groupBy("lang", "a", "b", "term_block").applyInArrow(_cell, "lang string, source string, item string, value bigint, rest bigint, terms bigint")
    sums = partial.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"), F.max("rest").alias("rest"), F.sum("terms").alias("compared"))
    value = F.col("value") + F.col("rest") * (F.col("terms") - F.col("compared"))
    return sums.join(langs, "lang").select("lang", "source", "item", value.alias("value"))


def source_divergence(docs: DataFrame, least_documents: int = 3, top: int = 200) -> DataFrame:
    """How far each source is from the others of its language, and the terms that it has more often than the language.

    ``docs`` has ``text``, ``lang`` and ``source``; other columns are ignored, and a null counts as empty. Terms are
    runs of letters with A-Z in lower case. Those in fewer than ``least_documents`` documents of a language are left out of it.
    A frequency ``p`` is a whole number of billionths, with one added to each count, and ``p`` differs from ``q`` by ``(p - q)**2 / q``, rounded down.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank`` (from 1, by value). Part ``pair`` has a
    row for each other source, with the sum over all terms. Part ``term`` has the ``top`` terms more
    frequent in the source than in the language. A source without terms has pairs only, and one that is alone in
    its language no pairs. Repeated rows count as documents of their own. Very long texts are read whole. An empty table gives no rows.
    """
    docs = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("text", "lang", "source")))
    found = docs.mapInArrow(_term_counts, "lang string, source string, term string, n bigint, documents bigint")
    found = stored(found.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents")), "terms")
    kept = found.where("term IS NOT NULL").groupBy("lang", "term").agg(F.sum("n").alias("lang_n"), F.sum("documents").alias("in_documents"))
    kept = stored(kept.where(F.col("in_documents") >= least_documents).drop("in_documents"), "kept_terms")
    counts = found.join(kept, ["lang", "term"]).select("lang", "source", "term", "n", "lang_n")

    # A row for each source of a language, and one for each language.
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = found.where("term IS NULL").select("lang", "source").join(totals, ["lang", "source"], "left")
    langs = kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("lang_n").alias("lang_total"))
    langs = groups.groupBy("lang").agg(F.count("*").alias("sources")).join(langs, "lang", "left").fillna(0, ["terms", "lang_total"])
    groups = stored(groups.join(langs, "lang").withColumn("base", _frequency(F.lit(0), "total", "terms")), "groups")
    langs = groups.select("lang", "sources", "terms").distinct()

    counts = counts.join(groups, ["lang", "source"])
    counts = counts.withColumn("p", _frequency("n", "total", "terms")).withColumn("q", _frequency("lang_n", "lang_total", "terms"))
    terms = counts.where("p > q").select("lang", "source", F.col("term").alias("item"), F.expr("(p - q) * (p - q) div q").alias("value"))
    pairs = _between_sources(counts, groups, langs)
    by_value = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    parts = [
        rows.withColumn("rank", F.row_number().over(by_value)).where(F.col("rank") <= most).select("lang", "source", F.lit(part).alias("part"), "item", "value", "rank")
        for part, rows, most in (("pair", pairs, 2**31 - 1), ("term", terms, top))
    ]
    return parts[0].unionByName(parts[1])
