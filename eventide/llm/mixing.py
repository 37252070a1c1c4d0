"""Mixing sources to target weights by dependent rounding of copy numbers.

A source whose target is 1.3 times its size needs every document once and 0.3 of
them again. Which ones is settled by pivotal rounding (Deville and Tillé, 1998):
two documents pass probability, measured in words, from one to the other at
random until one of them is fully in or out. The words taken so far never change,
so a source ends within one word of its target, while each document keeps its
fair chance.

Rounding needs no order across documents, so it runs in groups of bounded size,
each of which leaves one document undecided at most. Those are gathered
and rounded again until a source has one left, of which only the words that are
still missing are taken.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.llm.scratch import stored

#: Most documents that one task rounds at once, about.
GROUP = 20_000

WORDS = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: list[int], percent: int, most: int) -> DataFrame:
    """(source, source_size, target) for each source of the table (source, size).

    Targets share ``percent`` % of all sizes by weight. A target stops at ``most`` times its
    source's size, and what it leaves is shared by the others. Weights are dealt to
    the sources by code point, null last, and repeat.
    """
    # One row for each source from here on.
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    nth = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.array(*map(F.lit, weights))[(nth % len(weights)).cast("int")]
    sources = sources.withColumn("weight", weight).withColumn("cap", most * F.col("source_size")).withColumn("full_at", F.col("cap") / F.col("weight"))
    # Sources fill up in the order of cap / weight. With the first k full, the rest get this much for each unit of weight:
    fuller = Window.orderBy("full_at", F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) * percent / 100 - F.coalesce(F.sum("cap").over(fuller), F.lit(0))
    sources = sources.withColumn("level", left / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(fuller), F.lit(0))))
    # Beyond the right k this only falls, so the highest level that fills no further source is the one.
    level = F.max(F.when(F.col("level") <= F.col("full_at"), F.col("level"))).over(everything)
    target = F.least("cap", F.coalesce(level * F.col("weight"), F.col("cap"))).cast("double")
    return sources.select("source", "source_size", target.alias("target"))


def _rounded(group: pa.Table) -> pa.Table:
    """Settle a group's documents but one: their extra words become 0 or all."""
    order = np.lexsort([group.column("size").to_numpy(), group.column("draw").to_numpy()])
    size = group.column("size").to_numpy()[order].astype(float).tolist()
    extra = group.column("extra").to_numpy()[order].tolist()
    draw = (group.column("draw").to_numpy()[order].view(np.uint64) / 2.0**64).tolist()
    i, settled = 0, [True] * len(size)
    for j in range(1, len(size)):
        up, down = min(size[i] - extra[i], extra[j]), min(extra[i], size[j] - extra[j])
        if draw[j] * (up + down) < down:
            full = size[i] - extra[i] <= extra[j]
            extra[i], extra[j] = (size[i], extra[j] - up) if full else (extra[i] + up, 0.0)
            i = j if full else i
        else:
            out = extra[i] <= size[j] - extra[j]
            extra[i], extra[j] = (0.0, extra[j] + down) if out else (extra[i] - down, size[j])
            i = j if out else i
    settled[i] = False
    # The next round needs other draws.
    again = pa.array((group.column("draw").to_numpy()[order].view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)).view(np.int64))
    out = group.take(pa.array(order))
    for name, column in (("extra", pa.array(extra)), ("settled", pa.array(settled)), ("draw", again)):
        out = out.set_column(out.schema.get_field_index(name), name, column)
    return out


def mix_sources(docs: DataFrame, weights: list[int], percent: int = 150, most: int = 2) -> DataFrame:
    """How many words to take from each document so that the sources meet their targets.

    ``docs`` has ``doc_id``, ``text`` and ``source``; other columns are ignored. A size is a
    number of words, as whitespace separates them. See ``source_targets`` for the targets.

    Returns a row per input row: ``doc_id``, ``size``, ``source_size``, ``target`` (both of its
    source) and ``taken``, the words to take. That is a multiple of the size, but for
    one document of each source, whose last copy stops at the target. Rows without a
    source form one of their own. Texts without words have size 0 and give nothing.
    The same rows always give the same mix.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORDS)).cast("bigint"), F.lit(0).cast("bigint"))
    sized = stored(docs.select("doc_id", "source", size.alias("size")), "sizes")
    targets = source_targets(sized, weights, percent, most)
    groups = sized.groupBy("source").agg(F.ceil(F.count("*") / GROUP).alias("groups"))
    plan = stored(targets.join(groups, targets.source.eqNullSafe(groups.source)).drop(groups.source), "targets")

    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rows = sized.join(plan, sized.source.eqNullSafe(plan.source)).drop(plan.source)
    rows = rows.withColumn("whole", F.floor(rate)).withColumn("extra", (rate - F.floor(rate)) * F.col("size"))
    draw = F.xxhash64("doc_id", F.lit("mix"))
    rows = rows.withColumn("draw", draw).withColumn("group", F.pmod(draw, F.col("groups"))).withColumn("settled", F.col("extra") <= 0)
    columns = ["doc_id", "source", "size", "source_size", "target", "whole", "extra", "draw", "group", "settled"]
    rows = rows.select(columns)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)

    done, undecided = rows.where("settled"), rows.where("NOT settled")
    most_groups = plan.agg(F.max("groups")).first()[0] or 0
    while most_groups:
        tried = stored(undecided.groupBy("source", "group").applyInArrow(_rounded, schema), "rounded")
        done, undecided = done.unionByName(tried.where("settled")), tried.where("NOT settled").withColumn("group", F.expr(f"`group` div {GROUP}"))
        most_groups = -(-most_groups // GROUP) if most_groups > 1 else 0
    taken = F.col("whole") * F.col("size") + F.round("extra").cast("bigint")
    return done.unionByName(undecided).select("doc_id", "size", "source_size", "target", taken.alias("taken"))
