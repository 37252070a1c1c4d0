"""The corpus pipeline: raw documents to a training mix, in five stages.

Each stage takes the documents that the one before kept, as a DataFrame with the columns of
the table ``documents``, and the folder of the tables. ``run`` writes what a stage
returns to the shared checkpoint folder and hands that on, so a lost executor
costs no more than its part of the current stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm import toxicity
from eventide.llm.contamination import contamination
from eventide.llm.mixing import mix_sources
from eventide.llm.near_duplicates import near_duplicates
from eventide.llm.scratch import stored
from eventide.llm.secrets import without_secrets

#: Documents with this toxicity or more are dropped.
TOXIC = 0.7
#: Shares of the sources in the mix, dealt by name and repeated, and its size in per cent of what is left.
WEIGHTS, PERCENT = [3, 1, 2], 150


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` less those whose doc_id is in ``dropped``; documents without one stay."""
    return docs.join(dropped.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that aren't toxic, by a model trained on the labelled ones among them."""
    model = toxicity.trained(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return toxicity.score_toxicity(docs, model).where(F.col("toxicity") < TOXIC).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, the one with the smallest doc_id, of every group of near copies."""
    return _without(docs, near_duplicates(docs).where("NOT kept"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that share no passage with the benchmark."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return _without(docs, contamination(docs, benchmark).where("contaminated"))


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with a mark in place of every secret and their new length."""
    return without_secrets(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """A row for each copy of a document in the mix, numbered by ``copy``; texts are always whole.

    Where a source's target asks for part of a copy, a draw settles whether that copy is in. Documents without words
    aren't in the mix. Rows that repeat a doc_id, or have none, get as many copies as the first of them.
    """
    taken = mix_sources(docs, WEIGHTS, PERCENT).where("taken > 0").dropDuplicates(["doc_id"])
    draw = F.pmod(F.xxhash64("doc_id", F.lit("last copy")), F.col("size"))
    copies = F.floor(F.col("taken") / F.col("size")) + (draw < F.col("taken") % F.col("size")).cast("int")
    taken = taken.withColumn("copy", F.explode(F.when(copies > 0, F.sequence(F.lit(1), copies.cast("int")))))
    # As one column, documents can't clash with the names above.
    mixed = docs.select(F.struct("*").alias("doc")).join(taken, F.col("doc.doc_id").eqNullSafe(F.col("doc_id")))
    return mixed.select(*(F.col(f"doc.`{c}`").alias(c) for c in docs.columns if c != "copy"), "copy")


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("secrets", hide_secrets),
    ("source mix", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The training mix of the table ``documents`` in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
