"""Corpus jobs over the tables ``documents``, ``labels``, ``benchmark`` and ``embeddings``.

Each job takes ``(spark, tables_dir)`` and applies one operator to a whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm import toxicity
from eventide.llm.contamination import contamination
from eventide.llm.language import identify_languages
from eventide.llm.language_model import score_fluency
from eventide.llm.licences import find_licences
from eventide.llm.mixing import mix_sources
from eventide.llm.near_duplicates import near_duplicates
from eventide.llm.packing import packed_sequences
from eventide.llm.repeated_passages import without_repeated_passages
from eventide.llm.scratch import stored
from eventide.llm.secrets import find_secrets
from eventide.llm.source_divergence import source_divergence
from eventide.llm.vector_codes import digest, vector_codes


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _fold(folds: int) -> Column:
    """The part of a fixed split of the documents that a doc_id falls in."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near copies: three-word shingle sets that are at least 85 % alike."""
    return near_duplicates(_table(spark, tables_dir, "documents"), size=3, percent=85)


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of each document that stand in ten-word passages of the benchmark."""
    return contamination(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of each document, learned from two thirds of the labels; the others are marked as held out."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = _table(spark, tables_dir, "labels").where(_fold(3) != 1)
    model = toxicity.trained(docs, labels)
    held_out = F.coalesce(_fold(3) == 1, F.lit(False))
    scored = toxicity.score_toxicity(docs, model)
    return scored.select(
        "doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.7).cast("int").alias("predicted"), "toxic_spans",
    )


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of each document, learned from three quarters of them; the others are marked as held out."""
    docs = _table(spark, tables_dir, "documents")
    found = identify_languages(docs.select("doc_id", "text"), docs.where(_fold(4) != 2))
    held_out = F.coalesce(_fold(4) == 2, F.lit(False))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "sure")


def passages_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document without the 50-word passages that an earlier document has."""
    return without_repeated_passages(_table(spark, tables_dir, "documents"), size=50)


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words to take from each document for one and a half corpora, with sources weighted 3 : 1 : 2."""
    return mix_sources(_table(spark, tables_dir, "documents"), weights=[3, 1, 2], percent=150, most=2)


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials and other random strings in each document."""
    return find_secrets(_table(spark, tables_dir, "documents"))


def document_fluency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well a masked language model of all documents predicts the words of each."""
    return score_fluency(_table(spark, tables_dir, "documents"))


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences that each document states."""
    return find_licences(_table(spark, tables_dir, "documents"))


def embedding_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A code of four bytes for each embedding, with its error and that of all embeddings with its label."""
    codes, books = vector_codes(_table(spark, tables_dir, "embeddings"))
    codes = stored(codes, "codes")
    # One row for each label, so that a frequent one is summed before it is shuffled.
    by_label = codes.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    joined = codes.join(by_label, F.col("label").eqNullSafe(F.col("of_label")))
    return joined.select("vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest(books)).alias("codebooks_sha256"))


def source_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each source's words differ from those of the other sources in its language, and which ones stand out."""
    return source_divergence(_table(spark, tables_dir, "documents"))


def packed_documents(spark: SparkSession, tables_dir: str, tokenizers_dir: str | None = None) -> DataFrame:
    """All documents as token sequences of at most 2048.

    ``tokenizers_dir`` holds the vocabulary ``byte_bpe_50k.tiktoken``; without it the environment variable ``TOKENIZER_DIR`` names the folder.
    """
    ranks_file = os.path.join(tokenizers_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return packed_sequences(_table(spark, tables_dir, "documents"), ranks_file)
