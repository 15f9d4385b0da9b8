"""A training corpus from raw documents: five stages, each written before the next one reads it.

Every stage takes and returns whole documents with all their columns.  NULL
texts count as empty; an empty table stays empty.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delaylake.llm import bpe, mixing, near_duplicates, quality_model, repeated_lines
from delaylake.session import fresh_dir, read_table


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality model keeps; it learns from the labelled ones.

    Empty and NULL texts are scored like any others, and equal texts get equal scores.
    """
    model = quality_model.fit_quality(docs, read_table(spark, sf_dir, "labels"))
    return docs.where(quality_model.scorer(docs, model)("text") >= quality_model.KEEP_SCORE)


def lines_once(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that many share; the last holder keeps them.

    A text without lines to drop stays as it is, a NULL one becomes empty.  No
    document is dropped, also if all its lines are.
    """
    kept = repeated_lines.drop_repeated_lines(docs).withColumn("text", F.col("lines_kept.text"))
    return kept.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every group of near duplicates: the one with the smallest id.

    Rows with equal id and text are one document.  Rows without an id come last,
    and the hash of the text decides between equal ids.
    """
    groups = near_duplicates.near_duplicate_groups(docs)
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key")).alias("first")
    kept = groups.where(F.col("group").isNotNull()).groupBy("group").agg(first).select("first.doc_id", "first.text_key")
    alone = groups.where(F.col("group").isNull()).select("doc_id", "text_key").distinct()
    kept = kept.unionAll(alone).select(F.struct("doc_id", "text_key").alias("_kept_row"))
    keyed = docs.withColumn("_kept_row", F.struct(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_key")))
    return keyed.join(kept, "_kept_row").dropDuplicates(["_kept_row"]).select(*docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' pieces that a mix by source weights takes.

    Documents without words, or of which the mix takes none, are gone; a piece
    taken twice stands twice in its text.  A NULL source is a source of its own.
    """
    return mixing.mixed_documents(docs)


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document with its token ids, of the vocabulary in the folder TOKENIZER_DIR names.

    Texts without tokens have an empty list.
    """
    return bpe.with_tokens(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality classifier", good_documents),
    ("line dedup", lines_once),
    ("near-duplicate removal", one_of_each_group),
    ("source mixing", mixed_sources),
    ("token encoding", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``; each result is written to the checkpoint folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = fresh_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
