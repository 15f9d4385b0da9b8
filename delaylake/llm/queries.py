"""The operators applied to whole tables: each function takes (spark, folder of tables)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from delaylake.llm import (
    bpe,
    centroid_clusters,
    mixing,
    near_duplicates,
    near_vectors,
    personal_data,
    quality_model,
    quality_rules,
    repeated_lines,
    repeated_text,
    sharding,
    whitening,
)
from delaylake.session import read_table

VOCABULARY = "byte_bpe_50k.json"


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """A quality score for every document, learned from the labelled ones."""
    return quality_model.scored_documents(read_table(spark, root, "documents"), read_table(spark, root, "labels"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document a mix by source weights takes."""
    return mixing.taken_words(read_table(spark, root, "documents"))


def personal_data_found(spark: SparkSession, root: str) -> DataFrame:
    """Places of personal data, and of terms that give it away, in every document."""
    return personal_data.personal_data_counts(read_table(spark, root, "documents"))


def rule_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Rule measures of every document and whether it is kept."""
    return quality_rules.judged_documents(read_table(spark, root, "documents"))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """The group of nearly equal documents that each document belongs to."""
    return near_duplicates.document_groups(read_table(spark, root, "documents"))


def shared_lines_dropped(spark: SparkSession, root: str) -> DataFrame:
    """What stays of every document once lines shared by many are kept a single time."""
    return repeated_lines.line_digests(read_table(spark, root, "documents"))


def repeated_text_removed(spark: SparkSession, root: str) -> DataFrame:
    """What stays of every document once byte strings that occur elsewhere are gone."""
    return repeated_text.removal_digests(read_table(spark, root, "documents"))


def near_duplicate_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Links and groups of nearly equal embeddings."""
    return near_vectors.linked_vectors(read_table(spark, root, "embeddings"))


def token_ids(spark: SparkSession, root: str, vocabulary: str | None = None) -> DataFrame:
    """Byte-level BPE tokens of every document, encoded and decoded again.

    ``vocabulary`` is the tokenizer file; by default the 50k one in the folder
    that TOKENIZER_DIR names.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    return bpe.token_digests(read_table(spark, root, "documents"), path)


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """The shard of every document and its place there; equal texts stay together."""
    return sharding.shard_slots(read_table(spark, root, "documents"))


def vector_clusters(spark: SparkSession, root: str) -> DataFrame:
    """The nearest of 40 fitted centroids for every embedding."""
    return centroid_clusters.clustered_vectors(read_table(spark, root, "embeddings"))


def whitened_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Uncorrelated components of unit variance for every embedding."""
    return whitening.whitened_rows(read_table(spark, root, "embeddings"))
