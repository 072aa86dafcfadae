"""Prepare a document corpus for training: language, copies, secrets, mixture, packing.

Every stage takes ``(spark, docs, data_dir)`` and returns a DataFrame; :func:`run` writes each
result to the shared folder and reads it back for the next stage.  All stages but the last return
the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillscope.llm import language_id, mixing, ngram_join, packing, secret_scan, tables


def keep_known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without any language: null texts and texts without letters."""
    references = language_id.reference_texts(docs.select(F.col("doc_id").alias("id"), "text", "lang"))
    found = language_id.predict_language(docs, references, docs.columns)
    return found.filter(F.col("lang_pred") != language_id.UNKNOWN).select(docs.columns)


def with_key(docs: DataFrame) -> DataFrame:
    """Adds ``key``, which tells rows apart whose id is missing or occurs with several texts."""
    return docs.withColumn("key", F.xxhash64("doc_id", "text"))


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one row of every group of near copies: that with the smallest id, null being the last."""
    keyed = with_key(docs)
    groups = ngram_join.similar_documents(keyed, "key").filter("n_shingles > 0")
    groups = tables.stored(groups.groupBy("key", "component_id").agg(F.count(F.lit(1)).alias("rows")), "groups")
    large = groups.groupBy("component_id").agg(F.sum("rows").alias("all_rows")).filter("all_rows > 1")
    members = groups.join(large, "component_id").join(keyed.select("key", "doc_id").distinct(), "key")
    first = members.groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "key")).alias("least"))
    members = members.join(first, "component_id")
    members = tables.stored(members.select("key", "rows", (F.col("least.key") == F.col("key")).alias("first")), "members")
    kept = tables.with_ids(keyed, members.filter("not first").select("key"), "key", "left_anti")
    repeated = members.filter("first and rows > 1").select("key")
    if repeated.limit(1).count():
        once = tables.with_ids(keyed, repeated, "key").dropDuplicates(["key"])
        kept = tables.with_ids(kept, repeated, "key", "left_anti").unionByName(once)
    return kept.select(docs.columns)


def hide_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace secrets in the texts; every document stays."""
    return secret_scan.mask_secrets(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix_domains(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Thin out toxic and low-quality documents to their target share of tokens."""
    domains = mixing.labelled_domains(tables.documents(spark, data_dir, "labels"))
    keyed = with_key(docs)
    domains = keyed.select("doc_id", "key").join(domains, "doc_id").select(F.col("key").alias("doc_id"), "domain")
    rated = mixing.mix_documents(keyed.select(F.col("key").alias("doc_id"), "text"), domains, mixing.TARGETS)
    unused = tables.stored(rated.filter("copies = 0").select(F.col("doc_id").alias("key")).distinct(), "unused")
    return tables.with_ids(keyed, unused, "key", "left_anti").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the remaining documents into training sequences."""
    return packing.pack_documents(docs, os.environ["TOKENIZER_DIR"])


STAGES = [
    ("language", keep_known_language),
    ("similar_documents", keep_one_of_similar),
    ("secrets", hide_secrets),
    ("mixture", mix_domains),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the whole ``documents`` table."""
    docs = tables.documents(spark, data_dir)
    for name, stage in STAGES:
        docs = tables.stored(stage(spark, docs, data_dir), f"corpus-{name}")
    return docs
