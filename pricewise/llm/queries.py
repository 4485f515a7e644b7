"""Jobs of ``(spark, base_dir)`` that run each corpus operator over its whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewise.llm.common import id_fold
from pricewise.llm.exact_copies import exact_copies
from pricewise.llm.hash_ring import assign_shards
from pricewise.llm.language_id import fit_languages, language
from pricewise.llm.lattice import near_vectors
from pricewise.llm.license_scan import scan_licenses
from pricewise.llm.packing import pack_documents
from pricewise.llm.repeated_text import remove_repeats
from pricewise.llm.simhash import near_duplicates
from pricewise.llm.source_mix import mix_sources
from pricewise.llm.toxic_passages import fit_toxicity, toxicity
from pricewise.llm.vector_search import nearest


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """How likely each document is toxic, learned from the labels outside the held-out fold."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{base_dir}/labels.parquet").where(id_fold() != 0)
    scored = docs.select("doc_id", (id_fold() == 0).alias("held_out"), toxicity(fit_toxicity(docs, labels), F.col("text")).alias("t"))
    return scored.select("doc_id", "held_out", "t.score", (F.col("t.score") >= 0.5).cast("int").alias("predicted"), "t.passages")


def document_shards(spark: SparkSession, base_dir: str, shards: int = 8) -> DataFrame:
    """The shard of each document, and its place there; row counts differ by one at most."""
    text = F.encode("text", "UTF-8")
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce(text, F.lit(b""))).alias("text_crc32"),
    )
    placed = assign_shards(docs, shards)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", F.col("slot").cast("long"), F.lit(None).cast("int").alias("grown_shard"))


def document_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """The exact copies of each document, and which of them stays."""
    return exact_copies(spark.read.parquet(f"{base_dir}/documents.parquet"), hash_all=True)


def document_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """What a mix of all sources by weight takes of each document."""
    taken, _ = mix_sources(spark.read.parquet(f"{base_dir}/documents.parquet"))
    return taken.select("doc_id", "size", "source_size", "target", "taken", "source")


def packed_documents(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The place of every document in sequences of 2048 token ids."""
    vocabulary = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return pack_documents(spark.read.parquet(f"{base_dir}/documents.parquet"), vocabulary)


def document_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """The near duplicates of each document: shingles of four words, four bits apart at most."""
    return near_duplicates(spark.read.parquet(f"{base_dir}/documents.parquet"))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of each document, learned outside the held-out fold."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text", "lang")
    profiles = fit_languages(docs.where(id_fold() != 0))
    told = docs.select("doc_id", (id_fold() == 0).alias("held_out"), language(profiles, F.col("text")).alias("l"))
    return told.select("doc_id", "held_out", F.col("l.lang").alias("lang_pred"), "l.score")


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one, by inner product."""
    return nearest(spark.read.parquet(f"{base_dir}/embeddings.parquet"), F.col("vec_id") % 100 == 0)


def document_licenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """The licence statements in each document."""
    return scan_licenses(spark.read.parquet(f"{base_dir}/documents.parquet"))


def document_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of each document without the 400-byte strings that occur again."""
    left = remove_repeats(spark.read.parquet(f"{base_dir}/documents.parquet"))
    return left.select("doc_id", "n_bytes", "n_removed", F.size("spans").cast("long").alias("n_spans"), "kept_sha256")


def linked_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The near duplicates of each vector among those with its label."""
    return near_vectors(spark.read.parquet(f"{base_dir}/embeddings.parquet"))
