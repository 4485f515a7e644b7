"""From raw documents to packed training sequences, stage by stage.

Each stage is a function of ``(spark, docs, base_dir)``. It gets the documents
that its predecessor kept and returns a DataFrame, which is written and read
again for the next one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewise.llm.common import free_name, landed, numbered, without_rows
from pricewise.llm.exact_copies import exact_copies
from pricewise.llm.packing import pack_documents
from pricewise.llm.simhash import near_duplicates
from pricewise.llm.source_mix import mix_sources, with_copies
from pricewise.llm.toxic_passages import fit_toxicity, toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The documents that are likelier clean than toxic, by a model of the labelled ones."""
    model = fit_toxicity(docs, spark.read.parquet(f"{base_dir}/labels.parquet"))
    score = free_name(docs, "toxicity")
    return docs.withColumn(score, toxicity(model, F.col("text"))["score"]).where(F.col(score) < 0.5).drop(score)


def _row_key(docs: DataFrame, number: str) -> DataFrame:
    """Texts under a key that orders rows by id and tells those with one id apart."""
    return docs.select(F.struct("doc_id", F.col(number).alias("row_no")).alias("key"), "text")


def drop_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each group whose texts differ in white space at most."""
    docs, number = numbered(docs, "drop-copies")
    copies = exact_copies(_row_key(docs, number), id_col="key")
    return without_rows(docs, copies.where("not kept").select(F.col("key.row_no").alias(number)), number)


def drop_near_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest id."""
    docs, number = numbered(docs, "drop-near-copies")
    groups = near_duplicates(_row_key(docs, number), id_col="key")
    return without_rows(docs, groups.where("key <> component_id").select(F.col("key.row_no").alias(number)), number)


def mix(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Every document as often as its source's weight in the mix asks for."""
    return with_copies(docs, mix_sources(docs)[1])


def pack(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The place of every document in sequences of 2048 token ids."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact copies", drop_copies),
    ("near copies", drop_near_copies),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over the table of documents."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = landed(stage(spark, docs, base_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
