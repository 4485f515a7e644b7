"""Exact duplicates by progressive refinement."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewise.llm.common import BROADCAST_ROWS, SPACES, landed

#: Characters of the normalised text that the second refinement hashes.
HEAD_CHARS = 256


def normalised(text: Column) -> Column:
    """``text`` without white space; empty for null."""
    return reduce(lambda t, c: F.replace(t, F.lit(c), F.lit("")), SPACES, F.coalesce(text, F.lit("")))


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", hash_all: bool = False) -> DataFrame:
    """The groups of documents whose texts differ in white space at most.

    Three refinements tell texts apart: by length, by a hash of the first
    characters, and by SHA-256 of the whole. Only documents that still share
    the first two with another one are hashed in full; ``hash_all`` hashes
    the others as well, for callers that store the digest.

    Of a group, the document with the most code points in its original text
    stays, then the one with the smallest id (null comes last); of fully
    equal rows, one stays. A null text counts as empty. An empty table gives
    an empty result.

    Returns a row per document: the id, ``keep_id``, ``group_size``, ``kept``
    and ``text_sha256`` (null if it was not needed).
    """
    measured = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), normalised(F.col(text_col)).alias("plain"))
    measured = measured.withColumns({"length": F.octet_length("plain"), "head": F.xxhash64(F.left("plain", F.lit(HEAD_CHARS)))})

    heads = measured.groupBy("length", "head").agg(F.count("*").alias("n"))
    heads = landed(heads, "exact-copies-heads")
    same_length = heads.groupBy("length").agg(F.sum("n").alias("of_length")).where("of_length > 1")
    open_heads = heads.where("n > 1").join(same_length, "length", "left_semi").select("length", "head", F.lit(True).alias("open"))

    # Beyond the bound the texts are shuffled to find out which of them are open.
    few = open_heads.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS
    measured = measured.join(F.broadcast(open_heads) if few else open_heads, ["length", "head"], "left")
    digest = F.sha2("plain", 256)
    rows = measured.select(
        "id",
        F.monotonically_increasing_id().alias("row_no"),
        F.char_length(F.coalesce("text", F.lit(""))).alias("chars"),
        F.coalesce("open", F.lit(False)).alias("open"),
        (digest if hash_all else F.when(F.col("open"), digest)).alias("text_sha256"),
    )
    rows = landed(rows, "exact-copies-rows")

    best = F.min(F.struct((-F.col("chars")).alias("c"), F.col("id").isNull().alias("no_id"), "id", "row_no"))
    groups = rows.where("open").groupBy("text_sha256").agg(best.alias("best"), F.count("*").alias("n")).where("n > 1")
    # Landed, so that the join can split a group that holds much of the corpus.
    groups = landed(groups, "exact-copies-groups")
    return rows.join(groups, "text_sha256", "left").select(
        F.col("id").alias(id_col),
        F.when(F.col("n").isNull(), F.col("id")).otherwise(F.col("best.id")).alias("keep_id"),
        F.coalesce("n", F.lit(1)).cast("long").alias("group_size"),
        (F.col("n").isNull() | (F.col("best.row_no") == F.col("row_no"))).alias("kept"),
        "text_sha256",
    )
