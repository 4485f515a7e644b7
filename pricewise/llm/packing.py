"""Packs documents into training sequences by vector best fit."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewise.llm.common import landed, ranked
from pricewise.llm.tokens import encoder

#: Pieces of one length that look for their sequences together.
RANKS = 4096

PIECES = "id {id}, piece int, start long, length long, ids_crc32 long"


def pieces_of(docs: DataFrame, vocabulary: str, id_col: str, text_col: str, sequence: int) -> DataFrame:
    """The encoded documents, each ended by id 0, in pieces of at most ``sequence`` ids.

    Only longer documents are cut. All pieces but the first are then full.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = encoder(vocabulary).encode
        for batch in batches:
            rows = []
            for at, text in zip(batch["id"], batch["text"], strict=True):
                ids = encode(text or "") + bytes(4)
                total = len(ids) // 4
                end = (total - 1) % sequence + 1
                start = piece = 0
                while start < total:
                    rows.append((at, piece, start, end - start, zlib.crc32(ids[4 * start : 4 * end])))
                    start, end, piece = end, end + sequence, piece + 1
            yield pd.DataFrame(rows, columns=["id", "piece", "start", "length", "ids_crc32"])

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return texts.mapInPandas(cut, PIECES.format(id=texts.schema["id"].dataType.simpleString()))


def best_fit(counts: dict[int, int], capacity: tuple[int, int, int], weights: tuple[float, float, float]) -> list[tuple[int, int, int, int, int]]:
    """Which pieces go to which sequence, given how many pieces have each length.

    A piece takes its length, one document and the square of its length of
    the capacities. The longest go first, each to the open sequence that has
    room in every respect and is left with the least weighted residual norm.
    Sequences with equal contents are treated as one, so the work depends on
    the number of lengths and not on that of the pieces.

    Returns (length, first, end, sequence, offset): the pieces of that length
    from ``first`` to before ``end`` go to successive sequences.
    """
    scale = np.array(weights) / np.array(capacity, float)
    room = np.empty((1024, 3), np.int64)
    alike = np.empty((1024, 2), np.int64)  # first sequence, number of sequences
    used = opened = 0
    out = []

    def add(left: np.ndarray, first: int, n: int) -> None:
        nonlocal room, alike, used
        if used == len(room):
            room, alike = np.concatenate((room, room)), np.concatenate((alike, alike))
        room[used], alike[used] = left, (first, n)
        used += 1

    for length in sorted(counts, reverse=True):
        need, first, end = np.array((length, 1, length * length)), 0, counts[length]
        while first < end:
            fits = np.flatnonzero((room[:used] >= need).all(axis=1))
            if not len(fits):
                together = max(1, int((np.array(capacity) // need).min()))
                n = -(-(end - first) // together)
                add(np.array(capacity), opened, n)
                opened += n
                continue
            at = fits[np.argmin((((room[fits] - need) * scale) ** 2).sum(axis=1))]
            start, held = alike[at].tolist()
            n = min(held, end - first)
            out.append((length, first, first + n, start, capacity[0] - int(room[at, 0])))
            left = room[at] - need
            if n < held:
                alike[at] = start + n, held - n
                if left[0]:
                    add(left, start, n)
            elif left[0]:
                room[at] = left
            else:
                used -= 1
                room[at], alike[at] = room[used], alike[used]
            first += n
    return out


def pack_documents(
    docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text", sequence: int = 2048,
    most_documents: int | None = None, most_attention: int | None = None, weights: tuple[float, float, float] = (1.0, 0.01, 0.01),
) -> DataFrame:
    """The place of every document, or piece of a long one, in sequences of ``sequence`` token ids.

    ``vocabulary`` is the path of the tokenizer's rank file, which workers
    read. A sequence holds at most ``most_documents`` pieces whose squared
    lengths sum up to ``most_attention`` at most, neither limits.
    ``weights`` rate what is left of ids, documents and attention.

    Null texts count as empty and take one id. Repeated rows are packed each.
    An empty table gives an empty result. Returns a row per piece: the id,
    ``piece``, ``start`` (ids of the document before it), ``length``,
    ``ids_crc32``, ``sequence_id`` and ``offset``.
    """
    pieces = pieces_of(docs, vocabulary, id_col, text_col, sequence)
    key = F.xxhash64("id", "piece", "ids_crc32")
    placed, lengths = ranked(pieces, "length", key, "packing")
    counts = {r["length"]: r["n"] for r in lengths.collect()}
    capacity = (sequence, most_documents or sequence, most_attention or sequence * sequence)
    plan = pd.DataFrame(best_fit(counts, capacity, weights), columns=["length", "first", "end", "from_sequence", "offset"], dtype="int64")
    # The plan grows with the variety of lengths, so Spark decides by its size how to join it. Blocks of ranks make that an equality.
    plan = landed(docs.sparkSession.createDataFrame(plan, "length long, first long, end long, from_sequence long, offset long"), "packing-plan")
    plan = plan.withColumn("block", F.explode(F.sequence(F.expr(f"first div {RANKS}"), F.expr(f"(end - 1) div {RANKS}"))))
    inside = (F.col("rank") >= F.col("first")) & (F.col("rank") < F.col("end"))
    return placed.withColumn("block", F.expr(f"rank div {RANKS}")).join(plan, ["length", "block"]).where(inside).select(
        F.col("id").alias(id_col), "piece", "start", "length", "ids_crc32", (F.col("from_sequence") + F.col("rank") - F.col("first")).alias("sequence_id"), "offset"
    )
