"""Shards by a consistent-hash ring with virtual nodes and bounded loads."""

from __future__ import annotations

import bisect
import hashlib

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricewise.llm.common import cell_of, hash_key, landed, small_table

#: The ring's places; virtual nodes stand on them, and keys fall between them.
PLACES = 1 << 14


def ring_nodes(shards: int, virtual_nodes: int) -> list[tuple[int, int]]:
    """(place, shard) of every virtual node, clockwise."""
    place = lambda s, v: int.from_bytes(hashlib.sha256(f"{s}/{v}".encode()).digest()[:8], "big") % PLACES
    return sorted((place(s, v), s) for s in range(shards) for v in range(virtual_nodes))


def spread(counts: dict[int, int], nodes: list[tuple[int, int]], room: list[int]) -> list[tuple[int, int, int, int, int]]:
    """Which keys of each place go to which shard.

    Every place offers its keys to the next virtual node clockwise. What a
    full shard refuses walks on clockwise to the next shard with room.
    Returns (place, first, end, shard, slot): keys ``first`` to ``end`` of the
    place take the slots of the shard from ``slot`` on.
    """
    pieces, filled, waiting = [], [0] * len(room), []

    def put(place: int, first: int, end: int, shard: int) -> int:
        n = min(end - first, room[shard] - filled[shard])
        if n:
            pieces.append((place, first, first + n, shard, filled[shard]))
            filled[shard] += n
        return first + n

    for place in sorted(counts):
        at = bisect.bisect_left(nodes, (place, -1)) % len(nodes)
        if (first := put(place, 0, counts[place], nodes[at][1])) < counts[place]:
            waiting.append((place, at, first))
    for place, at, first in waiting:
        while first < counts[place]:
            at = (at + 1) % len(nodes)
            first = put(place, first, counts[place], nodes[at][1])
    return pieces


def assign_shards(rows: DataFrame, shards: int, id_col: str = "doc_id", virtual_nodes: int = 64, slack: float = 0.0) -> DataFrame:
    """Adds ``shard`` (from 0) and ``slot`` (gapless from 0 in each shard).

    A row's id is hashed onto the ring. No shard takes more than its share of
    all rows, plus ``slack`` of it: with ``slack`` 0 the shards' row counts
    differ by one at most, and a larger ``slack`` moves fewer rows when a
    shard is added. Rows without an id are placed by a hash of their other
    columns, and columns named ``shard`` or ``slot`` are replaced. An empty table
    gives an empty result.

    The walk around the ring needs only the number of keys at each place, a
    table whose size is fixed; the rows themselves move once, to be ranked
    within their place.
    """
    kept = [c for c in rows.columns if c not in ("shard", "slot")]
    rest = [F.col(f"`{c}`") for c in kept if c != id_col]
    key = hash_key(F.col(id_col), *rest)
    keyed = rows.select(F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"), key.alias("key"), cell_of(key, PLACES).alias("place"))
    keyed = landed(keyed, "hash-ring")
    counts = {r["place"]: r["n"] for r in keyed.groupBy("place").agg(F.count("*").alias("n")).collect()}
    total = sum(counts.values())
    room = [int((total // shards + (s < total % shards)) * (1 + slack)) for s in range(shards)]
    pieces = spread(counts, ring_nodes(shards, virtual_nodes), room)
    pieces = small_table(rows.sparkSession, pieces, "at int, first long, end long, shard int, from_slot long")

    order = Window.partitionBy("place").orderBy("key", "row")
    ranked = keyed.withColumn("rank", F.row_number().over(order) - 1)
    inside = (F.col("place") == F.col("at")) & (F.col("rank") >= F.col("first")) & (F.col("rank") < F.col("end"))
    return ranked.join(F.broadcast(pieces), inside).select("row.*", "shard", (F.col("from_slot") + F.col("rank") - F.col("first")).alias("slot"))
