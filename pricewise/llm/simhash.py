"""Near duplicates by SimHash fingerprints and a generalised pigeonhole search."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewise.llm.common import BROADCAST_ROWS, landed, share_by_id
from pricewise.llm.components import components

BITS = 64

#: Fingerprints that the layout of the search is estimated from; the search covers all.
SAMPLE = 2_000

#: Fingerprints of one block; larger buckets are searched block against block.
BLOCK = 4096


def fingerprint(text: str | None, words: int) -> int:
    """The bits that over half of all shingles' hashes have, repeats included.

    A-Z are lower-cased; words stand between ASCII white space. A text with
    fewer words is one shingle, and one without words has the fingerprint 0.
    """
    found = text.encode().lower().split() if text else []
    if not found:
        return 0
    joined = b" ".join(found)
    ends = np.cumsum([len(w) + 1 for w in found]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    ends = ends.tolist()[min(words, len(found)) - 1 :]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], 42) for a, b in zip(starts, ends, strict=False)], ">u8")
    ones = np.zeros(BITS, np.int64)
    for part in range(0, len(hashes), 10_000):
        ones += np.unpackbits(hashes[part : part + 10_000].view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, id_col: str, text_col: str, words: int) -> DataFrame:
    """``id`` and ``fp`` of each document."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, words) for t in texts], dtype="int64")

    return docs.select(F.col(id_col).alias("id"), of(F.col(text_col)).alias("fp"))


def correlated_parts(sample: np.ndarray, parts: int) -> list[list[int]]:
    """All bits in ``parts`` groups of near equal size; bits that vary together share a group."""
    bits = (sample[:, None] >> np.arange(BITS, dtype=np.uint64)) & np.uint64(1)
    spread = bits.std(axis=0)
    alike = np.abs(np.cov(bits.T.astype(float), ddof=0) / np.maximum(np.outer(spread, spread), 1e-9))
    left, groups = set(range(BITS)), []
    for k in range(parts):
        group = [max(left, key=lambda b: (alike[b, list(left)].sum(), -b))]
        left.remove(group[0])
        while len(group) < BITS // parts + (k < BITS % parts):
            group.append(max(left, key=lambda b: (alike[b, group].sum(), -b)))
            left.remove(group[-1])
        groups.append(sorted(group))
    return groups


def search_layout(sample: np.ndarray, n: int, distance: int) -> list[tuple[int, int]]:
    """(mask, threshold) of each part to search, for ``n`` fingerprints.

    Two fingerprints within ``distance`` differ in some part by no more than
    its threshold if the thresholds, -1 for a part left out, sum up to
    ``distance`` less the number of parts, plus 1. For each number of parts,
    dynamic programming deals that sum out so that the least candidates and
    probes are expected; the cheapest layout is taken. Thresholds are 1 at most.
    """
    best = (math.inf, [])
    pairs = max(1, len(sample) * (len(sample) - 1))
    for parts in range(distance // 2 + 1, distance + 2):
        masks = [sum(1 << b for b in group) for group in correlated_parts(sample, parts)]
        costs = []
        for mask in masks:
            width, apart = mask.bit_count(), np.zeros(2)
            part = sample & np.uint64(mask)
            for row in part:
                near = np.bitwise_count(part ^ row)
                apart += (near == 0).sum() - 1, (near <= 1).sum() - 1
            chance = np.maximum(apart / pairs, np.array((1, 1 + width)) / 2.0**width)
            costs.append({-1: 0.0, 0: n * (n * chance[0] / 2 + 100), 1: n * (n * chance[1] + 100 * (1 + width / 2))})
        found = {0: (0.0, [])}
        for mask, cost in zip(masks, costs, strict=True):
            step: dict[int, tuple[float, list]] = {}
            for total, (spent, chosen) in found.items():
                for t, c in cost.items():
                    if spent + c < step.get(total + t, (math.inf,))[0]:
                        step[total + t] = spent + c, [*chosen, (mask, t)]
            found = step
        best = min(best, found.get(distance - parts + 1, best), key=lambda x: x[0])
    return [(mask, t) for mask, t in best[1] if t >= 0]


def linked(fps: np.ndarray, keys: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all fingerprints of one key that are within ``distance``, directly or not.

    A fingerprint that is reached looks only for those not reached yet, so a
    dense group costs little more than its size and gives fewer links than rows.
    """
    order = np.argsort(keys, kind="stable")
    fps, keys = fps[order], keys[order]
    bounds = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1], [True])))
    sizes = np.diff(bounds)
    a, b = [], []
    small = np.repeat(sizes <= 64, sizes)
    for step in range(1, min(64, int(sizes.max(initial=0)))):
        near = small[step:] & (keys[step:] == keys[:-step]) & (np.bitwise_count(fps[step:] ^ fps[:-step]) <= distance)
        at = np.flatnonzero(near)
        a.append(fps[at])
        b.append(fps[at + step])
    for first, size in zip(bounds[:-1][sizes > 64], sizes[sizes > 64], strict=True):
        left = np.unique(fps[first : first + size])
        while len(left):
            reached, left = [left[0]], left[1:]
            while reached and len(left):
                one = reached.pop()
                near = np.bitwise_count(left ^ one) <= distance
                if near.any():
                    new = left[near]
                    a.append(np.full(len(new), one))
                    b.append(new)
                    reached.extend(new)
                    left = left[~near]
    none = np.empty(0, np.uint64)
    return np.concatenate([none, *a]), np.concatenate([none, *b])


def near_links(fps: DataFrame, distance: int) -> DataFrame:
    """Links (``a``, ``b``) that connect all distinct ``fp`` within ``distance`` bits.

    Every fingerprint is indexed under its value in each part; under parts
    with threshold 1 also under the values with one of its 1s cleared, so two
    that differ in one bit there share a key. Keys with more than a block of
    fingerprints are split: each two of their blocks meet in one group.
    """
    n = fps.count()
    if n < 2:
        return fps.sparkSession.createDataFrame([], "a long, b long")
    share = min(1.0, 1.5 * SAMPLE / max(n, 1))
    sample = fps.where(share_by_id(F.col("fp"), share)).limit(SAMPLE).toPandas()["fp"]
    layout = search_layout(sample.to_numpy(np.int64).view(np.uint64), n, distance)

    signed = lambda x: x - (1 << 64) if x >> 63 else x
    keys = []
    for part, (mask, threshold) in enumerate(layout):
        own = F.col("fp").bitwiseAND(F.lit(signed(mask)))
        keys.append(F.array(F.struct(F.lit(part).alias("part"), own.alias("key"))))
        if threshold:
            ones = [signed(1 << b) for b in range(BITS) if mask >> b & 1]
            cleared = [F.when(own.bitwiseAND(F.lit(o)) != 0, F.struct(F.lit(part).alias("part"), own.bitwiseXOR(F.lit(o)).alias("key"))) for o in ones]
            keys.append(F.array_compact(F.array(*cleared)))
    probes = fps.select("fp", F.inline(F.concat(*keys)))

    crowded = landed(probes.groupBy("part", "key").count().where(F.col("count") > BLOCK), "simhash-crowded")
    crowded = crowded.select("part", "key", F.ceil(F.col("count") / (BLOCK // 2)).cast("int").alias("blocks"))
    if crowded.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS:
        crowded = F.broadcast(crowded)
    probes = probes.join(crowded, ["part", "key"], "left")
    block = F.pmod(F.xxhash64("fp", F.lit("block")), F.col("blocks")).cast("int")
    meets = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: F.least(block, other) * 1_000_000 + F.greatest(block, other))
    groups = F.when(F.col("blocks").isNotNull(), meets).otherwise(F.array(F.lit(-1)))
    probes = probes.withColumn("met", F.explode(groups)).select("fp", F.xxhash64("part", "key", "met").alias("key"))

    cells = max(1, n * len(layout) // BLOCK)
    probes = probes.withColumn("cell", F.pmod(F.xxhash64("key"), F.lit(cells)))

    def search(group: pd.DataFrame) -> pd.DataFrame:
        a, b = linked(group["fp"].to_numpy(np.int64).view(np.uint64), group["key"].to_numpy(np.int64), distance)
        return pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)})

    return probes.groupBy("cell").applyInPandas(search, "a long, b long")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 4, distance: int = 4) -> DataFrame:
    """The near duplicates of each document by SimHash.

    Documents are linked if the fingerprints of their ``words``-word shingles
    differ in at most ``distance`` bits. Returns a row per document: the id,
    ``fingerprint`` (16 hexadecimal digits) and ``component_id``, the smallest
    id that links lead to. Null and empty texts have the fingerprint 0 and are
    linked like any other. An empty table gives an empty result.
    """
    rows = landed(fingerprints(docs, id_col, text_col, words), "simhash-fingerprints")
    distinct = landed(rows.groupBy("fp").agg(F.min("id").alias("first")), "simhash-distinct")
    found = components(near_links(distinct.select("fp"), distance)).withColumnRenamed("node", "fp")
    roots = distinct.join(found, "fp", "left").select("fp", "first", F.coalesce("root", "fp").alias("root"))
    least = roots.groupBy("root").agg(F.min("first").alias("component_id"))
    named = roots.join(least, "root").select("fp", "component_id")
    hexadecimal = F.lower(F.lpad(F.hex("fp"), 16, "0"))
    return rows.join(named, "fp").select(F.col("id").alias(id_col), hexadecimal.alias("fingerprint"), "component_id")
