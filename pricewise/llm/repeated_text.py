"""Removes long byte strings that occur more than once in a corpus."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricewise.llm.common import BROADCAST_ROWS, landed, numbered
from pricewise.llm.suffixes import Suffixes

#: Multiplier and byte values of the string hashes.
STEP = 0x9E3779B97F4A7C15 | 1
BYTES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)

#: Strings of a long run that stay in one row, and that a task holds at once.
PART, HELD = 20_000, 1_000_000


@lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The powers of ``STEP`` and of its inverse modulo 2**64."""
    out = []
    for step in (STEP, pow(STEP, -1, 1 << 64)):
        powers = np.full(n, step, np.uint64)
        powers[0] = 1
        out.append(np.cumprod(powers))
    return tuple(out)


class StringHashes:
    """Hashes of all strings inside one text, each by a subtraction of sums."""

    def __init__(self, text: bytes):
        n = len(text) + 1
        up, self.down = (p[:n] for p in _powers(1 << n.bit_length()))
        self.sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(BYTES[np.frombuffer(text, np.uint8)] * up[:-1])))

    def between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return (self.sums[ends] - self.sums[starts]) * self.down[starts]

    def all(self, length: int) -> np.ndarray:
        mixed = (self.sums[length:] - self.sums[:-length]) * self.down[: len(self.sums) - length]
        mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        return mixed ^ (mixed >> np.uint64(32))


def sliding(values: np.ndarray, width: int, best: np.ufunc, worst: int) -> np.ndarray:
    """The least or greatest of every ``width`` values in a row, in linear time."""
    blocks = np.full(-(-len(values) // width) * width, worst, np.uint64)
    blocks[: len(values)] = values
    blocks = blocks.reshape(-1, width)
    ahead = best.accumulate(blocks, axis=1).ravel()
    back = best.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return best(back[: len(values) - width + 1], ahead[width - 1 : len(values)])


def runs(text: bytes, length: int) -> tuple[np.ndarray, ...]:
    """The text's strings of ``length`` bytes, in runs that share an anchor.

    A string's anchor is the least hash of the half-long strings in it, so equal
    strings have equal anchors wherever they are. Returns for each run its
    ``anchor``, a hash of all its ``content``, its ``first`` string, their
    number ``n``, and whether the anchor stands in the text ``again``.
    """
    half, n = length // 2, len(text) - length + 1
    hashes = StringHashes(text)
    parts = hashes.all(half)
    least = sliding(parts, length - half + 1, np.minimum, (1 << 64) - 1)
    first = np.flatnonzero(np.concatenate(([True], least[1:] != least[:-1])))
    count = np.diff(np.append(first, n))
    anchors = least[first]
    width = length - half + 1
    around = np.concatenate((np.zeros(width - 1, np.uint64), least, np.zeros(width - 1, np.uint64)))
    places = parts[sliding(around, width, np.maximum, 0) == parts]
    values, times = np.unique(places, return_counts=True)
    again = np.isin(anchors, values[times > 1])
    return anchors, hashes.between(first, first + count + length - 1), first, count, again


def repeat_groups(pieces: list[bytes], length: int) -> Iterator[tuple[int, list[tuple[int, int]], int]]:
    """The maximal repeats of ``length`` bytes or more in ``pieces``: how long each is, and all (piece, start) where it stands.

    Suffixes are put in order with the number of bytes that neighbours have in
    common. A scan with a stack finds the intervals of suffixes that start
    alike; the shortest come after the longer ones in them. Such an interval is
    a repeat that can't be longer to the right. It can't be longer to the left
    either if two of its suffixes follow on different bytes. The third value
    is how many of the places, the first ones, aren't in a longer repeat that
    starts there.
    """
    ends = np.cumsum([len(p) + 1 for p in pieces])
    symbols = np.frombuffer(b"".join(p + b"\0" for p in pieces), np.uint8).astype(np.int64)
    symbols[ends - 1] = 256 + np.arange(len(pieces))
    found = Suffixes(symbols)
    if found.common.max() < length:
        return
    # The end of the piece before, a symbol that no other piece has, stands left of a piece's first byte.
    left = symbols[found.order - 1]
    changes = np.cumsum(np.append(0, left[1:] != left[:-1]))
    piece = np.searchsorted(ends, found.order, side="right")
    start = found.order - np.append(0, ends[:-1])[piece]
    longer = np.zeros(len(symbols), bool)
    open_: list[tuple[int, int]] = []
    places = np.flatnonzero(found.common >= length)
    # Only places with enough in common, and the one after each row of them, can open or close an interval.
    for at in np.union1d(places, places + 1).tolist():
        common = int(found.common[at]) if at < len(symbols) else 0
        first = at - 1
        while open_ and open_[-1][0] > common:
            size, first = open_.pop()
            if changes[at - 1] > changes[first]:
                known = longer[first:at]
                order = first + np.argsort(known, kind="stable")
                yield size, list(zip(piece[order].tolist(), start[order].tolist(), strict=True)), int(len(known) - known.sum())
                longer[first:at] = True
        if common >= length and (not open_ or open_[-1][0] < common):
            open_.append((common, first))


def merged(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The union of spans, as spans that don't touch."""
    order = np.argsort(starts, kind="stable")
    starts, ends = starts[order], np.maximum.accumulate(ends[order])
    new = np.concatenate(([True], starts[1:] > ends[:-1]))
    return starts[new], ends[np.append(new[1:], True)]


def _with_texts(docs: DataFrame, listed: DataFrame, number: str) -> DataFrame:
    """``listed``, a row per document, with the texts; only these texts are shuffled if a count shows them to be few."""
    ids = listed.select(number)
    if ids.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS:
        docs = docs.join(F.broadcast(ids), number, "left_semi")
    return docs.join(listed, number)


def repeated_spans(docs: DataFrame, number: str, length: int, crowd: int) -> DataFrame:
    """For each numbered ``text`` that has repeated strings, the ``first`` and the number ``n`` of those in a row."""

    def find_runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [runs(text, length) for text in batch["text"]]
            anchor, content, first, n, again = map(np.concatenate, zip(*found, strict=True))
            rows = np.repeat(batch["row_no"].to_numpy(), [len(f[0]) for f in found])
            yield pd.DataFrame({"row_no": rows, "anchor": anchor.view(np.int64), "content": content.view(np.int64), "first": first, "n": n, "again": again})

    texts = docs.select(F.col(number).alias("row_no"), F.encode("text", "UTF-8").alias("text"))
    long = texts.where(F.length("text") >= length)
    found = landed(long.mapInPandas(find_runs, "row_no long, anchor long, content long, first int, n int, again boolean"), "repeated-runs")

    key = ["anchor", "content", "n"]
    contents = found.groupBy(key).agg(F.count("*").alias("times"), F.min(F.struct("row_no", "first")).alias("one"), F.max("again").alias("again"))
    contents = landed(contents, "repeated-contents")
    shared = contents.groupBy("anchor").agg(F.count("*").alias("contents"), F.sum("n").alias("strings"), F.max("again").alias("any")).where("contents > 1 or any")
    shared = shared.select("anchor", (F.col("strings") > crowd).alias("crowded"))
    # Runs of equal content repeat as a whole. Others with the same anchor may share some strings: one of each content is compared.
    compared = contents.join(shared, "anchor").select("one.row_no", F.struct(*key, "crowded", "one.first").alias("run"))
    compared = landed(compared.groupBy("row_no").agg(F.collect_list("run").alias("runs")), "repeated-compared")

    def take_runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [*key, "piece", "part", "strings"]
        for batch in batches:
            rows, held = [], 0
            for text, listed in zip(batch["text"], batch["runs"], strict=True):
                hashes = StringHashes(text).all(length).view(np.int64) if any(r["crowded"] for r in listed) else None
                for r in listed:
                    first, end = r["first"], r["first"] + r["n"]
                    run = r["anchor"], r["content"], r["n"]
                    if not r["crowded"]:
                        rows.append((*run, text[first : end + length - 1], 0, None))
                        continue
                    for at in range(first, end, PART):
                        rows.append((*run, None, at - first, hashes[at : min(at + PART, end)]))
                        held += PART
                        if held >= HELD:
                            yield pd.DataFrame(rows, columns=names)
                            rows, held = [], 0
            yield pd.DataFrame(rows, columns=names)

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        rows = []
        for anchor, pieces in group.groupby("anchor"):
            spans = [(k, at, at + size - length + 1) for size, places, new in repeat_groups(pieces["piece"].tolist(), length) for k, at in places[:new]]
            piece, starts, ends = np.array(spans, np.int64).reshape(-1, 3).T
            for k in np.unique(piece).tolist():
                one = pieces.iloc[k]
                for first, end in zip(*merged(starts[piece == k], ends[piece == k]), strict=True):
                    rows.append((anchor, one["content"], one["n"], first, end - first))
        return pd.DataFrame(rows, columns=[*key, "at", "many"])

    taken = _with_texts(long, compared, "row_no").select("text", "runs")
    taken = landed(taken.mapInPandas(take_runs, "anchor long, content long, n int, piece binary, part int, strings array<long>"), "repeated-taken")
    few = taken.where("piece is not null")
    cells = few.count() // 2_000 + 1
    few = few.select(*key, "piece", F.pmod(F.xxhash64("anchor"), F.lit(cells)).alias("cell"))
    few = few.groupBy("cell").applyInPandas(compare, "anchor long, content long, n int, at int, many int")
    # Crowded anchors are compared string by string, which spreads them, and each long run, over all tasks.
    each = taken.where("strings is not null").select(*key, "part", F.posexplode("strings").alias("at", "string"))
    # Equal strings have equal anchors, so both hashes together tell strings apart.
    twice = each.groupBy("anchor", "string").agg(F.count("*").alias("times")).where("times > 1").drop("times")
    row = F.col("at") - F.row_number().over(Window.partitionBy(*key, "part").orderBy("at"))
    many = each.join(twice, ["anchor", "string"]).withColumn("row", row).groupBy(*key, "part", "row").agg(F.min("at").alias("at"), F.count("*").cast("int").alias("many"))
    partly = few.unionByName(many.select(*key, (F.col("part") + F.col("at")).alias("at"), "many"))

    whole = contents.where("times > 1").select(*key, F.lit(0).alias("at"), F.col("n").alias("many"))
    hits = whole.unionByName(partly.join(whole.select(key), key, "left_anti"))
    hit = F.struct((F.col("first") + F.col("at")).alias("first"), F.col("many").alias("n"))
    return found.join(hits, key).groupBy("row_no").agg(F.collect_list(hit).alias("hits"))


def remove_repeats(docs: DataFrame, length: int = 400, id_col: str = "doc_id", text_col: str = "text", crowd: int = 50_000) -> DataFrame:
    """What is left of each text without the strings of ``length`` bytes that also start elsewhere.

    Texts are taken as UTF-8. Every byte that such a string covers goes,
    whether the other one is in the same text or not; overlaps count. Strings
    never run from one text into the next. Null texts count as empty, and
    repeated rows are copies of each other. An empty table gives an empty
    result. Where more than ``crowd`` strings share an anchor, they are
    compared by hash instead of by suffix order; the result is the same.

    Returns a row per document: the id, ``n_bytes``, the removed ``spans``
    (``start``, ``end``), ``n_removed`` and ``kept_sha256`` of the rest.
    """
    rows, number = numbered(docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text")), "repeated-texts")
    hits = landed(repeated_spans(rows, number, length, crowd), "repeated-spans").withColumnRenamed("row_no", number)
    schema = f"{number} long, spans array<struct<start:int,end:int>>, n_removed long, kept_sha256 string"

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for at, text, listed in zip(batch[number], batch["text"], batch["hits"], strict=True):
                text = text.encode()
                starts, n = np.array([(h["first"], h["n"]) for h in listed], np.int64).T
                starts, ends = merged(starts, starts + n + length - 1)
                kept = b"".join(text[a:b] for a, b in zip([0, *ends.tolist()], [*starts.tolist(), len(text)], strict=True))
                out.append((at, [{"start": a, "end": b} for a, b in zip(starts.tolist(), ends.tolist(), strict=True)], len(text) - len(kept), hashlib.sha256(kept).hexdigest()))
            yield pd.DataFrame(out, columns=[f.split()[0] for f in schema.split(", ")])

    changed = _with_texts(rows.drop("id"), hits, number).mapInPandas(cut, schema)
    plain = rows.select("id", number, F.octet_length("text").cast("long").alias("n_bytes"), F.sha2("text", 256).alias("whole"))
    none = F.array().cast("array<struct<start:int,end:int>>")
    return plain.join(changed, number, "left").select(
        F.col("id").alias(id_col), "n_bytes", F.coalesce("spans", none).alias("spans"), F.coalesce("n_removed", F.lit(0)).cast("long").alias("n_removed"),
        F.coalesce("kept_sha256", "whole").alias("kept_sha256"),
    )
