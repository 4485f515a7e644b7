"""Finds stretches of words that repeat with a period, such as stuck generators leave behind."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewise.llm.suffixes import Suffixes, intervals

#: Words, and pairs of suffixes, that a task works on at once; a longer text is taken alone.
WORDS, PAIRS = 50_000, 4_000_000


def ending_squares(text: Suffixes, first: int, end: int) -> tuple[np.ndarray, np.ndarray]:
    """(start, period) of all squares in ``first`` to ``end`` that the next word doesn't carry on.

    The two halves of such a square start suffixes with exactly one half in
    common. So for each interval of the suffix array, the suffixes of the
    smaller part are moved by its common length, forwards and backwards, and
    count if that leads into the other part. This looks at n log n pairs.
    """
    common = text.common[first:end]
    begin, stop = (np.array(x, np.int64) for x in intervals(common.tolist()))
    at = np.flatnonzero(common[1:]) + 1
    begin, stop, length = begin[at], stop[at], common[at]
    left = at - begin <= stop - at
    small, size = np.where(left, begin, at), np.where(left, at - begin, stop - at)
    other, other_end = np.where(left, at, begin), np.where(left, stop, at)
    starts, periods = [], []
    groups = np.cumsum(size) // PAIRS
    for group in np.unique(groups):
        of = np.flatnonzero(groups == group)
        n = size[of]
        node = np.repeat(of, n)
        suffix = text.order[first + np.repeat(small[of] - (np.cumsum(n) - n), n) + np.arange(n.sum())]
        for step in (1, -1):
            moved = suffix + step * length[node]
            inside = (moved >= first) & (moved < end)
            place = text.place[np.where(inside, moved, first)] - first
            hit = inside & (place >= other[node]) & (place < other_end[node])
            starts.append(np.minimum(suffix, moved)[hit])
            periods.append(length[node][hit])
    return np.concatenate([np.empty(0, np.int64), *starts]), np.concatenate([np.empty(0, np.int64), *periods])


def periodic_runs(texts: list[list[bytes]], repeats: int, least: int) -> list[list[tuple[int, int, int]]]:
    """The runs (start, length, period) of each list of words, by start and period.

    A run is as long as its smallest period lasts: ``repeats`` periods and
    ``least`` words at least. Each word is told apart from the same word in
    other texts, so texts share one suffix array without touching each other.
    """
    known: dict[bytes, int] = {}
    ends = np.cumsum([len(words) + 1 for words in texts])
    numbers = np.zeros(int(ends[-1]), np.int64)
    for words, end in zip(texts, ends.tolist(), strict=True):
        numbers[end - 1 - len(words) : end - 1] = [known.setdefault(w, len(known) + 1) for w in words]
    text_no = np.repeat(np.arange(len(texts)), np.diff(ends, prepend=0))
    all_words = Suffixes(text_no * (len(known) + 1) + numbers)

    # A run's words are the same as those one period on; texts that repeat fewer words have none.
    shortest = min(max(least - q, (repeats - 1) * q) for q in range(1, least + 1))
    firsts = np.append(0, ends[:-1])
    longest = np.maximum.reduceat(all_words.common, firsts)
    out: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    for k in np.flatnonzero(longest >= shortest).tolist():
        first, end = int(firsts[k]), int(ends[k])
        start, period = ending_squares(all_words, first, end)
        # A square turned left, word by word, as far as its period lasts, gives the run that it ends.
        back = np.minimum(all_words.behind(start, start + period), start - first)
        length = back + 2 * period
        long = length >= np.maximum(least, repeats * period)
        found: dict[tuple[int, int], int] = {}
        for s, n, q in zip((start - back - first)[long].tolist(), length[long].tolist(), period[long].tolist(), strict=True):
            found[s, n] = min(q, found.get((s, n), q))
        out[k] = sorted(((s, n, q) for (s, n), q in found.items()), key=lambda run: (run[0], run[2]))
    return out


def without_runs(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words, joined by spaces, with each run cut down to its first period."""
    if not runs:
        return b" ".join(words)
    change = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        change[start + period] += 1
        change[start + length] -= 1
    return b" ".join([words[k] for k in np.flatnonzero(np.cumsum(change[:-1]) == 0)])


def find_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", repeats: int = 4, least: int = 6) -> DataFrame:
    """The periodic runs of each text, and the text without their repeats.

    Words stand between ASCII white space. A run is a stretch of words in which
    each equals the one a smallest period later; it lasts for ``repeats``
    periods and ``least`` words or longer, and no neighbouring word carries it
    on. Returns a row per document, in its partition: the id, ``runs``
    (``start``, ``length``, ``period``; by start, then period) and
    ``collapsed``, the words that are left when each run keeps its first period
    only. Null, empty and white texts have no runs and collapse to the empty
    text. An empty table gives an empty result.
    """
    schema = docs.select(F.col(id_col).alias("id")).schema["id"].dataType.simpleString()

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            first = held = 0
            words: list[list[bytes]] = []
            for at, text in enumerate(batch["text"], 1):
                words.append(text.encode().split() if text else [])
                held += len(words[-1])
                if held < WORDS and at < len(batch):
                    continue
                runs = periodic_runs(words, repeats, least)
                kept = [without_runs(w, r).decode() for w, r in zip(words, runs, strict=True)]
                listed = [[{"start": s, "length": n, "period": q} for s, n, q in r] for r in runs]
                yield pd.DataFrame({"id": batch["id"][first:at].to_numpy(), "runs": listed, "collapsed": kept})
                words, held, first = [], 0, at

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    found = rows.mapInPandas(find, f"id {schema}, runs array<struct<start:long,length:long,period:long>>, collapsed string")
    return found.withColumnRenamed("id", id_col)
