"""Toxic passages by maximum-scoring segments of token log-odds."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewise.llm.common import landed, share_by_id

TOKEN = re.compile(r"\w+")

#: Lengths of the word beginnings that are tokens too, so that unseen inflections count.
BEGINNINGS = (4, 5, 6, 7)


@dataclass(frozen=True)
class Chance:
    """Clean text has ``density`` segments a word, whose scores decay exponentially by ``decay``."""

    density: float = 1.0
    decay: float = 1.0


@dataclass(frozen=True)
class ToxicModel:
    """Log-odds of tokens, the cost of any word, and how high clean text scores by chance.

    ``passages`` holds for segments by themselves, ``texts`` for what they add
    to a text. A text whose segments are as unlikely as ``cut`` is as likely
    toxic as clean.
    """

    weights: dict[str, float]
    drift: float
    passages: Chance = Chance()
    texts: Chance = Chance()
    cut: float = 0.01


def tokens_of(word: str) -> list[str]:
    """The word and its beginnings, the most specific first."""
    return [word, *(f"{word[:n]}*" for n in reversed(BEGINNINGS) if len(word) >= n)]


class WordScores(dict):
    """The score of each word, worked out when it is first asked for."""

    def __init__(self, model: ToxicModel, most: int = 500_000):
        super().__init__()
        self.model, self.most = model, most

    def __missing__(self, word: str) -> float:
        score = max((self.model.weights.get(t, 0.0) for t in tokens_of(word)), key=abs) - self.model.drift
        if len(self) < self.most:
            self[word] = score
        return score


def log_odds(bad: int, good: int, all_bad: int, all_good: int, prior: float, least: float) -> float:
    """The log-odds of a token between toxic and clean texts, drawn towards zero by two deviations.

    ``bad`` and ``good`` texts have the token. The Dirichlet prior is worth
    ``prior`` texts, shared between the classes by their sizes. Log-odds
    below ``least`` are 0, since long texts have more of all words.
    """
    a, b = prior * all_bad / (all_bad + all_good), prior * all_good / (all_bad + all_good)
    weight = math.log((bad + a) / a) - math.log((good + b) / b)
    if abs(weight) < least:
        return 0.0
    return math.copysign(max(0.0, abs(weight) - 2 * math.sqrt(1 / (bad + a) + 1 / (good + b))), weight)


def best_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal-scoring segments (first, end, score) in one scan.

    A stack holds candidates with the sums of scores before and up to each,
    and the nearest earlier one that starts lower. A new positive score joins
    that one, and all between, if it ends higher.
    """
    sums = np.concatenate(([0.0], np.cumsum(scores)))
    stack: list[tuple[int, int, float, float, int]] = []
    for at in np.flatnonzero(scores > 0).tolist():
        first, left, right = at, float(sums[at]), float(sums[at + 1])
        held = len(stack) - 1
        while held >= 0:
            if stack[held][2] >= left:
                held = stack[held][4]
            elif stack[held][3] >= right:
                break
            else:
                first, left = stack[held][0], stack[held][2]
                del stack[held:]
                held = len(stack) - 1
        stack.append((first, at + 1, left, right, held))
    return [(first, end, right - left) for first, end, left, right, _ in stack]


def chance(scores: list[float], words: int, clean: Chance) -> float:
    """How likely clean text of this length has segments as high as these.

    The number of chance segments above a score is Poisson, with a mean that
    decays exponentially in the score. Every segment, from the highest down,
    gives the probability of so many above it. The least counts, times the
    ranks tried: the first weighs most, and the weights' inverses sum to 1.
    """
    if not len(scores) or not words:
        return 1.0
    ranks = np.arange(1.0, len(scores) + 1)
    logs = math.log(clean.density * words) - clean.decay * np.sort(scores)[::-1]
    weights, factorials = ranks * np.sum(1 / ranks), np.cumsum(np.log(ranks))
    few = logs < np.log(ranks)
    ranks, logs = ranks[few], logs[few]
    mean = np.exp(logs)
    term = total = np.ones(len(ranks))
    after = ranks
    while (term > 1e-12 * total).any():
        after = after + 1
        term = term * mean / after
        total = total + term
    tails = np.exp(ranks * logs - mean - factorials[few]) * total
    return float(min(1.0, (weights[few] * tails).min(initial=1.0)))


def segments_of(text: str | None, scores: WordScores) -> tuple[list[tuple[int, int, float]], list[float], int]:
    """The segments of a text, what each adds to the text's score, and the number of words.

    Every occurrence of a word counts in its segment. For the text, whose words
    tend to come again, the k-th occurrence counts one k-th, from the highest
    segment down.
    """
    words = TOKEN.findall(text.lower()) if text else []
    found = np.fromiter(map(scores.__getitem__, words), np.float64, len(words))
    segments = best_segments(found)
    times, added = Counter(), []
    for first, end, score in sorted(segments, key=lambda s: -s[2]):
        for at in (first + np.flatnonzero(found[first:end] > 0)).tolist():
            times[words[at]] += 1
            score -= found[at] * (1 - 1 / times[words[at]])
        if score > 0:
            added.append(float(score))
    return segments, added, len(words)


def toxicity(model: ToxicModel, text: Column, significant: float = 0.01) -> Column:
    """``score``, 0 to 1, and the significant toxic ``passages`` of each whole text.

    A passage is a run of words, from ``first`` to before ``end``, whose sum
    of scores can't be raised by moving its bounds. It is reported if clean
    text of the same length has one as high with a probability below
    ``significant``. From a score of 0.5 a text counts as toxic. Null and
    empty texts, and texts without words, score 0.
    """

    @F.pandas_udf("score double, passages array<struct<first:int,end:int,score:double>>")
    def scored(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        scores = WordScores(model)
        for batch in texts:
            rows = []
            for one in batch:
                segments, added, words = segments_of(one, scores)
                p = chance(added, words, model.texts)
                found = [{"first": a, "end": b, "score": s} for a, b, s in segments if chance([s], words, model.passages) < significant]
                rows.append((model.cut / (model.cut + p) if segments else 0.0, found))
            yield pd.DataFrame(rows, columns=["score", "passages"])

    return scored(text)


def token_counts(sample: DataFrame) -> DataFrame:
    """How many toxic and clean texts have each token; equal texts count once."""

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = {0: Counter(), 1: Counter()}
        for batch in batches:
            for text, toxic in zip(batch["text"], batch["toxic"], strict=True):
                words = set(TOKEN.findall(text.lower()))
                counts[toxic].update({t for w in words for t in tokens_of(w)})
        for toxic, found in counts.items():
            yield pd.DataFrame({"token": list(found), "toxic": toxic, "n": list(found.values())})

    parts = sample.mapInPandas(counted, "token string, toxic int, n long")
    return parts.groupBy("token").agg(*(F.sum(F.when(F.col("toxic") == k, F.col("n")).otherwise(0)).alias(name) for k, name in ((1, "bad"), (0, "good"))))


def calibrated(model: ToxicModel, sample: DataFrame) -> ToxicModel:
    """The model with chance scores and the cut from texts that it has not learned from."""

    def scanned(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        scores = WordScores(model)
        for batch in batches:
            found = [segments_of(text, scores) for text in batch["text"]]
            yield pd.DataFrame({"toxic": batch["toxic"], "words": [f[2] for f in found], "scores": [[s for *_, s in f[0]] for f in found], "added": [f[1] for f in found]})

    texts = sample.mapInPandas(scanned, "toxic int, words int, scores array<double>, added array<double>").collect()
    clean = [t for t in texts if not t["toxic"]]
    words = sum(t["words"] for t in clean)

    def by_chance(kind: str) -> Chance:
        found = [s for t in clean for s in t[kind]]
        # One more segment, of the score 1, stands for what so few texts don't show.
        return Chance(min(1.0, (len(found) + 1) / (words + 1)), (len(found) + 1) / (sum(found) + 1))

    model = replace(model, passages=by_chance("scores"), texts=by_chance("added"))
    found = sorted((chance(t["added"], t["words"], model.texts), t["toxic"]) for t in texts if t["added"])
    errors = best = 0
    cut = 1e-4
    for at, (p, toxic) in enumerate(found):
        errors += -1 if toxic else 1
        if errors < best:
            after = found[at + 1][0] if at + 1 < len(found) else 1.0
            best, cut = errors, math.sqrt(max(p, 1e-300) * max(after, 1e-300))
    return replace(model, cut=min(cut, 0.5))


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
    sample_rows: int = 10_000, vocabulary: int = 50_000, prior: float = 10.0, least_weight: float = 2.0, drift: float = 0.1,
) -> ToxicModel:
    """Learns token weights and chance scores from labelled documents.

    Of each label, about ``sample_rows`` documents are used, picked by a hash
    of the id, so the fit costs the same at any corpus size. Three quarters of
    their texts give the weights of at most ``vocabulary`` tokens, the others
    the calibration; copies fall on one side. Labels that are null or have no
    document are ignored. Without texts of both labels, nothing is toxic.
    """
    labels = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("toxic")).where("toxic in (0, 1) and id is not null")
    counts = {r["toxic"]: r["count"] for r in labels.groupBy("toxic").count().collect()}
    share = {label: min(1.0, sample_rows / counts.get(label, 1)) for label in (0, 1)}
    picked = labels.where(F.when(F.col("toxic") == 1, share_by_id(F.col("id"), share[1])).otherwise(share_by_id(F.col("id"), share[0])))
    sample = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("text is not null").join(F.broadcast(picked), "id")
    sample = sample.groupBy(F.xxhash64("text").alias("copy")).agg(F.first("text").alias("text"), F.max("toxic").alias("toxic"))
    sample = landed(sample.withColumn("learn", F.pmod("copy", F.lit(4)) != 0), "toxicity-sample")

    learn = sample.where("learn")
    totals = {r["toxic"]: r["count"] for r in learn.groupBy("toxic").count().collect()}
    if len(totals) < 2:
        return ToxicModel({}, drift)
    surest = token_counts(learn).where("bad + good > 1").orderBy(F.greatest(F.col("bad") / totals[1], F.col("good") / totals[0]).desc(), "token").limit(vocabulary)
    weights = {r["token"]: log_odds(r["bad"], r["good"], totals[1], totals[0], prior, least_weight) for r in surest.collect()}
    return calibrated(ToxicModel({t: w for t, w in weights.items() if w}, drift), sample.where("not learn"))
