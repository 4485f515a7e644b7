"""Languages of texts by rank-order n-gram profiles."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricewise.llm.common import share_by_id

NOT_LETTERS = re.compile(r"[\W\d_]+")
UNKNOWN = "und"


@dataclass(frozen=True)
class LanguageProfiles:
    """The rank of each n-gram in each language; ``size`` stands for n-grams not in a profile."""

    languages: list[str]
    grams: np.ndarray
    ranks: np.ndarray
    size: int


def gram_counts(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of one to three characters, as numbers, and their counts.

    Letters are lower-cased, and everything between words is one space.
    """
    letters = NOT_LETTERS.sub(" ", text.lower()).strip() if text else ""
    if not letters:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    one = np.frombuffer(f" {letters} ".encode("utf-32-le", "replace"), np.uint32).astype(np.int64)
    two = one[:-1] << 21 | one[1:]
    return np.unique(np.concatenate((one[1:-1], two, two[:-1] << 21 | one[2:])), return_counts=True)


def most_frequent(grams: np.ndarray, counts: np.ndarray, size: int) -> np.ndarray:
    """The ``size`` most frequent n-grams in order; ties by number."""
    if len(grams) > size:
        least = np.partition(counts, len(counts) - size)[len(counts) - size]
        grams, counts = grams[counts >= least], counts[counts >= least]
    return grams[np.argsort(-counts, kind="stable")][:size]


def fit_languages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", sample_rows: int = 5_000, size: int = 400) -> LanguageProfiles:
    """Profiles of the ``size`` most frequent n-grams of each language.

    Of each language, about ``sample_rows`` documents are read, picked by a
    hash of the id. Documents without a language are left out.
    """
    labelled = docs.where(F.col(lang_col).isNotNull())
    counts = {r[0]: r[1] for r in labelled.groupBy(lang_col).count().collect()}
    share = F.lit(0.0)
    for lang, n in counts.items():
        share = F.when(F.col(lang_col) == lang, F.lit(min(1.0, sample_rows / n))).otherwise(share)
    picked = F.pmod(F.xxhash64(F.col(id_col), F.lit("share")), F.lit(1_000_000)) < share * 1_000_000
    sample = labelled.where(picked).select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                found = [gram_counts(t) for t in texts]
                grams, at = np.unique(np.concatenate([g for g, _ in found]), return_inverse=True)
                n = np.bincount(at, np.concatenate([c for _, c in found]), len(grams)).astype(np.int64)
                yield pd.DataFrame({"lang": lang, "gram": grams, "n": n})

    totals = sample.mapInPandas(counted, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram")) - 1
    found = totals.withColumn("place", place).where(F.col("place") < size).toPandas()
    languages, grams = sorted(found["lang"].unique()), np.unique(found["gram"].to_numpy(np.int64))
    ranks = np.full((len(grams) + 1, len(languages)), size, np.int64)
    ranks[np.searchsorted(grams, found["gram"]), np.searchsorted(languages, found["lang"])] = found["place"]
    return LanguageProfiles(languages, grams, ranks, size)


def language(profiles: LanguageProfiles, text: Column) -> Column:
    """``lang`` and ``score`` of each whole text.

    The language is the one from whose profile the text's most frequent
    n-grams are the least out of place. ``score`` compares it with the next
    one, from 0.5 for a tie to 1. Texts that are null or have no letter, and
    all texts if no language was learned, are ``und`` with score 0.
    """

    def told(text: str | None) -> tuple[str, float]:
        top = most_frequent(*gram_counts(text), profiles.size)
        if not len(top) or not profiles.languages:
            return UNKNOWN, 0.0
        at = np.searchsorted(profiles.grams, top)
        known = profiles.grams[np.minimum(at, len(profiles.grams) - 1)] == top
        apart = np.abs(profiles.ranks[np.where(known, at, len(profiles.grams))] - np.arange(len(top))[:, None])
        apart = np.where(known[:, None], apart, profiles.size).sum(axis=0)
        best = int(apart.argmin())
        others = np.delete(apart, best)
        return profiles.languages[best], float(others.min() / max(1, others.min() + apart[best])) if len(others) else 1.0

    @F.pandas_udf("lang string, score double")
    def of(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([told(t) for t in texts], columns=["lang", "score"])

    return of(text)
