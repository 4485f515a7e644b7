"""Groups the spelling variants of a corpus's words by permuterm rotations."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewise.llm.common import landed

#: Latin letters, with and without accents.
LETTERS = r"A-Za-zÀ-ÿ"

#: Ends a word in its rotations; it must not be one of the letters.
MARK = "$"

#: Code points of a text that are taken at once, up to the next end of a word.
PART = 1_000_000


def count_words(docs: DataFrame, text_col: str = "text", letters: str = LETTERS) -> DataFrame:
    """How often (``n``) each ``word``, a longest row of ``letters`` with A-Z lower-cased, stands in all texts."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        word, gap = re.compile(f"[{letters}]+"), re.compile(f"[^{letters}]")
        lower = {k: k + 32 for k in range(ord("A"), ord("Z") + 1)}
        for batch in batches:
            found: Counter[str] = Counter()
            for text in batch["text"].dropna():
                first = 0
                while first < len(text):
                    cut = gap.search(text, first + PART)
                    end = cut.start() if cut else len(text)
                    found.update(word.findall(text, first, end))
                    first = end
            yield pd.DataFrame({"word": [w.translate(lower) for w in found], "n": list(found.values())})

    counted = docs.select(F.col(text_col).alias("text")).mapInPandas(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n"))


def near_words(words: DataFrame) -> DataFrame:
    """All pairs (``word``, ``near``, ``near_n``) of distinct ``word`` (with ``n``) that one edit tells apart.

    A marked word is rotated so that each of its letters comes last once. What
    stands before that letter is the prefix that it shares, in sorted order,
    with the words that have another letter there, and with the one that has
    none. A prefix has at most one word for each letter of the alphabet, so no
    group grows with the corpus.
    """
    size = F.length("word")
    at = F.explode(F.sequence(F.lit(1), size)).alias("at")
    letter = F.substring("word", F.col("at"), F.lit(1))
    prefix = F.concat(F.expr("substring(word, at + 1)"), F.lit(MARK), F.expr("substring(word, 1, at - 1)"))
    # Of equal letters in a row only the first counts as left out, or the shorter word would be met again.
    again = (F.col("at") > 1) & (letter == F.expr("substring(word, at - 1, 1)"))
    edited = words.select("word", "n", at).select(prefix.alias("prefix"), "word", "n", again.alias("again"), F.lit(False).alias("whole"))
    at = F.explode(F.sequence(F.lit(0), size)).alias("at")
    whole = F.concat(F.expr("substring(word, at + 1)"), F.lit(MARK), F.expr("substring(word, 1, at)"))
    rotated = words.select("word", "n", at).select(whole.alias("prefix"), "word", "n", F.lit(False).alias("again"), F.lit(True).alias("whole"))

    ordered = edited.unionByName(rotated).repartitionByRange("prefix").sortWithinPartitions("prefix")
    groups = ordered.groupBy("prefix").agg(F.collect_list(F.struct("word", "n", "again", "whole")).alias("some")).where(F.size("some") > 1)
    pairs = groups.select(F.explode("some").alias("one"), "some").select("one", F.explode("some").alias("other"))
    met = (F.col("one.word") != F.col("other.word")) & ~(F.col("one.again") & F.col("other.whole")) & ~(F.col("other.again") & F.col("one.whole"))
    return pairs.where(met).select(F.col("one.word").alias("word"), F.col("other.word").alias("near"), F.col("other.n").alias("near_n"))


def last_forms(forms: DataFrame) -> DataFrame:
    """The ``root`` that each ``word`` leads to over its ``form``; forms must not lead back.

    Each round doubles the number of steps taken, so a chain of n words takes log n rounds.
    """
    steps = landed(forms.select("word", F.col("form").alias("root")), "spelling-forms")
    while True:
        onward = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        longer = landed(steps.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "spelling-roots")
        steps = longer.drop("moved")
        if longer.where("moved").isEmpty():
            return steps


def spelling_variants(docs: DataFrame, text_col: str = "text", letters: str = LETTERS, length: int = 5, times: int = 3, more: int = 2) -> DataFrame:
    """The words of all texts, each with the more common word that it may be a variant of.

    Words of ``length`` code points or more that occur ``times`` times are
    compared. Two are near if one inserted, deleted or replaced code point
    tells them apart. Returns ``word``, ``n`` (its occurrences), ``n_near``
    (near words), ``form`` and ``form_n`` (the near word with the most
    occurrences, ties to the first in code-point order, if they are ``more``
    times the word's own; otherwise null) and ``root`` (where forms lead to in
    the end, or the word itself). Null and empty texts have no words; repeated
    rows count again. An empty table gives an empty result.
    """
    words = landed(count_words(docs, text_col, letters).where((F.length("word") >= length) & (F.col("n") >= times)), "spelling-words")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best)
    near = near.select(F.col("word").alias("of"), "n_near", F.col("best.near").alias("near"), (-F.col("best.less")).alias("near_n"))
    common = F.col("near_n") >= more * F.col("n")
    told = words.join(near, words["word"] == near["of"], "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(common, F.col("near")).alias("form"), F.when(common, F.col("near_n")).alias("form_n")
    )
    told = landed(told, "spelling-told")
    roots = last_forms(told.where("form is not null"))
    return told.join(roots, "word", "left").select("word", "n", "n_near", "form", "form_n", F.coalesce("root", "word").alias("root"))
