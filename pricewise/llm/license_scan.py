"""Licence texts in documents, by MinHash bands over overlapping windows."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewise.llm.common import landed, small_table

#: Statements by which public licences are named or granted.
LICENSES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL", "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation"),
    ("LGPL", "under the terms of the GNU Lesser General Public License"),
    ("AGPL", "under the terms of the GNU Affero General Public License"),
    ("MPL-2.0", "subject to the terms of the Mozilla Public License, v. 2.0"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "licensed under a Creative Commons Attribution 4.0 International License"),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
]

#: Words of a shingle.
SHINGLE = 5

WORD = r"([^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+)"


#: Where a licence stands in a text.
MATCH = "struct<license:string,containment:double,first:int,end:int>"


def shingled(text: Column, words: int = SHINGLE) -> Column:
    """A hash of each five, or ``words``, words in a row, in lower case."""
    found = F.regexp_extract_all(F.lower(text), F.lit(WORD))
    # The words are bound to a variable, or they would be looked for again at each place.
    hashes = lambda all_words: F.transform(
        F.sequence(F.lit(1), F.size(all_words) - (words - 1)), lambda at: F.xxhash64(*(F.get(all_words, at + (k - 1)) for k in range(words)))
    )
    return F.transform(F.array(found), lambda all_words: F.when(F.size(all_words) >= words, hashes(all_words)).otherwise(F.array().cast("array<bigint>")))[0]


def short_notices(text: Column, notices: DataFrame) -> Column:
    """The matches of templates that have less than five words: such a template is one shingle of its own length."""
    size = F.size(F.regexp_extract_all(F.lower("text"), F.lit(WORD)))
    found = []
    for words in range(1, SHINGLE):
        for r in notices.where(size == words).select("license", shingled(F.col("text"), words)[0].alias("own")).collect():
            first = F.array_position(shingled(text, words), F.lit(r["own"])).cast("int") - 1
            found.append(F.struct(F.lit(r["license"]), F.lit(1.0), first, first + words).cast(MATCH))
    return F.filter(F.array(*found).cast(f"array<{MATCH}>"), lambda match: match["first"] >= 0)


def with_shingles(rows: DataFrame) -> DataFrame:
    """``text`` replaced by its ``shingles``."""
    words = rows.withColumn("words", F.regexp_extract_all(F.lower("text"), F.lit(WORD)))
    at = lambda word, i: F.xxhash64(word, *(F.get("words", i + k) for k in range(1, SHINGLE)))
    starts = F.greatest(F.size("words") - (SHINGLE - 1), F.lit(0))
    return words.withColumn("shingles", F.slice(F.transform("words", at), F.lit(1), starts)).drop("text", "words")


def signature(shingles: Column, bands: int) -> Column:
    """The least hash of all shingles under each of ``bands`` hash functions."""
    least = lambda band: F.array_min(F.transform(shingles, lambda s: F.xxhash64(s, F.lit(band))))
    return F.array(*map(least, range(bands)))


def scan_licenses(
    docs: DataFrame, templates: list[tuple[str, str]] = LICENSES, id_col: str = "doc_id", text_col: str = "text",
    containment: float = 0.8, missed: float = 1e-4,
) -> DataFrame:
    """The licences whose templates are in each document.

    Overlapping windows of each text are hashed into MinHash bands of one row.
    Their length suits the templates of a size class. There are as many bands
    as it takes for a window that holds ``containment`` of a template's
    shingles to share one with it, but for a probability of ``missed``. Such
    pairs are then compared by exact shingle containment. Texts and windows
    without a single shingle of a template can't share a band with one and
    are left out before.

    Templates of less than five words are found where they stand word for word.
    Returns a row per document: the id and
    ``matches`` (``license``, ``containment``, and the words from ``first`` to
    before ``end`` of the best window), empty if there are none, as for null,
    empty and short texts. Repeated rows are reported each. An empty table
    gives an empty result.
    """
    spark = docs.sparkSession
    notices = small_table(spark, [(name, text) for name, text in templates], "license string, text string")
    known = [(r["license"], sorted(set(r["shingles"]))) for r in with_shingles(notices).collect() if r["shingles"]]
    every = F.array(*[F.lit(s) for s in sorted({s for _, shingles in known for s in shingles})]).cast("array<bigint>")

    texts = docs.select(F.col(id_col).alias("id"), F.monotonically_increasing_id().alias("row_no"), F.col(text_col).alias("text"))
    texts = with_shingles(texts.withColumn("notices", short_notices(F.col("text"), notices)))
    texts = landed(texts.withColumn("shingles", F.when(F.arrays_overlap("shingles", every), F.col("shingles"))), "license-texts")

    found = [texts.select("row_no", F.inline("notices"))]
    sizes = {1 << (len(shingles) - 1).bit_length() for _, shingles in known}
    for size in sorted(sizes):
        members = [(name, shingles) for name, shingles in known if 1 << (len(shingles) - 1).bit_length() == size]
        # A window has twice the class's size; the template may be half of that size, and edited.
        least = min(len(shingles) for _, shingles in members)
        alike = containment * least / (2 * size + (1 - containment) * least)
        bands = math.ceil(math.log(missed) / math.log(1 - alike))
        starts = F.sequence(F.lit(0), F.greatest(F.size("shingles") - 1, F.lit(0)), F.lit(max(1, size // 2)))
        windows = texts.where("shingles is not null").select("row_no", "shingles", F.explode(starts).alias("first"))
        windows = windows.select("row_no", "first", F.slice("shingles", F.col("first") + 1, F.lit(2 * size)).alias("window"))
        windows = windows.where(F.arrays_overlap("window", every))
        # Plain columns carry a signature through the generator, so it is worked out once.
        probes = windows.select("row_no", "first", "window", F.posexplode(signature(F.col("window"), bands)).alias("band", "least"))

        table = [(name, k) for k, (name, _) in enumerate(members)]
        shingles = F.array(*[F.array(*[F.lit(s) for s in own]) for _, own in members])
        table = small_table(spark, table, "license string, template int").withColumn("own", F.get(shingles, F.col("template")))
        table = table.select("license", "template", "own", F.posexplode(signature(F.col("own"), bands)).alias("band", "least"))
        pairs = probes.join(F.broadcast(table), ["band", "least"])
        held = F.size(F.array_intersect("own", "window")) / F.size("own")
        end = F.col("first") + F.size("window") + (SHINGLE - 1)
        found.append(pairs.select("row_no", "license", held.alias("containment"), "first", end.alias("end")).where(F.col("containment") >= containment))
    matches = found[0]
    for more in found[1:]:
        matches = matches.unionByName(more)
    best = F.max(F.struct("containment", (-F.col("first")).alias("place"), "first", "end")).alias("best")
    matches = matches.groupBy("row_no", "license").agg(best).groupBy("row_no").agg(
        F.sort_array(F.collect_list(F.struct("license", "best.containment", "best.first", "best.end"))).alias("matches")
    )
    none = F.array().cast(f"array<{MATCH}>")
    return texts.select("id", "row_no").join(matches, "row_no", "left").select(F.col("id").alias(id_col), F.coalesce("matches", none).alias("matches"))
