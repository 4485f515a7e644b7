"""Packing, licences, languages, toxicity and vector search."""

import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from corpus_rows import WORDS, collected, no_documents, odd_documents, prose
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pricewise.llm.language_id import fit_languages, language
from pricewise.llm.license_scan import LICENSES, scan_licenses
from pricewise.llm.packing import best_fit, pack_documents
from pricewise.llm.tokens import TextEncoder
from pricewise.llm.toxic_passages import Chance, ToxicModel, WordScores, best_segments, chance, fit_toxicity, segments_of, toxicity
from pricewise.llm.vector_search import nearest

TOKENIZERS = os.environ["TOKENIZER_DIR"]
RANKS = os.path.join(TOKENIZERS, "byte_bpe_50k.tiktoken")


def test_ids_equal_the_tokenizers_own():
    own, theirs = TextEncoder(RANKS), Tokenizer.from_file(os.path.join(TOKENIZERS, "byte_bpe_50k.json"))
    rng, parts = random.Random(1), [*"ab 1 \n\t'\x1c\x85　é漢<|>!s\r\x0b​", "<|endoftext|>", "  ", "'ll"]
    for _ in range(3000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 14)))
        assert np.frombuffer(own.encode(text), "<u4").tolist() == theirs.encode(text, add_special_tokens=False).ids


def test_packing_is_a_round_trip(spark):
    docs, theirs = odd_documents(spark), Tokenizer.from_file(os.path.join(TOKENIZERS, "byte_bpe_50k.json"))
    pieces = collected(pack_documents(docs, RANKS, sequence=256))
    ids = {r["doc_id"]: np.array([*theirs.encode(r["text"] or "", add_special_tokens=False).ids, 0], "<u4") for r in docs.collect()}
    copies = Counter(r["doc_id"] for r in docs.collect())
    assert all(zlib.crc32(ids[p["doc_id"]][p["start"] : p["start"] + p["length"]].tobytes()) == p["ids_crc32"] for p in pieces)
    assert Counter({i: n * len(ids[i]) for i, n in copies.items()}) == Counter({i: sum(p["length"] for p in pieces if p["doc_id"] == i) for i in ids})
    by = defaultdict(list)
    for p in pieces:
        by[p["sequence_id"]].append((p["offset"], p["length"]))
    for held in by.values():
        end = 0
        for offset, length in sorted(held):
            assert offset == end
            end += length
        assert end <= 256
    assert pack_documents(no_documents(spark), RANKS).collect() == []


def test_best_fit_keeps_every_limit():
    counts = {k: 40 - k for k in range(1, 40)}
    held = defaultdict(list)
    for length, first, end, sequence, _ in best_fit(counts, (64, 5, 1600), (1.0, 0.5, 0.5)):
        for k in range(end - first):
            held[sequence + k].append(length)
    assert Counter(x for h in held.values() for x in h) == Counter(counts)
    assert all(sum(h) <= 64 and len(h) <= 5 and sum(x * x for x in h) <= 1600 for h in held.values())


def test_licenses_equal_exact_containment(spark):
    templates = [t for _, t in LICENSES]
    texts = [f"{prose(k, 70)} {t.upper() if k % 2 else t} {prose(k + 99, k)}" for k, t in enumerate(templates)] + [templates[2].replace("granted", "given"), None, "", "free of charge"]
    docs = odd_documents(spark).unionByName(spark.createDataFrame([(500 + k, t, None, None, 0, "") for k, t in enumerate(texts)], odd_documents(spark).schema))

    def shingles(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").lower())
        return {tuple(words[k : k + 5]) for k in range(len(words) - 4)}

    got = collected(scan_licenses(docs))
    by = {r["doc_id"]: shingles(r["text"]) for r in docs.collect()}
    assert len(got) == docs.count()
    for r in got:
        want = {name for name, t in LICENSES if len(shingles(t) & by[r["doc_id"]]) >= 0.8 * len(shingles(t))}
        assert {m["license"] for m in r["matches"]} == want
    assert scan_licenses(no_documents(spark)).collect() == []


def test_short_notices_are_found(spark):
    templates = [("MIT", "SPDX-License-Identifier: MIT"), ("none", "All rights reserved."), ("MIT", LICENSES[0][1])]
    texts = ["SPDX-License-Identifier: MIT", "x = 1\nall Rights\treserved", "all rights", LICENSES[0][1], None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: [(m["license"], m["first"], m["end"]) for m in r["matches"]] for r in collected(scan_licenses(docs, templates))}
    assert got == {0: [("MIT", 0, 4)], 1: [("none", 2, 5)], 2: [], 3: [("MIT", 0, 5)], 4: [], 5: []}


def test_languages_of_held_out_texts(spark):
    endings = {"aa": "tion", "bb": "keit", "cc": "ado"}
    rows = [(k, " ".join(w + end for w in prose(k, 30).split()), lang, None, 0, "") for lang, end in endings.items() for k in range(ord(lang[0]) * 100, ord(lang[0]) * 100 + 40)]
    docs = spark.createDataFrame(rows, odd_documents(spark).schema)
    profiles = fit_languages(docs.where("doc_id % 4 > 0"))
    told = docs.where("doc_id % 4 = 0").select("lang", language(profiles, F.col("text")).alias("l")).collect()
    assert all(r["lang"] == r["l"]["lang"] and 0.5 <= r["l"]["score"] <= 1 for r in told)
    odd = {r["text"]: r["l"]["lang"] for r in odd_documents(spark).select("text", language(profiles, F.col("text")).alias("l")).collect()}
    assert odd[None] == odd[""] == odd[" \t\n"] == "und" and odd["one"] in endings
    nothing = fit_languages(no_documents(spark))
    assert {r["l"]["lang"] for r in docs.select(language(nothing, F.col("text")).alias("l")).collect()} == {"und"}


def test_toxic_passages_of_held_out_texts(spark):
    rng, rows = random.Random(3), []
    for k in range(400):  # insults are made up for the test
        words = rng.choices(WORDS, k=80)
        if k % 4 == 0:
            for at in rng.sample(range(30, 50), 5):
                words[at] = rng.choice(["grumpfish", "grumpfishes", "snortling", "snortlings"])
        rows.append((k, " ".join(words), int(k % 4 == 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = fit_toxicity(docs.select("doc_id", "text"), docs.where("doc_id < 300").select("doc_id", "toxic"))
    told = docs.where("doc_id >= 300").select("toxic", toxicity(model, F.col("text")).alias("t")).collect()
    assert sum((r["t"]["score"] >= 0.5) == r["toxic"] for r in told) >= 0.95 * len(told)
    assert all(25 <= p["first"] < p["end"] <= 55 for r in told if r["toxic"] for p in r["t"]["passages"])
    odd = odd_documents(spark).select("text", toxicity(model, F.col("text")).alias("t")).collect()
    assert all(r["t"]["score"] == 0 for r in odd if not (r["text"] or "").strip())
    unlearned = fit_toxicity(no_documents(spark), docs.select("doc_id", "toxic"))
    assert {r["t"]["score"] for r in docs.select(toxicity(unlearned, F.col("text")).alias("t")).collect()} == {0.0}


def test_every_segment_of_a_text_counts():
    clean = Chance(density=0.001, decay=0.5)
    rising = [chance([4.0] * n, 5_000, clean) for n in (3, 6, 12, 24)]
    assert all(more < 0.1 * fewer for fewer, more in zip(rising, rising[1:], strict=False))
    assert chance([4.0], 5_000, clean) == pytest.approx(1 - np.exp(-5 * np.exp(-2)))
    assert chance([], 5_000, clean) == chance([0.1] * 3, 5_000, clean) == 1.0


def test_passages_that_come_again_are_found():
    scores = WordScores(ToxicModel({"grumpfish": 3.0, "snortling": 3.0}, 0.1))  # insults are made up for the test
    passage = "grumpfish snortling"
    segments, added, words = segments_of(f"{passage} {prose(1, 100)} {passage} {prose(2, 100)} {passage}", scores)
    assert [(a, b) for a, b, _ in segments] == [(0, 2), (102, 104), (204, 206)] and words == 206
    assert [s for *_, s in segments] == pytest.approx([5.8] * 3)
    assert added == pytest.approx([5.8, 5.8 / 2, 5.8 / 3])


def test_best_segments_against_every_segment():
    rng = np.random.default_rng(5)
    for _ in range(300):
        scores = rng.integers(-4, 5, 12).astype(float)
        found = best_segments(scores)
        highest = max((scores[a:b].sum() for a in range(12) for b in range(a + 1, 13)), default=0)
        assert (max(s for *_, s in found) if found else 0) == max(0, highest)
        assert sum(b - a for a, b, _ in found) >= (scores > 0).sum() and all(x[1] <= y[0] for x, y in zip(found, found[1:], strict=False))


@pytest.mark.parametrize("width", [1, 7, 32])
def test_nearest_vectors(spark, width):
    rng = np.random.default_rng(width)
    vectors = [rng.normal(size=width).round(2).tolist() for _ in range(300)] + [None, [None] * width, [float("nan")] * width, [float("inf")] * width]
    vectors[20] = vectors[21] = vectors[22]
    rows = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")
    whole = {k: np.floor(1024 * np.array(v)).astype(int) for k, v in enumerate(vectors[:300])}
    want = {(q, rank, i, -s) for q in range(0, 300, 50) for rank, (s, i) in enumerate(sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:10], 1)}
    assert {tuple(r) for r in nearest(rows, F.col("vec_id") % 50 == 0).collect()} == want
    assert nearest(rows.where("false"), F.col("vec_id") % 50 == 0).collect() == []
