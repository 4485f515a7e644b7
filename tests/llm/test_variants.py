"""Spelling variants, periodic runs and near-duplicate vectors, each against a plain version."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from corpus_rows import collected, no_documents, odd_documents, prose

from pricewise.llm.lattice import lattice_point, near_vectors
from pricewise.llm.periodic_runs import find_runs
from pricewise.llm.spelling import spelling_variants
from pricewise.llm.suffixes import Suffixes


def one_edit_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:k] + long[k + 1 :] == short for k in range(len(long)))


def variants_of(texts, length=5, times=3):
    seen = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), w) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    words = {w: n for w, n in seen.items() if len(w) >= length and n >= times}
    near = {w: [v for v in words if one_edit_apart(w, v)] for w in words}
    form = {w: min(v, key=lambda x: (-words[x], x)) for w, v in near.items() if v}
    form = {w: f for w, f in form.items() if words[f] >= 2 * words[w]}

    def root(w):
        return root(form[w]) if w in form else w

    return {(w, n, len(near[w]), form.get(w), words.get(form.get(w)), root(w)) for w, n in words.items()}


def test_spelling_variants(spark):
    rng = random.Random(5)
    known = ["letter", "lettter", "leter", "Ärger", "ärger", "settle", "kettle", "nettle", "bbbbbb", "bbbbb", "abcde", "abcdé"]
    texts = [" ".join(rng.choices(known, k=50)), "chain chains chainss", None, "", "12 --", *["chainss"] * 12, *["chains"] * 5, *["chain"] * 2]
    for _ in range(60):
        word = rng.choice(known)
        k = rng.randrange(len(word))
        texts += [word[:k] + rng.choice("abst") + word[k + rng.randrange(2) :]] * rng.choice([3, 7, 20])
    docs = spark.createDataFrame([(k, t, k, 0, "x") for k, t in enumerate(texts)], "doc_id long, text string, word int, n int, Prefix string")
    got = [tuple(r[c] for c in ("word", "n", "n_near", "form", "form_n", "root")) for r in collected(spelling_variants(docs))]
    assert len(got) == len(set(got))
    assert set(got) == variants_of(texts)


def runs_of(words, repeats, least):
    found = {}
    for q in range(1, len(words) // repeats + 1):
        same = "".join("1" if a == b else "0" for a, b in zip(words, words[q:], strict=False))
        for m in re.finditer("1+", same):
            n = len(m[0]) + q
            if n >= max(least, repeats * q):
                found.setdefault((m.start(), n), q)
    return sorted(((s, n, q) for (s, n), q in found.items()), key=lambda r: (r[0], r[2]))


@pytest.mark.parametrize(("repeats", "least"), [(4, 6), (2, 2)])
def test_periodic_runs(spark, repeats, least):
    rng = random.Random(9)
    texts = [None, "", " \n", "one", "so " * 3000, "a b " * 200 + "a", prose(1, 400)]
    for _ in range(80):
        words = []
        for _ in range(rng.randint(1, 6)):
            part = rng.choices("abc", k=rng.randint(1, 5))
            words += (part * rng.randint(1, 6))[: rng.randint(1, 25)]
        texts.append("\t".join(words))
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, Runs string")
    got = {r["doc_id"]: r for r in collected(find_runs(docs, repeats=repeats, least=least))}
    assert len(got) == len(texts)
    for k, text in enumerate(texts):
        words = (text or "").split()
        want = runs_of(words, repeats, least)
        assert [(r["start"], r["length"], r["period"]) for r in got[k]["runs"]] == want
        dropped = {i for s, n, q in want for i in range(s + q, s + n)}
        assert got[k]["collapsed"] == " ".join(w for i, w in enumerate(words) if i not in dropped)


def test_suffixes_are_sorted():
    symbols = [*random.Random(2).choices([1, 2, 3], k=300), 0]
    found = Suffixes(np.array(symbols))
    assert [symbols[k:] for k in found.order] == sorted(symbols[k:] for k in range(301))
    for k in range(1, 301):
        a, b = (symbols[i:] for i in found.order[k - 1 : k + 1])
        assert found.common[k] == next(i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y)


def test_lattice_point_is_the_nearest():
    rng = np.random.default_rng(4)
    x = rng.normal(0, 3, (200, 8))
    found = lattice_point(x)
    assert np.all((2 * found) % 1 == 0) and np.all(found.sum(axis=1) % 2 == 0)
    # The lattice has no point farther than 1 from any place.
    assert ((x - found) ** 2).sum(axis=1).max() <= 1 + 1e-9
    for _ in range(2000):
        other = lattice_point(x + rng.normal(0, 0.7, x.shape))
        assert np.all(((x - found) ** 2).sum(axis=1) <= ((x - other) ** 2).sum(axis=1) + 1e-9)


def links_of(rows, cosine):
    """The number of links of each row, and the least id that they lead to, by comparing all pairs."""
    usable = []
    for k, (_, v, label) in enumerate(rows):
        if label is not None and v and all(x is not None and np.isfinite(x) for x in v) and any(v):
            usable.append((k, np.pad(np.array(v, float), (0, 16 - len(v))) / np.linalg.norm(v), label))
    linked = {k: {k} for k in range(len(rows))}
    for k, a, p in usable:
        linked[k] |= {m for m, b, q in usable if p == q and a @ b >= cosine}
    least = {k: rows[k][0] for k in linked}
    changed = True
    while changed:
        changed = False
        for k, others in linked.items():
            low = min(least[m] for m in others)
            if low < least[k]:
                least[k], changed = low, True
    return Counter((rows[k][0], len(linked[k]) - 1, least[k], least[k] == rows[k][0]) for k in linked)


@pytest.mark.parametrize("block", [2048, 16])
def test_near_vectors(spark, block):
    rng = np.random.default_rng(6)
    rows = []
    for label, n, noise in [(1, 60, 0.05), (1, 40, 0.2), (2, 40, 0.25), (2, 30, 3.0), (None, 10, 0.01)]:
        centre = rng.normal(size=16)
        rows += [(len(rows) + k, (centre + noise * rng.normal(size=16)).tolist(), label) for k in range(n)]
    odd = [None, [], [0.0] * 16, [None] * 16, [float("nan")] * 16, [float("inf"), *[1.0] * 15], [1.0, 2.0], [2.0, 4.0, 0.0], rows[3][1], rows[3][1]]
    rows += [(1000 + k, v, 1) for k, v in enumerate(odd)]
    rows += [rows[5], rows[5]]
    vectors = spark.createDataFrame([(*r, 0, 0) for r in rows], "vec_id long, embedding array<double>, label int, K1 int, node int")
    got = [tuple(r[c] for c in ("vec_id", "n_links", "component_id", "kept")) for r in collected(near_vectors(vectors, recall=0.999, block=block))]
    assert Counter(got) == links_of(rows, 0.93)


def test_empty_tables(spark):
    none = no_documents(spark)
    assert spelling_variants(none).collect() == find_runs(none).collect() == []
    assert near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).collect() == []


def test_odd_documents(spark):
    docs = odd_documents(spark)
    texts = [r["text"] for r in docs.collect()]
    assert {(r["word"], r["n"]) for r in spelling_variants(docs).collect()} == {v[:2] for v in variants_of(texts)}
    assert Counter(r["doc_id"] for r in find_runs(docs).collect()) == Counter(r["doc_id"] for r in docs.collect())
