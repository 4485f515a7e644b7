"""Copies, near copies, repeated text, shards and the mix, each against a plain version."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest
import xxhash
from corpus_rows import collected, no_documents, odd_documents, prose

from pricewise.llm import exact_copies as exact_copies_module
from pricewise.llm import repeated_text
from pricewise.llm.components import components
from pricewise.llm.exact_copies import exact_copies
from pricewise.llm.hash_ring import assign_shards
from pricewise.llm.repeated_text import remove_repeats
from pricewise.llm.simhash import near_duplicates
from pricewise.llm.source_mix import mix_sources, with_copies


@pytest.fixture(scope="module")
def docs(spark):
    return odd_documents(spark).cache()


@pytest.mark.parametrize("operator", [exact_copies, near_duplicates, remove_repeats, lambda d: assign_shards(d, 8), lambda d: mix_sources(d)[0], lambda d: with_copies(d, mix_sources(d)[1])])
def test_empty_table(spark, operator):
    assert operator(no_documents(spark)).collect() == []


def test_exact_copies(docs):
    groups = defaultdict(list)
    for r in docs.collect():
        text = r["text"] or ""
        groups[re.sub(r"[\x20\x09-\x0D]", "", text)].append((-len(text), r["doc_id"]))
    want = Counter((i, min(g)[1], len(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for _, i in g)
    got = collected(exact_copies(docs, hash_all=True))
    assert Counter((r["doc_id"], r["keep_id"], r["group_size"], r["text_sha256"]) for r in got) == want
    assert sum(r["kept"] for r in got) == len(groups)


@pytest.mark.parametrize("bound", [0, 1_000_000])
def test_digests_on_both_sides_of_the_broadcast_bound(docs, monkeypatch, bound):
    monkeypatch.setattr(exact_copies_module, "BROADCAST_ROWS", bound)
    texts = Counter(re.sub(r"[\x20\x09-\x0D]", "", r["text"] or "") for r in docs.collect())
    got = collected(exact_copies(docs))
    assert Counter(r["text_sha256"] for r in got if r["text_sha256"]) == {hashlib.sha256(t.encode()).hexdigest(): n for t, n in texts.items() if n > 1}


def fingerprint_of(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[k : k + 4]) for k in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def classes(prints):
    """The least id that each id reaches over links of four bits or fewer."""
    least = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 4 and least[b] < least[a]:
                    least[a], changed = least[b], True
    return least


def test_near_duplicates(spark, docs):
    long = prose(50, 3000).split()
    edited = [(1000 + k, " ".join([*long[:k], "changed", *long[k + 1 :]]), None, None, 0, "") for k in range(0, 120, 10)]
    docs = docs.unionByName(spark.createDataFrame(edited, docs.schema))
    prints = {r["doc_id"]: fingerprint_of(r["text"]) for r in docs.collect()}
    want = classes(prints)
    got = collected(near_duplicates(docs))
    assert len(got) == docs.count()
    assert all((r["fingerprint"], r["component_id"]) == (f"{prints[r['doc_id']]:016x}", want[r["doc_id"]]) for r in got)
    assert len({want[1000 + k] for k in range(0, 120, 10)}) < 12


def test_components_of_long_chains(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 140)] + [(7, 7)], "a long, b long")
    assert {r["node"]: r["root"] for r in components(links).collect()} == {k: 0 for k in range(1, 41)} | {k: 100 for k in range(101, 140)}


def repeats_of(pieces, length):
    """The strings that stand in several places, not all of which follow on, or come before, the same byte."""
    places = defaultdict(set)
    for k, p in enumerate(pieces):
        for i in range(len(p)):
            for end in range(i + length, len(p) + 1):
                places[p[i:end]].add((k, i))
    for text, at in places.items():
        before = {pieces[k][i - 1 : i] or (k, "start") if i else (k, "start") for k, i in at}
        after = {pieces[k][i + len(text) : i + len(text) + 1] or (k, "end") for k, i in at}
        if min(len(at), len(before), len(after)) > 1:
            yield len(text), frozenset(at)


def test_groups_of_maximal_repeats():
    rng = random.Random(4)
    for _ in range(300):
        pieces = [bytes(rng.choices(b"abc"[: rng.randint(1, 3)], k=rng.randint(1, 14))) for _ in range(rng.randint(1, 4))]
        found = list(repeated_text.repeat_groups(pieces, 3))
        assert Counter((size, frozenset(at)) for size, at, _ in found) == Counter(repeats_of(pieces, 3))
        covered = [{(k, b) for size, at, new in found for k, i in (at[:new] if first else at) for b in range(i, i + size)} for first in (True, False)]
        assert covered[0] == covered[1]


@pytest.mark.parametrize("crowd", [50_000, 500, 1])
def test_repeated_text(docs, crowd):
    length = 100
    texts = [(r["doc_id"], (r["text"] or "").encode()) for r in docs.collect()]
    seen = Counter(t[k : k + length] for _, t in texts for k in range(len(t) - length + 1))
    want = Counter()
    for i, text in texts:
        covered = bytearray(len(text))
        for k in range(len(text) - length + 1):
            if seen[text[k : k + length]] > 1:
                covered[k : k + length] = b"\1" * length
        kept = bytes(b for b, c in zip(text, covered, strict=True) if not c)
        want[i, len(text), sum(covered), len(re.findall(b"\1+", covered)), hashlib.sha256(kept).hexdigest()] += 1
    got = collected(remove_repeats(docs, length, crowd=crowd))
    assert Counter((r["doc_id"], r["n_bytes"], r["n_removed"], len(r["spans"]), r["kept_sha256"]) for r in got) == want


def test_long_text_of_one_line_is_shared_out(spark, monkeypatch):
    compare = repeated_text.repeat_groups

    def of_few(pieces, length):
        assert sum(len(p) - length + 1 for p in pieces) <= 50_000
        return compare(pieces, length)

    monkeypatch.setattr(repeated_text, "repeat_groups", of_few)
    line, end = prose(60, 20) + "\n", prose(61, 200)
    text = line * 1000 + end
    rows = spark.createDataFrame([(1, text), (2, prose(62, 300))], "doc_id long, text string")
    got = {r["doc_id"]: r for r in collected(remove_repeats(rows))}
    assert got[1]["spans"] == [{"start": 0, "end": 1000 * len(line)}] and got[2]["spans"] == []
    assert got[1]["kept_sha256"] == hashlib.sha256(end.encode()).hexdigest()


def test_shards_are_balanced_and_move_little(spark):
    rows = spark.range(4000).withColumnRenamed("id", "doc_id")
    eight, nine = ({r["doc_id"]: r["shard"] for r in assign_shards(rows, n, slack=0.25).collect()} for n in (8, 9))
    assert sum(eight[i] != nine[i] for i in eight) < 0.35 * len(eight)
    exact = collected(assign_shards(rows, 8))
    sizes = Counter(r["shard"] for r in exact)
    assert max(sizes.values()) - min(sizes.values()) <= 1
    assert all(sorted(r["slot"] for r in exact if r["shard"] == s) == list(range(n)) for s, n in sizes.items())


def test_odd_rows_keep_their_place(docs):
    assert Counter(r["doc_id"] for r in assign_shards(docs, 3).collect()) == Counter(r["doc_id"] for r in docs.collect())


def test_mix_meets_its_targets(docs):
    taken, cuts = mix_sources(docs)
    rows = collected(taken)
    total = sum(r["size"] for r in rows)
    sizes = {r["doc_id"]: len(re.findall(r"[^\x20\x09-\x0D]+", r["text"] or "")) for r in docs.collect()}
    by = defaultdict(list)
    for r in rows:
        assert r["size"] == sizes[r["doc_id"]]
        by[r["source"]].append(r)
    assert abs(sum(g[0]["target"] for g in by.values()) - total) < 1
    for group in by.values():
        assert abs(sum(r["taken"] for r in group) - group[0]["target"]) <= len(group)
        assert group[0]["target"] <= 3 * group[0]["source_size"] + 1e-6
        assert all(r["taken"] <= 3 * r["size"] for r in group)
    assert with_copies(docs, cuts).columns == docs.columns


def test_sources_weigh_one_two_three(spark):
    rows = [(100 * k + i, "one two three four", source) for k, source in enumerate(["b", "a", None, "c", "d"]) for i in range(60)]
    taken, _ = mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    target = {r["source"]: r["target"] for r in collected(taken)}
    # Ordered a, b, c, d, none: weights 1, 2, 3, 1, 2 of 1,200 words.
    assert target == pytest.approx({"a": 1200 / 9, "b": 2400 / 9, "c": 3600 / 9, "d": 1200 / 9, None: 2400 / 9})


def test_mixed_columns_keep_their_names(spark):
    docs = spark.createDataFrame([(1, "a b", "x", 0, 0, 0)], "doc_id long, text string, source string, _s int, cut_source int, Copy_No int")
    assert with_copies(docs, mix_sources(docs)[1]).collect() == docs.collect()
