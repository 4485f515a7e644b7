"""Sketches, clusters, near duplicates and learned estimates meet their
accuracy targets against exact answers."""

import math
import re

import pytest
from pyspark.sql import functions as F

from price_tables import data_dir
from pricewise.operators import models as M
from pricewise.plans.canonical import COMBINE_REGIONS_SQL


@pytest.fixture(scope="module")
def mid_dir():
    return data_dir("sf0.01")


def _jaccard_tokens(t):
    w = t.split(" ")
    return set(w) if len(w) == 1 else {a + " " + b for a, b in zip(w, w[1:])}


def test_hospital_with_ten_codes_of_which_one_is_free(spark):
    rows = [(h, f"{c:05}", float(c * (h == "A") + 1)) for h in "AB" for c in range(9)] + [("A", "free", 0.0), ("A", "00000", None)]
    canon = spark.createDataFrame(rows, "hospital_name string, cpt_code string, price double").withColumn("price", F.col("price").cast("decimal(18,6)"))
    [kept] = M.price_profiles(canon).collect()
    assert kept["hospital_name"] == "A" and len(kept["features"]) == 50


def test_common_words_bring_no_candidate_codes(spark, monkeypatch):
    # made-up words: "hc" and "rate" go with all 300 codes, the others with three each
    weights = [(w, f"{c:05}", 1 / 300 + c / 1e6) for w in ("hc", "rate") for c in range(300)]
    weights += [(f"w{i}", f"{3 * i + j:05}", 0.2 + 0.1 * ((i + j) % 3)) for i in range(100) for j in range(3)]
    texts = [(i, ["hc", "rate", f"w{i}", f"w{(i + 7) % 100}", "unknown"]) for i in range(100)] + [(100, ["hc", "rate"])]
    sizes, landed = {}, M.landed

    def counted(df, job):
        out = landed(df, job)
        sizes[job] = out.where("id < 100").count()
        return out

    monkeypatch.setattr(M, "landed", counted)
    by_word = spark.createDataFrame(weights, "word string, cpt_code string, weight double")
    got = {r["id"]: r for r in M.best_codes_by_words(spark.createDataFrame(texts, "id long, words array<string>"), by_word).collect()}
    assert sizes["code-candidates"] <= 6 * 100
    for i, words in texts:
        scores = {}
        for w, code, weight in weights:
            if w in words:
                scores[code] = scores.get(code, 0) + weight
        best = max(scores.values())
        assert scores[got[i]["code_words"]] == pytest.approx(best)
        assert got[i]["conf_words"] == pytest.approx(best / sum(scores.values()))
