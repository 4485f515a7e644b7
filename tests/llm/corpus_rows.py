"""Small corpora, made up for the tests."""

import random

WORDS = [a + b for a in ("ba", "do", "ki", "lu", "me", "no") for b in ("ra", "se", "ti", "vo", "xu", "za")]
SCHEMA = "doc_id long, text string, lang string, source string, Row_No int, size string"


def prose(seed: int, words: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=words))


def odd_documents(spark):
    """Nulls, empty, white and very long texts, copies, repeated rows, and columns named like the operators' own."""
    copy, passage = prose(1, 120), prose(2, 90)
    texts = [None, "", " \t\n", "one", prose(3, 30_000), copy, copy, copy + "  \n", copy.replace("ba", "BA"), passage, f"{prose(4, 80)} {passage} {prose(5, 40)}"]
    texts += ["word " * 400, "é漢 \U0001F600 \x00 text", None, "", *[prose(k, k) for k in range(6, 40)]]
    rows = [(k, t, None if k % 7 == 0 else "xx", None if k % 5 == 0 else f"s{k % 3}", k, "x") for k, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[5], rows[5], rows[0]], SCHEMA)


def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)


def collected(frame):
    return [r.asDict(recursive=True) for r in frame.collect()]
