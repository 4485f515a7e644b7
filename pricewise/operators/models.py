"""Learned estimates over the canonical table: hospital clusters by price
profile, CPT codes for uncoded rows and prices for unpriced rows.

All fitting is grouping and joining on Spark; the models are small lookup
tables (per description, per token, per code and hospital) kept as
DataFrames.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricewise.functions.prices import mean
from pricewise.functions.text import fold_text, strip_ws
from pricewise.session import broadcast_if_small, landed


def holdout(file_id: Column, line_no: Column, prefixes: Sequence[str]) -> Column:
    """Deterministic held-out flag: the MD5 of ``file_id:line_no`` starts
    with one of ``prefixes``."""
    h = F.md5(F.concat_ws(":", file_id.cast("string"), line_no.cast("string")))
    return F.substring(h, 1, 1).isin(*prefixes)


# Hospital clusters -----------------------------------------------------------


def price_profiles(canon: DataFrame, top_codes: int = 50, min_codes: int = 10) -> DataFrame:
    """Per hospital, log ratios of its mean price to the across-hospital mean
    for the ``top_codes`` codes with most priced rows (0 where it lacks one),
    as an array in code order. Hospitals pricing fewer than ``min_codes`` of
    them are left out."""
    priced = canon.where(F.col("price").isNotNull() & F.col("cpt_code").isNotNull() & F.col("hospital_name").isNotNull())
    top = (
        priced.groupBy("cpt_code")
        .agg(F.count(F.lit(1)).alias("_n"))
        .orderBy(F.desc("_n"), "cpt_code")
        .limit(top_codes)
        .withColumn("_i", F.row_number().over(Window.orderBy(F.desc("_n"), "cpt_code")) - 1)
    )
    means = priced.join(broadcast_if_small(top.select("cpt_code", "_i")), "cpt_code").groupBy(
        "hospital_name", "cpt_code", "_i"
    ).agg(mean("price").alias("m"))
    code_mean = means.groupBy("cpt_code").agg(F.avg("m").alias("cm"))
    # A mean of zero has no logarithm, but the hospital prices the code.
    log_ratio = F.when((F.col("m") > 0) & (F.col("cm") > 0), F.log(F.col("m") / F.col("cm"))).otherwise(0.0)
    ratio = means.join(code_mean, "cpt_code").select("hospital_name", "_i", log_ratio.alias("r"))
    per_h = ratio.groupBy("hospital_name").agg(
        F.map_from_entries(F.collect_list(F.struct("_i", "r"))).alias("_m"), F.count(F.lit(1)).alias("codes")
    )
    feats = F.transform(F.sequence(F.lit(0), F.lit(top_codes - 1)), lambda i: F.coalesce(F.col("_m")[i], F.lit(0.0)))
    return per_h.where(F.col("codes") >= min_codes).select("hospital_name", feats.alias("features"))


def _sq_dist(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: (x - y) * (x - y)), F.lit(0.0), lambda acc, v: acc + v)


def _centers(assigned: DataFrame, dims: int) -> DataFrame:
    """Member means per cluster, as arrays."""
    return assigned.groupBy("cluster").agg(
        F.array(*[F.avg(F.col("features")[i]) for i in range(dims)]).alias("center")
    )


def cluster_profiles(profiles: DataFrame, k: int = 8, dims: int = 50, seed: int = 7, max_iter: int = 50) -> DataFrame:
    """k-means over the profile arrays (Spark ML, k-means|| start), then Lloyd
    steps until no assignment changes, so every hospital ends nearest to the
    mean of its own cluster. Returns hospital, cluster and the squared
    distance to that mean.

    Each step ships only the k centers (k x dims numbers) to the tasks as a
    literal, and every hospital picks its nearest center locally.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector

    pts = profiles.checkpoint()
    n = pts.count()
    vec = pts.withColumn("v", array_to_vector("features"))
    model = KMeans(k=max(1, min(k, n)), seed=seed, featuresCol="v", predictionCol="cluster", maxIter=max_iter).fit(vec)
    assigned = model.transform(vec).select("hospital_name", "features", F.col("cluster").cast("int").alias("cluster"))
    changed = True
    while changed:
        centers = {r["cluster"]: r["center"] for r in _centers(assigned, dims).collect()}
        ids = sorted(centers)
        lit_centers = F.array(*[F.array(*[F.lit(float(x)) for x in centers[c]]) for c in ids])
        dists = F.transform(lit_centers, lambda c: _sq_dist(F.col("features"), c))
        nearest = F.element_at(F.array(*[F.lit(c) for c in ids]), F.array_position(dists, F.array_min(dists)).cast("int"))
        # A hospital moves only if that brings it nearer, so ties can't go on for ever.
        own = F.element_at(dists, F.array_position(F.array(*[F.lit(c) for c in ids]), F.col("cluster")).cast("int"))
        nxt = assigned.withColumn("_new", F.when(own <= F.array_min(dists), F.col("cluster")).otherwise(nearest))
        nxt = nxt.checkpoint()
        changed = not nxt.where(F.col("_new") != F.col("cluster")).isEmpty()
        assigned = nxt.select("hospital_name", "features", F.col("_new").alias("cluster"))
    centers = _centers(assigned, dims)
    return assigned.join(broadcast_if_small(centers), "cluster").select(
        "hospital_name", "cluster", _sq_dist(F.col("features"), F.col("center")).alias("distance")
    )


# CPT codes for uncoded rows -----------------------------------------------


def fit_code_model(train: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Two lookup tables from coded rows: the majority code per folded
    description with its vote share, and per word the codes it occurs with,
    weighted by how specific the word is (inverse of its code count).

    Rows are read once into votes per (folded text, code), checkpointed
    (distinct texts, far fewer than rows); both tables derive from them."""
    votes = (
        train.select(fold_text("description").alias("key"), "cpt_code")
        .groupBy("key", "cpt_code")
        .agg(F.count(F.lit(1)).alias("n"))
        .checkpoint()
    )
    best = Window.partitionBy("key").orderBy(F.desc("n"), "cpt_code")
    by_text = (
        votes.withColumn("total", F.sum("n").over(Window.partitionBy("key")))
        .withColumn("_r", F.row_number().over(best))
        .where("_r = 1")
        .select("key", F.col("cpt_code").alias("code_exact"), (F.col("n") / F.col("total")).alias("conf_exact"))
    )
    word_codes = (
        votes.select(F.explode(F.array_distinct(F.split("key", " "))).alias("word"), "cpt_code", "n")
        .groupBy("word", "cpt_code")
        .agg(F.sum("n").alias("n"))
    )
    spread = word_codes.groupBy("word").agg(F.count(F.lit(1)).alias("codes"), F.sum("n").alias("word_n"))
    by_word = word_codes.join(spread, "word").select(
        "word", "cpt_code", (F.col("n") / F.col("word_n") / F.log(F.col("codes") + F.lit(1.0))).alias("weight")
    )
    return by_text, by_word


def best_codes_by_words(texts: DataFrame, by_word: DataFrame) -> DataFrame:
    """For each text of ``texts`` (``id``, ``words``) the code with the largest
    summed word weight, and its share of the weights of all codes.

    A common word goes with nearly every code, but adds little to any. The
    words that together can't lift a code above the best code of a single word
    bring no candidates; their weights are only looked up for the few codes
    that could still win with them.
    """
    # Sums of the same weights in another order may differ in their last digits.
    slack = 1 - 1e-9
    per_text = Window.partitionBy("id")
    known = by_word.groupBy("word").agg(F.max("weight").alias("most"), F.sum("weight").alias("all"))
    upwards = per_text.orderBy("most", "word").rowsBetween(Window.unboundedPreceding, 0)
    words = (
        texts.select("id", F.explode("words").alias("word"))
        .join(known, "word")
        .withColumn("telling", F.sum("most").over(upwards) >= F.max("most").over(per_text) * slack)
        .withColumn("rest", F.sum(F.when(~F.col("telling"), F.col("most")).otherwise(0.0)).over(per_text))
        .withColumn("total", F.sum("all").over(per_text))
    )
    words = landed(words.select("id", "word", "telling", "rest", "total"), "text-words")
    found = (
        words.where("telling")
        .join(by_word, "word")
        .groupBy("id", "cpt_code")
        .agg(F.sum("weight").alias("part"), F.first("rest").alias("rest"), F.first("total").alias("total"))
        .withColumn("least", F.max("part").over(per_text))
        .where(F.col("part") + F.col("rest") >= F.col("least") * slack)
        .select("id", "cpt_code", "part", "total")
    )
    found = landed(found, "code-candidates")
    added = (
        found.select("id", "cpt_code")
        .join(words.where("not telling").select("id", "word"), "id")
        .join(by_word, ["word", "cpt_code"])
        .groupBy("id", "cpt_code")
        .agg(F.sum("weight").alias("more"))
    )
    score = F.col("part") + F.coalesce("more", F.lit(0.0))
    return (
        found.join(added, ["id", "cpt_code"], "left")
        .withColumn("s", score)
        .withColumn("_r", F.row_number().over(per_text.orderBy(F.desc("s"), "cpt_code")))
        .where("_r = 1")
        .select("id", F.col("cpt_code").alias("code_words"), (F.col("s") / F.col("total")).alias("conf_words"))
    )


def predict_codes(model: tuple[DataFrame, DataFrame], rows: DataFrame) -> DataFrame:
    """A code and a confidence in [0, 1] for each row (file_id, line_no,
    description): the majority code of the same folded description when
    training saw it, else the code with the largest summed word weight.
    Scoring runs once per distinct folded description, not per row."""
    by_text, by_word = model
    q = rows.select("file_id", "line_no", fold_text("description").alias("key"))
    # Landed, so that the numbers that stand for the texts stay the same.
    keys = landed(q.select("key").distinct().join(by_text, "key", "left").withColumn("id", F.monotonically_increasing_id()), "text-codes")
    unseen = keys.where(F.col("code_exact").isNull()).select("id", F.array_distinct(F.split("key", " ")).alias("words"))
    top = best_codes_by_words(unseen, landed(by_word, "word-codes"))
    # Texts with no known word fall back to the most frequent training code.
    common = by_text.groupBy("code_exact").agg(F.count(F.lit(1)).alias("_n")).orderBy(
        F.desc("_n"), "code_exact"
    ).limit(1).select("code_exact")
    answers = keys.join(top, "id", "left").select(
        "key",
        F.coalesce("code_exact", "code_words", common.scalar()).alias("predicted_code"),
        F.coalesce("conf_exact", "conf_words", F.lit(0.0)).alias("confidence"),
    )
    return q.join(answers, "key", "left").select("file_id", "line_no", "predicted_code", "confidence")


# Prices for unpriced rows -------------------------------------------------

# Back-off levels, finest first: the same service under the same payer and
# plan at the hospital, then coarser groups down to the code alone.
PRICE_LEVELS = [
    ["cpt_code", "hospital_name", "payer_key", "plan_name", "setting"],
    ["cpt_code", "hospital_name", "payer_key", "plan_name"],
    ["cpt_code", "hospital_name", "payer_key"],
    ["cpt_code", "hospital_name"],
    ["cpt_code", "region"],
    ["cpt_code"],
]


def payer_key(c: Column) -> Column:
    return F.lower(strip_ws(c))


def fit_price_model(train: DataFrame, levels: Sequence[Sequence[str]] = PRICE_LEVELS) -> list[DataFrame]:
    """Mean log price per group at each back-off level (a geometric mean, so
    one extreme price moves the estimate less), plus the overall mean.

    The training rows are read once: log-price sums and counts are taken at
    the union of all level keys, checkpointed (a small table), and every
    level is rolled up from it."""
    t = train.withColumn("payer_key", payer_key(F.col("payer_name"))).withColumn(
        "lp", F.log(F.col("price").cast("double"))
    )
    keys = list(dict.fromkeys(k for lv in levels for k in lv))
    base = t.groupBy(*keys).agg(F.sum("lp").alias("_s"), F.count(F.lit(1)).alias("_n")).checkpoint()
    tables = [
        base.groupBy(*lv).agg((F.sum("_s") / F.sum("_n")).alias(f"lp{i}")) for i, lv in enumerate(levels)
    ]
    return tables + [base.agg((F.sum("_s") / F.sum("_n")).alias("lp_all"))]


def estimate_prices(
    model: list[DataFrame], rows: DataFrame, levels: Sequence[Sequence[str]] = PRICE_LEVELS
) -> DataFrame:
    """The finest level's geometric-mean price for each row, falling back to
    coarser levels and finally to the overall geometric mean."""
    q = rows.withColumn("payer_key", payer_key(F.col("payer_name")))
    for lv, table in zip(levels, model):
        q = q.join(table, list(lv), "left")
    # A code never seen in training gets the overall geometric mean price
    # (a scalar subquery, so no join is needed).
    est = F.coalesce(*[F.col(f"lp{i}") for i in range(len(levels))], model[len(levels)].scalar())
    return q.select("file_id", "line_no", F.exp(est).alias("estimated_price")).where(
        F.col("estimated_price").isNotNull()
    )
