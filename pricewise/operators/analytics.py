"""Price comparison reports over the canonical table.

Each function takes the canonical price table (see
``pricewise.plans.canonical``) and returns a small report. Group keys that
are NULL are left out, text keys compare exactly (so a padded payer name is a
different payer), and means are exact decimal sums over counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricewise.functions.formatting import format_currency, format_price_count, hospital_label
from pricewise.functions.prices import mean, round2
from pricewise.functions.text import fold_text, strip_ws
from pricewise.operators.cleaning import semi_join_values
from pricewise.operators.ordering import exact_quantiles, top_k_per_group
from pricewise.session import broadcast_if_small, landed


def _keyed(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    cond = None
    for k in keys:
        c = F.col(k).isNotNull()
        cond = c if cond is None else cond & c
    return df.where(cond)


def price_parts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Exact price sums and counts per key combination: a hash aggregate
    that collapses rows before any distinct count or text minimum, which
    would otherwise expand and sort every row."""
    return df.groupBy(*keys).agg(F.sum("price").alias("_sum"), F.count("price").alias("_n"))


def mean_of_parts() -> Column:
    """The exact mean recombined from ``price_parts``."""
    return F.try_divide(F.sum("_sum").cast("double"), F.sum("_n").cast("double"))


def hospital_summary(canon: DataFrame) -> DataFrame:
    """Per hospital name: region (smallest non-null), rounded mean price and
    distinct codes and payers. Hospitals sharing a name form one row."""
    parts = price_parts(_keyed(canon, ["hospital_name"]), ["hospital_name", "region", "cpt_code", "payer_name"])
    return parts.groupBy("hospital_name").agg(
        F.min("region").alias("region"),
        round2(mean_of_parts()).alias("avg_price"),
        F.count_distinct("cpt_code").alias("cpt_count"),
        F.count_distinct("payer_name").alias("payer_count"),
    )


def hospital_coverage(canon: DataFrame) -> DataFrame:
    """Per hospital name: unrounded mean, distinct codes, region and a
    ``region-hospital`` label, for every region whatever its spelling."""
    parts = price_parts(_keyed(canon, ["hospital_name"]), ["hospital_name", "region", "cpt_code"])
    return (
        parts.groupBy("hospital_name")
        .agg(
            mean_of_parts().alias("avg_price"),
            F.count_distinct("cpt_code").alias("cpt_count"),
            F.min("region").alias("region"),
        )
        .withColumn("label", hospital_label(F.col("region"), F.col("hospital_name")))
    )


def payer_region_summary(canon: DataFrame) -> DataFrame:
    """Per payer as written and region: rounded mean price and distinct codes."""
    parts = price_parts(_keyed(canon, ["payer_name", "region"]), ["payer_name", "region", "cpt_code"])
    return parts.groupBy("payer_name", "region").agg(
        round2(mean_of_parts()).alias("avg_price"), F.count_distinct("cpt_code").alias("cpt_count")
    )


def payer_region_wide(summary: DataFrame, regions: Sequence[str]) -> DataFrame:
    """Spread a payer-region summary into ``avg_price (<region>)`` columns,
    then ``cpt_count (<region>)`` columns, for the given regions."""
    wide = summary.groupBy("payer_name").pivot("region", list(regions)).agg(
        F.first("avg_price").alias("a"), F.first("cpt_count").alias("c")
    )
    cols = [F.col("payer_name")]
    cols += [F.col(f"`{r}_a`").alias(f"avg_price ({r})") for r in regions]
    cols += [F.col(f"`{r}_c`").alias(f"cpt_count ({r})") for r in regions]
    return wide.select(*cols)


def payer_summary(canon: DataFrame) -> DataFrame:
    """Per payer as written: rounded mean price and distinct codes."""
    parts = price_parts(_keyed(canon, ["payer_name"]), ["payer_name", "cpt_code"])
    return parts.groupBy("payer_name").agg(
        round2(mean_of_parts()).alias("avg_price"), F.count_distinct("cpt_code").alias("cpt_count")
    )


def top_payers(summary: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` payers listing the most distinct codes, ties by name, with
    their mean price as currency text."""
    top = summary.orderBy(F.desc("cpt_count"), F.asc("payer_name")).limit(k)
    w = Window.orderBy(F.desc("cpt_count"), F.asc("payer_name"))
    return top.select(
        F.row_number().over(w).alias("rank"),
        "payer_name",
        "cpt_count",
        "avg_price",
        format_currency(F.col("avg_price")).alias("avg_price_text"),
    )


def full_grid(cells: DataFrame, row_key: str, col_key: str, value: str, fill: Column, rows: DataFrame, columns: DataFrame) -> DataFrame:
    """Long form of the complete ``row_key`` x ``col_key`` matrix over the
    names in ``rows`` and ``columns``, with ``fill`` for empty cells.

    Each row name is unfolded with the list of column names, which a subquery
    collects once, so the plan is the same for any number of them.
    """
    names = columns.agg(F.collect_set(col_key)).scalar()
    grid = rows.select(row_key).distinct().select(row_key, F.explode(names).alias(col_key))
    return grid.join(cells, [row_key, col_key], "left").select(row_key, col_key, F.coalesce(value, fill).alias(value))


def _distinct_values(df: DataFrame, col: str) -> list[str]:
    """Pivot headers: the wide form has one column for each."""
    return [r[0] for r in df.select(col).distinct().orderBy(col).collect()]


def payer_hospital_avg(canon: DataFrame) -> DataFrame:
    """Non-empty cells of the payer x hospital matrix of rounded mean prices."""
    return (
        _keyed(canon, ["payer_name", "hospital_name"])
        .groupBy("payer_name", "hospital_name")
        .agg(round2(mean("price")).alias("avg_price"))
        .where(F.col("avg_price").isNotNull())
    )


def payer_hospital_avg_wide(canon: DataFrame, hospitals: Sequence[str] | None = None) -> DataFrame:
    """The same matrix as one column per hospital; payers or hospitals with no
    price at all drop out."""
    cells = payer_hospital_avg(canon)
    hosp = list(hospitals) if hospitals is not None else _distinct_values(cells, "hospital_name")
    return cells.groupBy("payer_name").pivot("hospital_name", hosp).agg(F.first("avg_price"))


def payer_hospital_counts(canon: DataFrame) -> DataFrame:
    """Full payer x hospital grid of distinct code counts, 0 where none."""
    keyed = _keyed(canon, ["payer_name", "hospital_name"])
    parts = landed(price_parts(keyed, ["payer_name", "hospital_name", "cpt_code"]), "payer-hospital-codes")
    cells = parts.groupBy("payer_name", "hospital_name").agg(F.count_distinct("cpt_code").alias("cpt_count"))
    return full_grid(cells, "payer_name", "hospital_name", "cpt_count", F.lit(0).cast("long"), parts, parts)


def payer_hospital_matrix(canon: DataFrame) -> DataFrame:
    """Full payer x hospital grid of ``mean (codes)`` display cells, computed
    from one aggregate of both measures."""
    keyed = _keyed(canon, ["payer_name", "hospital_name"])
    parts = landed(price_parts(keyed, ["payer_name", "hospital_name", "cpt_code"]), "payer-hospital-codes")
    cells = parts.groupBy("payer_name", "hospital_name").agg(
        format_price_count(round2(mean_of_parts()), F.count_distinct("cpt_code")).alias("cell")
    )
    return full_grid(cells, "payer_name", "hospital_name", "cell", F.lit("0.0 (0)"), parts, parts)


def treatment_hospital_avg(canon: DataFrame) -> DataFrame:
    """Unrounded mean price per description and hospital."""
    return (
        _keyed(canon, ["description", "hospital_name"])
        .groupBy("description", "hospital_name")
        .agg(mean("price").alias("avg_price"))
    )


def treatment_hospital_code_avg(canon: DataFrame) -> DataFrame:
    """Unrounded mean price per description, hospital and CPT code."""
    return (
        _keyed(canon, ["description", "hospital_name", "cpt_code"])
        .groupBy("description", "hospital_name", "cpt_code")
        .agg(mean("price").alias("avg_price"))
    )


def cheapest_hospital(treatment_avg: DataFrame) -> DataFrame:
    """The hospital with the lowest mean per description; unpriced last, ties
    to the smallest name. A description without any price keeps a row."""
    order = [F.asc_nulls_last("avg_price"), F.asc("hospital_name")]
    return top_k_per_group(treatment_avg, ["description"], order, 1, "_r").select(
        "description", "hospital_name", "avg_price"
    )


def first_descriptions(code_avg: DataFrame, k: int = 10) -> DataFrame:
    """The first ``k`` descriptions in binary order, numbered from 1."""
    first = code_avg.select("description").distinct().orderBy("description").limit(k)
    return first.select(F.row_number().over(Window.orderBy("description")).alias("position"), "description")


def procedure_comparison(code_avg: DataFrame, descriptions: DataFrame) -> DataFrame:
    """Mean of description means per code and hospital, over the chosen
    descriptions; each description mean is rounded to 6 decimals first so
    descriptions sharing a code weigh equally and the sum is exact."""
    chosen = semi_join_values(code_avg, descriptions, "description")
    return (
        chosen.where(F.col("avg_price").isNotNull())
        .withColumn("_m", F.col("avg_price").cast("decimal(18,6)"))
        .groupBy("cpt_code", "hospital_name")
        .agg(mean("_m").alias("avg_price"), F.count(F.lit(1)).alias("n_descriptions"))
        .withColumn("avg_price_text", format_currency(F.col("avg_price")))
    )


def region_price_distribution(canon: DataFrame, cap: float = 1000.0) -> DataFrame:
    """Box-plot numbers per region for prices up to ``cap``: exact quartiles,
    whiskers (furthest prices within 1.5 IQR of the box) and outlier count."""
    rows = canon.where(F.col("region").isNotNull() & (F.col("price") <= cap)).select("region", "price")
    hist = landed(rows.groupBy("region", "price").agg(F.count(F.lit(1)).alias("c")), "region-prices")
    q = exact_quantiles(hist, ["region"], "price", {"q1": 0.25, "median": 0.5, "q3": 0.75}, weight="c")
    q = q.withColumn("_lo", F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))).withColumn(
        "_hi", F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))
    )
    p = F.col("price").cast("double")
    inside = (p >= F.col("_lo")) & (p <= F.col("_hi"))
    stats = hist.join(broadcast_if_small(q), "region").groupBy("region").agg(
        F.min(F.when(p >= F.col("_lo"), p)).alias("low_whisker"),
        F.max(F.when(p <= F.col("_hi"), p)).alias("high_whisker"),
        F.sum(F.when(~inside, F.col("c")).otherwise(0)).cast("long").alias("outliers"),
    )
    return q.join(stats, "region").select(
        "region", "n", "q1", "median", "q3", "low_whisker", "high_whisker", "outliers"
    )


def _code_hospital_means(canon: DataFrame, keys: Sequence[str]) -> DataFrame:
    return (
        _keyed(canon, keys)
        .groupBy(*keys)
        .agg(mean("price").alias("avg_price"))
        .where(F.col("avg_price").isNotNull())
    )


def price_dispersion_by_code(canon: DataFrame) -> DataFrame:
    """Per CPT code: how many hospitals price it, their lowest and highest
    mean, the ratio and the cheapest hospital (ties to the smallest name)."""
    means = _code_hospital_means(canon, ["cpt_code", "hospital_name"])
    return means.groupBy("cpt_code").agg(
        F.count(F.lit(1)).alias("hospitals"),
        F.min("avg_price").alias("min_avg"),
        F.max("avg_price").alias("max_avg"),
        F.min(F.struct("avg_price", "hospital_name"))["hospital_name"].alias("cheapest_hospital"),
    ).select(
        "cpt_code",
        "hospitals",
        "min_avg",
        "max_avg",
        F.when(F.col("min_avg") > 0, F.col("max_avg") / F.col("min_avg")).alias("spread_ratio"),
        "cheapest_hospital",
    )


def setting_class(setting: Column) -> Column:
    """``inpatient`` / ``outpatient`` from the many ways files write settings
    (``Inpatient``, ``IP``, padded, upper case); NULL for others like ``Both``."""
    s = F.lower(strip_ws(setting))
    return F.when(s.isin("inpatient", "ip"), "inpatient").when(s.isin("outpatient", "op"), "outpatient")


def setting_mix_class(setting: Column) -> Column:
    """``inpatient``, ``outpatient``, ``both`` or ``other`` (missing and
    unrecognised settings), however a file writes the setting."""
    s = F.lower(strip_ws(setting))
    return (
        F.when(s.isin("inpatient", "ip"), "inpatient")
        .when(s.isin("outpatient", "op"), "outpatient")
        .when(s == "both", "both")
        .otherwise("other")
    )


def setting_mix(canon: DataFrame) -> DataFrame:
    """Per hospital and setting class, the priced lines and their share of
    the hospital's priced lines. Lines collapse to at most four counts per
    hospital before the shuffle, so the share window is tiny per group."""
    counts = (
        canon.where(F.col("hospital_name").isNotNull() & F.col("price").isNotNull())
        .groupBy("hospital_name", setting_mix_class(F.col("setting")).alias("setting_class"))
        .agg(F.count(F.lit(1)).alias("lines"))
    )
    total = F.sum("lines").over(Window.partitionBy("hospital_name"))
    return counts.select("hospital_name", "setting_class", "lines", (F.col("lines") / total).alias("share"))


def setting_price_gap(canon: DataFrame) -> DataFrame:
    """Inpatient against outpatient mean price for a code at a hospital."""
    cls = setting_class(F.col("setting"))
    agg = (
        _keyed(canon, ["hospital_name", "cpt_code"])
        .groupBy("hospital_name", "cpt_code")
        .agg(
            mean(F.when(cls == "inpatient", F.col("price"))).alias("inpatient_avg"),
            mean(F.when(cls == "outpatient", F.col("price"))).alias("outpatient_avg"),
        )
        .where(F.col("inpatient_avg").isNotNull() & F.col("outpatient_avg").isNotNull())
    )
    return agg.withColumn(
        "gap_ratio",
        F.when(F.col("outpatient_avg") > 0, F.col("inpatient_avg") / F.col("outpatient_avg")),
    )


def cash_vs_negotiated(tall: DataFrame) -> DataFrame:
    """Discounted cash price against the mean negotiated price per hospital
    and code. ``tall`` holds canonical tall-layout rows with a ``cash`` column."""
    return (
        _keyed(tall, ["hospital_name", "cpt_code"])
        .groupBy("hospital_name", "cpt_code")
        .agg(mean("price").alias("negotiated_avg"), mean("cash").alias("cash_avg"))
        .where(F.col("negotiated_avg").isNotNull() & F.col("cash_avg").isNotNull())
        .withColumn("cash_cheaper", F.col("cash_avg") < F.col("negotiated_avg"))
    )


def regional_code_price_rank(canon: DataFrame) -> DataFrame:
    """Dense rank of hospitals within each region and code, cheapest first."""
    means = _code_hospital_means(canon, ["region", "cpt_code", "hospital_name"])
    grp = ["region", "cpt_code"]
    return means.select(
        "region",
        "cpt_code",
        "hospital_name",
        "avg_price",
        F.dense_rank().over(Window.partitionBy(*grp).orderBy("avg_price")).alias("rank"),
        F.count(F.lit(1)).over(Window.partitionBy(*grp)).alias("hospitals"),
    )


def hospital_price_index(canon: DataFrame) -> DataFrame:
    """Geometric mean of a hospital's price relative to the regional median
    hospital price, over codes that at least two hospitals in the region price."""
    means = _code_hospital_means(canon, ["region", "cpt_code", "hospital_name"]).where(F.col("avg_price") > 0)
    med = exact_quantiles(means, ["region", "cpt_code"], "avg_price", {"median": 0.5})
    rel = means.join(med, ["region", "cpt_code"]).withColumn(
        "_lr", F.when(F.col("n") >= 2, F.log(F.col("avg_price") / F.col("median")))
    )
    return rel.groupBy("region", "hospital_name").agg(
        F.count("_lr").alias("codes"), F.exp(F.avg("_lr")).alias("price_index")
    )


def system_price_comparison(tall: DataFrame, hospitals: DataFrame) -> DataFrame:
    """Mean price of each health system's hospitals against independent
    hospitals of the same region. ``tall`` carries the file's hospital_id."""
    hosp = broadcast_if_small(hospitals.select("hospital_id", "system_name"))
    joined = tall.join(hosp, "hospital_id", "inner").withColumn(
        "system_group", F.coalesce(F.col("system_name"), F.lit("independent"))
    )
    return joined.groupBy("region", "system_group").agg(
        F.count_distinct("hospital_id").alias("hospitals"),
        F.count("price").alias("lines"),
        mean("price").alias("avg_price"),
    )


def catalogue_cpt(procedure_codes: DataFrame) -> DataFrame:
    """The CPT part of the procedure catalogue."""
    return procedure_codes.where(F.col("code_type") == "CPT")


def unknown_codes(canon: DataFrame, procedure_codes: DataFrame) -> DataFrame:
    """CPT code values of the price rows that the catalogue does not know."""
    known = broadcast_if_small(catalogue_cpt(procedure_codes).select(F.col("code").alias("cpt_code")))
    return (
        canon.where(F.col("cpt_code").isNotNull())
        .join(known, "cpt_code", "left_anti")
        .groupBy("cpt_code")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("hospital_name").alias("hospitals"),
            F.min("description").alias("sample_description"),
        )
    )


def code_coverage_by_hospital(canon: DataFrame, procedure_codes: DataFrame) -> DataFrame:
    """Per hospital and catalogue category: catalogue codes the hospital
    prices, codes in the category, and the share."""
    cat = catalogue_cpt(procedure_codes).select(F.col("code").alias("cpt_code"), "category")
    sizes = cat.groupBy("category").agg(F.count_distinct("cpt_code").alias("catalogue_codes"))
    named = canon.where(F.col("hospital_name").isNotNull())
    priced = named.where(F.col("price").isNotNull()).select("hospital_name", "cpt_code").distinct()
    listed = priced.join(broadcast_if_small(cat), "cpt_code").groupBy("hospital_name", "category").agg(
        F.count_distinct("cpt_code").alias("listed")
    )
    grid = full_grid(listed, "hospital_name", "category", "listed", F.lit(0).cast("long"), named, cat)
    return grid.join(broadcast_if_small(sizes), "category").select(
        "hospital_name",
        "category",
        "listed",
        "catalogue_codes",
        (F.col("listed") / F.col("catalogue_codes")).alias("share"),
    )


def alias_keys(payers: DataFrame) -> DataFrame:
    """Each spelling key (stripped, lower-cased name or alias) with the
    smallest payer_id that claims it and that payer's canonical name."""
    spellings = payers.select(
        "payer_id", F.explode(F.array_union(F.array("payer_name"), F.coalesce("aliases", F.array()))).alias("s")
    )
    keys = spellings.where(F.col("s").isNotNull()).select(F.lower(strip_ws("s")).alias("key"), "payer_id")
    best = keys.groupBy("key").agg(F.min("payer_id").alias("payer_id"))
    return best.join(payers.select("payer_id", F.col("payer_name").alias("canonical_name")), "payer_id")


def payer_alias_resolution(canon: DataFrame, payers: DataFrame) -> DataFrame:
    """Every payer spelling in the price rows mapped to a canonical payer."""
    spelled = canon.where(F.col("payer_name").isNotNull()).groupBy("payer_name").agg(
        F.count(F.lit(1)).alias("rows")
    )
    keyed = spelled.withColumn("key", F.lower(strip_ws("payer_name")))
    return keyed.join(broadcast_if_small(alias_keys(payers)), "key", "left").select(
        "payer_name", "payer_id", "canonical_name", "rows"
    )


def payer_market_share(canon: DataFrame, payers: DataFrame) -> DataFrame:
    """Share of priced lines per canonical payer within each region; lines
    whose payer is unknown or missing count under payer_id NULL."""
    priced = canon.where(F.col("price").isNotNull() & F.col("region").isNotNull())
    by_spelling = priced.groupBy("region", "payer_name").agg(F.count(F.lit(1)).alias("_n"))
    keys = broadcast_if_small(alias_keys(payers).select("key", "payer_id"))
    mapped = by_spelling.withColumn("key", F.lower(strip_ws("payer_name"))).join(keys, "key", "left")
    lines = mapped.groupBy("region", "payer_id").agg(F.sum("_n").alias("lines"))
    return lines.withColumn("share", F.col("lines") / F.sum("lines").over(Window.partitionBy("region")))


def description_variants(canon: DataFrame) -> DataFrame:
    """Per CPT code: distinct descriptions as written and after folding case
    and spacing, hospitals using the code and the longest description."""
    rows = canon.where(F.col("cpt_code").isNotNull() & F.col("description").isNotNull())
    per_text = rows.select("cpt_code", "description").distinct()
    texts = per_text.groupBy("cpt_code").agg(
        F.count(F.lit(1)).alias("variants"),
        F.count_distinct(fold_text("description")).alias("folded_variants"),
        F.max(F.length("description")).alias("longest"),
    )
    hosp = rows.where(F.col("hospital_name").isNotNull()).groupBy("cpt_code").agg(
        F.count_distinct("hospital_name").alias("hospitals")
    )
    return texts.join(hosp, "cpt_code", "left").select(
        "cpt_code", "variants", "folded_variants", F.coalesce("hospitals", F.lit(0)).alias("hospitals"), "longest"
    )


def price_anomaly_flags(canon: DataFrame, min_rows: int = 5, threshold: float = 3.5) -> DataFrame:
    """Robust z-score of each price against its code: distance of ln(price)
    from the code's median log price in units of 1.4826 x MAD."""
    rows = canon.where(F.col("cpt_code").isNotNull() & (F.col("price") > 0)).select(
        "file_id", "line_no", "cpt_code", "price", F.log(F.col("price").cast("double")).alias("lp")
    )
    hist = rows.groupBy("cpt_code", "price").agg(F.count(F.lit(1)).alias("c")).withColumn(
        "lp", F.log(F.col("price").cast("double"))
    )
    med = exact_quantiles(hist, ["cpt_code"], "lp", {"m": 0.5}, weight="c").where(F.col("n") >= min_rows)
    dev = hist.join(med.select("cpt_code", "m"), "cpt_code").select(
        "cpt_code", F.abs(F.col("lp") - F.col("m")).alias("d"), "c"
    )
    dev_hist = dev.groupBy("cpt_code", "d").agg(F.sum("c").alias("c"))
    mad = exact_quantiles(dev_hist, ["cpt_code"], "d", {"mad": 0.5}, weight="c")
    stats = med.select("cpt_code", "m").join(mad.select("cpt_code", "mad"), "cpt_code")
    score = F.when(F.col("mad") != 0, F.abs(F.col("lp") - F.col("m")) / (1.4826 * F.col("mad")))
    return rows.join(stats, "cpt_code").select(
        "file_id", "line_no", "cpt_code", "price", score.alias("score"),
        (score > threshold).alias("flagged"),
    )


def lowest_prices(canon: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` cheapest rows per CPT code, unpriced rows last; exact
    re-deliveries (same file and line) count once.

    Re-deliveries share a rank, so rows are cut before they are deduplicated."""
    order = [F.asc_nulls_last("price"), F.asc("file_id"), F.asc("line_no")]
    rank = F.dense_rank().over(Window.partitionBy("cpt_code").orderBy(*order))
    rows = canon.where(F.col("cpt_code").isNotNull()).withColumn("rank", rank).where(F.col("rank") <= k)
    return rows.dropDuplicates(["cpt_code", "rank"]).select(
        "cpt_code", F.col("rank").cast("int").alias("rank"), "file_id", "line_no", "hospital_name", "price"
    )


def out_of_pocket(canon: DataFrame, benefits: DataFrame) -> DataFrame:
    """What a patient pays of each positive price under the benefits of its plan's kind.

    ``share_before`` is for a patient who has paid nothing this year,
    ``share_after`` for one who has just paid the whole deductible. Both are
    exact decimals until they are rounded to cents. Rows whose plan is of no
    kind keep their price and have no shares.
    """
    amounts = ["deductible", "copay", "coinsurance_percent", "out_of_pocket_max"]
    plans = benefits.select(
        F.explode("plan_names").alias("name"), F.struct("benefit_id", "plan_kind", *[F.col(c).cast("decimal(12,0)").alias(c) for c in amounts]).alias("b")
    )
    plans = plans.where("name is not null").groupBy(F.lower(strip_ws("name")).alias("plan_key")).agg(F.min_by("b", "b.benefit_id").alias("b"))
    rows = canon.where("price > 0").withColumn("plan_key", F.lower(strip_ws("plan_name")))
    rows = rows.join(broadcast_if_small(plans), "plan_key", "left").select("*", "b.*")
    hundredth = F.lit("0.01").cast("decimal(2,2)")
    own_part = F.least("price", "deductible")
    before = own_part + F.col("copay") + F.col("coinsurance_percent") * (F.col("price") - own_part) * hundredth
    after = F.col("copay") + F.col("coinsurance_percent") * F.col("price") * hundredth
    left = F.greatest(F.lit(0).cast("decimal(12,0)"), F.col("out_of_pocket_max") - F.col("deductible"))
    left = F.when(F.col("out_of_pocket_max").isNotNull(), left)

    def share(cost: Column, limit: Column) -> Column:
        return F.when(F.col("b").isNotNull(), F.round(F.least(F.col("price"), limit, cost), 2)).cast("decimal(18,2)")

    return rows.select(
        "file_id", "line_no", "hospital_name", "cpt_code", "plan_name", "price", "plan_kind",
        share(before, F.col("out_of_pocket_max")).alias("share_before"), share(after, left).alias("share_after"),
    )


def payer_head_to_head(canon: DataFrame, payers: DataFrame) -> DataFrame:
    """Every two payers compared on the services both have negotiated at one hospital.

    ``price_ratio`` is the geometric mean of the first payer's mean price over
    the second's, each service weighing the same. A service has at most one
    entry per payer of the list, so its pairs stay few at any size.
    """
    service = ["region", "hospital_name", "cpt_code"]
    priced = canon.where("price is not null and hospital_name is not null and cpt_code is not null")
    parts = price_parts(priced, [*service, "payer_name"]).withColumn("key", F.lower(strip_ws("payer_name")))
    parts = parts.join(broadcast_if_small(alias_keys(payers)), "key")
    means = parts.groupBy(*service, "payer_id").agg(mean_of_parts().alias("mean")).where("mean > 0")
    offers = means.groupBy(*service).agg(F.sort_array(F.collect_list(F.struct("payer_id", F.ln("mean").alias("log")))).alias("offers"))
    first = offers.select("offers", F.posexplode("offers").alias("place", "a"))
    rest = F.slice("offers", F.col("place") + 2, F.size("offers"))
    pairs = first.select("a", F.explode(rest).alias("b"))
    return pairs.groupBy(F.col("a.payer_id").alias("payer_a"), F.col("b.payer_id").alias("payer_b")).agg(
        F.count("*").alias("shared_services"), F.exp(F.avg(F.col("a.log") - F.col("b.log"))).alias("price_ratio")
    )
