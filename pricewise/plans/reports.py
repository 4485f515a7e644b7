"""Report jobs: each reads the landed tables in ``base_dir``, builds the
canonical table lazily and returns one report DataFrame.

Next to each job is a DuckDB statement of the same report over views named
like the landed tables; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewise.functions.prices import parse_price
from pricewise.operators import analytics as A
from pricewise.plans.canonical import CANONICAL_SQL, canonical, price_sql, strip_sql
from pricewise.sources.tables import read_table

MEAN_SQL = "CAST(SUM(price) AS DOUBLE) / NULLIF(COUNT(price), 0)"


def round2_sql(x: str) -> str:
    return f"round_even(({x}) * 100, 0) / 100"


def hospital_summary_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.hospital_summary(canonical(spark, base_dir))


HOSPITAL_SUMMARY_SQL = CANONICAL_SQL + f"""
SELECT hospital_name, MIN(region) AS region, {round2_sql(MEAN_SQL)} AS avg_price,
       COUNT(DISTINCT cpt_code) AS cpt_count, COUNT(DISTINCT payer_name) AS payer_count
FROM canonical WHERE hospital_name IS NOT NULL GROUP BY hospital_name
"""


def hospital_coverage_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.hospital_coverage(canonical(spark, base_dir))


HOSPITAL_COVERAGE_SQL = CANONICAL_SQL + f"""
SELECT hospital_name, {MEAN_SQL} AS avg_price, COUNT(DISTINCT cpt_code) AS cpt_count,
       MIN(region) AS region, MIN(region) || '-' || hospital_name AS label
FROM canonical WHERE hospital_name IS NOT NULL GROUP BY hospital_name
"""


def payer_region_summary_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.payer_region_summary(canonical(spark, base_dir))


PAYER_REGION_SUMMARY_SQL = CANONICAL_SQL + f"""
SELECT payer_name, region, {round2_sql(MEAN_SQL)} AS avg_price, COUNT(DISTINCT cpt_code) AS cpt_count
FROM canonical WHERE payer_name IS NOT NULL AND region IS NOT NULL GROUP BY payer_name, region
"""


def payer_region_pivot_job(spark: SparkSession, base_dir: str, payers: int = 10) -> DataFrame:
    """The payer-region summary spread into one mean-price column and one
    code-count column per region, for the first payers by name."""
    summary = A.payer_region_summary(canonical(spark, base_dir))
    regions = [r[0] for r in summary.select("region").distinct().orderBy("region").collect()]
    return A.payer_region_wide(summary, regions).orderBy("payer_name").limit(payers)


def payer_summary_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.payer_summary(canonical(spark, base_dir))


PAYER_SUMMARY_SQL = CANONICAL_SQL + f"""
SELECT payer_name, {round2_sql(MEAN_SQL)} AS avg_price, COUNT(DISTINCT cpt_code) AS cpt_count
FROM canonical WHERE payer_name IS NOT NULL GROUP BY payer_name
"""


def top_payers_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.top_payers(A.payer_summary(canonical(spark, base_dir)))


TOP_PAYERS_SQL = CANONICAL_SQL + f"""
, ps AS (
  SELECT payer_name, {round2_sql(MEAN_SQL)} AS avg_price, COUNT(DISTINCT cpt_code) AS cpt_count
  FROM canonical WHERE payer_name IS NOT NULL GROUP BY payer_name
)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY cpt_count DESC, payer_name) AS INTEGER) AS rank,
       payer_name, cpt_count, avg_price,
       CASE WHEN avg_price IS NOT NULL THEN '$' || format('{{:,.2f}}', avg_price) END AS avg_price_text
FROM ps ORDER BY cpt_count DESC, payer_name LIMIT 10
"""


def payer_hospital_avg_pivot_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.payer_hospital_avg(canonical(spark, base_dir))


PAYER_HOSPITAL_AVG_PIVOT_SQL = CANONICAL_SQL + f"""
SELECT payer_name, hospital_name, {round2_sql(MEAN_SQL)} AS avg_price
FROM canonical WHERE payer_name IS NOT NULL AND hospital_name IS NOT NULL
GROUP BY payer_name, hospital_name HAVING COUNT(price) > 0
"""


def payer_hospital_count_pivot_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.payer_hospital_counts(canonical(spark, base_dir))


_GRID_SQL = """
, keyed AS (SELECT * FROM canonical WHERE payer_name IS NOT NULL AND hospital_name IS NOT NULL),
grid AS (
  SELECT p.payer_name, h.hospital_name
  FROM (SELECT DISTINCT payer_name FROM keyed) p, (SELECT DISTINCT hospital_name FROM keyed) h
), cells AS (
  SELECT payer_name, hospital_name, COUNT(DISTINCT cpt_code) AS n, {mean} AS m
  FROM keyed GROUP BY payer_name, hospital_name
)
"""

PAYER_HOSPITAL_COUNT_PIVOT_SQL = CANONICAL_SQL + _GRID_SQL.format(mean=MEAN_SQL) + """
SELECT g.payer_name, g.hospital_name, COALESCE(c.n, 0) AS cpt_count
FROM grid g LEFT JOIN cells c USING (payer_name, hospital_name)
"""


def payer_hospital_matrix_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.payer_hospital_matrix(canonical(spark, base_dir))


PAYER_HOSPITAL_MATRIX_SQL = CANONICAL_SQL + _GRID_SQL.format(mean=MEAN_SQL) + f"""
SELECT g.payer_name, g.hospital_name,
       COALESCE(regexp_replace(CAST(CAST({round2_sql('c.m')} AS DECIMAL(20,2)) AS VARCHAR), '0$', ''),
                '0.0') || ' (' || CAST(COALESCE(c.n, 0) AS VARCHAR) || ')' AS cell
FROM grid g LEFT JOIN cells c USING (payer_name, hospital_name)
"""


def treatment_hospital_avg_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.treatment_hospital_avg(canonical(spark, base_dir))


TREATMENT_HOSPITAL_AVG_SQL = CANONICAL_SQL + f"""
SELECT description, hospital_name, {MEAN_SQL} AS avg_price FROM canonical
WHERE description IS NOT NULL AND hospital_name IS NOT NULL GROUP BY description, hospital_name
"""


def treatment_hospital_code_avg_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.treatment_hospital_code_avg(canonical(spark, base_dir))


_CODE_AVG_CTE = f"""
, thca AS (
  SELECT description, hospital_name, cpt_code, {MEAN_SQL} AS avg_price FROM canonical
  WHERE description IS NOT NULL AND hospital_name IS NOT NULL AND cpt_code IS NOT NULL
  GROUP BY description, hospital_name, cpt_code
)
"""

TREATMENT_HOSPITAL_CODE_AVG_SQL = CANONICAL_SQL + _CODE_AVG_CTE + "SELECT * FROM thca"


def cheapest_hospital_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.cheapest_hospital(A.treatment_hospital_avg(canonical(spark, base_dir)))


CHEAPEST_HOSPITAL_SQL = CANONICAL_SQL + f"""
, tha AS (
  SELECT description, hospital_name, {MEAN_SQL} AS avg_price FROM canonical
  WHERE description IS NOT NULL AND hospital_name IS NOT NULL GROUP BY description, hospital_name
)
SELECT description, hospital_name, avg_price FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY description
                               ORDER BY avg_price ASC NULLS LAST, hospital_name) AS r FROM tha
) WHERE r = 1
"""


def first_descriptions_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.first_descriptions(A.treatment_hospital_code_avg(canonical(spark, base_dir)))


_FIRST_DESC_CTE = """
, firsts AS (
  SELECT CAST(ROW_NUMBER() OVER (ORDER BY description) AS INTEGER) AS position, description
  FROM (SELECT DISTINCT description FROM thca ORDER BY description LIMIT 10)
)
"""

FIRST_DESCRIPTIONS_SQL = CANONICAL_SQL + _CODE_AVG_CTE + _FIRST_DESC_CTE + "SELECT * FROM firsts"


def procedure_comparison_job(spark: SparkSession, base_dir: str) -> DataFrame:
    code_avg = A.treatment_hospital_code_avg(canonical(spark, base_dir))
    return A.procedure_comparison(code_avg, A.first_descriptions(code_avg))


PROCEDURE_COMPARISON_SQL = CANONICAL_SQL + _CODE_AVG_CTE + _FIRST_DESC_CTE + """
, pc AS (
  SELECT cpt_code, hospital_name,
         CAST(SUM(CAST(avg_price AS DECIMAL(18,6))) AS DOUBLE) / COUNT(*) AS avg_price,
         COUNT(*) AS n_descriptions
  FROM thca WHERE description IN (SELECT description FROM firsts) AND avg_price IS NOT NULL
  GROUP BY cpt_code, hospital_name
)
SELECT *, '$' || format('{:,.2f}', avg_price) AS avg_price_text FROM pc
"""


def region_price_distribution_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.region_price_distribution(canonical(spark, base_dir))


REGION_PRICE_DISTRIBUTION_SQL = CANONICAL_SQL + """
, r AS (SELECT region, CAST(price AS DOUBLE) AS p FROM canonical
        WHERE region IS NOT NULL AND price IS NOT NULL AND price <= 1000),
q AS (
  SELECT region, COUNT(*) AS n, quantile_cont(p, 0.25) AS q1, quantile_cont(p, 0.5) AS median,
         quantile_cont(p, 0.75) AS q3 FROM r GROUP BY region
), b AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT b.region, b.n, b.q1, b.median, b.q3,
       MIN(CASE WHEN r.p >= b.lo THEN r.p END) AS low_whisker,
       MAX(CASE WHEN r.p <= b.hi THEN r.p END) AS high_whisker,
       COUNT(CASE WHEN r.p < b.lo OR r.p > b.hi THEN 1 END) AS outliers
FROM b JOIN r USING (region) GROUP BY b.region, b.n, b.q1, b.median, b.q3
"""


def price_dispersion_by_code_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.price_dispersion_by_code(canonical(spark, base_dir))


PRICE_DISPERSION_BY_CODE_SQL = CANONICAL_SQL + f"""
, m AS (
  SELECT cpt_code, hospital_name, {MEAN_SQL} AS avg_price FROM canonical
  WHERE cpt_code IS NOT NULL AND hospital_name IS NOT NULL GROUP BY cpt_code, hospital_name
  HAVING COUNT(price) > 0
)
SELECT cpt_code, COUNT(*) AS hospitals, MIN(avg_price) AS min_avg, MAX(avg_price) AS max_avg,
       CASE WHEN MIN(avg_price) > 0 THEN MAX(avg_price) / MIN(avg_price) END AS spread_ratio,
       arg_min(hospital_name, (avg_price, hospital_name)) AS cheapest_hospital
FROM m GROUP BY cpt_code
"""


def setting_price_gap_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.setting_price_gap(canonical(spark, base_dir))


SETTING_PRICE_GAP_SQL = CANONICAL_SQL + f"""
, c AS (
  SELECT hospital_name, cpt_code, price,
         CASE WHEN lower({strip_sql('setting')}) IN ('inpatient', 'ip') THEN 'in'
              WHEN lower({strip_sql('setting')}) IN ('outpatient', 'op') THEN 'out' END AS cls
  FROM canonical WHERE hospital_name IS NOT NULL AND cpt_code IS NOT NULL
), g AS (
  SELECT hospital_name, cpt_code,
         CAST(SUM(CASE WHEN cls = 'in' THEN price END) AS DOUBLE)
           / NULLIF(COUNT(CASE WHEN cls = 'in' THEN price END), 0) AS inpatient_avg,
         CAST(SUM(CASE WHEN cls = 'out' THEN price END) AS DOUBLE)
           / NULLIF(COUNT(CASE WHEN cls = 'out' THEN price END), 0) AS outpatient_avg
  FROM c GROUP BY hospital_name, cpt_code
)
SELECT *, CASE WHEN outpatient_avg > 0 THEN inpatient_avg / outpatient_avg END AS gap_ratio
FROM g WHERE inpatient_avg IS NOT NULL AND outpatient_avg IS NOT NULL
"""


def cash_vs_negotiated_job(spark: SparkSession, base_dir: str) -> DataFrame:
    tall = canonical(spark, base_dir, lineage=True).where(F.col("source") == "tall")
    return A.cash_vs_negotiated(tall.withColumn("cash", parse_price("cash_text")))


CASH_VS_NEGOTIATED_SQL = CANONICAL_SQL + f"""
, t AS (
  SELECT hospital_name, cpt_code, price, {price_sql('cash_text')} AS cash FROM canonical_lineage
  WHERE source = 'tall' AND hospital_name IS NOT NULL AND cpt_code IS NOT NULL
), g AS (
  SELECT hospital_name, cpt_code, {MEAN_SQL} AS negotiated_avg,
         CAST(SUM(cash) AS DOUBLE) / NULLIF(COUNT(cash), 0) AS cash_avg
  FROM t GROUP BY hospital_name, cpt_code
)
SELECT *, cash_avg < negotiated_avg AS cash_cheaper FROM g
WHERE negotiated_avg IS NOT NULL AND cash_avg IS NOT NULL
"""


def regional_code_price_rank_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.regional_code_price_rank(canonical(spark, base_dir))


_REGION_CODE_MEANS = f"""
, m AS (
  SELECT region, cpt_code, hospital_name, {MEAN_SQL} AS avg_price FROM canonical
  WHERE region IS NOT NULL AND cpt_code IS NOT NULL AND hospital_name IS NOT NULL
  GROUP BY region, cpt_code, hospital_name HAVING COUNT(price) > 0
)
"""

REGIONAL_CODE_PRICE_RANK_SQL = CANONICAL_SQL + _REGION_CODE_MEANS + """
SELECT region, cpt_code, hospital_name, avg_price,
       CAST(DENSE_RANK() OVER (PARTITION BY region, cpt_code ORDER BY avg_price) AS INTEGER) AS rank,
       COUNT(*) OVER (PARTITION BY region, cpt_code) AS hospitals
FROM m
"""


def hospital_price_index_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.hospital_price_index(canonical(spark, base_dir))


HOSPITAL_PRICE_INDEX_SQL = CANONICAL_SQL + _REGION_CODE_MEANS + """
, pos AS (SELECT * FROM m WHERE avg_price > 0),
med AS (SELECT region, cpt_code, median(avg_price) AS med, COUNT(*) AS n FROM pos GROUP BY region, cpt_code)
SELECT region, hospital_name,
       COUNT(CASE WHEN n >= 2 THEN 1 END) AS codes,
       exp(AVG(CASE WHEN n >= 2 THEN ln(avg_price / med) END)) AS price_index
FROM pos JOIN med USING (region, cpt_code) GROUP BY region, hospital_name
"""


def system_price_comparison_job(spark: SparkSession, base_dir: str) -> DataFrame:
    tall = canonical(spark, base_dir, lineage=True).where(F.col("source") == "tall")
    return A.system_price_comparison(tall, read_table(spark, base_dir, "hospitals"))


SYSTEM_PRICE_COMPARISON_SQL = CANONICAL_SQL + f"""
SELECT c.region, COALESCE(h.system_name, 'independent') AS system_group,
       COUNT(DISTINCT c.hospital_id) AS hospitals, COUNT(c.price) AS lines,
       CAST(SUM(c.price) AS DOUBLE) / NULLIF(COUNT(c.price), 0) AS avg_price
FROM canonical_lineage c JOIN hospitals h ON h.hospital_id = c.hospital_id
WHERE c.source = 'tall' GROUP BY 1, 2
"""


def unknown_codes_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.unknown_codes(canonical(spark, base_dir), read_table(spark, base_dir, "procedure_codes"))


UNKNOWN_CODES_SQL = CANONICAL_SQL + """
SELECT cpt_code, COUNT(*) AS rows, COUNT(DISTINCT hospital_name) AS hospitals,
       MIN(description) AS sample_description
FROM canonical c WHERE cpt_code IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM procedure_codes p WHERE p.code = c.cpt_code AND p.code_type = 'CPT')
GROUP BY cpt_code
"""


def code_coverage_by_hospital_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.code_coverage_by_hospital(
        canonical(spark, base_dir), read_table(spark, base_dir, "procedure_codes")
    )


CODE_COVERAGE_BY_HOSPITAL_SQL = CANONICAL_SQL + """
, cat AS (SELECT code, category FROM procedure_codes WHERE code_type = 'CPT'),
sizes AS (SELECT category, COUNT(DISTINCT code) AS catalogue_codes FROM cat GROUP BY category),
hosp AS (SELECT DISTINCT hospital_name FROM canonical WHERE hospital_name IS NOT NULL),
listed AS (
  SELECT c.hospital_name, cat.category, COUNT(DISTINCT cat.code) AS listed
  FROM canonical c JOIN cat ON cat.code = c.cpt_code
  WHERE c.hospital_name IS NOT NULL AND c.price IS NOT NULL GROUP BY 1, 2
)
SELECT h.hospital_name, s.category, COALESCE(l.listed, 0) AS listed, s.catalogue_codes,
       COALESCE(l.listed, 0) / s.catalogue_codes AS share
FROM hosp h CROSS JOIN sizes s LEFT JOIN listed l ON l.hospital_name = h.hospital_name AND l.category = s.category
"""


def payer_alias_resolution_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.payer_alias_resolution(canonical(spark, base_dir), read_table(spark, base_dir, "payers"))


_ALIAS_SQL = f"""
, spell AS (
  SELECT payer_id, payer_name AS s FROM payers
  UNION ALL SELECT payer_id, unnest(aliases) FROM payers
), akeys AS (
  SELECT lower({strip_sql('s')}) AS key, MIN(payer_id) AS payer_id FROM spell WHERE s IS NOT NULL GROUP BY 1
), amap AS (SELECT a.key, a.payer_id, p.payer_name AS canonical_name FROM akeys a JOIN payers p USING (payer_id))
"""

PAYER_ALIAS_RESOLUTION_SQL = CANONICAL_SQL + _ALIAS_SQL + f"""
SELECT c.payer_name, a.payer_id, a.canonical_name, COUNT(*) AS rows
FROM canonical c LEFT JOIN amap a ON a.key = lower({strip_sql('c.payer_name')})
WHERE c.payer_name IS NOT NULL GROUP BY 1, 2, 3
"""


def payer_market_share_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.payer_market_share(canonical(spark, base_dir), read_table(spark, base_dir, "payers"))


PAYER_MARKET_SHARE_SQL = CANONICAL_SQL + _ALIAS_SQL + f"""
, l AS (
  SELECT c.region, a.payer_id, COUNT(*) AS lines
  FROM canonical c LEFT JOIN amap a ON a.key = lower({strip_sql('c.payer_name')})
  WHERE c.price IS NOT NULL AND c.region IS NOT NULL GROUP BY 1, 2
)
SELECT region, payer_id, lines, lines / SUM(lines) OVER (PARTITION BY region) AS share FROM l
"""


def description_variants_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.description_variants(canonical(spark, base_dir))


def fold_sql(expr: str) -> str:
    from pricewise.plans.canonical import WHITE_SPACE_SQL

    return f"lower(regexp_replace({strip_sql(expr)}, '{WHITE_SPACE_SQL}+', ' ', 'g'))"


DESCRIPTION_VARIANTS_SQL = CANONICAL_SQL + f"""
SELECT cpt_code, COUNT(DISTINCT description) AS variants,
       COUNT(DISTINCT {fold_sql('description')}) AS folded_variants,
       COUNT(DISTINCT hospital_name) AS hospitals, CAST(MAX(length(description)) AS INTEGER) AS longest
FROM canonical WHERE cpt_code IS NOT NULL AND description IS NOT NULL GROUP BY cpt_code
"""


def price_anomaly_flags_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.price_anomaly_flags(canonical(spark, base_dir))


PRICE_ANOMALY_FLAGS_SQL = CANONICAL_SQL + """
, r AS (SELECT file_id, line_no, cpt_code, price, ln(CAST(price AS DOUBLE)) AS lp FROM canonical
        WHERE cpt_code IS NOT NULL AND price > 0),
m AS (SELECT cpt_code, median(lp) AS m FROM r GROUP BY cpt_code HAVING COUNT(*) >= 5),
d AS (SELECT cpt_code, median(abs(lp - m)) AS mad FROM r JOIN m USING (cpt_code) GROUP BY cpt_code)
SELECT r.file_id, r.line_no, r.cpt_code, r.price,
       CASE WHEN d.mad <> 0 THEN abs(r.lp - m.m) / (1.4826 * d.mad) END AS score,
       CASE WHEN d.mad <> 0 THEN abs(r.lp - m.m) / (1.4826 * d.mad) END > 3.5 AS flagged
FROM r JOIN m USING (cpt_code) JOIN d USING (cpt_code)
"""


def lowest_prices_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.lowest_prices(canonical(spark, base_dir))


LOWEST_PRICES_SQL = CANONICAL_SQL + """
, d AS (SELECT DISTINCT ON (file_id, line_no) * FROM canonical WHERE cpt_code IS NOT NULL)
SELECT cpt_code, CAST(rank AS INTEGER) AS rank, file_id, line_no, hospital_name, price FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY cpt_code ORDER BY price ASC NULLS LAST, file_id, line_no) AS rank
  FROM d
) WHERE rank <= 5
"""


def setting_mix_by_hospital_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """What services each hospital publishes prices for: the share of its
    priced lines that are inpatient, outpatient, both or other."""
    return A.setting_mix(canonical(spark, base_dir))


SETTING_MIX_BY_HOSPITAL_SQL = CANONICAL_SQL + f"""
, classed AS (
  SELECT hospital_name,
         CASE WHEN lower({strip_sql('setting')}) IN ('inpatient', 'ip') THEN 'inpatient'
              WHEN lower({strip_sql('setting')}) IN ('outpatient', 'op') THEN 'outpatient'
              WHEN lower({strip_sql('setting')}) = 'both' THEN 'both'
              ELSE 'other' END AS setting_class
  FROM canonical WHERE hospital_name IS NOT NULL AND price IS NOT NULL
), counts AS (
  SELECT hospital_name, setting_class, COUNT(*) AS lines FROM classed GROUP BY 1, 2
)
SELECT hospital_name, setting_class, lines,
       CAST(lines AS DOUBLE) / SUM(lines) OVER (PARTITION BY hospital_name) AS share
FROM counts
"""


def out_of_pocket_estimate_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """What a patient pays for each negotiated price, before and after the yearly deductible is met."""
    return A.out_of_pocket(canonical(spark, base_dir), read_table(spark, base_dir, "plan_benefits"))


OUT_OF_POCKET_ESTIMATE_SQL = CANONICAL_SQL + f"""
, names AS (SELECT benefit_id, lower({strip_sql('n')}) AS plan_key FROM (SELECT benefit_id, unnest(plan_names) AS n FROM plan_benefits))
, plans AS (
  SELECT k.plan_key, b.plan_kind, CAST(b.deductible AS DECIMAL(9,0)) AS d, CAST(b.copay AS DECIMAL(9,0)) AS c,
         CAST(b.coinsurance_percent AS DECIMAL(4,0)) AS r, CAST(b.out_of_pocket_max AS DECIMAL(9,0)) AS m
  FROM (SELECT plan_key, MIN(benefit_id) AS benefit_id FROM names GROUP BY 1) k JOIN plan_benefits b USING (benefit_id)
)
SELECT file_id, line_no, hospital_name, cpt_code, plan_name, price, plan_kind,
  CAST(CASE WHEN plan_kind IS NOT NULL THEN round(LEAST(price, m, LEAST(price, d) + c + r * (price - LEAST(price, d)) * 0.01), 2) END AS DECIMAL(18,2)) AS share_before,
  CAST(CASE WHEN plan_kind IS NOT NULL THEN round(LEAST(price, CASE WHEN m IS NOT NULL THEN GREATEST(0, m - d) END, c + r * price * 0.01), 2) END AS DECIMAL(18,2)) AS share_after
FROM canonical LEFT JOIN plans ON plan_key = lower({strip_sql('plan_name')})
WHERE price > 0
"""


def payer_head_to_head_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which of two insurers gets lower prices for the same services at the same hospitals."""
    return A.payer_head_to_head(canonical(spark, base_dir), read_table(spark, base_dir, "payers"))


PAYER_HEAD_TO_HEAD_SQL = CANONICAL_SQL + _ALIAS_SQL + f"""
, means AS (
  SELECT c.region, c.hospital_name, c.cpt_code, a.payer_id, CAST(SUM(c.price) AS DOUBLE) / COUNT(*) AS mean
  FROM canonical c JOIN amap a ON a.key = lower({strip_sql('c.payer_name')})
  WHERE c.price IS NOT NULL AND c.hospital_name IS NOT NULL AND c.cpt_code IS NOT NULL GROUP BY 1, 2, 3, 4
)
SELECT x.payer_id AS payer_a, y.payer_id AS payer_b, COUNT(*) AS shared_services, exp(AVG(ln(x.mean / y.mean))) AS price_ratio
FROM means x JOIN means y
  ON x.region IS NOT DISTINCT FROM y.region AND x.hospital_name = y.hospital_name AND x.cpt_code = y.cpt_code AND x.payer_id < y.payer_id
WHERE x.mean > 0 AND y.mean > 0 GROUP BY 1, 2
"""
