"""Profiling and conforming jobs over the raw and canonical tables, each with
a DuckDB statement of its result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricewise.functions.codes import cpt_code, cpt_slot, pad_code
from pricewise.functions.prices import parse_price
from pricewise.functions.text import fold_text, strip_ws
from pricewise.operators import cleaning as CL
from pricewise.operators import profiling as P
from pricewise.operators.analytics import catalogue_cpt
from pricewise.plans.canonical import (
    CANONICAL_COLUMNS,
    CANONICAL_SQL,
    CPT_CODE_SQL,
    canonical,
    price_sql,
    strip_sql,
)
from pricewise.plans.reports import fold_sql
from pricewise.session import broadcast_if_small
from pricewise.sources.tables import file_columns, read_table


def coerce_price_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Negotiated dollar text next to the number it parses to."""
    lines = read_table(spark, base_dir, "charge_lines")
    return lines.select(
        "file_id",
        "line_no",
        F.col("standard_charge_negotiated_dollar").alias("price_text"),
        parse_price("standard_charge_negotiated_dollar").alias("price"),
    )


COERCE_PRICE_SQL = f"""
SELECT file_id, line_no, standard_charge_negotiated_dollar AS price_text,
       {price_sql('standard_charge_negotiated_dollar')} AS price
FROM charge_lines
"""


def extract_cpt_code_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first code slot typed exactly ``CPT`` and its code, per line."""
    lines = read_table(spark, base_dir, "charge_lines")
    return lines.select("file_id", "line_no", cpt_slot().alias("cpt_slot"), cpt_code().alias("cpt_code"))


EXTRACT_CPT_CODE_SQL = f"""
SELECT file_id, line_no,
       CAST(CASE WHEN code_1_type = 'CPT' THEN 1 WHEN code_2_type = 'CPT' THEN 2
                 WHEN code_3_type = 'CPT' THEN 3 WHEN code_4_type = 'CPT' THEN 4 END AS INTEGER) AS cpt_slot,
       {CPT_CODE_SQL.replace('l.', '')} AS cpt_code
FROM charge_lines
"""


def strip_payer_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each payer spelling with its white-space-stripped form."""
    lines = read_table(spark, base_dir, "charge_lines").where(F.col("payer_name").isNotNull())
    return (
        lines.groupBy("payer_name")
        .agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("stripped", strip_ws("payer_name"))
        .select("payer_name", "stripped", (F.col("stripped") != F.col("payer_name")).alias("changed"), "rows")
    )


STRIP_PAYER_SQL = f"""
SELECT payer_name, {strip_sql('payer_name')} AS stripped,
       {strip_sql('payer_name')} <> payer_name AS changed, COUNT(*) AS rows
FROM charge_lines WHERE payer_name IS NOT NULL GROUP BY payer_name
"""


def normalize_setting_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """How each setting value of both layouts maps under normalization."""
    lines = read_table(spark, base_dir, "charge_lines").select("setting")
    extracts = read_table(spark, base_dir, "charge_extracts").select(F.col("in_out_patient").alias("setting"))
    counts = lines.unionByName(extracts).groupBy("setting").agg(F.count(F.lit(1)).alias("rows"))
    return counts.select("setting", CL.normalize_setting(F.col("setting")).alias("normalized"), "rows")


NORMALIZE_SETTING_SQL = """
SELECT setting,
       CASE WHEN setting = 'Outpatient' THEN 'outpatient' WHEN setting = 'Inpatient' THEN 'inpatient'
            ELSE setting END AS normalized,
       COUNT(*) AS rows
FROM (SELECT setting FROM charge_lines UNION ALL SELECT in_out_patient FROM charge_extracts)
GROUP BY setting
"""


def sanitize_column_names_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Safe names for the columns that the files of both raw layouts have,
    flagging those that would share a name when saved."""
    rows = []
    for table in ("charge_lines", "charge_extracts"):
        cols = file_columns(spark, base_dir, table)
        safe = [CL.safe_name(c) for c in cols]
        rows += [(table, i + 1, c, s, safe.count(s) > 1) for i, (c, s) in enumerate(zip(cols, safe))]
    schema = "table_name string, position int, column_name string, safe_name string, collision boolean"
    return spark.createDataFrame(rows, schema)


def profile_schema_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Position, name, type and present values of every raw column."""
    return P.profile_schema(read_table(spark, base_dir, "charge_lines"), "charge_lines").unionByName(
        P.profile_schema(read_table(spark, base_dir, "charge_extracts"), "charge_extracts")
    )


def profile_nulls_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing values per canonical column, before and after price parsing."""
    canon = canonical(spark, base_dir, lineage=True)
    return P.null_counts(canon, CANONICAL_COLUMNS, raw={"price": "price_text"})


PROFILE_NULLS_SQL = CANONICAL_SQL + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, COUNT(*) FILTER (WHERE {'price_text' if c == 'price' else c} IS NULL) "
    f"AS raw_nulls, COUNT(*) FILTER (WHERE {c} IS NULL) AS nulls FROM canonical_lineage"
    for c in CANONICAL_COLUMNS
)

SAMPLE_SIZE = 10_000
SAMPLE_SEED = 1


def _sampled(canon: DataFrame, n: int, seed: int) -> DataFrame:
    return P.sample_exact(canon, n, seed, ["file_id", "line_no"])


def profile_distinct_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct non-null values per canonical column, on the whole table and
    on the fixed seeded sample."""
    canon = canonical(spark, base_dir)
    whole = P.distinct_counts(canon, CANONICAL_COLUMNS, "distinct_all")
    sample = P.distinct_counts(_sampled(canon, SAMPLE_SIZE, SAMPLE_SEED), CANONICAL_COLUMNS, "distinct_sample")
    return whole.join(sample, "column_name")


_SAMPLE_CTE = f"""
, sampled AS (
  SELECT * FROM (SELECT DISTINCT ON (file_id, line_no) * FROM canonical)
  ORDER BY md5(concat_ws(':', '{{seed}}', file_id, line_no)), file_id, line_no LIMIT {{n}}
)
"""

PROFILE_DISTINCT_SQL = (
    CANONICAL_SQL
    + _SAMPLE_CTE.format(seed=SAMPLE_SEED, n=SAMPLE_SIZE)
    + " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, (SELECT COUNT(DISTINCT {c}) FROM canonical) AS distinct_all, "
        f"(SELECT COUNT(DISTINCT {c}) FROM sampled) AS distinct_sample"
        for c in CANONICAL_COLUMNS
    )
)


def sample_exact_job(
    spark: SparkSession, base_dir: str, n: int = SAMPLE_SIZE, seed: int = SAMPLE_SEED
) -> DataFrame:
    """A seeded sample of exactly ``n`` canonical rows, the same under any
    partitioning."""
    return _sampled(canonical(spark, base_dir), n, seed).select(
        "file_id", "line_no", "hospital_name", "description", "price", "cpt_code", "region"
    )


SAMPLE_EXACT_SQL = CANONICAL_SQL + _SAMPLE_CTE.format(seed=SAMPLE_SEED, n=SAMPLE_SIZE) + """
SELECT file_id, line_no, hospital_name, description, price, cpt_code, region FROM sampled
"""

CATEGORICAL = ["setting", "region", "plan_name", "payer_name"]


def value_counts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Frequencies of the categorical canonical columns."""
    return P.value_counts(canonical(spark, base_dir), CATEGORICAL).select(
        "column_name", "value", "rows", F.col("rank").cast("int").alias("rank")
    )


VALUE_COUNTS_SQL = CANONICAL_SQL + """
, long AS (""" + " UNION ALL ".join(f"SELECT '{c}' AS column_name, {c} AS value FROM canonical" for c in CATEGORICAL) + """),
counts AS (SELECT column_name, value, COUNT(*) AS rows FROM long WHERE value IS NOT NULL GROUP BY 1, 2)
SELECT column_name, value, rows,
       CAST(ROW_NUMBER() OVER (PARTITION BY column_name ORDER BY rows DESC, value) AS INTEGER) AS rank
FROM counts
"""


def duplicate_count_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact and content copies per file, over both raw layouts."""
    lines = P.duplicate_counts(read_table(spark, base_dir, "charge_lines"), "file_id", ["line_no", "received_at"])
    extracts = P.duplicate_counts(read_table(spark, base_dir, "charge_extracts"), "file_id", ["row_number"])
    return lines.unionByName(extracts).groupBy("file_id").agg(
        F.sum("rows").alias("rows"),
        F.sum("exact_copies").alias("exact_copies"),
        F.sum("content_copies").alias("content_copies"),
    )


def _dup_sql(table: str, ignore: list[str], cols: list[str]) -> str:
    content = ", ".join(c for c in cols if c not in ignore)
    allc = ", ".join(cols)
    return f"""
  SELECT file_id, COUNT(*) AS rows,
         COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT {allc} FROM {table} t2 WHERE t2.file_id = t.file_id))
           AS exact_copies,
         COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT {content} FROM {table} t3 WHERE t3.file_id = t.file_id))
           AS content_copies
  FROM {table} t GROUP BY file_id"""


def duplicate_count_sql() -> str:
    from pricewise.sources.tables import CHARGE_EXTRACTS, CHARGE_LINES

    lines = _dup_sql("charge_lines", ["line_no", "received_at"], CHARGE_LINES.fieldNames())
    extracts = _dup_sql("charge_extracts", ["row_number"], CHARGE_EXTRACTS.fieldNames())
    return f"""
SELECT file_id, SUM(rows)::BIGINT AS rows, SUM(exact_copies)::BIGINT AS exact_copies,
       SUM(content_copies)::BIGINT AS content_copies
FROM ({lines} UNION ALL {extracts}) GROUP BY file_id
"""


DUPLICATE_COUNT_SQL = duplicate_count_sql()

_CONTENT = ["hospital_name", "description", "setting", "payer_name", "plan_name", "price", "cpt_code", "region"]


def drop_duplicates_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whole-row distinct canonical rows, each with its earliest copy by file
    and line and how many rows it stands for."""
    return CL.first_copies(canonical(spark, base_dir), _CONTENT, ["file_id", "line_no"])


DROP_DUPLICATES_SQL = CANONICAL_SQL + f"""
SELECT {', '.join(_CONTENT)},
       arg_min(file_id, (file_id, line_no)) AS first_file_id,
       arg_min(line_no, (file_id, line_no)) AS first_line_no,
       COUNT(*) AS copies
FROM canonical GROUP BY ALL
"""


def distinct_values_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct raw hospital names in first-seen order, NULL included."""
    return P.first_seen(read_table(spark, base_dir, "charge_lines"), "hospital_name", ["file_id", "line_no"])


DISTINCT_VALUES_SQL = """
SELECT hospital_name, CAST(ROW_NUMBER() OVER (ORDER BY first_file_id, first_line_no) AS INTEGER) AS position,
       first_file_id, first_line_no
FROM (SELECT hospital_name, arg_min(file_id, (file_id, line_no)) AS first_file_id,
             arg_min(line_no, (file_id, line_no)) AS first_line_no
      FROM charge_lines GROUP BY hospital_name)
"""


def facet_options_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Filter choices: ``All`` first, then the sorted distinct regions and
    stripped payer names."""
    canon = canonical(spark, base_dir)
    values = canon.select(F.lit("region").alias("facet"), F.col("region").alias("option")).unionByName(
        canon.select(F.lit("payer").alias("facet"), strip_ws("payer_name").alias("option"))
    )
    distinct = values.where(F.col("option").isNotNull()).distinct()
    ranked = distinct.select(
        "facet", (F.row_number().over(Window.partitionBy("facet").orderBy("option")) + 1).alias("position"), "option"
    )
    alls = spark.createDataFrame([("region", 1, "All"), ("payer", 1, "All")], "facet string, position int, option string")
    return alls.unionByName(ranked.select("facet", F.col("position").cast("int").alias("position"), "option"))


FACET_OPTIONS_SQL = CANONICAL_SQL + f"""
, v AS (
  SELECT DISTINCT 'region' AS facet, region AS option FROM canonical WHERE region IS NOT NULL
  UNION SELECT DISTINCT 'payer', {strip_sql('payer_name')} FROM canonical WHERE payer_name IS NOT NULL
)
SELECT 'region' AS facet, 1 AS position, 'All' AS option
UNION ALL SELECT 'payer', 1, 'All'
UNION ALL SELECT facet, CAST(ROW_NUMBER() OVER (PARTITION BY facet ORDER BY option) + 1 AS INTEGER), option FROM v
"""


def extract_code_repair_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Restore leading zeros that spreadsheets dropped from extract CPT codes,
    accepting a repair only when the catalogue knows the code."""
    ext = read_table(spark, base_dir, "charge_extracts")
    raw = ext.where((F.col("code_type") == "CPT") & F.col("cpt_code").isNotNull()).select(
        F.col("cpt_code").alias("raw_code")
    ).distinct()
    cand = raw.withColumn("_cand", pad_code(strip_ws("raw_code")))
    known = broadcast_if_small(
        catalogue_cpt(read_table(spark, base_dir, "procedure_codes")).select(F.col("code").alias("_cand"))
    ).withColumn("_known", F.lit(True))
    joined = cand.join(known, "_cand", "left")
    repaired = F.when(F.col("_known"), F.col("_cand"))
    return joined.select(
        "raw_code", repaired.alias("repaired_code"), (~repaired.eqNullSafe(F.col("raw_code"))).alias("changed")
    )


EXTRACT_CODE_REPAIR_SQL = f"""
, c AS (
  SELECT raw_code, CASE WHEN regexp_matches(s, '^[0-9]+$') AND length(s) < 5 THEN lpad(s, 5, '0') ELSE s END AS cand
  FROM (SELECT raw_code, {strip_sql('raw_code')} AS s FROM raw)
)
SELECT c.raw_code, k.code AS repaired_code, k.code IS DISTINCT FROM c.raw_code AS changed
FROM c LEFT JOIN (SELECT DISTINCT code FROM procedure_codes WHERE code_type = 'CPT') k ON k.code = c.cand
"""
EXTRACT_CODE_REPAIR_SQL = (
    "WITH raw AS (SELECT DISTINCT cpt_code AS raw_code FROM charge_extracts "
    "WHERE code_type = 'CPT' AND cpt_code IS NOT NULL)" + EXTRACT_CODE_REPAIR_SQL
)


def extract_hospital_resolution_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Match hospital names written in system extracts to hospital records of
    the file's region by folded name; several matches are flagged."""
    ext = read_table(spark, base_dir, "charge_extracts")
    files = read_table(spark, base_dir, "price_files").select("file_id", F.col("region").alias("_region"))
    pairs = ext.groupBy("file_id", "hospital_name").agg(F.count(F.lit(1)).alias("rows"))
    pairs = pairs.join(broadcast_if_small(files), "file_id", "left").withColumn("_key", fold_text("hospital_name"))
    hosp = read_table(spark, base_dir, "hospitals").select(
        F.col("region").alias("_region"), fold_text("hospital_name").alias("_key"), "hospital_id"
    )
    matches = hosp.groupBy("_region", "_key").agg(
        F.min("hospital_id").alias("hospital_id"), F.count(F.lit(1)).alias("_m")
    )
    return pairs.join(broadcast_if_small(matches), ["_region", "_key"], "left").select(
        "file_id",
        "hospital_name",
        "hospital_id",
        F.coalesce(F.col("_m") > 1, F.lit(False)).alias("ambiguous"),
        "rows",
    )


EXTRACT_HOSPITAL_RESOLUTION_SQL = f"""
WITH pairs AS (
  SELECT e.file_id, e.hospital_name, COUNT(*) AS rows FROM charge_extracts e GROUP BY 1, 2
), m AS (
  SELECT region, {fold_sql('hospital_name')} AS k, MIN(hospital_id) AS hospital_id, COUNT(*) AS n
  FROM hospitals GROUP BY 1, 2
)
SELECT p.file_id, p.hospital_name, m.hospital_id, COALESCE(m.n > 1, false) AS ambiguous, p.rows
FROM pairs p LEFT JOIN price_files f ON f.file_id = p.file_id
LEFT JOIN m ON m.region = f.region AND m.k = {fold_sql('p.hospital_name')}
"""


def percent_rate_estimates_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dollar estimates of percentage-of-charges rates from the gross charge,
    checked against the stated estimate. Arithmetic stays exact decimal:
    ``gross * pct / 100`` rounded half up to cents is ``round(gross * pct)``
    in hundredths."""
    lines = read_table(spark, base_dir, "charge_lines").dropDuplicates(["file_id", "line_no"])
    pct = parse_price("standard_charge_negotiated_percentage")
    gross = parse_price("standard_charge_gross")
    rows = lines.select(
        "file_id",
        "line_no",
        pct.alias("percentage"),
        gross.alias("gross"),
        parse_price("estimated_amount").alias("stated"),
    ).where(F.col("percentage").isNotNull())
    computed = (F.round(F.col("gross") * F.col("percentage"), 0) * F.lit(0.01).cast("decimal(3,2)")).try_cast(
        "decimal(18,2)"
    )
    rows = rows.withColumn("computed", computed)
    differs = (
        F.col("computed").isNotNull()
        & F.col("stated").isNotNull()
        & (F.abs(F.col("computed") - F.col("stated")) > F.lit(0.01).cast("decimal(3,2)"))
    )
    return rows.select("file_id", "line_no", "percentage", "gross", "computed", "stated", differs.alias("differs"))


PERCENT_RATE_ESTIMATES_SQL = f"""
WITH l AS (
  SELECT DISTINCT ON (file_id, line_no) file_id, line_no,
         {price_sql('standard_charge_negotiated_percentage')} AS percentage,
         {price_sql('standard_charge_gross')} AS gross,
         {price_sql('estimated_amount')} AS stated
  FROM charge_lines
), c AS (
  SELECT *, TRY_CAST(ROUND(CAST(gross AS DECIMAL(38,6)) * CAST(percentage AS DECIMAL(38,6)), 0) * 0.01 AS DECIMAL(18,2)) AS computed FROM l
  WHERE percentage IS NOT NULL
)
SELECT file_id, line_no, percentage, gross, computed, stated,
       computed IS NOT NULL AND stated IS NOT NULL AND abs(computed - stated) > 0.01 AS differs
FROM c
"""



def _profile_schema_sql() -> str:
    from pricewise.sources.tables import CHARGE_EXTRACTS, CHARGE_LINES

    parts = []
    for table, schema in (("charge_lines", CHARGE_LINES), ("charge_extracts", CHARGE_EXTRACTS)):
        for i, f in enumerate(schema.fields):
            parts.append(
                f"SELECT '{table}' AS table_name, {i + 1} AS position, '{f.name}' AS column_name, "
                f"'{f.dataType.simpleString()}' AS data_type, COUNT({f.name}) AS non_null, "
                f"COUNT(*) AS total_rows FROM {table}"
            )
    return " UNION ALL ".join(parts)


PROFILE_SCHEMA_SQL = _profile_schema_sql()

SANITIZE_COLUMN_NAMES_SQL = """
WITH c AS (
  SELECT table_name, CAST(column_index AS INTEGER) AS position, column_name,
         regexp_replace(column_name, '[ ,;{}()\n\t=]', '_', 'g') AS safe_name
  FROM duckdb_columns() WHERE table_name IN ('charge_lines', 'charge_extracts')
)
SELECT *, COUNT(*) OVER (PARTITION BY table_name, safe_name) > 1 AS collision FROM c
"""
