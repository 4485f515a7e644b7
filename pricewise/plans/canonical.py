"""The canonical price table: tall-layout lines and system extracts stacked
into one schema with hospital, region, parsed price and CPT code.

This is the input of nearly every report. It is built lazily, so each report
reads only the columns it uses and its filters reach the Parquet scan; the
``combine_regions`` job lands it as a table for downstream consumers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewise.functions.codes import cpt_code
from pricewise.functions.prices import parse_price
from pricewise.session import broadcast_if_small, run_folder
from pricewise.sources.tables import read_table

CANONICAL_COLUMNS = [
    "file_id",
    "line_no",
    "hospital_name",
    "description",
    "setting",
    "payer_name",
    "plan_name",
    "price",
    "cpt_code",
    "region",
]

# Lineage columns available with ``lineage=True``: which layout a row came
# from, the file's hospital (tall layout only), and the raw price texts.
LINEAGE_COLUMNS = ["source", "hospital_id", "price_text", "cash_text"]


def file_dimension(price_files: DataFrame, hospitals: DataFrame) -> DataFrame:
    """One row per published file with its region, layout and hospital.

    Both inputs are manifests (a row per file, a row per hospital), so the
    hospital side is broadcast behind a size check.
    """
    hosp = hospitals.select("hospital_id", F.col("hospital_name").alias("file_hospital_name"))
    return price_files.select(
        "file_id", "hospital_id", F.col("region").alias("file_region"), "layout", "published_at",
        "version_date",
    ).join(broadcast_if_small(hosp), "hospital_id", "left")


def tall_rows(charge_lines: DataFrame, files: DataFrame, lineage: bool = False, checked: bool = False) -> DataFrame:
    """Canonical rows of tall-layout lines whose file is in the manifest.
    ``checked`` says ``files`` already went through the broadcast size check."""
    dim = files.select("file_id", "hospital_id", "file_region", "file_hospital_name")
    dim = dim if checked else broadcast_if_small(dim)
    joined = charge_lines.join(dim, "file_id", "inner")
    cols = [
        "file_id",
        "line_no",
        F.col("file_hospital_name").alias("hospital_name"),
        "description",
        "setting",
        "payer_name",
        "plan_name",
        parse_price("standard_charge_negotiated_dollar").alias("price"),
        cpt_code().alias("cpt_code"),
        F.col("file_region").alias("region"),
    ]
    if lineage:
        cols += [
            F.lit("tall").alias("source"),
            "hospital_id",
            F.col("standard_charge_negotiated_dollar").alias("price_text"),
            F.col("standard_charge_discounted_cash").alias("cash_text"),
        ]
    return joined.select(*cols)


def extract_rows(
    charge_extracts: DataFrame, files: DataFrame, lineage: bool = False, checked: bool = False
) -> DataFrame:
    """Canonical rows of multi-hospital system extracts in the manifest.
    ``checked`` says ``files`` already went through the broadcast size check."""
    dim = files.select("file_id", "file_region")
    dim = dim if checked else broadcast_if_small(dim)
    joined = charge_extracts.join(dim, "file_id", "inner")
    cols = [
        "file_id",
        F.col("row_number").alias("line_no"),
        "hospital_name",
        "description",
        F.col("in_out_patient").alias("setting"),
        "payer_name",
        "plan_name",
        parse_price("negotiated_price").alias("price"),
        F.when(F.col("code_type") == "CPT", F.col("cpt_code")).alias("cpt_code"),
        F.col("file_region").alias("region"),
    ]
    if lineage:
        cols += [
            F.lit("extract").alias("source"),
            F.lit(None).cast("bigint").alias("hospital_id"),
            F.col("negotiated_price").alias("price_text"),
            F.lit(None).cast("string").alias("cash_text"),
        ]
    return joined.select(*cols)


def combine_regions(
    charge_lines: DataFrame,
    charge_extracts: DataFrame,
    price_files: DataFrame,
    hospitals: DataFrame,
    lineage: bool = False,
) -> DataFrame:
    """Stack both layouts into the canonical table; repeated rows stay and
    rows naming a file that is not in the manifest are left out."""
    # One size check of the manifest serves both layouts; the broadcast mark
    # carries through each layout's projection of it.
    files = broadcast_if_small(file_dimension(price_files, hospitals))
    return tall_rows(charge_lines, files, lineage, checked=True).unionByName(
        extract_rows(charge_extracts, files, lineage, checked=True)
    )


def canonical(spark: SparkSession, base_dir: str, lineage: bool = False) -> DataFrame:
    """The canonical table over the landed tables in ``base_dir``."""
    return combine_regions(
        read_table(spark, base_dir, "charge_lines"),
        read_table(spark, base_dir, "charge_extracts"),
        read_table(spark, base_dir, "price_files"),
        read_table(spark, base_dir, "hospitals"),
        lineage=lineage,
    )


def combine_regions_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Land the canonical table, partitioned by region, and return it as read
    back. Partitioning by region lets regional lookups prune whole folders."""
    out = run_folder(spark, "canonical")
    canonical(spark, base_dir).write.mode("overwrite").partitionBy("region").parquet(out)
    return spark.read.parquet(out).select(*CANONICAL_COLUMNS)


# DuckDB SQL for the same canonical table over views named like the landed
# tables; report queries append their own SELECT to it. Used as an
# independent statement of what the Spark plans compute.
WHITE_SPACE_SQL = (
    r"[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)


def strip_sql(expr: str) -> str:
    return f"regexp_replace({expr}, '^{WHITE_SPACE_SQL}+|{WHITE_SPACE_SQL}+$', '', 'g')"


def price_sql(expr: str) -> str:
    s = strip_sql(expr)
    return (
        f"CASE WHEN regexp_matches({s}, '^[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?$') "
        f"THEN TRY_CAST({s} AS DECIMAL(18,6)) END"
    )


CPT_CODE_SQL = (
    "CASE WHEN l.code_1_type = 'CPT' THEN l.code_1 WHEN l.code_2_type = 'CPT' THEN l.code_2 "
    "WHEN l.code_3_type = 'CPT' THEN l.code_3 WHEN l.code_4_type = 'CPT' THEN l.code_4 END"
)

CANONICAL_SQL = f"""
WITH files AS (
  SELECT f.file_id, f.hospital_id, f.region, f.layout, h.hospital_name
  FROM price_files f LEFT JOIN hospitals h ON h.hospital_id = f.hospital_id
), canonical_lineage AS (
  SELECT l.file_id, l.line_no, f.hospital_name, l.description, l.setting, l.payer_name, l.plan_name,
         {price_sql('l.standard_charge_negotiated_dollar')} AS price,
         {CPT_CODE_SQL} AS cpt_code,
         f.region, 'tall' AS source, f.hospital_id,
         l.standard_charge_negotiated_dollar AS price_text,
         l.standard_charge_discounted_cash AS cash_text
  FROM charge_lines l JOIN files f ON f.file_id = l.file_id
  UNION ALL
  SELECT e.file_id, e.row_number, e.hospital_name, e.description, e.in_out_patient, e.payer_name,
         e.plan_name, {price_sql('e.negotiated_price')},
         CASE WHEN e.code_type = 'CPT' THEN e.cpt_code END, f.region, 'extract', NULL::BIGINT,
         e.negotiated_price, NULL::VARCHAR
  FROM charge_extracts e JOIN files f ON f.file_id = e.file_id
), canonical AS (
  SELECT file_id, line_no, hospital_name, description, setting, payer_name, plan_name, price,
         cpt_code, region
  FROM canonical_lineage
)
"""

COMBINE_REGIONS_SQL = CANONICAL_SQL + "SELECT * FROM canonical"
