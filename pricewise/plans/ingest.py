"""Ingest jobs: conform price rows under a region's null policy, and publish
canonical rows as catalog tables.

The three null policies change answers downstream, so each is its own job:
``zero`` fills missing values with zero (lowers means, wins cheapest-price
questions), ``drop`` removes incomplete rows, ``keep`` leaves them.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewise.operators import cleaning as CL
from pricewise.plans.canonical import CANONICAL_SQL, canonical, extract_rows, file_dimension, price_sql
from pricewise.session import run_folder
from pricewise.sources.tables import read_table

CONFORMED = ["hospital_name", "description", "setting", "payer_name", "plan_name", "price", "cpt_code", "region"]


def _tall(spark: SparkSession, base_dir: str) -> DataFrame:
    return canonical(spark, base_dir, lineage=True).where(F.col("source") == "tall")


def _null_count(df: DataFrame, cols: list[str]) -> F.Column:
    """Rows with at least one NULL in ``cols``."""
    any_null = None
    for c in cols:
        n = F.col(c).isNull()
        any_null = n if any_null is None else any_null | n
    return F.count_if(any_null)


def _policy_report(rows: DataFrame, stage: str) -> DataFrame:
    """One report row: rows, rows holding a NULL and whole-row duplicates."""
    return rows.agg(
        F.count(F.lit(1)).alias("rows"),
        _null_count(rows, CONFORMED).alias("null_rows"),
        (F.count(F.lit(1)) - F.count_distinct(F.struct(*CONFORMED))).alias("duplicates"),
    ).select(F.lit(stage).alias("stage"), "rows", "null_rows", "duplicates")


def zero_fill(rows: DataFrame) -> DataFrame:
    """CPT rows, settings normalized, every NULL filled with zero, whole-row
    duplicates removed."""
    coded = rows.where(F.col("cpt_code").isNotNull()).select(*CONFORMED)
    normalized = coded.withColumn("setting", CL.normalize_setting(F.col("setting")))
    return CL.fill_zero(normalized, CONFORMED).distinct()


def ingest_tall_zero_fill_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Land the zero-fill conformed table with a report of NULL rows and
    duplicates before and after."""
    tall = _tall(spark, base_dir)
    out = run_folder(spark, "conformed_zero_fill")
    zero_fill(tall).write.mode("overwrite").parquet(f"{out}/table")
    landed = spark.read.parquet(f"{out}/table")
    before = tall.where(F.col("cpt_code").isNotNull()).select(*CONFORMED)
    report = _policy_report(before, "before").unionByName(_policy_report(landed, "after"))
    report.write.mode("overwrite").parquet(f"{out}/report")
    return landed


INGEST_TALL_ZERO_FILL_SQL = CANONICAL_SQL + """
SELECT DISTINCT COALESCE(hospital_name, '0') AS hospital_name, COALESCE(description, '0') AS description,
       COALESCE(CASE WHEN setting = 'Outpatient' THEN 'outpatient' WHEN setting = 'Inpatient' THEN 'inpatient'
                     ELSE setting END, '0') AS setting,
       COALESCE(payer_name, '0') AS payer_name, COALESCE(plan_name, '0') AS plan_name,
       COALESCE(price, 0) AS price, cpt_code, COALESCE(region, '0') AS region
FROM canonical_lineage WHERE source = 'tall' AND cpt_code IS NOT NULL
"""


def drop_nulls_per_file(rows: DataFrame) -> DataFrame:
    """Rows with every conformed value present, deduplicated within each file;
    equal rows of different files all stay."""
    keyed = rows.select("file_id", *CONFORMED)
    return CL.drop_null_rows(keyed, CONFORMED).distinct()


def ingest_tall_drop_nulls_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Land the drop-policy conformed table with a per-file report of rows
    dropped for NULLs and for duplicates, and duplicates across files."""
    tall = _tall(spark, base_dir)
    out = run_folder(spark, "conformed_drop_nulls")
    drop_nulls_per_file(tall).write.mode("overwrite").parquet(f"{out}/table")
    landed = spark.read.parquet(f"{out}/table")
    complete = CL.drop_null_rows(tall.select("file_id", *CONFORMED), CONFORMED)
    before = tall.groupBy("file_id").agg(F.count(F.lit(1)).alias("rows"))
    kept = complete.groupBy("file_id").agg(F.count(F.lit(1)).alias("complete"))
    after = landed.groupBy("file_id").agg(F.count(F.lit(1)).alias("landed"))
    cross = (
        landed.groupBy(*CONFORMED)
        .agg(F.count(F.lit(1)).alias("_files"))
        .agg(F.coalesce(F.sum(F.col("_files") - 1), F.lit(0)).alias("cross_file_duplicates"))
    )
    cross.write.mode("overwrite").parquet(f"{out}/cross_file_report")
    report = (
        before.join(kept, "file_id", "left")
        .join(after, "file_id", "left")
        .select(
            "file_id",
            (F.col("rows") - F.coalesce("complete", F.lit(0))).alias("dropped_for_nulls"),
            (F.coalesce("complete", F.lit(0)) - F.coalesce("landed", F.lit(0))).alias("dropped_duplicates"),
        )
    )
    report.write.mode("overwrite").parquet(f"{out}/report")
    return landed.select("file_id", *CONFORMED)


INGEST_TALL_DROP_NULLS_SQL = CANONICAL_SQL + f"""
SELECT DISTINCT file_id, {', '.join(CONFORMED)} FROM canonical_lineage
WHERE source = 'tall' AND {' AND '.join(f'{c} IS NOT NULL' for c in CONFORMED)}
"""


def keep_nulls(extracts: DataFrame) -> DataFrame:
    """Extract rows typed exactly CPT, NULLs kept, exact repeats removed;
    codes stay as delivered (lost leading zeros are not restored here)."""
    return extracts.select(*CONFORMED).distinct()


def ingest_extracts_keep_nulls_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Land the keep-policy conformed table of system extracts."""
    ext = read_table(spark, base_dir, "charge_extracts").where(F.col("code_type") == "CPT")
    files = file_dimension(read_table(spark, base_dir, "price_files"), read_table(spark, base_dir, "hospitals"))
    out = run_folder(spark, "conformed_keep_nulls")
    keep_nulls(extract_rows(ext, files)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


INGEST_EXTRACTS_KEEP_NULLS_SQL = f"""
SELECT DISTINCT e.hospital_name, e.description, e.in_out_patient AS setting, e.payer_name, e.plan_name,
       {price_sql('e.negotiated_price')} AS price, e.cpt_code, f.region
FROM charge_extracts e JOIN price_files f ON f.file_id = e.file_id WHERE e.code_type = 'CPT'
"""


def table_name_for(prefix: str, value: str) -> str:
    """A catalog-safe table name: lower case letters, digits and ``_``."""
    return f"{prefix}_{re.sub(r'[^0-9a-z]+', '_', value.lower()).strip('_')}"


def region_table_names(prefix: str, regions: list[str]) -> dict[str, str]:
    """The catalog table of each region; two regions that would share one are
    an error, because the second would replace the first."""
    names = {region: table_name_for(prefix, region) for region in regions}
    if len(set(names.values())) < len(names):
        raise ValueError(f"regions share a table name: {sorted(names)}")
    return names


def publish_table(df: DataFrame, name: str, path: str, fmt: str = "parquet", partition_by: list[str] | None = None) -> None:
    """Create or replace catalog table ``name`` stored at ``path``. A fresh
    path per run avoids clashing with a folder left by an earlier session."""
    spark = df.sparkSession
    spark.sql("DROP TABLE IF EXISTS IDENTIFIER(:t)", args={"t": name})
    writer = df.write.mode("overwrite").format(fmt).option("path", path)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(name)


def preview_table(spark: SparkSession, name: str, order: list[str] | None = None, n: int = 10) -> DataFrame:
    """Ten rows of a saved table through SQL, optionally in a given order."""
    order_sql = f" ORDER BY {', '.join(order)}" if order else ""
    return spark.sql(f"SELECT * FROM IDENTIFIER(:t){order_sql} LIMIT {int(n)}", args={"t": name})


def table_publish_preview_job(spark: SparkSession, base_dir: str, table: str = "canonical_prices") -> DataFrame:
    """Save the canonical rows as a catalog table, replacing any earlier one,
    and preview ten rows ordered by file and line."""
    publish_table(canonical(spark, base_dir), table, run_folder(spark, table))
    return preview_table(spark, table, ["file_id", "line_no"]).select(
        "file_id", "line_no", "hospital_name", "description", "price", "cpt_code", "region"
    )


TABLE_PUBLISH_PREVIEW_SQL = CANONICAL_SQL + """
SELECT file_id, line_no, hospital_name, description, price, cpt_code, region FROM canonical
ORDER BY file_id, line_no LIMIT 10
"""


def publish_regions_job(spark: SparkSession, base_dir: str, prefix: str = "prices") -> DataFrame:
    """One catalog table per region, with the price column under its source
    name and column names made safe; each table is previewed after saving.

    The canonical rows are landed once, partitioned by region, so each
    region's table is written from a pruned read of its own folder.
    """
    root = run_folder(spark, "regions")
    canonical(spark, base_dir).where(F.col("region").isNotNull()).write.partitionBy("region").parquet(f"{root}/landed")
    landed = spark.read.parquet(f"{root}/landed")
    regions = [r[0] for r in landed.select("region").distinct().orderBy("region").collect()]
    counts = []
    for region, name in region_table_names(prefix, regions).items():
        rows = CL.sanitize_columns(
            landed.where(F.col("region") == region).withColumnRenamed("price", "standard_charge_negotiated_dollar")
        )
        publish_table(rows, name, f"{root}/{name}")
        preview_table(spark, name).collect()
        counts.append(
            spark.table(name).agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(region).alias("region"), F.lit(name).alias("table_name"), "row_count"
            )
        )
    if not counts:
        return spark.createDataFrame([], "region string, table_name string, row_count bigint")
    return CL.union_by_name(counts)


PUBLISH_REGIONS_SQL = CANONICAL_SQL + """
SELECT region, 'prices_' || trim(regexp_replace(lower(region), '[^0-9a-z]+', '_', 'g'), '_') AS table_name,
       COUNT(*) AS row_count
FROM canonical WHERE region IS NOT NULL GROUP BY region
"""
