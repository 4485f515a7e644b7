"""How negotiated prices move over time in each region."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricewise.functions.prices import mean
from pricewise.plans.canonical import CANONICAL_SQL, canonical
from pricewise.session import broadcast_if_small, landed
from pricewise.sources.tables import read_table


def file_code_prices(canon: DataFrame) -> DataFrame:
    """The mean price of each CPT code in each file, where it is positive."""
    priced = canon.where(F.col("cpt_code").isNotNull() & F.col("price").isNotNull())
    return priced.groupBy("file_id", "cpt_code").agg(mean("price").alias("price")).where("price > 0")


def files_in_force(prices: DataFrame, price_files: DataFrame, hospitals: DataFrame) -> DataFrame:
    """Each hospital's last priced file of each month that has one, the file
    before it, and the month in which the next one takes over."""
    codes = prices.groupBy("file_id").agg(F.count(F.lit(1)).alias("codes"))
    files = price_files.select("file_id", "hospital_id", "version_date", F.trunc("version_date", "month").alias("month"))
    files = files.join(codes, "file_id").join(hospitals.select("hospital_id", "region"), "hospital_id")
    newest = Window.partitionBy("hospital_id", "month").orderBy(F.desc("version_date"), F.desc("file_id"))
    last = files.withColumn("_r", F.row_number().over(newest)).where("_r = 1")
    path = Window.partitionBy("hospital_id").orderBy("month")
    return last.select(
        "region", "hospital_id", "month", "file_id", "codes",
        F.lag("file_id").over(path).alias("old_file_id"), F.lead("month").over(path).alias("until"),
    )


def regional_price_trend(canon: DataFrame, price_files: DataFrame, hospitals: DataFrame) -> DataFrame:
    """Per region and month with a new file: how prices moved since the
    region's previous such month, and a chained index that starts at 100.

    Only codes that a hospital prices in both months are compared, each by the
    file then in force, so hospitals and services that come or go don't move
    the index. ``change`` is the geometric mean of their price ratios.

    Prices are read once and landed as one row per file and code. A hospital
    whose file stays in force adds its number of codes, each unchanged, without
    a look at them; only successive files of one hospital are joined.
    """
    prices = landed(file_code_prices(canon), "file-code-prices")
    files = landed(files_in_force(prices, price_files, hospitals), "files-in-force")
    months = files.select("region", "month").distinct()

    now = broadcast_if_small(files.where("old_file_id is not null").select("file_id", "old_file_id", "region", "month"))
    old = prices.select(F.col("file_id").alias("old_file_id"), "cpt_code", F.col("price").alias("old_price"))
    moved = prices.join(now, "file_id").join(old, ["old_file_id", "cpt_code"]).groupBy("region", "month").agg(
        F.count(F.lit(1)).alias("pairs"), F.sum(F.ln(F.col("price") / F.col("old_price"))).alias("moved")
    )
    since = files.select("region", F.col("month").alias("since"), "until", "codes")
    during = (F.col("month") > F.col("since")) & (F.col("until").isNull() | (F.col("month") < F.col("until")))
    still = months.join(since, "region").where(during).groupBy("region", "month").agg(
        F.sum("codes").alias("pairs"), F.lit(0.0).alias("moved")
    )
    both = moved.unionByName(still).groupBy("region", "month").agg(F.sum("pairs").alias("pairs"), F.sum("moved").alias("moved"))

    step = F.col("moved") / F.col("pairs")
    so_far = F.sum(F.coalesce(step, F.lit(0.0))).over(Window.partitionBy("region").orderBy("month"))
    return months.join(both, ["region", "month"], "left").select(
        "region", "month", F.coalesce("pairs", F.lit(0)).cast("long").alias("pairs"),
        F.exp(step).alias("change"), (100 * F.exp(so_far)).alias("price_index"),
    )


def regional_price_trend_job(spark: SparkSession, base_dir: str) -> DataFrame:
    tall = canonical(spark, base_dir, lineage=True).where(F.col("source") == "tall")
    return regional_price_trend(tall, read_table(spark, base_dir, "price_files"), read_table(spark, base_dir, "hospitals"))


# Month by month: every hospital's file in force, then every pair of months.
REGIONAL_PRICE_TREND_SQL = CANONICAL_SQL + """
, fp AS (
  SELECT file_id, cpt_code, CAST(SUM(price) AS DOUBLE) / COUNT(price) AS price
  FROM canonical_lineage WHERE source = 'tall' AND cpt_code IS NOT NULL AND price IS NOT NULL
  GROUP BY ALL HAVING SUM(price) > 0
), pf AS (
  SELECT f.file_id, f.hospital_id, f.version_date, h.region
  FROM price_files f JOIN hospitals h ON h.hospital_id = f.hospital_id
  WHERE f.file_id IN (SELECT file_id FROM fp)
), months AS (
  SELECT region, month, LAG(month) OVER (PARTITION BY region ORDER BY month) AS before
  FROM (SELECT DISTINCT region, CAST(date_trunc('month', version_date) AS DATE) AS month FROM pf)
), force AS (
  SELECT m.region, m.month, pf.hospital_id, arg_max(pf.file_id, (pf.version_date, pf.file_id)) AS file_id
  FROM months m JOIN pf ON pf.region = m.region AND pf.version_date < m.month + INTERVAL 1 MONTH
  GROUP BY ALL
), steps AS (
  SELECT m.region, m.month, COUNT(n.price) AS pairs, exp(AVG(ln(n.price / o.price))) AS change
  FROM months m
  LEFT JOIN force a ON a.region = m.region AND a.month = m.before
  LEFT JOIN force b ON b.region = m.region AND b.month = m.month AND b.hospital_id = a.hospital_id
  LEFT JOIN fp o ON o.file_id = a.file_id
  LEFT JOIN fp n ON n.file_id = b.file_id AND n.cpt_code = o.cpt_code
  GROUP BY ALL
)
SELECT region, month, pairs, change,
       100 * exp(SUM(ln(COALESCE(change, 1))) OVER (PARTITION BY region ORDER BY month)) AS price_index
FROM steps
"""
