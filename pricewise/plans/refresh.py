"""Keeps the price tables up to date with newly arrived charge lines.

A run takes the charge-line files that no earlier run has taken, as micro-
batches of a stream whose checkpoint keeps the progress. Each batch writes to
these tables under ``root``, in this order:

- ``accepted`` and ``quarantined``: the lines it delivered first, under its
  batch number;
- ``counts``: how many lines of each file these are;
- ``current``: all accepted lines of the current file of each hospital whose
  current file got new lines, in the hospital's folder;
- ``regions``: the current prices of these hospitals' regions, under its number.

A batch reads only what earlier batches wrote and replaces its own folders, so
one that was stopped anywhere is repeated without a trace. Nothing depends on
which batch a line came in.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricewise.plans.canonical import CANONICAL_COLUMNS, file_dimension, tall_rows
from pricewise.plans.ingest import region_table_names
from pricewise.plans.quality import QUARANTINE_BAD_LINES_SQL, current_files, quarantine_bad_lines
from pricewise.session import broadcast_if_small, checkpoint_root, landed
from pricewise.sources.tables import CHARGE_LINES, read_table

KEY = ["file_id", "line_no"]

ACCEPTED = (
    "file_id long, line_no long, hospital_name string, description string, setting string, payer_name string, "
    "plan_name string, price decimal(18,6), cpt_code string, region string, batch int, hospital_id long"
)
COUNTS = "file_id long, accepted long, quarantined long, batch int"
#: Quarantined lines are kept as they came, so that they can be mended.
QUARANTINED = T.StructType([*CHARGE_LINES, T.StructField("reason", T.StringType()), T.StructField("batch", T.IntegerType()), T.StructField("hospital_id", T.LongType())])


class PriceTables:
    """The tables that :func:`refresh_price_tables` keeps under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def read(self, name: str, schema: str | T.StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.path(name))

    def accepted(self) -> DataFrame:
        return self.read("accepted", ACCEPTED)

    def quarantined(self) -> DataFrame:
        """Lines that broke a rule, with the first one they broke."""
        return self.read("quarantined", QUARANTINED)

    def counts(self) -> DataFrame:
        return self.read("counts", COUNTS)

    def current(self) -> DataFrame:
        """The accepted lines of every hospital's current file."""
        return self.read("current", ACCEPTED).select(*CANONICAL_COLUMNS)

    def create(self) -> None:
        """Empty tables where there are none, so that a first run reads like any other."""
        for name, schema in [("accepted", ACCEPTED), ("quarantined", QUARANTINED), ("counts", COUNTS), ("current", ACCEPTED)]:
            self.spark.createDataFrame([], schema).write.mode("ignore").parquet(self.path(name))


def _first_delivered(lines: DataFrame, table: DataFrame, batch_id: int) -> DataFrame:
    """``lines`` without copies of each other or of what earlier batches hold.

    Only the folders of the hospitals in ``lines`` are searched for copies.
    """
    hospitals = broadcast_if_small(lines.select("hospital_id").distinct())
    before = table.where(F.col("batch") < batch_id).select(*KEY, "hospital_id")
    before = before.join(hospitals, before["hospital_id"].eqNullSafe(hospitals["hospital_id"]), "left_semi")
    return lines.dropDuplicates(KEY).join(before.select(*KEY), KEY, "left_anti")


def _write_batch(lines: DataFrame, path: str, batch_id: int) -> None:
    """Writes a folder per hospital; adaptive execution spreads a large hospital over several tasks."""
    by_hospital = lines.hint("rebalance", "hospital_id")
    by_hospital.write.mode("overwrite").partitionBy("hospital_id").parquet(f"{path}/batch={batch_id}")


def take_batch(tables: PriceTables, base_dir: str) -> Callable[[DataFrame, int], None]:
    """The function that brings all tables up to date with one batch of lines."""
    spark = tables.spark

    def take(batch: DataFrame, batch_id: int) -> None:
        price_files = read_table(spark, base_dir, "price_files")
        files = broadcast_if_small(file_dimension(price_files, read_table(spark, base_dir, "hospitals")))
        # Each table below reads the verdicts, and a batch can't skip columns that a reader doesn't need.
        judged = landed(quarantine_bad_lines(batch, price_files), "judged_lines")

        good = tall_rows(judged.where("accepted"), files, lineage=True, checked=True).select(*CANONICAL_COLUMNS, "hospital_id")
        _write_batch(_first_delivered(good, tables.accepted(), batch_id), tables.path("accepted"), batch_id)
        bad = judged.where("not accepted").drop("accepted").join(files.select("file_id", "hospital_id"), "file_id", "left")
        _write_batch(_first_delivered(bad, tables.quarantined(), batch_id), tables.path("quarantined"), batch_id)

        one, none = F.lit(1).alias("accepted"), F.lit(0).alias("accepted")
        new = tables.accepted().where(F.col("batch") == batch_id).select("file_id", one)
        new = new.unionByName(tables.quarantined().where(F.col("batch") == batch_id).select("file_id", none))
        counts = new.groupBy("file_id").agg(F.sum("accepted").alias("accepted"), F.sum(1 - F.col("accepted")).alias("quarantined"))
        counts.write.mode("overwrite").parquet(f"{tables.path('counts')}/batch={batch_id}")

        stocked = tables.counts().where((F.col("accepted") > 0) & (F.col("batch") <= batch_id))
        changed = current_files(stocked, price_files).join(stocked.where(F.col("batch") == batch_id), "file_id", "left_semi")
        changed = broadcast_if_small(changed.select("hospital_id", "file_id"))
        rows = tables.accepted().where(F.col("batch") <= batch_id).join(changed, ["hospital_id", "file_id"], "left_semi").drop("batch")
        rows = rows.hint("rebalance", "hospital_id").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        rows.partitionBy("hospital_id").parquet(tables.path("current"))

        # A hospital's earlier file may have been another region's.
        regions = price_files.join(changed, "hospital_id", "left_semi").select("region").distinct()
        prices = tables.current().join(broadcast_if_small(regions), "region", "left_semi")
        prices = prices.select(*CANONICAL_COLUMNS, F.col("region").alias("of_region")).hint("rebalance", "of_region")
        prices.write.mode("overwrite").partitionBy("of_region").parquet(f"{tables.path('regions')}/batch={batch_id}")

    return take


def publish_current_regions(tables: PriceTables, price_files: DataFrame, prefix: str) -> None:
    """A catalog table of current prices for each region, over the newest files written for it."""
    spark = tables.spark
    regions = [r["region"] for r in price_files.select("region").where("region is not null").distinct().collect()]
    live = {r["region"] for r in tables.current().select("region").distinct().collect()}
    written = {}
    if live:
        seen = spark.read.schema("batch int, of_region string").parquet(tables.path("regions"))
        written = {r["of_region"]: r["batch"] for r in seen.groupBy("of_region").agg(F.max("batch").alias("batch")).collect()}
    for region, name in region_table_names(prefix, regions).items():
        spark.sql("DROP TABLE IF EXISTS IDENTIFIER(:t)", args={"t": name})
        if region in live:
            folder = spark._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils.getPartitionPathString("of_region", region)
            spark.catalog.createTable(name, f"{tables.path('regions')}/batch={written[region]}/{folder}", "parquet")


def refresh_price_tables(spark: SparkSession, base_dir: str, root: str, files_per_run: int = 1000, prefix: str = "current_prices") -> DataFrame:
    """Takes all charge-line files that arrived in ``base_dir`` since the last
    run and returns the report per hospital file, which is also written.

    New lines must come as new files named ``charge_lines*.parquet``; a line
    that comes again counts once. The manifest is read anew in each run; a
    line of a file that isn't in it yet is quarantined.
    """
    tables = PriceTables(spark, root.rstrip("/"))
    tables.create()
    new_files = spark.readStream.schema(CHARGE_LINES).option("maxFilesPerTrigger", files_per_run)
    query = (
        new_files.parquet(f"{base_dir.rstrip('/')}/charge_lines*.parquet")
        .writeStream.foreachBatch(take_batch(tables, base_dir))
        .option("checkpointLocation", tables.path("progress"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()

    price_files = read_table(spark, base_dir, "price_files")
    publish_current_regions(tables, price_files, prefix)
    counts = tables.counts().groupBy("file_id").agg(F.sum("accepted").alias("accepted"), F.sum("quarantined").alias("quarantined"))
    current = current_files(counts.where("accepted > 0"), price_files).select("file_id", F.lit(True).alias("is_current"))
    files = price_files.where("hospital_id is not null").select("file_id", "hospital_id")
    report = files.join(counts, "file_id", "left").join(current, "file_id", "left").fillna(0, ["accepted", "quarantined"])
    lines = F.col("accepted") + F.col("quarantined")
    status = F.when(lines == 0, "missing").when(F.col("accepted") == 0, "rejected").when(F.col("is_current"), "current").otherwise("superseded")
    report = report.select("file_id", "hospital_id", lines.alias("lines"), "accepted", "quarantined", status.alias("status"))
    report.write.mode("overwrite").parquet(tables.path("report"))
    return spark.read.schema(report.schema).parquet(tables.path("report"))


def refresh_price_tables_job(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Refreshes the tables under ``root``, by default one set per ``base_dir`` under the checkpoint root."""
    own = hashlib.sha256(base_dir.encode()).hexdigest()
    return refresh_price_tables(spark, base_dir, root or f"{checkpoint_root(spark)}/pricewise/price_tables/{own}")


REFRESH_PRICE_TABLES_SQL = f"""
WITH judged AS (SELECT DISTINCT * FROM ({QUARANTINE_BAD_LINES_SQL})),
counts AS (
  SELECT file_id, COUNT(*) AS lines, COUNT(*) FILTER (WHERE accepted) AS accepted FROM judged GROUP BY file_id
), newest AS (
  SELECT arg_max(file_id, (version_date, file_id)) AS file_id FROM price_files JOIN counts USING (file_id)
  WHERE hospital_id IS NOT NULL AND accepted > 0 GROUP BY hospital_id
)
SELECT file_id, hospital_id, COALESCE(lines, 0) AS lines, COALESCE(accepted, 0) AS accepted,
       COALESCE(lines - accepted, 0) AS quarantined,
       CASE WHEN lines IS NULL THEN 'missing' WHEN accepted = 0 THEN 'rejected'
            WHEN file_id IN (SELECT file_id FROM newest) THEN 'current' ELSE 'superseded' END AS status
FROM price_files LEFT JOIN counts USING (file_id) WHERE hospital_id IS NOT NULL
"""
