"""Files to tables: hospitals' published files and regional files conformed to
canonical rows, and canonical rows out to headed CSV and back."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewise.functions.prices import parse_price
from pricewise.operators.cleaning import drop_unnamed_columns
from pricewise.plans.canonical import CANONICAL_COLUMNS, CANONICAL_SQL, canonical, combine_regions
from pricewise.session import run_folder
from pricewise.sources.csv import NA_TOKENS, read_csv_text, write_csv
from pricewise.sources.files import read_named_objects
from pricewise.sources.layouts import read_cells, rows_by_layout
from pricewise.sources.workbook import workbook_cells


def _saved(df: DataFrame, job: str) -> DataFrame:
    """``df`` written as a table and read again."""
    out = run_folder(df.sparkSession, job)
    df.write.parquet(out)
    return df.sparkSession.read.schema(df.schema).parquet(out)


def conform_published_files(
    csv_folders: Mapping[str, str], workbooks: DataFrame, price_files: DataFrame, hospitals: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Canonical price rows of hospitals' published files, and the files that no layout describes.

    ``csv_folders`` names the folder of the CSV files in each encoding;
    ``workbooks`` has the ``path`` and ``content`` of spreadsheets. The header
    of each file tells its layout (see ``pricewise.sources.layouts``). Both
    results are saved tables; the second has ``path`` and ``header``.
    """
    cells = [read_cells(price_files.sparkSession, path, encoding) for encoding, path in csv_folders.items()]
    cells = _saved(reduce(DataFrame.unionByName, cells, workbook_cells(workbooks)), "published_cells")
    rows, unknown = rows_by_layout(cells)
    canon = combine_regions(rows["tall"], rows["extract"], price_files, hospitals)
    return _saved(canon, "conformed_files"), _saved(unknown, "files_without_layout")


def combine_regional_files(spark: SparkSession, base_uri: str, names: Mapping[str, str]) -> DataFrame:
    """One saved table of the CSV files that ``names`` gives for each region.

    Columns are matched by name and those without a header dropped. Texts stay
    as they are; the price text becomes a number.
    """
    rows = drop_unnamed_columns(read_named_objects(spark, base_uri, dict(names), na_tokens=()))
    price = parse_price(F.col("`standard_charge|negotiated_dollar`")).alias("price")
    text = ["hospital_name", "description", "setting", "payer_name", "plan_name"]
    return _saved(rows.select(*text, price, "cpt_code", F.col("source_key").alias("region")), "regional_files")


def csv_round_trip(df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` as headed CSV (overwriting ``folder``) and read it back
    with every column as text and the missing-value tokens as NULL."""
    text = df.select(*[F.col(c).cast("string").alias(c) for c in df.columns])
    write_csv(text, folder)
    return read_csv_text(df.sparkSession, folder, columns=df.columns)


def csv_round_trip_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return csv_round_trip(canonical(spark, base_dir), run_folder(spark, "csv_round_trip"))


_TOKENS_SQL = ", ".join("'" + t.replace("'", "''") + "'" for t in NA_TOKENS)

CSV_ROUND_TRIP_SQL = CANONICAL_SQL + "SELECT " + ", ".join(
    f"CASE WHEN CAST({c} AS VARCHAR) IN ({_TOKENS_SQL}) THEN NULL ELSE CAST({c} AS VARCHAR) END AS {c}"
    for c in CANONICAL_COLUMNS
) + " FROM canonical"
