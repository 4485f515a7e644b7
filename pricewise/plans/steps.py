"""Single conforming and reporting steps, each run over the whole landed
tables as its own job.

The ingest and report jobs compose these steps; running one alone shows what
that step does to every row (which columns a projection keeps, which rows a
filter or null policy removes, how a value is rounded or formatted) so each
can be checked and timed on its own. Each job has a DuckDB statement of its
result next to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewise.functions.formatting import format_currency, hospital_label
from pricewise.functions.prices import mean, round2
from pricewise.operators import analytics as A
from pricewise.operators import cleaning as CL
from pricewise.operators.ordering import positions
from pricewise.plans.canonical import CANONICAL_COLUMNS, CANONICAL_SQL, canonical, file_dimension
from pricewise.plans.reports import _CODE_AVG_CTE, _FIRST_DESC_CTE, MEAN_SQL, round2_sql
from pricewise.session import broadcast_if_small
from pricewise.sources.tables import CHARGE_EXTRACTS, CHARGE_LINES, read_table

# Rate-detail columns of the tall layout that the canonical table does not use.
RATE_DETAIL_COLUMNS = [
    "standard_charge_gross",
    "standard_charge_negotiated_percentage",
    "standard_charge_negotiated_algorithm",
    "estimated_amount",
    "standard_charge_methodology",
    "standard_charge_min",
    "standard_charge_max",
    "modifiers",
    "billing_class",
    "additional_generic_notes",
]

LINE_COLUMNS = [f.name for f in CHARGE_LINES.fields]
EXTRACT_COLUMNS = [f.name for f in CHARGE_EXTRACTS.fields]


def _cols_sql(cols: list[str], prefix: str = "") -> str:
    return ", ".join(prefix + c for c in cols)


def drop_columns_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tall-layout lines without their rate-detail columns; naming a column
    the table lacks is an error, so a changed layout is noticed."""
    lines = read_table(spark, base_dir, "charge_lines")
    return CL.drop_columns(lines, RATE_DETAIL_COLUMNS, strict=True)


DROP_COLUMNS_SQL = (
    f"SELECT {_cols_sql([c for c in LINE_COLUMNS if c not in RATE_DETAIL_COLUMNS])} FROM charge_lines"
)

# The order a reader of the canonical table sees its columns in.
DISPLAY_ORDER = [
    "hospital_name",
    "description",
    "cpt_code",
    "setting",
    "payer_name",
    "plan_name",
    "price",
    "region",
    "file_id",
    "line_no",
]


def select_canonical_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The canonical table projected and reordered for display."""
    return CL.select_columns(canonical(spark, base_dir), DISPLAY_ORDER)


SELECT_CANONICAL_SQL = CANONICAL_SQL + f"SELECT {_cols_sql(DISPLAY_ORDER)} FROM canonical"

# System-extract names and their canonical names. ``Unnamed: 0`` is the index
# column some spreadsheet exports carry; names a table lacks are ignored.
EXTRACT_RENAMES = {
    "row_number": "line_no",
    "in_out_patient": "setting",
    "negotiated_price": "price_text",
    "Unnamed: 0": "row_index",
}


def rename_columns_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """System extracts under canonical column names."""
    return CL.rename_columns(read_table(spark, base_dir, "charge_extracts"), EXTRACT_RENAMES)


RENAME_COLUMNS_SQL = "SELECT " + ", ".join(
    f"{c} AS {EXTRACT_RENAMES[c]}" if c in EXTRACT_RENAMES else c for c in EXTRACT_COLUMNS
) + " FROM charge_extracts"


def _files(spark: SparkSession, base_dir: str) -> DataFrame:
    return file_dimension(read_table(spark, base_dir, "price_files"), read_table(spark, base_dir, "hospitals"))


def tag_hospital_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tall-layout lines with the publishing hospital of their file as the
    first column, replacing the hospital text the line carries. Lines of a
    file missing from the manifest keep their row with no hospital."""
    dim = broadcast_if_small(_files(spark, base_dir).select("file_id", "file_hospital_name"))
    lines = read_table(spark, base_dir, "charge_lines").drop("hospital_name")
    tagged = lines.join(dim, "file_id", "left")
    rest = [c for c in LINE_COLUMNS if c != "hospital_name"]
    return tagged.select(F.col("file_hospital_name").alias("hospital_name"), *rest)


TAG_HOSPITAL_SQL = f"""
SELECT h.hospital_name, {_cols_sql([c for c in LINE_COLUMNS if c != 'hospital_name'], 'l.')}
FROM charge_lines l
LEFT JOIN price_files f ON f.file_id = l.file_id
LEFT JOIN hospitals h ON h.hospital_id = f.hospital_id
"""


def tag_region_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """System extracts with the region of their file as the last column."""
    dim = broadcast_if_small(_files(spark, base_dir).select("file_id", "file_region"))
    extracts = read_table(spark, base_dir, "charge_extracts")
    return extracts.join(dim, "file_id", "left").select(*EXTRACT_COLUMNS, F.col("file_region").alias("region"))


TAG_REGION_SQL = f"""
SELECT {_cols_sql(EXTRACT_COLUMNS, 'e.')}, f.region
FROM charge_extracts e LEFT JOIN price_files f ON f.file_id = e.file_id
"""


def filter_equals_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """System extract rows whose code type is exactly ``CPT``; a missing or
    differently written type does not match."""
    return CL.filter_equals(read_table(spark, base_dir, "charge_extracts"), "code_type", "CPT")


FILTER_EQUALS_SQL = f"SELECT {_cols_sql(EXTRACT_COLUMNS)} FROM charge_extracts WHERE code_type = 'CPT'"


def filter_price_cap_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Canonical rows priced at most 1,000; zero and negative prices pass,
    unpriced rows do not."""
    return CL.filter_price_cap(canonical(spark, base_dir), 1000.0)


FILTER_PRICE_CAP_SQL = CANONICAL_SQL + "SELECT * FROM canonical WHERE price <= 1000"


def drop_null_rows_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Canonical rows with a value in every column."""
    return CL.drop_null_rows(canonical(spark, base_dir), CANONICAL_COLUMNS)


DROP_NULL_ROWS_SQL = CANONICAL_SQL + "SELECT * FROM canonical WHERE " + " AND ".join(
    f"{c} IS NOT NULL" for c in CANONICAL_COLUMNS
)


def fill_nulls_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Canonical rows with every missing cell filled with zero: ``0`` in
    number columns and ``'0'`` in text columns."""
    return CL.fill_zero(canonical(spark, base_dir), CANONICAL_COLUMNS)


_NUMERIC = {"file_id", "line_no", "price"}

FILL_NULLS_SQL = CANONICAL_SQL + "SELECT " + ", ".join(
    f"COALESCE({c}, 0) AS {c}" if c in _NUMERIC else f"COALESCE({c}, '0') AS {c}" for c in CANONICAL_COLUMNS
) + " FROM canonical"


def semi_join_descriptions_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Canonical rows whose description is one of the ten first coded
    descriptions, the treatments picked for comparison."""
    canon = canonical(spark, base_dir)
    firsts = A.first_descriptions(A.treatment_hospital_code_avg(canon))
    return CL.semi_join_values(canon, firsts, "description").select(*CANONICAL_COLUMNS)


SEMI_JOIN_DESCRIPTIONS_SQL = CANONICAL_SQL + _CODE_AVG_CTE + _FIRST_DESC_CTE + """
SELECT * FROM canonical WHERE description IN (SELECT description FROM firsts)
"""

# Region ascending, dearest first within a region with unpriced rows last,
# then hospital; file, line and the remaining columns make the order total.
SORT_KEYS = ["region", "price", "hospital_name", "file_id", "line_no"] + [
    c for c in CANONICAL_COLUMNS if c not in ("region", "price", "hospital_name", "file_id", "line_no")
]
SORT_ASCENDING = [c != "price" for c in SORT_KEYS]


def sort_multi_key_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Canonical rows numbered in a several-key order, each key with its own
    direction and missing values last."""
    canon = canonical(spark, base_dir)
    order = CL.sort_order(SORT_KEYS, SORT_ASCENDING)
    return positions(canon, order).select("position", *CANONICAL_COLUMNS)


SORT_MULTI_KEY_SQL = CANONICAL_SQL + """
SELECT ROW_NUMBER() OVER (ORDER BY """ + ", ".join(
    f"{k} {'ASC' if up else 'DESC'} NULLS LAST" for k, up in zip(SORT_KEYS, SORT_ASCENDING)
) + """) AS position, *
FROM canonical
"""

PREVIEW_ROWS = 10


def preview_rows_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first ten canonical rows in file and line order."""
    return CL.preview_rows(canonical(spark, base_dir), ["file_id", "line_no", *CANONICAL_COLUMNS], PREVIEW_ROWS)


PREVIEW_ROWS_SQL = CANONICAL_SQL + f"""
SELECT * FROM canonical
ORDER BY {', '.join(c + ' ASC NULLS LAST' for c in ['file_id', 'line_no', *CANONICAL_COLUMNS])}
LIMIT {PREVIEW_ROWS}
"""


def cast_columns_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Canonical keys and prices cast for a text export: price as text,
    line numbers as 32-bit integers."""
    canon = canonical(spark, base_dir).select("file_id", "line_no", "price")
    return CL.cast_columns(canon, {"price": "string", "line_no": "int"})


CAST_COLUMNS_SQL = CANONICAL_SQL + """
SELECT file_id, CAST(line_no AS INTEGER) AS line_no, CAST(price AS VARCHAR) AS price FROM canonical
"""


def round_prices_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Canonical prices rounded to cents, half to even."""
    canon = canonical(spark, base_dir)
    return canon.select("file_id", "line_no", "price", round2("price").alias("price_rounded"))


ROUND_PRICES_SQL = CANONICAL_SQL + f"""
SELECT file_id, line_no, price, {round2_sql('CAST(price AS DOUBLE)')} AS price_rounded FROM canonical
"""


def hospital_label_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each region and hospital pair of the canonical table with its
    ``<region>-<hospital>`` label; a missing part gives a missing label."""
    pairs = canonical(spark, base_dir).select("region", "hospital_name").distinct()
    return pairs.withColumn("label", hospital_label(F.col("region"), F.col("hospital_name")))


HOSPITAL_LABEL_SQL = CANONICAL_SQL + """
SELECT region, hospital_name, region || '-' || hospital_name AS label
FROM (SELECT DISTINCT region, hospital_name FROM canonical)
"""


def format_currency_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per hospital, the mean price rounded to cents and as dollar text such
    as ``$1,234.50``."""
    canon = canonical(spark, base_dir).where(F.col("hospital_name").isNotNull())
    avg = canon.groupBy("hospital_name").agg(round2(mean("price")).alias("avg_price"))
    return avg.withColumn("avg_price_text", format_currency(F.col("avg_price")))


FORMAT_CURRENCY_SQL = CANONICAL_SQL + f"""
SELECT hospital_name, avg_price,
       CASE WHEN avg_price IS NOT NULL THEN '$' || format('{{:,.2f}}', avg_price) END AS avg_price_text
FROM (SELECT hospital_name, {round2_sql(MEAN_SQL)} AS avg_price
      FROM canonical WHERE hospital_name IS NOT NULL GROUP BY hospital_name)
"""
