"""Declared schemas of the landed price tables and a reader for them.

Every text field of a price file stays text: codes keep their leading zeros and
prices are parsed later by one rule (see ``pricewise.functions.prices``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S = T.StringType()
L = T.LongType()


def _text(*names: str) -> list[T.StructField]:
    return [T.StructField(n, S) for n in names]


CODE_SLOTS = 4

CHARGE_LINES = T.StructType(
    [T.StructField("file_id", L), T.StructField("line_no", L)]
    + _text(
        "hospital_name",
        "description",
        "setting",
        "payer_name",
        "plan_name",
        "standard_charge_negotiated_dollar",
        "standard_charge_gross",
        "standard_charge_discounted_cash",
        "standard_charge_negotiated_percentage",
        "standard_charge_negotiated_algorithm",
        "estimated_amount",
        "standard_charge_methodology",
        "standard_charge_min",
        "standard_charge_max",
    )
    + [f for n in range(1, CODE_SLOTS + 1) for f in _text(f"code_{n}", f"code_{n}_type")]
    + _text("modifiers", "billing_class", "additional_generic_notes")
    + [T.StructField("received_at", T.TimestampType())]
)

CHARGE_EXTRACTS = T.StructType(
    [T.StructField("file_id", L), T.StructField("row_number", L)]
    + _text(
        "hospital_name",
        "description",
        "in_out_patient",
        "payer_name",
        "plan_name",
        "negotiated_price",
        "cpt_code",
        "code_type",
    )
)

PRICE_FILES = T.StructType(
    [
        T.StructField("file_id", L),
        T.StructField("hospital_id", L),
        T.StructField("region", S),
        T.StructField("layout", S),
        T.StructField("source_format", S),
        T.StructField("encoding", S),
        T.StructField("file_name", S),
        T.StructField("version_date", T.DateType()),
        T.StructField("published_at", T.TimestampType()),
        T.StructField("declared_rows", L),
    ]
)

HOSPITALS = T.StructType(
    [
        T.StructField("hospital_id", L),
        T.StructField("hospital_name", S),
        T.StructField("region", S),
        T.StructField("city", S),
        T.StructField("state", S),
        T.StructField("system_name", S),
        T.StructField("bed_count", T.IntegerType()),
        T.StructField("ownership", S),
        T.StructField("opened_year", T.IntegerType()),
    ]
)

PAYERS = T.StructType(
    [
        T.StructField("payer_id", L),
        T.StructField("payer_name", S),
        T.StructField("payer_kind", S),
        T.StructField("parent_company", S),
        T.StructField("aliases", T.ArrayType(S)),
        T.StructField("active", T.BooleanType()),
    ]
)

PROCEDURE_CODES = T.StructType(
    [
        T.StructField("code", S),
        T.StructField("code_type", S),
        T.StructField("short_description", S),
        T.StructField("category", S),
        T.StructField("relative_weight", T.DoubleType()),
    ]
)

PRICE_SEARCHES = T.StructType(
    [
        T.StructField("search_id", L),
        T.StructField("session_id", L),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("logged_at", T.TimestampType()),
        T.StructField("term", S),
        T.StructField("region", S),
        T.StructField("payer", S),
        T.StructField("show_all", T.BooleanType()),
        T.StructField("page", T.IntegerType()),
    ]
)

PLAN_BENEFITS = T.StructType(
    [
        T.StructField("benefit_id", L),
        T.StructField("plan_kind", S),
        T.StructField("plan_names", T.ArrayType(S)),
        T.StructField("deductible", L),
        T.StructField("copay", L),
        T.StructField("coinsurance_percent", L),
        T.StructField("out_of_pocket_max", L),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "charge_lines": CHARGE_LINES,
    "charge_extracts": CHARGE_EXTRACTS,
    "price_files": PRICE_FILES,
    "hospitals": HOSPITALS,
    "payers": PAYERS,
    "procedure_codes": PROCEDURE_CODES,
    "price_searches": PRICE_SEARCHES,
    "plan_benefits": PLAN_BENEFITS,
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one landed table with its declared schema (no inference)."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


def stream_table(spark: SparkSession, base_dir: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """One landed table as a stream: its file or the parts in its folder, and
    later files named after it, such as ``charge_lines_007.parquet``.

    All files that wait form one micro-batch unless ``files_per_batch`` bounds
    it. Parts of a table may overlap in time, and a watermark that one part has
    moved would drop the rows of the next."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(f"{base_dir.rstrip('/')}/{name}*.parquet")


def file_columns(spark: SparkSession, base_dir: str, name: str) -> list[str]:
    """The column names that the files of one landed table really have, in
    order; what later files add comes last."""
    return spark.read.option("mergeSchema", True).parquet(table_path(base_dir, name)).columns
