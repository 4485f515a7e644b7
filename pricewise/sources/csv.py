"""Headed CSV in and out, as price files are published.

Reading keeps every field as text (codes keep leading zeros), treats the
usual missing-value tokens as NULL and handles quoted fields with doubled
quotes and line breaks. Writing quotes with doubled quotes, keeps leading and
trailing spaces, and writes NULL as an empty field.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Field texts that mean "missing" in published price files: these are the
# tokens pandas' CSV reader treats as missing by default.
NA_TOKENS = [
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
]

# Stands for quoted empty text while a file is read.
EMPTY_MARK = "\ue000empty\ue000"

# A file with quoted line breaks is read by one task, so no file may grow with the table.
ROWS_PER_FILE = 50_000

# Spark's spelling of the Latin-1 charset; it rejects ``latin-1``.
ENCODING_ALIASES = {"latin-1": "ISO-8859-1", "latin1": "ISO-8859-1", "utf8": "UTF-8"}


def java_encoding(name: str | None) -> str:
    if not name:
        return "UTF-8"
    return ENCODING_ALIASES.get(name.lower(), name)


def read_csv_text(
    spark: SparkSession,
    path: str | Sequence[str],
    encoding: str | None = "UTF-8",
    multiline: bool = True,
    columns: Sequence[str] | None = None,
    na_tokens: Sequence[str] = NA_TOKENS,
) -> DataFrame:
    """Read headed CSV with every column as text and NA tokens as NULL.

    ``multiline`` handles quoted line breaks but makes each file one split;
    turn it off for large files known to hold none. Without ``na_tokens`` texts
    stay as they are, and quoted empty text stays apart from NULL. With ``columns`` the
    header names are declared up front (no schema pass over the data).
    """
    reader = (
        spark.read.option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", multiline)
        .option("encoding", java_encoding(encoding))
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", "PERMISSIVE")
    )
    if columns is not None:
        reader = reader.schema(T.StructType([T.StructField(c, T.StringType()) for c in columns]))
    else:
        reader = reader.option("inferSchema", False)
    if not na_tokens:
        # Spark reads "" like a field without anything in it, unless empty text has a mark of its own.
        df = reader.option("emptyValue", EMPTY_MARK).csv(path)
        return df.select(*[F.when(F.col(f"`{c}`") == EMPTY_MARK, "").otherwise(F.col(f"`{c}`")).alias(c) for c in df.columns])
    df = reader.csv(path)
    tokens = list(na_tokens)
    return df.select(
        *[F.when(F.col(f"`{c}`").isin(tokens), F.lit(None)).otherwise(F.col(f"`{c}`")).alias(c) for c in df.columns]
    )


def read_csv_typed(
    spark: SparkSession, path: str, pinned: Mapping[str, T.DataType], encoding: str | None = "UTF-8"
) -> DataFrame:
    """Read headed CSV typing columns by inference over the whole file, except
    ``pinned`` columns, which keep the given type (prices and codes as text)."""
    base = (
        spark.read.option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", True)
        .option("encoding", java_encoding(encoding))
        .option("inferSchema", True)
        .option("samplingRatio", 1.0)
    )
    inferred = base.csv(path).schema
    fields = [T.StructField(f.name, pinned.get(f.name, f.dataType), True) for f in inferred.fields]
    return base.option("inferSchema", False).schema(T.StructType(fields)).csv(path)


def write_csv(df: DataFrame, path: str, encoding: str | None = "UTF-8", rows_per_file: int = ROWS_PER_FILE) -> None:
    """Overwrite ``path`` with headed CSV parts of at most ``rows_per_file`` rows:
    fields quoted when needed with doubled quotes, padding kept, NULL as an
    empty field, empty text as ``""``."""
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("nullValue", "")
        .option("encoding", java_encoding(encoding))
        .option("maxRecordsPerFile", rows_per_file)
        .csv(path)
    )


def export_rows(df: DataFrame, path: str) -> int:
    """Write every row and column of ``df`` as headed CSV, in its order;
    nothing is created when it has no rows. Returns the rows written."""
    if df.isEmpty():
        return 0
    write_csv(df, path)
    return df.sparkSession.read.option("header", True).option("multiLine", True).option("escape", '"').csv(path).count()
