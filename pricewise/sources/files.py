"""Reading published price files as they arrive: per-file encodings, column
orders that differ between files, blank headers and named objects in a
storage container."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewise.operators.cleaning import drop_unnamed_columns, union_by_name
from pricewise.sources.csv import NA_TOKENS, java_encoding, read_csv_text


def read_files_by_name(spark: SparkSession, paths: Sequence[str], encoding: str | None = "UTF-8") -> DataFrame:
    """Stack headed CSV files whose columns differ in order and presence,
    matching columns by name; a column a file lacks is NULL.

    A single Spark read of several files matches columns by position, so
    files are grouped by their exact header and each group is read once. Texts
    stay as they are: only a field without anything in it is NULL."""
    groups: dict[tuple[str, ...], list[str]] = defaultdict(list)
    read = {}
    for p in paths:
        read[p] = read_csv_text(spark, p, encoding, na_tokens=())
        groups[tuple(read[p].columns)].append(p)
    # A path with a header of its own was read above; listing its files again takes long where there are many.
    frames = [read[ps[0]] if len(ps) == 1 else read_csv_text(spark, ps, encoding, na_tokens=()) for ps in groups.values()]
    return union_by_name(frames)


def read_declared_encodings(spark: SparkSession, files: Sequence[tuple[str, str | None]]) -> DataFrame:
    """Read each (path, encoding) pair in its declared encoding (UTF-8 when
    none), one read per encoding, stacked by column name. Texts stay as they are:
    only a field without anything in it is NULL."""
    by_enc: dict[str, list[str]] = defaultdict(list)
    for path, enc in files:
        by_enc[java_encoding(enc)].append(path)
    return union_by_name([read_csv_text(spark, ps, enc, na_tokens=()) for enc, ps in sorted(by_enc.items())])


def read_without_unnamed(spark: SparkSession, path: str, encoding: str | None = "UTF-8") -> DataFrame:
    """Read headed CSV and drop the columns whose header was blank."""
    return drop_unnamed_columns(read_csv_text(spark, path, encoding))


def read_named_objects(spark: SparkSession, base_uri: str, names: dict[str, str], na_tokens: Sequence[str] = NA_TOKENS) -> DataFrame:
    """Read named CSV objects from a container on any Hadoop-compatible file
    system (``s3a://``, ``abfss://``, ``gs://``, ``file://``), tagging each
    with its key (for example its region). Credentials come from the Spark
    session's configuration, never from code."""
    base = base_uri.rstrip("/")
    frames = [read_csv_text(spark, f"{base}/{name}", na_tokens=na_tokens).withColumn("source_key", F.lit(key)) for key, name in names.items()]
    return union_by_name(frames)
