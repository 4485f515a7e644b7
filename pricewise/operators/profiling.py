"""Profiling operators: schema, null and distinct counts, value frequencies,
duplicate counts, first-seen order and a partition-independent sample."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricewise.operators.ordering import positions
from pricewise.session import BROADCAST_MAX_ROWS


def _stack(pairs: Sequence[tuple[str, Column]], name_col: str, value_col: str) -> Column:
    """An ``inline`` argument turning one wide row into (name, value) rows."""
    return F.inline(F.array(*[F.struct(F.lit(n).alias(name_col), v.alias(value_col)) for n, v in pairs]))


def profile_schema(df: DataFrame, table_name: str) -> DataFrame:
    """Position, name, Spark type, non-null count and row count per column,
    from a single aggregate pass."""
    fields = df.schema.fields
    counts = df.agg(
        F.count(F.lit(1)).alias("_total"),
        *[F.count(F.col(f"`{f.name}`")).alias(f"_n{i}") for i, f in enumerate(fields)],
    )
    entries = F.array(
        *[
            F.struct(
                F.lit(i + 1).alias("position"),
                F.lit(f.name).alias("column_name"),
                F.lit(f.dataType.simpleString()).alias("data_type"),
                F.col(f"_n{i}").alias("non_null"),
            )
            for i, f in enumerate(fields)
        ]
    )
    return counts.select(
        F.lit(table_name).alias("table_name"), F.inline(entries), F.col("_total").alias("total_rows")
    ).select("table_name", "position", "column_name", "data_type", "non_null", "total_rows")


def null_counts(df: DataFrame, cols: Sequence[str], raw: dict[str, str] | None = None) -> DataFrame:
    """Missing values per column. ``raw`` maps a parsed column to the source
    text it came from, whose own nulls are reported as ``raw_nulls``."""
    raw = raw or {}
    aggs = []
    for i, c in enumerate(cols):
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"_n{i}"))
        aggs.append(F.count_if(F.col(raw.get(c, c)).isNull()).alias(f"_r{i}"))
    wide = df.agg(*aggs)
    entries = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"), F.col(f"_r{i}").alias("raw_nulls"), F.col(f"_n{i}").alias("nulls")
            )
            for i, c in enumerate(cols)
        ]
    )
    return wide.select(F.inline(entries))


def distinct_counts(df: DataFrame, cols: Sequence[str], name: str) -> DataFrame:
    """Distinct non-null values per column as (column_name, ``name``)."""
    wide = df.agg(*[F.count_distinct(c).alias(f"_d{i}") for i, c in enumerate(cols)])
    return wide.select(_stack([(c, F.col(f"_d{i}")) for i, c in enumerate(cols)], "column_name", name))


def value_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Frequency of each non-null value per column, ranked largest first
    (ties by value in binary order)."""
    long = df.select(_stack([(c, F.col(c).cast("string")) for c in cols], "column_name", "value"))
    counts = long.where(F.col("value").isNotNull()).groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("rows")
    )
    w = Window.partitionBy("column_name").orderBy(F.desc("rows"), F.asc("value"))
    return counts.withColumn("rank", F.row_number().over(w))


def fingerprint(cols: Sequence[str], name: str) -> list[Column]:
    """Two 64-bit hashes, ``name`` with 1 and 2, that tell rows apart by
    ``cols`` in place of the values themselves. NULL equals NULL only."""
    nulls = F.concat(*[F.when(F.col(c).isNull(), "1").otherwise("0") for c in cols])
    return [F.xxhash64(F.lit(k), nulls, *cols).alias(f"{name}{k}") for k in (1, 2)]


def duplicate_counts(df: DataFrame, key: str, ignore: Sequence[str]) -> DataFrame:
    """Per ``key`` value: rows, exact copies (rows minus distinct rows) and
    content copies (the same, ignoring the ``ignore`` columns, so a line
    repeated under a new line number counts). NULL equals NULL.

    Rows shrink to fingerprints in the scan, so no text is shuffled."""
    content = [c for c in df.columns if c not in ignore]
    prints = df.select(key, *fingerprint(df.columns, "_row"), *fingerprint(content, "_content"))
    exact = prints.groupBy(*prints.columns).agg(F.count(F.lit(1)).alias("_rows"))
    alike = exact.groupBy(key, "_content1", "_content2").agg(F.sum("_rows").alias("_rows"), F.count(F.lit(1)).alias("_exact"))
    return alike.groupBy(key).agg(
        F.sum("_rows").alias("rows"),
        (F.sum("_rows") - F.sum("_exact")).alias("exact_copies"),
        (F.sum("_rows") - F.count(F.lit(1))).alias("content_copies"),
    )


def first_seen(df: DataFrame, col: str, order: Sequence[str]) -> DataFrame:
    """Distinct values of ``col`` (NULL included) numbered by their earliest
    occurrence in ``order``."""
    firsts = df.groupBy(col).agg(F.min(F.struct(*order)).alias("_f")).select(
        col, *[F.col(f"_f.{o}").alias(f"first_{o}") for o in order]
    )
    numbered = positions(firsts, [F.col(f"first_{o}") for o in order])
    return numbered.select(col, F.col("position").cast("int").alias("position"), *[f"first_{o}" for o in order])


def sample_exact(df: DataFrame, n: int, seed: int, keys: Sequence[str]) -> DataFrame:
    """Exactly ``n`` rows (or all when fewer) with distinct ``keys``, chosen by
    the MD5 of ``seed:key1:key2...`` and then the keys. The choice depends only
    on the data, never on partitioning. Keys are chosen first, so that only
    the rows drawn are carried along with their other columns."""
    h = F.md5(F.concat_ws(":", F.lit(str(seed)), *[F.col(k).cast("string") for k in keys]))
    drawn = df.select(*keys).distinct().orderBy(h, *keys).limit(n)
    if n <= BROADCAST_MAX_ROWS:
        drawn = F.broadcast(drawn)
    return df.join(drawn, list(keys), "left_semi").dropDuplicates(list(keys))
