"""Conforming and cleaning operators: column handling, null policies,
setting normalization, duplicates and unions."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Headers that a CSV reader invents for blank header cells: pandas writes
# ``Unnamed: 9``, Spark ``_c9``; a header of only white space counts as blank.
UNNAMED = re.compile(r"^(Unnamed.*|_c\d+|\s*)$")

# Characters that saved-table column names may not hold: space, comma,
# semicolon, braces, parentheses, newline, tab and '='.
FORBIDDEN_IN_NAMES = re.compile(r"[ ,;{}()\n\t=]")


def drop_columns(df: DataFrame, cols: Iterable[str], strict: bool = False) -> DataFrame:
    """Remove the listed columns; with ``strict`` a missing name is an error."""
    cols = list(cols)
    if strict:
        missing = [c for c in cols if c not in df.columns]
        if missing:
            raise KeyError(f"columns not found: {missing}")
    return df.drop(*cols)


def drop_unnamed_columns(df: DataFrame) -> DataFrame:
    """Keep only columns with a real header, in their order."""
    return df.select(*[F.col(f"`{c}`") for c in df.columns if not UNNAMED.match(c)])


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename by mapping; names not present are ignored."""
    return df.withColumnsRenamed({k: v for k, v in mapping.items() if k in df.columns})


def safe_name(name: str) -> str:
    """A column name with every forbidden character replaced by ``_``; pipes,
    colons and slashes stay."""
    return FORBIDDEN_IN_NAMES.sub("_", name)


def sanitize_columns(df: DataFrame) -> DataFrame:
    """Rename every column to its safe name; two columns that would share one
    are an error, because saving would then lose one of them."""
    names = [safe_name(c) for c in df.columns]
    dup = {n for n in names if names.count(n) > 1}
    if dup:
        raise ValueError(f"column names collide after sanitizing: {sorted(dup)}")
    return df.toDF(*names)


def tag_constant(df: DataFrame, name: str, value: object, first: bool = False) -> DataFrame:
    """Add (or overwrite) a constant column, optionally as the first column."""
    if first:
        rest = [F.col(f"`{c}`") for c in df.columns if c != name]
        return df.select(F.lit(value).alias(name), *rest)
    return df.withColumn(name, F.lit(value))


def normalize_setting(c: Column) -> Column:
    """Lower-case exactly ``Outpatient`` and ``Inpatient``; every other value,
    such as ``INPATIENT``, ``Both`` or ``IP``, stays as written."""
    return F.when(c == "Outpatient", "outpatient").when(c == "Inpatient", "inpatient").otherwise(c)


def fill_zero(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """The zero-fill null policy: numbers become 0, text becomes ``'0'``."""
    out = []
    types = dict(df.dtypes)
    for c in df.columns:
        if c in cols:
            zero = F.lit("0") if types[c] == "string" else F.lit(0).cast(df.schema[c].dataType)
            out.append(F.coalesce(F.col(c), zero).alias(c))
        else:
            out.append(F.col(c))
    return df.select(*out)


def drop_null_rows(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """The drop null policy: remove rows with a missing value in ``cols``."""
    return df.na.drop("any", subset=list(cols))


def first_copies(df: DataFrame, cols: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per distinct combination of ``cols`` (NULL equals NULL), with
    the smallest ``order`` tuple among its copies as ``first_<name>`` and the
    number of copies. Partial aggregation collapses copies before the shuffle."""
    first = F.min(F.struct(*order)).alias("_first")
    agg = df.groupBy(*cols).agg(first, F.count(F.lit(1)).alias("copies"))
    return agg.select(*cols, *[F.col(f"_first.{o}").alias(f"first_{o}") for o in order], "copies")


def union_by_name(frames: Sequence[DataFrame]) -> DataFrame:
    """Stack tables by column name; a column a table lacks is NULL and
    duplicates stay."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def text_frame(df: DataFrame) -> DataFrame:
    """All columns cast to text, so unions never fail on inferred types."""
    return df.select(
        *[
            F.col(f"`{f.name}`").cast(T.StringType()).alias(f.name)
            if not isinstance(f.dataType, T.StringType)
            else F.col(f"`{f.name}`")
            for f in df.schema.fields
        ]
    )


def select_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Project and order columns by name (the canonical order, for example)."""
    return df.select(*[F.col(f"`{c}`") for c in cols])


def filter_equals(df: DataFrame, col: str, value: object) -> DataFrame:
    """Exact, case-sensitive equality; rows with a missing value fail."""
    return df.where(F.col(col) == F.lit(value))


def filter_price_cap(df: DataFrame, cap: float = 1000.0, col: str = "price") -> DataFrame:
    """Prices up to ``cap`` inclusive; zero and negatives pass, missing fails."""
    return df.where(F.col(col) <= F.lit(cap))


def semi_join_values(df: DataFrame, keys: DataFrame, col: str) -> DataFrame:
    """Rows whose ``col`` is among the values of ``keys`` (a left semi join;
    the key side is broadcast only when a bounded count proves it small)."""
    from pricewise.session import broadcast_if_small

    return df.join(broadcast_if_small(keys.select(col).distinct()), col, "left_semi")


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast listed columns (``string``, ``long``...); NULL stays NULL and never
    becomes the text ``nan``."""
    return df.select(
        *[F.col(f"`{c}`").cast(types[c]).alias(c) if c in types else F.col(f"`{c}`") for c in df.columns]
    )


def sort_order(keys: Sequence[str], ascending: Sequence[bool]) -> list[Column]:
    """Sort expressions for several keys, each with its direction; missing
    values last."""
    return [F.asc_nulls_last(k) if up else F.desc_nulls_last(k) for k, up in zip(keys, ascending)]


def sort_multi_key(df: DataFrame, keys: Sequence[str], ascending: Sequence[bool]) -> DataFrame:
    """Sort on several keys, each with its direction; missing values last."""
    return df.orderBy(*sort_order(keys, ascending))


def preview_rows(df: DataFrame, order: Sequence[str], n: int = 5) -> DataFrame:
    """The first ``n`` rows in an explicit order (a top-k, not a full sort)."""
    return df.orderBy(*[F.asc_nulls_last(c) for c in order]).limit(n)
