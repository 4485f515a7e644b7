"""Helpers that the corpus operators share."""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricewise.session import run_folder

#: ``\x20`` and ``\x09`` to ``\x0D``: what separates words.
SPACES = " \t\n\x0b\x0c\r"
WORD = r"[^\x20\x09-\x0D]+"

#: Rows of two or three plain columns that may be broadcast (some 40 MB).
BROADCAST_ROWS = 1_000_000


def landed(df: DataFrame, job: str) -> DataFrame:
    """``df`` written to the shared checkpoint folder and read again.

    Later steps read the file, so a lost executor costs no recomputation of
    what led to it, and values such as row numbers stay as they are.
    """
    path = run_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` has it in any case."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def numbered(docs: DataFrame, job: str) -> tuple[DataFrame, str]:
    """``docs``, landed, with a number that tells even fully equal rows apart; and its column's name."""
    name = free_name(docs, "row_no")
    return landed(docs.withColumn(name, F.monotonically_increasing_id()), job), name


def without_rows(docs: DataFrame, dropped: DataFrame, name: str) -> DataFrame:
    """``docs`` but for the rows whose number is in ``dropped``.

    The numbers are broadcast when a count shows them to be few; otherwise
    both sides are shuffled.
    """
    few = dropped.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS
    return docs.join(F.broadcast(dropped) if few else dropped, name, "left_anti").drop(name)


def small_table(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """A table of a few plain rows that the driver made, held in the plan itself."""
    names = [field.split()[0] for field in schema.split(", ")]
    text = json.dumps([dict(zip(names, row, strict=True)) for row in rows])
    return spark.range(1).select(F.inline(F.from_json(F.lit(text), f"array<struct<{schema.replace(' ', ':').replace(',:', ',')}>>")))


def hash_key(column: Column, *rest: Column) -> Column:
    """A uniform 64-bit sort key: of ``column``, or of ``rest`` where it is null."""
    return F.when(column.isNotNull(), F.xxhash64(column)).otherwise(F.xxhash64(*rest) if rest else F.lit(0))


def cell_of(key: Column, cells: int) -> Column:
    """The range, of ``cells`` equal ranges of 64-bit keys, that ``key`` is in; from 0."""
    bits = cells.bit_length() - 1
    return (F.shiftright(key, 64 - bits) + F.lit(cells // 2)).cast("int")


def ranked(rows: DataFrame, group: str, key: Column, job: str, cells: int = 256) -> tuple[DataFrame, DataFrame]:
    """``rows``, landed, with a gapless ``rank`` from 0 in each ``group``, and the groups' sizes ``n``.

    A group is ordered in ``cells`` parts by the hash ``key``, so a large one
    is spread over many tasks. The sums before each part take a row a part,
    so groups must be few, such as lengths up to a limit.
    """
    rows = landed(rows.withColumn("cell", F.pmod(key, F.lit(cells)).cast("int")), job)
    parts = rows.groupBy(group, "cell").agg(F.count("*").alias("n"))
    parts = landed(parts.withColumn("before", F.sum("n").over(Window.partitionBy(group).orderBy("cell")) - F.col("n")), f"{job}-parts")
    within = F.row_number().over(Window.partitionBy(group, "cell").orderBy(F.lit(0))) - 1
    placed = rows.withColumn("within", within).join(F.broadcast(parts.drop("n")), [group, "cell"])
    return placed.withColumn("rank", F.col("before") + F.col("within")).drop("cell", "within", "before"), parts.groupBy(group).agg(F.sum("n").alias("n"))


def id_fold(id_col: str = "doc_id", folds: int = 5) -> Column:
    """The fold of a row, from 0: its id's CRC-32, as text, modulo ``folds``."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds


def share_by_id(column: Column, share: float) -> Column:
    """True for a share of all ids, the same ones in every run."""
    return F.pmod(F.xxhash64(column, F.lit("share")), F.lit(1_000_000)) < F.lit(int(share * 1_000_000))
