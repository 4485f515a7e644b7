"""Mixes sources to target weights."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricewise.llm.common import WORD, cell_of, free_name, hash_key, landed

#: Ranges of the random key whose sizes are summed before any row is ordered.
CELLS = 4096


def word_count(text: Column) -> Column:
    """The number of words between white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def repeating_weights(order: Column) -> Column:
    """1, 2, 3, 1, 2, ... along the sources."""
    return order % 3 + 1


def source_targets(sizes: DataFrame, weight=repeating_weights, most_epochs: int = 3) -> DataFrame:
    """What each source gives to a mix as large as all sources together.

    ``sizes`` has a row for each ``source`` with its ``source_size``. The
    whole is shared by weight; ``weight`` maps a source's place (from 0, by
    code point, null last) to it. No target exceeds ``most_epochs`` times its
    source: the excess goes to the others by weight. So all targets below
    their limit stand at one level, which sums over the sources in the order
    in which they reach their limits find. Adds ``target``.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    limits = sizes.withColumn("w", weight(place).cast("double")).withColumn("most", F.col("source_size") * F.lit(float(most_epochs)))
    by_limit = Window.orderBy(F.col("most") / F.col("w"), F.col("source").asc_nulls_last())
    full = F.coalesce(F.sum("most").over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("w").over(by_limit.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = (F.sum("source_size").over(everything) - full) / open_weight
    levels = limits.withColumn("level", level)
    found = F.min(F.when(F.col("level") <= F.col("most") / F.col("w") + 1e-9, F.struct(F.col("most") / F.col("w"), "level"))).over(everything)
    return levels.withColumn("found", found["level"]).select(
        "source", "source_size", F.least("most", F.coalesce(F.col("found") * F.col("w"), "most")).alias("target")
    )


def source_cuts(rows: DataFrame, weight=repeating_weights, most_epochs: int = 3) -> DataFrame:
    """Where each source is cut so that it gives its target.

    ``rows`` has ``source``, ``size`` and the random ``key``, and is read
    three times: land it first. A source is taken whole ``epochs`` times and
    then in the order of the key until the budget is used up. Sums over
    ranges of the key find the range of the cut; only its rows are ordered.

    Returns ``source``, ``source_size``, ``target``, ``epochs``, ``cut_key``
    (rows before it are taken once more), ``cut_words`` (what is taken of the
    rows at it) and ``cut_size`` (the size of those rows).
    """
    cells = rows.groupBy("source", cell_of(F.col("key"), CELLS).alias("cell")).agg(F.sum("size").alias("size"))
    cells = landed(cells, "source-mix-cells")
    targets = source_targets(cells.groupBy("source").agg(F.sum("size").alias("source_size")), weight, most_epochs)
    budget = F.floor(F.col("target") + 1e-6)
    targets = targets.withColumn("epochs", F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(1))
    targets = landed(targets.withColumn("rest", budget - F.col("epochs") * F.col("source_size")), "source-mix-targets")

    def crossing(parts: DataFrame, order: str) -> DataFrame:
        """The part of each source in which the sum of sizes passes ``rest``, with the sum before it."""
        before = F.sum("size").over(Window.partitionBy("source").orderBy(order)) - F.col("size")
        parts = parts.withColumn("before", before).withColumnRenamed("source", "s")
        inside = F.col("s").eqNullSafe(F.col("source")) & (F.col("rest") > 0) & (F.col("before") <= F.col("rest")) & (F.col("before") + F.col("size") > F.col("rest"))
        return targets.join(parts, inside).select("source", order, "size", (F.col("rest") - F.col("before")).alias("left"))

    cell = crossing(cells, "cell").select(F.col("source").alias("s"), F.col("cell").alias("c"), F.col("left").alias("cell_left"))
    near = rows.join(cell, F.col("source").eqNullSafe(F.col("s")) & (cell_of(F.col("key"), CELLS) == F.col("c")))
    keys = near.groupBy("source", "key").agg(F.sum("size").alias("size"), F.first("cell_left").alias("cell_left"))
    before = F.sum("size").over(Window.partitionBy("source").orderBy("key")) - F.col("size")
    keys = keys.withColumn("before", before).where("before <= cell_left and before + size > cell_left")
    keys = keys.select(
        F.col("source").alias("s"), F.col("key").alias("cut_key"), (F.col("cell_left") - F.col("before")).alias("cut_words"), F.col("size").alias("cut_size")
    )
    cuts = targets.join(keys, F.col("source").eqNullSafe(F.col("s")), "left")
    return landed(cuts.select("source", "source_size", "target", "epochs", "cut_key", "cut_words", "cut_size"), "source-mix-cuts")


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", weight=repeating_weights, most_epochs: int = 3) -> tuple[DataFrame, DataFrame]:
    """What a mix takes of each document, and the cuts that :func:`with_copies` applies.

    The first result has a row per document: the id, ``source``, ``size`` in
    words, ``source_size``, ``target`` and ``taken``, the words that the mix
    takes, repeats counted. A source's ``taken`` sums up to its target,
    rounded down. The order within a source is a hash of the id, so reruns
    agree. Rows with one id are cut together, in proportion to their sizes.
    Null texts have size 0; documents without a source are a source of their
    own. An empty table gives empty results.
    """
    size = word_count(F.col(text_col))
    rows = docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), size.alias("size"), hash_key(F.col(id_col)).alias("key"))
    rows = landed(rows, "source-mix-rows")
    cuts = source_cuts(rows, weight, most_epochs)
    other = cuts.withColumnRenamed("source", "s")
    part = F.when(F.col("key") < F.col("cut_key"), F.col("size")).when(F.col("key") == F.col("cut_key"), F.expr("size * cut_words div cut_size"))
    taken = rows.join(other, F.col("source").eqNullSafe(F.col("s"))).select(
        F.col("id").alias(id_col), "source", "size", "source_size", "target", (F.col("epochs") * F.col("size") + F.coalesce(part, F.lit(0))).cast("long").alias("taken")
    )
    return taken, cuts


def with_copies(docs: DataFrame, cuts: DataFrame, id_col: str = "doc_id", source_col: str = "source") -> DataFrame:
    """The mixed corpus: every document as often as the mix takes it, whole.

    The document at a source's cut is taken whole if any of it is. Only the
    small table of cuts is joined, so no text is shuffled.
    """
    source, epochs, cut, words, copy = (free_name(docs, name) for name in ("cut_source", "cut_epochs", "cut_key", "cut_words", "copy_no"))
    cuts = cuts.select(F.col("source").alias(source), F.col("epochs").alias(epochs), F.col("cut_key").alias(cut), F.col("cut_words").alias(words))
    key = hash_key(docs[id_col])
    once_more = (key < F.col(cut)) | ((key == F.col(cut)) & (F.col(words) > 0))
    times = (F.col(epochs) + F.coalesce(once_more, F.lit(False)).cast("int")).cast("int")
    joined = docs.join(cuts, docs[source_col].eqNullSafe(F.col(source)))
    return joined.withColumn(copy, F.explode(F.array_repeat(F.lit(1), times))).select(*[docs[f"`{c}`"] for c in docs.columns])
