"""Pages of an ordered result that is too large to sort for each of them."""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewise.session import run_folder

PART = "result_part"
PAGE_SIZE = 20


def page_bounds(n: int, page: int, size: int = PAGE_SIZE) -> tuple[int, int]:
    """(pages, page used): at least one page, the page clamped to 1..pages."""
    pages = max(1, (n - 1) // size + 1) if n > 0 else 1
    return pages, min(max(page, 1), pages)


class Pages:
    """An ordered result, landed in sorted parts, with a directory of the rank
    at which each part begins.

    The result is sorted once, by ranges over all tasks. Any page is then read
    from the one part that holds it, or from a few where it crosses an edge.
    ``order`` must tell all rows apart. ``size`` is the number of rows a page.
    """

    def __init__(self, rows: DataFrame, order: Sequence[Column], size: int = PAGE_SIZE):
        self.order, self.size = list(order), size
        path = run_folder(rows.sparkSession, "result-pages")
        # A sorted part is one task's output, so its number orders the parts.
        parts = rows.orderBy(*order).withColumn(PART, F.spark_partition_id())
        parts.write.partitionBy(PART).parquet(path)
        self.rows = rows.sparkSession.read.schema(parts.schema).parquet(path)
        counts = sorted(tuple(r) for r in self.rows.groupBy(PART).agg(F.count(F.lit(1))).collect())
        self.parts = [part for part, _ in counts]
        self.starts = [0, *accumulate(n for _, n in counts)]

    def page(self, number: int) -> tuple[DataFrame, int]:
        """The rows of one page, its ``number`` clamped to 1 and the last one, and how many rows come before."""
        _, used = page_bounds(self.starts[-1], number, self.size)
        first = (used - 1) * self.size
        at = max(0, bisect_right(self.starts, first) - 1)
        end = at
        while end < len(self.parts) and self.starts[end] < first + self.size:
            end += 1
        near = self.rows.where(F.col(PART).isin(self.parts[at:end])).drop(PART)
        start = self.starts[at] if self.parts else 0
        return near.orderBy(*self.order).offset(first - start).limit(self.size), first
