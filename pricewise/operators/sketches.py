"""Bounded-memory estimates over the canonical table: distinct counts per
group, price quantiles per region and the codes that dominate priced rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# HyperLogLog++ relative standard deviation: about 1% error at a few KB per group.
DISTINCT_RSD = 0.01
# percentile_approx accuracy: rank error at most n / accuracy (0.01% of n).
QUANTILE_ACCURACY = 10_000


def approx_distinct_per_group(
    df: DataFrame, key: str, cols: Sequence[str], rsd: float = DISTINCT_RSD
) -> DataFrame:
    """HyperLogLog estimates of distinct non-null values of ``cols`` per
    ``key``; each group keeps a fixed-size register set, merged across
    partitions, so a hot group costs no more memory than a cold one."""
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(*[F.approx_count_distinct(c, rsd).alias(f"{c}_est") for c in cols])
    )


def approx_quantiles(
    df: DataFrame, key: str, value: str, probs: dict[str, float], accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Exact row count and Greenwald-Khanna quantile estimates per group."""
    ps = list(probs.values())
    q = F.percentile_approx(F.col(value).cast("double"), ps, accuracy)
    agg = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return agg.select(key, "n", *[F.col("_q")[i].alias(name) for i, name in enumerate(probs)])


def frequent_values(df: DataFrame, col: str, support: float, report_at: float | None = None) -> DataFrame:
    """Values of ``col`` holding at least ``support`` of the rows, with counts.

    Counting per value is a partial aggregate (one counter per distinct value
    and partition before the shuffle), so its memory is bounded by the
    value domain, not the row count, and the counts are exact. Values are
    reported from ``report_at`` (default: ``support``) of the total."""
    threshold = support if report_at is None else report_at
    counts = df.groupBy(col).agg(F.count(F.lit(1)).alias("rows_est"))
    total = df.agg(F.count(F.lit(1)).alias("_total"))
    return counts.join(F.broadcast(total), F.col("rows_est") >= F.col("_total") * threshold, "inner").select(
        col, "rows_est"
    )
