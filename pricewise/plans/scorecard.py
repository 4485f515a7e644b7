"""How completely each hospital's current file discloses its prices."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewise.functions.prices import parse_price
from pricewise.functions.text import strip_ws
from pricewise.plans.canonical import price_sql, strip_sql
from pricewise.plans.quality import current_files
from pricewise.session import broadcast_if_small
from pricewise.sources.tables import CODE_SLOTS, read_table

CHARGE = "standard_charge_"


def _stated(name: str) -> Column:
    return F.coalesce(strip_ws(name) != "", F.lit(False))


def _amount(name: str) -> Column:
    return parse_price(CHARGE + name).isNotNull()


def _disclosed() -> dict[str, Column]:
    """What a line may disclose, and when it does."""
    codes = [_stated(f"code_{n}") & _stated(f"code_{n}_type") for n in range(1, CODE_SLOTS + 1)]
    rate = _amount("negotiated_dollar") | _amount("negotiated_percentage") | _stated(CHARGE + "negotiated_algorithm")
    return {
        "code": reduce(Column.__or__, codes),
        "gross": _amount("gross"),
        "cash": _amount("discounted_cash"),
        "rate": _stated("payer_name") & _stated("plan_name") & rate,
        "range": _amount("min") & _amount("max"),
    }


def transparency_scorecard(charge_lines: DataFrame, price_files: DataFrame, hospitals: DataFrame) -> DataFrame:
    """Per hospital: its current file, and the share of the file's lines that
    state a code, the gross charge, the cash price, a payer's rate, the range
    of rates, and all of these with a description.

    Lines shrink to their flags before copies are merged, so the shuffle
    carries no text. Hospitals without a delivered file have null shares.
    """
    current = current_files(charge_lines, price_files).select("hospital_id", "file_id")
    items = _disclosed()
    everything = reduce(Column.__and__, items.values(), _stated("description"))
    flags = (items | {"complete": everything}).items()
    lines = charge_lines.join(broadcast_if_small(current.select("file_id")), "file_id", "left_semi")
    lines = lines.select("file_id", "line_no", *[flag.alias(name) for name, flag in flags])
    once = lines.groupBy("file_id", "line_no").agg(*[F.max(name).alias(name) for name, _ in flags])
    shares = [F.avg(F.col(name).cast("int")).alias(f"{name}_share") for name, _ in flags]
    scored = once.groupBy("file_id").agg(F.count(F.lit(1)).alias("lines"), *shares)
    told = hospitals.select("hospital_id").join(current, "hospital_id", "left").join(scored, "file_id", "left")
    return told.select("hospital_id", "file_id", F.coalesce("lines", F.lit(0)).alias("lines"), *[f"{name}_share" for name, _ in flags])


def transparency_scorecard_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return transparency_scorecard(*[read_table(spark, base_dir, t) for t in ("charge_lines", "price_files", "hospitals")])


def _scorecard_sql() -> str:
    def text(c: str) -> str:
        return f"COALESCE({strip_sql(c)} <> '', false)"

    def amount(c: str) -> str:
        return f"(({price_sql(CHARGE + c)}) IS NOT NULL)"

    codes = " OR ".join(f"({text(f'code_{n}')} AND {text(f'code_{n}_type')})" for n in range(1, CODE_SLOTS + 1))
    items = {
        "code": f"({codes})",
        "gross": amount("gross"),
        "cash": amount("discounted_cash"),
        "rate": f"{text('payer_name')} AND {text('plan_name')} AND ({amount('negotiated_dollar')} OR "
        f"{amount('negotiated_percentage')} OR {text(CHARGE + 'negotiated_algorithm')})",
        "range": f"{amount('min')} AND {amount('max')}",
    }
    items["complete"] = f"{text('description')} AND {' AND '.join(f'({i})' for i in items.values())}"
    return f"""
WITH newest AS (
  SELECT hospital_id, arg_max(file_id, (version_date, file_id)) AS file_id FROM price_files
  WHERE hospital_id IS NOT NULL AND file_id IN (SELECT file_id FROM charge_lines) GROUP BY hospital_id
), l AS (SELECT DISTINCT ON (file_id, line_no) * FROM charge_lines WHERE file_id IN (SELECT file_id FROM newest)),
s AS (
  SELECT file_id, COUNT(*) AS lines, {', '.join(f'AVG(CAST({i} AS INTEGER)) AS {name}_share' for name, i in items.items())}
  FROM l GROUP BY file_id
)
SELECT h.hospital_id, n.file_id, COALESCE(s.lines, 0) AS lines, {', '.join(f'{name}_share' for name in items)}
FROM hospitals h LEFT JOIN newest n USING (hospital_id) LEFT JOIN s ON s.file_id = n.file_id
"""


TRANSPARENCY_SCORECARD_SQL = _scorecard_sql()
