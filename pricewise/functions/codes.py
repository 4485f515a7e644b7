"""Procedure-code expressions over the four code slots of a tall-layout line."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pricewise.sources.tables import CODE_SLOTS

CPT = "CPT"


def cpt_slot(slots: int = CODE_SLOTS, code_type: str = CPT) -> Column:
    """The first slot number whose type is exactly ``code_type``, else NULL."""
    expr = None
    for n in range(1, slots + 1):
        cond = F.col(f"code_{n}_type") == code_type
        expr = F.when(cond, F.lit(n)) if expr is None else expr.when(cond, F.lit(n))
    return expr


def cpt_code(slots: int = CODE_SLOTS, code_type: str = CPT) -> Column:
    """The code of the first slot whose type is exactly ``code_type``.

    The first matching slot wins even when its code is missing, so this is a
    CASE chain and not a ``coalesce``.
    """
    expr = None
    for n in range(1, slots + 1):
        cond = F.col(f"code_{n}_type") == code_type
        val = F.col(f"code_{n}")
        expr = F.when(cond, val) if expr is None else expr.when(cond, val)
    return expr


def pad_code(c: Column, width: int = 5) -> Column:
    """Left-pad an all-digit code shorter than ``width`` with zeros (codes that
    spreadsheets turned into numbers lost them)."""
    return F.when(c.rlike("^[0-9]+$") & (F.length(c) < width), F.lpad(c, width, "0")).otherwise(c)
