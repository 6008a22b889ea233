"""Expertise tiers by an author's total score."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stackpulse.constants import NULL_TIER_LABEL, TIERS


def expertise_level(total: Column | str, tiers=TIERS, null_label: str = NULL_TIER_LABEL) -> Column:
    """Tier name for a total score; a null total gets ``null_label``."""
    total = F.col(total) if isinstance(total, str) else total
    expr = F.when(total.isNull(), F.lit(null_label))
    for (name, _), (_, upper) in zip(tiers, tiers[1:]):
        expr = expr.when(total < F.lit(upper), F.lit(name))
    return expr.otherwise(F.lit(tiers[-1][0]))


def tier_rank(level: Column | str, tiers=TIERS) -> Column:
    """Ordinal of a tier name, 1 for the lowest; null for any other label."""
    level = F.col(level) if isinstance(level, str) else level
    expr = None
    for rank, (name, _) in enumerate(tiers, start=1):
        cond = level == F.lit(name)
        expr = F.when(cond, F.lit(rank)) if expr is None else expr.when(cond, F.lit(rank))
    return expr.cast("int")
