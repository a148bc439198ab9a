"""Counts, drift and popularity tiers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Listener thresholds of the popularity tiers, highest first.
TIERS = (("mega", 1_000_000), ("major", 100_000), ("mid", 10_000))
DEFAULT_TIER = "niche"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def long_or_zero(c) -> Column:
    """Integer value of count text; absent, '' or non-numeric text gives 0."""
    return F.coalesce(_col(c).try_cast("bigint"), F.lit(0).cast("bigint"))


def drifted(old, new, pct: float = 0.10) -> Column:
    """``|new - old| / max(old, 1) > pct``, strictly."""
    old, new = _col(old), _col(new)
    return (F.abs(new - old) / F.greatest(old, F.lit(1))) > F.lit(pct)


def popularity_tier(listeners) -> Column:
    """'mega', 'major', 'mid' or 'niche' from the listener thresholds."""
    listeners = _col(listeners)
    expr = None
    for name, floor in TIERS:
        cond = listeners >= floor
        expr = F.when(cond, name) if expr is None else expr.when(cond, name)
    return expr.otherwise(DEFAULT_TIER)
