"""Joins to lookup tables, with nulls equal where wanted."""

from __future__ import annotations

from pyspark.sql import DataFrame


def join_lookup(big: DataFrame, small: DataFrame, on, how: str = "inner", null_safe: bool = False) -> DataFrame:
    """Join ``big`` to a lookup that usually has one row per cluster or group.

    Adaptive execution broadcasts the lookup if its measured size allows it, so that a hot key
    of ``big`` doesn't land in one task, and splits skewed partitions otherwise. With
    ``null_safe`` the key columns ``on`` match when both are null.
    """
    if not null_safe:
        return big.join(small, on, how)
    keys = [on] if isinstance(on, str) else list(on)
    renamed = small.withColumnsRenamed({k: f"__lk_{k}" for k in keys})
    cond = None
    for k in keys:
        term = big[k].eqNullSafe(renamed[f"__lk_{k}"])
        cond = term if cond is None else cond & term
    return big.join(renamed, cond, how).drop(*[f"__lk_{k}" for k in keys])
