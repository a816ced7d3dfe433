"""Component path splitting into fixed levels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from safetrace.functions.text import clean_str, col_, norm_key


def compact_levels(c: Column | str, levels: int = 5) -> Column:
    """Split on ':', normalize parts, drop empty and NONE parts, keep the first ``levels``."""
    parts = F.transform(F.split(col_(c), ":"), lambda p: norm_key(p))
    kept = F.filter(parts, lambda p: p.isNotNull() & (p != "NONE"))
    return F.slice(kept, 1, levels)


def remainder_levels(c: Column | str, levels: int = 5) -> Column:
    """Split on ':' into at most ``levels`` parts, the last keeping the tail; empty parts null."""
    return F.transform(F.split(col_(c), ":", levels), lambda p: clean_str(p))


def level_columns(arr: Column, levels: int = 5, prefix: str = "comp_l") -> list[Column]:
    return [F.get(arr, i).alias(f"{prefix}{i + 1}") for i in range(levels)]


def deepest_level(cols: list[str]) -> Column:
    """The deepest non-null of comp_l1..comp_lN."""
    return F.coalesce(*[F.col(c) for c in reversed(cols)])
