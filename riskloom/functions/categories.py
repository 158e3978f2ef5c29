"""Recoding of categorical columns. Matching is exact and treats null as a regular level."""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def recode(value: Column, replacements: Mapping[str | None, str]) -> Column:
    """Replace the listed levels and leave the others unchanged. A ``None`` key matches null."""
    result = value
    for level, replacement in replacements.items():
        result = F.when(value.eqNullSafe(level), replacement).otherwise(result)
    return result


def collapse_other_levels(value: Column, levels: Collection[str], other: str) -> Column:
    """Keep the listed levels and map all remaining values, including null, to ``other``."""
    return F.when(value.isin(list(levels)), value).otherwise(other)
