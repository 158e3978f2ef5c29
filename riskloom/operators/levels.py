"""Discover the categorical levels that determine the features of encoded and aggregated tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from riskloom.operators.reshape import melt_levels
from riskloom.operators.small_tables import collect_at_most

Levels = dict[str, list[str]]

# Feature names are stored in the table schema. At this limit, one feature row takes 8 MB.
MAX_LEVELS = 1_000_000


def find_levels(
    df: DataFrame,
    columns: Sequence[str],
    null_level: str | None = None,
    max_levels: int = MAX_LEVELS,
) -> Levels:
    """Return each column's distinct values, sorted by code point, using a single scan.

    Nulls are excluded, or mapped to ``null_level`` if provided. Every level becomes a feature, so
    exceeding ``max_levels`` in total raises an error. Bucket high-cardinality text columns first.
    """
    if not columns:
        return {}
    levels_by_column: dict[str, set] = {name: set() for name in columns}
    distinct_df = melt_levels(df, columns).distinct()
    for name, level in collect_at_most(
        distinct_df, max_levels, f"levels in {list(columns)}"
    ):
        levels_by_column[name].add(null_level if level is None else level)
    return {name: sorted(levels - {None}) for name, levels in levels_by_column.items()}


def level_pairs(levels: Levels) -> list[tuple[str, str]]:
    """Flatten ``levels`` into a list of (column, level) pairs."""
    return [
        (name, level)
        for name, column_levels in levels.items()
        for level in column_levels
    ]
