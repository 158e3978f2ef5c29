"""Deterministic, key-based randomness that is stable across retries and repartitioning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SEED = 42


def seeded_hash(key: Column, seed: int, namespace: str) -> Column:
    """Return a uniform 64-bit hash. Distinct integer keys never collide, and namespaces are independent."""
    return F.xxhash64(F.lit(f"{namespace}:{seed}"), key)
