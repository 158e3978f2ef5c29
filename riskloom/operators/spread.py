"""Skew-tolerant joins of per-key aggregates back to their source rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.workspace import checkpoint

N_ROWS = "n_rows"
SALT = "_salt"
MAX_BROADCAST_CELLS = 250_000
MAX_HOT_KEYS = 100_000
MIN_ROWS_PER_SALT = 256


def lookup_join(
    rows: DataFrame, lookup_df: DataFrame, key: str, how: str = "left", width: str = "1"
) -> DataFrame:
    """Join ``rows`` to a lookup table on ``key``, choosing the join strategy by the lookup table's size.

    ``lookup_df`` has one row per key, with ``n_rows`` holding that key's row count in ``rows``. It is checkpointed and
    sized using ``width``, a SQL expression for the number of cells (a few dozen bytes each) in a row. A small table is
    broadcast, and a large one uses the same salted join as ``shuffle_lookup_join``.
    """
    lookup_df = checkpoint(lookup_df)
    total_cells, total_rows = lookup_df.agg(F.sum(F.expr(width)), F.sum(N_ROWS)).first()
    if (total_cells or 0) <= MAX_BROADCAST_CELLS:
        return rows.join(F.broadcast(lookup_df), key, how)
    return _salted_hash_join(rows, lookup_df, key, how, total_rows)


def shuffle_lookup_join(
    rows: DataFrame, lookup_df: DataFrame, key: str, how: str = "left"
) -> DataFrame:
    """Like ``lookup_join``, for lookups that grow with the input: a shuffle hash join that salts hot keys by row count."""
    lookup_df = checkpoint(lookup_df)
    return _salted_hash_join(
        rows, lookup_df, key, how, lookup_df.agg(F.sum(N_ROWS)).first()[0] or 0
    )


def _salted_hash_join(
    rows: DataFrame, lookup_df: DataFrame, key: str, how: str, total_rows: int
) -> DataFrame:
    rows, lookup_df = salt_join_inputs(
        rows, lookup_df, key, compute_salt_counts(lookup_df, key, total_rows)
    )
    return rows.join(lookup_df.hint("shuffle_hash"), [key, SALT], how).drop(SALT)


def compute_salt_counts(
    key_counts_df: DataFrame, key: str, total_rows: int
) -> DataFrame:
    """Compute the number of salt buckets for each hot key. Fewer than ``MAX_HOT_KEYS`` keys can exceed the threshold."""
    rows_per_salt = max(MIN_ROWS_PER_SALT, total_rows // MAX_HOT_KEYS + 1)
    hot_keys_df = key_counts_df.filter(F.col(N_ROWS) > rows_per_salt)
    return hot_keys_df.select(
        key, F.ceil(F.col(N_ROWS) / rows_per_salt).alias("_salts")
    )


def salt_join_inputs(
    rows: DataFrame, lookup_df: DataFrame, key: str, salt_counts_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Add the ``_salt`` join key to both sides, replicating each hot key's lookup row across its salt buckets.

    The salt depends on a row's partition ID, not its position in the partition, so task retries assign the same salt.
    """
    n_salts = F.coalesce("_salts", F.lit(1))
    rows, lookup_df = (
        df.join(F.broadcast(salt_counts_df), key, "left") for df in (rows, lookup_df)
    )
    return (
        rows.withColumn(SALT, F.pmod(F.hash(F.spark_partition_id()), n_salts)).drop(
            "_salts"
        ),
        lookup_df.withColumn(SALT, F.explode(F.sequence(F.lit(0), n_salts - 1))).drop(
            "_salts"
        ),
    )
