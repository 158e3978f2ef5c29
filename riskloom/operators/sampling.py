"""Deterministic splits, folds and oversampling with exact sizes.

Each key gets a seeded hash, and each split is a range of hash values. The range boundaries are
found by counting, which reads only the key. Assigning a row is then a column expression that
needs no shuffle and gives the same result for any row order, file layout or retry.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.randomness import SEED, seeded_hash
from riskloom.operators.ordering import with_row_number
from riskloom.operators.small_tables import collect_at_most

TRAIN = "train"
DEV = "dev"
TEST = "test"
SCORE = "score"
SPLIT = "split"
COPY = "copy"

# Each pass over the keys resolves twelve more bits of a boundary; two or three passes usually suffice.
_SHIFTS = (52, 40, 28, 16, 4, 0)
_MAX_BUCKETS = 1_000_000


@dataclass
class _QuantileBound:
    """A split boundary being refined. ``draw`` is its current hash value; ``missing`` more rows must fall below it."""

    stratum: object
    missing: int
    draw: int = -(2**63)


def assign_random_splits(
    df: DataFrame,
    key_hash: Column,
    get_boundaries: Callable[[int], Sequence[int]],
    stratum: Column | None = None,
) -> Column:
    """Return an expression for each row's zero-based split index, splitting each stratum in ``key_hash`` order.

    ``get_boundaries(n)`` returns how many of a stratum's n rows precede each boundary. Rows with the same
    key have the same hash and always share a split, so sizes are exact if the key is unique.
    """
    stratum = F.lit(0) if stratum is None else stratum
    hashes_df = df.select(stratum.alias("stratum"), key_hash.alias("draw"))
    buckets = _count_buckets(hashes_df, _SHIFTS[0])
    stratum_sizes = {
        name: sum(count for _, count in stratum_buckets)
        for name, stratum_buckets in buckets.items()
    }
    bounds = [
        _QuantileBound(name, rank)
        for name, size in stratum_sizes.items()
        for rank in get_boundaries(size)
        if rank < size
    ]

    for shift, next_shift in zip(_SHIFTS, [*_SHIFTS[1:], None]):
        for bound in bounds:
            if bound.missing:
                _advance_bound(bound, buckets[bound.stratum])
        unresolved_prefixes = sorted(
            {bound.draw >> shift for bound in bounds if bound.missing}
        )
        if not unresolved_prefixes or next_shift is None:
            break
        buckets = _count_buckets(
            hashes_df.filter(F.shiftright("draw", shift).isin(unresolved_prefixes)),
            next_shift,
        )

    boundary_flags = [
        (stratum.eqNullSafe(bound.stratum) & (key_hash >= bound.draw)).cast("int")
        for bound in bounds
    ]
    return sum(boundary_flags, F.lit(0))


def _count_buckets(
    hashes_df: DataFrame, shift: int
) -> dict[object, list[tuple[int, int]]]:
    """Return each stratum's hash buckets as (lower bound, row count) pairs in ascending order."""
    counts_df = hashes_df.groupBy("stratum", F.shiftright("draw", shift)).count()
    buckets = defaultdict(list)
    for stratum, prefix, count in collect_at_most(
        counts_df, _MAX_BUCKETS, "buckets; use fewer strata"
    ):
        buckets[stratum].append((prefix << shift, count))
    return {
        stratum: sorted(stratum_buckets) for stratum, stratum_buckets in buckets.items()
    }


def _advance_bound(bound: _QuantileBound, buckets: Sequence[tuple[int, int]]) -> None:
    """Advance ``bound`` in place to the start of the bucket containing its target rank."""
    for start, count in buckets:
        if start < bound.draw:
            continue
        bound.draw = start
        if count > bound.missing:
            return
        bound.missing -= count


def _holdout_size(n_rows: int, fraction: float) -> int:
    return math.ceil(n_rows * Fraction(str(fraction)))


def holdout_flag(df: DataFrame, key: str, fraction: float, seed: int = SEED) -> Column:
    """Return an expression that is true for a random ``fraction`` of the rows, rounding the row count up."""
    return (
        assign_random_splits(
            df,
            seeded_hash(F.col(key), seed, SPLIT),
            lambda n: [_holdout_size(n, fraction)],
        )
        == 0
    )


def assign_train_dev_test(
    df: DataFrame,
    key: str,
    seed: int = SEED,
    test_fraction: float = 0.2,
    dev_fraction: float = 0.25,
) -> Column:
    """Return an expression for each row's split: test gets its fraction of all rows, dev its fraction of the rest."""

    def get_boundaries(n_rows: int) -> list[int]:
        n_test = _holdout_size(n_rows, test_fraction)
        return [n_test, n_test + _holdout_size(n_rows - n_test, dev_fraction)]

    return F.lit([TEST, DEV, TRAIN])[
        assign_random_splits(df, seeded_hash(F.col(key), seed, SPLIT), get_boundaries)
    ]


def assign_stratified_fold(
    df: DataFrame, key: str, label_col: str, n_folds: int = 5, seed: int = SEED
) -> Column:
    """Return an expression for each row's one-based fold. Within a label, fold sizes differ by at most one."""
    key_hash = seeded_hash(F.col(key), seed, "fold")
    return 1 + assign_random_splits(
        df,
        key_hash,
        lambda n: [n * fold // n_folds for fold in range(1, n_folds)],
        F.col(label_col),
    )


def assign_nested_subsets(
    df: DataFrame, key: str, percents: Sequence[int], seed: int = SEED
) -> Column:
    """Return an expression for the percentage of the smallest nested subset containing each row, or null if none does.

    Rows assigned a given percentage or lower make up exactly that share of the table, rounded down.
    """
    percents = sorted(percents)
    key_hash = seeded_hash(F.col(key), seed, "subset")
    return F.get(
        F.lit(percents),
        assign_random_splits(
            df, key_hash, lambda n: [n * percent // 100 for percent in percents]
        ),
    )


def oversample_positives(
    df: DataFrame,
    key: str,
    label_col: str,
    ratio: float | Fraction = 1.0,
    seed: int = SEED,
) -> DataFrame:
    """Oversample positives uniformly with replacement until there are ``ratio`` positives per negative.

    The result has one row per copy. ``copy`` is 0 for original rows and the sample number for added
    rows, so that (key, copy) is unique.
    """
    is_positive = F.col(label_col) == 1
    n_positive, n_negative = df.agg(
        F.count_if(is_positive), F.count_if(F.col(label_col) == 0)
    ).first()
    n_samples = math.ceil(n_negative * Fraction(str(ratio))) - n_positive
    originals_df = df.withColumn(COPY, F.lit(0).cast("long"))
    if n_positive == 0 or n_samples <= 0:
        return originals_df
    sampled_row_number = (
        F.pmod(seeded_hash(F.col("id"), seed, COPY), F.lit(n_positive)) + 1
    )
    samples_df = df.sparkSession.range(1, n_samples + 1).select(
        sampled_row_number.alias("_drawn"), F.col("id").alias(COPY)
    )
    positives_df = with_row_number(df.filter(is_positive), [key], "_drawn")
    return originals_df.unionByName(
        positives_df.join(samples_df, "_drawn").drop("_drawn")
    )
