"""Incrementally update a two-level rollup from batches of new rows, without rescanning historical rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.columns import numeric_columns, quoted, string_columns
from riskloom.jobs import job
from riskloom.operators.feature_tables import (
    aggregate_features,
    to_long,
    unpack_features,
)
from riskloom.operators.levels import MAX_LEVELS, find_levels, level_pairs
from riskloom.operators.reshape import union_by_name
from riskloom.operators.rollup import (
    COUNT,
    count_feature_name,
    count_levels_by_key,
    aggregate_lower_level,
    pack_with_counts,
    second_level_aggregations,
    with_prefix,
    with_sparse_counts,
)
from riskloom.operators.small_tables import collect_at_most, create_local_dataframe
from riskloom.plans.history import PREFIXES
from riskloom.sources.schemas import APPLICANT_ID, LOAN_ID, SCHEMAS
from riskloom.sources.versions import KeyedTable, VersionLog

LAST_BATCH = "last_delivery"

# Partial aggregates stored per loan and numeric column, their merge functions, and the derived loan statistics.
_MERGE_FUNCTIONS = {"count": "sum", "sum": "sum", "min": "min", "max": "max"}
_STATISTICS_FROM_TOTALS = {
    "mean": "try_divide({sum}, {count})",
    "sum": "coalesce({sum}, 0D)",
    "min": "{min}",
    "max": "{max}",
}


class IncrementalRollup:
    """A materialized ``two_level_rollup`` that is updated incrementally from numbered batches.

    A mean of means is not mergeable, so partial aggregates are also stored in ``totals``, one row per
    loan. A merge reads only the new batch and the previous totals, regardless of the number of earlier
    batches. It recomputes the affected keys and upserts them into ``features`` as its last step;
    readers see the previous version until that completes.

    Categorical level counts are sparse, with one row in ``counts`` per observed key and level, so their cost scales
    with the row count. Levels are indexed in an append-only list, so a new one adds a feature without rewriting rows.
    """

    def __init__(
        self, spark: SparkSession, folder: str, key: str, via: str, prefix: str = ""
    ) -> None:
        self.spark = spark
        self.key = key
        self.via = via
        self.prefix = prefix
        self.levels = VersionLog(spark, f"{folder}/levels")
        self.totals = VersionLog(spark, f"{folder}/totals")
        self.counts = VersionLog(spark, f"{folder}/counts")
        self.features = KeyedTable(spark, f"{folder}/features", key)

    def merge(self, batch_df: DataFrame, delivery: int) -> None:
        """Merge a batch. ``delivery`` IDs must increase; a retry completes an interrupted merge or is a no-op."""
        started_batches = self.levels.versions()
        if delivery in started_batches and self.features.has_version(delivery):
            return
        if started_batches and delivery != started_batches[-1]:
            if delivery < started_batches[-1]:
                raise ValueError(
                    f"Delivery {delivery} comes after delivery {started_batches[-1]}; give it a greater number."
                )
            if not self.features.has_version(started_batches[-1]):
                raise ValueError(
                    f"Delivery {started_batches[-1]} was interrupted; merge it again first."
                )

        known_pairs = self._level_pairs(started_batches[-1]) if started_batches else []
        batch_pairs = level_pairs(
            find_levels(batch_df, string_columns(batch_df, [self.key, self.via]))
        )
        pairs = list(dict.fromkeys(known_pairs + batch_pairs))
        level_rows = [(position, *pair) for position, pair in enumerate(pairs)]
        self.levels.append(
            create_local_dataframe(
                self.spark, level_rows, "position int, column_name string, level string"
            ),
            delivery,
        )

        numeric_cols = numeric_columns(batch_df, [self.key, self.via])
        valid_df = batch_df.dropna(subset=[self.key, self.via])
        previous_versions = [
            version for version in started_batches if version < delivery
        ][-1:]
        affected_keys_df = valid_df.select(self.key).distinct()

        def merge_aggregates(
            version_log: VersionLog,
            new_df: DataFrame,
            merge_functions: Mapping[str, str],
        ) -> DataFrame:
            """Write the running totals including this batch, and return the rows for the affected keys."""
            agg_exprs = [
                F.expr(f"{function}({quoted(name)}) AS {quoted(name)}")
                for name, function in merge_functions.items()
            ]
            group_cols = [
                quoted(name) for name in new_df.columns if name not in merge_functions
            ]
            combined_df = union_by_name(
                [
                    new_df,
                    *(version_log.read([version]) for version in previous_versions),
                ]
            )
            version_log.append(
                combined_df.groupBy(*group_cols).agg(*agg_exprs), delivery
            )
            return version_log.read([delivery]).join(
                affected_keys_df, self.key, "left_semi"
            )

        merge_functions = {
            f"{name}_{total}": function
            for name in numeric_cols
            for total, function in _MERGE_FUNCTIONS.items()
        }
        totals_df = merge_aggregates(
            self.totals, self._loan_totals(valid_df, numeric_cols), merge_functions
        )
        counts_df = merge_aggregates(
            self.counts, count_levels_by_key(valid_df, self.key, pairs), {COUNT: "sum"}
        )
        features_df = with_sparse_counts(
            self._key_statistics(totals_df, numeric_cols), counts_df, self.key
        )
        self.features.upsert(
            features_df.withColumn(LAST_BATCH, F.lit(delivery).cast("long")), delivery
        )

    def read(self) -> DataFrame:
        """Return the rollup in wide format, with each key's most recent batch ID in ``last_delivery``."""
        return unpack_features(self.read_packed())

    def read_packed(self) -> DataFrame:
        """Return the rollup as a packed table, whose query plan does not grow with the number of levels."""
        feature_names = [
            self.prefix + count_feature_name(*pair)
            for pair in self._level_pairs(self.features.version())
        ]
        return pack_with_counts(
            self.features.read(), [self.key, LAST_BATCH], feature_names
        )

    def _level_pairs(self, delivery: int | None) -> list[tuple[str, str]]:
        level_rows = (
            []
            if delivery is None
            else sorted(
                collect_at_most(self.levels.read([delivery]), MAX_LEVELS, "levels")
            )
        )
        return [(row.column_name, row.level) for row in level_rows]

    def _loan_totals(self, df: DataFrame, numeric_cols: Sequence[str]) -> DataFrame:
        aggregations = [
            (f"{name}_{total}", f"{total}({quoted(name)})")
            for name in numeric_cols
            for total in _MERGE_FUNCTIONS
        ]
        return aggregate_lower_level(
            df, [self.key, self.via], numeric_cols, aggregations
        )

    def _key_statistics(
        self, totals_df: DataFrame, numeric_cols: Sequence[str]
    ) -> DataFrame:
        statistics = {
            f"{name}_{statistic}": F.expr(
                sql.format(
                    **{total: quoted(f"{name}_{total}") for total in _MERGE_FUNCTIONS}
                )
            )
            for name in numeric_cols
            for statistic, sql in _STATISTICS_FROM_TOTALS.items()
        }
        aggregations = with_prefix(self.prefix, second_level_aggregations(numeric_cols))
        return aggregate_features(
            totals_df.withColumns(statistics), self.key, aggregations
        )


@job
def refresh_card_features(
    spark: SparkSession, delivery_dir: str, output_dir: str, delivery: int
) -> DataFrame:
    """Merge a batch of monthly credit card balances into the stored features, updating only affected applicants.

    Returns all stored features after the merge, with ``refreshed`` flagging the applicants in this batch.
    """
    table = "credit_card_balance"
    rollup = IncrementalRollup(
        spark, output_dir, APPLICANT_ID, LOAN_ID, PREFIXES[table]
    )
    rollup.merge(spark.read.schema(SCHEMAS[table]).parquet(delivery_dir), delivery)
    long_df = to_long(rollup.read_packed())
    return long_df.select(
        APPLICANT_ID,
        "feature",
        "value",
        (F.col(LAST_BATCH) == delivery).alias("refreshed"),
    )
