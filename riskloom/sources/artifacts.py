"""Read and write the artifacts shared between jobs: models, feature lists and settings."""

from __future__ import annotations

import dataclasses
import json
import logging
from collections.abc import Sequence
from typing import TypeVar

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from riskloom.operators.small_tables import create_local_dataframe
from riskloom.sources.editions import resolve_latest_version, new_edition
from riskloom.sources.tables import read_stored, write_table

log = logging.getLogger(__name__)

Settings = TypeVar("Settings")

_FEATURE_LIST_SCHEMA = "position int, feature string"


def write_model(
    spark: SparkSession, model: PipelineModel, folder: str, name: str = "model"
) -> None:
    """Save a fitted pipeline, including its preprocessing stages and classifier."""
    with new_edition(spark, f"{folder}/{name}") as path:
        model.save(path)


def read_model(spark: SparkSession, folder: str, name: str = "model") -> PipelineModel:
    """Load the fitted pipeline from a job's folder."""
    return PipelineModel.load(resolve_latest_version(spark, f"{folder}/{name}"))


def write_feature_list(
    spark: SparkSession, features: Sequence[str], folder: str
) -> None:
    """Save an ordered list of features."""
    write_table(
        create_local_dataframe(spark, enumerate(features), _FEATURE_LIST_SCHEMA),
        folder,
        "feature_list",
    )


def read_feature_list(spark: SparkSession, folder: str) -> list[str]:
    """Load the feature list from a job's folder, preserving its order."""
    rows = read_stored(spark, folder, "feature_list", _FEATURE_LIST_SCHEMA).collect()
    return [feature for _, feature in sorted(rows)]


def write_settings(spark: SparkSession, settings: Settings, folder: str) -> None:
    """Save a settings dataclass as one line of JSON, which preserves integer types."""
    settings_json = json.dumps(dataclasses.asdict(settings))
    with new_edition(spark, f"{folder}/settings") as path:
        create_local_dataframe(spark, [(settings_json,)], "value string").write.text(
            path
        )
    log.info("settings: %s", settings_json)


def read_settings(
    spark: SparkSession, folder: str, settings_cls: type[Settings]
) -> Settings:
    """Load the settings from a job's folder as an instance of ``settings_cls``."""
    return settings_cls(
        **json.loads(
            spark.read.text(resolve_latest_version(spark, f"{folder}/settings"))
            .first()
            .value
        )
    )
