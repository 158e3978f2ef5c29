"""Dataclass-based pipeline stages that can be saved and loaded as part of any ``pyspark.ml`` pipeline."""

from __future__ import annotations

import dataclasses
import json
import pkgutil
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.ml import Transformer
from pyspark.ml.param import Params
from pyspark.ml.util import (
    DefaultParamsReader,
    MLReadable,
    MLReader,
    MLWritable,
    MLWriter,
)
from pyspark.sql import DataFrame

from riskloom.operators.small_tables import create_local_dataframe


class SavedStage(Params, MLWritable, MLReadable):
    """Base class for dataclass stages. All parameters and fitted values are fields, serialized as JSON."""

    def __post_init__(self) -> None:
        Params.__init__(self)

    def write(self) -> MLWriter:
        return _StageWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _StageReader(cls)


class _StageWriter(MLWriter):
    def __init__(self, stage: SavedStage):
        super().__init__()
        self.stage = stage

    def saveImpl(self, path: str) -> None:
        stage_class = type(self.stage)
        metadata = {
            "class": f"{stage_class.__module__}.{stage_class.__name__}",
            "uid": self.stage.uid,
            "paramMap": {
                stage_field.name: getattr(self.stage, stage_field.name)
                for stage_field in dataclasses.fields(self.stage)
            },
        }
        metadata_json = json.dumps(metadata, default=lambda array: array.tolist())
        create_local_dataframe(
            self.sparkSession, [(metadata_json,)], "value string"
        ).write.text(f"{path}/metadata")


class _StageReader(MLReader):
    def __init__(self, kind: type[SavedStage]):
        super().__init__()
        self.kind = kind

    def load(self, path: str) -> SavedStage:
        metadata = DefaultParamsReader.loadMetadata(path, self.sparkSession)
        stage = self.kind(**metadata["paramMap"])
        stage.uid = metadata["uid"]
        return stage


@dataclass(eq=False)
class FunctionStage(SavedStage, Transformer):
    """Transformer wrapping a DataFrame-to-DataFrame function. The function is saved by name, so it must be importable."""

    function: str
    arguments: dict = field(default_factory=dict)

    @classmethod
    def of(cls, function: Callable[..., DataFrame], **kwargs) -> FunctionStage:
        """Create a stage that calls ``function(df, **kwargs)``."""
        return cls(f"{function.__module__}:{function.__qualname__}", kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.transform(pkgutil.resolve_name(self.function), **self.arguments)
