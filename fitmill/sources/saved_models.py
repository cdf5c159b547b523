"""Save and load models in the ``pyspark.ml`` folder layout, without pickling."""

from __future__ import annotations

import io
import json
import time
from dataclasses import fields
from functools import partial

import numpy as np
from pyspark.ml import Model, PipelineModel
from pyspark.ml.pipeline import PipelineSharedReadWrite
from pyspark.ml.util import DefaultParamsReader, MLReader, MLWriter
from pyspark.sql import SparkSession

from fitmill.session import run_concurrently, create_local_dataframe

_ARRAYS_SCHEMA = "name string, npy binary"


def save_model(spark: SparkSession, model: Model, path: str) -> None:
    """Save a model like ``model.save``, but write pipeline stages concurrently.

    This also avoids the default writer's metadata job, which calls Python once per cluster core.
    """
    if not isinstance(model, PipelineModel):
        model.save(path)
        return
    uids = [stage.uid for stage in model.stages]
    params = {"stageUids": uids, "language": "Python"}
    write_tasks = [partial(_write_metadata, spark, model, path, paramMap=params)]
    for index, stage in enumerate(model.stages):
        stage_path = PipelineSharedReadWrite.getStagePath(
            stage.uid, index, len(uids), f"{path}/stages"
        )
        write_tasks.append(partial(stage.save, stage_path))
    run_concurrently(spark, write_tasks)


def load_model(spark: SparkSession, path: str) -> Model:
    """Load a saved model or pipeline using the class recorded in its metadata."""
    return DefaultParamsReader.loadParamsInstance(path, spark)


class DataclassModelWriter(MLWriter):
    """Writes a dataclass model, storing NumPy arrays as Parquet and other fields as metadata."""

    def __init__(self, model: Model):
        super().__init__()
        self.model = model

    def saveImpl(self, path: str) -> None:
        spark, model = self.sparkSession, self.model
        state = {field.name: getattr(model, field.name) for field in fields(model)}
        array_names = [
            name for name, value in state.items() if isinstance(value, np.ndarray)
        ]
        rows = [(name, _to_npy(state.pop(name))) for name in array_names]
        _write_metadata(
            spark, model, path, paramMap={}, state=state, arrays=array_names
        )
        if rows:
            create_local_dataframe(spark, rows, _ARRAYS_SCHEMA).coalesce(
                1
            ).write.parquet(f"{path}/data")


class DataclassModelReader(MLReader):
    """Reads a model saved by ``DataclassModelWriter``."""

    def __init__(self, model_class: type[Model]):
        super().__init__()
        self.model_class = model_class

    def load(self, path: str) -> Model:
        metadata = DefaultParamsReader.loadMetadata(path, self.sparkSession)
        state = metadata["state"]
        if metadata["arrays"]:
            rows = (
                self.sparkSession.read.schema(_ARRAYS_SCHEMA)
                .parquet(f"{path}/data")
                .collect()
            )
            state.update({name: np.load(io.BytesIO(npy)) for name, npy in rows})
        return self.model_class(**state)


def _write_metadata(
    spark: SparkSession, model: Model, path: str, **entries: object
) -> None:
    metadata = {
        "class": f"{type(model).__module__}.{type(model).__name__}",
        "timestamp": round(time.time() * 1000),
        "sparkVersion": spark.version,
        "uid": model.uid,
        "defaultParamMap": {},
        **entries,
    }
    create_local_dataframe(spark, [[json.dumps(metadata)]], "value string").write.text(
        f"{path}/metadata"
    )


def _to_npy(array: np.ndarray) -> bytes:
    buffer = io.BytesIO()
    np.save(buffer, array)
    return buffer.getvalue()
