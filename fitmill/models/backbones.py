"""Frozen backbones that extract features from image tensors of shape (batch, 3, height, width)."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F


def get_latest_network(
    networks_df: DataFrame, name: str, require_head: bool = False
) -> Row:
    """Return the latest ``image_networks`` row for ``name``, optionally requiring a classifier head."""
    candidates_df = networks_df.filter(F.col("name") == name)
    if require_head:
        candidates_df = candidates_df.filter(
            (F.size("head") > 0) & (F.size("class_names") > 0)
        )
    latest_id = candidates_df.agg(
        F.max(F.struct("saved_at", "network_id"))["network_id"]
    ).first()[0]
    if latest_id is None:
        raise LookupError(
            f"no network {name!r}{' with a head' * require_head} is saved"
        )
    return candidates_df.filter(F.col("network_id") == latest_id).first()


def load_onnx_network(model_bytes: bytes) -> Callable[[np.ndarray], np.ndarray]:
    """Return an inference function for an ONNX model. Requires ``onnxruntime`` on the executors."""
    session_cache = []

    def run_inference(tensors: np.ndarray) -> np.ndarray:
        if not session_cache:
            import onnxruntime

            options = onnxruntime.SessionOptions()
            options.intra_op_num_threads = 1
            session_cache.append(onnxruntime.InferenceSession(model_bytes, options))
        features = session_cache[0].run(
            None, {session_cache[0].get_inputs()[0].name: tensors}
        )[0]
        return features.reshape(len(tensors), -1)

    return run_inference
