"""Self-contained image classifier that bundles preprocessing settings, weights and class names."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitmill.functions.vectors import arg_max, class_name
from fitmill.models import layers
from fitmill.models.backbones import load_onnx_network
from fitmill.models.base import Fitted
from fitmill.models.layers import Convolutional, Dense
from fitmill.models.networks import NetworkModel
from fitmill.operators.images import (
    CROP_SIZE,
    SHORT_SIDE,
    compress_image,
    resize_and_crop,
    to_tensor,
)
from fitmill.sources.images import map_images


@dataclass(eq=False)
class ImageClassifier(Fitted):
    """Replaces ``content`` with ``probabilities`` and ``class_name``, both null for invalid images.

    Images are resized to ``short_side`` and cropped to ``size``, then scored by a frozen ONNX
    ``backbone`` with a linear head, or by a convolutional network if there is no backbone.
    """

    class_names: list[str]
    short_side: int
    size: int
    layout: dict
    weights: np.ndarray
    backbone: np.ndarray | None = None

    @classmethod
    def of_network(
        cls, network: NetworkModel, class_names: Sequence[str]
    ) -> ImageClassifier:
        image_size = network.architecture.side
        return cls(
            list(class_names),
            image_size,
            image_size,
            network.layout,
            network.weights_by_epoch[-1],
        )

    @classmethod
    def of_head(
        cls, backbone: bytes, head: Sequence, class_names: Sequence[str]
    ) -> ImageClassifier:
        """Build from a backbone and a ``head`` with one ``[intercept, *weights]`` row per class."""
        head = np.array(head, float)
        layout = asdict(Dense((head.shape[1] - 1, len(head))))
        backbone_array = np.frombuffer(backbone, np.uint8)
        return cls(
            list(class_names),
            SHORT_SIDE,
            CROP_SIZE,
            layout,
            head.ravel(),
            backbone_array,
        )

    def _transform(self, files_df: DataFrame) -> DataFrame:
        short_side = self.short_side
        size = self.size
        weights = self.weights
        backbone = (
            None
            if self.backbone is None
            else load_onnx_network(self.backbone.tobytes())
        )
        architecture = (Dense if backbone else Convolutional)(**self.layout)

        def classify(crops: list[np.ndarray]) -> list[dict]:
            if backbone:
                inputs = backbone(np.stack([to_tensor(crop) for crop in crops]))
            else:
                inputs = np.array([[compress_image(crop)] for crop in crops], object)
            probabilities = layers.probabilities(architecture, weights, inputs)
            return [{"probabilities": row} for row in probabilities]

        scored_df = map_images(
            files_df,
            lambda image: resize_and_crop(image, short_side, size),
            "probabilities array<double>",
            classify,
        )
        predicted = arg_max(F.col("probabilities"))
        return scored_df.withColumn(
            "class_name", class_name(predicted, self.class_names)
        )
