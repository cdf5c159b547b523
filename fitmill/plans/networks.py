"""Jobs that train neural networks from scratch or fit a new head on a frozen backbone."""

from __future__ import annotations

import numpy as np
from pyspark.ml import Transformer
from pyspark.ml.feature import StandardScaler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitmill.functions.vectors import all_finite, arg_max
from fitmill.models.backbones import get_latest_network, load_onnx_network
from fitmill.models.base import class_outputs, feature_vector
from fitmill.models.image_classifier import ImageClassifier
from fitmill.models.layers import Convolutional, Dense
from fitmill.models.linear import Logistic
from fitmill.models.networks import Network, Recipe, Training
from fitmill.models.preparation import rescaler
from fitmill.models.validation import (
    explode_by_candidate,
    lookup_by_candidate,
    score_with_models,
)
from fitmill.operators.encoding import category_code, vocabulary
from fitmill.operators.images import embed_images, square_images
from fitmill.operators.metrics import (
    accuracy,
    confusion_counts,
    confusion_matrix,
    cross_entropy,
)
from fitmill.operators.sampling import exact_holdout, random_holdout
from fitmill.plans.classification import predict_penguin_species
from fitmill.session import cached
from fitmill.sources.files import is_real_path
from fitmill.sources.images import read_labelled_images
from fitmill.sources.tables import PENGUIN_MEASURES, PENGUIN_SPECIES, read_table
from fitmill.sources.workspace import Workspace, checkpoint_frame
from fitmill.training_sets import (
    DIGIT_SIDE,
    DIGITS,
    PENGUIN_DIVISORS,
    read_digits,
    fit_on_training_split,
    get_test_split,
    penguins,
    get_training_split,
)

DIGIT_NETWORKS = {
    "plain": Dense((DIGIT_SIDE**2, DIGITS)),
    "hidden": Dense((DIGIT_SIDE**2, 100, DIGITS)),
}


def penguin_dense_network(
    spark: SparkSession,
    data_dir: str,
    *,
    epochs: int = 50,
    output_dir: str | None = None,
) -> DataFrame:
    """Train a 4-10-10-3 network on the penguin data and classify all rows with the saved weights.

    Training rows are repeated four times per epoch. Oversampling happens after the split, so no
    duplicates leak into the test set. Writes ``learning_curve``, ``weights`` and
    ``confusion_matrix``.
    """
    workspace = Workspace.open(spark, output_dir)
    split_df = random_holdout(penguins(spark, data_dir), "penguin_id")
    scaler = rescaler(
        {name: PENGUIN_DIVISORS.get(name, 1) for name in PENGUIN_MEASURES}
    )
    config = Recipe(
        Dense((len(PENGUIN_MEASURES), 10, 10, len(PENGUIN_SPECIES))), batch_size=20
    )
    trainer = Training(
        "species", "penguin_id", epochs, epochs_per_merge=10, repeats=4, breadth=1 / 64
    )
    model = workspace.save_and_reload(
        fit_on_training_split(split_df, scaler, Network(config, trainer))
    )
    scored_df = workspace.write("predictions", predict_penguin_species(model, split_df))
    network = model.stages[-1]
    test_df = scaler.transform(get_test_split(split_df))
    workspace.write_all(
        learning_curve=lambda: network.learning_curve(test_df, "species"),
        weights=lambda: network.parameters(spark),
        confusion_matrix=lambda: _held_out_confusion(scored_df, "species"),
    )
    return scored_df


def digit_dense_networks(
    spark: SparkSession,
    data_dir: str,
    *,
    epochs: int = 5,
    output_dir: str | None = None,
) -> DataFrame:
    """Train networks with and without a hidden layer on the digits and score the test set."""
    images_df = read_digits(spark, data_dir)
    train_df, test_df = (
        images_df.filter(F.col("image_set") == name) for name in ("train", "test")
    )
    configs = [Recipe(architecture) for architecture in DIGIT_NETWORKS.values()]
    models = Training("label", "image_id", epochs).fit(configs, train_df)
    probabilities, _ = class_outputs(DIGITS)
    outputs_df = score_with_models(
        models, test_df, probabilities, ["image_id", "label"]
    )
    scored_df = explode_by_candidate(outputs_df, "probabilities").select(
        lookup_by_candidate(DIGIT_NETWORKS, "string").alias("network"),
        "image_id",
        "label",
        "probabilities",
        arg_max("probabilities").alias("predicted"),
    )
    counts_df = confusion_counts(scored_df, "label", groups=["network"])
    Workspace.open(spark, output_dir).write_all(
        summary=lambda: _loss_and_accuracy(scored_df, "label", "network"),
        confusion_matrix=lambda: confusion_matrix(counts_df, ["network"]),
    )
    return scored_df


def shape_conv_network(
    spark: SparkSession,
    data_dir: str,
    *,
    folder: str = "shapes",
    side: int = 128,
    epochs: int = 5,
    output_dir: str | None = None,
) -> DataFrame:
    """Train a convolutional network on ``side`` x ``side`` images at FOLDER/CLASS/NAME.png.

    Classifies all of the images with the saved ``network``. Writes the ``learning_curve``, the
    test set ``confusion_matrix`` and a ``model`` for ``new_image_classification``.
    """
    workspace = Workspace.open(spark, output_dir)
    with cached(
        square_images(_read_keyed_images(spark, data_dir, folder), side)
    ) as images_df:
        classes = vocabulary(images_df, "class_name")
        labelled_df = images_df.withColumn(
            "class_id", category_code("class_name", classes)
        )
        split_df = exact_holdout(labelled_df, "image")
        config = Recipe(Convolutional(side, len(classes)), batch_size=50)
        trainer = Training(
            "class_id", "image", epochs, breadth=2.25, max_share_rows=1000
        )
        model = workspace.save_and_reload(
            Network(config, trainer).fit(get_training_split(split_df)), "network"
        )
        workspace.save_model(ImageClassifier.of_network(model, classes))
        output_cols = class_outputs(len(classes))
        scored_df = model.transform(split_df).select(
            "path", "class_id", "is_test", *output_cols
        )
        scored_df = workspace.write("predictions", scored_df)
        workspace.write_all(
            learning_curve=lambda: model.learning_curve(
                get_test_split(split_df), "class_id"
            ),
            confusion_matrix=lambda: _held_out_confusion(scored_df, "class_id"),
        )
    return scored_df


def shape_transfer_learning(
    spark: SparkSession,
    data_dir: str,
    *,
    folder: str = "shapes",
    network: str | bytes = "edge_net",
    epochs: int = 30,
    learning_rate: float = 0.01,
    output_dir: str | None = None,
) -> DataFrame:
    """Embed each image once with a frozen ``network`` and train a linear head on a 70% split.

    ``network`` is a name in ``image_networks``, an ONNX file path, or serialised ONNX bytes.
    Writes the ``learning_curve``, a ``summary``, the test set ``confusion_matrix`` and a
    ``model`` for ``new_image_classification``.
    """
    workspace = Workspace.open(spark, output_dir)
    backbone = _load_frozen_network(spark, data_dir, network)
    images_df = _read_keyed_images(spark, data_dir, folder)
    split_df = exact_holdout(
        checkpoint_frame(embed_images(images_df, load_onnx_network(backbone))), "image"
    )
    classes = vocabulary(get_training_split(split_df), "class_name")
    encoded_cols = {
        "embedding": feature_vector(split_df),
        "class_id": category_code("class_name", classes),
    }
    split_df = split_df.withColumns(encoded_cols).drop("features")
    scaler = StandardScaler(withMean=True, inputCol="embedding", outputCol="features")
    scaler_model = scaler.fit(get_training_split(split_df))
    split_df = scaler_model.transform(split_df)

    config = Recipe(Dense((len(scaler_model.mean), len(classes))), 30, learning_rate)
    trainer = Training("class_id", "image", epochs, epochs_per_merge=10)
    (head,) = trainer.fit([config], get_training_split(split_df))
    weights = head.weights_by_epoch[-1].reshape(len(classes), -1)
    coefficients = weights[:, 1:] / np.where(
        scaler_model.std.toArray() > 0, scaler_model.std.toArray(), np.inf
    )
    unscaled_weights = np.column_stack(
        [weights[:, 0] - coefficients @ scaler_model.mean.toArray(), coefficients]
    )
    workspace.save_model(ImageClassifier.of_head(backbone, unscaled_weights, classes))
    workspace.write(
        "learning_curve",
        head.learning_curve(get_test_split(split_df).fillna(-1), "class_id"),
    )
    return _evaluate_head(head, split_df, "path", "class_name", classes, workspace)


def embedding_linear_head(
    spark: SparkSession,
    data_dir: str,
    *,
    width: int = 64,
    output_dir: str | None = None,
) -> DataFrame:
    """Train a linear head on a 70% split of embeddings precomputed by a frozen network."""
    is_valid = (F.array_size("embedding") == width) & all_finite("embedding")
    valid_df = read_table(spark, data_dir, "embeddings").filter(
        is_valid & F.col("label").isNotNull()
    )
    features_df = valid_df.withColumnRenamed("embedding", "features")
    split_df = exact_holdout(features_df, "vec_id")
    classes = vocabulary(get_training_split(split_df), "label")
    class_id = category_code("label", classes)
    split_df = split_df.withColumns(
        {"features": feature_vector(split_df), "class_id": class_id}
    )
    head = Logistic("class_id", multinomial=True, tolerance=1e-5).fit(
        get_training_split(split_df)
    )
    return _evaluate_head(
        head, split_df, "vec_id", "label", classes, Workspace.open(spark, output_dir)
    )


def _read_keyed_images(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    """Read images keyed by CLASS/NAME so results do not depend on the folder's location."""
    files_df = read_labelled_images(spark, data_dir, folder)
    return files_df.withColumn("image", F.substring_index("path", "/", -2))


def _load_frozen_network(
    spark: SparkSession, data_dir: str, network: str | bytes
) -> bytes:
    if isinstance(network, bytes):
        return network
    if is_real_path(network):
        return bytes(spark.read.format("binaryFile").load(network).first().content)
    return bytes(
        get_latest_network(
            read_table(spark, data_dir, "image_networks"), network
        ).content
    )


def _evaluate_head(
    head: Transformer,
    df: DataFrame,
    key_col: str,
    label_col: str,
    classes: list,
    workspace: Workspace,
) -> DataFrame:
    """Score all rows with ``head``; write its loss, accuracy and test set confusion matrix."""
    output_cols = class_outputs(len(classes))
    encoded_df = checkpoint_frame(
        head.transform(df).select(
            key_col, label_col, "class_id", "is_test", *output_cols
        )
    )
    scored_df = encoded_df.withColumn(
        "predicted", F.get(F.lit(classes), "predicted")
    ).drop("class_id")
    workspace.write_all(
        summary=lambda: _loss_and_accuracy(encoded_df, "class_id", "is_test"),
        confusion_matrix=lambda: _held_out_confusion(scored_df, label_col),
    )
    return scored_df


def _loss_and_accuracy(
    scored_df: DataFrame, label_col: str, group_col: str
) -> DataFrame:
    loss = F.avg(cross_entropy(label_col, "probabilities"))
    return scored_df.groupBy(group_col).agg(
        loss.alias("loss"), accuracy(label_col).alias("accuracy")
    )


def _held_out_confusion(scored_df: DataFrame, label_col: str) -> DataFrame:
    return confusion_matrix(confusion_counts(get_test_split(scored_df), label_col))
