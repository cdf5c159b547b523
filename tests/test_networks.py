from __future__ import annotations

import tracemalloc
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from numpy.lib.stride_tricks import sliding_window_view
from pytest import approx

from fitmill.models import layers, shares
from fitmill.models.layers import Convolutional, Dense
from fitmill.models.networks import Recipe, Training
from fitmill.plans import networks
from fitmill.plans.images import new_image_classification
from tests.brute_force import add_intercept
from tests.pictures import encode_png
from tests.support import (
    add_rows,
    assert_same_rows,
    get_validated_probabilities,
    get_sample_data_dir,
    join_input_columns,
)

XOR_SCHEMA = "id long, features array<double>, label int"


def make_xor_rows(count: int) -> list[tuple]:
    points = np.random.default_rng(0).uniform(-1, 1, (count, 2))
    return [
        (i, point.tolist(), int(point.prod() > 0)) for i, point in enumerate(points)
    ]


def rescore_with_saved_model(spark, data_dir: str, out, predictions):
    """Check that the saved model reproduces the training job's scores; return both, joined."""
    rescored = new_image_classification(
        spark, data_dir, model_path=out.latest("model")
    ).toPandas()
    joined = predictions.merge(rescored, on="path", suffixes=("", "_again"))
    assert len(joined) == len(predictions) and not rescored.is_decoded.all()
    assert np.stack(joined.probabilities_again) == approx(
        np.stack(joined.probabilities), abs=1e-4
    )
    return joined


@pytest.mark.parametrize(
    "architecture",
    [Dense((192, 3)), Dense((192, 5, 4, 3)), Convolutional(8, 3, (2, 3, 4))],
)
def test_gradients_match_finite_differences(architecture):
    rng = np.random.default_rng(0)
    inputs, targets = rng.integers(0, 256, (4, 192), np.uint8), np.eye(3)[[0, 1, 2, 1]]
    if isinstance(architecture, Convolutional):
        inputs = np.array([[zlib.compress(row)] for row in inputs], object)
    weights = layers.initial_weights(architecture, inputs, seed=0).astype(float)
    weights += rng.normal(size=weights.size) / 300

    def evaluate(params: np.ndarray) -> tuple[float, np.ndarray]:
        matrices = layers.split_layers(architecture, params)
        dropout_rng = np.random.default_rng(1)
        return layers.loss_and_gradient(
            architecture, matrices, inputs, targets, dropout_rng
        )

    steps = 1e-7 * np.eye(weights.size)
    numerical_grad = [
        (evaluate(weights + h)[0] - evaluate(weights - h)[0]) / 2e-7 for h in steps
    ]
    assert evaluate(weights)[1] == approx(numerical_grad, rel=1e-4, abs=1e-7)


def make_random_images(side: int, count: int = 3) -> tuple[np.ndarray, np.ndarray]:
    """Return random images, both as pixel arrays and as compressed CNN input rows."""
    images = np.random.default_rng(0).integers(0, 256, (count, side, side, 3), np.uint8)
    return images, np.array([[zlib.compress(image)] for image in images], object)


@pytest.mark.parametrize("side", [4, 20, 100, 128])
def test_tiled_convolution_matches_reference_output_and_numerical_gradient(side):
    architecture = Convolutional(side, 3)
    rng = np.random.default_rng(1)
    images, inputs = make_random_images(side)
    shapes = architecture.shapes()
    *kernels, head = [rng.normal(size=shape) / shape[1] ** 0.5 for shape in shapes]
    weights = np.concatenate([*kernels, head], axis=None)

    def reference_forward(image: np.ndarray) -> np.ndarray:
        x = image / 127.5 - 1
        for kernel, pool in zip(kernels, (2, 2, 1)):
            patches = sliding_window_view(
                np.pad(x, [(1, 1), (1, 1), (0, 0)]), (3, 3), (0, 1)
            )
            filters = kernel[:, 1:].reshape(len(kernel), 3, 3, -1)
            out_size = len(x) // pool
            convolved = np.einsum("yxcij,kijc->yxk", patches, filters) + kernel[:, 0]
            x = (
                convolved.clip(0)
                .reshape(out_size, pool, out_size, pool, -1)
                .max(axis=(1, 3))
            )
        exp_logits = np.exp(head @ np.append(1, x.transpose(2, 0, 1)))
        return exp_logits / exp_logits.sum()

    def loss(params: np.ndarray) -> float:
        return -np.log(
            layers.probabilities(architecture, params, inputs).diagonal()
        ).sum()

    expected = np.array([reference_forward(image) for image in images])
    assert layers.probabilities(architecture, weights, inputs) == approx(
        expected, rel=1e-9
    )
    _, gradient = layers.loss_and_gradient(
        architecture, [*kernels, head], inputs, np.eye(3)
    )
    for direction in rng.normal(size=(4, weights.size)):
        slope = (
            loss(weights + 1e-10 * direction) - loss(weights - 1e-10 * direction)
        ) / 2e-10
        assert gradient @ direction == approx(slope, abs=1e-3)


def test_cnn_peak_memory_is_bounded():
    architecture, (_, inputs) = Convolutional(128, 3), make_random_images(128)
    weights = layers.initial_weights(architecture, inputs, 0)
    targets = np.eye(3, dtype=np.float32)

    def measure_peak_bytes(func, *args) -> int:
        tracemalloc.start()
        try:
            func(architecture, *args)
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    assert measure_peak_bytes(layers.probabilities, weights, inputs) < 5 << 20
    matrices = layers.split_layers(architecture, weights)
    assert (
        measure_peak_bytes(layers.loss_and_gradient, matrices, inputs, targets)
        < 8 << 20
    )


def test_parameter_averaging_learns_xor_regardless_of_partitioning(frame):
    df = frame(XOR_SCHEMA, make_xor_rows(2000))
    trainer = Training("label", "id", epochs=30, epochs_per_merge=10)
    configs = [Recipe(Dense((2, 16, 2)), 16, 0.01), Recipe(Dense((2, 2)), 16, 0.01)]
    mlp, linear = trainer.fit(configs, df)
    assert mlp.transform(df).where("prediction = label").count() > 1900
    assert linear.transform(df).where("prediction = label").count() < 1400
    (retrained,) = trainer.fit(configs[:1], df.repartition(3))
    assert np.array_equal(retrained.weights_by_epoch, mlp.weights_by_epoch)


def test_training_on_many_shards_learns_xor_reproducibly_across_clusters(
    frame, other_cluster
):
    df = frame(XOR_SCHEMA, make_xor_rows(30_000))
    trainer = Training(
        "label", "id", epochs=24, epochs_per_merge=12, max_share_rows=900
    )
    assert trainer.share_count(30_000, 16) > shares.MERGE_FAN_IN
    configs = [Recipe(Dense((2, 16, 2)), 16, 0.01)]
    (model,) = trainer.fit(configs, df)
    assert model.transform(df).where("prediction = label").count() > 29_000
    with other_cluster():
        (retrained,) = trainer.fit(configs, df.repartition(40))
    assert np.array_equal(retrained.weights_by_epoch, model.weights_by_epoch)


def test_full_batch_epoch_matches_one_gradient_descent_step(frame):
    data = make_xor_rows(50)
    config = Recipe(Dense((2, 2)), batch_size=50, learning_rate=0.5, optimizer="sgd")
    (model,) = Training("label", "id", epochs=1).fit([config], frame(XOR_SCHEMA, data))
    _, points, labels = zip(*data)
    gradient = (0.5 - np.eye(2)[list(labels)]).T @ add_intercept(points) / 50
    assert model.weights_by_epoch[0] == approx(-0.5 * gradient.ravel())
    assert model.training_losses == approx([np.log(2)])


def test_penguin_network(spark, tables, out):
    pdf = networks.penguin_dense_network(spark, tables, output_dir=out.root).toPandas()
    test_pdf = pdf[pdf.is_test]
    curve = out.read("learning_curve").orderBy("epoch").collect()
    assert len(curve) == 50 and curve[-1].training_loss < curve[0].training_loss
    assert curve[-1].held_out_accuracy == approx(
        (test_pdf.predicted == test_pdf.species).mean()
    )
    label_probs = get_validated_probabilities(test_pdf)[
        np.arange(len(test_pdf)), test_pdf.species
    ]
    assert curve[-1].held_out_loss == approx(-np.log(label_probs).mean())
    assert curve[-1].held_out_accuracy >= 0.93
    assert out.read("weights").count() == 5 * 10 + 11 * 10 + 11 * 3


def test_digit_networks(spark, tables, out):
    result = networks.digit_dense_networks(spark, tables, output_dir=out.root)
    pdf = join_input_columns(result, tables, "digit_images", ["image_set"])
    assert (
        set(pdf.image_set) == {"test"}
        and get_validated_probabilities(pdf).shape[1] == 10
    )
    accuracy = (pdf.label == pdf.predicted).groupby(pdf.network).mean().to_dict()
    assert {
        row.network: row.accuracy for row in out.read("summary").collect()
    } == approx(accuracy)
    assert set(accuracy) == {"plain", "hidden"} and min(accuracy.values()) >= 0.75


def test_digit_networks_are_independent_of_input_file_count(
    spark, tmp_path, other_cluster
):
    table = pq.read_table(f"{get_sample_data_dir('sf0.1')}/digit_images.parquet")
    (tmp_path / "digit_images.parquet").mkdir()
    for part, idx in enumerate(np.array_split(np.arange(len(table)), 1500)):
        pq.write_table(
            table[idx[0] : idx[-1] + 1], tmp_path / f"digit_images.parquet/{part}"
        )
    single_file_df = networks.digit_dense_networks(spark, get_sample_data_dir("sf0.1"))
    with other_cluster():
        assert_same_rows(
            networks.digit_dense_networks(spark, str(tmp_path)), single_file_df
        )
    pdf = single_file_df.toPandas()
    assert (pdf.label == pdf.predicted).groupby(pdf.network).mean().min() >= 0.87


def test_cnn_classifies_shapes_with_default_settings(spark):
    pdf = networks.shape_conv_network(spark, get_sample_data_dir("sf0.1")).toPandas()
    assert (pdf.predicted == pdf.class_id)[pdf.is_test].mean() >= 0.65


def test_cnn_classifies_bar_orientation_regardless_of_position(spark, tmp_path, out):
    rng, files = np.random.default_rng(0), []
    for i in range(401):
        image, (top, left) = np.full((16, 16, 3), 255), rng.integers(0, 8, 2)
        image[top : top + 2, left : left + 8] = rng.integers(0, 128, 3)
        name, image = (
            ("flat", image) if i % 2 else ("upright", image.transpose(1, 0, 2))
        )
        files.append({"path": f"shapes/{name}/{i}.png", "content": encode_png(image)})
    files.append(
        {"path": "shapes/another size/1.png", "content": encode_png(image[:9])}
    )
    files.append({"path": "shapes/broken/1.png", "content": b"made up"})
    data_dir = add_rows(tmp_path, "stored_files", files)

    options = {"side": 16, "epochs": 12, "output_dir": out.root}
    pdf = networks.shape_conv_network(spark, data_dir, **options).toPandas()
    assert (
        len(pdf),
        (~pdf.is_test).sum(),
        get_validated_probabilities(pdf).shape[1],
    ) == (401, 280, 2)
    assert (pdf.class_id == pdf.path.str.contains("upright")).all()
    assert (pdf.predicted == pdf.class_id)[pdf.is_test].mean() >= 0.9
    assert out.read("learning_curve").count() == 12
    joined = rescore_with_saved_model(spark, data_dir, out, pdf)
    assert list(joined.class_name) == [
        ("flat", "upright")[label] for label in joined.predicted
    ]


def test_transfer_learning_classifies_shapes_and_saves_model(spark, tables, out):
    pdf = networks.shape_transfer_learning(
        spark, tables, output_dir=out.root
    ).toPandas()
    curve = out.read("learning_curve").orderBy("epoch").collect()
    assert len(curve) == 30 and curve[-1].training_loss < curve[0].training_loss
    accuracy = (pdf.predicted == pdf.class_name)[pdf.is_test].mean()
    assert curve[-1].held_out_accuracy == approx(accuracy) and accuracy >= 0.9
    joined = rescore_with_saved_model(spark, tables, out, pdf)
    assert (joined.class_name_again == joined.predicted).all()


def test_transfer_learning_with_onnx_backbone(spark, tmp_path):
    pytest.importorskip("onnxruntime")

    def field(number: int, payload: bytes) -> bytes:
        return bytes([number << 3 | 2, len(payload)]) + payload

    # Hand-encoded ONNX protobuf with a single layer that averages each colour channel.
    float_type = field(2, field(1, b"\x08\x01"))
    node = field(1, b"x") + field(2, b"y") + field(4, b"GlobalAveragePool")
    io = field(11, field(1, b"x") + float_type) + field(12, field(1, b"y") + float_type)
    model = (
        b"\x08\x07"
        + field(7, field(1, node) + field(2, b"g") + io)
        + field(8, b"\x10\x0d")
    )

    files = [
        {
            "path": f"shapes/{name}/{i}.png",
            "content": encode_png(np.full((4, 5, 3), colour) + i),
        }
        for name, colour in {"red": (200, 0, 0), "blue": (0, 0, 200)}.items()
        for i in range(10)
    ]
    data_dir = add_rows(tmp_path, "stored_files", files)
    (tmp_path / "means.onnx").write_bytes(model)
    result = networks.shape_transfer_learning(
        spark, data_dir, network=f"{tmp_path}/means.onnx"
    )
    pdf = result.toPandas()
    assert len(pdf) == 20 and (pdf.predicted == pdf.class_name).all()


def test_linear_head_with_a_single_class(spark, tmp_path):
    rows = [{"vec_id": i, "embedding": [i / 9] * 64, "label": 5} for i in range(10)]
    result = networks.embedding_linear_head(
        spark, add_rows(tmp_path, "embeddings", rows)
    )
    assert [(row.probabilities, row.predicted) for row in result.collect()] == [
        ([1.0], 5)
    ] * 10


def test_linear_head_uses_sorted_training_labels(spark, tmp_path, out):
    rng = np.random.default_rng(0)
    labels = rng.choice([40, -3, 7], 95)
    vectors = rng.normal(size=(95, 64)) + 4 * (labels[:, None] % 64 == np.arange(64))
    valid = [
        {"embedding": list(v), "label": label} for v, label in zip(vectors, labels)
    ]
    invalid = [
        {"label": 7},
        {"embedding": [1.0] * 64},
        {"embedding": [np.nan] * 64, "label": 7},
    ]
    rows = ({"vec_id": i, **row} for i, row in enumerate(valid + invalid))
    data_dir = add_rows(tmp_path, "embeddings", rows)

    result = networks.embedding_linear_head(spark, data_dir, output_dir=out.root)
    rows = result.orderBy("vec_id").toPandas()
    assert (len(rows), (~rows.is_test).sum()) == (95, 66)
    probs = np.stack(rows.probabilities)
    assert list(rows.predicted) == list(np.array([-3, 7, 40])[probs.argmax(axis=1)])
    assert (rows.predicted == rows.label).mean() > 0.9
    residuals = np.linalg.lstsq(
        add_intercept(vectors), np.log(probs[:, 0] / probs[:, 2])
    )[1]
    assert residuals == approx(0, abs=1e-8)
    assert out.read("summary").count() == 2
