from __future__ import annotations

import numpy as np
import pytest
from pytest import approx

from fitmill.models.backbones import load_onnx_network
from fitmill.operators.images import embed_images, resize_and_crop, to_tensor
from fitmill.plans import images
from fitmill.sources.png import decode_png
from tests.pictures import make_blank_png, encode_png
from tests.support import add_rows, assert_rows, read_table_rows

RNG = np.random.default_rng(0)
WIDE, TALL = (RNG.integers(0, 256, size, np.uint8) for size in [(6, 11, 3), (13, 8, 3)])
ALL_FILTER_TYPES = (4, 3, 2, 1, 0, 3, 4)


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    root = tmp_path_factory.mktemp("pictures") / "my shapes"
    # The truncated and empty files are intentionally corrupt.
    files = {
        "b/wide.png": encode_png(WIDE),
        "b/cut.png": encode_png(WIDE)[:-40],
        "a/tall.PNG": encode_png(TALL, filters=ALL_FILTER_TYPES),
        "a/notes.txt": b"not an image",
        "a/deeper/ignored.png": encode_png(WIDE),
        "C/empty.png": b"",
    }
    for name, content in files.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(content)
    return str(root)


def compute_channel_profiles(path: str, image: np.ndarray) -> list[tuple]:
    channels = enumerate(image.transpose(2, 0, 1).astype(float))
    return [
        (path, i, list(channel.mean(axis=1)), list(channel.mean(axis=0)))
        for i, channel in channels
    ]


@pytest.mark.parametrize("interlaced", [False, True])
def test_decodes_all_png_filter_and_colour_types(interlaced):
    def round_trip(samples, **options):
        content = encode_png(
            samples, filters=ALL_FILTER_TYPES, interlaced=interlaced, **options
        )
        return decode_png(content)

    grey = TALL[..., :1]
    palette = RNG.integers(0, 256, (16, 3), np.uint8)
    assert np.array_equal(round_trip(TALL), TALL)
    assert np.array_equal(round_trip(TALL[:1, :1]), TALL[:1, :1])
    assert np.array_equal(round_trip(TALL.astype(int) * 257, depth=16), TALL)
    assert np.array_equal(round_trip(np.dstack([TALL, grey]), colour=6), TALL)
    assert np.array_equal(round_trip(TALL[..., :2], colour=4), grey.repeat(3, axis=2))
    assert np.array_equal(
        round_trip(grey % 2, colour=0, depth=1), (grey % 2 * 255).repeat(3, axis=2)
    )
    indexed = round_trip(grey % 16, colour=3, depth=4, palette=palette.tobytes())
    assert np.array_equal(indexed, palette[grey[..., 0] % 16])


def test_truncated_or_corrupt_png_decodes_to_none():
    content = encode_png(WIDE)
    for i in range(len(content)):
        assert decode_png(content[:i]) is None
        assert (
            decode_png(content[:i] + bytes([content[i] ^ 1]) + content[i + 1 :]) is None
        )


def test_catalog_keeps_corrupt_images_and_sorts_classes_by_code_point(
    spark, folder, out
):
    assert_rows(
        images.image_folder_catalog(spark, "", folder=folder, output_dir=out.root),
        [
            (f"{folder}/C/empty.png", "C", 0, None, None, None),
            (f"{folder}/a/tall.PNG", "a", 1, 8, 13, list(TALL.mean(axis=(0, 1)))),
            (f"{folder}/b/cut.png", "b", 2, None, None, None),
            (f"{folder}/b/wide.png", "b", 2, 11, 6, list(WIDE.mean(axis=(0, 1)))),
        ],
    )
    assert out.read("images").where("class_id = 1").first().pixels == TALL.tobytes()


def test_decodes_very_large_image():
    assert decode_png(make_blank_png(11_600)).shape == (11_600, 11_600, 3)


def test_catalog_reads_hidden_pngs_and_rejects_hidden_jpegs(spark, tmp_path):
    names = ["a/1.png", "a/_DSC1.png", "a/.2.png", "_background/3.png"]
    grey_16bit_png = encode_png(np.full((2, 3, 1), 0x4005), colour=0, depth=16)
    for name in names:
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes(grey_16bit_png)
    catalog = images.image_folder_catalog(spark, "", folder=str(tmp_path))
    expected = [
        (f"{tmp_path}/{name}", int(name[0] == "a"), [64.0] * 3) for name in names
    ]
    assert_rows(catalog.select("path", "class_id", "channel_means"), expected)

    (tmp_path / "a/_DSC2.jpg").write_bytes(b"\xff\xd8\xff made up")
    with pytest.raises(Exception, match="_DSC2.jpg; rename it"):
        images.image_folder_catalog(spark, "", folder=str(tmp_path))


def test_embed_images_runs_inference_in_batches(frame):
    files_df = frame("content binary", [(encode_png(WIDE),)] * 400 + [(b"made up",)])
    embeddings_df = embed_images(
        files_df, lambda tensors: [[len(tensors)]] * len(tensors), 4, 4
    )
    batch_sizes = [row.features[0] for row in embeddings_df.collect()]
    assert len(batch_sizes) == 400 and max(batch_sizes) > 1


def test_classification_uses_latest_network_with_classifier_head(
    spark, small_tables, tmp_path
):
    networks = read_table_rows(small_tables, "image_networks")
    network = next(row for row in networks if row["name"] == "edge_net" and row["head"])
    overrides = [
        {"network_id": 2},
        {"network_id": 3, "head": []},
        {"network_id": 4, "name": "trial"},
    ]
    add_rows(
        tmp_path,
        "image_networks",
        [network | override for override in [{"network_id": 1}, *overrides]],
    )
    files = {
        "x.PNG": encode_png(WIDE),
        "a/b/c/cut.png": b"made up",
        "a/x.txt": encode_png(WIDE),
    }
    file_rows = [{"path": path, "content": content} for path, content in files.items()]
    data_dir = add_rows(tmp_path, "stored_files", file_rows)

    features = load_onnx_network(network["content"])(
        to_tensor(resize_and_crop(WIDE, 256, 224))[None]
    )
    exp_logits = np.exp(np.array(network["head"]) @ [1, *features[0]])
    valid_row = (
        "x.PNG",
        2,
        True,
        list(exp_logits / exp_logits.sum()),
        network["class_names"][exp_logits.argmax()],
    )
    expected = [valid_row, ("a/b/c/cut.png", 2, False, None, None)]
    assert_rows(images.new_image_classification(spark, data_dir), expected)
    with pytest.raises(LookupError, match="no network 'other' with a head"):
        images.new_image_classification(spark, data_dir, network="other")


def test_jpeg_files_are_read_as_rgb(spark, tmp_path):
    jpeg_path = tmp_path / "a b+c" / "orange" / "photo.jpg"
    jpeg_path.parent.mkdir(parents=True)
    jpeg_path.with_name("broken.JPG").write_bytes(b"made up")
    jvm = spark._jvm
    png_stream = jvm.java.io.ByteArrayInputStream(
        encode_png(np.full((8, 16, 3), (250, 120, 10)))
    )
    image_io = jvm.javax.imageio.ImageIO
    image_io.write(image_io.read(png_stream), "jpg", jvm.java.io.File(str(jpeg_path)))

    catalog = images.image_folder_catalog(spark, "", folder=f"{jpeg_path.parents[1]}/")
    corrupt_row, valid_row = catalog.orderBy("path").collect()
    assert (corrupt_row.class_name, corrupt_row.width) == ("orange", None)
    assert (valid_row.path, valid_row.width, valid_row.height) == (
        str(jpeg_path),
        16,
        8,
    )
    assert valid_row.channel_means == approx([250, 120, 10], abs=3)


def test_catalog_reads_from_file_store(spark, tables):
    catalog = images.image_folder_catalog(spark, tables).toPandas()
    classes = set(zip(catalog.class_id, catalog.class_name))
    assert classes == {(0, "circle"), (1, "square"), (2, "triangle")}
    assert catalog.width.notna().mean() > 0.95


def test_normalised_tensors_are_channel_first(spark, folder, out):
    wide, tall = (
        (image.astype(np.float32) / 255 - 0.5) / 0.5 for image in (WIDE, TALL)
    )
    assert_rows(
        images.image_normalization(spark, "", folder=folder, output_dir=out.root),
        compute_channel_profiles(f"{folder}/b/wide.png", wide)
        + compute_channel_profiles(f"{folder}/a/tall.PNG", tall),
    )
    row = out.read("tensors").where("class_name = 'b'").first()
    tensor = np.frombuffer(row.tensor, "<f4").reshape(3, row.height, row.width)
    assert np.array_equal(tensor, wide.transpose(2, 0, 1))


def test_crops_match_full_resize_then_centre_crop(spark, folder, out):
    def resize_and_crop_1d(pixels: np.ndarray, size: int) -> np.ndarray:
        centres = (np.arange(size) + 0.5) * len(pixels) / size - 0.5
        start = round((size - 224) / 2)
        return np.interp(centres, np.arange(len(pixels)), pixels)[start : start + 224]

    result = images.image_resize_crop(spark, "", folder=folder, output_dir=out.root)
    expected_profiles = []
    for row in out.read("crops").collect():
        image, sizes = {"a": (TALL, (416, 256)), "b": (WIDE, (256, 469))}[
            row.class_name
        ]
        for axis, size in enumerate(sizes):
            image = np.apply_along_axis(resize_and_crop_1d, axis, image, size)
        crop = np.frombuffer(row.pixels, np.uint8).reshape(224, 224, 3)
        assert np.abs(crop - image).max() == approx(0.5, abs=0.01)
        expected_profiles += compute_channel_profiles(row.path, crop)
    assert len(expected_profiles) == 6
    assert_rows(result, expected_profiles)
