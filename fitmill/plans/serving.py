"""Jobs that score requests and files with registered models of any type and version."""

from __future__ import annotations

from functools import partial

from pyspark.ml import Pipeline, Transformer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitmill.functions.paths import join_pattern
from fitmill.functions.text import decode_utf8
from fitmill.functions.vectors import class_name
from fitmill.models.base import binary_outputs
from fitmill.models.linear import Logistic
from fitmill.models.preparation import assembler
from fitmill.models.trees import Tree
from fitmill.models.validation import (
    explode_by_candidate,
    lookup_by_candidate,
    score_with_models,
)
from fitmill.operators.cleaning import expand_array
from fitmill.operators.registry import Registry
from fitmill.operators.requests import explode_feature_rows, parse_requests
from fitmill.operators.serving import Signature, predict, load_registered_model
from fitmill.plans.diabetes import build_screening_preprocessor
from fitmill.session import run_concurrently
from fitmill.sources import tables
from fitmill.sources.files import find_files
from fitmill.sources.scoring_files import parse_feature_line
from fitmill.sources.tables import DIABETES_FEATURES, DIAGNOSES, read_table
from fitmill.sources.workspace import Workspace
from fitmill.training_sets import DIABETES_MODEL, filter_complete_screenings

SIGNATURES = {
    DIABETES_MODEL: Signature(DIABETES_FEATURES, DIAGNOSES),
    "penguin_model": Signature(tables.PENGUIN_MEASURES, tables.PENGUIN_SPECIES),
    "real_estate_model": Signature(tables.HOME_FEATURES),
}


def registered_model_serving(
    spark: SparkSession,
    data_dir: str,
    *,
    max_depth: int = 10,
    output_dir: str | None = None,
) -> DataFrame:
    """Register a logistic model and then a tree, reload both and score all requests with each.

    This shadow-tests a new version alongside the pinned one before it is promoted.
    """
    workspace = Workspace.open(spark, output_dir)
    registry = Registry(workspace, read_table(spark, data_dir, "registrations"))
    screenings = filter_complete_screenings(read_table(spark, data_dir, "patients"))
    pinned, latest = register_logistic_and_tree(
        screenings, registry, workspace, max_depth
    )

    records = registry.records()
    signature = SIGNATURES[DIABETES_MODEL]
    models = [
        load_registered_model(records, DIABETES_MODEL, signature, version)
        for version in (pinned, None)
    ]
    features_df, (probability, _) = (
        _read_request_rows(spark, data_dir, signature),
        binary_outputs(),
    )
    outputs = score_with_models(
        models, features_df, probability, ["request_id", "row_index"]
    )
    return explode_by_candidate(outputs, "probability").select(
        lookup_by_candidate(["pinned", "latest"], "string").alias("selector"),
        lookup_by_candidate([pinned, latest], "bigint").alias("version"),
        "request_id",
        "row_index",
        "probability",
        class_name((F.col("probability") > 0.5).cast("int"), DIAGNOSES).alias(
            "class_name"
        ),
    )


def register_logistic_and_tree(
    screenings: DataFrame, registry: Registry, workspace: Workspace, max_depth: int = 10
) -> list[int]:
    """Fit, save and register both models with their preprocessing; return their versions."""
    families = {
        "logistic": [
            build_screening_preprocessor(),
            Logistic("diabetic", 0.01, tolerance=1e-4),
        ],
        "tree": [
            assembler(DIABETES_FEATURES),
            Tree("diabetic", "row_id", max_depth=max_depth),
        ],
    }

    def fit_and_save(family: str) -> str:
        return workspace.save_model(
            Pipeline(stages=families[family]).fit(screenings), f"{family}_model"
        )

    paths = run_concurrently(
        workspace.spark, (partial(fit_and_save, family) for family in families)
    )
    return [
        registry.register("model", DIABETES_MODEL, path, tags={"family": family})
        for family, path in zip(families, paths)
    ]


def serve_requests(
    spark: SparkSession,
    data_dir: str,
    *,
    model: str = DIABETES_MODEL,
    version: int | None = None,
    registry_dir: str | None = None,
    signature: tuple | None = None,
) -> DataFrame:
    """Score each row of all valid requests with a model's latest version, or a pinned one.

    Uses the registry that training jobs wrote to ``registry_dir`` if given, otherwise the input
    table. For a custom model, ``signature`` specifies its feature names and class names.
    """
    signature = _resolve_signature(model, signature)
    loaded_model = _load_model(spark, data_dir, registry_dir, model, signature, version)
    return predict(
        loaded_model, _read_request_rows(spark, data_dir, signature), signature
    )


def serve_folder(
    spark: SparkSession,
    data_dir: str,
    *,
    folder: str = "batch-data",
    model: str = DIABETES_MODEL,
    version: int | None = None,
    registry_dir: str | None = None,
    signature: tuple | None = None,
) -> DataFrame:
    """Score each line of the feature files under ``folder``; malformed lines produce nulls.

    The model is resolved in the same way as in ``serve_requests``.
    """
    signature = _resolve_signature(model, signature)
    loaded_model = _load_model(spark, data_dir, registry_dir, model, signature, version)
    text = F.btrim(decode_utf8(F.col("content")), F.lit("\r\n"))
    lines = find_files(spark, data_dir, [join_pattern(folder, "**")]).select(
        "path", F.posexplode(F.split(text, "\n")).alias("line_index", "line")
    )
    parsed = lines.withColumn(
        "line", parse_feature_line(F.col("line"), len(signature.features))
    )
    return predict(
        loaded_model, expand_array(parsed, "line", signature.features), signature
    )


def _resolve_signature(model: str, override: tuple | None) -> Signature:
    if not override and model not in SIGNATURES:
        raise LookupError(
            f"the features of model {model!r} are unknown; give its signature"
        )
    return Signature(*override) if override else SIGNATURES[model]


def _load_model(
    spark: SparkSession,
    data_dir: str,
    registry_dir: str | None,
    model: str,
    signature: Signature,
    version: int | None,
) -> Transformer:
    if registry_dir:
        records = Workspace.open(spark, registry_dir).read("registrations")
    else:
        records = read_table(spark, data_dir, "registrations")
    return load_registered_model(records, model, signature, version)


def _read_request_rows(
    spark: SparkSession, data_dir: str, signature: Signature
) -> DataFrame:
    parsed = parse_requests(
        read_table(spark, data_dir, "score_requests"), len(signature.features)
    )
    return explode_feature_rows(parsed, signature.features).filter(
        F.col("row_index").isNotNull()
    )
