"""Parse and score JSON requests of the form ``{"data": [[feature, ...], ...]}``."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.ml import Transformer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitmill.functions.json_text import class_names_to_json, parse_json_object
from fitmill.functions.vectors import is_matrix
from fitmill.operators.cleaning import expand_array

REQUEST_SCHEMA = "data array<array<double>>"


def parse_requests(requests: DataFrame, num_features: int) -> DataFrame:
    """Deduplicate batch or streaming requests by ``request_id`` and parse each body into ``rows``.

    A valid request has at least one row, each with ``num_features`` finite numbers; otherwise
    ``rows`` is null. Streaming deduplication keeps every id in state without a watermark, since
    a duplicate may arrive at any time.
    """
    data = parse_json_object(F.col("body"), REQUEST_SCHEMA)["data"]
    # Filtering a one-element array validates the parsed value without parsing it again.
    rows = F.get(
        F.filter(F.array(data), lambda matrix: is_matrix(matrix, None, num_features)), 0
    )
    deduplicated_df = requests.select("request_id", "body").dropDuplicates(
        ["request_id"]
    )
    return deduplicated_df.select("request_id", rows.alias("rows"))


def explode_feature_rows(
    parsed_df: DataFrame, feature_cols: Sequence[str]
) -> DataFrame:
    """Explode ``rows`` into named feature columns. Invalid requests get a null ``row_index``."""
    exploded_df = parsed_df.select(
        "request_id", F.posexplode_outer("rows").alias("row_index", "row")
    )
    return expand_array(exploded_df, "row", feature_cols)


def score_requests_with_expression(
    parsed_df: DataFrame,
    classify: Callable[[Column], Column],
    class_names: Sequence[str],
) -> DataFrame:
    """Score requests by applying a column expression to each feature array, without exploding."""
    return _build_responses(
        parsed_df, F.transform("rows", lambda row: classify(row)), class_names
    )


def score_requests_with_model(
    parsed_df: DataFrame,
    model: Transformer,
    feature_cols: Sequence[str],
    class_names: Sequence[str],
) -> DataFrame:
    """Score requests with any fitted pipeline that reads ``feature_cols``.

    The exploded rows stay partitioned by request, so regrouping them needs no second shuffle.
    """
    scored_df = model.transform(
        explode_feature_rows(parsed_df, feature_cols).fillna(0.0, list(feature_cols))
    )
    prediction = F.struct(
        "row_index", F.col("prediction").cast("int").alias("class_id")
    )
    predictions = F.collect_list(F.when(F.col("row_index").isNotNull(), prediction))
    grouped_df = scored_df.groupBy("request_id").agg(
        F.sort_array(predictions)["class_id"].alias("classes")
    )
    return _build_responses(
        grouped_df, F.when(F.array_size("classes") > 0, F.col("classes")), class_names
    )


def _build_responses(
    requests: DataFrame, class_ids: Column, class_names: Sequence[str]
) -> DataFrame:
    responses = requests.select(
        "request_id", class_names_to_json(class_ids, class_names).alias("reply")
    )
    return responses.select(
        "request_id", F.col("reply").isNotNull().alias("is_valid"), "reply"
    )
