"""Draft replies to parcel inquiry emails from a table of carrier tracking responses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitmill.functions.json_text import parse_json_object
from fitmill.functions.text import escape_html, parse_compact_date, parse_compact_time
from fitmill.operators.joins import lookup_join, semi_join
from fitmill.sources.workspace import checkpoint_frame

# A tracking number is 92 followed by 24 digits.
TRACKING_NUMBER_PATTERN = "92[0-9]{24}"

# Schema of the carrier's tracking response. Activities are listed newest first.
TRACKING_RESPONSE_SCHEMA = """
    trackResponse struct<shipment: array<struct<package: array<struct<activity: array<struct<
        date: string,
        time: string,
        status: struct<description: string>,
        location: struct<address: struct<city: string, stateProvince: string, postalCode: string>>
    >>>>>>>"""

UNKNOWN_PARCEL_HTML = (
    "<p>This parcel is unknown to the carrier. Please check the tracking number.</p>"
)
KNOWN_PARCEL_HTML = (
    "<p>Here is the latest that the carrier reports about your parcel.</p>"
)
# Fields listed in a reply when non-null, mapped to their display labels.
REPLY_FIELD_LABELS = {
    "tracking_number": "Tracking number",
    "status": "Status",
    "place": "Last seen in",
    "status_time": "As of",
}


def extract_inquiries(emails_df: DataFrame) -> DataFrame:
    """Keep emails whose body has a tracking number, adding the first as ``tracking_number``."""
    tracking_number = F.regexp_extract("body", TRACKING_NUMBER_PATTERN, 0)
    extracted_df = emails_df.filter(F.col("item_type") == "mail").withColumn(
        "tracking_number", tracking_number
    )
    return extracted_df.filter(F.col("tracking_number") != "")


def get_latest_activity(
    responses_df: DataFrame, wanted: DataFrame | None = None
) -> DataFrame:
    """Return each parcel's latest activity as a flat row, optionally filtered to ``wanted``.

    Only the latest response for each parcel is parsed.
    """
    if wanted is not None:
        responses_df = semi_join(responses_df, wanted, ["tracking_number"])
    latest_df = responses_df.groupBy("tracking_number").agg(
        F.max(F.struct("fetched_at", "response"))["response"].alias("response")
    )
    activity = parse_json_object(F.col("response"), TRACKING_RESPONSE_SCHEMA)[
        "trackResponse"
    ]
    for field in ("shipment", "package", "activity"):
        activity = F.get(activity[field], 0)
    address = F.col("activity.location.address")
    return latest_df.withColumn("activity", activity).select(
        "tracking_number",
        F.col("activity").isNotNull().alias("is_found"),
        address["city"].alias("city"),
        address["stateProvince"].alias("state"),
        address["postalCode"].alias("zip"),
        F.col("activity.status.description").alias("status"),
        parse_compact_date(F.col("activity.date")).alias("status_date"),
        parse_compact_time(F.col("activity.time")).alias("status_time"),
    )


def with_parcel_status(inquiries_df: DataFrame, responses_df: DataFrame) -> DataFrame:
    """Join the latest parcel activity onto each inquiry, handling skewed tracking numbers."""
    activities_df = checkpoint_frame(
        get_latest_activity(responses_df, wanted=inquiries_df)
    )
    return lookup_join(
        inquiries_df, activities_df, "tracking_number", "message_id"
    ).fillna({"is_found": False})


def draft_replies(emails_df: DataFrame, responses_df: DataFrame) -> DataFrame:
    """Build one HTML reply per inquiry, prepended to the original message. Nothing is sent."""
    inquiries_df = extract_inquiries(emails_df).select(
        "message_id", "tracking_number", "html_body"
    )
    has_city = F.col("city").isNotNull()
    template = F.when(has_city, "with_city").when(F.col("is_found"), "without_city")
    location = F.format_string(
        "%s, %s %s", "city", _null_to_empty("state"), _null_to_empty("zip")
    )
    status_timestamp = F.concat(
        F.col("status_date").cast("string"), F.lit(" "), "status_time"
    )
    enriched_df = with_parcel_status(inquiries_df, responses_df).withColumns(
        {
            "template": template.otherwise("not_found"),
            "place": F.when(has_city, location),
            "status_time": F.when(has_city, status_timestamp),
        }
    )
    list_items = (
        F.concat(F.lit(f"<li>{label}: "), escape_html(F.col(field)), F.lit("</li>"))
        for field, label in REPLY_FIELD_LABELS.items()
    )
    status_html = F.concat_ws(
        "", F.lit(f"{KNOWN_PARCEL_HTML}<ul>"), *list_items, F.lit("</ul>")
    )
    body_html = F.when(F.col("is_found"), status_html).otherwise(UNKNOWN_PARCEL_HTML)
    reply = F.concat(
        F.lit("<div><p>Hello,</p>"),
        body_html,
        F.lit("</div>"),
        _null_to_empty("html_body"),
    )
    return enriched_df.withColumn("reply", reply).select(
        "message_id",
        "tracking_number",
        "template",
        "status",
        "place",
        "status_time",
        "reply",
    )


def _null_to_empty(column: str) -> Column:
    return F.coalesce(column, F.lit(""))
