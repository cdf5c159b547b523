"""Jobs that clean user-entered text, number and list fields, each in one scan with no shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitmill.functions import lists, text
from fitmill.functions.numbers import exact_sum, parse_integer
from fitmill.sources.tables import read_table

MEALS = ("breakfast", "lunch", "dinner", "snack")


def calorie_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total calories and the breakfast share for each food diary.

    Both are null if any meal value cannot be parsed.
    """
    diaries_df = read_table(spark, data_dir, "patients").filter(
        F.col("calories").isNotNull()
    )
    meals_df = diaries_df.withColumns(
        {meal: parse_integer(F.col("calories")[meal]) for meal in MEALS}
    )
    return meals_df.withColumn("total", exact_sum(map(F.col, MEALS))).select(
        "row_id", "total", F.try_divide("breakfast", "total").alias("breakfast_share")
    )


def fixed_width_fields(
    spark: SparkSession, data_dir: str, *, width: int = 25
) -> DataFrame:
    """Left-, right- and centre-align email subjects; join type, sender and subject with dashes."""
    subject = F.col("subject")
    return read_table(spark, data_dir, "mails").select(
        "message_id",
        text.pad(subject, width, "left").alias("left_aligned"),
        text.pad(subject, width, "right").alias("right_aligned"),
        text.pad(subject, width, "centre", fill="-").alias("centred"),
        F.concat_ws("-", "item_type", "sender", subject).alias("joined"),
    )


def subject_text_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim each email subject, then apply case conversions, replacement and substring checks."""
    emails_df = read_table(spark, data_dir, "mails")
    subject = F.col("stripped")
    return emails_df.select(
        "message_id", text.strip(F.col("subject")).alias("stripped")
    ).withColumns(
        {
            "lowered": F.lower(subject),
            "uppered": F.upper(subject),
            "swapped": text.swap_case(subject),
            "capitalized": text.capitalize(subject),
            "titled": text.title_case(subject),
            "replaced": F.replace(subject, F.lit("parcel"), F.lit("package")),
            "is_reply": subject.startswith("RE:"),
            "is_question": subject.endswith("?"),
            "parcel_at": text.find(subject, "parcel"),
        }
    )


def split_numbers_and_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each email's categories into arrays of integers and names, both sorted ascending."""
    categories = F.col("categories")
    return read_table(spark, data_dir, "mails").select(
        "message_id",
        lists.sorted_numbers(categories).alias("numbers"),
        lists.sorted_names(categories).alias("names"),
    )


def category_list_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index, slice and reorder each email's categories, and update them to mark it as resolved."""
    categories = F.col("categories")
    updated_categories = lists.remove_first(
        F.array_append(categories, "answered"), "urgent"
    )
    return read_table(spark, data_dir, "mails").select(
        "message_id",
        F.get(categories, 1).alias("second_entry"),
        F.try_element_at(categories, F.lit(-1)).alias("last_entry"),
        lists.sublist(categories, 2, 5).alias("middle"),
        lists.sublist(categories, -4, -1).alias("near_end"),
        F.reverse(categories).alias("reversed"),
        F.array_sort(categories).alias("ordered"),
        lists.sublist(categories, 1).alias("popped"),
        F.concat(updated_categories, F.lit(["filed", "closed"])).alias("edited"),
    )
