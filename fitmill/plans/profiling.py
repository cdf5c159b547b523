"""Jobs that profile the training tables before any model is fitted."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitmill.functions.numbers import is_finite
from fitmill.functions.vectors import class_name
from fitmill.operators.cleaning import (
    count_missing_values,
    split_incomplete,
    union_tables,
)
from fitmill.operators.profiling import (
    describe,
    distinct_values,
    unpivot_finite_values,
    histogram,
    label_correlations,
    value_counts,
)
from fitmill.operators.quantiles import box_stats
from fitmill.operators.runs import OBSERVATIONS, RunLog
from fitmill.operators.sampling import first_n_rows, sample_rows
from fitmill.sources.csv_files import write_csv
from fitmill.sources.tables import (
    DIABETES_FEATURES,
    HOME_FEATURES,
    PENGUIN_SPECIES,
    WINE_MEASURES,
    read_table,
)
from fitmill.sources.workspace import Workspace, checkpoint_frame
from fitmill.training_sets import PRICE_CEILING, read_homes_without_outliers

TRAINING_TABLES = ("patients", "penguins", "wines", "homes")
PROFILED_MEASUREMENTS = (
    "plasma_glucose",
    "diastolic_blood_pressure",
    "triceps_thickness",
    "serum_insulin",
    "bmi",
)
# Maps summary columns to the statistic names reported in a profile.
STATISTIC_NAMES = {
    "value_count": "count",
    "mean": "mean",
    "std": "std",
    "minimum": "min",
    "q1": "25%",
    "median": "50%",
    "q3": "75%",
    "maximum": "max",
}


def diabetes_profile_experiment(
    spark: SparkSession,
    data_dir: str,
    *,
    sample_size: int = 100,
    output_dir: str | None = None,
) -> DataFrame:
    """Profile the screenings as (metric, stat, value) rows, log them as a run and save a sample.

    Category lists are logged with one step per entry. Every other statistic is logged as a
    metric named 'METRIC STAT'.
    """
    workspace = Workspace.open(spark, output_dir)
    patients = read_table(spark, data_dir, "patients")
    label = F.concat(F.lit("Label:"), F.col("diabetic").cast("string"))
    row_counts = union_tables(
        [
            patients.agg(
                F.lit(OBSERVATIONS).alias("metric"), F.count("*").alias("count")
            ),
            patients.groupBy(label.alias("metric")).count().dropna(),
        ]
    ).select(
        "metric",
        F.lit("count").alias("stat"),
        F.col("count").cast("double").alias("value"),
    )
    categories = distinct_values(patients, "pregnancies", "row_id").select(
        F.lit("pregnancy categories").alias("metric"),
        F.col("first_seen_order").cast("string").alias("stat"),
        F.col("pregnancies").cast("double").alias("value"),
    )
    statistics = (
        describe(patients, PROFILED_MEASUREMENTS)
        .withColumnsRenamed({"column_name": "metric", **STATISTIC_NAMES})
        .unpivot("metric", None, "stat", "value")
    )
    profile = checkpoint_frame(union_tables([row_counts, categories, statistics]))

    position = F.col("stat").try_cast("int")
    metric = F.concat_ws(" ", "metric", F.when(position.isNull(), F.col("stat")))
    entries = profile.withColumns(
        {"metric": metric, "step": F.coalesce(position, F.lit(1))}
    )
    RunLog(workspace, "diabetes-profile").log_table(entries)
    sample = sample_rows(patients.drop("calories"), sample_size, "row_id")
    with workspace.new_version("sample") as sample_dir:
        write_csv(sample, sample_dir)
    return profile


def missing_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls and NaNs in every column of the training tables."""
    return union_tables(
        count_missing_values(read_table(spark, data_dir, name)).select(
            F.lit(name).alias("table_name"), "*"
        )
        for name in TRAINING_TABLES
    )


def incomplete_row_removal(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write complete penguin rows to ``clean``, validate it, and return the dropped rows."""
    complete, incomplete = split_incomplete(read_table(spark, data_dir, "penguins"))
    clean = Workspace.open(spark, output_dir).write("clean", complete)
    _, still_incomplete = split_incomplete(clean)
    if not still_incomplete.isEmpty():
        raise RuntimeError("the clean table still has missing values")
    return incomplete


def row_range_preview(
    spark: SparkSession,
    data_dir: str,
    *,
    head: int = 5,
    start: int = 47,
    stop: int = 150,
) -> DataFrame:
    """Return the first ``head`` penguin rows and rows ``[start, stop)``, with species names."""
    penguins = read_table(spark, data_dir, "penguins")
    index = F.col("row_index")
    section = F.when(index < head, "head").when(index.between(start, stop - 1), "range")
    return (
        first_n_rows(penguins, "penguin_id", max(head, stop))
        .select(index, section.alias("section"), *penguins.columns)
        .filter(F.col("section").isNotNull())
        .withColumn("species_name", class_name("species", PENGUIN_SPECIES))
    )


def town_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sales per town, and rank the towns by first appearance and by frequency."""
    return value_counts(read_table(spark, data_dir, "homes"), "town", "sale_id")


def approximate_summary_statistics(
    spark: SparkSession, data_dir: str, *, rank_error: float = 0.001
) -> DataFrame:
    """Summarise every wine measurement in one scan, using approximate quartiles."""
    return describe(read_table(spark, data_dir, "wines"), WINE_MEASURES, rank_error)


def unit_price_histograms(
    spark: SparkSession, data_dir: str, *, bins: int = 100
) -> DataFrame:
    """Compute unit price histograms before and after outlier removal."""
    price = F.col("price_per_unit")
    stages = F.when(price < PRICE_CEILING, F.lit(["all", f"below_{PRICE_CEILING}"]))
    stage = F.explode(stages.otherwise(F.lit(["all"]))).alias("stage")
    priced_homes = read_table(spark, data_dir, "homes").filter(is_finite(price))
    return histogram(priced_homes.select(stage, price.alias("value")), ["stage"], bins)


def feature_box_stats_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics per screening feature and diagnosis to show class separation."""
    labeled_df = read_table(spark, data_dir, "patients").filter(
        F.col("diabetic").isNotNull()
    )
    values = unpivot_finite_values(
        labeled_df, DIABETES_FEATURES, keep=["diabetic"], name="feature"
    )
    return box_stats(values, ["feature", "diabetic"])


def unit_price_box_stats_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute unit price box plot statistics by month of sale and by number of nearby stores."""
    prices = unpivot_finite_values(
        read_homes_without_outliers(spark, data_dir),
        ["transaction_date", "local_convenience_stores"],
        keep=["price_per_unit"],
        name="grouped_by",
        value="category",
    )
    return box_stats(prices, ["grouped_by", "category"], "price_per_unit")


def unit_price_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each numeric home feature with the unit price, excluding outliers."""
    features = ["transaction_date", *HOME_FEATURES]
    return label_correlations(
        read_homes_without_outliers(spark, data_dir), features, "price_per_unit"
    )
