"""Jobs that list, ingest and export dataset files."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitmill.functions.numbers import is_finite
from fitmill.operators.cleaning import union_tables
from fitmill.operators.file_datasets import fetch_file_dataset, register_file_dataset
from fitmill.operators.registry import Registry
from fitmill.session import run_concurrently
from fitmill.sources.csv_files import parse_csv_files, scan_csv_files
from fitmill.sources.files import (
    file_store_path,
    find_files,
    list_dataset_files,
    read_collection,
)
from fitmill.sources.scoring_files import read_feature_files, write_feature_files
from fitmill.sources.tables import DIABETES_FEATURES, read_table
from fitmill.sources.workspace import Workspace

# Maps each screening CSV header to its target column name and data type.
SCREENING_COLUMNS = {
    "PatientID": ("patient_id", "bigint"),
    "Pregnancies": ("pregnancies", "bigint"),
    "PlasmaGlucose": ("plasma_glucose", "bigint"),
    "DiastolicBloodPressure": ("diastolic_blood_pressure", "bigint"),
    "TricepsThickness": ("triceps_thickness", "bigint"),
    "SerumInsulin": ("serum_insulin", "bigint"),
    "BMI": ("bmi", "double"),
    "DiabetesPedigree": ("diabetes_pedigree", "double"),
    "Age": ("age", "bigint"),
    "Diabetic": ("diabetic", "int"),
}
SCREENING_NAMES = {header: name for header, (name, _) in SCREENING_COLUMNS.items()}
SCREENING_SCHEMA = ", ".join(
    f"{header} {dtype}" for header, (_, dtype) in SCREENING_COLUMNS.items()
)
SCREENING_DATASET = "diabetes dataset"
SCREENING_FILES = ("diabetes-data/*.csv", "diabetes-data/archive/*.csv")

FILE_DATASETS = {
    "diabetes files": ("diabetes-data/*.csv",),
    "batch-data": ("batch-data/**",),
    "img_files": ("shapes/*/*.jpg", "shapes/*/*.png"),
}
FILE_DATASET_VERSIONS = (
    ("img_files", ("shapes/*/*.jpg",)),
    ("img_files", FILE_DATASETS["img_files"]),
    ("diabetes file dataset", FILE_DATASETS["diabetes files"]),
    ("diabetes file dataset", SCREENING_FILES),
)


def file_dataset_listing(
    spark: SparkSession,
    data_dir: str,
    *,
    datasets: Mapping[str, Sequence[str]] = FILE_DATASETS,
    root: str | None = None,
) -> DataFrame:
    """List each dataset's files and sizes from the file store, or from directory ``root``."""
    return list_dataset_files(
        read_collection(spark, root or file_store_path(data_dir)), datasets
    )


def file_dataset_versions(
    spark: SparkSession,
    data_dir: str,
    *,
    definitions: Sequence[tuple[str, Sequence[str]]] = FILE_DATASET_VERSIONS,
    root: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Register each (name, patterns) pair as a new dataset version, then fetch all their files."""
    workspace = Workspace.open(spark, output_dir)
    registry = Registry(workspace, read_table(spark, data_dir, "registrations"))
    versions = [
        (
            name,
            register_file_dataset(
                registry, name, root or file_store_path(data_dir), patterns
            ),
        )
        for name, patterns in definitions
    ]
    fetch_tasks = (
        partial(fetch_file_dataset, registry.records(), *args) for args in versions
    )
    return union_tables(run_concurrently(spark, fetch_tasks)).drop("content")


def diabetes_dataset_ingest(
    spark: SparkSession,
    data_dir: str,
    *,
    paths: Sequence[str] = SCREENING_FILES,
    schema: str = SCREENING_SCHEMA,
    large_files: bool = False,
    output_dir: str | None = None,
) -> DataFrame:
    """Ingest screening CSV files with differing headers into one typed table and register it.

    ``schema`` specifies the headers to read and their types. Valid records go to ``screenings``;
    invalid ones go to ``quarantine`` with their path and error, so a bad line never fails the load.
    Both are written in one pass, so ``screenings`` also has all-null ``record`` and ``problem``
    columns. Set ``large_files`` if ``paths`` are filesystem files that should be split across tasks.
    """
    workspace = Workspace.open(spark, output_dir)
    if large_files:
        parsed_df = scan_csv_files(spark, paths, schema)
    else:
        parsed_df = parse_csv_files(find_files(spark, data_dir, paths), schema).drop(
            "record_index"
        )
    is_valid = F.col("problem").isNull()
    records_df = parsed_df.withColumnsRenamed(SCREENING_NAMES)
    records_df = records_df.withColumn("record", F.when(~is_valid, F.col("record")))
    workspace.write_split(records_df, screenings=is_valid, quarantine=~is_valid)
    registry = Registry(workspace, read_table(spark, data_dir, "registrations"))
    dataset_path = workspace.latest("screenings")
    registry.register(
        "dataset", SCREENING_DATASET, dataset_path, tags={"format": "CSV"}
    )
    return workspace.read("screenings", records_df.drop("record", "problem").schema)


def batch_input_export(
    spark: SparkSession,
    data_dir: str,
    *,
    one_row_per_file: bool = False,
    output_dir: str | None = None,
) -> DataFrame:
    """Export the features of all complete screenings for batch scoring and register the dataset.

    Returns the exported records, read back from ``batch-data``.
    """
    workspace = Workspace.open(spark, output_dir)
    valid_df = read_table(spark, data_dir, "patients").filter(
        is_finite(*DIABETES_FEATURES)
    )
    with workspace.new_version("batch-data") as folder:
        write_feature_files(
            valid_df, DIABETES_FEATURES, folder, one_row_per_file=one_row_per_file
        )
    registry = Registry(workspace, read_table(spark, data_dir, "registrations"))
    registry.register("dataset", "batch-data", folder)
    return read_feature_files(spark, folder, len(DIABETES_FEATURES))
