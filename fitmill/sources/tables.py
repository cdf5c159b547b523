"""Schemas, feature columns and readers for the input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

DIABETES_FEATURES = (
    "pregnancies",
    "plasma_glucose",
    "diastolic_blood_pressure",
    "triceps_thickness",
    "serum_insulin",
    "bmi",
    "diabetes_pedigree",
    "age",
)
PENGUIN_MEASURES = ("culmen_length", "culmen_depth", "flipper_length", "body_mass")
WINE_MEASURES = (
    "alcohol",
    "malic_acid",
    "ash",
    "alcalinity",
    "magnesium",
    "phenols",
    "flavanoids",
    "nonflavanoids",
    "proanthocyanins",
    "color_intensity",
    "hue",
    "od280_315",
    "proline",
)
HOME_FEATURES = (
    "house_age",
    "transit_distance",
    "local_convenience_stores",
    "latitude",
    "longitude",
)

# Class names, indexed by class ID.
DIAGNOSES = ("not-diabetic", "diabetic")
PENGUIN_SPECIES = ("Amelie", "Gentoo", "Chinstrap")
WINE_VARIETIES = ("Variety A", "Variety B", "Variety C")


def _double_columns_ddl(names: tuple[str, ...]) -> str:
    return ", ".join(f"{name} double" for name in names)


SCHEMAS = {
    "patients": """
        row_id bigint, patient_id bigint, pregnancies bigint, plasma_glucose bigint,
        diastolic_blood_pressure bigint, triceps_thickness bigint, serum_insulin bigint,
        bmi double, diabetes_pedigree double, age bigint, diabetic int,
        calories struct<breakfast: string, lunch: string, dinner: string, snack: string>""",
    "penguins": f"penguin_id bigint, {_double_columns_ddl(PENGUIN_MEASURES)}, species int",
    "wines": f"wine_id bigint, {_double_columns_ddl(WINE_MEASURES)}, variety int",
    "homes": """
        sale_id bigint, transaction_date double, house_age double, transit_distance double,
        local_convenience_stores bigint, latitude double, longitude double,
        price_per_unit double, town string, area double, price double""",
    "digit_images": "image_id bigint, image_set string, pixels array<array<int>>, label int",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "stored_files": "path string, modified_at timestamp_ntz, content binary",
    "score_requests": "request_id bigint, received_at timestamp_ntz, body string",
    "logged_scores": """
        run_id bigint, epoch int, split string, batch bigint, example_id bigint, label int,
        scores array<double>""",
    "run_metrics": """
        run_id bigint, experiment string, metric string, step int, value double,
        logged_at timestamp_ntz""",
    "registrations": """
        record_id bigint, kind string, name string, registered_at timestamp_ntz, run_id bigint,
        path string, tags map<string, string>, properties map<string, string>,
        weights array<array<double>>""",
    "mails": """
        message_id bigint, received_at timestamp_ntz, item_type string, sender string,
        subject string, body string, html_body string, categories array<string>""",
    "parcel_status": "tracking_number string, fetched_at timestamp_ntz, response string",
    "image_networks": """
        network_id bigint, name string, saved_at timestamp_ntz, content binary,
        head array<array<double>>, class_names array<string>""",
}
# A backlog is processed in micro-batches of about this size, limiting the work redone on failure.
MAX_BYTES_PER_ARRIVAL = 32 << 30


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``NAME.parquet``, a file or a folder of files, with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``NAME.parquet`` as a stream that picks up every file added to it."""
    # The streaming file source rejects a single-file path but accepts a glob that matches it.
    return stream_folder(spark, f"{data_dir}/{name}.{{parquet}}", SCHEMAS[name])


def stream_folder(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Stream the Parquet files that appear in ``folder``, regardless of modification time."""
    options = {"maxFileAge": "36500d", "maxBytesPerTrigger": MAX_BYTES_PER_ARRIVAL}
    return spark.readStream.schema(schema).options(**options).parquet(folder)
