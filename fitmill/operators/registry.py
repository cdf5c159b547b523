"""A registry of model and dataset versions, stored as one table row per registration."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from fitmill.functions.vectors import is_matrix
from fitmill.operators.joins import semi_join
from fitmill.operators.ordering import Ordering
from fitmill.session import create_local_dataframe
from fitmill.sources.merged_table import MergedTable
from fitmill.sources.tables import SCHEMAS
from fitmill.sources.workspace import Workspace, checkpoint_frame

_VERSION_ORDER = ("registered_at", "record_id")


def assign_versions(records_df: DataFrame) -> DataFrame:
    """Add a 1-based ``version`` in registration order per kind and name, plus ``is_latest``."""
    versioned_df = Ordering(["kind", "name"], _VERSION_ORDER).number(
        records_df, "version", size="_last"
    )
    return versioned_df.withColumn(
        "is_latest", F.col("version") == F.col("_last")
    ).drop("_last")


def version_table(workspace: Workspace, name: str = "versions") -> MergedTable:
    """Return the materialised version table that ``merge_versions`` keeps up to date."""
    schema = f"{SCHEMAS['registrations']}, version bigint, is_latest boolean"
    return MergedTable(workspace, name, schema, key=["record_id"])


def merge_versions(table: MergedTable, records_df: DataFrame) -> None:
    """Upsert records, writing only new or changed rows. Idempotent and order-independent."""
    existing_df = checkpoint_frame(
        table.read(lambda df: semi_join(df, records_df, ["kind", "name"]))
    )
    combined_df = existing_df.drop("version", "is_latest").unionByName(records_df)
    versioned_df = assign_versions(
        checkpoint_frame(combined_df.dropDuplicates(["record_id"]))
    )
    table.merge(
        versioned_df.join(
            existing_df, ["record_id", "version", "is_latest"], "left_anti"
        )
    )


def filter_versions(records_df: DataFrame, kind: str, name: str) -> DataFrame:
    return records_df.filter(_matches_kind_and_name(kind, name))


def get_latest_version(records_df: DataFrame, kind: str, name: str) -> Row | None:
    return (
        filter_versions(records_df, kind, name)
        .orderBy(*map(F.desc, _VERSION_ORDER))
        .first()
    )


def find_version(
    records_df: DataFrame, kind: str, name: str, version: int | None = None
) -> Row:
    """Return the record for a pinned version, or the latest version by default."""
    if version is not None:
        if "version" not in records_df.columns:
            records_df = assign_versions(filter_versions(records_df, kind, name))
        records_df = records_df.filter(F.col("version") == version)
    record = get_latest_version(records_df, kind, name)
    if record is None:
        version_label = "usable version" if version is None else f"version {version}"
        raise LookupError(f"no {version_label} of {kind} {name!r} is registered")
    return record


def get_linear_weights(
    records_df: DataFrame,
    name: str,
    num_outputs: int,
    num_inputs: int,
    version: int | None = None,
) -> list[list[float]]:
    """Return a registered linear model's weights: per output, the intercept then one per input.

    Defaults to the latest version whose weights are finite and have the expected shape.
    """
    has_valid_weights = is_matrix("weights", num_outputs, num_inputs + 1)
    if version is None:
        records_df = records_df.filter(has_valid_weights)
    weights = F.when(has_valid_weights, F.col("weights")).alias("weights")
    models_df = records_df.select("kind", "name", *_VERSION_ORDER, weights)
    record = find_version(models_df, "model", name, version)
    if record.weights is None:
        raise ValueError(
            f"version {version} of {name!r} has no {num_outputs}-by-{num_inputs + 1} weights"
        )
    return record.weights


def explode_tags_and_properties(
    records_df: DataFrame, keep_cols: Sequence[str]
) -> DataFrame:
    """Return one row per tag and property; a record with neither yields one row of nulls."""

    def build_entries(section: str, map_col: str) -> Column:
        entries = F.transform(
            F.map_entries(map_col),
            lambda entry: F.struct(
                F.lit(section).alias("section"),
                entry["key"].alias("entry_key"),
                entry["value"].alias("entry_value"),
            ),
        )
        return F.coalesce(entries, F.array())

    entries = F.concat(
        build_entries("tag", "tags"), build_entries("property", "properties")
    )
    return records_df.select(*keep_cols, F.inline_outer(entries))


def explode_weights(
    df: DataFrame, keep_cols: Sequence[str], weights: str = "weights"
) -> DataFrame:
    """Explode a column of weight matrices into (output_index, input_index, weight) rows."""
    outputs_df = df.select(
        *keep_cols, F.posexplode(weights).alias("output_index", "line")
    )
    return outputs_df.select(
        *keep_cols, "output_index", F.posexplode("line").alias("input_index", "weight")
    )


class Registry:
    """A workspace's ``registrations`` table. Concurrent writers are not supported."""

    def __init__(self, workspace: Workspace, existing_df: DataFrame):
        """Open the table, initialising it from ``existing_df`` on first use."""
        workspace.write_once("registrations", existing_df)
        self.spark = workspace.spark
        self.path = workspace.latest("registrations")

    def records(self) -> DataFrame:
        return self.spark.read.schema(SCHEMAS["registrations"]).parquet(self.path)

    def register(
        self,
        kind: str,
        name: str,
        path: str,
        *,
        run_id: int | None = None,
        tags: Mapping[str, object] | None = None,
        properties: Mapping[str, object] | None = None,
        weights: Sequence[Sequence[float]] | None = None,
    ) -> int:
        """Register the next version of ``name`` and return its version number.

        Idempotent per run and name: registering the same run again returns its existing version.
        """
        state = self._state(kind, name, run_id)
        if state.has_run:
            versions_df = assign_versions(filter_versions(self.records(), kind, name))
            return (
                versions_df.filter(F.col("run_id") == run_id)
                .agg(F.max("version"))
                .first()[0]
            )
        id_fields = (state.last_record_id + 1, kind, name, state.now, run_id)
        record = (
            *id_fields,
            path,
            _stringify_values(tags),
            _stringify_values(properties),
            weights,
        )
        self._append(
            create_local_dataframe(self.spark, [record], SCHEMAS["registrations"])
        )
        return state.versions + 1

    def register_runs(
        self,
        name: str,
        runs_df: DataFrame,
        order_col: str,
        properties: Mapping[str, str],
        path_template: str | None = None,
    ) -> DataFrame:
        """Register a model version for each unregistered run; return those runs with ``version``.

        Versions are assigned in ``order_col`` order. ``properties`` maps columns of ``runs_df`` to
        the property names they are stored under. ``path_template`` is the saved model path, with a
        {run_id} placeholder; if omitted, the path is null and only the runs' metrics are available.
        """
        state = self._state("model", name)
        registered_df = (
            filter_versions(self.records(), "model", name).select("run_id").distinct()
        )
        new_runs_df = checkpoint_frame(
            runs_df.join(registered_df, "run_id", "left_anti")
        )
        numbered_df = checkpoint_frame(
            Ordering([], [order_col]).number(new_runs_df, "position")
        )
        property_map = F.map_from_arrays(
            F.lit(list(properties.values())), F.array(*properties).cast("array<string>")
        )
        path = F.replace(
            F.lit(path_template), F.lit("{run_id}"), F.col("run_id").cast("string")
        )
        self._append(
            numbered_df.select(
                (F.col("position") + state.last_record_id).alias("record_id"),
                F.lit("model").alias("kind"),
                F.lit(name).alias("name"),
                F.lit(state.now.isoformat())
                .cast("timestamp_ntz")
                .alias("registered_at"),
                "run_id",
                path.alias("path"),
                F.create_map(F.lit(order_col), F.col(order_col).cast("string")).alias(
                    "tags"
                ),
                F.map_filter(property_map, lambda _, value: value.isNotNull()).alias(
                    "properties"
                ),
                F.lit(None).cast("array<array<double>>").alias("weights"),
            )
        )
        return numbered_df.withColumn(
            "version", F.col("position") + state.versions
        ).drop("position")

    def _state(self, kind: str, name: str, run_id: int | None = None) -> Row:
        """Return the state needed to add a record. ``now`` never precedes an existing version."""
        is_match = _matches_kind_and_name(kind, name)
        last_registered_at = F.max(F.when(is_match, F.col("registered_at")))
        state_df = self.records().agg(
            F.zeroifnull(F.max("record_id")).alias("last_record_id"),
            F.count_if(is_match).alias("versions"),
            F.greatest(last_registered_at, F.localtimestamp()).alias("now"),
            F.bool_or(is_match & (F.col("run_id") == F.lit(run_id))).alias("has_run"),
        )
        return state_df.first()

    def _append(self, records_df: DataFrame) -> None:
        records_df.write.mode("append").parquet(self.path)


def _matches_kind_and_name(kind: str, name: str) -> Column:
    return (F.col("kind") == kind) & (F.col("name") == name)


def _stringify_values(entries: Mapping[str, object] | None) -> dict[str, str]:
    return {
        key: str(value) for key, value in (entries or {}).items() if value is not None
    }
