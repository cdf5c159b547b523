"""An incrementally loaded Parquet table whose write cost is roughly proportional to load size."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fitmill.sources.workspace import Workspace

LOADS_PER_COMPACTION = 16
_LOAD_COLUMN = "_load"


@dataclass(frozen=True)
class MergedTable:
    """A merge-on-read table in which each load writes its rows to a new folder.

    With a ``key``, loads are upserts: reads return the row with the highest ``rank`` per key,
    breaking ties by latest load. Every 16th load compacts the previous 15, every 256th the previous
    255, and so on, so the number of folders to read grows logarithmically with the number of loads.
    If ``cluster`` is set, files are clustered by that column to enable data skipping.

    Partially written loads are never visible. Only one job may write to a table at a time.
    """

    workspace: Workspace
    name: str
    schema: str
    key: Sequence[str] = ()
    rank: Sequence[str] = ()
    cluster: str | None = None

    def loads(self) -> int:
        """Count committed loads, using exponential search to avoid listing them."""
        upper_bound = 1
        while self._folder(upper_bound - 1):
            upper_bound *= 2
        return bisect_left(
            range(upper_bound - 1),
            True,
            upper_bound // 2,
            key=lambda n: not self._folder(n),
        )

    def read(
        self,
        key_filter: Callable[[DataFrame], DataFrame] | None = None,
        loads: int | None = None,
    ) -> DataFrame:
        """Read all loads or the first ``loads``, applying ``key_filter`` before deduplication."""
        folders = self._folders(0, self.loads() if loads is None else loads)
        rows = self._scan(folders)
        if key_filter and folders:
            rows = key_filter(rows)
        return (self._settled(rows) if len(folders) > 1 else rows).select(
            *self._columns()
        )

    def merge(self, rows: DataFrame, load_id: int | None = None) -> DataFrame:
        """Write a load with at most one row per key, and return the rows written for that load.

        Streams pass their zero-based micro-batch ID as ``load_id`` to make retries idempotent.
        """
        load_id = self.loads() if load_id is None else load_id
        span = 1
        while (load_id + 1) % (span * LOADS_PER_COMPACTION) == 0:
            span *= LOADS_PER_COMPACTION
        load_df = rows.select(
            *self._columns(), F.lit(load_id).cast("long").alias(_LOAD_COLUMN)
        )
        if span > 1:
            load_df = self._settled(
                load_df.union(self._scan(self._folders(load_id + 1 - span, load_id)))
            )
        if self.cluster:
            load_df = load_df.hint("rebalance", self.cluster).sortWithinPartitions(
                self.cluster
            )
        written_df = self.workspace.write_once(self._output(load_id), load_df)
        return written_df.filter(F.col(_LOAD_COLUMN) == load_id).drop(_LOAD_COLUMN)

    def _columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).names

    def _output(self, load_id: int) -> str:
        return f"{self.name}/load-{load_id}"

    def _folder(self, load_id: int) -> str | None:
        return self.workspace.latest(self._output(load_id))

    def _folders(self, start: int, stop: int) -> list[str]:
        """Return the folders covering loads ``start`` (inclusive) to ``stop`` (exclusive)."""
        folders, span = [], 1
        while stop > start:
            while stop % (span * LOADS_PER_COMPACTION) == 0:
                span *= LOADS_PER_COMPACTION
            folders.append(self._folder(stop - 1))
            stop -= span
        return folders

    def _scan(self, folders: Sequence[str]) -> DataFrame:
        return self.workspace.spark.read.schema(
            f"{self.schema}, {_LOAD_COLUMN} long"
        ).parquet(*folders)

    def _settled(self, rows: DataFrame) -> DataFrame:
        if not self.key:
            return rows
        top_ranked_row = F.max_by(
            F.struct(*rows.columns), F.struct(*self.rank, _LOAD_COLUMN)
        )
        return (
            rows.groupBy(*self.key)
            .agg(top_ranked_row.alias("_winner"))
            .select("_winner.*")
        )
