"""Parquet tables updated through atomic loads.

This follows the warehouse pattern of a load number on every row and a commit log alongside the data::

    rows/load_no=7/     the rows written by load 7
    scope/load_no=7/    the keys it covers, if specified
    log/7.json          written last; commits load 7

Files are never modified or deleted. Partial loads are never read, readers get snapshot isolation,
and the cost of a correction scales with the corrected rows rather than the table size.
Appends may run concurrently; loads that supersede rows assume a single writer.

Frequently updated tables are instead written by partition, into ``rows/load_no=7/partition=3/``.
Each load rewrites its partitions in full, so only the latest version of each is read.
"""

import json
from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass, field
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyfold.operators.columns import conform_to_schema
from tallyfold.operators.combine import union_batches
from tallyfold.operators.joins import null_safe_join
from tallyfold.sources.filesystem import Location
from tallyfold.sources.staging import create_temp_folder

# Flags rows copied unchanged during a partition rewrite. Stored in the files, but not part of the table schema.
COPIED_COLUMN = "_copied"


class WriterConflictError(RuntimeError):
    """Raised when a labelled load comes from a different writer than the table's earlier loads."""


@dataclass(frozen=True)
class LoadLogEntry:
    """An entry in a table's commit log."""

    number: int
    mode: str
    key: list[str]
    label: str | None
    schema: dict
    partitions: list[int] = field(default_factory=list)


class StoredTable:
    """A table at ``path``, created by its first load.

    Writes accept an optional ``label`` as an idempotency key. A write whose label is already in the log is a
    no-op, so a retried job or micro-batch is applied only once. Labels of the form ``writer/step`` must all
    name the same writer, because a different writer cannot know which rows are already loaded.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._entries: dict[int, LoadLogEntry] = {}
        self._companions: dict[str, StoredTable] = {}

    @classmethod
    def temporary(cls, spark: SparkSession, purpose: str) -> "StoredTable":
        """Create an empty table for the lifetime of the application."""
        return cls(spark, create_temp_folder(spark, purpose))

    def beside(self, name: str) -> "StoredTable":
        """Return an auxiliary table stored under this table's folder."""
        return self._companions.setdefault(
            name, StoredTable(self.spark, f"{self.path}/{name}")
        )

    def loads(self) -> list[LoadLogEntry]:
        """Return the committed loads, oldest first. The log is scanned once; later calls fetch only uncached entries."""
        if not self._entries and self._log_file("1.started").exists():
            for (entry_json,) in self.spark.read.text(
                f"{self.path}/log", pathGlobFilter="*.json"
            ).collect():
                self._remember(entry_json)
        for load_no in (
            load_no for load_no in count(1) if load_no not in self._entries
        ):
            if not self._log_file(f"{load_no}.started").exists():
                break
            if (commit_file := self._log_file(f"{load_no}.json")).exists():
                self._remember(commit_file.read_text())
        return sorted(self._entries.values(), key=lambda load: load.number)

    def has_load(self, label: str) -> bool:
        labels = {load.label for load in self.loads() if load.label}
        writers = {
            load_label.partition("/")[0]
            for load_label in (*labels, label)
            if "/" in load_label
        }
        if len(writers) > 1:
            raise WriterConflictError(
                f"{self.path} was filled by another stream than that of the load {label}; "
                "restore that stream's checkpoint, or load into a new folder"
            )
        return label in labels

    def append(self, rows: DataFrame, label: str | None = None) -> None:
        """Append rows by column name. Missing columns are filled with nulls; extra columns are rejected."""
        self._write("append", rows, label)

    def append_recorded(
        self, rows: DataFrame, scope: DataFrame, key_columns: Sequence[str]
    ) -> None:
        """Append rows without superseding any, and record ``scope`` as their provenance."""
        self._write("append", rows, None, key_columns, scope)

    def upsert(
        self, rows: DataFrame, key_columns: Sequence[str], label: str | None = None
    ) -> None:
        """Insert rows, replacing all existing rows with a matching key."""
        self._write("upsert", rows, label, key_columns)

    def replace(
        self,
        rows: DataFrame,
        scope: DataFrame,
        key_columns: Sequence[str],
        label: str | None = None,
    ) -> None:
        """Insert rows and supersede all existing rows whose key is in ``scope``, including keys with no new rows."""
        self._write("replace", rows, label, key_columns, scope)

    def rewrite_partitions(
        self,
        rows: DataFrame,
        partitions: Sequence[int],
        label: str | None = None,
        kept: DataFrame | None = None,
    ) -> None:
        """Overwrite ``partitions`` with ``rows`` and ``kept``, partitioned by their ``partition`` column.

        ``kept`` is for rows that are already co-located, such as those read from this table. They are not shuffled.
        Unchanged rows may be flagged with true in ``COPIED_COLUMN``; the others must have null.
        """
        self._write("partitions", rows, label, partitions=partitions, kept=kept)

    def compact(self) -> None:
        """Write the current rows as a snapshot load, so that readers no longer scan earlier loads."""
        self._write("snapshot", self.read(), None)

    def read(self) -> DataFrame:
        """Read the current snapshot. Later loads do not affect the returned DataFrame."""
        loads = self.live_loads()
        if not loads:
            raise FileNotFoundError(f"nothing has been loaded into {self.path}")
        if loads[0].mode == "partitions":
            return self.read_partitions(
                {partition for load in loads for partition in load.partitions}
            )
        return self._current(loads).drop("load_no")

    def read_partitions(
        self, partitions: Iterable[int], include_copied: bool = True
    ) -> DataFrame:
        """Read the current rows of ``partitions`` without listing or opening any other files.

        If ``include_copied`` is false, rows flagged in ``COPIED_COLUMN`` are excluded; Parquet statistics skip their files.
        """
        loads = self.loads()
        latest_loads = {
            partition: load.number for load in loads for partition in load.partitions
        }
        paths = (
            f"{self.path}/rows/load_no={latest_loads[partition]}/partition={partition}"
            for partition in partitions
            if partition in latest_loads
        )
        # A partition that was rewritten without rows has no folder.
        existing_paths = [path for path in paths if Location(self.spark, path).exists()]
        rows = self.spark.read.schema(
            StructType.fromJson(loads[0].schema).add(COPIED_COLUMN, "boolean")
        ).parquet(*existing_paths)
        return (rows if include_copied else rows.where(F.isnull(COPIED_COLUMN))).drop(
            "partition", COPIED_COLUMN
        )

    def live_loads(self) -> list[LoadLogEntry]:
        """Return the loads a reader must scan: the latest snapshot and all later loads."""
        loads = self.loads()
        start = max(
            (index for index, load in enumerate(loads) if load.mode == "snapshot"),
            default=0,
        )
        return loads[start:]

    def scopes(
        self, key_columns: Sequence[str], schema: StructType
    ) -> DataFrame | None:
        """Return the full history of scopes for ``key_columns``, each with its ``load_no``, or None if there are none."""
        loads = [
            load
            for load in self.loads()
            if load.mode != "upsert" and load.key == list(key_columns)
        ]
        return self._scan("scope", loads, schema) if loads else None

    def _remember(self, entry_json: str) -> None:
        load = LoadLogEntry(**json.loads(entry_json))
        self._entries[load.number] = load

    def _log_file(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/log/{name}")

    def _scan(
        self, subfolder: str, loads: Sequence[LoadLogEntry], schema: StructType
    ) -> DataFrame:
        base_path = f"{self.path}/{subfolder}"
        reader = self.spark.read.schema(
            StructType(list(schema)).add("load_no", "integer")
        ).option("basePath", base_path)
        return reader.parquet(*(f"{base_path}/load_no={load.number}" for load in loads))

    def _current(self, loads: Sequence[LoadLogEntry]) -> DataFrame:
        schema = StructType.fromJson(loads[0].schema)
        rows = self._scan("rows", loads, schema)
        for key_columns in sorted(
            {tuple(load.key) for load in loads[1:] if load.mode != "append"}
        ):
            key_schema = StructType([schema[name] for name in key_columns])
            superseded_keys = [
                self._scan(subfolder, matching_loads, key_schema)
                for subfolder, mode in (("rows", "upsert"), ("scope", "replace"))
                if (
                    matching_loads := [
                        load
                        for load in loads[1:]
                        if load.mode == mode and tuple(load.key) == key_columns
                    ]
                )
            ]
            latest_loads = (
                union_batches(superseded_keys)
                .groupBy(*key_columns)
                .agg(F.max("load_no").alias("superseded_by"))
            )
            rows = null_safe_join(
                rows,
                latest_loads,
                key_columns,
                "left_anti",
                also="load_no < superseded_by",
            )
        return rows

    def _write(
        self,
        mode: str,
        rows: DataFrame,
        label: str | None,
        key_columns: Sequence[str] = (),
        scope: DataFrame | None = None,
        partitions: Sequence[int] = (),
        kept: DataFrame | None = None,
    ) -> None:
        if label is not None and self.has_load(label):
            return
        loads = self.loads()
        is_partitioned = mode == "partitions"
        if loads:
            if is_partitioned != (loads[0].mode == "partitions"):
                raise ValueError(
                    f"{self.path} must be written either always or never by partitions"
                )
            rows = conform_to_schema(rows, StructType.fromJson(loads[0].schema))
        load_no = loads[-1].number + 1 if loads else 1
        while not self._log_file(f"{load_no}.started").claim():
            load_no += 1
        if scope is not None:
            scope.write.parquet(f"{self.path}/scope/load_no={load_no}")
        writer = rows.write
        if is_partitioned:
            rebalanced_rows = rows.hint("rebalance", "partition")
            output_rows = (
                rebalanced_rows
                if kept is None
                else union_batches([rebalanced_rows, kept])
            )
            writer = output_rows.write.partitionBy("partition").option(
                "compression", "zstd"
            )
        writer.parquet(f"{self.path}/rows/load_no={load_no}")
        entry = LoadLogEntry(
            load_no,
            mode,
            list(key_columns),
            label,
            rows.schema.jsonValue(),
            list(partitions),
        )
        self._log_file(f"{load_no}.json").publish_text(json.dumps(asdict(entry)))
        self._entries[load_no] = entry
