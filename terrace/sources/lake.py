"""Write-audit-publish tables that only expose complete, validated data.

A table is a plain folder of its current files, which any tool can read by path. Spark writes each
change to the lake's `_staging` folder. Once the checks pass, the staged files are moved into the
table and the replaced files into `_retired`. A table can therefore be overwritten with data derived
from itself, and failed writes are never visible. Published data is never deleted. Each table
supports one writer at a time.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Any, Literal, NamedTuple, TypeVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from terrace.functions.compare import null_as_false
from terrace.operators.checks import Check, enforce_checks
from terrace.sources import publishing
from terrace.sources.files import Sink
from terrace.sources.filesystem import Folder, FreshFolder
from terrace.sources.publishing import RETIRED_DIR, STAGING_DIR, CommitPlan
from terrace.sources.workspace import create_scratch_folder

LAYOUT_FILE = "_layout.json"
LOADS_DIR = "_loads"
DIVERTED_DIR = "_diverted"

T = TypeVar("T")
ChangeType = Literal["replace", "append", "replace_partitions"]


class LoadMarker(NamedTuple):
    """An idempotency marker committed with a write, used to detect duplicate loads.

    A table keeps only the latest `mark` for each `name`. A stream therefore uses a fixed name with
    its batch ID as the mark, while a standalone batch uses its ID as the name.
    """

    name: str
    mark: str = ""


class TableLayout(NamedTuple):
    """Metadata that can't be inferred from an empty, partitioned or text-format table's files."""

    schema: StructType
    file_format: str
    partition_by: str | None

    def to_json(self) -> str:
        return json.dumps({**self._asdict(), "schema": self.schema.jsonValue()})

    def sink(self, path: str, options: Mapping[str, Any] | None = None) -> Sink:
        partition_by = [self.partition_by] if self.partition_by else []
        return Sink(path, self.file_format, "error", options or {}, partition_by)

    def shape(self) -> tuple:
        """Return the column types, format and partitioning that incremental writes must match."""
        types = {column.name: column.dataType.simpleString() for column in self.schema}
        return types, self.file_format, self.partition_by


@dataclass(frozen=True)
class StagedWrite:
    """A change that has been written to staging but is not yet visible to readers.

    `replaced` lists the existing partitions to drop, and `view` transforms the stored rows into
    the logical view exposed to readers.
    """

    table: LakeTable
    draft: FreshFolder
    layout: TableLayout
    change: ChangeType
    row_count: int
    loads: Sequence[LoadMarker]
    replaced: Collection[str]
    view: Callable[[DataFrame], DataFrame] = lambda df: df

    def read(self) -> DataFrame:
        """Preview the table with this write applied. Valid only until the write is published."""
        df = self.layout.sink(self.draft.uri).read(self.table.spark, self.layout.schema)
        if self.change != "replace" and self.table.exists():
            retained_partitions = (
                set(self.table.partitions()) - set(self.replaced)
                if self.replaced
                else None
            )
            df = self.table.read(retained_partitions).unionByName(df)
        return self.view(df)

    def checked(self, checks: Sequence[Check]) -> StagedWrite:
        """Validate the full table with this write applied. Discard the write if a check fails."""
        try:
            if checks:
                enforce_checks(self.read(), checks, subject=self.table.path)
        except Exception:
            self.draft.discard()
            raise
        return self

    def publish(self) -> int:
        """Commit the staged write and return the number of rows written."""
        self.table.lake.publish(self)
        return self.row_count

    def add_to(self, plan: CommitPlan) -> None:
        name = self.table.name
        table_exists = self.table.exists()
        staging_path = f"{STAGING_DIR}/{self.draft.name}"
        retired_path = f"{RETIRED_DIR}/{self.draft.name}/{name}"
        plan.tables.append(name)
        plan.texts |= {
            f"{name}/{_load_marker_path(load.name)}": load.mark for load in self.loads
        }
        if table_exists and self.change != "replace":
            for folder in map(self.table.partition_folder, self.replaced):
                plan.moves.append((f"{name}/{folder}", f"{retired_path}/{folder}"))
            plan.moves += [
                (f"{staging_path}/{path}", f"{name}/{path}")
                for path in self._additions()
            ]
            return
        if table_exists:
            plan.moves.append((name, retired_path))
        plan.moves.append((staging_path, name))
        if self.table.lake.folder.exists(f"{name}/{LOADS_DIR}"):
            plan.moves.append((f"{retired_path}/{LOADS_DIR}", f"{name}/{LOADS_DIR}"))
        plan.texts[f"{name}/{LAYOUT_FILE}"] = self.layout.to_json()

    def _additions(self) -> list[str]:
        """List paths to move: folders for new partitions, individual files for retained ones."""
        retained_partitions = set(self.table.partitions()) - set(self.replaced)
        retained_folders = set(map(self.table.partition_folder, retained_partitions))
        paths = []
        for entry in self.draft.names() if self.row_count else []:
            files = self.draft.names(entry) if entry in retained_folders else []
            paths += [f"{entry}/{file}" for file in files] or [entry]
        return paths


class LakeTable:
    """A table at one path, in the lake's file format, optionally partitioned by one column."""

    def __init__(self, lake: Lake, name: str, partition_by: str | None = None):
        self.lake = lake
        self.name = name.strip("/")
        self.partition_by = partition_by
        self.spark = lake.spark
        self.path = lake.path(self.name)

    def layout(self) -> TableLayout | None:
        """Return the stored layout, or None if the table has never been published."""
        layout_json = self._own_text(LAYOUT_FILE)
        if layout_json is None:
            return None
        metadata = json.loads(layout_json)
        return TableLayout(
            **{**metadata, "schema": StructType.fromJson(metadata["schema"])}
        )

    def exists(self) -> bool:
        return self.layout() is not None

    def mark(self, name: str) -> str | None:
        """Return the latest mark recorded for the load `name`, or None if there is none."""
        return self._own_text(_load_marker_path(name))

    def has_load(self, load: LoadMarker) -> bool:
        return self.mark(load.name) == load.mark

    def partitions(self) -> list[str]:
        """Return the existing partition values as they appear in the folder names."""
        return [
            name.partition("=")[2]
            for name in self.lake.folder.names(self.name)
            if "=" in name
        ]

    def partition_folder(self, value: str) -> str:
        return f"{self.partition_by}={value}"

    def read(self, partitions: Collection[Any] | None = None) -> DataFrame:
        """Read the table, listing files only in `partitions` if given.

        The result is valid until the underlying files are replaced.
        """
        layout = self.layout()
        if layout is None:
            raise FileNotFoundError(f"no table has been published at {self.path}")
        folders = None
        if partitions is not None:
            selected_partitions = sorted(
                set(map(str, partitions)).intersection(self.partitions())
            )
            folders = [
                f"{layout.partition_by}={value}" for value in selected_partitions
            ]
        return layout.sink(self.path).read(self.spark, layout.schema, folders)

    def read_or(self, default: T) -> DataFrame | T:
        """Read the table, or return `default` if it does not exist yet."""
        return self.read() if self.exists() else default

    def stage(
        self,
        df: DataFrame,
        change_type: ChangeType = "replace",
        loads: Sequence[LoadMarker] = (),
        clear: Collection[Any] = (),
        options: Mapping[str, Any] | None = None,
    ) -> StagedWrite:
        """Write `df` to staging, hidden from readers. Files that are never published are deleted.

        `replace_partitions` drops the existing partitions that appear in `df` or are listed in
        `clear`. `options`, such as a compression codec, apply only to the writer.
        """
        layout = TableLayout(df.schema, self.lake.file_format, self.partition_by)
        self._require_fit(layout, change_type)
        staging_dir = FreshFolder(self.spark, self.lake.path(STAGING_DIR))
        try:
            row_count = layout.sink(staging_dir.uri, options).write(df)
        except Exception:
            staging_dir.discard()
            raise
        staging_dir.discard_at_exit()
        replaced = self._replaced(staging_dir, change_type, clear)
        return StagedWrite(
            self, staging_dir, layout, change_type, row_count, loads, replaced
        )

    def stage_split(
        self,
        df: DataFrame,
        condition: Column,
        other_table_name: str,
        change_type: ChangeType = "replace",
        loads: Sequence[LoadMarker] = (),
        clear: Collection[Any] = (),
    ) -> list[StagedWrite]:
        """Stage rows matching `condition` for `other_table_name`, and the rest for this table.

        Both are written in a single pass with this table's layout. As in any partitioned write,
        each task sorts its rows.
        """
        tables = {
            "false": self,
            "true": self.lake.table(other_table_name, self.partition_by),
        }
        layout = TableLayout(df.schema, self.lake.file_format, self.partition_by)
        for table in tables.values():
            table._require_fit(layout, change_type)
        split_dir = FreshFolder(self.spark, self.lake.path(STAGING_DIR))
        counts = Observation()
        flagged_df = df.withColumn(DIVERTED_DIR, null_as_false(condition)).observe(
            counts,
            F.count_if(~F.col(DIVERTED_DIR)).alias("false"),
            F.count_if(DIVERTED_DIR).alias("true"),
        )
        sink, writes = layout.sink(split_dir.uri), []
        try:
            replace(sink, partition_by=[DIVERTED_DIR, *sink.partition_by]).write(
                flagged_df
            )
            for flag, table in tables.items():
                staging_dir = self._draft_from(
                    f"{STAGING_DIR}/{split_dir.name}/{DIVERTED_DIR}={flag}"
                )
                row_count, replaced = counts.get[flag], table._replaced(
                    staging_dir, change_type, clear
                )
                writes.append(
                    StagedWrite(
                        table,
                        staging_dir,
                        layout,
                        change_type,
                        row_count,
                        loads,
                        replaced,
                    )
                )
        finally:
            split_dir.discard()
        return writes

    def create(self, schema: StructType | str) -> None:
        """Create an empty table if it does not already exist."""
        if not self.exists():
            parsed_schema = (
                StructType.fromDDL(schema) if isinstance(schema, str) else schema
            )
            layout = TableLayout(
                parsed_schema, self.lake.file_format, self.partition_by
            )
            self._require_fit(layout, "replace")
            metadata_files = {f"{self.name}/{LAYOUT_FILE}": layout.to_json()}
            publishing.execute_commit(
                self.lake.folder, CommitPlan([self.name], texts=metadata_files)
            )

    def replace(self, df: DataFrame, checks: Sequence[Check] = ()) -> int:
        """Overwrite the table with `df` and return the number of rows written."""
        return self.stage(df).checked(checks).publish()

    def append(
        self,
        df: DataFrame,
        checks: Sequence[Check] = (),
        load: LoadMarker | None = None,
    ) -> int:
        """Append `df` and return its row count. Skip and return 0 if `load` is already committed."""
        if load and self.has_load(load):
            return 0
        return (
            self.stage(df, "append", [load] if load else []).checked(checks).publish()
        )

    def replace_partitions(self, df: DataFrame, clear: Collection[Any] = ()) -> int:
        """Overwrite only the partitions that appear in `df` or are listed in `clear`."""
        return self.stage(df, "replace_partitions", clear=clear).publish()

    def _draft_from(self, partition_path: str) -> FreshFolder:
        """Move a staged partition to its own staging folder.

        Spark writes no folder for an empty partition, so one is created if needed.
        """
        staging_dir = FreshFolder(self.spark, self.lake.path(STAGING_DIR))
        self.lake.folder.write(f"{partition_path}/_SUCCESS", b"")
        self.lake.folder.move(partition_path, f"{STAGING_DIR}/{staging_dir.name}")
        staging_dir.discard_at_exit()
        return staging_dir

    def _replaced(
        self, staging_dir: FreshFolder, change_type: ChangeType, clear: Collection[Any]
    ) -> list[str]:
        if change_type != "replace_partitions":
            return []
        affected_folders = {
            *staging_dir.names(),
            *(self.partition_folder(str(value)) for value in clear),
        }
        return [
            value
            for value in self.partitions()
            if self.partition_folder(value) in affected_folders
        ]

    def _own_text(self, relative_path: str) -> str | None:
        publishing.recover_interrupted_commits(self.lake.folder, self.name)
        return self.lake.folder.read_text(f"{self.name}/{relative_path}")

    def _require_fit(self, new_layout: TableLayout, change_type: ChangeType) -> None:
        current_layout = self.layout()
        if current_layout is None and self.lake.folder.exists(self.name):
            raise FileExistsError(f"{self.path} exists and is not a lake table")
        if (
            current_layout
            and change_type != "replace"
            and current_layout.shape() != new_layout.shape()
        ):
            raise ValueError(
                f"{self.path} is {current_layout.shape()} and cannot take {new_layout.shape()}"
            )


class Lake:
    """A collection of tables under one root folder, by default a new one in the shared workspace."""

    def __init__(
        self, spark: SparkSession, root: str | None = None, file_format: str = "parquet"
    ):
        self.spark = spark
        self.folder = (
            Folder(spark, root) if root else create_scratch_folder(spark, "lake")
        )
        self.root = self.folder.uri
        self.file_format = file_format

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def fresh_path(self, name: str) -> str:
        """Return a unique, timestamped path under `name` for non-table outputs."""
        return FreshFolder(self.spark, self.path(name)).uri

    def area(self, name: str) -> Lake:
        """Return a nested lake, used as a namespace to avoid table name collisions between jobs."""
        return Lake(self.spark, self.path(name), self.file_format)

    def table(self, name: str, partition_by: str | None = None) -> LakeTable:
        return LakeTable(self, name, partition_by)

    def read(self, name: str) -> DataFrame:
        return self.table(name).read()

    def store(
        self, name: str, df: DataFrame, checks: Sequence[Check] = ()
    ) -> DataFrame:
        """Overwrite a table and read it back."""
        self.table(name).replace(df, checks)
        return self.read(name)

    def seeded(self, name: str, seed_df: DataFrame) -> LakeTable:
        """Return a table, initializing it with `seed_df` if it does not exist."""
        table = self.table(name)
        if not table.exists():
            table.replace(seed_df)
        return table

    def publish(self, *writes: StagedWrite) -> None:
        """Publish writes to different tables in one all-or-nothing, crash-safe commit."""
        plan = CommitPlan()
        for write in writes:
            write.add_to(plan)
            write.draft.keep()
        publishing.execute_commit(self.folder, plan)
        for write in writes:
            write.draft.discard()


def _load_marker_path(name: str) -> str:
    return f"{LOADS_DIR}/{hashlib.sha256(name.encode()).hexdigest()}"
