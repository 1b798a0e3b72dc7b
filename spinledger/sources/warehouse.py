"""Versioned tables under one root directory, with atomic multi-table commits.

A plain Parquet append or overwrite can fail midway, and a partial batch would advance a listener's watermark
past the missing rows. Spark therefore always writes to a new directory, and a job commits by creating one small,
numbered JSON manifest that lists every table's directories. Readers use the highest-numbered manifest.

Nothing is overwritten, and data from earlier runs is never deleted: a failed job leaves only unreferenced
directories, and a reader's snapshot stays valid indefinitely. A warehouse supports one writer at a time.
"""

import dataclasses
import json
import uuid
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from spinledger.sources.dataset import create_empty_df
from spinledger.sources.files import HadoopFileSystem

# By default Spark writes JSON timestamps with millisecond precision and reads malformed records as nulls.
JSON_WRITE_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
JSON_READ_OPTIONS = {"mode": "FAILFAST"}
_WRITE_OPTIONS = {"parquet": {}, "json": JSON_WRITE_OPTIONS}
_READ_OPTIONS = {"parquet": {}, "json": JSON_READ_OPTIONS}

LOG_SUFFIX = "_changes"
VERSIONS_DIR = "_versions"
MANIFEST_PATH_TEMPLATE = VERSIONS_DIR + "/{:012d}.json"
_MANIFEST_GLOB = "[0-9]*.json"


class TableNotFoundError(LookupError):
    """Raised when a table does not exist in the warehouse."""


@dataclass(frozen=True)
class Table:
    """Table metadata: schema, data directories and storage layout.

    `built_from` maps each source table to the directories it had when this table was written. `last_merge` holds
    the input and output directories of the latest compaction.
    """

    schema: dict
    folders: list[str] = field(default_factory=list)
    partition_by: str | None = None
    file_format: str = "parquet"
    built_from: dict[str, list[str]] = field(default_factory=dict)
    sort_by: str | None = None
    last_merge: list[list[str]] | None = None


@dataclass(frozen=True)
class Version:
    """A read-only snapshot of all tables as of one commit. `notes` holds small items of job metadata."""

    spark: SparkSession
    root: str
    number: int = 0
    tables: dict[str, Table] = field(default_factory=dict)
    notes: dict = field(default_factory=dict)

    def __contains__(self, name: str) -> bool:
        return name in self.tables

    def folders(self, name: str) -> list[str]:
        return self.tables[name].folders if name in self else []

    def crowded_partitions(self, name: str, min_folders: int) -> list[date]:
        """Return the dates of partitions fragmented across at least `min_folders` directories."""
        counts = Counter(folder.rpartition("=")[2] for folder in self.folders(name))
        return [
            date.fromisoformat(day)
            for day, count in counts.items()
            if count >= min_folders and day[0].isdigit()
        ]

    def after_merge(self, name: str, folders: list[str]) -> list[str]:
        """Map `folders` from before the table's latest compaction to the directories that now hold their rows."""
        replaced, compacted = name in self and self.tables[name].last_merge or ([], [])
        return (
            compacted + [folder for folder in folders if folder not in replaced]
            if set(replaced) <= set(folders)
            else folders
        )

    def location(self, folder: str) -> str:
        return folder if ":/" in folder else f"{self.root}/{folder}"

    def read(
        self, name: str, default_schema: StructType | str | None = None
    ) -> DataFrame:
        """Read a table. If `default_schema` is given, a missing table reads as empty."""
        if name + LOG_SUFFIX in self:
            raise ValueError(
                f"{name} has logged changes; read it with `transform.read_model` or its `KeyedTable`"
            )
        return self.read_settled(name, default_schema)

    def read_settled(
        self, name: str, default_schema: StructType | str | None = None
    ) -> DataFrame:
        """Read a table's base files, ignoring its change log."""
        if name not in self and default_schema is not None:
            return create_empty_df(self.spark, default_schema)
        return self._scan(name, self.folders(name))

    def read_beyond(self, name: str, seen_folders: Sequence[str]) -> DataFrame:
        """Read a table, skipping the directories in `seen_folders`."""
        return self._scan(name, sorted(set(self.folders(name)) - set(seen_folders)))

    def is_current(self, name: str, source: str) -> bool:
        """Return whether table `name` was built from exactly the current contents of `source`."""
        return name in self and self.tables[name].built_from.get(
            source
        ) == self.folders(source)

    def appended_since(self, name: str, source: str) -> DataFrame | None:
        """Return the rows appended to `source` since `name` was built, or None if changes were not append-only."""
        seen_folders = (
            self.tables[name].built_from.get(source)
            if name in self and source in self
            else None
        )
        if seen_folders is None or not set(seen_folders) <= set(self.folders(source)):
            return None
        return self.read_beyond(source, seen_folders)

    def _scan(self, name: str, folders: Sequence[str]) -> DataFrame:
        if name not in self:
            raise TableNotFoundError(f"no table {name!r} in {self.root}")
        table = self.tables[name]
        schema = StructType.fromJson(table.schema)
        if not folders:
            return create_empty_df(self.spark, schema)
        reader = (
            self.spark.read.format(table.file_format)
            .schema(schema)
            .options(**_READ_OPTIONS[table.file_format])
        )
        if table.partition_by:
            reader = reader.option("basePath", f"{self.root}/{name}")
        return reader.load(list(map(self.location, folders))).select(*schema.names)


@dataclass(frozen=True)
class Transaction(Version):
    """The next, uncommitted version. It reads its own writes, which are invisible to others until commit.

    Different tables may be written from different threads. `written` tracks the paths of new directories.
    """

    written: set[str] = field(default_factory=set)

    def create(
        self,
        name: str,
        schema: StructType,
        partition_by: str | None = None,
        file_format: str = "parquet",
    ):
        """Create an empty table if it does not exist."""
        self.tables.setdefault(
            name, Table(schema.jsonValue(), [], partition_by, file_format)
        )

    def attach(self, name: str, path: str, schema: str) -> None:
        """Register existing Parquet files as a table. The files are never copied or modified."""
        self.tables[name] = Table(
            StructType.fromDDL(schema).jsonValue(),
            [HadoopFileSystem(self.spark, path).qualified(path)],
        )

    def replace(
        self,
        name: str,
        df: DataFrame,
        partition_by: str | None = None,
        sort_by: str | None = None,
    ) -> None:
        """Overwrite a table with `df`. `sort_by` sets the sort order within files for this and later writes.

        A full overwrite does not shuffle by partition column: each task writes a file to every partition it has rows for.
        """
        table = Table(df.schema.jsonValue(), partition_by=partition_by, sort_by=sort_by)
        self.tables[name] = dataclasses.replace(
            table, folders=self._write(name, table, df, gather=False)
        )

    def append(self, name: str, df: DataFrame) -> None:
        """Append `df` to a table, creating the table if it does not exist."""
        self.create(name, df.schema)
        self._set(
            name, folders=self.folders(name) + self._write(name, self.tables[name], df)
        )

    def replace_partitions(
        self, name: str, dates: Iterable[date], df: DataFrame
    ) -> None:
        """Overwrite the partitions for `dates` with `df`, leaving the files of other partitions unchanged."""
        partition_values = {day.isoformat() for day in dates}
        retained = [
            folder
            for folder in self.folders(name)
            if folder.rpartition("=")[2] not in partition_values
        ]
        self._set(name, folders=retained + self._write(name, self.tables[name], df))

    def merge_folders(
        self, name: str, folders: Sequence[str], df: DataFrame, sort_by: str
    ) -> None:
        """Compact `folders` and update downstream tables' lineage. `df` must hold exactly the rows of `folders`."""
        compacted = self._write(
            name, dataclasses.replace(self.tables[name], sort_by=sort_by), df
        )
        self._set(name, last_merge=[list(folders), compacted])
        self._set(name, folders=self.after_merge(name, self.folders(name)))
        for other_name, table in list(self.tables.items()):
            if name in table.built_from:
                self._set(
                    other_name,
                    built_from=table.built_from
                    | {name: self.after_merge(name, table.built_from[name])},
                )

    def hide_column(self, name: str, column: str) -> None:
        """Drop a column from a table's schema without removing it from the data files."""
        remaining_fields = [
            f for f in StructType.fromJson(self.tables[name].schema) if f.name != column
        ]
        self._set(name, schema=StructType(remaining_fields).jsonValue())

    def forget(self, name: str) -> None:
        """Drop a table from this and later versions."""
        self.tables.pop(name, None)

    def mark_built_from(self, name: str, *sources: str) -> None:
        """Record that table `name` is up to date with `sources`."""
        self._set(name, built_from={source: self.folders(source) for source in sources})

    def _set(self, name: str, **fields) -> None:
        self.tables[name] = dataclasses.replace(self.tables[name], **fields)

    def _write(
        self, name: str, table: Table, df: DataFrame, gather: bool = True
    ) -> list[str]:
        folder = f"{name}/write=v{self.number}-{uuid.uuid4().hex[:12]}"
        path = f"{self.root}/{folder}"
        df = df.select(*StructType.fromJson(table.schema).names)
        if table.partition_by and gather:
            # Unlike a repartition, a rebalance splits a skewed partition across as many tasks as needed.
            df = df.hint("rebalance", table.partition_by)
        if table.sort_by:
            df = df.sortWithinPartitions(
                *filter(None, [table.partition_by, table.sort_by])
            )
        df.write.save(
            path,
            table.file_format,
            partitionBy=table.partition_by,
            **_WRITE_OPTIONS[table.file_format],
        )
        self.written.add(path)
        if not table.partition_by:
            return [folder]
        return [
            f"{folder}/{partition}"
            for partition in HadoopFileSystem(self.spark, path).names(
                path, f"{table.partition_by}=*"
            )
        ]


class Warehouse:
    """Versioned tables stored under `root`. The directory is created on the first write."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self._files = HadoopFileSystem(spark, self.root)
        self._versions = f"{self.root}/{VERSIONS_DIR}"
        self._last_seen = 0
        self._written: set[str] = set()

    def current(self) -> Version:
        """Return the latest version, or an empty version 0 if nothing has been committed.

        Manifests are listed once. Later calls only probe for newer numbers, so a long-running stream doesn't slow down.
        """
        number = self._last_seen or _parse_version_number(
            self._files.last_name(self._versions, _MANIFEST_GLOB) or "0"
        )
        while self._files.exists(
            f"{self.root}/{MANIFEST_PATH_TEMPLATE.format(number + 1)}"
        ):
            number += 1
        self._last_seen = number
        return self._version(number) if number else Version(self.spark, self.root)

    def read(
        self, name: str, default_schema: StructType | str | None = None
    ) -> DataFrame:
        """Read a table at the latest version. For consistent reads across tables, reuse one `current()` snapshot."""
        return self.current().read(name, default_schema)

    @contextmanager
    def change(self) -> Iterator[Transaction]:
        """Open a transaction and commit it as one version, unless the block raises or changes nothing."""
        base = self.current()
        change = Transaction(
            self.spark,
            self.root,
            base.number + 1,
            dict(base.tables),
            dict(base.notes),
            self._written,
        )
        yield change
        if (change.tables, change.notes) != (base.tables, base.notes):
            tables = {
                name: dataclasses.asdict(table) for name, table in change.tables.items()
            }
            manifest_json = json.dumps({"tables": tables, "notes": change.notes})
            self._files.create_text(
                f"{self.root}/{MANIFEST_PATH_TEMPLATE.format(change.number)}",
                manifest_json,
            )

    def unused_folders(self, keep_versions: int = 2) -> list[str]:
        """List data directories not referenced by the latest versions, for a storage retention policy to delete.

        A running job's uncommitted directories are also unreferenced, so call this only when no job is writing.
        """
        referenced = {
            "/".join(folder.split("/")[:2])
            for manifest_name in self._files.names(self._versions, _MANIFEST_GLOB)[
                -max(keep_versions, 1) :
            ]
            for table in self._version(
                _parse_version_number(manifest_name)
            ).tables.values()
            for folder in table.folders
        }
        all_folders = (
            f"{name}/{folder}"
            for name in self._files.names(self.root, "[^_]*")
            for folder in self._files.names(f"{self.root}/{name}", "write=*")
        )
        return [
            f"{self.root}/{folder}"
            for folder in all_folders
            if folder not in referenced
        ]

    def free_own_folders(self) -> None:
        """Delete directories written by this instance that the latest version no longer references.

        Call this only when no reader holds an older version. Data from earlier runs is left to `unused_folders`.
        """
        for folder in self._written.intersection(self.unused_folders(keep_versions=1)):
            self._files.remove(folder)

    def _version(self, number: int) -> Version:
        manifest = json.loads(
            self._files.read_text(
                f"{self.root}/{MANIFEST_PATH_TEMPLATE.format(number)}"
            )
        )
        tables = {name: Table(**table) for name, table in manifest["tables"].items()}
        return Version(self.spark, self.root, number, tables, manifest["notes"])


def _parse_version_number(manifest_name: str) -> int:
    return int(manifest_name.removesuffix(".json"))
