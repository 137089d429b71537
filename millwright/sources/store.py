"""A versioned store of Parquet tables in a job's output folder, with atomic multi-table commits.

Every write goes to a new subfolder, and a small JSON manifest, committed last, lists the subfolders
that make up each table::

    <folder>/versions/0000000002.json
    <folder>/<table>/write=<id>/[<partition column>=<value>/]part-*.parquet

A job that fails partway therefore leaves no visible changes, and a rerun replaces its output
without deleting anything. One writer per folder is assumed; concurrent reads are safe.
"""

from __future__ import annotations

import json
import re
from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from copy import deepcopy
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from millwright.sources.files import HadoopFileSystem

# Placeholder partition value for unpartitioned tables.
_UNPARTITIONED = ""
_SMALL_WRITE_BYTES = 128 * 2**20


class Store:
    """A snapshot of an output folder at a committed version, by default the latest.

    ``version`` is 0 until the first commit. ``notes`` holds small JSON metadata committed with
    the tables, such as settings or the last micro-batch applied.
    """

    def __init__(
        self, spark: SparkSession, folder: str, version: int | None = None
    ) -> None:
        self.spark, self.folder = spark, folder
        self._files = HadoopFileSystem(spark, folder)
        if version is None:
            latest_manifest = self._files.last_name(f"{folder}/versions")
            version = (
                int(latest_manifest.removesuffix(".json")) if latest_manifest else 0
            )
        self._load(version)

    def __contains__(self, table: str) -> bool:
        return table in self._tables

    @property
    def tables(self) -> list[str]:
        """The sorted table names."""
        return sorted(self._tables)

    def partitions(self, table: str) -> list[str]:
        """Return a table's partition values as sorted strings."""
        return sorted(self._tables[table]["folders"]) if table in self else []

    def read(self, table: str, partitions: Collection[str] | None = None) -> DataFrame:
        """Read a table, optionally limited to the given partitions."""
        if table not in self:
            raise FileNotFoundError(f"no table {table} is published in {self.folder}")
        folders = self._tables[table]["folders"]
        selected = folders if partitions is None else set(partitions)
        return self._read(
            table, [path for value in selected for path in folders.get(value, [])]
        )

    def refresh(self) -> bool:
        """Load the latest version and return whether the version changed."""
        latest = self.version
        while self._files.exists(self._version_file(latest + 1)):
            latest += 1
        if changed := latest > self.version:
            self._load(latest)
        return changed

    def superseded(self) -> list[str]:
        """List the subfolders of this version's tables that only older versions or failed runs used.

        They are left for the operator to delete once those versions have no readers. Note that
        in a model folder an older version may still be the one being served.
        """
        unreferenced = []
        for table, entry in self._tables.items():
            referenced = {
                path.split("/")[0]
                for paths in entry["folders"].values()
                for path in paths
            }
            for write_dir in self._files.names(f"{self.folder}/{table}"):
                if (
                    0 < _parse_write_version(write_dir) <= self.version
                    and write_dir not in referenced
                ):
                    unreferenced.append(f"{self.folder}/{table}/{write_dir}")
        return unreferenced

    def compact(self, table: str) -> None:
        """Rewrite a table to compact the small files left by repeated appends."""
        entry = self._tables[table]
        with self.update() as draft:
            draft.replace(
                table, self.read(table), entry["partition_by"], entry["format"]
            )

    @contextmanager
    def update(self, fresh: bool = False) -> Iterator[Draft]:
        """Yield a draft of the next version and commit it if the block succeeds.

        The draft inherits this version's tables and notes, or starts empty if ``fresh`` is set.
        """
        draft = Draft(self, fresh)
        yield draft
        manifest = json.dumps({"tables": draft._tables, "notes": draft.notes})
        self._files.publish_text(self._version_file(draft.version), manifest)
        self._load(draft.version)

    def _read(self, table: str, subfolders: Sequence[str]) -> DataFrame:
        entry = self._tables[table]
        base_path = f"{self.folder}/{table}"
        schema = StructType.fromJson(entry["schema"])
        if not subfolders:
            return self.spark.createDataFrame([], schema).limit(0)
        reader = (
            self.spark.read.format(entry["format"])
            .schema(schema)
            .option("basePath", base_path)
        )
        return reader.load([f"{base_path}/{path}" for path in subfolders]).drop("write")

    def _version_file(self, version: int) -> str:
        return f"{self.folder}/versions/{version:010d}.json"

    def _load(self, version: int) -> None:
        manifest = (
            json.loads(self._files.read_text(self._version_file(version)))
            if version
            else {}
        )
        self.version = version
        self.notes: dict = manifest.get("notes", {})
        self._tables: dict = manifest.get("tables", {})


class Draft(Store):
    """The uncommitted next version of a store. Reads see the draft's own writes."""

    def __init__(self, base: Store, fresh: bool) -> None:
        super().__init__(base.spark, base.folder, version=0)
        self.version = base.version + 1
        if not fresh:
            self.notes = deepcopy(base.notes)
            self._tables = deepcopy(base._tables)

    def replace(
        self,
        table: str,
        rows: DataFrame,
        partition_by: str | None = None,
        file_format: str = "parquet",
    ) -> None:
        """Overwrite the entire table with ``rows``."""
        self._tables.pop(table, None)
        self.append(table, rows, partition_by, file_format)

    def replace_partitions(
        self,
        table: str,
        rows: DataFrame,
        partition_by: str | None,
        partitions: Collection[str],
    ) -> None:
        """Drop the given partitions and append ``rows``, keeping the data in other partitions."""
        for value in set(partitions) & set(self.partitions(table)):
            del self._tables[table]["folders"][value]
        self.append(table, rows, partition_by)

    def upsert(
        self,
        table: str,
        rows: DataFrame,
        keys: Sequence[str],
        partition_by: str | None = None,
    ) -> None:
        """Upsert ``rows`` into the table on ``keys``. ``rows`` is evaluated more than once."""
        partitions = []
        if table in self:
            partitions = (
                collect_partition_values(rows, partition_by)
                if partition_by
                else [_UNPARTITIONED]
            )
            unchanged_df = self.read(table, partitions).join(
                rows, list(keys), "left_anti"
            )
            rows = rows.unionByName(unchanged_df)
        self.replace_partitions(table, rows, partition_by, partitions)

    def append(
        self,
        table: str,
        rows: DataFrame,
        partition_by: str | None = None,
        file_format: str = "parquet",
        **options: bool | str,
    ) -> None:
        """Append ``rows`` to the table, passing ``options`` to the DataFrame writer.

        ``partition_by`` must name a non-null date, integer or boolean column.
        """
        layout = {"format": file_format, "partition_by": partition_by, "folders": {}}
        entry = self._tables.setdefault(
            table, {"schema": rows.schema.jsonValue(), **layout}
        )
        expected_types = {
            f.name: f.dataType.simpleString()
            for f in StructType.fromJson(entry["schema"])
        }
        if dict(rows.dtypes) != expected_types:
            raise ValueError(
                f"the rows do not have the columns of table {table}: {expected_types}"
            )
        if partition_by != entry["partition_by"]:
            raise ValueError(f"table {table} is partitioned by {entry['partition_by']}")

        write_dir = self.new_write()
        path = f"{self.folder}/{table}/{write_dir}"
        if partition_by is None:
            rows.write.format(entry["format"]).save(path, **options)
            entry["folders"].setdefault(_UNPARTITIONED, []).append(write_dir)
            return
        if expected_types[partition_by] == "date":
            # Avoid writing one small file per task and date. Rebalancing colocates each date's
            # rows but still splits a date that is too large for one task.
            rows = rows.hint("rebalance", partition_by)
        rows.write.format(entry["format"]).partitionBy(partition_by).save(
            path, **options
        )
        for name in self._files.names(path):
            entry["folders"].setdefault(name.partition("=")[2], []).append(
                f"{write_dir}/{name}"
            )

    def merge_small_writes(self, table: str, after: int) -> None:
        """Compact each partition's small writes newer than version ``after`` into one write."""
        entry, paths_to_merge = self._tables[table], []

        def is_small(path: str) -> bool:
            return (
                self._files.size(f"{self.folder}/{table}/{path}") < _SMALL_WRITE_BYTES
            )

        for paths in entry["folders"].values():
            small_paths = [
                path
                for path in paths
                if _parse_write_version(path) > after and is_small(path)
            ]
            if len(small_paths) > 1:
                paths_to_merge += small_paths
                paths[:] = [path for path in paths if path not in small_paths]
        if paths_to_merge:
            entry["folders"] = {
                value: paths for value, paths in entry["folders"].items() if paths
            }
            self.append(
                table,
                self._read(table, paths_to_merge).hint("rebalance"),
                entry["partition_by"],
            )

    def new_write(self) -> str:
        """Generate a subfolder name that is unique across attempts to write this version."""
        return f"write=v{self.version}-{uuid4().hex[:12]}"


def _parse_write_version(write_dir: str) -> int:
    """Parse the version from a write subfolder's name, or return 0 if the name does not match."""
    match = re.match(r"write=v(\d+)-", write_dir)
    return int(match[1]) if match else 0


def save_table(rows: DataFrame, folder: str, table: str) -> DataFrame:
    """Overwrite one table of a store with ``rows``, commit, and read the table back."""
    store = Store(rows.sparkSession, folder)
    with store.update() as draft:
        draft.replace(table, rows)
    return store.read(table)


def collect_partition_values(rows: DataFrame, column: str) -> list[str]:
    """Collect the distinct values of ``column`` as the partition strings that ``Store`` expects."""
    values_df = rows.select(column).distinct().select(F.col(column).cast("string"))
    return [value for (value,) in values_df.collect()]
