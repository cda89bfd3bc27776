"""Versioned Parquet tables under one warehouse root directory, named ``<layer>.<table>``.

Overwriting a Parquet directory is not atomic, and a failure would leave readers with an empty table.
Instead, every write goes to a new directory, and a small snapshot file records which directories are current.
Readers see either all the tables of a load or none. Data is never overwritten, and loads never delete anything.
"""

from __future__ import annotations

import threading
import uuid
from collections.abc import Callable, Iterable, Mapping
from dataclasses import asdict, dataclass, field, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from starloom.functions.columns import fill_null
from starloom.sources.filesystem import Folder
from starloom.sources.journal import Journal
from starloom.sources.scratch import new_scratch_path
from starloom.sources.sizes import count_parquet_rows
from starloom.sources.tables import from_records
from starloom.sources.views import has_views, switch_views

SNAPSHOTS_DIR = "_snapshots"

# Approximate on-disk size of the data that one task can sort in memory.
SORTED_BYTES_PER_TASK = 16 << 20

# Spark's directory name for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class TableVersion:
    """One version of a table: its schema and its data directories, relative to the warehouse root.

    The other fields are metadata committed together with the data. ``last_batch`` is the most recently
    applied batch, and ``batches`` holds the row count of every change batch so far, to distinguish a
    replayed batch from a new or late one. ``load_id`` uniquely identifies the write, and ``sources``
    records lineage by mapping each input to its load ID or fingerprint.
    """

    schema: str
    folders: list[str] = field(default_factory=list)
    partition_by: str | None = None
    last_batch: int | None = None
    batches: dict[str, int] = field(default_factory=dict)
    load_id: str | None = None
    sources: dict[str, str | None] = field(default_factory=dict)

    def writes(self) -> list[TableVersion]:
        """Split this version into one version per write, oldest first."""
        folders_by_load: dict[str, list[str]] = {}
        for folder in self.folders:
            folders_by_load.setdefault(_get_load_folder(folder), []).append(folder)
        return [replace(self, folders=folders) for folders in folders_by_load.values()]

    def partitions(self) -> set[str]:
        """Return the values of the non-empty partitions, in the format that ``split`` accepts."""
        return {folder.rpartition("=")[2] for folder in self.folders}

    def narrowed(self, columns: Iterable[str]) -> TableVersion:
        """Return a version over the same files with its schema projected to the given columns."""
        schema = StructType.fromDDL(self.schema)
        return replace(
            self,
            schema=", ".join(
                f"{name} {schema[name].dataType.simpleString()}" for name in columns
            ),
        )

    def plus(self, other: TableVersion | None) -> TableVersion:
        """Return the union of this version's data and another's, keeping this version's metadata."""
        return replace(self, folders=[*(other.folders if other else []), *self.folders])

    def split(
        self, partition_values: Iterable[object]
    ) -> tuple[TableVersion, TableVersion]:
        """Split this version into the partitions that match the given values and the remaining ones."""
        partition_names = {
            f"{self.partition_by}={_NULL_PARTITION if value is None else value}"
            for value in partition_values
        }
        matched = [
            folder
            for folder in self.folders
            if folder.rpartition("/")[2] in partition_names
        ]
        unmatched = [
            folder
            for folder in self.folders
            if folder.rpartition("/")[2] not in partition_names
        ]
        return replace(self, folders=matched), replace(self, folders=unmatched)


def _get_load_folder(folder: str) -> str:
    """Return the ``<layer>/<table>/load=<id>`` prefix, without any partition subdirectory."""
    return "/".join(folder.split("/")[:3])


def _to_ddl(df: DataFrame) -> str:
    return ", ".join(f"{name} {data_type}" for name, data_type in df.dtypes)


class Warehouse:
    """Reads, writes and publishes the tables under ``root``.

    ``catalog_prefix`` is prepended to the layer names in the Spark catalog, so that several
    warehouses can share one catalog.
    """

    def __init__(self, spark: SparkSession, root: str, catalog_prefix: str = ""):
        self.spark = spark
        self.root = Folder(spark, root).path
        self.catalog_prefix = catalog_prefix
        self._snapshots = Journal(spark, f"{self.root}/{SNAPSHOTS_DIR}")
        self._lock = threading.RLock()
        self._written: set[str] = set()

    @classmethod
    def trial(cls, spark: SparkSession) -> Warehouse:
        """Create an empty, temporary warehouse on shared scratch storage that lasts until the application exits."""
        return cls(
            spark,
            new_scratch_path(spark, "warehouse"),
            f"trial_{uuid.uuid4().hex[:8]}_",
        )

    def snapshot(self) -> dict[str, TableVersion]:
        """Return a consistent snapshot of the published version of every table."""
        with self._lock:
            return {
                name: TableVersion(**entry)
                for name, entry in self._snapshots.latest().items()
            }

    def table(self, name: str) -> DataFrame:
        """A published table, such as ``silver.crm_cust_info``."""
        version = self.snapshot().get(name)
        if version is None:
            raise LookupError(f"The warehouse at {self.root} has no table {name}")
        return self.read(version)

    def read(self, version: TableVersion) -> DataFrame:
        """Read a table version, whether or not it is published."""
        if not version.folders:
            return from_records(self.spark, [], version.schema)
        reader = self.spark.read.schema(version.schema)
        if version.partition_by:
            reader = reader.option("basePath", self._base_path(version))
        df = reader.parquet(*(f"{self.root}/{folder}" for folder in version.folders))
        return (
            df.select(StructType.fromDDL(version.schema).names)
            if version.partition_by
            else df
        )

    def count(self, version: TableVersion) -> int:
        """Return the row count of a table version."""
        return count_parquet_rows(self.read(version))

    def _base_path(self, version: TableVersion) -> str:
        return f"{self.root}/{version.folders[0].partition('/load=')[0]}"

    def write(
        self,
        name: str,
        df: DataFrame,
        partition_by: str | None = None,
        rows_per_file: int | None = None,
    ) -> TableVersion:
        """Write a DataFrame to a new directory of the table. It is not visible to readers until published."""
        load_id = uuid.uuid4().hex
        folder = f"{name.replace('.', '/')}/load=v{load_id}"
        self._written.add(folder)
        writer = (
            df.write.option("maxRecordsPerFile", rows_per_file)
            if rows_per_file
            else df.write
        )
        writer.parquet(
            f"{self.root}/{folder}", partitionBy=partition_by, compression="zstd"
        )
        if partition_by is None:
            return TableVersion(_to_ddl(df), [folder], load_id=load_id)
        partitions = Folder(self.spark, f"{self.root}/{folder}").names(
            f"{partition_by}=*"
        )
        return TableVersion(
            _to_ddl(df),
            [f"{folder}/{partition}" for partition in partitions],
            partition_by,
            load_id=load_id,
        )

    def write_revised(
        self,
        version: TableVersion,
        filter_fn: Callable[[DataFrame], DataFrame],
        new_rows_df: DataFrame,
        write_fn: Callable[[DataFrame], TableVersion],
    ) -> TableVersion:
        """Rewrite a partitioned version with ``write_fn``, applying ``filter_fn`` and appending ``new_rows_df``.

        A partitioned write sorts each task's rows, and a full input split of compressed files would spill. To avoid
        this, the directories are rewritten in size-limited chunks, each of which Spark distributes across the cores.
        """
        root = Folder(self.spark, self.root)
        chunks = [[]]
        chunk_bytes = 0
        max_chunk_bytes = (
            SORTED_BYTES_PER_TASK * self.spark.sparkContext.defaultParallelism
        )
        for folder in version.folders:
            folder_bytes = root.size(folder)
            if chunk_bytes and chunk_bytes + folder_bytes > max_chunk_bytes:
                chunks.append([])
                chunk_bytes = 0
            chunks[-1].append(folder)
            chunk_bytes += folder_bytes
        first_df, *remaining_dfs = (
            filter_fn(self.read(replace(version, folders=folders)))
            for folders in chunks
        )
        return reduce(
            TableVersion.plus,
            map(write_fn, [first_df.unionByName(new_rows_df), *remaining_dfs]),
        )

    def write_gated(
        self,
        name: str,
        df: DataFrame,
        is_valid: Column,
        accepted_columns: list[str],
        rejected_columns: list[str],
    ) -> tuple[TableVersion, TableVersion]:
        """Write accepted and rejected rows in a single pass, and return a version for each with its own columns."""
        # The writer sorts by the partition column, and booleans sort several times faster than strings.
        flagged_df = df.withColumn("accepted", fill_null(is_valid, False))
        accepted, rejected = self.write(name, flagged_df, "accepted").split(["true"])
        return (
            TableVersion(
                _to_ddl(df.select(accepted_columns)),
                accepted.folders,
                load_id=accepted.load_id,
            ),
            TableVersion(
                _to_ddl(df.select(rejected_columns)),
                rejected.folders,
                load_id=rejected.load_id,
            ),
        )

    def publish(self, versions: Mapping[str, TableVersion]) -> None:
        """Atomically commit these versions as current. Other tables are unchanged."""
        with self._lock:
            tables = self.snapshot() | dict(versions)
            self._snapshots.append(
                {name: asdict(version) for name, version in tables.items()}
            )

    def publish_with_views(self, versions: Mapping[str, TableVersion]) -> None:
        """Publish versions and update the gold views and any other existing views. A failure rolls back both."""
        with self._lock:
            affected_layers = {name.partition(".")[0] for name in versions}
            view_layers = [
                name
                for name in affected_layers
                if name == "gold" or has_views(self.spark, self.qualified(name))
            ]
            previous_versions = {
                name: TableVersion(version.schema) for name, version in versions.items()
            } | self.snapshot()
            try:
                for layer in view_layers:
                    self._show(layer, previous_versions | dict(versions))
                self.publish(versions)
            except Exception:
                for layer in view_layers:
                    self._show(layer, previous_versions | self.snapshot())
                raise

    def refresh(self, name: str, df: DataFrame) -> DataFrame:
        """Fully refresh a table and return it. On failure, the previous version stays current."""
        self.publish({name: self.write(name, df)})
        return self.table(name)

    def rewritten(self, name: str, version: TableVersion) -> TableVersion:
        """Rewrite a version into new, well-sized files and return it without publishing."""
        df = self.read(version)
        partition_by = (
            version.partition_by if version.partition_by in df.columns else None
        )
        rebalance_columns = [col(partition_by)] if partition_by else []
        folders = self.write(
            name, df.hint("rebalance", *rebalance_columns), partition_by
        ).folders
        return replace(version, folders=folders, partition_by=partition_by)

    def compact(self, name: str) -> None:
        """Compact the small files left by appends into well-sized files. The table's data is unchanged."""
        with self._lock:
            self.publish({name: self.rewritten(name, self.snapshot()[name])})

    def unused_folders(
        self, retained_versions: Iterable[TableVersion] = ()
    ) -> list[str]:
        """List the load directories that neither the current snapshot nor ``retained_versions`` references."""
        versions = [*self.snapshot().values(), *retained_versions]
        referenced_folders = {
            _get_load_folder(folder)
            for version in versions
            for folder in version.folders
        }
        load_folders = Folder(self.spark, self.root).names("*/*/load=*")
        return [
            f"{self.root}/{folder}"
            for folder in load_folders
            if folder not in referenced_folders
        ]

    def discard_own_unused(self) -> None:
        """Delete directories written by this instance that are no longer current. Others are never deleted."""
        with self._lock:
            referenced_folders = {
                _get_load_folder(folder)
                for version in self.snapshot().values()
                for folder in version.folders
            }
            for folder in self._written - referenced_folders:
                Folder(self.spark, self.root).remove(folder)
            self._written &= referenced_folders

    def create_empty(self, name: str, template_df: DataFrame) -> None:
        """Publish an empty table with the schema of ``template_df``, unless the table already exists."""
        with self._lock:
            if name not in self.snapshot():
                self.publish({name: TableVersion(_to_ddl(template_df))})

    def create_views(self, layer: str) -> None:
        """Create or replace a catalog view for each table of a layer, all from the same snapshot."""
        with self._lock:
            self._show(layer, self.snapshot())

    def define_view(self, name: str, query: str) -> None:
        """Create or replace the view ``<layer>.<view>`` from a query over other views.

        The query must reference them by their ``qualified`` names. The view is not materialized, so it stays current.
        """
        self._create_database(name.partition(".")[0])
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.qualified(name)} AS {query}")

    def qualified(self, name: str) -> str:
        """Return the catalog name of a layer or of a table's view."""
        return f"{self.catalog_prefix}{name}"

    def view(self, name: str) -> DataFrame:
        """Read a view using its current catalog definition."""
        return self.spark.table(self.qualified(name))

    def _create_database(self, layer: str) -> None:
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.qualified(layer)} LOCATION '{self.root}/_catalog/{layer}'"
        )

    def _show(self, layer: str, versions: Mapping[str, TableVersion]) -> None:
        self._create_database(layer)
        table_names = sorted(name for name in versions if name.startswith(f"{layer}."))
        if table_names:
            queries = {
                name.partition(".")[2]: self._select(versions[name])
                for name in table_names
            }
            switch_views(self.spark, self.qualified(layer), queries)

    def _select(self, version: TableVersion) -> str:
        schema = StructType.fromDDL(version.schema)
        if not version.folders:
            null_columns = ", ".join(
                f"CAST(NULL AS {column.dataType.simpleString()}) AS {column.name}"
                for column in schema
            )
            return f"SELECT {null_columns} WHERE false"
        options = (
            f" WITH (basePath = '{self._base_path(version)}')"
            if version.partition_by
            else ""
        )
        folder_glob = (
            version.folders[0]
            if len(version.folders) == 1
            else "{" + ",".join(version.folders) + "}"
        )
        return f"SELECT {', '.join(schema.names)} FROM parquet.`{self.root}/{folder_glob}`{options}"
