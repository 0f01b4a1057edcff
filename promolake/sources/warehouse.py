"""External tables and views in Spark's catalog, with their files under one base path.

Overwriting a folder deletes the old data before the new data is committed. Each load is therefore
written to a new folder (`<base>/<zone>/<table>/v000001`, `v000002` and so on), and the catalog is
updated once the write completes. A failed job leaves the table unchanged, and a job can read the
table it is replacing. Old version folders are never deleted here; `superseded` lists them.
"""

import atexit
import json
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from promolake.descriptions import add_column_comments
from promolake.session import get_checkpoint_dir
from promolake.sources.catalog import Catalog, build_table_definition
from promolake.sources.files import HadoopFileSystem, list_data_files
from promolake.sources.inputs import Input

DETAIL_SALT_BUCKETS = 6

_COMMIT_MARKER = "_complete.json"

_temporary_databases: list[str] = []


class TableNotLoadedError(LookupError):
    """Raised when reading a table that has not been written yet."""


@dataclass(frozen=True)
class Table:
    """Storage configuration for a table. `zone` is the folder for its pipeline stage.

    `lanes` is the number of salt buckets per partition. Rows are rebalanced by partition and salt before
    a write, so that not every task writes a file to every partition. Use 1 for aggregate tables,
    `DETAIL_SALT_BUCKETS` where partitions may be skewed, and None (no shuffle) for single-partition loads.
    """

    name: str
    zone: str
    partition_by: tuple[str, ...] = ()
    file_format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)
    lanes: int | None = 1


@dataclass(frozen=True)
class View:
    """A SQL view definition. `{0}`, `{1}` and so on in the query are placeholders for its sources."""

    name: str
    sources: tuple["Table | View", ...]
    query: str


@dataclass(frozen=True)
class Version:
    """Metadata stored in a table version's commit marker.

    `partitions` maps each partition's folder name to the version folder that contains it. It is
    None for append-only tables. `label` is a writer-supplied load identifier used to detect
    replays. `kept` maps earlier folders to a minimum file size in bytes: files of at least that
    size still belong to the table, while smaller ones have been compacted.
    """

    folder: str
    columns: str
    partitions: dict[str, str] | None
    label: str | None = None
    kept: dict[str, int] = field(default_factory=dict)

    def locations(self, root: str) -> dict[str, str]:
        """Return the path of each partition under the table's root."""
        return {
            partition: f"{root}/{folder}/{partition}"
            for partition, folder in (self.partitions or {}).items()
        }


class Warehouse:
    """A catalog database and its storage location. Concurrent writes to a table are not supported."""

    def __init__(
        self, spark: SparkSession, base_path: str, database: str = "promolake"
    ):
        self.spark = spark
        self.files = HadoopFileSystem(spark, base_path)
        self.base = self.files.root
        self.database = database
        self._catalog = Catalog(spark, database, self.base)
        self._declared: dict[str, tuple[Version, str]] = {}
        self._published: dict[str, str] = {}
        self._written: dict[str, Version] = {}

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse on the cluster's shared storage for the lifetime of the application."""
        folder = HadoopFileSystem(
            spark, get_checkpoint_dir(spark)
        ).create_temporary_folder("promolake_")
        warehouse = cls(spark, folder, database=folder.rpartition("/")[2])
        _temporary_databases.append(warehouse.database)
        return warehouse

    def qualified(self, name: str) -> str:
        return self._catalog.qualified(name)

    def root(self, table: Table) -> str:
        return f"{self.base}/{table.zone}/{table.name}"

    def version(self, table: Table) -> Version | None:
        """Return the latest committed version, or None if the table has never been loaded."""
        if version := self._own_newest(table):
            return version
        for folder in reversed(self._folders(table)):
            if version := self._version_in(table, folder):
                return version
        return None

    def exists(self, table: Table | View) -> bool:
        return (
            all(map(self.exists, table.sources))
            if isinstance(table, View)
            else self.version(table) is not None
        )

    def location(self, table: Table) -> str:
        """Return the path of the latest committed version."""
        return f"{self.root(table)}/{self._required_version(table).folder}"

    def read(self, table: Table | View) -> DataFrame:
        """Read the current contents of a table or view."""
        return self.spark.table(self.refresh(table))

    def replace(
        self, table: Table, df: DataFrame, label: str | None = None
    ) -> DataFrame:
        """Replace the whole table and return the stored result."""
        self._write_version(table, df, {}, label)
        return self.read(table)

    def ensure(self, table: Table, initial_df: DataFrame) -> DataFrame:
        """Read the table, initialising it from `initial_df` if it has never been loaded."""
        return (
            self.read(table) if self.exists(table) else self.replace(table, initial_df)
        )

    def replace_partitions(
        self, table: Table, df: DataFrame, label: str | None = None
    ) -> DataFrame:
        """Replace the partitions present in `df` without rewriting the others, and return the table."""
        current = self.version(table)
        self._write_version(table, df, current.partitions if current else {}, label)
        return self.read(table)

    def open_for_appends(self, table: Table, schema: StructType) -> str:
        """Return the location of an append-only table, creating an empty table on first use."""
        if not self.exists(table):
            self._mark_complete(
                table,
                Version(
                    self._next_folder(table), add_column_comments(schema).toDDL(), None
                ),
            )
        return self.location(table)

    def append(self, table: Table, df: DataFrame, load_id: str) -> None:
        """Append rows in place, idempotently per `load_id`. A retry completes an interrupted append."""
        folder = self.open_for_appends(table, df.schema)
        staging_dir = f"{self.root(table)}/loads/{load_id}"
        self.files.add_once(
            folder,
            staging_dir,
            _build_rebalanced_writer(table, df).save,
            "*=*/" * len(table.partition_by) + "part-*",
        )
        self.refresh(table)

    def compact(self, table: Table, df: DataFrame | None = None) -> None:
        """Compact an append-only table by rewriting its rows, or replacing them with `df` if given."""
        stored_df = self.read(table)
        df = stored_df if df is None else df.to(stored_df.schema)
        self.continue_with(table, _rebalance_with_salt(table, df.hint("rebalance")), {})

    def continue_with(
        self, table: Table, df: DataFrame, retained_folders: dict[str, int]
    ) -> None:
        """Commit a new version of an append-only table from `df` (not repartitioned) and the retained files."""
        folder = self._next_folder(table)
        _build_writer(table, df).save(f"{self.root(table)}/{folder}")
        self._mark_complete(
            table,
            Version(folder, self.version(table).columns, None, kept=retained_folders),
        )
        self.refresh(table)

    def appended_folders(self, table: Table) -> dict[str, int]:
        """Map each folder of an append-only table to the minimum size in bytes of its active files."""
        version = self._required_version(table)
        if version.partitions is not None:
            raise ValueError(f"Table {table.name} is replaced, not appended to")
        return {**version.kept, version.folder: 0}

    def refresh(self, table: Table | View) -> str:
        """Point the catalog at the table's latest committed version and return its qualified name."""
        if isinstance(table, View):
            return self._refresh_view(table)
        version = self._required_version(table)
        root = self.root(table)
        registered_version, external_table = self._declared.get(
            table.name, (None, None)
        )
        if registered_version != version:
            layout = table.file_format, table.options, table.partition_by
            definition = build_table_definition(
                version.columns, f"{root}/{version.folder}", *layout
            )
            retained = {
                build_table_definition(
                    version.columns, f"{root}/{folder}", *layout
                ): min_bytes
                for folder, min_bytes in version.kept.items()
            }
            external_table = self._catalog.publish_files(
                table.name, definition, version.locations(root), retained
            )
            self._declared[table.name] = version, external_table
        if version.partitions is None:
            if table.partition_by:
                self.spark.catalog.recoverPartitions(external_table)
            self.spark.catalog.refreshTable(external_table)
        return self.qualified(table.name)

    def attach(self, source: Input, data_dir: str) -> str:
        """Register an input in place as an external table and return its qualified name."""
        location = HadoopFileSystem(self.spark, source.path(data_dir)).root
        self._catalog.publish_files(
            source.name,
            build_table_definition(source.ddl, location, "parquet", {}, ()),
            {},
            {},
        )
        return self.qualified(source.name)

    def publish_view(self, name: str, query: str, columns: Sequence[str] = ()) -> str:
        """Create or update a view and return its qualified name. Pass `columns` to add column comments."""
        return self._catalog.publish_view(name, query, columns)

    def superseded(self, table: Table) -> list[str]:
        """List old paths the table no longer references, for the storage retention policy to expire.

        For a version that still contains a current partition, only its replaced partitions are listed.
        For one that still contains retained large files, only its compacted small files are listed.
        """
        current = self._required_version(table)
        root = self.root(table)
        partition_versions = current.partitions or {}
        stale_paths = []
        for folder in self._folders(table):
            if folder == current.folder:
                break
            if folder in current.kept:
                compacted_files = list_data_files(
                    self.spark, f"{root}/{folder}"
                ).filter(F.col("n_bytes") < current.kept[folder])
                stale_paths += sorted(
                    unquote(file.path) for file in compacted_files.toLocalIterator()
                )
                continue
            if folder not in partition_versions.values():
                stale_paths.append(f"{root}/{folder}")
                continue
            written_partitions = [
                partition
                for partition, version_folder in self._version_in(
                    table, folder
                ).partitions.items()
                if version_folder == folder
            ]
            stale_paths += [
                f"{root}/{folder}/{partition}"
                for partition in written_partitions
                if partition_versions[partition] != folder
            ]
        return stale_paths

    def all_superseded(self) -> list[str]:
        """List the superseded paths of every table under the base path."""
        roots = {
            tuple(path.split("/")[:2])
            for path in self.files.matching(self.base, "*/*/v[0-9]*")
        }
        tables = [Table(name, zone) for zone, name in sorted(roots)]
        return [
            folder
            for table in tables
            if self.exists(table)
            for folder in self.superseded(table)
        ]

    def _refresh_view(self, view: View) -> str:
        is_new = view.name not in self._published
        if is_new and not self.exists(view):
            raise TableNotLoadedError(
                f"Table {view.name} has not been loaded under {self.base}"
            )
        query = view.query.format(*map(self.refresh, view.sources))
        if is_new:
            self._published[view.name] = self.publish_view(view.name, query)
        return self._published[view.name]

    def _own_newest(self, table: Table) -> Version | None:
        """Return this instance's last commit if still the latest, so streams avoid listing every batch's folder."""
        version = self._written.get(table.name)
        if version is None or self.files.exists(
            f"{self.root(table)}/{_next_version_folder(version.folder)}"
        ):
            return None
        return version

    def _version_in(self, table: Table, folder: str) -> Version | None:
        marker_path = f"{self.root(table)}/{folder}/{_COMMIT_MARKER}"
        return (
            Version(**json.loads(self.files.read_text(marker_path)))
            if self.files.exists(marker_path)
            else None
        )

    def _required_version(self, table: Table) -> Version:
        version = self.version(table)
        if version is None:
            raise TableNotLoadedError(
                f"Table {table.name} has not been loaded under {self.base}"
            )
        return version

    def _folders(self, table: Table) -> list[str]:
        names = self.files.names_in(self.root(table))
        return sorted(
            (name for name in names if name[0] == "v" and name[1:].isdigit()),
            key=_parse_version_number,
        )

    def _next_folder(self, table: Table) -> str:
        latest = self._own_newest(table)
        return _next_version_folder(
            latest.folder
            if latest
            else max(self._folders(table), key=_parse_version_number, default="v0")
        )

    def _write_version(
        self,
        table: Table,
        df: DataFrame,
        existing_partitions: Mapping[str, str],
        label: str | None,
    ) -> None:
        folder = self._next_folder(table)
        path = f"{self.root(table)}/{folder}"
        _build_rebalanced_writer(table, df).mode("errorifexists").save(path)
        pattern = "/".join(f"{column}=*" for column in table.partition_by)
        written_partitions = dict.fromkeys(
            self.files.matching(path, pattern) if pattern else [], folder
        )
        self._mark_complete(
            table,
            Version(
                folder,
                add_column_comments(df.schema).toDDL(),
                {**existing_partitions, **written_partitions},
                label,
            ),
        )

    def _mark_complete(self, table: Table, version: Version) -> None:
        self.files.create_text(
            f"{self.root(table)}/{version.folder}/{_COMMIT_MARKER}",
            json.dumps(asdict(version)),
        )
        self._written[table.name] = version


@atexit.register
def drop_temporary_warehouses() -> None:
    """Drop the temporary warehouses created by this process, invalidating DataFrames that read from them."""
    spark = SparkSession.getActiveSession()
    while spark is not None and _temporary_databases:
        spark.sql(f"DROP DATABASE IF EXISTS `{_temporary_databases.pop()}` CASCADE")


def _build_rebalanced_writer(table: Table, df: DataFrame) -> DataFrameWriter:
    return _build_writer(table, _rebalance_with_salt(table, df))


def _rebalance_with_salt(table: Table, df: DataFrame) -> DataFrame:
    if not (table.partition_by and table.lanes):
        return df
    # Rebalancing coalesces small salt buckets into one task and splits large ones across several.
    salt = F.spark_partition_id() % table.lanes
    return (
        df.withColumn("_lane", salt)
        .hint("rebalance", *table.partition_by, "_lane")
        .drop("_lane")
    )


def _build_writer(table: Table, df: DataFrame) -> DataFrameWriter:
    writer = df.write.format(table.file_format).options(**table.options)
    return writer.partitionBy(*table.partition_by) if table.partition_by else writer


def _parse_version_number(folder: str) -> int:
    return int(folder[1:])


def _next_version_folder(folder: str) -> str:
    return f"v{_parse_version_number(folder) + 1:06d}"
