"""An output folder of Parquet tables with atomic multi-table commits.

Every write goes to a new folder, and a small numbered release manifest lists the folders that make
up each table. Creating the manifest is the only step visible to readers. A job that fails earlier
leaves the previous release intact and is safe to rerun. Nothing is overwritten, so readers of an
older release keep a consistent snapshot until that release is expired.

    <root>/_releases/0000000002.json
    <root>/<table>/read-by-name.parquet
    <root>/<table>/_writes/[<partition column>=<value>/]write_id=<id>/part-*.parquet

Reading a table's folder by path would combine the data of all releases. To make such a read fail,
the data lives in ``_writes``, which readers skip, next to a guard file that isn't valid Parquet.
"""

import json
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import asdict, dataclass, field
from posixpath import dirname
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from funnelmart.sources.files import Folder, OwnedFolder
from funnelmart.sources.scratch import create_scratch_folder

# Once a table has this many upserts, or a partition this many appends, they are compacted into one.
# The base data is rewritten only if their combined size is at least as large as its own.
MAX_WRITES = 16

_PATH_READ_GUARD_FILE = "read-by-name.parquet"
_PATH_READ_GUARD_TEXT = (
    "This folder holds several releases. Read the table by name, not by path.\n"
)


@dataclass
class _Table:
    schema: dict[str, Any]
    partition_by: str | None = None
    folders: list[str] = field(default_factory=list)
    patches: list[str] = field(default_factory=list)
    key: list[str] = field(default_factory=list)

    def by_partition(self) -> Iterable[list[str]]:
        """Group the table's folders by partition, oldest first."""
        groups = defaultdict(list)
        for folder in self.folders:
            groups[dirname(folder)].append(folder)
        return groups.values()

    def newest_sql(self, versions: str) -> str:
        """Build SQL selecting the row ``versions`` not superseded by later ``{patches}``."""
        quoted_keys = [f"`{name}`" for name in self.key]
        return f"""
            SELECT versions.* FROM {versions} AS versions
            LEFT JOIN (
                SELECT {", ".join(quoted_keys)}, max(_patch) AS _newest FROM {{patches}} GROUP BY ALL
            ) AS newest ON {" AND ".join(f"versions.{name} <=> newest.{name}" for name in quoted_keys)}
            WHERE _patch <=> _newest"""

    def current_sql(self) -> str:
        """Build the merge-on-read SQL that applies ``{patches}`` to the base ``{rows}``."""
        if not self.patches:
            return "SELECT * FROM {rows}"
        base_sql = "SELECT *, false AS _gone, NULL AS _patch FROM {rows}"
        latest_sql = self.newest_sql(
            f"({base_sql} UNION ALL SELECT * FROM {{patches}})"
        )
        return f"SELECT * EXCEPT (_gone, _patch) FROM ({latest_sql}) WHERE NOT _gone"


class Warehouse:
    """A snapshot of the tables under ``root``, as of the latest release at construction time.

    Changes are visible to this instance immediately, and to other readers after ``commit``. A
    folder supports one writer at a time; a stale writer fails at ``commit``. Without a ``root``,
    tables are stored in a scratch folder for the lifetime of the application.

    Attributes:
        release: The release number, or 0 before the first commit.
        notes: Small metadata values that jobs commit with their tables, such as their progress.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = root or create_scratch_folder(spark, "tables")
        self._releases = Folder(spark, f"{self.root}/_releases")
        latest_manifest = self._releases.last_name("*.json")
        self._committed = (
            self._releases.read_text(latest_manifest) if latest_manifest else "{}"
        )
        self.roll_back()
        # Maps each folder written by this instance to the last release that may reference it.
        self._written: dict[OwnedFolder, int] = {}

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def __iter__(self) -> Iterator[str]:
        return iter(list(self._tables))

    def read(self, name: str) -> DataFrame:
        """Return the current rows of a table."""
        if name not in self:
            raise KeyError(f"no table {name} has been published under {self.root}")
        table = self._tables[name]
        base_df = self._scan(name, table.folders)
        if not table.patches:
            return base_df
        patches_df = self._scan_patches(name, table.patches)
        return self.spark.sql(table.current_sql(), rows=base_df, patches=patches_df)

    def replace(
        self, name: str, rows: DataFrame, partition_by: str | None = None
    ) -> None:
        """Overwrite the table with ``rows``."""
        folders = self._write(name, rows, partition_by)
        self._tables[name] = _Table(rows.schema.jsonValue(), partition_by, folders)

    def append(
        self, name: str, rows: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Append ``rows``, partitioned by ``partition_by`` if given, and return them as stored."""
        new_folders = self._write(name, rows, partition_by)
        to_compact = []
        table = self._tables.setdefault(
            name, _Table(rows.schema.jsonValue(), partition_by)
        )
        table.folders += new_folders
        for folders in table.by_partition():
            if len(folders) >= MAX_WRITES:
                to_compact += (
                    folders
                    if self._outweigh(name, folders[1:], folders[:1])
                    else folders[1:]
                )
        self._merge_folders(name, to_compact)
        return self._scan(name, new_folders)

    def replace_partitions(
        self, name: str, rows: DataFrame, partition_by: str, values: Iterable[Any]
    ) -> None:
        """Overwrite the partitions listed in ``values`` (dates or numbers) with ``rows``."""
        if name in self:
            table = self._tables[name]
            prefixes = tuple(f"{partition_by}={value}/" for value in values)
            table.folders = [
                folder for folder in table.folders if not folder.startswith(prefixes)
            ]
        self.append(name, rows, partition_by)

    def upsert(
        self,
        name: str,
        rows: DataFrame,
        key: Sequence[str],
        withdrawn: DataFrame | None = None,
    ) -> None:
        """Upsert ``rows``, replacing all stored rows with the same key (null-safe equality).

        Stored rows for the keys in ``withdrawn`` are deleted even if ``rows`` has no replacement.
        Only the changes are written. The table is rewritten once they outgrow its base data.
        """
        if name not in self:
            self.replace(name, rows)
            return
        table = self._tables[name]
        if table.patches and table.key != list(key):
            raise ValueError(
                f"table {name} is merged by {table.key}, not by {list(key)}"
            )
        table.key = list(key)
        patch_df = rows.select(
            *StructType.fromJson(table.schema).names, lit(False).alias("_gone")
        )
        if withdrawn is not None:
            tombstones_df = withdrawn.select(*key, lit(True).alias("_gone"))
            patch_df = patch_df.unionByName(tombstones_df, allowMissingColumns=True)
        self._add_patch(name, patch_df)
        if len(table.patches) >= MAX_WRITES:
            self._merge_patches(name)

    def compact(self, name: str) -> None:
        """Merge a table's upserts into its base data, or rewrite its fragmented partitions."""
        table = self._tables[name]
        if table.patches:
            self.replace(name, self.read(name), table.partition_by)
            return
        fragmented = (folders for folders in table.by_partition() if len(folders) > 1)
        self._merge_folders(
            name, [folder for folders in fragmented for folder in folders]
        )

    def commit(self, **notes: Any) -> None:
        """Atomically commit all pending changes, along with ``notes``, as a new release."""
        manifest = {
            "release": self.release + 1,
            "notes": {**self.notes, **notes},
            "tables": {name: asdict(table) for name, table in self._tables.items()},
        }
        manifest_json = json.dumps(manifest)
        self._releases.create_text(f"{manifest['release']:010d}.json", manifest_json)
        self._committed, self.release, self.notes = (
            manifest_json,
            manifest["release"],
            manifest["notes"],
        )
        in_use = set(self.folders_in_use())
        self._written |= {
            folder: self.release for folder in self._written if folder.path in in_use
        }
        if "database" in self.notes:
            self.serve(self.notes["database"])

    def roll_back(self) -> None:
        """Discard uncommitted changes."""
        manifest = json.loads(self._committed)
        self.release: int = manifest.get("release", 0)
        self.notes: dict[str, Any] = manifest.get("notes", {})
        self._tables = {
            name: _Table(**table) for name, table in manifest.get("tables", {}).items()
        }

    def publish(self, name: str, rows: DataFrame, **notes: Any) -> DataFrame:
        """Replace one table, commit, and return it as stored."""
        self.replace(name, rows)
        self.commit(**notes)
        return self.read(name)

    def serve(self, database: str) -> None:
        """Register each unpartitioned table as a SQL view named ``<database>.<table>``.

        The views are visible to any session that shares this session's catalog. From this
        instance's next commit on, every writer of the folder repoints them to its new release.
        """
        self.notes["database"] = database
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
        for name, table in self._tables.items():
            if table.partition_by is None:
                path = Folder(self.spark, self._path(name)).full_path()
                folder_lists = (
                    ",".join(folders) for folders in (table.folders, table.patches)
                )
                base_source, patch_source = (
                    f"parquet.`{path}/{{{folders}}}`" for folders in folder_lists
                )
                query = table.current_sql().format(
                    rows=base_source, patches=patch_source
                )
                self.spark.sql(
                    f"CREATE OR REPLACE VIEW `{database}`.`{name}` AS {query}"
                )

    def expire(self, keep: int = 1) -> None:
        """Delete folders this instance wrote that none of the last ``keep`` releases references.

        Folders written by earlier runs are never deleted; see ``folders_in_use``.
        """
        if keep < 1:
            raise ValueError("the current release can't be expired")
        for folder, release in list(self._written.items()):
            if release <= self.release - keep:
                folder.remove()
                del self._written[folder]

    def folders_in_use(self) -> list[str]:
        """List this release's ``write_id`` folders. A retention job may expire older ones."""
        return [
            f"{self._path(name)}/{folder}"
            for name, table in self._tables.items()
            for folder in (*table.folders, *table.patches)
        ]

    def _path(self, name: str) -> str:
        return f"{self.root}/{name}/_writes"

    def _outweigh(
        self, name: str, delta_folders: Sequence[str], base_folders: Sequence[str]
    ) -> bool:
        get_size = Folder(self.spark, self._path(name)).size
        return sum(map(get_size, delta_folders)) >= sum(map(get_size, base_folders))

    def _write(
        self, name: str, rows: DataFrame, partition_by: str | None = None
    ) -> list[str]:
        path = self._path(name)
        write_id = f"r{self.release + 1}-{uuid4().hex[:12]}"
        folders = [leaf := f"write_id={write_id}"]
        if partition_by is None:
            rows.write.parquet(f"{path}/{leaf}")
        else:
            tagged_df = rows.withColumn("write_id", lit(write_id))
            tagged_df.write.mode("append").partitionBy(
                partition_by, "write_id"
            ).parquet(path)
            folders = [
                f"{parent}/{leaf}"
                for parent in Folder(self.spark, path).parents_of(leaf)
            ]
        for folder in folders:
            self._written[OwnedFolder(self.spark, f"{path}/{folder}")] = (
                self.release + 1
            )
        if name not in self and not (
            table_dir := Folder(self.spark, dirname(path))
        ).exists(_PATH_READ_GUARD_FILE):
            table_dir.create_text(_PATH_READ_GUARD_FILE, _PATH_READ_GUARD_TEXT)
        return folders

    def _scan(
        self, name: str, folders: Sequence[str], **extra_columns: str
    ) -> DataFrame:
        path = self._path(name)
        schema = StructType.fromJson(self._tables[name].schema)
        for column, data_type in extra_columns.items():
            schema.add(column, data_type)
        reader = self.spark.read.schema(schema)
        if folders:
            reader = reader.option("basePath", path)
        return reader.parquet(*(f"{path}/{folder}" for folder in folders)).select(
            *schema.names
        )

    def _scan_patches(self, name: str, folders: Sequence[str]) -> DataFrame:
        return self._scan(name, folders, _gone="boolean", _patch="integer")

    def _add_patch(self, name: str, patch_df: DataFrame) -> None:
        patches = self._tables[name].patches
        patches += self._write(name, patch_df.withColumn("_patch", lit(len(patches))))

    def _merge_patches(self, name: str) -> None:
        table = self._tables[name]
        if self._outweigh(name, table.patches, table.folders):
            self.compact(name)
            return
        patches_df, table.patches = self._scan_patches(name, table.patches), []
        self._add_patch(
            name, self.spark.sql(table.newest_sql("{patches}"), patches=patches_df)
        )

    def _merge_folders(self, name: str, folders: Sequence[str]) -> None:
        table = self._tables[name]
        if folders:
            merged = self._write(name, self._scan(name, folders), table.partition_by)
            table.folders = [
                folder for folder in table.folders if folder not in folders
            ] + merged
