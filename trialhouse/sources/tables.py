"""Versioned tables with atomic commits, so a failed job cannot corrupt them.

Overwriting a directory deletes the old data before the new data exists. Instead, every write goes
to a new directory and becomes visible only once a small manifest references it::

    <table>/version=0000000007/part-*.parquet
    <table>/_manifests/0000000007.json

Nothing is ever deleted, so concurrent readers are safe too; :meth:`VersionedTable.unused_folders`
lists what a retention job can remove. Each table supports only one writer at a time.
"""

import json
from collections.abc import Collection, Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros
from pyspark.sql.types import StructType

from trialhouse.operators.keys import latest_per_key, select_newer_rows, upsert_by_key
from trialhouse.scratch import cached
from trialhouse.sources.buckets import (
    VERSION_COLUMN,
    BucketLayout,
    default_bucket_count,
)
from trialhouse.sources.files import Folder

_MANIFEST_DIR = "_manifests"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Compaction skips a directory that is over this many times the size of all later ones combined.
_COMPACTION_SIZE_RATIO = 5


@dataclass(frozen=True)
class TableVersion:
    """Metadata for one committed version of a table.

    ``progress`` is a writer-defined offset: a streaming batch ID, or the version of the upstream
    table that this one is derived from. It is committed atomically with the data, so a restarted
    job neither skips nor repeats work. ``followers`` holds the paths of the downstream tables that
    are updated incrementally from this table's appends.
    """

    number: int = 0
    folders: Sequence[str] = ()
    appended: bool = False
    progress: int = -1
    schema: str = ""
    key: Sequence[str] = ()
    partition_by: str | None = None
    bucket_by: str | None = None
    buckets: int = 0
    followers: Sequence[str] = ()


class VersionedTable:
    """A table with an explicit schema, optionally bucketed or partitioned by an integer column.

    Writes resolve columns by name: extra columns are dropped and missing ones are stored as null.
    When an append takes the table over ``max_folders`` directories, the recent ones are compacted.
    """

    file_format = "parquet"
    file_options: Mapping[str, str] = {}
    key: Sequence[str] = ()
    followers: Sequence[str] = ()
    max_folders = 24

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: str | None = None,
        bucket_by: str | None = None,
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.schema = schema
        self.partition_by = partition_by
        self.bucket_by = bucket_by

    def head(self) -> TableVersion:
        """Return the current version, or version 0 if the table does not exist."""
        manifest_name = self.folder.last_name(f"{_MANIFEST_DIR}/*.json")
        return (
            self.version(int(manifest_name.removesuffix(".json")))
            if manifest_name
            else TableVersion()
        )

    def version(self, version_number: int) -> TableVersion:
        """Load a committed version from its manifest."""
        return TableVersion(
            **json.loads(self.folder.read_text(_format_manifest_path(version_number)))
        )

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return self.head().number > 0

    def read(self, version_number: int | None = None) -> DataFrame:
        """Read a version (by default the current one). Later writes do not affect the result."""
        version = (
            self.head() if version_number is None else self.version(version_number)
        )
        return self._rows(version.folders)

    def read_keys(self, keys_df: DataFrame) -> DataFrame:
        """Read the rows matching ``keys_df`` on the bucket column if set, otherwise on the key."""
        return self._rows(self.head().folders, keys_df)

    def appended_since(self, version_number: int) -> DataFrame:
        """Read all rows appended after the given version."""
        return self._scan(self._folders_appended_since(version_number)).drop(
            VERSION_COLUMN
        )

    def create_if_absent(self, rows: DataFrame | None = None) -> None:
        """Create the table, optionally with initial rows. Do nothing if it already exists."""
        if self.exists():
            return
        if rows is None:
            self.clear()
        else:
            self.replace(rows)

    def clear(self) -> TableVersion:
        """Truncate the table by committing an empty version."""
        head = self.head()
        return self._commit(head, self._next_number(head), [])

    def replace(self, rows: DataFrame, progress: int | None = None) -> TableVersion:
        """Overwrite all rows. ``rows`` may be derived from this table."""
        head = self.head()
        version_number = self._write(head, rows)
        return self._commit(
            head, version_number, [_format_version_dir(version_number)], progress
        )

    def append(self, rows: DataFrame, progress: int | None = None) -> TableVersion:
        """Append rows, skipping the write if the table has already reached ``progress``."""
        head = self.head()
        if progress is not None and progress <= head.progress:
            return head
        version_number = self._write(head, rows)
        folders = [*head.folders, _format_version_dir(version_number)]
        version = self._commit(head, version_number, folders, progress, appended=True)
        return (
            self._merge_recent(folders) if len(folders) > self.max_folders else version
        )

    def replace_partitions(
        self, rows: DataFrame, partition_values: Collection[int | None]
    ) -> TableVersion:
        """Overwrite the given partitions with ``rows``. Other partitions keep their files."""
        head = self.head()
        version_number = self._write(head, rows)
        replaced_partitions = {
            f"{self.partition_by}={_NULL_PARTITION if v is None else v}"
            for v in partition_values
        }
        retained_partitions = [
            partition
            for folder in head.folders
            for partition in self._partitions(folder)
            if partition.split("/")[-1] not in replaced_partitions
        ]
        return self._commit(
            head,
            version_number,
            [
                *retained_partitions,
                *self._partitions(_format_version_dir(version_number)),
            ],
        )

    def compact(self, skip_count: int = 0) -> TableVersion:
        """Compact all current directories except the first ``skip_count`` into one."""
        head = self.head()
        version_number = self._write(head, self._rows(head.folders[skip_count:]))
        return self._commit(
            head,
            version_number,
            [*head.folders[:skip_count], _format_version_dir(version_number)],
        )

    def current_folders(self) -> list[str]:
        """Return the paths of the current version's data directories."""
        return [self.folder.child(folder) for folder in self.head().folders]

    def unused_folders(self) -> list[str]:
        """List old or orphaned directories that neither this table nor a downstream table needs."""
        head = self.head()
        consumed_versions = (
            VersionedTable(self.spark, path, schema="").head().progress
            for path in head.followers
        )
        unconsumed_folders = self._folders_appended_since(
            min(consumed_versions, default=head.number)
        )
        referenced_folders = {
            folder.split("/")[0] for folder in (*head.folders, *unconsumed_folders)
        }
        return [
            self.folder.child(name)
            for name in self.folder.names(f"{VERSION_COLUMN}=*")
            if name not in referenced_folders
            and name < _format_version_dir(head.number)
        ]

    @cached_property
    def _buckets(self) -> BucketLayout | None:
        """The bucket layout, if any. It is fixed when the table is created."""
        if not self.bucket_by:
            return None
        head = self.head()
        bucket_count = head.buckets if head.number else default_bucket_count(self.spark)
        layout = BucketLayout(
            self.spark, self.folder.path, self.schema, self.bucket_by, bucket_count
        )
        return layout if bucket_count else None

    def _folders_appended_since(self, version_number: int) -> list[str]:
        later_version_numbers = range(version_number + 1, self.head().number + 1)
        versions = [
            self.version(n)
            for n in later_version_numbers
            if self.folder.has(_format_manifest_path(n))
        ]
        return [version.folders[-1] for version in versions if version.appended]

    def _merge_recent(self, folders: Sequence[str]) -> TableVersion:
        """Compact the table, skipping old directories much larger than all later ones combined."""
        sizes = [self.folder.size(folder) for folder in folders]
        skip_count = 0
        while skip_count < len(sizes) - 2 and sizes[
            skip_count
        ] > _COMPACTION_SIZE_RATIO * sum(sizes[skip_count + 1 :]):
            skip_count += 1
        return self.compact(skip_count)

    def _rows(
        self, folders: Sequence[str], keys_df: DataFrame | None = None
    ) -> DataFrame:
        return self._scan(folders, keys_df).drop(VERSION_COLUMN)

    def _scan(
        self, folders: Sequence[str], keys_df: DataFrame | None = None
    ) -> DataFrame:
        schema = StructType.fromDDL(f"{self.schema}, {VERSION_COLUMN} int")
        if not folders:
            return self.spark.createDataFrame([], schema).limit(0)
        paths = [self.folder.child(folder) for folder in folders]
        if self._buckets:
            df = self._buckets.scan(
                dict(zip(map(_parse_version_dir, folders), paths)), keys_df
            )
        else:
            reader = self.spark.read.options(
                basePath=self.folder.path, **self.file_options
            )
            df = reader.load(paths, self.file_format, schema)
            if keys_df is not None:
                df = df.join(keys_df, self.bucket_by or list(self.key), "left_semi")
        return df.selectExpr(*schema.names)

    def _partitions(self, folder: str) -> list[str]:
        if "/" in folder:
            return [folder]
        return [
            f"{folder}/{name}"
            for name in self.folder.names(f"{folder}/{self.partition_by}=*")
        ]

    def _next_number(self, head: TableVersion) -> int:
        # A failed write leaves a directory without a manifest; skip its version number.
        last_folder = self.folder.last_name(
            f"{VERSION_COLUMN}=*"
        ) or _format_version_dir(0)
        return max(head.number, _parse_version_dir(last_folder)) + 1

    def _write(self, head: TableVersion, rows: DataFrame) -> int:
        version_number = self._next_number(head)
        rows = rows.to(StructType.fromDDL(self.schema))
        path = self.folder.child(_format_version_dir(version_number))
        if self._buckets:
            self._buckets.write(rows, path)
        else:
            writer = rows.write.options(**self.file_options)
            writer.save(path, self.file_format, partitionBy=self.partition_by)
        return version_number

    def _commit(
        self,
        head: TableVersion,
        version_number: int,
        folders: Sequence[str],
        progress: int | None = None,
        appended: bool = False,
    ) -> TableVersion:
        if self.head().number != head.number:
            raise RuntimeError(
                f"another job wrote to {self.folder.path} in the meantime"
            )
        progress = head.progress if progress is None else progress
        layout = (
            self.partition_by,
            self.bucket_by,
            self._buckets.count if self._buckets else 0,
        )
        followers = sorted({*head.followers, *self.followers})
        version = TableVersion(
            version_number,
            folders,
            appended,
            progress,
            self.schema,
            self.key,
            *layout,
            followers,
        )
        self.folder.create_file(
            _format_manifest_path(version_number), json.dumps(asdict(version)).encode()
        )
        return version


class KeyedTable(VersionedTable):
    """A merge-on-read table with one row per key, where upsert cost scales with the batch size.

    An upsert writes only the incoming rows. At read time they supersede older rows with their keys.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        bucket_by: str | None = None,
    ):
        super().__init__(spark, path, schema, bucket_by=bucket_by)
        self.key = list(key)

    def upsert(self, rows: DataFrame, progress: int | None = None) -> TableVersion:
        """Insert or overwrite unconditionally. ``rows`` must have unique, non-null keys."""
        return self.append(rows, progress)

    def upsert_newer(
        self,
        rows: DataFrame,
        order_by: Sequence[Column | str],
        progress: int | None = None,
        prune_by: str | None = None,
    ) -> TableVersion:
        """Upsert ``rows``, keeping the latest stored or incoming row per key by ``order_by``.

        The operation is idempotent, and the result does not depend on how rows are batched.

        ``prune_by`` optionally names a timestamp column on which an older stored row is always
        superseded. Stored rows older than the entire batch are then pruned at scan time, and so
        cannot be recorded as ``replaced``.
        """
        with cached(latest_per_key(rows, self.key, order_by)) as incoming_df:
            existing_df = self.read_keys(incoming_df)
            if prune_by:
                earliest_micros = incoming_df.agg(F.min(unix_micros(prune_by))).first()[
                    0
                ]
                existing_df = existing_df.where(
                    col(prune_by) >= timestamp_micros(lit(earliest_micros))
                )
            newer_df = select_newer_rows(existing_df, incoming_df, self.key, order_by)
            return self.upsert(newer_df.hint("rebalance"), progress)

    def _rows(
        self, folders: Sequence[str], keys_df: DataFrame | None = None
    ) -> DataFrame:
        if len(folders) <= 1:
            return super()._rows(folders, keys_df)
        if keys_df is not None and self._buckets:
            return latest_per_key(
                self._scan(folders, keys_df), self.key, [VERSION_COLUMN]
            ).drop(VERSION_COLUMN)
        changes_df = self._scan(folders[1:], keys_df)
        if len(folders) > 2:
            changes_df = latest_per_key(changes_df, self.key, [VERSION_COLUMN])
        return upsert_by_key(super()._rows(folders[:1], keys_df), changes_df, self.key)


def open_table(spark: SparkSession, path: str) -> VersionedTable:
    """Open an existing versioned Parquet table using the schema in its latest manifest."""
    head = VersionedTable(spark, path, schema="").head()
    if not head.number:
        raise FileNotFoundError(f"no stored table at {path}")
    if head.key:
        return KeyedTable(spark, path, head.schema, head.key, head.bucket_by)
    return VersionedTable(spark, path, head.schema, head.partition_by, head.bucket_by)


def scan_table(spark: SparkSession, source: str, schema: str) -> DataFrame:
    """Read a catalog table or, if ``source`` has a slash, a versioned table or plain Parquet."""
    columns = StructType.fromDDL(schema).names
    if "/" not in source:
        return spark.table(source).select(*columns)
    if Folder(spark, source).has(_MANIFEST_DIR):
        return open_table(spark, source).read().select(*columns)
    return spark.read.schema(schema).parquet(source)


def _format_version_dir(version_number: int) -> str:
    return f"{VERSION_COLUMN}={version_number:010d}"


def _parse_version_dir(name: str) -> int:
    return int(name.split("=")[1])


def _format_manifest_path(version_number: int) -> str:
    return f"{_MANIFEST_DIR}/{version_number:010d}.json"
