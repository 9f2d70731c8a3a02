"""Tables with idempotent writes, for jobs that may be interrupted at any point and rerun.

Spark's append mode duplicates rows when a batch is retried, and its overwrite mode deletes the old rows before the
new ones exist. These classes avoid both with ordinary Spark writes into numbered folders. Each table has one writer.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from feedloom.errors import InputError
from feedloom.sinks.catalog import attach_partitioned_table, point_table_at, quote_name
from feedloom.sinks.files import (
    TIME_FORMATS,
    overwrite_partitions,
    write_split_by_key,
    create_writer,
)
from feedloom.storage import COMPLETION_MARKER, Location, OwnFolder

BATCH_ID, BUCKET = "batch_id", "bucket"
COMPACTION_INTERVAL = 50

_MAX_LISTED_BUCKETS = 2000


def _as_schema(schema: StructType | str) -> StructType:
    return (
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    ).toNullable()


def _with_batch_id(schema: StructType) -> StructType:
    return StructType([*schema, StructField(BATCH_ID, LongType())])


def _list_committed_ids(location: Location, prefix: str) -> list[int]:
    """Return the sorted IDs of the committed `<prefix>=<id>` folders."""
    markers = (location / f"{prefix}=*" / COMPLETION_MARKER).matches()
    return sorted(
        int(marker.parent.name.removeprefix(f"{prefix}=")) for marker in markers
    )


class BatchTable:
    """An append-only table with one partition per batch. Retrying a batch overwrites its partition.

    If `name` is given, it is also registered as an external table in the catalog.
    """

    def __init__(
        self,
        location: Location,
        schema: StructType | str,
        file_format: str = "parquet",
        name: str | None = None,
    ):
        self.location = location.make_folder()
        self.schema = _as_schema(schema)
        self._format = file_format
        self._name = name
        if name:
            attach_partitioned_table(
                name, location, _with_batch_id(self.schema), BATCH_ID, file_format
            )

    def next_batch(self) -> int:
        """Return the next batch ID, starting at 1. It does not advance until that batch is committed."""
        return max(_list_committed_ids(self.location, BATCH_ID), default=0) + 1

    def folder(self, batch_id: int) -> Location:
        """Return a batch's partition folder, for multi-output writes. The partition is not added to the catalog."""
        return self.location / f"{BATCH_ID}={batch_id}"

    def write(
        self, df: DataFrame, batch_id: int, single_file: bool = False
    ) -> DataFrame:
        """Write one batch and return it read back from storage."""
        written_df = self._write(
            df, self.location / f"{BATCH_ID}={batch_id}", single_file
        )
        self._declare(batch_id)
        return written_df

    def stage(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Like `write`, but into a staging folder hidden from both batch and streaming readers."""
        return self._write(df, self._staged(batch_id))

    def publish(self, batch_id: int) -> None:
        """Move a staged batch into the table. Idempotent, and atomic if the file system's folder rename is."""
        target = self.location / f"{BATCH_ID}={batch_id}"
        if self._staged(batch_id).exists():
            self._staged(batch_id).move_to(target)
        if target.exists():
            self._declare(batch_id)

    def read(self, before: int | None = None) -> DataFrame:
        """Read all rows, or only those with a batch ID less than `before`."""
        return self.read_with_batch_id(before).drop(BATCH_ID)

    def read_with_batch_id(self, before: int | None = None) -> DataFrame:
        spark = self.location.spark
        schema = _with_batch_id(self.schema)
        df = (
            spark.table(self._name)
            if self._name
            else spark.read.load(self.location.path, self._format, schema)
        )
        return df if before is None else df.filter(F.col(BATCH_ID) < before)

    def _staged(self, batch_id: int) -> Location:
        return self.location / "_staged" / f"batch_{batch_id}"

    def _write(
        self, df: DataFrame, target: Location, single_file: bool = False
    ) -> DataFrame:
        df = df.select(*self.schema.names)
        create_writer(df, single_file=single_file).options(**TIME_FORMATS).save(
            target.path, self._format
        )
        return target.spark.read.load(target.path, self._format, self.schema)

    def _declare(self, batch_id: int) -> None:
        if self._name:
            partition = f"PARTITION ({BATCH_ID} = {batch_id})"
            self.location.spark.sql(
                f"ALTER TABLE {quote_name(self._name)} ADD IF NOT EXISTS {partition}"
            )


class ExpiredVersion(NamedTuple):
    """A version that can no longer be read, and whether its folder was deleted."""

    version: int
    folder: Location
    freed: bool


class SnapshotTable:
    """A table stored as versioned full snapshots. Readers see the previous version until the new one is committed.

    If `name` is given, an external catalog table points to the latest version. Of the versions written by this
    instance, the last `keep` are retained (all if `None`). Versions written by other runs are never deleted.
    """

    def __init__(
        self,
        location: Location,
        schema: StructType | str,
        name: str | None = None,
        keep: int | None = 5,
    ):
        self.location = location
        self.schema = _as_schema(schema)
        self._name = name
        self._keep = keep
        self._written: dict[int, OwnFolder] = {}

    def version(self) -> int | None:
        return max(_list_committed_ids(self.location, "version"), default=None)

    def versions(self) -> list[int]:
        """Return the committed, unexpired versions, oldest first."""
        return [
            version
            for version in _list_committed_ids(self.location, "version")
            if not self._expiry(version).exists()
        ]

    def has_reached(self, version: int) -> bool:
        current = self.version()
        return current is not None and current >= version

    def replace(self, df: DataFrame, version: int | None = None) -> DataFrame:
        """Write `df`, which may be derived from this table, as a new snapshot and return the table's contents.

        Streaming jobs pass the batch ID as `version`. The write is skipped if the table is already at or past that
        version, so batch retries are idempotent.
        """
        if version is None:
            version = (self.version() or 0) + 1
        if not self.has_reached(version):
            target = self._folder(version)
            if not target.exists():
                self._written[version] = OwnFolder(target)
            create_writer(df.select(*self.schema.names)).parquet(target.path)
        if self._name:
            point_table_at(self._name, self._folder(self.version()), self.schema)
        while self._keep and len(self._written) > self._keep:
            self._written.pop(min(self._written)).remove()
        return self.read()

    def replace_in_steps(
        self, df: DataFrame, step_column: str, num_steps: int
    ) -> DataFrame:
        """Write `num_steps` versions in one pass over `df`, split by the zero-based index in `step_column`."""
        first_version = (self.version() or 0) + 1
        targets = {
            step: self._folder(first_version + step) for step in range(num_steps)
        }
        for step, target in targets.items():
            if not target.exists():
                self._written[first_version + step] = OwnFolder.reserve(target)
        write_split_by_key(
            df.select(*self.schema.names, step_column), step_column, targets
        )
        # This version is already committed, so the call only updates the catalog table and applies retention.
        return self.replace(df, first_version + num_steps - 1)

    def expire(self, keep: int) -> list[ExpiredVersion]:
        """Expire all but the latest `keep` versions. Interruptions and retries never affect retained versions.

        Only folders written by this instance are deleted. Those from other runs are marked as expired and reported,
        leaving cleanup to storage tooling or lifecycle rules.
        """
        if keep < 1:
            raise InputError("at least one version must be kept")
        expired = []
        for version in _list_committed_ids(self.location, "version")[:-keep]:
            self._expiry(version).touch()
            if owned_folder := self._written.pop(version, None):
                owned_folder.remove()
            expired.append(
                ExpiredVersion(
                    version, self._folder(version), freed=owned_folder is not None
                )
            )
        return expired

    def read(self) -> DataFrame:
        return self.read_version(self.version())

    def read_version(self, version: int | None) -> DataFrame:
        """Read one version, or an empty DataFrame for `None`. Raises `InputError` if it is missing or expired."""
        spark = self.location.spark
        if version is None:
            return spark.range(0).select(
                *(
                    F.lit(None).cast(field.dataType).alias(field.name)
                    for field in self.schema
                )
            )
        if not self._folder(version).is_complete() or self._expiry(version).exists():
            raise InputError(f"{self.location.path} keeps no version {version}")
        return spark.read.schema(self.schema).parquet(self._folder(version).path)

    def _folder(self, version: int) -> Location:
        return self.location / f"version={version}"

    def _expiry(self, version: int) -> Location:
        return self._folder(version) / "_EXPIRED"


class VersionChangeLog:
    """Records what each `SnapshotTable` version added, so that loads can be rerun or arrive out of order.

    An entry is written before its version and becomes visible once that version commits, keeping the two consistent.
    """

    def __init__(self, table: SnapshotTable, schema: str):
        self._table = table
        self._entries = BatchTable(table.location / "ledger", schema)

    def entries(self) -> DataFrame:
        return self._entries.read(before=self._next_version())

    def replace(self, df: DataFrame, **entry: object) -> DataFrame:
        """Log `entry`, write `df` as the next version and return the table's contents."""
        version = self._next_version()
        values = (
            F.lit(entry[field.name]).cast(field.dataType).alias(field.name)
            for field in self._entries.schema
        )
        self._entries.write(
            df.sparkSession.range(1, numPartitions=1).select(*values), version
        )
        return self._table.replace(df, version)

    def _next_version(self) -> int:
        return (self._table.version() or 0) + 1


class BucketedLog:
    """An append-only log that a stream's later batches look up by `bucket`, such as a date.

    An epoch spans `fold_every` batches and is compacted into one folder per bucket when the next epoch starts.
    A lookup lists only the current epoch and the requested buckets, so its cost doesn't grow with the stream's age.
    `fold_every` must not change for the lifetime of the log.
    """

    def __init__(
        self, location: Location, schema: str, fold_every: int = COMPACTION_INTERVAL
    ):
        self._location = location
        self._folded = (location / "folded").make_folder()
        self._schema = f"{schema}, {BUCKET} string"
        self._fold_every = fold_every
        self._written: dict[int, OwnFolder] = {}

    def append(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write a batch, which must have a `bucket` column, and return it read back from storage."""
        return self._running_epoch(batch_id // self._fold_every).write(df, batch_id)

    def look_up(self, buckets_df: DataFrame, before: int) -> DataFrame:
        """Read batches before the current one, pruning compacted data to `buckets_df` unless it has too many buckets."""
        epoch = before // self._fold_every
        recent_df = self._running_epoch(epoch).read(before)
        buckets = (
            [
                name
                for (name,) in buckets_df.select(BUCKET)
                .distinct()
                .take(_MAX_LISTED_BUCKETS + 1)
            ]
            if epoch
            else []
        )
        if len(buckets) > _MAX_LISTED_BUCKETS:
            return self._with_folded(recent_df, [self._folded], epoch)
        folders = (self._folded / f"{BUCKET}={name}" for name in buckets)
        return self._with_folded(
            recent_df, [folder for folder in folders if folder.exists()], epoch
        )

    def read(self) -> DataFrame:
        epoch = max(
            (
                int(marker.name)
                for marker in (self._location / "begun" / "[0-9]*").matches()
            ),
            default=0,
        )
        return self._with_folded(self._batches(epoch).read(), [self._folded], epoch)

    def _with_folded(
        self, recent_df: DataFrame, folders: list[Location], epoch: int
    ) -> DataFrame:
        if not folders:
            return recent_df
        reader = self._location.spark.read.schema(
            f"{self._schema}, epoch bigint"
        ).option("basePath", self._folded.path)
        compacted_df = reader.parquet(*(folder.path for folder in folders))
        return recent_df.unionByName(
            compacted_df.filter(F.col("epoch") < epoch).drop("epoch")
        )

    def _batches(self, epoch: int) -> BatchTable:
        folder = self._location / f"epoch_{epoch}"
        if not folder.exists():
            self._written[epoch] = OwnFolder(folder)
        return BatchTable(folder, self._schema)

    def _running_epoch(self, epoch: int) -> BatchTable:
        """Return the table for `epoch`, first compacting the last active epoch if needed. Safe to retry."""
        markers_folder = self._location / "begun"
        last_epoch = next(
            (n for n in range(epoch, 0, -1) if (markers_folder / str(n)).exists()), 0
        )
        if last_epoch < epoch:
            last_epoch_df = (
                self._batches(last_epoch).read().withColumn("epoch", F.lit(last_epoch))
            )
            overwrite_partitions(last_epoch_df, self._folded, [BUCKET, "epoch"])
            (markers_folder / str(epoch)).touch()
            if owned_folder := self._written.pop(last_epoch, None):
                owned_folder.remove()
        return self._batches(epoch)


class UpsertTable:
    """A merge-on-read table in which each batch replaces all rows for the keys it contains.

    A batch writes only its own rows, so its cost doesn't grow with the table. Reads take each key from the latest
    batch containing it. Every `fold_every` batches the result is compacted, and earlier batches are never read again.
    """

    def __init__(
        self,
        location: Location,
        schema: StructType | str,
        key: str,
        fold_every: int = COMPACTION_INTERVAL,
    ):
        self._location = location
        self._schema = _as_schema(schema)
        self._folded = SnapshotTable(location / "folded", _with_batch_id(self._schema))
        self._key = key
        self._fold_every = fold_every

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        snapshot_version = self._folded.version()
        # Compact only earlier batches: this one may be retried and must then see the same prior state.
        if batch_id >= (snapshot_version or 0) + self._fold_every:
            self._folded.replace(self._latest(before=batch_id), version=batch_id)
            snapshot_version = batch_id
        self._changes_since(snapshot_version).write(df, batch_id)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the latest state, or the state at the start of the in-progress batch `before`."""
        return self._latest(before).drop(BATCH_ID)

    def _changes_since(self, snapshot_version: int | None) -> BatchTable:
        return BatchTable(
            self._location / "changes" / f"since_{snapshot_version or 0}", self._schema
        )

    def _latest(self, before: int | None) -> DataFrame:
        snapshot_version = self._folded.version()
        df = self._changes_since(snapshot_version).read_with_batch_id(before)
        if snapshot_version is not None:
            df = df.unionByName(self._folded.read_version(snapshot_version))
        recency_rank = F.rank().over(
            Window.partitionBy(self._key).orderBy(F.desc(BATCH_ID))
        )
        return (
            df.withColumn("recency", recency_rank)
            .filter(F.col("recency") == 1)
            .drop("recency")
        )
