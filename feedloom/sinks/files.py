"""File writers and the matching readers that round-trip their output.

Single-folder writers accept `single_file`. It sends all rows through one task, so use it only for small results.
"""

import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from feedloom.storage import COMPLETION_MARKER, Location, OwnFolder

TIME_FORMATS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
}

_TILDE_CSV = {
    **TIME_FORMATS,
    "header": True,
    "sep": "~",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
_ROW_GROUP_SETTING = "parquet.block.size"
_DEFAULT_ROW_GROUP_BYTES = 128 * 1024 * 1024


def create_writer(
    rows: DataFrame, mode: str = "overwrite", single_file: bool = False
) -> DataFrameWriter:
    """Create a writer that emits a `_SUCCESS` marker regardless of the cluster default, since restarts rely on it."""
    # Unlike coalesce(1), repartition(1) preserves upstream parallelism.
    rows = rows.repartition(1) if single_file else rows
    return rows.write.mode(mode).option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
    )


def rebalance_by_partition(rows: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Rebalance rows by the partition columns to avoid writing many small files. Spark splits oversized partitions."""
    return rows.hint("rebalance", *partition_by) if partition_by else rows


def write_text(
    rows: DataFrame,
    target: Location,
    partition_by: Sequence[str] = (),
    mode: str = "errorifexists",
    single_file: bool = False,
) -> None:
    """Write the single non-partition column as text lines. Fails by default if `target` exists."""
    create_writer(
        rebalance_by_partition(rows, partition_by), mode, single_file
    ).partitionBy(*partition_by).text(target.path)


def write_json(rows: DataFrame, target: Location, single_file: bool = False) -> None:
    """Overwrite `target` with JSON Lines files, omitting null fields."""
    create_writer(rows, single_file=single_file).options(
        **TIME_FORMATS, ignoreNullFields=True
    ).json(target.path)


def read_json(source: Location, schema: StructType | str) -> DataFrame:
    return source.spark.read.schema(schema).option("mode", "FAILFAST").json(source.path)


def write_tilde_csv(
    rows: DataFrame, target: Location, single_file: bool = False
) -> None:
    """Overwrite `target` with `~`-delimited files, each with a header row."""
    create_writer(rows, single_file=single_file).options(
        **_TILDE_CSV, emptyValue=""
    ).csv(target.path)


def read_tilde_csv(source: Location, schema: StructType | str) -> DataFrame:
    """Read `~`-delimited files, with empty strings as null. Values may be multiline, so files are not splittable."""
    return (
        source.spark.read.schema(schema)
        .options(**_TILDE_CSV, multiLine=True, mode="FAILFAST")
        .csv(source.path)
    )


def write_parquet(
    rows: DataFrame,
    target: Location,
    partition_by: Sequence[str] = (),
    single_file: bool = False,
) -> DataFrame:
    """Overwrite `target` with Parquet files and read them back."""
    create_writer(rows, single_file=single_file).partitionBy(*partition_by).parquet(
        target.path
    )
    return read_parquet(target, rows.schema)


def write_split_by_key(
    rows: DataFrame,
    key_column: str,
    targets: Mapping[str | int, Location],
    file_format: str = "parquet",
) -> None:
    """Overwrite a few folders on the same file system in one pass over `rows`, committing them in the order given.

    `key_column` selects each row's target and is not written; keys must be valid in folder names. New targets are
    renamed from staging. An existing target, such as one left by an interrupted run, is overwritten in a separate pass.
    """
    spark = rows.sparkSession
    first_target = next(iter(targets.values()))
    # Divide the row group size among a task's open files so that they buffer no more than a single file would.
    writer = (
        create_writer(rows)
        .option(_ROW_GROUP_SETTING, _get_row_group_bytes(spark) // len(targets))
        .partitionBy(key_column)
    )
    staging = OwnFolder(first_target.parent / f"_parts_{uuid.uuid4().hex}")
    try:
        with _concurrent_output_writers(spark, len(targets)):
            writer.save(staging.location.path, file_format)
        for key, target in targets.items():
            staged_partition = staging.location / f"{key_column}={key}"
            if staged_partition.exists() and not target.exists():
                target.parent.make_folder()
                staged_partition.move_to(target)
                (target / COMPLETION_MARKER).touch()
            else:
                target_rows = (
                    rows.filter(rows[key_column] == key)
                    if staged_partition.exists()
                    else rows.limit(0)
                )
                create_writer(target_rows.drop(key_column)).save(
                    target.path, file_format
                )
    finally:
        staging.remove()


def overwrite_partitions(
    rows: DataFrame, target: Location, partition_by: Sequence[str]
) -> None:
    """Overwrite only the Parquet partitions present in `rows`, committing after all tasks finish."""
    writer = create_writer(rebalance_by_partition(rows, partition_by)).option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.partitionBy(*partition_by).parquet(target.path)


def read_parquet(source: Location, schema: StructType) -> DataFrame:
    """Read Parquet files with all columns, including partition columns, in `schema` order."""
    return source.spark.read.schema(schema).parquet(source.path).select(*schema.names)


@contextmanager
def _concurrent_output_writers(spark: SparkSession, count: int) -> Iterator[None]:
    """Temporarily allow `count` concurrent file writers per task, avoiding the default sort by partition columns."""
    previous_limit = spark.conf.get(_OPEN_FILES_SETTING)
    # Add one because Spark falls back to sorting as soon as the limit is reached.
    spark.conf.set(_OPEN_FILES_SETTING, count + 1)
    try:
        yield
    finally:
        spark.conf.set(_OPEN_FILES_SETTING, previous_limit)


def _get_row_group_bytes(spark: SparkSession) -> int:
    return (
        spark._jsparkSession.sessionState()
        .newHadoopConf()
        .getLong(_ROW_GROUP_SETTING, _DEFAULT_ROW_GROUP_BYTES)
    )
