"""Replay stored data as a stream, to backfill a streaming job or test it without a broker."""

import math
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedloom.scratch import create_scratch_folder
from feedloom.storage import Location

DEFAULT_BATCHES = 3

_MIN_ROWS_PER_TASK = 25_000


def file_stream_options(files_per_batch: int | None) -> dict[str, str | int]:
    """Build file stream options. Spark's default `maxFileAge` would skip late files a week older than the newest."""
    return {"maxFileAge": "36500d"} | (
        {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    )


def read_table_stream(
    table: Location, schema: StructType, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a Parquet table, including files added later. A restart skips files that were already processed."""
    # The file source requires a folder or a glob, so wrap a single file in a glob that matches only that file.
    source = table.parent / f"{{{table.name}}}" if table.is_file() else table
    return (
        table.spark.readStream.schema(schema)
        .options(**file_stream_options(files_per_batch))
        .parquet(source.path)
    )


def replay_table(
    table: Location, schema: StructType, batches: int = DEFAULT_BATCHES
) -> DataFrame:
    """Stream an entire Parquet table in approximately `batches` micro-batches.

    Batches consist of whole files, so a table with too few files is split into more. Otherwise it is read in place.
    """
    df = table.spark.read.schema(schema).parquet(table.path)
    if (num_files := len(df.inputFiles())) >= batches:
        return read_table_stream(table, schema, _files_per_batch(num_files, batches))
    landing_folder = LandingFolder(table.spark, schema)
    landing_folder.deliver(df, batches)
    return landing_folder.stream()


class LandingFolder:
    """A Parquet folder used as a streaming source. A restarted stream reads only newly added files."""

    def __init__(self, spark: SparkSession, schema: StructType):
        self._folder = create_scratch_folder(spark, "inbox")
        self._schema = schema
        self._files = 0
        self._files_per_batch = 1

    def deliver(self, df: DataFrame, batches: int = 1) -> int:
        """Append `df` as files for approximately `batches` micro-batches, and return the actual batch count."""
        rows_per_batch = math.ceil(df.count() / batches) if batches > 1 else 0
        num_tasks = min(
            df.sparkSession.sparkContext.defaultParallelism,
            rows_per_batch // _MIN_ROWS_PER_TASK + 1,
        )
        writer = df.write.mode("append").option(
            "maxRecordsPerFile", math.ceil(rows_per_batch / num_tasks)
        )
        writer.parquet(self._folder.path)
        num_new_files = (self._folder / "*.parquet").count_matches() - self._files
        self._files += num_new_files
        self._files_per_batch = _files_per_batch(num_new_files, batches)
        return math.ceil(num_new_files / self._files_per_batch)

    def stream(self) -> DataFrame:
        return read_table_stream(self._folder, self._schema, self._files_per_batch)


def replay_in_increments(
    df: DataFrame, together: Sequence[str], num_increments: int = DEFAULT_BATCHES
) -> Iterator[DataFrame]:
    """Hash-partition `df` by the `together` columns, publish one partition at a time and yield the stream after each.

    Process all available data before advancing the iterator, so that each partition is exactly one micro-batch.
    """
    spark = df.sparkSession
    folder = create_scratch_folder(spark, "deliveries")
    staging = folder / "waiting"
    landing = (folder / "arrived").make_folder()
    increment_id = F.pmod(F.xxhash64(*together), F.lit(num_increments))
    df.withColumn("delivery", increment_id).write.partitionBy("delivery").parquet(
        staging.path
    )
    for partition in (staging / "delivery=*").matches():
        partition.move_to(landing / partition.name)
        yield spark.readStream.schema(df.schema).option(
            "recursiveFileLookup", True
        ).parquet(landing.path)


def _files_per_batch(num_files: int, batches: int) -> int:
    """Return a file count per batch that yields at least `batches` batches, provided there are enough files."""
    rounded_up = math.ceil(num_files / batches)
    return max(
        1,
        rounded_up if rounded_up * (batches - 1) < num_files else num_files // batches,
    )
