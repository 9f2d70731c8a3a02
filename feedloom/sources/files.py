"""Readers for text file inputs. A path may be a file, a folder or a glob pattern."""

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedloom import schemas
from feedloom.errors import InputError
from feedloom.functions.times import to_utc_ntz
from feedloom.sources.tables import union_feeds
from feedloom.storage import Location


def with_file_metadata(text_df: DataFrame) -> DataFrame:
    """Select `file_name`, `delivered_at` and `raw_line` from a batch or streaming text scan.

    `file_name` is the full path, to distinguish files with the same name in different folders. `delivered_at`
    is the file's modification time in UTC.
    """
    return text_df.select(
        F.col("_metadata.file_path").alias("file_name"),
        to_utc_ntz("_metadata.file_modification_time").alias("delivered_at"),
        F.col("value").alias("raw_line"),
    )


def with_line_id(lines_df: DataFrame) -> DataFrame:
    """Add a unique `line_id` that increases within each file, even across splits. Call directly after the scan."""
    return lines_df.select(F.monotonically_increasing_id().alias("line_id"), "*")


def read_feed_files(spark: SparkSession, path: str | list[str]) -> DataFrame:
    return with_line_id(with_file_metadata(spark.read.text(path)))


def read_master_file(spark: SparkSession, path: str) -> DataFrame:
    return with_line_id(spark.read.text(path).toDF("raw_line"))


def read_chat_files(spark: SparkSession, path: str) -> DataFrame:
    return read_feed_files(spark, path).select(
        "line_id", F.col("delivered_at").alias("received_at"), "raw_line"
    )


def read_stopword_file(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.text(path).toDF("stopword")


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the `schema` columns from a Parquet table. Raises `InputError` on a missing table or schema mismatch."""
    _check_exists(spark, path)
    df = spark.read.parquet(path)
    actual_types = dict(df.dtypes)
    if missing := [
        field
        for field in schema
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]:
        raise InputError(
            f"{path} lacks the columns {', '.join(field.simpleString() for field in missing)}"
        )
    return df.select(*schema.names)


@dataclass(frozen=True)
class InputKind:
    """An input that can be supplied either as text files or as a Parquet table of lines."""

    schema: StructType
    read_text: Callable[[SparkSession, str], DataFrame]

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        """Read `path` as a table if it points to or contains `.parquet` files, and as text otherwise."""
        return (
            read_table(spark, path, self.schema)
            if _is_parquet_table(spark, path)
            else self.read_text(spark, path)
        )


FEED = InputKind(schemas.FEED_LINE, read_feed_files)
MASTER = InputKind(schemas.MASTER_LINE, read_master_file)
CHAT = InputKind(schemas.CHAT_LINE, read_chat_files)
STOPWORDS = InputKind(schemas.STOPWORD, read_stopword_file)


def read_feeds(spark: SparkSession, *paths: str) -> DataFrame:
    """Read and union one feed per path, numbering them from 1 in the `feed` column."""
    return union_feeds(FEED.read(spark, path) for path in paths)


def read_new_feeds(manifest_df: DataFrame, *paths: str) -> DataFrame:
    """Like `read_feeds`, but never opens text files whose `feed` and `file_name` are already in `manifest_df`."""
    spark = manifest_df.sparkSession

    def read_feed(feed: int, path: str) -> DataFrame:
        if _is_parquet_table(spark, path):
            return read_table(spark, path, schemas.FEED_LINE)
        files_df = (
            spark.read.format("binaryFile")
            .load(path)
            .select("path", F.col("_metadata.file_path").alias("name"))
        )
        new_df = files_df.join(
            manifest_df.filter(F.col("feed") == feed),
            F.col("name") == F.col("file_name"),
            "left_anti",
        )
        return read_feed_files(
            spark,
            [
                re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", file.path)
                for file in new_df.collect()
            ],
        )

    return union_feeds(
        read_feed(feed, path) for feed, path in enumerate(paths, start=1)
    )


def _is_parquet_table(spark: SparkSession, path: str) -> bool:
    _check_exists(spark, path)
    if path.rstrip("/").endswith(".parquet"):
        return True
    return any(
        name.endswith(".parquet") for name in spark.read.text(path).inputFiles()[:1]
    )


def _check_exists(spark: SparkSession, path: str) -> None:
    if not Location(spark, path).count_matches():
        raise InputError(f"{path} does not exist")
