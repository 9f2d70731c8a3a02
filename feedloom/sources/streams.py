"""Streaming sources: files, sockets and Kafka topics."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.functions.times import to_utc_ntz
from feedloom.sources.files import with_file_metadata
from feedloom.sources.replay import file_stream_options
from feedloom.sources.tables import union_feeds


def read_feed_stream(
    spark: SparkSession, *paths: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream lines from one folder per feed. A file is never split across micro-batches."""
    return union_feeds(
        _read_text_stream(spark, path, files_per_batch) for path in paths
    )


def read_chat_file_stream(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream `received_at` and `raw_line` from the chat files that arrive in a folder."""
    return _read_text_stream(spark, path, files_per_batch).select(
        F.col("delivered_at").alias("received_at"), "raw_line"
    )


def read_chat_socket_stream(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Stream `received_at` and `raw_line` from a socket. Sockets aren't replayable, so a restart loses unread lines."""
    lines_df = (
        spark.readStream.format("socket")
        .options(host=host, port=port, includeTimestamp=True)
        .load()
    )
    return lines_df.select(
        to_utc_ntz("timestamp").alias("received_at"), F.col("value").alias("raw_line")
    )


def chat_topic(
    spark: SparkSession,
    brokers: str,
    topics: Sequence[str],
    starting_offsets: str = "latest",
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Stream records from Kafka topics. Requires the spark-sql-kafka connector.

    `starting_offsets` is `latest`, `earliest` or a JSON string of offsets. It applies only to the first run: a restart
    resumes from the checkpoint. `options`, such as `kafka.group.id`, are passed to the connector.
    """
    reader = spark.readStream.format("kafka").options(
        **kafka_options(brokers, topics, starting_offsets) | dict(options or {})
    )
    return to_topic_records(reader.load())


def kafka_options(
    brokers: str, topics: Sequence[str], starting_offsets: str = "latest"
) -> dict[str, str]:
    return {
        "kafka.bootstrap.servers": brokers,
        "subscribe": ",".join(topics),
        "startingOffsets": starting_offsets,
    }


def to_topic_records(kafka_df: DataFrame) -> DataFrame:
    """Map the Kafka connector's columns to the topic record schema."""
    return kafka_df.select(
        F.col("offset").alias("record_offset"),
        F.col("partition").alias("partition_no"),
        to_utc_ntz("timestamp").alias("created_at"),
        F.col("key").cast("string").alias("record_key"),
        F.col("value").cast("string").alias("record_value"),
    )


def to_chat_lines(records_df: DataFrame) -> DataFrame:
    """Convert topic records to chat lines, for jobs that don't deduplicate. `received_at` is the producer timestamp."""
    return records_df.select(
        F.col("created_at").alias("received_at"),
        F.col("record_value").alias("raw_line"),
    )


def _read_text_stream(
    spark: SparkSession, path: str, files_per_batch: int | None
) -> DataFrame:
    return with_file_metadata(
        spark.readStream.options(**file_stream_options(files_per_batch)).text(path)
    )
