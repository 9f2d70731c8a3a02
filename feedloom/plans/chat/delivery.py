"""Audit chat message delivery for missing, late and duplicate records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.functions.times import minutes, seconds_between
from feedloom.operators.chat_lines import TOPIC_RECORD_KEY, messages
from feedloom.operators.ordering import running_max, with_running_aggregates


def audit_offsets(topic: DataFrame, late_after_minutes: int = 10) -> DataFrame:
    """Report redeliveries, missing offsets and late records for each topic partition."""
    offset = F.col("record_offset")
    created_at = F.col("created_at")
    records = topic.groupBy(*TOPIC_RECORD_KEY, "created_at").agg(
        F.count("*").alias("deliveries")
    )
    with_previous = with_running_aggregates(
        records,
        ["partition_no"],
        [offset],
        offset_before=running_max(offset),
        newest_before=running_max(created_at),
    )
    return with_previous.groupBy("partition_no").agg(
        F.sum("deliveries").alias("deliveries"),
        F.count("*").alias("records"),
        F.min(offset).alias("first_offset"),
        F.max(offset).alias("last_offset"),
        (F.max(offset) - (F.count("*") - 1) - F.min(offset)).alias("missing_offsets"),
        F.count_if(F.col("offset_before") + 1 < offset).alias("gaps"),
        F.count_if(
            created_at + minutes(late_after_minutes) < F.col("newest_before")
        ).alias("late_records"),
    )


def find_duplicate_messages(lines: DataFrame, within_seconds: int = 3) -> DataFrame:
    """Find messages repeated by the same sender too quickly to have been retyped. These inflate all counts."""
    received_at = F.col("received_at")
    with_previous = with_running_aggregates(
        messages(lines),
        ["id", "type", "chat"],
        [received_at, "line_id"],
        sent_before=running_max(received_at),
    )
    gaps = with_previous.withColumn(
        "seconds_after",
        seconds_between(F.col("sent_before"), received_at).cast("double"),
    )
    return gaps.filter(F.col("seconds_after") <= within_seconds).select(
        "line_id", "id", "type", "seconds_after"
    )
