"""Outputs of the keyword jobs: the keyword table, JSON keyword counts and daily totals."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.operators import chat_lines
from feedloom.operators.chat_lines import KEYWORD, OCCURANCE
from feedloom.sinks.files import read_json, read_parquet, overwrite_partitions
from feedloom.sinks.tables import BatchTable
from feedloom.storage import Location

# Keyword column name expected by downstream consumers of the keyword table.
CHAT_SPLITS = "chat_splits"

COUNTS_SCHEMA = f"{KEYWORD} string, {OCCURANCE} bigint"
INTERVAL_COUNTS_SCHEMA = f"interval_start timestamp_ntz, {COUNTS_SCHEMA}"
INTERVAL_SECONDS = 50


class KeywordOutputs:
    """Sinks for the keyword table and JSON counts, shared by the batch and streaming jobs."""

    def __init__(
        self, output: Location, table: str | None = None, single_file: bool = False
    ):
        self.keywords = BatchTable(
            output / "keywords", f"id bigint, {CHAT_SPLITS} string", name=table
        )
        self.counts = BatchTable(output / "counts", COUNTS_SCHEMA, "json")
        self._single_file = single_file

    def write_keywords(
        self, lines: DataFrame, stopwords: DataFrame, batch_id: int
    ) -> DataFrame:
        """Append one row per keyword occurrence and return the stored rows."""
        occurrences = chat_lines.customer_keywords(lines, stopwords, keep_empty=True)
        return self.keywords.write(
            occurrences.withColumnRenamed(KEYWORD, CHAT_SPLITS), batch_id
        )

    def write_counts(self, stored_keywords: DataFrame, batch_id: int) -> DataFrame:
        """Append keyword counts. Counting the stored keywords instead of the chats keeps both outputs consistent."""
        occurrences = stored_keywords.withColumnRenamed(CHAT_SPLITS, KEYWORD)
        return self.counts.write(
            chat_lines.count_keywords(occurrences), batch_id, self._single_file
        )

    def total_counts(self) -> DataFrame:
        """Sum the stored counts per keyword across all batches."""
        return (
            self.counts.read().groupBy(KEYWORD).agg(F.sum(OCCURANCE).alias(OCCURANCE))
        )

    def reconcile(self) -> DataFrame:
        """Return `table_rows` and `json_total` per keyword. They match unless a batch was lost or duplicated."""
        row_counts = (
            self.keywords.read()
            .groupBy(F.col(CHAT_SPLITS).alias(KEYWORD))
            .agg(F.count("*").alias("table_rows"))
        )
        return row_counts.join(
            self.total_counts().withColumnRenamed(OCCURANCE, "json_total"),
            KEYWORD,
            "full",
        ).na.fill(0)


def process_backlog(
    lines: DataFrame, stopwords: DataFrame, outputs: KeywordOutputs
) -> DataFrame:
    """Write customer keywords and their counts as a new batch, and return the counts.

    The counts are written last and determine the batch ID, so a rerun after an interruption retries the same batch.
    """
    batch_id = outputs.counts.next_batch()
    return outputs.write_counts(
        outputs.write_keywords(lines, stopwords, batch_id), batch_id
    )


def count_per_interval(
    lines: DataFrame, stopwords: DataFrame, seconds: int = INTERVAL_SECONDS
) -> DataFrame:
    """Count keywords per `interval_start`, using tumbling windows aligned to the Unix epoch."""
    windowed = lines.select(
        F.window("received_at", f"{seconds} seconds")["start"].alias("interval_start"),
        "raw_line",
    )
    return chat_lines.count_keywords(
        chat_lines.customer_keywords(windowed, stopwords, keep_empty=True),
        "interval_start",
    )


def compact_interval_counts(
    source: Location, target: Location, days: Sequence[date] | None = None
) -> DataFrame:
    """Roll up the JSON interval counts into a table partitioned by day, and return that table.

    Only the partitions for `days` (default: all days in `source`) are overwritten. An interval can span several
    batches, so its partial counts are summed first.
    """
    chat_date = F.col("interval_start").cast("date").alias("chat_date")
    counts = read_json(source, INTERVAL_COUNTS_SCHEMA)
    if days is not None:
        counts = counts.filter(chat_date.isin(list(days)))
    interval_totals = counts.groupBy("interval_start", KEYWORD).agg(
        F.sum(OCCURANCE).alias(OCCURANCE)
    )
    daily_totals = interval_totals.groupBy(chat_date, KEYWORD).agg(
        F.sum(OCCURANCE).alias(OCCURANCE),
        F.count("*").alias("intervals"),
        F.max(OCCURANCE).alias("peak_occurance"),
    )
    overwrite_partitions(daily_totals, target, ["chat_date"])
    return read_parquet(target, daily_totals.schema)
