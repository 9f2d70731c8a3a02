"""Streaming jobs that extract and count chat keywords.

Jobs take a loader function for the stopwords. It is called for every micro-batch, so changes to the list take
effect without a restart.
"""

from collections.abc import Callable
from fractions import Fraction
from functools import cached_property, reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedloom.functions.text import tokenize
from feedloom.operators import chat_lines
from feedloom.operators.chat_lines import AGENT, CUSTOMER, KEYWORD, OCCURANCE
from feedloom.operators.joins import join_lookup
from feedloom.plans.chat import keyword_job
from feedloom.plans.chat.keyword_job import (
    COUNTS_SCHEMA,
    INTERVAL_COUNTS_SCHEMA,
    INTERVAL_SECONDS,
    KeywordOutputs,
)
from feedloom.scratch import materialize
from feedloom.sinks.tables import BatchTable, SnapshotTable
from feedloom.storage import Location
from feedloom.streaming.job import RunningAggregateJob, StreamJob

Loader = Callable[[], DataFrame]

PREVIEW_ROWS = 30


class KeywordStream(StreamJob):
    """Appends each micro-batch's customer keywords to a table and writes their counts to JSON files.

    `preview` prints a sample of both outputs after each batch. `single_file` writes each batch's counts to one file.
    """

    def __init__(
        self,
        output: Location,
        stopwords: Loader,
        table: str | None = None,
        preview: bool = False,
        single_file: bool = False,
    ):
        super().__init__(output)
        self.outputs = KeywordOutputs(output, table, single_file)
        self._stopwords = stopwords
        self._preview = preview

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self._store(batch, self._stopwords(), batch_id)

    def write_counts(self, stored_keywords: DataFrame, batch_id: int) -> None:
        counts = self.outputs.write_counts(stored_keywords, batch_id)
        if self._preview:
            print(f"batch {batch_id}")
            stored_keywords.show(PREVIEW_ROWS)
            counts.orderBy(*chat_lines.most_frequent_first()).show(PREVIEW_ROWS)

    def result(self) -> DataFrame:
        return self.outputs.keywords.read()

    def _store(self, batch: DataFrame, stopwords: DataFrame, batch_id: int) -> None:
        self.write_counts(
            self.outputs.write_keywords(batch, stopwords, batch_id), batch_id
        )


class MonitoredKeywordStream(KeywordStream):
    """A keyword stream that also records line and token metrics per micro-batch and arrival hour."""

    _FIGURES = (
        "raw_lines",
        "customer_messages",
        "agent_messages",
        "other_messages",
        "tokens",
        "keywords",
    )

    @cached_property
    def figures(self) -> BatchTable:
        metrics_ddl = ", ".join(f"{name} bigint" for name in self._FIGURES)
        return BatchTable(
            self.output / "figures", f"hour_start timestamp_ntz, {metrics_ddl}"
        )

    def result(self) -> DataFrame:
        """Return hourly metrics aggregated over all batches so far."""
        totals = self._added_up(self.figures.read())
        message_cols = ("customer_messages", "agent_messages", "other_messages")
        malformed = (F.col("raw_lines") - sum(map(F.col, message_cols))).alias(
            "malformed_lines"
        )
        removed = (F.col("tokens") - F.col("keywords")).alias("removed_tokens")
        return totals.select(
            "hour_start", "raw_lines", *message_cols, malformed, removed, "keywords"
        )

    def _store(self, batch: DataFrame, stopwords: DataFrame, batch_id: int) -> None:
        # Materialize the stopwords so counts and metrics use the same snapshot, even if the list changes mid-batch.
        stopwords = materialize(stopwords, "stopwords")
        super()._store(batch, stopwords, batch_id)
        lines = batch.select(
            F.window("received_at", "1 hour")["start"].alias("hour_start"), "raw_line"
        )
        message_type = F.col("type")
        messages_by_hour = chat_lines.messages(lines).groupBy("hour_start")
        keywords = chat_lines.customer_keywords(lines, stopwords, keep_empty=True)
        metric_dfs = [
            lines.groupBy("hour_start").agg(F.count("*").alias("raw_lines")),
            keywords.groupBy("hour_start").agg(F.count("*").alias("keywords")),
            messages_by_hour.agg(
                F.count_if(message_type == CUSTOMER).alias("customer_messages"),
                F.count_if(message_type == AGENT).alias("agent_messages"),
                F.count_if(~message_type.isin(CUSTOMER, AGENT)).alias("other_messages"),
                F.sum(
                    F.when(message_type == CUSTOMER, F.size(tokenize(F.col("chat"))))
                ).alias("tokens"),
            ),
        ]
        self.figures.write(
            self._added_up(
                reduce(lambda acc, df: acc.unionByName(df, True), metric_dfs)
            ),
            batch_id,
        )

    def _added_up(self, metrics: DataFrame) -> DataFrame:
        return metrics.groupBy("hour_start").agg(
            *(F.zeroifnull(F.sum(name)).alias(name) for name in self._FIGURES)
        )


class RunningKeywordCounts(RunningAggregateJob):
    """Maintains a running count and first/last seen timestamps for each keyword.

    State is never evicted, so it grows with the vocabulary; use `KeywordHeavyHitters` for bounded state.
    The stopwords are part of the streaming plan, so changing the list requires a restart.
    """

    key = KEYWORD
    schema = f"{COUNTS_SCHEMA}, first_seen timestamp_ntz, last_seen timestamp_ntz"

    def __init__(self, output: Location, stopwords: DataFrame):
        super().__init__(output)
        self._stopwords = stopwords

    def aggregate(self, stream: DataFrame) -> DataFrame:
        by_keyword = chat_lines.customer_keywords(
            stream, self._stopwords, keep_empty=True
        ).groupBy(KEYWORD)
        return by_keyword.agg(
            F.count("*").alias(OCCURANCE),
            F.min("received_at").alias("first_seen"),
            F.max("received_at").alias("last_seen"),
        )


class IntervalKeywordCounts(StreamJob):
    """Writes JSON keyword counts per tumbling window of arrival time.

    Each micro-batch writes partial counts that are summed on read, so the job is stateless and never drops late data.
    """

    def __init__(
        self, output: Location, stopwords: Loader, seconds: int = INTERVAL_SECONDS
    ):
        super().__init__(output)
        self.counts = BatchTable(output / "counts", INTERVAL_COUNTS_SCHEMA, "json")
        self._stopwords = stopwords
        self._seconds = seconds

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.counts.write(
            keyword_job.count_per_interval(batch, self._stopwords(), self._seconds),
            batch_id,
        )

    def result(self) -> DataFrame:
        return (
            self.counts.read()
            .groupBy("interval_start", KEYWORD)
            .agg(F.sum(OCCURANCE).alias(OCCURANCE))
        )


class DynamicStopwordCounts(StreamJob):
    """Counts kept and dropped occurrences of each token against a stopword list that changes at runtime.

    Each line is filtered with the list as of the end of its interval. Replayed or late batches therefore produce the
    same result, and later edits never affect earlier output.
    """

    def __init__(
        self,
        output: Location,
        stopwords: Loader,
        edits: Loader,
        seconds: int = INTERVAL_SECONDS,
    ):
        super().__init__(output)
        self._counts = BatchTable(output / "counts", f"{COUNTS_SCHEMA}, dropped bigint")
        self._stopwords = stopwords
        self._edits = edits
        self._seconds = seconds

    def process(self, batch: DataFrame, batch_id: int) -> None:
        edits = (
            self._with_interval(self._edits(), "edited_at")
            .groupBy(F.col("stopword").alias(KEYWORD), "interval")
            .agg(F.max_by("listed", F.struct("edited_at", "edit_id")).alias("listed"))
        )
        baseline = (
            self._stopwords()
            .select(F.col("stopword").alias(KEYWORD), F.lit(True).alias("listed"))
            .distinct()
        )
        # Each token has at most one count and one edit per interval; baseline rows have a null interval and sort first.
        timeline = (
            self._count_tokens(batch, edits)
            .unionByName(edits, True)
            .unionByName(baseline, True)
        )
        as_of_window = Window.partitionBy(KEYWORD).orderBy(
            F.asc_nulls_first("interval")
        )
        forward_filled = timeline.withColumn(
            "listed", F.last("listed", ignorenulls=True).over(as_of_window)
        )
        dropped = F.sum(F.when(F.col("listed"), F.col(OCCURANCE)).otherwise(0))
        by_token = forward_filled.filter(F.col(OCCURANCE).isNotNull()).groupBy(KEYWORD)
        counts = by_token.agg(
            (F.sum(OCCURANCE) - dropped).alias(OCCURANCE), dropped.alias("dropped")
        )
        self._counts.write(counts, batch_id)

    def result(self) -> DataFrame:
        """Return total counts for tokens that were kept at least once."""
        totals = (
            self._counts.read()
            .groupBy(KEYWORD)
            .agg(*(F.sum(name).alias(name) for name in (OCCURANCE, "dropped")))
        )
        return totals.filter(F.col(OCCURANCE) > 0)

    def _count_tokens(self, batch: DataFrame, edits: DataFrame) -> DataFrame:
        """Count edited tokens per interval. Other tokens get one row each, as their stopword status never changes."""
        lines = self._with_interval(batch, "received_at")
        tokens = chat_lines.explode_tokens(
            chat_lines.customer_messages(lines), keep_empty=True
        )
        edited_tokens = edits.select(KEYWORD, F.lit(True).alias("is_edited")).distinct()
        interval = F.when(F.col("is_edited"), F.col("interval")).alias("interval")
        return chat_lines.count_keywords(
            join_lookup(tokens, edited_tokens, [KEYWORD], "left"), interval
        )

    def _with_interval(self, df: DataFrame, timestamp_col: str) -> DataFrame:
        return df.withColumn(
            "interval", F.window(timestamp_col, f"{self._seconds} seconds")["start"]
        )


class KeywordHeavyHitters(StreamJob):
    """Tracks the most frequent keywords in an unbounded stream using a fixed-size Misra-Gries summary.

    Each micro-batch's exact counts are merged into the summary, the top `counters` entries are kept, and the next
    largest count is subtracted from each (Agarwal et al., "Mergeable summaries", 2012). A counter never overestimates,
    and underestimates by at most 1 / (`counters` + 1) of all keyword occurrences.
    """

    def __init__(
        self,
        output: Location,
        stopwords: Loader,
        counters: int = 2000,
        share: Fraction = Fraction(1, 200),
    ):
        if share * (counters + 1) <= 1:
            raise ValueError(
                f"{counters} counters cannot find keywords with a share of {share}"
            )
        super().__init__(output)
        self.summary = SnapshotTable(
            output / "summary", f"{COUNTS_SCHEMA}, total_keywords bigint"
        )
        self._stopwords = stopwords
        self._counters = counters
        self._share = share

    def process(self, batch: DataFrame, batch_id: int) -> None:
        previous_summary = self.summary.read()
        counts = chat_lines.count_keywords(
            chat_lines.customer_keywords(batch, self._stopwords())
        )
        by_keyword = counts.unionByName(
            previous_summary.drop("total_keywords")
        ).groupBy(KEYWORD)
        top_counts = chat_lines.top_keywords(
            by_keyword.agg(F.sum(OCCURANCE).alias(OCCURANCE)), self._counters + 1
        )
        totals = (
            previous_summary.agg(F.max("total_keywords")),
            counts.agg(F.sum(OCCURANCE)),
        )
        merged_summary = top_counts.select(
            F.inline("top"),
            F.zeroifnull(F.get("top", self._counters)[OCCURANCE]).alias("left_out"),
            sum(F.zeroifnull(total.scalar()) for total in totals).alias(
                "total_keywords"
            ),
        )
        self.summary.replace(
            merged_summary.withColumn(OCCURANCE, F.col(OCCURANCE) - F.col("left_out")),
            batch_id,
        )

    def result(self) -> DataFrame:
        """Return every keyword whose relative frequency may reach `share`, allowing for the summary's error bound."""
        min_share = float(self._share - Fraction(1, self._counters + 1))
        heavy_hitters = self.summary.read().filter(
            F.col(OCCURANCE) >= min_share * F.col("total_keywords")
        )
        return heavy_hitters.withColumnRenamed(OCCURANCE, "approx_occurance")
