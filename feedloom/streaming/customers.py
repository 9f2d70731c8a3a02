"""Streaming jobs that maintain per-customer tables from chat messages."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedloom.functions.times import epoch_days_between, minutes
from feedloom.operators import chat_lines
from feedloom.operators.joins import join_lookup
from feedloom.operators.sizing import materialize_if_needed
from feedloom.sinks.tables import BUCKET, COMPACTION_INTERVAL, BucketedLog
from feedloom.sources.files import with_line_id
from feedloom.storage import Location
from feedloom.streaming.job import RunningAggregateJob, StreamJob
from feedloom.streaming.keywords import Loader


class CustomerActivity(RunningAggregateJob):
    """Tracks each customer's message count, first and last timestamps, and latest chat by event time."""

    key = "id"
    schema = "id bigint, messages bigint, first_at timestamp_ntz, last_at timestamp_ntz, last_chat string"

    def aggregate(self, stream_df: DataFrame) -> DataFrame:
        tiebreak_columns = ["line_id"] if "line_id" in stream_df.columns else []
        by_customer = chat_lines.customer_messages(stream_df).groupBy("id")
        return by_customer.agg(
            F.count("*").alias("messages"),
            F.min("received_at").alias("first_at"),
            F.max("received_at").alias("last_at"),
            F.max(F.struct("received_at", *tiebreak_columns, "chat"))["chat"].alias(
                "last_chat"
            ),
        )


class ChatSessions(StreamJob):
    """Sessionizes each customer's support messages. A session ends after more than `gap_minutes` of inactivity.

    There is no watermark: a late message can extend a session or merge two, regardless of their age. Before sorting,
    each batch is pre-aggregated per customer and tumbling window of `gap_minutes`, which can't contain a session
    boundary. This limits skew: even the busiest customer sends only a few dozen rows per day to the window functions.

    Sessions are bucketed by the days they span. A batch reads only the days around its messages, and appends only the
    sessions it starts or extends; each of those covers, and therefore supersedes, the sessions merged into it.
    """

    def __init__(
        self,
        output: Location,
        stopwords: Loader,
        gap_minutes: int = 30,
        fold_every: int = COMPACTION_INTERVAL,
    ):
        super().__init__(output)
        schema = "id bigint, session_start timestamp_ntz, session_end timestamp_ntz, messages bigint, keywords bigint"
        self._sessions = BucketedLog(output / "sessions", schema, fold_every)
        self._stopwords = stopwords
        self._gap_minutes = gap_minutes

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        partials_df = materialize_if_needed(
            self._fragments(with_line_id(batch_df.select("received_at", "raw_line")))
        )
        start = F.col("session_start")
        end = F.col("session_end")
        gap = minutes(self._gap_minutes)
        days_df = partials_df.select(
            F.explode(epoch_days_between(start - gap, end + gap)).alias(BUCKET)
        )
        existing_df = join_lookup(
            self._sessions.look_up(days_df, before=batch_id),
            partials_df.select("id"),
            ["id"],
            "left_semi",
        )
        combined_df = partials_df.withColumn("is_new", F.lit(True)).unionByName(
            _drop_superseded_sessions(existing_df), True
        )
        updated_df = self._joined_up(combined_df).filter("is_new")
        self._sessions.append(
            updated_df.withColumn(BUCKET, F.explode(epoch_days_between(start, end))),
            batch_id,
        )

    def result(self) -> DataFrame:
        return _drop_superseded_sessions(self._sessions.read())

    def _fragments(self, lines_df: DataFrame) -> DataFrame:
        chats_df = chat_lines.with_keyword_arrays(
            chat_lines.customer_messages(lines_df), self._stopwords()
        )
        tumbling_window = F.window("received_at", f"{self._gap_minutes} minutes").alias(
            "stretch"
        )
        partials_df = chats_df.groupBy("id", tumbling_window).agg(
            F.min("received_at").alias("session_start"),
            F.max("received_at").alias("session_end"),
            F.count("*").alias("messages"),
            F.sum(F.size("keywords")).alias("keywords"),
        )
        return partials_df.drop("stretch")

    def _joined_up(self, partials_df: DataFrame) -> DataFrame:
        window_spec = Window.partitionBy("id").orderBy("session_start")
        prev_end = F.max("session_end").over(
            window_spec.rowsBetween(Window.unboundedPreceding, -1)
        )
        flagged_df = partials_df.withColumn(
            "after_break",
            F.col("session_start") > prev_end + minutes(self._gap_minutes),
        )
        numbered_df = flagged_df.withColumn(
            "session_no", F.count_if("after_break").over(window_spec)
        )
        return numbered_df.groupBy("id", "session_no").agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("messages").alias("messages"),
            F.sum("keywords").alias("keywords"),
            F.bool_or("is_new").alias("is_new"),
        )


def _drop_superseded_sessions(sessions_df: DataFrame) -> DataFrame:
    window_spec = Window.partitionBy("id").orderBy("session_start", F.desc("messages"))
    prev_end = F.max("session_end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_df = sessions_df.withColumn(
        "superseded", (F.col("session_end") <= prev_end).eqNullSafe(True)
    )
    return flagged_df.filter(~F.col("superseded")).drop("superseded", BUCKET)
