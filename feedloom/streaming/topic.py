"""Streaming jobs that consume the chat topic. Each job deduplicates records redelivered by the broker."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedloom.functions.times import epoch_days_between, minutes
from feedloom.operators import chat_lines
from feedloom.operators.chat_lines import (
    AGENT,
    CUSTOMER,
    KEYWORD,
    OCCURANCE,
    TOPIC_RECORD_KEY,
)
from feedloom.operators.joins import join_lookup
from feedloom.operators.ordering import top_per_group
from feedloom.plans.chat.keyword_job import COUNTS_SCHEMA
from feedloom.plans.learning.intents import IntentModel
from feedloom.sinks.tables import (
    BUCKET,
    COMPACTION_INTERVAL,
    BatchTable,
    BucketedLog,
    UpsertTable,
)
from feedloom.storage import Location
from feedloom.streaming.deduplication import create_topic_key_store
from feedloom.streaming.job import RunningAggregateJob, StreamJob
from feedloom.streaming.keywords import Loader

_KEY_SCHEMA = "partition_no int, record_offset bigint"


class TopicLanding(StreamJob):
    """Appends each topic message to a table exactly once."""

    def __init__(
        self,
        output: Location,
        table: str | None = None,
        fold_every: int = COMPACTION_INTERVAL,
    ):
        super().__init__(output)
        self._seen = create_topic_key_store(output / "seen", fold_every)
        schema = f"{_KEY_SCHEMA}, created_at timestamp_ntz, record_key string, id bigint, chat string, type string"
        self._messages = BatchTable(output / "messages", schema, name=table)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        new_records = self._seen.first_deliveries(batch, batch_id)
        self._messages.write(chat_lines.messages(new_records, "record_value"), batch_id)

    def result(self) -> DataFrame:
        return self._messages.read()


class ConversationArchive(RunningAggregateJob):
    """Maintains one ordered transcript per conversation, upserted whenever a micro-batch adds to it.

    A conversation's state is the set of its turns, so redelivered records are deduplicated, late records are sorted
    into position, and each batch loads state only for the conversations it contains.
    """

    key = "record_key"
    schema = (
        "record_key string, started_at timestamp_ntz, ended_at timestamp_ntz, customer_id bigint, agents bigint, "
        "transcript array<string>"
    )

    def aggregate(self, stream: DataFrame) -> DataFrame:
        messages = chat_lines.messages(
            stream.filter(F.col("record_key").isNotNull()), "record_value"
        )
        turns = F.collect_set(
            F.struct("created_at", *TOPIC_RECORD_KEY, "type", "id", "chat")
        )
        by_conversation = messages.filter(F.col("type").isin(CUSTOMER, AGENT)).groupBy(
            "record_key"
        )

        def get_speaker_ids(speaker_type: str) -> Column:
            return F.filter("turns", lambda turn: turn["type"] == speaker_type)["id"]

        return by_conversation.agg(F.sort_array(turns).alias("turns")).select(
            "record_key",
            F.array_min("turns.created_at").alias("started_at"),
            F.array_max("turns.created_at").alias("ended_at"),
            F.get(get_speaker_ids(CUSTOMER), 0).alias("customer_id"),
            F.size(F.array_distinct(get_speaker_ids(AGENT)))
            .cast("bigint")
            .alias("agents"),
            F.transform(
                "turns", lambda turn: F.concat_ws(":", turn["type"], turn["chat"])
            ).alias("transcript"),
        )


class IntentScoring(StreamJob):
    """Scores customer messages with a pretrained model and appends the predicted intents to a table."""

    def __init__(
        self, output: Location, model_location: Location, table: str | None = None
    ):
        super().__init__(output)
        self._seen = create_topic_key_store(output / "seen")
        self._model = IntentModel.load(model_location)
        self._scored = BatchTable(
            output / "scored",
            f"{_KEY_SCHEMA}, id bigint, predicted_intent string",
            name=table,
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        new_records = self._seen.first_deliveries(
            batch.select(*TOPIC_RECORD_KEY, "record_value"), batch_id
        )
        self._scored.write(
            self._model.predict(
                chat_lines.customer_messages(new_records, "record_value")
            ),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self._scored.read()


class TrendingKeywords(StreamJob):
    """Tracks the most frequent keywords in each sliding event-time window.

    Keywords are pre-aggregated per step (the slide interval). Each micro-batch appends to those counts and re-ranks
    only the affected windows, so a late record updates its windows no matter when it arrives.
    """

    def __init__(
        self,
        output: Location,
        stopwords: Loader,
        count: int = 5,
        window_minutes: int = 60,
        step_minutes: int = 15,
        fold_every: int = COMPACTION_INTERVAL,
    ):
        if window_minutes % step_minutes:
            raise ValueError("a window must last a whole number of steps")
        super().__init__(output)
        self._seen = create_topic_key_store(output / "seen", fold_every)
        self._steps = BucketedLog(
            output / "steps", f"step_start timestamp_ntz, {COUNTS_SCHEMA}", fold_every
        )
        ranking_schema = f"window_start timestamp_ntz, seqno int, {COUNTS_SCHEMA}"
        self._leaders = UpsertTable(output / "leaders", ranking_schema, "window_start")
        self._stopwords = stopwords
        self._count = count
        self._window_minutes = window_minutes
        self._step_minutes = step_minutes

    def process(self, batch: DataFrame, batch_id: int) -> None:
        counts = self._count_per_step(
            self._seen.first_deliveries(batch.drop("record_key"), batch_id)
        )
        start = F.col("step_start")
        window_size = minutes(self._window_minutes)
        appended = self._steps.append(
            counts.withColumn(BUCKET, F.explode(epoch_days_between(start, start))),
            batch_id,
        )
        days = appended.select(
            F.explode(
                epoch_days_between(start - window_size, start + window_size)
            ).alias(BUCKET)
        )
        candidate_counts = self._steps.look_up(days, before=batch_id).unionByName(
            appended
        )
        self._leaders.upsert(
            self._rank_windows_of(appended, candidate_counts), batch_id
        )

    def result(self) -> DataFrame:
        return self._leaders.read()

    def _count_per_step(self, records: DataFrame) -> DataFrame:
        step_start = F.window("created_at", f"{self._step_minutes} minutes")[
            "start"
        ].alias("step_start")
        lines = records.select(step_start, F.col("record_value").alias("raw_line"))
        return chat_lines.count_keywords(
            chat_lines.customer_keywords(lines, self._stopwords()), "step_start"
        )

    def _rank_windows_of(
        self, new_counts: DataFrame, candidate_counts: DataFrame
    ) -> DataFrame:
        affected_windows = (
            self._in_windows(new_counts.select("step_start"))
            .select("window_start")
            .distinct()
        )
        counts = (
            join_lookup(
                self._in_windows(candidate_counts),
                affected_windows,
                ["window_start"],
                "left_semi",
            )
            .groupBy("window_start", KEYWORD)
            .agg(F.sum(OCCURANCE).alias(OCCURANCE))
        )
        return top_per_group(
            counts, ["window_start"], chat_lines.most_frequent_first(), self._count
        )

    def _in_windows(self, steps: DataFrame) -> DataFrame:
        starts = (
            F.col("step_start") - minutes(lag)
            for lag in range(0, self._window_minutes, self._step_minutes)
        )
        return steps.withColumn("window_start", F.explode(F.array(*starts)))
