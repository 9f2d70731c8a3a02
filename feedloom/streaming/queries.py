"""Entry points that run the streaming jobs by replaying a directory of input tables in micro-batches.

Each function blocks until its stream terminates. Outputs are written to a new directory under `spark.checkpoint.dir`.
"""

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.operators import chat_lines
from feedloom.operators.feed_lines import FILE_KEY
from feedloom.plans.learning import intents
from feedloom.scratch import create_scratch_folder
from feedloom.sources.replay import LandingFolder, replay_in_increments
from feedloom.sources.streams import to_chat_lines
from feedloom.sources.tables import Tables
from feedloom.streaming import customers, insurance, keywords, topic


def chat_keyword_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the chat lines into a keyword table and JSON counts, and return the table."""
    tables = Tables(spark, data_dir)
    output = create_scratch_folder(spark, "keyword_stream")
    job = keywords.KeywordStream(output, tables.stopwords, table=output.name)
    return job.drain(tables.stream("chat_lines")).result()


def chat_topic_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into a keyword table and JSON counts, and return the total counts."""
    tables = Tables(spark, data_dir)
    output = create_scratch_folder(spark, "topic_stream")
    job = keywords.KeywordStream(output, tables.stopwords, table=output.name)
    return job.drain(to_chat_lines(tables.stream("chat_topic"))).outputs.total_counts()


def chat_stream_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the keyword stream and return hourly line and token metrics."""
    tables = Tables(spark, data_dir)
    job = keywords.MonitoredKeywordStream(
        create_scratch_folder(spark, "monitored_stream"), tables.stopwords
    )
    return job.drain(tables.stream("chat_lines")).result()


class _StreamStoppedBetweenWrites(keywords.KeywordStream):
    stop_in_batch: int
    was_stopped = False

    def write_counts(self, stored_keywords: DataFrame, batch_id: int) -> None:
        if batch_id == self.stop_in_batch:
            self.was_stopped = True
            raise InterruptedError(f"batch {batch_id} was stopped on purpose")
        super().write_counts(stored_keywords, batch_id)


def chat_stream_restart(
    spark: SparkSession, data_dir: str, restart_date: str = "2019-10-08"
) -> DataFrame:
    """Test recovery: fail the keyword stream between its two writes, restart it and reconcile the two outputs."""
    tables = Tables(spark, data_dir)
    output = create_scratch_folder(spark, "stream_restart")
    lines = tables.chat_lines()
    is_before_restart = F.col("received_at").cast("date") < restart_date
    landing_folder = LandingFolder(spark, lines.schema)
    first_run = _StreamStoppedBetweenWrites(output, tables.stopwords, table=output.name)
    first_run.stop_in_batch = (
        landing_folder.deliver(lines.filter(is_before_restart), batches=2) - 1
    )
    try:
        first_run.drain(landing_folder.stream())
    except StreamingQueryException:
        if not first_run.was_stopped:
            raise
    landing_folder.deliver(lines.filter(~is_before_restart))
    second_run = keywords.KeywordStream(output, tables.stopwords, table=output.name)
    return second_run.drain(landing_folder.stream()).outputs.reconcile()


def stream_keyword_running_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a running count per keyword across all chats."""
    tables = Tables(spark, data_dir)
    job = keywords.RunningKeywordCounts(
        create_scratch_folder(spark, "running_counts"), tables.stopwords()
    )
    return job.drain(tables.stream("chat_lines")).result()


def stream_keyword_interval_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count keywords in 50-second tumbling windows of arrival time."""
    tables = Tables(spark, data_dir)
    job = keywords.IntervalKeywordCounts(
        create_scratch_folder(spark, "interval_counts"), tables.stopwords
    )
    return job.drain(tables.stream("chat_lines")).result()


def stream_stopword_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count kept and dropped tokens against a stopword list that changes at runtime."""
    tables = Tables(spark, data_dir)
    output = create_scratch_folder(spark, "stopword_reload")
    job = keywords.DynamicStopwordCounts(
        output, tables.stopwords, tables.stopword_edits
    )
    return job.drain(tables.stream("chat_lines")).result()


def approx_heavy_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track heavy hitters (at least 0.5% of all keyword occurrences) in bounded memory."""
    tables = Tables(spark, data_dir)
    job = keywords.KeywordHeavyHitters(
        create_scratch_folder(spark, "heavy_keywords"), tables.stopwords
    )
    return job.drain(tables.stream("chat_lines")).result()


def stream_chat_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each customer's messages into support sessions."""
    tables = Tables(spark, data_dir)
    job = customers.ChatSessions(
        create_scratch_folder(spark, "sessions"), tables.stopwords
    )
    return job.drain(tables.stream("chat_lines")).result()


def stream_customer_activity_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each customer's message count and latest chat."""
    job = customers.CustomerActivity(create_scratch_folder(spark, "customer_activity"))
    return job.drain(Tables(spark, data_dir).stream("chat_lines")).result()


def stream_topic_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each topic message exactly once."""
    output = create_scratch_folder(spark, "topic_landing")
    return (
        topic.TopicLanding(output, output.name)
        .drain(Tables(spark, data_dir).stream("chat_topic"))
        .result()
    )


def stream_conversation_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive each conversation in the topic as an ordered transcript."""
    job = topic.ConversationArchive(create_scratch_folder(spark, "conversations"))
    return job.drain(Tables(spark, data_dir).stream("chat_topic")).result()


def stream_trending_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the top five keywords over a one-hour window that slides every 15 minutes."""
    tables = Tables(spark, data_dir)
    job = topic.TrendingKeywords(
        create_scratch_folder(spark, "trending"), tables.stopwords
    )
    return job.drain(tables.stream("chat_topic")).result()


def stream_intent_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save an intent model on the labelled chat lines, then score the topic's customer messages."""
    tables = Tables(spark, data_dir)
    output = create_scratch_folder(spark, "intent_scoring")
    labelled = intents.with_labels(
        chat_lines.customer_messages(tables.chat_lines()), tables.chat_intents()
    )
    intents.IntentModel.train(labelled).save(output / "model")
    return (
        topic.IntentScoring(output, output / "model", output.name)
        .drain(tables.stream("chat_topic"))
        .result()
    )


def stream_feed_clean_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, merge and deduplicate feed files as they arrive, restarting the stream before each increment."""
    output = create_scratch_folder(spark, "feed_stream")
    job = insurance.FeedCleanMerge(output, output.name)
    for stream in replay_in_increments(
        Tables(spark, data_dir).feed_lines(), together=FILE_KEY
    ):
        job.drain(stream)
    return job.result()


def stream_profession_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the top ten (state, profession) groups per protocol as records arrive."""
    tables = Tables(spark, data_dir)
    job = insurance.ProfessionLeaders(
        create_scratch_folder(spark, "profession_leaders"), tables.master_lines()
    )
    return job.drain(
        tables.stream("insurance_records", "statecode", "custnum", "networkurl")
    ).result()
