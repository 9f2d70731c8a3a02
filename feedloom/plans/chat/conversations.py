"""Reports on reply times and unanswered conversations. Neither requires a whole conversation to fit in one task."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.functions.times import seconds_between
from feedloom.operators import chat_lines
from feedloom.operators.chat_lines import AGENT, CUSTOMER, TOPIC_RECORD_KEY
from feedloom.operators.ordering import running_sum, with_running_aggregates


def compute_reply_times(topic: DataFrame) -> DataFrame:
    """Compute per-agent wait times, from a customer's first unanswered message to the agent's reply."""
    waits = _build_exchanges(topic).withColumn(
        "wait", seconds_between(F.col("asked_at"), F.col("answered_at"))
    )
    by_agent = waits.filter(F.col("wait").isNotNull()).groupBy("agent_id")
    return by_agent.agg(
        F.count("*").alias("replies"),
        (F.sum("wait").cast("double") / F.count("*")).alias("avg_wait_seconds"),
        F.max("wait").cast("double").alias("max_wait_seconds"),
    )


def find_unanswered_conversations(topic: DataFrame) -> DataFrame:
    """Return conversations that end with a customer message, with the time the customer started waiting."""
    return (
        _build_exchanges(topic)
        .filter(F.col("answered_at").isNull())
        .select(
            "record_key",
            F.col("asked_at").alias("waiting_since"),
            F.col("questions").alias("unanswered_messages"),
            F.col("answers_before").alias("agent_messages"),
        )
    )


def _build_exchanges(topic: DataFrame) -> DataFrame:
    """Return one row per exchange: consecutive customer messages and the agent's reply. Either part may be missing."""
    is_agent = F.col("type") == AGENT
    messages = (
        chat_lines.messages(
            topic.filter(F.col("record_key").isNotNull()), "record_value"
        )
        .filter(F.col("type").isin(CUSTOMER, AGENT))
        .select(
            "record_key",
            "created_at",
            *TOPIC_RECORD_KEY,
            F.when(is_agent, F.col("id")).alias("agent_id")
        )
        .distinct()
    )
    is_reply = F.col("agent_id").isNotNull()
    # The number of preceding agent messages identifies the exchange a message belongs to.
    with_exchange_id = with_running_aggregates(
        messages,
        ["record_key"],
        ["created_at", *TOPIC_RECORD_KEY],
        answers_before=running_sum(is_reply.cast("int")),
    )
    return with_exchange_id.groupBy("record_key", "answers_before").agg(
        F.count_if(~is_reply).alias("questions"),
        F.min(F.when(~is_reply, F.col("created_at"))).alias("asked_at"),
        F.min(F.when(is_reply, F.col("created_at"))).alias("answered_at"),
        F.max("agent_id").alias("agent_id"),
    )
