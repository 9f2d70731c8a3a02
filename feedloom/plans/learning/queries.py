"""The learning jobs on a folder of input tables. Outputs go to a new folder under `spark.checkpoint.dir`."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.operators import chat_lines
from feedloom.plans.learning import intents, issue_clusters, related
from feedloom.scratch import create_scratch_folder
from feedloom.sinks.files import write_json, write_parquet
from feedloom.sources.tables import Tables
from feedloom.storage import Location

log = logging.getLogger(__name__)

HOLDOUT_START_DATE = "2019-10-11"


def chat_intent_classifier(
    spark: SparkSession, data_dir: str, held_out_from: str = HOLDOUT_START_DATE
) -> DataFrame:
    """Train on chats before `held_out_from`, classify every customer message, and save the model and its accuracy."""
    output = create_scratch_folder(spark, "intents")
    predictions = write_parquet(
        _predict_intents(Tables(spark, data_dir), held_out_from, output),
        output / "predictions",
    )
    write_json(intents.compute_accuracy(predictions), output / "accuracy")
    log.info(
        "the intent model and its accuracy on held-out messages are in %s", output.path
    )
    return predictions


def chat_intent_accuracy(
    spark: SparkSession, data_dir: str, held_out_from: str = HOLDOUT_START_DATE
) -> DataFrame:
    """Train on chats before `held_out_from` and report accuracy on the holdout set, overall and per intent."""
    return intents.compute_accuracy(
        _predict_intents(
            Tables(spark, data_dir),
            held_out_from,
            create_scratch_folder(spark, "intents"),
        )
    )


def chat_intent_daily_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on all labelled chats and return the daily intent distribution of customer messages."""
    messages = _load_labelled_messages(Tables(spark, data_dir))
    return intents.compute_daily_distribution(
        messages, intents.IntentModel.train(messages)
    )


def chat_issue_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customer messages into twenty issues and save a summary of each cluster."""
    output = create_scratch_folder(spark, "issue_clusters")
    clustered = _cluster_and_write_messages(Tables(spark, data_dir), output)
    write_json(issue_clusters.describe_clusters(clustered), output / "clusters")
    log.info("the size and the telling keywords of each cluster are in %s", output.path)
    return clustered.withColumn("keywords", F.size("keywords").cast("bigint"))


def chat_issue_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customer messages into twenty issues and return each one's size and ten most distinctive keywords."""
    output = create_scratch_folder(spark, "issue_clusters")
    return issue_clusters.describe_clusters(
        _cluster_and_write_messages(Tables(spark, data_dir), output)
    )


def related_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each keyword's five most similar keywords by context, ignoring case and surrounding punctuation."""
    tables = Tables(spark, data_dir)
    messages = chat_lines.customer_messages(tables.chat_lines())
    return related.find_related_keywords(
        chat_lines.with_normalized_keyword_arrays(messages, tables.stopwords())
    )


def _load_labelled_messages(tables: Tables) -> DataFrame:
    return intents.with_labels(
        chat_lines.customer_messages(tables.chat_lines()), tables.chat_intents()
    )


def _predict_intents(tables: Tables, held_out_from: str, output: Location) -> DataFrame:
    is_held_out = F.col("received_at").cast("date") >= held_out_from
    return intents.train_and_predict(
        _load_labelled_messages(tables).withColumn("held_out", is_held_out),
        output / "model",
    )


def _cluster_and_write_messages(tables: Tables, output: Location) -> DataFrame:
    return write_parquet(
        issue_clusters.cluster_messages(_load_keyword_arrays(tables)),
        output / "messages",
    )


def _load_keyword_arrays(tables: Tables) -> DataFrame:
    messages = chat_lines.customer_messages(tables.chat_lines())
    return chat_lines.with_keyword_arrays(messages, tables.stopwords()).select(
        "line_id", "keywords"
    )
