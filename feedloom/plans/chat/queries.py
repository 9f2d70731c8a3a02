"""The chat jobs on a folder of input tables. Outputs go to a new folder under `spark.checkpoint.dir`."""

from pyspark.sql import DataFrame, SparkSession

from feedloom.operators.chat_lines import malformed_lines
from feedloom.plans.chat import (
    audiences,
    conversations,
    cooccurrence,
    delivery,
    keyword_job,
    trends,
    views,
    vocabulary,
)
from feedloom.scratch import create_scratch_folder
from feedloom.sinks.files import write_parquet
from feedloom.sources.tables import Tables


def chat_keyword_batch_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the keywords of all chats and return their stored counts."""
    output = create_scratch_folder(spark, "chat_keywords")
    return keyword_job.process_backlog(
        *_load_chats_and_stopwords(spark, data_dir),
        keyword_job.KeywordOutputs(output, output.name)
    )


def chat_sql_views_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register chats, tokens and stopwords as SQL views, and count keywords with both stopword removal methods."""
    views.register_views(*_load_chats_and_stopwords(spark, data_dir))
    return views.count_keywords(spark)


def chat_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the malformed chat lines and return them with their reject reasons."""
    return write_parquet(
        malformed_lines(Tables(spark, data_dir).chat_lines()),
        create_scratch_folder(spark, "chat_rejects"),
    )


def chat_message_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize every customer message."""
    return vocabulary.tokenize_messages(*_load_chats_and_stopwords(spark, data_dir))


def keyword_topk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 30 most frequent keywords."""
    return vocabulary.most_recurring(*_load_chats_and_stopwords(spark, data_dir))


def stopword_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the stopword list against the chats."""
    return vocabulary.count_stopword_hits(*_load_chats_and_stopwords(spark, data_dir))


def stopword_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose additions to the stopword list."""
    return vocabulary.find_stopword_candidates(
        *_load_chats_and_stopwords(spark, data_dir)
    )


def keyword_normalized_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count keywords after lowercasing and stripping surrounding punctuation."""
    return vocabulary.count_normalized_keywords(
        *_load_chats_and_stopwords(spark, data_dir)
    )


def keyword_spelling_fixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each misspelled keyword to a frequent keyword at edit distance 1."""
    return vocabulary.suggest_spelling_corrections(
        *_load_chats_and_stopwords(spark, data_dir)
    )


def keyword_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent keyword bigrams."""
    return cooccurrence.find_frequent_bigrams(
        *_load_chats_and_stopwords(spark, data_dir)
    )


def frequent_keyword_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sets of two or three keywords that frequently co-occur in a message."""
    return cooccurrence.find_frequent_keyword_sets(
        *_load_chats_and_stopwords(spark, data_dir)
    )


def keyword_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score keywords by PageRank on the graph of adjacent keywords."""
    return cooccurrence.compute_pagerank(*_load_chats_and_stopwords(spark, data_dir))


def keyword_daily_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag keywords whose daily count spikes relative to the prior week."""
    return trends.detect_daily_spikes(*_load_chats_and_stopwords(spark, data_dir))


def approx_keyword_weekly_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily keyword summaries and use them to estimate rolling 7-day distinct customers per keyword."""
    target = create_scratch_folder(spark, "daily_summaries")
    return trends.estimate_weekly_reach(
        trends.write_daily_summaries(
            *_load_chats_and_stopwords(spark, data_dir), target
        )
    )


def customer_recurring_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers who use the same keyword on multiple days."""
    return trends.find_recurring_customer_keywords(
        *_load_chats_and_stopwords(spark, data_dir)
    )


def customer_distinctive_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's top three keywords by TF-IDF score."""
    return audiences.top_tfidf_keywords_per_customer(
        *_load_chats_and_stopwords(spark, data_dir)
    )


def keywords_by_profession(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the ten most frequent keywords for each profession."""
    return audiences.top_keywords_per_profession(
        *_load_chats_and_stopwords(spark, data_dir),
        Tables(spark, data_dir).master_lines()
    )


def keywords_by_issuer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the ten most frequent keywords among each issuer's current customers."""
    return audiences.top_keywords_per_issuer(
        *_load_chats_and_stopwords(spark, data_dir), Tables(spark, data_dir).records()
    )


def agent_reply_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute reply time statistics for each agent."""
    return conversations.compute_reply_times(Tables(spark, data_dir).chat_topic())


def unanswered_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the conversations in which a customer is still waiting for a reply."""
    return conversations.find_unanswered_conversations(
        Tables(spark, data_dir).chat_topic()
    )


def chat_double_sends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate chat messages sent within seconds of each other."""
    return delivery.find_duplicate_messages(Tables(spark, data_dir).chat_lines())


def topic_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the topic for skipped, redelivered and late records."""
    return delivery.audit_offsets(Tables(spark, data_dir).chat_topic())


def _load_chats_and_stopwords(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    tables = Tables(spark, data_dir)
    return tables.chat_lines(), tables.stopwords()
