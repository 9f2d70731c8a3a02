"""Top keywords by customer, profession and issuer."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.operators import chat_lines
from feedloom.operators.chat_lines import KEYWORD, OCCURANCE
from feedloom.operators.joins import join_lookup
from feedloom.operators.master_lines import get_latest_customers
from feedloom.operators.ordering import latest_per_key, top_per_group
from feedloom.operators.sizing import materialize_if_needed


def top_tfidf_keywords_per_customer(
    lines: DataFrame, stopwords: DataFrame, count: int = 3
) -> DataFrame:
    """Return each customer's top keywords by TF-IDF, treating all of a customer's chats as one document."""
    term_freqs = materialize_if_needed(
        chat_lines.count_keywords(chat_lines.customer_keywords(lines, stopwords), "id")
    )
    doc_freqs = term_freqs.groupBy(KEYWORD).agg(F.count("*").alias("users"))
    num_docs = term_freqs.agg(F.count_distinct("id")).scalar()
    score = F.col(OCCURANCE) * F.ln(num_docs / F.col("users"))
    scored = join_lookup(term_freqs, doc_freqs, [KEYWORD]).withColumn("score", score)
    top_keywords = top_per_group(
        scored, ["id"], [F.round("score", 6).desc(), KEYWORD], count
    )
    return top_keywords.select("id", "seqno", KEYWORD, OCCURANCE, "score")


def top_keywords_per_profession(
    lines: DataFrame, stopwords: DataFrame, master: DataFrame, count: int = 10
) -> DataFrame:
    """Return the most frequent keywords per profession, for customers in the master file."""
    chats = _join_customers(lines, get_latest_customers(master, "profession"))
    keyword_counts = (
        chat_lines.keywords(chats, stopwords)
        .groupBy("profession", KEYWORD)
        .agg(F.count("*").alias(OCCURANCE), F.count_distinct("id").alias("customers"))
    )
    top_keywords = top_per_group(
        keyword_counts, ["profession"], chat_lines.most_frequent_first(), count
    )
    return top_keywords.select("profession", "seqno", KEYWORD, OCCURANCE, "customers")


def top_keywords_per_issuer(
    lines: DataFrame, stopwords: DataFrame, records: DataFrame, count: int = 10
) -> DataFrame:
    """Return the most frequent keywords per issuer, assigning each customer to the issuer of their latest record."""
    valid_records = records.na.drop(
        subset=["issuerid", "businessdate"]
    ).withColumnRenamed("custnum", "custid")
    latest_records = latest_per_key(
        valid_records, ["custid"], ["businessdate", "record_id"], ["issuerid"]
    )
    chats = _join_customers(lines, latest_records.select("custid", "issuerid"))
    keyword_counts = chat_lines.count_keywords(
        chat_lines.keywords(chats, stopwords), "issuerid"
    )
    totals = keyword_counts.groupBy("issuerid").agg(
        F.sum(OCCURANCE).alias("issuer_total")
    )
    top_keywords = top_per_group(
        keyword_counts, ["issuerid"], chat_lines.most_frequent_first(), count
    )
    share = (F.col(OCCURANCE) / F.col("issuer_total")).alias("issuer_share")
    return top_keywords.join(totals, "issuerid").select(
        "issuerid", "seqno", KEYWORD, OCCURANCE, share
    )


def _join_customers(lines: DataFrame, customers: DataFrame) -> DataFrame:
    """Join messages to `customers` (one row per `custid`) before exploding into keywords multiplies the row count."""
    chats = chat_lines.customer_messages(lines).select(
        "id", "chat", F.col("id").cast("string").alias("custid")
    )
    return join_lookup(materialize_if_needed(chats), customers, ["custid"]).drop(
        "custid"
    )
