"""Reports with one row per customer. Records and chats are aggregated by customer before any join."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.operators.chat_lines import customer_messages
from feedloom.operators.master_lines import get_latest_customers


def find_lapsed_customers(
    master: DataFrame, records: DataFrame, cutoff: date
) -> DataFrame:
    """Return the customers with no record dated on or after `cutoff`."""
    record_stats = records.groupBy(F.col("custnum").alias("custid")).agg(
        F.count("*").alias("records"), F.max("businessdate").alias("last_businessdate")
    )
    last_date = F.col("last_businessdate")
    joined = get_latest_customers(master, "profession").join(
        record_stats, "custid", "left"
    )
    return joined.filter(last_date.isNull() | (last_date < cutoff)).na.fill(
        0, ["records"]
    )


def build_customer_overview(
    master: DataFrame, records: DataFrame, chat_lines: DataFrame
) -> DataFrame:
    """Join each customer's master data with summary statistics for their insurance records and chats."""
    record_stats = records.groupBy(F.col("custnum").alias("custid")).agg(
        F.count("*").alias("records"),
        F.count_distinct("issuerid").alias("issuers"),
        F.max("businessdate").alias("last_businessdate"),
    )
    chat_stats = (
        customer_messages(chat_lines)
        .groupBy(F.col("id").cast("string").alias("custid"))
        .agg(F.count("*").alias("messages"), F.max("received_at").alias("last_chat_at"))
    )
    customers = get_latest_customers(master, "age", "profession")
    joined = customers.join(record_stats, "custid", "left").join(
        chat_stats, "custid", "left"
    )
    return joined.na.fill(0, ["records", "issuers", "messages"])
