"""SQL views for each step of customer message tokenization, and keyword count queries over those views."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.errors import InputError
from feedloom.functions.text import tokenize
from feedloom.operators import chat_lines
from feedloom.operators.chat_lines import KEYWORD, OCCURANCE
from feedloom.operators.sizing import check_materialized_size
from feedloom.plans.chat.keyword_job import CHAT_SPLITS
from feedloom.sinks.catalog import drop_view, register_view

# Public view names that SQL users depend on.
VIEWS = CHATS, TOKEN_ARRAYS, TOKENS, STOPWORDS = (
    "custchat",
    "chattokenized",
    "chatexploded",
    "stopwords",
)

REMOVAL_METHODS = ("not_listed", "unmatched")


def register_views(lines: DataFrame, stopwords: DataFrame) -> None:
    """Create or replace the views for customer chats, token arrays, exploded tokens and stopwords."""
    chats = chat_lines.customer_messages(lines).select("id", "chat")
    token_arrays = chats.select("id", tokenize(F.col("chat")).alias("chat_tokens"))
    tokens = token_arrays.select("id", F.explode("chat_tokens").alias(CHAT_SPLITS))
    # Drop null stopwords: a single null would make NOT IN return no rows.
    for df, name in zip((chats, token_arrays, tokens, stopwords.na.drop()), VIEWS):
        register_view(df, name)


def drop_views(spark: SparkSession) -> None:
    for name in VIEWS:
        drop_view(spark, name)


def count_keywords(
    spark: SparkSession, methods: Sequence[str] = REMOVAL_METHODS
) -> DataFrame:
    """Count keywords with each selected stopword removal method, identified by the `removal_form` column.

    Tokens are aggregated before stopword removal, so even a frequent word contributes only one row to a join.
    """
    if not methods or set(methods) - set(REMOVAL_METHODS):
        raise InputError(f"choose one or both of {', '.join(REMOVAL_METHODS)}")
    # Spark broadcasts a NOT IN subquery regardless of size, so use NOT EXISTS for a large stopword list.
    if check_materialized_size(spark.table(STOPWORDS)).is_small:
        subquery_clause = f"WHERE {KEYWORD} NOT IN (SELECT stopword FROM {STOPWORDS})"
    else:
        subquery_clause = (
            f"WHERE NOT EXISTS (SELECT * FROM {STOPWORDS} WHERE stopword = {KEYWORD})"
        )
    anti_join_clause = (
        f"LEFT OUTER JOIN {STOPWORDS} ON stopword = {KEYWORD} WHERE stopword IS NULL"
    )
    counts_sql = f"SELECT {CHAT_SPLITS} AS {KEYWORD}, count(*) AS {OCCURANCE} FROM {TOKENS} GROUP BY {CHAT_SPLITS}"
    return spark.sql(
        " UNION ALL ".join(
            f"SELECT '{method}' AS removal_form, {KEYWORD}, {OCCURANCE} FROM ({counts_sql}) {clause}"
            for method, clause in zip(
                REMOVAL_METHODS, (subquery_clause, anti_join_clause)
            )
            if method in methods
        )
    )
