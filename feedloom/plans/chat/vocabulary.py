"""Customer vocabulary analysis: keyword frequencies, spelling variants and stopword coverage."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.functions.text import fold_word, tokenize
from feedloom.operators import chat_lines
from feedloom.operators.chat_lines import AGENT, CUSTOMER, KEYWORD, OCCURANCE
from feedloom.operators.joins import join_lookup
from feedloom.operators.one_edit import find_best_one_edit_neighbours
from feedloom.operators.projection import with_computed_once
from feedloom.operators.sizing import materialize_if_needed
from feedloom.operators.word_lists import drop_listed_rows


def tokenize_messages(lines: DataFrame, stopwords: DataFrame) -> DataFrame:
    """Return each customer message's tokens in order, before and after stopword removal."""
    chats = chat_lines.with_keyword_arrays(
        chat_lines.customer_messages(lines), stopwords, keep_empty=True
    )
    return chats.select(
        "line_id", "id", tokenize(F.col("chat")).alias("chat_tokens"), "keywords"
    )


def most_recurring(
    lines: DataFrame, stopwords: DataFrame, count: int = 30
) -> DataFrame:
    """Return the `count` most frequent keywords with their 1-based rank and distinct customer count.

    Customers are counted in a second pass, so customer-keyword pairs are shuffled only for the top keywords.
    """
    keyword_counts = chat_lines.count_keywords(
        chat_lines.customer_keywords(lines, stopwords, keep_empty=True)
    )
    ranked = chat_lines.top_keywords(keyword_counts, count).select(
        F.posexplode("top").alias("place", "row")
    )
    top_keywords = ranked.select((F.col("place") + 1).alias("seqno"), "row.*")
    occurrences = chat_lines.explode_tokens(
        chat_lines.customer_messages(lines), keep_empty=True
    ).join(F.broadcast(top_keywords), KEYWORD)
    return occurrences.groupBy(*top_keywords.columns).agg(
        F.count_distinct("id").alias("customers")
    )


def count_stopword_hits(lines: DataFrame, stopwords: DataFrame) -> DataFrame:
    """Count the list entries, removed tokens and matching customer messages for each stopword."""
    entry_counts = stopwords.groupBy("stopword").agg(F.count("*").alias("list_entries"))
    chats = with_computed_once(
        chat_lines.customer_messages(lines), "tokens", tokenize(F.col("chat"))
    )
    # Explode each message's tokens followed by its distinct tokens, to count messages without shuffling their IDs.
    words = chats.select(
        F.size("tokens").alias("token_count"),
        F.posexplode(F.concat("tokens", F.array_distinct("tokens"))).alias(
            "place", "stopword"
        ),
    )
    is_original_token = F.col("place") < F.col("token_count")
    hits = (
        join_lookup(words, stopwords, ["stopword"], "left_semi")
        .groupBy("stopword")
        .agg(
            F.count_if(is_original_token).alias("tokens_removed"),
            F.count_if(~is_original_token).alias("messages"),
        )
    )
    return entry_counts.join(hits, "stopword", "left").na.fill(0)


def find_stopword_candidates(
    lines: DataFrame, stopwords: DataFrame, min_share: Fraction = Fraction(2, 100)
) -> DataFrame:
    """Find keywords too common to be informative, occurring in at least `min_share` of customer messages.

    The result also includes the number of agent messages that contain each keyword.
    """
    chats = chat_lines.messages(lines).filter(F.col("type").isin(CUSTOMER, AGENT))
    # Add an empty-string sentinel to every message; its count is the total number of messages.
    words = F.array_union(tokenize(F.col("chat")), F.array(F.lit("")))
    message_counts = (
        chats.select("type", F.explode(words).alias(KEYWORD))
        .groupBy(KEYWORD)
        .agg(
            F.count_if(F.col("type") == CUSTOMER).alias("messages"),
            F.count_if(F.col("type") == AGENT).alias("agent_messages"),
        )
    )
    message_counts = materialize_if_needed(message_counts)
    total_messages = (
        message_counts.filter(F.col(KEYWORD) == "").agg(F.sum("messages")).scalar()
    )
    is_common = (F.col("messages") > 0) & (
        F.col("messages") * min_share.denominator
        >= total_messages * min_share.numerator
    )
    candidates = drop_listed_rows(
        message_counts.filter((F.col(KEYWORD) != "") & is_common), KEYWORD, stopwords
    )
    return candidates.select(
        KEYWORD,
        "messages",
        (F.col("messages") / total_messages).alias("message_share"),
        "agent_messages",
    )


def count_normalized_keywords(lines: DataFrame, stopwords: DataFrame) -> DataFrame:
    """Count keywords after lowercasing and stripping surrounding punctuation.

    Tokens are aggregated first, so each distinct token is normalized only once.
    """
    token_counts = chat_lines.count_keywords(
        chat_lines.explode_tokens(chat_lines.customer_messages(lines))
    )
    normalized = with_computed_once(
        token_counts, KEYWORD, fold_word(F.col(KEYWORD))
    ).filter(F.col(KEYWORD) != "")
    keywords = drop_listed_rows(
        normalized, KEYWORD, stopwords.select(fold_word(F.col("stopword")))
    )
    return keywords.groupBy(KEYWORD).agg(
        F.sum(OCCURANCE).alias(OCCURANCE), F.count("*").alias("spellings")
    )


def suggest_spelling_corrections(
    lines: DataFrame, stopwords: DataFrame, min_length: int = 4, min_ratio: int = 10
) -> DataFrame:
    """Map keywords to the most frequent keyword at edit distance 1, if it is at least `min_ratio` times as frequent."""
    counts = chat_lines.count_keywords(chat_lines.customer_keywords(lines, stopwords))
    best_matches = find_best_one_edit_neighbours(
        counts,
        KEYWORD,
        best_first=chat_lines.most_frequent_first(),
        wants_neighbour=F.length(KEYWORD) >= min_length,
        may_be_neighbour=F.col(OCCURANCE) >= min_ratio,
    )
    corrections = best_matches.select(
        "text.*",
        F.col("neighbour")[KEYWORD].alias("correction"),
        F.col("neighbour")[OCCURANCE].alias("correction_occurance"),
    )
    return corrections.filter(
        F.col("correction_occurance") >= min_ratio * F.col(OCCURANCE)
    )
