"""Parse raw chat lines into messages and extract keywords.

A *message* is a line `id~chat~type` whose id is an integer. Splitting its chat on whitespace gives its *tokens*, and
the tokens of a customer message that are not stopwords are *keywords*. Case and punctuation are preserved.
The transformations from lines to keyword rows keep all other input columns, and also support streaming DataFrames.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedloom.functions.casts import to_integer
from feedloom.functions.delimited import split_chat
from feedloom.functions.text import fold_word, is_blank, tokenize
from feedloom.operators.projection import with_computed_once
from feedloom.operators.word_lists import drop_listed_rows, filter_word_arrays

# The values of a message's type field.
CUSTOMER, AGENT = "c", "a"

# Column names of stored keyword counts, spelled as downstream consumers expect them.
KEYWORD, OCCURANCE = "chatkeywords", "occurance"

TOPIC_RECORD_KEY = ("partition_no", "record_offset")


def messages(lines: DataFrame, column: str = "raw_line") -> DataFrame:
    """Replace the line in `column` with its parsed `id`, `chat` and `type`, dropping lines that fail to parse."""
    parts = F.col("parts")
    split_lines = with_computed_once(lines, "parts", split_chat(F.col(column))).filter(
        F.size(parts) == 3
    )
    valid_lines = with_computed_once(split_lines, "id", _message_id(parts)).filter(
        F.col("id").isNotNull()
    )
    return valid_lines.withColumns(
        {"chat": F.get(parts, 1), "type": F.get(parts, 2)}
    ).drop(column, "parts")


def customer_messages(lines: DataFrame, column: str = "raw_line") -> DataFrame:
    """Return customer messages. A prefilter on the last character drops most other lines before they are split."""
    is_candidate = F.col(column).endswith(CUSTOMER) | F.col(column).endswith("~")
    return (
        messages(lines.filter(is_candidate), column)
        .filter(F.col("type") == CUSTOMER)
        .drop("type")
    )


def malformed_lines(lines: DataFrame) -> DataFrame:
    """Return the lines that are not valid customer or agent messages, each with the first matching `reason`."""
    parts = F.col("parts")
    reason = (
        F.when((F.size(parts) == 1) & is_blank(F.get(parts, 0)), "blank")
        .when(F.size(parts) != 3, "field_count")
        .when(_message_id(parts).isNull(), "bad_id")
        .when(~F.get(parts, 2).isin(CUSTOMER, AGENT), "unknown_type")
    )
    with_reason = with_computed_once(
        lines, "parts", split_chat(F.col("raw_line"))
    ).withColumn("reason", reason)
    return with_reason.filter(F.col("reason").isNotNull()).drop("parts")


def explode_tokens(chats: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Explode each message into one row per token, stored in the keyword column."""
    exploded = chats.withColumn(KEYWORD, F.explode(tokenize(F.col("chat")))).drop(
        "chat"
    )
    return exploded if keep_empty else exploded.filter(F.col(KEYWORD) != "")


def keywords(
    chats: DataFrame, stopwords: DataFrame, keep_empty: bool = False
) -> DataFrame:
    """Return one row per keyword occurrence in each message."""
    return drop_listed_rows(explode_tokens(chats, keep_empty), KEYWORD, stopwords)


def customer_keywords(
    lines: DataFrame, stopwords: DataFrame, keep_empty: bool = False
) -> DataFrame:
    """Parse raw lines and return one row per keyword occurrence in customer messages."""
    return keywords(customer_messages(lines), stopwords, keep_empty)


def with_keyword_arrays(
    chats: DataFrame, stopwords: DataFrame, keep_empty: bool = False
) -> DataFrame:
    """Add each message's `keywords` as an array, preserving word order."""
    words = tokenize(F.col("chat"))
    if not keep_empty:
        words = F.array_remove(words, "")
    return filter_word_arrays(chats, "line_id", words, stopwords, "keywords")


def with_normalized_keyword_arrays(chats: DataFrame, stopwords: DataFrame) -> DataFrame:
    """Add `keywords` arrays after normalizing case and surrounding punctuation in both messages and stopwords."""
    words = F.array_remove(F.transform(tokenize(F.col("chat")), fold_word), "")
    return filter_word_arrays(
        chats,
        "line_id",
        words,
        stopwords.select(fold_word(F.col("stopword"))),
        "keywords",
    )


def count_keywords(occurrences: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Count the occurrences of each keyword, optionally grouped by `group_cols`."""
    return occurrences.groupBy(*group_cols, KEYWORD).agg(F.count("*").alias(OCCURANCE))


def most_frequent_first() -> list[Column]:
    return [F.desc(OCCURANCE), F.asc(KEYWORD)]


def top_keywords(keyword_counts: DataFrame, count: int) -> DataFrame:
    """Return one row whose `top` array holds the top `count` rows of `keyword_counts`, most frequent first."""
    sortable_row = F.struct(
        -F.col(OCCURANCE), KEYWORD, F.struct(*keyword_counts.columns).alias("row")
    )
    top_rows = keyword_counts.orderBy(*most_frequent_first()).limit(count)
    return top_rows.agg(F.sort_array(F.collect_list(sortable_row))["row"].alias("top"))


def keyword_cooccurrences(
    chats: DataFrame, distances: Sequence[int] = (1,)
) -> DataFrame:
    """Pair each word in `keywords` (`first_word`) with the word at each of the `distances` after it (`second_word`)."""
    exploded = chats.select(
        "keywords", F.posexplode_outer("keywords").alias("place", "first_word")
    )
    neighbours = F.array(
        *(F.get("keywords", F.col("place") + distance) for distance in distances)
    )
    pairs = exploded.select("first_word", F.explode(neighbours).alias("second_word"))
    return pairs.filter(F.col("second_word").isNotNull())


def _message_id(parts: Column) -> Column:
    return to_integer(F.get(parts, 0), "bigint")
