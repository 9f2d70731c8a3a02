"""Filter words against a word list, for data with one word per row or an array of words per message."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedloom.operators.joins import join_lookup
from feedloom.operators.sizing import check_size

MAX_INLINE_WORDS = 10_000


def drop_listed_rows(df: DataFrame, column: str, word_list: DataFrame) -> DataFrame:
    """Drop rows whose `column` is in the single-column `word_list`. Duplicates and nulls in the list have no effect."""
    return join_lookup(df, word_list.toDF(column), [column], "left_anti").select(
        *df.columns
    )


def filter_word_arrays(
    df: DataFrame,
    key: str,
    words: Column,
    word_list: DataFrame,
    name: str,
    keep_listed: bool = False,
) -> DataFrame:
    """Add the array column `name` with the `words` not in `word_list`, or only those in it if `keep_listed` is set.

    Order and duplicates are preserved. A short list is inlined in the expression to avoid a shuffle. A longer one is
    joined to the exploded words, which are then regrouped by `key`, a column that uniquely identifies a row.
    """
    df = df.withColumn("_words", words)
    sized_list = check_size(word_list.toDF("_word").na.drop())
    word_rows = (
        sized_list.rows.take(MAX_INLINE_WORDS + 1) if sized_list.is_small else None
    )
    if word_rows is not None and len(word_rows) <= MAX_INLINE_WORDS:
        filtered_words = _filter_inline({word for (word,) in word_rows}, keep_listed)
    else:
        df = df.join(
            _filter_by_join(df, key, sized_list.rows, keep_listed), key, "left"
        )
        filtered_words = F.coalesce("_kept", F.array().cast("array<string>"))
    return df.withColumn(name, filtered_words).drop("_words", "_kept")


def _filter_inline(listed_words: set[str], keep_listed: bool) -> Column:
    # One SQL string is much faster to build than a literal column per word, and hex encoding avoids escaping.
    literals = ", ".join(
        f"string(X'{word.encode().hex()}')" for word in sorted(listed_words)
    )
    is_listed = f"word IN ({literals})" if listed_words else "false"
    return F.expr(
        f"filter(_words, word -> {'' if keep_listed else 'NOT'} ({is_listed}))"
    )


def _filter_by_join(
    df: DataFrame, key: str, word_list: DataFrame, keep_listed: bool
) -> DataFrame:
    words = df.select(key, F.posexplode("_words").alias("_place", "_word"))
    filtered = join_lookup(
        words, word_list, ["_word"], "left_semi" if keep_listed else "left_anti"
    )
    return filtered.groupBy(key).agg(
        F.sort_array(F.collect_list(F.struct("_place", "_word")))["_word"].alias(
            "_kept"
        )
    )
