"""Keyword co-occurrence reports."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.operators import chat_lines
from feedloom.operators.centrality import pagerank
from feedloom.operators.chat_lines import KEYWORD, OCCURANCE
from feedloom.operators.itemsets import find_frequent_itemsets
from feedloom.operators.joins import join_lookup
from feedloom.scratch import materialize


def find_frequent_bigrams(
    lines: DataFrame, stopwords: DataFrame, min_count: int = 5
) -> DataFrame:
    """Find keyword bigrams that occur at least `min_count` times. `lift` is the ratio of observed to expected count."""
    pairs = chat_lines.keyword_cooccurrences(_extract_keyword_arrays(lines, stopwords))
    counts = materialize(
        pairs.groupBy("first_word", "second_word").agg(F.count("*").alias(OCCURANCE)),
        "phrases",
    )
    frequent = counts.filter(F.col(OCCURANCE) >= min_count)
    for column in ("first_word", "second_word"):
        totals = counts.groupBy(column).agg(
            F.sum(OCCURANCE).cast("double").alias(f"{column}_total")
        )
        frequent = join_lookup(
            frequent, totals.filter(F.col(f"{column}_total") >= min_count), [column]
        )
    expected = (
        F.col("first_word_total")
        * F.col("second_word_total")
        / counts.agg(F.sum(OCCURANCE)).scalar()
    )
    return frequent.select(
        "first_word",
        "second_word",
        OCCURANCE,
        (F.col(OCCURANCE) / expected).alias("lift"),
    )


def find_frequent_keyword_sets(
    lines: DataFrame, stopwords: DataFrame, min_support: Fraction = Fraction(1, 200)
) -> DataFrame:
    """Find sets of two or three keywords that occur in at least two messages and meet `min_support`."""
    return find_frequent_itemsets(
        _extract_keyword_arrays(lines, stopwords),
        "keywords",
        min_support,
        min_baskets=2,
    ).select(
        F.array_join("words", " ").alias("keyword_set"),
        F.size("words").alias("set_size"),
        F.col("baskets").alias("messages"),
        "support",
    )


def compute_pagerank(lines: DataFrame, stopwords: DataFrame) -> DataFrame:
    """Compute each keyword's PageRank, to within 1%, on the graph with edges between distinct consecutive keywords."""
    first = F.col("first_word")
    second = F.col("second_word")
    pairs = chat_lines.keyword_cooccurrences(
        _extract_keyword_arrays(lines, stopwords)
    ).filter(first != second)
    edges = pairs.groupBy(
        F.least(first, second).alias("one"), F.greatest(first, second).alias("other")
    )
    return pagerank(edges.agg(F.count("*").alias("weight"))).withColumnRenamed(
        "node", KEYWORD
    )


def _extract_keyword_arrays(lines: DataFrame, stopwords: DataFrame) -> DataFrame:
    return chat_lines.with_keyword_arrays(
        chat_lines.customer_messages(lines), stopwords
    )
