"""Apriori mining of two- and three-word itemsets: a candidate is only counted if all its subsets are frequent.

Identical baskets are deduplicated and weighted by count. Before pairs are generated, each basket is pruned to its
frequent words, of which there are at most (mean basket size / minimum support) regardless of data volume. This bounds
the work for the largest basket.
"""

from fractions import Fraction
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.operators.joins import join_lookup
from feedloom.operators.word_lists import filter_word_arrays
from feedloom.scratch import materialize


def find_frequent_itemsets(
    baskets: DataFrame, column: str, min_support: Fraction, min_baskets: int = 1
) -> DataFrame:
    """Find the itemsets that meet both `min_baskets` and `min_support` among the non-empty word arrays.

    Returns each itemset's sorted `words`, the number of `baskets` containing it and its relative `support`.
    """
    words = F.sort_array(F.array_distinct(column)).alias("words")
    weighted = baskets.groupBy(words).agg(F.count("*").alias("baskets"))
    materialized = materialize(
        weighted.withColumn("basket_no", F.monotonically_increasing_id()), "baskets"
    )
    nonempty = materialized.filter(F.size("words") > 0)
    total_baskets = nonempty.agg(F.sum("baskets")).first()[0] or 0
    min_count = max(min_baskets, ceil(min_support * total_baskets))

    def find_frequent(candidates: DataFrame, *item_columns: str) -> DataFrame:
        counts = candidates.groupBy(*item_columns).agg(
            F.sum("baskets").alias("baskets")
        )
        return counts.filter(F.col("baskets") >= min_count)

    frequent_words = find_frequent(
        nonempty.withColumn("first", F.explode("words")), "first"
    ).select("first")
    pruned = filter_word_arrays(
        nonempty, "basket_no", F.col("words"), frequent_words, "words", keep_listed=True
    )
    prefixes = pruned.select(
        "baskets", "words", F.posexplode_outer("words").alias("place", "first")
    ).select(
        "baskets",
        "first",
        F.slice("words", F.col("place") + 2, F.size("words")).alias("later"),
    )
    pairs = materialize(
        find_frequent(
            prefixes.withColumn("second", F.explode("later")), "first", "second"
        ),
        "pairs",
    )
    extensions = pairs.groupBy("first").agg(F.collect_list("second").alias("partners"))

    def extend(itemsets: DataFrame, last_column: str, new_column: str) -> DataFrame:
        """Extend each itemset with every later word in the basket that forms a frequent pair with all its items."""
        joined = join_lookup(
            itemsets, extensions.withColumnRenamed("first", last_column), [last_column]
        )
        candidates = joined.withColumn(
            "later", F.array_intersect("partners", "later")
        ).drop("partners")
        return candidates.withColumn(new_column, F.explode("later"))

    triples = find_frequent(
        extend(extend(prefixes, "first", "second"), "second", "third"),
        "first",
        "second",
        "third",
    )
    frequent_itemsets = pairs.select(
        F.array("first", "second").alias("words"), "baskets"
    ).unionByName(
        triples.select(F.array("first", "second", "third").alias("words"), "baskets")
    )
    return frequent_itemsets.withColumn(
        "support", F.try_divide("baskets", F.lit(total_baskets))
    )
