"""Tests for generic operators against brute-force references, covering the small-table and large-table code paths."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations, pairwise

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from feedloom.operators import ordering
from feedloom.operators.centrality import pagerank
from feedloom.operators.components import connected_components
from feedloom.operators.itemsets import find_frequent_itemsets
from feedloom.operators.joins import join_lookup
from feedloom.operators.one_edit import find_one_edit_pairs
from feedloom.operators.word_lists import drop_listed_rows, filter_word_arrays
from tests.helpers import make_df, rows_of, stopwords


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(as_if_large, how):
    keys = (
        ["hot"] * 60
        + ["hot and unknown"] * 40
        + [None] * 30
        + ["cold", "cold and unknown"]
    )
    skewed_df = make_df(as_if_large, enumerate(keys), "number int, key string")
    lookup_df = make_df(
        as_if_large,
        enumerate(["hot", "hot", "cold", None, "unused"]),
        "value int, key string",
    )
    assert rows_of(join_lookup(skewed_df, lookup_df, ["key"], how)) == rows_of(
        skewed_df.join(lookup_df, "key", how)
    )


def test_join_lookup_rejects_full_outer_join(spark):
    with pytest.raises(ValueError):
        join_lookup(spark.range(1), spark.range(1), ["id"], "full")


def test_running_aggregates_match_window_over_preceding_rows(either_session):
    rng = random.Random(1)
    rows = [
        (rng.choice(["a"] * 5 + ["b", None]), pos, rng.choice([None, -2, pos]))
        for pos in range(900)
    ]
    df = make_df(
        either_session,
        [*rows, ("a", None, 5), ("c", 0, None)],
        "key string, place int, value int",
    )
    value = F.col("value")
    aggregates = {
        "total": ordering.running_sum(value),
        "peak": ordering.running_max(value),
    }
    preceding_window = (
        Window.partitionBy("key")
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected = df.select(
        "*",
        F.zeroifnull(F.sum(value).over(preceding_window)).alias("total"),
        F.max(value).over(preceding_window),
    )
    actual = ordering.with_running_aggregates(df, ["key"], ["place"], **aggregates)
    assert Counter(actual.collect()) == Counter(expected.collect())


def test_word_lists_handle_duplicates_nulls_and_quotes(either_session):
    stopwords_df = stopwords(either_session, "the", "the", None, "it's", "${x}\\")
    df = make_df(
        either_session,
        [(1, ["a", "the", "", "a", "${x}\\"]), (2, ["it's"])],
        "key int, words array<string>",
    )
    filtered_df = filter_word_arrays(df, "key", F.col("words"), stopwords_df, "kept")
    assert rows_of(filtered_df, "key", "kept") == [(1, ["a", "", "a"]), (2, [])]
    words_df = df.select(F.explode("words").alias("word"))
    assert rows_of(drop_listed_rows(words_df, "word", stopwords_df)) == [
        ("",),
        ("a",),
        ("a",),
    ]


def _is_one_edit_apart(first: str, second: str) -> bool:
    shorter, longer = sorted([first, second], key=len)
    if len(shorter) == len(longer):
        return (
            sum(left != right for left, right in zip(shorter, longer, strict=True)) == 1
        )
    return any(
        longer[:pos] + longer[pos + 1 :] == shorter for pos in range(len(longer))
    )


def test_one_edit_pairs_match_brute_force_at_every_position(spark):
    rng = random.Random(1)
    long_text = "".join(rng.choices("ab😀", k=140))
    texts = {"".join(rng.choices("ab😀", k=rng.randint(0, 5))) for _ in range(150)} | {
        long_text
    }
    for insertion, delete_count in [("x", 0), ("x", 1), ("", 1)]:
        texts |= {
            long_text[:pos] + insertion + long_text[pos + delete_count :]
            for pos in range(141)
        }
    pairs = find_one_edit_pairs(
        make_df(spark, [(text,) for text in texts], "text string"), "text"
    )
    expected = [
        pair for pair in combinations(sorted(texts), 2) if _is_one_edit_apart(*pair)
    ]
    assert rows_of(pairs, "lower.text", "higher.text") == expected


def test_frequent_itemsets_match_brute_force_counts(spark):
    rng = random.Random(1)
    baskets = [rng.choices("aaabbcdefghij", k=rng.randint(0, 7)) for _ in range(300)]
    counts = Counter(
        itemset
        for items in baskets
        for size in (2, 3)
        for itemset in combinations(sorted(set(items)), size)
    )
    min_support_count = sum(map(bool, baskets)) / 20
    itemsets_df = find_frequent_itemsets(
        make_df(spark, zip(baskets), "items array<string>"), "items", Fraction(1, 20)
    )
    assert rows_of(itemsets_df, "words", "baskets") == sorted(
        (list(itemset), n) for itemset, n in counts.items() if n >= min_support_count
    )


def test_connected_components_merge_across_tasks(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 25)
    chain = random.Random(1).sample(range(300), 300)
    cycle = [500, 501, 502]
    star = list(range(-80, 0))
    edges = [
        *pairwise(chain),
        *pairwise([*cycle, 500]),
        *((-1, leaf) for leaf in star),
        (900, 900),
        (901, None),
    ]
    components = connected_components(
        make_df(session, edges, "one int, other int"), links_held_at_once=25
    )
    members = components.groupBy("component").agg(
        F.sort_array(F.collect_list("node")).alias("members")
    )
    assert rows_of(members, "members") == [(star,), (sorted(chain),), (cycle,)]


@pytest.mark.parametrize(
    ("session", "tolerance"), [("spark", 0.0001), ("as_if_large", 0.01)]
)
def test_pagerank_matches_exact_solution_within_tolerance(request, session, tolerance):
    rng = random.Random(1)
    star = [(0, leaf, 1) for leaf in range(1, 60)]
    path = [(node, node + 1, 10 ** (node % 4)) for node in range(60, 79)]
    edges = (
        star
        + path
        + [(*pair, rng.randint(1, 500)) for pair in combinations(range(80, 90), 2)]
        + [(90, 91, 1)]
    )
    adjacency = np.zeros((92, 92))
    for src, dst, weight in edges:
        adjacency[src, dst] = adjacency[dst, src] = weight
    expected_scores = np.linalg.solve(
        np.eye(92) - 0.85 * adjacency / adjacency.sum(axis=0), np.full(92, 0.15)
    )
    ranks_df = pagerank(
        make_df(
            request.getfixturevalue(session), edges, "one int, other int, weight bigint"
        ),
        tolerance,
    )
    _, degrees, weighted_degrees, scores = zip(*rows_of(ranks_df), strict=True)
    assert degrees == tuple(np.count_nonzero(adjacency, axis=0))
    assert weighted_degrees == tuple(adjacency.sum(axis=0))
    assert scores == pytest.approx(expected_scores, rel=tolerance)
