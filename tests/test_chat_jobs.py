"""Tests for the chat batch jobs. All chat turns in this module are synthetic."""

from collections import Counter
from datetime import date, datetime

import pytest

from feedloom.operators import chat_lines
from feedloom.plans.chat import duckdb_sql, keyword_job, queries, views
from feedloom.sinks.tables import BatchTable
from tests.helpers import (
    assert_estimates_within_tolerance,
    chats,
    make_df,
    rows_of,
    run_sql,
    stopwords,
    read_stored_lines,
)

LINES = (
    "7~my card  is lost~c",
    "007~card~c~",
    "100~which card~a",
    "x~card~c",
    "7~a~card~c",
    "7~card~C",
)
KEYWORDS = [(7, ""), (7, "card"), (7, "card"), (7, "lost")]


def test_backlog_appends_to_table_and_writes_json_counts(spark, output, table_name):
    outputs = keyword_job.KeywordOutputs(output, table_name)
    stopwords_df = stopwords(spark, "my", "is", "is")
    keyword_job.process_backlog(chats(spark, *LINES), stopwords_df, outputs)
    keyword_job.process_backlog(chats(spark, "8~lost~c"), stopwords_df, outputs)
    assert rows_of(spark.table(table_name), "id", "chat_splits") == [
        *KEYWORDS,
        (8, "lost"),
    ]
    assert '{"chatkeywords":"card","occurance":2}' in read_stored_lines(
        (output / "counts").path
    )
    assert rows_of(outputs.reconcile()) == [("", 1, 1), ("card", 2, 2), ("lost", 2, 2)]


@pytest.mark.parametrize(
    "without_stopwords",
    [
        "WHERE chat_splits NOT IN (SELECT * FROM stopwords)",
        "LEFT OUTER JOIN stopwords ON chat_splits = stopword WHERE stopword IS NULL",
        "LEFT ANTI JOIN stopwords ON chat_splits = stopword",
    ],
)
def test_sql_stopword_removal_methods_return_same_keywords(spark, without_stopwords):
    lines_df = chats(spark, *LINES)
    stopwords_df = stopwords(spark, "my", "is", "is")
    views.register_views(lines_df, stopwords_df)
    assert (
        rows_of(
            spark.sql(f"SELECT id, chat_splits FROM chatexploded {without_stopwords}")
        )
        == KEYWORDS
    )
    assert (
        rows_of(
            chat_lines.customer_keywords(lines_df, stopwords_df, keep_empty=True),
            "id",
            "chatkeywords",
        )
        == KEYWORDS
    )


def test_views_give_same_counts_for_both_removal_methods_and_can_be_dropped(
    either_session,
):
    for _ in range(2):
        views.register_views(
            chats(either_session, *LINES),
            stopwords(either_session, "my", "is", "is", None),
        )
    for method in views.REMOVAL_METHODS:
        counts = rows_of(views.count_keywords(either_session, [method]))
        assert counts == [(method, "", 1), (method, "card", 2), (method, "lost", 1)]
    assert rows_of(either_session.table("custchat")) == [
        (7, "card"),
        (7, "my card  is lost"),
    ]
    assert rows_of(either_session.table("chattokenized")) == [
        (7, ["card"]),
        (7, ["my", "card", "", "is", "lost"]),
    ]
    views.drop_views(either_session)
    assert not any(map(either_session.catalog.tableExists, views.VIEWS))


def test_sql_counts_do_not_broadcast_large_stopword_list(as_if_large, capsys):
    views.register_views(chats(as_if_large, *LINES), stopwords(as_if_large, "my"))
    views.count_keywords(as_if_large).explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_recompaction_overwrites_only_the_requested_day(spark, output):
    counts = BatchTable(output / "counts", keyword_job.INTERVAL_COUNTS_SCHEMA, "json")
    totals = output / "totals"
    first = datetime(2019, 10, 1)
    later = datetime(2019, 10, 1, 0, 0, 50)
    next_day = datetime(2019, 10, 2)
    counts.write(
        make_df(
            spark,
            [(first, "card", 2), (later, "card", 3), (next_day, "card", 1)],
            counts.schema,
        ),
        0,
    )
    keyword_job.compact_interval_counts(counts.location, totals)
    counts.write(
        make_df(spark, [(first, "card", 2), (next_day, "card", 9)], counts.schema), 1
    )
    compacted = keyword_job.compact_interval_counts(
        counts.location, totals, days=[date(2019, 10, 1)]
    )
    assert rows_of(compacted) == [
        (date(2019, 10, 1), "card", 7, 2, 4),
        (date(2019, 10, 2), "card", 1, 1, 1),
    ]


def test_approx_weekly_reach_is_within_tolerance_of_exact_counts(on_all_inputs):
    def check(spark, folder):
        estimated = {
            row[:2]: row
            for row in queries.approx_keyword_weekly_reach(spark, folder).collect()
        }
        exact = run_sql(folder, duckdb_sql.EXACT_WEEKLY_REACH).to_pylist()
        pairs = [
            (estimated.pop((row["chat_date"], row["chatkeywords"])), row)
            for row in exact
        ]
        assert not estimated
        assert all(
            estimate.week_occurance == row["week_occurance"] for estimate, row in pairs
        )
        assert_estimates_within_tolerance(
            (estimate.approx_customers, row["customers"]) for estimate, row in pairs
        )

    on_all_inputs(check)


def test_centrality_is_within_one_percent_of_reference_pagerank(on_all_inputs):
    def check(spark, folder):
        bigrams = [
            tuple(row.values())
            for row in run_sql(folder, duckdb_sql.KEYWORD_BIGRAMS).to_pylist()
        ]
        edges = Counter(
            edge
            for src, dst in bigrams
            if src != dst
            for edge in [(src, dst), (dst, src)]
        )
        weighted_degree = Counter(word for word, _ in edges.elements())
        scores = dict.fromkeys(weighted_degree, 1.0)
        for _ in range(80):
            previous_scores = scores
            scores = dict.fromkeys(weighted_degree, 0.15)
            for (word, neighbour), weight in edges.items():
                scores[word] += (
                    0.85
                    * previous_scores[neighbour]
                    * weight
                    / weighted_degree[neighbour]
                )
        ranked = queries.keyword_centrality(spark, folder).collect()
        assert {row.chatkeywords: row.link_weight for row in ranked} == weighted_degree
        assert {row.chatkeywords: row.score for row in ranked} == pytest.approx(
            scores, rel=0.01
        )

    on_all_inputs(check)
