"""Tests for streaming jobs across micro-batches, stops and restarts. All chat turns and feed lines are synthetic."""

import random
from collections import Counter
from datetime import timedelta
from fractions import Fraction
from functools import partial
from unittest.mock import MagicMock

import pytest
from pyspark.errors import StreamingQueryException

from feedloom import schemas
from feedloom.errors import InputError
from feedloom.plans.chat.duckdb_sql import KEYWORD_COUNTS
from feedloom.plans.chat.keyword_job import process_backlog
from feedloom.sources import files, streams
from feedloom.sources.replay import LandingFolder
from feedloom.streaming import customers, insurance, keywords, queries, topic
from tests.helpers import (
    NOON,
    chats,
    make_feeds,
    make_df,
    master,
    make_record_line,
    rows_of,
    run_sql,
    stopwords,
    write_lines,
)
from tests.made_up_tables import HEADER


def minutes_after_noon(minutes: float):
    return NOON + timedelta(minutes=minutes)


def process_all_available(query):
    """Wait for all input twice, since the first wait may return on a file listing that predates the last file."""
    query.processAllAvailable()
    query.processAllAvailable()


@pytest.fixture
def listed(spark):
    return partial(stopwords, spark, "my")


@pytest.fixture
def run_with_a_crash(spark):
    """Return a runner that processes two batches, crashes after writing the second, then restarts to replay it."""

    def run(job_factory, schema, first_batch, second_batch):
        landing_folder = LandingFolder(spark, make_df(spark, [], schema).schema)
        landing_folder.deliver(make_df(spark, first_batch, schema))
        job_factory().drain(landing_folder.stream())
        landing_folder.deliver(make_df(spark, second_batch, schema))
        failing_job = job_factory()

        def process_and_crash(batch_df, batch_id):
            type(failing_job).process(failing_job, batch_df, batch_id)
            raise InterruptedError("crashed on purpose")

        failing_job.process = process_and_crash
        with pytest.raises(StreamingQueryException, match="crashed on purpose"):
            failing_job.drain(landing_folder.stream())
        return job_factory().drain(landing_folder.stream())

    return run


def test_keyword_stream_picks_up_new_files_and_reloads_stopwords(
    spark, output, tmp_path
):
    stopword_file = write_lines(tmp_path / "stopwords", "my")
    job = keywords.KeywordStream(
        output, partial(files.STOPWORDS.read, spark, stopword_file)
    )
    write_lines(tmp_path / "chats" / "1", "7~my card~c")
    query = job.start(
        streams.read_chat_file_stream(spark, str(tmp_path / "chats")),
        interval_seconds=0,
    )
    try:
        process_all_available(query)
        write_lines(tmp_path / "stopwords", "card")
        # Files must appear atomically in the stream's source folder.
        (tmp_path / "chats" / "2").hardlink_to(
            write_lines(tmp_path / "incoming", "8~my card~c")
        )
        process_all_available(query)
    finally:
        query.stop()
    assert rows_of(job.result()) == [(7, "card"), (8, "my")]


def test_empty_batch_writes_nothing(spark, output, tmp_path, listed):
    write_lines(tmp_path / "chats" / "empty")
    keywords.KeywordStream(output, listed).drain(
        streams.read_chat_file_stream(spark, str(tmp_path / "chats"))
    )
    assert not (output / "*" / "batch_id=*").matches()


def test_stream_rejects_existing_batches_without_checkpoint(
    spark, output, tmp_path, listed
):
    job = keywords.KeywordStream(output, listed)
    process_backlog(chats(spark, "7~card~c"), listed(), job.outputs)
    write_lines(tmp_path / "chats" / "1", "8~lost~c")
    with pytest.raises(InputError, match="no checkpoint"):
        job.drain(streams.read_chat_file_stream(spark, str(tmp_path / "chats")))


def test_stopword_edit_applies_to_later_messages_without_restart(spark, output, listed):
    edits, landing_folder = [], LandingFolder(spark, schemas.CHAT_LINE)
    job = keywords.DynamicStopwordCounts(
        output, listed, lambda: make_df(spark, edits, schemas.STOPWORD_EDIT)
    )
    landing_folder.deliver(
        make_df(spark, [(1, minutes_after_noon(0), "7~my card~c")], schemas.CHAT_LINE)
    )
    query = job.start(landing_folder.stream(), interval_seconds=0)
    try:
        process_all_available(query)
        edits += [
            (1, minutes_after_noon(5), "card", True),
            (2, minutes_after_noon(5), "my", False),
        ]
        landing_folder.deliver(
            make_df(
                spark,
                [(2, minutes_after_noon(10), "7~my my card card card~c")],
                schemas.CHAT_LINE,
            )
        )
        process_all_available(query)
    finally:
        query.stop()
    assert rows_of(job.result()) == [("card", 1, 3), ("my", 2, 1)]


def test_keyword_stream_outputs_have_no_duplicates_after_restart(
    run_with_a_crash, output, listed
):
    batches = [(1, minutes_after_noon(0), "7~my card~c")], [
        (2, minutes_after_noon(1), "8~card lost~c")
    ]
    job = run_with_a_crash(
        partial(keywords.KeywordStream, output, listed), schemas.CHAT_LINE, *batches
    )
    assert rows_of(job.outputs.reconcile()) == [("card", 2, 2), ("lost", 1, 1)]


def test_running_counts_recover_after_crash(run_with_a_crash, output, listed):
    batches = [(1, minutes_after_noon(5), "7~my card~c")], [
        (2, minutes_after_noon(1), "8~card lost~c")
    ]
    job = run_with_a_crash(
        partial(keywords.RunningKeywordCounts, output, listed()),
        schemas.CHAT_LINE,
        *batches,
    )
    assert rows_of(job.result()) == [
        ("card", 2, minutes_after_noon(1), minutes_after_noon(5)),
        ("lost", 1, minutes_after_noon(1), minutes_after_noon(1)),
    ]


def test_interval_spanning_batches_is_counted_exactly_once(
    run_with_a_crash, output, listed
):
    batches = [(1, minutes_after_noon(0), "7~card~c")], [
        (2, minutes_after_noon(0.5), "8~card~c"),
        (3, minutes_after_noon(1), "8~card~c"),
    ]
    job = run_with_a_crash(
        partial(keywords.IntervalKeywordCounts, output, listed),
        schemas.CHAT_LINE,
        *batches,
    )
    assert rows_of(job.result()) == [
        (NOON, "card", 2),
        (NOON + timedelta(seconds=50), "card", 1),
    ]


def test_older_message_does_not_replace_the_latest_chat(run_with_a_crash, output):
    batches = [(1, minutes_after_noon(5), "7~newer~c")], [
        (2, minutes_after_noon(1), "007~older~c")
    ]
    job = run_with_a_crash(
        partial(customers.CustomerActivity, output), schemas.CHAT_LINE, *batches
    )
    assert rows_of(job.result()) == [
        (7, 2, minutes_after_noon(1), minutes_after_noon(5), "newer")
    ]


def test_late_message_merges_two_existing_sessions(run_with_a_crash, output, listed):
    batches = [
        (1, minutes_after_noon(0), "7~my card~c"),
        (2, minutes_after_noon(60), "7~my~c"),
        (3, minutes_after_noon(91), "7~bye~c"),
    ], [(4, minutes_after_noon(30), "7~lost~c")]
    job = run_with_a_crash(
        partial(customers.ChatSessions, output, listed), schemas.CHAT_LINE, *batches
    )
    assert rows_of(job.result()) == [
        (7, minutes_after_noon(0), minutes_after_noon(60), 3, 2),
        (7, minutes_after_noon(91), minutes_after_noon(91), 1, 1),
    ]


def test_batch_writes_only_affected_sessions_regardless_of_lateness(
    spark, output, listed
):
    job = customers.ChatSessions(output, listed, fold_every=2)
    minutes_per_day = 24 * 60
    midnight_offset = 12 * 60
    batches = [
        [midnight_offset - 20, midnight_offset + 20],
        [2 * minutes_per_day],
        [3 * minutes_per_day],
        [4 * minutes_per_day],
        [midnight_offset - 5],
    ]
    for batch_id, minute_offsets in enumerate(batches):
        job.process(
            make_df(
                spark,
                [
                    (0, minutes_after_noon(offset), "7~card~c")
                    for offset in minute_offsets
                ],
                schemas.CHAT_LINE,
            ),
            batch_id,
        )
        sessions_df = spark.read.parquet(
            f"{output.path}/sessions/epoch_*/batch_id={batch_id}"
        )
        assert sessions_df.select("session_start").distinct().count() == len(
            minute_offsets
        )
    later_sessions = [
        (
            7,
            minutes_after_noon(day * minutes_per_day),
            minutes_after_noon(day * minutes_per_day),
            1,
            1,
        )
        for day in (2, 3, 4)
    ]
    assert rows_of(job.result()) == [
        (
            7,
            minutes_after_noon(midnight_offset - 20),
            minutes_after_noon(midnight_offset + 20),
            3,
            3,
        ),
        *later_sessions,
    ]


def test_duplicates_and_late_records_are_handled_after_multiple_compactions(
    spark, output, listed
):
    landing_job = topic.TopicLanding(output / "landing", fold_every=1)
    trending_job = topic.TrendingKeywords(
        output / "trending", listed, window_minutes=15, fold_every=1
    )
    merge_job = insurance.FeedCleanMerge(output / "feeds", fold_every=1)
    for batch_id, record_ids in enumerate([[1], [2], [1, 3]]):
        records = [
            (
                record_id << 30,
                0,
                minutes_after_noon(record_id % 2 * 3000),
                "k",
                "7~card~c",
            )
            for record_id in record_ids
        ]
        for job in (landing_job, trending_job):
            job.process(make_df(spark, records, schemas.TOPIC_RECORD), batch_id)
        merge_job.process(
            make_feeds(
                spark,
                [
                    make_record_line(businessdate=f"2019-10-0{record_id}")
                    for record_id in record_ids
                ],
            ),
            batch_id,
        )
    assert landing_job.result().count() == merge_job.result().count() == 3
    assert rows_of(trending_job.result()) == [
        (minutes_after_noon(0), 1, "card", 1),
        (minutes_after_noon(3000), 1, "card", 2),
    ]


def test_late_turn_is_inserted_into_transcript_in_event_time_order(
    run_with_a_crash, output
):
    reply = (2, 0, minutes_after_noon(2), "k", "100~which card~a")
    batches = [reply, (3, 0, minutes_after_noon(3), "k", "8~hi~c")], [
        reply,
        (9, 1, minutes_after_noon(1), "k", "7~hi~c"),
    ]
    job = run_with_a_crash(
        partial(topic.ConversationArchive, output), schemas.TOPIC_RECORD, *batches
    )
    assert rows_of(job.result()) == [
        (
            "k",
            minutes_after_noon(1),
            minutes_after_noon(3),
            7,
            1,
            ["c:hi", "a:which card", "c:hi"],
        )
    ]


def test_monitor_counts_each_line_exactly_once(run_with_a_crash, output, listed):
    batches = [
        (1, minutes_after_noon(0), "7~my  card~c"),
        (2, minutes_after_noon(1), " "),
    ], [(3, minutes_after_noon(59), "1~ok~a"), (4, minutes_after_noon(60), "7~card~C")]
    job = run_with_a_crash(
        partial(keywords.MonitoredKeywordStream, output, listed),
        schemas.CHAT_LINE,
        *batches,
    )
    assert rows_of(job.result()) == [
        (minutes_after_noon(0), 3, 1, 1, 0, 1, 1, 2),
        (minutes_after_noon(60), 1, 0, 0, 1, 0, 0, 0),
    ]
    assert rows_of(job.outputs.total_counts()) == [("", 1), ("card", 1)]


def test_trigger_interval_defaults_to_fifty_seconds(output, listed):
    mock_stream = MagicMock()
    keywords.KeywordStream(output, listed).start(mock_stream)
    mock_stream.writeStream.option().foreachBatch().trigger.assert_called_once_with(
        processingTime="50 seconds"
    )


def test_topic_landing_deduplicates_redelivered_records(run_with_a_crash, output):
    first_record = (5, 0, NOON, "k", "7~hi~c")
    other_partition_record = (5, 256, NOON, "k", "7~hi~c")
    out_of_order_record = (4, 0, NOON, None, "1~~a")
    batches = [first_record], [
        first_record,
        other_partition_record,
        out_of_order_record,
        out_of_order_record,
    ]
    job = run_with_a_crash(
        partial(topic.TopicLanding, output), schemas.TOPIC_RECORD, *batches
    )
    assert rows_of(job.result(), "partition_no", "record_offset") == [
        (0, 4),
        (0, 5),
        (256, 5),
    ]


def test_late_record_updates_only_affected_windows(run_with_a_crash, output, listed):
    first_record = (1, 0, minutes_after_noon(0), "k", "7~card~c")
    batches = [first_record, (2, 0, minutes_after_noon(5000), "k", "7~my~c")], [
        first_record,
        (3, 0, minutes_after_noon(-1), "k", "7~lost lost~c"),
    ]
    job_factory = partial(
        topic.TrendingKeywords, output, listed, count=1, window_minutes=30
    )
    job = run_with_a_crash(job_factory, schemas.TOPIC_RECORD, *batches)
    assert rows_of(job.result()) == [
        (minutes_after_noon(-30), 1, "lost", 2),
        (minutes_after_noon(-15), 1, "lost", 2),
        (minutes_after_noon(0), 1, "card", 1),
    ]


def test_profession_totals_recover_after_crash(spark, run_with_a_crash, output):
    master_df = master(spark, "AX,Axland", "7,Ada,Bel,40,Pilot", "8,Cy,Dorn,50,Cook")
    batches = [("AX", "7", None)] * 2 + [("AX", "8", None)], [("AX", "8", None)] * 2
    schema = "statecode string, custnum string, networkurl string"
    job = run_with_a_crash(
        partial(insurance.ProfessionLeaders, output, master_df, count=1),
        schema,
        *batches,
    )
    assert rows_of(job.result()) == [(1, 50.0, 3, "Axland", "noprotocol", "Cook")]


def test_small_delivery_is_merged_into_large_table_after_restart(
    spark, output, tmp_path
):
    invalid_date_line = make_record_line(businessdate="soon")
    new_line = make_record_line(businessdate="2019-10-02")
    history = [
        make_record_line(businessdate=f"2019-09-{i % 20 + 10}", custnum=i)
        for i in range(5000)
    ]
    deliveries = [
        (history, [invalid_date_line, history[0]]),
        ([new_line], [invalid_date_line, history[5], "short,line"]),
    ]
    folders = [str(tmp_path / name) for name in ("feed1", "feed2")]
    for delivery_no, (feed1, feed2) in enumerate(deliveries):
        write_lines(tmp_path / "feed1" / f"{delivery_no}.csv", HEADER, *feed1)
        write_lines(tmp_path / "feed2" / f"{delivery_no}.csv", HEADER.upper(), *feed2)
        job = insurance.FeedCleanMerge(output).drain(
            streams.read_feed_stream(spark, *folders)
        )
    assert rows_of(job.result(), "raw_line") == sorted(
        (line,) for line in [*history, invalid_date_line, new_line]
    )
    assert rows_of(job.quarantine.read(), "feed", "raw_line", "reason") == [
        (2, "short,line", "too_few_fields")
    ]


def test_heavy_hitters_meet_error_bounds_with_far_fewer_counters_than_words(
    spark, run_with_a_crash, output, listed
):
    rng = random.Random(1)
    words = sorted(f"w{int(rng.paretovariate(0.5))}" for _ in range(3000))
    chat_rows = [
        tuple(row) for row in chats(spark, *(f"7~{word}~c" for word in words)).collect()
    ]
    job_factory = partial(
        keywords.KeywordHeavyHitters, output, listed, counters=39, share=Fraction(1, 20)
    )
    job = run_with_a_crash(
        job_factory, schemas.CHAT_LINE, chat_rows[:1500], chat_rows[1500:]
    )
    exact_counts = Counter(words)
    approx_counts = dict(rows_of(job.result(), "chatkeywords", "approx_occurance"))
    assert job.summary.read().count() <= 40 < len(exact_counts) / 4
    assert set(rows_of(job.result(), "total_keywords")) == {(3000,)}
    assert approx_counts.keys() >= {
        word for word, count in exact_counts.items() if count >= 3000 / 20
    }
    assert all(
        0 <= exact_counts[word] - count <= 3000 / 40
        for word, count in approx_counts.items()
    )


def test_heavy_hitters_are_within_tolerance_of_exact_counts(on_all_inputs):
    def check_estimates(spark, input_dir):
        exact_rows = (
            tuple(row.values())
            for row in run_sql(input_dir, KEYWORD_COUNTS).to_pylist()
        )
        exact_counts = Counter({word: count for word, count in exact_rows if word})
        approx_rows = rows_of(queries.approx_heavy_keywords(spark, input_dir))
        total = exact_counts.total()
        assert {row[0] for row in approx_rows} >= {
            word for word, count in exact_counts.items() if count >= 0.005 * total
        }
        for word, count, reported_total in approx_rows:
            assert exact_counts[word] >= 0.003 * total
            assert abs(exact_counts[word] - count) <= 0.001 * total
            assert reported_total == total

    on_all_inputs(check_estimates)
