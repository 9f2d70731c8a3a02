"""Tests for the CLI using text file inputs. All lines, names and credentials in this module are synthetic."""

import os
import re
import shlex

import pytest

from feedloom import cli
from feedloom.plans.feeds.publishing import RANKING_TABLE
from feedloom.sinks.database import Database
from tests.helpers import (
    NOON,
    list_data_files,
    make_loaded_records,
    make_record_line,
    rows_of,
    read_stored_lines,
    write_lines,
)
from tests.made_up_tables import HEADER, write_tables


@pytest.fixture
def feedloom(spark):
    return lambda command: cli.main(shlex.split(command), spark)


@pytest.fixture
def feed_options(tmp_path, output) -> str:
    feed1 = write_lines(
        tmp_path / "feed1" / "a.csv",
        HEADER,
        make_record_line(),
        make_record_line(networkname='"Orla, North"'),
    )
    feed2 = write_lines(tmp_path / "feed2" / "a.csv", HEADER, make_record_line(), "")
    return f"--feed1 {feed1} --feed2 {feed2} --output {output.path}"


@pytest.fixture
def run_feeds(feed_options, tmp_path, table_name) -> str:
    master_file = write_lines(
        tmp_path / "master.csv", "7,Ada,Bel,40,Pilot", "AX,Axland"
    )
    return (
        f"run-feeds {feed_options} --master {master_file} --table-prefix {table_name}"
    )


@pytest.fixture
def chat_options(tmp_path, output) -> str:
    write_lines(tmp_path / "chats" / "1", "7~my card~c", "100~which card~a")
    return f"--stopwords {write_lines(tmp_path / 'stopwords', 'my')} --output {output.path}"


def test_ranking_overwrites_database_table(spark, feedloom, run_feeds, tmp_path):
    """Derby runs embedded in the Spark session's JVM, so it needs no server or port."""
    database = Database(
        "jdbc:derby:memory:ranking;create=true",
        {"user": "loader", "password": "made-up"},
    )
    database.overwrite(spark.range(3), RANKING_TABLE)
    settings = (
        f'{key} = "{value}"'
        for key, value in {"url": database.url, **database.properties}.items()
    )
    assert (
        feedloom(
            f"{run_feeds} --jobs rank --database {write_lines(tmp_path / 'database.toml', *settings)}"
        )
        == 0
    )
    assert rows_of(database.read(spark, RANKING_TABLE)) == [
        (1, 40.0, 3, "Axland", "http", "Pilot")
    ]


def test_run_fails_if_outputs_do_not_reconcile(feedloom, run_feeds, tmp_path):
    assert feedloom(f"{run_feeds} --jobs clean") == 0
    write_lines(tmp_path / "output" / "merged" / "part-stray.txt", make_record_line())
    assert feedloom(f"{run_feeds} --jobs curate") == cli.CHECK_FAILED


def test_nothing_is_written_if_an_input_is_missing(
    feedloom, run_feeds, tmp_path, output
):
    assert feedloom(f"{run_feeds} --master {tmp_path / 'absent'}") == cli.BAD_INPUT
    assert not output.exists()


def test_files_are_loaded_once(feedloom, feed_options, capsys):
    assert (
        feedloom(f"load-feeds {feed_options}")
        == feedloom(f"load-feeds {feed_options}")
        == 0
    )
    assert capsys.readouterr().out.splitlines() == [
        "run 1 loaded 2 new files",
        "run 2 loaded 0 new files",
    ]


@pytest.mark.parametrize(
    ("change", "rows"), [("append-new", 2), ("restate", 2), ("coverage", 1)]
)
def test_first_delivery_creates_table(
    spark, feedloom, feed_options, table_name, change, rows
):
    assert feedloom(f"apply-delivery {change} {feed_options} --table {table_name}") == 0
    assert spark.table(table_name).count() == rows


def test_feed_folders_are_merged(spark, feedloom, feed_options, output):
    assert feedloom(f"stream-feeds {feed_options.replace('/a.csv', '')} --drain") == 0
    assert rows_of(spark.read.parquet((output / "records").path), "raw_line") == [
        (make_record_line(),)
    ]


def test_stream_leaders_reads_incrementally_loaded_table(
    spark, feedloom, feed_options, tmp_path, output, table_name
):
    master_file = write_lines(
        tmp_path / "master.csv", "7,Ada,Bel,40,Pilot", "AX,Axland"
    )
    inputs = f"--records {output.path}/records --master {master_file}"
    assert feedloom(f"load-feeds {feed_options}") == 0
    assert (
        feedloom(
            f"stream-leaders {inputs} --output {tmp_path / 'leaders'} --table {table_name} --drain"
        )
        == 0
    )
    assert rows_of(spark.table(table_name)) == [(1, 40.0, 3, "Axland", "http", "Pilot")]


def test_streamed_counts_are_compacted(spark, feedloom, chat_options, tmp_path, output):
    assert (
        feedloom(
            f"stream-chats interval-counts --folder {tmp_path / 'chats'} {chat_options} --drain"
        )
        == 0
    )
    assert (
        feedloom(
            f"compact-counts --counts {output.path}/counts --output {output.path}/daily"
        )
        == 0
    )
    assert rows_of(
        spark.read.parquet((output / "daily").path), "chatkeywords", "occurance"
    ) == [("card", 1)]


@pytest.mark.parametrize(
    "job", ["running-counts", "edited-counts", "heavy-keywords", "sessions", "activity"]
)
def test_chat_line_jobs_run_on_text_files(
    feedloom, chat_options, tmp_path, capsys, job
):
    tables_dir = write_tables(
        tmp_path / "tables", stopword_edits=[(1, NOON, "my", False)]
    )
    inputs = (
        f"--folder {tmp_path / 'chats'} --edits {tables_dir}/stopword_edits.parquet"
    )
    assert feedloom(f"stream-chats {job} {inputs} {chat_options} --drain --show 5") == 0
    assert re.search(r"^\| *(card|7)\|", capsys.readouterr().out, re.MULTILINE)


def test_count_keywords_prints_counts(feedloom, chat_options, tmp_path, capsys):
    assert feedloom(f"count-keywords --chats {tmp_path / 'chats'} {chat_options}") == 0
    assert "|card|1|" in capsys.readouterr().out.replace(" ", "")


def test_restarted_stream_reads_only_new_files_regardless_of_mtime(
    spark, feedloom, chat_options, tmp_path, table_name
):
    command = f"stream-chats keywords --folder {tmp_path / 'chats'} {chat_options} --table {table_name} --drain"
    assert feedloom(command) == 0
    os.utime(write_lines(tmp_path / "chats" / "2", "8~lost~c"), (86_400, 86_400))
    assert feedloom(command) == 0
    assert rows_of(spark.table(table_name), "id", "chat_splits") == [
        (7, "card"),
        (8, "lost"),
    ]


def test_trained_model_predicts_intents_for_topic_messages(
    spark, feedloom, awkward_dir, output
):
    inputs = f"--chats {awkward_dir}/chat_lines.parquet --labels {awkward_dir}/chat_intents.parquet"
    model = f"--model {output.path}/model"
    source = f"--topic-table {awkward_dir}/chat_topic.parquet"
    assert feedloom(f"train-intents {inputs} {model}") == 0
    assert (
        feedloom(
            f"stream-chats intents {source} {model} --output {output.path} --drain"
        )
        == 0
    )
    assert set(
        rows_of(spark.read.parquet((output / "scored").path), "predicted_intent")
    ) == {("card",), ("claim",)}


@pytest.mark.parametrize(
    "arguments",
    ["landing --folder chats", "keywords --topics chats", "intents --topic-table t"],
)
def test_stream_with_missing_input_is_rejected(feedloom, chat_options, arguments):
    assert feedloom(f"stream-chats {arguments} {chat_options}") == cli.BAD_INPUT


@pytest.mark.parametrize(
    "arguments",
    [
        "sessions --table t",
        "activity --preview",
        "sessions --single-file",
        "keywords --count-seconds 9",
    ],
)
def test_unsupported_job_option_is_rejected(
    feedloom, chat_options, tmp_path, output, arguments
):
    assert (
        feedloom(
            f"stream-chats {arguments} --folder {tmp_path / 'chats'} {chat_options} --drain"
        )
        == cli.BAD_INPUT
    )
    assert not output.exists()


@pytest.mark.parametrize(
    ("option", "start"),
    [("--interval 7", "00:01:40"), ("--count-seconds 60", "00:02:00")],
)
def test_only_count_seconds_sets_window_duration(
    feedloom, chat_options, tmp_path, output, option, start
):
    os.utime(tmp_path / "chats" / "1", (130, 130))
    assert (
        feedloom(
            f"stream-chats interval-counts --folder {tmp_path / 'chats'} {chat_options} {option} --drain"
        )
        == 0
    )
    assert f"1970-01-01T{start}" in read_stored_lines((output / "counts").path)[0]


@pytest.mark.parametrize("job", ["keywords", "monitor"])
def test_each_batch_is_previewed_and_written_to_one_file(
    feedloom, chat_options, tmp_path, output, capsys, job
):
    write_lines(
        tmp_path / "chats" / "2",
        f"8~{' '.join(f'word{number}' for number in range(100))}~c",
    )
    stream_options = "--files-per-batch 1 --preview --single-file --drain"
    assert (
        feedloom(
            f"stream-chats {job} --folder {tmp_path / 'chats'} {chat_options} {stream_options}"
        )
        == 0
    )
    stdout = capsys.readouterr().out
    assert (
        stdout.count("batch "),
        stdout.count("card"),
        len(re.findall(r"word\d", stdout)),
    ) == (2, 2, 60)
    assert len(list_data_files((output / "counts").path)) == 2


@pytest.mark.parametrize(
    ("question", "answer"),
    [
        ("--removal-form unmatched", "|unmatched|card|1|"),
        ("--sql 'SELECT count(*) FROM chatexploded'", "|2|"),
    ],
)
def test_query_chats_prints_sql_results(
    feedloom, chat_options, tmp_path, capsys, question, answer
):
    assert (
        feedloom(
            f"query-chats --chats {tmp_path / 'chats'} --stopwords {tmp_path / 'stopwords'} {question}"
        )
        == 0
    )
    assert answer in capsys.readouterr().out.replace(" ", "")


@pytest.mark.parametrize(("limit", "rows"), [("", 1), ("--unseen 1", 4)])
def test_quality_gate_applies_thresholds(
    spark, feedloom, feed_options, tmp_path, table_name, limit, rows
):
    make_loaded_records(spark, make_record_line(statecode="BY")).write.parquet(
        str(tmp_path / "trusted")
    )
    assert (
        feedloom(
            f"gate-feeds {feed_options} --trusted {tmp_path / 'trusted'} --table {table_name} {limit}"
        )
        == 0
    )
    assert spark.table(table_name).count() == rows


def test_master_is_merged_into_customer_or_enriched_table(
    spark, feedloom, tmp_path, output, table_name
):
    make_loaded_records(spark, make_record_line()).write.parquet(
        str(tmp_path / "records")
    )
    command = f"merge-master --master {write_lines(tmp_path / 'master.csv', '7,Ada,Bel,40,Pilot', 'AX,Axland')}"
    assert (
        feedloom(f"{command} --output {output.path}/customers --customers {table_name}")
        == 0
    )
    assert (
        feedloom(f"{command} --output {output.path} --records {tmp_path / 'records'}")
        == 0
    )
    enriched = spark.read.parquet((output / "enriched").path)
    assert (
        rows_of(spark.table(table_name), "age") == rows_of(enriched, "age") == [(40,)]
    )


def test_expire_versions_prints_expired_paths(
    spark, feedloom, feed_options, output, table_name, capsys
):
    for _ in range(2):
        assert (
            feedloom(f"apply-delivery coverage {feed_options} --table {table_name}")
            == 0
        )
    capsys.readouterr()
    assert feedloom(f"expire-versions --output {output.path} --keep 1") == 0
    assert capsys.readouterr().out == f"{output.path}/version=1\n"
    assert spark.table(table_name).count() == 1


def test_query_result_is_written_in_requested_format(feedloom, sample_dir, output):
    assert (
        feedloom(
            f"query keyword_topk --tables {sample_dir} --output {output.path} --format csv --single-file"
        )
        == 0
    )
    assert read_stored_lines(output.path)[30:] == [
        "seqno~chatkeywords~occurance~customers"
    ]
