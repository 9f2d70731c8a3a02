"""Tests for source readers. All feed and chat lines are synthetic."""

from datetime import UTC, datetime

import pytest

from feedloom import schemas
from feedloom.operators import feed_lines, master_lines
from feedloom.sources import files, streams
from feedloom.sources.replay import replay_table
from feedloom.storage import Location
from tests.helpers import (
    chats,
    list_data_files,
    make_df,
    make_record_line,
    rows_of,
    write_lines,
)
from tests.made_up_tables import HEADER


def test_header_is_detected_per_file_in_glob(spark, tmp_path):
    write_lines(tmp_path / "info1.csv", HEADER, make_record_line(custnum=1), HEADER, "")
    write_lines(
        tmp_path / "info2.csv", HEADER.upper(), make_record_line(custnum=2), HEADER
    )
    write_lines(tmp_path / "other.csv", HEADER, make_record_line(custnum=3))
    records_df = feed_lines.parse_csv_records(
        files.read_feeds(spark, str(tmp_path / "info*.csv"))
    )
    assert rows_of(records_df, "custnum", "malformed") == [
        ("1", False),
        ("2", False),
        ("custnum", True),
    ]


def test_line_order_is_preserved_across_file_splits(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 2000)
    expected_lines = [
        HEADER,
        *(make_record_line(custnum=custnum) for custnum in range(300)),
    ]
    lines_df = files.FEED.read(
        session, write_lines(tmp_path / "large.csv", *expected_lines)
    )
    assert lines_df.rdd.getNumPartitions() > 5
    assert [
        line for _, line in rows_of(lines_df, "line_id", "raw_line")
    ] == expected_lines


def test_master_file_may_start_with_a_short_line(spark, tmp_path):
    lines_df = files.MASTER.read(
        spark,
        write_lines(tmp_path / "master.csv", "AX,Axland", "7,Ada,Bel,41,", "a,b,c"),
    )
    assert rows_of(master_lines.customers(lines_df).drop("line_id")) == [
        ("7", "Ada", "Bel", 41, None)
    ]
    assert rows_of(master_lines.states(lines_df).drop("line_id")) == [("AX", "Axland")]


def test_missing_path_or_column_raises_descriptive_error(spark, sample_dir, tmp_path):
    with pytest.raises(files.InputError, match="does not exist"):
        files.FEED.read(spark, str(tmp_path / "absent"))
    with pytest.raises(files.InputError, match="file_name"):
        files.FEED.read(spark, f"{sample_dir}/master_lines.parquet")


@pytest.mark.parametrize("file_count", [1, 4])
def test_replay_emits_each_row_once_across_multiple_batches(
    spark, output, tmp_path, file_count
):
    lines_df = chats(spark, *(f"{i}~hi~c" for i in range(20)))
    lines_df.repartitionByRange(file_count, "line_id").write.parquet(output.path)
    table_location = (
        output
        if file_count > 1
        else Location(spark, str(list_data_files(output.path)[0]))
    )
    batches = []
    writer = replay_table(table_location, schemas.CHAT_LINE).writeStream.foreachBatch(
        lambda batch_df, _: batches.append(rows_of(batch_df))
    )
    writer.trigger(availableNow=True).start(
        checkpointLocation=str(tmp_path / "progress")
    ).awaitTermination()
    assert len(batches) >= 3
    assert sorted(row for batch in batches for row in batch) == rows_of(lines_df)


def test_socket_stream_schema_matches_file_stream(spark, tmp_path):
    """The socket source is lazy: no connection is opened until a query starts."""
    assert (
        streams.read_chat_socket_stream(spark, "chat.invalid", 9999).dtypes
        == streams.read_chat_file_stream(spark, str(tmp_path)).dtypes
    )


def test_kafka_rows_are_converted_to_topic_records(as_if_large):
    sent_at = datetime(2019, 10, 1, 8, tzinfo=UTC)
    kafka_schema = (
        "key binary, value binary, partition int, offset bigint, timestamp timestamp"
    )
    records_df = streams.to_topic_records(
        make_df(as_if_large, [(None, "7~é~c".encode(), 2, 40, sent_at)], kafka_schema)
    )
    assert records_df.schema.toNullable() == schemas.TOPIC_RECORD
    assert rows_of(records_df) == [(40, 2, sent_at.replace(tzinfo=None), None, "7~é~c")]


def test_kafka_starting_offsets_default_to_latest():
    expected = {
        "kafka.bootstrap.servers": "broker.invalid:9092",
        "subscribe": "a,b",
        "startingOffsets": "latest",
    }
    assert streams.kafka_options("broker.invalid:9092", ["a", "b"]) == expected
