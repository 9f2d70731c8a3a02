"""Tests for writers, persisted tables and scratch storage."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from feedloom.scratch import materialize, create_scratch_folder, temporary_scratch
from feedloom.session import get_checkpoint_folder
from feedloom.sinks import catalog, files
from feedloom.sinks.database import Database
from feedloom.sinks.tables import BatchTable, BucketedLog, SnapshotTable, UpsertTable
from feedloom.storage import OwnFolder
from tests.helpers import (
    list_data_files,
    make_failing_df,
    make_df,
    rows_of,
    read_stored_lines,
)

SCHEMA = "key int, text string"


@pytest.fixture
def rows(spark):
    return lambda *values: make_df(spark, values, SCHEMA)


def test_write_json_overwrites_folder_and_omits_nulls(rows, output):
    files.write_json(rows((0, "old")), output)
    files.write_json(rows((1, None), (2, "")), output, single_file=True)
    assert len(list_data_files(output.path)) == 1
    assert read_stored_lines(output.path) == ['{"key":1}', '{"key":2,"text":""}']


def test_write_tilde_csv_includes_header_and_quotes_only_where_needed(rows, output):
    files.write_tilde_csv(
        rows((1, "a~b"), (2, 'say "hi"'), (3, "a,b")), output, single_file=True
    )
    assert read_stored_lines(output.path) == [
        '1~"a~b"',
        '2~"say ""hi"""',
        "3~a,b",
        "key~text",
    ]


def test_write_text_fails_if_folder_exists(rows, output):
    with pytest.raises(AnalysisException):
        files.write_text(rows((1, "a")).select("text"), output.make_folder())


def test_register_view_respects_replace_flag(spark, rows, table_name):
    catalog.register_view(rows((1, "a")), table_name)
    catalog.register_view(rows((2, "b")), table_name)
    with pytest.raises(AnalysisException):
        catalog.register_view(rows((3, "c")), table_name, replace=False)
    assert rows_of(spark.table(table_name)) == [(2, "b")]
    assert catalog.drop_view(spark, table_name)
    assert not spark.catalog.tableExists(table_name)


def test_batch_table_overwrites_retried_batch_and_retains_data_after_drop_table(
    spark, rows, output, table_name
):
    table = BatchTable(output, SCHEMA, name=table_name)
    for batch_id, text in [(1, "a"), (2, "first attempt"), (2, "b")]:
        table.write(rows((batch_id, text)), batch_id)
    assert rows_of(table.read(before=2)) == [(1, "a")]
    spark.sql(f"DROP TABLE {table_name}")
    assert rows_of(BatchTable(output, SCHEMA, name=table_name).read()) == [
        (1, "a"),
        (2, "b"),
    ]


def test_snapshot_stays_readable_after_a_failed_replacement(
    spark, rows, output, table_name
):
    table = SnapshotTable(output, SCHEMA, table_name)
    table.replace(rows((1, "a")))
    with pytest.raises(Exception, match="failed on purpose"):
        table.replace(make_failing_df(rows((2, "b")).repartition(1)))
    assert rows_of(spark.table(table_name)) == rows_of(table.read()) == [(1, "a")]
    table.replace(table.read().union(rows((3, "c"))))
    assert rows_of(spark.table(table_name)) == [(1, "a"), (3, "c")]


def test_snapshot_retention_deletes_only_owned_versions(rows, output):
    SnapshotTable(output, SCHEMA).replace(rows((1, "of an earlier run")))
    table = SnapshotTable(output, SCHEMA, keep=1)
    table.replace(rows((2, "b")))
    table.replace(rows((3, "c")))
    assert sorted(folder.name for folder in Path(output.path).iterdir()) == [
        "version=1",
        "version=3",
    ]


def test_upsert_replaces_all_rows_per_key_across_compactions_and_retries(rows, output):
    table = UpsertTable(output, SCHEMA, "key", fold_every=2)
    table.upsert(rows((1, "a"), (1, "b"), (2, "c")), 0)
    table.upsert(rows((3, "d")), 1)
    table.upsert(rows((2, "first attempt")), 2)
    table.upsert(rows((1, "e")), 2)
    assert rows_of(table.read(before=2)) == [(1, "a"), (1, "b"), (2, "c"), (3, "d")]
    assert rows_of(table.read()) == [(1, "e"), (2, "c"), (3, "d")]


def test_log_lookup_keeps_file_count_bounded_and_finds_old_rows(spark, output):
    def make_bucket_df(bucket: int, batch_id: int = 0):
        return make_df(
            spark, [(batch_id, str(bucket))], "batch int, bucket string"
        ).coalesce(1)

    log = BucketedLog(output, "batch int", fold_every=2)
    file_counts = []
    batch_ids = [0, 1, 2, 3, 4, 4, 5, 10, 11]
    for batch_id in batch_ids:
        matched_df = log.look_up(make_bucket_df(batch_id // 2), before=batch_id)
        assert rows_of(matched_df, "batch") == [(batch_id - 1,)] * (batch_id % 2)
        file_counts.append(len(matched_df.inputFiles()))
        log.append(make_bucket_df(batch_id // 2, batch_id), batch_id)
    assert max(file_counts) == 1
    reopened_log = BucketedLog(output, "batch int", fold_every=2)
    assert rows_of(
        reopened_log.look_up(make_bucket_df(0).union(make_bucket_df(5)), before=12),
        "batch",
    ) == [*zip([0, 1, 10, 11])]
    assert rows_of(reopened_log.read(), "batch") == [*zip(sorted(set(batch_ids)))]


def test_database_repr_hides_credentials():
    # The URL and password are dummy test values.
    assert "made-up" not in repr(
        Database("jdbc:x://db.invalid?password=made-up", {"password": "made-up"})
    )


def test_scratch_uses_checkpoint_dir_and_deletes_only_temporary_folders(spark, rows):
    materialized_df = materialize(rows((1, "a")))
    with temporary_scratch():
        temp_folder = create_scratch_folder(spark, "test")
    assert temp_folder.path.startswith(spark.conf.get("spark.checkpoint.dir"))
    assert not temp_folder.exists()
    assert rows_of(materialized_df) == [(1, "a")]


def test_cluster_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(cluster_session)


def test_cannot_take_ownership_of_existing_folder(output):
    with pytest.raises(FileExistsError):
        OwnFolder(output.make_folder())


def test_write_split_by_key_scans_once_and_preserves_session_config(spark, output):
    session = spark.newSession()
    read_count = spark.sparkContext.accumulator(0)
    count_reads_udf = F.udf(
        lambda: read_count.add(1) is None, "boolean"
    ).asNondeterministic()
    df = make_df(
        session, [(1, "odd"), (2, "even"), (3, "odd")], "number int, kind string"
    ).filter(count_reads_udf())
    targets = {name: output / name for name in ("odd", "even", "neither")}
    files.write_split_by_key(df, "kind", targets)
    assert read_count.value == 3
    assert [
        rows_of(spark.read.parquet(target.path)) for target in targets.values()
    ] == [[(1,), (3,)], [(2,)], []]
    assert {
        folder.name: folder.is_complete() for folder in (output / "*").matches()
    } == dict.fromkeys(targets, True)
    assert session.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"


def test_write_split_by_key_overwrites_targets_only_on_success(spark, output):
    df = make_df(spark, [("x", "a"), ("y", "b")], "line string, kind string")
    targets = {k: output / k for k in "ab"}
    files.write_text(make_df(spark, [("earlier",)], "line string"), targets["a"])
    with pytest.raises(Exception, match="failed on purpose"):
        files.write_split_by_key(make_failing_df(df), "kind", targets, "text")
    assert (output / "*").count_matches() == 1 and read_stored_lines(
        targets["a"].path
    ) == ["earlier"]
    files.write_split_by_key(df, "kind", targets, "text")
    assert [read_stored_lines(target.path) for target in targets.values()] == [
        ["x"],
        ["y"],
    ]
