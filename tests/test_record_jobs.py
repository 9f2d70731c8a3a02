"""Tests for persisted record and customer tables. All records and master lines are synthetic."""

from datetime import datetime
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from feedloom.errors import InputError
from feedloom.operators.enrichment import CountedMaster
from feedloom.operators.feed_lines import parse_csv_records
from feedloom.plans.master import enriched_records
from feedloom.plans.master.customer_table import CustomerTable
from feedloom.plans.master.enriched_records import EnrichedRecords
from feedloom.plans.master.splitting import split_by_field_count
from feedloom.plans.records import duckdb_sql, queries
from feedloom.plans.records.coverage import CoverageTable, describe_versions
from feedloom.plans.records.demographics import IncrementalRanking
from feedloom.plans.records.maintenance import RecordsTable, rewrite_deduplicated
from feedloom.sources.files import MASTER
from feedloom.storage import Location
from tests.helpers import (
    assert_estimates_within_tolerance,
    list_data_files,
    make_failing_df,
    make_feeds,
    make_loaded_records,
    master,
    make_record_line,
    rows_of,
    run_sql,
    capture_writes,
    write_lines,
)
from tests.made_up_tables import HEADER, write_tables


@pytest.fixture
def records(spark):
    return lambda *lines: parse_csv_records(make_feeds(spark, lines))


def test_append_new_is_idempotent_and_preserves_existing_files(
    spark, records, output, table_name
):
    existing_line = make_record_line(networkname="stored")
    undated_line = make_record_line(businessdate="", networkname="")
    table = RecordsTable(output, table_name)
    table.append(records(existing_line, existing_line, undated_line))
    initial_files = set(list_data_files(output.path))
    for _ in range(2):
        table.append_new(
            records(
                existing_line,
                undated_line,
                make_record_line(networkname="new"),
                make_record_line(networkname="new"),
            )
        )
    assert initial_files < set(list_data_files(output.path))
    spark.sql(f"DROP TABLE {table_name}")
    reopened_table = RecordsTable(output, table_name)
    assert rows_of(reopened_table.read(), "networkname") == [
        (None,),
        ("new",),
        ("stored",),
        ("stored",),
    ]


def test_restate_rewrites_only_affected_partitions_and_is_idempotent(
    records, output, table_name
):
    table = RecordsTable(output, table_name)
    unaffected_lines = [
        make_record_line(issuerid=5, networkname="other issuer"),
        make_record_line(businessdate="2019-09-01", networkname="old"),
    ]
    table.append(records(make_record_line(networkname="wrong"), *unaffected_lines))
    september_files = list_data_files((output / "business_month=2019-09-01").path)
    for _ in range(2):
        table.restate(
            records(
                make_record_line(networkname="right"),
                make_record_line(networkname="right"),
            )
        )
        assert rows_of(table.read(), "networkname") == [
            ("old",),
            ("other issuer",),
            ("right",),
        ]
    assert (
        september_files
        and list_data_files((output / "business_month=2019-09-01").path)
        == september_files
    )


def test_coverage_merge_is_atomic_and_idempotent(records, output):
    table = CoverageTable(output)
    table.merge(records(make_record_line(networkname="current")))
    delivery_df = records(
        make_record_line(businessdate="2019-09-01", networkname="late"),
        make_record_line(custnum=8),
    )
    with pytest.raises(Exception, match="failed on purpose"):
        table.merge(make_failing_df(delivery_df))
    assert rows_of(table.read(), "custnum", "networkname") == [("7", "current")]
    for _ in range(2):
        assert rows_of(table.merge(delivery_df), "custnum", "networkname") == [
            ("7", "current"),
            ("8", "Orla"),
        ]


def test_ranking_refresh_is_idempotent_per_delivery_number(spark, records, output):
    counted_master = CountedMaster.of(
        master(spark, "AX,Axland", "7,Ada,Bel,40,Pilot", "8,Cy,Dorn,50,Pilot")
    )
    IncrementalRanking(output).refresh(
        records(make_record_line(custnum=7)), counted_master, delivery_no=1
    )
    for _ in range(2):
        ranked_df = IncrementalRanking(output).refresh(
            records(make_record_line(custnum=8)), counted_master, delivery_no=2
        )
        assert rows_of(ranked_df, "avgage", "count", "added_count") == [(45.0, 2, 1)]


def test_customer_merge_handles_overlapping_loads(spark, output):
    master_df = master(spark, "7,Ada,Bel,40,Pilot", "7,,Dorn,forty,", "8,Cy,,,Cook")
    CustomerTable(output).merge(master_df.filter("line_id < 1"), load="growing file")
    assert rows_of(CustomerTable(output).merge(master_df, load="growing file")) == [
        ("7", "Ada", "Dorn", 40, "Pilot", 2, 1),
        ("8", "Cy", None, None, "Cook", 1, 2),
    ]


def test_incremental_master_loads_match_full_load_and_are_idempotent(
    spark, output, tmp_path
):
    first_lines = ["7,Ada,Bel,40,Pilot", "8,Cy,Dorn,50,Cook", "AX,Axland"]
    second_lines = ["7,,,41,", "9,Eli,Fay,30,Nurse"]
    for i, lines in enumerate([first_lines, second_lines, first_lines, second_lines]):
        merged_df = CustomerTable(output).merge(
            MASTER.read(spark, write_lines(tmp_path / f"{i}.csv", *lines))
        )
    assert rows_of(merged_df) == rows_of(
        CustomerTable(output / "whole").merge(
            master(spark, *first_lines, *second_lines)
        )
    )
    assert rows_of(merged_df, "custid", "age", "versions") == [
        ("7", 41, 2),
        ("8", 50, 1),
        ("9", 30, 1),
    ]


def test_ranking_handles_out_of_order_deliveries_and_retry_after_failure(
    spark, records, output
):
    counted_master = CountedMaster.of(
        master(spark, "AX,Axland", "7,Ada,Bel,40,Pilot", "8,Cy,Dorn,50,Pilot")
    )
    IncrementalRanking(output).refresh(
        records(make_record_line(custnum=8)), counted_master, delivery_no=2
    )
    with pytest.raises(Exception, match="failed on purpose"):
        IncrementalRanking(output).refresh(
            make_failing_df(records(make_record_line())), counted_master, delivery_no=1
        )
    ranked_df = IncrementalRanking(output).refresh(
        records(make_record_line(custnum=7)), counted_master, delivery_no=1
    )
    assert rows_of(ranked_df, "avgage", "count") == [(45.0, 2)]


@pytest.mark.parametrize("kind", ["partitioned", "external", "managed"])
def test_rewrite_replaces_existing_table_only_on_success(
    spark, output, table_name, kind
):
    records_df = make_loaded_records(
        spark, make_record_line(), make_record_line(), make_record_line(custnum=8)
    )
    if kind == "partitioned":
        RecordsTable(output / "old", table_name).append(records_df)
    else:
        records_df.write.saveAsTable(
            table_name,
            **({"path": (output / "old").path} if kind == "external" else {}),
        )
    old_files = list_data_files((output / "old").path)
    with pytest.raises(Exception, match="failed on purpose"):
        rewrite_deduplicated(make_failing_df(records_df), output / "new", table_name)
    assert spark.table(table_name).count() == 3
    for _ in range(2):
        rewrite_deduplicated(records_df, output / "new", table_name)
        assert rows_of(spark.table(table_name), "record_id", "copies") == [
            (1, 2),
            (3, 1),
        ]
    assert list_data_files((output / "old").path) == old_files


def test_expire_invalidates_old_versions_and_deletes_only_owned_folders(
    records, output
):
    CoverageTable(output).merge(records(make_record_line(custnum=1)))
    table = CoverageTable(output)
    for custnum in (2, 3, 4):
        table.merge(records(make_record_line(custnum=custnum)))
    assert [(expired.version, expired.freed) for expired in table.expire(keep=2)] == [
        (1, False),
        (2, True),
    ]
    assert [
        expired.folder.exists() for expired in CoverageTable(output).expire(keep=2)
    ] == [True]
    assert [table.read(version).count() for version in table.versions()] == [3, 4]
    for invalid_call in (
        lambda: table.read(1),
        lambda: table.read(2),
        lambda: table.expire(keep=0),
    ):
        with pytest.raises(InputError):
            invalid_call()


def test_bulk_merge_creates_same_versions_as_sequential_merges(spark, records, output):
    invalid_lines = [
        make_record_line(custnum=""),
        make_record_line(issuerid="x"),
        make_record_line(businessdate=""),
    ]
    deliveries = [
        records(
            make_record_line(networkname="first"),
            make_record_line(networkname="second"),
            make_record_line(networkname="second"),
        ),
        records(
            make_record_line(businessdate="2019-09-01"),
            make_record_line(custnum=8, statecode="", networkname=""),
        ),
        records(*invalid_lines),
        records(
            make_record_line(networkname=""),
            make_record_line(custnum=8, businessdate="2019-10-02"),
        ),
    ]
    bulk_table = CoverageTable(output / "together")
    sequential_table = CoverageTable(output / "single")
    for table in (bulk_table, sequential_table):
        table.rebuild(make_loaded_records(spark, make_record_line(), *invalid_lines))
    bulk_table.merge(*deliveries)
    for delivery_df in deliveries:
        sequential_table.merge(delivery_df)
    assert bulk_table.versions() == sequential_table.versions() == [0, 1, 2, 3, 4]
    assert all(
        rows_of(bulk_table.read(version)) == rows_of(sequential_table.read(version))
        for version in range(5)
    )
    assert [
        rows_of(bulk_table.read(version), "custnum", "networkname", "outcome")
        for version in range(1, 5)
    ] == [
        [("7", "second", "updated")],
        [("7", "second", "stale"), ("8", None, "inserted")],
        [("7", "second", "untouched"), ("8", None, "untouched")],
        [("7", None, "updated"), ("8", "Orla", "updated")],
    ]


def test_bulk_merge_recovers_from_failure_and_expire_deletes_only_owned_folders(
    records, output
):
    table = CoverageTable(output)
    empty_df = records()
    delivery_df = records(make_record_line())
    preexisting_folder = (output / "version=2").make_folder()
    with pytest.raises(Exception, match="failed on purpose"):
        table.merge(empty_df, make_failing_df(delivery_df))
    assert table.versions() == []
    table.merge(empty_df, delivery_df, empty_df, empty_df)
    assert [table.read(version).count() for version in table.versions()] == [0, 1, 1, 1]
    assert [expired.freed for expired in table.expire(keep=1)] == [True, False, True]
    assert [folder.name for folder in (output / "*").matches()] == [
        preexisting_folder.name,
        "version=4",
    ]


def test_daily_versions_share_writes_and_summary_scans_each_once(
    spark, tmp_path, monkeypatch
):
    lines = [HEADER, *(make_record_line(custnum=custnum) for custnum in range(1, 7))]
    feed_rows = [
        (line_id, "a.csv", datetime(2019, 10, max(line_id, 1)), line)
        for line_id, line in enumerate(lines)
    ]
    written_dfs = capture_writes(spark, monkeypatch)
    summary_df = queries.coverage_version_retention(
        spark, write_tables(tmp_path, insurance_feed1=feed_rows)
    )
    assert rows_of(summary_df, "version_no", "pairs", "superseded") == [
        (4, 4, 0),
        (5, 5, 0),
        (6, 6, 0),
    ]
    assert sum("outcome" in df.columns for df in written_dfs) == 3
    assert summary_df._jdf.queryExecution().optimizedPlan().collectLeaves().size() == 3


def test_changed_or_deleted_pairs_are_superseded_using_null_safe_equality(
    spark, output
):
    table = CoverageTable(output)
    line_with_nulls = make_record_line(statecode="", networkname="")
    table.rebuild(
        make_loaded_records(
            spark,
            line_with_nulls,
            make_record_line(custnum=8),
            make_record_line(custnum=9),
        )
    )
    table.rebuild(
        make_loaded_records(
            spark, line_with_nulls, make_record_line(custnum=8, networkurl="")
        )
    )
    summary_rows = rows_of(
        describe_versions(table, {}), "version_no", "statecode", "pairs", "superseded"
    )
    assert summary_rows == [
        (0, None, 1, 0),
        (0, "AX", 2, 2),
        (1, None, 1, 0),
        (1, "AX", 1, 0),
    ]


def test_late_master_files_release_and_correct_records_exactly_once(
    spark, output, tmp_path
):
    def load_master(file_name: str, *lines: str):
        return MASTER.read(spark, write_lines(tmp_path / file_name, *lines))

    table = EnrichedRecords(output)
    first_master_df = load_master(
        "1", "AX,Axland", "7,Ada,Bel,40,Pilot", "8,Cy,Dorn,50,Cook"
    )
    table.start(
        make_loaded_records(
            spark, *(make_record_line(custnum=custnum) for custnum in (7, 8, 9, 404))
        ),
        first_master_df,
    )
    second_master_df = load_master(
        "2", "7,Ada,Bel,,Pilot", "8,Cy,Renamed,50,Cook", "9,Eli,Fay,30,Nurse"
    )
    initial_outcomes_df = table.outcomes()
    with pytest.raises(Exception, match="failed on purpose"):
        table.refresh(make_failing_df(second_master_df))
    assert rows_of(table.outcomes()) == rows_of(initial_outcomes_df)
    for master_df in (second_master_df, second_master_df, first_master_df):
        EnrichedRecords(output).refresh(master_df)
    assert rows_of(table.outcomes()) == [
        (1, "corrected", "Axland", None, "Pilot"),
        (2, "unchanged", "Axland", 50, "Cook"),
        (3, "released", "Axland", 30, "Nurse"),
        (4, "pending", None, None, None),
    ]
    table.refresh(load_master("3", "AX,New Axland"))
    assert (
        rows_of(table.enriched(), "outcome", "statedesc")
        == [("corrected", "New Axland")] * 3
    )


def test_load_joins_records_once_and_corrects_only_from_changed_master_lines(
    spark, output, monkeypatch
):
    read_count = spark.sparkContext.accumulator(0)
    captured_lookups = []
    original_corrected = enriched_records._corrected
    count_reads_udf = F.udf(
        lambda: read_count.add(1) is None, "boolean"
    ).asNondeterministic()
    records_df = make_loaded_records(
        spark, *(make_record_line(custnum=custnum) for custnum in (7, 8, 9))
    ).filter(count_reads_udf())
    initial_master_lines = ["AX,Axland", "7,Ada,Bel,40,Pilot", "8,Cy,Dorn,,Cook"]
    table = EnrichedRecords(output)
    table.start(records_df, master(spark, *initial_master_lines))
    assert read_count.value == 3
    monkeypatch.setattr(
        enriched_records,
        "_corrected",
        lambda df, *lookup_dfs: captured_lookups.extend(map(rows_of, lookup_dfs))
        or original_corrected(df, *lookup_dfs),
    )
    table.refresh(
        master(spark, *initial_master_lines, "7,Ada,Bel,,Pilot", "9,Eli,Fay,30,Nurse")
    )
    assert captured_lookups == [[], [("7", None, "Pilot")]]
    assert rows_of(table.outcomes(), "record_id", "outcome") == [
        (1, "corrected"),
        (2, "unchanged"),
        (3, "released"),
    ]


def test_each_load_writes_records_once(spark, output, monkeypatch):
    records_df = make_loaded_records(
        spark, *(make_record_line(custnum=custnum) for custnum in (7, 8, 9))
    )
    table = EnrichedRecords(output)
    written_dfs = capture_writes(spark, monkeypatch)
    table.start(records_df, master(spark, "AX,Axland", "7,Ada,Bel,40,Pilot"))
    table.refresh(master(spark, "7,Ada,Bel,41,Pilot", "8,Cy,Dorn,50,Cook"))
    assert sum("networkname" in df.columns for df in written_dfs) == 2
    folders = [
        "enriched/batch_id=1",
        "pending/load_1",
        "enriched/batch_id=2",
        "pending/load_2",
    ]
    ids_per_folder = [
        rows_of(spark.read.parquet((output / name).path), "record_id")
        for name in folders
    ]
    assert ids_per_folder == [[(1,)], [(2,), (3,)], [(1,), (2,)], [(3,)]]


def test_interrupted_refresh_recovers_with_null_keys_and_duplicate_ids(
    either_session, tmp_path, monkeypatch
):
    spark = either_session
    lines = [
        *(make_record_line(custnum=custnum) for custnum in (7, 7, 7, 8, 9, 8, "")),
        make_record_line(statecode=""),
    ]
    duplicate_ids = F.get(
        F.lit([0, 1, 1, 2, 2, 3, 3, 4, 5]), F.col("record_id").cast("int")
    ).cast("bigint")
    records_df = make_loaded_records(spark, *lines).withColumn(
        "record_id", duplicate_ids
    )
    table = EnrichedRecords(Location(spark, str(tmp_path)))
    table.start(
        records_df,
        master(
            spark, "AX,Axland", ",Nowhere", "7,Ada,Bel,40,Pilot", ",No,Id,1,Cook", ""
        ),
    )
    second_master_df = master(spark, "8,Cy,Dorn,50,Cook", "9,,,,")
    initial_outcomes = rows_of(table.outcomes())
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(table._loads, "write", Mock(side_effect=InterruptedError))
        table.refresh(second_master_df)
    assert rows_of(table.outcomes()) == initial_outcomes
    table.refresh(second_master_df)
    assert rows_of(table.outcomes()) == [
        (1, "unchanged", "Axland", 40, "Pilot"),
        (1, "unchanged", "Axland", 40, "Pilot"),
        (2, "released", "Axland", 50, "Cook"),
        (3, "released", "Axland", None, None),
        (4, "pending", None, None, None),
        (5, "pending", None, None, None),
    ]
    assert rows_of(table.pending()) == rows_of(records_df.filter("record_id > 3"))


def test_master_split_writes_states_customers_and_rejects(spark, output):
    split_result = split_by_field_count(
        master(spark, "AX,Axland", "7,Ada,Bel,40,", " ", "a,b,c"), output
    )
    assert {file.parent.name for file in list_data_files(output.path)} == {
        "kind=customer",
        "kind=state",
        "kind=reject",
    }
    assert rows_of(split_result.states) == [(0, "AX", "Axland")]
    assert rows_of(split_result.customers) == [(1, "7", "Ada", "Bel", 40, None)]
    assert rows_of(split_result.rejects) == [(3, "a,b,c")]


def test_approx_state_reach_is_within_tolerance_of_exact_counts(on_all_inputs):
    def check_estimates(spark, input_dir):
        estimates_by_key = {
            row[:3]: row
            for row in queries.approx_state_reach(spark, input_dir).collect()
        }
        exact_rows = run_sql(input_dir, duckdb_sql.EXACT_STATE_REACH).to_pylist()
        pairs = [
            (estimates_by_key.pop((row["statecode"], row["yr"], row["mth"])), row)
            for row in exact_rows
        ]
        assert not estimates_by_key
        assert all(estimate.records == row["records"] for estimate, row in pairs)
        assert_estimates_within_tolerance(
            (estimate.approx_customers, row["customers"]) for estimate, row in pairs
        )
        assert_estimates_within_tolerance(
            (estimate.approx_networks, row["networks"]) for estimate, row in pairs
        )

    on_all_inputs(check_estimates)
