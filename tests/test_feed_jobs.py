"""Tests for feed job outputs and failure recovery. All feed and master data is synthetic."""

import os
from datetime import UTC, date, datetime
from fractions import Fraction

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from feedloom.errors import InputError
from feedloom.operators import enrichment, feed_lines
from feedloom.plans.feeds import clean_merge, publishing, views
from feedloom.plans.feeds.batch_run import BatchRun, RunSettings
from feedloom.plans.feeds.gated_load import QualityGatedLoad, Limits
from feedloom.plans.feeds.incremental import FileLedger, IncrementalLoad
from feedloom.schemas import FEED_RECORD
from feedloom.sinks import files
from feedloom.sinks.tables import BatchTable
from feedloom.sources.replay import read_table_stream
from feedloom.streaming.insurance import ProfessionLeaders
from tests.helpers import (
    list_data_files,
    make_failing_df,
    make_feeds,
    master,
    make_record_line,
    rows_of,
    read_stored_lines,
    capture_writes,
    write_lines,
)
from tests.made_up_tables import HEADER

CLOCK = datetime(2020, 1, 2, 3, 4, 5, 678901, UTC)
FIRST_DAY = make_record_line()
SECOND_DAY = make_record_line(businessdate="2019-10-02")
NO_KEYS = ",,,,,,,7,Single,Yes"
MASTER = ("AX,Axland", "7,Ada,Bel,40,Pilot", "8,Cy,Dorn,50,Pilot", "9,Eli,Fay,30,Cook")


def _staged(spark, *lines: str):
    return enrichment.stage(
        feed_lines.parse_csv_records(make_feeds(spark, lines)), CLOCK
    )


def test_clean_and_merge_writes_all_outputs_and_reconciles_counts(spark, output):
    lines = make_feeds(
        spark,
        [FIRST_DAY, FIRST_DAY, " ", "short,line", NO_KEYS],
        [FIRST_DAY, SECOND_DAY, NO_KEYS],
    )
    merged = clean_merge.clean_and_merge(lines, output)
    assert merged.report == clean_merge.MergeReport(
        {1: 6, 2: 4}, {1: 3, 2: 2}, merged_records=5, duplicates=2
    )
    assert read_stored_lines((output / "merged").path) == [
        NO_KEYS,
        *[FIRST_DAY] * 3,
        SECOND_DAY,
    ]
    assert read_stored_lines((output / "slice_20191001").path) == [FIRST_DAY]
    assert read_stored_lines((output / "slice_20191002").path) == [SECOND_DAY]
    rejects = rows_of(
        spark.read.parquet((output / "rejects").path), "feed", "raw_line", "reason"
    )
    assert rejects == [(1, "short,line", "too_few_fields"), (2, NO_KEYS, "blank_keys")]
    with pytest.raises(FileExistsError):
        clean_merge.clean_and_merge(lines, output)


def test_distinct_output_uses_requested_partition_count(spark, output):
    lines = make_feeds(
        spark, [make_record_line(custnum=custnum) for custnum in range(100)]
    )
    clean_merge.clean_and_merge(lines, output, partitions=3, slice_dates=[])
    assert len(list_data_files((output / "distinct").path)) == 3


def test_date_partitions_are_independently_readable_and_not_overwritten(spark, output):
    records = feed_lines.plain_records(
        make_feeds(spark, [FIRST_DAY, SECOND_DAY, NO_KEYS], [SECOND_DAY])
    )
    clean_merge.write_date_slices(records, output)
    assert read_stored_lines((output / "businessdate=2019-10-02").path) == [SECOND_DAY]
    with pytest.raises(AnalysisException):
        clean_merge.write_date_slices(records, output)


def test_publish_curated_overwrites_exports_and_appends_to_table(
    spark, output, table_name
):
    publishing.publish_curated(
        _staged(spark, make_record_line(custnum=1)), output, table_name
    )
    staged = _staged(
        spark,
        make_record_line(custnum=2, networkname="A~B (2)", dentalonlyplan=""),
        make_record_line(statecode=""),
    )
    curated = publishing.publish_curated(staged, output, table_name, single_file=True)
    assert curated.complete_rows == 1
    assert rows_of(spark.table(f"{table_name}_staged"), "custnum") == [("2",), ("7",)]
    appended_df = spark.table(f"{table_name}_curated")
    assert rows_of(appended_df, "custnum", "networknametrimmed") == [
        ("1", "Orla"),
        ("2", "A~B"),
    ]
    assert {
        (row.sysdt, row.systs.astimezone(UTC)) for row in curated.table.collect()
    } == {(date(2020, 1, 2), CLOCK)}
    for name, reader in (
        ("curated_json", files.read_json),
        ("curated_csv", files.read_tilde_csv),
    ):
        assert len(list_data_files((output / name).path)) == 1
        assert rows_of(reader(output / name, curated.table.schema)) == rows_of(
            curated.table.filter("custnum = '2'")
        )


def test_enrichment_is_idempotent_and_ranking_matches_sql_over_views(spark, output):
    lines = [make_record_line(custnum=custnum) for custnum in (7, 8, 9, 404)] + [
        make_record_line(networkurl="www.a.example")
    ]
    for _ in range(2):
        enriched = publishing.publish_enriched(
            _staged(spark, *lines), master(spark, *MASTER), output, CLOCK, True
        )
    assert enriched.count() == 4
    assert len(list_data_files(output.path)) == 1
    sql_ranking_df = spark.sql("""
        SELECT row_number() OVER (PARTITION BY protocol ORDER BY count(*) DESC) AS seqno,
               avg(age) AS avgage, count(*) AS count, statedesc, protocol, profession
        FROM (SELECT *, url_protocol(NetworkURL) AS protocol FROM insureview WHERE remspecialcharudf(NetworkName) > '')
        JOIN statesview ON stcd = statecode JOIN custview ON custnum = custid
        GROUP BY statedesc, protocol, profession""")
    ranking_df = publishing.publish_ranking(
        feed_lines.parse_csv_records(make_feeds(spark, lines)), master(spark, *MASTER)
    )
    assert rows_of(sql_ranking_df) == rows_of(ranking_df)
    assert rows_of(ranking_df) == [
        (1, 40.0, 1, "Axland", "noprotocol", "Pilot"),
        (1, 45.0, 2, "Axland", "http", "Pilot"),
        (2, 30.0, 1, "Axland", "http", "Cook"),
    ]


def test_rerun_resumes_failed_run_without_duplicate_appends(
    spark, output, table_name, monkeypatch
):
    lines = make_feeds(spark, [FIRST_DAY, "short,line"], [FIRST_DAY, SECOND_DAY])
    run = BatchRun(
        lines, master(spark, *MASTER), output, RunSettings(table_prefix=table_name)
    )
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="failed on purpose"
    ):
        patch.setattr(
            publishing,
            "write_json",
            lambda df, *args: files.write_json(make_failing_df(df), *args),
        )
        run.run(["clean", "curate"])
    merged_files = list_data_files((output / "merged").path)
    counts = dict(run.run().collect())
    slice_counts = {"slice_20191001": 1, "slice_20191002": 1}
    assert counts == {
        "rejects": 1,
        "merged": 3,
        **slice_counts,
        "staged": 4,
        "curated": 3,
        "enriched": 3,
        "ranking": 1,
    }
    assert (
        len(read_stored_lines((output / "curated_json").path))
        == spark.table(f"{table_name}_curated").count()
        == 3
    )
    assert list_data_files((output / "merged").path) == merged_files


def test_deliveries_append_to_shared_curated_table(spark, output, table_name):
    def curate_delivery(delivery: str, curated_folder: str | None) -> dict[str, int]:
        settings = RunSettings(table_prefix=table_name, curated_folder=curated_folder)
        run = BatchRun(
            make_feeds(spark, [make_record_line(custnum=delivery)]),
            master(spark),
            output / delivery,
            settings,
        )
        return dict(run.run(["curate"]).collect())

    shared_path = (output / "all deliveries").path
    assert (
        curate_delivery("1", shared_path)
        == curate_delivery("2", shared_path)
        == {"staged": 1, "curated": 1}
    )
    with pytest.raises(InputError, match="is kept in"):
        curate_delivery("3", None)
    assert rows_of(spark.table(f"{table_name}_curated"), "custnum") == [("1",), ("2",)]


def test_incremental_load_hides_uncommitted_records_and_retries_without_duplicates(
    spark, output
):
    initial_df = make_feeds(spark, [FIRST_DAY], file_name="b.csv")
    late_df = make_feeds(spark, [SECOND_DAY] * 2, file_name="a.csv")
    combined_df = initial_df.union(late_df).union(
        make_feeds(spark, [], file_name="c.csv")
    )
    assert IncrementalLoad(output).load(initial_df).number == 1
    IncrementalLoad(output).store_records(initial_df.union(late_df))
    restarted_loader = IncrementalLoad(output)
    assert restarted_loader.records().count() == 1
    assert [restarted_loader.load(combined_df).file_count for _ in range(2)] == [4, 0]
    report = rows_of(
        restarted_loader.report().filter("feed = 1"), "file_name", "run_no", "records"
    )
    assert report == [("a.csv", 2, 2), ("b.csv", 1, 1), ("c.csv", 2, 0)]


def test_run_without_new_files_increments_run_number(spark, output):
    lines = make_feeds(spark, [FIRST_DAY])
    loader = IncrementalLoad(output)
    loader.load(lines.limit(0))
    loader.load(lines)
    assert rows_of(loader.report(), "feed", "run_no") == [(1, 2), (2, 2)]


def _raise_interrupted(*_):
    raise InterruptedError("stopped on purpose")


@pytest.mark.parametrize(
    ("owner", "step"), [(FileLedger, "commit"), (BatchTable, "publish")]
)
def test_stream_counts_records_exactly_once_after_load_restart(
    spark, output, monkeypatch, owner, step
):
    lines = make_feeds(spark, [FIRST_DAY])
    loader = IncrementalLoad(output / "load")
    leaders = ProfessionLeaders(output / "leaders", master(spark, *MASTER))
    record_stream = read_table_stream(output / "load" / "records", FEED_RECORD)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(owner, step, _raise_interrupted)
        loader.load(lines)
    assert leaders.drain(record_stream).result().isEmpty()
    IncrementalLoad(output / "load").load(lines)
    assert rows_of(
        leaders.drain(
            read_table_stream(output / "load" / "records", FEED_RECORD)
        ).result(),
        "count",
    ) == [(1,)]


def test_incremental_load_reads_only_new_text_files(spark, output, tmp_path):
    old_file = write_lines(tmp_path / "feed 1" / "a [1]*%20.csv", HEADER, FIRST_DAY)
    write_lines(tmp_path / "feed2" / "a.csv", HEADER)
    feed_dirs = [str(tmp_path / "feed 1"), str(tmp_path / "feed2")]
    loader = IncrementalLoad(output)
    assert loader.load_paths(*feed_dirs).file_count == 2
    # Write an invalid checksum so that any read of the already loaded file fails.
    (tmp_path / "feed 1" / f".{os.path.basename(old_file)}.crc").write_bytes(
        b"crc\0\0\0\2\0" + bytes(4)
    )
    with pytest.raises(Exception, match="Checksum"):
        spark.read.text(feed_dirs[0]).collect()
    write_lines(tmp_path / "feed 1" / "b.csv", HEADER, SECOND_DAY)
    assert [loader.load_paths(*feed_dirs).file_count for _ in range(2)] == [1, 0]
    assert rows_of(loader.records(), "businessdate") == [
        (date(2019, 10, 1),),
        (date(2019, 10, 2),),
    ]


def test_batch_run_scans_feed_lines_twice(spark, output, table_name):
    read_count = spark.sparkContext.accumulator(0)
    counting_udf = F.udf(lambda line: read_count.add(1) or line).asNondeterministic()
    lines = feed_lines.with_first_line(
        make_feeds(spark, [FIRST_DAY, "short,line"], [SECOND_DAY])
    )
    instrumented_lines = lines.withColumn("raw_line", counting_udf("raw_line"))
    BatchRun(
        instrumented_lines,
        master(spark, *MASTER),
        output,
        RunSettings(table_prefix=table_name),
    ).run()
    assert read_count.value == 2 * lines.count()


def test_batch_run_reuses_intermediate_results_across_jobs(
    spark, output, table_name, monkeypatch
):
    read_count = spark.sparkContext.accumulator(0)
    counting_udf = F.udf(lambda line: read_count.add(1) or line).asNondeterministic()
    instrumented_master = master(spark, *MASTER).withColumn(
        "raw_line", counting_udf("raw_line")
    )
    lines = make_feeds(spark, [FIRST_DAY, "short,line"], [SECOND_DAY])
    written_dfs = capture_writes(spark, monkeypatch)
    BatchRun(
        lines, instrumented_master, output, RunSettings(table_prefix=table_name)
    ).run()
    source_dirs = [
        {file.split("/")[-2] for file in df.inputFiles()} for df in written_dfs
    ]
    assert read_count.value == 2 * len(MASTER)
    assert source_dirs.count({"distinct"}) == 1
    assert "staged" in source_dirs[-1] and not any(
        name.startswith(("merged", "batch_id")) for name in source_dirs[-1]
    )


def test_batch_run_reports_same_counts_on_rerun_with_malformed_lines(
    spark, output, table_name
):
    malformed_lines = [
        None,
        " ",
        HEADER,
        "short,line",
        make_record_line(businessdate="soon"),
        make_record_line(custnum=""),
    ]
    lines = make_feeds(
        spark, [FIRST_DAY, FIRST_DAY, *malformed_lines], [FIRST_DAY, NO_KEYS]
    )
    master_with_duplicates = master(spark, *MASTER, MASTER[1], None, ",No,Id,1,Cook")
    run = BatchRun(
        lines, master_with_duplicates, output, RunSettings(table_prefix=table_name)
    )
    slice_counts = {"slice_20191001": 2, "slice_20191002": 0}
    counts = {
        "rejects": 2,
        "merged": 5,
        **slice_counts,
        "staged": 7,
        "curated": 3,
        "enriched": 8,
        "ranking": 1,
    }
    assert [dict(run.run().collect()) for _ in range(2)] == [counts, counts]
    assert read_stored_lines((output / "slice_20191001").path) == sorted(
        [FIRST_DAY, make_record_line(custnum="")]
    )


def test_resume_overwrites_partial_slice_and_skips_completed_slice(
    spark, output, tmp_path
):
    lines = make_feeds(spark, [FIRST_DAY], [SECOND_DAY])
    clean_merge.clean_and_merge(lines, output, slice_dates=[date(2019, 10, 1)])
    completed_files = list_data_files((output / "slice_20191001").path)
    # Simulate partial output from an interrupted run.
    write_lines(tmp_path / "output" / "slice_20191002" / "part-0.txt", "half a line")
    clean_merge.clean_and_merge(lines, output, resume=True)
    assert list_data_files((output / "slice_20191001").path) == completed_files
    assert read_stored_lines((output / "slice_20191002").path) == [SECOND_DAY]


def test_merge_reconciliation_detects_missing_record(spark):
    records = feed_lines.plain_records(
        make_feeds(spark, [FIRST_DAY, FIRST_DAY], [SECOND_DAY])
    )
    feed1 = records.filter("feed = 1")
    feed2 = records.filter("feed = 2")
    assert rows_of(clean_merge.reconcile_merge_counts(feed1, feed2, records)) == [
        (2, 1, 3, True, 2, 1)
    ]
    assert rows_of(clean_merge.reconcile_merge_counts(feed1, feed2, feed1)) == [
        (2, 1, 2, False, 1, 1)
    ]


def test_slice_character_count_includes_leading_byte_order_mark(spark, output):
    records = feed_lines.plain_records(
        make_feeds(spark, ["\ufeff" + FIRST_DAY, SECOND_DAY])
    )
    slice_stats = rows_of(
        clean_merge.write_date_slices(records, output), "businessdate", "characters"
    )
    assert slice_stats == [
        (date(2019, 10, 1), len(FIRST_DAY) + 1),
        (date(2019, 10, 2), len(SECOND_DAY)),
    ]


def test_quality_gate_quarantines_bad_files_and_records_and_hides_uncommitted_run(
    spark, output, monkeypatch
):
    malformed_line = make_record_line(issuerid="x")
    unseen_state_line = make_record_line(statecode="ZZ")
    baseline_df = feed_lines.parse_csv_records(make_feeds(spark, [FIRST_DAY]))
    lines = make_feeds(
        spark,
        [SECOND_DAY, malformed_line, unseen_state_line],
        [SECOND_DAY, unseen_state_line],
    )
    thresholds = Limits(Fraction(1, 3), Fraction(1, 3))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(FileLedger, "commit", _raise_interrupted)
        QualityGatedLoad(output, baseline_df, limits=thresholds).load(lines)
    loader = QualityGatedLoad(output, make_failing_df(baseline_df), limits=thresholds)
    assert (loader.records.read().count(), loader.quarantine.read().count()) == (1, 0)
    assert [loader.load(lines).file_count for _ in range(2)] == [2, 0]
    assert rows_of(loader.report().drop("file_name")) == [
        (1, 3, 1, 1, "", 2, 1),
        (2, 2, 0, 1, "unseen", 0, 2),
    ]
    quarantined_rows = rows_of(loader.quarantine.read(), "feed", "raw_line", "reason")
    assert quarantined_rows == [
        (1, malformed_line, "malformed_record"),
        (2, unseen_state_line, "unseen"),
        (2, SECOND_DAY, "unseen"),
    ]


def test_views_match_enriched_schema_and_can_be_dropped(spark):
    for _ in range(2):
        views.register_views(
            make_feeds(
                spark, [make_record_line(custnum=custnum) for custnum in (7, 8, 404)]
            ),
            master(spark, *MASTER),
        )
    enriched = enrichment.enrich(
        _staged(spark), enrichment.CountedMaster.of(master(spark)), CLOCK
    )
    assert spark.table("joinedview").dtypes == enriched.dtypes
    assert spark.table("insurederived").dtypes == enriched.dtypes[:-3]
    assert rows_of(views.build_market_report(spark)) == [
        (2019, 10, "Single", "http", 3, 1, 2, 2, 45.0)
    ]
    views.drop_views(spark)
    assert not spark.catalog.tableExists(
        "joinedview"
    ) and not spark.catalog.tableExists("insurederived")
