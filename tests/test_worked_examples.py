"""Test reports against hand-calculated expected results. All records and chat messages are synthetic."""

from datetime import date, timedelta

from feedloom import schemas
from feedloom.operators import feed_lines
from feedloom.plans.chat import conversations, delivery, trends
from feedloom.plans.feeds import audits
from feedloom.plans.master import keys
from feedloom.plans.records import coverage, demographics, quality
from tests.helpers import (
    NOON,
    make_feeds,
    make_df,
    make_loaded_records,
    master,
    make_record_line,
    rows_of,
    stopwords,
)


def seconds_after_noon(seconds: float = 0, days: int = 0):
    return NOON + timedelta(days, seconds)


def october_date(day: int) -> date:
    return date(2019, 10, day)


def test_coverage_periods_split_when_last_daily_record_changes_network(spark):
    history = [(1, "A"), (2, "B"), (2, "A"), (5, "B"), (6, ""), (7, ""), (9, "A")]
    records = make_loaded_records(
        spark,
        *(
            make_record_line(businessdate=october_date(day), networkname=name)
            for day, name in history
        ),
    )
    assert rows_of(
        coverage.build_coverage_periods(records),
        "valid_from",
        "valid_to",
        "networkname",
        "days_seen",
    ) == [
        (october_date(1), october_date(5), "A", 2),
        (october_date(5), october_date(6), "B", 1),
        (october_date(6), october_date(9), None, 2),
        (october_date(9), None, "A", 1),
    ]


def test_retention_distinguishes_retained_from_returning_customers_across_year_boundary(
    spark,
):
    visits = [
        (1, "2018-12-31"),
        (1, "2019-01-01"),
        (1, "2019-01-31"),
        (2, "2018-11-30"),
        (2, "2019-01-15"),
    ]
    records = make_loaded_records(
        spark,
        *(
            make_record_line(custnum=custnum, businessdate=day)
            for custnum, day in visits
        ),
    )
    assert rows_of(coverage.compute_monthly_retention(records).drop("issuerid")) == [
        (2018, 11, 1, 1, 0, 0),
        (2018, 12, 1, 1, 0, 0),
        (2019, 1, 2, 0, 1, 1),
    ]


def test_subtotals_weight_ages_by_matched_records_and_count_distinct_customers(spark):
    master_lines = master(
        spark, "AX,Axland", "7,Ada,Bel,40,Pilot", "8,Cy,Dorn,70,Pilot", "9,Eli,Fay,old,"
    )
    records = make_loaded_records(
        spark,
        *(make_record_line(custnum=custnum) for custnum in (7, 8, 9)),
        make_record_line(networkurl=""),
    )
    assert rows_of(demographics.compute_age_subtotals(records, master_lines)) == [
        (0, None, None, None, 4, 3, 50.0),
        (1, "Axland", None, None, 4, 3, 50.0),
        (2, "Axland", "http", None, 3, 3, 55.0),
        (2, "Axland", "noprotocol", None, 1, 1, 40.0),
        (3, "Axland", "http", None, 1, 1, None),
        (3, "Axland", "http", "Pilot", 2, 2, 55.0),
        (3, "Axland", "noprotocol", "Pilot", 1, 1, 40.0),
    ]


def test_forward_fill_uses_only_nearest_preceding_value(either_session):
    history = [(3, "", ""), (1, "AX", ""), (2, "", "Orla"), (4, "BY", "Vela")]
    lines = (
        make_record_line(
            businessdate=october_date(day), statecode=code, networkname=name
        )
        for day, code, name in history
    )
    filled = quality.forward_fill(
        make_loaded_records(
            either_session, *lines, make_record_line(businessdate="", statecode="")
        )
    )
    assert rows_of(
        filled, "record_id", "statecode", "networkname", "filled_columns", "complete"
    ) == [
        (1, "AX", "Orla", "statecode,networkname", True),
        (2, "AX", None, "", False),
        (3, "AX", "Orla", "statecode", True),
        (4, "BY", "Vela", "", True),
        (5, None, "Orla", "", False),
    ]


def test_wait_times_are_measured_from_first_unanswered_message(spark):
    messages = [
        (0, "9~hello~a"),
        (10, "7~card~c"),
        (20, "7~lost~c"),
        (40, "9~ok~a"),
        (41, "8~me too~a"),
    ]
    messages += [
        (50, "7~and~c"),
        (60.5, "9~yes~a"),
        (70, "7~bye~c"),
        (80, "7~hello?~c"),
    ]
    records = [
        (offset, 0, seconds_after_noon(seconds), "k", line)
        for offset, (seconds, line) in enumerate(messages)
    ]
    topic_records = make_df(
        spark, [*records, records[3], records[-1]], schemas.TOPIC_RECORD
    )
    assert rows_of(conversations.compute_reply_times(topic_records)) == [
        (9, 2, 20.25, 30.0)
    ]
    assert rows_of(conversations.find_unanswered_conversations(topic_records)) == [
        ("k", seconds_after_noon(70), 2, 4)
    ]


def test_offset_audit_counts_gaps_redeliveries_and_records_over_ten_minutes_late(spark):
    arrivals = [(5, 1000), (6, 400), (6, 400), (9, 399), (11, 2000)]
    topic_records = make_df(
        spark,
        [
            (offset, 3, seconds_after_noon(seconds), None, None)
            for offset, seconds in arrivals
        ],
        schemas.TOPIC_RECORD,
    )
    assert rows_of(delivery.audit_offsets(topic_records)) == [(3, 5, 4, 5, 11, 3, 2, 1)]


def test_spike_threshold_is_three_times_prior_week_daily_average(spark):
    word_counts = [
        (0, "card", 14),
        (7, "card", 6),
        (0, "bill", 15),
        (7, "bill", 6),
        (7, "few", 4),
        (6, "early", 9),
    ]
    lines = [
        (i, seconds_after_noon(days=day), f"7~{' '.join([word] * count)}~c")
        for i, (day, word, count) in enumerate(word_counts)
    ]
    spikes = trends.detect_daily_spikes(
        make_df(spark, lines, schemas.CHAT_LINE), stopwords(spark)
    )
    assert rows_of(spikes) == [(october_date(9), "card", 6, 14)]


def test_duplicate_messages_match_on_text_and_sender_within_three_seconds(spark):
    messages = [
        (0, "7~hi~c"),
        (3, "007~hi~c~"),
        (6.5, "7~hi~c"),
        (7, "8~hi~c"),
        (7, "7~hi~a"),
    ]
    lines = make_df(
        spark,
        [
            (i, seconds_after_noon(seconds), line)
            for i, (seconds, line) in enumerate(messages)
        ],
        schemas.CHAT_LINE,
    )
    assert rows_of(delivery.find_duplicate_messages(lines)) == [(1, 7, "c", 3.0)]


def test_business_day_diff_compares_last_delivered_record_of_each_day(spark):
    history = [
        (1, 1, "A"),
        (2, 1, "A"),
        (2, 2, "B"),
        (2, 2, "A"),
        (3, 1, "A"),
        (3, 2, ""),
        (4, 2, "C"),
    ]
    lines = [
        make_record_line(
            custnum=custnum, businessdate=october_date(day), networkname=name
        )
        for custnum, day, name in history
    ]
    changes = audits.diff_business_days(
        feed_lines.parse_csv_records(make_feeds(spark, lines)),
        october_date(1),
        october_date(2),
    )
    assert rows_of(
        changes, "custnum", "change_kind", "old_networkname", "new_networkname"
    ) == [
        ("1", "removed", "A", None),
        ("3", "changed", "A", None),
        ("4", "added", None, "C"),
    ]


def test_record_counts_as_new_only_in_first_file_containing_it(spark):
    line_1, line_2, line_3 = (
        make_record_line(custnum=custnum) for custnum in (1, 2, 3)
    )
    records = feed_lines.plain_records(
        make_feeds(spark, [line_1, line_2], [line_1, line_2, line_3, line_3])
    )
    assert rows_of(audits.count_new_records_per_file(records)) == [
        (1, "a.csv", 2, 2, 1.0),
        (2, "a.csv", 4, 1, 0.25),
    ]


def test_wrong_delimiter_recovery_requires_ten_fields(spark):
    lines = [
        make_record_line(),
        make_record_line(networkname="A@B").replace(",", ";").replace("@", ","),
        "a|b|c",
    ]
    recovered = audits.recover_wrong_delimiter(
        feed_lines.data_lines(make_feeds(spark, lines))
    )
    assert rows_of(
        recovered, "line_id", "delimiter", "businessdate", "networkname"
    ) == [(2, ";", october_date(1), "A,B")]


def test_key_corrections_only_suggest_keys_in_master_data(spark):
    raw_keys = [(" ax", "C-007"), (" ax", "7"), ("ZZ", "008"), ("", "")]
    records = make_loaded_records(
        spark,
        *(
            make_record_line(statecode=code, custnum=custnum)
            for code, custnum in raw_keys
        ),
    )
    assert rows_of(
        keys.suggest_key_corrections(
            master(spark, "AX,Axland", "7,Ada,Bel,40,Pilot"), records
        )
    ) == [
        ("customer", "008", None, 1),
        ("customer", "C-007", "7", 1),
        ("state", " ax", "AX", 2),
        ("state", "ZZ", None, 1),
    ]


def test_value_drift_equals_total_variation_distance(spark):
    baseline, incoming = (
        make_df(spark, zip(values), "code string")
        for values in ("aaab", ["a", "b", "b", None])
    )
    assert rows_of(quality.compute_value_drift(baseline, incoming, ["code"])) == [
        ("code", 0.5, 0.25, "a", -0.5)
    ]
