"""Tests for column functions. All names, addresses and malformed values are synthetic."""

import csv
import io
import random
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from feedloom.functions import casts, delimited, networks, sketches, text, times
from tests.helpers import make_df
from tests.made_up_tables import NAMES, URLS


@pytest.fixture
def check(spark):
    """Return a helper that asserts a column function maps each key of `expected` to its value."""

    def assert_column_results(column_fn, expected: dict) -> None:
        df = make_df(spark, [(value,) for value in expected], "value string")
        assert dict(df.select("value", column_fn(F.col("value"))).collect()) == expected

    return assert_column_results


def test_plain_split_keeps_trailing_empty_fields_and_ignores_quotes(check):
    check(
        delimited.split_plain,
        {"1,a,,": ["1", "a", "", ""], '"a,b"': ['"a', 'b"'], "": [""]},
    )
    check(delimited.field_count, {"1,é,,": 4, '"a,b"': 2, "": 1})


def test_csv_split_round_trips_csv_writer_output(check):
    rng, expected = random.Random(1), {}
    for _ in range(500):
        fields = [
            "".join(rng.choices('a ,"\\é😀$', k=rng.randint(0, 5)))
            for _ in range(rng.randint(1, 12))
        ]
        buffer = io.StringIO()
        csv.writer(
            buffer,
            lineterminator="",
            quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
        ).writerow(fields)
        expected[buffer.getvalue()] = fields
    check(delimited.split_csv, expected)


def test_csv_split_handles_malformed_quotes_and_large_fields(check):
    large_field = 'a",' * 100_000
    quoted_field = '"' + large_field.replace('"', '""') + '"'
    check(
        delimited.split_csv,
        {
            '"open,b': ['"open', "b"],
            '5" disk,"a"b': ['5" disk', '"a"b'],
            quoted_field: [large_field],
        },
    )


def test_csv_split_supports_custom_escape_character(check):
    check(
        lambda line: delimited.split_csv(line, "\\"),
        {r'"say \"hi\", a\b",c': ['say "hi", a\\b', "c"]},
    )
    check(
        lambda line: delimited.split_csv(line, ","),
        {'1,"a, b","c"': ["1", "a, b", "c"]},
    )
    with pytest.raises(ValueError):
        delimited.split_csv(F.col("line"), "ab")


def test_chat_split_ignores_only_trailing_delimiters(check):
    check(
        delimited.split_chat,
        {"1~hi~c~~": ["1", "hi", "c"], "1~~c~": ["1", "", "c"], "~~": [""]},
    )


def test_integer_and_date_casts_are_strict(check):
    invalid_cases = dict.fromkeys(
        [" 7", "7\n", "7.0", "1e1", "٣", "2147483648", "", None]
    )
    check(
        casts.to_integer, {"007": 7, "+7": 7, "-2147483648": -(2**31), **invalid_cases}
    )
    invalid_cases = dict.fromkeys(
        ["2019-02-29", "2019-1-1", "2019", "2019-10-01 ", "0000-01-01", None]
    )
    check(casts.to_day, {"2020-02-29": date(2020, 2, 29), **invalid_cases})


def test_whitespace_excludes_non_breaking_space(check):
    check(
        text.is_blank,
        {
            "": True,
            " \t\x0b\f\r\n": True,
            "\xa0": False,
            "\x01": False,
            " a": False,
            None: None,
        },
    )
    check(text.tokenize, {" a  b\tc\xa0d": ["", "a", "", "b", "c\xa0d"], "": [""]})


def test_word_normalization_preserves_inner_punctuation_and_accents(check):
    check(text.fold_word, {"¿Don't?": "don't", "(ÉTÉ)": "été", "...": "", "#12.": "12"})


def test_name_cleaners(check):
    check(
        networks.clean_name,
        {
            "Orla - 4K (no referrals)": "Orla K no referrals",
            "[1/2]": "",
            "&ö": "&ö",
            None: None,
        },
    )
    check(
        networks.alnum_name, {"Orla - 4K (x)": "Orla   4K  x ", "😀ö": "  ", None: None}
    )


def test_url_protocol_requires_exact_scheme(check):
    no_protocol_cases = dict.fromkeys(
        ["www.a.example", "HTTPS://a.example", "ftp://a", "http://a b", "", None],
        "noprotocol",
    )
    check(
        networks.url_protocol,
        {
            "http://a.example/": "http",
            "https://a.example": "https",
            **no_protocol_cases,
        },
    )


def test_sql_functions_match_column_functions(spark):
    networks.register_sql_functions(spark, clean_name="scrub")
    df = make_df(
        spark, [(value,) for value in [*NAMES, *URLS, None]], "value string"
    ).repartition(1)
    sql_df = df.selectExpr(
        "clean_name(value)", "scrub(value)", "alnum_name(value)", "url_protocol(value)"
    )
    column_fns = (
        networks.clean_name,
        networks.clean_name,
        networks.alnum_name,
        networks.url_protocol,
    )
    assert (
        sql_df.collect()
        == df.select(*(column_fn(F.col("value")) for column_fn in column_fns)).collect()
    )
    with pytest.raises(ValueError):
        networks.register_sql_functions(spark, unknown="name")


def test_to_utc_ntz_ignores_session_time_zone(as_if_large):
    timestamp = F.timestamp_micros(F.lit(86_400_000_001))
    assert as_if_large.range(1).select(times.to_utc_ntz(timestamp)).first()[
        0
    ] == datetime(1970, 1, 2, microsecond=1)


def test_distinct_estimate_is_within_tolerance_and_ignores_partitioning_and_duplicates(
    spark,
):
    def estimate_distinct_count(df) -> int:
        return df.agg(
            sketches.distinct_estimate(sketches.distinct_sketch("id"))
        ).first()[0]

    baseline_estimate = estimate_distinct_count(spark.range(200_000, numPartitions=1))
    assert baseline_estimate == pytest.approx(200_000, rel=0.05)
    assert (
        estimate_distinct_count(
            spark.range(200_000, numPartitions=7).union(spark.range(50_000))
        )
        == baseline_estimate
    )
