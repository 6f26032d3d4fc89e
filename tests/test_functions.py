"""Test column expressions on edge cases."""

import csv
import io
from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import transform

from tests.support import SUNDAY, SUNDAY_UTC, WEEK, day, create_df
from threadtally.functions import csv_text, dates, json_values, posts, text
from threadtally.intervals import Interval
from threadtally.modes import get_mode


@pytest.fixture
def assert_maps(spark):
    """Return a helper that checks a column expression against (input, expected) pairs."""

    def check(expression, cases, data_type="STRING"):
        cases = list(cases.items()) if isinstance(cases, dict) else cases
        df = create_df(spark, f"value {data_type}", [[value] for value, _ in cases])
        results = [row[0] for row in df.select(expression("value")).collect()]
        assert results == [expected for _, expected in cases]

    return check


def parse_json_column(column):
    return json_values.extract_complete_object(
        json_values.parse_with_checksum(column), column
    )


def test_ids_are_base_36_numbers(assert_maps):
    malformed = dict.fromkeys(["z!1", "ZZ", "a\n", "", "z" * 13, None])
    assert_maps(
        posts.id_number, {"zz": 1295, "100": 1296, "z" * 12: 36**12 - 1} | malformed
    )
    assert_maps(posts.id_text, {0: "0", 1295: "zz"}, "BIGINT")


def test_identifies_bot_and_human_authors(assert_maps):
    assert_maps(
        posts.is_bot, {"xAutoModerator": True, "automoderator": False, None: False}
    )
    excluded_authors = dict.fromkeys(["", "[deleted]", "AutoModerator", None], False)
    assert_maps(posts.is_person, {"ann": True, " ": True} | excluded_authors)


def test_days_and_weeks_are_utc(assert_maps):
    days = {SUNDAY_UTC - 1: day(-1), SUNDAY_UTC: SUNDAY, -1: date(1969, 12, 31)}
    assert_maps(dates.utc_date, days, "BIGINT")
    weeks = {SUNDAY_UTC - 1: day(-7), SUNDAY_UTC: SUNDAY, SUNDAY_UTC + WEEK - 1: SUNDAY}
    assert_maps(dates.utc_week, weeks, "BIGINT")


def test_iso_timestamps_require_offset_and_valid_date(assert_maps):
    valid = [
        "2022-03-06T00:00:00Z",
        "2022-03-06T05:30:00+05:30",
        "2022-03-05T19:00:00-05:00",
    ]
    invalid = [
        "2022-03-06T00:00:00",
        "2022-02-30T00:00:00Z",
        "2022-03-06T00:00:60Z",
        "soon",
    ]
    assert_maps(
        dates.iso_to_epoch, dict.fromkeys(valid, SUNDAY_UTC) | dict.fromkeys(invalid)
    )


def test_tokens_split_on_ascii_whitespace_only(assert_maps):
    assert_maps(
        text.tokens,
        {None: [], " \t": [], "a\vb\fc d\u00a0e": ["a", "b", "c", "d\u00a0e"]},
    )


def test_normalization_lowercases_and_strips_non_letters(assert_maps):
    cases = {
        "Don't 2022 $TSLA!": ["dont", "tsla"],
        "CAFÉ e\u0301 株価🚀": ["café", "e", "株価"],
    }
    assert_maps(text.normalized_tokens, cases | {None: []})


def test_terms_are_unigrams_followed_by_ngrams(assert_maps):
    cases = [
        ([], []),
        (["a"], ["a"]),
        (["a", "b", "c"], ["a", "b", "c", "a_b", "b_c", "a_b_c"]),
    ]
    assert_maps(lambda words: text.terms(words, 3), cases, "ARRAY<STRING>")


def test_cashtags(assert_maps):
    assert_maps(
        text.cashtags, {"$ab,$AB $$c": ["AB", "AB", "C"], "$500 $toolong a$b $c1": []}
    )


def test_accepts_only_a_single_complete_json_object(assert_maps):
    invalid = [
        '{"a":1}{"a":2}',
        "{},{}",
        "{},1]",
        "{}]",
        '{"a":1',
        "[{}]",
        "null",
        "",
        "{'a':1}",
    ]
    cases = {"{}": True, ' {"a": [1]}\n': True} | dict.fromkeys(invalid, False)
    assert_maps(lambda column: parse_json_column(column).isNotNull(), cases)


def test_json_values_are_not_coerced(assert_maps):
    def make_json_cases(cases):
        return {f'{{"a": {value}}}': expected for value, expected in cases.items()}

    integers = {"-7": -7} | dict.fromkeys(
        ['"7"', "7.0", "7e0", "true", "null", str(2**63)]
    )
    assert_maps(
        lambda c: json_values.get_integer_field(parse_json_column(c), "a"),
        make_json_cases(integers),
    )
    strings = {'"\\ud83d\\ude80"': "🚀", '""': "", "7": None, "null": None}
    assert_maps(
        lambda c: json_values.get_string_field(parse_json_column(c), "a"),
        make_json_cases(strings),
    )
    present = {'{"a": null}': True, '{"A": 1}': False}
    assert_maps(
        lambda c: json_values.get_field(parse_json_column(c), "a").isNotNull(), present
    )


@settings(max_examples=15, deadline=None, derandomize=True, database=None)
@given(st.lists(st.lists(st.text('a ,"\\\r\né'), min_size=2, max_size=5), min_size=20))
def test_csv_records_round_trip(spark, records):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    parsed = transform(csv_text.records("text"), csv_text.fields)
    assert (
        create_df(spark, "text STRING", [[buffer.getvalue()]]).select(parsed).first()[0]
        == records
    )


def test_large_csv_field_is_not_truncated(assert_maps):
    field = 'a "b",\n' * 200_000
    record = '"{}",x'.format(field.replace('"', '""'))
    assert_maps(
        lambda c: csv_text.fields(csv_text.records(c)[0]), {record: [field, "x"]}
    )


def test_unclosed_quotes(assert_maps):
    cases = {'a,"b\r\nc': True, 'a,"b""': True, 'a,"b"""': False, 'a,5" disk': False}
    assert_maps(csv_text.has_unclosed_quote, cases)


def test_interval_normalizes_utc_offsets():
    week = Interval.parse("2022-03-06T08:00:00+08:00", "2022-03-12T19:00:00-05:00")
    assert week == Interval.parse("2022-03-06", "2022-03-13")
    assert week.sundays() == [SUNDAY]
    assert week.days()[-1] == day(6)


def test_timestamp_prefix_filter_has_no_false_negatives(assert_maps):
    week = Interval.parse("2022-03-06", "2022-03-13")
    timestamps = [*range(SUNDAY_UTC, SUNDAY_UTC + WEEK, 9_999), SUNDAY_UTC + WEEK - 1]
    cases = {f"[{timestamp}]": True for timestamp in timestamps}
    assert_maps(week.may_be_written_in, cases | {str(SUNDAY_UTC + 2 * WEEK): False})
    assert_maps(
        Interval.parse("1970-01-01", "2022-03-13").may_be_written_in, {"[7]": True}
    )


@pytest.mark.parametrize("start", ["2022-03-13", "2022-03-07", "2022-03-06T01:00:00Z"])
def test_run_interval_must_span_whole_weeks(start):
    with pytest.raises(ValueError, match="The interval must"):
        Interval.parse(start, "2022-03-13").sundays()


def test_rejects_unknown_mode():
    with pytest.raises(ValueError, match="Unknown mode"):
        get_mode("poll")


def test_normalization_is_unaffected_by_turkish_locale(spark, assert_maps):
    original_locale = spark._jvm.java.util.Locale.getDefault()
    icu = spark._jvm.com.ibm.icu.util.ULocale
    icu.setDefault(icu("tr_TR"))
    try:
        assert_maps(
            text.normalized_tokens, {"INDEX café": ["index", "café"], "ΟΔΟΣ": ["οδος"]}
        )
    finally:
        icu.setDefault(icu.forLocale(original_locale))
