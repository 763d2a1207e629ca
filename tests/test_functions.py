"""Tests for the column functions, using synthetic inputs, some deliberately malformed."""

import html
import time
from datetime import UTC, date, datetime

import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array_size, col, timestamp_micros, unix_micros

from eodlake.functions import dates
from eodlake.functions.json_values import parse_document
from eodlake.functions.markup import decode_entities, first_table_columns
from eodlake.functions.numbers import whole_volume
from eodlake.functions.text import symbol_list
from eodlake.operators.manifests import parse_manifests
from eodlake.operators.records import parse_payloads
from tests.builders import table, values

few_batches = settings(max_examples=5, deadline=None, database=None, derandomize=True)


@pytest.fixture(scope="module")
def apply(spark):
    def run(column_fn, inputs, data_type="string"):
        df = spark.createDataFrame([(value,) for value in inputs], f"value {data_type}")
        return [row[0] for row in df.select(column_fn(col("value"))).collect()]

    return run


@pytest.fixture(scope="module")
def check(apply):
    def run(column_fn, cases, data_type="string"):
        assert (
            dict(zip(cases, apply(column_fn, cases, data_type), strict=True)) == cases
        )

    return run


def test_symbol_list_normalizes_and_deduplicates(check):
    cases = {
        " bbb, aaa ,,BBB": ["BBB", "AAA"],
        "\taaa\n,\xa0ccc\u3000": ["AAA", "CCC"],
        "aa.b,AA-B,a b,straße": ["AA.B", "AA-B", "A B", "STRASSE"],
        " , ,": [],
        None: None,
    }
    check(symbol_list, cases)


@few_batches
@given(st.lists(st.text("aAbé.-,, \t\n\xa0 \x85"), min_size=30))
def test_symbol_list_matches_reference_and_is_idempotent(apply, texts):
    token_lists = (
        [regex.sub(r"\A\s+|\s+\Z", "", token).upper() for token in text.split(",")]
        for text in texts
    )
    expected = [list(dict.fromkeys(filter(None, tokens))) for tokens in token_lists]
    assert apply(symbol_list, texts) == expected
    assert apply(symbol_list, map(",".join, expected)) == expected


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_whole_volume_truncates_fractions_and_defaults_to_zero(check, configure, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    truncated = {
        "12": 12,
        "12.7": 12,
        "-12.7": -12,
        " +1e3 ": 1000,
        "1.29E1": 12,
        "5.": 5,
        ".5e1": 5,
        "0.99999999999999999999": 0,
    }
    exact = {str(value): value for value in (2**53 + 1, 2**63 - 1, -(2**63))} | {
        "9007199254740993.9": 2**53 + 1
    }
    invalid = [
        None,
        "",
        "n/a",
        "1,200",
        "12d",
        "0x10",
        "NaN",
        "Infinity",
        str(2**63),
        "1e19",
        "1e999999999",
        "1e-999999999",
    ]
    check(whole_volume, truncated | exact | dict.fromkeys(invalid, 0))


@few_batches
@given(
    st.lists(
        st.datetimes(
            datetime(1900, 1, 1), datetime(2200, 1, 1), timezones=st.just(UTC)
        ),
        min_size=30,
    )
)
def test_load_stamp_and_utc_day_ignore_session_time_zone(apply, timestamps):
    timestamps += [ts.replace(microsecond=0) for ts in timestamps] + [
        datetime(2016, 3, 13, 2, 30, tzinfo=UTC)
    ]
    assert apply(dates.load_stamp, timestamps, "timestamp") == [
        ts.isoformat() for ts in timestamps
    ]
    assert apply(dates.utc_day, timestamps, "timestamp") == [
        ts.date() for ts in timestamps
    ]


def test_timestamps_are_floored_to_milliseconds(check):
    check(
        lambda micros: unix_micros(dates.cut_to_millis(timestamp_micros(micros))),
        {123_999: 123_000, -1: -1000},
        "long",
    )


def test_converts_epoch_milliseconds_to_date(check):
    cases = {
        1704153600000: date(2024, 1, 2),
        1704153599999: date(2024, 1, 1),
        -1: date(1969, 12, 31),
        2**63 - 1: None,
    }
    check(dates.day_from_millis, cases, "long")


def test_iso_date_rejects_malformed_dates(check):
    malformed = [
        "2015-02-29",
        "2015-3-9",
        "2015-03",
        " 2015-03-09",
        "2015-03-09\n",
        "2015-03-09T00",
        "0000-01-01",
        "",
    ]
    check(dates.iso_date, {"2016-02-29": date(2016, 2, 29)} | dict.fromkeys(malformed))


def test_parse_iso_timestamp_requires_utc_offset(check):
    valid = [
        "2015-12-14T06:01:02.123456+00:00",
        "2015-12-14T06:01:02Z",
        "2015-12-14T06:01-05:30",
        "20151214T060102,5+09",
    ]
    invalid = [
        "2015-12-14T06:01:02",
        "2015-12-14",
        "2015-02-30T06:01:02Z",
        "2015-12-14T25:01:02Z",
        "2015-12-14T06:01:02 UTC",
    ]
    cases = {
        text: datetime.fromisoformat(text).astimezone(UTC).isoformat() for text in valid
    } | dict.fromkeys(invalid)
    check(lambda text: dates.load_stamp(dates.parse_iso_timestamp(text)), cases)


def test_is_zone_name_requires_exact_match(check):
    invalid = [
        "asia/tokyo",
        "+09:00",
        "PST",
        "UTC+1",
        "Asia",
        "",
        "UTC,Zulu",
        "Factory",
    ]
    check(
        dates.is_zone_name,
        dict.fromkeys(["Asia/Tokyo", "UTC", "US/Eastern"], True)
        | dict.fromkeys(invalid, False),
    )


def test_html_entities_are_decoded_once(check):
    texts = [
        "A&amp;B",
        "&amp;amp;",
        "&#46;&#x2E;&#X002e;&period;",
        "&lt;b&gt;",
        "&Ccaron;&apos;&#128512;",
        "AT&T; &",
        "&#0;&#xD800;",
        "&#150;&#x80;&#129;",
        "&nbspAB A&ampB &notit; &notin;",
    ]
    check(
        decode_entities,
        {
            text: html.unescape(text)
            for text in [
                *texts,
                "&#99999999999;",
                "&nosuchname;",
                "&nbsp &#46B",
                "plain",
            ]
        },
    )


def test_first_table_columns(check):
    header = (
        "<tr><th>Sector</th><th> <a href='/s'>Symbol</a>&nbsp;</th><th>Symbol</th></tr>"
    )
    table = f"<table>{header}<tr><td>Food</td><td title='a>b'>A<b>B</b></td><td>X</td></tr><tr><td> </td></tr></table>"
    expected_rows = [["AB", "Food"], [None, None]]
    cases = {
        table: expected_rows,
        f"<!-- <table><tr><th>Symbol</th></tr></table> --><script>'<table>'</script><tablet>{table}": expected_rows,
        f"<TABLE><thead>{header}</thead><TR><!-- <td>Y</td> --><TD>1 < 2</TD><TD\n>&lt;i&gt;</TD></TR></TABLE>": [
            ["<i>", "1 < 2"]
        ],
        f"<table>{header}</table>": [],
        f"<table><tr><th>symbol</th></tr></table>{table}": None,
        "<p>Try later</p>": None,
        None: None,
    }
    check(lambda page: first_table_columns(page, ["Symbol", "Sector"]), cases)


def test_unclosed_tags_are_parsed_in_linear_time(check):
    header = "<table><tr><th>Symbol</th></tr>"
    cases = {
        "<script " * 100_000 + header: None,
        header + "<tr><td>A" + "<a " * 100_000: [["A"]],
        "<table " * 100_000: None,
    }
    start_time = time.monotonic()
    check(lambda page: first_table_columns(page, ["Symbol"]), cases)
    assert time.monotonic() - start_time < 60


def test_json_parsing_is_strict(check):
    valid = {'[{"a": 1}]': 1, " [ ]\n": 0, '[{"a": 1, "a": 2}, {"b": {"a": []}}]': 2}
    trailing_content = ['[{"a": 1}] x', '[{"a": 1}]]', '[{"a": 1}]]}', "[],[]", "[][]"]
    trailing_content += [
        '[{"a": 1}]],"x":[1',
        '[{"a": 1}]],"closed":true} junk',
        '[],[]],"values":[[]',
    ]
    invalid = [
        "",
        '{"a": 1}',
        "[1]",
        '[""]',
        '[{"a": NaN}]',
        "[{'a': 1}]",
        '[{"a": 01}]',
        '[{"a": 1},]',
        '[{"a": 1}, {"a"',
    ]
    cases = valid | dict.fromkeys(trailing_content + invalid)
    check(
        lambda text: array_size(parse_document(text, "array<struct<a:variant>>")), cases
    )


def test_json_parsing_accepts_nested_duplicate_keys_and_rejects_trailing_content(spark):
    record = '{"date":0,"ticker":"A","open":1,"high":1,"low":1,"close":1,"volume":{"a":1,"a":2},"load_ts":""}'
    payloads_df = table(
        spark,
        "handoff_payloads",
        [{"payload": f"[{record}]{suffix}"} for suffix in ("", '],"x":[1')],
    )
    parsed_df = parse_payloads(payloads_df).withColumn("volume", col("bars")[0].volume)
    assert values(parsed_df, "status", "volume") == {
        ("loaded", 0): 1,
        ("unreadable", None): 1,
    }
    manifest_rows = [
        {"body": '{"load_ts":"t","uploaded":[]}' + suffix}
        for suffix in ("", '],"x":[1')
    ]
    assert values(
        parse_manifests(table(spark, "load_manifests", manifest_rows)), "load_ts"
    ) == {"t": 1, None: 1}
