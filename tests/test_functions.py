import csv
import io
import json
from datetime import date, datetime, timedelta, timezone

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from martwatch.functions import text, times
from martwatch.functions.documents import csv_records, parse_json_object
from tests.building import NOW, ago, make_df
from tests.comparing import collect_rows


def apply_column_function(spark, function, values, data_type="string"):
    """Apply a column function and return a dict mapping each input value to its result."""
    df = make_df(spark, f"value {data_type}", [(value,) for value in values])
    return dict(
        collect_rows(df.select("value", function(F.col("value")).alias("result")))
    )


def test_parse_instant_returns_utc_timestamp_or_null(spark):
    expected = {
        "2025-03-01T10:00:00Z": datetime(2025, 3, 1, 10),
        "2025-03-01T10:00:00.123456": datetime(2025, 3, 1, 10, 0, 0, 123456),
        "2025-03-01 10:00:00.5+05:30": datetime(2025, 3, 1, 4, 30, 0, 500000),
        "2025-03-01T10:00:00-0100": datetime(2025, 3, 1, 11),
        "2025-03-01T10:00+01": datetime(2025, 3, 1, 9),
        "2025-03-09T02:30": datetime(2025, 3, 9, 2, 30),
        "2025-03-01": datetime(2025, 3, 1),
        "2025-03-01T10": datetime(2025, 3, 1, 10),
        "2025-03-01T10:00:00,5Z": datetime(2025, 3, 1, 10, 0, 0, 500000),
        "20250301T100000Z": datetime(2025, 3, 1, 10),
        "20250301T1030+0530": datetime(2025, 3, 1, 5),
        **dict.fromkeys(["20250230T100000Z", "2025-0301", "1741000000"]),
        **dict.fromkeys(
            [
                None,
                "",
                "now",
                "2025",
                "10:00:00",
                "2025-02-30T10:00:00Z",
                "2025-03-01T10:00:00Z\n",
            ]
        ),
    }
    assert apply_column_function(spark, times.parse_instant, expected) == expected


def test_seconds_are_rounded_half_away_from_zero(spark):
    expected = {
        2_675_000: 2.68,
        1_005_000: 1.01,
        1_004_999: 1.0,
        -1_005_000: -1.01,
        -4_999: 0.0,
        None: None,
    }

    def to_rounded_seconds(micros):
        return times.rounded_seconds_between(
            F.timestamp_micros(F.lit(0)), F.timestamp_micros(micros)
        )

    assert (
        apply_column_function(spark, to_rounded_seconds, expected, "bigint") == expected
    )


def test_dates_periods_and_formatted_timestamps_use_utc(spark):
    def build_utc_fields(timestamp):
        start = times.period_start(timestamp, timedelta(minutes=5))
        return F.struct(
            times.utc_date(timestamp),
            times.format_utc_timestamp(timestamp),
            times.format_utc_timestamp(start),
        )

    result = apply_column_function(
        spark,
        build_utc_fields,
        [datetime(2025, 3, 1, 0, 9, 59, 120000), datetime(1969, 12, 31, 23, 59)],
        "timestamp",
    )
    assert [tuple(value.values()) for value in result.values()] == [
        (date(2025, 3, 1), "2025-03-01 00:09:59.12", "2025-03-01 00:05:00"),
        (date(1969, 12, 31), "1969-12-31 23:59:00", "1969-12-31 23:55:00"),
    ]


def test_time_window_bounds_are_inclusive(spark):
    timestamps = [
        ago(hours=1, microseconds=1),
        ago(hours=1),
        NOW,
        ago(microseconds=-1),
        None,
    ]
    df = make_df(spark, "at timestamp", [(timestamp,) for timestamp in timestamps])
    window = times.TimeWindow(
        ago(hours=1), datetime(2025, 3, 15, 2, tzinfo=timezone(timedelta(hours=2)))
    )
    assert collect_rows(df.filter(window.contains("at"))) == [(ago(hours=1),), (NOW,)]
    assert df.filter(window.contains_or_null("at")).count() == 3
    assert df.filter(times.ALL_TIME.contains("at")).count() == 5


@pytest.mark.parametrize("start", [NOW, ago(seconds=-1)])
def test_time_window_requires_start_before_end(start):
    with pytest.raises(ValueError, match="before its end"):
        times.TimeWindow(start, NOW)


def test_comma_tokens_strips_unicode_whitespace(spark):
    expected = {
        "\ta\u00a0, b c ,,\u3000, a\n": ["a", "b c", "a"],
        "": [],
        None: [],
        "\u200bx": ["\u200bx"],
    }
    assert apply_column_function(spark, text.comma_tokens, expected) == expected


def test_glob_treats_only_asterisk_as_wildcard(spark):
    expected = {
        "a_.%\\z": True,
        "a_.%\\any\nz": True,
        "ab.%\\z": False,
        "a_.x\\z": False,
        "A_.%\\z": False,
        None: None,
    }
    assert (
        apply_column_function(
            spark, lambda value: text.matches_glob(value, "a_.%\\*z"), expected
        )
        == expected
    )


def test_parse_json_object_requires_single_complete_object(spark):
    valid_json = json.dumps(
        {"a": "x", "b": {"c": [1, {"d": "]}"}], "e": None}, "f": {"g": "y"}}
    )
    # Deliberately malformed variants of the synthetic document.
    invalid_inputs = [valid_json[:length] for length in range(len(valid_json))]
    invalid_inputs += [
        f"{valid_json} x",
        f"{valid_json}]",
        valid_json * 2,
        f"{valid_json},{valid_json}",
        f"[{valid_json}]",
        "null",
        "42",
        "{'a': 'x'}",
        None,
    ]
    expected = {
        valid_json: "x",
        f" {valid_json}\n": "x",
        "{}": None,
        '{"b": 5, "a": "x"}': "x",
    }
    schema = "a string, b struct<c array<string>>, f map<string, string>"
    parsed = apply_column_function(
        spark,
        lambda value: parse_json_object(value, schema),
        [*invalid_inputs, *expected],
    )
    assert {
        value: record["a"] for value, record in parsed.items() if record is not None
    } == expected


@settings(max_examples=15, deadline=None, database=None)
@given(
    st.lists(st.tuples(*[st.text('a,"\r\n\\ é', max_size=6)] * 2), max_size=20),
    st.sampled_from(["\n", "\r\n"]),
)
def test_csv_records_round_trip(spark, rows, line_terminator):
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_terminator, quoting=csv.QUOTE_ALL).writerows(
        rows
    )
    (records,) = apply_column_function(spark, csv_records, [buffer.getvalue()]).values()
    assert [
        tuple(next(csv.reader(io.StringIO(record, newline="")))) for record in records
    ] == rows


def test_csv_records_handles_unbalanced_quotes_and_long_fields(spark):
    long_field = '"' + 'x""\n' * 50_000 + '"'
    (records,) = apply_column_function(
        spark, csv_records, [f'5" disk,a\n\n{long_field},b\n"cut off']
    ).values()
    assert records == ['5" disk,a', f"{long_field},b", '"cut off']
