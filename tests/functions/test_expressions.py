import csv
import io
from datetime import date, datetime, timedelta

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from terrace.functions import dates, hashing, parsing, text
from tests.support import create_df


def evaluate(spark, function, values, data_type="string") -> dict:
    df = create_df(spark, f"value {data_type}", [(value,) for value in values])
    return dict(
        zip(values, df.select(function("value")).toArrow().column(0).to_pylist())
    )


TEXT_CASES = {
    text.blank_to_null: {"": None, "  ": None, " a ": " a ", "\t": "\t", None: None},
    text.code_word: {
        " on_leave ": "ON_LEAVE",
        "straße": "STRASSE",
        " ": None,
        "a\t": "A\t",
    },
    text.plain_letters: {
        " Zoé-A ": "zoea",
        "Zoe\N{COMBINING ACUTE ACCENT}": "zoe",
        "42": None,
    },
    text.message_signature: {
        "lost 12 of 345\nat 6": "lost # of #",
        "": "",
        None: "(none)",
    },
    parsing.strict_date: {
        "2024-02-29": date(2024, 2, 29),
        **dict.fromkeys(
            ["2023-02-29", "2024-2-9", "2024", " 2024-02-29", "2024-02-29\n"]
        ),
        "0000-01-01": None,
    },
    parsing.written_date: {" 02/29/2024\t": date(2024, 2, 29), "29/02/2024": None},
    parsing.strict_integer: {
        "+007": 7,
        str(-(2**63)): -(2**63),
        str(2**63): None,
        "1e3": None,
    },
    parsing.strict_id: {"007": 7, "-7": None, "1" * 19: None, "7 ": None},
}


@pytest.mark.parametrize("function", TEXT_CASES, ids=lambda function: function.__name__)
def test_text_function(spark, function):
    assert evaluate(spark, function, TEXT_CASES[function]) == TEXT_CASES[function]


def test_finite_returns_null_for_nan_and_infinity(spark):
    values = [1.5, float("inf"), float("-inf"), float("nan")]
    assert list(evaluate(spark, parsing.finite, values, "double").values()) == [
        1.5,
        *[None] * 3,
    ]


@given(
    st.lists(
        st.lists(st.text('a, "\\é'), min_size=2, max_size=5), min_size=20, max_size=30
    )
)
def test_csv_fields_round_trip(spark, records):
    records.append(['"' * 50_000, "a long field must not overflow the stack"])
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    lines = buffer.getvalue().splitlines()
    parsed = evaluate(
        spark,
        lambda line: F.transform(parsing.split_raw_csv_fields(line), parsing.csv_value),
        lines,
    )
    assert [parsed[line] for line in lines] == [
        [f or None for f in record] for record in records
    ]


def test_distinct_tuples_have_distinct_hash_keys(spark):
    values = [None, "", "~", "1", "12", "23", "3", "1:1", "0:"]
    df = create_df(
        spark, "a string, b string", [(a, b) for a in values for b in values]
    )
    assert (
        df.select(hashing.hash_key("a", "b")).dropna().distinct().count()
        == len(values) ** 2
    )


def test_folder_names_are_safe_and_distinct(spark):
    names = evaluate(
        spark, hashing.folder_name, ["auto_1", "AUTO_1", "", "a/b", "x" * 300]
    )
    assert names["auto_1"] == "auto_1"
    assert len({name.lower() for name in names.values()}) == len(names)
    assert all(0 < len(name) <= 64 and "/" not in name for name in names.values())


def test_school_year_starts_on_july_first(spark):
    expected = {date(2024, 6, 30): 2024, date(2024, 7, 1): 2025}
    assert evaluate(spark, dates.school_year, expected, "date") == expected


def test_seconds_between_ignores_daylight_saving(spark):
    start = dates.timestamp_ntz_literal(datetime(2025, 3, 9, 1))
    end = dates.timestamp_ntz_literal(datetime(2025, 3, 9, 2, 30))
    assert spark.range(1).select(dates.seconds_between(start, end)).first()[0] == 5400


def test_time_bucket_floors_pre_epoch_timestamps(spark):
    epoch = datetime(1970, 1, 1)
    microsecond = timedelta(microseconds=1)
    hour = timedelta(hours=1)
    expected = {
        epoch - microsecond: -1,
        epoch: 0,
        epoch + hour - microsecond: 0,
        epoch + hour: 1,
    }
    buckets = evaluate(
        spark, lambda ts: dates.time_bucket(ts, hour), expected, "timestamp_ntz"
    )
    assert buckets == expected
