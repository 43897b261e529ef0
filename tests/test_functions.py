"""Tests for text, timestamp and URL column expressions."""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone
from urllib.parse import quote

from pyspark.sql import functions as F

from feedlake.functions import text, times
from feedlake.functions.urls import percent_encode
from tests.support import make_df, to_tuples


def apply_to_values(spark, function, values) -> dict:
    df = make_df(spark, "value string", [(value,) for value in values])
    return dict(to_tuples(df.select("value", function(F.col("value")).alias("result"))))


def test_percent_encoding_matches_urllib_quote(spark):
    values = ["".join(map(chr, range(128))), "%7E %2F+*", "Éire 😀", ""]
    assert apply_to_values(spark, percent_encode, values) == {
        value: quote(value) for value in values
    }


def test_position_parses_only_positive_ascii_integers(spark):
    invalid_values = [
        "0",
        "00",
        "-1",
        "+1",
        " 3",
        "3 ",
        "3\n",
        "2.0",
        "4=",
        "٣",
        "1234567890",
        "",
        "None",
        None,
    ]
    expected = {
        "1": 1,
        "07": 7,
        "999999999": 999_999_999,
        **dict.fromkeys(invalid_values),
    }
    assert apply_to_values(spark, text.position, expected) == expected


def test_normalizes_names_for_comparison(spark):
    assert apply_to_values(spark, text.name_form, ["St. Éloi ²-1860 😀"]) == {
        "St. Éloi ²-1860 😀": "stéloi1860"
    }
    assert apply_to_values(spark, text.plain_words, [" Éloi  & Söhne F.C."]) == {
        " Éloi  & Söhne F.C.": "eloi sohne fc"
    }


def test_time_functions_handle_dst_gap_in_session_timezone(spark):
    dst_gap_time = datetime(2023, 3, 12, 2, 30, 5, 7)
    df = spark.range(1).select(
        times.moment(dst_gap_time).alias("t"),
        times.moment(dst_gap_time + timedelta(minutes=179)).alias("later"),
    )
    cases = {
        "hour": (times.hour_start("t"), datetime(2023, 3, 12, 2)),
        "week": (times.week_start("t"), date(2023, 3, 6)),
        "month": (times.format_month("t"), "2023-03"),
        "run": (times.run_id_column("t"), times.run_id(dst_gap_time)),
        "hours": (times.whole_hours_between(F.col("t"), F.col("later")), 2),
        "microseconds": (
            times.microseconds_between(F.col("t"), F.col("later")),
            179 * 60_000_000,
        ),
    }
    actual = (
        df.select(*[column.alias(name) for name, (column, _) in cases.items()])
        .first()
        .asDict()
    )
    assert actual == {name: expected for name, (_, expected) in cases.items()}


def test_run_ids_are_in_utc():
    assert (
        times.run_id(datetime(2023, 1, 1, 0, 30, tzinfo=timezone(timedelta(hours=2))))
        == "20221231-223000"
    )
