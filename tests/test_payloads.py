"""Test JSON payload parsing and flattening. The malformed response bodies are synthetic."""

from __future__ import annotations

import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from feedlake import layouts
from feedlake.functions import json_values as js
from feedlake.operators.flat_map import OUTPUT_BATCH_ROWS, flat_map
from feedlake.operators.payloads import (
    Field,
    Layout,
    validate_responses,
    document_as,
    parse_ok_responses,
    flatten,
    parse_bodies,
    validate_elements,
)
from feedlake.schemas import LONG, record
from tests.support import to_multiset, final_plan, make_df, to_tuples

MIXED_TEAMS = """[
    {"team_key": "1", "team_name": "Alder FC", "team_country": "Norland", "team_founded": "1886", "other": {}},
    null, "junk", 7, [{"team_key": "8"}], "{\\"team_key\\": \\"9\\"}",
    {"team_key": 2, "Team_Name": "Birch", "team_country": null, "team_founded": false},
    {"team_key": "old", "team_key": "3", "team_name": "C\\u00e9dar", "team_country": "true", "team_founded": 1921.0},
    {}
]"""

SCALARS = st.none() | st.booleans() | st.integers(-(10**30), 10**30) | st.text()
TEAM_KEYS = [field.path for field in layouts.TEAMS.fields]
ELEMENTS = (
    SCALARS
    | st.lists(SCALARS, max_size=2)
    | st.dictionaries(st.sampled_from([*TEAM_KEYS, "TEAM_KEY"]), SCALARS)
)


def parse_test_bodies(spark, *bodies):
    return parse_bodies(make_df(spark, "body string", [(body,) for body in bodies]))


def test_flatten_skips_non_objects_and_casts_values_to_strings(spark):
    assert to_tuples(
        flatten(
            parse_test_bodies(spark, MIXED_TEAMS), layouts.TEAMS, keep=["element_index"]
        )
    ) == [
        (1, "1", "Alder FC", "Norland", "1886"),
        (7, "2", "", "None", "False"),
        (8, "3", "Cédar", "true", "1921.0"),
        (9, "", "", "", ""),
    ]


def test_with_real_nulls_returns_null_for_json_nulls_and_missing_fields(spark):
    body = '[{"team_key": null, "team_name": "", "team_country": "None"}]'
    assert to_tuples(
        flatten(parse_test_bodies(spark, body), layouts.TEAMS.with_real_nulls())
    ) == [(None, "", "None", None)]


@settings(max_examples=15, deadline=None, database=None, derandomize=True)
@given(st.lists(st.lists(ELEMENTS), min_size=5), st.booleans())
def test_flatten_matches_python_reference(spark, bodies, ensure_ascii):
    expected = [
        tuple(str(e.get(key, "")) for key in TEAM_KEYS)
        for body in bodies
        for e in body
        if isinstance(e, dict)
    ]
    parsed_df = parse_test_bodies(
        spark, *[json.dumps(body, ensure_ascii=ensure_ascii) for body in bodies]
    )
    assert to_multiset(flatten(parsed_df, layouts.TEAMS)) == to_multiset(expected)


def test_value_extractors_handle_each_json_type(spark):
    cases = {
        "12": ("number", "12", 12, 12, "12"),
        "12.0": ("number", "12.0", None, None, None),
        "1.5": ("number", "1.5", None, None, None),
        str(2**63): ("number", str(2**63), None, None, str(2**63)),
        '"+4"': ("string", "+4", None, 4, "+4"),
        '"4\\n"': ("string", "4\n", None, None, "4\n"),
        f'"{-(2**63)}"': ("string", str(-(2**63)), None, -(2**63), str(-(2**63))),
        "true": ("boolean", "True", None, None, None),
        "null": ("null", "None", None, None, None),
        '[1, "a"]': ("array", '[1,"a"]', None, None, None),
        '{"a": true}': ("object", '{"a":true}', None, None, None),
    }
    extractors = (
        js.json_type,
        js.text,
        js.integer,
        js.whole_number,
        js.string_or_digits,
    )
    extracted_df = parse_test_bodies(spark, *cases).select(
        "body",
        *[
            extractor(document_as("variant")).alias(extractor.__name__)
            for extractor in extractors
        ],
    )
    assert {body: tuple(values) for body, *values in to_tuples(extracted_df)} == cases


def test_validate_responses_reports_first_failed_check(spark):
    cases = {
        (200, " [\n] "): None,
        (None, "[]"): "request_failed",
        (429, "[]"): "http_error",
        (500, "<html>"): "http_error",
        **{
            (200, body): "not_array" for body in ("null", "5", '"[]"', '{"error": 404}')
        },
        **{
            (200, body): "malformed_json"
            for body in (
                None,
                "",
                "[1,",
                "[NaN]",
                "[1,]",
                "[] x",
                "[]]",
                "[],[]",
                "[],4",
            )
        },
    }
    validated_df = validate_responses(
        make_df(spark, "status int, body string", cases)
    ).select("status", "body", "problem")
    assert {
        (status, body): problem for status, body, problem in to_tuples(validated_df)
    } == cases


def test_every_element_is_flattened_or_rejected(spark):
    responses = [(200, '[{}, null, "{}", {"a": 1}]'), (200, "[]"), (503, "[{}]")]
    responses_df = make_df(spark, "status int, body string, error string", responses)
    assert to_multiset(
        flatten(
            parse_ok_responses(responses_df), Layout(fields=()), keep=["element_index"]
        )
    ) == to_multiset([(1,), (4,)])
    assert to_multiset(
        validate_elements(responses_df)
        .dropna(subset="reason")
        .select("element_index", "reason", "offending_text")
    ) == to_multiset(
        [
            (2, "null_element", "null"),
            (3, "not_object", '"{}"'),
            (0, "http_error", "[{}]"),
        ]
    )


def test_parser_rejects_bodies_with_injected_end_marker(spark):
    bodies = ['[{"team_key":1}],20]', *(f"[],{number}]" for number in range(20))]
    assert parse_test_bodies(spark, *bodies).dropna(subset="document").count() == 0


def test_distinguishes_parser_limit_errors_from_syntax_errors(spark):
    def make_nested_json(depth: int) -> str:
        return '[{"a": ' + "[" * (depth - 2) + "]" * (depth - 2) + "}]"

    bodies = [
        make_nested_json(999),
        make_nested_json(1000),
        json.dumps(["x" * 20_100_000]),
        "1" * 1001,
        json.dumps(["[" * 5000])[:-1],
    ]
    responses_df = make_df(
        spark,
        "n int, status int, body string, error string",
        [(n, 200, b) for n, b in enumerate(bodies)],
    )
    assert dict(
        to_tuples(
            validate_elements(responses_df)
            .filter("reason = 'malformed_json'")
            .select("n", "error")
        )
    ) == {
        1: "beyond the parser's limits: over 999 levels of nesting",
        2: "beyond the parser's limits: over 20000000 characters in strings",
        3: "beyond the parser's limits: over 1000 digits in a number",
        4: None,
    }


def test_flatten_explodes_nested_arrays_and_reads_fields_at_any_level(spark):
    layout = Layout(
        arrays=("data.cups", "groups", ""),
        fields=(
            Field("cup", "id", js.integer, up=2),
            Field("team", "team.name", js.string),
        ),
    )
    body = {
        "data": {
            "cups": [
                {
                    "id": 5,
                    "groups": [[{"team": {"name": "A"}}, 3], None, [{"team": 1}]],
                },
                {"groups": {}},
            ]
        }
    }
    assert to_tuples(flatten(parse_test_bodies(spark, json.dumps(body)), layout)) == [
        (5, "A"),
        (5, None),
    ]


def test_layout_allows_array_siblings_but_rejects_overlapping_field_paths(spark):
    layout = Layout(
        arrays=("", "league.table"),
        fields=(Field("league", "league.id", up=1), Field("rank", "the rank")),
    )
    assert to_tuples(
        flatten(
            parse_test_bodies(
                spark, '[{"league": {"id": 5, "table": [{"the rank": 1}]}}]'
            ),
            layout,
        )
    ) == [("5", "1")]
    with pytest.raises(ValueError, match="part of that value"):
        Layout(fields=(Field("venue", "venue"), Field("city", "venue.city"))).shape()


@pytest.mark.parametrize("layout", [layouts.WIDE_TEAMS, layouts.SEASON_STANDINGS])
def test_bodies_are_parsed_once_without_python_udfs_or_shuffles(
    spark, messy_dir, layout
):
    valid_df = validate_responses(
        spark.read.parquet(f"{messy_dir}/team_replies.parquet")
    ).filter(F.col("problem").isNull())
    plan = final_plan(flatten(valid_df, layout))
    assert (
        plan.count("parseJson") == 1 and "Python" not in plan and "Exchange" not in plan
    )


def test_flat_map_emits_any_number_of_records(spark):
    def generate_records(row):
        return ({"n": row["n"], "i": i} for i in range(row["n"])) if row["n"] else None

    sizes = [None, 0, 1, 2 * OUTPUT_BATCH_ROWS + 1]
    result_df = flat_map(
        make_df(spark, "n long", [(n,) for n in sizes]),
        generate_records,
        record(n=LONG, i=LONG),
    )
    assert to_multiset(result_df) == to_multiset(
        (n, i) for n in sizes for i in range(n or 0)
    )
