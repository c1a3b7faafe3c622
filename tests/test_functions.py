"""Edge-case tests for column functions."""

import json
import math
from datetime import timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import array, btrim, concat, lit, repeat

from quayside.functions import json_values, numbers, paths, tags, text, times
from quayside.session import REPEATED_JSON_KEYS_SETTING, scoped_settings
from tests.support import at, evaluate

TAGS_TYPE = "array<struct<tag_key: string, tag_value: string>>"


def assert_outputs(spark, function, expected: dict, data_type: str = "string") -> None:
    assert (
        dict(zip(expected, evaluate(spark, function, list(expected), data_type)))
        == expected
    )


def test_whitespace_removal_variants(spark):
    padded = "\u00a0 \ta\r b\n\u3000"
    assert_outputs(spark, text.strip_spaces, {" 4 2\t": "42\t", "  ": "", None: None})
    assert_outputs(spark, text.trim_ascii, {"\v\f a b\r\n": "a b", padded: padded})
    assert_outputs(spark, text.trim_unicode, {padded: "a\r b", "\u200ba": "\u200ba"})
    assert_outputs(spark, text.clean_text, {padded: "a b", "\r": ""})


def test_split_lines_splits_on_lf_or_crlf_only(spark):
    expected = {
        "": [],
        "\n": [""],
        "a": ["a"],
        "a\r\nb\n": ["a", "b"],
        "a\n\n\nb": ["a", "", "", "b"],
        "a\rb\u2028c\r\r\n\r": ["a\rb\u2028c\r", "\r"],
    }
    assert_outputs(spark, text.split_lines, expected)


def test_ascii_words_tokenizes_after_lowercasing(spark):
    expected = {
        '{"EVENT_TIME":17}': ["event_time", "17"],
        "caféX 한": ["caf", "x"],
        "\u212a1": ["k1"],
    }
    assert_outputs(spark, text.ascii_words, expected)


def test_only_padded_standard_base64_is_decoded(spark):
    expected = {
        "7ZWc": "한",
        "": "",
        "YQ==": "a",
        "/w==": "\ufffd",
        "YQ": None,
        "YQ==\n": None,
        "_w==": None,
    }
    assert_outputs(spark, text.decode_base64, expected)
    assert evaluate(spark, text.decode_base64, ["YWFh" * 200_000]) == ["a" * 600_000]


def test_request_and_email_parsing(spark):
    assert_outputs(
        spark,
        lambda request: text.split_request(request)["user"],
        {"a/b/c": "b", "a/": "", "a": None, "": None},
    )
    assert_outputs(
        spark,
        lambda request: text.split_request(request)["words"],
        {"/b": "", "a": "a", "": "", None: None},
    )
    expected = {
        "mi.na@x.example": "na mi",
        "A.B.C@x": "B A",
        "solo@x.y": "solo",
        "a.b": "b a",
        "a.@x": " a",
        "": "",
    }
    assert_outputs(spark, text.name_from_email, expected)


def test_truncated_integer(spark):
    valid_cases = {
        "3.7": 3,
        "-3.7": -3,
        " +01\r\n": 1,
        "5.": 5,
        "-2147483648": -(2**31),
        "0" * 30 + "7": 7,
    }
    invalid_cases = dict.fromkeys(
        ["2147483648", "1e2", ".5", "4 2", "１２", "", "n/a", "\u00a01", None]
    )
    assert_outputs(spark, numbers.truncated_integer, valid_cases | invalid_cases)


def test_exact_integer_and_leading_zeros(spark):
    assert_outputs(
        spark,
        numbers.exact_integer,
        {"-007": -7, "7\n": None, "+7": None, " 7": None, "9" * 19: None},
    )
    expected = {
        "007": "7",
        "00": "0",
        "0": "0",
        "0" + "9" * 40: "9" * 40,
        "-01": "-01",
        "01a": "01a",
    }
    assert_outputs(spark, numbers.without_leading_zeros, expected)


def test_format_fixed_point_rounds_exact_binary_value(spark):
    values = [
        2.675,
        0.125,
        0.375,
        0.005,
        7.0,
        1e23,
        math.inf,
        -math.inf,
        math.nan,
        None,
    ]
    expected = [
        "2.67",
        "0.12",
        "0.38",
        "0.01",
        "7.00",
        "99999999999999991611392.00",
        "inf",
        "-inf",
        None,
        None,
    ]
    assert (
        evaluate(
            spark, lambda value: numbers.format_fixed_point(value, 2), values, "double"
        )
        == expected
    )
    assert evaluate(
        spark, lambda value: numbers.format_fixed_point(value, 2), [None], "double"
    ) == [None]


def test_time_functions_ignore_session_time_zone(spark):
    in_dst_gap = at("2024-03-10 02:34:56.789999")
    before_epoch = at("1969-12-31 23:59:59.999500")
    window_starts = {
        in_dst_gap: at("2024-03-10 02:30"),
        before_epoch: at("1969-12-31 23:55"),
    }
    assert_outputs(
        spark,
        lambda ts: times.floor_time(ts, timedelta(minutes=5)),
        window_starts,
        "timestamp_ntz",
    )
    assert_outputs(
        spark, times.file_stamp, {in_dst_gap: "2024-03-10T02-34-56"}, "timestamp_ntz"
    )
    assert_outputs(
        spark,
        times.to_epoch_millis,
        {in_dst_gap: 1710038096789, before_epoch: -1},
        "timestamp_ntz",
    )
    assert_outputs(
        spark,
        lambda ts: times.format_date(ts, 2),
        {at("2024-12-30 23:59"): "2025-01-01"},
        "timestamp_ntz",
    )
    assert_outputs(
        spark,
        times.from_epoch_millis,
        {1710038096789: at("2024-03-10 02:34:56.789"), 2**62: None},
        "bigint",
    )


def test_iso_timestamps_require_utc_offset(spark):
    expected = {
        "2024-03-10T11:30:00.123456+09:00": at("2024-03-10 02:30:00.123456"),
        "2024-01-10T00:00:00Z": at("2024-01-10"),
        "2024-01-10T00:00:00-0530": at("2024-01-10 05:30"),
        "2024-01-10T00:00:00": None,
        "2024-02-30T00:00:00+00:00": None,
        "": None,
    }
    assert_outputs(spark, times.from_iso_text, expected)


def test_floor_time_rejects_fractional_second_interval(spark):
    with pytest.raises(ValueError):
        times.floor_time("ts", timedelta(milliseconds=1500))


def test_is_object_requires_single_complete_json_object(spark):
    # Synthetic, intentionally malformed JSON.
    malformed = [
        '{"a":1',
        '{"a":1} x',
        '{"a":1}{"a":2}',
        '{"a":1},{}',
        '{"a":1}]',
        "{'a':1}",
        '{"a":01}',
        '{"a":NaN}',
    ]
    other_invalid = ['{"a":1,}', "[{}]", "null", '"{}"', "", " ", None]
    valid_objects = ["{}", ' {"a": [1]}\r\n', '{"a":1,"a":2}']
    expected = dict.fromkeys(malformed + other_invalid, False) | dict.fromkeys(
        valid_objects, True
    )
    assert_outputs(
        spark,
        lambda value: json_values.is_object(json_values.parse_json(value)),
        expected,
    )


@pytest.mark.parametrize(
    ("data_type", "expected"),
    [
        (
            "string",
            {
                '"x"': "x",
                '""': "",
                "1": None,
                "true": None,
                '["x"]': None,
                "null": None,
            },
        ),
        (
            "bigint",
            {
                "-9223372036854775808": -(2**63),
                "9223372036854775808": None,
                '"1"': None,
                "1.5": None,
            },
        ),
        ("int", {"5": 5, "2147483648": None, "true": None}),
        ("double", {"1": 1.0, "1.5": 1.5, "1e2": 100.0, '"1"': None}),
        ("array<string>", {'["a",1,null]': ["a", None, None], "[]": [], '"a"': None}),
        ("a int", {'{"a":1,"a":2}': {"a": 2}, '{"A":1}': {"a": None}, "[]": None}),
    ],
)
def test_get_typed_value_returns_null_on_type_mismatch(spark, data_type, expected):
    def extract_field(value):
        wrapped = concat(lit('{"odd key.(k$)":'), value, lit("}"))
        return json_values.get_typed_value(
            json_values.parse_json(wrapped), data_type, "odd key.(k$)"
        )

    assert_outputs(spark, extract_field, expected)


JSON_PIECES = st.sampled_from(
    [*'{}[],:" \\', '"a"', '"a":', "{}", "[]", "1", "-", ".5", "null", "\n"]
)


@settings(max_examples=6, deadline=None, derandomize=True)
@given(
    st.lists(st.lists(JSON_PIECES, max_size=7).map("".join), min_size=100, max_size=200)
)
def test_json_validity_matches_standard_library(spark, candidates):
    def check_with_stdlib(candidate):
        try:
            value = json.loads(candidate)
        except ValueError:
            return [False] * 3
        return [True, isinstance(value, list), isinstance(value, dict)]

    def check_with_spark(value):
        parsers = (
            json_values.parse_json,
            json_values.parse_array,
            json_values.parse_object,
        )
        is_null = btrim(value, lit(" \n")) == "null"
        is_parsed, *type_checks = [parse(value).isNotNull() for parse in parsers]
        return array(is_parsed | is_null, *type_checks)

    assert evaluate(spark, check_with_spark, candidates) == [
        check_with_stdlib(candidate) for candidate in candidates
    ]


def test_parse_json_accepts_strings_over_default_length_limit(spark):
    def get_parsed_length(length):
        document = concat(lit('"'), repeat(lit("x"), length), lit('"'))
        return F.length(json_values.parse_json(document).cast("string"))

    assert_outputs(spark, get_parsed_length, {21_000_000: 21_000_000}, "int")


def test_tag_rules(spark):
    values = [
        None,
        [None, (None, "2020-01-01"), (" Name\u00a0", "x"), ("NAME", "y")],
        [
            ("name", ""),
            ("Owner", " Kim "),
            ("owner", "lee"),
            ("Expiry-Date", " 2024-01-10 "),
        ],
        [("old-expiry-date", "")],
        [
            ("expiry-date", "2024-01-11"),
            ("expiry-date", "never"),
            ("expiry-date", None),
        ],
    ]
    expected_keys = [
        [],
        ["name"],
        ["expiry-date", "name", "owner"],
        ["old-expiry-date"],
        ["expiry-date"],
    ]
    assert evaluate(spark, tags.tag_keys, values, TAGS_TYPE) == expected_keys
    assert evaluate(spark, tags.missing_tags, values[1:3], TAGS_TYPE) == [
        ["expiry-date", "owner"],
        [],
    ]
    assert evaluate(
        spark, lambda value: tags.tag_value(value, "owner"), values[1:3], TAGS_TYPE
    ) == [
        None,
        "Kim",
    ]

    def check_expired(as_of):
        return evaluate(
            spark, lambda value: tags.is_expired(value, at(as_of)), values, TAGS_TYPE
        )

    assert check_expired("2024-01-10 15:00") == [False, False, True, True, False]
    assert check_expired("2024-01-10 14:59") == [False, False, False, True, False]


def test_path_component_extraction(spark):
    assert_outputs(spark, paths.parent_folder, {"a/b c/d": "a/b c", "d": ""})
    assert_outputs(
        spark, lambda path: paths.folder_at_depth(path, 1), {"a/b/c": "b", "a/b": ""}
    )


def test_safe_folder_avoids_case_insensitive_collisions(spark):
    names = [
        "rank_list-2024-01-10",
        "Rank",
        "rank",
        "_ank",
        "",
        "a/b",
        "a_b",
        "한",
        "글",
        "x" * 300,
        "x" * 301,
    ]
    folders = evaluate(spark, paths.safe_folder, names)
    assert folders[0] == names[0]
    assert len({folder.lower() for folder in folders}) == len(names)
    assert all(
        folder.isascii() and "/" not in folder and 0 < len(folder) < 200
        for folder in folders
    )


def test_parse_json_requires_session_config_and_does_not_modify_it(spark):
    with scoped_settings(spark, {REPEATED_JSON_KEYS_SETTING: "false"}):
        with pytest.raises(RuntimeError, match="enable_json"):
            json_values.parse_json("text")
        assert spark.conf.get(REPEATED_JSON_KEYS_SETTING) == "false"
