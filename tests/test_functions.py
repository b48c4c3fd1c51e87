"""Tests for timestamp, JSON and display formatting column expressions. Malformed inputs are synthetic."""

from datetime import date

import pytest
from pyspark.sql.functions import array_size, col, lit

from luxfield import schemas
from luxfield.functions import display, sun, times
from luxfield.functions import json_values as J
from tests.support import at, frame, collect_dicts


def assert_expression_results(spark, input_type, expression, cases):
    """Assert that ``expression`` maps each key of ``cases`` to its expected value."""
    df = frame(spark, f"given {input_type}", [(value,) for value in cases])
    actual = collect_dicts(df.select(expression(col("given")).alias("result")))
    assert dict(zip(cases, (row["result"] for row in actual), strict=True)) == cases


def test_parse_iso_is_strict_and_defaults_to_utc(spark):
    cases = {
        "2025-04-07T12:00:10Z": at("12:00:10"),
        "2025-04-07T17:45:10+05:45": at("12:00:10"),
        "2025-04-07T07:00:10-0500": at("12:00:10"),
        "2025-04-07T12:00:10.250": at("12:00:10.25"),
        "2025-04-07T12:00:10,1234567Z": at("12:00:10.123456"),
        "2025-04-07 12:00": at("12:00"),
        "2025-04-07T14:00+02": at("12:00"),
        "20250407T120010Z": at("12:00:10"),
        "2025-04-07": at("00:00"),
    }
    invalid = [
        "2025",
        "12:30",
        "",
        "now",
        "2025-02-30T00:00:00Z",
        " 2025-04-07T12:00:10Z",
        "2025-04-07\n",
        None,
    ]
    assert_expression_results(
        spark, "string", times.parse_iso, cases | dict.fromkeys(invalid)
    )


def test_flooring_rounds_down_before_and_after_epoch(spark):
    cases = {
        at("12:14:59.999999"): at("12:00"),
        at("1969-12-31T23:59:59.5"): at("1969-12-31T23:45"),
    }
    assert_expression_results(
        spark,
        "timestamp",
        lambda time: times.floor_time(time, times.QUARTER_HOUR_SECONDS),
        cases,
    )
    assert_expression_results(
        spark,
        "timestamp",
        times.utc_date,
        {at("1969-12-31T23:59:59.5"): date(1969, 12, 31)},
    )


def test_iso_text_omits_zero_fractional_seconds(spark):
    cases = {
        at("22:29:52"): "2025-04-07T22:29:52",
        at("22:29:52.5"): "2025-04-07T22:29:52.500000",
        None: None,
    }
    assert_expression_results(spark, "timestamp", times.iso_text, cases)


def test_iso_text_is_unaffected_by_session_timezone_dst_gap(spark):
    assert_expression_results(
        spark,
        "timestamp",
        times.iso_text,
        {at("2025-09-28T03:00"): "2025-09-28T03:00:00"},
    )


def test_unknown_timezones_fall_back_to_utc(spark):
    unknown = dict.fromkeys(
        ["Europe/Berlinn", "", None, "Europe/Berlin ", "+02:00"], "UTC"
    )
    unknown |= dict.fromkeys(
        ["BST", "IST", "CST", "PST", "UTC+5", "Z", "SystemV/EST5"], "UTC"
    )
    known = {
        name: name
        for name in ("America/Argentina/Buenos_Aires", "Etc/GMT+5", "Japan", "CET")
    }
    assert_expression_results(spark, "string", times.usable_zone, unknown | known)


def test_local_day_bounds_handle_dst_transitions(spark):
    def make_day_length_expr(zone):
        return (
            lambda day: times.seconds_between(
                *times.local_day_bounds(day, lit(zone)).values()
            )
            / 3600
        )

    assert_expression_results(
        spark,
        "date",
        make_day_length_expr("America/Chicago"),
        {date(2025, 3, 9): 23, date(2025, 11, 2): 25},
    )
    assert_expression_results(
        spark,
        "date",
        make_day_length_expr("America/Havana"),
        {date(2025, 3, 8): 24, date(2025, 3, 9): 23},
    )


def test_json_parsing_requires_complete_valid_documents(spark):
    invalid = [
        "",
        "[1] x",
        "[1]]",
        "1,2",
        "[1,]",
        "{'a':1}",
        "[NaN]",
        "[01]",
        "[1]/**/",
        '["a\nb"]',
        '"open',
        None,
    ]
    cases = {
        " [1,\n null, {}] ": 3,
        "{}": 1,
        "null": 1,
        "[]": 0,
        '{"a":1,"a":2}': 1,
    } | dict.fromkeys(invalid)
    assert_expression_results(
        spark, "string", lambda text: array_size(J.read_json_elements(text)), cases
    )


def test_decoding_requires_standard_base64_and_valid_utf8(spark):
    invalid = [
        "W10",
        "W10 ",
        "%%%%",
        "//6A",
        "W10=\n",
        "W1\r\n\r\n0=",
        "=W10",
        "Nw==Nw==",
        "====",
        None,
    ]
    cases = {"W10=": "[]", "Nw==": "7", "": "", "4piA": "☀"} | dict.fromkeys(invalid)
    assert_expression_results(spark, "string", J.decode_base64_text, cases)


def assert_json_field_results(spark, extract_field, cases):
    """Embed each key of ``cases`` as JSON field ``k`` and assert that ``extract_field`` returns its expected value."""
    json_df = frame(
        spark, "given string", [(f'{{"k": {raw_value}}}',) for raw_value in cases]
    )
    parsed_df = json_df.withColumn("object", J.read_json(col("given"), "variant"))
    fields_df = parsed_df.withColumn(
        "texts", J.extract_fields_as_strings(col("object"), ["k"])
    )
    actual = collect_dicts(
        fields_df.select(
            extract_field(J.JsonObjectAccessor("object", "texts")).alias("result")
        )
    )
    assert dict(zip(cases, (row["result"] for row in actual), strict=True)) == cases


def test_field_accessors_respect_json_types(spark):
    invalid_numbers = dict.fromkeys(
        ['"NaN"', '"1d"', '"0x10"', "1e999", "true", "[1]", '""', "null"]
    )
    numbers = {
        "2e3": 2000,
        "20000.0": 20000,
        "0.00000001": 1e-8,
        "0.1234567890123456789": 0.1234567890123456789,
    }
    assert_json_field_results(
        spark,
        lambda accessor: accessor.lenient_number("k"),
        numbers | invalid_numbers | {'"-12.5"': -12.5},
    )
    assert_json_field_results(
        spark,
        lambda accessor: accessor.typed("k", schemas.DOUBLE),
        numbers | invalid_numbers | {'"-12.5"': None},
    )
    invalid_integers = dict.fromkeys(["85.5", '"85"', "true", "4000000000"])
    assert_json_field_results(
        spark,
        lambda accessor: accessor.typed("k", schemas.INT),
        {"-85": -85} | invalid_integers,
    )
    assert_json_field_results(
        spark,
        lambda accessor: accessor.scalar("k"),
        {'"{x"': "{x", "12": "12", "true": "true", '{"k":1}': None},
    )


def test_string_accessor_distinguishes_strings_from_other_json_types(spark):
    values = [
        "12",
        "-0.5",
        "1e20",
        "1e-20",
        "0.00000001",
        "-1e999",
        "1" * 50,
        "true",
        "false",
        "null",
        "[]",
        "{}",
    ]
    strings = {f'"{text}"': text for text in (*values, "", "Infinity", "lx-1")}
    assert_json_field_results(
        spark, lambda accessor: accessor.string("k"), dict.fromkeys(values) | strings
    )


def test_display_formatting(spark):
    assert_expression_results(
        spark,
        "double",
        display.one_decimal,
        {0.25: "0.3", -0.25: "-0.3", 0.15: "0.2", -0.04: "0.0", None: None},
    )
    assert_expression_results(
        spark,
        "double",
        display.plain_number,
        {12000.0: "12000", 0.245: "0.245", 1e-5: "0.00001", 2e7: "20000000"},
    )
    assert_expression_results(
        spark,
        "double",
        display.both_temperatures,
        {22.0: "71.6 °F (22.0 °C)", -17.75: "0.1 °F (-17.8 °C)"},
    )
    assert_expression_results(
        spark,
        "double",
        display.clock_duration,
        {3661.9: "01:01:01", 86400.0: "00:00:00", None: None},
    )


@pytest.mark.parametrize(
    ("time", "site", "elevation", "azimuth"),
    [
        ("2025-03-20T12:07:20", (51.48, 0.0), 38.6, 180.0),
        ("2025-06-21T06:01:50", (0.0, 0.0), 0.0, 66.6),
        ("2003-10-17T19:30:30", (39.742, -105.179), 39.9, 194.3),
    ],
)
def test_sun_position_matches_reference_values(spark, time, site, elevation, azimuth):
    position = sun.sun_position(times.timestamp_lit(at(time)), *map(lit, site))
    assert tuple(spark.range(1).select(*position.values()).first()) == pytest.approx(
        (elevation, azimuth), abs=0.1
    )
