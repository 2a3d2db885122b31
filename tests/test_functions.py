"""Tests for column expressions. All names and malformed values are synthetic."""

import math
import sys
from datetime import UTC, date, datetime

import pytest
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from kerbline import DEFAULTS, Period
from kerbline.errors import RejectedDataError
from kerbline.functions import rules
from kerbline.functions.documents import strict_json_object_keys
from kerbline.functions.names import (
    area_match_name,
    column_name,
    normalise_header,
    population_match_name,
)
from kerbline.functions.numbers import row_sum, row_sum_ignore_nulls, rounded_ratio
from kerbline.functions.text import WHITE_SPACE, ascii_lower, strip_to_null, fold_case
from kerbline.functions.times import to_utc_date, format_utc_timestamp
from kerbline.operators.cleaning import (
    MISSING_VALUES,
    replace_missing_with_null,
    normalise_column_names,
    conform_to_schema,
)
from kerbline.operators.execution import create_local_df
from kerbline.schemas import FSI, WEIGHTED_BURDEN
from tests.builders import crash, make_crashes_df, frame


def evaluate_expression(spark, expression, inputs, data_type="string"):
    df = create_local_df(spark, [(value,) for value in inputs], f"x {data_type}")
    return [row[0] for row in df.select(expression).collect()]


def assert_maps(spark, expression, cases):
    assert dict(zip(cases, evaluate_expression(spark, expression, cases))) == cases


def test_whitespace_matches_unicode_definition():
    separators = set("\x1c\x1d\x1e\x1f")
    assert (
        set(WHITE_SPACE)
        == {char for char in map(chr, range(sys.maxunicode)) if char.isspace()}
        - separators
    )


def test_strip_to_null_trims_only_surrounding_whitespace(spark):
    unchanged = [
        "a  b",
        "\x1fa",
        "\N{ZERO WIDTH SPACE}a",
        "voil\N{LATIN SMALL LETTER A WITH GRAVE}",
    ]
    cases = {f"{space}x{space}": "x" for space in WHITE_SPACE} | {
        value: value for value in unchanged
    }
    assert_maps(
        spark, strip_to_null("x"), cases | {WHITE_SPACE: None, "": None, None: None}
    )


def test_fold_case_matches_python_for_all_cased_characters(spark):
    cased_chars = [
        char
        for char in map(chr, range(sys.maxunicode))
        if char.swapcase() != char or char.casefold() != char
    ]
    words = [
        "A,:" + "".join(cased_chars[start : start + 7])
        for start in range(0, len(cased_chars), 5)
    ]
    assert evaluate_expression(spark, fold_case(col("x")), words) == [
        word.casefold() for word in words
    ]


def test_ascii_lower_preserves_non_ascii_letters(spark):
    accented = "\N{LATIN CAPITAL LETTER E WITH ACUTE}"
    assert_maps(spark, ascii_lower("x"), {f"{accented}LM ST": f"{accented}lm st"})


def test_area_match_name_strips_one_suffix(spark):
    cases = {
        "Alder City": "alder",
        "\tBirch Region ": "birch",
        "Cedar Aboriginal Shire": "cedar",
        "X Town City": "x town",
        "x city": "x city",
        "City": "city",
        "Oak  Town": "oak ",
        "Fo\N{LATIN SMALL LETTER SHARP S} Shire": "foss",
        " Unknown": None,
        " ": None,
        None: None,
    }
    assert_maps(spark, area_match_name("x"), cases)


def test_population_match_name_strips_all_state_qualifiers(spark):
    cases = {
        "Upper Elm (Qld)": "upper elm",
        "A (Qld) B (Qld) ": "a b",
        "A (QLD)": "a (qld)",
        " ": "",
        None: None,
    }
    assert_maps(spark, population_match_name("x"), cases)


def test_header_normalisation_matches_in_python_and_spark(spark):
    cases = {
        "Age 75+": "age_75plus",
        "Casualty_AgeGroup": "casualty_age_group",
        "ABSArea": "absarea",
        " (Loc) Post-Code\t": "loc_post_code",
        "__Area2Name__": "area2_name",
        "?": "",
    }
    assert {header: column_name(header) for header in cases} == cases
    assert_maps(spark, normalise_header(col("x")), cases)


def test_colliding_column_names_are_rejected(spark):
    with pytest.raises(RejectedDataError, match="crash_year"):
        normalise_column_names(
            create_local_df(spark, [], "`Crash Year` string, CrashYear string")
        )


def test_missing_value_markers_are_matched_before_trimming(spark):
    df = create_local_df(
        spark, [(value,) for value in (*MISSING_VALUES, " NA ", "none")], "x string"
    )
    assert [row.x for row in replace_missing_with_null(df).dropna().collect()] == [
        " NA ",
        "none",
    ]


@pytest.mark.parametrize(
    "data_type, cases",
    [
        (
            "long",
            {
                "3.9": 3,
                "-3.9": -3,
                " +07\t": 7,
                str(2**63 - 1): 2**63 - 1,
                str(2**63): None,
            },
        ),
        (
            "double",
            {
                "-27.5": -27.5,
                "+3 ": 3.0,
                "9" * 400: None,
                "NaN": None,
                "inf": None,
                "1d": None,
            },
        ),
    ],
)
def test_numeric_casts_accept_only_plain_decimal_notation(spark, data_type, cases):
    cases |= dict.fromkeys(
        ["2 approx", "1e3", "-", "", "1,000", "\N{ARABIC-INDIC DIGIT THREE}", None]
    )
    raw_df = create_local_df(spark, [(value,) for value in cases], "x string")
    typed_rows = conform_to_schema(
        raw_df, StructType.fromDDL(f"x {data_type}, absent long")
    ).collect()
    assert [tuple(row) for row in typed_rows] == [
        (value, None) for value in cases.values()
    ]


def test_rounded_ratio_rounds_half_away_from_zero(spark):
    df = create_local_df(
        spark, [(201, 20000), (1, 32), (-1, 32), (1, 0), (None, 5)], "a long, b long"
    )
    assert [row[0] for row in df.select(rounded_ratio("a", "b", 100)).collect()] == [
        1.01,
        3.13,
        -3.13,
        None,
        None,
    ]


def test_row_sum_variants_differ_in_null_handling(spark):
    df = create_local_df(spark, [(1, 2), (1, None), (None, None)], "a long, b long")
    sums = df.select(row_sum(["a", "b"]), row_sum_ignore_nulls(["a", "b"])).collect()
    assert [tuple(row) for row in sums] == [(3, 3), (None, 1), (None, None)]


def test_null_casualty_count_propagates_to_measures(spark):
    rows = [
        crash(casualties=counts)
        for counts in [(1, 2, 3, 4), (1, None, 0, 0), (1, 1, None, 0)]
    ]
    measures = make_crashes_df(spark, rows).select(FSI, WEIGHTED_BURDEN).collect()
    assert [tuple(row) for row in measures] == [(3, 40), (None, None), (2, None)]


def test_bounds_rule_flags_either_coordinate_and_ignores_nan(spark):
    cases = {(137.0, -9.0): False, (154.01, -20.0): True, (None, 0.0): True}
    cases |= {(math.nan, -20.0): None, (None, None): None}
    df = frame(
        spark,
        "crash_locations",
        [crash(crash_longitude=x, crash_latitude=y) for x, y in cases],
    )
    assert [
        row[0] for row in df.select(rules.stray_coordinates(DEFAULTS.bounds)).collect()
    ] == list(cases.values())


def test_strict_json_object_keys_requires_a_single_valid_object(spark):
    invalid_inputs = [
        '{"a": 1} x',
        '{"a": 1}]',
        '{"a": 1}, 2',
        "{}{}",
        "{'a': 1}",
        '{"a": ',
        '[{"a": 1}]',
        "null",
        "",
        None,
    ]
    assert_maps(
        spark,
        strict_json_object_keys("x"),
        {' {"a": null}\n': ["a"], "{}": [], **dict.fromkeys(invalid_inputs)},
    )


def test_timestamps_and_dates_use_utc(spark):
    timestamps = [
        datetime(2026, 1, 31, 23, 5, 0, 999999, UTC),
        datetime(2025, 9, 28, 2, 30, tzinfo=UTC),
    ]
    iso_strings = [timestamp.isoformat(timespec="seconds") for timestamp in timestamps]
    assert (
        evaluate_expression(spark, format_utc_timestamp("x"), timestamps, "timestamp")
        == iso_strings
    )
    assert evaluate_expression(spark, to_utc_date("x"), timestamps, "timestamp") == [
        date(2026, 1, 31),
        date(2025, 9, 28),
    ]


def test_settings_accept_partial_overrides_and_reject_invalid_ones():
    settings = DEFAULTS.updated({"period": {"first": 2018}, "min_fsi": 5})
    assert (settings.period, settings.min_fsi, settings.tiles) == (
        Period(2018, 2024),
        5,
        5,
    )
    with pytest.raises(ValueError):
        DEFAULTS.updated({"period": {"first": 2030}})
    with pytest.raises(TypeError):
        DEFAULTS.updated({"no_such_setting": 1})
