import re
import unicodedata
from datetime import datetime, timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from rxmirror.analytics.products import milligrams, shelf_life_months
from rxmirror.functions.casts import parse_integer, parse_time
from rxmirror.functions.rows import fingerprint
from rxmirror.functions.text import (
    address_with_country,
    normalized_words,
    shingles,
    split_list,
)
from rxmirror.functions.times import floor_time, seconds_between
from rxmirror.session import overriding
from tests.helpers import evaluate_expression, make_df


def assert_maps(spark, func, expected, data_type="string"):
    actual = evaluate_expression(spark, func(col("value")), list(expected), data_type)
    assert dict(zip(expected, actual, strict=True)) == expected


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parse_integer(spark, ansi):
    valid = {"12": 12, " 12\t\n": 12, "+007": 7, "12.7": 12, "-3.9": -3, "-0.5": 0}
    boundaries = {
        "2147483647.9": 2147483647,
        "-2147483648": -2147483648,
        "2147483648": None,
    }
    invalid = dict.fromkeys(
        [None, "", "abc", "1e3", "12.", ".5", "1 2", "١٢", "\x0b1", "9" * 40]
    )
    with overriding(spark, {"spark.sql.ansi.enabled": ansi}):
        assert_maps(spark, parse_integer, valid | boundaries | invalid)


@pytest.mark.parametrize("session_zone", ["UTC", "America/New_York"])
def test_parse_time(spark, session_zone):
    valid = {
        "2025-03-01": datetime(2025, 3, 1),
        "2025-03-09T02:30:00": datetime(2025, 3, 9, 2, 30),
        "2025-03-01T10:00:00.5Z": datetime(2025, 3, 1, 10, 0, 0, 500000),
        "2025-03-01T06:59:59.1234569+07:00": datetime(2025, 2, 28, 23, 59, 59, 123456),
        "2024-02-29T23:45:00-00:30": datetime(2024, 3, 1, 0, 15),
        "1500-01-01T00:00:00.9999999": datetime(1500, 1, 1, 0, 0, 0, 999999),
    }
    invalid = [
        None,
        "",
        "01/03/2025",
        "2025-02-29",
        "2025-3-1",
        "2025-03-01Z",
        "2025-03-01\n",
    ]
    invalid += ["2025-03-01 10:00:00", "2025-03-01T10:00", "2025-03-01T24:00:00"]
    invalid += [
        "2025-03-01T10:00:00.",
        "2025-03-01T10:00:00+0700",
        "2025-03-01T10:00:00+07:60",
    ]
    with overriding(spark, {"spark.sql.session.timeZone": session_zone}):
        assert_maps(spark, parse_time, valid | dict.fromkeys(invalid))


@pytest.mark.parametrize("zone", ["+07:00", "Asia/Ho_Chi_Minh"])
def test_source_zone_applies_only_to_timestamps_without_offset(spark, zone):
    expected = {
        "2025-03-01": datetime(2025, 2, 28, 17),
        "2025-03-01T10:00:00": datetime(2025, 3, 1, 3),
        "2025-03-01T10:00:00.25": datetime(2025, 3, 1, 3, 0, 0, 250000),
        "2025-03-01T10:00:00Z": datetime(2025, 3, 1, 10),
        "2025-03-01T10:00:00+01:00": datetime(2025, 3, 1, 9),
    }
    assert_maps(spark, lambda text: parse_time(text, zone), expected)


def test_timestamp_arithmetic_ignores_daylight_saving(spark):
    expected_floors = {
        datetime(2025, 3, 9, 2, 59): datetime(2025, 3, 9, 2, 30),
        datetime(1969, 12, 31, 23, 59, 59, 1): datetime(1969, 12, 31, 23, 30),
    }
    day = lit(timedelta(days=1))
    with overriding(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        assert_maps(
            spark,
            lambda t: floor_time(t, timedelta(minutes=30)),
            expected_floors,
            "timestamp_ntz",
        )
        expected_seconds = dict.fromkeys(expected_floors, 86400)
        assert_maps(
            spark,
            lambda t: seconds_between(t - day, t),
            expected_seconds,
            "timestamp_ntz",
        )


def test_address_with_country(spark):
    expected = {
        ("Hà Nội", "Việt Nam"): "Hà Nội, Việt Nam",
        ("Hà Nội, Việt Nam", "Việt Nam"): "Hà Nội, Việt Nam",
        ("Pune, INDIA", "India"): "Pune, INDIA, India",
        ("Indiana Road", "India"): "Indiana Road",
        ("Pune", ""): "Pune",
        ("", "India"): ", India",
        ("Pune", None): "Pune",
        (None, "India"): "India",
        (None, None): None,
    }
    assert_maps(
        spark,
        lambda pair: address_with_country(pair[0], pair[1]),
        expected,
        "array<string>",
    )


def test_split_list_trims_whitespace_and_drops_blank_elements(spark):
    expected = {
        None: [],
        " ;\t;": [],
        "a b ;\n;A;a b": ["a b", "A", "a b"],
        "\xa0": ["\xa0"],
    }
    assert_maps(spark, split_list, expected)


def test_parses_strength_and_shelf_life(spark):
    strengths = {"5mg": 5.0, "2,5 G": 2500.0, "500  mcg": 0.5}
    assert_maps(
        spark,
        milligrams,
        strengths | dict.fromkeys([None, "5%", "10mg/5ml", "mg", "1.2.3g"]),
    )
    shelf_lives = {
        " 36 tháng": 36.0,
        "2,5 NĂM": 30.0,
        "3years": 36.0,
        "1. năm": 1.0,
        "24; 2 năm": 24.0,
    }
    assert_maps(
        spark, shelf_life_months, shelf_lives | dict.fromkeys([None, "", "ba năm"])
    )


def plain_words(text):
    base_chars = (
        c
        for c in unicodedata.normalize("NFD", text)
        if unicodedata.category(c)[0] != "M"
    )
    return re.findall("[a-z0-9]+", "".join(base_chars).lower().replace("đ", "d"))


def test_accent_folding_matches_nfd_for_characters_stable_since_unicode_3_2(spark):
    legacy_category = unicodedata.ucd_3_2_0.category
    stable_chars = (
        c
        for c in map(chr, range(0x20000))
        if legacy_category(c) == unicodedata.category(c)
    )
    texts = [
        f"a{char}b"
        for char in stable_chars
        if legacy_category(char) not in ("Cn", "Cs")
    ]
    assert evaluate_expression(spark, normalized_words("value"), texts) == list(
        map(plain_words, texts)
    )


@settings(max_examples=5, deadline=None)
@given(st.lists(st.text("ab😀\ń", max_size=7), min_size=20, max_size=40))
def test_shingles_count_code_points(spark, texts):
    actual = evaluate_expression(spark, shingles(col("value"), 3), texts)
    assert list(map(sorted, actual)) == [
        sorted({t[i : i + 3] for i in range(len(t) - 2)}) for t in texts
    ]


def test_fingerprint_distinguishes_nulls_and_column_boundaries(spark):
    pairs = [
        ("a", None),
        (None, "a"),
        ("a", ""),
        ("", "a"),
        ("ab", "c"),
        ("a", "bc"),
        (None, None),
    ]
    df = make_df(spark, "x string, y string", pairs * 2)
    assert df.select(fingerprint(["x", "y"])).distinct().count() == len(pairs)
