"""Parsers and formulas. The malformed texts here are made up for the tests."""

from datetime import date, datetime
from decimal import Decimal

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from marquee.functions import dates, metrics, numbers, titles
from marquee.workspace import create_local_df


def apply(spark, function, inputs, data_type="string") -> list:
    df = create_local_df(spark, [(value,) for value in inputs], f"value {data_type}")
    return [row[0] for row in df.select(function("value")).collect()]


def assert_maps(spark, function, cases: dict, data_type="string") -> None:
    assert dict(zip(cases, apply(spark, function, cases, data_type))) == cases


def test_clean_title_removes_tags_and_whitespace(spark):
    cases = {
        "纸鸢（IMAX） (国语)": "纸鸢",
        "The Paper Kite": "ThePaperKite",
        "纸\N{IDEOGRAPHIC SPACE}鸢\xa0\x1f\x85": "纸鸢",
        "A(b(c)d)": "Ad)",
        "A（b)": "A（b)",
        "A(b\nc)": "A(bc)",
        "A(b\rc)": "A",
        "A（b(c）d)": "Ad)",
        "A\N{ZERO WIDTH SPACE}": "A\N{ZERO WIDTH SPACE}",
        "长" * 50_000 + "(" + "x" * 50_000 + ")": "长" * 50_000,
        "(3D)": None,
        "": None,
        None: None,
    }
    assert_maps(spark, titles.clean_title, cases)


def clean_title_reference(title: str) -> str | None:
    """Clean a title one character at a time, without regular expressions."""
    chars, pos = [], 0
    while pos < len(title):
        closing_paren = {"(": ")", "（": "）"}.get(title[pos])
        end = title.find(closing_paren, pos) if closing_paren else -1
        if end >= 0 and "\n" not in title[pos:end]:
            pos = end
        elif not title[pos].isspace():
            chars.append(title[pos])
        pos += 1
    return "".join(chars) or None


@given(
    st.lists(
        st.text("()（）a影 \n\r\t\xa0\N{LINE SEPARATOR}🎬", max_size=12), min_size=60
    )
)
def test_spark_and_python_title_cleaners_match_reference(spark, raw_titles):
    expected = [clean_title_reference(title) for title in raw_titles]
    assert apply(spark, titles.clean_title, raw_titles) == expected
    assert all(
        titles.normalize_film_title(title) == cleaned
        for title, cleaned in zip(raw_titles, expected)
        if cleaned
    )


def test_spark_and_python_title_cleaners_agree_across_code_points(spark):
    all_chars = "".join(chr(code) for code in range(0xD800) if chr(code) not in "()")
    assert apply(spark, titles.clean_title, [all_chars]) == [
        titles.normalize_film_title(all_chars)
    ]


def test_normalize_film_title_rejects_tag_only_title():
    with pytest.raises(ValueError):
        titles.normalize_film_title(" (3D)")


def test_title_tags_are_uppercased_and_deduplicated(spark):
    cases = {
        "片（3D）( 3d )": ["3D"],
        "片(原版, 中字)()": ["原版,中字"],
        "片(é(x)": ["é(X"],
        "片": [],
    }
    assert_maps(spark, titles.title_tags, cases)


def test_export_date_is_null_for_invalid_filenames(spark):
    invalid_filenames = [
        "SessionRevenue_20250732.csv",
        "SessionRevenue_20250229.csv",
        "SessionRevenue_00000101.csv",
        "SessionRevenue_20250722.csv.tmp",
        "SessionRevenue_20250722.csv\n",
        "SessionRevenue_20250722 (1).csv",
        "SessionRevenue_20250722xcsv",
        "sessionrevenue_20250722.csv",
    ]
    valid_cases = {
        dates.format_export_filename(day): day
        for day in (date(2024, 2, 29), date(987, 1, 2))
    }
    assert_maps(
        spark, dates.export_date, valid_cases | dict.fromkeys(invalid_filenames)
    )


def test_show_timestamp_is_null_for_malformed_input(spark):
    malformed = [
        "2025-07-25 24:00:00",
        "2025-07-25 19:30:60",
        "2025-02-30 10:00:00",
        "2025-07-25 19:30",
        "2025-07-25T19:30:00",
        "2025/07/25 19:30:00",
        " 2025-07-25 19:30:00",
        "2025-07-25 19:30:00\n",
        "2025-07-25 19:30:00.5",
        "２０２５-07-25 19:30:00",
        "0000-00-00 00:00:00",
        None,
    ]
    valid_cases = {
        "2025-7-5 6:5:0": datetime(2025, 7, 5, 6, 5),
        # This hour falls in the daylight saving gap of the session time zone.
        "2025-03-09 02:30:00": datetime(2025, 3, 9, 2, 30),
    }
    assert_maps(spark, dates.show_timestamp, valid_cases | dict.fromkeys(malformed))


def test_business_day_starts_at_6am(spark):
    cases = {
        datetime(2025, 7, 25, 5, 59, 59): date(2025, 7, 24),
        datetime(2025, 7, 25, 6): date(2025, 7, 25),
        datetime(2025, 3, 9, 6): date(2025, 3, 9),
        datetime(2025, 11, 2, 5, 30): date(2025, 11, 1),
    }
    assert_maps(spark, dates.business_day, cases, "timestamp_ntz")


@pytest.mark.parametrize("wanted", [[], [date(25, 7, 1), date(1582, 10, 10)]])
def test_is_in_dates_supports_any_century(spark, wanted):
    days = [date(25, 7, 1), date(1582, 10, 10), date(2025, 7, 1)]
    matches = apply(
        spark, lambda column: dates.is_in_dates(column, wanted), days, "date"
    )
    assert matches == [day in wanted for day in days]


def test_wall_clock_seconds_ignores_daylight_saving(spark):
    times = [
        datetime(2025, 3, 9, 1),
        datetime(2025, 3, 9, 2, 30, 0, 1),
        datetime(2025, 3, 9, 4),
    ]
    first, *later = apply(spark, dates.wall_clock_seconds, times, "timestamp_ntz")
    assert [seconds - first for seconds in later] == [Decimal("5400.000001"), 10800]


def test_sheet_date_parses_supported_formats(spark):
    valid = [
        "2025-07-05",
        "2025/7/5",
        "20250705",
        "2025-7-5 8:30\nam",
        "45843",
        "45843.75",
    ]
    malformed = [
        "2025-7/5",
        "2025-13-01",
        "2025-07-05T08",
        "20250705 08",
        "4584",
        "7月5日",
        "",
        None,
    ]
    cases = dict.fromkeys(valid, date(2025, 7, 5)) | dict.fromkeys(malformed)
    assert_maps(spark, dates.sheet_date, cases)


@pytest.mark.parametrize(
    ("parser", "accepted", "refused"),
    [
        (
            numbers.sheet_count,
            {"3.0": 3, "-007": -7},
            ["3.5", "3.", "1,024", "-", "1234567890"],
        ),
        (
            numbers.sheet_yuan,
            {"0.25": 2500, "-0.000001": Decimal("-0.01")},
            ["-", "0.1234567"],
        ),
        (
            numbers.sheet_yuan,
            {"999999999.999999": Decimal("9999999999999.99")},
            ["1e3", " 1"],
        ),
        (numbers.sheet_price, {"-": 0, "49.9": 49.9}, ["--", ".5", "NaN", "１"]),
        (numbers.sheet_percent, {"-": 0, "0.125": 12.5}, ["12%", "+1", "1\n"]),
        (
            numbers.export_count,
            {f"{2**63 - 1}.00": 2**63 - 1, "0" * 50: 0},
            [str(2**63), "1.5"],
        ),
        (
            numbers.export_yuan,
            {"1.5000": Decimal("1.5")},
            ["1.005", "1" + "0" * 16, "¥3"],
        ),
        (
            numbers.export_yuan,
            {"0" * 50 + "2.1" + "0" * 50: Decimal("2.1")},
            ["1.", "- 1"],
        ),
    ],
)
def test_number_parsers_return_exact_value_or_null(spark, parser, accepted, refused):
    assert_maps(spark, parser, accepted | dict.fromkeys([*refused, "", None]))


@given(st.lists(st.integers(-(10**7), 10**7).map(lambda n: n / 1000), min_size=40))
def test_rounding_is_half_even_on_the_scaled_float(spark, prices):
    prices = [40.125, 1.015, *prices]
    rounded = apply(spark, lambda column: metrics.rounded(column, 2), prices, "double")
    assert rounded[:2] == [40.12, 1.01]
    assert rounded == list(np.round(prices, 2))


def test_ceil_div_is_exact(spark):
    pairs = [(7, 2), (-7, 2), (6, 3), (0, 5), (2**60 + 1, 2**30)]
    df = create_local_df(spark, pairs, "a bigint, b bigint")
    actual = df.select(metrics.ceil_div(df.a, df.b)).collect()
    assert [row[0] for row in actual] == [-(-a // b) for a, b in pairs]
