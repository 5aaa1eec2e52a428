"""Tests for column functions against Python's datetime and hand-written cases. All malformed input is synthetic."""

from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from ledgerfold.days import month_start, month_starts, merge_trailing_ranges
from ledgerfold.functions.births import birth_date
from ledgerfold.functions.dates import (
    as_day,
    as_instant,
    to_utc_datetime,
    parse_day,
    parse_instant,
    utc_day,
)
from ledgerfold.functions.day_bits import (
    count_set_days,
    day_range_mask,
    bitmap_column_names,
)
from ledgerfold.functions.fields import narrowest_type, parse_field, split_fields
from ledgerfold.functions.totals import pooled_mean, round_to_cents, total
from tests.support import assert_rows, make_df, instant


def assert_maps(spark, column_fn, cases: dict, dtype: str = "string") -> None:
    input_df = make_df(spark, f"value {dtype}", [(value,) for value in cases])
    assert_rows(input_df.select("value", column_fn(F.col("value"))), cases.items())


def make_date_or_none(year: int, month: int, day: int) -> date | None:
    try:
        return date(year, month, day)
    except ValueError:
        return None


@pytest.mark.parametrize("pivot", [None, 54])
def test_parse_day_matches_python_dates_for_full_century(spark, pivot):
    cases = {
        f"{yy:02}{month:02}{day:02}": make_date_or_none(
            yy + (1900 if pivot and yy >= pivot else 2000), month, day
        )
        for yy in range(100)
        for month in range(14)
        for day in range(33)
    }
    assert_maps(spark, lambda col: parse_day(col, pivot), cases)


def test_parse_day_requires_exactly_six_ascii_digits(spark):
    malformed = [
        None,
        "",
        "?",
        "60412",
        " 251218",
        "251218 ",
        "251218\n",
        "2025-12-09",
        "+51218",
        "２５１２１８",
    ]
    assert_maps(spark, parse_day, dict.fromkeys(malformed))


def test_parse_instant_is_strict_and_uses_utc(spark):
    cases = {
        "250309 02:30:00": instant("2025-03-09 02:30:00"),
        "991231 23:59:59": instant("2099-12-31 23:59:59"),
        **dict.fromkeys(
            [
                "250229 00:00:00",
                "250101 24:00:00",
                "250101 23:59:60",
                "250101 1:02:03",
                "250101",
            ]
        ),
    }
    assert_maps(spark, parse_instant, cases)


@pytest.mark.parametrize(
    "stored",
    [
        "'030506'",
        "30506",
        "DATE '2003-05-06'",
        "TIMESTAMP '2003-05-06 01:00:00Z'",
        "TIMESTAMP_NTZ '2003-05-06 23:00'",
    ],
)
def test_as_day_returns_same_date_for_each_input_type(spark, stored):
    df = spark.sql(f"SELECT {stored} AS date")
    assert_rows(df.select(as_day(df, "date")), [(date(2003, 5, 6),)])


def test_naive_timestamps_are_treated_as_utc_even_in_dst_gap(spark):
    df = spark.sql(
        "SELECT TIMESTAMP_NTZ '2025-03-09 02:30:00.000001' AS moment, DATE '2025-03-09' AS day"
    )
    expected = (instant("2025-03-09 02:30:00.000001"), instant("2025-03-09"))
    assert_rows(df.select(as_instant(df, "moment"), as_instant(df, "day")), [expected])


def test_utc_day_rounds_down_before_and_after_epoch(spark):
    timestamps = [
        instant("1969-12-31 23:59:59.999999"),
        instant("2025-12-31 23:59:59.999999"),
        instant("2026-01-01"),
    ]
    assert_maps(spark, utc_day, {ts: ts.date() for ts in timestamps}, "timestamp")


def test_to_utc_datetime_accepts_dates_and_naive_or_aware_datetimes():
    aware_datetime = datetime(2026, 1, 1, 2, tzinfo=timezone(timedelta(hours=2)))
    assert (
        to_utc_datetime(date(2026, 1, 1))
        == to_utc_datetime(datetime(2026, 1, 1))
        == to_utc_datetime(aware_datetime)
        == instant("2026-01-01")
    )


def test_birth_date_decodes_month_offset_only_when_enabled(spark):
    base_cases = {
        "540101/0412": date(1954, 1, 1),
        "530101": date(2053, 1, 1),
        "705013": None,
        "706313": None,
    }
    offset_cases = {"706213": date(1970, 12, 13), "005229": date(2000, 2, 29)}
    assert_maps(spark, birth_date, base_cases | dict.fromkeys(offset_cases))
    assert_maps(
        spark,
        lambda col: birth_date(col, raised_months=True),
        base_cases | offset_cases,
    )


def test_split_fields_respects_quotes_and_keeps_empty_fields(spark):
    cases = {
        '1;"a;b"; c ': ["1", "a;b", " c "],
        ';"";': ["", "", ""],
        "": [""],
        '";";";;"': [";", ";;"],
    }
    assert_maps(spark, split_fields, cases)


@pytest.mark.parametrize(
    ("kind", "cases"),
    [
        (
            "int",
            {
                "-007": -7,
                "2147483648": None,
                "+1": None,
                " 1": None,
                "1.0": None,
                "": None,
            },
        ),
        (
            "double",
            {
                "-1.50": -1.5,
                "3": 3.0,
                "1e3": None,
                "NaN": None,
                "1,5": None,
                "1.": None,
            },
        ),
        ("string", {" a ": " a ", "": None}),
    ],
)
def test_parse_field_is_stricter_than_a_cast(spark, kind, cases):
    assert_maps(spark, lambda col: parse_field(col, kind), cases)


def test_narrowest_type_widens_at_type_boundaries(spark):
    cases = {
        "-2147483648": "int",
        "2147483648": "bigint",
        "9223372036854775808": "double",
        "1.5": "double",
        "250101 00:00:00": "timestamp",
        "250229 00:00:00": "string",
    }
    assert_maps(spark, narrowest_type, cases)


def test_aggregates_default_to_zero_without_values(spark):
    df = make_df(spark, "amount double, n bigint", [(None, 0)])
    assert_rows(
        df.agg(total("amount"), total("n", lit(False)), pooled_mean("amount", "n")),
        [(0.0, 0, 0.0)],
    )


def test_round_to_cents_normalizes_negative_zero(spark):
    rounded_df = make_df(spark, "amount double", [(-1e-12,), (0.1 + 0.2,)]).select(
        round_to_cents(F.col("amount"))
    )
    assert sorted(str(value) for (value,) in rounded_df.collect()) == ["0.0", "0.3"]


def test_day_range_masks_span_bitmap_word_boundaries(spark):
    bitmap_cols = bitmap_column_names(130)
    starts = range(-35, 135)
    ends = (0, 63, 64, 129)
    masks_df = make_df(spark, "first int", [(start,) for start in starts]).withColumns(
        {
            name: day_range_mask(F.col("first"), word_index, 31)
            for word_index, name in enumerate(bitmap_cols)
        }
    )
    expected = [
        (start, *(sum(0 <= start + day <= end for day in range(31)) for end in ends))
        for start in starts
    ]
    assert_rows(
        masks_df.select("first", *(count_set_days(bitmap_cols, end) for end in ends)),
        expected,
    )


def test_calendar_helpers():
    assert month_starts(date(2025, 11, 2), date(2026, 1, 1)) == [
        date(2025, 12, 1),
        date(2026, 1, 1),
    ]
    assert month_start(date(2026, 1, 31), -13) == date(2024, 12, 1)
    date_ranges = merge_trailing_ranges(
        [date(2025, 1, 20), date(2025, 1, 8), date(2025, 1, 5)], days=2
    )
    assert date_ranges == [
        (date(2025, 1, 3), date(2025, 1, 8)),
        (date(2025, 1, 18), date(2025, 1, 20)),
    ]
