"""Value-level tests for the cleansing rules."""

from __future__ import annotations

from datetime import date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql.functions import array

from starloom.functions import dates, measures, text
from starloom.plans import silver
from tests.support import create_df, collect_tuples


def assert_maps(spark, data_type: str, expr, cases: dict) -> None:
    df = create_df(spark, [(value,) for value in cases], f"value {data_type}")
    assert dict(collect_tuples(df.select("value", expr))) == cases


def test_decode_ignores_only_case_and_surrounding_spaces(spark):
    cases = {
        "F": "Female",
        " m ": "Male",
        "Male": "n/a",
        "M\t": "n/a",
        "\xa0F": "n/a",
        "": "n/a",
        None: "n/a",
    }
    assert_maps(spark, "string", text.decode("value", silver.CRM_GENDERS), cases)


def test_unknown_countries_pass_through_trimmed(spark):
    cases = {
        "de": "Germany",
        " USA ": "United States",
        " frAnce ": "frAnce",
        "DE\r": "DE\r",
        "  ": "n/a",
        None: "n/a",
    }
    assert_maps(spark, "string", text.canonicalize("value", silver.COUNTRIES), cases)


def test_composite_keys_split_at_a_fixed_position(spark):
    cases = {
        "BI-RB-R-1 ": ["BI_RB", "R-1 "],
        "bi-rbXr1": ["bi_rb", "r1"],
        "BI-": ["BI_", ""],
        None: [None, None],
    }
    assert_maps(spark, "string", array(*text.split_key("value", 5)), cases)


def test_strip_prefix_removes_one_leading_occurrence(spark):
    cases = {
        "NASX ": "X ",
        "nasNASX": "NASX",
        " NASX": " NASX",
        "NAS": "",
        "NA": "NA",
        None: None,
    }
    assert_maps(spark, "string", text.strip_prefix("value", "NAS"), cases)


def test_has_padding_checks_only_leading_spaces_by_default(spark):
    cases = {
        " a": [True, True],
        "a ": [False, True],
        "  ": [False, True],
        "\ta": [False, False],
        None: [None, None],
    }
    assert_maps(
        spark,
        "string",
        array(text.has_padding("value"), text.has_padding("value", "both")),
        cases,
    )


def test_coalesce_known_returns_first_known_value(spark):
    rows = [
        ("Male", "Female", "Male"),
        ("n/a", "Female", "Female"),
        (None, "Male", "Male"),
        ("n/a", None, "n/a"),
    ]
    df = create_df(spark, rows, "crm string, erp string, wanted string")
    assert (
        collect_tuples(df.select("crm", "erp", text.coalesce_known("crm", "erp")))
        == rows
    )


def parse_yyyymmdd(number: int | None) -> date | None:
    digits = str(number)
    try:
        return (
            date(int(digits[:4]), int(digits[4:6]), int(digits[6:]))
            if len(digits) == 8
            else None
        )
    except ValueError:
        return None


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parse_int_date_matches_python_reference(spark, ansi):
    years = [999, 1000, 1582, 1900, 2000, 2023, 2024, 9999, 10000]
    numbers = [
        None,
        0,
        -1,
        -20240101,
        2**31 - 1,
        -(2**31),
        *(y * 10_000 + mmdd for y in years for mmdd in range(1400)),
    ]
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", ansi)
    assert_maps(
        session,
        "int",
        dates.parse_int_date("value"),
        {number: parse_yyyymmdd(number) for number in numbers},
    )


@pytest.mark.parametrize("number", [20230231, -2023011, 99999999])
def test_strict_date_parsing_raises_on_invalid_date(spark, number):
    with pytest.raises(PySparkException, match=f"{dates.INVALID_DATE_MESSAGE}{number}"):
        create_df(spark, [(number,)], "value int").select(
            dates.parse_int_date("value", "error")
        ).collect()


def test_strict_date_parsing_returns_null_for_wrong_length(spark):
    cases = {
        20240229: date(2024, 2, 29),
        0: None,
        1234: None,
        202401011: None,
        -20230101: None,
        None: None,
    }
    assert_maps(spark, "int", dates.parse_int_date("value", "error"), cases)


def test_completed_years_increments_on_anniversary(spark):
    cases = {
        date(2000, 3, 1): 25,
        date(2000, 3, 2): 24,
        date(2000, 2, 29): 25,
        date(2025, 3, 1): 0,
        None: None,
    }
    assert_maps(spark, "date", dates.completed_years("value", date(2025, 3, 1)), cases)


def test_timestamp_ntz_literal_ignores_session_time_zone(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
    timestamp = datetime(2026, 1, 1, 0, 30)
    assert collect_tuples(
        session.range(1).select(dates.timestamp_ntz_literal(timestamp))
    ) == [(timestamp,)]


def test_amount_and_price_are_repaired_from_source_values(spark):
    # Source amount, quantity and price, followed by the expected amount, standard price and consistent price.
    cases = [
        (100, 2, 50, 100, 50, 50),
        (None, 2, 50, 100, 50, 50),
        (0, 2, 50, 100, 0, 50),
        (-100, 2, 50, 100, -50, 50),
        (100, 2, -50, 100, -50, 50),
        (101, 2, None, 101, 50, 50),
        (-7, 2, None, None, -3, None),
        (100, 0, None, 100, None, None),
        (100, None, 50, 100, 50, 50),
        (100, -2, 50, -100, 50, 50),
        (-(2**31), -1, -(2**31), -(2**31), 2**31, 2**31),
    ]
    sales_df = create_df(
        spark, [case[:3] for case in cases], "amount int, quantity int, price int"
    )
    prices = [
        measures.derive_price(*sales_df.columns, rule)
        for rule in ("standard", "consistent")
    ]
    assert (
        collect_tuples(
            sales_df.select("*", measures.repair_amount(*sales_df.columns), *prices)
        )
        == cases
    )


INTEGERS = st.none() | st.integers(-3, 6) | st.integers(-(2**31), 2**31 - 1)


@settings(max_examples=20, deadline=None, database=None)
@given(st.lists(st.tuples(INTEGERS, INTEGERS, INTEGERS), min_size=20, max_size=60))
def test_consistency_check_does_not_overflow_on_32_bit_values(spark, rows):
    sales_df = create_df(spark, rows, "amount int, quantity int, price int")
    expected = [
        (None in row or min(row) <= 0 or row[0] != row[1] * row[2],) for row in rows
    ]
    assert (
        collect_tuples(sales_df.select(measures.is_inconsistent(*sales_df.columns)))
        == expected
    )


def test_unknown_options_raise_value_error(spark):
    with pytest.raises(ValueError, match="on_invalid"):
        dates.parse_int_date("value", "ignore")
    with pytest.raises(ValueError, match="rule"):
        measures.derive_price("a", "q", "p", "cheapest")
    with pytest.raises(ValueError, match="sides"):
        text.has_padding("value", "inner")
