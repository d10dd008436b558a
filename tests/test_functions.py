"""Tests for column expressions on handwritten edge cases. The malformed serials and names are synthetic."""

from __future__ import annotations

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from tests.building import make_dataframe
from toolcast.functions import accounts, dates, devices, orders, serials
from toolcast.periods import Calendar, month_start, reload_cutoff


def assert_expression_cases(spark, schema, cases, *expressions):
    """Check each case: a tuple of inputs matching `schema`, followed by the expected value of each expression."""
    input_df = make_dataframe(
        spark, schema, [case[: -len(expressions)] for case in cases]
    )
    assert [tuple(row) for row in input_df.select("*", *expressions).collect()] == cases


def test_entered_serials_are_cleaned_in_three_steps(spark):
    hex_serial = b"ABC123DEF456".hex().upper()
    finalise_only_cases = {
        hex_serial: "ABC123DEF456",
        hex_serial[:-3]: None,
        b"AB-CD.EF GH".hex().upper(): "ABCDEFGH",
        b"ABC123DEF45\n".hex().upper(): None,
        "2D" * 10: "",
        "00" * 10: None,
        "ZZ" * 10: None,
        "FF" * 12: None,
        "12345678901": None,
        "12345678901\t": "12345678901\t",
        "": None,
        None: None,
    }
    cases = [
        ("used ab 12", "USEDAB12", "USEDAB12", None),
        ("US ED 123456789012", "123456789012", "123456789012", "123456789012"),
        ("ABC-123456789012", "ABC-123456789012", "ABC123456789", "ABC123456789"),
        ("ABCD-123456789012", "ABCD-123456789012", "123456789012", "123456789012"),
        ("123456789012-AB", "123456789012-AB", "123456789012", "123456789012"),
        ("-123456789012", "-123456789012", "123456789012", "123456789012"),
        ("AB-CD-123456789012", "AB-CD-123456789012", "CD", None),
        ("12345.789012x", "12345.789012X", "12345789012X", "12345789012X"),
        ("12345678901é", "12345678901É", "12345678901É", "12345678901É"),
        *(
            (text, text, text, adjusted)
            for text, adjusted in finalise_only_cases.items()
        ),
    ]
    cleaned = serials.clean_raw_serial("entered")
    extracted = serials.extract_serial(cleaned)
    assert_expression_cases(
        spark,
        "entered string",
        cases,
        cleaned,
        extracted,
        serials.finalise_serial(extracted),
    )


def test_device_ids_decode_only_to_standard_serials(spark):
    cases = [
        (b"abz123def456".hex(), "abz123def456", "ABZ123DEF456"),
        (b"ABC123DEF456\n".hex(), "ABC123DEF456\n", None),
        (b"ABC".hex(), "ABC", None),
        ("", "", None),
        *((invalid_id, None, None) for invalid_id in ("414", "4G", "éé", "C328", None)),
    ]
    assert_expression_cases(
        spark,
        "id string",
        cases,
        serials.decode_hex("id"),
        serials.decode_device_serial("id"),
    )


def test_parse_base_model_returns_first_match_in_search_order(spark):
    cases = [
        ("verus/Zeus", "ZEUS", 1),
        ("modis (was triton)", "TRITON", 2),
        ("Kit P1000", "P1000", 4),
        ("eems348", "ZEUS", 1),
        ("EEMS348 ", "SOLUS", 3),
        (None, "SOLUS", 3),
    ]
    model = devices.parse_base_model("platform")
    assert_expression_cases(
        spark, "platform string", cases, model, devices.model_tier(model)
    )


def test_updates_are_plausible_in_release_year_and_following_year(spark):
    cases = [
        ("18.4.1", date(2018, 1, 1), "2018.4", True, True),
        ("18.4", date(2019, 12, 31), "2018.4", True, True),
        ("18.2", date(2020, 1, 1), "2018.2", True, False),
        ("18,4", date(2017, 12, 31), "2018,4", False, False),
        ("BETA", date(2018, 1, 1), "20BETA", False, None),
    ]
    code = devices.release_code("bundle")
    expressions = (
        devices.release_name(code),
        devices.is_regular_release(code),
        devices.is_plausible_update(code, "day"),
    )
    assert_expression_cases(spark, "bundle string, day date", cases, *expressions)


def test_age_at_keeps_only_valid_technician_ages(spark):
    ages = {
        "2000-05-02": 19,
        "2002-05-01T08:00": 18,
        "2002-05-02": 0,
        "1919-05-02": 100,
        "1919-05-01": 0,
    }
    ages |= {
        "19800101": 40,
        "01/02/1980": 0,
        "+1980-01-0": 0,
        "2041-01-01": 0,
        "": 0,
        None: 0,
    }
    ordered_at = datetime(2020, 5, 1)
    cases = [(ordered_at, 4, birthdate, age) for birthdate, age in ages.items()]
    cases += [(ordered_at, 3, "1980-01-01", -1), (ordered_at, None, "1980-01-01", -1)]
    age = accounts.age_at("ordered", accounts.parse_birthdate_key("born"))
    assert_expression_cases(
        spark, "ordered timestamp_ntz, custtypeid int, born string", cases, age
    )


def test_is_real_customer_in_lenient_and_strict_modes(spark):
    cases = [
        ("Ada", "Lee", True, True),
        ("Ada", None, True, False),
        ("cash", "cash", True, False),
        ("Walk-in cash", "Lee", True, False),
        ("Walk-in cash", None, False, False),
        (None, None, False, False),
    ]
    expressions = (accounts.is_real_customer(), accounts.is_real_customer(strict=True))
    assert_expression_cases(spark, "name1 string, name2 string", cases, *expressions)


def test_owner_purchases_are_credited_to_shop_account(spark):
    cases = [
        ("me", 4, 157, "shop", "shop", "shop", 1),
        ("me", 4, 157, None, "me", None, 1),
        ("me", 4, None, "shop", "me", "shop", 0),
        ("me", 3, 157, "parent", "me", "me", 1),
        ("me", None, 1, "shop", "me", None, 0),
    ]
    expressions = (
        accounts.credited_account(),
        accounts.shop_account(),
        accounts.shop_owner_flag(),
    )
    assert_expression_cases(
        spark,
        "clientguid string, custtypeid int, positiontypeid int, shopref string",
        cases,
        *expressions,
    )


def test_short_catalog_lines_give_empty_codes(spark):
    cases = [
        ("DIPF07x", "DI", "PF", "07"),
        ("DIP", "DI", "P", ""),
        (None, None, None, None),
    ]
    assert_expression_cases(spark, "line string", cases, *orders.product_codes("line"))


def test_parse_date_prefix_accepts_only_valid_iso_dates(spark):
    invalid_dates = (
        "2021-02-29",
        "2021-2-3",
        "2021-2-3 10:00",
        " 2021-02-03",
        "2021",
        "0000-01-01",
        "",
        None,
    )
    cases = [
        ("2020-02-29T23:59", date(2020, 2, 29)),
        *((text, None) for text in invalid_dates),
    ]
    assert_expression_cases(
        spark, "text string", cases, dates.parse_date_prefix("text")
    )


def test_epoch_milliseconds_are_interpreted_as_utc(spark):
    cases = [
        (-1, 1969),
        (0, 1970),
        (1293839999999, 2010),
        (1293840000000, 2011),
        (2**63 - 1, None),
    ]
    cases += [
        (-62135596800000, 1),
        (-62135596800001, None),
        (253402300799999, 9999),
        (253402300800000, None),
    ]
    assert_expression_cases(
        spark,
        "ms bigint",
        cases,
        F.when(dates.is_valid_epoch_ms("ms"), dates.year_from_epoch_ms("ms")),
    )


def test_month_arithmetic_crosses_year_boundaries():
    assert reload_cutoff(date(2023, 1, 31)) == date(2022, 12, 1)
    assert month_start(date(2022, 12, 5), 1) == date(2023, 1, 1)


@pytest.mark.parametrize(("run_day", "last_month"), [(1, 5), (2, 6), (30, 6)])
def test_labelled_calendar_excludes_horizon_ending_on_run_date(run_day, last_month):
    assert Calendar.labelled(date(2023, 6, run_day)).last == date(2022, last_month, 1)
