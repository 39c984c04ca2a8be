"""Value cases for every cleaning rule, including blanks, spaces and odd spellings."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from churnframe.functions import cleaning as C
from churnframe.functions import vocabulary as V


def apply(spark, rule, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(rule(F.col("v"))).collect()]


def test_ids(spark):
    values = ["C-0042", "12.0", "-5", "n/a", None, "", "   ", " 42 ", "c_42", "99999999999", "１２"]
    assert apply(spark, C.clean_id, values) == [42, 120, 5, None, None, None, None, 42, 42, None, None]


def test_dates(spark):
    values = ["2024-03-05", "05-03-2024", "05/03/2024", "5/3/2024", "2024/03/05", "2024-03-05 10:00",
              "31/02/2024", "12-25-2024", "soon", "0000-00-00", None, "", " 2024-03-05 ", "2024-03-05\n"]
    d = dt.date(2024, 3, 5)
    assert apply(spark, C.clean_date, values) == [d, d, d, None, None, None, None, None, None, None, None, None, d, None]


def test_dash_only_dates(spark):
    def rule(c):
        return C.clean_date(c, C.DASH_DATE_FORMATS)

    assert apply(spark, rule, ["05-03-2024", "05/03/2024"]) == [dt.date(2024, 3, 5), None]


def test_ambiguous_usage_dates(spark):
    values = ["25/03/2024", "03/25/2024", "03/04/2024", "13/13/2024", "2024-03-25", "25-03-2024", "3/25/2024"]
    assert apply(spark, C.clean_ambiguous_date, values) == [
        dt.date(2024, 3, 25), dt.date(2024, 3, 25), dt.date(2024, 4, 3), None, dt.date(2024, 3, 25), dt.date(2024, 3, 25), None,
    ]


def test_integers(spark):
    assert apply(spark, C.clean_integer, ["34", "999", "34.0", "-1", "abc", None, " 7 ", "99999999999"]) == [
        34, 999, None, None, None, None, 7, None,
    ]


def test_floored_integers(spark):
    assert apply(spark, C.clean_floored_integer, ["3", "-2", "1.5", "+1", "x", None, "-99999999999"]) == [
        3, 0, None, None, None, None, None,
    ]


def test_rounded_counts(spark):
    assert apply(spark, C.clean_rounded_count, ["2.5", "2.49", "-5", ".5", "1e3", "12", None, "2.0"]) == [
        3, 2, None, None, None, 12, None, 2,
    ]


def test_amounts(spark):
    assert apply(spark, C.clean_amount, ["20", "12.345", "-9.99", "$5", "9,99", "24.995", None, "99999999.995"]) == [
        Decimal("20.00"), Decimal("12.35"), None, None, None, Decimal("25.00"), None, None,
    ]


def test_money(spark):
    values = ["$19.99", "19,99 €", "1,234", "-9.99", "1e3", "1,234.56", "Rs. 20", ".5", "free", "EUR 24.99", None]
    assert apply(spark, C.clean_money, values) == [
        Decimal("19.99"), Decimal("19.99"), Decimal("1.23"), Decimal("9.99"), Decimal("13.00"), None,
        None, None, None, Decimal("24.99"), None,
    ]


@pytest.mark.parametrize(
    "mapping,blank,other,cases",
    [
        (V.COUNTRY, V.COUNTRY_BLANK, V.COUNTRY_OTHER,
         {"Germany": "DE", " germany ": "DE", "gb": "OTHER", " DE": "OTHER", "": "UNKNOWN", None: "UNKNOWN", "Italy": "IT"}),
        (V.MARKETING_CHANNEL, V.MARKETING_CHANNEL_BLANK, V.MARKETING_CHANNEL_OTHER,
         {"Insta": "instagram", "instagram": "other", "Instagram Ads": "instagram", "unkwn": "unknown", None: "unknown", "tv": "other"}),
        (V.PLAN_TYPE, V.PLAN_TYPE_BLANK, V.PLAN_TYPE_OTHER, {"PRO": "pro", " basic ": "basic", "gold": "unknown", None: "unknown"}),
        (V.IS_STUDENT, V.IS_STUDENT_BLANK, V.IS_STUDENT_OTHER, {"Y": "student", "t": "unknown", "0": "not_student", None: "unknown"}),
        (V.STATUS, V.STATUS_BLANK, V.STATUS_OTHER, {"Cancelled": "cancelled", "canceled": "other", "": "unknown", "paused": "other"}),
        (V.CANCELLATION_REASON, V.CANCELLATION_REASON_BLANK, V.CANCELLATION_REASON_OTHER,
         {"N/A": "unknown", "unknown": "other", "Too expensive": "high_price", None: "unknown", "Other": "other"}),
        (V.PAYMENT_METHOD, V.PAYMENT_METHOD_BLANK, V.PAYMENT_METHOD_OTHER,
         {"CC": "credit_card", "bank transfer": "bank_transfer", "cash": "other", None: "unknown", "PayPal": "paypal"}),
    ],
)
def test_categories(spark, mapping, blank, other, cases):
    def rule(c):
        return C.map_category(c, mapping, blank, other)

    assert apply(spark, rule, list(cases)) == list(cases.values())


def test_flags(spark):
    values = ["T", "maybe", "yes", "N", "0", None, " y ", ""]
    assert apply(spark, C.map_flag, values) == ["TRUE", "UNKNOWN", "TRUE", "FALSE", "FALSE", "UNKNOWN", "TRUE", "UNKNOWN"]


def test_churn_flags_are_case_sensitive(spark):
    assert apply(spark, C.map_churn_flag, ["true", "TRUE", "Yes", "1", "n", "?", None]) == [1, None, None, 1, 0, None, None]


def test_codes(spark):
    assert apply(spark, C.clean_code, ["eur", "$", "", None, " usd "]) == ["EUR", "$", "UNKNOWN", "UNKNOWN", "USD"]


def test_invalid_values_raise_on_request(spark):
    df = spark.createDataFrame([("31/02/2024",)], "v string")
    with pytest.raises(Exception):
        df.select(C.clean_date(F.col("v"), on_invalid="error")).collect()
