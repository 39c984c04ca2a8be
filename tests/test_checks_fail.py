"""Each data-quality check passes on the six-customer dataset and fails on the input that breaks it."""

from __future__ import annotations

import pytest

from churnframe.operators.quality import key_report
from churnframe.plans import validation
from churnframe.plans.warehouse import Warehouse
from golden import CUSTOMERS, PAYMENTS, SUBSCRIPTIONS, USAGE, raw_frames, rows_of


def results(spark, overrides):
    wh = Warehouse(raw_frames(spark, overrides))
    suite = {(r["table_name"], r["check_name"]): r["result"] for r in validation.validation_suite(wh).collect()}
    keys = {r["table_name"]: r["passed"] for r in validation.primary_key_check(wh).collect()}
    return suite, keys


def failing(suite) -> set:
    return {k for k, v in suite.items() if v is not None and v.startswith("FAIL")}


BASELINE_FAILURES = {("payments_clean", "null_customer_id")}


def with_row(text: str, row: dict) -> list[dict]:
    return rows_of(text) + [row]


CASES = {
    "customer with id n/a": (
        {"raw_customers": with_row(CUSTOMERS, {"customer_id": "n/a", "signup_date": "2023-01-01"})},
        {("customers_clean", "null_customer_id"), ("dim_customer", "null_pk")},
        {"dim_customer", "customer_features"},
    ),
    "customer with id 001": (
        {"raw_customers": with_row(CUSTOMERS, {"customer_id": "001", "signup_date": "2023-01-01"})},
        {("dim_customer", "duplicate_pk"), ("customer_features", "duplicate_pk")},
        {"dim_customer", "customer_features"},
    ),
    "subscription without id": (
        {"raw_subscriptions": with_row(SUBSCRIPTIONS, {"subscription_id": " ", "customer_id": "1", "start_date": "2023-02-01"})},
        {("subscriptions_clean", "null_subscription_id")},
        {"fact_subscriptions"},
    ),
    "subscription id repeated": (
        {"raw_subscriptions": with_row(SUBSCRIPTIONS, {"subscription_id": "10", "customer_id": "1", "start_date": "2023-02-01"})},
        {("fact_subscriptions", "duplicate_pk")},
        {"fact_subscriptions"},
    ),
    "subscription without customer": (
        {"raw_subscriptions": with_row(SUBSCRIPTIONS, {"subscription_id": "16", "customer_id": "", "start_date": "2023-02-01"})},
        {("subscriptions_clean", "null_customer_id")},
        {"churn_labels"},
    ),
    "usage without customer": (
        {"raw_usage": with_row(USAGE, {"customer_id": None, "usage_date": "2024-03-05", "minutes_used": "1"})},
        {("usage_clean", "null_customer_id")},
        set(),
    ),
    "usage with an unreadable date": (
        {"raw_usage": with_row(USAGE, {"customer_id": "1", "usage_date": "soon", "minutes_used": "1"})},
        set(),
        {"fact_usage_daily"},
    ),
    "payment of an unknown customer": (
        {"raw_payments": with_row(PAYMENTS, {"customer_id": "99", "payment_date": "2024-01-01", "amount": "1"})},
        {("fact_payments", "orphan_customer_id")},
        set(),
    ),
    "subscription of an unknown customer": (
        {"raw_subscriptions": with_row(SUBSCRIPTIONS, {"subscription_id": "17", "customer_id": "99", "start_date": "2023-02-01"})},
        {("fact_subscriptions", "orphan_customer_id")},
        set(),
    ),
    "usage of an unknown customer": (
        {"raw_usage": with_row(USAGE, {"customer_id": "99", "usage_date": "2024-03-05", "minutes_used": "1"})},
        {("fact_usage_daily", "orphan_customer_id")},
        set(),
    ),
    "signup before 2015": (
        {"raw_customers": [dict(r, signup_date="2014-12-31") if r["customer_id"] == "2" else r for r in rows_of(CUSTOMERS)]},
        {("customers_clean", "signup_date_range")},
        set(),
    ),
    "signup after the analysis date": (
        {"raw_customers": [dict(r, signup_date="2024-07-01") if r["customer_id"] == "2" else r for r in rows_of(CUSTOMERS)]},
        {("customer_features", "negative_tenure")},
        set(),
    ),
}


def test_golden_dataset_passes(spark):
    suite, keys = results(spark, {})
    assert failing(suite) == BASELINE_FAILURES
    assert all(keys.values())


@pytest.mark.parametrize("case", sorted(CASES))
def test_broken_input_fails_its_checks(spark, case):
    overrides, checks, key_tables = CASES[case]
    suite, keys = results(spark, overrides)
    assert failing(suite) - BASELINE_FAILURES == checks
    assert {t for t, ok in keys.items() if not ok} == key_tables


def test_signup_range_message_names_the_range(spark):
    rows = [dict(r, signup_date="2014-12-31") if r["customer_id"] == "2" else r for r in rows_of(CUSTOMERS)]
    suite, _ = results(spark, {"raw_customers": rows})
    assert suite[("customers_clean", "signup_date_range")] == "FAIL — range: 2014-12-31 to 2024-02-01"


def test_keys_are_spread_before_they_are_counted(spark):
    rows = spark.createDataFrame([(1, "a"), (1, "a"), (None, "a"), (None, None), (None, None), (2, "b")], "id int, part string")
    # The same holds for a table that comes spread by its keys.
    for table in (rows, rows.groupBy("id", "part").count()):
        plan = key_report(table, ["id", "part"])._jdf.queryExecution().executedPlan().toString()
        assert "REPARTITION_BY_NUM" in plan
    assert tuple(key_report(rows, ["id", "part"]).first()) == (3, 2, False)
