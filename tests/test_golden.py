"""The whole build on the six-customer dataset against hand-derived results."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from pyspark.sql import functions as F

from churnframe.operators.pairs import pair_totals
from churnframe.plans import analytics, profiling, validation
from churnframe.plans.warehouse import Warehouse
from golden import raw_frames, rows_of, SUBSCRIPTIONS

d = dt.date


@pytest.fixture(scope="module")
def wh(spark):
    return Warehouse(raw_frames(spark))


def test_analysis_date(wh):
    assert wh.analysis_date.collect()[0][0] == d(2024, 6, 30)


def test_customer_features(wh):
    got = {r["customer_id"]: tuple(r)[1:] for r in wh.customer_features.collect()}
    ad = d(2024, 6, 30)
    assert got == {
        1: (0, None, ad, 532, 1, 1, D("20.000000000000"), D("60.01"), 3, D("0.3333"), 2, 40, D("20.00"), D("0.5000")),
        2: (0, None, ad, 395, 0, 1, D("9.990000000000"), D("9.99"), 2, D("0.5000"), 1, 0, D("0.00"), D("0.0000")),
        3: (1, d(2024, 5, 30), ad, 150, 0, 1, D("10.000000000000"), D("0.00"), 0, D("0.0000"), 0, 0, D("0.00"), D("0.0000")),
        4: (0, None, ad, 0, 0, 0, D("0E-12"), D("0.00"), 0, D("0.0000"), 0, 0, D("0.00"), D("0.0000")),
        5: (1, d(2023, 12, 31), ad, 546, 1, 2, D("30.000000000000"), D("0.00"), 0, D("0.0000"), 0, 0, D("0.00"), D("0.0000")),
        6: (1, d(2024, 1, 15), ad, 181, 1, 1, D("15.510000000000"), D("0.00"), 0, D("0.0000"), 0, 0, D("0.00"), D("0.0000")),
    }


def test_staged_labels(wh):
    got = sorted(tuple(r) for r in wh.churn_labels_clean.collect())
    assert got == [(1, None, 0), (3, d(2024, 5, 30), 1), (5, None, None)]


def test_churn_labels_skip_customer_without_subscription(wh):
    assert sorted(r["customer_id"] for r in wh.churn_labels.collect()) == [1, 2, 3, 5, 6]


def test_payment_ids_follow_input_order(wh):
    rows = sorted(wh.fact_payments.collect(), key=lambda r: r["payment_id"])
    assert [r["payment_id"] for r in rows] == [1, 2, 3, 4, 5]
    assert [(r["customer_id"], r["payment_date_clean"]) for r in rows] == [
        (1, d(2024, 1, 15)), (1, d(2024, 2, 15)), (1, d(2024, 4, 15)), (2, d(2024, 1, 20)), (2, None),
    ]


def test_inverted_and_open_subscriptions(wh):
    ends = {r["subscription_id"]: r["end_date_clean"] for r in wh.fact_subscriptions.collect()}
    assert len(ends) == 6 and ends[14] is None and ends[15] is None


def test_daily_usage(wh):
    got = sorted(tuple(r) for r in wh.fact_usage_daily.collect())
    assert got == [
        (1, d(2024, 3, 5), 3, 31, 3, "UNKNOWN"),
        (1, d(2024, 3, 25), 1, 9, 1, "TRUE"),
        (2, d(2024, 4, 13), 1, None, 0, "FALSE"),
    ]


def test_plan_kpi(wh):
    got = sorted(tuple(r) for r in wh.churn_rate_by_plan_type.collect())
    assert got == [("basic", 2, 1, D("0.5000")), ("pro", 2, 1, D("0.5000")), ("starter", 1, 1, D("1.0000")), ("unknown", 1, 0, D("0.0000"))]


def test_usage_summary(wh):
    got = sorted(tuple(r) for r in wh.usage_summary.collect())
    assert got == [(d(2024, 3, 1), 40, 1), (d(2024, 4, 1), None, 1)]


def test_revenue_trend(wh):
    got = [tuple(r) for r in wh.revenue_trend().collect()]
    assert got == [
        (d(2024, 1, 1), D("20.00"), 2, D("10.00"), None, None),
        (d(2024, 2, 1), D("20.00"), 1, D("20.00"), D("0.00"), D("0.0")),
        (d(2024, 4, 1), D("20.01"), 1, D("20.01"), D("0.01"), D("0.1")),
    ]


def test_at_risk_is_customer_one(wh):
    assert [r["customer_id"] for r in wh.at_risk_customers().collect()] == [1]


def test_executive_scorecard(wh):
    assert tuple(wh.executive_scorecard().collect()[0]) == (6, 3, 3, D("50.0"), D("301"), D("11.67"), D("14.25"))


def by_first(df):
    return {r[0]: tuple(r)[1:] for r in df.collect()}


def test_channel_reports(wh):
    """Google brought customers 2 (retained) and 5 (churned); halves are rounded away from zero."""
    assert by_first(wh.channel_loyalty())["google"] == (2, D("471"), D("50.0"), D("5.00"))
    assert by_first(wh.channel_performance())["google"] == (2, 1, D("50.0"), D("5.00"), D("20.00"))
    assert sum(r[0] for r in by_first(wh.channel_loyalty()).values()) == 6


def test_churn_profiles(wh):
    assert by_first(wh.churn_profile()) == {
        "Retained": (3, D("309"), D("10.00"), D("23.33"), D("27.8"), D("6.7"), D("1"), D("16.7")),
        "Churned": (3, D("292"), D("18.50"), D("0.00"), D("0.0"), D("0.0"), D("0"), D("0.0")),
    }
    panel = by_first(wh.churn_profile_panel())
    assert (panel["Retained"][2], panel["Churned"][2]) == (D("0.7"), D("1.3"))
    assert {k: v[:2] + v[3:] for k, v in panel.items()} == by_first(wh.churn_profile())


def test_student_churn(wh):
    assert by_first(wh.student_churn()) == {
        "not_student": (2, 1, D("50.0"), D("25.00"), D("10.0")),
        "student": (2, 1, D("50.0"), D("12.75"), D("0.0")),
        "unknown": (2, 1, D("50.0"), D("5.00"), D("0.0")),
    }


def test_at_risk_row(wh):
    row = wh.at_risk_customers().collect()[0].asDict()
    assert row["plan"] == "pro" and row["tenure_days"] == 532 and row["usage_days_count"] == 2
    assert row["late_pmt_pct"] == D("33.3") and row["lifetime_value"] == D("60.01")


def test_pair_sums_keep_twelve_places(spark):
    """A mean fee of 2.0049999996 is below 2.005 and must not be rounded up on the way."""
    left = spark.createDataFrame([(1, "a")], "id int, g string")
    right = spark.createDataFrame([(1, D("2.004999999600"))], "id int, fee decimal(22,12)")
    total = pair_totals(left, right, "id", ["g"], right_measures={"fee": F.col("fee")}).first()
    assert total["fee"] == D("2.004999999600") and total["pairs"] == 1


def test_subscription_features(wh):
    """Customer 5 has an open subscription with an unreadable fee beside a closed one."""
    assert {r["customer_id"]: (r["subscription_count"], r["avg_monthly_fee"], r["has_active_subscription"]) for r in wh.subscription_features.collect()} == {
        1: (1, D("20"), 1), 2: (1, D("9.99"), 0), 3: (1, D("10"), 0), 5: (2, D("30"), 1), 6: (1, D("15.51"), 1)
    }


def test_fee_bands(wh):
    assert by_first(analytics.fee_band_churn(wh.customer_features)) == {
        "under_10": (2, 0, D("0.0"), D("5.00")),
        "10_to_20": (2, 2, D("100.0"), D("0.00")),
        "20_to_30": (1, 0, D("0.0"), D("60.01")),
        "30_to_50": (1, 1, D("100.0"), D("0.00")),
    }


def test_cancellation_reasons(wh):
    got = [tuple(r) for r in wh.cancellation_reasons().collect()]
    assert got == [("high_price", 2, D("66.7")), ("low_usage", 1, D("33.3"))]


def test_validation_suite(wh):
    rows = {(r["table_name"], r["check_name"]): r["result"] for r in validation.validation_suite(wh).collect()}
    assert len(rows) == 24
    assert rows[("payments_clean", "null_customer_id")] == "FAIL — 1 rows"
    informational = [k for k in rows if k[1].startswith("end_before_start (")]
    assert rows[informational[0]] == "1 rows with swapped dates (nulled in core.fact_subscriptions)"
    others = {k: v for k, v in rows.items() if k not in {("payments_clean", "null_customer_id"), informational[0]}}
    assert set(others.values()) == {"PASS"}


def test_double_rounding_in_panels(spark):
    """Six churned of eleven: stored as 0.5455, shown as 54.6, while a single rounding gives 54.5."""
    customers = [{"customer_id": str(i), "plan_type": "pro", "signup_date": "2023-01-01"} for i in range(1, 12)]
    subs = [
        {"subscription_id": str(i), "customer_id": str(i), "start_date": "2023-01-01", "end_date": "2023-02-01" if i <= 6 else "2024-06-30"}
        for i in range(1, 12)
    ]
    wh = Warehouse(raw_frames(spark, {"raw_customers": customers, "raw_subscriptions": subs}))
    assert tuple(wh.plan_churn_panel().collect()[0])[1:] == (11, 6, D("54.6"))
    assert wh.executive_scorecard().collect()[0]["overall_churn_rate_pct"] == D("54.5")


def test_longer_grace_never_adds_churn(spark):
    raw = raw_frames(spark)
    counts = [sum(r["churned"] for r in Warehouse(raw, grace_days=g).churn_labels.collect()) for g in (0, 30, 31, 365)]
    assert counts == sorted(counts, reverse=True)
    assert counts[1] == 3 and counts[2] == 2


def test_golden_subscription_text_is_parsed(wh):
    assert len(rows_of(SUBSCRIPTIONS)) == wh.subscriptions_clean.count()


def test_staging_profile(wh):
    got = {(r["table_name"], r["check_name"]): r["value"] for r in validation.staging_profile(wh).collect()}
    assert got[("customers_clean", "total_rows")] == "6" and got[("customers_clean", "null_age")] == "2"
    assert got[("subscriptions_clean", "min_start")] == "2023-01-01" and got[("subscriptions_clean", "null_end_date")] == "1"
    assert got[("payments_clean", "null_customer_id")] == "1" and got[("payments_clean", "max_date")] == "2024-04-15"
    assert got[("usage_clean", "total_rows")] == "4" and got[("usage_clean", "mobile_dist=TRUE")] == "2"
    assert got[("churn_labels_clean", "churn_flag_dist=1")] == "1"


def test_build_checks(wh):
    got = {(r["table_name"], r["check_name"]): r["value"] for r in validation.build_checks(wh).collect()}
    expected = {
        ("dim_customer", "row_count"): 6, ("dim_customer", "churned=1"): 3, ("dim_customer", "churned=0"): 3,
        ("fact_payments", "row_count"): 5, ("fact_subscriptions", "row_count"): 6, ("churn_labels", "row_count"): 5,
        ("customer_features", "row_count"): 6,
    }
    assert {k: got[k] for k in expected} == expected
    assert all(v == 0 for k, v in got.items() if not k[1].startswith(("row_count", "churned=")))


def test_late_arrivals(wh):
    """Everything landed on 1 July 2024; one payment has no readable date."""
    got = [tuple(r) for r in profiling.late_arrival_report(wh.raw).collect()]
    assert got == [("raw_payments", d(2024, 7, 1), 6, 5, 5, 182), ("raw_usage", d(2024, 7, 1), 4, 4, 4, 118)]


def scans(df) -> int:
    """Table scans in the plan that ran, reused ones not counted."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0].count("FileScan parquet")


def test_checks_read_each_table_once(spark, sample_dir):
    wh = Warehouse.from_exports(spark, sample_dir)
    assert scans(validation.validation_staging_checks(wh)) == 4  # customers, subscriptions, payments and usage
    assert scans(validation.staging_profile(wh)) <= 9


def test_open_ended_and_late_subscriptions(spark):
    subs = [
        {"subscription_id": "1", "customer_id": "1", "start_date": "2024-01-10", "end_date": "9999-12-31"},
        {"subscription_id": "2", "customer_id": "1", "start_date": "2024-02-10", "end_date": "2024-02-19"},
        {"subscription_id": "3", "customer_id": "2", "start_date": "2024-03-01"},
    ]
    wh = Warehouse(raw_frames(spark, {"raw_subscriptions": subs}), analysis_date="2024-06-30")
    assert [tuple(r) for r in analytics.overlapping_subscriptions(wh.fact_subscriptions, wh.analysis_date).collect()] == [(1, 1, 2, 10)]
    # Customer 1 paid on 15 January, 15 February and 15 April, always covered; customer 2 before the first start,
    # with a negative amount, which counts as missing.
    got = [tuple(r) for r in analytics.payments_outside_subscription(wh.dated_payments, wh.fact_subscriptions, wh.analysis_date).collect()]
    assert got == [(d(2024, 1, 1), 2, 1, D("0.00")), (d(2024, 2, 1), 1, 0, D("0.00")), (d(2024, 4, 1), 1, 0, D("0.00"))]
    early = Warehouse(raw_frames(spark, {"raw_subscriptions": subs}), analysis_date="2023-06-30")
    assert analytics.mrr_by_month(early.fact_subscriptions, early.analysis_date).collect() == []
