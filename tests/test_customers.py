"""Customer records and churn tests against plain versions and published tables of the chi-square distribution."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from churnframe.plans import jobs
from churnframe.plans.customers import ATTRIBUTES, LABELS, billing_reconciliation, chi_square_tail, churn_cube, churn_independence_tests, customer_master
from churnframe.plans.warehouse import Warehouse

STAGED = (
    "customer_id int, signup_date_clean date, age_clean int, country_clean string, "
    "marketing_channel_clean string, plan_type_clean string, is_student_clean string"
)


@pytest.fixture(scope="module")
def wh(spark, odd_dir):
    return Warehouse.from_exports(spark, odd_dir)


def test_master_resolves_each_attribute(wh):
    """Most frequent known value, then the smallest; missing only where every row lacks it."""
    rows = defaultdict(list)
    for row in wh.customers_clean.where("customer_id is not null").collect():
        rows[row["customer_id"]].append(row)
    found = {r["customer_id"]: r for r in customer_master(wh.customers_clean).collect()}
    assert found.keys() == rows.keys() and any(r["conflicting_columns"] for r in found.values())
    for customer, lines in rows.items():
        conflicts = 0
        for name in ATTRIBUTES:
            known = Counter(r[name] for r in lines if r[name] not in (None, "unknown", "UNKNOWN"))
            conflicts += len(known) > 1
            best = min(known, key=lambda v: (-known[v], v)) if known else lines[0][name]
            assert found[customer][name] == best, (customer, name)
        assert (found[customer]["source_rows"], found[customer]["conflicting_columns"]) == (len(lines), conflicts)


def test_master_ignores_row_order_and_counts_copies(spark, wh):
    staged = wh.customers_clean
    once = customer_master(staged)
    assert once.exceptAll(customer_master(staged.orderBy(F.desc("age_clean"), "country_clean").repartition(5))).count() == 0
    twice = customer_master(staged.unionAll(staged)).withColumn("source_rows", F.expr("source_rows div 2"))
    assert once.exceptAll(twice).count() == 0
    assert customer_master(spark.createDataFrame([], STAGED)).collect() == []


# Upper five and one percent points of the distribution, from printed tables.
@pytest.mark.parametrize(
    "value, degrees, tail",
    [(3.841, 1, 0.05), (5.991, 2, 0.05), (7.815, 3, 0.05), (9.488, 4, 0.05), (14.067, 7, 0.05), (6.635, 1, 0.01), (20.090, 8, 0.01), (0, 3, 1), (5000, 3, 0), (7, 0, 1)],
)
def test_chi_square_tail(value, degrees, tail):
    assert chi_square_tail(value, degrees) == pytest.approx(tail, abs=2e-5)


def test_independence_tests_equal_sums_over_all_cells(wh):
    dim = wh.dim_customer.select(*LABELS, "churned")
    people = dim.collect()
    found = {r["attribute"]: r for r in churn_independence_tests(dim).collect()}
    doubled = {r["attribute"]: r for r in churn_independence_tests(dim.unionAll(dim)).collect()}
    for name in LABELS:
        cells, values, outcomes = (Counter(map(key, people)) for key in (lambda r: (r[name], r["churned"]), lambda r: r[name], lambda r: r["churned"]))
        expected = {(v, o): values[v] * outcomes[o] / len(people) for v in values for o in outcomes}
        chi = sum((cells[c] - e) ** 2 / e for c, e in expected.items())
        row = found[name]
        assert (row["customers"], row["categories"], row["degrees_of_freedom"]) == (len(people), len(values), len(values) - 1)
        assert row["chi_square"] == pytest.approx(chi) and row["cramers_v"] == pytest.approx((chi / len(people)) ** 0.5)
        assert float(row["p_value"]) == pytest.approx(chi_square_tail(chi, len(values) - 1), abs=1e-6)
        assert doubled[name]["chi_square"] == pytest.approx(2 * chi) and doubled[name]["cramers_v"] == pytest.approx(row["cramers_v"])


def test_independence_without_choice(spark):
    """One outcome, one label or no rows at all leave nothing to test."""
    schema = ", ".join(f"{c} string" for c in LABELS) + ", churned int"
    for rows in ([], [("pro", "DE", "google", "student", 1)] * 3, [("pro", "DE", "google", "student", 0), ("basic", "FR", "other", "unknown", 0)]):
        for row in churn_independence_tests(spark.createDataFrame(rows, schema)).collect():
            assert (row["customers"], row["degrees_of_freedom"], row["chi_square"], row["p_value"], row["cramers_v"]) == (len(rows), 0, 0, 1, 0)


def test_cube_levels_equal_the_kpi_tables(spark, wh):
    cube = churn_cube(wh.dim_customer)
    for name, table in (("plan_type_clean", wh.churn_rate_by_plan_type), ("country_clean", wh.churn_rate_by_country)):
        others = " and ".join(f"{c} = 'ALL'" for c in LABELS if c != name)
        level = cube.where(f"{name} <> 'ALL' and {others}").select(table.columns)
        assert sorted(level.collect()) == sorted(table.collect())


def test_snapshot_adds_up_to_recurring_revenue(spark, odd_dir):
    months = jobs.customer_month_snapshot(spark, odd_dir).groupBy("month").agg(F.sum("active_subscriptions"), F.sum("mrr"))
    assert sorted(map(tuple, months.collect())) == sorted(map(tuple, jobs.mrr_by_month(spark, odd_dir).collect()))


def test_revenue_movement_balances(spark, odd_dir):
    rows = jobs.mrr_movement_by_month(spark, odd_dir).collect()
    assert [(r["month"], r["closing_mrr"]) for r in rows] == [(r["month"], r["mrr"]) for r in jobs.mrr_by_month(spark, odd_dir).collect()]
    for row in rows:
        _, opening, new, back, up, down, lost, closing = row
        assert closing == opening + new + back + up - down - lost and min(row[1:]) >= 0
    assert all(a["closing_mrr"] == b["opening_mrr"] for a, b in zip(rows, rows[1:]))


def test_reconciliation_bills_all_recurring_revenue(spark, wh, odd_dir):
    rows = jobs.billing_reconciliation(spark, odd_dir)
    assert [(r["month"], r["billed_mrr"]) for r in rows.collect()] == [(r["month"], r["mrr"]) for r in jobs.mrr_by_month(spark, odd_dir).collect()]
    payments = wh.dated_payments
    repeated = billing_reconciliation(wh.fact_subscriptions, payments.unionAll(payments), wh.analysis_date)
    assert repeated.collect() == rows.collect()
    unpaid = billing_reconciliation(wh.fact_subscriptions, payments.limit(0), wh.analysis_date).collect()
    assert all(r["unpaid_customers"] == r["billed_customers"] and r["unpaid_mrr"] == r["billed_mrr"] for r in unpaid)
