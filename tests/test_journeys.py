"""Cancellation paths, declines in use and time to churn against plain versions."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal

import pytest

from churnframe.plans import journeys, modeling
from churnframe.plans.warehouse import Warehouse
from compare import data_dir


def follows(path: list[set], pattern: tuple) -> bool:
    at = 0
    for wanted in pattern:
        while at < len(path) and not set(wanted) <= path[at]:
            at += 1
        if at == len(path):
            return False
        at += 1
    return True


def plain_patterns(paths: list[list[set]], least: float) -> dict[tuple, int]:
    """Grow patterns item by item, in a new set or in the last one, as long as enough paths follow them."""
    items = sorted({i for path in paths for day in path for i in day})
    found, grown = {}, [()]
    while grown:
        pattern = grown.pop()
        longer = [(*pattern, (i,)) for i in items]
        longer += [(*pattern[:-1], (*pattern[-1], i)) for i in items if pattern and i > pattern[-1][-1]]
        for candidate in longer:
            count = sum(follows(path, candidate) for path in paths)
            if count >= least:
                found[candidate] = count
                grown.append(candidate)
    return found


@pytest.mark.parametrize("folder, share", [("sf0.001", 0.01), ("odd", 0.05)])
def test_paths_equal_a_plain_search(spark, folder, share):
    subs = Warehouse.from_exports(spark, data_dir(folder)).fact_subscriptions
    days = defaultdict(lambda: defaultdict(set))
    for row in subs.where("start_date_clean is not null").collect():
        items = {str(row["monthly_fee_clean"])} if row["monthly_fee_clean"] is not None else set()
        if row["status_clean"] in ("cancelled", "churned") and row["cancellation_reason_clean"] != "unknown":
            items.add(row["cancellation_reason_clean"])
        if items:
            days[row["customer_id"]][row["start_date_clean"]] |= items
    paths = [[d[k] for k in sorted(d)] for d in days.values()]
    found = journeys.cancellation_paths(subs, share).collect()
    got = {tuple(map(tuple, r["pattern"])): r["customers"] for r in found}
    assert len(got) == len(found) and got == plain_patterns(paths, share * len(paths) - 1e-9)


def plain_decline(minutes: list[int]) -> tuple | None:
    """The best cut of a series among all, in exact numbers."""
    n, best = len(minutes), None
    for cut in range(1, n):
        a, b = Decimal(sum(minutes[:cut])) / cut, Decimal(sum(minutes[cut:])) / (n - cut)
        if b < a:
            error = sum((x - a) ** 2 for x in minutes[:cut]) + sum((x - b) ** 2 for x in minutes[cut:])
            if best is None or error < best[0] - Decimal("1e-12"):
                best = (error, cut, a, b)
    if best is None:
        return None
    mean = Decimal(sum(minutes)) / n
    return best[1], float(best[2]), float(best[3]), float(1 - best[0] / sum((x - mean) ** 2 for x in minutes))


def test_declines_equal_a_search_over_all_days(spark):


    rng, start, rows, series = random.Random(4), dt.date(2024, 1, 1), [], {}
    for customer in range(60):
        first = rng.randrange(20)
        minutes = [rng.choice([0, 0, rng.randint(0, 90)]) for _ in range(60 - first)]
        if customer == 0:
            first, minutes = 0, [30] * 25 + [10] * 35
        if customer == 1:
            first, minutes = 0, [5] * 60
        minutes[-1] = minutes[-1] or (1 if customer == 2 else 0)
        series[customer] = first, minutes
        rows += [(customer, start + dt.timedelta(first + k), m or None) for k, m in enumerate(minutes) if m or k == 0 or (customer == 2 and k == 59)]
    rows += [(1, None, 9), (99, start + dt.timedelta(59), 7)]
    usage = spark.createDataFrame(rows, "customer_id int, usage_date_clean date, minutes_used_clean long")
    found = {r["customer_id"]: r for r in journeys.usage_decline_start(usage).collect()}
    want = {c: plain_decline(m) for c, (_, m) in series.items()}
    assert found.keys() == {c for c, w in want.items() if w}
    for customer, row in found.items():
        cut, before, after, explained = want[customer]
        assert row["decline_start"] == start + dt.timedelta(series[customer][0] + cut), customer
        assert tuple(row)[2:] == pytest.approx((before, after, explained))
    assert found[0]["explained"] == 1 and found[0]["decline_start"] == start + dt.timedelta(25)


def test_a_decline_is_found_with_one_sort_by_customer(spark):
    usage = spark.createDataFrame([(1, dt.date(2024, 1, 1), 5)], "customer_id int, usage_date_clean date, minutes_used_clean long")
    plan = journeys.usage_decline_start(usage)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Sort [") == 1 and "Generate" not in plan


def test_time_to_churn_orders_unseen_customers(spark):
    wh = Warehouse.from_exports(spark, data_dir("sf0.01"))
    features = wh.customer_features.checkpoint()
    predicted = {r[0]: r[1] for r in modeling.churn_time_model(wh.dim_customer, features).collect()}
    assert predicted and all(c % 5 == 0 and p > 0 for c, p in predicted.items())
    rows = [r for r in modeling.churn_durations(wh.dim_customer, features).collect() if r["customer_id"] in predicted]
    assert len(rows) == len(predicted)
    known = sorted((r["duration"], r["churned"], predicted[r["customer_id"]]) for r in rows if r["duration"] is not None and r["duration"] >= 1)
    right = pairs = 0.0
    for k, (days, churned, guess) in enumerate(known):
        for other_days, _, other in known[k + 1 :] if churned else ():
            if other_days > days:
                pairs += 1
                right += 1 if guess < other else 0.5 if guess == other else 0
    print("ordered rightly", right / pairs)
    assert right / pairs >= 0.57
    again = modeling.churn_time_model(wh.dim_customer, features).collect()
    assert {r[0]: r[1] for r in again} == predicted
