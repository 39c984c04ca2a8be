"""Jobs without reference SQL, checked against brute-force versions that compare every pair.

The brute-force SQL runs in DuckDB on the small samples only: it joins every
subscription with every other of the same customer or every month, which the
jobs themselves avoid.
"""

from __future__ import annotations

import math

import pytest

from churnframe.plans import jobs
from compare import data_dir, diff

FOLDERS = ["sf0.001", "odd"]

BRUTE_FORCE = {
    "mrr_by_month": """
, months AS (SELECT CAST(unnest(generate_series(
      (SELECT CAST(date_trunc('month', min(start_date_clean)) AS DATE) FROM fact_subscriptions),
      (SELECT CAST(date_trunc('month', analysis_date) AS DATE) FROM analysis_date), INTERVAL 1 MONTH)) AS DATE) AS month)
SELECT m.month, count(s.customer_id) AS active_subscriptions, CAST(coalesce(sum(s.monthly_fee_clean), 0) AS DECIMAL(20,2)) AS mrr
FROM months m LEFT JOIN fact_subscriptions s
  ON s.start_date_clean IS NOT NULL AND s.start_date_clean <= m.month AND (s.end_date_clean IS NULL OR s.end_date_clean >= m.month)
GROUP BY m.month
""",
    "overlapping_subscriptions": """
, cov AS (SELECT customer_id, subscription_id, start_date_clean AS s, coalesce(end_date_clean, (SELECT analysis_date FROM analysis_date)) AS e
          FROM fact_subscriptions WHERE subscription_id IS NOT NULL AND start_date_clean IS NOT NULL)
SELECT a.customer_id, a.subscription_id AS subscription_id_a, b.subscription_id AS subscription_id_b,
       CAST(max(least(a.e, b.e) - greatest(a.s, b.s) + 1) AS INTEGER) AS overlap_days
FROM cov a JOIN cov b ON a.customer_id = b.customer_id AND a.subscription_id < b.subscription_id
WHERE greatest(a.s, b.s) <= least(a.e, b.e)
GROUP BY 1, 2, 3
""",
    "reactivated_customers": """
, dated AS (SELECT * FROM fact_subscriptions WHERE start_date_clean IS NOT NULL)
SELECT DISTINCT r.customer_id, r.subscription_id, max(e.end_date_clean) AS previous_end, r.start_date_clean AS start_date,
       CAST(r.start_date_clean - max(e.end_date_clean) AS INTEGER) AS gap_days
FROM dated r JOIN dated e ON e.customer_id = r.customer_id AND e.start_date_clean < r.start_date_clean
GROUP BY r.customer_id, r.subscription_id, r.start_date_clean, r.end_date_clean, r.status_clean, r.cancellation_reason_clean,
         r.renewal_count_clean, r.monthly_fee_clean
HAVING count(*) = count(e.end_date_clean) AND r.start_date_clean - max(e.end_date_clean) > 30
""",
    "payments_outside_subscription": """
SELECT CAST(date_trunc('month', p.payment_date_clean) AS DATE) AS month, count(*) AS payments,
       count(*) FILTER (WHERE NOT covered) AS uncovered,
       CAST(coalesce(sum(p.amount_clean) FILTER (WHERE NOT covered), 0) AS DECIMAL(20,2)) AS uncovered_amount
FROM (SELECT p.*, EXISTS (SELECT 1 FROM fact_subscriptions s CROSS JOIN analysis_date a
                          WHERE s.customer_id = p.customer_id AND s.start_date_clean IS NOT NULL
                            AND p.payment_date_clean BETWEEN s.start_date_clean AND coalesce(s.end_date_clean, a.analysis_date)) AS covered
      FROM fact_payments p WHERE p.payment_date_clean IS NOT NULL) p
GROUP BY 1
""",
    "plan_changes_by_month": """
, rows AS (SELECT DISTINCT customer_id, start_date_clean, subscription_id, monthly_fee_clean FROM fact_subscriptions
           WHERE start_date_clean IS NOT NULL AND monthly_fee_clean IS NOT NULL),
linked AS (SELECT *, lag(monthly_fee_clean) OVER (PARTITION BY customer_id ORDER BY start_date_clean, subscription_id NULLS LAST, monthly_fee_clean) AS prev
           FROM rows)
SELECT CAST(date_trunc('month', start_date_clean) AS DATE) AS month,
       count(*) FILTER (WHERE monthly_fee_clean > prev) AS upgrades,
       count(*) FILTER (WHERE monthly_fee_clean < prev) AS downgrades,
       count(*) FILTER (WHERE monthly_fee_clean = prev) AS unchanged
FROM linked WHERE prev IS NOT NULL GROUP BY 1
""",
}


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_active_customers_within_five_percent(spark, folder):
    path = data_dir(folder)
    got = {r[0]: r[1] for r in jobs.approx_monthly_active_customers(spark, path).collect()}
    exact = {r[0]: r[2] for r in jobs.usage_summary(spark, path).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[m] - exact[m]) <= 0.05 * exact[m] for m in exact)


def _allowed(values: list, q: float):
    n = len(values)
    lo = max(1, min(n, math.floor((q - 0.01) * n)))
    hi = max(1, min(n, math.ceil((q + 0.01) * n)))
    return set(values[lo - 1 : hi])
