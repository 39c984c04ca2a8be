"""Reading exports: CSV by header with every column as text, quoted fields unescaped."""

from __future__ import annotations

import os
import tempfile

from churnframe.plans.profiling import raw_duplicate_rows
from churnframe.sources.raw import RAW_COLUMNS, read_exports
from golden import TEXTS, raw_frames
from compare import normalize


def test_csv_exports_read_like_the_text(spark):
    folder = tempfile.mkdtemp(prefix="csv-exports-")
    for table, text in TEXTS.items():
        body = text
        if table in ("raw_payments", "raw_usage"):
            lines = text.strip().splitlines()
            body = "\n".join([lines[0] + ",loaded_at"] + [line + ",2024-07-01 02:00:00" for line in lines[1:]]) + "\n"
        with open(os.path.join(folder, f"{table}.csv"), "w") as fh:
            fh.write(body)
    from_csv = read_exports(spark, folder, fmt="csv")
    expected = raw_frames(spark)
    for table in TEXTS:
        assert from_csv[table].columns == expected[table].columns
        assert dict(from_csv[table].dtypes)["customer_id"] == "string"
        got = normalize([tuple(r) for r in from_csv[table].collect()])
        want = normalize([tuple(r) for r in expected[table].collect()])
        assert got == want, table


def test_quoted_comma_stays_one_field(spark):
    folder = tempfile.mkdtemp(prefix="csv-exports-")
    for table, text in TEXTS.items():
        with open(os.path.join(folder, f"{table}.csv"), "w") as fh:
            fh.write(text if table not in ("raw_payments", "raw_usage") else text.strip().splitlines()[0] + ",loaded_at\n")
    subs = read_exports(spark, folder, fmt="csv")["raw_subscriptions"]
    fee = subs.where("subscription_id = '11'").first()["monthly_fee"]
    assert fee == "9,99"


def test_repeated_lines_are_told_from_similar_ones(spark):
    raw = raw_frames(spark)
    lines = [("1", None, "1:2"), ("1", None, "1:2"), ("1", "", "1:2"), (None, "1", "1:2"), ("1", "1:2", None), ("11", ":2", None), ("-", None, None), (None, "-", None)]
    schema = ", ".join(f"{c} string" for c in RAW_COLUMNS["raw_churn_labels"])
    raw["raw_churn_labels"] = spark.createDataFrame(lines, schema)
    counts = {r["table_name"]: tuple(r)[1:] for r in raw_duplicate_rows(raw).collect()}
    assert counts["raw_churn_labels"] == (8, 7, 1)


def test_lines_are_spread_before_they_are_counted(spark):
    plan = raw_duplicate_rows(raw_frames(spark))._jdf.queryExecution().executedPlan().toString()
    # Read from the bottom: the first step after the lines are read deals them out, and only then are they counted.
    steps = [line for line in plan.splitlines() if "Exchange" in line or "Aggregate" in line]
    assert len(steps) == 30 and all("REPARTITION_BY_NUM" in step for step in steps[5::6])
