"""A six-customer dataset, made up for the tests, with hand-derived expected outputs.

Its rows exercise the churn grace boundary, open and inverted subscriptions,
ambiguous usage dates, unparsable amounts and repeated flags.
"""

from __future__ import annotations

import csv
import io

from churnframe.sources.raw import RAW_COLUMNS, bind_raw

CUSTOMERS = """customer_id,signup_date,age,country,marketing_channel,plan_type,is_student
C001,15/01/2023,34, Germany ,Insta,PRO,no
2,2023-06-01,abc,fr,google_ads,basic,Y
3,01-02-2024,22,Spain,, basic ,t
4,,,,tv,gold,
5,2023-01-01,41,de,Google,pro,0
6,2024-01-01,29,UK,linkedin ads,starter,yes
"""

SUBSCRIPTIONS = """subscription_id,customer_id,start_date,end_date,status,cancellation_reason,renewal_count,monthly_fee
10,1,2023-01-15,30/06/2024,active,,3,$20.00
11,2,2023-06-01,31-05-2024,cancelled,Too expensive,-1,"9,99"
12,3,2024-02-01,2024-05-30,churned,lack of use,0,10
13,5,2023-01-01,2023-12-31,Cancelled,too expensive,1,30
14,5,2024-01-01,,active,N/A,x,free
15,6,2024-03-01,2024-01-15,cancelled,,2,15.505
"""

PAYMENTS = """customer_id,payment_date,amount,currency,payment_method,late_payment_flag
1,2024-01-15,20.00,eur,cc,no
1,15/02/2024,20,EUR,PayPal,t
1,15-04-2024,20.005,usd,bank transfer,
2,2024-01-20,-9.99,,cash,1
2,soon,9.99,eur,,0
n/a,2024-01-01,99,eur,cc,0
"""

USAGE = """customer_id,usage_date,logins,minutes_used,core_features_used,is_mobile_user
1,2024-03-05,1,10.5,2,y
1,05/03/2024,2,20,1,
1,03/25/2024,1,9,1,TRUE
2,13-04-2024,1,-5,0,f
"""

CHURN_LABELS = """customer_id,churn_date,churn_flag
1,,0
3,30-05-2024,yes
5,31/12/2023,TRUE
"""

TEXTS = {
    "raw_customers": CUSTOMERS,
    "raw_subscriptions": SUBSCRIPTIONS,
    "raw_payments": PAYMENTS,
    "raw_usage": USAGE,
    "raw_churn_labels": CHURN_LABELS,
}


def rows_of(text: str) -> list[dict]:
    """Parse the CSV text; an empty field is NULL."""
    return [{k: (v if v != "" else None) for k, v in row.items()} for row in csv.DictReader(io.StringIO(text))]


def raw_frames(spark, overrides: dict[str, list[dict]] | None = None):
    """The golden exports as DataFrames; ``overrides`` replaces a table's rows."""
    frames = {}
    for table, text in TEXTS.items():
        rows = (overrides or {}).get(table, rows_of(text))
        cols = RAW_COLUMNS[table]
        schema = ", ".join(f"{c} string" for c in cols)
        df = spark.createDataFrame([tuple(r.get(c) for c in cols) for r in rows], schema)
        if table in ("raw_payments", "raw_usage"):
            from pyspark.sql import functions as F

            df = df.withColumn("loaded_at", F.lit("2024-07-01 02:00:00").cast("timestamp_ntz"))
        frames[table] = bind_raw(df, table)
    return frames
