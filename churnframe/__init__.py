"""Subscription churn analytics on Spark.

The package turns five messy text exports of a subscription business
(customers, subscriptions, payments, product usage and supplied churn records)
into a layered warehouse:

* ``staging``: typed, cleaned copies of every export line,
* ``core``: the customer dimension and the subscription, payment and daily
  usage fact tables,
* ``analytics``: derived churn labels, per-customer features and KPI tables,

plus business reports, dashboard datasets, data-quality checks, incremental
and streaming loaders and a few models.  Everything is expressed with the
DataFrame API so that Catalyst plans it and the work spreads over a cluster.

Entry points for every job live in :mod:`churnframe.plans.jobs`; the layered
build is :class:`churnframe.plans.build.Warehouse`.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
