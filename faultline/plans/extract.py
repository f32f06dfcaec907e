"""The dashboard as one long table, for BI tools that filter instead of running code.

Every visual is there once for all rows and once for each value of its page's
slicer. All of it comes from rollups with a row per group, so the number of slicer
values does not change how often the facts are read.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultline.plans import dashboard, views
from faultline.sources.warehouse import materialize

SELECTION = "selection"
LABELS = ("label_1", "label_2", "label_3")
ENGINEER = ("engineer_name", "region", "team")


def for_each_value(rows: DataFrame, slicer: str) -> DataFrame:
    """`rows` with the slicer value that selects each; NULL is never selected."""
    return rows.where(F.col(slicer).isNotNull()).withColumn(SELECTION, F.col(slicer))


def as_measures(page: int, visual: str, keys: Sequence[str], rows: DataFrame) -> DataFrame:
    """One row per row of a visual and measure. Without a selection column, it is NULL."""
    nothing = F.lit(None).cast("string")
    labels = [F.col(k) for k in keys] + [nothing] * (len(LABELS) - len(keys))
    measures = [c for c in rows.columns if c not in (*keys, SELECTION)]
    wide = rows.select(
        F.lit(page).cast("bigint").alias("page"), F.lit(visual).alias("visual"),
        (F.col(SELECTION) if SELECTION in rows.columns else nothing).alias(SELECTION),
        *[value.alias(name) for name, value in zip(LABELS, labels)], *[F.col(m).cast("double").alias(m) for m in measures])
    return wide.unpivot(["page", "visual", SELECTION, *LABELS], measures, "measure", "value")


def dashboard_extract(tables: dict[str, DataFrame]) -> DataFrame:
    """All visuals under every slicer value: page, visual, selection (NULL for all rows),
    label_1 to label_3 (the visual's key columns), measure and value.

    `tables` holds the three facts, dim_customers, dim_engineers and dim_date. The
    monthly order trend has no slicer.
    """
    t = tables
    spark = t["fact_orders"].sparkSession
    orders = materialize(views.SLA_COMPLIANCE.rollup_frame(
        spark, fact_orders=t["fact_orders"], dim_customers=t["dim_customers"]))
    faults = materialize(views.REPEAT_FAULT_RATE.rollup_frame(
        spark, fact_fault_tickets=t["fact_fault_tickets"], dim_customers=t["dim_customers"]))
    scorecard = materialize(dashboard.engineer_scorecard(t["fact_fault_tickets"], t["dim_engineers"]))
    visits = materialize(dashboard.visit_completion_by_engineer(t["fact_engineer_visits"], t["dim_engineers"]))

    def as_they_are(rows: DataFrame, *_: str) -> DataFrame:
        return rows  # an engineer's row already belongs to one team

    sliced = [
        (1, "sla_kpis", (), views.SLA_COMPLIANCE.finish_frame(spark, orders), "region", dashboard.kpis_from_view),
        (1, "sla_compliance_by_region", ("region",), orders, "region", dashboard.compliance_by_region_from_rollup),
        (1, "orders_vs_breaches_by_type", ("order_type",), orders, "region", dashboard.orders_vs_breaches_from_rollup),
        (2, "engineer_scorecard", ENGINEER, scorecard, "team", as_they_are),
        (2, "visit_completion_by_engineer", ENGINEER, visits, "team", as_they_are),
        (3, "repeat_rate_by_region", ("region",), faults, "customer_type", dashboard.repeat_rate_from_rollup),
        (3, "faults_by_customer_type", ("customer_type",), faults, "customer_type", dashboard.faults_by_type_from_rollup),
    ]
    parts = [as_measures(3, "order_trend_by_type", ("year_month", "order_type"),
                         dashboard.order_trend_by_type(t["fact_orders"], t["dim_date"]))]
    for page, visual, keys, rows, slicer, summarise in sliced:
        parts += [as_measures(page, visual, keys, summarise(rows)),
                  as_measures(page, visual, keys, summarise(for_each_value(rows, slicer), SELECTION))]
    return reduce(DataFrame.unionByName, parts)
