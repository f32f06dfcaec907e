"""Loading, refreshing, publishing and merging in a versioned warehouse."""

from __future__ import annotations

import tempfile
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from faultline.plans import refresh
from faultline.schemas import FACT_ORDERS, SchemaMismatch
from faultline.sources.export import describe_columns, read_table
from faultline.sources.warehouse import Warehouse
from tests.conftest import data_dir, normalise
from tests.edge_data import edge_tables


def new_warehouse(spark, database):
    return Warehouse(spark, tempfile.mkdtemp(prefix="wh-", dir="/tmp"), database=database)


def orders(spark, n):
    rows = [(f"ORD{i:06d}", "CUST00001", None, None, 20240101, "Repair", "Completed", 2, 1, False)
            for i in range(n)]
    return spark.createDataFrame(rows, FACT_ORDERS)


def test_load_replaces_rows_and_reports_count(spark):
    wh = new_warehouse(spark, "t_load")
    assert wh.load("fact_orders", orders(spark, 5)).collect()[0].row_count == 5
    assert wh.load("fact_orders", orders(spark, 3)).collect()[0].row_count == 3
    assert wh.read("fact_orders").count() == 3
    assert spark.table("t_load.fact_orders").count() == 3


def test_repeated_rows_stay_repeated(spark):
    wh = new_warehouse(spark, "t_repeat")
    twice = orders(spark, 2).unionByName(orders(spark, 2))
    wh.load("fact_orders", twice)
    assert wh.read("fact_orders").count() == 4


def test_uncommitted_version_is_ignored(spark):
    wh = new_warehouse(spark, "t_partial")
    wh.load("fact_orders", orders(spark, 4))
    # A later write that stopped before committing: its folder has no commit marker.
    broken = Path(wh.location) / "fact_orders" / "v000000002"
    broken.mkdir()
    (broken / "part-00000.parquet").write_bytes(b"not parquet")
    assert wh.read("fact_orders").count() == 4
    wh.load("fact_orders", orders(spark, 2))
    assert wh.current_version("fact_orders") == 3
    assert wh.read("fact_orders").count() == 2


def test_load_rejects_other_types(spark):
    wh = new_warehouse(spark, "t_types")
    bad = orders(spark, 1).withColumn("order_date_id", F.col("order_date_id").cast("int"))
    with pytest.raises(SchemaMismatch):
        wh.load("fact_orders", bad)
    assert wh.current_version("fact_orders") is None


def test_refresh_checks_every_schema_before_writing(spark):
    wh = new_warehouse(spark, "t_refresh_bad")
    tables = edge_tables(spark)
    tables["dim_exchanges"] = spark.createDataFrame([], "exchange_id string, exchange_name string, region string")
    with pytest.raises(SchemaMismatch):
        wh.refresh(tables)
    assert all(wh.current_version(n) is None for n in ("dim_date", "dim_customers", "fact_orders"))


def test_refresh_twice_equals_once_and_views_follow_reloads(spark):
    wh = new_warehouse(spark, "t_refresh")
    tables = edge_tables(spark)
    tables["dim_exchanges"] = spark.createDataFrame([], "exchange_id string, exchange_name string, region string, "
                                                        "city string")
    first = normalise(wh.refresh(tables).collect())
    assert first == normalise(wh.refresh(tables).collect())
    assert dict(first)["dim_date"] == 731
    published = {r.view_name: r.row_count for r in wh.publish_views().collect()}
    assert published == {"vw_sla_compliance": 3, "vw_engineer_fault_performance": 3, "vw_monthly_order_trend": 5,
                         "vw_engineer_visit_performance": 2, "vw_repeat_fault_rate": 3}
    # Reload the orders only: the published view reads the new content without republishing.
    wh.load("fact_orders", tables["fact_orders"].filter("order_type = 'Upgrade'"))
    assert spark.table("t_refresh.vw_sla_compliance").count() == 1
    assert normalise(wh.publish_views().collect()) == normalise(
        [(n, 1 if n in ("vw_sla_compliance", "vw_monthly_order_trend") else c) for n, c in published.items()])


def test_upsert_keeps_delivered_rows_and_is_idempotent(spark):
    wh = new_warehouse(spark, "t_upsert")
    loaded = orders(spark, 3).unionByName(orders(spark, 1))
    wh.load("fact_orders", loaded)
    delivery = orders(spark, 5).filter("order_id >= 'ORD000002'").withColumn("status", F.lit("Cancelled"))
    delivery = delivery.unionByName(delivery)
    merged = normalise(wh.upsert("fact_orders", delivery, "order_id").select("order_id", "status").collect())
    assert merged == [("ORD000000", "Completed"), ("ORD000001", "Completed"), ("ORD000002", "Cancelled"),
                      ("ORD000003", "Cancelled"), ("ORD000004", "Cancelled")]
    again = normalise(wh.upsert("fact_orders", delivery, "order_id").select("order_id", "status").collect())
    assert again == merged


def test_reporting_refresh_writes_twenty_objects(spark):
    wh = new_warehouse(spark, "t_reporting")
    export = str(data_dir() / "sf0.001")
    report = refresh.reporting_refresh(wh, refresh.source_tables(spark, export)).collect()
    kinds = [r.kind for r in report]
    assert (kinds.count("table"), kinds.count("view"), kinds.count("dataset")) == (7, 5, 8)
    counts = {r.object_name: r.row_count for r in report}
    assert counts["sla_kpis"] == 1
    assert wh.read("sla_kpis").count() == 1
    assert counts["fact_orders"] == read_table(spark, export, "fact_orders").count()
    for view in ("vw_sla_compliance", "vw_engineer_fault_performance", "vw_monthly_order_trend",
                 "vw_engineer_visit_performance", "vw_repeat_fault_rate"):
        assert counts[view] == spark.table(wh.table_name(view)).count(), view


def test_read_table_fails_on_missing_column_or_other_type(spark):
    folder = tempfile.mkdtemp(prefix="export-", dir="/tmp")
    orders(spark, 2).drop("status").write.parquet(f"{folder}/fact_orders.parquet")
    orders(spark, 2).withColumn("sla_breached", F.lit("no")).write.parquet(f"{folder}/fact_fault_tickets.parquet")
    with pytest.raises(SchemaMismatch, match="missing column status"):
        read_table(spark, folder, "fact_orders")
    with pytest.raises(SchemaMismatch):
        read_table(spark, folder, "fact_fault_tickets")


def test_schema_listing_names_spark_types(spark):
    listing = describe_columns(spark, str(data_dir() / "sf0.001"))
    rows = {(r.table_name, r.column_name): (r.ordinal_position, r.data_type) for r in listing.collect()}
    assert len(rows) == 42
    assert rows[("fact_orders", "order_date_id")] == (5, "bigint")
    assert rows[("fact_fault_tickets", "resolution_time_hours")] == (8, "double")
    assert rows[("fact_orders", "sla_breached")] == (10, "boolean")


def test_rewritten_table_is_checked_again(spark):
    folder = tempfile.mkdtemp(prefix="export-", dir="/tmp")
    path = f"{folder}/fact_orders.parquet"
    orders(spark, 3).write.parquet(path)
    assert read_table(spark, folder, "fact_orders").count() == 3
    orders(spark, 3).withColumn("sla_target_days", F.lit("two")).write.mode("overwrite").parquet(path)
    with pytest.raises(SchemaMismatch):
        read_table(spark, folder, "fact_orders")


def test_catalog_resyncs_from_storage(spark):
    wh = new_warehouse(spark, "t_sync_a")
    wh.load("fact_orders", orders(spark, 4))
    wh.load("fact_orders", orders(spark, 6))
    # Another catalog database over the same storage, as a new session would see it.
    other = Warehouse(spark, wh.location, database="t_sync_b")
    other.sync_catalog()
    assert spark.table("t_sync_b.fact_orders").count() == 6
    assert other.current_version("fact_orders") == 2
