"""Hand-worked cases: late files, replaced checkpoints, uneven part files, the network
walk, key checks, ticket building, published views and kept versions. All rows are made up."""

from __future__ import annotations

import os
import tempfile
import time

import pytest

from faultline import jobs
from faultline.operators import builders, hierarchy, quality
from faultline.operators.calendar import build_calendar
from faultline.operators.windows import occurrence_number
from faultline.plans import operations, views
from faultline.schemas import SOURCE_TABLES, SchemaMismatch
from faultline.sources.export import read_table
from faultline.sources.warehouse import Warehouse
from faultline.streaming.rollups import ROLLUP, IncrementalView, fact_stream
from tests.conftest import data_dir, normalise


def folder(name: str) -> str:
    return tempfile.mkdtemp(prefix=f"{name}-", dir="/tmp")


def order(n: int, **columns) -> dict:
    return {"order_id": f"ORD{n:06d}", "customer_id": "CUST00001", "order_type": "Repair", "status": "Completed",
            "order_date_id": 20240105} | columns


def table(spark, name: str, rows: list[dict]):
    schema = SOURCE_TABLES[name]
    return spark.createDataFrame([tuple(r.get(c) for c in schema.fieldNames()) for r in rows], schema)


def order_counts(spark, work: str, source: str, checkpoint: str) -> int:
    def customers(session):
        return table(session, "dim_customers", [{"customer_id": "CUST00001", "region": "Wales"}])

    store = Warehouse(spark, f"{work}/store", database="t_late_files", keep=3)
    view = IncrementalView(views.SLA_COMPLIANCE, "fact_orders", {"dim_customers": customers}, store, f"{work}/{checkpoint}")
    view.start(fact_stream(spark, source, "fact_orders", files_per_batch=1)).awaitTermination()
    assert len(store._versions(ROLLUP)) <= 3
    return sum(r.total_orders for r in view.result(spark).collect())


def test_stream_reads_old_files_and_refuses_another_checkpoint(spark):
    work, source = folder("late"), folder("late-source")
    for i in range(5):
        table(spark, "fact_orders", [order(i)]).coalesce(1).write.parquet(f"{source}/delivery={i}")
    old = [os.path.join(d, f) for d, _, files in os.walk(f"{source}/delivery=3") for f in files if f.startswith("part")]
    for file in old:
        os.utime(file, (time.time() - 10 * 86400,) * 2)
    assert order_counts(spark, work, source, "first") == 5
    with pytest.raises(Exception, match="belongs to stream"):
        order_counts(spark, work, source, "second")


@pytest.mark.parametrize("lacking", [0, 1])
def test_a_part_file_without_a_column_is_rejected(spark, lacking):
    export = folder("parts")
    rows = table(spark, "fact_orders", [order(i) for i in range(4)])
    for i in range(2):
        part = rows.drop("status") if i == lacking else rows
        part.coalesce(1).write.mode("append").parquet(f"{export}/part{i}")
    os.mkdir(f"{export}/fact_orders.parquet")
    for i in range(2):
        for file in os.listdir(f"{export}/part{i}"):
            if file.endswith(".parquet"):
                os.link(f"{export}/part{i}/{file}", f"{export}/fact_orders.parquet/{i}-{file}")
    with pytest.raises(SchemaMismatch, match="status"):
        jobs.table_scan(spark, export)


def test_network_keeps_everyone_and_tells_kinds_apart(spark):
    exchanges = table(spark, "dim_exchanges", [{"exchange_id": "EXC001", "region": "Wales"}])
    customers = table(spark, "dim_customers", [{"customer_id": "CUST00001", "region": "United Kingdom"},
                                               {"customer_id": "CUST00002"}, {"customer_id": "CUST00002"}])
    got = {(r.node_id, r.node_kind, r.depth, r.path) for r in hierarchy.network_hierarchy(exchanges, customers).collect()}
    root = "United Kingdom"
    assert got == {
        (root, "network", 0, root), (root, "region", 1, f"{root} / {root}"), ("Wales", "region", 1, f"{root} / Wales"),
        ("No region", "unassigned", 1, f"{root} / No region"), ("EXC001", "exchange", 2, f"{root} / Wales / EXC001"),
        ("CUST00001", "customer", 2, f"{root} / {root} / CUST00001"), ("CUST00002", "customer", 2, f"{root} / No region / CUST00002")}


def test_walk_returns_more_than_a_million_nodes(spark):
    leaves = spark.range(1_100_000).selectExpr("'top' parent_kind", "'top' parent_id", "'leaf' node_kind", "string(id) node_id")
    top = spark.createDataFrame([(None, None, "top", "top")], "parent_kind string, parent_id string, node_kind string, node_id string")
    assert hierarchy.walk_down(top.unionByName(leaves)).count() == 1_100_001


def test_key_checks_on_known_problems(spark):
    tables = {name: table(spark, name, []) for name in SOURCE_TABLES}
    tables["dim_customers"] = table(spark, "dim_customers", [{"customer_id": "CUST00001"}] * 3)
    tables["fact_orders"] = table(spark, "fact_orders", [
        order(1), order(1), order(2, customer_id="CUST00009", order_date_id=20230101), order(3, customer_id=None)])
    tables["fact_engineer_visits"] = table(spark, "fact_engineer_visits", [
        {"visit_id": "VIS000001", "order_id": "ORD000001"}, {"visit_id": "VIS000002"},
        {"visit_id": "VIS000003", "order_id": "ORD000009", "ticket_id": "TCK000001"}])
    rows = quality.key_integrity(tables, build_calendar(spark)).collect()
    assert len(rows) == 20
    assert {(r["check"], r.table_name, r.column_name): r.problem_rows for r in rows if r.problem_rows} == {
        ("orphan", "fact_orders", "customer_id"): 1, ("orphan", "fact_engineer_visits", "order_id"): 1,
        ("orphan", "fact_engineer_visits", "ticket_id"): 1, ("repeated_key", "dim_customers", "customer_id"): 2,
        ("repeated_key", "fact_orders", "order_id"): 1, ("parent_count", "fact_engineer_visits", "order_id,ticket_id"): 2,
        ("outside_calendar", "fact_orders", "order_date_id"): 1}


def test_copies_of_a_ticket_share_their_flag(spark):
    rows = [(1, 7, 23.96), (1, 7, 23.96), (2, 7, 23.94), (5, None, None), (6, None, 1.0)]
    raw = spark.createDataFrame(rows, "ticket_no long, customer_no long, resolution_time_hours double").selectExpr(
        "*", "1L exchange_no", "1L engineer_no", "date '2024-01-01' reported_date", "'Line Fault' fault_type")
    got = sorted((r.ticket_id, r.resolution_time_hours, r.resolved_date_id, r.repeat_fault) for r in builders.build_tickets(raw).collect())
    assert got == [("TCK000001", 24.0, 20240102, False)] * 2 + [
        ("TCK000002", 23.9, 20240101, True), ("TCK000005", None, None, False), ("TCK000006", 1.0, 20240101, True)]


def test_numbering_shuffles_rows_once(spark):
    broadcast = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        df = spark.range(100).selectExpr("string(id % 3) k", "id", "'payload' payload")
        physical = occurrence_number(df, "k", "id", "id")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
    # One exchange for the rows; the counts take two and one for their place in the join.
    assert physical.count("Exchange hashpartitioning") <= 4


def test_view_queries_publish_their_view(spark):
    export = str(data_dir() / "sf0.001")
    for name in views.VIEWS:
        result = getattr(jobs, name)(spark, export)
        assert normalise(spark.table(name).collect()) == normalise(result.collect())


def test_a_stop_before_registration_leaves_the_table_readable(spark, monkeypatch):
    warehouse = Warehouse(spark, folder("gap"), database="t_gap")
    warehouse.load("fact_orders", table(spark, "fact_orders", [order(1)]))
    with monkeypatch.context() as m:
        m.setattr(Warehouse, "_register", lambda *a: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(RuntimeError, match="stopped"):
            warehouse.load("fact_orders", table(spark, "fact_orders", [order(1), order(2)]))
    assert spark.table("t_gap.fact_orders").count() == 1
    warehouse.load("fact_orders", table(spark, "fact_orders", [order(i) for i in range(3)]))
    assert spark.table("t_gap.fact_orders").count() == 3


def test_overdue_orders_on_known_days(spark):
    import datetime as dt

    orders = table(spark, "fact_orders", [
        order(1, status="Pending", order_date_id=20251225, sla_target_days=5), order(2, status="Pending", order_date_id=20251224, sla_target_days=7),
        order(3, status="Pending", order_date_id=20250230, sla_target_days=1), order(4, order_date_id=20240101, sla_target_days=1)])
    customers = table(spark, "dim_customers", [{"customer_id": "CUST00001", "region": "Wales"}] * 2)
    got = [tuple(r) for r in operations.overdue_orders(orders, customers, dt.date(2025, 12, 31)).collect()]
    assert got == [("ORD000001", "Repair", "Wales", None, dt.date(2025, 12, 30), 1)]
    assert read_table(spark, str(data_dir() / "sf0.001"), "fact_orders").count() > 0
