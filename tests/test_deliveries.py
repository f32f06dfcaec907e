"""Loading facts delivery by delivery. All rows are made up for the test."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from faultline.schemas import FACTS, WAREHOUSE_TABLES
from faultline.sources.deliveries import SCHEMA, DeliveryLoad
from faultline.sources.warehouse import Warehouse, stable_name


def table(spark, name, *rows):
    names = WAREHOUSE_TABLES[name].fieldNames()
    return spark.createDataFrame([tuple(row.get(c) for c in names) for row in rows], WAREHOUSE_TABLES[name])


@pytest.fixture
def load(spark, tmp_path):
    dimensions = {"dim_customers": table(spark, "dim_customers", {"customer_id": "C1"}, {"customer_id": "C1"}, {"region": "Wales"}),
                  "dim_engineers": table(spark, "dim_engineers", {"engineer_id": "E1"}), "dim_exchanges": table(spark, "dim_exchanges")}
    store = Warehouse(spark, str(tmp_path), database=f"deliveries_{stable_name(str(tmp_path))}")
    return lambda: DeliveryLoad(store, dimensions)


def test_visits_wait_for_their_orders(spark, load):
    def facts(orders=(), visits=()):
        return dict(zip(FACTS, (table(spark, "fact_orders", *orders), table(spark, "fact_fault_tickets"), table(spark, "fact_engineer_visits", *visits))))

    early, lost = {"visit_id": "V1", "order_id": "O1", "engineer_id": "E1"}, {"visit_id": "V2", "engineer_id": "E9"}
    first = load()
    assert first.report().count() == 0 and first.loaded("fact_orders").count() == 0
    assert first.deliver("a", facts(visits=[early, early, lost, {"visit_id": "V3"}]))
    assert [r.visit_id for r in first.loaded("fact_engineer_visits").collect()] == ["V3"]
    # Another session goes on where this one stopped, and knows what was delivered.
    again = load()
    assert not again.deliver("a", facts(visits=[early]))
    assert again.deliver("b", facts(orders=[{"order_id": "O1", "customer_id": "C1"}, {"order_id": "O2", "customer_id": "C2"}, {"order_id": None}]))
    assert {r.visit_id for r in again.loaded("fact_engineer_visits").collect()} == {"V1", "V3"}
    assert [r.visit_id for r in again.held("fact_engineer_visits").collect()] == ["V2"]
    assert [r.order_id for r in again.held("fact_orders").collect()] == ["O2"]
    assert {tuple(r) for r in again.report().collect()} == {
        ("a", "fact_orders", 0, 0, 0, 0), ("a", "fact_fault_tickets", 0, 0, 0, 0), ("a", "fact_engineer_visits", 3, 1, 0, 2),
        ("b", "fact_orders", 3, 2, 0, 1), ("b", "fact_fault_tickets", 0, 0, 0, 0), ("b", "fact_engineer_visits", 0, 0, 1, 1)}


def test_a_stop_during_a_delivery_leaves_the_tables_as_before(spark, load):
    facts = {name: table(spark, name) for name in FACTS} | {"fact_orders": table(spark, "fact_orders", {"order_id": "O1"})}
    # Files of a write that never committed.
    table(spark, "fact_orders").write.parquet(load().store.version_path("fact_deliveries", 1) + "/_temporary")
    assert load().report().count() == 0
    assert load().deliver("a", facts) and load().loaded("fact_orders").count() == 1


def test_visits_without_an_order_are_spread_over_tasks(spark, load):
    visits = [{"visit_id": f"V{i}", "ticket_id": f"T{i}"} for i in range(400)]
    facts = {name: table(spark, name) for name in FACTS}
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        deliveries = load()
        for delivery, new in (("a", visits), ("b", [])):
            deliveries.deliver(delivery, facts | {"fact_engineer_visits": table(spark, "fact_engineer_visits", *new)})
            # Each task writes a file of its own.
            files = deliveries.held("fact_engineer_visits").groupBy(F.input_file_name()).count().collect()
            assert sum(r["count"] for r in files) == 400 and max(r["count"] for r in files) < 200
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def test_a_stop_between_orders_and_visits_leaves_the_tables_as_before(spark, load, monkeypatch):
    facts = {name: table(spark, name) for name in FACTS} | {
        "fact_orders": table(spark, "fact_orders", {"order_id": "O1"}),
        "fact_engineer_visits": table(spark, "fact_engineer_visits", {"visit_id": "V1", "order_id": "O1"})}
    stopped, write = load(), Warehouse.write

    def stop_at_visits(store, name, *args):
        if name == "fact_deliveries":
            raise InterruptedError
        return write(store, name, *args)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Warehouse, "write", stop_at_visits)
        stopped.deliver("a", facts)
    assert stopped.loaded("fact_orders").count() == 0 and load().report().count() == 0
    assert load().deliver("a", facts)
    assert load().loaded("fact_orders").count() == 1 and load().loaded("fact_engineer_visits").count() == 1


def test_deliveries_stored_in_one_table_are_still_read(spark, load):
    order = {"delivery": "a", "table_name": "fact_orders", "arrived": "a", "ready": True, "order_id": "O1"}
    load().store.write("fact_deliveries", spark.createDataFrame([tuple(order.get(c) for c in SCHEMA.fieldNames())], SCHEMA))
    visits = table(spark, "fact_engineer_visits", {"visit_id": "V1", "order_id": "O1"})
    assert load().deliver("b", {name: table(spark, name) for name in FACTS} | {"fact_engineer_visits": visits})
    assert load().loaded("fact_orders").count() == 1 and load().loaded("fact_engineer_visits").count() == 1
