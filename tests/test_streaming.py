"""Incremental views: batches of any size, restarts and replays give the batch view."""

from __future__ import annotations

import tempfile

import pytest

from faultline.plans import views
from faultline.sources.export import read_table
from faultline.sources.warehouse import Warehouse
from faultline.streaming.rollups import IncrementalView, fact_stream
from tests.conftest import data_dir, normalise

CASES = [
    (views.SLA_COMPLIANCE, "fact_orders", "dim_customers"),
    (views.MONTHLY_ORDER_TREND, "fact_orders", "dim_date"),
    (views.ENGINEER_FAULT_PERFORMANCE, "fact_fault_tickets", "dim_engineers"),
    (views.ENGINEER_VISIT_PERFORMANCE, "fact_engineer_visits", "dim_engineers"),
    (views.REPEAT_FAULT_RATE, "fact_fault_tickets", "dim_customers"),
]


def dimension_loader(export, name):
    from faultline.operators.calendar import build_calendar

    if name == "dim_date":
        return build_calendar
    return lambda session: read_table(session, export, name)


@pytest.mark.parametrize("view,fact,dimension", CASES, ids=[c[0].name for c in CASES])
def test_stream_with_restart_equals_batch_view(spark, view, fact, dimension):
    export = str(data_dir() / "sf0.001")
    rows = read_table(spark, export, fact)
    # Deliveries out of date order, with a repeated slice: late and repeated rows count like any other.
    parts = rows.randomSplit([0.3, 0.3, 0.4], seed=7)
    parts.append(parts[0].limit(25))
    source = tempfile.mkdtemp(prefix="stream-src-", dir="/tmp")
    work = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    store = Warehouse(spark, f"{work}/store", database=f"t_stream_{view.name}")
    loaders = {dimension: dimension_loader(export, dimension)}

    def run(files_per_batch):
        inc = IncrementalView(view, fact, loaders, store, f"{work}/checkpoint")
        inc.start(fact_stream(spark, source, fact, files_per_batch)).awaitTermination()
        return inc

    for i, part in enumerate(parts[:2]):
        part.coalesce(1).write.parquet(f"{source}/delivery={i}")
    run(files_per_batch=1)
    for i, part in enumerate(parts[2:], start=2):
        part.coalesce(1).write.parquet(f"{source}/delivery={i}")
    inc = run(files_per_batch=1)
    all_rows = parts[0].unionByName(parts[1]).unionByName(parts[2]).unionByName(parts[3])
    dims = {dimension: loaders[dimension](spark)}
    expected = view.frame(spark, **{fact: all_rows}, **dims)
    assert normalise(inc.result(spark).collect()) == normalise(expected.collect())


def test_replayed_batch_is_not_counted_twice(spark):
    export = str(data_dir() / "sf0.001")
    work = tempfile.mkdtemp(prefix="replay-", dir="/tmp")
    store = Warehouse(spark, f"{work}/store", database="t_replay")
    inc = IncrementalView(views.SLA_COMPLIANCE, "fact_orders",
                          {"dim_customers": lambda s: read_table(s, export, "dim_customers")},
                          store, f"{work}/checkpoint")
    batch = read_table(spark, export, "fact_orders")
    inc.apply_batch(batch, 0)
    inc.apply_batch(batch, 1)
    inc.apply_batch(batch, 1)
    once = views.SLA_COMPLIANCE.frame(spark, fact_orders=batch,
                                      dim_customers=read_table(spark, export, "dim_customers"))
    total = sum(r.total_orders for r in inc.result(spark).collect())
    assert total == 2 * sum(r.total_orders for r in once.collect())


def test_empty_stream_has_no_rows_and_full_schema(spark):
    export = str(data_dir() / "sf0.001")
    work = tempfile.mkdtemp(prefix="empty-", dir="/tmp")
    inc = IncrementalView(views.REPEAT_FAULT_RATE, "fact_fault_tickets",
                          {"dim_customers": lambda s: read_table(s, export, "dim_customers")},
                          Warehouse(spark, f"{work}/store", database="t_empty"), f"{work}/checkpoint")
    result = inc.result(spark)
    assert result.collect() == []
    assert tuple(result.columns) == views.REPEAT_FAULT_RATE.columns


def test_replay_after_a_write_that_stopped_midway(spark):
    from pathlib import Path

    export = str(data_dir() / "sf0.001")
    work = tempfile.mkdtemp(prefix="stopped-", dir="/tmp")
    store = Warehouse(spark, f"{work}/store", database="t_stopped")
    inc = IncrementalView(views.REPEAT_FAULT_RATE, "fact_fault_tickets",
                          {"dim_customers": lambda s: read_table(s, export, "dim_customers")},
                          store, f"{work}/checkpoint")
    batch = read_table(spark, export, "fact_fault_tickets")
    inc.apply_batch(batch, 0)
    # The next batch's write stopped before committing: its folder has no commit marker.
    Path(store.location, "rollup", "v000000002").mkdir(parents=True)
    inc.apply_batch(batch, 1)
    once = views.REPEAT_FAULT_RATE.frame(spark, fact_fault_tickets=batch,
                                         dim_customers=read_table(spark, export, "dim_customers"))
    total = sum(r.total_faults for r in inc.result(spark).collect())
    assert total == 2 * sum(r.total_faults for r in once.collect())


def test_continuous_stream_keeps_running_until_stopped(spark):
    export = str(data_dir() / "sf0.001")
    work = tempfile.mkdtemp(prefix="continuous-", dir="/tmp")
    inc = IncrementalView(views.ENGINEER_VISIT_PERFORMANCE, "fact_engineer_visits",
                          {"dim_engineers": lambda s: read_table(s, export, "dim_engineers")},
                          Warehouse(spark, f"{work}/store", database="t_continuous"), f"{work}/checkpoint")
    query = inc.start(fact_stream(spark, f"{export}/fact_engineer_visits.parquet", "fact_engineer_visits"),
                      available_now=False)
    try:
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    expected = views.vw_engineer_visit_performance(read_table(spark, export, "fact_engineer_visits"),
                                                   read_table(spark, export, "dim_engineers"))
    assert normalise(inc.result(spark).collect()) == normalise(expected.collect())
