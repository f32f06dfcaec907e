"""Standardised loads and the dashboard extract. The small rows are made up."""

from __future__ import annotations

import tempfile

import pytest

from faultline import jobs
from faultline.plans import standard
from faultline.schemas import SOURCE_TABLES
from faultline.sources.warehouse import Warehouse
from tests.conftest import data_dir, export_dirs, normalise


def test_variants_become_standard_and_others_are_rejected(spark):
    def table(name: str, *rows: dict):
        schema = SOURCE_TABLES[name]
        return spark.createDataFrame([tuple(r.get(c) for c in schema.fieldNames()) for r in rows], schema)

    tables = {name: table(name) for name in SOURCE_TABLES}
    tables["dim_exchanges"] = table(
        "dim_exchanges", {"exchange_id": "EXC1", "region": "north-EAST ", "city": " York"}, {"exchange_id": "EXC2", "region": "Wales"},
        {"exchange_id": "EXC2", "region": "Wales"}, {"exchange_id": "EXC3", "region": "Kent"}, {"exchange_id": "EXC4"})
    warehouse = Warehouse(spark, tempfile.mkdtemp(prefix="standard-", dir="/tmp"), database="t_standard")
    for _ in range(2):
        got = standard.standardised_load(warehouse, tables)
        assert normalise(got.collect()) == normalise([
            ("dim_exchanges", "region", "north-EAST ", "North East", 1), ("dim_exchanges", "region", "Wales", "Wales", 1),
            ("dim_exchanges", "region", "Kent", None, 1), ("dim_exchanges", "region", None, None, 1)])
        assert normalise(warehouse.read("dim_exchanges").select("exchange_id", "region", "city").collect()) == [
            ("EXC1", "North East", " York"), ("EXC2", "Wales", None), ("EXC3", None, None), ("EXC4", None, None)]
        assert [tuple(r) for r in warehouse.read(standard.REJECTED).collect()] == [("dim_exchanges", "EXC3", "region", "Kent")]
        assert spark.table("t_standard.fact_orders").count() == 0


SLICED = {"sla_kpis": "regions", "sla_compliance_by_region": "regions", "orders_vs_breaches_by_type": "regions",
          "engineer_scorecard": "teams", "visit_completion_by_engineer": "teams", "repeat_rate_by_region": "customer_types",
          "faults_by_customer_type": "customer_types", "order_trend_by_type": None}


@pytest.mark.parametrize("export", export_dirs()[-1:] or [str(data_dir() / "sf0.001")])
def test_extract_holds_each_visual_under_each_selection(spark, export):
    rows = jobs.dashboard_extract(spark, export).collect()
    assert len({r[:-1] for r in rows}) == len(rows)
    for visual, slicer in SLICED.items():
        own = [r for r in rows if r.visual == visual]
        selections = {r.selection for r in own}
        assert None in selections and (len(selections) > 1) == (slicer is not None)
        for selection in sorted(selections, key=lambda s: (s is not None, s))[:3]:
            frame = getattr(jobs, visual)(spark, export, **({slicer: [selection]} if selection is not None else {}))
            labels = [c for c, kind in frame.dtypes if kind == "string"]
            expected = [(*[r[c] for c in labels], *[None] * (3 - len(labels)), c, None if r[c] is None else float(r[c]))
                        for r in frame.collect() for c in frame.columns if c not in labels]
            assert normalise(tuple(r)[3:] for r in own if r.selection == selection) == normalise(expected)
