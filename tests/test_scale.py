"""Numbering, hierarchies, key checks and builders where one value, chain or customer holds most rows. All rows are made up."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from faultline.functions.keys import business_key
from faultline.operators import builders, hierarchy, quality
from faultline.operators.windows import number_in_order
from faultline.schemas import SOURCE_TABLES
from faultline.sources import export

EDGES = "parent_kind string, parent_id string, node_kind string, node_id string"


@pytest.mark.parametrize("day", ["20240100 + id % 28", "20240101"])
def test_no_block_of_rows_is_twice_the_mean(spark, day):
    # Day keys lie close together, and the second column has a single value.
    rows = spark.range(40_000).selectExpr(f"{day} AS day", "format_string('ORD%06d', id) AS order_id").repartition(5)
    numbered = number_in_order(rows, F.col("day"), F.col("order_id"), blocks=16)
    sizes = [r["count"] for r in numbered.groupBy(F.spark_partition_id()).count().collect()]
    assert len(sizes) == 16 and max(sizes) < 2 * 40_000 / 16
    expected = sorted((r.day, r.order_id) for r in rows.collect())
    assert [(r.day, r.order_id) for r in numbered.orderBy("row_number").collect()] == expected
    assert numbered.agg(F.min("row_number"), F.max("row_number"), F.count_distinct("row_number")).first()[:] == (1, 40_000, 40_000)


def test_a_chain_of_a_thousand_levels_is_walked(spark):
    chain = [(None, None, "site", "n0")] + [("site", f"n{i}", "site", f"n{i + 1}") for i in range(1000)]
    found = {r.node_id: (r.depth, r.path) for r in hierarchy.walk_down(spark.createDataFrame(chain, EDGES)).collect()}
    assert found == {f"n{i}": (i, " / ".join(f"n{k}" for k in range(i + 1))) for i in range(1001)}


def test_circles_are_named_and_left_out_of_the_walk(spark):
    def links(text):
        return [("k", a, "k", b) for a, b in (pair.split(">") for pair in text.split())]

    tail = " ".join(f"t{i}>t{i + 1}" for i in range(20))
    edges = [(None, None, "k", "root"), *links(f"root>a a>b x>y y>z z>x z>below s>s a>two b>two c>t0 {tail} missing>lost lost>more")]
    table = spark.createDataFrame([*edges, *links("t20>c")], EDGES)
    assert sorted((r.node_id, r.depth) for r in hierarchy.walk_down(table).collect()) == [("a", 1), ("b", 2), ("root", 0), ("two", 2), ("two", 3)]
    assert {r.node_id for r in hierarchy.nodes_in_circles(table).collect()} == {"x", "y", "z", "s", "c", *(f"t{i}" for i in range(21))}
    assert hierarchy.nodes_in_circles(spark.createDataFrame(edges[:3], EDGES)).count() == 0
    assert hierarchy.walk_down(spark.createDataFrame([], EDGES)).count() == 0


def test_keys_count_as_numbers_only_in_standard_form(spark):
    keys = ["VIS000001", "VIS000001", "VIS1", "VIS0000001", "VIS1000000", "VIS000000", "vis000001", "VIS000001 ", "VIS", "", None, None,
            "VIS32768000001", "VIS999999999999999999", "VIS0999999999999999999", "VIS٠٠٠٠٠١"]
    table = spark.createDataFrame([(k,) for k in keys], "visit_id string").repartition(3)
    assert quality.surplus_rows(table, "fact_engineer_visits").first().surplus == len(keys) - len({*keys} - {None})
    numbers = table.select(quality.key_number(F.col("visit_id"), "fact_engineer_visits").alias("n"), "visit_id").where("n is not null")
    assert numbers.where(business_key("VIS", "n", 6) != F.col("visit_id")).count() == 0 and numbers.count() == 6


def test_half_of_all_tickets_with_one_customer(spark):
    rows = [(n, 7 if n % 2 else n if n % 3 else None) for n in range(1, 401)] + [(1, 7), (None, 7), (None, 5000)]
    raw = spark.createDataFrame(rows, "ticket_no long, customer_no long").selectExpr(
        "*", "1L exchange_no", "1L engineer_no", "date '2024-01-01' reported_date", "'Line Fault' fault_type", "1.0D resolution_time_hours")
    first = {}
    for ticket, customer in rows:
        if ticket is not None:
            first[customer] = min(ticket, first.get(customer, ticket))
    got = sorted((r.ticket_id or "", r.repeat_fault) for r in builders.build_tickets(raw).collect())
    assert got == sorted((f"TCK{t:06d}" if t else "", t is None or t != first[c]) for t, c in rows)


def test_part_files_found_right_are_not_read_again(spark, tmp_path, monkeypatch):
    name = next(iter(SOURCE_TABLES))
    path = export.table_path(str(tmp_path), name)
    spark.range(4).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in SOURCE_TABLES[name].fields]).repartition(3).write.parquet(path)
    assert export.part_file_problems(spark, path, SOURCE_TABLES[name]) == []
    monkeypatch.setattr(export, "_CHECKED", {})  # as in a new session
    monkeypatch.setattr(export.pq, "read_schema", None)
    monkeypatch.setattr(type(spark), "createDataFrame", None)
    assert export.part_file_problems(spark, path, SOURCE_TABLES[name]) == []
