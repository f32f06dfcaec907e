"""Every job with a DuckDB statement, on small random exports full of odd rows."""

from __future__ import annotations

import pytest

from tests.conftest import assert_matches_sql
from tests.test_against_sql import CASES


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql_on_random_export(spark, random_exports, name):
    job, sql = CASES[name]
    for folder in random_exports:
        assert_matches_sql(job(spark, folder), sql, folder)


SKEW_SENSITIVE = ["vw_sla_compliance", "vw_engineer_fault_performance", "vw_engineer_visit_performance",
                  "vw_repeat_fault_rate", "repeat_fault_flag", "key_integrity", "engineer_combined_scorecard",
                  "exchange_fault_rate", "repeat_flag_audit"]


@pytest.fixture(scope="module")
def hot_export(spark):
    from tests.random_data import write_export

    # Over a third of all references point at the first customer, exchange and engineer.
    return write_export(spark, 29, hot=0.4)


@pytest.mark.parametrize("name", SKEW_SENSITIVE)
def test_job_matches_sql_with_a_hot_key(spark, hot_export, name):
    job, sql = CASES[name]
    assert_matches_sql(job(spark, hot_export), sql, hot_export)
