"""Physical plans of the campaign jobs: JVM-only operators, equi-joins, filters pushed into the scans."""

from __future__ import annotations

import pytest

from cohortcast.plans import backfill_jobs, campaign_jobs, insight_jobs

from conftest import data_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")
PAIR_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin")

JOBS = [
    campaign_jobs.campaign_send_list_rows,
    campaign_jobs.campaign_validation_summary,
    campaign_jobs.campaign_stage_counts,
    backfill_jobs.monthly_campaign_history,
    insight_jobs.id_cleaning_report,
    insight_jobs.population_overlap_wallonia,
    insight_jobs.top_recipients,
    insight_jobs.read_latency_stats,
    insight_jobs.approx_heavy_recipients,
    insight_jobs.list_invariant_checks,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_and_no_pair_joins(spark, job):
    plan = _plan(job(spark, data_dir("sf0.001")))
    assert not [n for n in PYTHON_NODES if n in plan]
    assert not [n for n in PAIR_NODES if n in plan]


def test_filters_and_columns_reach_the_scans(spark):
    plan = _plan(campaign_jobs.campaign_send_list_rows(spark, data_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(regime), IsNotNull(valid_to_ymd), EqualTo(regime,B)" in plan
    assert "EqualTo(org,311)" in plan and "EqualTo(signal_id,SCRN_CC)" in plan
    # The mailbox scans read only the columns the readers and unread stages use.
    assert "ReadSchema: struct<recipient_id:string,org:string,is_read:int,channel:string,read_ts:timestamp_ntz>" in plan
