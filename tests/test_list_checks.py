"""Each check of the send lists fails on lists that break its rule."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cohortcast.operators.audits import list_invariants
from cohortcast.plans.campaign_jobs import campaign_run
from cohortcast.sinks.lists import materialize

from conftest import data_dir


@pytest.fixture(scope="module")
def run(spark):
    return campaign_run(spark, data_dir("sf0.01"))


@pytest.fixture(scope="module")
def lists(run):
    return materialize(run.send_lists(), "checked-lists")


def failed(run, lists):
    return {r.check_name for r in list_invariants(run, lists).collect() if not r.ok}


def test_correct_lists_pass(run, lists):
    assert failed(run, lists) == set()


def test_broken_lists_fail(run, lists):
    ebox = F.col("channel") == "eBox"
    assert failed(run, lists.unionByName(lists.where(ebox))) == {"no_repeats"}
    nameless = lists.where(ebox).limit(1).withColumn("member_id", F.lit(None).cast("string"))
    assert failed(run, lists.unionByName(nameless)) == {"no_null_ids"}
    assert failed(run, lists.where(~ebox)) == {"cohort_split"}
    assert "paper_bounds" in failed(run, lists.where(ebox))
    unread = run.unread.select("member_id")
    both = lists.where(ebox).join(unread, "member_id", "left_anti").withColumn("channel", F.lit("Paper"))
    assert "cohort_split" in failed(run, lists.unionByName(both))
