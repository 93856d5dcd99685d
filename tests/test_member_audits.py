"""Audits that flag members by several of a run's stages, on twenty boundary members."""

from __future__ import annotations

import pytest

from cohortcast.config import RunSpec
from cohortcast.functions.periods import RunSet
from cohortcast.operators import audits
from cohortcast.operators.campaign import CampaignRun

from golden import AS_OF, SETTINGS, tables


@pytest.fixture(scope="module")
def run(spark):
    return CampaignRun(tables(spark), RunSet(AS_OF), RunSpec(settings=SETTINGS))


def joins(*frames) -> int:
    return sum(df._jdf.queryExecution().optimizedPlan().toString().count("Join ") for df in frames)


def test_unmatched_targets_take_no_join_beyond_the_match(run):
    unmatched = audits.population_unmatched(run)
    assert joins(unmatched) <= joins(run.matched_all)
    lost = {"Brussels": {7, 10, 11, 13}, "Wallonie": set(range(1, 21)) - {8, 20}}
    want = [(region, i, "key_variant" if i == 13 else "not_eligible") for region, ids in lost.items() for i in sorted(ids)]
    assert sorted((r.region, int(r.member_id), r.reason) for r in unmatched.collect()) == want


def test_unread_only_letters_take_no_join_beyond_their_stages(run):
    letters = audits.opted_out_on_paper(run)
    assert joins(letters) <= joins(run.paper_all, run.base_all, run.eligible_wide)
    assert sorted((r.region, int(r.member_id), r.opted_out, r.in_base, r.eligible) for r in letters.collect()) == [
        ("Brussels", 4, True, False, True), ("Brussels", 14, False, True, True),
        ("Wallonie", 4, True, False, False), ("Wallonie", 14, False, False, False)]


def test_audits_of_all_regions_build_the_shared_stages_once(run):
    for audit in (audits.missing_coverage, audits.reader_rate_by_province, audits.cohort_sizes, audits.reach_by_age_band):
        assert joins(audit(run)) <= joins(run.base_all) + 1
    assert joins(audits.both_channels(run)) <= joins(run.cohort_all, run.paper_all) + 1
    assert joins(audits.paper_sample(run)) <= joins(run.paper_all, run.paper_all) + 1
