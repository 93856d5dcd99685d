"""The campaign rules on twenty boundary members."""

from __future__ import annotations

from cohortcast.config import RunSpec
from cohortcast.functions.periods import RunSet
from cohortcast.operators.campaign import CampaignRun

from golden import AS_OF, EXPECTED, SETTINGS, tables


def _run(spark, scope="all"):
    return CampaignRun(tables(spark), RunSet(AS_OF), RunSpec(settings=SETTINGS, unread_scope=scope))


def test_lists_match_the_boundaries(spark):
    run = _run(spark)
    got = {(r.region, r.channel, r.member_id) for r in run.send_lists().collect()}
    want = set()
    for mid, (bru, wal) in EXPECTED.items():
        for region, marks in (("Brussels", bru), ("Wallonie", wal)):
            if "E" in marks:
                want.add((region, "eBox", str(mid)))
            if "P" in marks:
                want.add((region, "Paper", str(mid)))
    assert got == want


def test_summary_laws(spark):
    run = _run(spark)
    rows = {r.region: r for r in run.validation_summary().collect()}
    assert set(rows) == {"Brussels", "Wallonie"}
    for r in rows.values():
        assert max(r.no_ebox, r.not_read) <= r.paper_send <= r.no_ebox + r.not_read
    assert rows["Wallonie"].ebox_send == 0
    assert rows["Brussels"].not_read == rows["Wallonie"].not_read == 2


def test_base_scope_keeps_unread_follow_up_inside_the_base(spark):
    run = _run(spark, scope="base")
    paper = {(r.region, r.member_id) for r in run.send_lists().where("channel = 'Paper'").collect()}
    # Member 4 opted out, so the base-scoped follow-up drops it from both regions.
    assert ("Brussels", "4") not in paper and ("Wallonie", "4") not in paper
    assert ("Brussels", "14") in paper and ("Brussels", "2") in paper


def test_result_does_not_depend_on_partitioning(spark):
    run = _run(spark)
    base = sorted(map(tuple, run.send_lists().collect()))
    t = tables(spark)
    from cohortcast.sources.tables import CampaignTables
    shuffled = CampaignTables(*(getattr(t, f).repartition(7) for f in
                                ("members", "coverage", "signals", "mailbox", "population_cells")))
    again = CampaignRun(shuffled, RunSet(AS_OF), RunSpec(settings=SETTINGS))
    assert sorted(map(tuple, again.send_lists().collect())) == base


def test_summary_counts_equal_the_lists_in_both_scopes(spark):
    for scope in ("all", "base"):
        run = _run(spark, scope)
        summary = {r.region: r for r in run.validation_summary().collect()}
        lists = run.send_lists().collect()
        for region, row in summary.items():
            assert row.ebox_send == sum(1 for r in lists if r.region == region and r.channel == "eBox")
            assert row.paper_send == sum(1 for r in lists if r.region == region and r.channel == "Paper")
