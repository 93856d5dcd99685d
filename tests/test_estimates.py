"""Jobs without an exact SQL statement: approximations, sampling and learned scores.

Each is checked against an exact brute-force computation or held-out data.
"""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from cohortcast.functions.ids import canonical_id
from cohortcast.plans import campaign_jobs, insight_jobs, model_jobs
from cohortcast.sources.tables import CampaignTables

from conftest import data_dir

ODD = data_dir("odd")


def test_approx_distinct_readers_within_five_percent(spark):
    mailbox = CampaignTables.load(spark, ODD).mailbox
    exact = {r.month: r.n for r in (
        mailbox.where("org = '311' AND channel = 'inbox' AND is_read = 1 AND read_ts < '9999-01-01'")
        .select(F.trunc(F.to_date("read_ts"), "month").alias("month"), canonical_id("recipient_id").alias("m"))
        .where("m IS NOT NULL").groupBy("month").agg(F.count_distinct("m").alias("n")).collect())}
    got = {r.month: r.readers_estimate for r in insight_jobs.approx_distinct_readers_by_month(spark, ODD).collect()}
    assert set(got) == set(exact)
    for month, n in exact.items():
        assert abs(got[month] - n) <= 0.05 * n


def test_approx_quantiles_are_values_near_the_exact_rank(spark):
    from cohortcast.operators.mailbox_stats import read_delays
    delays = read_delays(CampaignTables.load(spark, ODD).mailbox).toPandas()
    got = {r.org: r for r in insight_jobs.approx_read_latency_quantiles(spark, ODD).collect()}
    for org, group in delays.groupby("org"):
        values = sorted(group["hours"])
        n = len(values)
        row = got[org]
        assert row.n == n
        for q, est in ((0.5, row.p50_hours), (0.9, row.p90_hours), (0.99, row.p99_hours)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if abs(v - est) < 1e-9]
            assert ranks and min(abs(r - target) for r in ranks) <= max(1, 0.01 * n)


def test_heavy_recipients_match_exact_shares(spark):
    mailbox = CampaignTables.load(spark, ODD).mailbox
    ids = mailbox.select(canonical_id("recipient_id").alias("m")).where("m IS NOT NULL")
    total = ids.count()
    shares = {r.m: r.c / total for r in ids.groupBy("m").agg(F.count(F.lit(1)).alias("c")).collect()}
    got = {r.member_id: r.share_estimate for r in insight_jobs.approx_heavy_recipients(spark, ODD).collect()}
    assert {m for m, s in shares.items() if s >= 0.01} <= set(got)
    for m, s in got.items():
        assert shares[m] >= 0.005 and abs(s - shares[m]) <= 0.001


def test_exact_rank_with_many_equal_values(spark):
    """A third of the values are equal and cover the middle rank; one group has a single row."""
    from cohortcast.operators.mailbox_stats import exact_rank_values
    values = {"ties": [float(i) for i in range(40)] + [40.0] * 40 + [50.0 + i for i in range(41)],
              "spread": [float(i * i) for i in range(100)], "single": [7.0]}
    df = spark.createDataFrame([(k, v) for k, vs in values.items() for v in vs], "k string, v double")
    for q in (0.25, 0.5, 0.9):
        got = {r.k: tuple(r)[1:] for r in exact_rank_values(df, ["k"], "v", q).collect()}
        assert got == {k: (len(vs), min(vs), sorted(vs)[math.ceil(q * len(vs)) - 1], max(vs))
                       for k, vs in values.items()}


def test_paper_sample_is_exact_size_subset_and_repeatable(spark):
    paper = {(r.region, r.member_id) for r in campaign_jobs.paper_send_list(spark, ODD).collect()}
    sample = [(r.region, r.member_id) for r in insight_jobs.paper_list_quality_sample(spark, ODD).collect()]
    again = [(r.region, r.member_id) for r in insight_jobs.paper_list_quality_sample(spark, ODD).collect()]
    assert sorted(sample) == sorted(again)
    assert set(sample) <= paper and len(set(sample)) == len(sample)
    for region in ("Brussels", "Wallonie"):
        n = sum(1 for r, _ in paper if r == region)
        assert sum(1 for r, _ in sample if r == region) == math.ceil(n / 100)


def test_read_propensity_on_held_out_documents(spark):
    folder = data_dir("sf0.01")
    scores = model_jobs.ebox_read_propensity(spark, folder)
    rows = scores.collect()
    assert all(r.p_read is not None and 0.0 <= r.p_read <= 1.0 for r in rows)
    base = {r.member_id for r in campaign_jobs.campaign_base_brussels(spark, folder).collect()} | {
        r.member_id for r in campaign_jobs.campaign_base_wallonia(spark, folder).collect()}
    assert {r.member_id for r in rows} == base
    check = model_jobs.read_propensity_check(spark, folder)
    assert check["auc"] >= 0.75
    assert abs(check["mean_score"] - check["read_rate"]) <= 0.05


def test_routing_covers_the_cohort(spark):
    routed = model_jobs.propensity_channel_routing(spark, ODD).collect()
    cohort = campaign_jobs.campaign_run(spark, ODD).cohort_all.select("region", "member_id").collect()
    assert sorted((r.region, r.member_id) for r in routed) == sorted(map(tuple, cohort))
    assert all(r.channel in ("eBox", "Paper") for r in routed)


def test_opt_out_scores_are_probabilities(spark):
    rows = model_jobs.opt_out_risk_model(spark, ODD).collect()
    assert rows and all(0.0 <= r.p_opt_out <= 1.0 for r in rows)
