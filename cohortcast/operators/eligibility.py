"""Who is eligible for the campaign in a month.

A member is eligible when one of their affiliation periods is in force for the
campaign month under the campaign's regime, and their coverage codes allow it.
The regions differ (see ``RegionRule``): Brussels keeps members without any
coverage code and builds the member's row column by column; Wallonia drops
them, tests the province first and keeps one whole row.

The rules are stated over (member row x coverage row) pairs, but no pair is
ever materialised: every member row of a key meets the same set of coverage
rows, so "the first pair in (province, coverage_code, birth_ymd) order" splits
into an aggregate over member rows and one over coverage rows, joined 1:1 on
the member key. Both aggregates combine map-side, so a member key holding a
third of all rows costs one partial row per task, not a skewed pair explosion.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortcast.config import CampaignSettings, RegionRule
from cohortcast.functions.ids import opt_out_key, trim_ws
from cohortcast.functions.periods import RunSet, date_lit

AFFILIATION_COLUMNS = ["member_key", "province", "birth_ymd", "status", "valid_from_ymd", "valid_to_ymd"]


def affiliation_in_force(month_end_ymd: Column, next_start_ymd: Column, settings: CampaignSettings) -> Column:
    """Status and period test of a member row for one campaign month.

    Status 'T' may start on the first day of next month; the open statuses must
    start before it. Any NULL in a tested column fails.
    """
    starts_ok = (
        ((F.col("status") == settings.transfer_status) & (F.col("valid_from_ymd") <= next_start_ymd))
        | (F.col("status").isin(*settings.open_statuses) & (F.col("valid_from_ymd") < next_start_ymd))
    )
    return (F.col("valid_to_ymd") >= month_end_ymd) & starts_ok


def active_affiliations(members: DataFrame, runs: RunSet, settings: CampaignSettings) -> DataFrame:
    """Member rows in force for each run's campaign month, under the campaign's regime.

    Rows keep their multiplicity. ``member_key`` is the member id trimmed of
    white space, nothing else ('010000000137' stays distinct from '10000000137').
    Output: campaign_month, member_key, province, birth_ymd, status, valid_from_ymd, valid_to_ymd.
    """
    rows = members.where(F.col("regime") == settings.regime)
    if runs.single:
        cal = runs.first
        rows = rows.where(affiliation_in_force(F.lit(cal.month_end_ymd), F.lit(cal.next_start_ymd), settings))
        rows = rows.withColumn("campaign_month", runs.month_col())
    else:
        # A row may be in force for several of the run months: fan it out over
        # the run months (a fixed, small list) and keep the months it passes.
        months = F.array(*[
            F.struct(date_lit(c.campaign_month).alias("m"), F.lit(c.month_end_ymd).alias("end_ymd"),
                     F.lit(c.next_start_ymd).alias("next_ymd"))
            for c in runs.calendars
        ])
        rows = (rows.withColumn("run", F.explode(months))
                .where(affiliation_in_force(F.col("run.end_ymd"), F.col("run.next_ymd"), settings))
                .withColumn("campaign_month", F.col("run.m")))
    return rows.select("campaign_month", trim_ws("member_id").alias("member_key"), *AFFILIATION_COLUMNS[1:])


def opt_out_ids(signals: DataFrame, settings: CampaignSettings) -> DataFrame:
    """Distinct member keys holding this campaign's opt-out in force.

    The signal id must match exactly and ``inactive`` must be 0; the key is the
    target id with commas removed, then trimmed. Output: member_key.
    """
    return (signals
            .where((F.col("signal_id") == settings.opt_out_signal) & (F.col("inactive") == 0))
            .select(opt_out_key("target_id").alias("member_key"))
            .distinct())


def coverage_passes(code: Column, settings: CampaignSettings) -> Column:
    """Text test of a coverage code: >= floor and outside the excluded group."""
    return (code >= settings.coverage_floor) & ~code.between(settings.excluded_low, settings.excluded_high)


def coverage_by_member(coverage: DataFrame, settings: CampaignSettings) -> DataFrame:
    """One row per trimmed member key with coverage rows.

    ``strict_ok``: some code passes the text test; ``lenient_ok``: some code
    passes it or is NULL; ``has_null_code``: some code is NULL; ``first_code``:
    the smallest passing code.
    """
    code = F.col("coverage_code")
    passing = coverage_passes(code, settings)
    return (coverage
            .select(trim_ws("member_id").alias("member_key"), code)
            .groupBy("member_key")
            .agg(F.max(F.coalesce(passing, F.lit(False))).alias("strict_ok"),
                 F.max(F.coalesce(passing, F.lit(False)) | code.isNull()).alias("lenient_ok"),
                 F.max(code.isNull()).alias("has_null_code"),
                 F.min(F.when(passing, code)).alias("first_code")))


ELIGIBLE_COLUMNS = ["campaign_month", "member_key", "province", "coverage_code", "birth_ymd", "opt_out"]


def _rule_tag(index: int) -> str:
    return f"r{index}"


def member_rollup(active: DataFrame, rules: tuple[RegionRule, ...]) -> DataFrame:
    """One row per (campaign_month, member_key) with what every region's rule needs, in one aggregation.

    Per-column rules (Brussels) need the smallest province and the first
    non-null birth date in (province, birth_ymd) order with nulls first; the
    coverage code is the same for every member row of a key, so it plays no
    part here. Whole-row rules (Wallonia) need the first row in (province,
    birth_ymd) order among rows in the region's provinces. Output:
    campaign_month, member_key, min_province, first_birth, and ``r{i}_first``
    (struct p, has_birth, b) per whole-row rule.
    """
    prov, birth = F.col("province"), F.col("birth_ymd")
    aggs = [F.min(prov).alias("min_province"),
            F.min_by(birth, F.when(birth.isNotNull(), F.struct(prov.isNotNull(), prov, birth)))
            .alias("first_birth")]
    for i, rule in enumerate(rules):
        if not rule.collapse_per_column:
            row = F.struct(prov.alias("p"), birth.isNotNull().alias("has_birth"), birth.alias("b"))
            aggs.append(F.min(F.when(prov.isin(*rule.provinces), row)).alias(f"{_rule_tag(i)}_first"))
    return active.groupBy("campaign_month", "member_key").agg(*aggs)


def eligible_by_region(rollup: DataFrame, coverage_keys: DataFrame, opt_outs: DataFrame,
                       rules: tuple[RegionRule, ...]) -> DataFrame:
    """Every region's eligibility of each member key, side by side.

    Output: campaign_month, member_key, opt_out, and per rule ``r{i}`` a struct
    (province, coverage_code, birth_ymd) that is NULL when the member is not
    eligible under that rule.

    Brussels-style rules: kept pairs are the member's rows with each coverage
    row whose code passes or is NULL, or a NULL code when the member has no
    coverage row. Wallonia-style rules: kept pairs need a non-null passing code
    and a row in the region's provinces. In both, every member row of a key
    meets the same coverage rows, so the first kept pair's code is the
    smallest passing code.
    """
    joined = rollup.join(coverage_keys, "member_key", "left")
    flagged = opt_outs.select("member_key", F.lit(1).alias("_opt"))
    joined = joined.join(flagged, "member_key", "left")
    cols = [F.col("campaign_month"), F.col("member_key"), F.coalesce(F.col("_opt"), F.lit(0)).alias("opt_out")]
    for i, rule in enumerate(rules):
        if rule.collapse_per_column:
            if rule.province_before_dedup:
                raise ValueError("a per-column collapse tests the province after choosing the row")
            if rule.missing_coverage_passes:
                ok = F.col("lenient_ok").isNull() | F.col("lenient_ok")
            else:
                ok = F.coalesce(F.col("strict_ok"), F.lit(False))
            value = F.struct(F.col("min_province").alias("province"), F.col("first_code").alias("coverage_code"),
                             F.col("first_birth").alias("birth_ymd"))
        else:
            first = F.col(f"{_rule_tag(i)}_first")
            code = F.col("first_code")
            if rule.missing_coverage_passes:
                ok = first.isNotNull() & (F.col("lenient_ok").isNull() | F.col("lenient_ok"))
                # A NULL code (no coverage row, or a NULL one) sorts first in the whole row.
                code = F.when(F.col("lenient_ok").isNull() | F.col("has_null_code"), F.lit(None)).otherwise(code)
            else:
                ok = first.isNotNull() & F.coalesce(F.col("strict_ok"), F.lit(False))
            value = F.struct(first["p"].alias("province"), code.alias("coverage_code"),
                             first["b"].alias("birth_ymd"))
        cols.append(F.when(ok, value).alias(_rule_tag(i)))
    return joined.select(*cols)


def eligible_members(rules: tuple[RegionRule, ...], rule: RegionRule, wide: DataFrame) -> DataFrame:
    """One region's eligible members from ``eligible_by_region``. Output: ELIGIBLE_COLUMNS."""
    tag = _rule_tag(rules.index(rule))
    return (wide.where(F.col(tag).isNotNull())
            .select("campaign_month", "member_key", F.col(f"{tag}.province").alias("province"),
                    F.col(f"{tag}.coverage_code").alias("coverage_code"),
                    F.col(f"{tag}.birth_ymd").alias("birth_ymd"), "opt_out"))


def eligible_pair_counts(rules: tuple[RegionRule, ...], active: DataFrame, coverage: DataFrame,
                         settings: CampaignSettings) -> DataFrame:
    """Kept (member row x coverage row) pairs of every region before one row per member, without building them.

    A key's kept pairs are its counted member rows times its passing coverage
    rows (or one NULL-code pair when it has no coverage row and missing codes
    pass). Output: campaign_month, region, rows (kept pairs), ids (member keys with any).
    """
    code = F.col("coverage_code")
    strict = F.coalesce(coverage_passes(code, settings), F.lit(False))
    per_key = (coverage.select(trim_ws("member_id").alias("member_key"), strict.alias("ok"), code.isNull().alias("nul"))
               .groupBy("member_key")
               .agg(F.count(F.lit(1)).alias("n_cov"), F.count_if(F.col("ok")).alias("n_strict"),
                    F.count_if(F.col("ok") | F.col("nul")).alias("n_lenient")))
    row_counts = [F.count(F.lit(1)).alias("n_all")]
    for i, rule in enumerate(rules):
        if rule.province_before_dedup:
            row_counts.append(F.count_if(F.col("province").isin(*rule.provinces)).alias(f"n_rows{i}"))
    per_member = active.groupBy("campaign_month", "member_key").agg(*row_counts)
    joined = per_member.join(per_key, "member_key", "left")
    per_rule = []
    for i, rule in enumerate(rules):
        n_rows = F.col(f"n_rows{i}") if rule.province_before_dedup else F.col("n_all")
        ok = F.col("n_lenient") if rule.missing_coverage_passes else F.col("n_strict")
        none = F.lit(1 if rule.missing_coverage_passes else 0)
        pairs = n_rows * F.when(F.col("n_cov").isNull(), none).otherwise(ok)
        per_rule.append(F.struct(F.lit(rule.name).alias("region"), pairs.alias("pairs")))
    rows = joined.select("campaign_month", F.explode(F.array(*per_rule)).alias("x"))
    rows = rows.where(F.col("x.pairs") > 0)
    return (rows.groupBy("campaign_month", F.col("x.region").alias("region"))
            .agg(F.sum("x.pairs").alias("rows"), F.count(F.lit(1)).alias("ids")))
