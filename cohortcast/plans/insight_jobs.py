"""Report and audit jobs, each a function of (spark, data_dir).

Mailbox health reports read only the mailbox; campaign audits reuse the stages
of the run on ``RUN_DATE`` (see ``campaign_jobs``) and explain its lists.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cohortcast.functions.periods import run_calendar
from cohortcast.operators import audits
from cohortcast.operators import mailbox as mbox
from cohortcast.operators import mailbox_stats as stats
from cohortcast.plans.campaign_jobs import CAMPAIGN, RUN_DATE, campaign_run
from cohortcast.sinks.lists import parse_list_names, read_send_lists
from cohortcast.sources.tables import CampaignTables


def _mailbox(spark: SparkSession, data_dir: str) -> DataFrame:
    return CampaignTables.load(spark, data_dir).mailbox


# -- mailbox health -------------------------------------------------------------

def mailbox_status_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct documents by org, channel, notification outcome and read flag."""
    return stats.status_breakdown(_mailbox(spark, data_dir))


def mailbox_daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents received and read per day and organisation."""
    return stats.daily_volume(_mailbox(spark, data_dir))


def read_latency_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours to open the campaign organisation's inbox documents, per month of delivery (exact median)."""
    return stats.read_latency_by_month(_mailbox(spark, data_dir), CAMPAIGN)


def reminder_read_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of delivered campaign reminders read within 30 days, per month of delivery."""
    return stats.reminder_read_rate(_mailbox(spark, data_dir), CAMPAIGN)


def top_recipients(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 recipients with the most documents (ties at the 20th place kept)."""
    return stats.top_recipients(_mailbox(spark, data_dir), 20)


def duplicate_document_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents stored more than once, with their number of copies."""
    return stats.duplicate_documents(_mailbox(spark, data_dir))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month of delivery, documents that reached the table more than a week late."""
    return stats.late_arrivals(_mailbox(spark, data_dir), 7)


def approx_distinct_readers_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct inbox readers per month (HyperLogLog, 1% relative error)."""
    return stats.approx_distinct_readers_by_month(_mailbox(spark, data_dir), CAMPAIGN)


def approx_read_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate p50, p90 and p99 hours to read per organisation, over all history."""
    return stats.approx_latency_quantiles(_mailbox(spark, data_dir))


def approx_heavy_recipients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recipients holding at least 1% of mailbox rows, found without counting every recipient."""
    return stats.heavy_recipients(_mailbox(spark, data_dir))


def unread_streaks(spark: SparkSession, data_dir: str, as_of: date | str = RUN_DATE) -> DataFrame:
    """Members unread in the data month: how many months running they left the reminder unread."""
    cal = run_calendar(as_of)
    months = mbox.unread_reminder_months(_mailbox(spark, data_dir), None, cal.data_end, CAMPAIGN)
    return audits.unread_streaks(months, cal.data_month)


def opt_out_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """New campaign opt-outs per month, by each member's first opt-out."""
    signals = CampaignTables.load(spark, data_dir).signals
    return audits.opt_out_trend(signals, CAMPAIGN.opt_out_signal)


# -- members and workbooks ---------------------------------------------------------

def member_id_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members stored under several id spellings."""
    return audits.member_id_variants(CampaignTables.load(spark, data_dir).members)


def member_history_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members whose rows disagree on province or birth date."""
    return audits.member_history_conflicts(CampaignTables.load(spark, data_dir).members)


def population_file_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per target workbook: id column and usable, repeated and rejected ids."""
    return audits.population_file_stats(CampaignTables.load(spark, data_dir).population_cells)


def population_overlap_wallonia(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct ids shared by each pair of Wallonia workbooks."""
    run = campaign_run(spark, data_dir)
    return audits.population_overlap(run.id_cells, "wal")


# -- campaign audits ----------------------------------------------------------------

def _one_month(df: DataFrame) -> DataFrame:
    return df.drop("campaign_month")


def eligibility_exclusion_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per region, member keys by the first eligibility rule they fail."""
    return _one_month(audits.exclusion_reasons(campaign_run(spark, data_dir)))


def missing_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per region, base members who got in without any coverage code."""
    return _one_month(audits.missing_coverage(campaign_run(spark, data_dir)))


def reader_rate_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each region's base that actively uses the eBox, per province."""
    return _one_month(audits.reader_rate_by_province(campaign_run(spark, data_dir)))


def birth_month_cohort_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each region's base spreads over birth months."""
    return _one_month(audits.cohort_sizes(campaign_run(spark, data_dir)))


def campaign_reach_by_age_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Base, cohort and channel split per ten-year age band."""
    return _one_month(audits.reach_by_age_band(campaign_run(spark, data_dir)))


def both_channels_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members who would get the reminder on both channels in one region."""
    return _one_month(audits.both_channels(campaign_run(spark, data_dir)))


def opted_out_on_paper_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paper entries from the unread rule only, flagged when opted out or outside the base."""
    return _one_month(audits.opted_out_on_paper(campaign_run(spark, data_dir)))


def list_invariant_checks(spark: SparkSession, data_dir: str, output_root: str | None = None) -> DataFrame:
    """The month's lists checked against the rules they must keep: those written under ``output_root``, if given."""
    run = campaign_run(spark, data_dir)
    if output_root is None:
        return audits.list_invariants(run)
    month = run.runs.campaign_months[0]
    written = parse_list_names(read_send_lists(spark, output_root, f"*_Send_{month.month:02d}_{month.year}"))
    return audits.list_invariants(run, written.drop("list_name"))


def lookback_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """The month's list sizes if a read counted for 3 to 30 months: plans the print volume."""
    return audits.lookback_scenarios(campaign_run(spark, data_dir), [3, 6, 12, 18, 24, 30])


def paper_list_quality_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """A seeded 1% random sample of each paper list for a manual check."""
    return audits.paper_sample(campaign_run(spark, data_dir), seed=7, fraction=0.01)


def population_unmatched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Targeted ids that never reach the base's match, with the reason."""
    return _one_month(audits.population_unmatched(campaign_run(spark, data_dir)))


def id_cleaning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per id source: clean, repaired, rejected and missing ids."""
    return audits.id_cleaning_report(campaign_run(spark, data_dir))


def input_domain_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Domain checks of the run's inputs: rows tested and rows failing, per check."""
    return audits.input_domain_checks(campaign_run(spark, data_dir))


def rejected_id_quarantine(spark: SparkSession, data_dir: str, side_table: str | None = None) -> DataFrame:
    """Mailbox documents and workbook cells with unreadable member ids, written as a side table."""
    from cohortcast.sinks.lists import materialize
    rejected = audits.rejected_ids(campaign_run(spark, data_dir))
    if side_table is None:
        return materialize(rejected, "rejected-ids")
    rejected.write.mode("overwrite").parquet(side_table)
    return spark.read.parquet(side_table)

