"""Report, audit, stream and sink jobs against brute-force reference SQL run in DuckDB."""

from __future__ import annotations

import pytest

from cohortcast.plans import campaign_jobs, insight_jobs, stream_jobs
from cohortcast.plans import campaign_sql as csql
from cohortcast.plans import insight_sql as sql

from conftest import data_dir, duck_for, rows_of_duck, rows_of_spark

PAIRS = [
    ("mailbox_status_breakdown", insight_jobs.mailbox_status_breakdown, sql.MAILBOX_STATUS_BREAKDOWN_SQL),
    ("mailbox_daily_volume", insight_jobs.mailbox_daily_volume, sql.MAILBOX_DAILY_VOLUME_SQL),
    ("reminder_read_rate", insight_jobs.reminder_read_rate, sql.REMINDER_READ_RATE_SQL),
    ("duplicate_document_audit", insight_jobs.duplicate_document_audit, sql.DUPLICATE_DOCUMENT_AUDIT_SQL),
    ("late_arrival_report", insight_jobs.late_arrival_report, sql.LATE_ARRIVAL_REPORT_SQL),
    ("top_recipients", insight_jobs.top_recipients, sql.TOP_RECIPIENTS_SQL),
    ("read_latency_stats", insight_jobs.read_latency_stats, sql.READ_LATENCY_STATS_SQL),
    ("opt_out_trend", insight_jobs.opt_out_trend, sql.OPT_OUT_TREND_SQL),
    ("member_history_conflicts", insight_jobs.member_history_conflicts, sql.MEMBER_HISTORY_CONFLICTS_SQL),
    ("member_id_variants", insight_jobs.member_id_variants, sql.MEMBER_ID_VARIANTS_SQL),
    ("population_file_stats", insight_jobs.population_file_stats, sql.POPULATION_FILE_STATS_SQL),
    ("population_overlap_wallonia", insight_jobs.population_overlap_wallonia, sql.POPULATION_OVERLAP_WALLONIA_SQL),
    ("unread_streaks", insight_jobs.unread_streaks, sql.UNREAD_STREAKS_SQL),
    ("missing_coverage_audit", insight_jobs.missing_coverage_audit, sql.MISSING_COVERAGE_AUDIT_SQL),
    ("reader_rate_by_province", insight_jobs.reader_rate_by_province, sql.READER_RATE_BY_PROVINCE_SQL),
    ("birth_month_cohort_sizes", insight_jobs.birth_month_cohort_sizes, sql.BIRTH_MONTH_COHORT_SIZES_SQL),
    ("campaign_reach_by_age_band", insight_jobs.campaign_reach_by_age_band, sql.CAMPAIGN_REACH_BY_AGE_BAND_SQL),
    ("both_channels_audit", insight_jobs.both_channels_audit, sql.BOTH_CHANNELS_AUDIT_SQL),
    ("opted_out_on_paper_audit", insight_jobs.opted_out_on_paper_audit, sql.OPTED_OUT_ON_PAPER_AUDIT_SQL),
    ("population_unmatched", insight_jobs.population_unmatched, sql.POPULATION_UNMATCHED_SQL),
    ("id_cleaning_report", insight_jobs.id_cleaning_report, sql.ID_CLEANING_REPORT_SQL),
    ("input_domain_checks", insight_jobs.input_domain_checks, sql.INPUT_DOMAIN_CHECKS_SQL),
    ("eligibility_exclusion_reasons", insight_jobs.eligibility_exclusion_reasons,
     sql.ELIGIBILITY_EXCLUSION_REASONS_SQL),
    ("rejected_id_quarantine", insight_jobs.rejected_id_quarantine, sql.REJECTED_ID_QUARANTINE_SQL),
    ("list_invariant_checks", insight_jobs.list_invariant_checks, sql.LIST_INVARIANT_CHECKS_SQL),
    ("campaign_stage_counts", campaign_jobs.campaign_stage_counts, sql.CAMPAIGN_STAGE_COUNTS_SQL),
    ("write_send_list_files", campaign_jobs.write_send_list_files, sql.WRITE_SEND_LIST_FILES_SQL),
    ("publish_send_lists_table", campaign_jobs.publish_send_lists_table, sql.PUBLISH_SEND_LISTS_TABLE_SQL),
    ("delivery_manifest", campaign_jobs.delivery_manifest, sql.DELIVERY_MANIFEST_SQL),
    ("mailbox_dedup_stream", stream_jobs.mailbox_dedup_stream, sql.MAILBOX_DEDUP_STREAM_SQL),
    ("daily_volume_stream", stream_jobs.daily_volume_stream, sql.DAILY_VOLUME_STREAM_SQL),
    ("new_readers_stream", stream_jobs.new_readers_stream, sql.NEW_READERS_STREAM_SQL),
    ("readers_stream", stream_jobs.readers_stream, csql.ACTIVE_EBOX_READERS_SQL),
    ("unread_reminders_stream", stream_jobs.unread_reminders_stream, csql.UNREAD_REMINDER_RECIPIENTS_SQL),
    ("opt_out_stream", stream_jobs.opt_out_stream, csql.OPT_OUT_IDS_SQL),
]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return data_dir(request.param)


@pytest.mark.parametrize("name,job,reference", PAIRS, ids=[p[0] for p in PAIRS])
def test_job_matches_reference_sql(spark, folder, name, job, reference):
    df = job(spark, folder)
    con = duck_for(folder)
    assert rows_of_spark(df) == rows_of_duck(con, reference, df.columns)
