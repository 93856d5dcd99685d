"""Campaign jobs against brute-force reference SQL run in DuckDB over the same tables."""

from __future__ import annotations

import pytest

from cohortcast.plans import campaign_jobs as jobs
from cohortcast.plans import campaign_sql as sql

from conftest import data_dir, duck_for, rows_of_duck, rows_of_spark

PAIRS = [
    ("active_affiliations", jobs.active_affiliations, sql.ACTIVE_AFFILIATIONS_SQL),
    ("opt_out_ids", jobs.opt_out_ids, sql.OPT_OUT_IDS_SQL),
    ("eligible_members_brussels", jobs.eligible_members_brussels, sql.ELIGIBLE_MEMBERS_BRUSSELS_SQL),
    ("eligible_members_wallonia", jobs.eligible_members_wallonia, sql.ELIGIBLE_MEMBERS_WALLONIA_SQL),
    ("workbook_id_cells", jobs.workbook_id_cells, sql.WORKBOOK_ID_CELLS_SQL),
    ("target_population_brussels", jobs.target_population_brussels, sql.TARGET_POPULATION_BRUSSELS_SQL),
    ("target_population_wallonia", jobs.target_population_wallonia, sql.TARGET_POPULATION_WALLONIA_SQL),
    ("campaign_base_brussels", jobs.campaign_base_brussels, sql.CAMPAIGN_BASE_BRUSSELS_SQL),
    ("campaign_base_wallonia", jobs.campaign_base_wallonia, sql.CAMPAIGN_BASE_WALLONIA_SQL),
    ("active_ebox_readers", jobs.active_ebox_readers, sql.ACTIVE_EBOX_READERS_SQL),
    ("unread_reminder_recipients", jobs.unread_reminder_recipients, sql.UNREAD_REMINDER_RECIPIENTS_SQL),
    ("mailbox_recipient_ids", jobs.mailbox_recipient_ids, sql.MAILBOX_RECIPIENT_IDS_SQL),
    ("ebox_send_list", jobs.ebox_send_list, sql.EBOX_SEND_LIST_SQL),
    ("paper_send_list", jobs.paper_send_list, sql.PAPER_SEND_LIST_SQL),
    ("paper_send_list_base_scope", jobs.paper_send_list_base_scope, sql.PAPER_SEND_LIST_BASE_SCOPE_SQL),
    ("campaign_send_list_rows", jobs.campaign_send_list_rows, sql.CAMPAIGN_SEND_LISTS_SQL),
    ("brussels_list_rows", jobs.brussels_list_rows, sql.BRUSSELS_SEND_LISTS_SQL),
    ("wallonia_list_rows", jobs.wallonia_list_rows, sql.WALLONIA_SEND_LISTS_SQL),
    ("campaign_validation_summary", jobs.campaign_validation_summary, sql.CAMPAIGN_VALIDATION_SUMMARY_SQL),
]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return data_dir(request.param)


@pytest.mark.parametrize("name,job,reference", PAIRS, ids=[p[0] for p in PAIRS])
def test_job_matches_reference_sql(spark, folder, name, job, reference):
    df = job(spark, folder)
    con = duck_for(folder)
    assert rows_of_spark(df) == rows_of_duck(con, reference, df.columns)


def test_lists_hold_no_null_or_repeated_ids(spark):
    folder = data_dir("odd")
    rows = jobs.campaign_send_list_rows(spark, folder).collect()
    keys = [(r.region, r.channel, r.member_id) for r in rows]
    assert all(r.member_id is not None for r in rows)
    assert len(keys) == len(set(keys))
