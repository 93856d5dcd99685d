"""What surrounds a month's lists: who changed channel, who fell through, what to check and what to print."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortcast.config import PAPER
from cohortcast.functions.ids import canonical_id, number_cell_id, trim_ws
from cohortcast.functions.periods import RunSet, day_start, ts_lit
from cohortcast.operators.campaign import CampaignRun
from cohortcast.operators.mailbox import reader_last_reads
from cohortcast.operators.population import ID_HEADER, cell_id

PRINT_HEADERS = {"language": "LANG", "postcode": "POSTCODE", "remark": "REMARK"}


def lapsed_readers(run: CampaignRun, previous: RunSet) -> DataFrame:
    """Base members who were active readers at the ``previous`` run but are no longer: region, member_id, last_read_ts."""
    reads = reader_last_reads(run.tables.mailbox, previous, run.spec.settings)
    lapsed = reads.where(F.col("last_read") < ts_lit(run.runs.first.lookback_start))
    return run.base_all.join(lapsed, "member_id").select("region", "member_id", F.col("last_read").alias("last_read_ts"))


def undelivered_reminders(run: CampaignRun) -> DataFrame:
    """Members whose reminders of the data month all failed to arrive and who are on no list of this run.

    Output: member_id, reminders (documents), in_base (a letter would be due).
    """
    settings, month = run.spec.settings, run.runs.first
    sent = run.tables.mailbox.where((F.col("org") == settings.org) & F.col("doc_name").startswith(settings.reminder_prefix)
                                    & F.col("received_ts").between(ts_lit(month.data_start), ts_lit(month.data_end)))
    arrived = F.coalesce(F.col("notify_status") == "DELIVERED", F.lit(False)) | F.coalesce(F.col("is_read") == 1, F.lit(False))
    documents = (sent.select(canonical_id("recipient_id").alias("member_id"), "document_id", arrived.alias("arrived"))
                 .where(F.col("member_id").isNotNull())
                 .groupBy("member_id", "document_id").agg(F.max("arrived").alias("arrived")))
    members = documents.groupBy("member_id").agg(F.count("document_id").alias("reminders"), F.max("arrived").alias("arrived"))
    base = run.base_all.select("member_id", F.lit(True).alias("in_base")).distinct()
    return (members.where(~F.col("arrived")).join(run.send_lists(), "member_id", "left_anti").join(base, "member_id", "left")
            .select("member_id", "reminders", F.coalesce("in_base", F.lit(False)).alias("in_base")))


def list_warnings(run: CampaignRun, outcomes: DataFrame) -> DataFrame:
    """List entries of members whose post came back, who asked to leave the entry's channel or who complained.

    Only outcomes recorded before the run date count. Output: region, channel, member_id,
    returned_post (0 on eBox entries), wrong_channel, complaints.
    """
    kind = F.upper(trim_ws("kind"))
    known = (outcomes.where(F.col("outcome_ts") < ts_lit(day_start(run.runs.first.as_of)))
             .select(canonical_id("member_id").alias("member_id"), kind.alias("kind"), "channel", "outcome_ts", "outcome_id"))
    asked = (F.col("kind") == "CHANNEL_CHANGE") & F.col("channel").isNotNull()
    members = known.where(F.col("member_id").isNotNull()).groupBy("member_id").agg(
        F.count_if(F.col("kind") == "RETURNED_POST").alias("returned"),
        F.count_if(F.col("kind") == "COMPLAINT").alias("complaints"),
        F.max_by("channel", F.when(asked, F.struct("outcome_ts", "outcome_id"))).alias("left_channel"))
    entries = run.send_lists().join(members, "member_id").select(
        "region", "channel", "member_id", F.when(F.col("channel") == PAPER, F.col("returned")).otherwise(0).alias("returned_post"),
        F.coalesce(F.col("left_channel") == F.col("channel"), F.lit(False)).alias("wrong_channel"), "complaints")
    return entries.where((F.col("returned_post") > 0) | F.col("wrong_channel") | (F.col("complaints") > 0))


def print_file(run: CampaignRun) -> DataFrame:
    """The paper list with each member's language, postcode and remark from the target workbooks.

    A value comes from the first workbook row of the member (by file, then row) that holds
    one; a letter without it stays. Output: region, member_id, language, postcode, remark.
    """
    cells = run.tables.population_cells.where(F.col("sheet_no") == 1)
    headers = {"id": ID_HEADER} | PRINT_HEADERS
    header = F.upper(trim_ws("text_value"))
    columns = cells.where(F.col("row_no") == 1).groupBy("pop_file").agg(
        *(F.min(F.when(header == text, F.col("col_no"))).alias(f"{name}_col") for name, text in headers.items()))
    text = trim_ws("text_value")
    value = F.when(F.col("cell_type") == "n", number_cell_id("number_value")).when(text != "", text)
    of = lambda name, what: F.max(F.when(F.col("col_no") == F.col(f"{name}_col"), what)).alias(name)
    used = F.array(*(F.col(f"{name}_col") for name in headers))
    rows = (cells.where(F.col("row_no") > 1).join(columns, "pop_file").where(F.array_contains(used, F.col("col_no")))
            .groupBy("pop_file", "row_no").agg(of("id", cell_id()), *(of(name, value) for name in PRINT_HEADERS)))
    first = lambda name: F.min_by(name, F.when(F.col(name).isNotNull(), F.struct("pop_file", "row_no")))
    details = (rows.where(F.col("id").isNotNull()).groupBy(F.col("id").alias("member_id"))
               .agg(*(first(name).alias(name) for name in PRINT_HEADERS)))
    return (run.paper_all.select("region", "member_id").join(details, "member_id", "left")
            .select("region", "member_id", F.upper("language").alias("language"), "postcode", "remark"))
