"""Job entry points of the monthly campaign, each a function of (spark, data_dir).

``data_dir`` holds one Parquet dataset per input table (members, coverage,
signals, mailbox, population_cells, region_provinces). Every job runs the run
date ``as_of`` (default ``RUN_DATE``) with the ``CAMPAIGN`` settings these
tables use; pass other values for other deployments.

The per-month stages keep a ``campaign_month`` column internally; jobs about
one run drop it.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortcast.config import BRUSSELS, EBOX, PAPER, WALLONIA, CampaignSettings, RunSpec
from cohortcast.functions.periods import RunSet
from cohortcast.operators import eligibility as elig
from cohortcast.operators import mailbox as mbox
from cohortcast.operators import population as pop
from cohortcast.operators.campaign import CampaignRun
from cohortcast.sources.tables import CampaignTables

# Source-system codes of the campaign in these tables: organisation, inbox
# channel, opt-out signal id and reminder document-name prefix.
CAMPAIGN = CampaignSettings(org="311", inbox_channel="inbox", opt_out_signal="SCRN_CC",
                            reminder_prefix="RMD_CCS")
# Run date the entry points use unless one is given.
RUN_DATE = date(2026, 7, 15)


def campaign_run(spark: SparkSession, data_dir: str, as_of: date | str = RUN_DATE,
                 unread_scope: str = "all", settings: CampaignSettings = CAMPAIGN,
                 mailbox_digest: DataFrame | None = None) -> CampaignRun:
    """All stages of the run on ``as_of`` over the tables in ``data_dir``, with a stored mailbox digest if given."""
    tables = CampaignTables.load(spark, data_dir)
    runs = RunSet(as_of, settings.lookback_months)
    return CampaignRun(tables, runs, RunSpec(settings=settings, unread_scope=unread_scope), mailbox_digest)


def active_affiliations(spark: SparkSession, data_dir: str, as_of: date | str = RUN_DATE) -> DataFrame:
    """Member rows in force for the campaign month under the campaign's regime (repeats kept)."""
    run = campaign_run(spark, data_dir, as_of)
    return run.active.drop("campaign_month")


def opt_out_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Member keys holding the campaign's opt-out in force."""
    tables = CampaignTables.load(spark, data_dir)
    return elig.opt_out_ids(tables.signals, CAMPAIGN)


def eligible_members_brussels(spark: SparkSession, data_dir: str, as_of: date | str = RUN_DATE) -> DataFrame:
    """Brussels rule: one row per eligible member of any province."""
    run = campaign_run(spark, data_dir, as_of)
    return run.eligible(BRUSSELS).drop("campaign_month")


def eligible_members_wallonia(spark: SparkSession, data_dir: str, as_of: date | str = RUN_DATE) -> DataFrame:
    """Wallonia rule: one whole row per eligible member in its provinces."""
    run = campaign_run(spark, data_dir, as_of)
    return run.eligible(WALLONIA).drop("campaign_month")


def workbook_id_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """One canonical member id per id cell of the target workbooks."""
    tables = CampaignTables.load(spark, data_dir)
    return pop.workbook_id_cells(tables.population_cells)


def target_population_brussels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct canonical ids listed in the Brussels workbooks."""
    run = campaign_run(spark, data_dir)
    return run.population(BRUSSELS)


def target_population_wallonia(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct canonical ids listed in any Wallonia workbook."""
    run = campaign_run(spark, data_dir)
    return run.population(WALLONIA)


def _base(spark: SparkSession, data_dir: str, rule, as_of) -> DataFrame:
    run = campaign_run(spark, data_dir, as_of)
    return run.base(rule).select("member_id", "province", "birth_ymd", "birth_month")


def campaign_base_brussels(spark: SparkSession, data_dir: str, as_of: date | str = RUN_DATE) -> DataFrame:
    """Targeted, eligible Brussels residents who did not opt out, with their birth month."""
    return _base(spark, data_dir, BRUSSELS, as_of)


def campaign_base_wallonia(spark: SparkSession, data_dir: str, as_of: date | str = RUN_DATE) -> DataFrame:
    """Targeted, eligible Wallonia members who did not opt out, with their birth month."""
    return _base(spark, data_dir, WALLONIA, as_of)


def active_ebox_readers(spark: SparkSession, data_dir: str, as_of: date | str = RUN_DATE) -> DataFrame:
    """Canonical ids that read an inbox document in the 18 months before the run date."""
    run = campaign_run(spark, data_dir, as_of)
    return run.readers


def unread_reminder_recipients(spark: SparkSession, data_dir: str, as_of: date | str = RUN_DATE) -> DataFrame:
    """Canonical ids that left the data month's campaign reminder unread."""
    run = campaign_run(spark, data_dir, as_of)
    return run.unread.select("member_id")


def mailbox_recipient_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct raw recipient text with its canonical id and number of documents."""
    tables = CampaignTables.load(spark, data_dir)
    return mbox.recipient_ids(tables.mailbox)


def ebox_send_list(spark: SparkSession, data_dir: str, as_of: date | str = RUN_DATE) -> DataFrame:
    """Per region, cohort members who use the eBox."""
    run = campaign_run(spark, data_dir, as_of)
    return run.cohort_all.where(F.col("is_reader")).select("region", "member_id")


def paper_send_list(spark: SparkSession, data_dir: str, as_of: date | str = RUN_DATE) -> DataFrame:
    """Per region, cohort members without eBox use plus every unread-reminder recipient."""
    run = campaign_run(spark, data_dir, as_of)
    return run.paper_all.drop("campaign_month")


def paper_send_list_base_scope(spark: SparkSession, data_dir: str, as_of: date | str = RUN_DATE) -> DataFrame:
    """Paper list whose unread follow-up only goes to the region's own base."""
    run = campaign_run(spark, data_dir, as_of, unread_scope="base")
    return run.paper_all.drop("campaign_month")


def campaign_send_list_rows(spark: SparkSession, data_dir: str, as_of: date | str = RUN_DATE) -> DataFrame:
    """All list entries of the run, without writing them: region, channel, member_id."""
    run = campaign_run(spark, data_dir, as_of)
    return run.send_lists().drop("campaign_month")


def campaign_validation_summary(spark: SparkSession, data_dir: str, as_of: date | str = RUN_DATE) -> DataFrame:
    """Per region, the validation counts checked before lists are mailed."""
    run = campaign_run(spark, data_dir, as_of)
    return run.validation_summary().drop("campaign_month")


def campaign_stage_counts(spark: SparkSession, data_dir: str, as_of: date | str = RUN_DATE) -> DataFrame:
    """Rows and distinct ids after each stage of each region's run."""
    run = campaign_run(spark, data_dir, as_of)
    return run.stage_counts().drop("campaign_month")


def _region_lists(spark, data_dir, rule, as_of) -> DataFrame:
    run = campaign_run(spark, data_dir, as_of)
    ebox = run.ebox_list(rule).select(F.lit(EBOX).alias("channel"), "member_id")
    paper = run.paper_list(rule).select(F.lit(PAPER).alias("channel"), "member_id")
    return ebox.unionByName(paper)


def brussels_list_rows(spark: SparkSession, data_dir: str, as_of: date | str = RUN_DATE) -> DataFrame:
    """The Brussels eBox and paper lists: channel, member_id."""
    return _region_lists(spark, data_dir, BRUSSELS, as_of)


def wallonia_list_rows(spark: SparkSession, data_dir: str, as_of: date | str = RUN_DATE) -> DataFrame:
    """The Wallonia eBox and paper lists: channel, member_id."""
    return _region_lists(spark, data_dir, WALLONIA, as_of)


# -- jobs that write -----------------------------------------------------------

def run_root(spark: SparkSession, label: str) -> str:
    """A fresh output folder for one job run under the shared folder."""
    import uuid
    from cohortcast.session import scratch_path
    return scratch_path(spark, "cohortcast", f"{label}-{uuid.uuid4().hex}")


def write_campaign(run: CampaignRun, output_root: str, regions=None) -> tuple[DataFrame, DataFrame]:
    """Compute the run's lists and validation counts once and write them under ``output_root``.

    One folder per list and one per region's counts; earlier ones of the same name
    are replaced. Returns both as stored: lists (campaign_month, region, channel,
    member_id) and validation summary.
    """
    from cohortcast.config import CHANNELS
    from cohortcast.sinks.lists import materialize, write_send_lists, write_summaries
    regions = list(regions or [r.name for r in run.spec.regions])
    chosen = F.col("region").isin(*regions)
    lists = materialize(run.send_lists().where(chosen), "send-lists")
    summary = materialize(run.validation_summary().where(chosen), "validation-summary")
    write_send_lists(lists, output_root, run.runs.campaign_months, regions, list(CHANNELS))
    write_summaries(summary, output_root, run.runs.campaign_months, regions)
    return lists, summary


def run_campaign(spark: SparkSession, data_dir: str, output_root: str, as_of: date | str = RUN_DATE,
                 unread_scope: str = "all", settings: CampaignSettings = CAMPAIGN,
                 regions: list[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """The monthly run: write the lists and their validation counts under ``output_root``; return both."""
    lists, summary = write_campaign(campaign_run(spark, data_dir, as_of, unread_scope, settings), output_root, regions)
    return lists.drop("campaign_month"), summary.drop("campaign_month")


def replace_campaign(run: CampaignRun, output_root: str) -> tuple[DataFrame, DataFrame]:
    """As ``write_campaign``, but the month's earlier lists stay in force until the new ones are complete.

    Readers find the lists with ``sinks.releases.lists_root``.
    """
    from cohortcast.sinks.releases import new_release
    with new_release(run.spark, output_root, run.runs.first.campaign_month) as folder:
        return write_campaign(run, folder)


def campaign_send_lists(spark: SparkSession, data_dir: str, output_root: str | None = None,
                        as_of: date | str = RUN_DATE, settings: CampaignSettings = CAMPAIGN) -> DataFrame:
    """Monthly run for both regions, written under ``output_root`` (a new shared folder if none); returns the list rows."""
    lists, _ = run_campaign(spark, data_dir, output_root or run_root(spark, "campaign"), as_of, settings=settings)
    return lists


def brussels_send_lists(spark: SparkSession, data_dir: str, as_of: date | str = RUN_DATE,
                        output_root: str | None = None, settings: CampaignSettings = CAMPAIGN) -> DataFrame:
    """The Brussels run on its own: writes its two lists, returns channel, member_id."""
    lists, _ = run_campaign(spark, data_dir, output_root or run_root(spark, "brussels"), as_of, settings=settings,
                            regions=[BRUSSELS.name])
    return lists.drop("region")


def wallonia_send_lists(spark: SparkSession, data_dir: str, as_of: date | str = RUN_DATE,
                        output_root: str | None = None, settings: CampaignSettings = CAMPAIGN) -> DataFrame:
    """The Wallonia run on its own: writes its two lists, returns channel, member_id."""
    lists, _ = run_campaign(spark, data_dir, output_root or run_root(spark, "wallonia"), as_of, settings=settings,
                            regions=[WALLONIA.name])
    return lists.drop("region")


def delivery_manifest(spark: SparkSession, data_dir: str, as_of: date | str = RUN_DATE,
                      output_root: str | None = None) -> DataFrame:
    """Each expected list with whether it was written and its number of members.

    Checks the lists under ``output_root`` as they are; without one, runs the campaign first.
    """
    from cohortcast.config import CHANNELS, REGIONS
    from cohortcast.functions.periods import run_calendar
    from cohortcast.sinks.lists import delivery_manifest as manifest
    if output_root is None:
        output_root = run_root(spark, "manifest")
        run_campaign(spark, data_dir, output_root, as_of)
    month = run_calendar(as_of).campaign_month
    return manifest(spark, output_root, month, [r.name for r in REGIONS], list(CHANNELS))


def write_send_list_files(spark: SparkSession, data_dir: str, output_root: str | None = None,
                          as_of: date | str = RUN_DATE) -> DataFrame:
    """Write the run's lists under ``output_root`` and read every list folder back: list_name, member_id."""
    from cohortcast.sinks.lists import read_send_lists
    root = output_root or run_root(spark, "lists")
    run_campaign(spark, data_dir, root, as_of)
    return read_send_lists(spark, root)


def publish_send_lists_table(spark: SparkSession, data_dir: str, location: str | None = None,
                             as_of: date | str = RUN_DATE) -> DataFrame:
    """Publish the month's lists as a month-partitioned table; returns the table read back."""
    from cohortcast.functions.periods import run_calendar
    from cohortcast.sinks.lists import publish_month, read_published
    location = location or run_root(spark, "published")
    run = campaign_run(spark, data_dir, as_of)
    publish_month(run.send_lists(), location, run_calendar(as_of).campaign_month)
    return read_published(spark, location)
