"""The monthly campaign: base, cohort, eBox and paper lists, validation counts.

``CampaignRun`` wires the stages of one job lazily. Nothing is computed until
an action runs; stages shared between regions (opt-outs, coverage per member,
readers, unread reminders) are built once, so their exchanges are reused in
any plan that needs them for both regions.

For each region and campaign month::

    eligible = the region's eligibility rule                (operators.eligibility)
    matched  = target population ⋈ eligible on the id text
    base     = matched in the region's provinces, not opted out, with birth month
    cohort   = base members born in the data month
    eBox     = cohort members who are active readers
    paper    = (cohort members who are not) ∪ unread reminder recipients

With ``unread_scope='all'`` every unread recipient is on every region's paper
list, whatever their eligibility, region or opt-out; ``'base'`` keeps only
those in the region's base.
"""

from __future__ import annotations

from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortcast.config import EBOX, PAPER, RegionRule, RunSpec
from cohortcast.functions.ids import birth_month
from cohortcast.functions.periods import RunSet, date_lit
from cohortcast.operators import eligibility as elig
from cohortcast.operators import mailbox as mbox
from cohortcast.operators import population as pop
from cohortcast.operators.digest import readers_from, unread_from
from cohortcast.sources.tables import CampaignTables

SUMMARY_METRICS = ("base", "opted_out", "ebox_send", "paper_send", "no_ebox", "not_read")
STAGES = ("eligible_rows", "eligible", "population", "matched", "base", "cohort",
          "readers", "unread", "ebox", "paper")


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


class CampaignRun:
    """All stages of the campaign for a set of run dates (one month or a backfill).

    Every region is computed in the same pass: one roll-up of member rows with
    a column per region rule, one aggregate of the workbook ids with a flag per
    region folder, one join with the active readers. Rows fan out over the
    regions (a short, fixed list) only once they are per member. Per-region
    views (``eligible(rule)``, ``base(rule)`` ...) are filters of those shared
    stages, so any plan mixing them reuses the same exchanges.
    """

    def __init__(self, tables: CampaignTables, runs: RunSet, spec: RunSpec, mailbox_digest: DataFrame | None = None,
                 target_ids: DataFrame | None = None):
        """With ``mailbox_digest`` (see ``operators.digest``) the mailbox itself is not read.

        ``target_ids`` (pop_folder, member_id) take the place of the target workbooks.
        """
        self.tables, self.runs, self.spec, self.mailbox_digest = tables, runs, spec, mailbox_digest
        self.target_ids = target_ids

    # Stages are built on first use, so a job pays only for the stages it reads.

    @cached_property
    def active(self) -> DataFrame:
        return elig.active_affiliations(self.tables.members, self.runs, self.spec.settings)

    @cached_property
    def opt_outs(self) -> DataFrame:
        return elig.opt_out_ids(self.tables.signals, self.spec.settings)

    @cached_property
    def coverage_keys(self) -> DataFrame:
        return elig.coverage_by_member(self.tables.coverage, self.spec.settings)

    @cached_property
    def id_cells(self) -> DataFrame:
        if self.target_ids is not None:
            return self.target_ids
        return pop.workbook_id_cells(self.tables.population_cells)

    @cached_property
    def unread(self) -> DataFrame:
        if self.mailbox_digest is not None:
            return unread_from(self.mailbox_digest, self.runs)
        return mbox.unread_reminders(self.tables.mailbox, self.runs, self.spec.settings)

    @cached_property
    def readers(self) -> DataFrame:
        """One run: distinct reader ids. Several runs: each id's latest qualifying read."""
        if self.mailbox_digest is not None:
            return readers_from(self.mailbox_digest, self.runs)
        if self.runs.single:
            return mbox.active_readers(self.tables.mailbox, self.runs, self.spec.settings)
        return mbox.reader_last_reads(self.tables.mailbox, self.runs, self.spec.settings)

    @cached_property
    def eligible_wide(self) -> DataFrame:
        rollup = elig.member_rollup(self.active, self.spec.regions)
        return elig.eligible_by_region(rollup, self.coverage_keys, self.opt_outs, self.spec.regions)

    @cached_property
    def targets(self) -> DataFrame:
        return self._targets()

    @cached_property
    def matched_all(self) -> DataFrame:
        return self._matched()

    @cached_property
    def base_all(self) -> DataFrame:
        return self._base()

    @cached_property
    def cohort_all(self) -> DataFrame:
        return self._cohort_with_readers()

    @cached_property
    def paper_all(self) -> DataFrame:
        return self._paper()

    @property
    def spark(self) -> SparkSession:
        return self.tables.members.sparkSession

    def rule(self, name: str) -> RegionRule:
        for r in self.spec.regions:
            if r.name == name:
                return r
        raise KeyError(name)

    def _region_array(self, *per_rule) -> Column:
        """An array with one struct per region, built by ``per_rule(i, rule)`` callables."""
        return F.array(*[F.struct(F.lit(rule.name).alias("region"), *[f(i, rule) for f in per_rule])
                         for i, rule in enumerate(self.spec.regions)])

    def _in_region_provinces(self) -> Column:
        cond = F.lit(False)
        for rule in self.spec.regions:
            cond = cond | ((F.col("region") == rule.name) & F.col("province").isin(*rule.provinces))
        return cond

    # -- shared stages -------------------------------------------------------

    def _targets(self) -> DataFrame:
        """Distinct canonical ids of the workbooks, with one flag per region folder."""
        ids = self.id_cells.where(F.col("member_id").isNotNull())
        flags = [F.max(F.col("pop_folder") == rule.population_folder).alias(f"t{i}")
                 for i, rule in enumerate(self.spec.regions)]
        return ids.groupBy("member_id").agg(*flags)

    def _matched(self) -> DataFrame:
        """Target ids matched with eligible members by id text, one row per region (before province and opt-out tests).

        Output: campaign_month, region, member_id, province, coverage_code, birth_ymd, opt_out.
        """
        wide = self.eligible_wide.withColumnRenamed("member_key", "member_id")
        joined = self.targets.join(wide, "member_id", "inner")
        per_region = self._region_array(lambda i, r: F.col(f"t{i}").alias("targeted"),
                                        lambda i, r: F.col(f"r{i}").alias("e"))
        rows = joined.select("campaign_month", "member_id", "opt_out", F.explode(per_region).alias("x"))
        rows = rows.where(F.col("x.targeted") & F.col("x.e").isNotNull())
        return rows.select("campaign_month", F.col("x.region").alias("region"), "member_id",
                           F.col("x.e.province").alias("province"), F.col("x.e.coverage_code").alias("coverage_code"),
                           F.col("x.e.birth_ymd").alias("birth_ymd"), "opt_out")

    def _base(self) -> DataFrame:
        kept = self.matched_all.where(self._in_region_provinces() & (F.col("opt_out") == 0))
        return kept.select("campaign_month", "region", "member_id", "province", "birth_ymd",
                           birth_month("birth_ymd").alias("birth_month"), "coverage_code")

    def _cohort_with_readers(self) -> DataFrame:
        """Cohort members of every region with their reader flag: campaign_month, region, member_id, is_reader."""
        b = self.base_all
        cohort = b.where(F.col("birth_month") == self.runs.data_month_number(F.col("campaign_month")))
        cohort = cohort.select("campaign_month", "region", "member_id")
        return self._reader_flag(cohort).select("campaign_month", "region", "member_id", "is_reader")

    def _unread_all_regions(self) -> DataFrame:
        """Every unread reminder recipient once per region: campaign_month, region, member_id."""
        regions = F.array(*[F.lit(r.name) for r in self.spec.regions])
        return self.unread.select("campaign_month", F.explode(regions).alias("region"), "member_id")

    def _unread_by_region(self) -> DataFrame:
        """The unread follow-up of each region's paper list, in the run's scope."""
        rows = self._unread_all_regions()
        if self.spec.unread_scope == "base":
            rows = rows.join(self.base_all.select("campaign_month", "region", "member_id"),
                             ["campaign_month", "region", "member_id"], "left_semi")
        return rows

    def _paper(self) -> DataFrame:
        cohort_part = (self.cohort_all.where(~F.col("is_reader"))
                       .select("campaign_month", "region", "member_id", F.lit(True).alias("c"), F.lit(False).alias("u")))
        unread_part = self._unread_by_region().select("campaign_month", "region", "member_id",
                                                      F.lit(False).alias("c"), F.lit(True).alias("u"))
        return (cohort_part.unionByName(unread_part)
                .groupBy("campaign_month", "region", "member_id")
                .agg(F.max("c").alias("from_cohort"), F.max("u").alias("from_unread")))

    # -- per-region views ------------------------------------------------------

    def eligible(self, rule: RegionRule) -> DataFrame:
        return elig.eligible_members(self.spec.regions, rule, self.eligible_wide)

    def population(self, rule: RegionRule) -> DataFrame:
        i = self.spec.regions.index(rule)
        return self.targets.where(F.col(f"t{i}")).select("member_id")

    def matched(self, rule: RegionRule) -> DataFrame:
        """Output: campaign_month, member_id, province, coverage_code, birth_ymd, opt_out."""
        return self.matched_all.where(F.col("region") == rule.name).drop("region")

    def base(self, rule: RegionRule) -> DataFrame:
        """Output: campaign_month, member_id, province, birth_ymd, birth_month, coverage_code."""
        return self.base_all.where(F.col("region") == rule.name).drop("region")

    def cohort(self, rule: RegionRule) -> DataFrame:
        return self.cohort_all.where(F.col("region") == rule.name).select("campaign_month", "member_id")

    def ebox_list(self, rule: RegionRule) -> DataFrame:
        """Output: campaign_month, region, member_id."""
        return (self.cohort_all.where((F.col("region") == rule.name) & F.col("is_reader"))
                .select("campaign_month", "region", "member_id"))

    def no_ebox(self, rule: RegionRule) -> DataFrame:
        """Cohort members who are not active readers. Output: campaign_month, member_id."""
        return (self.cohort_all.where((F.col("region") == rule.name) & ~F.col("is_reader"))
                .select("campaign_month", "member_id"))

    def paper_list(self, rule: RegionRule) -> DataFrame:
        """Output: campaign_month, region, member_id, from_cohort, from_unread."""
        return self.paper_all.where(F.col("region") == rule.name)

    # -- all regions -------------------------------------------------------

    def send_lists(self) -> DataFrame:
        """Every list entry. Output: campaign_month, region, channel, member_id."""
        ebox = (self.cohort_all.where(F.col("is_reader"))
                .select("campaign_month", "region", F.lit(EBOX).alias("channel"), "member_id"))
        paper = self.paper_all.select("campaign_month", "region", F.lit(PAPER).alias("channel"), "member_id")
        return ebox.unionByName(paper)

    def run_grid(self) -> DataFrame:
        """(campaign_month, region) of every run and region: a parameter-sized frame."""
        rows = [(m, r.name) for m in self.runs.campaign_months for r in self.spec.regions]
        schema = T.StructType([T.StructField("campaign_month", T.DateType()),
                               T.StructField("region", T.StringType())])
        return self.spark.createDataFrame(rows, schema)

    def _reader_flag(self, df: DataFrame) -> DataFrame:
        """Add is_reader to (campaign_month, member_id, ...) rows: an equi-join with the readers."""
        if self.runs.single:
            flags = self.readers.select("member_id", F.lit(True).alias("_r"))
            joined = df.join(flags, "member_id", "left")
            return joined.withColumn("is_reader", F.col("_r").isNotNull()).drop("_r")
        joined = df.join(self.readers, "member_id", "left")
        lookback = self.runs.attr(F.col("campaign_month"), "lookback_start")
        flagged = joined.withColumn("is_reader", F.coalesce(F.col("last_read") >= lookback, F.lit(False)))
        return flagged.drop("last_read")

    def validation_summary(self) -> DataFrame:
        """Per run and region: base, opted_out, ebox_send, paper_send, no_ebox, not_read.

        One aggregation over the matched members with their reader and unread
        flags, so the shared pipeline runs once. The paper list is the union of
        the no-eBox cohort and the unread follow-up, so
        paper_send = no_ebox + follow-up - (no-eBox cohort members who are also unread).
        """
        m = self.matched_all
        unread = self.unread.select("campaign_month", "member_id", F.lit(True).alias("_u"))
        facts = self._reader_flag(m).join(unread, ["campaign_month", "member_id"], "left")
        is_unread = F.col("_u").isNotNull()
        in_base = self._in_region_provinces() & (F.col("opt_out") == 0)
        in_cohort = in_base & (birth_month("birth_ymd") == self.runs.data_month_number(F.col("campaign_month")))
        counts = (facts.groupBy("campaign_month", "region")
                  .agg(F.count_if(in_base).alias("base"),
                       F.count_if(F.col("opt_out") == 1).alias("opted_out"),
                       F.count_if(in_cohort & F.col("is_reader")).alias("ebox_send"),
                       F.count_if(in_cohort & ~F.col("is_reader")).alias("no_ebox"),
                       F.count_if(in_cohort & ~F.col("is_reader") & is_unread).alias("_overlap"),
                       F.count_if(in_base & is_unread).alias("_unread_in_base")))
        not_read = (self._unread_all_regions().groupBy("campaign_month", "region")
                    .agg(F.count(F.lit(1)).alias("not_read")))
        out = (self.run_grid().join(counts, ["campaign_month", "region"], "left")
               .join(not_read, ["campaign_month", "region"], "left"))
        z = {c: F.coalesce(F.col(c), F.lit(0)) for c in ("base", "opted_out", "ebox_send", "no_ebox", "_overlap",
                                                          "_unread_in_base", "not_read")}
        follow_up = z["not_read"] if self.spec.unread_scope == "all" else z["_unread_in_base"]
        paper_send = z["no_ebox"] + follow_up - z["_overlap"]
        return out.select("campaign_month", "region",
                          *[z[c].cast("bigint").alias(c) for c in ("base", "opted_out", "ebox_send")],
                          paper_send.cast("bigint").alias("paper_send"),
                          z["no_ebox"].cast("bigint").alias("no_ebox"), z["not_read"].cast("bigint").alias("not_read"))

    def stage_counts(self) -> DataFrame:
        """Rows and distinct ids after each stage, per run and region.

        Each shared stage is aggregated once for all regions (its rows are
        already one per member and region, so rows and ids come from one
        count); ``eligible_rows`` counts kept (member row x coverage row) pairs
        before one row per member, from per-key counts without building pairs.
        """
        s, rules = self.spec.settings, self.spec.regions
        month = F.col("campaign_month")

        def per_region(df: DataFrame, stage: str) -> DataFrame:
            return (df.groupBy("campaign_month", "region")
                    .agg(F.count(F.lit(1)).alias("rows"), F.count("member_id").alias("ids"))
                    .select("campaign_month", "region", F.lit(stage).alias("stage"), "rows", "ids"))

        def stacked(df: DataFrame, stage: str, flags: list[tuple[str, F.Column]]) -> DataFrame:
            """One count per region from a wide stage with a condition per region."""
            counts = df.groupBy("campaign_month").agg(*[F.count_if(c).alias(f"n{i}") for i, (_, c) in
                                                         enumerate(flags)])
            regions = F.array(*[F.struct(F.lit(name).alias("region"), F.col(f"n{i}").alias("n"))
                                for i, (name, _) in enumerate(flags)])
            return counts.select("campaign_month", F.explode(regions).alias("x")).select(
                "campaign_month", F.col("x.region").alias("region"), F.lit(stage).alias("stage"),
                F.col("x.n").alias("rows"), F.col("x.n").alias("ids"))

        eligible = stacked(self.eligible_wide, "eligible",
                           [(r.name, F.col(f"r{i}").isNotNull()) for i, r in enumerate(rules)])
        population = stacked(self._in_every_month(self.targets), "population",
                             [(r.name, F.col(f"t{i}")) for i, r in enumerate(rules)])
        readers = self._readers_per_month()
        shared = [
            per_region(self.matched_all, "matched"),
            per_region(self.base_all, "base"),
            per_region(self.cohort_all, "cohort"),
            per_region(self.cohort_all.where(F.col("is_reader")), "ebox"),
            per_region(self.paper_all, "paper"),
            per_region(self._unread_all_regions(), "unread"),
            per_region(readers.select(month, F.explode(F.array(*[F.lit(r.name) for r in rules])).alias("region"),
                                      "member_id"), "readers"),
        ]
        pairs = elig.eligible_pair_counts(rules, self.active, self.tables.coverage, s)
        pair_counts = pairs.select("campaign_month", "region", F.lit("eligible_rows").alias("stage"), "rows", "ids")
        stages = union_all([eligible, population] + shared + [pair_counts])
        grid = self._stage_grid()
        out = grid.join(stages, ["campaign_month", "region", "stage"], "left")
        return out.select("campaign_month", "region", "stage",
                          F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
                          F.coalesce("ids", F.lit(0)).cast("bigint").alias("ids"))

    def _stage_grid(self) -> DataFrame:
        rows = [(m, r.name, st) for m in self.runs.campaign_months for r in self.spec.regions for st in STAGES]
        schema = T.StructType([T.StructField("campaign_month", T.DateType()),
                               T.StructField("region", T.StringType()),
                               T.StructField("stage", T.StringType())])
        return self.spark.createDataFrame(rows, schema)

    def _in_every_month(self, df: DataFrame) -> DataFrame:
        """Rows that hold for the whole run set, once per campaign month."""
        return df.select(F.explode(F.array(*[date_lit(m) for m in self.runs.campaign_months])).alias("campaign_month"), "*")

    def _readers_per_month(self) -> DataFrame:
        """campaign_month, member_id of the active readers of each run."""
        readers = self._in_every_month(self.readers)
        if not self.runs.single:
            readers = readers.where(F.col("last_read") >= self.runs.attr(F.col("campaign_month"), "lookback_start"))
        return readers.select("campaign_month", "member_id")
