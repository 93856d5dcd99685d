"""Many monthly runs at once, with one row per member and one bit per run.

Every stage of the campaign is a set of members per run date. Over a span of run
dates that set is kept as an integer: bit i is 1 if the member is in the stage on
the i-th run. Affiliations, reads and reminders cover ranges of months, so a row
sets all its bits at once, rows of a member combine with a bitwise OR (map-side as
well), and the campaign's set rules become bitwise operations::

    base   = matched & in the region's provinces & ~opted out
    cohort = base & born in the data month
    eBox   = cohort & reader
    paper  = (cohort & ~reader) | unread

Nothing is copied per month until a result names months, and the mailbox is read
once for readers and unread reminders together.

Each stage exists in two views: ``now``, from all rows, and ``then``, from those
mailbox rows and opt-out signals that were in the tables before each run day.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortcast.config import EBOX, PAPER, RegionRule, RunSpec
from cohortcast.functions.ids import birth_month, canonical_id, opt_out_key, trim_ws
from cohortcast.functions.periods import RunCalendar, RunSet, date_lit, day_start, ts_lit
from cohortcast.operators import eligibility as elig
from cohortcast.operators import mailbox as mbox
from cohortcast.operators import population as pop
from cohortcast.operators.campaign import STAGES, SUMMARY_METRICS
from cohortcast.sources.tables import CampaignTables

MOST_RUNS = 62  # bits of a signed 64-bit integer, with room for the sign
VIEWS = ("now", "then")
LISTS = {EBOX: "ebox_now", PAPER: "paper_now"}
OUTCOME_KINDS = {"RETURNED_POST": "returned_post", "CHANNEL_CHANGE": "channel_changes", "COMPLAINT": "complaints", "QUESTION": "questions"}


def both(*bits: Column) -> Column:
    return reduce(lambda a, b: a.bitwiseAND(b), bits)


def either(a: Column, b: Column) -> Column:
    return a.bitwiseOR(b)


def without(a: Column, b: Column) -> Column:
    return a.bitwiseAND(F.bitwise_not(b))


class Timeline:
    """The campaign's stages over all run dates of ``runs``."""

    def __init__(self, tables: CampaignTables, runs: RunSet, spec: RunSpec):
        if len(runs) > MOST_RUNS:
            raise ValueError(f"at most {MOST_RUNS} run dates fit one timeline, not {len(runs)}")
        self.tables, self.runs, self.spec = tables, runs, spec
        self.every = F.lit((1 << len(runs)) - 1).cast("bigint")

    def runs_where(self, test: Callable[[RunCalendar], Column]) -> Column:
        """Bits of the runs whose test holds; NULL counts as failed."""
        bits = [F.when(test(cal), F.lit(1 << i).cast("bigint")).otherwise(F.lit(0).cast("bigint"))
                for i, cal in enumerate(self.runs.calendars)]
        return reduce(lambda a, b: a + b, bits)

    def _born_in_data_month(self, month: Column) -> Column:
        """Bits of the runs whose cohort is born in ``month`` (1-12, else none)."""
        out = F.lit(0).cast("bigint")
        for number in range(1, 13):
            bits = sum(1 << i for i, cal in enumerate(self.runs.calendars) if cal.data_month_number == number)
            out = F.when(month == number, F.lit(bits).cast("bigint")).otherwise(out)
        return out

    # -- one row per member ----------------------------------------------------

    @cached_property
    def affiliations(self) -> DataFrame:
        """Member rows in force on any run, alike ones counted: member_id, province, birth_ymd, runs, n."""
        s = self.spec.settings
        in_force = self.runs_where(lambda cal: elig.affiliation_in_force(F.lit(cal.month_end_ymd), F.lit(cal.next_start_ymd), s))
        rows = self.tables.members.where(F.col("regime") == s.regime) \
            .select(trim_ws("member_id").alias("member_id"), "province", "birth_ymd", in_force.alias("runs"))
        return rows.where("runs <> 0").groupBy("member_id", "province", "birth_ymd", "runs").agg(F.count("*").alias("n"))

    @cached_property
    def coverage(self) -> DataFrame:
        """Coverage rows per member: member_id, n_cov, n_strict (passing codes), n_lenient (passing or NULL)."""
        code = F.col("coverage_code")
        strict = F.coalesce(elig.coverage_passes(code, self.spec.settings), F.lit(False))
        return self.tables.coverage.groupBy(trim_ws("member_id").alias("member_id")) \
            .agg(F.count("*").alias("n_cov"), F.count_if(strict).alias("n_strict"),
                 F.count_if(strict | code.isNull()).alias("n_lenient"))

    def _kept_coverage(self, rule: RegionRule) -> Column:
        """Coverage rows that a member row is kept with; a member without any may count as one."""
        kept = F.col("n_lenient" if rule.missing_coverage_passes else "n_strict")
        return F.when(F.col("n_cov").isNull(), 1 if rule.missing_coverage_passes else 0).otherwise(kept)

    @cached_property
    def eligible(self) -> DataFrame:
        """member_id and per region i the runs on which the member is eligible (``e{i}``), lives there by the
        chosen row (``home{i}``), has a birth month by it (``dated{i}``) and is born in the data month (``born{i}``).

        The chosen row of a run is the first in (province, birth date) order among those in
        force: a row is chosen on the runs that no earlier row has.
        """
        earlier = Window.partitionBy("member_id").orderBy(F.asc_nulls_first("province"), F.asc_nulls_first("birth_ymd"), "runs") \
            .rowsBetween(Window.unboundedPreceding, -1)

        def first(test: Column) -> Column:
            mine = F.when(test, F.col("runs")).otherwise(F.lit(0).cast("bigint"))
            return without(mine, F.coalesce(F.bit_or(mine).over(earlier), F.lit(0).cast("bigint")))

        province, birth = F.col("province"), F.col("birth_ymd")
        chosen = {"p": first(province.isNotNull()), "b": first(birth.isNotNull())}
        chosen |= {f"w{i}": first(province.isin(*r.provinces)) for i, r in enumerate(self.spec.regions) if not r.collapse_per_column}
        rows = self.affiliations.select("*", birth_month("birth_ymd").alias("month"), *(c.alias(k) for k, c in chosen.items()))
        aggregates = []
        for i, rule in enumerate(self.spec.regions):
            live, dated = ("p", "b") if rule.collapse_per_column else (f"w{i}", f"w{i}")
            in_force = F.col("runs") if rule.collapse_per_column else F.when(province.isin(*rule.provinces), F.col("runs"))
            aggregates += [F.bit_or(in_force).alias(f"e{i}"),
                           F.bit_or(F.when(province.isin(*rule.provinces), F.col(live))).alias(f"home{i}"),
                           F.bit_or(F.when(F.col("month").between(1, 12), F.col(dated))).alias(f"dated{i}"),
                           F.bit_or(both(F.col(dated), self._born_in_data_month(F.col("month")))).alias(f"born{i}")]
        members = rows.groupBy("member_id").agg(*aggregates).join(self.coverage, "member_id", "left")
        covered = {f"e{i}": F.when(self._kept_coverage(r) > 0, F.col(f"e{i}")) for i, r in enumerate(self.spec.regions)}
        return members.withColumns(covered).drop("n_cov", "n_strict", "n_lenient")

    @cached_property
    def opt_outs(self) -> DataFrame:
        """member_id and the runs on which the member counts as opted out, per view."""
        s = self.spec.settings
        rows = self.tables.signals.where((F.col("signal_id") == s.opt_out_signal) & (F.col("inactive") == 0))
        known = self.runs_where(lambda cal: F.col("created_ts") < ts_lit(day_start(cal.as_of)))
        return rows.groupBy(opt_out_key("target_id").alias("member_id")) \
            .agg(F.bit_or(self.every).alias("opt_now"), F.bit_or(known).alias("opt_then"))

    @cached_property
    def mail(self) -> DataFrame:
        """member_id, and the runs on which the member is an active reader or left the reminder unread, per view."""
        s, read, received = self.spec.settings, F.col("read_ts"), F.col("received_ts")
        is_read, is_unread = mbox.inbox_reads(self.tables.mailbox, s), mbox.left_unread(s)
        since = min(c.lookback_start for c in self.runs.calendars)
        start, end = min(c.data_start for c in self.runs.calendars), max(c.data_end for c in self.runs.calendars)
        rows = self.tables.mailbox.where((is_read & (read >= ts_lit(since)))
                                         | (is_unread & received.between(ts_lit(start), ts_lit(end))))
        none = F.lit(0).cast("bigint")
        reader = F.when(is_read, self.runs_where(lambda cal: read >= ts_lit(cal.lookback_start))).otherwise(none)
        unread = F.when(is_unread, self.runs_where(
            lambda cal: received.between(ts_lit(cal.data_start), ts_lit(cal.data_end)))).otherwise(none)
        known = self.runs_where(lambda cal: F.col("loaded_ts") < ts_lit(day_start(cal.as_of)))
        rows = rows.select(canonical_id("recipient_id").alias("member_id"), reader.alias("reader"), unread.alias("unread"),
                           known.alias("known")).where(F.col("member_id").isNotNull())
        return rows.groupBy("member_id").agg(*(
            F.bit_or(F.col(fact) if view == "now" else both(F.col(fact), F.col("known"))).alias(f"{fact}_{view}")
            for fact in ("reader", "unread") for view in VIEWS))

    @cached_property
    def targets(self) -> DataFrame:
        """member_id and a flag ``t{i}`` per region whose workbooks list the member."""
        ids = pop.workbook_id_cells(self.tables.population_cells).where(F.col("member_id").isNotNull())
        return ids.groupBy("member_id").agg(*(F.max(F.col("pop_folder") == r.population_folder).alias(f"t{i}")
                                              for i, r in enumerate(self.spec.regions)))

    @cached_property
    def members(self) -> DataFrame:
        """One row per region and member of any source, with the runs of each stage.

        Output: region, member_id, population, eligible, matched, dated, and per view opted_out, base, cohort,
        readers, unread, ebox, no_ebox, paper.
        """
        wide = self.eligible.join(self.targets, "member_id", "full").join(self.mail, "member_id", "full") \
            .join(self.opt_outs, "member_id", "left")
        none = F.lit(0).cast("bigint")
        bits = lambda name: F.coalesce(F.col(name), none)
        regions = []
        for i, rule in enumerate(self.spec.regions):
            targeted = F.when(F.col(f"t{i}"), self.every).otherwise(none)
            regions.append(F.struct(F.lit(rule.name).alias("region"), targeted.alias("population"), bits(f"e{i}").alias("eligible"),
                                    bits(f"home{i}").alias("home"), bits(f"dated{i}").alias("dated"), bits(f"born{i}").alias("born")))
        facts = [bits(f"{fact}_{view}").alias(f"{fact}_{view}") for fact in ("opt", "reader", "unread") for view in VIEWS]
        rows = wide.select("member_id", F.explode(F.array(*regions)).alias("of"), *facts).select("of.*", "*").drop("of")
        rows = rows.withColumn("matched", both(F.col("population"), F.col("eligible")))
        for view in VIEWS:
            c = lambda name: F.col(f"{name}_{view}")
            rows = rows.withColumns({f"opted_out_{view}": both(F.col("matched"), c("opt")),
                                     f"base_{view}": both(F.col("matched"), F.col("home"), F.bitwise_not(c("opt")))})
            rows = rows.withColumn(f"cohort_{view}", both(c("base"), F.col("born")))
            follow_up = c("unread") if self.spec.unread_scope == "all" else both(c("unread"), c("base"))
            rows = rows.withColumns({f"ebox_{view}": both(c("cohort"), c("reader")), f"no_ebox_{view}": without(c("cohort"), c("reader"))})
            rows = rows.withColumn(f"paper_{view}", either(c("no_ebox"), follow_up))
        return rows

    # -- results by month --------------------------------------------------------

    def by_month(self, rows: DataFrame, bits: str) -> DataFrame:
        """``rows`` once per run whose bit is set in the column ``bits``, which ``campaign_month`` replaces."""
        months = F.array(*(F.struct(F.lit(1 << i).cast("bigint").alias("bit"), date_lit(m).alias("month"))
                           for i, m in enumerate(self.runs.campaign_months)))
        held = F.filter(months, lambda m: F.col(bits).bitwiseAND(m["bit"]) != 0)
        kept = [c for c in rows.columns if c != bits]
        return rows.where(F.col(bits) != 0).select(F.explode(F.transform(held, lambda m: m["month"])).alias("campaign_month"), *kept)

    @property
    def entries(self) -> DataFrame:
        """region, member_id, channel and the runs on whose list the member is."""
        channels = F.array(*(F.struct(F.lit(name).alias("channel"), F.col(bits).alias("runs")) for name, bits in LISTS.items()))
        return self.members.select("region", "member_id", F.inline(channels)).where("runs <> 0")

    def send_lists(self) -> DataFrame:
        """Every list entry of every run: campaign_month, region, channel, member_id."""
        return self.by_month(self.entries, "runs").select("campaign_month", "region", "channel", "member_id")

    def outcomes(self, outcomes: DataFrame) -> DataFrame:
        """What came back after each run, per list: campaign_month, region, channel, entries, outcomes and a count per kind.

        An outcome belongs to the latest run up to its time that has the member on a list of
        its channel, and counts in every region whose list does. Outcomes without such a run
        or without a channel count nowhere. Lists without entries or outcomes show 0.
        """
        begun = self.runs_where(lambda cal: F.col("outcome_ts") >= ts_lit(day_start(cal.as_of)))
        kind = F.upper(trim_ws("kind"))
        # A member's outcomes between two runs are counted before they meet the lists.
        known = outcomes.where(F.col("channel").isin(*LISTS)).select(
            canonical_id("member_id").alias("member_id"), "channel", F.when(kind.isin(*OUTCOME_KINDS), kind).alias("kind"), begun.alias("begun")) \
            .where("member_id is not null and begun <> 0").groupBy("member_id", "channel", "kind", "begun").agg(F.count("*").alias("n"))
        listed = self.entries.groupBy("member_id", "channel").agg(
            F.bit_or("runs").alias("anywhere"), F.collect_list(F.struct("region", "runs")).alias("regions"))
        candidates = both(F.col("anywhere"), F.col("begun"))
        latest = F.call_function("shiftleft", F.lit(1).cast("bigint"), F.length(F.bin(candidates)) - 1)
        counted = known.join(listed, ["member_id", "channel"]).where(candidates != 0) \
            .select("channel", "kind", "n", latest.alias("latest"), F.inline("regions")).where(both(F.col("runs"), F.col("latest")) != 0) \
            .groupBy("region", "channel", "latest").agg(
                F.sum("n").alias("outcomes"), *(F.sum(F.when(F.col("kind") == k, F.col("n"))).alias(c) for k, c in OUTCOME_KINDS.items()))
        entries = self._counts(dict(LISTS)).withColumnsRenamed({"stage": "channel", "n": "entries"})
        key, counts = ["campaign_month", "region", "channel"], ["entries", "outcomes", *OUTCOME_KINDS.values()]
        return self._grid().select("*", F.explode(F.array(*map(F.lit, LISTS))).alias("channel")) \
            .join(entries, key, "left").join(self.by_month(counted, "latest"), key, "left").na.fill(0, counts).select(*key, *counts)

    def list_changes(self) -> DataFrame:
        """List entries that are in one view only: campaign_month, region, channel, member_id, change.

        ``added`` entries come only from rows that arrived after the run day, ``removed`` ones were
        on the list as the data stood then.
        """
        changes = [F.struct(F.lit(channel).alias("channel"), F.lit(change).alias("change"),
                            without(F.col(f"{stage}_{new}"), F.col(f"{stage}_{old}")).alias("runs"))
                   for channel, stage in ((EBOX, "ebox"), (PAPER, "paper"))
                   for change, new, old in (("added", "now", "then"), ("removed", "then", "now"))]
        return self.by_month(self.members.select("region", "member_id", F.inline(F.array(*changes))), "runs") \
            .select("campaign_month", "region", "channel", "member_id", "change")

    def _counts(self, stages: dict[str, str]) -> DataFrame:
        """Members per run, region and stage, whose bits are in the columns named: campaign_month, region, stage, n."""
        return self._counted(F.array(*(F.struct(F.lit(s).alias("stage"), F.col(c).alias("runs")) for s, c in stages.items())))

    def _counted(self, stages: Column) -> DataFrame:
        # Members with the same bits are counted together before months are named.
        alike = self.members.select("region", F.inline(stages)).where("runs <> 0").groupBy("region", "stage", "runs").agg(F.count("*").alias("n"))
        return self.by_month(alike, "runs").groupBy("campaign_month", "region", "stage").agg(F.sum("n").alias("n"))

    def _grid(self) -> DataFrame:
        rows = [(m, r.name) for m in self.runs.campaign_months for r in self.spec.regions]
        return self.tables.members.sparkSession.createDataFrame(rows, "campaign_month date, region string")

    def validation_summary(self) -> DataFrame:
        """Per run and region: base, opted_out, ebox_send, paper_send, no_ebox, not_read."""
        stages = dict(zip(SUMMARY_METRICS, ("base_now", "opted_out_now", "ebox_now", "paper_now", "no_ebox_now", "unread_now")))
        wide = self._counts(stages).groupBy("campaign_month", "region").agg(*(
            F.sum(F.when(F.col("stage") == s, F.col("n"))).alias(s) for s in SUMMARY_METRICS))
        return self._grid().join(wide, ["campaign_month", "region"], "left").na.fill(0, list(SUMMARY_METRICS))

    def stage_counts(self) -> DataFrame:
        """Rows and distinct ids after each stage: campaign_month, region, stage, rows, ids.

        Only ``eligible_rows`` has more rows than ids: it counts kept pairs of member and coverage row.
        """
        stages = {s: s for s in ("eligible", "population", "matched")} | {
            "eligible_rows": "eligible", "readers": "reader_now"} | {s: f"{s}_now" for s in ("base", "cohort", "unread", "ebox", "paper")}
        pairs = F.array(*(F.struct(F.lit(r.name).alias("region"), (F.col("n") * self._kept_coverage(r)).alias("n"),
                                   F.col("province").isin(*r.provinces).alias("lives_there") if r.province_before_dedup
                                   else F.lit(True).alias("lives_there")) for r in self.spec.regions))
        kept = self.affiliations.join(self.coverage, "member_id", "left").select("runs", F.inline(pairs)).where("lives_there and n > 0")
        rows = self.by_month(kept.groupBy("region", "runs").agg(F.sum("n").alias("n")), "runs") \
            .groupBy("campaign_month", "region").agg(F.sum("n").alias("pairs")).withColumn("stage", F.lit("eligible_rows"))
        grid = self._grid().select("*", F.explode(F.array(*map(F.lit, STAGES))).alias("stage"))
        key = ["campaign_month", "region", "stage"]
        return grid.join(self._counts(stages), key, "left").join(rows, key, "left") \
            .select(*key, F.coalesce("pairs", "n", F.lit(0)).cast("bigint").alias("rows"), F.coalesce("n", F.lit(0)).cast("bigint").alias("ids"))

    def repeated_paper(self) -> DataFrame:
        """Per region and run after the first: campaign_month, region, paper, repeats (also on the previous run's paper list)."""
        paper, latest = F.col("paper_now"), F.lit((1 << len(self.runs)) - 2).cast("bigint")
        stages = F.array(F.struct(F.lit("paper").alias("stage"), both(paper, latest).alias("runs")),
                         F.struct(F.lit("repeats").alias("stage"), both(paper, F.shiftleft(paper, 1), latest).alias("runs")))
        counts = self._counted(stages).groupBy("campaign_month", "region").agg(
            *(F.sum(F.when(F.col("stage") == s, F.col("n"))).alias(s) for s in ("paper", "repeats")))
        grid = self._grid().where(F.col("campaign_month") > date_lit(self.runs.campaign_months[0]))
        return grid.join(counts, ["campaign_month", "region"], "left").na.fill(0, ["paper", "repeats"])

    def reminder_gaps(self) -> DataFrame:
        """Targeted members on no list of any run, with the furthest point they reached: member_id, reason."""
        reached = F.when(both(F.col("base_now"), F.col("dated")) != 0, 3).when(F.col("base_now") != 0, 2) \
            .when(F.col("matched") != 0, 1).otherwise(0)
        listed = either(F.col("ebox_now"), F.col("paper_now")) != 0
        members = self.members.groupBy("member_id").agg(
            F.max(listed).alias("listed"), F.max(F.col("population") != 0).alias("targeted"),
            F.max(F.when(F.col("population") != 0, reached)).alias("reached"))
        reasons = F.array(*map(F.lit, ("not_eligible", "not_in_base", "no_birth_month", "missed_month")))
        return members.where("targeted and not listed").select("member_id", F.get(reasons, F.col("reached")).alias("reason"))
