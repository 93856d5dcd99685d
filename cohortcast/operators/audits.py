"""Audits of a campaign run and of its inputs.

Each audit is a small aggregation over stages the run already defines, so an
audit job shares scans and exchanges with the lists it explains. Per-member
audits group by the member key and combine map-side; none gathers a member's
rows, a file's cells or a region's list into one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortcast.config import EBOX, PAPER
from cohortcast.functions.ids import canonical_id, number_cell_id, strip_commas, trim_ws
from cohortcast.functions.periods import RunSet, run_calendar, ts_lit
from cohortcast.operators import eligibility as elig
from cohortcast.operators import mailbox as mbox
from cohortcast.operators.campaign import CampaignRun, union_all
from cohortcast.operators.population import id_columns


def _flags_by_member(*frames: DataFrame) -> DataFrame:
    """One row per campaign_month and member_id with the boolean columns of all ``frames``, true where any row has true.

    One aggregation takes the place of a chain of joins on the member: such
    joins all run in the same task, and each keeps its own sorted rows there.
    """
    keys = ["campaign_month", "member_id"]
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
    return rows.groupBy(*keys).agg(*[F.coalesce(F.max(c), F.lit(False)).alias(c) for c in rows.columns if c not in keys])


# -- eligibility and the base -------------------------------------------------

def exclusion_reasons(run: CampaignRun) -> DataFrame:
    """Per region: distinct member keys by the first eligibility rule they fail.

    Reasons in order: no_active_period, regime, province (Wallonia only),
    coverage, else eligible. Output: campaign_month, region, reason, members.
    """
    s = run.spec.settings
    members = run.tables.members
    frames = []
    for cal in run.runs.calendars:
        in_force = elig.affiliation_in_force(F.lit(cal.month_end_ymd), F.lit(cal.next_start_ymd), s)
        ok_period = F.coalesce(in_force, F.lit(False))
        ok_regime = ok_period & F.coalesce(F.col("regime") == s.regime, F.lit(False))
        per_key_cols = [F.max(ok_period).alias("p"), F.max(ok_regime).alias("r")]
        for rule in run.spec.regions:
            if rule.province_before_dedup:
                ok_prov = ok_regime & F.coalesce(F.col("province").isin(*rule.provinces), F.lit(False))
                per_key_cols.append(F.max(ok_prov).alias(f"v_{rule.name}"))
        keys = (members.select(trim_ws("member_id").alias("member_key"), "status", "valid_from_ymd",
                               "valid_to_ymd", "regime", "province")
                .groupBy("member_key").agg(*per_key_cols))
        keys = keys.join(run.coverage_keys, "member_key", "left")
        for rule in run.spec.regions:
            regional = F.col(f"v_{rule.name}") if rule.province_before_dedup else F.col("r")
            if rule.missing_coverage_passes:
                cov_ok = F.col("lenient_ok").isNull() | F.col("lenient_ok")
            else:
                cov_ok = F.coalesce(F.col("strict_ok"), F.lit(False))
            reason = (F.when(~F.col("p"), "no_active_period").when(~F.col("r"), "regime"))
            if rule.province_before_dedup:
                reason = reason.when(~regional, "province")
            reason = reason.when(~cov_ok, "coverage").otherwise("eligible")
            frames.append(keys.select(F.lit(cal.campaign_month).cast("date").alias("campaign_month"),
                                      F.lit(rule.name).alias("region"), reason.alias("reason")))
    return (union_all(frames).groupBy("campaign_month", "region", "reason")
            .agg(F.count(F.lit(1)).alias("members")))


def missing_coverage(run: CampaignRun) -> DataFrame:
    """Per region: base size and base members whose chosen coverage code is NULL."""
    counts = (run.base_all.groupBy("campaign_month", "region")
              .agg(F.count(F.lit(1)).alias("base_members"),
                   F.count_if(F.col("coverage_code").isNull()).alias("without_code")))
    out = run.run_grid().join(counts, ["campaign_month", "region"], "left")
    return out.select("campaign_month", "region", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                                                     for c in ("base_members", "without_code")])


def _with_readers(run: CampaignRun, df: DataFrame) -> DataFrame:
    """Add is_reader to (campaign_month, member_id, ...) rows of a one-run plan."""
    flagged = run.readers.select("member_id", F.lit(True).alias("is_reader"))
    return (df.join(flagged, "member_id", "left")
            .withColumn("is_reader", F.coalesce(F.col("is_reader"), F.lit(False))))


def reader_rate_by_province(run: CampaignRun) -> DataFrame:
    """Per region and province of the base: members, active readers, rate."""
    flagged = _with_readers(run, run.base_all)
    out = (flagged.groupBy("campaign_month", "region", "province")
           .agg(F.count(F.lit(1)).alias("base_members"), F.count_if("is_reader").alias("readers")))
    return out.withColumn("rate", F.col("readers") / F.col("base_members"))


def cohort_sizes(run: CampaignRun) -> DataFrame:
    """Per region and birth month of the base (0 and NULL as their own groups): members."""
    return (run.base_all.groupBy("campaign_month", "region", "birth_month")
            .agg(F.count(F.lit(1)).alias("base_members")))


def reach_by_age_band(run: CampaignRun) -> DataFrame:
    """Per region and ten-year age band: base, cohort, eBox and no-eBox members."""
    cal = run.runs.first
    base = _with_readers(run, run.base_all)
    age = F.lit(cal.as_of.year) - F.floor(F.col("birth_ymd") / 10000)
    band = (F.floor(age / 10) * 10).cast("int")
    in_cohort = F.col("birth_month") == F.lit(cal.data_month_number)
    out = (base.groupBy("campaign_month", "region", band.alias("age_band"))
           .agg(F.count(F.lit(1)).alias("base_members"), F.count_if(in_cohort).alias("cohort"),
                F.count_if(in_cohort & F.col("is_reader")).alias("ebox")))
    return out.withColumn("no_ebox", F.col("cohort") - F.col("ebox"))


def lookback_scenarios(run: CampaignRun, lookbacks: list[int]) -> DataFrame:
    """Sizes of the run's lists if a read made a member an active reader for other numbers of months.

    One scan of the mailbox back to the longest look-back gives each member's
    latest read; every look-back is then a count over the cohort. Output:
    lookback_months, region, ebox_send, paper_send, no_ebox.
    """
    as_of = run.runs.first.as_of
    reads = mbox.reader_last_reads(run.tables.mailbox, RunSet(as_of, max(lookbacks)), run.spec.settings)
    follow_up = run._unread_by_region().select("region", "member_id")
    cohort = (run.base_all.where(F.col("birth_month") == run.runs.first.data_month_number).select("region", "member_id")
              .join(reads, "member_id", "left")
              .join(follow_up.withColumn("unread", F.lit(True)), ["region", "member_id"], "left"))

    def sizes(months: int) -> Column:
        since = ts_lit(run_calendar(as_of, months).lookback_start)
        active = F.coalesce(F.col("last_read") >= since, F.lit(False))
        return F.struct(F.lit(months).alias("lookback_months"), F.count_if(active).alias("ebox_send"),
                        F.count_if(~active).alias("no_ebox"),
                        F.count_if(~active & F.col("unread").isNull()).alias("paper_only"))

    counts = cohort.groupBy("region").agg(F.array(*map(sizes, lookbacks)).alias("sizes")) \
        .select("region", F.inline("sizes"))
    grid = run.run_grid().select("region", F.explode(F.lit(lookbacks)).alias("lookback_months"))
    unread = follow_up.groupBy("region").agg(F.count(F.lit(1)).alias("unread"))
    out = grid.join(counts, ["region", "lookback_months"], "left").join(unread, "region", "left")
    count = lambda name: F.coalesce(name, F.lit(0)).cast("bigint")
    return out.select("lookback_months", "region", count("ebox_send").alias("ebox_send"),
                      (count("paper_only") + count("unread")).alias("paper_send"), count("no_ebox").alias("no_ebox"))


# -- lists ---------------------------------------------------------------------

def both_channels(run: CampaignRun) -> DataFrame:
    """Members on both the eBox and the paper list of the same region."""
    keys = ["campaign_month", "region", "member_id"]
    return run.cohort_all.where(F.col("is_reader")).select(*keys).join(run.paper_all.select(*keys), keys, "left_semi")


def opted_out_on_paper(run: CampaignRun) -> DataFrame:
    """Paper entries that come only from the unread rule, flagged opted out, in base, eligible."""
    def by_region(name: str) -> list[Column]:
        return [(F.col("region") == r.name).alias(f"{name}{i}") for i, r in enumerate(run.spec.regions)]

    month = ["campaign_month", "member_id"]
    eligible = [F.col(f"r{i}").isNotNull().alias(f"eligible{i}") for i in range(len(run.spec.regions))]
    members = _flags_by_member(
        run.paper_all.where(~F.col("from_cohort")).select(*month, *by_region("listed")),
        run.base_all.select(*month, *by_region("base")),
        run.eligible_wide.select("campaign_month", F.col("member_key").alias("member_id"), *eligible),
        run._in_every_month(run.opt_outs.select(F.col("member_key").alias("member_id"), F.lit(True).alias("opted_out"))))
    per_region = run._region_array(*[lambda i, r, c=c: F.col(f"{c}{i}").alias(c) for c in ("listed", "base", "eligible")])
    return (members.select(*month, "opted_out", F.explode(per_region).alias("x")).where("x.listed")
            .select("campaign_month", F.col("x.region").alias("region"), "member_id", "opted_out",
                    F.col("x.base").alias("in_base"), F.col("x.eligible").alias("eligible")))


def list_invariants(run: CampaignRun, lists: DataFrame | None = None) -> DataFrame:
    """Per region: no_null_ids, no_repeats, cohort_split and paper_bounds, each with ok true when it holds.

    ``lists`` (campaign_month, region, channel, member_id) are the lists to check,
    such as written ones read back; by default the run's own. They are counted as
    they are and held against the run's cohort, readers and unread reminders:
    every cohort member must be on a list, and on both only with an unread
    reminder; the paper list must hold at least the larger and at most both of
    the cohort members without eBox and the unread follow-up.
    """
    lists = run.send_lists() if lists is None else lists
    keys = ["campaign_month", "region", "member_id"]
    entries = lists.groupBy(*keys).agg(F.count_if(F.col("channel") == EBOX).alias("ebox"),
                                       F.count_if(F.col("channel") == PAPER).alias("paper"))
    listed = entries.groupBy("region").agg(
        (F.count_if(F.col("member_id").isNull()) == 0).alias("no_null_ids"),
        (F.count_if(F.col("member_id").isNotNull() & (F.greatest("ebox", "paper") > 1)) == 0).alias("no_repeats"),
        F.sum("paper").alias("paper_send"))
    unread = run.unread.select("campaign_month", "member_id", F.lit(True).alias("unread"))
    cohort = (run.cohort_all.select(*keys).join(entries, keys, "left")
              .join(unread, ["campaign_month", "member_id"], "left"))
    on_ebox, on_paper = F.coalesce(F.col("ebox") > 0, F.lit(False)), F.coalesce(F.col("paper") > 0, F.lit(False))
    wrong = (~on_ebox & ~on_paper) | (on_ebox & on_paper & F.col("unread").isNull())
    split = cohort.groupBy("region").agg((F.count_if(wrong) == 0).alias("cohort_split"))
    sent = F.coalesce("paper_send", F.lit(0))
    bounds = run.validation_summary().select("region", "no_ebox", "not_read").join(listed, "region", "left").select(
        "region", "no_null_ids", "no_repeats",
        sent.between(F.greatest("no_ebox", "not_read"), F.col("no_ebox") + F.col("not_read")).alias("paper_bounds"))
    regions = run.spark.createDataFrame([(r.name,) for r in run.spec.regions], "region string")
    checks = ("no_null_ids", "no_repeats", "cohort_split", "paper_bounds")
    table = regions.join(split, "region", "left").join(bounds, "region", "left")
    stacked = F.array(*[F.struct(F.lit(c).alias("check_name"), F.coalesce(F.col(c), F.lit(True)).alias("ok"))
                        for c in checks])
    return table.select("region", F.explode(stacked).alias("x")).select(
        "region", F.col("x.check_name").alias("check_name"), F.col("x.ok").alias("ok"))


def paper_sample(run: CampaignRun, seed: int = 7, fraction: float = 0.01) -> DataFrame:
    """Per region, exactly ceil(n * fraction) distinct paper-list members drawn at random.

    Each member gets a seeded 64-bit hash as its random key and the smallest
    keys win, so every member is equally likely and the draw is repeatable.
    Only members whose key falls under a generous per-region bound (a few
    times the expected k-th key) are ranked, so a region's list is never
    sorted in one task; if the bound happens to leave too few, it widens.
    """
    lists = run.paper_all.select("region", "member_id").withColumn("_key", F.xxhash64(F.lit(seed), "member_id"))
    # Map the signed hash onto [0, 1).
    lists = lists.withColumn("_u", (F.col("_key").cast("double") + F.lit(2.0 ** 63)) / F.lit(2.0 ** 64))
    sizes = lists.groupBy("region").agg(F.count(F.lit(1)).alias("_n"))
    sizes = sizes.withColumn("_k", F.ceil(F.col("_n") * F.lit(fraction)).cast("long"))
    factor = 4.0
    while True:
        bound = F.least(F.lit(1.0), (F.col("_k") * F.lit(factor) + F.lit(20.0)) / F.col("_n"))
        cand = lists.join(F.broadcast(sizes), "region").where(F.col("_u") < bound)
        w = Window.partitionBy("region").orderBy("_u", "member_id")
        ranked = cand.withColumn("_r", F.row_number().over(w))
        short = (ranked.groupBy("region", "_k").agg(F.count(F.lit(1)).alias("_c"))
                 .where(F.col("_c") < F.col("_k")).limit(1).count())
        if short == 0 or factor > 1e9:
            return ranked.where(F.col("_r") <= F.col("_k")).select("region", "member_id")
        factor *= 8


# -- ids -------------------------------------------------------------------------

def _id_report(source: str, df: DataFrame, raw: Column) -> DataFrame:
    t = df.select(raw.alias("raw")).select("raw", canonical_id("raw").alias("cid"))
    return t.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("raw").isNull()).alias("missing"),
        F.count_if(F.col("raw").isNotNull() & (F.col("cid") == F.col("raw"))).alias("clean"),
        F.count_if(F.col("raw").isNotNull() & F.col("cid").isNotNull() & (F.col("cid") != F.col("raw"))).alias("repaired"),
        F.count_if(F.col("raw").isNotNull() & F.col("cid").isNull()).alias("rejected"),
    ).select(F.lit(source).alias("source"), "*")


def id_cleaning_report(run: CampaignRun) -> DataFrame:
    """Per id source: rows, missing, clean, repaired and rejected ids."""
    t = run.tables
    cells = id_cells_with_raw(t.population_cells)
    return union_all([
        _id_report("members.member_id", t.members, F.col("member_id")),
        _id_report("coverage.member_id", t.coverage, F.col("member_id")),
        _id_report("signals.target_id", t.signals, strip_commas("target_id")),
        _id_report("mailbox.recipient_id", t.mailbox, F.col("recipient_id")),
        _id_report("population.id_cell", cells, F.col("raw_value")),
    ])


def id_cells_with_raw(cells: DataFrame) -> DataFrame:
    """Id-column cells of sheet 1 with their raw text (number cells as integer text) and canonical id."""
    ids = id_columns(cells)
    body = cells.where((F.col("sheet_no") == 1) & (F.col("row_no") >= 2))
    joined = body.join(ids, (body.pop_file == ids.pop_file) & (body.col_no == ids.id_col), "left_semi")
    is_number = F.col("cell_type") == "n"
    raw = F.when(is_number, number_cell_id("number_value")).otherwise(F.col("text_value"))
    return joined.select("pop_folder", "pop_file", "row_no", "cell_type", "text_value", "number_value",
                         raw.alias("raw_value"),
                         F.when(is_number, number_cell_id("number_value"))
                         .otherwise(canonical_id("text_value")).alias("member_id"))


def rejected_ids(run: CampaignRun) -> DataFrame:
    """Mailbox documents and workbook cells whose member id cannot be read: source, ref, raw_value."""
    m = run.tables.mailbox
    mail = (m.select("document_id", "recipient_id").distinct()
            .where(F.col("recipient_id").isNull() | canonical_id("recipient_id").isNull())
            .select(F.lit("mailbox").alias("source"), F.col("document_id").cast("string").alias("ref"),
                    F.col("recipient_id").alias("raw_value")))
    cells = id_cells_with_raw(run.tables.population_cells).where(F.col("member_id").isNull())
    finite = ~F.isnan("number_value") & (F.abs("number_value") != F.lit(float("inf")))
    cell_raw = F.when(F.col("cell_type") == "n",
                      F.when(finite, F.col("number_value").cast("string"))).otherwise(F.col("text_value"))
    work = cells.select(F.lit("workbook").alias("source"),
                        F.concat_ws(":", "pop_file", F.col("row_no").cast("string")).alias("ref"),
                        cell_raw.alias("raw_value"))
    return mail.unionByName(work)


def input_domain_checks(run: CampaignRun) -> DataFrame:
    """Per input check: rows tested and rows breaking the column's domain."""
    t = run.tables
    b = F.col("birth_ymd")
    month_part, day_part = F.floor(b / 100) % 100, b % 100
    member_checks = {
        "status": ~F.coalesce(F.col("status").isin("A", "T", "B", "C", "L", "O"), F.lit(False)),
        "province": ~F.coalesce(F.col("province").between(1, 12), F.lit(False)),
        "birth_date": b.isNull() | ~month_part.between(1, 12) | ~day_part.between(1, 31),
        "period": F.coalesce(F.col("valid_from_ymd") > F.col("valid_to_ymd"), F.lit(False)),
    }
    frames = []

    def checks(table: str, df: DataFrame, named: dict[str, Column]) -> None:
        agg = df.agg(F.count(F.lit(1)).alias("rows_checked"),
                     *[F.count_if(c).alias(f"f_{n}") for n, c in named.items()])
        for n in named:
            frames.append(agg.select(F.lit(table).alias("table_name"), F.lit(n).alias("check_name"),
                                     "rows_checked", F.col(f"f_{n}").alias("failed")))

    checks("members", t.members, member_checks)
    checks("coverage", t.coverage, {"code": ~F.coalesce(F.col("coverage_code").rlike("^[0-9]{3}$"), F.lit(False))})
    checks("mailbox", t.mailbox, {
        "is_read": ~F.coalesce(F.col("is_read").isin(0, 1), F.lit(False)),
        "read_order": F.coalesce(F.col("read_ts") < F.col("received_ts"), F.lit(False)),
        "recipient": canonical_id("recipient_id").isNull(),
    })
    checks("signals", t.signals, {
        "target": ~F.coalesce(trim_ws(strip_commas("target_id")).rlike("^[0-9]+$"), F.lit(False)),
    })
    return union_all(frames)


def member_id_variants(members: DataFrame) -> DataFrame:
    """Canonical ids stored under two or more trimmed spellings: member_id, variants, has_plain."""
    spelled = (members.select(trim_ws("member_id").alias("spelling")).distinct()
               .select("spelling", canonical_id("spelling").alias("member_id"))
               .where(F.col("member_id").isNotNull()))
    out = (spelled.groupBy("member_id")
           .agg(F.count(F.lit(1)).alias("variants"), F.max(F.col("spelling") == F.col("member_id")).alias("has_plain")))
    return out.where(F.col("variants") >= 2)


def member_history_conflicts(members: DataFrame) -> DataFrame:
    """Member keys whose rows disagree on province or birth date: member_key, provinces, birth_dates, rows."""
    keyed = members.select(trim_ws("member_id").alias("member_key"), "province", "birth_ymd")
    out = (keyed.groupBy("member_key")
           .agg(F.count_distinct("province").alias("provinces"),
                F.count_distinct("birth_ymd").alias("birth_dates"),
                F.count(F.lit(1)).alias("rows")))
    return out.where((F.col("provinces") > 1) | (F.col("birth_dates") > 1))


# -- workbooks -------------------------------------------------------------------

def population_file_stats(cells: DataFrame) -> DataFrame:
    """Per workbook: id column, id cells, readable ids, distinct ids, rejected and repeated."""
    files = cells.select("pop_folder", "pop_file").distinct()
    ids = id_columns(cells)
    id_cells = id_cells_with_raw(cells)
    per_id = (id_cells.where(F.col("member_id").isNotNull()).select("pop_file", "member_id").distinct()
              .groupBy("pop_file").agg(F.count(F.lit(1)).alias("distinct_ids")))
    counts = (id_cells.groupBy("pop_file")
              .agg(F.count(F.lit(1)).alias("id_cells"), F.count("member_id").alias("ids")))
    out = files.join(ids, "pop_file", "left").join(counts, "pop_file", "left").join(per_id, "pop_file", "left")
    z = {c: F.coalesce(F.col(c), F.lit(0)).cast("bigint") for c in ("id_cells", "ids", "distinct_ids")}
    return out.select("pop_folder", "pop_file", "id_col", z["id_cells"].alias("id_cells"),
                      z["ids"].alias("ids"), z["distinct_ids"].alias("distinct_ids"),
                      (z["id_cells"] - z["ids"]).alias("rejected"), (z["ids"] - z["distinct_ids"]).alias("repeated"))


def population_overlap(id_cells: DataFrame, folder: str) -> DataFrame:
    """Pairs of a folder's workbooks sharing ids: file_a < file_b, shared distinct ids.

    Ids are grouped by the exact set of files listing them; file pairs are
    expanded from those few distinct sets (with their id counts), never per id.
    """
    per_id = (id_cells.where((F.col("pop_folder") == folder) & F.col("member_id").isNotNull())
              .select("member_id", "pop_file").distinct()
              .groupBy("member_id").agg(F.array_sort(F.collect_set("pop_file")).alias("files")))
    sets = (per_id.where(F.size("files") >= 2).groupBy("files").agg(F.count(F.lit(1)).alias("ids")))
    pairs = (sets.select("ids", F.posexplode("files").alias("i", "file_a"), "files")
             .select("ids", "file_a", F.explode(F.slice("files", F.col("i") + 2, F.size("files"))).alias("file_b")))
    return pairs.groupBy("file_a", "file_b").agg(F.sum("ids").cast("bigint").alias("shared"))


def population_unmatched(run: CampaignRun) -> DataFrame:
    """Per region, target ids no eligible member matches, with a reason.

    not_eligible: some members row has that key; key_variant: some trimmed
    member id has that canonical id (e.g. stored with a leading zero);
    otherwise not_a_member.
    """
    matched = [(F.col("region") == r.name).alias(f"m{i}") for i, r in enumerate(run.spec.regions)]
    spellings = run.tables.members.select(trim_ws("member_id").alias("key")).select(F.inline(F.array(
        F.struct(F.col("key").alias("member_id"), F.lit(True).alias("is_key"), F.lit(False).alias("is_canonical")),
        F.struct(canonical_id("key").alias("member_id"), F.lit(False).alias("is_key"), F.lit(True).alias("is_canonical")))))
    ids = _flags_by_member(run._in_every_month(run.targets), run.matched_all.select("campaign_month", "member_id", *matched),
                           run._in_every_month(spellings.where(F.col("member_id").isNotNull())))
    reason = (F.when(F.col("is_key"), "not_eligible").when(F.col("is_canonical"), "key_variant")
              .otherwise("not_a_member"))
    lost = run._region_array(lambda i, r: (F.col(f"t{i}") & ~F.col(f"m{i}")).alias("lost"))
    return (ids.select("campaign_month", "member_id", reason.alias("reason"), F.explode(lost).alias("x")).where("x.lost")
            .select("campaign_month", F.col("x.region").alias("region"), "member_id", "reason"))


# -- signals and reminders -----------------------------------------------------

def opt_out_trend(signals: DataFrame, opt_out_signal: str) -> DataFrame:
    """New opt-outs per month, dated by each member key's earliest active opt-out signal."""
    first = (signals.where((F.col("signal_id") == opt_out_signal) & (F.col("inactive") == 0))
             .select(trim_ws(strip_commas("target_id")).alias("member_key"), "created_ts")
             .groupBy("member_key").agg(F.min("created_ts").alias("first_ts")))
    return (first.groupBy(F.trunc(F.to_date("first_ts"), "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("new_opt_outs")))


def unread_streaks(unread_by_month: DataFrame, last_month) -> DataFrame:
    """Members unread in ``last_month``: how many consecutive months back (including it) they stayed unread.

    ``unread_by_month``: distinct (data_month, member_id). Gaps-and-islands per
    member over at most one row per month.
    """
    from cohortcast.functions.periods import date_lit
    idx = F.year("data_month") * 12 + F.month("data_month")
    rows = unread_by_month.where(F.col("data_month") <= date_lit(last_month)).select("member_id", idx.alias("m"))
    last_idx = last_month.year * 12 + last_month.month
    current = rows.where(F.col("m") == last_idx).select("member_id")
    hist = rows.join(current, "member_id", "left_semi")
    w = Window.partitionBy("member_id").orderBy(F.desc("m"))
    island = hist.withColumn("_gap", F.lit(last_idx) - F.col("m") - (F.row_number().over(w) - 1))
    return (island.where(F.col("_gap") == 0).groupBy("member_id")
            .agg(F.count(F.lit(1)).cast("int").alias("streak")))

