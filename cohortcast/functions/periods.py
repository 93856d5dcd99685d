"""Run calendar: every date bound a monthly run uses, from one run date.

A run on ``as_of`` belongs to the *campaign month* of ``as_of``. It looks at the
*data month* (the month before): the birth-month cohort and the unread
reminders come from there. Affiliations must be in force for the campaign
month, and a member is an active eBox reader if they read an inbox document in
the ``lookback_months`` before ``as_of`` (not rounded to a month start).

The bounds are plain parameters of the plan, computed once per run date, so
Catalyst folds them into literals and pushes them into the scans.
"""

from __future__ import annotations

import calendar
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def add_months(d: date, months: int) -> date:
    """Calendar month shift; the day is clamped to the target month's length."""
    index = d.year * 12 + (d.month - 1) + months
    year, month = divmod(index, 12)
    month += 1
    return date(year, month, min(d.day, calendar.monthrange(year, month)[1]))


def month_start(d: date) -> date:
    return date(d.year, d.month, 1)


def month_last_day(d: date) -> date:
    return date(d.year, d.month, calendar.monthrange(d.year, d.month)[1])


def ymd(d: date) -> int:
    return d.year * 10000 + d.month * 100 + d.day


@dataclass(frozen=True)
class RunCalendar:
    """Date bounds of one monthly run."""

    as_of: date
    campaign_month: date          # first day of the run's month
    data_month: date              # first day of the month before
    data_start: datetime          # data month, first day 00:00:00
    data_end: datetime            # data month, last day 23:59:59 (inclusive)
    month_end_ymd: int            # last day of the campaign month, yyyyMMdd
    next_start_ymd: int           # first day of the next month, yyyyMMdd
    lookback_start: datetime      # as_of minus the look-back, 00:00:00

    @property
    def data_month_number(self) -> int:
        return self.data_month.month


def run_calendar(as_of: date | str, lookback_months: int = 18) -> RunCalendar:
    """All bounds of the run on ``as_of``."""
    if isinstance(as_of, str):
        as_of = date.fromisoformat(as_of)
    if isinstance(as_of, datetime):
        as_of = as_of.date()
    campaign = month_start(as_of)
    data = add_months(campaign, -1)
    data_last = month_last_day(data)
    lookback = add_months(as_of, -lookback_months)
    return RunCalendar(
        as_of=as_of,
        campaign_month=campaign,
        data_month=data,
        data_start=datetime(data.year, data.month, 1),
        data_end=datetime(data_last.year, data_last.month, data_last.day, 23, 59, 59),
        month_end_ymd=ymd(month_last_day(campaign)),
        next_start_ymd=ymd(add_months(campaign, 1)),
        lookback_start=datetime(lookback.year, lookback.month, lookback.day),
    )


def monthly_run_dates(first: date | str, last: date | str, day: int = 15) -> list[date]:
    """Run dates on ``day`` of every month from ``first`` to ``last`` inclusive."""
    first = date.fromisoformat(first) if isinstance(first, str) else first
    last = date.fromisoformat(last) if isinstance(last, str) else last
    out, d = [], date(first.year, first.month, day)
    while d <= last:
        if d >= first:
            out.append(d)
        d = add_months(d, 1)
    return out


def list_name(region: str, channel: str, as_of: date) -> str:
    """Name of a send list: ``{Region}_{Channel}_Send_{MM}_{YYYY}`` of the campaign month."""
    return f"{region}_{channel}_Send_{as_of.month:02d}_{as_of.year}"


def ts_lit(value: datetime) -> Column:
    """A wall-clock timestamp literal (no time zone)."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")


def date_lit(value: date) -> Column:
    return F.lit(value.isoformat()).cast("date")


def day_start(d: date) -> datetime:
    return datetime(d.year, d.month, d.day)


class RunSet:
    """One or more monthly runs computed together (a backfill, or a single month).

    Stages keep a ``campaign_month`` column so that one plan builds every
    month's lists; per-month bounds become literals (one run) or a small CASE
    over the run months (several), never a join against a calendar table.
    """

    def __init__(self, as_of_dates, lookback_months: int = 18):
        if isinstance(as_of_dates, (date, str)):
            as_of_dates = [as_of_dates]
        cals = [run_calendar(d, lookback_months) for d in as_of_dates]
        by_month: dict[date, RunCalendar] = {}
        for cal in cals:
            if cal.campaign_month in by_month:
                raise ValueError(f"two run dates fall in campaign month {cal.campaign_month}")
            by_month[cal.campaign_month] = cal
        if not by_month:
            raise ValueError("no run date given")
        self.calendars: list[RunCalendar] = [by_month[m] for m in sorted(by_month)]

    def __len__(self) -> int:
        return len(self.calendars)

    @property
    def single(self) -> bool:
        return len(self.calendars) == 1

    @property
    def first(self) -> RunCalendar:
        return self.calendars[0]

    @property
    def campaign_months(self) -> list[date]:
        return [c.campaign_month for c in self.calendars]

    def month_col(self) -> Column:
        """The campaign month of a one-run plan, as a literal."""
        return date_lit(self.first.campaign_month)

    def attr(self, campaign_month: Column, name: str) -> Column:
        """A per-run bound looked up by campaign month."""
        lit_of = (lambda v: ts_lit(v) if isinstance(v, datetime) else
                  date_lit(v) if isinstance(v, date) else F.lit(v))
        if self.single:
            return lit_of(getattr(self.first, name))
        expr = None
        for cal in self.calendars:
            cond = campaign_month == date_lit(cal.campaign_month)
            value = lit_of(getattr(cal, name))
            expr = F.when(cond, value) if expr is None else expr.when(cond, value)
        return expr

    def data_month_number(self, campaign_month: Column) -> Column:
        """Month number (1-12) of the data month of each campaign month."""
        if self.single:
            return F.lit(self.first.data_month_number)
        return F.month(F.add_months(campaign_month, -1))
