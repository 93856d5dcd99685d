"""Run calendar against worked examples."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from cohortcast.functions.periods import RunSet, add_months, list_name, monthly_run_dates, run_calendar

CASES = [
    ("2001-07-15", date(2001, 6, 1), datetime(2001, 6, 30, 23, 59, 59), 20010731, 20010801, datetime(2000, 1, 15), "07_2001"),
    ("2026-01-10", date(2025, 12, 1), datetime(2025, 12, 31, 23, 59, 59), 20260131, 20260201, datetime(2024, 7, 10), "01_2026"),
    ("2024-03-31", date(2024, 2, 1), datetime(2024, 2, 29, 23, 59, 59), 20240331, 20240401, datetime(2022, 9, 30), "03_2024"),
    ("2026-12-01", date(2026, 11, 1), datetime(2026, 11, 30, 23, 59, 59), 20261231, 20270101, datetime(2025, 6, 1), "12_2026"),
    ("2027-02-28", date(2027, 1, 1), datetime(2027, 1, 31, 23, 59, 59), 20270228, 20270301, datetime(2025, 8, 28), "02_2027"),
    ("2026-07-15", date(2026, 6, 1), datetime(2026, 6, 30, 23, 59, 59), 20260731, 20260801, datetime(2025, 1, 15), "07_2026"),
]


@pytest.mark.parametrize("as_of,data_month,data_end,month_end,next_start,lookback,suffix", CASES)
def test_calendar(as_of, data_month, data_end, month_end, next_start, lookback, suffix):
    cal = run_calendar(as_of)
    assert cal.data_month == data_month
    assert cal.data_start == datetime(data_month.year, data_month.month, 1)
    assert cal.data_end == data_end
    assert cal.month_end_ymd == month_end
    assert cal.next_start_ymd == next_start
    assert cal.lookback_start == lookback
    assert list_name("Brussels", "eBox", cal.as_of) == f"Brussels_eBox_Send_{suffix}"


def test_add_months_clamps_day():
    assert add_months(date(2024, 3, 31), -1) == date(2024, 2, 29)
    assert add_months(date(2027, 2, 28), -18) == date(2025, 8, 28)


def test_span_run_dates():
    dates = monthly_run_dates("2024-02-15", "2027-01-15")
    assert len(dates) == 36 and dates[0] == date(2024, 2, 15) and dates[-1] == date(2027, 1, 15)


def test_runset_rejects_two_dates_in_one_month():
    with pytest.raises(ValueError):
        RunSet(["2026-07-01", "2026-07-15"])
