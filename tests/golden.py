"""Twenty hand-made members, each at one boundary of the campaign rules (all data made up for the tests)."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import SparkSession

from cohortcast import schemas
from cohortcast.config import CampaignSettings
from cohortcast.sources.tables import CampaignTables

AS_OF = "2001-07-15"
SETTINGS = CampaignSettings(org="1", inbox_channel="inbox", opt_out_signal="CAMPAIGN", reminder_prefix="REMIND")
READ_AT = datetime(2001, 6, 10, 12, 0, 0)
NEVER = datetime(9999, 12, 31)

# id -> (Brussels lists, Wallonia lists); 'E' eBox, 'P' paper.
EXPECTED = {
    1: ("E", ""), 2: ("P", ""), 3: ("", ""), 4: ("P", "P"), 5: ("P", ""), 6: ("", ""), 7: ("", ""),
    8: ("", "P"), 9: ("P", ""), 10: ("", ""), 11: ("", ""), 12: ("", ""), 13: ("", ""), 14: ("EP", "P"),
    15: ("P", ""), 16: ("E", ""), 17: ("P", ""), 18: ("", ""), 19: ("P", ""), 20: ("", "P"),
}


def _member(mid, province=10, birth=19500615, status="A", vfrom=19900101, vto=99991231, regime="B"):
    return (mid, province, birth, status, vfrom, vto, regime, datetime(2001, 1, 1))


def tables(spark: SparkSession) -> CampaignTables:
    members, coverage, signals, mail = [], [], [], []
    doc = iter(range(1000, 2000))

    def read(mid, when=READ_AT):
        mail.append((next(doc), mid, "1", 1, "inbox", datetime(2001, 6, 1), when, "LETTER", "DELIVERED",
                     datetime(2001, 6, 1)))

    def unread(mid, when=READ_AT):
        mail.append((next(doc), mid, "1", 0, "inbox", when, NEVER, "REMIND_200106", "DELIVERED", when))

    for i in range(1, 21):
        mid = str(i)
        if i == 6:
            members.append(_member(mid, province=4))
        elif i == 8:
            members.append(_member(mid, province=4))
            coverage += [(mid, "755", 19900101), (mid, "756", 19900101)]
        elif i == 9:
            members.append(_member(mid, status="T", vfrom=20010801))
        elif i == 10:
            members.append(_member(mid, vfrom=20010801))
        elif i == 11:
            members.append(_member(mid, vto=20010730))
        elif i in (12, 18):
            members.append(_member(mid, birth=19500715))
        elif i == 13:
            members.append(_member("013"))
            coverage.append(("013", "100", 19900101))
        elif i == 20:
            members += [_member(mid, province=4), _member(mid, province=10)]
        else:
            members.append(_member(mid))
        if i == 7:
            coverage.append((mid, "750", 19900101))
        elif i not in (5, 6, 8, 13):
            coverage.append((mid, "100", 19900101))
        if i in (3, 4):
            signals.append((mid, "CAMPAIGN", 0, datetime(2001, 1, 1)))
        if i == 19:
            signals.append((mid, "CAMPAIGN", 1, datetime(2001, 1, 1)))
        if i in (1, 14):
            read(mid)
        if i in (4, 14):
            unread(mid)
        if i == 15:
            read(mid, datetime(2000, 1, 14, 23, 59, 59))
        if i == 16:
            read(mid, datetime(2000, 1, 15, 0, 0, 0))
        if i == 17:
            read(mid, datetime(9999, 12, 31))
        if i == 18:
            unread(mid, datetime(2001, 6, 30, 23, 59, 59, 500000))

    # Odd rows that must not change any outcome.
    members.append(_member("2"))                                   # exact repeat
    members.append(_member("2", status=None))                      # unknown status
    members.append(_member("2", status="a"))                       # lower-case status
    mail.append(mail[0])                                           # repeated document
    mail.append((1999, "n/a", "1", 1, "inbox", READ_AT, READ_AT, "LETTER", "DELIVERED", READ_AT))
    mail.append((1998, None, "1", 0, "inbox", READ_AT, NEVER, "REMIND_X", "DELIVERED", READ_AT))
    mail.append((1997, "2", "1", 1, "Inbox", READ_AT, READ_AT, "LETTER", "DELIVERED", READ_AT))   # other case
    mail.append((1996, "2", "1", 0, "inbox", READ_AT, NEVER, "remind_x", "DELIVERED", READ_AT))   # look-alike name
    signals.append(("2", "campaign", 0, datetime(2001, 1, 1)))     # other case
    signals.append(("5 ", "CAMPAIGN ", 0, datetime(2001, 1, 1)))   # trailing blank in the signal id

    cells = []
    for folder, file in (("bru", "bru.xlsx"), ("wal", "wal_1.xlsx")):
        cells.append((folder, file, 1, "Sheet1", 1, 1, "s", "LANG", None))
        cells.append((folder, file, 1, "Sheet1", 1, 2, "s", " exid ", None))
        for i in range(1, 21):
            row = i + 1
            if i % 3 == 0:
                cells.append((folder, file, 1, "Sheet1", row, 2, "n", None, float(i)))
            elif i % 3 == 1:
                cells.append((folder, file, 1, "Sheet1", row, 2, "inlineStr", f" 0{i}.0", None))
            else:
                cells.append((folder, file, 1, "Sheet1", row, 2, "s", str(i), None))
            cells.append((folder, file, 1, "Sheet1", row, 1, "s", "FR", None))
        cells.append((folder, file, 1, "Sheet1", 30, 2, "s", "n/a", None))
        cells.append((folder, file, 2, "notes", 1, 1, "s", "EXID", None))
        cells.append((folder, file, 2, "notes", 2, 1, "s", "999", None))

    def df(rows, schema):
        return spark.createDataFrame(rows, schema)

    return CampaignTables(
        members=df(members, schemas.MEMBERS),
        coverage=df(coverage, schemas.COVERAGE),
        signals=df(signals, schemas.SIGNALS),
        mailbox=df(mail, schemas.MAILBOX),
        population_cells=df(cells, schemas.POPULATION_CELLS),
    )
