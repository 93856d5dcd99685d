"""Reference SQL (DuckDB dialect) for the campaign queries, used by the tests.

Each constant computes, by brute force and straight from the rules, what the
job of the same name in ``campaign_jobs`` returns for ``RUN_DATE`` over tables
registered as views named after the inputs. Unlike the Spark jobs, the SQL
builds every (member row x coverage row) pair and ranks whole rows, so it is an
independent check of the per-key decomposition the jobs use.
"""

from __future__ import annotations

# Settings of the run the constants describe: run date 2026-07-15, campaign
# month 07/2026, data month June 2026, look-back start 2025-01-15.
MONTH_END_YMD = 20260731
NEXT_START_YMD = 20260801
DATA_START = "2026-06-01 00:00:00"
DATA_END = "2026-06-30 23:59:59"
LOOKBACK_START = "2025-01-15 00:00:00"
DATA_MONTH = 6

WS = r"[ \t\n\x0B\f\r]"
NUMBER = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def trim_ws(x: str) -> str:
    return f"regexp_replace({x}, '^{WS}+|{WS}+$', '', 'g')"


def canon_cte(name: str, source: str) -> str:
    """CTE ``name(raw, cid)``: canonical id of each distinct text ``raw`` selected by ``source``."""
    return f"""{name} AS (
  SELECT raw, CASE WHEN ok THEN CAST(TRY_CAST(sign || whole AS BIGINT) AS VARCHAR) END AS cid
  FROM (
    SELECT raw, ok, sign,
           CASE WHEN regexp_matches(dg, '^0*$') THEN '0'
                WHEN pt <= 0 THEN '0'
                WHEN pt <= length(dg) THEN substr(dg, 1, pt)
                WHEN pt - length(dg) <= 20 THEN dg || repeat('0', pt - length(dg)) END AS whole
    FROM (
      SELECT raw, ok, sign, ip || fp AS dg,
             length(ip) + CASE WHEN et = '' THEN 0
                               WHEN TRY_CAST(et AS INTEGER) IS NOT NULL THEN TRY_CAST(et AS INTEGER)
                               WHEN starts_with(et, '-') THEN -1000000 ELSE 1000000 END AS pt
      FROM (
        SELECT raw, regexp_matches(t, '{NUMBER}') AS ok,
               regexp_extract(t, '^([+-]?)', 1) AS sign,
               regexp_extract(t, '^[+-]?([0-9]*)', 1) AS ip,
               regexp_extract(t, '^[+-]?[0-9]*[.]?([0-9]*)', 1) AS fp,
               regexp_extract(t, '[eE]([+-]?[0-9]+)$', 1) AS et
        FROM (SELECT DISTINCT raw, {trim_ws('raw')} AS t FROM ({source}) s WHERE raw IS NOT NULL) a
      ) b
    ) c
  ) d
)"""


def number_cell(v: str) -> str:
    return (f"CASE WHEN isnan({v}) OR isinf({v}) THEN NULL "
            f"ELSE CAST(TRY_CAST(trunc({v}) AS BIGINT) AS VARCHAR) END")


ACTIVE_FILTER = f"""valid_to_ymd >= {MONTH_END_YMD} AND regime = 'B'
  AND ((status = 'T' AND valid_from_ymd <= {NEXT_START_YMD})
       OR (status IN ('A', 'B', 'C', 'L') AND valid_from_ymd < {NEXT_START_YMD}))"""

ACTIVE_AFFILIATIONS_SQL = f"""
SELECT {trim_ws('member_id')} AS member_key, province, birth_ymd, status, valid_from_ymd, valid_to_ymd
FROM members WHERE {ACTIVE_FILTER}
"""

OPT_OUT_IDS_SQL = f"""
SELECT DISTINCT {trim_ws("replace(target_id, ',', '')")} AS member_key
FROM signals WHERE signal_id = 'SCRN_CC' AND inactive = 0
"""

CODE_PASSES = "(coverage_code >= '000' AND NOT (coverage_code BETWEEN '750' AND '755'))"

_ELIGIBLE_CTES = f"""
act AS ({ACTIVE_AFFILIATIONS_SQL}),
cov AS (SELECT {trim_ws('member_id')} AS member_key, coverage_code FROM coverage),
opt AS ({OPT_OUT_IDS_SQL}),
bru_kept AS (
  SELECT a.member_key, a.province, c.coverage_code, a.birth_ymd
  FROM act a LEFT JOIN cov c ON a.member_key = c.member_key
  WHERE c.coverage_code IS NULL OR {CODE_PASSES.replace('coverage_code', 'c.coverage_code')}
),
bru AS (
  SELECT member_key,
         min(province) AS province,
         first(coverage_code ORDER BY province ASC NULLS FIRST, coverage_code ASC NULLS FIRST,
               birth_ymd ASC NULLS FIRST) FILTER (WHERE coverage_code IS NOT NULL) AS coverage_code,
         first(birth_ymd ORDER BY province ASC NULLS FIRST, coverage_code ASC NULLS FIRST,
               birth_ymd ASC NULLS FIRST) FILTER (WHERE birth_ymd IS NOT NULL) AS birth_ymd
  FROM bru_kept GROUP BY member_key
),
eligible_bru AS (
  SELECT member_key, province, coverage_code, birth_ymd,
         CASE WHEN member_key IN (SELECT member_key FROM opt) THEN 1 ELSE 0 END AS opt_out
  FROM bru
),
wal_kept AS (
  SELECT a.member_key, a.province, c.coverage_code, a.birth_ymd,
         row_number() OVER (PARTITION BY a.member_key ORDER BY a.province ASC NULLS FIRST,
                            c.coverage_code ASC NULLS FIRST, a.birth_ymd ASC NULLS FIRST) AS rn
  FROM act a JOIN cov c ON a.member_key = c.member_key
  WHERE a.province IN (4, 5, 6, 7, 12) AND c.coverage_code IS NOT NULL
    AND {CODE_PASSES.replace('coverage_code', 'c.coverage_code')}
),
eligible_wal AS (
  SELECT member_key, province, coverage_code, birth_ymd,
         CASE WHEN member_key IN (SELECT member_key FROM opt) THEN 1 ELSE 0 END AS opt_out
  FROM wal_kept WHERE rn = 1
)"""

_POPULATION_CTES = f"""
hdr AS (
  SELECT pop_file, min(col_no) AS id_col FROM population_cells
  WHERE sheet_no = 1 AND row_no = 1 AND upper({trim_ws('text_value')}) = 'EXID' GROUP BY pop_file
),
id_cells_raw AS (
  SELECT c.pop_folder, c.pop_file, c.row_no, c.cell_type, c.text_value, c.number_value
  FROM population_cells c JOIN hdr h ON c.pop_file = h.pop_file AND c.col_no = h.id_col
  WHERE c.sheet_no = 1 AND c.row_no >= 2
),
{canon_cte('cell_canon', 'SELECT text_value AS raw FROM id_cells_raw')},
id_cells AS (
  SELECT r.pop_folder, r.pop_file, r.row_no,
         CASE WHEN r.cell_type = 'n' THEN {number_cell('r.number_value')} ELSE k.cid END AS member_id
  FROM id_cells_raw r LEFT JOIN cell_canon k ON r.text_value = k.raw
),
pop_bru AS (SELECT DISTINCT member_id FROM id_cells WHERE pop_folder = 'bru' AND member_id IS NOT NULL),
pop_wal AS (SELECT DISTINCT member_id FROM id_cells WHERE pop_folder = 'wal' AND member_id IS NOT NULL)"""

_BASE_CTES = f"""{_ELIGIBLE_CTES},{_POPULATION_CTES},
matched_bru AS (SELECT p.member_id, e.* FROM pop_bru p JOIN eligible_bru e ON p.member_id = e.member_key),
matched_wal AS (SELECT p.member_id, e.* FROM pop_wal p JOIN eligible_wal e ON p.member_id = e.member_key),
base_bru AS (
  SELECT member_id, province, birth_ymd, TRY_CAST(substr(CAST(birth_ymd AS VARCHAR), 5, 2) AS INTEGER) AS birth_month
  FROM matched_bru WHERE province = 10 AND opt_out = 0
),
base_wal AS (
  SELECT member_id, province, birth_ymd, TRY_CAST(substr(CAST(birth_ymd AS VARCHAR), 5, 2) AS INTEGER) AS birth_month
  FROM matched_wal WHERE province IN (4, 5, 6, 7, 12) AND opt_out = 0
)"""

_MAILBOX_CTES = f"""
{canon_cte('mail_canon', 'SELECT recipient_id AS raw FROM mailbox')},
readers AS (
  SELECT DISTINCT k.cid AS member_id FROM mailbox m JOIN mail_canon k ON m.recipient_id = k.raw
  WHERE m.org = '311' AND m.is_read = 1 AND m.channel = 'inbox'
    AND m.read_ts >= TIMESTAMP '{LOOKBACK_START}' AND m.read_ts < TIMESTAMP '9999-01-01 00:00:00'
    AND k.cid IS NOT NULL
),
unread AS (
  SELECT DISTINCT k.cid AS member_id FROM mailbox m JOIN mail_canon k ON m.recipient_id = k.raw
  WHERE m.org = '311' AND m.is_read = 0 AND m.notify_status = 'DELIVERED'
    AND starts_with(m.doc_name, 'RMD_CCS')
    AND m.received_ts BETWEEN TIMESTAMP '{DATA_START}' AND TIMESTAMP '{DATA_END}'
    AND k.cid IS NOT NULL
)"""

_LIST_CTES = f"""{_BASE_CTES},{_MAILBOX_CTES},
cohort AS (
  SELECT 'Brussels' AS region, member_id FROM base_bru WHERE birth_month = {DATA_MONTH}
  UNION ALL SELECT 'Wallonie', member_id FROM base_wal WHERE birth_month = {DATA_MONTH}
),
ebox AS (SELECT region, member_id FROM cohort WHERE member_id IN (SELECT member_id FROM readers)),
no_ebox AS (SELECT region, member_id FROM cohort WHERE member_id NOT IN (SELECT member_id FROM readers)),
paper AS (
  SELECT region, member_id, bool_or(c) AS from_cohort, bool_or(u) AS from_unread FROM (
    SELECT region, member_id, true AS c, false AS u FROM no_ebox
    UNION ALL SELECT r.region, u.member_id, false, true
    FROM unread u CROSS JOIN (VALUES ('Brussels'), ('Wallonie')) r(region)
  ) x GROUP BY region, member_id
)"""

ELIGIBLE_MEMBERS_BRUSSELS_SQL = f"WITH {_ELIGIBLE_CTES}\nSELECT * FROM eligible_bru"
ELIGIBLE_MEMBERS_WALLONIA_SQL = f"WITH {_ELIGIBLE_CTES}\nSELECT * FROM eligible_wal"
WORKBOOK_ID_CELLS_SQL = f"WITH {_POPULATION_CTES}\nSELECT * FROM id_cells"
TARGET_POPULATION_BRUSSELS_SQL = f"WITH {_POPULATION_CTES}\nSELECT member_id FROM pop_bru"
TARGET_POPULATION_WALLONIA_SQL = f"WITH {_POPULATION_CTES}\nSELECT member_id FROM pop_wal"
CAMPAIGN_BASE_BRUSSELS_SQL = f"WITH {_BASE_CTES}\nSELECT * FROM base_bru"
CAMPAIGN_BASE_WALLONIA_SQL = f"WITH {_BASE_CTES}\nSELECT * FROM base_wal"
ACTIVE_EBOX_READERS_SQL = f"WITH {_MAILBOX_CTES}\nSELECT member_id FROM readers"
UNREAD_REMINDER_RECIPIENTS_SQL = f"WITH {_MAILBOX_CTES}\nSELECT member_id FROM unread"

MAILBOX_RECIPIENT_IDS_SQL = f"""
WITH {canon_cte('mail_canon', 'SELECT recipient_id AS raw FROM mailbox')}
SELECT m.recipient_id, k.cid AS member_id, count(*) AS documents
FROM mailbox m JOIN mail_canon k ON m.recipient_id = k.raw
GROUP BY m.recipient_id, k.cid
"""

EBOX_SEND_LIST_SQL = f"WITH {_LIST_CTES}\nSELECT region, member_id FROM ebox"
PAPER_SEND_LIST_SQL = f"WITH {_LIST_CTES}\nSELECT region, member_id, from_cohort, from_unread FROM paper"

CAMPAIGN_SEND_LISTS_SQL = f"""WITH {_LIST_CTES}
SELECT region, 'eBox' AS channel, member_id FROM ebox
UNION ALL SELECT region, 'Paper', member_id FROM paper
"""

BRUSSELS_SEND_LISTS_SQL = f"""WITH {_LIST_CTES}
SELECT 'eBox' AS channel, member_id FROM ebox WHERE region = 'Brussels'
UNION ALL SELECT 'Paper', member_id FROM paper WHERE region = 'Brussels'
"""

WALLONIA_SEND_LISTS_SQL = f"""WITH {_LIST_CTES}
SELECT 'eBox' AS channel, member_id FROM ebox WHERE region = 'Wallonie'
UNION ALL SELECT 'Paper', member_id FROM paper WHERE region = 'Wallonie'
"""

CAMPAIGN_VALIDATION_SUMMARY_SQL = f"""WITH {_LIST_CTES}
SELECT r.region,
  (SELECT count(*) FROM (SELECT member_id FROM base_bru WHERE r.region = 'Brussels'
                         UNION ALL SELECT member_id FROM base_wal WHERE r.region = 'Wallonie')) AS base,
  (SELECT count(*) FROM (SELECT opt_out FROM matched_bru WHERE r.region = 'Brussels'
                         UNION ALL SELECT opt_out FROM matched_wal WHERE r.region = 'Wallonie') WHERE opt_out = 1) AS opted_out,
  (SELECT count(*) FROM ebox e WHERE e.region = r.region) AS ebox_send,
  (SELECT count(*) FROM paper p WHERE p.region = r.region) AS paper_send,
  (SELECT count(*) FROM no_ebox n WHERE n.region = r.region) AS no_ebox,
  (SELECT count(*) FROM unread) AS not_read
FROM (VALUES ('Brussels'), ('Wallonie')) r(region)
"""

PAPER_SEND_LIST_BASE_SCOPE_SQL = f"""WITH {_LIST_CTES},
scoped AS (
  SELECT region, member_id, bool_or(c) AS from_cohort, bool_or(u) AS from_unread FROM (
    SELECT region, member_id, true AS c, false AS u FROM no_ebox
    UNION ALL SELECT 'Brussels', member_id, false, true FROM unread WHERE member_id IN (SELECT member_id FROM base_bru)
    UNION ALL SELECT 'Wallonie', member_id, false, true FROM unread WHERE member_id IN (SELECT member_id FROM base_wal)
  ) x GROUP BY region, member_id
)
SELECT * FROM scoped
"""
