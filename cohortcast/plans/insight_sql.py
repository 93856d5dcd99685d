"""Reference SQL (DuckDB dialect) for the report, audit, stream and sink jobs, used by the tests.

Each constant states, by brute force over tables registered as views named
after the inputs, what the job of the same name returns for ``RUN_DATE``.
"""

from __future__ import annotations

from cohortcast.plans import campaign_sql as c
from cohortcast.plans.campaign_sql import canon_cte, number_cell, trim_ws

MAIL_CANON = canon_cte("mail_canon", "SELECT recipient_id AS raw FROM mailbox")
NEVER = "TIMESTAMP '9999-01-01 00:00:00'"
US_PER_HOUR = 3600000000.0
US_PER_DAY = 86400000000

MAILBOX_STATUS_BREAKDOWN_SQL = """
SELECT org, channel, notify_status, is_read, count(DISTINCT document_id) AS documents
FROM mailbox GROUP BY org, channel, notify_status, is_read
"""

MAILBOX_DAILY_VOLUME_SQL = """
SELECT CAST(received_ts AS DATE) AS day, org, count(DISTINCT document_id) AS received,
       count(DISTINCT CASE WHEN is_read = 1 THEN document_id END) AS read
FROM mailbox GROUP BY 1, 2
"""

REMINDER_READ_RATE_SQL = f"""
WITH d AS (
  SELECT DISTINCT document_id, received_ts, read_ts, is_read FROM mailbox
  WHERE org = '311' AND starts_with(doc_name, 'RMD_CCS') AND notify_status = 'DELIVERED'
), m AS (
  SELECT CAST(date_trunc('month', received_ts) AS DATE) AS month, count(*) AS delivered,
         count(*) FILTER (WHERE is_read = 1 AND read_ts < {NEVER}
                          AND epoch_us(read_ts) - epoch_us(received_ts) BETWEEN 0 AND {30 * US_PER_DAY}) AS read_30d
  FROM d GROUP BY 1
)
SELECT month, delivered, read_30d, read_30d / delivered AS rate FROM m
"""

DUPLICATE_DOCUMENT_AUDIT_SQL = """
SELECT document_id, count(*) AS copies FROM mailbox GROUP BY document_id HAVING count(*) > 1
"""

LATE_ARRIVAL_REPORT_SQL = f"""
WITH d AS (SELECT DISTINCT document_id, received_ts, loaded_ts FROM mailbox)
SELECT CAST(date_trunc('month', received_ts) AS DATE) AS month, count(*) AS documents,
       count(*) FILTER (WHERE epoch_us(loaded_ts) - epoch_us(received_ts) > {7 * US_PER_DAY}) AS late,
       CAST(floor(max(epoch_us(loaded_ts) - epoch_us(received_ts)) / {US_PER_DAY}) AS INTEGER) AS max_lag_days
FROM d GROUP BY 1
"""

TOP_RECIPIENTS_SQL = f"""
WITH {MAIL_CANON},
per AS (
  SELECT k.cid AS member_id, count(DISTINCT m.document_id) AS documents
  FROM mailbox m JOIN mail_canon k ON m.recipient_id = k.raw WHERE k.cid IS NOT NULL GROUP BY 1
), ranked AS (SELECT member_id, documents, CAST(rank() OVER (ORDER BY documents DESC) AS INTEGER) AS rank FROM per)
SELECT * FROM ranked WHERE rank <= 20
"""

READ_LATENCY_STATS_SQL = f"""
WITH d AS (
  SELECT DISTINCT document_id, received_ts, read_ts FROM mailbox
  WHERE org = '311' AND channel = 'inbox' AND is_read = 1 AND read_ts IS NOT NULL
    AND read_ts < {NEVER} AND read_ts >= received_ts
), h AS (
  SELECT CAST(date_trunc('month', received_ts) AS DATE) AS month,
         (epoch_us(read_ts) - epoch_us(received_ts)) / {US_PER_HOUR} AS hours FROM d
), r AS (
  SELECT month, hours, row_number() OVER (PARTITION BY month ORDER BY hours) AS pos,
         count(*) OVER (PARTITION BY month) AS n FROM h
)
SELECT month, max(n) AS documents, min(hours) AS min_hours,
       max(CASE WHEN pos = CAST(ceil(n / 2.0) AS BIGINT) THEN hours END) AS median_hours, max(hours) AS max_hours
FROM r GROUP BY month
"""

OPT_OUT_KEY = trim_ws("replace(target_id, ',', '')")

OPT_OUT_TREND_SQL = f"""
WITH f AS (
  SELECT {OPT_OUT_KEY} AS member_key, min(created_ts) AS first_ts FROM signals
  WHERE signal_id = 'SCRN_CC' AND inactive = 0 GROUP BY 1
)
SELECT CAST(date_trunc('month', first_ts) AS DATE) AS month, count(*) AS new_opt_outs FROM f GROUP BY 1
"""

MEMBER_HISTORY_CONFLICTS_SQL = f"""
SELECT {trim_ws('member_id')} AS member_key, count(DISTINCT province) AS provinces,
       count(DISTINCT birth_ymd) AS birth_dates, count(*) AS rows
FROM members GROUP BY 1
HAVING count(DISTINCT province) > 1 OR count(DISTINCT birth_ymd) > 1
"""

MEMBER_ID_VARIANTS_SQL = f"""
WITH s AS (SELECT DISTINCT {trim_ws('member_id')} AS spelling FROM members),
{canon_cte('sp_canon', 'SELECT spelling AS raw FROM s')}
SELECT k.cid AS member_id, count(*) AS variants, bool_or(s.spelling = k.cid) AS has_plain
FROM s JOIN sp_canon k ON s.spelling = k.raw WHERE k.cid IS NOT NULL
GROUP BY k.cid HAVING count(*) >= 2
"""

POPULATION_FILE_STATS_SQL = f"""
WITH {c._POPULATION_CTES.strip()},
files AS (SELECT DISTINCT pop_folder, pop_file FROM population_cells),
per AS (
  SELECT pop_file, count(*) AS id_cells, count(member_id) AS ids, count(DISTINCT member_id) AS distinct_ids
  FROM id_cells GROUP BY pop_file
)
SELECT f.pop_folder, f.pop_file, h.id_col, coalesce(p.id_cells, 0) AS id_cells, coalesce(p.ids, 0) AS ids,
       coalesce(p.distinct_ids, 0) AS distinct_ids, coalesce(p.id_cells, 0) - coalesce(p.ids, 0) AS rejected,
       coalesce(p.ids, 0) - coalesce(p.distinct_ids, 0) AS repeated
FROM files f LEFT JOIN hdr h ON f.pop_file = h.pop_file LEFT JOIN per p ON f.pop_file = p.pop_file
"""

POPULATION_OVERLAP_WALLONIA_SQL = f"""
WITH {c._POPULATION_CTES.strip()},
w AS (SELECT DISTINCT pop_file, member_id FROM id_cells WHERE pop_folder = 'wal' AND member_id IS NOT NULL)
SELECT a.pop_file AS file_a, b.pop_file AS file_b, count(DISTINCT a.member_id) AS shared
FROM w a JOIN w b ON a.member_id = b.member_id AND a.pop_file < b.pop_file
GROUP BY 1, 2
"""

UNREAD_STREAKS_SQL = f"""
WITH {MAIL_CANON},
u AS (
  SELECT DISTINCT year(m.received_ts) * 12 + month(m.received_ts) AS mi, k.cid AS member_id
  FROM mailbox m JOIN mail_canon k ON m.recipient_id = k.raw
  WHERE m.org = '311' AND m.is_read = 0 AND m.notify_status = 'DELIVERED' AND starts_with(m.doc_name, 'RMD_CCS')
    AND k.cid IS NOT NULL AND m.received_ts <= TIMESTAMP '{c.DATA_END}'
    AND m.received_ts <= CAST(last_day(CAST(m.received_ts AS DATE)) AS TIMESTAMP) + INTERVAL 86399 SECOND
), cur AS (SELECT member_id FROM u WHERE mi = 2026 * 12 + 6),
r AS (
  SELECT u.member_id, (2026 * 12 + 6) - u.mi AS back,
         row_number() OVER (PARTITION BY u.member_id ORDER BY u.mi DESC) - 1 AS rn
  FROM u JOIN cur ON u.member_id = cur.member_id
)
SELECT member_id, CAST(count(*) AS INTEGER) AS streak FROM r WHERE back = rn GROUP BY member_id
"""

_AUDIT_CTES = f"""{c._LIST_CTES},
cov_bru AS (SELECT member_key AS member_id, coverage_code FROM eligible_bru),
base_all AS (
  SELECT 'Brussels' AS region, b.member_id, b.province, b.birth_ymd, b.birth_month FROM base_bru b
  UNION ALL SELECT 'Wallonie', w.member_id, w.province, w.birth_ymd, w.birth_month FROM base_wal w
)"""

MISSING_COVERAGE_AUDIT_SQL = f"""WITH {_AUDIT_CTES}
SELECT r.region,
  (SELECT count(*) FROM base_all b WHERE b.region = r.region) AS base_members,
  (SELECT count(*) FROM base_bru b JOIN eligible_bru e ON b.member_id = e.member_key
   WHERE r.region = 'Brussels' AND e.coverage_code IS NULL)
  + (SELECT count(*) FROM base_wal b JOIN eligible_wal e ON b.member_id = e.member_key
     WHERE r.region = 'Wallonie' AND e.coverage_code IS NULL) AS without_code
FROM (VALUES ('Brussels'), ('Wallonie')) r(region)
"""

READER_RATE_BY_PROVINCE_SQL = f"""WITH {_AUDIT_CTES}
SELECT region, province, count(*) AS base_members,
       count(*) FILTER (WHERE member_id IN (SELECT member_id FROM readers)) AS readers,
       count(*) FILTER (WHERE member_id IN (SELECT member_id FROM readers)) / count(*) AS rate
FROM base_all GROUP BY region, province
"""

BIRTH_MONTH_COHORT_SIZES_SQL = f"""WITH {_AUDIT_CTES}
SELECT region, birth_month, count(*) AS base_members FROM base_all GROUP BY region, birth_month
"""

CAMPAIGN_REACH_BY_AGE_BAND_SQL = f"""WITH {_AUDIT_CTES},
b AS (
  SELECT region, CAST(floor((2026 - floor(birth_ymd / 10000)) / 10) * 10 AS INTEGER) AS age_band,
         birth_month = {c.DATA_MONTH} AS in_cohort, member_id IN (SELECT member_id FROM readers) AS is_reader
  FROM base_all
)
SELECT region, age_band, count(*) AS base_members, count(*) FILTER (WHERE in_cohort) AS cohort,
       count(*) FILTER (WHERE in_cohort AND is_reader) AS ebox,
       count(*) FILTER (WHERE in_cohort) - count(*) FILTER (WHERE in_cohort AND is_reader) AS no_ebox
FROM b GROUP BY region, age_band
"""

BOTH_CHANNELS_AUDIT_SQL = f"""WITH {c._LIST_CTES}
SELECT e.region, e.member_id FROM ebox e JOIN paper p ON e.region = p.region AND e.member_id = p.member_id
"""

OPTED_OUT_ON_PAPER_AUDIT_SQL = f"""WITH {_AUDIT_CTES}
SELECT p.region, p.member_id,
       p.member_id IN (SELECT member_key FROM opt) AS opted_out,
       EXISTS (SELECT 1 FROM base_all b WHERE b.region = p.region AND b.member_id = p.member_id) AS in_base,
       CASE WHEN p.region = 'Brussels' THEN p.member_id IN (SELECT member_key FROM eligible_bru)
            ELSE p.member_id IN (SELECT member_key FROM eligible_wal) END AS eligible
FROM paper p WHERE NOT p.from_cohort
"""

POPULATION_UNMATCHED_SQL = f"""WITH {c._BASE_CTES},
keys AS (SELECT DISTINCT {trim_ws('member_id')} AS k FROM members),
{canon_cte('key_canon', 'SELECT k AS raw FROM keys')},
lost AS (
  SELECT 'Brussels' AS region, member_id FROM pop_bru WHERE member_id NOT IN (SELECT member_id FROM matched_bru)
  UNION ALL
  SELECT 'Wallonie', member_id FROM pop_wal WHERE member_id NOT IN (SELECT member_id FROM matched_wal)
)
SELECT region, member_id,
       CASE WHEN member_id IN (SELECT k FROM keys) THEN 'not_eligible'
            WHEN member_id IN (SELECT cid FROM key_canon WHERE cid IS NOT NULL) THEN 'key_variant'
            ELSE 'not_a_member' END AS reason
FROM lost
"""


def _id_source(source: str, values: str) -> str:
    return f"""(
  SELECT '{source}' AS source, count(*) AS rows, count(*) FILTER (WHERE v.raw IS NULL) AS missing,
         count(*) FILTER (WHERE v.raw IS NOT NULL AND k.cid = v.raw) AS clean,
         count(*) FILTER (WHERE v.raw IS NOT NULL AND k.cid IS NOT NULL AND k.cid <> v.raw) AS repaired,
         count(*) FILTER (WHERE v.raw IS NOT NULL AND k.cid IS NULL) AS rejected
  FROM ({values}) v LEFT JOIN all_canon k ON v.raw = k.raw
)"""


_ID_VALUES = {
    "members.member_id": "SELECT member_id AS raw FROM members",
    "coverage.member_id": "SELECT member_id AS raw FROM coverage",
    "signals.target_id": "SELECT replace(target_id, ',', '') AS raw FROM signals",
    "mailbox.recipient_id": "SELECT recipient_id AS raw FROM mailbox",
    "population.id_cell": ("SELECT CASE WHEN cell_type = 'n' THEN " + number_cell("number_value")
                           + " ELSE text_value END AS raw FROM id_cells_raw"),
}

ID_CLEANING_REPORT_SQL = f"""WITH {c._POPULATION_CTES.strip()},
{canon_cte('all_canon', ' UNION ALL '.join(_ID_VALUES.values()))}
{' UNION ALL '.join(f'SELECT * FROM {_id_source(k, v)}' for k, v in _ID_VALUES.items())}
"""

INPUT_DOMAIN_CHECKS_SQL = f"""WITH {MAIL_CANON}
SELECT 'members' AS table_name, 'status' AS check_name, count(*) AS rows_checked,
       count(*) FILTER (WHERE NOT coalesce(status IN ('A', 'T', 'B', 'C', 'L', 'O'), false)) AS failed FROM members
UNION ALL SELECT 'members', 'province', count(*),
       count(*) FILTER (WHERE NOT coalesce(province BETWEEN 1 AND 12, false)) FROM members
UNION ALL SELECT 'members', 'birth_date', count(*),
       count(*) FILTER (WHERE birth_ymd IS NULL OR NOT (floor(birth_ymd / 100) % 100 BETWEEN 1 AND 12)
                        OR NOT (birth_ymd % 100 BETWEEN 1 AND 31)) FROM members
UNION ALL SELECT 'members', 'period', count(*),
       count(*) FILTER (WHERE coalesce(valid_from_ymd > valid_to_ymd, false)) FROM members
UNION ALL SELECT 'coverage', 'code', count(*),
       count(*) FILTER (WHERE NOT coalesce(regexp_full_match(coverage_code, '[0-9]{{3}}'), false)) FROM coverage
UNION ALL SELECT 'mailbox', 'is_read', count(*),
       count(*) FILTER (WHERE NOT coalesce(is_read IN (0, 1), false)) FROM mailbox
UNION ALL SELECT 'mailbox', 'read_order', count(*),
       count(*) FILTER (WHERE coalesce(read_ts < received_ts, false)) FROM mailbox
UNION ALL SELECT 'mailbox', 'recipient', count(*),
       count(*) FILTER (WHERE k.cid IS NULL) FROM mailbox m LEFT JOIN mail_canon k ON m.recipient_id = k.raw
UNION ALL SELECT 'signals', 'target', count(*),
       count(*) FILTER (WHERE NOT coalesce(regexp_full_match({OPT_OUT_KEY}, '[0-9]+'), false)) FROM signals
"""

ELIGIBILITY_EXCLUSION_REASONS_SQL = f"""
WITH cov AS (
  SELECT {trim_ws('member_id')} AS member_key,
         bool_or(coalesce({c.CODE_PASSES}, false)) AS strict_ok,
         bool_or(coalesce({c.CODE_PASSES}, false) OR coverage_code IS NULL) AS lenient_ok
  FROM coverage GROUP BY 1
), m AS (
  SELECT {trim_ws('member_id')} AS member_key,
         bool_or(coalesce({c.ACTIVE_FILTER.replace("AND regime = 'B'", "")}, false)) AS p,
         bool_or(coalesce({c.ACTIVE_FILTER}, false)) AS r,
         bool_or(coalesce({c.ACTIVE_FILTER} AND province IN (4, 5, 6, 7, 12), false)) AS v
  FROM members GROUP BY 1
), k AS (SELECT m.*, cov.strict_ok, cov.lenient_ok FROM m LEFT JOIN cov ON m.member_key = cov.member_key),
reasons AS (
  SELECT 'Brussels' AS region,
         CASE WHEN NOT p THEN 'no_active_period' WHEN NOT r THEN 'regime'
              WHEN NOT coalesce(lenient_ok, true) THEN 'coverage' ELSE 'eligible' END AS reason FROM k
  UNION ALL
  SELECT 'Wallonie',
         CASE WHEN NOT p THEN 'no_active_period' WHEN NOT r THEN 'regime' WHEN NOT v THEN 'province'
              WHEN NOT coalesce(strict_ok, false) THEN 'coverage' ELSE 'eligible' END FROM k
)
SELECT region, reason, count(*) AS members FROM reasons GROUP BY region, reason
"""

CAMPAIGN_STAGE_COUNTS_SQL = f"""WITH {c._LIST_CTES},
wal_pairs AS (SELECT * FROM wal_kept),
stages AS (
  SELECT 'Brussels' AS region, 'eligible_rows' AS stage, count(*) AS rows, count(DISTINCT member_key) AS ids FROM bru_kept
  UNION ALL SELECT 'Wallonie', 'eligible_rows', count(*), count(DISTINCT member_key) FROM wal_pairs
  UNION ALL SELECT 'Brussels', 'eligible', count(*), count(DISTINCT member_key) FROM eligible_bru
  UNION ALL SELECT 'Wallonie', 'eligible', count(*), count(DISTINCT member_key) FROM eligible_wal
  UNION ALL SELECT 'Brussels', 'population', count(*), count(DISTINCT member_id) FROM pop_bru
  UNION ALL SELECT 'Wallonie', 'population', count(*), count(DISTINCT member_id) FROM pop_wal
  UNION ALL SELECT 'Brussels', 'matched', count(*), count(DISTINCT member_id) FROM matched_bru
  UNION ALL SELECT 'Wallonie', 'matched', count(*), count(DISTINCT member_id) FROM matched_wal
  UNION ALL SELECT 'Brussels', 'base', count(*), count(DISTINCT member_id) FROM base_bru
  UNION ALL SELECT 'Wallonie', 'base', count(*), count(DISTINCT member_id) FROM base_wal
  UNION ALL SELECT region, 'cohort', count(*), count(DISTINCT member_id) FROM cohort GROUP BY region
  UNION ALL SELECT r.region, 'readers', count(*), count(DISTINCT member_id) FROM readers,
            (VALUES ('Brussels'), ('Wallonie')) r(region) GROUP BY r.region
  UNION ALL SELECT r.region, 'unread', count(*), count(DISTINCT member_id) FROM unread,
            (VALUES ('Brussels'), ('Wallonie')) r(region) GROUP BY r.region
  UNION ALL SELECT region, 'ebox', count(*), count(DISTINCT member_id) FROM ebox GROUP BY region
  UNION ALL SELECT region, 'paper', count(*), count(DISTINCT member_id) FROM paper GROUP BY region
), grid AS (
  SELECT r.region, s.stage FROM (VALUES ('Brussels'), ('Wallonie')) r(region),
  (VALUES ('eligible_rows'), ('eligible'), ('population'), ('matched'), ('base'), ('cohort'), ('readers'),
          ('unread'), ('ebox'), ('paper')) s(stage)
)
SELECT g.region, g.stage, coalesce(s.rows, 0) AS rows, coalesce(s.ids, 0) AS ids
FROM grid g LEFT JOIN stages s ON g.region = s.region AND g.stage = s.stage
"""

REJECTED_ID_QUARANTINE_SQL = f"""WITH {c._POPULATION_CTES.strip()},
{MAIL_CANON}
SELECT DISTINCT 'mailbox' AS source, CAST(m.document_id AS VARCHAR) AS ref, m.recipient_id AS raw_value
FROM mailbox m LEFT JOIN mail_canon k ON m.recipient_id = k.raw
WHERE m.recipient_id IS NULL OR k.cid IS NULL
UNION ALL
SELECT 'workbook', pop_file || ':' || CAST(row_no AS VARCHAR),
       CASE WHEN cell_type = 'n' THEN CASE WHEN isnan(number_value) OR isinf(number_value) THEN NULL
                                           ELSE CAST(number_value AS VARCHAR) END
            ELSE text_value END
FROM id_cells_raw r WHERE (CASE WHEN r.cell_type = 'n' THEN {number_cell('r.number_value')}
                           ELSE (SELECT k.cid FROM cell_canon k WHERE k.raw = r.text_value) END) IS NULL
"""

MAILBOX_DEDUP_STREAM_SQL = "SELECT DISTINCT * FROM mailbox"

DAILY_VOLUME_STREAM_SQL = """
SELECT CAST(received_ts AS DATE) AS day, org, count(DISTINCT document_id) AS received,
       count(DISTINCT CASE WHEN is_read = 1 THEN document_id END) AS read
FROM mailbox WHERE loaded_ts < CAST(CAST(received_ts AS DATE) + INTERVAL 8 DAY AS TIMESTAMP)
GROUP BY 1, 2
"""

NEW_READERS_STREAM_SQL = f"""
WITH {MAIL_CANON},
f AS (
  SELECT k.cid AS member_id, min(m.loaded_ts) AS first_loaded
  FROM mailbox m JOIN mail_canon k ON m.recipient_id = k.raw
  WHERE m.org = '311' AND m.channel = 'inbox' AND m.is_read = 1 AND m.read_ts < {NEVER} AND k.cid IS NOT NULL
  GROUP BY 1
)
SELECT CAST(first_loaded AS DATE) AS day, count(*) AS new_readers FROM f GROUP BY 1
"""

WRITE_SEND_LIST_FILES_SQL = f"""WITH {c._LIST_CTES}
SELECT region || '_eBox_Send_07_2026' AS list_name, member_id FROM ebox
UNION ALL SELECT region || '_Paper_Send_07_2026', member_id FROM paper
"""

PUBLISH_SEND_LISTS_TABLE_SQL = f"""WITH {c._LIST_CTES}
SELECT DATE '2026-07-01' AS campaign_month, region, 'eBox' AS channel, member_id FROM ebox
UNION ALL SELECT DATE '2026-07-01', region, 'Paper', member_id FROM paper
"""

DELIVERY_MANIFEST_SQL = f"""WITH {c._LIST_CTES},
counts AS (
  SELECT region, 'eBox' AS channel, count(*) AS n FROM ebox GROUP BY region
  UNION ALL SELECT region, 'Paper', count(*) FROM paper GROUP BY region
)
SELECT r.region, ch.channel, r.region || '_' || ch.channel || '_Send_07_2026' AS list_name, true AS present,
       coalesce(counts.n, 0) AS members
FROM (VALUES ('Brussels'), ('Wallonie')) r(region) CROSS JOIN (VALUES ('eBox'), ('Paper')) ch(channel)
LEFT JOIN counts ON counts.region = r.region AND counts.channel = ch.channel
"""

LIST_INVARIANT_CHECKS_SQL = f"""WITH {c._LIST_CTES}
SELECT r.region, ch.check_name, true AS ok
FROM (VALUES ('Brussels'), ('Wallonie')) r(region)
CROSS JOIN (VALUES ('no_null_ids'), ('no_repeats'), ('cohort_split'), ('paper_bounds')) ch(check_name)
"""
