"""Reference SQL (DuckDB dialect) for the jobs around the month's lists and the mailbox digest, used by the tests."""

from __future__ import annotations

from cohortcast.plans import campaign_sql as c

READ = "m.org = '311' AND m.is_read = 1 AND m.channel = 'inbox' AND m.read_ts < TIMESTAMP '9999-01-01 00:00:00'"
_LISTS = f"""{c._LIST_CTES},
lists AS (SELECT region, 'eBox' AS channel, member_id FROM ebox UNION ALL SELECT region, 'Paper', member_id FROM paper),
base AS (SELECT 'Brussels' AS region, member_id FROM base_bru UNION ALL SELECT 'Wallonie', member_id FROM base_wal)"""

MAILBOX_MEMBER_DIGEST_SQL = f"""
WITH {c.canon_cte('mail_canon', 'SELECT recipient_id AS raw FROM mailbox')},
facts AS (
  SELECT k.cid AS member_id, CASE WHEN {READ} THEN m.read_ts END AS r,
         CASE WHEN m.org = '311' AND m.is_read = 0 AND m.notify_status = 'DELIVERED' AND starts_with(m.doc_name, 'RMD_CCS')
                   AND m.received_ts <= date_trunc('month', m.received_ts) + INTERVAL 1 MONTH - INTERVAL 1 SECOND
              THEN CAST(date_trunc('month', m.received_ts) AS DATE) END AS u
  FROM mailbox m JOIN mail_canon k ON m.recipient_id = k.raw WHERE k.cid IS NOT NULL
)
SELECT member_id, max(r) AS last_read_ts, coalesce(list_sort(list(DISTINCT u) FILTER (WHERE u IS NOT NULL)), []) AS unread_months
FROM facts WHERE r IS NOT NULL OR u IS NOT NULL GROUP BY member_id
"""

READER_CHURN_SQL = f"""
WITH {_LISTS},
reads AS (SELECT k.cid AS member_id, max(m.read_ts) AS last_read_ts FROM mailbox m JOIN mail_canon k ON m.recipient_id = k.raw
          WHERE {READ} GROUP BY k.cid)
SELECT region, member_id, last_read_ts FROM base JOIN reads USING (member_id)
WHERE last_read_ts >= TIMESTAMP '2024-12-15 00:00:00' AND last_read_ts < TIMESTAMP '{c.LOOKBACK_START}'
"""

UNDELIVERED_REMINDER_GAPS_SQL = f"""
WITH {_LISTS},
sent AS (SELECT k.cid AS member_id, m.* FROM mailbox m JOIN mail_canon k ON m.recipient_id = k.raw
         WHERE k.cid IS NOT NULL AND m.org = '311' AND starts_with(m.doc_name, 'RMD_CCS')
           AND m.received_ts BETWEEN TIMESTAMP '{c.DATA_START}' AND TIMESTAMP '{c.DATA_END}')
SELECT member_id, count(DISTINCT document_id) AS reminders, member_id IN (SELECT member_id FROM base) AS in_base
FROM sent WHERE member_id NOT IN (SELECT member_id FROM lists)
GROUP BY member_id HAVING count(*) FILTER (WHERE notify_status = 'DELIVERED' OR is_read = 1) = 0
"""

SEND_LIST_WARNINGS_SQL = f"""
WITH {_LISTS},
{c.canon_cte('outcome_canon', 'SELECT member_id AS raw FROM reminder_outcomes')},
known AS (SELECT k.cid AS member_id, upper({c.trim_ws('o.kind')}) AS kind, o.channel, o.outcome_ts, o.outcome_id
          FROM reminder_outcomes o JOIN outcome_canon k ON o.member_id = k.raw WHERE o.outcome_ts < TIMESTAMP '2026-07-15 00:00:00'),
asked AS (SELECT member_id, channel FROM known WHERE kind = 'CHANNEL_CHANGE' AND channel IS NOT NULL
          QUALIFY row_number() OVER (PARTITION BY member_id ORDER BY outcome_ts DESC, outcome_id DESC) = 1),
judged AS (
  SELECT l.*,
         CASE WHEN l.channel = 'Paper' THEN (SELECT count(*) FROM known k WHERE k.member_id = l.member_id AND kind = 'RETURNED_POST')
              ELSE 0 END AS returned_post,
         EXISTS (SELECT 1 FROM asked a WHERE a.member_id = l.member_id AND a.channel = l.channel) AS wrong_channel,
         (SELECT count(*) FROM known k WHERE k.member_id = l.member_id AND kind = 'COMPLAINT') AS complaints
  FROM lists l)
SELECT * FROM judged WHERE returned_post > 0 OR wrong_channel OR complaints > 0
"""


def _detail(name: str, header: str) -> str:
    """CTE ``name``: each member's first value under ``header``."""
    return f"""{name} AS (
  SELECT i.member_id, v.value FROM id_cells i JOIN (
    SELECT pop_file, row_no, CASE WHEN cell_type = 'n' THEN {c.number_cell('number_value')}
                                  ELSE nullif({c.trim_ws('text_value')}, '') END AS value
    FROM population_cells JOIN (
      SELECT pop_file, min(col_no) AS col_no FROM population_cells
      WHERE sheet_no = 1 AND row_no = 1 AND upper({c.trim_ws('text_value')}) = '{header}' GROUP BY pop_file) h USING (pop_file, col_no)
    WHERE sheet_no = 1 AND row_no > 1) v ON i.pop_file = v.pop_file AND i.row_no = v.row_no
  WHERE v.value IS NOT NULL AND i.member_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY i.member_id ORDER BY i.pop_file, i.row_no) = 1)"""


PAPER_PRINT_FILE_SQL = f"""
WITH {_LISTS}, {_detail('lang', 'LANG')}, {_detail('post', 'POSTCODE')}, {_detail('rem', 'REMARK')}
SELECT p.region, p.member_id, upper(lang.value) AS language, post.value AS postcode, rem.value AS remark
FROM paper p LEFT JOIN lang ON p.member_id = lang.member_id LEFT JOIN post ON p.member_id = post.member_id
LEFT JOIN rem ON p.member_id = rem.member_id
"""
