"""Reference SQL (DuckDB dialect) for the balance-sheet queries.

Each constant states in plain SQL what one balance query returns over the
input tables, registered as views under their names. Tests run it in DuckDB
and compare with the Spark plans. Loads use the pinned replay stamp
2026-01-01 00:00:00 UTC.
"""

# Unicode white space, as trimmed by the balance rules.
_WS = r"[\t\n\x{0B}\f\r\x{85}\p{Z}]"
_TRIM = "regexp_replace(X, '^" + _WS + "+|" + _WS + "+$', '', 'g')"
RUN_TS = "TIMESTAMP '2026-01-01 00:00:00'"


def trimmed(x: str) -> str:
    return _TRIM.replace("X", x, 1)


def _raw_amount(x: str) -> str:
    return f"regexp_replace({trimmed(x)}, '[ .,]', '', 'g')"


def _amount_ok(x: str) -> str:
    return f"coalesce(regexp_full_match({_raw_amount(x)}, '-?[0-9]+'), false)"


def _null_or_zero(x: str) -> str:
    return f"(NOT {_amount_ok(x)} OR regexp_full_match({_raw_amount(x)}, '-?0+'))"


def _bounded(x: str) -> str:
    digits = f"ltrim(ltrim({_raw_amount(x)}, '-'), '0')"
    mag = f"CAST(CASE WHEN {digits} = '' THEN '0' ELSE {digits} END AS DECIMAL(38,0))"
    val = f"(CASE WHEN {_raw_amount(x)} LIKE '-%' THEN -{mag} ELSE {mag} END)"
    return f"(CASE WHEN {_amount_ok(x)} AND length({digits}) <= 16 AND abs({val}) <= 1000000000000000 THEN {val} END)"


HEADERS_CTE = """headers AS (
  SELECT file_id, sheet_idx, min(row_idx) AS header_row
  FROM sheet_rows
  WHERE row_idx < 80
    AND contains(lower(array_to_string(list_transform(cells, lambda c: coalesce(c, '')), chr(10))), 'chỉ tiêu')
    AND contains(lower(array_to_string(list_transform(cells, lambda c: coalesce(c, '')), chr(10))), 'mã số')
    AND contains(lower(array_to_string(list_transform(cells, lambda c: coalesce(c, '')), chr(10))), 'số cuối kỳ')
  GROUP BY file_id, sheet_idx
)"""

BODY_CTE = """body AS (
  SELECT r.file_id, r.source_name, r.sheet_idx, r.row_idx,
         r.cells[1] AS label, r.cells[2] AS code, r.cells[3] AS closing, r.cells[4] AS opening
  FROM sheet_rows r JOIN headers h ON r.file_id = h.file_id AND r.sheet_idx = h.sheet_idx
  WHERE r.row_idx > h.header_row
)"""

PARSED_CTE = f"""parsed AS (
  SELECT *, CAST(nullif(regexp_extract(source_name, '([0-9]{{8}})', 1), '') AS INTEGER) AS period,
         {trimmed('code')} AS tcode,
         {_null_or_zero('closing')} AND {_null_or_zero('opening')} AS no_amount
  FROM body
)"""

LINES_CTE = f"""lines AS (
  SELECT md5(source_name || '|' || tcode || '|' || CAST(period AS VARCHAR)) AS unique_id,
         file_id, source_name, sheet_idx, row_idx,
         nullif({trimmed('label')}, '') AS account_name, tcode AS code,
         {_bounded('closing')} AS end_of_period, {_bounded('opening')} AS begin_of_period,
         'Cân đối kế toán' AS report_type, period
  FROM parsed
  WHERE period IS NOT NULL AND period <> 0 AND regexp_full_match(tcode, '[0-9]+') AND NOT no_amount
)"""

LISTING_CTE = """listing AS (
  SELECT DISTINCT ON (file_id) file_id, file_name, modified_time, md5_checksum, size_bytes
  FROM drive_files
  WHERE (lower(file_name) LIKE '%.xls' OR lower(file_name) LIKE '%.xlsx') AND NOT trashed
),
new_files AS (
  SELECT * FROM listing l WHERE NOT EXISTS (SELECT 1 FROM file_ledger g WHERE g.file_id = l.file_id)
)"""

LANDING_CTE = f"""landing AS (
  SELECT unique_id, source_name, account_name, code, end_of_period, begin_of_period, report_type, period,
         {RUN_TS} AS created_date, file_id, modified_time
  FROM (
    SELECT l.*, n.modified_time,
           row_number() OVER (PARTITION BY unique_id ORDER BY n.modified_time, l.file_id, l.sheet_idx, l.row_idx) AS rn
    FROM lines l JOIN new_files n ON l.file_id = n.file_id
  ) WHERE rn = 1
)"""

STAGING_CTE = """staging AS (
  SELECT row_id, code AS account_nk, period AS period_date, end_of_period AS end_value,
         begin_of_period AS begin_value, report_type, created_date
  FROM (
    SELECT *, md5(code || '|' || CAST(period AS VARCHAR) || '|' || report_type) AS row_id,
           row_number() OVER (PARTITION BY md5(code || '|' || CAST(period AS VARCHAR) || '|' || report_type)
                              ORDER BY created_date DESC, modified_time DESC, file_id DESC) AS rn
    FROM landing
    WHERE report_type = 'Cân đối kế toán'
      AND NOT (coalesce(end_of_period, 0) = 0 AND coalesce(begin_of_period, 0) = 0)
  ) WHERE rn = 1
)"""

MERGE_CTE = f"""src AS (
  SELECT row_id, CAST(account_nk AS INTEGER) AS account_nk, period_date AS date_sk, end_value, begin_value, created_date
  FROM staging
),
paired AS (
  SELECT coalesce(s.row_id, t.row_id) AS row_id, s.row_id AS s_id, t.row_id AS t_id,
         s.account_nk AS s_nk, s.date_sk AS s_sk, s.end_value AS s_end, s.begin_value AS s_begin, s.created_date AS s_created,
         t.account_nk AS t_nk, t.date_sk AS t_sk, t.end_value AS t_end, t.begin_value AS t_begin,
         t.created_date AS t_created, t.updated_at AS t_updated, t.is_delete AS t_del
  FROM src s FULL OUTER JOIN balance_fact t ON s.row_id = t.row_id
),
labelled AS (
  SELECT *, CASE
      WHEN t_id IS NULL THEN 'insert'
      WHEN s_id IS NULL AND t_del = 1 THEN 'unchanged'
      WHEN s_id IS NULL THEN 'delete'
      WHEN s_end IS DISTINCT FROM t_end OR s_begin IS DISTINCT FROM t_begin OR t_del = 1 THEN 'update'
      ELSE 'unchanged' END AS action
  FROM paired
),
next_fact AS (
  SELECT row_id,
    CASE WHEN action = 'insert' THEN s_nk ELSE t_nk END AS account_nk,
    CASE WHEN action = 'insert' THEN s_sk ELSE t_sk END AS date_sk,
    CASE WHEN action IN ('insert', 'update') THEN s_end ELSE t_end END AS end_value,
    CASE WHEN action IN ('insert', 'update') THEN s_begin ELSE t_begin END AS begin_value,
    CASE WHEN action = 'insert' THEN s_created ELSE t_created END AS created_date,
    CASE WHEN action = 'unchanged' THEN t_updated ELSE {RUN_TS} END AS updated_at,
    CASE WHEN action IN ('insert', 'update') THEN 0 WHEN action = 'delete' THEN 1 ELSE t_del END AS is_delete,
    action
  FROM labelled
)"""

BALANCE_HEADER_ROWS_SQL = f"WITH {HEADERS_CTE}\nSELECT * FROM headers"
SHEET_BODY_SQL = f"WITH {HEADERS_CTE},\n{BODY_CTE}\nSELECT * FROM body"
BALANCE_LINES_SQL = f"WITH {HEADERS_CTE},\n{BODY_CTE},\n{PARSED_CTE},\n{LINES_CTE}\nSELECT * FROM lines"
BALANCE_LINE_REJECTS_SQL = f"""WITH {HEADERS_CTE},
{BODY_CTE},
{PARSED_CTE}
SELECT file_id, sheet_idx, row_idx, code, reason FROM (
  SELECT *, CASE
      WHEN period IS NULL OR period = 0 THEN 'no_period'
      WHEN tcode IS NULL OR NOT regexp_full_match(tcode, '[0-9]+') THEN 'bad_code'
      WHEN no_amount THEN 'no_amount' END AS reason
  FROM parsed
) WHERE reason IS NOT NULL"""
BALANCE_UPLOAD_HEADER_ROWS_SQL = """SELECT file_id,
       min(CASE WHEN sheet_idx = 0 AND len(list_filter(cells, lambda c: contains(c, 'Mã số'))) > 0 THEN row_idx END) AS header_row
FROM sheet_rows GROUP BY file_id"""
BALANCE_FILE_LISTING_SQL = f"WITH {LISTING_CTE}\nSELECT * FROM listing"
BALANCE_NEW_FILES_SQL = f"WITH {LISTING_CTE}\nSELECT * FROM new_files"
EDITED_FILE_DETECTION_SQL = """SELECT g.file_id, g.md5_checksum AS ledger_md5, d.md5_checksum AS listed_md5,
       g.modified_time AS ledger_modified_time, d.modified_time AS listed_modified_time, g.processed_at
FROM file_ledger g JOIN (SELECT DISTINCT ON (file_id) * FROM drive_files) d ON g.file_id = d.file_id
WHERE g.md5_checksum IS DISTINCT FROM d.md5_checksum OR g.modified_time IS DISTINCT FROM d.modified_time"""
DUPLICATE_WORKBOOKS_SQL = """WITH f AS (SELECT DISTINCT ON (file_id) file_id, md5_checksum, modified_time FROM drive_files WHERE md5_checksum IS NOT NULL)
SELECT md5_checksum, count(*) AS n_files, list(file_id ORDER BY file_id) AS file_ids,
       arg_min(file_id, (modified_time, file_id)) AS first_file_id
FROM f GROUP BY md5_checksum HAVING count(*) >= 2"""
LEDGER_ORPHANS_SQL = """SELECT file_id, file_name, processed_at FROM file_ledger g
WHERE NOT EXISTS (SELECT 1 FROM drive_files d WHERE d.file_id = g.file_id)"""
BALANCE_LANDING_LOAD_SQL = f"WITH {HEADERS_CTE},\n{BODY_CTE},\n{PARSED_CTE},\n{LINES_CTE},\n{LISTING_CTE},\n{LANDING_CTE}\nSELECT * FROM landing"
BALANCE_LEDGER_RECORD_SQL = f"""WITH {LISTING_CTE}
SELECT file_id, file_name, modified_time, md5_checksum, processed_at FROM file_ledger
UNION ALL
SELECT file_id, file_name, modified_time, md5_checksum, {RUN_TS} FROM new_files"""
BALANCE_STAGING_LOAD_SQL = f"WITH {HEADERS_CTE},\n{BODY_CTE},\n{PARSED_CTE},\n{LINES_CTE},\n{LISTING_CTE},\n{LANDING_CTE},\n{STAGING_CTE}\nSELECT * FROM staging"
_FACT_PREFIX = f"WITH {HEADERS_CTE},\n{BODY_CTE},\n{PARSED_CTE},\n{LINES_CTE},\n{LISTING_CTE},\n{LANDING_CTE},\n{STAGING_CTE},\n{MERGE_CTE}\n"
BALANCE_SHEET_LOAD_SQL = _FACT_PREFIX + "SELECT * EXCLUDE (action) FROM next_fact"
BALANCE_LIVE_BALANCES_SQL = _FACT_PREFIX + "SELECT row_id, account_nk, date_sk, end_value, begin_value FROM next_fact WHERE is_delete = 0"
FACT_CHANGE_COUNTS_SQL = _FACT_PREFIX + "SELECT action, count(*) AS n FROM next_fact GROUP BY action"
