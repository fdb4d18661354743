"""Reference SQL (DuckDB dialect) for the exchange-rate queries; see
``balance_sql`` for how it is used. Loads use the pinned replay stamp, whose
date is 2026-01-01."""

DOCS_CTE = """docs AS (
  SELECT DISTINCT ON (doc_idx) doc_idx, fetched_at, status, body FROM rate_docs
),
usable AS (
  SELECT doc_idx, fetched_at, body::JSON AS j FROM docs
  WHERE json_valid(body) AND json_type(body::JSON) = 'OBJECT'
    AND json_type(body::JSON, '$.base_code') = 'VARCHAR'
    AND json_type(body::JSON, '$.time_last_update_utc') = 'VARCHAR'
    AND json_type(body::JSON, '$.time_next_update_utc') = 'VARCHAR'
    AND json_type(body::JSON, '$.conversion_rates') = 'OBJECT'
)"""

ROWS_CTE = """entries AS (
  SELECT u.doc_idx, e.key AS currency, e.value AS value, e.id AS eid
  FROM usable u, json_each(u.j -> 'conversion_rates') e
),
per_key AS (
  SELECT doc_idx, currency, min(eid) AS first_id, arg_max(value, eid) AS last_value FROM entries GROUP BY doc_idx, currency
),
rate_rows AS (
  SELECT p.doc_idx,
         CAST(row_number() OVER (PARTITION BY p.doc_idx ORDER BY p.first_id) - 1 AS INTEGER) AS pos,
         md5((u.j ->> 'base_code') || '_' || p.currency || '_' ||
             coalesce(strftime(try_strptime(regexp_extract(u.j ->> 'time_last_update_utc', '([0-9]{1,2} [A-Za-z]{3} [0-9]{4})', 1), '%d %b %Y')::DATE, '%Y-%m-%d'), 'None')) AS id,
         try_strptime(regexp_extract(u.j ->> 'time_last_update_utc', '([0-9]{1,2} [A-Za-z]{3} [0-9]{4})', 1), '%d %b %Y')::DATE AS date_key,
         u.j ->> 'time_last_update_utc' AS time_last_update_utc,
         u.j ->> 'time_next_update_utc' AS time_next_update_utc,
         u.j ->> 'base_code' AS base_code,
         p.currency,
         TRY_CAST(CAST(p.last_value AS VARCHAR) AS DOUBLE) AS rate,
         u.fetched_at
  FROM per_key p JOIN usable u ON p.doc_idx = u.doc_idx
)"""

STAGING_CTE = """staging AS (
  SELECT id, date_key, DATE '2026-01-01' AS etl_date, time_last_update_utc, time_next_update_utc, base_code, currency, rate
  FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at, doc_idx, pos) AS rn
    FROM rate_rows
    WHERE date_key IS NOT NULL AND rate IS NOT NULL
  ) WHERE rn = 1
)"""

_PREFIX = f"WITH {DOCS_CTE},\n{ROWS_CTE}"
_STAGED = f"{_PREFIX},\n{STAGING_CTE}"

RATE_ROWS_SQL = _PREFIX + "\nSELECT * EXCLUDE (fetched_at) FROM rate_rows"

RATE_DOC_ERRORS_SQL = f"""WITH {DOCS_CTE}
SELECT doc_idx, status,
       CASE WHEN NOT json_valid(body) THEN 'malformed_json'
            WHEN json_extract_string(body::JSON, '$.result') = 'error' THEN 'error_result'
            ELSE 'missing_field' END AS reason,
       CASE WHEN json_valid(body) THEN json_extract_string(body::JSON, '$."error-type"') END AS error_type
FROM docs d WHERE NOT EXISTS (SELECT 1 FROM usable u WHERE u.doc_idx = d.doc_idx)"""

RATE_STAGING_LOAD_SQL = _STAGED + "\nSELECT * FROM staging"
EXCHANGE_RATE_LOAD_SQL = RATE_STAGING_LOAD_SQL
RATE_LOAD_COUNTS_SQL = _STAGED + "\nSELECT 'staging' AS layer, count(*) AS inserted FROM staging UNION ALL SELECT 'atomic', count(*) FROM staging"

RATE_VND_CROSS_SQL = _STAGED + """
SELECT s.date_key, s.currency, v.rate / s.rate AS vnd_per_unit
FROM staging s JOIN staging v ON v.date_key = s.date_key AND v.base_code = 'USD' AND v.currency = 'VND'
WHERE s.base_code = 'USD' AND s.rate <> 0"""

RATE_DAILY_CHANGE_SQL = _STAGED + """
SELECT base_code, currency, date_key, rate, prev_date, prev_rate,
       CASE WHEN prev_rate IS NOT NULL AND prev_rate <> 0 THEN (rate / prev_rate - 1) * 100 END AS pct_change
FROM (
  SELECT base_code, currency, date_key, rate,
         lag(date_key) OVER (PARTITION BY base_code, currency ORDER BY date_key) AS prev_date,
         lag(rate) OVER (PARTITION BY base_code, currency ORDER BY date_key) AS prev_rate
  FROM staging)"""

RATE_COVERAGE_GAPS_SQL = _STAGED + """,
span AS (SELECT base_code, min(date_key) AS lo, max(date_key) AS hi FROM staging GROUP BY base_code),
days AS (SELECT base_code, CAST(d AS DATE) AS missing_date FROM span, generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 1 DAY) t(d))
SELECT base_code, missing_date FROM days
WHERE NOT EXISTS (SELECT 1 FROM staging s WHERE s.base_code = days.base_code AND s.date_key = days.missing_date)"""

RATE_CONSISTENCY_CHECK_SQL = _STAGED + """
SELECT * FROM (
  SELECT r.base_code, r.currency, r.date_key, r.rate, x.rate / b.rate AS implied, r.rate / (x.rate / b.rate) - 1 AS deviation
  FROM staging r
  JOIN staging x ON x.base_code = 'USD' AND x.date_key = r.date_key AND x.currency = r.currency
  JOIN staging b ON b.base_code = 'USD' AND b.date_key = r.date_key AND b.currency = r.base_code AND b.rate <> 0
  WHERE r.base_code <> 'USD'
) WHERE abs(deviation) > 0.01"""

LATE_FETCH_REPORT_SQL = _PREFIX + """,
f AS (
  SELECT DISTINCT 'gold' AS source, doc_idx AS id, request_date AS data_date, fetched_at FROM gold_pages
  UNION ALL SELECT 'listing', fetch_id, crawl_date, fetched_at FROM listing_pages
  UNION ALL SELECT DISTINCT 'rate', doc_idx, date_key, fetched_at FROM rate_rows WHERE date_key IS NOT NULL)
SELECT source, id, data_date, fetched_at, CAST(date_diff('day', data_date, CAST(fetched_at AT TIME ZONE 'UTC' AS DATE)) AS INTEGER) AS days_late
FROM f WHERE CAST(fetched_at AT TIME ZONE 'UTC' AS DATE) > data_date"""
