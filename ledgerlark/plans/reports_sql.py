"""Reference SQL (DuckDB dialect) for the reports over the balance fact and
the fetch tables; see ``balance_sql`` for how it is used."""

from ledgerlark.plans.balance_sql import BODY_CTE, HEADERS_CTE, LINES_CTE, PARSED_CTE

BALANCE_STATEMENT_REPORT_SQL = """SELECT 'company' AS company, date_sk, account_nk, sum(begin_value) AS opening, sum(end_value) AS closing,
       sum(end_value) - sum(begin_value) AS movement
FROM balance_fact WHERE is_delete = 0 GROUP BY date_sk, account_nk"""

BALANCE_CONTINUITY_CHECK_SQL = """WITH s AS (
  SELECT account_nk, date_sk, sum(begin_value) AS opening, sum(end_value) AS closing
  FROM balance_fact WHERE is_delete = 0 GROUP BY account_nk, date_sk)
SELECT c.account_nk, c.date_sk, c.opening, p.closing AS prior_closing, c.opening - p.closing AS difference
FROM s c JOIN s p ON p.account_nk = c.account_nk AND p.date_sk = (c.date_sk // 10000 - 1) * 10000 + 1231
WHERE c.opening IS DISTINCT FROM p.closing"""

BALANCE_STAR_SQL = f"""WITH {HEADERS_CTE},
{BODY_CTE},
{PARSED_CTE},
{LINES_CTE},
counts AS (
  SELECT TRY_CAST(code AS INTEGER) AS account_nk, account_name, count(*) AS n
  FROM lines WHERE account_name IS NOT NULL AND TRY_CAST(code AS INTEGER) IS NOT NULL GROUP BY 1, 2),
names AS (
  SELECT account_nk, account_name FROM (
    SELECT *, row_number() OVER (PARTITION BY account_nk ORDER BY n DESC, account_name COLLATE "binary") AS rn FROM counts)
  WHERE rn = 1)
SELECT f.row_id, f.account_nk, n.account_name, f.date_sk,
       TRY_CAST(strptime(CAST(f.date_sk AS VARCHAR), '%Y%m%d') AS DATE) AS period_end,
       year(TRY_CAST(strptime(CAST(f.date_sk AS VARCHAR), '%Y%m%d') AS DATE)) AS year,
       quarter(TRY_CAST(strptime(CAST(f.date_sk AS VARCHAR), '%Y%m%d') AS DATE)) AS quarter,
       f.end_value, f.begin_value
FROM balance_fact f LEFT JOIN names n ON f.account_nk = n.account_nk
WHERE f.is_delete = 0"""

BALANCE_RESTATEMENTS_SQL = f"""WITH {HEADERS_CTE},
{BODY_CTE},
{PARSED_CTE},
{LINES_CTE}
SELECT code, period, count(DISTINCT file_id) AS n_files,
       count(DISTINCT (end_of_period, begin_of_period)) AS n_values,
       min(end_of_period) AS min_end, max(end_of_period) AS max_end
FROM lines GROUP BY code, period HAVING count(DISTINCT (end_of_period, begin_of_period)) >= 2"""

FETCH_STATUS_REPORT_SQL = """WITH f AS (
  SELECT 'gold' AS source, doc_idx AS id, fetched_at, status FROM gold_pages
  UNION ALL SELECT 'bond', doc_idx, fetched_at, status FROM bond_pages
  UNION ALL SELECT 'listing', fetch_id, fetched_at, status FROM listing_pages
  UNION ALL SELECT 'rate', doc_idx, fetched_at, status FROM rate_docs)
SELECT source, CAST(fetched_at AT TIME ZONE 'UTC' AS DATE) AS fetch_day, status, count(DISTINCT id) AS n
FROM f GROUP BY 1, 2, 3"""
