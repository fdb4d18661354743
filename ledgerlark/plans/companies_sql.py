"""Reference SQL (DuckDB dialect) for the balance sheets by company; see
``balance_sql`` for how it is used."""

from ledgerlark.plans.balance_sql import BODY_CTE, HEADERS_CTE, LINES_CTE, LISTING_CTE, PARSED_CTE, trimmed
from ledgerlark.plans.rates_sql import DOCS_CTE, ROWS_CTE, STAGING_CTE

_NAME = f"upper({trimmed('s.cells[1]')})"

_LINES = f"""WITH {HEADERS_CTE},
{BODY_CTE},
{PARSED_CTE},
{LINES_CTE},
{LISTING_CTE},
companies AS (
  SELECT s.file_id, s.sheet_idx, arg_min({_NAME}, s.row_idx) AS company
  FROM sheet_rows s JOIN headers h ON s.file_id = h.file_id AND s.sheet_idx = h.sheet_idx
  WHERE s.row_idx < h.header_row AND starts_with({_NAME}, 'CÔNG TY')
  GROUP BY s.file_id, s.sheet_idx
),
company_lines AS (
  SELECT c.company, l.period, l.code, l.account_name, l.end_of_period AS closing, l.begin_of_period AS opening,
         l.file_id, f.modified_time, l.sheet_idx, l.row_idx
  FROM lines l
  JOIN companies c ON l.file_id = c.file_id AND l.sheet_idx = c.sheet_idx
  JOIN listing f ON l.file_id = f.file_id
  WHERE coalesce(l.end_of_period, 0) <> 0 OR coalesce(l.begin_of_period, 0) <> 0
)"""

_MART = f"""{_LINES},
mart AS (
  SELECT company, period, code, account_name, closing, opening, file_id FROM (
    SELECT *, row_number() OVER (PARTITION BY company, period, code
                                 ORDER BY modified_time DESC, file_id DESC, sheet_idx, row_idx) AS rn
    FROM company_lines)
  WHERE rn = 1
)"""

COMPANY_BALANCE_MART_SQL = _MART + "\nSELECT * FROM mart"

COMPANY_BALANCE_HISTORY_SQL = f"""{_LINES},
reports AS (
  SELECT DISTINCT ON (company, period, code, modified_time) company, period, code, closing, opening, file_id, modified_time
  FROM company_lines ORDER BY company, period, code, modified_time, file_id DESC, sheet_idx, row_idx
),
news AS (
  SELECT *, row_number() OVER w AS nth, lag(closing) OVER w AS closing_before, lag(opening) OVER w AS opening_before
  FROM reports WINDOW w AS (PARTITION BY company, period, code ORDER BY modified_time)
)
SELECT company, period, code, CAST(row_number() OVER w AS INTEGER) AS version, closing, opening, file_id,
       modified_time AS valid_from, lead(modified_time) OVER w AS valid_to
FROM news
WHERE nth = 1 OR closing IS DISTINCT FROM closing_before OR opening IS DISTINCT FROM opening_before
WINDOW w AS (PARTITION BY company, period, code ORDER BY modified_time)"""


def _amount(code: str, value: str = "closing") -> str:
    return f"max(CASE WHEN code = '{code}' THEN {value} END)"


def _ratio(part: str, whole: str) -> str:
    return f"CAST({part} AS DOUBLE) / nullif(CAST({whole} AS DOUBLE), 0)"


COMPANY_FINANCIAL_RATIOS_SQL = f"""{_MART}
SELECT company, period,
       {_ratio(_amount('100'), _amount('310'))} AS current_ratio,
       {_ratio(f"({_amount('100')} - {_amount('140')})", _amount('310'))} AS quick_ratio,
       {_ratio(_amount('110'), _amount('310'))} AS cash_ratio,
       {_ratio(_amount('300'), _amount('400'))} AS debt_to_equity,
       {_ratio(_amount('300'), _amount('270'))} AS debt_to_assets,
       {_amount('270')} - {_amount('440')} AS imbalance
FROM mart GROUP BY company, period"""

COMPANY_ACCOUNT_TREND_SQL = f"""{_MART}
SELECT m.company, m.period, m.code, m.closing,
       {_ratio('m.closing', 't.closing')} AS asset_share,
       p.closing AS prior_closing,
       {_ratio('(m.closing - p.closing)', 'abs(p.closing)')} * 100 AS growth_pct
FROM mart m
LEFT JOIN mart t ON t.company = m.company AND t.period = m.period AND t.code = '270'
LEFT JOIN mart p ON p.company = m.company AND p.period = m.period - 10000 AND p.code = m.code"""


def _moved(code: str) -> str:
    return f"CASE WHEN bool_or(code = '{code}') THEN {_amount(code, 'closing - opening')} ELSE 0 END"


COMPANY_CASH_FLOW_SQL = f"""{_MART},
flows AS (
  SELECT company, period,
         {_moved('110')} AS cash_change,
         {_moved('310')} - {_moved('130')} - {_moved('140')} - {_moved('150')} AS working_capital,
         - {_moved('120')} - {_moved('200')} AS investments,
         {_moved('330')} AS long_term_debt,
         {_moved('400')} AS equity
  FROM mart GROUP BY company, period
)
SELECT *, cash_change - working_capital - investments - long_term_debt - equity AS unexplained FROM flows"""

COMPANY_BALANCE_TOTALS_SQL = f"""{_MART}
SELECT 'company_period' AS level, company, period, code, 1 AS n_lines, closing, opening FROM mart
UNION ALL
SELECT 'period', NULL, period, code, count(*), sum(closing), sum(opening) FROM mart GROUP BY period, code
UNION ALL
SELECT 'company', m.company, NULL, m.code, n, l.closing, f.opening
FROM (SELECT company, code, count(*) AS n, min(period) AS first, max(period) AS last FROM mart GROUP BY company, code) m
JOIN mart l ON l.company = m.company AND l.code = m.code AND l.period = m.last
JOIN mart f ON f.company = m.company AND f.code = m.code AND f.period = m.first"""

COMPANY_BALANCE_USD_SQL = f"""{_MART},
{DOCS_CTE},
{ROWS_CTE},
{STAGING_CTE},
dong AS (SELECT date_key, rate FROM staging WHERE base_code = 'USD' AND currency = 'VND' AND rate <> 0),
ends AS (
  SELECT period, max(date_key) AS rate_date
  FROM (SELECT DISTINCT period, CAST(try_strptime(CAST(period AS VARCHAR), '%Y%m%d') AS DATE) AS day FROM mart)
  JOIN dong ON date_key <= day GROUP BY period
)
SELECT m.company, m.period, m.code, e.rate_date, d.rate AS vnd_rate,
       CAST(m.closing AS DOUBLE) / d.rate AS closing_usd, CAST(m.opening AS DOUBLE) / d.rate AS opening_usd
FROM mart m LEFT JOIN ends e ON m.period = e.period LEFT JOIN dong d ON e.rate_date = d.date_key"""
