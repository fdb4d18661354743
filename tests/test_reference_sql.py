"""Balance queries against their reference SQL, run in DuckDB on the same tables."""

import pytest

from ledgerlark.plans import balance, balance_sql, fetches, rates, rates_sql, reports, reports_sql
from tests.frames import assert_same

CASES = [
    (balance.balance_header_rows_job, balance_sql.BALANCE_HEADER_ROWS_SQL),
    (balance.sheet_body_job, balance_sql.SHEET_BODY_SQL),
    (balance.balance_lines_job, balance_sql.BALANCE_LINES_SQL),
    (balance.balance_line_rejects_job, balance_sql.BALANCE_LINE_REJECTS_SQL),
    (balance.balance_upload_header_rows_job, balance_sql.BALANCE_UPLOAD_HEADER_ROWS_SQL),
    (balance.balance_file_listing_job, balance_sql.BALANCE_FILE_LISTING_SQL),
    (balance.balance_new_files_job, balance_sql.BALANCE_NEW_FILES_SQL),
    (balance.edited_file_detection_job, balance_sql.EDITED_FILE_DETECTION_SQL),
    (balance.duplicate_workbooks_job, balance_sql.DUPLICATE_WORKBOOKS_SQL),
    (balance.ledger_orphans_job, balance_sql.LEDGER_ORPHANS_SQL),
    (balance.balance_landing_load_job, balance_sql.BALANCE_LANDING_LOAD_SQL),
    (balance.balance_ledger_record_job, balance_sql.BALANCE_LEDGER_RECORD_SQL),
    (balance.balance_staging_load_job, balance_sql.BALANCE_STAGING_LOAD_SQL),
    (balance.balance_sheet_load_job, balance_sql.BALANCE_SHEET_LOAD_SQL),
    (balance.balance_live_balances_job, balance_sql.BALANCE_LIVE_BALANCES_SQL),
    (balance.fact_change_counts_job, balance_sql.FACT_CHANGE_COUNTS_SQL),
    (reports.balance_statement_report_job, reports_sql.BALANCE_STATEMENT_REPORT_SQL),
    (reports.balance_continuity_check_job, reports_sql.BALANCE_CONTINUITY_CHECK_SQL),
    (reports.balance_star_job, reports_sql.BALANCE_STAR_SQL),
    (reports.balance_restatements_job, reports_sql.BALANCE_RESTATEMENTS_SQL),
    (fetches.fetch_status_report_job, reports_sql.FETCH_STATUS_REPORT_SQL),
    (fetches.late_fetch_report_job, rates_sql.LATE_FETCH_REPORT_SQL),
    (rates.rate_rows_job, rates_sql.RATE_ROWS_SQL),
    (rates.rate_doc_errors_job, rates_sql.RATE_DOC_ERRORS_SQL),
    (rates.rate_staging_load_job, rates_sql.RATE_STAGING_LOAD_SQL),
    (rates.exchange_rate_load_job, rates_sql.EXCHANGE_RATE_LOAD_SQL),
    (rates.rate_load_counts_job, rates_sql.RATE_LOAD_COUNTS_SQL),
    (rates.rate_vnd_cross_job, rates_sql.RATE_VND_CROSS_SQL),
    (rates.rate_daily_change_job, rates_sql.RATE_DAILY_CHANGE_SQL),
    (rates.rate_coverage_gaps_job, rates_sql.RATE_COVERAGE_GAPS_SQL),
    (rates.rate_consistency_check_job, rates_sql.RATE_CONSISTENCY_CHECK_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, duck, job, sql):
    df = job(spark, sf001)
    expected = duck.execute(sql).df()
    assert sorted(expected.columns) == sorted(df.columns)
    assert_same(df, expected)
