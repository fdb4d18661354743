"""Balance reports on hand-written lines."""

from decimal import Decimal

from ledgerlark.plans import balance, reports

SCHEMA = "file_id string, sheet_idx int, row_idx int, period int, code string, end_of_period decimal(38,0), begin_of_period decimal(38,0)"


def test_rollup_takes_the_first_line_of_a_repeated_code(spark):
    lines = [("100", 100, 50), ("110", 60, 20), ("111", 60, 21), ("120", 40, 30), ("100", 7, 7), ("120", 40, 30), ("1100", 1, 1), (None, 5, 5)]
    rows = [("f", 0, i, 20250101, code, Decimal(end), Decimal(begin)) for i, (code, end, begin) in enumerate(lines)]
    got = {r.parent_code: r for r in reports.rollup_check(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert set(got) == {100, 110}
    assert (got[100].n_children, got[100].parent_end, got[100].children_end, got[100].matches) == (2, 100, 100, True)
    assert (got[110].parent_begin, got[110].children_begin, got[110].matches) == (20, 21, False)


def test_rollup_sums_units_and_tens(spark):
    lines = [("100", 100, None), ("101", 30, None), ("110", 70, 5), ("0110", 1, 1), ("119", 70, 5), ("0119", 9, 9), ("200", 5, 5), ("0210", 8, 8), ("211", 8, 7), ("300", 5, 5), ("311", 5, 5), ("400", 1, 1), ("420", None, 1)]
    rows = [("f", 0, i, 20250101, code, *(None if x is None else Decimal(x) for x in amounts)) for i, (code, *amounts) in enumerate(lines)]
    got = {(r.parent_code, r.level, r.n_children, r.parent_end, r.children_end, r.parent_begin, r.children_begin, r.matches) for r in reports.rollup_check(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {
        (100, 1, 2, 100, 100, None, 5, False),
        (110, 2, 1, 70, 70, 5, 5, True),
        (210, 2, 1, 8, 8, 8, 7, False),
        (400, 1, 1, 1, None, 1, 1, False),
    }


def test_rollup_sorts_the_lines_once(spark):
    # each sort holds all lines of its task in memory
    cells = [["Chỉ tiêu", "Mã số", "Số cuối kỳ", "Số đầu kỳ"], ["A", "100", "3", "1"], ["B", "110", "3", "1"]]
    grid = spark.createDataFrame([("f", "x_20241231.xlsx", 0, i, c) for i, c in enumerate(cells)], "file_id string, source_name string, sheet_idx int, row_idx int, cells array<string>")
    got = reports.rollup_check(balance.balance_lines(balance.sheet_body(grid)))
    assert [(r.parent_code, r.matches) for r in got.collect()] == [(100, True)]
    plan = got._jdf.queryExecution().executedPlan().initialPlan().toString()
    assert plan.count("- Sort [") == 1


def test_amount_quantiles(spark):
    rows = [("f", 0, i, 20250101, "100", Decimal(i + 1), Decimal(0)) for i in range(100)]
    got = reports.amount_quantiles(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [(r.code, r.n, r.p50, r.p90, r.p99) for r in got] == [("100", 100, 50, 90, 99)]
