"""Monthly market report and correlations against a plain reading of the same values."""

import datetime as dt
import random
import statistics
from itertools import combinations

import pytest

from ledgerlark.plans import markets


def made_up_values(seed):
    rnd = random.Random(seed)
    values = []
    for kind, series in [("gold", "SJC"), ("gold", "sjc"), ("bond", "Laos 1Y"), ("rate", "VND"), ("rate", "flat"), ("rate", "zero")]:
        for month in range(1, 25):
            if rnd.random() < 0.8:
                for day in rnd.sample(range(1, 29), rnd.randrange(1, 5)):
                    value = {"flat": 5.0, "zero": 0.0}.get(series, round(rnd.uniform(1, 9), 2))
                    values.append((kind, series, dt.date(2023 + (month - 1) // 12, (month - 1) % 12 + 1, day), value))
    return values


def by_hand(values):
    months = {}
    for kind, series, day, value in values:
        months.setdefault((kind, series, day.replace(day=1)), []).append((day, value))
    out = {}
    for (kind, series, month), found in months.items():
        v = [x for _, x in sorted(found)]
        before = months.get((kind, series, (month - dt.timedelta(1)).replace(day=1)))
        last = max(before)[1] if before else 0
        out[kind, series, month] = (len(v), v[0], v[-1], min(v), max(v), pytest.approx(statistics.mean(v)), pytest.approx((v[-1] / last - 1) * 100) if last else None)
    return out


@pytest.fixture(scope="module")
def months(spark):
    return markets.monthly_report(spark.createDataFrame(made_up_values(1), "kind string, series string, day date, value double"))


def test_months(months):
    assert {tuple(r[:3]): tuple(r[3:]) for r in months.collect()} == by_hand(made_up_values(1))


def test_correlations(months):
    changes = {}
    for r in months.collect():
        if r["change_pct"] is not None:
            changes.setdefault((r["kind"], r["series"]), {})[r["month"]] = r["change_pct"]
    want = {}
    for a, b in combinations(sorted(changes), 2):
        shared = sorted(changes[a].keys() & changes[b].keys())
        if len(shared) >= 3:
            x, y = ([changes[s][m] for m in shared] for s in (a, b))
            flat = len(set(x)) == 1 or len(set(y)) == 1
            want[*a, *b] = (len(shared), None if flat else pytest.approx(statistics.correlation(x, y)))
    assert {tuple(r[:4]): tuple(r[4:]) for r in markets.correlations(months).collect()} == want
    assert any(c is None for _, c in want.values())
