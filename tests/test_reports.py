"""Reports without reference SQL, checked against brute force or held-out data on rows the tests build."""

import datetime
import decimal
import math

import pytest

from telcoflow.plans import reports


def test_anomaly_scores_match_brute_force(spark):
    # Made-up events: one subscriber with a spike day, one with too little history, odd rows without a number.
    rows = []
    base = datetime.date(2026, 11, 1)
    for day in range(8):
        n = 30 if day == 5 else 3
        for i in range(n):
            rows.append(("s1", base + datetime.timedelta(days=day), f"c{i % 2}", decimal.Decimal("10.0")))
    rows += [("s2", base, "c1", decimal.Decimal("5")), ("s2", base + datetime.timedelta(days=1), "c1", None)]
    rows += [(None, base, "c1", decimal.Decimal("1")), ("", base, "c1", decimal.Decimal("1"))]
    df = spark.createDataFrame(rows, "msisdn string, trx_date date, lacci_id string, rev decimal(20,4)")
    got = {(r.msisdn, r.trx_date): r for r in reports.anomaly_scores(df).collect()}
    assert {m for m, _ in got} == {"s1", "s2"}

    daily = {}
    for m, d, c, rev in rows:
        if not m:
            continue
        e = daily.setdefault((m, d), [0, 0.0, set()])
        e[0] += 1
        e[1] += float(rev or 0)
        e[2].add(c)
    for (m, d), (events, revenue, cells) in daily.items():
        others = [(v[0], v[1], len(v[2])) for (m2, d2), v in daily.items() if m2 == m and d2 != d]
        for k, x in enumerate((events, revenue, len(cells))):
            vals = [o[k] for o in others]
            if len(vals) >= 1:
                mean = sum(vals) / len(vals)
                sd = math.sqrt(max(sum(v * v for v in vals) / len(vals) - mean * mean, 0.0))
                sd = max(sd, reports.SPREAD_FLOOR, abs(mean) * reports.SPREAD_FLOOR_SHARE)
                z = (x - mean) / sd
            else:
                z = 0.0
            assert getattr(got[(m, d)], ("z_events", "z_revenue", "z_cells")[k]) == pytest.approx(z, abs=1e-9)
    spike = got[("s1", base + datetime.timedelta(days=5))]
    assert spike.flagged and not got[("s2", base)].flagged


def test_forecast_continues_a_trend_with_weekly_pattern(spark):
    # Made-up history: a linear trend times a weekday factor, 28 days; the next 7 days are held out.
    start = datetime.date(2026, 10, 5)
    factor = [1.0, 1.1, 0.9, 1.0, 1.2, 0.8, 1.0]
    def value(t):
        return (1000 + 10 * t) * factor[(start + datetime.timedelta(days=t)).weekday()]
    hist = [("usage", start + datetime.timedelta(days=t), "R1", 1, decimal.Decimal(str(round(value(t), 4)))) for t in range(28)]
    hist += [("usage", None, "R1", 1, decimal.Decimal("5"))]
    df = spark.createDataFrame(hist, "feed string, trx_date date, region_sales string, events long, revenue decimal(20,4)")
    out = {r.forecast_date: float(r.revenue_forecast) for r in reports.revenue_forecast(df).collect()}
    assert len(out) == 7
    errors = [abs(out[start + datetime.timedelta(days=t)] - value(t)) / value(t) for t in range(28, 35)]
    assert max(errors) < 0.05


def test_recharge_quantiles_within_rank_error(spark):
    # Made-up amounts with repeats, a non-number and a blank.
    amounts = [str(v) for v in list(range(1, 501)) + [7] * 50] + ["abc", ""]
    day = datetime.date(2026, 11, 3)
    rows = [(f"f{i % 3}", i, day, a) for i, a in enumerate(amounts)] + [("f9", 1, datetime.date(2026, 11, 4), "42")]
    df = spark.createDataFrame(rows, "filename string, line_no long, trx_date date, recharge_amount string")
    got = {r.trx_date: r for r in reports.recharge_quantiles(df).collect()}
    values = sorted(float(a) for a in amounts if a.strip() and a.replace(".", "").isdigit())
    n = len(values)
    assert got[day].rows == n
    for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
        v = getattr(got[day], col)
        ranks = [i + 1 for i, x in enumerate(values) if x == v]
        target = math.ceil(q * n)
        assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n
    single = got[datetime.date(2026, 11, 4)]
    assert single.p50 == single.p90 == single.p99 == 42.0


def test_distinct_subscribers_exact_for_small_groups(spark):
    # Made-up good rows: a small group, a NULL-date group and a large group.
    rows = [(datetime.date(2026, 11, 1), "c1", f"m{i % 40}") for i in range(200)]
    rows += [(None, "c2", "m1"), (None, "c2", "m1"), (None, "c2", None)]
    rows += [(datetime.date(2026, 11, 2), "c3", f"n{i}") for i in range(3000)]
    df = spark.createDataFrame(rows, "trx_date date, lacci_id string, msisdn string")
    got = {(r.trx_date, r.lacci_id): r.subscribers_est for r in reports.subscribers_per_cell_day(df).collect()}
    assert got[(datetime.date(2026, 11, 1), "c1")] == 40
    assert got[(None, "c2")] == 1
    assert abs(got[(datetime.date(2026, 11, 2), "c3")] - 3000) / 3000 < 0.05
