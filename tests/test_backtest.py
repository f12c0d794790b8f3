import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tessera.operators import trades as tr
from tessera.plans import backtest
from tests.oracle import assert_same

CASES = [
    ("trade_barriers", backtest.TRADE_BARRIERS_SQL),
    ("first_touch_exits", backtest.FIRST_TOUCH_EXITS_SQL),
    ("non_overlapping_trades", backtest.NON_OVERLAPPING_TRADES_SQL),
    ("trade_ledger", backtest.TRADE_LEDGER_SQL),
    ("equity_drawdown", backtest.EQUITY_DRAWDOWN_SQL),
    ("trade_metrics", backtest.TRADE_METRICS_SQL),
    ("risk_rule_audit", backtest.RISK_RULE_AUDIT_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_matches_sql(spark, name, sql, which, sf001, odd):
    root = sf001 if which == "sf0.01" else odd
    assert_same(getattr(backtest, name)(spark, root), root, sql, rel=1e-6)


def _sequential(bars, entries):
    """A plain loop: first bar after entry reaching a barrier; stop wins ties."""
    out = {}
    for (e, d, sl, tp) in entries:
        hit = None
        for (n, hi, lo) in bars:
            if n <= e:
                continue
            if d == 1 and (lo <= sl or hi >= tp):
                hit = (n, sl if lo <= sl else tp)
                break
            if d == -1 and (hi >= sl or lo <= tp):
                hit = (n, sl if hi >= sl else tp)
                break
        out[(e, d)] = hit
    return out


def test_first_touch_equals_a_sequential_scan(spark):
    rnd = random.Random(7)
    price, bars = 100.0, []
    for n in range(1, 1500):
        price += rnd.uniform(-1, 1)
        bars.append((n, round(price + rnd.uniform(0, 1), 2), round(price - rnd.uniform(0, 1), 2)))
    # entries on block edges, the last bar, one that never exits and both directions
    entries = []
    for e in [1, 127, 128, 129, 256, 700, 1400, 1499] + rnd.sample(range(1, 1499), 40):
        for d in (1, -1):
            width = rnd.choice([0.5, 2.0, 8.0, 1000.0])
            entries.append((e, d, round(100 - d * width, 2), round(100 + d * width, 2)))
    entries = list(dict.fromkeys(entries))
    bdf = spark.createDataFrame([("S", n, hi, lo) for n, hi, lo in bars], "symbol string, bar_no int, high double, low double")
    edf = spark.createDataFrame([("S", e, d, sl, tp) for e, d, sl, tp in entries],
                                "symbol string, entry_bar int, direction int, sl double, tp double")
    got = {(r["entry_bar"], r["direction"]): (None if r["exit_bar"] is None else (r["exit_bar"], r["exit_price"]))
           for r in tr.first_touch(edf, bdf).collect()}
    assert got == _sequential(bars, entries)


def test_non_overlap_blocks_after_open_trade(spark):
    rows = [("S", 1, 1, 5, 1.0, 2.0), ("S", 3, -1, 4, 1.0, 2.0), ("S", 5, 1, 9, 1.0, 2.0),
            ("S", 9, -1, None, 1.0, None), ("S", 9, 1, 12, 1.0, 2.0), ("S", 10, 1, 11, 1.0, 2.0)]
    df = spark.createDataFrame(rows, "symbol string, entry_bar int, direction int, exit_bar int, fill double, exit_price double")
    kept = [(r["trade_no"], r["entry_bar"], r["direction"]) for r in tr.non_overlapping(df).orderBy("trade_no").collect()]
    # re-entry on the exit bar is allowed; (9, -1) sorts before (9, 1) and never exits,
    # so it blocks everything after it and is not returned
    assert kept == [(1, 1, 1), (2, 5, 1)]


def _audit_by_loop(trades, capital=1000.0):
    """The risk rules stated directly, one trade at a time."""
    out = {}
    hours = {2: 4, 3: 8}
    for k, t in enumerate(trades):
        day = t["entry"].date()
        day_start = dt.datetime.combine(day, dt.time())
        opening = capital
        for u in trades[:k]:
            if u["exit"] <= day_start:
                opening = u["after"]
        low = min([opening] + [u["after"] for u in trades[:k] if u["exit"] > day_start])
        of_day = sum(1 for u in trades[:k + 1] if u["entry"].date() == day)
        cool = None
        for j in range(k):
            streak = 0
            for u in reversed(trades[:j + 1]):
                if u["reason"] != "stop":
                    break
                streak += 1
            if streak >= 2:
                end = trades[j]["exit"] + dt.timedelta(hours=hours.get(streak, 12))
                cool = end if cool is None or end > cool else cool
        out[k + 1] = ((opening - low) / opening > 0.08, of_day > 3, t["before"] < 500.0,
                      cool is not None and t["entry"] < cool)
    return out


def test_risk_audit_matches_a_loop(spark):
    # Made-up trades: a loss day, a busy day, a stop streak, a trade across midnight and a low balance.
    h = dt.timedelta(hours=1)
    d0 = dt.datetime(2026, 3, 1, 8)
    plan = [(0, 2, "target", 50), (3, 1, "stop", -60), (5, 1, "stop", -50), (7, 2, "target", 10),
            (10, 8, "target", 5), (22, 4, "stop", -40), (27, 1, "stop", -30), (29, 1, "stop", -20),
            (31, 9, "stop", -200), (40, 1, "target", 30), (44, 1, "target", 10), (50, 1, "stop", -250),
            (52, 1, "stop", -5), (66, 1, "target", 1)]
    rows, bal = [], 1000.0
    for n, (start, length, reason, pnl) in enumerate(plan, 1):
        entry = d0 + start * h
        rows.append({"trade_no": n, "entry": entry, "exit": entry + length * h, "reason": reason,
                     "before": bal, "after": bal + pnl})
        bal += pnl
    df = spark.createDataFrame(
        [("S", r["trade_no"], r["entry"], r["exit"], r["reason"], r["before"], r["after"]) for r in rows],
        "symbol string, trade_no int, entry_time timestamp, exit_time timestamp, reason string, "
        "balance_before double, balance_after double")
    got = {r.trade_no: (r.after_daily_loss, r.over_daily_cap, r.below_min_balance, r.in_cooldown)
           for r in tr.risk_rule_audit(df).collect()}
    expected = _audit_by_loop(rows)
    assert got == expected
    assert any(v[0] for v in got.values()) and any(v[1] for v in got.values())
    assert any(v[2] for v in got.values()) and any(v[3] for v in got.values())


def test_trades_are_gone_through_once(spark, capsys):
    trades = spark.createDataFrame([("A", 1, 1, 4, 1.0, 2.0), ("A", 3, 1, 5, 1.0, 2.0), ("A", 4, -1, 6, 2.0, 1.0), ("B", 2, 1, None, 1.0, None)],
                                   "symbol string, entry_bar int, direction int, exit_bar int, fill double, exit_price double")
    kept = tr.non_overlapping(trades)
    assert sorted((r["symbol"], r["trade_no"], r["entry_bar"]) for r in kept.collect()) == [("A", 1, 1), ("A", 2, 4)]
    kept.explain(True)
    assert capsys.readouterr().out.split("== Optimized Logical Plan ==")[1].split("== Physical Plan ==")[0].count("aggregate(") == 1
