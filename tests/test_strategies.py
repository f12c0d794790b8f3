import pytest
from pyspark.sql import functions as F
from tessera.operators import signals as sg
from tessera.plans import strategies as st

ONE_SET = sg.Rule("dual_rsi", "1h+4h", (("bull", (55,)), ("bear", (40,)), ("long", (30,)), ("short", (65,))),
                  (1.5,), (3.0,), sg.dual_rsi_entries)


def _plain_signals(p, rule):
    """The dual-RSI rule with one setting, bar by bar: which bars are long and short, and the ATR."""
    bull, bear, low_level, high_level = (values[0] for _, values in rule.axes)
    long, short, atrs = [], [], []
    gain = loss = atr = None
    ema, rsi = p.close[0], None
    for i in range(len(p)):
        move = p.close[i] - p.close[i - 1] if i else 0.0
        span = p.high[i] - p.low[i]
        if i:
            span = max(span, abs(p.high[i] - p.close[i - 1]), abs(p.low[i] - p.close[i - 1]))
            ema += 2 / 201 * (p.close[i] - ema)
            up, down = max(move, 0.0), max(-move, 0.0)
            gain = up if gain is None else gain + 2 / 15 * (up - gain)
            loss = down if loss is None else loss + 2 / 15 * (down - loss)
        atr = span if atr is None else atr + (span - atr) / 14
        last, rsi = rsi, 100 - 100 / (1 + gain / loss) if loss else None
        known = last is not None and rsi is not None
        slow = 50.0 if p.rsi_4h[i] is None or p.rsi_4h[i] != p.rsi_4h[i] else p.rsi_4h[i]
        long.append(known and slow > bull and last < low_level <= rsi and p.close[i] > ema)
        short.append(known and slow < bear and last > high_level >= rsi and p.close[i] < ema)
        atrs.append(atr)
    return long, short, atrs


def plain_trades(p, rule, lag=1):
    """Every entry of one series: its time, direction, exit time, reason and return, found by scanning forward."""
    p = p.sort_values("bar_no").reset_index(drop=True)
    sl_m, tp_m = rule.barriers()[0]
    long, short, atr = _plain_signals(p, rule)
    cands = sorted([(int(p.bar_no[i]) + lag, 1, float(atr[i])) for i in range(len(p)) if long[i]]
                   + [(int(p.bar_no[i]) + lag, -1, float(atr[i])) for i in range(len(p)) if short[i]])
    by_bar = {int(b): i for i, b in enumerate(p.bar_no)}
    for entry, d, a in cands:
        if entry not in by_bar:
            continue
        fill = p.open[by_bar[entry]] * (1 + 0.0005 * d)
        slp, tpp = fill - a * sl_m * d, fill + a * tp_m * d
        exit_ts = reason = r = None
        for j in range(by_bar[entry] + 1, len(p)):
            worst, best = (p.low[j], p.high[j]) if d == 1 else (-p.high[j], -p.low[j])
            if worst <= d * slp or best >= d * tpp:
                exit_ts, reason = p.ts[j], "stop" if worst <= d * slp else "target"
                r = 1.9 * (d * ((slp if reason == "stop" else tpp) / fill - 1) - 0.0008)
                break
        yield p.ts[by_bar[entry]], d, exit_ts, reason, r


def _sequential_ledger(p, rule, lag):
    """Balances of a plain account loop: one position at a time, compounded."""
    balances, free_from = [1000.0], None
    for entry_ts, _, exit_ts, _, r in plain_trades(p, rule, lag):
        if free_from is None or entry_ts >= free_from:
            if exit_ts is None:
                break
            balances.append(balances[-1] * (1 + r))
            free_from = exit_ts
    return balances[1:]


@pytest.mark.parametrize("lag", [0, 1])
def test_sweep_ledger_equals_sequential_loop(spark, sf001, lag):
    inputs = st.plain_inputs(spark, sf001)
    bars = inputs["1h+4h"]
    sig = sg.rule_signals(bars, ONE_SET, ["symbol"])
    ledger, _ = sg.backtest_grid(sig, bars, ONE_SET, ["symbol"], entry_lag=lag, min_trades=0)
    kept = {}
    for r in ledger.collect():
        kept.setdefault(r["symbol"], []).append((r["trade_no"], r["balance_after"]))
    pdf = bars.toPandas()
    for sym, p in pdf.groupby("symbol"):
        expected = _sequential_ledger(p, ONE_SET, lag)
        got = [b for _, b in sorted(kept.get(sym, []))]
        assert len(got) == len(expected)
        assert got == pytest.approx(expected, rel=1e-9)


def test_grid_ids_cover_every_combination(spark):
    for rule in (*st.ROUND1, *st.ROUND2, sg.DUAL_RSI_WALK_FORWARD, sg.DUAL_RSI_IN_SAMPLE):
        t = sg.param_table(spark, rule)
        assert t.count() == rule.size() == t.select("param_id").distinct().count()
        assert t.agg(F.min("param_id"), F.max("param_id")).first() == (0, rule.size() - 1)
    fixed = sg.fixed_param_id(sg.DUAL_RSI_WALK_FORWARD, sg.FIXED_SET)
    row = sg.param_table(spark, sg.DUAL_RSI_WALK_FORWARD).where(F.col("param_id") == fixed).first()
    assert row["params"] == "bull=55,bear=40,long=30,short=65,sl_mult=1.5,tp_mult=3.0"


def test_fold_verdicts(spark):
    rows = [("S", f, p, float(r), -3.0) for f, rets in {1: [5, 6, 7, -1, 2], 2: [1, -2, -3, 4, -6], 3: [-10, -12, -8, -9, -20]}.items()
            for p, r in enumerate(rets)]
    res = spark.createDataFrame(rows, "symbol string, fold int, param_id int, return_pct double, max_dd_pct double")
    folds = spark.createDataFrame([("S", f) for f in (1, 2, 3, 4)], "symbol string, fold int")
    got = {r["fold"]: r["verdict"] for r in st.fold_robustness_of(res, folds).collect()}
    # exactly 80% positive with a positive median; exactly 40% positive; all negative; empty fold
    assert got == {1: "ROBUST", 2: "FRAGILE", 3: "FAILS", 4: "NO DATA"}


def test_only_bars_that_cross_a_level_are_tried(spark):
    bars = spark.range(1, 61).selectExpr("'A' as symbol", "timestamp_seconds(id * 3600) as ts", "cast(id as int) as bar_no", "100D as open",
                                         "101D as high", "99D as low", "100D + id as close", "1D as volume", "50D as rsi_4h")
    found, _ = sg.DUAL_RSI.entries(bars, sg.DUAL_RSI, ["symbol"])
    assert found.count() == 0  # the price only rises
