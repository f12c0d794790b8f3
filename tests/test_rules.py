"""Signal rules against plain pandas versions over whole series, and rankings of results made up for the tests."""

import pandas as pd
import pytest

from tessera.operators import signals as sg
from tessera.plans import strategies as st


def average(values, alpha):
    return values.ewm(alpha=alpha, adjust=False).mean()


def ema(p, span):
    return average(p.close, 2 / (span + 1))


def true_range(p):
    last = p.close.shift()
    return pd.concat([p.high - p.low, (p.high - last).abs(), (p.low - last).abs()], axis=1).max(axis=1)


def rsi(p):
    move = p.close.diff()
    return 100 - 100 / (1 + average(move.clip(lower=0), 2 / 15) / average((-move).clip(lower=0), 2 / 15))


def adx(p, n=14):
    rise, fall = p.high.diff(), -p.low.diff()
    size = average(true_range(p), 1 / n)
    plus = 100 * average(rise.where((rise > 0) & (rise > fall), 0).where(rise.notna()), 1 / n) / size
    minus = 100 * average(fall.where((fall > 0) & (fall >= rise), 0).where(fall.notna()), 1 / n) / size
    return average((100 * (plus - minus).abs() / (plus + minus)).fillna(0), 1 / n)


def ema_macd(p, s):
    line = ema(p, 12) - ema(p, 26)
    signal = average(line, 0.2)
    bars, slope = line - signal, ema(p, 9).diff(2)
    strong = adx(p) > s["adx"] if s["adx"] else True
    long = strong & (ema(p, 9) > ema(p, 21)) & (ema(p, 21) > ema(p, 50)) & (bars > 0) & (bars.diff() > 0) & (slope > 0) & rsi(p).between(40, 65, "neither")
    short = strong & (ema(p, 9) < ema(p, 21)) & (ema(p, 21) < ema(p, 50)) & (bars < 0) & (bars.diff() < 0) & (slope < 0) & rsi(p).between(35, 60, "neither")
    return (long & (p.close > ema(p, 200)), short & (p.close < ema(p, 200))) if s["ema200_filter"] else (long, short)


def breakout(p, s):
    middle, room = p.close.rolling(s["period"]).mean(), s["dev"] * p.close.rolling(s["period"]).std()
    surge, last = p.volume > s["vol"] * p.volume.rolling(20).mean(), p.close.shift()
    return (surge & (last < middle + room) & (p.close > middle + room) & (rsi(p) < 72) & (p.close > ema(p, 200)),
            surge & (last > middle - room) & (p.close < middle - room) & (rsi(p) > 28) & (p.close < ema(p, 200)))


def pullback(p, s):
    fast, slow, level = ema(p, s["fast"]), ema(p, s["slow"]), s["rsi_entry"]
    near, now, last = (p.close - fast).abs() / fast < 0.008, rsi(p), rsi(p).shift()
    return (near & (fast > slow) & (slow > ema(p, 200)) & (fast.diff(3) > 0) & (last < level) & (now >= level),
            near & (fast < slow) & (slow < ema(p, 200)) & (fast.diff(3) < 0) & (last > 100 - level) & (now <= 100 - level))


def chandelier(p, s):
    room = s["mult"] * average(true_range(p), 1 / s["period"])
    above, below = p.close > p.high.rolling(s["period"]).max() - room, p.close < p.low.rolling(s["period"]).min() + room
    trend = pd.Series([1 if up else -1 if down else None for up, down in zip(above, below)], dtype=float).ffill().fillna(0)
    flip, moved = trend.diff().fillna(0), p.close / p.close.shift(s["mom_bars"]) - 1
    return (flip > 0) & (moved > s["mom_thresh"]) & (rsi(p) < 70), (flip < 0) & (moved < -s["mom_thresh"]) & (rsi(p) > 30)


@pytest.mark.parametrize("rule, plain", [(sg.EMA_MACD, ema_macd), (sg.BREAKOUT, breakout), (sg.PULLBACK, pullback), (sg.CHANDELIER, chandelier)])
def test_signals_equal_a_plain_version(spark, sf001, rule, plain):
    bars = st.plain_inputs(spark, sf001)[rule.interval]
    found = {(r["symbol"], r["signal_id"], r["signal_bar"], r["direction"]) for r in sg.rule_signals(bars, rule, ["symbol"]).collect()}
    expected = set()
    for symbol, series in bars.toPandas().groupby("symbol"):
        series = series.sort_values("bar_no").reset_index(drop=True)
        for i, setting in enumerate(rule.settings()):
            for direction, hits in zip((1, -1), plain(series, setting)):
                expected |= {(symbol, i, int(bar), direction) for bar in series.bar_no[hits]}
    assert expected and found == expected


RESULT = ("strategy string, symbol string, fold int, param_id int, params string, sl_mult double, tp_mult double, n int, return_pct double, max_dd_pct double, "
          "win_rate double, sharpe double, profit_factor double, score double, fixed_set boolean")


def results(spark, rows):
    """Results given as (strategy, symbol, fold, param_id, return, score)."""
    return spark.createDataFrame([(strategy, symbol, fold, param, f"p{param}", 1.5, 3.0, 9, float(gain), -5.0, 50.0, 1.0, 1.0, float(score), param == 1)
                                  for strategy, symbol, fold, param, gain, score in rows], RESULT)


def test_winners_and_top_sets(spark, monkeypatch):
    rows = [("breakout", "A", 1, p, 1, score) for p, score in enumerate((3, 7, 7, 1, 2, 5, 4))] + [("supertrend", "A", 1, 4, 1, 7), ("pullback", "A", 1, 2, 1, 6)]
    monkeypatch.setattr(st, "_all_rounds", lambda *_: results(spark, rows))
    best = {(r["scope"], r["strategy"]): r["param_id"] for r in st.strategy_winner(spark, "").collect()}
    assert best == {("strategy", "breakout"): 1, ("strategy", "supertrend"): 4, ("strategy", "pullback"): 2, ("overall", "supertrend"): 4}
    top = [(r["rank"], r["param_id"]) for r in st.top_params(spark, "").where("strategy = 'breakout'").orderBy("rank").collect()]
    assert top == [(1, 1), (2, 2), (3, 5), (4, 6), (5, 0)]


def test_walk_forward_decisions(spark, monkeypatch):
    # Returns of each fold's sets: A is robust in three folds, B in two with one failure, C never.
    gains = {"A": [(5, 6), (5, 1), (2, 3), (-9, -9)], "B": [(5, 6), (5, 1), (-9, -8), (1, -2)], "C": [(-9, -7), (-8, -9), (-7, -6), (-9, -6)]}
    rows = [("dual_rsi", symbol, fold, param, gain, 1) for symbol, folds in gains.items() for fold, sets in enumerate(folds, 1) for param, gain in enumerate(sets)]
    monkeypatch.setattr(st, "walk_forward_results", lambda *_: results(spark, rows))
    monkeypatch.setattr(st, "_folds", lambda *_: results(spark, rows).select("symbol", "fold").distinct())
    verdicts = {r["symbol"]: (r["robust"], r["fragile"], r["fails"], r["fixed_avg_return"], r["decision"]) for r in st.walk_forward_verdict(spark, "").collect()}
    assert verdicts == {"A": (3, 0, 1, 0.25, "DEPLOY"), "B": (2, 1, 1, -0.75, "CAUTION"), "C": (0, 0, 4, -7.0, "DO NOT DEPLOY")}
    assert {r["symbol"]: (r["param_id"], r["folds_valid"]) for r in st.consistent_params(spark, "").collect()} == {"A": (0, 4), "B": (0, 4), "C": (1, 4)}
    merged = st.walk_forward_validation(spark, "").where("symbol = 'A' and fold = 4").select("verdict").distinct().collect()
    assert [row[0] for row in merged] == ["FAILS"]


def test_chosen_set_and_its_verdict_on_the_holdout(spark, monkeypatch):
    inside = results(spark, [("dual_rsi", s, f, p, 1, score) for s in "AB" for f, p, score in ((1, 0, 9), (1, 1, 5), (2, 1, 4), (1, 2, 3), (2, 2, 5))])
    outside = results(spark, [("dual_rsi", "A", 1, p, gain, 1) for p, gain in ((0, 9), (1, 4), (2, -3))])
    monkeypatch.setattr(st, "holdout_inputs", lambda *_: ("inside", "outside"))
    monkeypatch.setattr(st, "sweep", lambda _, inputs, *args, only=None, **kwargs: inside if inputs == "inside" else outside.join(
        only, ["strategy", "symbol", "param_id"], "left_semi") if only is not None else outside)
    assert {(r["symbol"], r["param_id"]) for r in st.select_params(spark, "").collect()} == {("A", 1), ("B", 1)}  # valid in two folds, not the best in one
    found = {r["symbol"]: (r["param_id"], r["holdout_return_pct"], r["verdict"]) for r in st.holdout_validation(spark, "").collect()}
    assert found == {"A": (1, 4.0, "PASS"), "B": (1, None, "NO TRADES")}
