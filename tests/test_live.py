"""Live limits and luck of the deployed strategy, on trades made up for the tests."""

import datetime as dt
import itertools

import pytest

from tessera.operators import live
from tessera.plans import strategies
from tests.test_strategies import plain_trades

TRADE = "symbol string, entry_bar int, direction int, entry_ts timestamp, fill double, exit_bar int, exit_ts timestamp, exit_price double, reason string, r double"


def hour(n):
    return None if n is None else dt.datetime(2026, 1, 1) + dt.timedelta(hours=n)


def replay(spark, trades):
    """Entries given as (entry hour, exit hour, reason, return)."""
    rows = [("A", a, 1, hour(a), 1.0, b, hour(b), 1.0, reason, r) for a, b, reason, r in trades]
    return [(row["entry_ts"], round(row["balance_after"], 6)) for row in live.replay_live(spark.createDataFrame(rows, TRADE)).orderBy("trade_no").collect()]


@pytest.mark.parametrize("trades, kept", [
    ([(5, 8, "target", .1), (7, 9, "target", .1), (8, 10, "target", .1)], [5, 8]),  # the exit bar is free again
    ([(3, 4, "target", .1), (4, 5, "target", .1), (27, 28, "target", .1)], [4]),  # quiet hours
    ([(h, h + 1, "target", .01) for h in (5, 6, 7, 8, 29)], [5, 6, 7, 29]),  # three a day
    ([(5, 6, "stop", -.05), (7, 8, "target", -.04), (9, 10, "target", .1), (30, 31, "target", .1)], [5, 7, 30]),  # the day lost over 8%
    ([(5, 6, "stop", -.09), (20, 29, "target", .1), (30, 31, "target", .1)], [5, 30]),
    ([(20, 30, "stop", -.09), (31, 32, "target", .1), (53, 54, "target", .1)], [20, 53]),  # a loss counts on the day of the exit
    ([(5, 6, "stop", 0.), (7, 8, "stop", 0.), (11, 12, "target", 0.), (12, 13, "target", 0.)], [5, 7, 12]),  # 4 hours after two stops
    ([(5, 6, "stop", 0.), (7, 8, "stop", 0.), (12, 13, "stop", 0.), (32, 33, "stop", 0.), (44, 46, "target", 0.), (45, 46, "stop", 0.)], [5, 7, 12, 32, 45]),
    ([(5, 6, "stop", 0.), (7, 8, "target", 0.), (9, 10, "stop", 0.), (30, 31, "stop", 0.), (34, 35, "stop", 0.)], [5, 7, 9, 30]),
    ([(5, None, None, None), (30, 31, "target", .1)], []),  # never closed
])
def test_limits(spark, trades, kept):
    returns = {a: r for a, _, _, r in trades}
    balances = list(itertools.accumulate(kept, lambda balance, a: balance * (1 + returns[a]), initial=1000.0))[1:]
    assert replay(spark, trades) == [(hour(a), round(balance, 6)) for a, balance in zip(kept, balances)]


def test_replay_equals_a_plain_loop(spark, sf001):
    """Over whole series: signals and exits bar by bar, then the limits as a list of conditions on earlier trades."""
    bars = strategies.plain_inputs(spark, sf001)["1h+4h"].toPandas()
    found = {}
    for row in strategies.deployed_strategy_replay(spark, sf001).orderBy("symbol", "trade_no").collect():
        found.setdefault(row["symbol"], []).append((row["entry_ts"], row["direction"], row["exit_ts"], row["reason"], round(row["balance_after"], 6)))
    expected = {}
    for symbol, series in bars.groupby("symbol"):
        kept, balance = [], 1000.0
        for entry_ts, direction, exit_ts, reason, r in plain_trades(series, strategies.DEPLOYED):
            row = list(itertools.takewhile(lambda trade: trade[3] == "stop", reversed(kept)))
            wait = {0: 0, 1: 0, 2: 4, 3: 8}.get(len(row), 12)
            closed = [trade[5] for trade in kept if trade[2].date() == entry_ts.date()]
            opened = next((trade[4] - trade[5] for trade in kept if trade[2].date() == entry_ts.date()), balance)
            if (entry_ts.hour < 4 or kept and (entry_ts < kept[-1][2] or entry_ts < kept[-1][2] + dt.timedelta(hours=wait))
                    or sum(trade[0].date() == entry_ts.date() for trade in kept) >= 3 or sum(closed) < -0.08 * opened):
                continue
            if exit_ts is None:
                break
            balance += r * balance
            kept.append((entry_ts, direction, exit_ts, reason, balance, balance - balance / (1 + r)))
        if kept:
            expected[symbol] = [(*trade[:4], round(trade[4], 6)) for trade in kept]
    assert found == expected and found


def test_luck(spark):
    rows = [("one", 1, 0.02), *(("two", i, r) for i, r in enumerate((-0.1, 0.3))), *(("many", i, 0.01 * (-1) ** i + 0.001) for i in range(300))]
    found = {row["symbol"]: row for row in live.luck_of_returns(spark.createDataFrame(rows, "symbol string, trade_no int, r double")).collect()}
    assert tuple(found["one"])[1:] == (1, 0.02, 0.02, 0.02, 0.0, False)
    assert found["two"]["low"] == pytest.approx(-0.1) and found["two"]["high"] == pytest.approx(0.3) and abs(found["two"]["luck"] - 0.25) < 0.02
    many = found["many"]  # nearly normal: the mean's standard error is 0.01 / sqrt(300)
    assert many["enough_trades"] and abs(many["low"] - (0.001 - 1.96 * 0.01 / 300 ** 0.5)) < 5e-5 and abs(many["luck"] - 0.042) < 0.01
