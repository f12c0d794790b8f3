"""The deployed strategy's live limits, replayed over back-tested entries, and whether its returns may be luck."""

from __future__ import annotations

import zlib
from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from tessera.operators.trades import DAILY_LOSS_LIMIT, MAX_TRADES_PER_DAY, STOP_COOLDOWN_HOURS

QUIET_HOURS = range(0, 4)  # UTC
RESAMPLES = 20_000  # the share of resamples beyond a quantile is then within 0.4% of its true value
DRAWS = 1 << 22  # drawn at once
ENOUGH_TRADES = 200

REPLAYED = ("symbol string, trade_no int, entry_ts timestamp, direction int, fill double, exit_ts timestamp, "
            "exit_price double, reason string, r double, pnl double, balance_after double")


def cooldown(stops: int) -> pd.Timedelta:
    """How long no trade may follow the last of so many stops in a row."""
    return pd.Timedelta(hours=max((hours for least, hours in STOP_COOLDOWN_HOURS if stops >= least), default=0))


def replay_live(entries: DataFrame, capital: float = 1000.0) -> DataFrame:
    """The entries that the live limits let through, in order, with their profit and the balance after them.

    ``entries`` holds ``symbol``, ``entry_bar``, ``direction``, ``entry_ts``,
    ``fill``, ``exit_bar``, ``exit_ts``, ``exit_price``, ``reason`` and the
    return ``r``; without an exit the last four are NULL.

    Whether a trade is taken depends on the balance, which depends on all
    trades before it. So each symbol's entries, at most one for each of its
    bars, are gone through in one task.
    """

    def replay(rows: pd.DataFrame) -> pd.DataFrame:
        balance, free_from, rest_until, stops = capital, -1, pd.Timestamp.min, 0
        taken: Counter = Counter()  # by day of the entry
        opening: dict = {}  # balance before a day's first exit
        kept = []
        for trade in rows.sort_values(["entry_bar", "direction"]).itertuples():
            day = trade.entry_ts.date()
            start = opening.get(day, balance)
            if (trade.entry_bar < free_from or trade.entry_ts.hour in QUIET_HOURS or taken[day] >= MAX_TRADES_PER_DAY
                    or balance - start < -DAILY_LOSS_LIMIT * start or trade.entry_ts < rest_until):
                continue
            if pd.isna(trade.exit_bar):
                break  # open to this day
            opening.setdefault(trade.exit_ts.date(), balance)
            pnl = trade.r * balance
            balance += pnl
            taken[day] += 1
            free_from, stops = trade.exit_bar, stops + 1 if trade.reason == "stop" else 0
            rest_until = trade.exit_ts + cooldown(stops)
            kept.append((trade.symbol, len(kept) + 1, trade.entry_ts, trade.direction, trade.fill, trade.exit_ts, trade.exit_price,
                         trade.reason, trade.r, pnl, balance))
        return pd.DataFrame(kept, columns=[column.split()[0] for column in REPLAYED.split(", ")])

    return entries.groupBy("symbol").applyInPandas(replay, REPLAYED)


def luck_of_returns(trades: DataFrame) -> DataFrame:
    """How a symbol's mean return per trade varies if its trades (``symbol``, ``trade_no``, ``r``) are drawn anew.

    ``low`` and ``high`` enclose 95% of the means, ``luck`` is the share of
    means that aren't above 0. The draws depend on the symbol alone, so a rerun
    gives the same rows.
    """

    def resample(rows: pd.DataFrame) -> pd.DataFrame:
        symbol, returns = rows["symbol"].iloc[0], rows.sort_values("trade_no")["r"].to_numpy()
        draw, n = np.random.default_rng(zlib.crc32(symbol.encode())), len(returns)
        portion = max(1, DRAWS // n)
        means = np.concatenate([returns[draw.integers(0, n, (min(portion, RESAMPLES - done), n))].mean(axis=1)
                                for done in range(0, RESAMPLES, portion)])
        low, high = np.quantile(means, [0.025, 0.975], method="inverted_cdf")
        return pd.DataFrame({"symbol": [symbol], "trades": n, "mean_return": returns.mean(), "low": low, "high": high,
                             "luck": (means <= 0).mean(), "enough_trades": n >= ENOUGH_TRADES})

    return trades.groupBy("symbol").applyInPandas(
        resample, "symbol string, trades long, mean_return double, low double, high double, luck double, enough_trades boolean")
