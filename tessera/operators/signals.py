"""Signal rules and parameter sweeps.

A rule is a set of fixed value lists (indicator and rule settings, then
stop and target multiples) and two conditions on a bar's indicators for each
setting. Stop/target settings fan out afterwards with ``explode`` over
a literal array, and every parameter set is back-tested by the shared
trade operators keyed by ``(series, param_id)``.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators import series as ts
from tessera.operators import trades as tr
from tessera.session import checkpointed

Conditions = Callable[[dict], tuple[Column, Column, Column]]
Entries = tuple[DataFrame, Conditions]
"""Bars with indicators, and for a setting: the long and the short condition and the ATR to use."""


@dataclass(frozen=True)
class Rule:
    name: str
    interval: str  # "1h", "4h", or "1h+4h" (hourly bars carrying the 4-hour RSI)
    axes: tuple[tuple[str, tuple], ...]  # indicator and rule settings, in grid order
    sl: tuple[float, ...]
    tp: tuple[float, ...]
    entries: Callable[[DataFrame, Rule, Sequence[str]], Entries] = field(compare=False, hash=False, repr=False)

    def axis(self, name: str) -> tuple:
        """The values of one setting."""
        return dict(self.axes)[name]

    def combined(self, *names: str) -> list[tuple]:
        """All combinations of the values of some settings."""
        return list(itertools.product(*map(self.axis, names)))

    def settings(self) -> list[dict]:
        names = [a for a, _ in self.axes]
        return [dict(zip(names, vals)) for vals in itertools.product(*[v for _, v in self.axes])]

    def barriers(self) -> list[tuple[float, float]]:
        return list(itertools.product(self.sl, self.tp))

    def size(self) -> int:
        return len(self.settings()) * len(self.barriers())


def _before(column: str, keys: Sequence[str], bars: int = 1) -> Column:
    return F.lag(column, bars).over(Window.partitionBy(*keys).orderBy("bar_no"))


def _crosses_up(level: float) -> Column:
    return (F.col("last_rsi") < level) & (F.col("rsi") >= level)


def _crosses_down(level: float) -> Column:
    return (F.col("last_rsi") > level) & (F.col("rsi") <= level)


def supertrend_entries(bars: DataFrame, rule: Rule, keys: Sequence[str]) -> Entries:
    """The trend turns while ADX is strong, on the EMA's side, and RSI isn't extreme."""
    periods, settings = rule.axis("period"), rule.combined("period", "mult")
    found = ts.with_supertrend(ts.with_indicators(bars, keys, emas=[200], atrs=periods, rsi=14, adx=14), settings, keys)
    found = found.withColumns({f"turn{i}": F.col(f"trend_{i}") - _before(f"trend_{i}", keys) for i in range(len(settings))})

    def conditions(setting: dict) -> tuple[Column, Column, Column]:
        turn, strong = F.col(f"turn{settings.index((setting['period'], setting['mult']))}"), F.col("adx") > setting["adx"]
        return (strong & (turn > 0) & F.expr("close > ema200 and rsi < 70"), strong & (turn < 0) & F.expr("close < ema200 and rsi > 30"),
                F.col(f"atr{setting['period']}"))

    return found, conditions


def ema_macd_entries(bars: DataFrame, rule: Rule, keys: Sequence[str]) -> Entries:
    """Averages in order, MACD beyond its signal and moving away, RSI in band."""
    found = ts.with_indicators(bars, keys, emas=[9, 21, 50, 200], atrs=[14], rsi=14, adx=14, macd=True)
    found = found.withColumn("slope", F.col("ema9") - _before("ema9", keys, 2))

    def conditions(setting: dict) -> tuple[Column, Column, Column]:
        strong = F.col("adx") > setting["adx"] if setting["adx"] else F.lit(True)
        above, below = (F.expr("close > ema200"), F.expr("close < ema200")) if setting["ema200_filter"] else (F.lit(True), F.lit(True))
        return (strong & above & F.expr("ema9 > ema21 and ema21 > ema50 and macd > macd_signal and macd_hist > 0 and hist_slope > 0"
                                        " and slope > 0 and rsi > 40 and rsi < 65"),
                strong & below & F.expr("ema9 < ema21 and ema21 < ema50 and macd < macd_signal and macd_hist < 0 and hist_slope < 0"
                                        " and slope < 0 and rsi > 35 and rsi < 60"), F.col("atr14"))

    return found, conditions


def breakout_entries(bars: DataFrame, rule: Rule, keys: Sequence[str]) -> Entries:
    """The close leaves the band on high volume, on the EMA's side."""
    periods = rule.axis("period")
    found = ts.with_indicators(bars, keys, emas=[200], atrs=[14], rsi=14).withColumns(
        {f"middle{i}": ts.rolling("close", n, F.avg, keys) for i, n in enumerate(periods)}
        | {f"spread{i}": ts.rolling("close", n, F.stddev_samp, keys) for i, n in enumerate(periods)}
        | {"usual_volume": ts.rolling("volume", 20, F.avg, keys), "last_close": _before("close", keys)})

    def conditions(setting: dict) -> tuple[Column, Column, Column]:
        i = periods.index(setting["period"])
        middle, room = F.col(f"middle{i}"), setting["dev"] * F.col(f"spread{i}")
        surge, last_close, close = F.col("volume") > F.col("usual_volume") * setting["vol"], F.col("last_close"), F.col("close")
        return (surge & (last_close < middle + room) & (close > middle + room) & F.expr("rsi < 72 and close > ema200"),
                surge & (last_close > middle - room) & (close < middle - room) & F.expr("rsi > 28 and close < ema200"), F.col("atr14"))

    return found, conditions


def pullback_entries(bars: DataFrame, rule: Rule, keys: Sequence[str]) -> Entries:
    """RSI turns back into the trend while the close is near the fast average."""
    fasts, slows = rule.axis("fast"), rule.axis("slow")
    found = ts.with_indicators(bars, keys, emas=[*fasts, *slows, 200], atrs=[14], rsi=14)
    found = found.withColumns({f"slope{n}": F.col(f"ema{n}") - _before(f"ema{n}", keys, 3) for n in fasts} | {"last_rsi": _before("rsi", keys)})

    def conditions(setting: dict) -> tuple[Column, Column, Column]:
        fast, slow, slope = F.col(f"ema{setting['fast']}"), F.col(f"ema{setting['slow']}"), F.col(f"slope{setting['fast']}")
        near, entry = F.abs(F.col("close") - fast) / fast < 0.008, setting["rsi_entry"]
        return (near & (fast > slow) & (slow > F.col("ema200")) & (slope > 0) & _crosses_up(entry),
                near & (fast < slow) & (slow < F.col("ema200")) & (slope < 0) & _crosses_down(100 - entry), F.col("atr14"))

    return found, conditions


def chandelier_entries(bars: DataFrame, rule: Rule, keys: Sequence[str]) -> Entries:
    """The chandelier trend flips with momentum while RSI isn't extreme."""
    periods, settings, spans = rule.axis("period"), rule.combined("period", "mult"), rule.axis("mom_bars")
    found = ts.with_chandelier(ts.with_indicators(bars, keys, atrs=periods, rsi=14), settings, keys)
    found = found.withColumns({f"moved{n}": F.col("close") / _before("close", keys, n) - 1 for n in spans})

    def conditions(setting: dict) -> tuple[Column, Column, Column]:
        flip, moved = F.col(f"flip_{settings.index((setting['period'], setting['mult']))}"), F.col(f"moved{setting['mom_bars']}")
        least = setting["mom_thresh"]
        return ((flip > 0) & (moved > least) & (F.col("rsi") < 70), (flip < 0) & (moved < -least) & (F.col("rsi") > 30),
                F.col(f"atr{setting['period']}"))

    return found, conditions


def dual_rsi_entries(bars: DataFrame, rule: Rule, keys: Sequence[str]) -> Entries:
    """Hourly RSI crosses a level while the 4-hour RSI and the EMA agree on the trend."""
    found = ts.with_indicators(bars, keys, emas=[200], atrs=[14], rsi=14).withColumn("last_rsi", _before("rsi", keys))
    # only few bars cross a level at all: the others aren't tried with every setting
    crossings = [_crosses_up(level) for level in rule.axis("long")] + [_crosses_down(level) for level in rule.axis("short")]
    found = found.where(reduce(or_, crossings))
    regime = F.coalesce("rsi_4h", F.lit(50.0))

    def conditions(setting: dict) -> tuple[Column, Column, Column]:
        return ((regime > setting["bull"]) & _crosses_up(setting["long"]) & F.expr("close > ema200"),
                (regime < setting["bear"]) & _crosses_down(setting["short"]) & F.expr("close < ema200"), F.col("atr14"))

    return found, conditions


SUPERTREND = Rule("supertrend", "4h", (("period", (7, 10, 14)), ("mult", (2.5, 3.0, 3.5)), ("adx", (20, 25, 30))),
                  (1.2, 1.5, 2.0), (3.0, 3.5, 4.5), supertrend_entries)
EMA_MACD = Rule("ema_macd", "1h", (("adx", (0, 20, 25)), ("ema200_filter", (True, False))),
                (0.8, 1.2, 1.5), (2.0, 2.5, 3.0), ema_macd_entries)
BREAKOUT = Rule("breakout", "1h", (("period", (14, 20, 25)), ("dev", (1.8, 2.0, 2.3)), ("vol", (1.3, 1.5, 1.8))),
                (1.0, 1.5, 2.0), (2.0, 2.5, 3.0), breakout_entries)
PULLBACK = Rule("pullback", "4h", (("fast", (9, 13, 21)), ("slow", (50, 100)), ("rsi_entry", (35, 40, 45))),
                (1.0, 1.5, 2.0), (2.5, 3.5, 4.5), pullback_entries)
CHANDELIER = Rule("chandelier", "4h", (("period", (14, 22)), ("mult", (2.0, 3.0, 4.0)), ("mom_bars", (3, 6)),
                                       ("mom_thresh", (0.005, 0.01))), (1.0, 1.5), (2.5, 3.5), chandelier_entries)
DUAL_RSI = Rule("dual_rsi", "1h+4h", (("bull", (55, 60)), ("bear", (40, 45)), ("long", (30, 35, 40)),
                                      ("short", (60, 65, 70))), (1.0, 1.5), (2.5, 3.0), dual_rsi_entries)
# walk-forward grid of the dual-RSI rule
DUAL_RSI_WALK_FORWARD = Rule("dual_rsi", "1h+4h", (("bull", (50, 55, 60)), ("bear", (35, 40, 45)),
                                                   ("long", (25, 30, 35)), ("short", (60, 65, 70))),
                             (1.0, 1.5, 2.0), (2.5, 3.0, 3.5), dual_rsi_entries)
# in-sample grid of the dual-RSI rule: thresholds in steps of 5
DUAL_RSI_IN_SAMPLE = Rule("dual_rsi", "1h+4h", (("bull", (45, 50, 55, 60)), ("bear", (35, 40, 45, 50)),
                                                ("long", (25, 30, 35, 40)), ("short", (55, 60, 65, 70))),
                          (1.0, 1.5, 2.0), (2.5, 3.0, 3.5), dual_rsi_entries)
FIXED_SET = {"bull": 55, "bear": 40, "long": 30, "short": 65, "sl_mult": 1.5, "tp_mult": 3.0}


def rule_signals(bars: DataFrame, rule: Rule, keys: Sequence[str]) -> DataFrame:
    """Signal bars of every setting of ``rule``: keys, signal_id, signal_bar, direction, atr.

    Indicators are computed once for each series, and each bar is tried with
    all settings in place: only signals become rows.
    """
    found, conditions = rule.entries(bars, rule, keys)

    def signal(i: int, setting: dict) -> Column:
        long, short, atr = conditions(setting)
        row = lambda direction: F.struct(F.lit(i).alias("signal_id"), F.lit(direction).alias("direction"), atr.alias("atr"))
        return F.when(long, row(1)).when(short, row(-1))

    signals = F.filter(F.array(*[signal(i, setting) for i, setting in enumerate(rule.settings())]), lambda found: found.isNotNull())
    return (found.select(*keys, F.col("bar_no").alias("signal_bar"), F.explode(signals).alias("signal"))
            .select(*keys, "signal.signal_id", "signal_bar", "signal.direction", "signal.atr"))


def param_table(spark: SparkSession, rule: Rule) -> DataFrame:
    """One row per parameter set of ``rule``: id, text form and stop/target multiples.

    Its size is fixed by the rule's value lists (at most a few thousand), not
    by the data, so it is safe to broadcast.
    """
    rows = []
    nb = len(rule.barriers())
    for sid, s in enumerate(rule.settings()):
        for b, (sl, tp) in enumerate(rule.barriers()):
            text = ",".join(f"{k}={v}" for k, v in s.items()) + f",sl_mult={sl},tp_mult={tp}"
            rows.append((sid * nb + b, rule.name, text, float(sl), float(tp)))
    return spark.createDataFrame(rows, "param_id int, strategy string, params string, sl_mult double, tp_mult double")


def fixed_param_id(rule: Rule, chosen: dict) -> int:
    """The param_id of one named parameter set of ``rule``."""
    nb = len(rule.barriers())
    sid = rule.settings().index({k: chosen[k] for k, _ in rule.axes})
    return sid * nb + rule.barriers().index((chosen["sl_mult"], chosen["tp_mult"]))


def with_barriers(signals: DataFrame, rule: Rule) -> DataFrame:
    """Every signal once per stop/target setting, with its param_id."""
    nb = len(rule.barriers())
    arr = F.array(*[F.struct(F.lit(i).alias("b"), F.lit(float(sl)).alias("sl_mult"), F.lit(float(tp)).alias("tp_mult"))
                    for i, (sl, tp) in enumerate(rule.barriers())])
    x = signals.select("*", F.explode(arr).alias("_b"))
    return x.select(*signals.columns, (F.col("signal_id") * nb + F.col("_b.b")).cast("int").alias("param_id"),
                    F.col("_b.sl_mult").alias("sl_mult"), F.col("_b.tp_mult").alias("tp_mult"))


def backtest_grid(signals: DataFrame, bars: DataFrame, rule: Rule, keys: Sequence[str], entry_lag: int = 1,
                  min_trades: int = 15, periods: float = 8760.0, round_inputs: bool = False,
                  only: DataFrame | None = None):
    """Back-test every parameter set: (ledger, metrics) keyed by series keys and param_id.

    Exits are searched once per distinct (series, entry, direction, stop,
    target), since parameter sets share entries, then joined back. ``only``
    (series keys and param_id) restricts the grid to chosen sets.
    """
    keys = list(keys)
    sig = with_barriers(signals, rule)
    if only is not None:
        sig = sig.join(only, [c for c in only.columns], "left_semi")
    entries = checkpointed(tr.entry_barriers(sig, bars, "sl_mult", "tp_mult", keys, entry_lag))  # the exit search reads them several times
    probe = entries.select(*keys, "entry_bar", "direction", "sl", "tp").distinct()
    exits = tr.first_touch(probe, bars, keys).select(*keys, "entry_bar", "direction", "sl", "tp",
                                                     "exit_bar", "exit_price")
    trades = entries.join(exits, keys + ["entry_bar", "direction", "sl", "tp"])
    pk = keys + ["param_id"]
    kept = tr.non_overlapping(trades, pk)
    ledger = tr.trade_ledger(kept, pk)
    metrics = tr.trade_metrics(ledger, pk, min_trades, periods, round_inputs=round_inputs)
    return ledger, metrics
