"""Back-test queries on RSI-cross entries: barriers, exits, kept trades, ledger, drawdown, metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import series as ts
from tessera.operators import trades as tr
from tessera.plans import market
from tessera.session import checkpointed


def rsi_cross_signals(bars: DataFrame, long_level: float = 30.0, short_level: float = 70.0,
                      atr_period: int = 14) -> DataFrame:
    """Long when RSI crosses up ``long_level``, short when it crosses down ``short_level``,
    with the signal bar's ATR."""
    found = ts.with_indicators(bars, rsi=14, atrs=[atr_period])
    up, _ = ts.level_cross(found, "rsi", long_level)
    _, down = ts.level_cross(found, "rsi", short_level)
    return found.select("symbol", F.col("bar_no").alias("signal_bar"), F.when(up, 1).when(down, -1).alias("direction"),
                        F.col(f"atr{atr_period}").alias("atr")).where("direction is not null")


def _barriers(spark, root):
    bars = market.load_bars(spark, root)
    return bars, tr.entry_barriers(rsi_cross_signals(bars), bars, 1.5, 3.0)


def trade_barriers(spark: SparkSession, root: str) -> DataFrame:
    """Entry fill, stop and target for RSI-cross entries on hourly bars."""
    _, b = _barriers(spark, root)
    return b.select("symbol", "entry_bar", "direction", "fill", "sl", "tp")


def first_touch_exits(spark: SparkSession, root: str) -> DataFrame:
    """The first later bar reaching each entry's stop or target, with the exit price."""
    bars, b = _barriers(spark, root)
    # the exit search reads the entries several times
    ex = tr.first_touch(checkpointed(b.select("symbol", "entry_bar", "direction", "sl", "tp", "fill")), bars)
    return ex.select("symbol", "entry_bar", "direction", "fill", "exit_bar", "exit_price", "reason")


def non_overlapping_trades(spark: SparkSession, root: str) -> DataFrame:
    """Kept trades, one open position at a time."""
    return tr.non_overlapping(first_touch_exits(spark, root))


def trade_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Compounded profit and balance of each kept trade."""
    return tr.trade_ledger(non_overlapping_trades(spark, root))


def equity_drawdown(spark: SparkSession, root: str) -> DataFrame:
    """Running equity, peak and drawdown after each trade."""
    return tr.equity_drawdown(trade_ledger(spark, root))


def trade_metrics(spark: SparkSession, root: str, min_trades: int = 15, periods: float = 8760.0) -> DataFrame:
    """Trade count, return, drawdown, win rate, Sharpe, profit factor and score per symbol."""
    return tr.trade_metrics(trade_ledger(spark, root), min_trades=min_trades, periods=periods)


def audited_trades(spark: SparkSession, root: str) -> DataFrame:
    """Kept RSI-cross trades with their entry and exit times, exit reason and balances.

    Entry is at the open of the entry bar; exit at the close of the bar that
    reached the stop or target (hourly bars).
    """
    bars = market.load_bars(spark, root)
    kept = tr.non_overlapping(first_touch_exits(spark, root), carry=("fill", "exit_price", "reason"))
    led = tr.trade_ledger(kept).select("symbol", "trade_no", "balance_before", "balance_after")
    entry = bars.select("symbol", F.col("bar_no").alias("entry_bar"), F.col("ts").alias("entry_time"))
    close = (F.col("ts").cast("long") + 3600).cast("timestamp")
    exit_ = bars.select("symbol", F.col("bar_no").alias("exit_bar"), close.alias("exit_time"))
    return kept.join(led, ["symbol", "trade_no"]).join(entry, ["symbol", "entry_bar"]) \
        .join(exit_, ["symbol", "exit_bar"]) \
        .select("symbol", "trade_no", "entry_time", "exit_time", "reason", "balance_before", "balance_after")


def risk_rule_audit(spark: SparkSession, root: str) -> DataFrame:
    """Every kept trade with the live risk rules it breaks: daily loss, daily cap, minimum balance,
    stop-streak cooldown."""
    return tr.risk_rule_audit(audited_trades(spark, root))


# ---------------------------------------------------------------- DuckDB statements of the results

def _crosses(rsi_sql: str) -> str:
    return f"""(SELECT symbol, ts, rsi, lag(rsi) OVER (PARTITION BY symbol ORDER BY ts) AS prev FROM ({rsi_sql}))"""


TRADE_BARRIERS_SQL = f"""
WITH b AS ({market.LOAD_BARS_SQL}),
c AS {_crosses(market.RSI_14_SQL)},
a AS ({market.ATR_14_SQL}),
s AS (SELECT c.symbol, c.ts, 1 AS direction FROM c WHERE prev < 30 AND rsi >= 30
      UNION ALL SELECT c.symbol, c.ts, -1 FROM c WHERE prev > 70 AND rsi <= 70),
e AS (SELECT s.symbol, sb.bar_no + 1 AS entry_bar, s.direction, a.atr
      FROM s JOIN b sb ON sb.symbol = s.symbol AND sb.ts = s.ts JOIN a ON a.symbol = s.symbol AND a.ts = s.ts),
f AS (SELECT e.*, nb.open * (1 + 0.0005 * e.direction) AS fill FROM e
      JOIN b nb ON nb.symbol = e.symbol AND nb.bar_no = e.entry_bar)
SELECT symbol, entry_bar::INT AS entry_bar, direction, fill, fill - atr * 1.5 * direction AS sl,
       fill + atr * 3.0 * direction AS tp
FROM f
"""

FIRST_TOUCH_EXITS_SQL = f"""
WITH b AS ({market.LOAD_BARS_SQL}), t AS ({TRADE_BARRIERS_SQL}),
h AS (SELECT t.symbol, t.entry_bar, t.direction, min(b.bar_no) AS exit_bar FROM t JOIN b
        ON b.symbol = t.symbol AND b.bar_no > t.entry_bar
       AND CASE WHEN t.direction = 1 THEN b.low <= t.sl OR b.high >= t.tp ELSE b.high >= t.sl OR b.low <= t.tp END
      GROUP BY ALL)
SELECT t.symbol, t.entry_bar, t.direction, t.fill, h.exit_bar::INT AS exit_bar,
       CASE WHEN h.exit_bar IS NULL THEN NULL
            WHEN (t.direction = 1 AND x.low <= t.sl) OR (t.direction = -1 AND x.high >= t.sl) THEN t.sl ELSE t.tp END
         AS exit_price,
       CASE WHEN h.exit_bar IS NULL THEN NULL
            WHEN (t.direction = 1 AND x.low <= t.sl) OR (t.direction = -1 AND x.high >= t.sl) THEN 'stop'
            ELSE 'target' END AS reason
FROM t LEFT JOIN h USING (symbol, entry_bar, direction)
LEFT JOIN b x ON x.symbol = t.symbol AND x.bar_no = h.exit_bar
"""

NON_OVERLAPPING_TRADES_SQL = f"""
WITH RECURSIVE c AS ({FIRST_TOUCH_EXITS_SQL}),
k AS (SELECT symbol, arg_min({{'e': entry_bar, 'd': direction, 'x': exit_bar, 'f': fill, 'p': exit_price}},
                             (entry_bar, direction)) AS t FROM c GROUP BY symbol
      UNION ALL
      SELECT c.symbol, arg_min({{'e': c.entry_bar, 'd': c.direction, 'x': c.exit_bar, 'f': c.fill, 'p': c.exit_price}},
                               (c.entry_bar, c.direction))
      FROM k JOIN c ON c.symbol = k.symbol AND c.entry_bar >= k.t.x GROUP BY c.symbol)
SELECT symbol, (row_number() OVER (PARTITION BY symbol ORDER BY t.e, t.d))::INT AS trade_no,
       t.e AS entry_bar, t.d AS direction, t.x AS exit_bar, t.f AS fill, t.p AS exit_price
FROM k WHERE t.x IS NOT NULL
"""

TRADE_LEDGER_SQL = f"""
WITH RECURSIVE n AS (SELECT symbol, trade_no, 1.9 * (direction * (exit_price / fill - 1) - 0.0008) AS r
                     FROM ({NON_OVERLAPPING_TRADES_SQL})),
l AS (SELECT symbol, trade_no, r, 1000.0::DOUBLE AS balance_before, r * 1000.0 AS pnl,
             1000.0 + r * 1000.0 AS balance_after FROM n WHERE trade_no = 1
      UNION ALL
      SELECT n.symbol, n.trade_no, n.r, l.balance_after, n.r * l.balance_after, l.balance_after + n.r * l.balance_after
      FROM l JOIN n ON n.symbol = l.symbol AND n.trade_no = l.trade_no + 1)
SELECT symbol, trade_no, r, balance_before, pnl, balance_after, pnl > 0 AS win FROM l
"""

EQUITY_DRAWDOWN_SQL = f"""
SELECT symbol, trade_no, balance_after AS equity,
       max(balance_after) OVER (PARTITION BY symbol ORDER BY trade_no) AS peak,
       (balance_after - max(balance_after) OVER (PARTITION BY symbol ORDER BY trade_no))
         / max(balance_after) OVER (PARTITION BY symbol ORDER BY trade_no) AS drawdown
FROM ({TRADE_LEDGER_SQL})
"""

TRADE_METRICS_SQL = f"""
WITH l AS ({TRADE_LEDGER_SQL}), d AS ({EQUITY_DRAWDOWN_SQL}),
m AS (SELECT symbol, count(*)::INT AS n, arg_max(balance_after, trade_no) AS last_bal,
             count(*) FILTER (WHERE win) AS wins, avg(pnl) AS mu, stddev_samp(pnl) AS sd,
             sum(CASE WHEN pnl > 0 THEN pnl ELSE 0 END) AS gain, sum(CASE WHEN pnl < 0 THEN pnl ELSE 0 END) AS loss,
             count(*) FILTER (WHERE pnl < 0) AS losers
      FROM l GROUP BY symbol),
x AS (SELECT m.*, (SELECT min(drawdown) FROM d WHERE d.symbol = m.symbol) * 100 AS mdd,
             CASE WHEN sd IS NULL OR sd = 0 THEN 0 ELSE mu / sd * sqrt(8760.0) END AS sharpe
      FROM m WHERE n >= 15)
SELECT symbol, n, round_even((last_bal / 1000 - 1) * 100, 2) AS return_pct, round_even(mdd, 2) AS max_dd_pct,
       round_even(wins / n * 100, 1) AS win_rate, round_even(sharpe, 2) AS sharpe,
       round_even(CASE WHEN losers = 0 THEN 999 ELSE gain / abs(loss) END, 2) AS profit_factor,
       round_even(sharpe * (1 - abs(mdd) / 100), 3) AS score
FROM x
"""

RISK_RULE_AUDIT_SQL = f"""
WITH k AS ({NON_OVERLAPPING_TRADES_SQL}), x AS ({FIRST_TOUCH_EXITS_SQL}), l AS ({TRADE_LEDGER_SQL}),
b AS ({market.LOAD_BARS_SQL}),
t AS (SELECT k.symbol, k.trade_no, eb.ts AS entry_time, xb.ts + INTERVAL 1 HOUR AS exit_time, x.reason,
             l.balance_before, l.balance_after, CAST(eb.ts AS DATE) AS entry_day,
             CAST(CAST(eb.ts AS DATE) AS TIMESTAMP) AS day_start
      FROM k JOIN x ON x.symbol = k.symbol AND x.entry_bar = k.entry_bar AND x.direction = k.direction
      JOIN l ON l.symbol = k.symbol AND l.trade_no = k.trade_no
      JOIN b eb ON eb.symbol = k.symbol AND eb.bar_no = k.entry_bar
      JOIN b xb ON xb.symbol = k.symbol AND xb.bar_no = k.exit_bar),
s AS (SELECT t.*, CASE WHEN reason = 'stop' THEN trade_no - coalesce(
               (SELECT max(u.trade_no) FROM t u WHERE u.symbol = t.symbol AND u.trade_no <= t.trade_no
                  AND u.reason <> 'stop'), 0) ELSE 0 END AS streak FROM t),
c AS (SELECT s.*, exit_time + to_hours(CASE WHEN streak = 2 THEN 4 WHEN streak = 3 THEN 8
                                              WHEN streak >= 4 THEN 12 END) AS cool_end FROM s),
d AS (SELECT c.*,
             coalesce((SELECT arg_max(u.balance_after, u.trade_no) FROM c u
                       WHERE u.symbol = c.symbol AND u.exit_time <= c.day_start), 1000.0) AS opening,
             (SELECT min(u.balance_after) FROM c u WHERE u.symbol = c.symbol AND u.trade_no < c.trade_no
                AND u.exit_time > c.day_start) AS low_today,
             (SELECT count(*) FROM c u WHERE u.symbol = c.symbol AND u.entry_day = c.entry_day
                AND u.trade_no <= c.trade_no) AS trade_of_day,
             coalesce((SELECT u.streak FROM c u WHERE u.symbol = c.symbol AND u.trade_no = c.trade_no - 1), 0)
               AS stop_streak_before,
             (SELECT max(u.cool_end) FROM c u WHERE u.symbol = c.symbol AND u.trade_no < c.trade_no) AS cooldown_until
      FROM c),
e AS (SELECT d.*, (opening - least(opening, coalesce(low_today, opening))) / opening * 100 AS day_loss_pct FROM d)
SELECT symbol, trade_no, entry_time, exit_time, reason, balance_before, balance_after, entry_day,
       opening AS day_opening_balance, day_loss_pct, trade_of_day::INT AS trade_of_day,
       stop_streak_before::INT AS stop_streak_before, cooldown_until,
       day_loss_pct > 8 AS after_daily_loss, trade_of_day > 3 AS over_daily_cap,
       balance_before < 500 AS below_min_balance, coalesce(entry_time < cooldown_until, false) AS in_cooldown,
       day_loss_pct > 8 OR trade_of_day > 3 OR balance_before < 500 OR coalesce(entry_time < cooldown_until, false)
         AS breaks_rules
FROM e
"""
