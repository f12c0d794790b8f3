"""Trade tables: entry barriers, first-touch exits, one position at a time, compounded ledger, metrics.

A back-test here is a set of joins and aggregates rather than a bar-by-bar
account loop. Exits never depend on the balance and position size is a
fixed share of it, so exits are found per entry first and the balance is
compounded afterwards over the kept trades.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.series import FEE, LEVERAGE_FACTOR, SLIPPAGE

BLOCK = 128  # bars per block in the first-touch search
NEAR_BLOCKS = 8  # later blocks tried first before the rest of the series


def entry_barriers(signals: DataFrame, bars: DataFrame, sl_mult, tp_mult, keys: Sequence[str] = ("symbol",),
                   entry_lag: int = 1) -> DataFrame:
    """Fill, stop and target of each signal, entered ``entry_lag`` bars after the signal bar.

    ``signals`` holds ``keys``, ``signal_bar``, ``direction`` (1 long, -1 short)
    and ``atr``; ``sl_mult``/``tp_mult`` are numbers or column names.
    """
    keys = list(keys)
    sl = F.col(sl_mult) if isinstance(sl_mult, str) else F.lit(float(sl_mult))
    tp = F.col(tp_mult) if isinstance(tp_mult, str) else F.lit(float(tp_mult))
    b = bars.select(*keys, F.col("bar_no").alias("entry_bar"), "open")
    s = signals.withColumn("entry_bar", (F.col("signal_bar") + entry_lag).cast("int"))
    j = s.join(b, keys + ["entry_bar"], "inner")
    d = F.col("direction")
    fill = F.col("open") * (1 + SLIPPAGE * d)
    return j.withColumn("fill", fill).withColumn("sl", F.col("fill") - F.col("atr") * sl * d) \
        .withColumn("tp", F.col("fill") + F.col("atr") * tp * d).drop("open")


def _touch(low, high, direction, sl, tp):
    long_hit = (low <= sl) | (high >= tp)
    short_hit = (high >= sl) | (low <= tp)
    return F.when(direction == 1, long_hit).otherwise(short_hit)


def first_touch(entries: DataFrame, bars: DataFrame, keys: Sequence[str] = ("symbol",)) -> DataFrame:
    """First bar strictly after ``entry_bar`` that reaches the stop or target of each entry.

    A bucketed range search instead of joining every entry to all later
    bars: bars are grouped into blocks of ``BLOCK`` with their min low and max
    high. Each entry checks the rest of its own block, then the next
    ``NEAR_BLOCKS`` block summaries, then the remaining summaries, and
    finally the bars of the first block that reaches a barrier. Every step
    is an equi-join on (keys, block). Long: ``low <= sl`` exits at the stop,
    else ``high >= tp`` at the target; short mirrors it; the stop wins ties.
    Entries (keys, entry_bar, direction, sl, tp) must be distinct.
    """
    keys = list(keys)
    ent_cols = keys + ["entry_bar", "direction", "sl", "tp"]
    e = entries.select(*ent_cols, *[c for c in entries.columns if c not in ent_cols])
    eid = F.struct(*[F.col(c) for c in ent_cols])
    e = e.withColumn("_eid", eid)
    blk = ((F.col("bar_no") - 1) / BLOCK).cast("long")
    b = bars.select(*keys, "bar_no", "high", "low").withColumn("_blk", blk)
    summary = b.groupBy(*keys, "_blk").agg(F.min("low").alias("_lo"), F.max("high").alias("_hi"))
    last_blk = summary.groupBy(*keys).agg(F.max("_blk").alias("_last"))
    probe = e.select(*keys, "_eid", "entry_bar", "direction", "sl", "tp",
                     (F.col("entry_bar") / BLOCK).cast("long").alias("_eblk"))

    def touched(df, low, high):
        return df.where(_touch(F.col(low), F.col(high), F.col("direction"), F.col("sl"), F.col("tp")))

    # 1: the rest of the entry's own block
    own = probe.join(b.withColumnRenamed("_blk", "_eblk"), keys + ["_eblk"]) \
        .where(F.col("bar_no") > F.col("entry_bar"))
    hit_own = touched(own, "low", "high").groupBy("_eid").agg(F.min("bar_no").alias("_exit"))
    rest = probe.join(hit_own.select("_eid"), "_eid", "left_anti").join(last_blk, keys)

    # 2: later block summaries, near ones first
    def first_block(df, lo_off, hi_col_expr):
        cand = df.select("*", F.explode(F.sequence(F.col("_eblk") + lo_off, hi_col_expr)).alias("_blk")) \
            .join(summary, keys + ["_blk"])
        return touched(cand, "_lo", "_hi").groupBy("_eid").agg(F.min("_blk").alias("_hit_blk"))

    near_end = F.least(F.col("_eblk") + NEAR_BLOCKS, F.col("_last"))
    near = first_block(rest.where(F.col("_eblk") < F.col("_last")), 1, near_end)
    rest2 = rest.join(near.select("_eid"), "_eid", "left_anti") \
        .where(F.col("_eblk") + NEAR_BLOCKS < F.col("_last"))
    far = first_block(rest2, NEAR_BLOCKS + 1, F.col("_last"))
    hit_blk = near.unionByName(far)

    # 3: bars of the first touched block
    inblk = probe.join(hit_blk, "_eid").join(b.withColumnRenamed("_blk", "_hit_blk"), keys + ["_hit_blk"])
    hit_far = touched(inblk, "low", "high").groupBy("_eid").agg(F.min("bar_no").alias("_exit"))
    exits = hit_own.unionByName(hit_far)

    out = e.join(exits, "_eid", "left")
    xb = b.select(*keys, F.col("bar_no").alias("_exit"), F.col("high").alias("_xh"), F.col("low").alias("_xl"))
    out = out.join(xb, keys + ["_exit"], "left")
    d = F.col("direction")
    stop = F.when(d == 1, F.col("_xl") <= F.col("sl")).otherwise(F.col("_xh") >= F.col("sl"))
    return out.select(
        *[c for c in e.columns if c != "_eid"],
        F.col("_exit").cast("int").alias("exit_bar"),
        F.when(F.col("_exit").isNotNull(), F.when(stop, F.col("sl")).otherwise(F.col("tp"))).alias("exit_price"),
        F.when(F.col("_exit").isNotNull(), F.when(stop, "stop").otherwise("target")).alias("reason"))


def non_overlapping(trades: DataFrame, keys: Sequence[str] = ("symbol",),
                    carry: Sequence[str] = ("fill", "exit_price")) -> DataFrame:
    """One open position at a time per key: a fold over candidates sorted by (entry_bar, direction).

    A candidate is kept when its entry bar is at or after the last kept exit
    bar; a kept candidate that never exits blocks the rest and is dropped.
    The fold is a JVM ``aggregate`` over the key's sorted candidate array,
    which is bounded by the series length.
    """
    keys = list(keys)
    fields = ["entry_bar", "direction", "exit_bar", *carry]
    cands = trades.groupBy(*keys).agg(
        F.sort_array(F.collect_list(F.struct(*[F.col(c) for c in fields]))).alias("_c"))
    empty = F.filter(F.col("_c"), lambda x: F.lit(False))
    init = F.struct(F.lit(-1).cast("long").alias("last_exit"), F.lit(False).alias("blocked"),
                    empty.alias("kept"))

    def step(acc, x):
        skip = acc["blocked"] | (x["entry_bar"] < acc["last_exit"])
        block = x["exit_bar"].isNull()
        return F.when(skip, acc).when(
            block, F.struct(acc["last_exit"].alias("last_exit"), F.lit(True).alias("blocked"),
                            acc["kept"].alias("kept"))
        ).otherwise(F.struct(x["exit_bar"].cast("long").alias("last_exit"), F.lit(False).alias("blocked"),
                             F.concat(acc["kept"], F.array(x)).alias("kept")))
    kept = cands.select(*keys, F.aggregate("_c", init, step)["kept"].alias("_k"))
    # A plain posexplode is preceded by a test for empty lists, for which the fold would run again.
    return kept.select(*keys, F.posexplode_outer("_k").alias("_pos", "_t")).where("_pos is not null").select(
        *keys, (F.col("_pos") + 1).cast("int").alias("trade_no"), *[F.col(f"_t.{c}").alias(c) for c in fields])


def trade_returns(trades: DataFrame) -> F.Column:
    """Per-trade return on the balance: 1.9 * (d * (exit/fill - 1) - 2 * fee)."""
    d = F.col("direction")
    return F.lit(LEVERAGE_FACTOR) * (d * (F.col("exit_price") / F.col("fill") - 1) - F.lit(2 * FEE))


def trade_ledger(kept: DataFrame, keys: Sequence[str] = ("symbol",), capital: float = 1000.0) -> DataFrame:
    """Compounded balance over each key's kept trades in trade order.

    ``balance_after`` is the capital times ``1 + r`` of every trade so far, and
    ``pnl = r * balance_before``. A running product keeps no list of trades.
    """
    order = Window.partitionBy(*keys).orderBy("trade_no", "r")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    led = kept.select(*keys, "trade_no", trade_returns(kept).alias("r")).withColumn(
        "balance_after", F.lit(float(capital)) * F.product(1 + F.col("r")).over(so_far))
    led = led.withColumn("balance_before", F.lag("balance_after", 1, float(capital)).over(order))
    pnl = F.col("r") * F.col("balance_before")
    return led.select(*keys, "trade_no", "r", "balance_before", pnl.alias("pnl"), "balance_after", (pnl > 0).alias("win"))


def equity_drawdown(ledger: DataFrame, keys: Sequence[str] = ("symbol",)) -> DataFrame:
    """Running equity, running peak (starting capital excluded) and drawdown after each trade."""
    keys = list(keys)
    w = Window.partitionBy(*keys).orderBy("trade_no").rowsBetween(Window.unboundedPreceding, 0)
    out = ledger.select(*keys, "trade_no", F.col("balance_after").alias("equity"))
    out = out.withColumn("peak", F.max("equity").over(w))
    return out.withColumn("drawdown", (F.col("equity") - F.col("peak")) / F.col("peak"))


def trade_metrics(ledger: DataFrame, keys: Sequence[str] = ("symbol",),
                  min_trades: int = 15, periods: float = 8760.0, capital: float = 1000.0,
                  round_inputs: bool = False) -> DataFrame:
    """Count, return, worst drawdown, win rate, Sharpe, profit factor and score per key.

    Rounded half to even (score 3 places, win rate 1, others 2). The score
    uses unrounded inputs unless ``round_inputs``. Keys with fewer than
    ``min_trades`` trades are dropped.
    """
    keys = list(keys)
    so_far = Window.partitionBy(*keys).orderBy("trade_no").rowsBetween(Window.unboundedPreceding, 0)
    j = ledger.withColumn("_peak", F.max("balance_after").over(so_far)).groupBy(*keys).agg(
        F.min((F.col("balance_after") - F.col("_peak")) / F.col("_peak")).alias("_mdd"),
        F.count(F.lit(1)).cast("int").alias("n"),
        F.max_by("balance_after", "trade_no").alias("_last"),
        F.count_if("win").alias("_wins"),
        F.avg("pnl").alias("_mean"), F.stddev_samp("pnl").alias("_std"),
        F.sum(F.when(F.col("pnl") > 0, F.col("pnl")).otherwise(0.0)).alias("_gain"),
        F.sum(F.when(F.col("pnl") < 0, F.col("pnl")).otherwise(0.0)).alias("_loss"),
        F.count_if(F.col("pnl") < 0).alias("_losers")).where(F.col("n") >= min_trades)
    ret = (F.col("_last") / capital - 1) * 100
    mdd = F.col("_mdd") * 100
    sharpe = F.when(F.col("_std").isNull() | (F.col("_std") == 0), F.lit(0.0)).otherwise(
        F.col("_mean") / F.col("_std") * F.sqrt(F.lit(float(periods))))
    pf = F.when(F.col("_losers") == 0, F.lit(999.0)).otherwise(F.col("_gain") / F.abs(F.col("_loss")))
    j = j.select(*keys, "n", ret.alias("_ret"), mdd.alias("_mddp"), (F.col("_wins") / F.col("n") * 100).alias("_wr"),
                 sharpe.alias("_sh"), pf.alias("_pf"))
    if round_inputs:
        score = F.bround("_sh", 2) * (1 - F.abs(F.bround("_mddp", 2)) / 100)
    else:
        score = F.col("_sh") * (1 - F.abs(F.col("_mddp")) / 100)
    return j.select(*keys, "n", F.bround("_ret", 2).alias("return_pct"), F.bround("_mddp", 2).alias("max_dd_pct"),
                    F.bround("_wr", 1).alias("win_rate"), F.bround("_sh", 2).alias("sharpe"),
                    F.bround("_pf", 2).alias("profit_factor"), F.bround(score, 3).alias("score"))


# Live-trading risk rules, applied here as an audit of a back-test's kept trades.
DAILY_LOSS_LIMIT = 0.08  # no new trades for the rest of a UTC day once it is down more than 8%
MAX_TRADES_PER_DAY = 3
STOP_COOLDOWN_HOURS = ((2, 4), (3, 8), (4, 12))  # straight stops -> cooldown hours; 4 or more stops -> 12
MIN_BALANCE = 500.0  # no new trades below this balance (half the default starting capital)


def _cooldown_hours(streak: F.Column) -> F.Column:
    out = F.lit(None).cast("int")
    for stops, hours in STOP_COOLDOWN_HOURS:
        cond = streak >= stops if stops == STOP_COOLDOWN_HOURS[-1][0] else streak == stops
        out = F.when(cond, F.lit(hours)).otherwise(out)
    return out


def risk_rule_audit(trades: DataFrame, keys: Sequence[str] = ("symbol",), daily_loss: float = DAILY_LOSS_LIMIT,
                    max_per_day: int = MAX_TRADES_PER_DAY, min_balance: float = MIN_BALANCE) -> DataFrame:
    """Flag each trade that the live bot's risk rules would have refused.

    ``trades`` holds ``keys``, ``trade_no``, ``entry_time``, ``exit_time``,
    ``reason`` ('stop' or 'target'), ``balance_before`` and ``balance_after``
    of one position at a time in trade order. Days are UTC days of the entry.

    * ``after_daily_loss``: the day's balance had already fallen more than
      ``daily_loss`` below its opening balance (the balance after the last
      trade that closed before the day began).
    * ``over_daily_cap``: more than ``max_per_day`` trades entered that day.
    * ``below_min_balance``: entered with less than ``min_balance``.
    * ``in_cooldown``: entered before the end of a cooldown that started when
      a run of 2, 3 or 4+ straight stops closed (4, 8 or 12 hours).

    Rules are checked against what the back-test actually did: a refused
    trade still moves the balance for the trades after it. Every step is a
    window over one key's trades (bounded by its series length) or over one
    key and day.
    """
    keys = list(keys)
    w = Window.partitionBy(*keys).orderBy("trade_no")
    t = trades.withColumn("entry_day", F.to_date("entry_time"))
    w_day = Window.partitionBy(*keys, "entry_day").orderBy("trade_no")
    w_day_run = w_day.rowsBetween(Window.unboundedPreceding, 0)

    # The previous trade closed inside this day only if it was open across midnight.
    prev_exit, prev_before = F.lag("exit_time").over(w), F.lag("balance_before").over(w)
    day_start = F.col("entry_day").cast("timestamp")
    t = t.withColumn("_open", F.when(prev_exit.isNotNull() & (prev_exit > day_start), prev_before)
                     .otherwise(F.col("balance_before")))
    t = t.withColumn("day_opening_balance", F.first("_open").over(w_day_run)) \
        .withColumn("_low", F.min("balance_before").over(w_day_run)) \
        .withColumn("trade_of_day", F.row_number().over(w_day))
    low = F.least(F.col("day_opening_balance"), F.col("_low"))
    t = t.withColumn("day_loss_pct", (F.col("day_opening_balance") - low) / F.col("day_opening_balance") * 100)

    # Straight stops ending at each trade: runs split at every non-stop exit (gaps and islands).
    stop = (F.col("reason") == "stop").cast("int")
    t = t.withColumn("_run", F.sum(1 - stop).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    t = t.withColumn("_streak", F.sum(stop).over(
        Window.partitionBy(*keys, "_run").orderBy("trade_no").rowsBetween(Window.unboundedPreceding, 0)))
    cool_end = (F.col("exit_time").cast("long") + _cooldown_hours(F.col("_streak")) * 3600).cast("timestamp")
    t = t.withColumn("_cool_end", cool_end)
    t = t.withColumn("stop_streak_before", F.coalesce(F.lag("_streak").over(w), F.lit(0)).cast("int")) \
        .withColumn("cooldown_until", F.max("_cool_end").over(w.rowsBetween(Window.unboundedPreceding, -1)))

    flags = {
        "after_daily_loss": F.col("day_loss_pct") > daily_loss * 100,
        "over_daily_cap": F.col("trade_of_day") > max_per_day,
        "below_min_balance": F.col("balance_before") < min_balance,
        "in_cooldown": F.coalesce(F.col("entry_time") < F.col("cooldown_until"), F.lit(False)),
    }
    t = t.withColumns(flags)
    broken = F.col("after_daily_loss") | F.col("over_daily_cap") | F.col("below_min_balance") | F.col("in_cooldown")
    return t.select(*keys, "trade_no", "entry_time", "exit_time", "reason", "balance_before", "balance_after",
                    "entry_day", "day_opening_balance", "day_loss_pct", "trade_of_day", "stop_streak_before",
                    "cooldown_until", *flags, broken.alias("breaks_rules"))
