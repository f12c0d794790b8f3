"""Strategy queries: signal rules, parameter sweeps, walk-forward and hold-out validation, rankings."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators import live
from tessera.operators import series as ts
from tessera.operators import signals as sg
from tessera.operators import trades as tr
from tessera.plans import market
from tessera.session import checkpointed, new_run_dir, run_concurrently
from tessera.sources import read_table

ROUND1 = (sg.SUPERTREND, sg.EMA_MACD, sg.BREAKOUT)
ROUND2 = (sg.PULLBACK, sg.CHANDELIER, sg.DUAL_RSI)
STRATEGY_ORDER = [r.name for r in ROUND1 + ROUND2]
METRICS = ["n", "return_pct", "max_dd_pct", "win_rate", "sharpe", "profit_factor", "score"]


# ---------------------------------------------------------------- series inputs

def _renumber(df: DataFrame, keys) -> DataFrame:
    w = Window.partitionBy(*keys).orderBy("ts")
    return df.withColumn("bar_no", F.row_number().over(w).cast("int"))


class Inputs(dict):
    """Series by interval, each written when it is first asked for."""

    def __init__(self, plans: dict[str, DataFrame]):
        super().__init__()
        self.plans = plans

    def __missing__(self, interval: str) -> DataFrame:
        self[interval] = checkpointed(self.plans[interval])
        return self[interval]


def _inputs(b1: DataFrame, b4: DataFrame, keys) -> Inputs:
    keys = list(keys)
    r4 = market.rsi_4h_asof(b1, b4, keys).select(*keys, "ts", "rsi_4h")
    return Inputs({"1h": b1, "4h": b4, "1h+4h": b1.join(r4, keys + ["ts"], "left")})


def plain_inputs(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    b1 = market.load_bars(spark, root)
    return _inputs(b1, ts.resample_bars(b1), ["symbol"])


def fold_inputs(spark: SparkSession, root: str, k: int = 4) -> dict[str, DataFrame]:
    """Hourly and 4-hour series restarted per time fold (boundary days in two 4-hour folds)."""
    b1 = market.load_bars(spark, root)
    folds = ts.time_folds(b1, k)
    b1f = _renumber(b1.join(folds, ["symbol", "ts"]).drop("bar_no"), ["symbol", "fold"])
    b4f = _renumber(market.assign_folds_by_day(ts.resample_bars(b1), folds).drop("bar_no"), ["symbol", "fold"])
    return _inputs(b1f, b4f, ["symbol", "fold"])


def holdout_inputs(spark: SparkSession, root: str, share: float = 0.75, k: int = 3):
    """In-sample series in k folds and the hold-out series, split at the hourly cutoff."""
    b1 = market.load_bars(spark, root)
    b4 = ts.resample_bars(b1)
    cut = market.holdout_cutoffs(b1, share)
    in1 = b1.join(cut, "symbol").where(F.col("ts") <= F.col("_cutoff")).drop("_cutoff")
    in4 = b4.join(cut, "symbol").where(F.col("ts") <= F.col("_cutoff")).drop("_cutoff")
    out1 = _renumber(b1.join(cut, "symbol").where(F.col("ts") > F.col("_cutoff")).drop("_cutoff", "bar_no"),
                     ["symbol"])
    out4 = _renumber(b4.join(cut, "symbol").where(F.col("ts") >= F.col("_cutoff")).drop("_cutoff", "bar_no"),
                     ["symbol"])
    folds = ts.time_folds(in1, k)
    in1f = _renumber(in1.join(folds, ["symbol", "ts"]).drop("bar_no"), ["symbol", "fold"])
    in4f = _renumber(market.assign_folds_by_day(in4, folds).drop("bar_no"), ["symbol", "fold"])
    return _inputs(in1f, in4f, ["symbol", "fold"]), _inputs(out1, out4.drop("bar_count"), ["symbol"])


# ---------------------------------------------------------------- signals

def _signal_table(spark, inputs, rule: sg.Rule, keys=("symbol",), entry_lag: int = 1) -> DataFrame:
    keys = list(keys)
    bars = inputs[rule.interval]
    sig = sg.rule_signals(bars, rule, keys)
    settings = spark.createDataFrame(
        [(i, ",".join(f"{k}={v}" for k, v in s.items())) for i, s in enumerate(rule.settings())],
        "signal_id int, params string")
    b = bars.select(*keys, F.col("bar_no").alias("signal_bar"), "ts", "close")
    return sig.join(b, keys + ["signal_bar"]).join(F.broadcast(settings), "signal_id").select(
        F.lit(rule.name).alias("strategy"), *keys, "signal_id", "params", "signal_bar",
        (F.col("signal_bar") + entry_lag).cast("int").alias("entry_bar"), "ts", "direction", "atr", "close")


def signal_supertrend(spark: SparkSession, root: str) -> DataFrame:
    """Entries on 4-hour Supertrend flips filtered by ADX, EMA200 and RSI, for every setting."""
    return _signal_table(spark, plain_inputs(spark, root), sg.SUPERTREND)


def signal_ema_macd(spark: SparkSession, root: str) -> DataFrame:
    """Hourly entries where EMAs stack, MACD confirms, RSI is in band and ADX is strong."""
    return _signal_table(spark, plain_inputs(spark, root), sg.EMA_MACD)


def signal_breakout(spark: SparkSession, root: str) -> DataFrame:
    """Hourly band breakouts on surging volume with RSI and EMA200 filters."""
    return _signal_table(spark, plain_inputs(spark, root), sg.BREAKOUT)


def signal_pullback(spark: SparkSession, root: str) -> DataFrame:
    """4-hour trend pullback entries on RSI crossings near the fast EMA."""
    return _signal_table(spark, plain_inputs(spark, root), sg.PULLBACK)


def signal_chandelier(spark: SparkSession, root: str) -> DataFrame:
    """4-hour chandelier flips confirmed by momentum and RSI."""
    return _signal_table(spark, plain_inputs(spark, root), sg.CHANDELIER)


def signal_dual_rsi(spark: SparkSession, root: str) -> DataFrame:
    """Hourly RSI crossings confirmed by the 4-hour RSI regime and EMA200, entered on the next bar."""
    return _signal_table(spark, plain_inputs(spark, root), sg.DUAL_RSI)


def signal_dual_rsi_same_bar(spark: SparkSession, root: str) -> DataFrame:
    """The dual-RSI rule entered at the open of the signal bar itself."""
    return _signal_table(spark, plain_inputs(spark, root), sg.DUAL_RSI, entry_lag=0)


def signal_filters(spark: SparkSession, root: str, min_atr_ratio: float = 0.0015) -> DataFrame:
    """Dual-RSI signals without those in UTC hours 0 to 3 or in a flat market (ATR/close below the ratio)."""
    s = signal_dual_rsi(spark, root)
    return s.where((F.hour("ts") >= 4) & (F.col("atr") / F.col("close") >= min_atr_ratio))


# ---------------------------------------------------------------- the deployed strategy

DEPLOYED = sg.Rule("deployed", "1h+4h", (("bull", (50,)), ("bear", (45,)), ("long", (35,)), ("short", (60,))),
                   (2.0,), (3.0,), sg.dual_rsi_entries)


def live_trades(spark: SparkSession, root: str) -> DataFrame:
    """The deployed dual-RSI strategy's trades within its live limits, with their returns."""
    bars = plain_inputs(spark, root)[DEPLOYED.interval]
    (sl, tp), = DEPLOYED.barriers()
    barriers = tr.entry_barriers(sg.rule_signals(bars, DEPLOYED, ["symbol"]), bars, sl, tp)
    # the exit search reads the entries several times
    exits = tr.first_touch(checkpointed(barriers.select("symbol", "entry_bar", "direction", "sl", "tp", "fill")), bars)
    times = bars.select("symbol", "bar_no", "ts")
    at = lambda name: times.select("symbol", F.col("bar_no").alias(f"{name}_bar"), F.col("ts").alias(f"{name}_ts"))
    timed = exits.join(at("entry"), ["symbol", "entry_bar"]).join(at("exit"), ["symbol", "exit_bar"], "left")
    return live.replay_live(timed.withColumn("r", tr.trade_returns(timed)))


def deployed_strategy_replay(spark: SparkSession, root: str) -> DataFrame:
    """Trades of the deployed strategy: quiet hours, daily limits and cooldowns after stops keep it from others."""
    return live_trades(spark, root).drop("r")


def strategy_luck_test(spark: SparkSession, root: str) -> DataFrame:
    """Whether the deployed strategy's mean return per trade could be luck, by drawing each symbol's trades anew."""
    return live.luck_of_returns(live_trades(spark, root))


# ---------------------------------------------------------------- sweeps

def sweep(spark, inputs, rules, keys=("symbol",), entry_lag=1, min_trades=15, periods=8760.0,
          round_inputs=False, only=None) -> DataFrame:
    """Metrics of every parameter set of every rule, with its parameters. The rules are tested at the same time."""
    keys = list(keys)
    bars = {rule: inputs[rule.interval] for rule in rules}

    def tested(rule: sg.Rule) -> DataFrame:
        chosen = None if only is None else only.where(F.col("strategy") == rule.name).drop("strategy")
        _, metrics = sg.backtest_grid(sg.rule_signals(bars[rule], rule, keys), bars[rule], rule, keys, entry_lag, min_trades, periods,
                                      round_inputs, only=chosen)
        named = metrics.join(F.broadcast(sg.param_table(spark, rule)), "param_id")
        return checkpointed(named.select("strategy", *keys, "param_id", "params", "sl_mult", "tp_mult", *METRICS))

    return reduce(DataFrame.unionByName, run_concurrently(tested, rules))


def _ranked(df: DataFrame, keys) -> DataFrame:
    w = Window.partitionBy("strategy", *keys).orderBy(F.col("score").desc(), "param_id")
    return df.withColumn("rank", F.row_number().over(w).cast("int"))


def strategy_sweep_round1(spark: SparkSession, root: str) -> DataFrame:
    """Supertrend, EMA-MACD and breakout rules over their full grids on every series, ranked."""
    return _ranked(sweep(spark, plain_inputs(spark, root), ROUND1, min_trades=15, periods=8760.0), ["symbol"])


def strategy_sweep_round2(spark: SparkSession, root: str) -> DataFrame:
    """Pullback, chandelier and dual-RSI rules over their grids on every series, ranked.

    Sharpe is annualised with 2,190 periods here, so scores are not
    comparable with the first round's.
    """
    return _ranked(sweep(spark, plain_inputs(spark, root), ROUND2, min_trades=10, periods=2190.0), ["symbol"])


def _all_rounds(spark, root):
    inputs = plain_inputs(spark, root)
    return sweep(spark, inputs, ROUND1, min_trades=15, periods=8760.0).unionByName(
        sweep(spark, inputs, ROUND2, min_trades=10, periods=2190.0))


def top_params(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """The five best-scoring parameter sets per strategy and series."""
    return _ranked(_all_rounds(spark, root), ["symbol"]).where(F.col("rank") <= n)


def sweep_param_stability(spark: SparkSession, root: str) -> DataFrame:
    """Each parameter set's scores over all series, ranked within its strategy by the worst of them."""
    sets = _all_rounds(spark, root).groupBy("strategy", "param_id", "params", "sl_mult", "tp_mult").agg(
        F.count("*").alias("series"), F.avg("score").alias("mean_score"), F.stddev_pop("score").alias("score_spread"),
        F.min("score").alias("worst_score"), F.max("score").alias("best_score"))
    order = Window.partitionBy("strategy").orderBy(F.desc("series"), F.desc("worst_score"), "param_id")
    return sets.withColumn("rank", F.row_number().over(order))


def strategy_winner(spark: SparkSession, root: str) -> DataFrame:
    """Best set per strategy and series, and the overall best per series (earlier strategy wins ties)."""
    res = checkpointed(_all_rounds(spark, root))
    order = F.array_position(F.array(*[F.lit(s) for s in STRATEGY_ORDER]), F.col("strategy"))
    res = res.withColumn("_order", order)
    best = res.withColumn("_r", F.row_number().over(
        Window.partitionBy("symbol", "strategy").orderBy(F.col("score").desc(), "param_id"))).where("_r = 1")
    overall = best.withColumn("_o", F.row_number().over(
        Window.partitionBy("symbol").orderBy(F.col("score").desc(), "_order"))).where("_o = 1")
    cols = ["symbol", "strategy", "param_id", "params", *METRICS]
    return best.select(F.lit("strategy").alias("scope"), *cols).unionByName(
        overall.select(F.lit("overall").alias("scope"), *cols))


def export_ranked_results(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write sweep results as CSV, one folder per strategy; return the rows and files of each.

    The files of a strategy in order of their names hold its results from the best score down.
    """
    out = out_dir or new_run_dir(spark, "ranked_results")
    res = checkpointed(_ranked(_all_rounds(spark, root), ["symbol"]))  # the range bounds are sampled first
    order = ["strategy", F.col("score").desc(), "symbol", "param_id"]
    res.repartitionByRange(*order).sortWithinPartitions(*order) \
        .write.mode("errorifexists").partitionBy("strategy").option("header", "true").csv(out)
    back = spark.read.option("header", "true").csv(out).select("strategy", F.input_file_name().alias("file"))
    return back.groupBy("strategy").agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("file").alias("files"))


# ---------------------------------------------------------------- walk-forward validation

def walk_forward_results(spark: SparkSession, root: str, k: int = 4) -> DataFrame:
    """The walk-forward dual-RSI grid on each fold (same-bar entry), with the fixed set marked."""
    rule = sg.DUAL_RSI_WALK_FORWARD
    res = sweep(spark, fold_inputs(spark, root, k), [rule], ["symbol", "fold"], entry_lag=0, min_trades=4,
                periods=8760.0)
    return checkpointed(res.withColumn("fixed_set", F.col("param_id") == sg.fixed_param_id(rule, sg.FIXED_SET)))


def walk_forward_validation(spark: SparkSession, root: str) -> DataFrame:
    """Dual-RSI sweep and fixed set per fold, indicators and capital restarted per fold, with the fold's verdict."""
    results = walk_forward_results(spark, root)
    verdicts = fold_robustness_of(results, results.select("symbol", "fold").distinct())
    return results.join(verdicts.select("symbol", "fold", "verdict"), ["symbol", "fold"])


def fold_robustness_of(results: DataFrame, folds: DataFrame) -> DataFrame:
    """Per series and fold: share of valid sets with positive return, medians, best, worst, verdict."""
    g = results.groupBy("symbol", "fold").agg(
        F.count(F.lit(1)).alias("sets"),
        (F.count_if(F.col("return_pct") > 0) / F.count(F.lit(1)) * 100).alias("positive_pct"),
        F.median("return_pct").alias("median_return"), F.median("max_dd_pct").alias("median_dd"),
        F.max("return_pct").alias("best_return"), F.min("return_pct").alias("worst_return"))
    j = folds.join(g, ["symbol", "fold"], "left")
    verdict = (F.when(F.col("sets").isNull(), "NO DATA")
               .when((F.col("positive_pct") >= 60) & (F.col("median_return") > 0), "ROBUST")
               .when((F.col("positive_pct") >= 40) | (F.col("median_return") > -5), "FRAGILE")
               .otherwise("FAILS"))
    return j.select("symbol", "fold", F.coalesce("sets", F.lit(0)).alias("sets"), "positive_pct",
                    "median_return", "median_dd", "best_return", "worst_return", verdict.alias("verdict"))


def _folds(spark, root, k=4):
    return ts.time_folds(market.load_bars(spark, root), k).select("symbol", "fold").distinct()


def fold_robustness(spark: SparkSession, root: str) -> DataFrame:
    """Robustness verdict of the walk-forward grid on each fold."""
    return fold_robustness_of(walk_forward_results(spark, root), _folds(spark, root))


def walk_forward_verdict(spark: SparkSession, root: str) -> DataFrame:
    """Fold verdict counts and the deployment decision per series, with the fixed set's averages."""
    res = walk_forward_results(spark, root)
    rob = fold_robustness_of(res, _folds(spark, root))
    counts = rob.groupBy("symbol").agg(
        F.count_if(F.col("verdict") == "ROBUST").alias("robust"),
        F.count_if(F.col("verdict") == "FRAGILE").alias("fragile"),
        F.count_if(F.col("verdict") == "FAILS").alias("fails"),
        F.count_if(F.col("verdict") == "NO DATA").alias("no_data"))
    fixed = res.where("fixed_set").groupBy("symbol").agg(
        F.avg("return_pct").alias("fixed_avg_return"), F.avg("max_dd_pct").alias("fixed_avg_dd"),
        F.avg("win_rate").alias("fixed_avg_win_rate"))
    decision = (F.when(F.col("robust") >= 3, "DEPLOY")
                .when((F.col("robust") == 2) & (F.col("fails") == 0), "MOSTLY GOOD")
                .when((F.col("robust") == 2) & (F.col("fails") == 1), "CAUTION")
                .otherwise("DO NOT DEPLOY"))
    return counts.join(fixed, "symbol", "left").withColumn("decision", decision)


def consistent_params(spark: SparkSession, root: str) -> DataFrame:
    """Per series, the set with the highest mean return among sets valid in two or more folds."""
    res = walk_forward_results(spark, root)
    g = res.groupBy("symbol", "param_id", "params").agg(F.count(F.lit(1)).alias("folds_valid"),
                                                        F.avg("return_pct").alias("mean_return"),
                                                        F.avg("max_dd_pct").alias("mean_dd"))
    w = Window.partitionBy("symbol").orderBy(F.col("mean_return").desc(), "param_id")
    return g.where(F.col("folds_valid") >= 2).withColumn("_r", F.row_number().over(w)).where("_r = 1").drop("_r")


# ---------------------------------------------------------------- hold-out validation

def _select(in_sample: DataFrame) -> DataFrame:
    g = in_sample.groupBy("symbol", "strategy", "param_id", "params").agg(
        F.count(F.lit(1)).alias("folds_valid"), F.avg("score").alias("mean_score"))
    w = Window.partitionBy("symbol").orderBy((F.col("folds_valid") >= 2).desc(), F.col("mean_score").desc(),
                                             "param_id")
    return g.withColumn("_r", F.row_number().over(w)).where("_r = 1").drop("_r")


def select_params(spark: SparkSession, root: str) -> DataFrame:
    """Per series, the in-sample set with the best mean score over three folds (valid in two or
    more, else among all sets)."""
    ins, _ = holdout_inputs(spark, root)
    res = sweep(spark, ins, [sg.DUAL_RSI_IN_SAMPLE], ["symbol", "fold"], entry_lag=0, min_trades=4,
                periods=8760.0, round_inputs=True)
    return _select(res)


def holdout_validation(spark: SparkSession, root: str) -> DataFrame:
    """The chosen in-sample set scored once on the 25% hold-out, with a verdict."""
    ins, outs = holdout_inputs(spark, root)
    rule = sg.DUAL_RSI_IN_SAMPLE
    chosen = checkpointed(_select(sweep(spark, ins, [rule], ["symbol", "fold"], entry_lag=0, min_trades=4,
                                        periods=8760.0, round_inputs=True)))
    only = chosen.select("strategy", "symbol", "param_id")
    hold = sweep(spark, outs, [rule], ["symbol"], entry_lag=0, min_trades=0, periods=8760.0,
                 round_inputs=True, only=only)
    j = chosen.join(hold.select("symbol", "param_id", *[F.col(m).alias(f"holdout_{m}") for m in METRICS]),
                    ["symbol", "param_id"], "left")
    n, r, dd = F.coalesce(F.col("holdout_n"), F.lit(0)), F.col("holdout_return_pct"), F.col("holdout_max_dd_pct")
    verdict = (F.when(n < 2, "NO TRADES").when((r > 0) & (dd > -15), "PASS").when(r > 0, "PASS (HIGH DD)")
               .when(r > -10, "MARGINAL").otherwise("FAIL"))
    return j.withColumn("verdict", verdict)
