"""Market queries: hourly and 4-hour bars, indicators, crossings, folds and as-of alignment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators import series as ts
from tessera.sources import read_table


def load_bars(spark: SparkSession, root: str, end=None, months: int = 20) -> DataFrame:
    """Complete hourly bars of the last 600 days per symbol, numbered in time order."""
    return ts.load_bars(read_table(spark, root, "price_bars"), end, months)


def resample_bars_4h(spark: SparkSession, root: str) -> DataFrame:
    """Four-hour bars built from the hourly bars."""
    return ts.resample_bars(load_bars(spark, root))


def bar_returns(spark: SparkSession, root: str, n: int = 3) -> DataFrame:
    """Previous close, change and simple return over 1 and n bars."""
    return ts.bar_returns(load_bars(spark, root), n)


def ema_series(spark: SparkSession, root: str) -> DataFrame:
    """EMAs of close with spans 9, 21, 50 and 200."""
    return ts.ema_series(load_bars(spark, root)).drop("bar_no")


def atr_14(spark: SparkSession, root: str) -> DataFrame:
    """True range and 14-period average true range."""
    return ts.atr_series(load_bars(spark, root), 14).drop("bar_no")


def rsi_14(spark: SparkSession, root: str) -> DataFrame:
    """RSI of close smoothed with span 14."""
    return ts.rsi_series(load_bars(spark, root), 14).drop("bar_no")


def adx_14(spark: SparkSession, root: str) -> DataFrame:
    """Directional indicators and ADX, period 14."""
    return ts.adx_series(load_bars(spark, root), 14).drop("bar_no")


def macd_series(spark: SparkSession, root: str) -> DataFrame:
    """MACD line, signal, histogram and histogram slope."""
    return ts.macd_series(load_bars(spark, root)).drop("bar_no")


def bollinger_bands(spark: SparkSession, root: str, n: int = 20, k: float = 2.0) -> DataFrame:
    """Rolling mean and bands at k sample deviations."""
    return ts.bollinger(load_bars(spark, root), n, k)


def volume_surge(spark: SparkSession, root: str, mult: float = 1.5) -> DataFrame:
    """Bars whose volume exceeds ``mult`` times its 20-bar mean."""
    return ts.volume_surge(load_bars(spark, root), mult)


def supertrend(spark: SparkSession, root: str, period: int = 10, mult: float = 3.0) -> DataFrame:
    """Supertrend bands, trend and line."""
    return ts.supertrend_series(load_bars(spark, root), period, mult).drop("bar_no")


def chandelier(spark: SparkSession, root: str, period: int = 22, mult: float = 3.0) -> DataFrame:
    """Chandelier exit levels, trend and flips on 4-hour bars."""
    return ts.chandelier_series(resample_bars_4h(spark, root), period, mult).drop("bar_no")


def rsi_level_crosses(spark: SparkSession, root: str, level: float = 30.0) -> DataFrame:
    """Bars where the hourly RSI crosses ``level`` upward or downward."""
    r = ts.rsi_series(load_bars(spark, root), 14)
    up, down = ts.level_cross(r, "rsi", level)
    return r.select("symbol", "ts", "rsi", up.alias("cross_up"), down.alias("cross_down")) \
        .where(F.col("cross_up") | F.col("cross_down"))


def rsi_4h_asof(bars_1h: DataFrame, bars_4h: DataFrame, keys=("symbol",), align: str = "end") -> DataFrame:
    """Latest completed 4-hour RSI known at each hourly bar's close.

    ``align="end"`` (default) makes a 4-hour bar known from its end and an
    hourly bar decide at its close, so no bar sees a later close.
    ``align="label"`` matches bars by their start labels instead, which lets
    an hourly bar see a 4-hour close up to three hours ahead.
    """
    keys = list(keys)
    r4 = ts.rsi_series(bars_4h, 14, keys=tuple(keys))
    if align == "label":
        r4 = r4.select(*keys, F.col("ts").alias("h4_ts"), F.col("rsi").alias("rsi_4h"), F.col("ts").alias("_end"))
        left = bars_1h.select(*keys, "ts", F.col("ts").alias("_close"))
    else:
        r4 = r4.select(*keys, F.col("ts").alias("h4_ts"), F.col("rsi").alias("rsi_4h"),
                       (F.col("ts") + F.expr("INTERVAL 4 HOURS")).alias("_end"))
        left = bars_1h.select(*keys, "ts", (F.col("ts") + F.expr("INTERVAL 1 HOUR")).alias("_close"))
    return ts.asof_latest(left, r4, keys, "_close", "_end", ["h4_ts", "rsi_4h"]).drop("_close")


def asof_4h_rsi(spark: SparkSession, root: str) -> DataFrame:
    """For each hourly bar, the latest completed 4-hour RSI known at its close."""
    b1 = load_bars(spark, root)
    return rsi_4h_asof(b1, ts.resample_bars(b1))


def time_folds(spark: SparkSession, root: str, k: int = 4) -> DataFrame:
    """k consecutive equal folds of each symbol's hourly bars."""
    return ts.time_folds(load_bars(spark, root), k)


def holdout_cutoffs(bars: DataFrame, share: float = 0.75) -> DataFrame:
    """Per symbol, the ts of hourly bar number floor(share * n)."""
    n = bars.groupBy("symbol").agg(F.count(F.lit(1)).alias("_n"))
    cut = F.floor(F.col("_n") * share).cast("int")
    return bars.join(n, "symbol").where(F.col("bar_no") == cut).select(
        "symbol", F.col("ts").alias("_cutoff"))


def holdout_split(spark: SparkSession, root: str, share: float = 0.75) -> DataFrame:
    """In-sample and hold-out marks for hourly and 4-hour bars split at the same time."""
    b1 = load_bars(spark, root)
    b4 = ts.resample_bars(b1)
    cut = holdout_cutoffs(b1, share)
    one = b1.join(cut, "symbol", "left").select(
        "symbol", F.lit("1h").alias("interval"), "ts", (F.col("ts") <= F.col("_cutoff")).alias("in_sample"),
        (F.col("ts") > F.col("_cutoff")).alias("holdout"))
    four = b4.join(cut, "symbol", "left").select(
        "symbol", F.lit("4h").alias("interval"), "ts", (F.col("ts") <= F.col("_cutoff")).alias("in_sample"),
        (F.col("ts") >= F.col("_cutoff")).alias("holdout"))
    return one.unionByName(four)


def fold_spans(folds: DataFrame) -> DataFrame:
    """First and last UTC date of each (symbol, fold)."""
    return folds.groupBy("symbol", "fold").agg(F.to_date(F.min("ts")).alias("_d0"),
                                               F.to_date(F.max("ts")).alias("_d1"))


def assign_folds_by_day(bars_4h: DataFrame, folds: DataFrame) -> DataFrame:
    """Each coarser bar with every fold whose date span holds its UTC date (k rows per symbol)."""
    spans = fold_spans(folds)
    j = bars_4h.join(spans, (bars_4h["symbol"] == spans["symbol"])
                     & F.to_date(bars_4h["ts"]).between(spans["_d0"], spans["_d1"]))
    return j.select(bars_4h["*"], spans["fold"])


def fold_bars_4h(spark: SparkSession, root: str, k: int = 4) -> DataFrame:
    """4-hour bars assigned to hourly folds by calendar day."""
    b1 = load_bars(spark, root)
    return assign_folds_by_day(ts.resample_bars(b1), ts.time_folds(b1, k)).select("symbol", "ts", "fold")


def bar_features(spark: SparkSession, root: str) -> DataFrame:
    """Hourly bars on which every indicator exists, numbered anew without gaps.

    Indicators are computed over all bars before incomplete ones are left out.
    """
    bars = load_bars(spark, root)
    middle, spread = ts.rolling("close", 20, F.avg), ts.rolling("close", 20, F.stddev_samp)
    found = ts.with_indicators(bars, emas=(9, 21, 50, 200), atrs=(14,), rsi=14, adx=14, macd=True).withColumns({
        "atr": F.col("atr14"), "bb_mid": middle, "bb_up": middle + 2 * spread, "bb_dn": middle - 2 * spread,
        "vol_ma20": ts.rolling("volume", 20, F.avg)})
    slow = rsi_4h_asof(bars, ts.resample_bars(bars)).select("symbol", "ts", "rsi_4h")
    values = ("open", "high", "low", "close", "volume", "ema9", "ema21", "ema50", "ema200", "atr", "rsi", "adx", "macd",
              "macd_signal", "macd_hist", "hist_slope", "bb_mid", "bb_up", "bb_dn", "vol_ma20", "rsi_4h")
    number = F.row_number().over(Window.partitionBy("symbol").orderBy("ts")).alias("feature_no")
    return found.join(slow, ["symbol", "ts"]).dropna(subset=list(values)).select("symbol", "ts", number, *values)


# ---------------------------------------------------------------- DuckDB statements of the results

LOAD_BARS_SQL = """
SELECT symbol, ts, (row_number() OVER (PARTITION BY symbol ORDER BY ts))::INT AS bar_no,
       open, high, low, close, volume
FROM price_bars, (SELECT max(ts) AS end_ts FROM price_bars) e
WHERE ts > end_ts - INTERVAL 600 DAY AND ts <= end_ts
  AND open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL AND volume IS NOT NULL
"""

RESAMPLE_BARS_4H_SQL = f"""
SELECT symbol, b AS ts, (row_number() OVER (PARTITION BY symbol ORDER BY b))::INT AS bar_no,
       arg_min(open, ts) AS open, max(high) AS high, min(low) AS low, arg_max(close, ts) AS close,
       sum(volume) AS volume, count(*)::INT AS bar_count
FROM (SELECT *, time_bucket(INTERVAL 4 HOUR, ts) AS b FROM ({LOAD_BARS_SQL}))
GROUP BY symbol, b
"""

BAR_RETURNS_SQL = f"""
SELECT symbol, ts, lag(close) OVER w AS prev_close, close / lag(close) OVER w - 1 AS ret_1,
       close - lag(close, 3) OVER w AS diff_n, close / lag(close, 3) OVER w - 1 AS ret_n
FROM ({LOAD_BARS_SQL}) WINDOW w AS (PARTITION BY symbol ORDER BY bar_no)
"""

EMA_SERIES_SQL = f"""
WITH RECURSIVE b AS ({LOAD_BARS_SQL}),
r AS (SELECT symbol, bar_no, ts, close AS e9, close AS e21, close AS e50, close AS e200 FROM b WHERE bar_no = 1
      UNION ALL
      SELECT b.symbol, b.bar_no, b.ts, (1 - 2 / 10.0) * r.e9 + 2 / 10.0 * b.close,
             (1 - 2 / 22.0) * r.e21 + 2 / 22.0 * b.close, (1 - 2 / 51.0) * r.e50 + 2 / 51.0 * b.close,
             (1 - 2 / 201.0) * r.e200 + 2 / 201.0 * b.close
      FROM r JOIN b ON b.symbol = r.symbol AND b.bar_no = r.bar_no + 1)
SELECT symbol, ts, e9 AS ema9, e21 AS ema21, e50 AS ema50, e200 AS ema200 FROM r
"""

_TR = f"""(SELECT symbol, bar_no, ts, open, high, low, close, volume,
        CASE WHEN bar_no = 1 THEN high - low
             ELSE greatest(high - low, abs(high - lag(close) OVER w), abs(low - lag(close) OVER w)) END AS tr
 FROM ({LOAD_BARS_SQL}) WINDOW w AS (PARTITION BY symbol ORDER BY bar_no))"""


def _atr_cte(bars_sql: str, period: int, name: str = "a") -> str:
    a = 1.0 / period
    return f"""{name} AS (SELECT symbol, bar_no, ts, tr, tr AS atr FROM {bars_sql} WHERE bar_no = 1
      UNION ALL
      SELECT t.symbol, t.bar_no, t.ts, t.tr, (1 - {a!r}) * {name}.atr + {a!r} * t.tr
      FROM {name} JOIN {bars_sql} t ON t.symbol = {name}.symbol AND t.bar_no = {name}.bar_no + 1)"""


ATR_14_SQL = f"""
WITH RECURSIVE t AS {_TR}, {_atr_cte("t", 14)}
SELECT symbol, ts, tr AS true_range, atr FROM a
"""

def _rsi_sql(bars_sql: str) -> str:
    return f"""
WITH RECURSIVE d AS (SELECT symbol, bar_no, ts, greatest(close - lag(close) OVER w, 0) AS g,
                            greatest(lag(close) OVER w - close, 0) AS l
                     FROM ({bars_sql}) WINDOW w AS (PARTITION BY symbol ORDER BY bar_no)),
r AS (SELECT symbol, bar_no, ts, g AS ag, l AS al FROM d WHERE bar_no = 2
      UNION ALL
      SELECT d.symbol, d.bar_no, d.ts, (1 - 2 / 15.0) * r.ag + 2 / 15.0 * d.g, (1 - 2 / 15.0) * r.al + 2 / 15.0 * d.l
      FROM r JOIN d ON d.symbol = r.symbol AND d.bar_no = r.bar_no + 1)
SELECT d.symbol, d.ts, r.ag AS avg_gain, r.al AS avg_loss,
       CASE WHEN r.al <> 0 THEN 100 - 100 / (1 + r.ag / r.al) END AS rsi
FROM d LEFT JOIN r ON d.symbol = r.symbol AND d.bar_no = r.bar_no
"""


RSI_14_SQL = _rsi_sql(LOAD_BARS_SQL)

ADX_14_SQL = f"""
WITH RECURSIVE t AS {_TR},
{_atr_cte("t", 14)},
dm AS (SELECT symbol, bar_no, ts,
              greatest(high - lag(high) OVER w, 0) AS p0, greatest(lag(low) OVER w - low, 0) AS m0
       FROM ({LOAD_BARS_SQL}) WINDOW w AS (PARTITION BY symbol ORDER BY bar_no)),
dm2 AS (SELECT symbol, bar_no, ts,
               CASE WHEN p0 > 0 AND m0 > 0 AND p0 <= m0 THEN 0 ELSE p0 END AS p,
               CASE WHEN p0 > 0 AND m0 > 0 AND m0 < p0 THEN 0 ELSE m0 END AS m FROM dm),
s AS (SELECT symbol, bar_no, p AS sp, m AS sm FROM dm2 WHERE bar_no = 2
      UNION ALL
      SELECT dm2.symbol, dm2.bar_no, (1 - 1 / 14.0) * s.sp + 1 / 14.0 * dm2.p, (1 - 1 / 14.0) * s.sm + 1 / 14.0 * dm2.m
      FROM s JOIN dm2 ON dm2.symbol = s.symbol AND dm2.bar_no = s.bar_no + 1),
di AS (SELECT a.symbol, a.bar_no, a.ts, 100 * s.sp / a.atr AS plus_di, 100 * s.sm / a.atr AS minus_di
       FROM a LEFT JOIN s ON a.symbol = s.symbol AND a.bar_no = s.bar_no),
x AS (SELECT *, CASE WHEN plus_di + minus_di <> 0 THEN 100 * abs(plus_di - minus_di) / (plus_di + minus_di)
                     ELSE 0 END AS dx0 FROM di),
x2 AS (SELECT symbol, bar_no, ts, plus_di, minus_di, coalesce(dx0, 0) AS dx FROM x),
ad AS (SELECT symbol, bar_no, dx AS adx FROM x2 WHERE bar_no = 1
       UNION ALL
       SELECT x2.symbol, x2.bar_no, (1 - 1 / 14.0) * ad.adx + 1 / 14.0 * x2.dx
       FROM ad JOIN x2 ON x2.symbol = ad.symbol AND x2.bar_no = ad.bar_no + 1)
SELECT x2.symbol, x2.ts, x2.plus_di, x2.minus_di, x2.dx, ad.adx
FROM x2 JOIN ad ON x2.symbol = ad.symbol AND x2.bar_no = ad.bar_no
"""

MACD_SERIES_SQL = f"""
WITH RECURSIVE b AS ({LOAD_BARS_SQL}),
e AS (SELECT symbol, bar_no, ts, close AS f, close AS s FROM b WHERE bar_no = 1
      UNION ALL
      SELECT b.symbol, b.bar_no, b.ts, (1 - 2 / 13.0) * e.f + 2 / 13.0 * b.close, (1 - 2 / 27.0) * e.s + 2 / 27.0 * b.close
      FROM e JOIN b ON b.symbol = e.symbol AND b.bar_no = e.bar_no + 1),
m AS (SELECT symbol, bar_no, ts, f - s AS macd FROM e),
g AS (SELECT symbol, bar_no, ts, macd, macd AS sig FROM m WHERE bar_no = 1
      UNION ALL
      SELECT m.symbol, m.bar_no, m.ts, m.macd, (1 - 2 / 10.0) * g.sig + 2 / 10.0 * m.macd
      FROM g JOIN m ON m.symbol = g.symbol AND m.bar_no = g.bar_no + 1)
SELECT symbol, ts, macd, sig AS macd_signal, macd - sig AS macd_hist,
       (macd - sig) - lag(macd - sig) OVER (PARTITION BY symbol ORDER BY bar_no) AS hist_slope
FROM g
"""

BOLLINGER_BANDS_SQL = f"""
SELECT symbol, ts, CASE WHEN count(close) OVER w = 20 THEN avg(close) OVER w END AS bb_mid,
       CASE WHEN count(close) OVER w = 20 THEN stddev_samp(close) OVER w END AS bb_std,
       CASE WHEN count(close) OVER w = 20 THEN avg(close) OVER w + 2 * stddev_samp(close) OVER w END AS bb_up,
       CASE WHEN count(close) OVER w = 20 THEN avg(close) OVER w - 2 * stddev_samp(close) OVER w END AS bb_dn
FROM ({LOAD_BARS_SQL}) WINDOW w AS (PARTITION BY symbol ORDER BY bar_no ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
"""

VOLUME_SURGE_SQL = f"""
SELECT symbol, ts, vol_ma20, CASE WHEN vol_ma20 IS NOT NULL THEN volume > vol_ma20 * 1.5 END AS surge
FROM (SELECT symbol, ts, volume, CASE WHEN count(volume) OVER w = 20 THEN avg(volume) OVER w END AS vol_ma20
      FROM ({LOAD_BARS_SQL})
      WINDOW w AS (PARTITION BY symbol ORDER BY bar_no ROWS BETWEEN 19 PRECEDING AND CURRENT ROW))
"""

SUPERTREND_SQL = f"""
WITH RECURSIVE t AS {_TR}, {_atr_cte("t", 10)},
raw AS (SELECT t.symbol, t.bar_no, t.ts, t.close, (t.high + t.low) / 2 - 3 * a.atr AS ru,
               (t.high + t.low) / 2 + 3 * a.atr AS rd
        FROM t JOIN a ON t.symbol = a.symbol AND t.bar_no = a.bar_no),
st AS (SELECT symbol, bar_no, ts, close, ru AS up, rd AS dn, 1 AS trend FROM raw WHERE bar_no = 1
       UNION ALL
       SELECT raw.symbol, raw.bar_no, raw.ts, raw.close,
              CASE WHEN st.close > st.up THEN greatest(raw.ru, st.up) ELSE raw.ru END,
              CASE WHEN st.close < st.dn THEN least(raw.rd, st.dn) ELSE raw.rd END,
              CASE WHEN raw.close > st.dn THEN 1 WHEN raw.close < st.up THEN -1 ELSE st.trend END
       FROM st JOIN raw ON raw.symbol = st.symbol AND raw.bar_no = st.bar_no + 1)
SELECT symbol, ts, up AS up_band, dn AS dn_band, trend::INT AS trend,
       CASE WHEN bar_no = 1 THEN NULL WHEN trend = 1 THEN up ELSE dn END AS st_line
FROM st
"""

_TR4 = f"""(SELECT symbol, bar_no, ts, open, high, low, close, volume,
        CASE WHEN bar_no = 1 THEN high - low
             ELSE greatest(high - low, abs(high - lag(close) OVER w), abs(low - lag(close) OVER w)) END AS tr
 FROM ({RESAMPLE_BARS_4H_SQL}) WINDOW w AS (PARTITION BY symbol ORDER BY bar_no))"""

CHANDELIER_SQL = f"""
WITH RECURSIVE t AS {_TR4}, {_atr_cte("t", 22)},
lv AS (SELECT t.symbol, t.bar_no, t.ts, t.close,
              CASE WHEN count(*) OVER w = 22 THEN max(t.high) OVER w - 3 * a.atr END AS long_level,
              CASE WHEN count(*) OVER w = 22 THEN min(t.low) OVER w + 3 * a.atr END AS short_level
       FROM t JOIN a ON t.symbol = a.symbol AND t.bar_no = a.bar_no
       WINDOW w AS (PARTITION BY t.symbol ORDER BY t.bar_no ROWS BETWEEN 21 PRECEDING AND CURRENT ROW)),
tr AS (SELECT symbol, bar_no, ts, long_level, short_level,
              CASE WHEN close > long_level THEN 1 WHEN close < short_level THEN -1 ELSE 0 END AS trend
       FROM lv WHERE bar_no = 1
       UNION ALL
       SELECT lv.symbol, lv.bar_no, lv.ts, lv.long_level, lv.short_level,
              CASE WHEN lv.close > lv.long_level THEN 1 WHEN lv.close < lv.short_level THEN -1 ELSE tr.trend END
       FROM tr JOIN lv ON lv.symbol = tr.symbol AND lv.bar_no = tr.bar_no + 1)
SELECT symbol, ts, long_level, short_level, trend::INT AS trend,
       coalesce(trend - lag(trend) OVER (PARTITION BY symbol ORDER BY bar_no), 0)::INT AS flip
FROM tr
"""

RSI_LEVEL_CROSSES_SQL = f"""
WITH r AS ({RSI_14_SQL}),
c AS (SELECT symbol, ts, rsi, lag(rsi) OVER (PARTITION BY symbol ORDER BY ts) AS prev FROM r)
SELECT symbol, ts, rsi, coalesce(prev < 30 AND rsi >= 30, false) AS cross_up,
       coalesce(prev > 30 AND rsi <= 30, false) AS cross_down
FROM c WHERE coalesce(prev < 30 AND rsi >= 30, false) OR coalesce(prev > 30 AND rsi <= 30, false)
"""

TIME_FOLDS_SQL = f"""
SELECT symbol, ts, (CASE WHEN n < 4 THEN 1 ELSE least((bar_no - 1) // (n // 4), 3) + 1 END)::INT AS fold
FROM (SELECT *, count(*) OVER (PARTITION BY symbol) AS n FROM ({LOAD_BARS_SQL}))
"""

HOLDOUT_SPLIT_SQL = f"""
WITH b AS ({LOAD_BARS_SQL}),
c AS (SELECT b.symbol, b.ts AS cutoff FROM b JOIN (SELECT symbol, count(*) AS n FROM b GROUP BY 1) n
      ON b.symbol = n.symbol WHERE b.bar_no = floor(n.n * 0.75))
SELECT b.symbol, '1h' AS interval, b.ts, b.ts <= c.cutoff AS in_sample, b.ts > c.cutoff AS holdout
FROM b LEFT JOIN c USING (symbol)
UNION ALL
SELECT f.symbol, '4h', f.ts, f.ts <= c.cutoff, f.ts >= c.cutoff
FROM ({RESAMPLE_BARS_4H_SQL}) f LEFT JOIN c USING (symbol)
"""

FOLD_BARS_4H_SQL = f"""
WITH f AS ({TIME_FOLDS_SQL}),
s AS (SELECT symbol, fold, min(ts)::DATE AS d0, max(ts)::DATE AS d1 FROM f GROUP BY 1, 2)
SELECT b.symbol, b.ts, s.fold FROM ({RESAMPLE_BARS_4H_SQL}) b JOIN s
  ON b.symbol = s.symbol AND b.ts::DATE BETWEEN s.d0 AND s.d1
"""

ASOF_4H_RSI_SQL = f"""
WITH r4 AS (SELECT symbol, ts AS h4_ts, rsi AS rsi_4h, ts + INTERVAL 4 HOUR AS h4_end
            FROM ({_rsi_sql(RESAMPLE_BARS_4H_SQL)})),
b AS (SELECT symbol, ts, ts + INTERVAL 1 HOUR AS close_at FROM ({LOAD_BARS_SQL}))
SELECT b.symbol, b.ts, r4.h4_ts, r4.rsi_4h
FROM b ASOF LEFT JOIN r4 ON b.symbol = r4.symbol AND b.close_at >= r4.h4_end
"""

BAR_FEATURES_SQL = f"""
WITH f AS (SELECT b.symbol, b.ts, b.open, b.high, b.low, b.close, b.volume, ema9, ema21, ema50, ema200, atr, rsi, adx, macd,
                  macd_signal, macd_hist, hist_slope, bb_mid, bb_up, bb_dn, vol_ma20, rsi_4h
           FROM ({LOAD_BARS_SQL}) b JOIN ({EMA_SERIES_SQL}) USING (symbol, ts) JOIN ({ATR_14_SQL}) USING (symbol, ts)
           JOIN (SELECT symbol, ts, rsi FROM ({RSI_14_SQL})) USING (symbol, ts)
           JOIN (SELECT symbol, ts, adx FROM ({ADX_14_SQL})) USING (symbol, ts) JOIN ({MACD_SERIES_SQL}) USING (symbol, ts)
           JOIN ({BOLLINGER_BANDS_SQL}) USING (symbol, ts)
           JOIN (SELECT symbol, ts, vol_ma20 FROM ({VOLUME_SURGE_SQL})) USING (symbol, ts)
           JOIN (SELECT symbol, ts, rsi_4h FROM ({ASOF_4H_RSI_SQL})) USING (symbol, ts))
SELECT symbol, ts, row_number() OVER (PARTITION BY symbol ORDER BY ts)::INT AS feature_no, f.* EXCLUDE (symbol, ts) FROM f
WHERE ema200 + atr + rsi + adx + macd_signal + hist_slope + bb_mid + bb_up + bb_dn + vol_ma20 + rsi_4h IS NOT NULL
"""
