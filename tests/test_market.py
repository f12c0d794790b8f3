import pytest

from tessera.plans import market
from tests.oracle import assert_same

CASES = [
    ("load_bars", market.LOAD_BARS_SQL),
    ("resample_bars_4h", market.RESAMPLE_BARS_4H_SQL),
    ("bar_returns", market.BAR_RETURNS_SQL),
    ("ema_series", market.EMA_SERIES_SQL),
    ("atr_14", market.ATR_14_SQL),
    ("rsi_14", market.RSI_14_SQL),
    ("adx_14", market.ADX_14_SQL),
    ("macd_series", market.MACD_SERIES_SQL),
    ("bollinger_bands", market.BOLLINGER_BANDS_SQL),
    ("volume_surge", market.VOLUME_SURGE_SQL),
    ("supertrend", market.SUPERTREND_SQL),
    ("chandelier", market.CHANDELIER_SQL),
    ("rsi_level_crosses", market.RSI_LEVEL_CROSSES_SQL),
    ("asof_4h_rsi", market.ASOF_4H_RSI_SQL),
    ("time_folds", market.TIME_FOLDS_SQL),
    ("holdout_split", market.HOLDOUT_SPLIT_SQL),
    ("fold_bars_4h", market.FOLD_BARS_4H_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_matches_sql(spark, name, sql, which, sf001, odd):
    root = sf001 if which == "sf0.01" else odd
    assert_same(getattr(market, name)(spark, root), root, sql, rel=1e-6)
