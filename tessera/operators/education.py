"""Education outcomes: joined program figures and debt, return, group and correlation summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEYS = ["institution", "cip_code", "degree_level", "year"]


def split_sources(programs: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The three separately delivered sources: debt, earnings and completions."""
    debt = programs.select("institution", "cip_code", "degree_level", "year", "median_debt")
    earn = programs.select("institution", "cip_code", "degree_level", "year", "median_earnings")
    comp = programs.select("institution", "cip_code", "degree_level", "year", "graduates", "unemployed",
                           "institution_type")
    return debt, earn, comp


def normalize_keys(df: DataFrame) -> DataFrame:
    """Trim and lower-case the text keys; rows with a NULL key are dropped."""
    out = df
    for c in ("institution", "cip_code", "degree_level"):
        out = out.withColumn(c, F.lower(F.trim(c)))
    return out.dropna(subset=KEYS)


def join_outcomes(debt: DataFrame, earnings: DataFrame, completions: DataFrame) -> DataFrame:
    """Inner join of the three sources on the normalised program keys."""
    j = normalize_keys(completions).join(normalize_keys(debt), KEYS).join(normalize_keys(earnings), KEYS)
    return j.select(*KEYS, "institution_type", "graduates", "unemployed", "median_debt", "median_earnings")


def _wmean(value: str, weight: str = "graduates", where=None):
    cond = F.col(value).isNotNull() if where is None else where
    num = F.sum(F.when(cond, F.col(value) * F.col(weight)))
    den = F.sum(F.when(cond, F.col(weight)))
    return F.try_divide(num, den.cast("double"))


def debt_trend(outcomes: DataFrame) -> DataFrame:
    """Graduate-weighted debt per borrower by year and its change from the previous year present.

    The yearly series is an aggregate (one row per year), so the ordered lag
    runs over a handful of rows.
    """
    y = outcomes.where(F.col("median_debt").isNotNull()).groupBy("year").agg(
        _wmean("median_debt").alias("debt_per_borrower"))
    prev = F.lag("debt_per_borrower").over(Window.orderBy("year"))
    return y.select("year", "debt_per_borrower", (F.col("debt_per_borrower") - prev).alias("change"),
                    ((F.col("debt_per_borrower") - prev) / prev * 100).alias("change_pct"))


def wage_to_debt(outcomes: DataFrame) -> DataFrame:
    """Earnings over debt per program code, dense-ranked from highest and lowest return."""
    ok = outcomes.where(F.col("median_debt").isNotNull() & F.col("median_earnings").isNotNull()
                        & (F.col("median_debt") > 0))
    g = ok.groupBy("cip_code").agg(F.sum("graduates").cast("long").alias("graduates"),
                                   _wmean("median_earnings").alias("earnings"),
                                   _wmean("median_debt").alias("debt"))
    g = g.withColumn("wage_to_debt", F.try_divide(F.col("earnings"), F.col("debt")))
    return g.select("*", F.dense_rank().over(Window.orderBy(F.col("wage_to_debt").desc())).cast("int").alias("rank_high"),
                    F.dense_rank().over(Window.orderBy(F.col("wage_to_debt").asc())).cast("int").alias("rank_low"))


def outcomes_by_group(outcomes: DataFrame) -> DataFrame:
    """Unemployment, earnings and debt by degree level and by institution type."""
    long = outcomes.select(F.explode(F.array(
        F.struct(F.lit("degree_level").alias("dimension"), F.col("degree_level").alias("value")),
        F.struct(F.lit("institution_type").alias("dimension"), F.col("institution_type").alias("value")))).alias("g"),
        "graduates", "unemployed", "median_earnings", "median_debt").select("g.*", "graduates", "unemployed",
                                                                            "median_earnings", "median_debt")
    has_u = F.col("unemployed").isNotNull()
    return long.groupBy("dimension", "value").agg(
        F.sum("graduates").cast("long").alias("graduates"),
        F.try_divide(F.sum(F.when(has_u, F.col("unemployed"))).cast("double"),
                     F.sum(F.when(has_u, F.col("graduates"))).cast("double")).alias("unemployment_rate"),
        _wmean("median_earnings").alias("earnings"), _wmean("median_debt").alias("debt"))


def outcome_correlations(outcomes: DataFrame, returns: DataFrame) -> DataFrame:
    """Debt against earnings over programs, and popularity against return over program codes."""
    a = outcomes.where(F.col("median_debt").isNotNull() & F.col("median_earnings").isNotNull()).agg(
        F.count(F.lit(1)).alias("n"), F.corr("median_debt", "median_earnings").alias("correlation"),
        F.regr_slope("median_earnings", "median_debt").alias("slope"))
    b = returns.where(F.col("graduates").isNotNull() & F.col("wage_to_debt").isNotNull()).agg(
        F.count(F.lit(1)).alias("n"), F.corr("graduates", "wage_to_debt").alias("correlation"),
        F.regr_slope("wage_to_debt", "graduates").alias("slope"))
    return a.select(F.lit("debt_vs_earnings").alias("pair"), "n", "correlation", "slope").unionByName(
        b.select(F.lit("popularity_vs_return").alias("pair"), "n", "correlation", "slope"))
