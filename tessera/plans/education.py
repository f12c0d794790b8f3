"""Education queries: joined program outcomes and their dashboard summaries."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tessera.operators import education as ed
from tessera.session import checkpointed, new_run_dir
from tessera.sources import publish_version, read_table, table_counts


def join_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Debt, earnings and completion figures joined on the normalised program keys."""
    return ed.join_outcomes(*ed.split_sources(read_table(spark, root, "programs")))


def debt_trend(spark: SparkSession, root: str) -> DataFrame:
    """Graduate-weighted debt per borrower by year and its change."""
    return ed.debt_trend(join_outcomes(spark, root))


def wage_to_debt(spark: SparkSession, root: str) -> DataFrame:
    """Earnings relative to debt per program code, ranked."""
    return ed.wage_to_debt(join_outcomes(spark, root))


def outcomes_by_group(spark: SparkSession, root: str) -> DataFrame:
    """Unemployment, earnings and debt by degree level and institution type."""
    return ed.outcomes_by_group(join_outcomes(spark, root))


def outcome_correlations(spark: SparkSession, root: str) -> DataFrame:
    """Debt against earnings and popularity against return."""
    j = join_outcomes(spark, root)
    return ed.outcome_correlations(j, ed.wage_to_debt(j))


def education_outcomes_refresh(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write the joined outcomes and the four summaries as tables; return their row and column counts.

    The joined table is written first and the summaries are computed from
    the written copy. Each run writes a new version under ``out_dir`` and
    publishes it at its end, so a rerun replaces what ``current_version``
    names and never touches tables that readers may hold.
    """
    base = out_dir or new_run_dir(spark, "education_outcomes")
    out = f"{base.rstrip('/')}/version={uuid.uuid4().hex}"
    join_outcomes(spark, root).write.mode("errorifexists").parquet(f"{out}/join_outcomes")
    j = spark.read.parquet(f"{out}/join_outcomes")
    returns = ed.wage_to_debt(j)
    tables = {"debt_trend": ed.debt_trend(j), "wage_to_debt": returns,
              "outcomes_by_group": ed.outcomes_by_group(j),
              "outcome_correlations": ed.outcome_correlations(j, returns)}
    for name, df in tables.items():
        df.write.mode("errorifexists").parquet(f"{out}/{name}")
    names = ["join_outcomes", *tables]
    counts = checkpointed(table_counts(spark, [(n, f"{out}/{n}") for n in names]))
    publish_version(spark, base, out)
    return counts


# ---------------------------------------------------------------- DuckDB statements of the results

JOIN_OUTCOMES_SQL = """
WITH n AS (SELECT lower(trim(institution)) AS institution, lower(trim(cip_code)) AS cip_code,
                  lower(trim(degree_level)) AS degree_level, year, institution_type, graduates, unemployed,
                  median_debt, median_earnings FROM programs),
k AS (SELECT * FROM n WHERE institution IS NOT NULL AND cip_code IS NOT NULL AND degree_level IS NOT NULL
      AND year IS NOT NULL)
SELECT c.institution, c.cip_code, c.degree_level, c.year, c.institution_type, c.graduates, c.unemployed,
       d.median_debt, e.median_earnings
FROM k c JOIN k d USING (institution, cip_code, degree_level, year) JOIN k e USING (institution, cip_code, degree_level, year)
"""

DEBT_TREND_SQL = f"""
WITH y AS (SELECT year, sum(median_debt * graduates) / sum(graduates)::DOUBLE AS debt_per_borrower
           FROM ({JOIN_OUTCOMES_SQL}) WHERE median_debt IS NOT NULL GROUP BY year)
SELECT year, debt_per_borrower, debt_per_borrower - lag(debt_per_borrower) OVER (ORDER BY year) AS change,
       (debt_per_borrower - lag(debt_per_borrower) OVER (ORDER BY year)) / lag(debt_per_borrower) OVER (ORDER BY year) * 100
         AS change_pct
FROM y
"""

WAGE_TO_DEBT_SQL = f"""
WITH g AS (SELECT cip_code, sum(graduates)::BIGINT AS graduates,
                  sum(median_earnings * graduates) / sum(graduates)::DOUBLE AS earnings,
                  sum(median_debt * graduates) / sum(graduates)::DOUBLE AS debt
           FROM ({JOIN_OUTCOMES_SQL})
           WHERE median_debt IS NOT NULL AND median_earnings IS NOT NULL AND median_debt > 0 GROUP BY cip_code),
r AS (SELECT *, earnings / debt AS wage_to_debt FROM g)
SELECT *, (dense_rank() OVER (ORDER BY wage_to_debt DESC))::INT AS rank_high,
       (dense_rank() OVER (ORDER BY wage_to_debt ASC))::INT AS rank_low
FROM r
"""

OUTCOMES_BY_GROUP_SQL = f"""
WITH j AS ({JOIN_OUTCOMES_SQL}),
l AS (SELECT 'degree_level' AS dimension, degree_level AS value, * FROM j
      UNION ALL SELECT 'institution_type', institution_type, * FROM j)
SELECT dimension, value, sum(graduates)::BIGINT AS graduates,
       sum(unemployed) FILTER (WHERE unemployed IS NOT NULL)::DOUBLE
         / sum(graduates) FILTER (WHERE unemployed IS NOT NULL) AS unemployment_rate,
       sum(median_earnings * graduates) FILTER (WHERE median_earnings IS NOT NULL)
         / sum(graduates) FILTER (WHERE median_earnings IS NOT NULL)::DOUBLE AS earnings,
       sum(median_debt * graduates) FILTER (WHERE median_debt IS NOT NULL)
         / sum(graduates) FILTER (WHERE median_debt IS NOT NULL)::DOUBLE AS debt
FROM l GROUP BY dimension, value
"""

OUTCOME_CORRELATIONS_SQL = f"""
SELECT 'debt_vs_earnings' AS pair, count(*) AS n, corr(median_debt, median_earnings) AS correlation,
       regr_slope(median_earnings, median_debt) AS slope
FROM ({JOIN_OUTCOMES_SQL}) WHERE median_debt IS NOT NULL AND median_earnings IS NOT NULL
UNION ALL
SELECT 'popularity_vs_return', count(*), corr(graduates, wage_to_debt), regr_slope(wage_to_debt, graduates)
FROM ({WAGE_TO_DEBT_SQL}) WHERE graduates IS NOT NULL AND wage_to_debt IS NOT NULL
"""

EDUCATION_OUTCOMES_REFRESH_SQL = f"""
SELECT 'join_outcomes' AS table_name, (SELECT count(*) FROM ({JOIN_OUTCOMES_SQL})) AS row_count, 9 AS column_count
UNION ALL SELECT 'debt_trend', (SELECT count(*) FROM ({DEBT_TREND_SQL})), 4
UNION ALL SELECT 'wage_to_debt', (SELECT count(*) FROM ({WAGE_TO_DEBT_SQL})), 7
UNION ALL SELECT 'outcomes_by_group', (SELECT count(*) FROM ({OUTCOMES_BY_GROUP_SQL})), 6
UNION ALL SELECT 'outcome_correlations', (SELECT count(*) FROM ({OUTCOME_CORRELATIONS_SQL})), 4
"""
