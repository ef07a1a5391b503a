"""Queries over standings and scorer staging: the official table, the official-or-computed
table, reconciliation against results, and scorer rankings. Each takes ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leaguelens.operators import standings
from leaguelens.plans import feeds as feed_plans
from leaguelens.sources.tables import read_table


def official_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed's own league table in rank order."""
    staging = feed_plans.standings_staging(spark, data_dir)
    return standings.official_standings(staging).orderBy(
        F.col("pos").asc_nulls_last(), F.col("team").asc_nulls_last()
    )


def standings_with_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per league, the official standings where there are any, else the computed table."""
    return standings.standings_with_fallback(
        feed_plans.standings_staging(spark, data_dir),
        read_table(spark, data_dir, "staged_matches"),
    )


def standings_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Official standings lines against totals computed from scored matches."""
    return standings.standings_reconciliation(
        feed_plans.standings_staging(spark, data_dir),
        read_table(spark, data_dir, "staged_matches"),
    )


def rank_scorers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every staged player numbered by goals, then assists."""
    return standings.rank_scorers(feed_plans.scorers_staging(spark, data_dir))


def top_scorers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best-ranked scorers over all leagues."""
    return standings.top_scorers(feed_plans.scorers_staging(spark, data_dir), n=10)


def top_scorers_by_league(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best-ranked scorers of each league."""
    return standings.top_scorers(
        feed_plans.scorers_staging(spark, data_dir), n=10, by=("league_id",)
    )


# Expected-result SQL (DuckDB dialect): standings staging as read by the feed statements,
# joined with the computed tables of match staging.

def _with_match_totals(sql: str) -> str:
    from leaguelens.plans.matches import _TOTALS_SQL

    return sql + ", " + _TOTALS_SQL.split("WITH ", 1)[1]


def _official_then_computed() -> str:
    from leaguelens.plans.feeds import _STANDING_ENTRIES_SQL

    return _with_match_totals(_STANDING_ENTRIES_SQL) + """, computed AS (
  SELECT league_id,
    row_number() OVER (PARTITION BY league_id
                       ORDER BY pts DESC, gd DESC NULLS FIRST, team ASC NULLS LAST) AS pos,
    team, p, w, d, l, gd, pts
  FROM tot
), official AS (
  SELECT league_id, rank AS pos, team_name AS team, played AS p, wins AS w, draws AS d,
    losses AS l, goal_diff AS gd, points AS pts
  FROM staged
)"""


STANDINGS_WITH_FALLBACK_SQL = _official_then_computed() + """, both_tables AS (
  SELECT league_id, 'official' AS source, pos, team, p, w, d, l, gd, pts FROM official
  UNION ALL
  SELECT league_id, 'computed', pos, team, p, w, d, l, gd, pts FROM computed c
  WHERE NOT EXISTS (SELECT 1 FROM official o
                    WHERE o.league_id IS NOT DISTINCT FROM c.league_id)
)
SELECT league_id, source, CAST(pos AS BIGINT) AS pos, team, CAST(p AS BIGINT) AS p,
  CAST(w AS BIGINT) AS w, CAST(d AS BIGINT) AS d, CAST(l AS BIGINT) AS l,
  CASE WHEN gd >= 0 THEN '+' || CAST(gd AS VARCHAR)
       WHEN gd < 0 THEN CAST(gd AS VARCHAR) ELSE '' END AS gd,
  CAST(pts AS BIGINT) AS pts
FROM both_tables"""


def _reconciliation() -> str:
    from leaguelens.plans.feeds import _STANDING_ENTRIES_SQL

    return _STANDING_ENTRIES_SQL + """, long AS (
  SELECT league_id, match_date, home_team AS team, home_goals AS gf, away_goals AS ga
  FROM staged_matches
  UNION ALL
  SELECT league_id, match_date, away_team, away_goals, home_goals FROM staged_matches
), comp AS (
  SELECT s.team_name, count(*) AS n,
    sum(CASE WHEN gf > ga THEN 3 WHEN gf = ga THEN 1 ELSE 0 END) AS pts, sum(gf - ga) AS gd
  FROM staged s JOIN long l
    ON l.league_id = s.league_id AND l.team = s.team_name AND l.gf IS NOT NULL
   AND l.ga IS NOT NULL AND l.match_date < CAST(s.snapshot_date AS TIMESTAMP)
  GROUP BY s.team_name
)"""


STANDINGS_RECONCILIATION_SQL = _reconciliation() + """
SELECT s.team_name, s.league_id, s.snapshot_date, s.played AS official_played,
  CAST(coalesce(c.n, 0) AS BIGINT) AS computed_played, s.points AS official_points,
  CAST(coalesce(c.pts, 0) AS BIGINT) AS computed_points, s.goal_diff AS official_goal_diff,
  CAST(coalesce(c.gd, 0) AS BIGINT) AS computed_goal_diff,
  coalesce(s.played = coalesce(c.n, 0) AND s.points = coalesce(c.pts, 0)
           AND s.goal_diff = coalesce(c.gd, 0), FALSE) AS agree
FROM staged s LEFT JOIN comp c USING (team_name)"""
