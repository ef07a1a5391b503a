"""Queries over match staging as it is (no quality gates): long form, totals, tables, recent
results, season summaries and derived ratings. Each takes ``(spark, data_dir)`` and returns a
lazy DataFrame over ``<data_dir>/staged_matches.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leaguelens.operators import league
from leaguelens.operators.quality import quality_gates
from leaguelens.sources.tables import read_table


def staged(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "staged_matches")


def team_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both team views of every staged row, with points."""
    return league.team_results(staged(spark, data_dir)).select(
        "match_id", "league_id", "team", "gf", "ga", "is_home", "pts"
    )


def league_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Played, won, drawn, lost, goal difference and points per league and team."""
    return league.league_totals(staged(spark, data_dir))


def league_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The computed league table of every league."""
    return league.league_table(staged(spark, data_dir))


def recent_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 latest matches of each league."""
    return league.recent_matches(staged(spark, data_dir), n=20)


def season_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored matches, goals, results and teams per league and season."""
    return league.season_summary(staged(spark, data_dir))


def derive_team_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ratings model's per-team numbers derived from results."""
    return league.derive_team_ratings(staged(spark, data_dir))


# Expected-result SQL (DuckDB dialect) stating what the queries above return, over views named after
# the tables. The test suite compares each query with its statement.

_TEAM_ROWS_SQL = """
WITH tr AS (
  SELECT match_id, league_id, home_team AS team, home_goals AS gf, away_goals AS ga,
         TRUE AS is_home FROM staged_matches
  UNION ALL
  SELECT match_id, league_id, away_team, away_goals, home_goals, FALSE FROM staged_matches
), pr AS (
  SELECT *, CAST(CASE WHEN gf > ga THEN 3 WHEN gf = ga THEN 1 ELSE 0 END AS INTEGER) AS pts
  FROM tr
)"""

_TOTALS_SQL = _TEAM_ROWS_SQL + """, tot AS (
  SELECT league_id, team, count(*) AS p,
         count(*) FILTER (WHERE pts = 3) AS w,
         count(*) FILTER (WHERE pts = 1) AS d,
         count(*) FILTER (WHERE pts = 0) AS l,
         CAST(sum(gf) - sum(ga) AS BIGINT) AS gd,
         CAST(sum(pts) AS BIGINT) AS pts
  FROM pr GROUP BY league_id, team
)"""

TEAM_RESULTS_SQL = _TEAM_ROWS_SQL + """
SELECT match_id, league_id, team, gf, ga, is_home, pts FROM pr"""

LEAGUE_TOTALS_SQL = _TOTALS_SQL + """
SELECT league_id, team, p, w, d, l, gd, pts FROM tot"""

LEAGUE_TABLE_SQL = _TOTALS_SQL + """
SELECT league_id,
       CAST(row_number() OVER (PARTITION BY league_id
            ORDER BY pts DESC, gd DESC NULLS FIRST, team ASC NULLS LAST) AS BIGINT) AS pos,
       team, p, w, d, l,
       CASE WHEN gd >= 0 THEN '+' || CAST(gd AS VARCHAR)
            WHEN gd < 0 THEN CAST(gd AS VARCHAR) ELSE '' END AS gd,
       pts
FROM tot"""

RECENT_MATCHES_SQL = """
SELECT league_id, CAST(n AS INTEGER) AS n, match_id AS id,
       strftime(match_date, '%Y-%m-%d') AS date, home_team AS home, away_team AS away,
       home_goals AS hg, away_goals AS ag
FROM (
  SELECT *, row_number() OVER (PARTITION BY league_id
            ORDER BY match_date DESC NULLS FIRST, match_id ASC,
                     home_goals ASC NULLS FIRST, away_goals ASC NULLS FIRST) AS n
  FROM staged_matches
) WHERE n <= 20"""

SEASON_SUMMARY_SQL = """
WITH r AS (
  SELECT DISTINCT * FROM staged_matches
  WHERE match_date IS NOT NULL AND home_goals >= 0 AND away_goals >= 0
), s AS (
  SELECT *, CAST(CASE WHEN month(match_date) >= 7 THEN year(match_date)
                      ELSE year(match_date) - 1 END AS INTEGER) AS season FROM r
), t AS (
  SELECT league_id, season, count(DISTINCT team) AS teams FROM (
    SELECT league_id, season, home_team AS team FROM s
    UNION ALL SELECT league_id, season, away_team FROM s) WHERE team IS NOT NULL
  GROUP BY ALL
)
SELECT s.league_id, s.season, count(*) AS matches,
       CAST(sum(home_goals + away_goals) AS BIGINT) AS goals,
       count(*) FILTER (WHERE home_goals > away_goals) AS home_wins,
       count(*) FILTER (WHERE home_goals = away_goals) AS draws,
       count(*) FILTER (WHERE home_goals < away_goals) AS away_wins,
       CAST(sum(home_goals + away_goals) AS DOUBLE) / count(*) AS avg_goals,
       CAST(coalesce(any_value(t.teams), 0) AS BIGINT) AS teams
FROM s LEFT JOIN t ON s.league_id IS NOT DISTINCT FROM t.league_id AND s.season = t.season
GROUP BY s.league_id, s.season"""

DERIVE_TEAM_RATINGS_SQL = _TEAM_ROWS_SQL + """
SELECT team,
       avg(gf) FILTER (WHERE is_home) AS home_goals_avg,
       avg(gf) FILTER (WHERE NOT is_home) AS away_goals_avg,
       avg(CASE WHEN gf > ga THEN 1.0 ELSE 0.0 END) FILTER (WHERE is_home) AS home_win_rate,
       avg(CASE WHEN gf > ga THEN 1.0 ELSE 0.0 END) FILTER (WHERE NOT is_home) AS away_win_rate
FROM pr WHERE gf IS NOT NULL AND ga IS NOT NULL AND team IS NOT NULL
GROUP BY team"""


def head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Head-to-head records of every pair of teams over clean matches."""
    return league.head_to_head(quality_gates(staged(spark, data_dir)))


def team_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each team's last five results over clean matches, as a W/D/L string."""
    return league.team_form(quality_gates(staged(spark, data_dir)))

_CLEAN_LONG_SQL = """
WITH one AS (
  SELECT * FROM staged_matches
  QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY league_id NULLS FIRST,
    home_team NULLS FIRST, away_team NULLS FIRST, home_goals NULLS FIRST,
    away_goals NULLS FIRST, match_date NULLS FIRST) = 1
), clean AS (
  SELECT * FROM one
  WHERE match_id IS NOT NULL AND home_team IS NOT NULL AND away_team IS NOT NULL
    AND match_date IS NOT NULL AND home_goals >= 0 AND away_goals >= 0
)"""

HEAD_TO_HEAD_SQL = _CLEAN_LONG_SQL + """, p AS (
  SELECT least(home_team, away_team) AS team_a, greatest(home_team, away_team) AS team_b,
    CASE WHEN home_team <= away_team THEN home_goals ELSE away_goals END AS ga,
    CASE WHEN home_team <= away_team THEN away_goals ELSE home_goals END AS gb
  FROM clean WHERE home_team <> away_team
)
SELECT team_a, team_b, count(*) AS matches,
  count(*) FILTER (WHERE ga > gb) AS a_wins, count(*) FILTER (WHERE ga < gb) AS b_wins,
  count(*) FILTER (WHERE ga = gb) AS draws,
  CAST(sum(ga) AS BIGINT) AS a_goals, CAST(sum(gb) AS BIGINT) AS b_goals
FROM p GROUP BY team_a, team_b"""

TEAM_FORM_SQL = _CLEAN_LONG_SQL + """, tr AS (
  SELECT match_id, match_date, home_team AS team, home_goals AS gf, away_goals AS ga FROM clean
  UNION ALL
  SELECT match_id, match_date, away_team, away_goals, home_goals FROM clean
), last5 AS (
  SELECT *, CASE WHEN gf > ga THEN 'W' WHEN gf = ga THEN 'D' ELSE 'L' END AS r,
    CASE WHEN gf > ga THEN 3 WHEN gf = ga THEN 1 ELSE 0 END AS pts
  FROM tr
  QUALIFY row_number() OVER (PARTITION BY team ORDER BY match_date DESC, match_id DESC) <= 5
)
SELECT team, string_agg(r, '' ORDER BY match_date, match_id) AS form, count(*) AS matches,
  CAST(sum(pts) AS BIGINT) AS points
FROM last5 GROUP BY team"""
