"""Queries over the star schema built from match staging: gates, dimensions, facts, the
incremental delta, consistency checks and the warehouse summary. Each takes
``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leaguelens.operators import feeds, staging, star
from leaguelens.operators.quality import quality_gates
from leaguelens.plans import feeds as feed_plans
from leaguelens.schemas import FACT_COLUMNS
from leaguelens.sources.tables import read_table


def clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality_gates(read_table(spark, data_dir, "staged_matches"))


def clean_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging after the quality gates: one row per match, complete, non-negative scores."""
    return clean(spark, data_dir)


def dim_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Team dimension: distinct clean team names with hash-based surrogate ids."""
    return star.dim_teams(clean(spark, data_dir))


def dim_leagues(spark: SparkSession, data_dir: str) -> DataFrame:
    """League dimension: distinct clean league ids, null included."""
    return star.dim_leagues(clean(spark, data_dir))


def dim_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date dimension: distinct clean match dates with key and calendar parts."""
    return star.dim_dates(clean(spark, data_dir))


def fact_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidate facts of every clean match, stored already or not."""
    return star.fact_matches(clean(spark, data_dir))


def stored_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored fact table; an absent table reads as empty, any other failure raises."""
    return read_table(spark, data_dir, "match_facts", missing_ok=True)


def new_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidate facts whose match id is not in the stored fact table."""
    return star.new_facts(fact_matches(spark, data_dir), stored_facts(spark, data_dir))


def build_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact table after an incremental build: stored facts unchanged plus the delta."""
    stored = stored_facts(spark, data_dir)
    delta = star.new_facts(fact_matches(spark, data_dir), stored)
    return stored.select(*FACT_COLUMNS).unionByName(delta)


def team_id_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Team ids shared by several distinct staged names."""
    return star.team_id_collisions(read_table(spark, data_dir, "staged_matches"))


def orphan_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored facts whose match no longer appears in staging."""
    return star.orphan_facts(
        stored_facts(spark, data_dir), read_table(spark, data_dir, "staged_matches")
    )


def warehouse_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of the staging, dimension and fact tables, and whether facts exist."""
    c = clean(spark, data_dir)
    # staging holds one row per accepted key, so counting distinct keys counts its rows
    # without building the merged rows
    standings_keys = feeds.flatten_standings(
        staging.standing_entries(feed_plans.standing_files(spark, data_dir))
    ).select("team_name").distinct()
    scorer_keys = feeds.flatten_scorers(feed_plans.scorer_versions(spark, data_dir)).select(
        "player_id"
    ).distinct()
    return star.warehouse_summary({
        "raw_matches": read_table(spark, data_dir, "staged_matches"),
        "raw_standings": standings_keys,
        "raw_topscorers": scorer_keys,
        "dim_teams": star.dim_teams(c),
        "dim_leagues": star.dim_leagues(c),
        "dim_dates": star.dim_dates(c),
        "fact_matches": stored_facts(spark, data_dir),
    })


# Expected-result SQL (DuckDB dialect) for the parts that are fixed whatever copy of a repeated match
# the gates keep: orphan facts and the candidate facts of matches whose copies are identical.

ORPHAN_FACTS_SQL = """
SELECT * FROM match_facts f
WHERE NOT EXISTS (SELECT 1 FROM staged_matches s WHERE s.match_id = f.match_id)"""

# The gates keep, of a repeated match id, its smallest row comparing all columns in order with
# nulls first; the statements below make the same choice.
CLEAN_ROWS_SQL = """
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

CLEAN_MATCHES_SQL = CLEAN_ROWS_SQL + """
SELECT * FROM clean"""

DIM_LEAGUES_SQL = CLEAN_ROWS_SQL + """
SELECT DISTINCT league_id FROM clean"""

DIM_DATES_SQL = CLEAN_ROWS_SQL + """
SELECT DISTINCT CAST(match_date AS DATE) AS pure_date,
  CAST(strftime(match_date, '%Y%m%d') AS INTEGER) AS date_id,
  CAST(year(match_date) AS INTEGER) AS year, CAST(month(match_date) AS INTEGER) AS month,
  CAST(day(match_date) AS INTEGER) AS day, CAST(dayofweek(match_date) + 1 AS INTEGER) AS weekday
FROM clean"""
