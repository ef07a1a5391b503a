"""Analytical queries beyond the fixed tables: the form model's backtest, distribution and
coverage sketches, Elo ratings and a learned outcome model. Each takes ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leaguelens.operators import backtest, clubs, form, learn, names, predict, ratings, seasons, simulate, sketches, strengths
from leaguelens.sources.tables import read_table


def _staged(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "staged_matches")


def predictor_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each past match predicted by the form model from earlier rows only."""
    return backtest.predictor_backtest(_staged(spark, data_dir))


def approx_goal_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of goals per match, per league."""
    return sketches.goal_quantiles(_staged(spark, data_dir))


def approx_distinct_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct teams and players per league."""
    return sketches.distinct_teams_and_players(
        _staged(spark, data_dir), read_table(spark, data_dir, "scorer_snapshots")
    )


def elo_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Elo ratings of every team over all scored matches in kick-off order, ranked."""
    return ratings.elo_ratings(seasons.distinct_matches(_staged(spark, data_dir)))


def elo_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome chances from Elo ratings for every staged fixture that has no score yet."""
    staged = _staged(spark, data_dir)
    return ratings.elo_predictions(predict.unplayed_fixtures(staged), ratings.elo_history(seasons.distinct_matches(staged)).ratings)


def compare_predictors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The form model against the Elo model on past matches."""
    return backtest.compare_predictors(_staged(spark, data_dir))


def standings_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each team's league position after every matchday of every season."""
    return seasons.standings_history(_staged(spark, data_dir))


def simulate_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected final points and the chance of finishing first, from the form model's chances."""
    staged = _staged(spark, data_dir)
    profiles = form.team_profiles(staged)
    return simulate.simulate_season(staged, lambda matches: predict.predict_form(predict.resolve_form(matches, profiles)))


def suggest_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """The known team most likely meant by each unknown name in prediction requests."""
    return names.suggest_teams(read_table(spark, data_dir, "prediction_requests"), form.eligible_teams(_staged(spark, data_dir)))


def team_strengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attack and defence of every team from all scored matches."""
    return strengths.team_strengths(seasons.distinct_matches(_staged(spark, data_dir)))


def unify_team_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every team name in the feeds and tables with the club it means."""
    staged = _staged(spark, data_dir)
    snapshots = (read_table(spark, data_dir, f"{feed}_snapshots") for feed in ("fixture", "standing", "scorer"))
    return clubs.unify_names(clubs.team_mentions(
        *snapshots, staged.selectExpr("explode(array(home_team, away_team)) AS name"),
        read_table(spark, data_dir, "team_ratings").selectExpr("team AS name")))


def outcome_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learned outcome probabilities for every profiled match, with a held-out split."""
    return learn.outcome_model(_staged(spark, data_dir))


def _backtest_sql() -> str:
    from leaguelens.operators import predict
    from leaguelens.plans.form import _MODEL_COLUMNS_SQL, _model_sql, _ratio_sql

    def venue(prefix: str, flag: str) -> str:
        return (
            f"count(t.is_home) FILTER (WHERE {flag}) AS {prefix}p, "
            f"count(t.is_home) FILTER (WHERE {flag} AND t.gf > t.ga) AS {prefix}w, "
            f"CAST(sum(t.gf) FILTER (WHERE {flag}) AS BIGINT) AS {prefix}s, "
            f"count(t.gf) FILTER (WHERE {flag}) AS {prefix}n"
        )

    return f"""
WITH tr AS (
  SELECT match_date, home_team AS team, home_goals AS gf, away_goals AS ga, TRUE AS is_home
  FROM staged_matches
  UNION ALL
  SELECT match_date, away_team, away_goals, home_goals, FALSE FROM staged_matches
), m AS (
  SELECT DISTINCT * FROM staged_matches
  WHERE match_id IS NOT NULL AND home_team IS NOT NULL AND away_team IS NOT NULL
    AND match_date IS NOT NULL AND home_goals >= 0 AND away_goals >= 0
), k AS (
  SELECT home_team AS team, match_date FROM m UNION SELECT away_team, match_date FROM m
), counts AS (
  SELECT k.team, k.match_date, {venue('home_', 't.is_home')}, {venue('away_', 'NOT t.is_home')}
  FROM k LEFT JOIN tr t ON t.team = k.team AND t.match_date < k.match_date
  GROUP BY k.team, k.match_date
), prof AS (
  SELECT team, match_date, home_p >= 5 OR away_p >= 5 AS profiled,
    coalesce(nullif(CASE WHEN home_p >= 5 THEN {_ratio_sql('home_w', 'home_p', 4)} END, 0),
             0.33) AS hw,
    coalesce(nullif(CASE WHEN home_p >= 5 THEN {_ratio_sql('home_s', 'home_n', 3)} END, 0),
             1.0) AS hg,
    coalesce(nullif(CASE WHEN away_p >= 5 THEN {_ratio_sql('away_w', 'away_p', 4)} END, 0),
             0.25) AS aw,
    coalesce(nullif(CASE WHEN away_p >= 5 THEN {_ratio_sql('away_s', 'away_n', 3)} END, 0),
             1.0) AS ag
  FROM counts
), r AS (
  SELECT m.match_id, m.home_team, m.away_team, m.match_date, m.home_goals, m.away_goals,
    CASE WHEN m.home_team = m.away_team THEN 'same_team'
         WHEN NOT coalesce(h.profiled, FALSE) THEN 'unknown_home'
         WHEN NOT coalesce(a.profiled, FALSE) THEN 'unknown_away' ELSE 'ok' END AS status,
    h.hw AS hw, h.hg AS hg, a.aw AS aw, a.ag AS ag
  FROM m LEFT JOIN prof h ON h.team = m.home_team AND h.match_date = m.match_date
         LEFT JOIN prof a ON a.team = m.away_team AND a.match_date = m.match_date
)""" + _model_sql(predict.FORM, "hw,hg", "aw,ag", None, None) + """, o AS (
  SELECT match_id, home_team, away_team, match_date, status,""" + _MODEL_COLUMNS_SQL + """,
    CASE WHEN home_goals > away_goals THEN 'home_win'
         WHEN home_goals = away_goals THEN 'draw' ELSE 'away_win' END AS actual
  FROM n
)
SELECT match_id, home_team, away_team, match_date, status, outcome, confidence, actual,
  CASE WHEN status = 'ok' THEN outcome = actual END AS correct
FROM o"""


# Expected-result SQL (DuckDB dialect): each match's profiles from strictly earlier rows.
PREDICTOR_BACKTEST_SQL = _backtest_sql()
