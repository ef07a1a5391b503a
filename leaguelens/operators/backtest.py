"""Point-in-time form profiles and the form model's backtest.

For each match the profiles use only staged rows with an earlier kick-off. Each team's venue
counts are accumulated over time in two levels, so no single window holds a team's whole
history: month totals are summed over earlier months (one row per team and month), and rows
within the month are summed by a window over (team, month).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leaguelens.operators import form, predict, ratings
from leaguelens.operators.league import team_results
from leaguelens.operators.seasons import distinct_matches

COUNT_COLUMNS = [
    "home_played", "home_wins", "home_sum_gf", "home_n_gf",
    "away_played", "away_wins", "away_sum_gf", "away_n_gf",
]


def counts_before(matches: DataFrame) -> DataFrame:
    """Per team and kick-off time, the venue counts of all of the team's rows strictly
    earlier (repeats counted); one row per (team, match_date) the team played at."""
    tr = team_results(matches, keep=("match_date",)).filter(
        F.col("match_date").isNotNull() & F.col("team").isNotNull()
    )
    per_ts = form.venue_counts(tr, by=("match_date",)).withColumn(
        "month", F.date_trunc("month", F.col("match_date"))
    )
    per_month = per_ts.groupBy("team", "month").agg(
        *[F.sum(c).alias(c) for c in COUNT_COLUMNS]
    )
    earlier_months = Window.partitionBy("team").orderBy("month").rowsBetween(
        Window.unboundedPreceding, -1
    )
    month_base = per_month.select(
        "team", "month",
        *[F.coalesce(F.sum(c).over(earlier_months), F.lit(0)).alias(f"_m_{c}")
          for c in COUNT_COLUMNS],
    )
    earlier_in_month = Window.partitionBy("team", "month").orderBy("match_date").rowsBetween(
        Window.unboundedPreceding, -1
    )
    within = per_ts.select(
        "team", "month", "match_date",
        *[F.coalesce(F.sum(c).over(earlier_in_month), F.lit(0)).alias(f"_w_{c}")
          for c in COUNT_COLUMNS],
    )
    joined = within.join(month_base, ["team", "month"])
    return joined.select(
        "team", "match_date",
        *[(F.col(f"_m_{c}") + F.col(f"_w_{c}")).alias(c) for c in COUNT_COLUMNS],
    )


def profiles_before(matches: DataFrame) -> DataFrame:
    """Per team and kick-off time: the form profile from strictly earlier rows, and whether
    the team had one (``profiled``)."""
    return form.profiles_from_counts(counts_before(matches), by=("match_date",), keep_all=True)


def backtest_matches(matches: DataFrame) -> DataFrame:
    """Distinct staged rows (all columns) with ids, teams, kick-off and two non-negative
    scores."""
    return matches.filter(
        F.col("match_id").isNotNull() & F.col("home_team").isNotNull()
        & F.col("away_team").isNotNull() & F.col("match_date").isNotNull()
        & (F.col("home_goals") >= 0) & (F.col("away_goals") >= 0)
    ).distinct().select("match_id", "home_team", "away_team", "match_date", "home_goals",
                        "away_goals")


def actual_outcome(hg: F.Column, ag: F.Column) -> F.Column:
    return (
        F.when(hg > ag, F.lit("home_win")).when(hg == ag, F.lit("draw"))
        .otherwise(F.lit("away_win"))
    )


def with_point_in_time_profiles(matches: DataFrame) -> DataFrame:
    """Backtest matches with both teams' profiles as of kick-off and a form-model status."""
    prof = profiles_before(matches)
    h = prof.select(
        F.col("team").alias("home_team"), "match_date",
        F.col("profiled").alias("_h_ok"), F.col("hw").alias("_hw"), F.col("hg").alias("_hg"),
    )
    a = prof.select(
        F.col("team").alias("away_team"), "match_date",
        F.col("profiled").alias("_a_ok"), F.col("aw").alias("_aw"), F.col("ag").alias("_ag"),
    )
    m = backtest_matches(matches).join(h, ["home_team", "match_date"], "left").join(
        a, ["away_team", "match_date"], "left"
    )
    status = (
        F.when(F.col("home_team") == F.col("away_team"), F.lit(predict.SAME_TEAM))
        .when(~F.coalesce(F.col("_h_ok"), F.lit(False)), F.lit(predict.UNKNOWN_HOME))
        .when(~F.coalesce(F.col("_a_ok"), F.lit(False)), F.lit(predict.UNKNOWN_AWAY))
        .otherwise(F.lit(predict.OK))
    )
    ok = status == F.lit(predict.OK)
    return m.withColumn("status", status).select(
        "match_id", "home_team", "away_team", "match_date", "home_goals", "away_goals",
        "status",
        F.when(ok, F.col("_hw")).alias("hw"), F.when(ok, F.col("_hg")).alias("hg"),
        F.when(ok, F.col("_aw")).alias("aw"), F.when(ok, F.col("_ag")).alias("ag"),
    )


def predictor_backtest(matches: DataFrame) -> DataFrame:
    """Each past match predicted from earlier rows only, with the actual result."""
    scored = predict.predict_form(with_point_in_time_profiles(matches))
    actual = actual_outcome(F.col("home_goals"), F.col("away_goals"))
    ok = F.col("status") == F.lit(predict.OK)
    return scored.select(
        "match_id", "home_team", "away_team", "match_date", "status", "outcome",
        "confidence", actual.alias("actual"),
        F.when(ok, F.col("outcome") == actual).alias("correct"),
    )


def compare_predictors(matches: DataFrame) -> DataFrame:
    """Measure the form model and the Elo model on the same past matches, each predicted only from
    what was known before kick-off: ``model, matches, accuracy, brier, log_loss``.

    Only matches that the form model can predict count. Without any, there are still two rows.
    """
    scored = distinct_matches(matches)
    leads = ratings.elo_history(scored).leads
    key = ["match_id", "home_team", "away_team", "match_date"]
    formed = predict.predict_form(with_point_in_time_profiles(matches), rounded=False).filter(F.col("status") == predict.OK)
    chances = ["p_home", "p_draw", "p_away"]
    # staging may hold one match with several scores; only one of them counts
    both = scored.join(formed.select(*key, *chances).dropDuplicates(key), key).join(leads, "match_id")
    elo = F.struct(*(p.alias(c) for c, p in ratings.outcome_probabilities(F.col("lead")).items()))
    rows = both.select(
        actual_outcome(F.col("home_goals"), F.col("away_goals")).alias("actual"),
        F.explode(F.create_map(F.lit("form"), F.struct(*chances), F.lit("elo"), elo)).alias("model", "p"),
    ).select("model", "actual", "p.*")
    outcome, _ = predict.pick_outcome(*(F.col(c) for c in chances))
    happened = {c: (F.col("actual") == name).cast("double") for c, name in zip(chances, ("home_win", "draw", "away_win"))}
    given = sum((F.col(c) * hit for c, hit in happened.items()), F.lit(0.0))
    measures = rows.groupBy("model").agg(
        F.count(F.lit(1)).alias("matches"),
        F.avg((outcome == F.col("actual")).cast("double")).alias("accuracy"),
        F.avg(sum(((F.col(c) - hit) ** 2 for c, hit in happened.items()), F.lit(0.0))).alias("brier"),
        F.avg(-F.log(given)).alias("log_loss"),
    )
    models = matches.sparkSession.createDataFrame([("form",), ("elo",)], "model string")
    return models.join(measures, "model", "left").select(
        "model", F.coalesce("matches", F.lit(0)).cast("long").alias("matches"), "accuracy", "brier", "log_loss")
