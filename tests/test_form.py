"""Form and prediction queries compared with DuckDB statements of their expected results, plus profile edge cases."""

import datetime as dt

import pytest

from leaguelens.operators import form


def _matches(spark, rows):
    return spark.createDataFrame(
        rows,
        "match_id bigint, league_id bigint, home_team string, away_team string, "
        "home_goals int, away_goals int, match_date timestamp_ntz",
    )


def test_goalless_home_defeats_take_defaults(spark):
    d = dt.datetime(2024, 9, 1)
    rows = [(i, 1, "X", f"O{i}", 0, 1, d) for i in range(5)]
    prof = form.team_profiles(_matches(spark, rows)).collect()
    assert len(prof) == 1
    p = prof[0]
    assert (p.team, p.hw, p.hg, p.aw, p.ag) == ("X", 0.33, 1.0, 0.25, 1.0)


def test_four_and_four_is_not_eligible(spark):
    d = dt.datetime(2024, 9, 1)
    rows = [(i, 1, "X", f"O{i}", 1, 0, d) for i in range(4)]
    rows += [(10 + i, 1, f"P{i}", "X", 1, 0, d) for i in range(4)]
    assert form.eligible_teams(_matches(spark, rows)).count() == 0


def test_one_win_in_32_rounds_to_four_places(spark):
    d = dt.datetime(2024, 9, 1)
    rows = [(i, 1, "X", f"O{i}", 1 if i == 0 else 0, 0 if i == 0 else 1, d) for i in range(32)]
    stats = form.venue_stats(_matches(spark, rows)).filter("team = 'X'").collect()
    assert stats[0].win_rate == 0.0313
