"""Team strengths against a plain solution by Newton's method."""

from __future__ import annotations

import numpy as np
import pytest

from leaguelens.operators import seasons, strengths
from leaguelens.plans import analytics
from leaguelens.sources.tables import read_table
from tests.conftest import data_dir

SCORES = "home_team string, away_team string, home_goals int, away_goals int"


def solved(rows, penalty=1.0):
    """team -> (matches, attack, defence, base, home_edge), all factors solved for together."""
    teams = sorted({r.home_team for r in rows} | {r.away_team for r in rows})
    n, place = len(teams), {t: i for i, t in enumerate(teams)}
    design, goals = np.zeros((2 * len(rows), 2 * n + 2)), np.zeros(2 * len(rows))
    for k, r in enumerate(rows):
        h, a = place[r.home_team], place[r.away_team]
        design[2 * k, [h, n + a, 2 * n, 2 * n + 1]] = 1
        design[2 * k + 1, [a, n + h, 2 * n]] = 1
        goals[2 * k:2 * k + 2] = r.home_goals, r.away_goals
    ridge = np.diag([penalty] * 2 * n + [0.0, 0.0])
    x = np.zeros(2 * n + 2)
    for _ in range(60):
        expected = np.exp(design @ x)
        step = np.linalg.solve(design.T @ (design * expected[:, None]) + ridge, design.T @ (expected - goals) + ridge @ x)
        x -= step * min(1.0, 1.0 / np.abs(step).max())
    assert np.abs(step).max() < 1e-9
    played = design[:, :n].sum(axis=0)
    return {t: (played[i], *np.exp([x[i], x[n + i], x[2 * n], x[2 * n + 1]])) for t, i in place.items()}


def assert_close(got, want):
    assert len(got) == len(want) and {r.team for r in got} == set(want)
    for r in got:
        assert tuple(r)[1:] == pytest.approx(want[r.team], rel=0.005), r.team


@pytest.mark.parametrize("sf", ["odd", "sf0.01"])
def test_strengths_equal_newtons_method(spark, sf):
    matches = seasons.distinct_matches(read_table(spark, data_dir(sf), "staged_matches")).collect()
    assert_close(analytics.team_strengths(spark, data_dir(sf)).collect(), solved(matches))


def test_leagues_that_never_meet_and_teams_without_goals(spark):
    rows = [(f"{league}{i}", f"{league}{j}", (i * 7 + j) % 4 * (i > 0), (i + j * 3) % 3 * (j > 0))
            for league in "AB" for i in range(5) for j in range(5) if i != j for _ in range(8)]
    matches = spark.createDataFrame([*rows, ("C", "D", 9, 0)], SCORES)
    for penalty in (1.0, 0.2):
        assert_close(strengths.team_strengths(matches, penalty).collect(), solved(matches.collect(), penalty))


def test_no_goals_on_one_side_give_no_factors(spark):
    got = strengths.team_strengths(spark.createDataFrame([("A", "B", 1, 0), ("B", "A", 2, 0)], SCORES)).collect()
    assert sorted(map(tuple, got)) == [("A", 2, None, None, None, None), ("B", 2, None, None, None, None)]
    assert strengths.team_strengths(spark.createDataFrame([], SCORES)).count() == 0


def test_teams_are_not_collected_for_joins(spark):
    sides = spark.createDataFrame([("A", "B", True, 1), ("B", "A", False, 1)], "team string, opponent string, is_home boolean, n long")
    exposed = strengths._exposed(sides, spark.createDataFrame([("A", 0.0), ("B", 0.0)], "team string, attack double"), "attack")
    assert sorted(map(tuple, exposed.collect())) == [("A", 0.0, 1.0, 0.0), ("B", 0.0, 0.0, 1.0)]
    assert "Broadcast" not in exposed._jdf.queryExecution().executedPlan().toString()
