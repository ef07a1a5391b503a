"""Queries over the landed feed snapshots: flattening, quarantine, staging merges, the load
report and version audits. Each takes ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leaguelens.operators import audit, feeds, staging, trace
from leaguelens.schemas import MATCH_COLUMNS
from leaguelens.sources.tables import read_table


def _snaps(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def fixture_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct fixture element with its rejection reason (null when accepted)."""
    return staging.fixture_versions(_snaps(spark, data_dir, "fixture_snapshots"))


def flatten_fixtures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted fixture elements as staging-shaped rows, one per element."""
    return feeds.flatten_fixtures(fixture_versions(spark, data_dir)).select(
        "source_file", "pos", *MATCH_COLUMNS
    )


def fixture_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fixture elements that cannot be staged, with the first reason that applies."""
    return feeds.fixture_rejects(fixture_versions(spark, data_dir))


def stage_fixtures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next match staging: stored rows kept, new matches from their earliest version."""
    staged = read_table(spark, data_dir, "staged_matches")
    return staging.stage_fixtures(staged, fixture_versions(spark, data_dir))


def upsert_fixtures_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match staging following score corrections: the latest version replaces every column."""
    staged = read_table(spark, data_dir, "staged_matches")
    return staging.upsert_fixtures_latest(staged, fixture_versions(spark, data_dir))


def fixture_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fixtures whose reported final score changed between snapshots."""
    return audit.fixture_corrections(fixture_versions(spark, data_dir))


def standing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each standings file's first element, with its file-level rejection reason."""
    return staging.standing_files(_snaps(spark, data_dir, "standing_snapshots"))


def flatten_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted entries of each standings file's first record, one row per group entry."""
    entries = staging.standing_entries(standing_files(spark, data_dir))
    return feeds.flatten_standings(entries).select(
        "source_file", "group_index", "entry_index", "league_id", *feeds.STANDING_ENTRY_COLUMNS
    )


def standing_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected standings files and entries, with the reason."""
    files = standing_files(spark, data_dir)
    return feeds.standing_rejects(files, staging.standing_entries(files))


def standings_staging(spark: SparkSession, data_dir: str, loaded_at=None) -> DataFrame:
    """Standings staging with the league and snapshot date of each team's latest entry."""
    entries = staging.standing_entries(standing_files(spark, data_dir))
    return staging.standings_staging(entries, loaded_at=loaded_at)


def stage_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standings staging keyed by team name, the latest entry replacing all values."""
    return standings_staging(spark, data_dir).select(*staging.STANDINGS_OUTPUT)


def scorer_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct top-scorer element with its rejection reason (null when accepted)."""
    return staging.scorer_versions(_snaps(spark, data_dir, "scorer_snapshots"))


def flatten_scorers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted top-scorer elements, one row per player version."""
    return feeds.flatten_scorers(scorer_versions(spark, data_dir)).select(
        "source_file", "pos", *feeds.SCORER_COLUMNS, "league_id"
    )


def scorer_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-scorer elements that cannot be staged, with the reason."""
    return feeds.scorer_rejects(scorer_versions(spark, data_dir))


def scorers_staging(spark: SparkSession, data_dir: str, loaded_at=None) -> DataFrame:
    """Scorer staging with each player's latest ``league_id``."""
    return staging.scorer_staging(scorer_versions(spark, data_dir), loaded_at=loaded_at)


def stage_scorers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scorer staging: name and club frozen at first sight, counts from the latest version."""
    return scorers_staging(spark, data_dir).select(*staging.SCORERS_OUTPUT)


def scorer_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Players whose club in the scorer feed changed."""
    return audit.scorer_transfers(scorer_versions(spark, data_dir))


def stage_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed and snapshot file: accepted, rejected and loaded counts."""
    return staging.stage_report(
        _snaps(spark, data_dir, "fixture_snapshots"),
        _snaps(spark, data_dir, "standing_snapshots"),
        _snaps(spark, data_dir, "scorer_snapshots"),
        read_table(spark, data_dir, "staged_matches"),
    )


FEED_TABLES = {
    "fixtures": "fixture_snapshots",
    "standings": "standing_snapshots",
    "topscorers": "scorer_snapshots",
}


def trace_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far every known match got from snapshot to fact table."""
    return trace.trace_matches(flatten_fixtures(spark, data_dir), read_table(spark, data_dir, "staged_matches"),
                               read_table(spark, data_dir, "match_facts"))


def late_snapshot_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot files that landed after a newer snapshot of the same feed."""
    files = None
    for feed, table in FEED_TABLES.items():
        f = audit.snapshot_files(_snaps(spark, data_dir, table), feed)
        files = f if files is None else files.unionByName(f)
    return audit.late_files(files)



# Expected-result SQL (DuckDB dialect, over views named after the tables). DuckDB's JSON
# functions tell a missing path (SQL NULL type) from an explicit null (type 'NULL').

_FIXTURE_ELEMENTS_SQL = """
WITH el AS (
  SELECT * FROM fixture_snapshots
  QUALIFY row_number() OVER (PARTITION BY source_file, pos
                             ORDER BY landed_at DESC, record DESC, snapshot_date DESC) = 1
), j AS (
  SELECT source_file, pos, record,
    regexp_matches(record, '^\\s*\\{') AND json_valid(record) AS is_obj,
    CASE WHEN json_valid(record) THEN record::JSON END AS v
  FROM el
), t AS (
  SELECT *,
    json_type(v, '$.fixture.id') AS t_id, json_extract_string(v, '$.fixture.id') AS s_id,
    json_type(v, '$.fixture.date') AS t_date, json_extract_string(v, '$.fixture.date') AS s_date,
    json_type(v, '$.league.id') AS t_league, json_extract_string(v, '$.league.id') AS s_league,
    json_type(v, '$.teams.home.name') AS t_home,
    json_extract_string(v, '$.teams.home.name') AS s_home,
    json_type(v, '$.teams.away.name') AS t_away,
    json_extract_string(v, '$.teams.away.name') AS s_away,
    json_type(v, '$.goals.home') AS t_hg, json_extract_string(v, '$.goals.home') AS s_hg,
    json_type(v, '$.goals.away') AS t_ag, json_extract_string(v, '$.goals.away') AS s_ag
  FROM j
), c AS (
  SELECT *,
    CASE WHEN regexp_matches(s_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\\.[0-9]+)?)?(Z|[+-][0-9]{2}:?[0-9]{2})?$')
         THEN TRY_CAST(regexp_replace(s_date, '(Z|[+-][0-9]{2}:?[0-9]{2})$', '') AS TIMESTAMP)
    END AS kickoff
  FROM t
), r AS (
  SELECT *,
    CASE
      WHEN NOT is_obj THEN 'unparseable'
      WHEN t_id IS NULL OR t_date IS NULL OR t_league IS NULL OR t_home IS NULL
           OR t_away IS NULL OR t_hg IS NULL OR t_ag IS NULL THEN 'missing_field'
      WHEN t_id = 'NULL' THEN 'null_key'
      WHEN NOT (t_id IN ('UBIGINT', 'BIGINT', 'VARCHAR') AND regexp_matches(s_id, '^-?[0-9]+$')
                AND TRY_CAST(s_id AS BIGINT) IS NOT NULL)
        OR (t_league <> 'NULL' AND NOT (t_league IN ('UBIGINT', 'BIGINT', 'VARCHAR')
                AND regexp_matches(s_league, '^-?[0-9]+$')
                AND TRY_CAST(s_league AS BIGINT) IS NOT NULL))
        OR (t_hg <> 'NULL' AND NOT (t_hg IN ('UBIGINT', 'BIGINT', 'VARCHAR')
                AND regexp_matches(s_hg, '^-?[0-9]+$') AND TRY_CAST(s_hg AS INTEGER) IS NOT NULL))
        OR (t_ag <> 'NULL' AND NOT (t_ag IN ('UBIGINT', 'BIGINT', 'VARCHAR')
                AND regexp_matches(s_ag, '^-?[0-9]+$') AND TRY_CAST(s_ag AS INTEGER) IS NOT NULL))
        OR (t_date <> 'NULL' AND NOT (t_date = 'VARCHAR' AND kickoff IS NOT NULL))
        OR (t_home <> 'NULL' AND NOT (t_home = 'VARCHAR' AND length(s_home) <= 255))
        OR (t_away <> 'NULL' AND NOT (t_away = 'VARCHAR' AND length(s_away) <= 255))
        THEN 'bad_value'
    END AS reason
  FROM c
), accepted AS (
  SELECT source_file, pos, CAST(s_id AS BIGINT) AS match_id, CAST(s_league AS BIGINT) AS league_id,
    s_home AS home_team, s_away AS away_team, CAST(s_hg AS INTEGER) AS home_goals,
    CAST(s_ag AS INTEGER) AS away_goals, kickoff AS match_date
  FROM r WHERE reason IS NULL
)"""

FLATTEN_FIXTURES_SQL = _FIXTURE_ELEMENTS_SQL + """
SELECT * FROM accepted"""

TRACE_MATCHES_SQL = _FIXTURE_ELEMENTS_SQL + """, versions AS (
  SELECT match_id, count(*) AS versions, coalesce(bool_or(home_goals >= 0 AND away_goals >= 0), FALSE) AS known
  FROM accepted GROUP BY match_id
), stage AS (
  SELECT match_id, count(*) AS staged_rows,
    count(*) FILTER (WHERE home_team IS NOT NULL AND away_team IS NOT NULL AND match_date IS NOT NULL
                     AND home_goals >= 0 AND away_goals >= 0) AS loadable,
    count(*) FILTER (WHERE home_goals IS NOT NULL AND away_goals IS NOT NULL) AS scored
  FROM staged_matches GROUP BY match_id
), stored AS (
  SELECT match_id, count(*) AS fact_rows FROM match_facts GROUP BY match_id
)
SELECT match_id, coalesce(versions, 0) AS versions, coalesce(staged_rows, 0) AS staged_rows, coalesce(fact_rows, 0) AS fact_rows,
  CASE WHEN fact_rows > 0 THEN CASE WHEN staged_rows > 0 THEN 'stored' ELSE 'orphan' END
       WHEN staged_rows IS NULL THEN 'not_staged'
       WHEN loadable = staged_rows THEN 'ready' WHEN loadable > 0 THEN 'mixed'
       WHEN scored > 0 THEN 'invalid' WHEN known THEN 'stuck' ELSE 'unplayed' END AS status
FROM versions FULL JOIN stage USING (match_id) FULL JOIN stored USING (match_id)"""

FIXTURE_REJECTS_SQL = _FIXTURE_ELEMENTS_SQL + """
SELECT source_file, pos, reason, record FROM r WHERE reason IS NOT NULL"""

STAGE_FIXTURES_SQL = _FIXTURE_ELEMENTS_SQL + """, first AS (
  SELECT * FROM accepted
  QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY source_file, pos) = 1
)
SELECT * FROM staged_matches
UNION ALL
SELECT match_id, league_id, home_team, away_team, home_goals, away_goals, match_date
FROM first WHERE match_id NOT IN (SELECT match_id FROM staged_matches)"""

_INTEGRAL = "('UBIGINT', 'BIGINT')"


def _integer_or_text(name: str, kind: str) -> str:
    return (f"t_{name} IN ('UBIGINT', 'BIGINT', 'VARCHAR') AND regexp_matches(s_{name}, '^-?[0-9]+$') "
            f"AND TRY_CAST(s_{name} AS {kind}) IS NOT NULL")


_SCORER_ELEMENTS_SQL = """
WITH el AS (
  SELECT * FROM scorer_snapshots
  QUALIFY row_number() OVER (PARTITION BY source_file, pos
                             ORDER BY landed_at DESC, record DESC, snapshot_date DESC) = 1
), j AS (
  SELECT source_file, pos, record,
    regexp_matches(record, '^\\s*\\{') AND json_valid(record) AS is_obj,
    CASE WHEN json_valid(record) THEN record::JSON END AS v
  FROM el
), t AS (
  SELECT *,
    json_type(v, '$.player.id') AS t_id, json_extract_string(v, '$.player.id') AS s_id,
    json_type(v, '$.player.name') AS t_name, json_extract_string(v, '$.player.name') AS s_name,
    json_type(v, '$.statistics') AS t_stats,
    CASE WHEN json_type(v, '$.statistics') = 'ARRAY'
         THEN json_array_length(v, '$.statistics') END AS n_stats,
    json_type(v, '$.statistics[0].team.name') AS t_team,
    json_extract_string(v, '$.statistics[0].team.name') AS s_team,
    json_type(v, '$.statistics[0].goals.total') AS t_goals,
    json_extract_string(v, '$.statistics[0].goals.total') AS s_goals,
    json_type(v, '$.statistics[0].goals.assists') AS t_assists,
    json_extract_string(v, '$.statistics[0].goals.assists') AS s_assists,
    json_type(v, '$.statistics[0].games.appearences') AS t_apps,
    json_extract_string(v, '$.statistics[0].games.appearences') AS s_apps,
    json_type(v, '$.statistics[0].league.id') AS t_league,
    json_extract_string(v, '$.statistics[0].league.id') AS s_league
  FROM j
), r AS (
  SELECT *,
    CASE
      WHEN NOT is_obj THEN 'unparseable'
      WHEN t_id IS NULL OR t_name IS NULL OR t_stats IS NULL
           OR (t_stats <> 'ARRAY')
           OR (n_stats > 0 AND (t_team IS NULL OR t_goals IS NULL OR t_assists IS NULL
                                OR t_apps IS NULL)) THEN 'missing_field'
      WHEN n_stats = 0 THEN 'empty_statistics'
      WHEN t_id = 'NULL' THEN 'null_key'
      WHEN NOT (""" + _integer_or_text("id", "BIGINT") + """)
        OR (t_goals <> 'NULL' AND NOT (t_goals IN """ + _INTEGRAL + """
                                      AND TRY_CAST(s_goals AS INTEGER) IS NOT NULL))
        OR (t_assists <> 'NULL' AND NOT (t_assists IN """ + _INTEGRAL + """
                                        AND TRY_CAST(s_assists AS INTEGER) IS NOT NULL))
        OR (t_apps <> 'NULL' AND NOT (t_apps IN """ + _INTEGRAL + """
                                     AND TRY_CAST(s_apps AS INTEGER) IS NOT NULL))
        OR (t_name <> 'NULL' AND NOT (t_name = 'VARCHAR' AND length(s_name) <= 255))
        OR (t_team <> 'NULL' AND NOT (t_team = 'VARCHAR' AND length(s_team) <= 255))
        THEN 'bad_value'
    END AS reason
  FROM t
), accepted AS (
  SELECT source_file, pos, CAST(s_id AS BIGINT) AS player_id, s_name AS player_name,
    s_team AS team, coalesce(CAST(s_goals AS INTEGER), 0) AS goals,
    coalesce(CAST(s_assists AS INTEGER), 0) AS assists,
    coalesce(CAST(s_apps AS INTEGER), 0) AS appearances,
    CASE WHEN t_league IN """ + _INTEGRAL + """ THEN TRY_CAST(s_league AS BIGINT) END
      AS league_id
  FROM r WHERE reason IS NULL
), staged AS (
  SELECT player_id,
    arg_min_null(player_name, (source_file, pos)) AS player_name,
    arg_min_null(team, (source_file, pos)) AS team,
    arg_max_null(goals, (source_file, pos)) AS goals,
    arg_max_null(assists, (source_file, pos)) AS assists,
    arg_max_null(appearances, (source_file, pos)) AS appearances,
    arg_max_null(league_id, (source_file, pos)) AS league_id
  FROM accepted GROUP BY player_id
), ranked AS (
  SELECT CAST(row_number() OVER (ORDER BY goals DESC, assists DESC, player_id) AS BIGINT)
      AS rank, *
  FROM staged
)"""

FLATTEN_SCORERS_SQL = _SCORER_ELEMENTS_SQL + """
SELECT * FROM accepted"""

SCORER_REJECTS_SQL = _SCORER_ELEMENTS_SQL + """
SELECT source_file, pos, reason, record FROM r WHERE reason IS NOT NULL"""

STAGE_SCORERS_SQL = _SCORER_ELEMENTS_SQL + """
SELECT player_id, player_name, team, goals, assists, appearances,
  TIMESTAMP '2025-04-01 00:00:00' AS fetched_at
FROM staged"""

RANK_SCORERS_SQL = _SCORER_ELEMENTS_SQL + """
SELECT rank, player_id, player_name AS name, team, goals, assists, appearances FROM ranked"""

TOP_SCORERS_SQL = RANK_SCORERS_SQL + """
WHERE rank <= 10"""

TOP_SCORERS_BY_LEAGUE_SQL = _SCORER_ELEMENTS_SQL + """
SELECT league_id, rank, player_id, name, team, goals, assists, appearances FROM (
  SELECT league_id, CAST(row_number() OVER (PARTITION BY league_id
             ORDER BY goals DESC, assists DESC, player_id) AS BIGINT) AS rank,
    player_id, player_name AS name, team, goals, assists, appearances
  FROM staged
) WHERE rank <= 10"""

_ENTRY_PATHS = {
    "rank": "$.rank", "points": "$.points", "goal_diff": "$.goalsDiff",
    "played": "$.all.played", "wins": "$.all.win", "draws": "$.all.draw",
    "losses": "$.all.lose", "goals_for": "$.all.goals.for",
    "goals_against": "$.all.goals.against",
}


def _entry_checks() -> tuple[str, str, str]:
    types = ",\n    ".join(
        f"json_type(e, '{p}') AS t_{k}, json_extract_string(e, '{p}') AS s_{k}"
        for k, p in _ENTRY_PATHS.items()
    )
    missing = " OR ".join(f"t_{k} IS NULL" for k in _ENTRY_PATHS)
    bad = "\n        OR ".join(
        f"(t_{k} <> 'NULL' AND NOT ({_integer_or_text(k, 'INTEGER')}))"
        for k in _ENTRY_PATHS
    )
    return types, missing, bad


_TYPES, _MISSING, _BAD = _entry_checks()

_STANDING_ENTRIES_SQL = """
WITH el AS (
  SELECT * FROM standing_snapshots
  QUALIFY row_number() OVER (PARTITION BY source_file
                             ORDER BY pos, landed_at DESC, record DESC, snapshot_date DESC) = 1
), j AS (
  SELECT source_file, snapshot_date, record,
    CASE WHEN json_valid(record) THEN record::JSON END AS v
  FROM el
), f AS (
  SELECT *,
    CASE WHEN json_type(v, '$.league.standings') = 'ARRAY'
         THEN json_transform(json_extract(v, '$.league.standings'), '["JSON"]') END AS groups,
    CASE WHEN json_type(v, '$.league.id') IN """ + _INTEGRAL + """
         THEN TRY_CAST(json_extract_string(v, '$.league.id') AS BIGINT) END AS league_id
  FROM j
), files AS (
  SELECT *,
    CASE WHEN v IS NULL THEN 'unparseable'
         WHEN groups IS NULL
           OR len(list_filter(groups, lambda g: json_type(g) <> 'ARRAY')) > 0 THEN 'missing_field'
    END AS file_reason
  FROM f
), g AS (
  SELECT source_file, snapshot_date, league_id,
    unnest(groups) AS grp, unnest(generate_series(0, CAST(len(groups) AS BIGINT) - 1)) AS group_index
  FROM files WHERE file_reason IS NULL AND len(groups) > 0
), en AS (
  SELECT source_file, snapshot_date, league_id, group_index,
    unnest(json_transform(grp, '["JSON"]')) AS e,
    unnest(generate_series(0, CAST(json_array_length(grp) AS BIGINT) - 1)) AS entry_index
  FROM g WHERE json_array_length(grp) > 0
), t AS (
  SELECT *, json_type(e, '$.team.name') AS t_team, json_extract_string(e, '$.team.name') AS s_team,
    """ + _TYPES + """
  FROM en
), r AS (
  SELECT *,
    CASE WHEN t_team IS NULL OR """ + _MISSING + """ THEN 'missing_field'
         WHEN t_team = 'NULL' THEN 'null_key'
         WHEN NOT (t_team = 'VARCHAR' AND length(s_team) <= 255)
        OR """ + _BAD + """
        THEN 'bad_value'
    END AS reason
  FROM t
), accepted AS (
  SELECT source_file, CAST(group_index AS INTEGER) AS group_index,
    CAST(entry_index AS INTEGER) AS entry_index, league_id, s_team AS team_name,
    CAST(s_rank AS INTEGER) AS rank, CAST(s_played AS INTEGER) AS played,
    CAST(s_wins AS INTEGER) AS wins, CAST(s_draws AS INTEGER) AS draws,
    CAST(s_losses AS INTEGER) AS losses, CAST(s_goals_for AS INTEGER) AS goals_for,
    CAST(s_goals_against AS INTEGER) AS goals_against,
    CAST(s_goal_diff AS INTEGER) AS goal_diff, CAST(s_points AS INTEGER) AS points,
    snapshot_date
  FROM r WHERE reason IS NULL
), staged AS (
  SELECT * FROM accepted
  QUALIFY row_number() OVER (PARTITION BY team_name
                             ORDER BY source_file DESC, group_index DESC, entry_index DESC) = 1
)"""

FLATTEN_STANDINGS_SQL = _STANDING_ENTRIES_SQL + """
SELECT source_file, group_index, entry_index, league_id, team_name, rank, played, wins, draws,
  losses, goals_for, goals_against, goal_diff, points
FROM accepted"""

STANDING_REJECTS_SQL = _STANDING_ENTRIES_SQL + """
SELECT source_file, NULL::INTEGER AS group_index, NULL::INTEGER AS entry_index,
  file_reason AS reason
FROM files WHERE file_reason IS NOT NULL
UNION ALL
SELECT source_file, CAST(group_index AS INTEGER), CAST(entry_index AS INTEGER), reason
FROM r WHERE reason IS NOT NULL"""

STAGE_STANDINGS_SQL = _STANDING_ENTRIES_SQL + """
SELECT team_name, rank, played, wins, draws, losses, goals_for, goals_against, goal_diff,
  points, TIMESTAMP '2025-04-01 00:00:00' AS fetched_at
FROM staged"""

OFFICIAL_STANDINGS_SQL = _STANDING_ENTRIES_SQL + """
SELECT rank AS pos, team_name AS team, played AS p, wins AS w, draws AS d, losses AS l,
  CASE WHEN goal_diff >= 0 THEN '+' || CAST(goal_diff AS VARCHAR)
       WHEN goal_diff < 0 THEN CAST(goal_diff AS VARCHAR) ELSE '' END AS gd,
  points AS pts
FROM staged"""

UPSERT_FIXTURES_LATEST_SQL = _FIXTURE_ELEMENTS_SQL + """, latest AS (
  SELECT * FROM accepted
  QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY source_file DESC, pos DESC) = 1
)
SELECT match_id, league_id, home_team, away_team, home_goals, away_goals, match_date
FROM latest
UNION ALL
SELECT * FROM staged_matches WHERE match_id NOT IN (SELECT match_id FROM latest)"""

FIXTURE_CORRECTIONS_SQL = _FIXTURE_ELEMENTS_SQL + """, scored AS (
  SELECT * FROM accepted WHERE home_goals IS NOT NULL AND away_goals IS NOT NULL
)
SELECT match_id,
  arg_min(home_goals, (source_file, pos)) AS first_home_goals,
  arg_min(away_goals, (source_file, pos)) AS first_away_goals,
  arg_max(home_goals, (source_file, pos)) AS last_home_goals,
  arg_max(away_goals, (source_file, pos)) AS last_away_goals,
  count(DISTINCT (home_goals, away_goals)) AS distinct_scores
FROM scored GROUP BY match_id HAVING count(DISTINCT (home_goals, away_goals)) >= 2"""

SCORER_TRANSFERS_SQL = _SCORER_ELEMENTS_SQL + """
SELECT player_id, arg_min_null(team, (source_file, pos)) AS first_team,
  arg_max_null(team, (source_file, pos)) AS last_team, count(DISTINCT team) AS n_teams
FROM accepted GROUP BY player_id HAVING count(DISTINCT team) >= 2"""

LATE_SNAPSHOT_AUDIT_SQL = """
WITH rows AS (
  SELECT 'fixtures' AS feed, * FROM fixture_snapshots
  UNION ALL SELECT 'standings', * FROM standing_snapshots
  UNION ALL SELECT 'topscorers', * FROM scorer_snapshots
), files AS (
  SELECT feed, source_file,
    coalesce(try_cast(nullif(regexp_extract(source_file, '_([0-9]{4}-[0-9]{2}-[0-9]{2})', 1), '') AS date),
             max(snapshot_date)) AS snapshot_date,
    timezone('UTC', min(landed_at)) AS landed_at
  FROM rows GROUP BY feed, source_file
)
SELECT f.feed, f.source_file, f.snapshot_date, f.landed_at, count(*) AS newer_before
FROM files f JOIN files g
  ON f.feed = g.feed AND g.snapshot_date > f.snapshot_date AND g.landed_at < f.landed_at
GROUP BY f.feed, f.source_file, f.snapshot_date, f.landed_at"""


def _league_table_over(source: str) -> str:
    from leaguelens.plans.matches import LEAGUE_TABLE_SQL

    return LEAGUE_TABLE_SQL.replace("FROM staged_matches", f"FROM {source}")


# A streamed staging ends where batch staging over all snapshots ends.
STREAMED_LEAGUE_TABLE_SQL = _FIXTURE_ELEMENTS_SQL + """, first AS (
  SELECT * FROM accepted
  QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY source_file, pos) = 1
), final_staging AS (
  SELECT * FROM staged_matches
  UNION ALL
  SELECT match_id, league_id, home_team, away_team, home_goals, away_goals, match_date
  FROM first WHERE match_id NOT IN (SELECT match_id FROM staged_matches)
), table_rows AS (""" + _league_table_over("final_staging") + """
)
SELECT * FROM table_rows"""

STAGE_SNAPSHOTS_SQL = """
SELECT * FROM (""" + _FIXTURE_ELEMENTS_SQL + """, first AS (
  SELECT * FROM accepted
  QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY source_file, pos) = 1
), loaded AS (
  SELECT source_file, count(*) AS n FROM first
  WHERE match_id NOT IN (SELECT match_id FROM staged_matches) GROUP BY source_file
), per_file AS (
  SELECT source_file, max(snapshot_date) AS snapshot_date FROM el GROUP BY source_file
)
SELECT 'fixtures' AS feed, p.source_file, p.snapshot_date,
  count(r.pos) FILTER (WHERE r.reason IS NULL) AS accepted,
  count(r.pos) FILTER (WHERE r.reason IS NOT NULL) AS rejected,
  CAST(coalesce(any_value(l.n), 0) AS BIGINT) AS loaded
FROM per_file p JOIN r USING (source_file) LEFT JOIN loaded l USING (source_file)
GROUP BY p.source_file, p.snapshot_date)
UNION ALL
SELECT * FROM (""" + _STANDING_ENTRIES_SQL + """, counts AS (
  SELECT source_file, count(*) FILTER (WHERE reason IS NULL) AS ok,
    count(*) FILTER (WHERE reason IS NOT NULL) AS bad
  FROM r GROUP BY source_file
)
SELECT 'standings' AS feed, f.source_file, f.snapshot_date,
  CAST(coalesce(c.ok, 0) AS BIGINT) AS accepted,
  CAST(coalesce(c.bad, 0) + CASE WHEN f.file_reason IS NOT NULL THEN 1 ELSE 0 END AS BIGINT)
    AS rejected,
  CAST(coalesce(c.ok, 0) AS BIGINT) AS loaded
FROM files f LEFT JOIN counts c USING (source_file))
UNION ALL
SELECT * FROM (""" + _SCORER_ELEMENTS_SQL + """, per_file AS (
  SELECT source_file, max(snapshot_date) AS snapshot_date FROM el GROUP BY source_file
)
SELECT 'topscorers' AS feed, p.source_file, p.snapshot_date,
  count(*) FILTER (WHERE r.reason IS NULL) AS accepted,
  count(*) FILTER (WHERE r.reason IS NOT NULL) AS rejected,
  count(*) FILTER (WHERE r.reason IS NULL) AS loaded
FROM per_file p JOIN r USING (source_file)
GROUP BY p.source_file, p.snapshot_date)"""
