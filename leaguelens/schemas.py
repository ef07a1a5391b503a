"""Declared schemas of the input, staging and star-schema tables (never inferred)."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

_TYPES = {
    "BIGINT": LongType(),
    "INT": IntegerType(),
    "STRING": StringType(),
    "DOUBLE": DoubleType(),
    "DATE": DateType(),
    "TIMESTAMP": TimestampType(),
    "TIMESTAMP_NTZ": TimestampNTZType(),
    "BOOLEAN": BooleanType(),
}


def _schema(columns: str) -> StructType:
    """A flat schema from ``"name TYPE, name TYPE"`` using the simple types above."""
    fields = []
    for part in columns.split(","):
        name, type_name = part.split()
        fields.append(StructField(name, _TYPES[type_name], True))
    return StructType(fields)

SNAPSHOTS = _schema(
    "snapshot_date DATE, source_file STRING, pos BIGINT, record STRING, landed_at TIMESTAMP"
)

FEED_RESPONSES = _schema(
    "response_id BIGINT, feed STRING, league_id BIGINT, season INT, status INT, body STRING, "
    "received_at TIMESTAMP"
)

MATCHES = _schema(
    "match_id BIGINT, league_id BIGINT, home_team STRING, away_team STRING, home_goals INT, "
    "away_goals INT, match_date TIMESTAMP_NTZ"
)
MATCH_COLUMNS = [f.name for f in MATCHES.fields]

STANDINGS = _schema(
    "team_name STRING, rank INT, played INT, wins INT, draws INT, losses INT, goals_for INT, "
    "goals_against INT, goal_diff INT, points INT, fetched_at TIMESTAMP_NTZ"
)

SCORERS = _schema(
    "player_id BIGINT, player_name STRING, team STRING, goals INT, assists INT, "
    "appearances INT, fetched_at TIMESTAMP_NTZ"
)

FACTS = _schema(
    "match_id BIGINT, date_id INT, league_id BIGINT, home_team_id INT, away_team_id INT, "
    "home_goals INT, away_goals INT"
)
FACT_COLUMNS = [f.name for f in FACTS.fields]

DIM_TEAMS = _schema("team_name STRING, team_id INT")
DIM_LEAGUES = _schema("league_id BIGINT")
DIM_DATES = _schema(
    "pure_date DATE, date_id INT, year INT, month INT, day INT, weekday INT"
)

TEAM_RATINGS = _schema(
    "team STRING, home_goals_avg DOUBLE, away_goals_avg DOUBLE, home_win_rate DOUBLE, "
    "away_win_rate DOUBLE, head_to_head_wins INT"
)

PREDICTION_REQUESTS = _schema(
    "request_id BIGINT, home_team STRING, away_team STRING, requested_at TIMESTAMP"
)

# Tables read from a data folder, by name, with their declared schemas.
TABLES = {
    "fixture_snapshots": SNAPSHOTS,
    "standing_snapshots": SNAPSHOTS,
    "scorer_snapshots": SNAPSHOTS,
    "feed_responses": FEED_RESPONSES,
    "staged_matches": MATCHES,
    "match_facts": FACTS,
    "team_ratings": TEAM_RATINGS,
    "prediction_requests": PREDICTION_REQUESTS,
}
