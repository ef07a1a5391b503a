"""Feed records: element deduplication, acceptance rules, rejection reasons and flattening.

A snapshot row holds one element of a landed JSON array. Each element is parsed once into a
variant; the acceptance rules then read typed paths from it. The rules follow the staging
tables: a required path that is absent rejects the record, an explicit null is stored (except
in the key), and a value the staging column cannot hold (a non-integer number, a date that is
not ISO 8601, a name over 255 characters) rejects only that record.

Every classifier returns all elements with a ``reason`` column, null when accepted, so the
accepted rows and the quarantine report come from the same plan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leaguelens.functions import json as J

MAX_NAME = 255

UNPARSEABLE = "unparseable"
MISSING = "missing_field"
NULL_KEY = "null_key"
BAD_VALUE = "bad_value"
EMPTY_STATISTICS = "empty_statistics"

def distinct_elements(snapshots: DataFrame) -> DataFrame:
    """One row per ``(source_file, pos)``, keeping every other column.

    Exact repeats (a file landed twice) collapse; among differing copies the last landed wins,
    then the larger text. A partial aggregate, so repeats are folded before the shuffle.

    Classifiers run on the raw rows before this step and their columns ride along: the
    aggregate then stands between the JSON parsing and any filter on the outcome, so each
    record is parsed once instead of once per reference to a parsed field.
    """
    order = [c for c in ("landed_at", "record", "snapshot_date") if c in snapshots.columns]
    rest = [c for c in snapshots.columns if c not in ("source_file", "pos", *order)]
    best = F.max(F.struct(*order, *rest)).alias("m")
    return snapshots.groupBy("source_file", "pos").agg(best).select(
        "source_file", "pos", *[f"m.{c}" for c in snapshots.columns if c not in ("source_file", "pos")]
    )


def first_elements(snapshots: DataFrame) -> DataFrame:
    """The first element (smallest ``pos``) of each file, copies resolved as above, in one
    aggregate over the file name; other columns ride along."""
    rest = [c for c in snapshots.columns if c not in ("source_file", "pos", "landed_at", "record")]
    tie = ["snapshot_date"] if "snapshot_date" in rest else []
    order = F.struct((-F.col("pos")).alias("neg_pos"), "landed_at", "record", *tie)
    best = F.max_by(F.struct("pos", "landed_at", "record", *rest), order).alias("m")
    return snapshots.groupBy("source_file").agg(best).select(
        "source_file", "m.pos", "m.landed_at", "m.record",
        *[f"m.{c}" for c in rest],
    )


def _first_reason(*cases: tuple[Column, str]) -> Column:
    out = None
    for cond, reason in cases:
        c = F.coalesce(cond, F.lit(False))
        out = F.when(c, F.lit(reason)) if out is None else out.when(c, F.lit(reason))
    return out


def _bad(ok: Column) -> Column:
    return ~F.coalesce(ok, F.lit(False))


# ---------------------------------------------------------------- fixtures

_FIXTURE_PATHS = {
    "n_id": "$.fixture.id",
    "n_date": "$.fixture.date",
    "n_league": "$.league.id",
    "n_home": "$.teams.home.name",
    "n_away": "$.teams.away.name",
    "n_hg": "$.goals.home",
    "n_ag": "$.goals.away",
}


def classify_fixtures(elements: DataFrame) -> DataFrame:
    """Add ``reason`` and the seven staging columns to each fixture element.

    Reasons, first that applies: ``unparseable`` (not a JSON object), ``missing_field``,
    ``null_key`` (null fixture id), ``bad_value`` (an id or goal that is neither an integer nor
    integer text, a date that is not ISO 8601, a name over 255 characters).
    """
    parsed = elements.withColumn("_v", J.parse(F.col("record"))).withColumn(
        "_obj", F.col("_v").isNotNull() & J.is_object_text(F.col("record"))
    )
    nodes = parsed.select(
        "*", *[J.node(F.col("_v"), p).alias(n) for n, p in _FIXTURE_PATHS.items()]
    )
    n = {k: F.col(k) for k in _FIXTURE_PATHS}
    date_text = J.as_string(n["n_date"])
    kickoff = J.iso_wall_clock(date_text)
    missing = F.lit(False)
    for k in _FIXTURE_PATHS:
        missing = missing | ~J.present(n[k])
    bad = (
        _bad(J.integer_ok(n["n_id"], "bigint", allow_text=True))
        | _bad(J.value_ok(n["n_league"], J.integer_ok(n["n_league"], "bigint", allow_text=True)))
        | _bad(J.value_ok(n["n_hg"], J.integer_ok(n["n_hg"], "int", allow_text=True)))
        | _bad(J.value_ok(n["n_ag"], J.integer_ok(n["n_ag"], "int", allow_text=True)))
        | _bad(J.value_ok(n["n_date"], (J.json_type(n["n_date"]) == "STRING") & kickoff.isNotNull()))
        | _bad(J.value_ok(n["n_home"], J.name_ok(n["n_home"], MAX_NAME)))
        | _bad(J.value_ok(n["n_away"], J.name_ok(n["n_away"], MAX_NAME)))
    )
    reason = _first_reason(
        (~F.col("_obj"), UNPARSEABLE),
        (missing, MISSING),
        (J.is_json_null(n["n_id"]), NULL_KEY),
        (bad, BAD_VALUE),
    )
    out = nodes.select(
        *elements.columns,
        reason.alias("reason"),
        J.integer_value(n["n_id"], "bigint").alias("match_id"),
        J.integer_value(n["n_league"], "bigint").alias("league_id"),
        J.as_string(n["n_home"]).alias("home_team"),
        J.as_string(n["n_away"]).alias("away_team"),
        J.integer_value(n["n_hg"], "int").alias("home_goals"),
        J.integer_value(n["n_ag"], "int").alias("away_goals"),
        kickoff.alias("match_date"),
    )
    return out


def flatten_fixtures(classified: DataFrame) -> DataFrame:
    """Accepted fixture versions as staging-shaped rows, keeping their version columns."""
    return classified.filter(F.col("reason").isNull()).drop("reason", "record")


def fixture_rejects(classified: DataFrame) -> DataFrame:
    """Rejected fixture elements: ``source_file, pos, reason, record``."""
    return classified.filter(F.col("reason").isNotNull()).select(
        "source_file", "pos", "reason", "record"
    )


# ---------------------------------------------------------------- standings

_ENTRY_INTS = {
    "rank": "$.rank",
    "points": "$.points",
    "goal_diff": "$.goalsDiff",
    "played": "$.all.played",
    "wins": "$.all.win",
    "draws": "$.all.draw",
    "losses": "$.all.lose",
    "goals_for": "$.all.goals.for",
    "goals_against": "$.all.goals.against",
}

STANDING_ENTRY_COLUMNS = [
    "team_name", "rank", "played", "wins", "draws", "losses", "goals_for", "goals_against",
    "goal_diff", "points",
]


def classify_standing_files(firsts: DataFrame) -> DataFrame:
    """Check each file's first element: ``file_reason`` is ``unparseable`` (not JSON),
    ``missing_field`` (no ``league.standings`` array of arrays) or null. Adds the groups and
    ``league_id`` (``league.id`` when an integer, else null)."""
    v = J.parse(F.col("record"))
    parsed = firsts.withColumn("_v", v)
    groups = F.try_variant_get(F.col("_v"), "$.league.standings", "array<array<variant>>")
    league = J.node(F.col("_v"), "$.league.id")
    league_id = F.when(J.integer_ok(league, "bigint"), J.integer_value(league, "bigint"))
    # valid JSON that is not an object has no league.standings: a missing field
    reason = _first_reason(
        (F.col("_v").isNull(), UNPARSEABLE),
        (groups.isNull(), MISSING),
    )
    return parsed.select(
        *firsts.columns,
        reason.alias("file_reason"),
        groups.alias("groups"),
        league_id.alias("league_id"),
    )


def classify_standing_entries(files: DataFrame) -> DataFrame:
    """One row per entry of every group of every accepted file, with ``reason``:
    ``missing_field``, ``null_key`` (null team name), ``bad_value`` (a value that is neither an
    integer nor integer text, or a name over 255 characters) or null."""
    ok = files.filter(F.col("file_reason").isNull())
    groups = ok.select(
        "*", F.posexplode("groups").alias("group_index", "_group")
    ).drop("groups")
    entries = groups.select(
        "*", F.posexplode("_group").alias("entry_index", "_e")
    ).drop("_group")
    e = F.col("_e")
    nodes = entries.select(
        "*",
        J.node(e, "$.team.name").alias("n_team"),
        *[J.node(e, p).alias(f"n_{k}") for k, p in _ENTRY_INTS.items()],
    )
    team = F.col("n_team")
    missing = ~J.present(team)
    bad = _bad(J.value_ok(team, J.name_ok(team, MAX_NAME)))
    for k in _ENTRY_INTS:
        c = F.col(f"n_{k}")
        missing = missing | ~J.present(c)
        bad = bad | _bad(J.value_ok(c, J.integer_ok(c, "int", allow_text=True)))
    reason = _first_reason(
        (missing, MISSING),
        (J.is_json_null(team), NULL_KEY),
        (bad, BAD_VALUE),
    )
    return nodes.select(
        "source_file",
        "pos",
        "snapshot_date",
        "landed_at",
        "league_id",
        F.col("group_index").cast("int").alias("group_index"),
        F.col("entry_index").cast("int").alias("entry_index"),
        reason.alias("reason"),
        J.as_string(team).alias("team_name"),
        *[J.integer_value(F.col(f"n_{k}"), "int").alias(k) for k in _ENTRY_INTS],
    )


def flatten_standings(entries: DataFrame) -> DataFrame:
    """Accepted standings entries: version columns, ``league_id`` and the staging columns."""
    return entries.filter(F.col("reason").isNull()).select(
        "source_file", "group_index", "entry_index", "snapshot_date", "landed_at",
        "league_id", *STANDING_ENTRY_COLUMNS,
    )


def standing_rejects(files: DataFrame, entries: DataFrame) -> DataFrame:
    """Rejected files (null indexes) and rejected entries with their reason."""
    bad_files = files.filter(F.col("file_reason").isNotNull()).select(
        "source_file",
        F.lit(None).cast("int").alias("group_index"),
        F.lit(None).cast("int").alias("entry_index"),
        F.col("file_reason").alias("reason"),
    )
    bad_entries = entries.filter(F.col("reason").isNotNull()).select(
        "source_file", "group_index", "entry_index", "reason"
    )
    return bad_files.unionByName(bad_entries)


# ---------------------------------------------------------------- top scorers

_SCORER_STATS = {
    "goals": "$.goals.total",
    "assists": "$.goals.assists",
    "appearances": "$.games.appearences",
}


def classify_scorers(elements: DataFrame) -> DataFrame:
    """Add ``reason`` and the scorer columns to each top-scorer element.

    Reasons, first that applies: ``unparseable``, ``missing_field`` (player id or name or
    statistics absent, or the first statistics element lacks its team name or a count),
    ``empty_statistics``, ``null_key`` (null player id), ``bad_value`` (an id that is neither an
    integer nor integer text, a non-integer count, a name over 255 characters). Only the first statistics element is read; null counts
    become 0. ``league_id`` is that element's ``league.id`` when an integer.
    """
    parsed = elements.withColumn("_v", J.parse(F.col("record")))
    v = F.col("_v")
    stats = J.node(v, "$.statistics")
    stats_list = F.try_variant_get(stats, "$", "array<variant>")
    first = F.get(stats_list, 0)
    nodes = parsed.select(
        "*",
        (v.isNotNull() & J.is_object_text(F.col("record"))).alias("_obj"),
        J.node(v, "$.player.id").alias("n_id"),
        J.node(v, "$.player.name").alias("n_name"),
        stats.alias("n_stats"),
        F.size(stats_list).alias("n_stats_size"),
        first.alias("_first"),
    ).select(
        "*",
        J.node(F.col("_first"), "$.team.name").alias("n_team"),
        J.node(F.col("_first"), "$.league.id").alias("n_league"),
        *[J.node(F.col("_first"), p).alias(f"n_{k}") for k, p in _SCORER_STATS.items()],
    )
    pid, name, team = F.col("n_id"), F.col("n_name"), F.col("n_team")
    nonempty = F.coalesce(F.col("n_stats_size") > 0, F.lit(False))
    top_missing = ~J.present(pid) | ~J.present(name) | ~J.present(F.col("n_stats"))
    first_missing = ~J.present(team)
    for k in _SCORER_STATS:
        first_missing = first_missing | ~J.present(F.col(f"n_{k}"))
    missing = top_missing | (nonempty & first_missing) | (
        F.col("n_stats_size").isNull() & J.present(F.col("n_stats"))
    )
    bad = (
        _bad(J.integer_ok(pid, "bigint", allow_text=True))
        | _bad(J.value_ok(name, J.name_ok(name, MAX_NAME)))
        | _bad(J.value_ok(team, J.name_ok(team, MAX_NAME)))
    )
    for k in _SCORER_STATS:
        c = F.col(f"n_{k}")
        bad = bad | _bad(J.value_ok(c, J.integer_ok(c, "int")))
    reason = _first_reason(
        (~F.col("_obj"), UNPARSEABLE),
        (missing, MISSING),
        (~nonempty, EMPTY_STATISTICS),
        (J.is_json_null(pid), NULL_KEY),
        (bad, BAD_VALUE),
    )
    league = F.col("n_league")
    return nodes.select(
        *elements.columns,
        reason.alias("reason"),
        J.integer_value(pid, "bigint").alias("player_id"),
        J.as_string(name).alias("player_name"),
        J.as_string(team).alias("team"),
        *[
            F.coalesce(J.integer_value(F.col(f"n_{k}"), "int"), F.lit(0)).alias(k)
            for k in _SCORER_STATS
        ],
        F.when(J.integer_ok(league, "bigint"), J.integer_value(league, "bigint")).alias(
            "league_id"
        ),
    )


SCORER_COLUMNS = ["player_id", "player_name", "team", "goals", "assists", "appearances"]


def flatten_scorers(classified: DataFrame) -> DataFrame:
    """Accepted scorer versions with their version columns and ``league_id``."""
    return classified.filter(F.col("reason").isNull()).drop("reason", "record")


def scorer_rejects(classified: DataFrame) -> DataFrame:
    """Rejected scorer elements: ``source_file, pos, reason, record``."""
    return classified.filter(F.col("reason").isNotNull()).select(
        "source_file", "pos", "reason", "record"
    )
