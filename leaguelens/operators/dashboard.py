"""Everything the dashboard shows, as one document per league."""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_LISTS = {
    "matches": "array<struct<id:bigint,date:string,home:string,away:string,hg:int,ag:int>>",
    "standings": "array<struct<pos:bigint,team:string,p:bigint,w:bigint,d:bigint,l:bigint,gd:string,pts:bigint>>",
    "scorers": "array<struct<rank:bigint,player_id:bigint,name:string,team:string,goals:int,assists:int,appearances:int>>",
    "teams": "array<struct<team:string,hw:double,hg:double,aw:double,ag:double>>",
}


def _listed(rows: DataFrame, name: str, order: list[str], *more) -> DataFrame:
    """Each league's rows as a list in the given order, nulls last."""
    kind = _LISTS[name]
    fields = [f.split(":")[0] for f in kind[len("array<struct<"):-2].split(",")]
    keys = [k for c in order for k in (F.col(c).isNull().alias(f"no_{c}"), F.col(c).alias(f"by_{c}"))]
    listed = F.sort_array(F.collect_list(F.struct(*keys, F.struct(*fields).alias("row"))))
    return rows.groupBy("league_id").agg(F.transform(listed, lambda x: x["row"]).cast(kind).alias(name), *more)


def league_documents(matches: DataFrame, standings: DataFrame, scorers: DataFrame, teams: DataFrame) -> DataFrame:
    """One row per league that has recent ``matches``, ``standings`` or top ``scorers``, a null league
    included, with its rows of these tables and of ``teams`` (profiles by home league) as lists.

    A list without rows is empty; ``source`` tells where the standings come from. Only the leagues'
    finished lists are brought together, never the rows behind them.
    """
    parts = [
        _listed(matches, "matches", ["n"]),
        _listed(standings, "standings", ["pos", "team"], F.max("source").alias("source")),
        _listed(scorers, "scorers", ["rank"]),
        _listed(teams, "teams", ["team"]),
    ]
    every = functools.reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    lists = [F.coalesce(F.first(c, ignorenulls=True), F.array().cast(kind)).alias(c) for c, kind in _LISTS.items()]
    return every.groupBy("league_id").agg(F.max("source").alias("source"), *lists).filter(
        "size(matches) + size(standings) + size(scorers) > 0")
