"""Command line: list the queries, or run one over a data folder and write its result.

    python -m leaguelens list
    python -m leaguelens run league_table --data /data/football --out /results/league_table
    python -m leaguelens run predict_requests_form --data /data/football --show 20
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from leaguelens.plans import analytics, feeds, form, jobs, matches, responses, standings, star


def registry() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every batch query by name; each takes ``(spark, data_dir)``."""
    # queries that write their tables come last and take the place of the plain ones
    modules = [matches, star, feeds, standings, form, responses, analytics, jobs]
    out = {}
    for module in modules:
        for name in dir(module):
            fn = getattr(module, name)
            if callable(fn) and not name.startswith("_") and fn.__doc__ and \
                    getattr(fn, "__module__", "") == module.__name__ and _takes_data_dir(fn):
                out[name] = fn
    return dict(sorted(out.items()))


def _takes_data_dir(fn) -> bool:
    code = getattr(fn, "__code__", None)
    return code is not None and code.co_varnames[:2] == ("spark", "data_dir")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="leaguelens")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the queries")
    run = sub.add_parser("run", help="run one query")
    run.add_argument("query")
    run.add_argument("--data", required=True, help="folder holding the input tables")
    run.add_argument("--out", help="write the result here as Parquet")
    run.add_argument("--show", type=int, default=0, help="print this many rows")
    args = parser.parse_args(argv)

    queries = registry()
    if args.command == "list":
        for name, fn in queries.items():
            doc = (fn.__doc__ or "").strip().splitlines()
            print(f"{name:28s} {doc[0] if doc else ''}")
        return 0
    if args.query not in queries:
        print(f"unknown query {args.query!r}; see 'list'", file=sys.stderr)
        return 2
    spark = (
        SparkSession.builder.appName(f"leaguelens {args.query}")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    df = queries[args.query](spark, args.data)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    if args.show:
        df.show(args.show, truncate=False)
    return 0
