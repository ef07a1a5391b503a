"""leaguelens: football league analytics on Spark.

Dated JSON snapshots of fixtures, standings and top scorers are validated and merged into
keyed staging tables; a star schema is maintained with repeatable incremental loads; league
tables, scorer rankings, venue form and match predictions are computed for any number of
leagues at once. Every operator is a DataFrame-in, DataFrame-out function built from Spark's
own DataFrame and Structured Streaming primitives.
"""

__version__ = "0.1.0"
