"""Restartable incremental loads of landed snapshot files with Structured Streaming.

Snapshot files (Parquet in the snapshot-table shape) are read as a file stream in arrival
order; each micro-batch is merged into state tables by ``foreachBatch``. No watermark is set:
a late file is never dropped, and because versions are ordered by ``(source_file, pos)`` rather
than by arrival, a late older file still wins where the batch rules say it should.

State grows by what each batch brings (``sources.changes``): a batch writes its own checked
elements and never rewrites the others. Staging is read from these tables by the same rules as a batch
load, so it ends at the same rows however the files arrived. A copy of an element that lands later
replaces the earlier one even if it is rejected. A replayed batch rewrites exactly what it wrote
before, and a stop at any point loses and repeats nothing.

Layout under ``warehouse``::

    base_matches/v=0               match staging before the first batch (never rewritten)
    base_totals/v=0                its totals by league and team
    elements/<feed>/run=A-B        checked elements of the batches A to B
    ties/fixtures/batch=N          elements of which batch N brought differing copies with one landing time
    match_changes/batch=N          rows that batch N added to match staging or took from it
    league_totals/run=A-B          what the batches changed in the totals
    facts/batch=N                  facts appended by batch N; -2 and -1 hold the stored facts and those
                                   of the starting staging
    dims/<name>/v=N                dimensions rebuilt from all clean staging
    quarantine/<feed>/batch=N      rejected records of batch N
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (
    ArrayType, DateType, IntegerType, LongType, StringType, StructField, StructType, TimestampType,
)

from leaguelens import schemas
from leaguelens.operators import feeds, league, merge, staging, star
from leaguelens.operators.quality import quality_gates
from leaguelens.sources import tables as T
from leaguelens.sources.changes import ChangeLog

#: Bytes of landed files that a micro-batch takes.
BATCH_SIZE = 4 << 30
_TOTAL_COLUMNS = ["p", "w", "d", "l", "sum_gf", "n_gf", "sum_ga", "n_ga", "pts"]
_TOTALS = StructType([StructField("league_id", LongType()), StructField("team", StringType()),
                      *(StructField(c, LongType()) for c in _TOTAL_COLUMNS)])
_ELEMENT = ["source_file", "pos"]
_TIES = StructType([StructField("source_file", StringType()), StructField("pos", LongType()), StructField("batch", IntegerType())])
_REASON = StructField("reason", StringType())
_FIXTURES = StructType([*schemas.SNAPSHOTS.fields, _REASON, *schemas.MATCHES.fields])
_SCORERS = StructType([*schemas.SNAPSHOTS.fields, _REASON, StructField("player_id", LongType()), StructField("player_name", StringType()),
                       StructField("team", StringType()), *(StructField(c, IntegerType()) for c in ("goals", "assists", "appearances")),
                       StructField("league_id", LongType())])
_ENTRY = StructType([StructField("group_index", IntegerType()), StructField("entry_index", IntegerType()), StructField("league_id", LongType()),
                     StructField("team_name", StringType()), *(StructField(c, IntegerType()) for c in feeds.STANDING_ENTRY_COLUMNS[1:])])
_STANDINGS = StructType([StructField("source_file", StringType()), StructField("pos", LongType()), StructField("landed_at", TimestampType()),
                         StructField("record", StringType()), StructField("snapshot_date", DateType()), StructField("entries", ArrayType(_ENTRY))])


def snapshot_stream(
    spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A file stream of landed snapshot files (Parquet, snapshot-table schema), oldest first.

    A micro-batch takes files of up to ``BATCH_SIZE`` bytes in all, unless their number is given. Every
    batch looks up earlier elements, so many small ones would read them over and over.
    """
    reader = spark.readStream.schema(schemas.SNAPSHOTS).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    else:
        reader = reader.option("maxBytesPerTrigger", str(BATCH_SIZE))
    return reader.parquet(landing_dir)


# ---------------------------------------------------------------- state steps


def _totals_of(rows: DataFrame, sign: int) -> DataFrame:
    """Signed per (league, team) contributions of match rows to the running totals."""
    tr = league.team_results(rows, keep=("league_id",))
    s = F.lit(sign)
    return tr.groupBy("league_id", "team").agg(
        (F.count(F.lit(1)) * s).alias("p"),
        (F.count_if(F.col("pts") == 3) * s).alias("w"),
        (F.count_if(F.col("pts") == 1) * s).alias("d"),
        (F.count_if(F.col("pts") == 0) * s).alias("l"),
        (F.coalesce(F.sum("gf"), F.lit(0)) * s).alias("sum_gf"),
        (F.count("gf") * s).alias("n_gf"),
        (F.coalesce(F.sum("ga"), F.lit(0)) * s).alias("sum_ga"),
        (F.count("ga") * s).alias("n_ga"),
        (F.sum("pts").cast("long") * s).alias("pts"),
    )


def _sum_totals(rows: DataFrame) -> DataFrame:
    # null league ids and team names are groups of their own, as in the batch table
    return rows.groupBy("league_id", "team").agg(*[F.sum(c).cast("long").alias(c) for c in _TOTAL_COLUMNS])


def _add_totals(before: DataFrame, changes: DataFrame) -> DataFrame:
    return _sum_totals(before.unionByName(changes)).filter(F.col("p") > 0)


def league_table_from_totals(totals: DataFrame) -> DataFrame:
    """The numbered league table from running totals."""
    gd = F.when(
        (F.col("n_gf") > 0) & (F.col("n_ga") > 0), F.col("sum_gf") - F.col("sum_ga")
    )
    t = totals.select("league_id", "team", "p", "w", "d", "l", gd.alias("gd"), "pts")
    return league.number_table(t, ("league_id",))


def _earliest(elements: DataFrame, base: DataFrame) -> DataFrame:
    """The match rows that elements add to the starting staging."""
    accepted = feeds.flatten_fixtures(feeds.distinct_elements(elements))
    first = merge.earliest_versions(accepted, "match_id", staging.FIXTURE_ORDER, schemas.MATCH_COLUMNS)
    return first.join(base.select("match_id"), "match_id", "left_anti").select(*schemas.MATCH_COLUMNS)


class FixtureState:
    """Match staging and league totals kept current batch by batch."""

    def __init__(self, spark: SparkSession, warehouse: str, track_totals: bool = True):
        self.spark = spark
        self.root = warehouse.rstrip("/")
        self.track_totals = track_totals
        self.elements = ChangeLog(spark, f"{self.root}/elements/fixtures", _FIXTURES, feeds.distinct_elements)
        self.total_changes = ChangeLog(spark, f"{self.root}/league_totals", _TOTALS, _sum_totals)

    def seed(self, base: DataFrame) -> None:
        """Store the starting match staging once (a restart keeps the first one)."""
        if not T.committed_versions(self.spark, f"{self.root}/base_matches"):
            T.write_version(base.select(*schemas.MATCH_COLUMNS), f"{self.root}/base_matches", 0)
        if self.track_totals and not T.committed_versions(self.spark, f"{self.root}/base_totals"):
            T.write_version(_totals_of(self.base(), 1), f"{self.root}/base_totals", 0)

    def base(self) -> DataFrame:
        return T.read_version(self.spark, f"{self.root}/base_matches", schemas.MATCHES)

    def staging(self) -> DataFrame:
        """Current match staging: the starting rows plus the new matches."""
        return self.base().unionByName(_earliest(self._comparable(self.elements.read()), self.base()))

    def versions(self, batch_id: int) -> DataFrame:
        """The distinct elements of one batch; ``record`` holds the text of rejected ones."""
        return feeds.distinct_elements(self._comparable(self.elements.read_batch(batch_id)))

    def _comparable(self, elements: DataFrame) -> DataFrame:
        """Elements without the texts that nothing needs, so that shuffles and sorts don't carry them.

        A text is kept if the element was rejected, or if it decides between copies that landed at
        the same time.
        """
        ties = T.read_parquet(self.spark, f"{self.root}/ties/fixtures", _TIES, missing_ok=True)
        marked = elements.join(ties.select(*_ELEMENT, F.lit(True).alias("tied")).distinct(), _ELEMENT, "left")
        needed = F.col("tied") | F.col("reason").isNotNull()
        return marked.withColumn("record", F.when(needed, F.col("record"))).select(*elements.columns)

    def _note_ties(self, before: DataFrame, new: DataFrame, batch_id: int) -> None:
        """Store which elements have copies with one landing time but different texts."""
        landed = [*_ELEMENT, "landed_at"]
        text = F.xxhash64("record").alias("text")
        earlier = before.select(*landed, text).join(new.select(*landed), landed, "left_semi")
        copies = new.select(*landed, text).unionByName(earlier).groupBy(*landed).agg(
            F.min("text").alias("low"), F.max("text").alias("high"))
        copies.filter("low <> high").select(*_ELEMENT).write.mode("overwrite").parquet(f"{self.root}/ties/fixtures/batch={batch_id}")

    def league_table(self) -> DataFrame:
        before = T.read_version(self.spark, f"{self.root}/base_totals", _TOTALS)
        return league_table_from_totals(_add_totals(before, self.total_changes.read()))

    def apply(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Merge one micro-batch of fixture snapshot rows; return the rows of match staging
        that this batch inserted or replaced.

        Only matches named by an element of the batch, or by an earlier copy of one, can change.
        Their rows are worked out from the elements before and after the batch.
        """
        before = self.elements.read(batch_id)
        new = self.elements.append(feeds.classify_fixtures(T.spread(batch)), batch_id)
        self._note_ties(before, new, batch_id)
        feeds.fixture_rejects(self.versions(batch_id)).write.mode("overwrite").parquet(f"{self.root}/quarantine/fixtures/batch={batch_id}")
        before, new = self._comparable(before), self._comparable(new)
        copies = before.select("match_id", *_ELEMENT).join(new.select(*_ELEMENT), _ELEMENT, "left_semi")
        touched = new.select("match_id").union(copies.select("match_id")).filter("match_id IS NOT NULL").distinct()
        naming = before.select("match_id", *_ELEMENT).join(touched, "match_id", "left_semi").select(*_ELEMENT).distinct()
        old = before.join(naming.union(new.select(*_ELEMENT)).distinct(), _ELEMENT, "left_semi")
        signed = [_earliest(rows, self.base()).join(touched, "match_id", "left_semi").withColumn("change", F.lit(sign))
                  for rows, sign in ((old.unionByName(new), 1), (old, -1))]
        changes = signed[0].unionByName(signed[1]).groupBy(*schemas.MATCH_COLUMNS).agg(F.sum("change").alias("change")).filter("change <> 0")
        path = f"{self.root}/match_changes/batch={batch_id}"
        changes.write.mode("overwrite").parquet(path)
        changes = self.spark.read.schema(changes.schema).parquet(path)
        added = changes.filter("change > 0").drop("change")
        if self.track_totals:
            self.total_changes.append(_sum_totals(_totals_of(added, 1).unionByName(_totals_of(changes.filter("change < 0"), -1))), batch_id)
        return added

    def first_staged(self, batch_id: int) -> DataFrame:
        """The rows of matches that batch ``batch_id`` brought into match staging."""
        changes = self.spark.read.parquet(f"{self.root}/match_changes/batch={batch_id}")
        replaced = changes.filter("change < 0").select("match_id")
        return changes.filter("change > 0").join(replaced, "match_id", "left_anti").select(*schemas.MATCH_COLUMNS)


class FeedState:
    """Standings and scorer staging kept current batch by batch."""

    def __init__(self, spark: SparkSession, warehouse: str):
        self.spark = spark
        self.root = warehouse.rstrip("/")
        self.files = ChangeLog(spark, f"{self.root}/elements/standings", _STANDINGS, feeds.first_elements)
        self.players = ChangeLog(spark, f"{self.root}/elements/topscorers", _SCORERS, feeds.distinct_elements)

    def standings(self, loaded_at=None) -> DataFrame:
        """Standings staging from the latest accepted entry of each team."""
        entries = feeds.first_elements(self.files.read()).select(
            "source_file", "landed_at", "snapshot_date", F.inline("entries")).withColumn("reason", F.lit(None).cast("string"))
        return staging.standings_staging(entries, loaded_at=loaded_at)

    def scorers(self, loaded_at=None) -> DataFrame:
        """Scorer staging: names and clubs from first versions, counts from the latest."""
        return staging.scorer_staging(feeds.distinct_elements(self.players.read()), loaded_at=loaded_at)

    def apply_standings(self, batch: DataFrame, batch_id: int) -> None:
        files = staging.standing_files(batch).persist()
        try:
            entries = staging.standing_entries(files).persist()
            feeds.standing_rejects(files, entries).write.mode("overwrite").parquet(f"{self.root}/quarantine/standings/batch={batch_id}")
            accepted = feeds.flatten_standings(entries).groupBy("source_file").agg(
                F.collect_list(F.struct(*_ENTRY.names)).alias("entries"))
            self.files.append(files.join(accepted, "source_file", "left"), batch_id)
            entries.unpersist()
        finally:
            files.unpersist()

    def apply_scorers(self, batch: DataFrame, batch_id: int) -> None:
        new = self.players.append(staging.scorer_versions(batch), batch_id)
        feeds.scorer_rejects(new).write.mode("overwrite").parquet(f"{self.root}/quarantine/topscorers/batch={batch_id}")


class StarState:
    """Facts appended per batch and dimensions rebuilt from all clean staging."""

    def __init__(self, spark: SparkSession, warehouse: str):
        self.spark = spark
        self.root = warehouse.rstrip("/")

    def seed(self, facts: DataFrame | None, base: DataFrame) -> None:
        """Start from stored facts and those of the starting match staging, once."""
        if T.committed_versions(self.spark, f"{self.root}/facts_seed"):
            return
        stored = facts if facts is not None else self.spark.createDataFrame([], schemas.FACTS)
        stored.select(*schemas.FACT_COLUMNS).write.mode("overwrite").parquet(f"{self.root}/facts/batch=-2")
        self.apply(base, base, -1)
        T.write_version(self.spark.createDataFrame([], "x int"), f"{self.root}/facts_seed", 0)

    def facts(self, before_batch: int | None = None) -> DataFrame:
        schema = StructType([*schemas.FACTS.fields, StructField("batch", IntegerType())])
        df = T.read_parquet(self.spark, f"{self.root}/facts", schema, missing_ok=True)
        if before_batch is not None:
            df = df.filter(F.col("batch") < before_batch)
        return df.select(*schemas.FACT_COLUMNS)

    def apply(self, rows: DataFrame, all_staging: DataFrame, batch_id: int) -> None:
        """Append facts of clean ``rows`` not stored yet; rebuild the dimensions if there are any rows."""
        candidates = star.fact_matches(quality_gates(rows))
        delta = star.new_facts(candidates, self.facts(before_batch=batch_id))
        delta.write.mode("overwrite").parquet(f"{self.root}/facts/batch={batch_id}")
        if rows.isEmpty():
            return
        clean = quality_gates(all_staging)
        for name, build in (
            ("dim_teams", star.dim_teams),
            ("dim_leagues", star.dim_leagues),
            ("dim_dates", star.dim_dates),
        ):
            T.write_version(build(clean), f"{self.root}/dims/{name}", batch_id + 1)


class Warehouse:
    """All staging and star tables of one folder, brought forward by numbered batches."""

    def __init__(self, spark: SparkSession, root: str):
        self.fixtures = FixtureState(spark, root, track_totals=False)
        self.feeds = FeedState(spark, root)
        self.star = StarState(spark, root)

    def seed(self, matches: DataFrame, facts: DataFrame | None) -> None:
        self.fixtures.seed(matches)
        self.star.seed(facts, self.fixtures.base())

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Stage a batch of snapshot rows of all feeds (column ``feed``), then append its new facts."""
        part = {feed: batch.filter(F.col("feed") == feed).drop("feed") for feed in ("fixtures", "standings", "topscorers")}
        added = self.fixtures.apply(part["fixtures"], batch_id)
        self.feeds.apply_standings(part["standings"], batch_id)
        self.feeds.apply_scorers(part["topscorers"], batch_id)
        self.star.apply(added, self.fixtures.staging(), batch_id)


# ---------------------------------------------------------------- jobs


def stage_fixtures_stream(
    spark: SparkSession,
    landing_dir: str,
    warehouse: str,
    checkpoint: str,
    base_matches: DataFrame,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the fixture staging stream: new matches from their earliest accepted version,
    with running league totals. Returns the started query."""
    state = FixtureState(spark, warehouse)
    state.seed(base_matches)

    def process(batch: DataFrame, batch_id: int) -> None:
        state.apply(batch, batch_id)

    writer = (
        snapshot_stream(spark, landing_dir, max_files_per_trigger)
        .writeStream.foreachBatch(process)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="1 minute"
    )
    return writer.start()


def refresh_stream(
    spark: SparkSession,
    landing: dict[str, str],
    warehouse: str,
    checkpoint: str,
    base_matches: DataFrame,
    stored_facts: DataFrame | None,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the full incremental refresh over the three feeds' landing folders (keys
    ``fixtures``, ``standings``, ``topscorers``): all three staging tables, appended facts and
    rebuilt dimensions, per micro-batch."""
    tables = Warehouse(spark, warehouse)
    tables.seed(base_matches, stored_facts)

    streams = None
    for feed, path in landing.items():
        s = snapshot_stream(spark, path, max_files_per_trigger).withColumn("feed", F.lit(feed))
        streams = s if streams is None else streams.unionByName(s)

    def process(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            tables.apply(batch, batch_id)
        finally:
            batch.unpersist()

    writer = streams.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="1 minute"
    )
    return writer.start()
