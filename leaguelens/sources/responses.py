"""Stored feed responses: unwrapping their record arrays, daily feed health, and landing the
records as dated JSON Lines snapshots.

A response is usable when its status is 200 and its body (white space allowed around it)
parses as a JSON object whose ``response`` member is an array. Bodies are parsed once into
variants; elements are re-serialised with ``to_json``, so records compare as JSON values.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from leaguelens import schemas
from leaguelens.functions import json as J

OK_STATUS = 200
SNAPSHOT_RECORD = StructType.fromJson({
    "type": "struct",
    "fields": [
        {"name": "pos", "type": "long", "nullable": True, "metadata": {}},
        {"name": "record", "type": "string", "nullable": True, "metadata": {}},
        {"name": "file_tag", "type": "string", "nullable": True, "metadata": {}},
    ],
})


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def with_records(responses: DataFrame) -> DataFrame:
    """Add ``_records`` (the ``response`` array of a usable body, else null) and ``_usable``."""
    body = J.parse(F.col("body"))
    arr = F.try_variant_get(body, "$.response", "array<variant>")
    ok = (F.col("status") == F.lit(OK_STATUS)) & J.is_object_text(F.col("body"))
    records = F.when(ok, arr)
    return responses.withColumn("_records", records).withColumn(
        "_usable", F.col("_records").isNotNull()
    )


def unwrap_responses(responses: DataFrame) -> DataFrame:
    """One row per element of every usable response: ``response_id, feed, pos, record``."""
    r = with_records(responses).filter(F.col("_usable"))
    return r.select(
        "response_id", "feed", F.posexplode("_records").alias("pos", "_e")
    ).select(
        "response_id", "feed", F.col("pos").cast("int").alias("pos"),
        F.to_json(F.col("_e")).alias("record"),
    )


def feed_health(responses: DataFrame) -> DataFrame:
    """Per feed and UTC receipt day: responses, error statuses, bad bodies, usable and empty
    responses, and records in usable arrays."""
    r = with_records(responses).withColumn("received_date", utc_date(F.col("received_at")))
    ok_status = F.col("status") == F.lit(OK_STATUS)
    return r.groupBy("feed", "received_date").agg(
        F.count(F.lit(1)).alias("responses"),
        F.count_if(~ok_status | F.col("status").isNull()).alias("error_status"),
        F.count_if(ok_status & ~F.col("_usable")).alias("bad_body"),
        F.count_if(F.col("_usable")).alias("usable"),
        F.count_if(F.col("_usable") & (F.size("_records") == 0)).alias("empty"),
        F.coalesce(F.sum(F.when(F.col("_usable"), F.size("_records"))), F.lit(0))
        .cast("long").alias("records"),
    )


def _numbered_records(responses: DataFrame) -> DataFrame:
    """Records with their ``pos`` in the feed's day and the ``file_tag`` of their response.

    The window runs over ids and array sizes only; each response then finds the number of
    records before it by its id, and its elements are exploded last. Tags sort by receipt time,
    then response id.
    """
    r = with_records(responses).filter(F.col("_usable")).withColumn(
        "snapshot_date", utc_date(F.col("received_at"))
    )
    w = (
        Window.partitionBy("feed", "snapshot_date")
        .orderBy("received_at", "response_id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = r.select(
        "feed", "snapshot_date", "received_at", "response_id", F.size("_records").alias("_n")
    ).select(
        F.col("response_id").alias("_id"), F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_offset")
    )
    tag = F.format_string("%020d-%020d", F.unix_micros("received_at"), F.col("response_id"))
    return r.join(offsets, F.col("response_id") == F.col("_id")).select(
        "feed", "snapshot_date", "_offset", tag.alias("file_tag"),
        F.posexplode("_records").alias("_i", "_e"),
    ).select(
        "feed", "snapshot_date",
        (F.col("_offset") + F.col("_i")).cast("long").alias("pos"),
        F.to_json(F.col("_e")).alias("record"), "file_tag",
    )


def landed_records(responses: DataFrame) -> DataFrame:
    """The records of usable responses numbered per feed and UTC receipt day.

    ``pos`` runs from 0 in order of receipt time, then response id, then array position.
    """
    return _numbered_records(responses).drop("file_tag")


def snapshot_days(responses: DataFrame) -> DataFrame:
    """Distinct (feed, UTC receipt day) of all responses, usable or not."""
    return responses.select(
        "feed", utc_date(F.col("received_at")).alias("snapshot_date")
    ).distinct()


def write_snapshots(responses: DataFrame, root: str) -> None:
    """Land the records as JSON Lines in ``<root>/feed=<feed>/snapshot_date=<day>/``.

    Only the (feed, day) folders present in this batch are replaced (dynamic partition
    overwrite), so a rerun for a day replaces that day. A day whose responses hold no usable
    record is written as an empty snapshot folder.
    """
    spark = responses.sparkSession
    records = _numbered_records(responses)
    (
        records.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("feed", "snapshot_date")
        .json(root)
    )
    empty_days = snapshot_days(responses).join(
        records.select("feed", "snapshot_date").distinct(), ["feed", "snapshot_date"],
        "left_anti",
    )
    # One row per (feed, day) without records: bounded by feeds times days, not by data.
    for row in empty_days.collect():
        path = f"{root.rstrip('/')}/feed={row.feed}/snapshot_date={row.snapshot_date.isoformat()}"
        spark.createDataFrame([], SNAPSHOT_RECORD).write.mode("overwrite").json(path)


def write_snapshot(records: DataFrame, root: str, feed: str, day) -> None:
    """Land one feed's records for one day as a JSON Lines snapshot
    (``<root>/feed=<feed>/snapshot_date=<day>/``), keeping each record's ``pos``.

    ``records`` has ``pos`` and ``record`` columns. A rerun for the same day replaces that
    snapshot; an empty frame lands an empty snapshot.
    """
    path = f"{root.rstrip('/')}/feed={feed}/snapshot_date={day.isoformat()}"
    records.select(F.col("pos").cast("long"), F.col("record").cast("string")).write.mode(
        "overwrite"
    ).json(path)


def read_landed_snapshots(spark: SparkSession, root: str, feed: str) -> DataFrame:
    """Read landed snapshots of one feed in the snapshot-table shape.

    Each stored response is a snapshot file of its own, so that leagues which report on one day
    stay apart: ``source_file`` is ``<feed>_<day>_<tag>.json``, and name order is the order of
    receipt. Records landed without a tag belong to ``<feed>_<day>.json``. ``landed_at`` is the
    modification time in storage. A feed that has never landed anything reads as empty.
    """
    schema = StructType.fromJson({
        "type": "struct",
        "fields": [
            {"name": "pos", "type": "long", "nullable": True, "metadata": {}},
            {"name": "record", "type": "string", "nullable": True, "metadata": {}},
            {"name": "file_tag", "type": "string", "nullable": True, "metadata": {}},
            {"name": "snapshot_date", "type": "date", "nullable": True, "metadata": {}},
        ],
    })
    path = f"{root.rstrip('/')}/feed={feed}"
    try:
        df = spark.read.schema(schema).option("basePath", path).json(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schemas.SNAPSHOTS)
    return df.select(
        "snapshot_date",
        F.concat(F.lit(f"{feed}_"), F.date_format("snapshot_date", "yyyy-MM-dd"),
                 F.coalesce(F.concat(F.lit("_"), "file_tag"), F.lit("")), F.lit(".json"))
        .alias("source_file"),
        "pos",
        "record",
        F.col("_metadata.file_modification_time").alias("landed_at"),
    )


def read_array_files(spark: SparkSession, root: str, feed: str) -> DataFrame:
    """Read snapshot files that each hold one JSON array (``<feed>_*.json`` under ``root``),
    in the snapshot-table shape: one row per array element, ``pos`` its index.

    ``snapshot_date`` comes from the ``YYYY-MM-DD`` in the file name and ``landed_at`` from the
    file's modification time. Each file is read whole, so one file is one task and must fit in
    memory; landed JSON Lines folders (``write_snapshots``) split instead. A file that is not a
    JSON array yields one row with null ``pos`` and ``record``, so it can be reported rather
    than silently dropped.
    """
    raw = (
        spark.read.option("pathGlobFilter", f"{feed}_*.json")
        .option("recursiveFileLookup", "true")
        .text(root, wholetext=True)
        .select(
            "value",
            F.col("_metadata.file_name").alias("source_file"),
            F.col("_metadata.file_modification_time").alias("landed_at"),
        )
    )
    arr = F.try_variant_get(J.parse(F.col("value")), "$", "array<variant>")
    exploded = raw.select(
        "source_file", "landed_at",
        F.posexplode_outer(arr).alias("pos", "_e"),
    )
    return exploded.select(
        F.to_date(F.regexp_extract("source_file", r"([0-9]{4}-[0-9]{2}-[0-9]{2})", 1))
        .alias("snapshot_date"),
        "source_file",
        F.col("pos").cast("long").alias("pos"),
        F.to_json(F.col("_e")).alias("record"),
        "landed_at",
    )
