"""Table scans and sinks (Parquet), with versioned replacement for staging tables.

Plain Parquet folders cannot be overwritten while they are being read, so a staging table is a
folder of numbered versions; a version counts once Spark's commit marker ``_SUCCESS`` exists,
and readers take the newest committed one. A failed write therefore never replaces a table.
"""

from __future__ import annotations

import tempfile

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from leaguelens import schemas

_VERSION_PREFIX = "v="


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_parquet(
    spark: SparkSession, path: str, schema: StructType, missing_ok: bool = False
) -> DataFrame:
    """Scan a Parquet table with a declared schema.

    With ``missing_ok`` an absent path reads as an empty table; every other failure (a corrupt
    or unreadable table) propagates, so it is never mistaken for an empty one.
    """
    try:
        df = spark.read.schema(schema).parquet(path)
        if missing_ok:
            df.schema  # resolves the path now, so absence is detected here
        return df
    except AnalysisException as e:
        if missing_ok and e.getCondition() == "PATH_NOT_FOUND":
            return spark.createDataFrame([], schema)
        raise


def read_table(
    spark: SparkSession, data_dir: str, name: str, missing_ok: bool = False
) -> DataFrame:
    """Read one of the known tables (``schemas.TABLES``) from a data folder."""
    return read_parquet(spark, table_path(data_dir, name), schemas.TABLES[name], missing_ok)


def overwrite_table(df: DataFrame, path: str) -> None:
    """Replace a dimension table."""
    df.write.mode("overwrite").parquet(path)


def append_table(df: DataFrame, path: str) -> None:
    """Append to a table, creating it on the first write."""
    df.write.mode("append").parquet(path)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _committed(spark: SparkSession, root: str, prefix: str) -> list[str]:
    """What follows ``prefix`` in the names of the committed folders under ``root``."""
    fs, p = _fs(spark, root)
    if not fs.exists(p):
        return []
    folders = [s.getPath() for s in fs.listStatus(p) if s.isDirectory() and s.getPath().getName().startswith(prefix)]
    return [f.getName()[len(prefix):] for f in folders if fs.exists(f.suffix("/_SUCCESS"))]


def committed_versions(spark: SparkSession, root: str) -> list[int]:
    """Numbers of the committed versions under a versioned table folder, ascending."""
    return sorted(map(int, _committed(spark, root, _VERSION_PREFIX)))


def committed_runs(spark: SparkSession, root: str) -> list[tuple[int, int]]:
    """First and last batch of each committed ``run=<first>-<last>`` folder."""
    return sorted((int(a), int(b)) for a, b in (name.split("-") for name in _committed(spark, root, "run=")))


def read_current(
    spark: SparkSession, root: str, schema: StructType, missing_ok: bool = True
) -> DataFrame:
    """The newest committed version of a versioned table; empty when none exists yet."""
    versions = committed_versions(spark, root)
    if not versions:
        if missing_ok:
            return spark.createDataFrame([], schema)
        raise FileNotFoundError(root)
    return spark.read.schema(schema).parquet(f"{root.rstrip('/')}/{_VERSION_PREFIX}{versions[-1]}")


def write_next_version(df: DataFrame, root: str) -> str:
    """Write ``df`` as the next version of a versioned table and return its path.

    Readers switch to it only once Spark has committed it. Reading the current version while
    writing the next one is safe, because the two live in different folders.
    """
    spark = df.sparkSession
    versions = committed_versions(spark, root)
    nxt = (versions[-1] + 1) if versions else 1
    path = f"{root.rstrip('/')}/{_VERSION_PREFIX}{nxt}"
    df.write.mode("overwrite").parquet(path)
    return path


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints (``spark.checkpoint.dir``), also
    registered as the context's checkpoint directory so ``DataFrame.checkpoint`` uses it.

    On a cluster the setting is required. A ``local`` master runs on one machine, whose own
    disk is then the shared folder, so a fresh folder is taken there when nothing is set.
    """
    try:
        sc = spark.sparkContext
    except Exception:
        # a remote (Spark Connect) session exposes no context: the setting must be there
        d = spark.conf.get("spark.checkpoint.dir", None)
        if not d:
            raise RuntimeError("spark.checkpoint.dir is not set; set it to a shared folder")
        return d.rstrip("/")
    d = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; set it to a shared folder")
        d = tempfile.mkdtemp(prefix="leaguelens-checkpoints-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(d)
    return d.rstrip("/")


def latest_version_at_most(spark: SparkSession, root: str, n: int) -> int | None:
    """The newest committed version number not above ``n``."""
    eligible = [v for v in committed_versions(spark, root) if v <= n]
    return eligible[-1] if eligible else None


def read_version(
    spark: SparkSession, root: str, schema: StructType, at_most: int | None = None
) -> DataFrame:
    """The newest committed version (optionally not above ``at_most``); empty if none."""
    if at_most is None:
        return read_current(spark, root, schema)
    v = latest_version_at_most(spark, root, at_most)
    if v is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{root.rstrip('/')}/{_VERSION_PREFIX}{v}")


def write_version(df: DataFrame, root: str, n: int) -> str:
    """Write ``df`` as version ``n`` (replacing an uncommitted or repeated attempt at ``n``).

    Keyed by a micro-batch id, this makes a replayed batch rewrite the same version instead of
    applying its changes twice.
    """
    path = f"{root.rstrip('/')}/{_VERSION_PREFIX}{n}"
    df.write.mode("overwrite").parquet(path)
    return path


def spread(df: DataFrame) -> DataFrame:
    """Round-robin rows over the cluster's cores when a scan yields fewer splits than cores.

    A small table in one unsplittable file would otherwise leave CPU-heavy work such as JSON
    parsing to one task. Large inputs already have more splits than cores and pass through
    without a shuffle.
    """
    try:
        target = df.sparkSession.sparkContext.defaultParallelism
        splits = df.rdd.getNumPartitions()
    except Exception:
        # a remote (Spark Connect) session exposes no RDDs; leave the plan as it is
        return df
    if splits < target:
        return df.repartition(target)
    return df


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str],
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Scan a staging or fact table over JDBC, split into ``num_partitions`` range queries on
    a numeric ``partition_column`` (such as ``match_id``) so the read runs in parallel."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in properties.items():
        reader = reader.option(k, v)
    if partition_column is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions))
        )
    return reader.load()


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str],
               mode: str = "append") -> None:
    """Append to (or, with ``mode='overwrite'``, replace) a table over JDBC."""
    writer = df.write.format("jdbc").option("url", url).option("dbtable", table).mode(mode)
    for k, v in properties.items():
        writer = writer.option(k, v)
    writer.save()
