"""Tables that grow by small numbered batches.

Each batch writes only its own rows, as one run of files. Every ``FAN`` runs of one size are merged
into a larger one, so a row is rewritten a logarithmic number of times and a reader opens few runs.
Rows may replace earlier ones; ``settle`` drops the replaced rows when runs are merged, and readers
apply the same rule to what they read.

A run counts once Spark has committed it. Batches are numbered from 0 without gaps. Writing the last
batch again, as after a failure, replaces exactly what it wrote before.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from leaguelens.sources.tables import committed_runs

FAN = 8


class ChangeLog:
    def __init__(self, spark: SparkSession, root: str, schema: StructType, settle: Callable[[DataFrame], DataFrame]):
        self.spark, self.root, self.schema, self.settle = spark, root.rstrip("/"), schema, settle

    def _path(self, first: int, last: int) -> str:
        return f"{self.root}/run={first}-{last}"

    def _read(self, first: int, last: int, longest: int) -> DataFrame:
        """Rows of the batches ``first`` to ``last``, from the largest runs of at most ``longest`` batches."""
        ends: dict[int, int] = {}
        for a, b in committed_runs(self.spark, self.root):
            if b <= last and b - a < longest:
                ends[a] = max(b, ends.get(a, a))
        paths = []
        while first <= last:
            if first not in ends:
                raise FileNotFoundError(self._path(first, first))
            paths.append(self._path(first, ends[first]))
            first = ends[first] + 1
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def batches(self) -> int:
        """How many batches have been written."""
        return max((b + 1 for _, b in committed_runs(self.spark, self.root)), default=0)

    def read(self, batches: int | None = None) -> DataFrame:
        """The rows of all batches, or of the first ``batches``. Replaced rows may be among them."""
        n = self.batches() if batches is None else batches
        return self._read(0, n - 1, n)

    def read_batch(self, batch: int) -> DataFrame:
        """The rows of one batch."""
        return self._read(batch, batch, 1)

    def append(self, rows: DataFrame, batch: int) -> DataFrame:
        """Write a batch and return its rows as written."""
        rows.select(*self.schema.names).write.mode("overwrite").parquet(self._path(batch, batch))
        size = FAN
        while (batch + 1) % size == 0:
            first = batch + 1 - size
            merged = self.settle(self._read(first, batch, size // FAN)).select(*self.schema.names)
            merged.write.mode("overwrite").parquet(self._path(first, batch))
            size *= FAN
        return self.read_batch(batch)
