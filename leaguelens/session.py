"""Spark settings sized for the data, for a cluster session.

The queries rely on adaptive execution (runtime coalescing of small shuffle partitions,
splitting of skewed join partitions, conversion to broadcast joins when a side measures small)
and on a shared checkpoint folder for iterative jobs and global numbering.
"""

from __future__ import annotations

import math

TARGET_PARTITION_BYTES = 128 * 1024 * 1024


def cluster_conf(input_bytes: int, total_cores: int, checkpoint_dir: str) -> dict[str, str]:
    """Settings for a job reading about ``input_bytes`` on ``total_cores`` executor cores.

    Shuffle partitions start at roughly one per 128 MB of input (at least two waves of
    tasks); adaptive execution then merges the small ones, so the figure is an upper bound,
    not a target. Scan splits stay at 128 MB, which keeps a task's working set well inside an
    executor's memory share.
    """
    partitions = max(2 * total_cores, math.ceil(input_bytes / TARGET_PARTITION_BYTES))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(TARGET_PARTITION_BYTES),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(TARGET_PARTITION_BYTES),
        "spark.sql.session.timeZone": "UTC",
        "spark.checkpoint.dir": checkpoint_dir,
    }
