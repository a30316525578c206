"""Session settings for large runs, sized from the input volume.

Spark's defaults (200 shuffle partitions, 128 MB scan splits) suit neither a
laptop nor a cluster reading hundreds of terabytes.  ``scale_settings`` sizes
scans and shuffles so a task handles about ``target_bytes`` and turns on the
adaptive features the jobs rely on: runtime join selection (broadcast only
when the measured side is small), partition coalescing and skewed-join
splitting.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

MB = 1024 * 1024


def scale_settings(input_bytes: int, target_bytes: int = 256 * MB, min_partitions: int = 8,
                   max_partitions: int = 200_000) -> dict[str, str]:
    """Settings for a job reading about ``input_bytes`` of Parquet/NDJSON."""
    partitions = max(min_partitions, min(max_partitions, -(-input_bytes // target_bytes)))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_bytes),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.files.maxPartitionBytes": str(target_bytes),
        "spark.sql.shuffle.partitions": str(partitions),
        # Joins against the one-row means and small key sets are broadcast;
        # anything whose measured size exceeds this is shuffled instead.
        "spark.sql.autoBroadcastJoinThreshold": str(64 * MB),
        "spark.sql.adaptive.autoBroadcastJoinThreshold": str(64 * MB),
        "spark.sql.parquet.filterPushdown": "true",
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
    }


def apply_scale_settings(spark: SparkSession, input_bytes: int, **kwargs) -> dict[str, str]:
    """Apply ``scale_settings`` to a running session (all are runtime SQL settings)."""
    settings = scale_settings(input_bytes, **kwargs)
    for key, value in settings.items():
        spark.conf.set(key, value)
    return settings
