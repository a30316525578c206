"""Where jobs keep their state: checkpoints, staged results and output tables.

Everything lives under the cluster's shared checkpoint folder, read from the
session (``spark.checkpoint.dir``).  Only a local session with no such setting
gets a private temporary folder, so tests run anywhere while a cluster job
never writes to one machine's disk.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job output, set up if missing."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder all executors share")
        root = tempfile.mkdtemp(prefix="marquee-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root.rstrip("/") + "/rdd")
    return root.rstrip("/")


def checkpointed(df):
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage,
    so later steps neither recompute it nor see it change."""
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)


def run_folder(spark: SparkSession, label: str) -> str:
    """A fresh folder for one run of one job."""
    return f"{shared_root(spark)}/marquee/{label}-{uuid.uuid4().hex[:12]}"


def table_path(base_dir: str, name: str) -> str:
    """Location of a named Parquet table inside a folder of tables."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str):
    """Read one table of a folder holding ``<name>.parquet`` tables."""
    return spark.read.parquet(table_path(base_dir, name))
