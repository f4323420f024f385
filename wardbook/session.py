"""Where jobs keep their output and cut lineage.

Jobs write only below the shared folder the cluster names in
``spark.checkpoint.dir``, never to a machine-local temporary folder, so every
executor and a restarted driver see the same files. The caller owns the
session; its settings stay as they are.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; fails when none is configured."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    raise RuntimeError(
        "set spark.checkpoint.dir to a folder every executor can reach; "
        "jobs keep their tables and checkpoints there"
    )


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Point SparkContext checkpoints at the shared folder and return it."""
    base = shared_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(base)
    return base


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of one job, below the shared folder."""
    return f"{shared_dir(spark)}/wardbook/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and return the copy.

    Used in iterative jobs so that plans do not grow with every round and a
    lost executor does not replay the whole history.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored_copy(df: DataFrame) -> DataFrame:
    """Materialise ``df`` as a Parquet table in the shared folder and return the copy.

    For as many rows as the landed tables have: columns packed by value take a small part
    of the room that whole rows take in a checkpoint, and later steps read only those they need.
    """
    path = new_run_dir(df.sparkSession, "copy")
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
