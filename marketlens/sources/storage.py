"""Where jobs keep state and intermediate tables.

Jobs that cut lineage, keep streaming progress or write result tables need a
folder every executor can reach.  That folder is the cluster's checkpoint
folder, ``spark.checkpoint.dir``, read from the session.  Each run takes a new
sub-folder, so runs never overwrite each other.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session.

    On a cluster the session must name one: a machine-local fallback would
    break as soon as a second executor needs the data.  Under a ``local``
    master every executor is one process on one machine, so when nothing is
    set a new temporary folder is taken and set on the session.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.startswith("local"):
        root = tempfile.mkdtemp(prefix="marketlens-checkpoints-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at storage shared by all executors"
        )
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder ``<checkpoint root>/marketlens/<job>/<unique id>`` for one run."""
    return f"{checkpoint_root(spark)}/marketlens/{job}/{uuid.uuid4().hex}"


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    Used where a plan would otherwise be evaluated twice with different
    outcomes (for example a sampled range partitioning), and where a lost
    executor must not force recomputation from the raw tables.
    """
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(checkpoint_root(spark))
    return df.checkpoint(eager=True)
