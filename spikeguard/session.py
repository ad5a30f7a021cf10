"""Session helpers: working folders and reliable checkpoints.

Every folder the library writes to on its own account lives under the shared
checkpoint folder that the cluster names in ``spark.checkpoint.dir``. The library
never falls back to a machine-local temporary folder: if the setting is missing it
raises, and the caller (a test, a notebook) decides where that folder is.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    Reads ``spark.checkpoint.dir`` (or a folder already given to the SparkContext)
    and makes sure the SparkContext uses it for ``DataFrame.checkpoint()``.
    """
    sc = spark.sparkContext
    current = sc._jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get()
    configured = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if not configured:
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; point it at a folder every executor can reach"
        )
    sc.setCheckpointDir(configured)
    return sc._jsc.sc().getCheckpointDir().get()


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the checkpoint folder for one job's output."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/spikeguard-work/{name}-{uuid.uuid4().hex[:12]}"


def reliable(df: DataFrame, name: str = "stage") -> DataFrame:
    """Materialise ``df`` as Parquet in the shared checkpoint folder and read it back.

    Used for small, expensive intermediate results (fitted forests, raw scores
    that are read twice): the plan runs once, its lineage is cut, and a lost
    executor never forces it to be recomputed. Unlike an eager RDD checkpoint of
    an unpersisted plan, writing the table computes the plan a single time.
    """
    spark = df.sparkSession
    path = work_path(spark, name)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
