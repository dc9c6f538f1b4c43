"""Checkpointing and caching helpers for intermediate results that tolerate executor loss."""

import atexit
import shutil
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"


def get_shared_dir(spark: SparkSession) -> str:
    """This application's own folder inside the one that ``spark.checkpoint.dir`` names.

    Only a session on a single machine may leave the setting out. It gets a temporary folder,
    which is removed when the process ends.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_CONF, None)
        if not checkpoint_dir:
            if not sc.master.startswith("local"):
                raise ValueError(
                    f"set {CHECKPOINT_DIR_CONF} to a folder all executors share"
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="townvoice-")
            atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
        sc.setCheckpointDir(checkpoint_dir)
    return sc.getCheckpointDir()


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared directory, truncating its lineage."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse within the context. Lost blocks are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
