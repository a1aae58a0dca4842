"""Working space on the storage that all executors share, named by `spark.checkpoint.dir`."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession

from beatwatch.session import session_settings

_ADAPTIVE_CACHE_SETTINGS = {
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": True
}


def shared_folder(spark: SparkSession) -> str:
    """This application's folder under `spark.checkpoint.dir`.

    Only a session on a single machine may go without the setting. It gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not checkpoint_dir and not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="beatwatch-"))
    return sc.getCheckpointDir()


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to the shared directory so the result survives executor loss."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_with_metric(
    rows: DataFrame, metric: Column
) -> tuple[DataFrame, int | None]:
    """Checkpoint `rows` and compute an integer metric in the same pass, avoiding an extra job."""
    # An `Observation` would leave the session unserialisable in Spark 4.1, which breaks MLlib.
    observed_df = rows.observe(name := uuid.uuid4().hex, metric.alias("value"))
    checkpointed_df = checkpoint(observed_df)
    return checkpointed_df, observed_df._jdf.queryExecution().observedMetrics().apply(
        name
    ).get(0)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` within the context. Lineage is preserved, so lost blocks are recomputed."""
    with session_settings(rows.sparkSession, _ADAPTIVE_CACHE_SETTINGS):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
