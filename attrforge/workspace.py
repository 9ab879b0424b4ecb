"""Where jobs keep the folders and tables they write.

Jobs that must store results (cleaned tables, published versions, streaming
checkpoints) write below the shared folder the cluster names in
``spark.checkpoint.dir``. A machine-local temporary folder would vanish with
the executor that wrote it, so the library never falls back to one.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder; raises when none is configured."""
    d = None
    try:
        d = spark.sparkContext.getCheckpointDir()
    except Exception:
        # Sessions without a SparkContext (Spark Connect) fall back to the setting.
        d = None
    if not d:
        d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor shares")
    return d.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the shared folder."""
    return f"{shared_dir(spark)}/attrforge/{job}-{uuid.uuid4().hex[:12]}"


def run_database(spark: SparkSession, job: str) -> str:
    """Create a uniquely named database whose files live in a fresh run folder."""
    name = re.sub(r"[^a-z0-9_]", "_", f"af_{job}_{uuid.uuid4().hex[:10]}".lower())
    location = run_dir(spark, f"db-{job}")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name} LOCATION '{location}'")
    return name


def table_path(data_dir: str, table: str) -> str:
    """Path of a stored table named ``table`` inside a data folder."""
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def run_together(actions: Iterable[Callable[[], object]], max_parallel: int = 8) -> list:
    """Run independent Spark actions as concurrent jobs and return their results.

    Each action submits its own job from its own thread, so the scheduler can
    fill idle executors with one job while another waits on a straggler.
    """
    actions = list(actions)
    with ThreadPoolExecutor(max(1, min(max_parallel, len(actions)))) as pool:
        return list(pool.map(lambda act: act(), actions))
