"""Session helpers: intermediate tables in the folder that driver and executors share, and concurrent jobs."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(df: DataFrame) -> str | None:
    """The shared checkpoint folder the session names (``spark.checkpoint.dir``), if any."""
    spark = df.sparkSession
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return spark.sparkContext.getCheckpointDir()
    return None


def shared_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder; where none is set, one in the warehouse folder is set first."""
    if checkpoint_dir(spark.range(0)) is None:
        spark.sparkContext.setCheckpointDir(f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_checkpoints")
    return spark.sparkContext.getCheckpointDir()


def new_folder(spark: SparkSession, what: str) -> str:
    """A path in the shared folder that no other run uses."""
    return f"{shared_folder(spark).rstrip('/')}/{what}-{uuid.uuid4().hex}"


def keep(df: DataFrame, what: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    Later steps rescan the files, so a lost executor costs no recomputation,
    and joins see plain rows, whose skewed partitions Spark can split.
    """
    path = new_folder(df.sparkSession, what)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise a DataFrame into the shared checkpoint folder and cut its lineage.

    Iterative steps (k-means, λ search, silhouette passes) then rescan the
    checkpoint instead of recomputing joins and quantiles, and a lost executor
    only costs re-reading checkpoint files.
    """
    shared_folder(df.sparkSession)
    return df.checkpoint(eager=True)


def ship_code_by_value() -> None:
    """Pickle this package's functions by value inside UDFs and pandas functions.

    Python workers then need no installed copy of the package, which suits
    notebooks and local runs. On a cluster, installing the package on the
    executors (or ``SparkContext.addPyFile`` of a zip) serves the same purpose.
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules["martlake"])


def run_concurrently(tasks: list[Callable[[], object]], workers: int = 4) -> list:
    """Run independent Spark jobs from several driver threads; results keep the task order.

    Spark schedules jobs submitted from different threads side by side, so
    many small jobs (table writes, model fits) share the executors instead of
    queueing one by one.
    """
    if workers <= 1 or len(tasks) <= 1:
        return [t() for t in tasks]
    with ThreadPoolExecutor(max_workers=min(workers, len(tasks))) as pool:
        futures = [pool.submit(t) for t in tasks]
        return [f.result() for f in futures]
