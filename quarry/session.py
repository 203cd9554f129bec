"""Where jobs keep checkpoints and the tables they write.

On a cluster the shared folder is the one named by ``spark.checkpoint.dir``. A session on one machine
(a laptop or a test) may leave it unset; a folder under the SQL warehouse is used then.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

_made: set[str] = set()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables; registers it as checkpoint dir."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        if not spark.sparkContext.master.startswith("local["):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_quarry"
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root.rstrip("/") + "/rdd-checkpoints")
    return root.rstrip("/")


def output_dir(spark: SparkSession, name: str) -> str:
    """A new folder for a table that one call writes, so calls never share or replace a table."""
    path = f"{shared_dir(spark)}/quarry-output/{uuid.uuid4().hex}/{name}"
    _made.add(path)
    return path


def state_dir(spark: SparkSession, name: str) -> str:
    """A new folder for one stream's progress and tables.

    To resume a stream, pass it the folder of its earlier run instead.
    """
    return f"{shared_dir(spark)}/quarry-streams/{uuid.uuid4().hex}/{name}"


def discard(spark: SparkSession, path: str) -> None:
    """Deletes a folder that ``output_dir`` made in this process; any other is an error."""
    _made.remove(path)
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark._jsc.hadoopConfiguration()).delete(target, True)


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder and cut off from its lineage.

    The copy outlives the executors that computed it, so later steps can read it more than once.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint()


# Makes Spark delete the shuffle files of a query when it ends, not when the driver collects garbage.
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Tables for the steps of one job, deleted when the block ends, as are each step's shuffle files.

    ``with scratch_tables(spark) as keep`` gives a function that writes a DataFrame to the shared folder and
    returns what it wrote, cut off from its lineage. What leaves the block must not depend on it.
    """
    made, before = [], spark.conf.get(_SHUFFLE_CLEANUP, "false")

    def keep(df: DataFrame) -> DataFrame:
        path = output_dir(spark, "step")
        made.append(path)
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield keep
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, before)
        for path in made:
            discard(spark, path)
