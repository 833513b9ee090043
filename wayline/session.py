"""Session helpers: shared work folders and scan splits."""

from __future__ import annotations

import sys
import uuid

from pyspark import cloudpickle

from pyspark.sql import DataFrame, SparkSession

def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder for lineage cuts and job outputs.

    It is the session's ``spark.checkpoint.dir``, or the checkpoint folder set on the
    SparkContext. The library never picks a machine-local folder itself.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "set spark.checkpoint.dir (or SparkContext.setCheckpointDir) to a shared folder"
        )
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared root."""
    return f"{shared_root(spark)}/wayline-runs/{job}-{uuid.uuid4().hex[:12]}"


def spread(df: DataFrame) -> DataFrame:
    """Round-robin a DataFrame over the cluster's cores when its scan has fewer splits.

    CPU-heavy row work (JSON decoding) would otherwise run in as many tasks as the
    input has splits. A large input already has more splits than cores and is left
    as it is, so no shuffle is added at scale.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df


def file_system_paths(spark: SparkSession, folder: str) -> list[str]:
    """Immediate children of ``folder`` on the folder's Hadoop file system."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(path))


def path_exists(spark: SparkSession, p: str) -> bool:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(p)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(path))


def ship_module_by_value(module_name: str) -> None:
    """Pickle the Python functions of a module by value for Python workers.

    Workers then need no installed copy of this package for the few Arrow-batched
    helpers (HTML cell clean-up, the session state function).
    """
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
