"""Lake layout: where jobs write their tables and checkpoints.

Every location comes from the session so that a cluster can point all of it
at shared storage:

* ``spark.checkpoint.dir`` – lineage cuts and streaming checkpoints.  It is
  read from the session; only when it is unset (as in a bare local session)
  a folder under the warehouse directory is used.
* ``spark.basketry.lake.dir`` – root of written tables; defaults to
  ``<spark.sql.warehouse.dir>/basketry``.

Each run writes under a fresh ``run-<uuid>`` folder, so concurrent runs never
share or delete each other's files.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

LAKE_CONF = "spark.basketry.lake.dir"


def _warehouse(spark: SparkSession) -> str:
    return spark.conf.get("spark.sql.warehouse.dir", "spark-warehouse").rstrip("/")


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, registering it with the context if needed."""
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    root = (conf_dir or f"{_warehouse(spark)}/_checkpoints").rstrip("/")
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def lake_root(spark: SparkSession) -> str:
    root = spark.conf.get(LAKE_CONF, None)
    return (root or f"{_warehouse(spark)}/basketry").rstrip("/")


def _file_system(spark: SparkSession, path: str):
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path, hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    hadoop_path, fs = _file_system(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    hadoop_path, fs = _file_system(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory()


def folders_in(spark: SparkSession, path: str) -> list[str]:
    """Folders directly in ``path``, by name; none if it doesn't exist."""
    hadoop_path, fs = _file_system(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return sorted(f"{path}/{entry.getPath().getName()}" for entry in fs.listStatus(hadoop_path) if entry.isDirectory())


def leave_mark(spark: SparkSession, path: str) -> None:
    """An empty file, which tells later runs how far this one came."""
    hadoop_path, fs = _file_system(spark, path)
    fs.create(hadoop_path, True).close()


def remove_made(spark: SparkSession, path: str) -> None:
    """Delete a folder that this run made itself."""
    hadoop_path, fs = _file_system(spark, path)
    fs.delete(hadoop_path, True)


def run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder for one run of a job."""
    return f"{lake_root(spark)}/{label}/run-{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` reliably in the checkpoint folder (survives executor loss)."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


@contextmanager
def kept_table(df: DataFrame) -> Iterator[DataFrame]:
    """``df`` written once to a new folder beside the checkpoints, for steps that each read other columns of it.

    The folder is deleted at the end of the block; what is built from the table must be materialised by then.
    """
    path = f"{checkpoint_root(df.sparkSession)}/table-{uuid.uuid4().hex}"
    try:
        df.write.parquet(path)
        yield df.sparkSession.read.parquet(path)
    finally:
        remove_made(df.sparkSession, path)
