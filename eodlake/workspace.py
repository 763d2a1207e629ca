"""Shared scratch storage that is accessible to all executors and survives executor loss."""

import atexit
import shutil
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from eodlake.errors import LakeError

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder named in ``spark.checkpoint.dir``, and make sure that checkpoints go there.

    Only a session on a single machine may leave it unset. It gets a temporary folder, which lasts as
    long as the process.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    shared_dir = spark.conf.get(SHARED_FOLDER_SETTING, None) or checkpoint_dir
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise LakeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
            )
        shared_dir = _create_temp_folder()
    if not checkpoint_dir:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_folder_path(spark: SparkSession, label: str) -> str:
    """Return a unique directory path in shared storage."""
    return f"{get_shared_folder(spark)}/eodlake/{label}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage, truncating its lineage."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize_as_parquet(df: DataFrame, label: str) -> DataFrame:
    """Like ``materialize``, but use Parquet for smaller files, column pruning and size estimates for the planner."""
    path = new_folder_path(df.sparkSession, label)
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _create_temp_folder() -> str:
    temp_dir = tempfile.mkdtemp(prefix="eodlake-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir
