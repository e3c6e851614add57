"""Checkpointing of intermediate results to shared storage, so that they survive executor loss."""

import atexit
import shutil
import tempfile
import threading
import uuid

from pyspark.sql import DataFrame, SparkSession

from creditloom.errors import CreditloomError
from creditloom.sources.files import Location

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_checkpoint_dir_lock = threading.Lock()


def shared_folder(spark: SparkSession) -> str:
    """This application's own folder below ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder, which goes when Python exits.
    """
    sc = spark.sparkContext
    with _checkpoint_dir_lock:
        configured_dir = spark.conf.get(_CHECKPOINT_DIR_KEY, None)
        current_dir = sc.getCheckpointDir()
        if configured_dir:
            if not (
                current_dir
                and current_dir.startswith(Location(spark, configured_dir).uri)
            ):
                sc.setCheckpointDir(configured_dir)
        elif not current_dir:
            if not sc.master.startswith("local"):
                raise CreditloomError(
                    f"set {_CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
                )
            sc.setCheckpointDir(_create_temp_dir())
        return sc.getCheckpointDir()


def _create_temp_dir() -> str:
    temp_dir = tempfile.mkdtemp(prefix="creditloom-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly materialize ``df`` to the checkpoint directory."""
    shared_folder(df.sparkSession)
    return df.checkpoint()
