"""The shared checkpoint folder where jobs store intermediate results."""

import functools
import tempfile
import threading
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_setup_lock = threading.Lock()


@functools.cache
def _get_local_temp_dir() -> tempfile.TemporaryDirectory:
    """Return the process-wide temporary folder, which Python removes on exit."""
    return tempfile.TemporaryDirectory(prefix="martwatch-", ignore_cleanup_errors=True)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """The folder that `spark.checkpoint.dir` names, with the session ready to checkpoint into it.

    Only a session on a single machine may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    with _setup_lock:
        folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
        if not folder:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
                )
            folder = _get_local_temp_dir().name
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(folder)
    return folder


def generate_temp_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique path under the checkpoint folder."""
    return f"{get_checkpoint_folder(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
