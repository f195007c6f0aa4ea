"""Scratch folders on shared storage that are accessible to all executors and survive executor loss."""

import tempfile
from threading import Lock

from pyspark.sql import SparkSession

from millrace.storage import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_run_folders: dict[str, str] = {}
_lock = Lock()


def get_scratch_root(spark: SparkSession) -> str:
    """Return the configured checkpoint directory. Only local sessions may fall back to the local temp directory."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    return f"file://{tempfile.gettempdir()}"


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty folder under the scratch root. It is deleted when the application exits."""
    root = get_scratch_root(spark)
    with _lock:
        if root not in _run_folders:
            _run_folders[root] = files.create_unique_owned_folder(
                spark, root, "millrace", remove_at_exit=True
            )
    return files.create_unique_owned_folder(spark, _run_folders[root], label)


def create_scratch_folders(spark: SparkSession, *labels: str) -> list[str]:
    """Create one scratch folder per label."""
    return [create_scratch_folder(spark, label) for label in labels]
