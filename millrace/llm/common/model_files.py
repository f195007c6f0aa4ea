"""Save and load trained models as plain arrays in one file at any Hadoop URI. Loading never executes code."""

from io import BytesIO

import numpy as np
from numpy.typing import ArrayLike
from pyspark.sql import SparkSession

from millrace.storage import files


def save_arrays(spark: SparkSession, uri: str, **arrays: ArrayLike) -> None:
    """Write the arrays to a new compressed NPZ file. An existing file is not overwritten."""
    buffer = BytesIO()
    np.savez_compressed(buffer, **arrays)
    files.write_bytes(spark, uri, buffer.getvalue())


def load_arrays(spark: SparkSession, uri: str) -> dict[str, np.ndarray]:
    """Load the arrays from an NPZ file, keyed by name."""
    return dict(np.load(BytesIO(files.read_bytes(spark, uri)), allow_pickle=False))
