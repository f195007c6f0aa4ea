"""Helpers for running Arrow and NumPy code on the executors."""

from collections.abc import Callable, Iterator, Sequence
from io import BytesIO
from pathlib import Path
from threading import Lock
from zipfile import ZipFile

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

import millrace
from millrace.storage import files
from millrace.storage.scratch import create_scratch_folder

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20

Batches = Iterator[pa.RecordBatch]

_prepared_applications: set[str] = set()
_lock = Lock()


def prepare_workers(spark: SparkSession) -> None:
    """Ship this library to the Python workers and limit the Arrow batch size unless it is already configured."""
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)
    sc = spark.sparkContext
    with _lock:
        if sc.applicationId not in _prepared_applications:
            uri = files.join(
                create_scratch_folder(spark, "code"), "millrace-workers.zip"
            )
            files.write_bytes(spark, uri, _library_archive())
            sc.addPyFile(uri)
            _prepared_applications.add(sc.applicationId)


def _library_archive() -> bytes:
    package_dir = Path(millrace.__file__).parent
    buffer = BytesIO()
    with ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for source in sorted(package_dir.rglob("*.py")):
            archive.write(source, source.relative_to(package_dir.parent))
    return buffer.getvalue()


def make_arrow_udf(
    spark: SparkSession, func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Prepare the workers and wrap a function over Arrow arrays as a UDF."""
    prepare_workers(spark)

    def apply(*arrays: pa.Array) -> pa.Array:
        return func(*arrays)

    return arrow_udf(apply, return_type)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``func`` to the Arrow record batches of each partition."""
    prepare_workers(df.sparkSession)
    return df.mapInArrow(func, schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.RecordBatch, np.ndarray], Batches],
    schema: str,
) -> DataFrame:
    """Call ``func(batch, bounds)`` on batches of complete groups; group ``i`` is ``batch[bounds[i]:bounds[i + 1]]``.

    Unlike ``applyInArrow``, this processes many small groups per call. The keys must be non-null integers, and the
    caller must ensure that group sizes are bounded.
    """

    def apply_to_groups(batches: Batches) -> Batches:
        pending = []
        for batch in batches:
            batch = pa.concat_batches([*pending, batch])
            key_changed = np.any(
                [np.diff(batch[key].to_numpy()) != 0 for key in keys], axis=0
            )
            bounds = np.append(0, np.flatnonzero(key_changed) + 1)
            if len(bounds) > 1:
                yield from func(batch.slice(0, bounds[-1]), bounds)
            pending = [batch.slice(bounds[-1])]
        for batch in pending:
            yield from func(batch, np.array([0, len(batch)]))

    return map_batches(
        df.repartition(*keys).sortWithinPartitions(*keys), apply_to_groups, schema
    )
