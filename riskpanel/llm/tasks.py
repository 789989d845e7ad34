"""Helpers for running NumPy code on executors, slicing text batches to limit memory usage."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

import riskpanel
from riskpanel.llm.arrays import lengths_to_offsets
from riskpanel.llm.documents import TEXT, text_or_empty
from riskpanel.sources.files import TemporaryFolder
from riskpanel.sources.scratch import get_checkpoint_dir

SLICE_BYTES = 2 * 2**20

_LIBRARY_ARCHIVE = "riskpanel-library.zip"
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def prepare_session(spark: SparkSession) -> None:
    """Configure a session to run this library's functions on its executors.

    Spark's default Arrow batches hold dozens of text slices, and several copies of a batch are in
    memory at once. The batch size is therefore capped at two slices unless a limit is already set.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, 2 * SLICE_BYTES)
    _distribute_library(spark)


def _distribute_library(spark: SparkSession) -> None:
    """Make this library importable on the executors, once per application."""
    package_dir = Path(riskpanel.__file__).parent
    sc = spark.sparkContext
    if not package_dir.is_dir() or any(
        path.endswith(_LIBRARY_ARCHIVE) for path in sc.listFiles
    ):
        return
    content = io.BytesIO()
    with zipfile.ZipFile(content, "w") as archive:
        for source in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    folder = TemporaryFolder(spark, get_checkpoint_dir(spark))
    folder.write_bytes(_LIBRARY_ARCHIVE, content.getvalue())
    sc.addPyFile(f"{folder.path}/{_LIBRARY_ARCHIVE}")


def broadcast_cached_loader[Tool](
    spark: SparkSession, build: Callable[[bytes], Tool], path: str
) -> Callable[[], Tool]:
    """Broadcast a vocabulary file and return a loader that tasks call to get the built object.

    The object is cached per Python worker, so its tasks share one tokenizer and its caches.
    """
    content = spark.sparkContext.broadcast(Path(path).read_bytes())
    return lambda: _build_cached(build, content.value)


@lru_cache(maxsize=1)
def _build_cached[Tool](build: Callable[[bytes], Tool], content: bytes) -> Tool:
    return build(content)


def slice_by_bytes(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Split a batch into slices of whole texts. Only a slice's last text may overrun its size."""
    starts = lengths_to_offsets(pc.binary_length(texts).to_numpy())[:-1]
    boundaries = [
        0,
        *(np.flatnonzero(np.diff(starts // slice_bytes)) + 1).tolist(),
        len(texts),
    ]
    return (slice(start, end) for start, end in pairwise(boundaries) if end > start)


def apply_text_udf(
    spark: SparkSession, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply ``func`` to the text column as an Arrow UDF, treating null text as empty.

    Only the text is sent to Python, so the other columns may have any name and type.
    """
    prepare_session(spark)

    def evaluate(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in slice_by_bytes(texts):
                yield func(texts[row_slice])
        # Workers are reused, so release Arrow's unused memory for NumPy to use in the next task.
        pa.default_memory_pool().release_unused()

    # Mark as nondeterministic so the optimizer cannot copy the UDF into a filter and run it twice.
    return F.arrow_udf(evaluate, return_type).asNondeterministic()(text_or_empty())


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Prepare the session for this library and apply ``func`` with ``mapInArrow``."""
    prepare_session(df.sparkSession)
    return df.mapInArrow(func, schema)


def split_batches(
    batches: Iterator[pa.RecordBatch], slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches by the byte size of their text column, which must not contain nulls."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in slice_by_bytes(batch[TEXT], slice_bytes)
    )


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Map each slice of documents to any number of rows, treating null text as empty."""
    filled_df = df.withColumn(TEXT, text_or_empty())
    return map_batches(
        filled_df,
        lambda batches: map(func, split_batches(batches, slice_bytes)),
        schema,
    )
