"""Shared scratch storage for intermediate tables that must survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from riskpanel.sources.files import TemporaryFolder

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

_scoped_folders: ContextVar[list[TemporaryFolder]] = ContextVar("scratch_scope")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory configured for intermediate data.

    It may be left unset only in local mode, where all tasks share one disk.
    """
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir.rstrip("/")
    if sc.master == "local" or sc.master.startswith("local["):
        return f"file://{tempfile.gettempdir()}"
    raise RuntimeError(
        f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors can reach"
    )


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a scratch directory, deleted when the active scope (or else the application) exits."""
    folder = TemporaryFolder(spark, get_checkpoint_dir(spark))
    _scoped_folders.get([]).append(folder)
    return folder.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete scratch directories created in the block. Required for long-running jobs."""
    created_folders: list[TemporaryFolder] = []
    token = _scoped_folders.set(created_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in created_folders:
            folder.remove()


def materialize(rows: DataFrame) -> DataFrame:
    """Compute a DataFrame once and truncate its lineage by writing it to scratch storage.

    Unlike a cache, the result survives executor loss, supports column pruning on later reads and
    gives the optimizer accurate size statistics.
    """
    return _write_and_read(rows, create_scratch_folder(rows.sparkSession))


class IterationCheckpoint(AbstractContextManager):
    """A checkpoint of iterative state, replaced on each iteration and deleted on exit."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folders: list[TemporaryFolder] = []

    def advance(self, rows: DataFrame) -> DataFrame:
        """Checkpoint ``rows``, which may derive from the previous state, and read them back."""
        self._folders.append(
            TemporaryFolder(self._spark, get_checkpoint_dir(self._spark))
        )
        checkpoint_df = self._store(rows, self._folders[-1].path)
        if len(self._folders) > 1:
            self._folders.pop(0).remove()
        return checkpoint_df

    def _store(self, rows: DataFrame, path: str) -> DataFrame:
        return _write_and_read(rows, path)

    def __exit__(self, *_: object) -> None:
        while self._folders:
            self._folders.pop().remove()


class BucketedIterationCheckpoint(IterationCheckpoint):
    """A cached checkpoint whose partitioning and row order depend only on a unique key.

    Only the initial state is shuffled. Every state is written in sorted buckets, and a cached scan
    reads each bucket back as one partition, regardless of cluster size.
    """

    # Spark's default maximum number of buckets per table.
    MOST_BUCKETS = 100_000

    def __init__(self, spark: SparkSession, key: str, buckets: int):
        super().__init__(spark)
        self._key = key
        self._buckets = min(max(buckets, 1), self.MOST_BUCKETS)
        self._cached: DataFrame | None = None

    def _store(self, rows: DataFrame, path: str) -> DataFrame:
        if self._cached is None:
            rows = rows.repartition(self._buckets, self._key)
        table_name = f"riskpanel_{uuid.uuid4().hex}"
        writer = rows.write.bucketBy(self._buckets, self._key).sortBy(self._key)
        # Each state is read only once, so dictionary encoding would cost more time than it saves.
        writer = writer.option("parquet.enable.dictionary", False)
        writer.saveAsTable(table_name, format="parquet", path=f"{path}/rows")
        checkpoint_df = self._spark.table(table_name)
        # The catalog is only needed for the bucket spec. Dropping an external table keeps its files.
        self._spark.sql(f"DROP TABLE {table_name}")
        self._release()
        self._cached = checkpoint_df.persist()
        return self._cached

    def _release(self) -> None:
        if self._cached is not None:
            self._cached.unpersist()

    def __exit__(self, *exc_info: object) -> None:
        self._release()
        super().__exit__(*exc_info)


def _write_and_read(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(f"{path}/rows")
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{path}/rows")
