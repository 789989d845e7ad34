"""Tables stored as plain Parquet directories at fixed paths, directly readable by any tool.

Each directory contains only the current rows, so there is no merge-on-read. A DataFrame read from
a table is valid only until the next write to that table.
"""

from __future__ import annotations

import math
import posixpath
from collections.abc import Iterable, Sequence
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskpanel.functions.compose import quoted
from riskpanel.operators.ordering import first_row_per_group
from riskpanel.operators.skew import (
    get_broadcast_threshold,
    find_heavy_groups,
    disable_broadcast,
    row_size_expr,
)
from riskpanel.session import SHUFFLE_PARTITIONS
from riskpanel.sources.files import Folder
from riskpanel.sources.scratch import materialize, scratch_scope
from riskpanel.sources.swaps import SwappableFolder

# Partition columns of keyed and append-only tables. Visible to other tools; ``read`` omits them.
BUCKET, ADDITION = "key_bucket", "addition_no"

# Session config key and default for the mean bucket size above which a table is rebucketed.
BUCKET_BYTES_SETTING = "spark.riskpanel.bucketBytes"
BUCKET_BYTES = 512 * 2**20

# Likewise for mean rows per bucket. One task sorts each bucket, at many times its compressed size.
BUCKET_ROWS_SETTING = "spark.riskpanel.bucketRows"
BUCKET_ROWS = 750_000

# Snappy, Spark's default, only encodes repeated sequences, so it can't shrink hashes or other IDs.
COMPRESSION = "zstd"

_METADATA_FILE = "_notes.json"


class StagedWrite(NamedTuple):
    """An unpublished write: the rows read back from staging, and their step ID."""

    rows: DataFrame
    step: str


class OverwriteTable:
    """A table that is overwritten in full. Each write publishes its ``notes`` as metadata."""

    def __init__(self, spark: SparkSession, path: str, attic: str | None = None):
        self.spark = spark
        self._folder = SwappableFolder(spark, path, attic)
        self.path = self._folder.path

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return bool(self._notes())

    def note(self, name: str, default: Any = None) -> Any:
        """Return a metadata value from the latest write."""
        return self._notes().get(name, default)

    def read(self) -> DataFrame:
        """Read the table as of the last committed write."""
        return self._scan(
            self._folder.locate(), self._schema(), self.note("partition_by")
        )

    def replace(
        self, rows: DataFrame, partition_by: Sequence[str] = (), **notes: Any
    ) -> DataFrame:
        """Overwrite the table with ``rows``, which may derive from it, and read it back."""
        self.publish(self.stage(rows, partition_by, **notes))
        return self.read()

    def stage(
        self, rows: DataFrame, partition_by: Sequence[str] = (), **notes: Any
    ) -> StagedWrite:
        """Write ``rows`` to staging without modifying the live table."""
        return self._write(rows, notes, partition_by)

    def publish(self, staged: StagedWrite) -> None:
        """Replace the live table with a staged write."""
        self._folder.swap(staged.step)

    def keyed_by(self, key: Sequence[str]) -> KeyedTable:
        """Return this table as a ``KeyedTable`` that supports upserts on ``key``."""
        return KeyedTable(self.spark, self.path, key, attic=self._folder.attic)

    def _write(
        self,
        rows: DataFrame,
        notes: dict[str, Any],
        partition_by: Sequence[str],
        below: str = "",
    ) -> StagedWrite:
        step_id = self._folder.new_step()
        visible_cols = [name for name in partition_by if name != BUCKET]
        schema = (rows.drop(BUCKET) if BUCKET in partition_by else rows).schema.toDDL()
        staging = self._folder.staging(step_id)
        writer = rows.write.option("compression", COMPRESSION)
        writer.parquet(
            f"{staging.path}/{below}", partitionBy=list(partition_by) or None
        )
        staging.write_json(
            _METADATA_FILE, notes | {"schema": schema, "partition_by": visible_cols}
        )
        return StagedWrite(self._scan([staging.path], schema, visible_cols), step_id)

    def _notes(self) -> dict[str, Any]:
        for path in self._folder.locate([_METADATA_FILE]):
            return Folder(self.spark, posixpath.dirname(path)).read_json(_METADATA_FILE)
        return {}

    def _schema(self) -> str:
        schema = self.note("schema")
        if schema is None:
            raise FileNotFoundError(f"no table has been published at {self.path}")
        return schema

    def _scan(
        self, paths: Sequence[str], schema: str, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        reader = self.spark.read.schema(schema)
        if not partition_by:
            return reader.parquet(*paths, recursiveFileLookup=True)
        # An interrupted swap leaves partitions with no common base path, which Spark would reject.
        return (
            reader.option("ignoreInvalidPartitionPaths", True)
            .parquet(*paths)
            .drop(ADDITION)
        )


class AppendOnlyTable(OverwriteTable):
    """An append-only table. Each append is committed atomically as its own partition."""

    def stage(
        self, rows: DataFrame, partition_by: Sequence[str] = (), **notes: Any
    ) -> StagedWrite:
        append_id = self.note("additions", 0) + 1
        notes |= {"additions": append_id}
        return self._write(rows, notes, partition_by, below=f"{ADDITION}={append_id}")

    def append(
        self, rows: DataFrame, partition_by: Sequence[str] = (), **notes: Any
    ) -> None:
        """Append rows atomically, without reading or listing the existing data files.

        Columns are matched by name, and missing ones are filled with null. Changing an existing
        column's type or the partitioning raises an error.
        """
        if not self.exists():
            self.replace(rows, partition_by, **notes)
            return
        empty_df = self._scan([], self._schema())
        rows = empty_df.unionByName(rows, allowMissingColumns=True)
        if mismatched := [name for name, _ in set(empty_df.dtypes) - set(rows.dtypes)]:
            raise ValueError(
                f"{self.path} has other types for: {', '.join(sorted(mismatched))}"
            )
        if list(partition_by) != self.note("partition_by"):
            raise ValueError(
                f"{self.path} is partitioned by {self.note('partition_by')}"
            )
        partition = f"{ADDITION}={self.note('additions', 0) + 1}"
        self._folder.swap(
            self.stage(rows, partition_by, **notes).step, [partition, _METADATA_FILE]
        )

    def add_new(self, rows: DataFrame, key: str) -> None:
        """Idempotently append one row for each key that is not already in the table."""
        new_df = first_row_per_group(rows, [key], [key])
        if self.exists():
            existing_keys = disable_broadcast(self.read().select(key))
            new_df = new_df.join(existing_keys, key, "left_anti").select(rows["*"])
        self.append(new_df)

    def compact(self) -> None:
        """Compact all appends into one with evenly sized files, preserving rows and metadata."""
        existing_df, notes = self.read(), self._notes()
        if "additions" not in notes:
            raise ValueError(f"{self.path} is no growing table")
        self.replace(existing_df.hint("rebalance", *notes["partition_by"]), **notes)


class KeyedTable(OverwriteTable):
    """A table with one row per non-null key, partitioned by a hash of the key.

    An upsert rewrites only the buckets that contain a changed key. A table starts with one bucket
    per shuffle partition, or more for a large initial load, and is rebucketed whenever it exceeds
    the bucket size limits.
    ``bucket_by`` lists SQL expressions over the key to hash instead, to co-locate related keys.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        bucket_by: Sequence[str] = (),
        attic: str | None = None,
    ):
        super().__init__(spark, path, attic)
        self.key = list(key)
        self._hashed = ", ".join(bucket_by or map(quoted, key))

    def stage(
        self, rows: DataFrame, partition_by: Sequence[str] = (), **notes: Any
    ) -> StagedWrite:
        if partition_by:
            raise ValueError("a keyed table is partitioned by its key")
        num_buckets = self._buckets_for_all()
        return self._write(
            self._dealt(rows, num_buckets), notes | {"buckets": num_buckets}, [BUCKET]
        )

    def load(self, rows: DataFrame, **notes: Any) -> None:
        """Overwrite the table with ``rows``, deduplicating by key within the bucketing shuffle."""
        num_buckets = self._buckets_for_all(rows.count())
        if find_heavy_groups(rows, self.key):
            rows = first_row_per_group(rows, self.key, self.key)
        deduped_df = first_row_per_group(
            self._spread(rows, num_buckets), [BUCKET, *self.key], self.key
        )
        self.publish(
            self._write(deduped_df, notes | {"buckets": num_buckets}, [BUCKET])
        )

    def find(self, lookup_df: DataFrame) -> DataFrame:
        """Return the rows whose keys are in ``lookup_df``, reading only the matching buckets."""
        existing_df, keys_df, _ = self._around(lookup_df.select(*self.key).distinct())
        return existing_df.join(keys_df, self.key, "left_semi").selectExpr(
            *map(quoted, existing_df.columns)
        )

    def upsert(
        self, rows: DataFrame, scope: DataFrame | None = None, **notes: Any
    ) -> None:
        """Atomically insert or replace ``rows`` by key.

        If given, ``scope`` lists every key that was recomputed. Keys that are in ``scope`` but not
        in ``rows`` are deleted.
        """
        if not self.exists():
            self.replace(rows, **notes)
            return
        with scratch_scope():
            rows = materialize(rows)
            changed_keys = rows.select(*self.key)
            if scope is not None:
                changed_keys = changed_keys.union(materialize(scope.select(*self.key)))
            self._folder.recover()
            num_buckets = self.note("buckets", 0)
            existing_df, keys_df, bucket_ids = self._around(changed_keys)
            if num_buckets < self._buckets_needed():
                self.replace(self._merged(self.read(), keys_df, rows), **notes)
                return
            merged_df = self._dealt(
                self._merged(existing_df, keys_df, rows), num_buckets
            )
            staged = self._write(merged_df, notes | {"buckets": num_buckets}, [BUCKET])
            self._folder.swap(
                staged.step, [*_bucket_folder_names(bucket_ids), _METADATA_FILE]
            )

    def _around(self, keys_df: DataFrame) -> tuple[DataFrame, DataFrame, list[int]]:
        """Return the rows in the keys' buckets, the keys with a join hint, and the bucket IDs."""
        schema = self._schema()
        num_buckets = self.note("buckets")
        keys_df = keys_df.to(self._scan([], schema).select(*self.key).schema)
        by_bucket = keys_df.groupBy(self._bucket(num_buckets or 1))
        bytes_by_bucket = dict(
            by_bucket.agg(F.expr(f"sum({row_size_expr(keys_df)})")).collect()
        )
        can_broadcast = sum(bytes_by_bucket.values()) <= get_broadcast_threshold(
            self.spark
        )
        paths = (
            self._folder.locate(_bucket_folder_names(bytes_by_bucket))
            if num_buckets
            else self._folder.locate()
        )
        if can_broadcast:
            hinted_keys = F.broadcast(keys_df)
        else:
            # The join reuses this partitioning, so each task sorts one bucket's worth of rows.
            num_partitions = num_buckets or self._buckets_for_all()
            hinted_keys = disable_broadcast(
                keys_df.repartition(num_partitions, *map(quoted, self.key))
            )
        return self._scan(paths, schema), hinted_keys, sorted(bytes_by_bucket)

    def _merged(
        self, existing_df: DataFrame, keys_df: DataFrame, rows: DataFrame
    ) -> DataFrame:
        unchanged_df = existing_df.join(keys_df, self.key, "left_anti")
        return rows.to(existing_df.schema).unionByName(unchanged_df)

    def _dealt(self, rows: DataFrame, num_buckets: int) -> DataFrame:
        return self._spread(rows, num_buckets).sortWithinPartitions(BUCKET, *self.key)

    def _spread(self, rows: DataFrame, num_buckets: int) -> DataFrame:
        return rows.withColumn(BUCKET, self._bucket(num_buckets)).repartitionById(
            num_buckets, BUCKET
        )

    def _bucket(self, num_buckets: int) -> Column:
        return F.expr(f"int(pmod(xxhash64({self._hashed}), {num_buckets}))")

    def _buckets_needed(self, rows: int | None = None) -> int:
        if rows is None:
            rows = self.read().count() if self.exists() else 0
        max_rows = int(self.spark.conf.get(BUCKET_ROWS_SETTING, str(BUCKET_ROWS)))
        max_bytes = int(self.spark.conf.get(BUCKET_BYTES_SETTING, str(BUCKET_BYTES)))
        total_bytes = sum(
            Folder(self.spark, path).size() for path in self._folder.locate()
        )
        return max(math.ceil(total_bytes / max_bytes), math.ceil(rows / max_rows), 1)

    def _buckets_for_all(self, rows: int | None = None) -> int:
        """Return at least twice the required bucket count, to amortize the cost of rebucketing.

        ``rows`` defaults to the table's current row count.
        """
        configured = self.spark.conf.get(SHUFFLE_PARTITIONS, None)
        num_partitions = int(configured or self.spark.sparkContext.defaultParallelism)
        return max(num_partitions, 2 * self._buckets_needed(rows))


def _bucket_folder_names(bucket_ids: Iterable[int]) -> list[str]:
    return [f"{BUCKET}={bucket_id}" for bucket_id in bucket_ids]
