"""Second level of a learned index: each partition is split into cells by its own router.

One bounded sample supports about a thousand partitions, so two levels give about a million cells.
The per-partition routers are trained in parallel on the executors and stay in a DataFrame; they are
never collected or broadcast. A cell's ``chance`` for a query is the log probability of its partition
plus its log probability within that partition. A single threshold applies to all cells, which
avoids ranking each query's cells globally.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskpanel.llm.arrays import lengths_to_offsets
from riskpanel.llm.documents import hash_uniform
from riskpanel.llm.learned_partitions import Router
from riskpanel.llm.texts import to_list_array
from riskpanel.operators.ordering import top_n_per_group
from riskpanel.operators.skew import disable_broadcast
from riskpanel.sources.scratch import materialize

VEC_ID = "vec_id"
VECTOR = "embedding"

# Target number of rows per tile. Each tile gets one copy of its partition's router.
ROWS_PER_COPY = 4_096


def to_vector_matrix(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    """Return the embedding column as a float64 matrix with one vector per row."""
    values = pc.list_flatten(rows[VECTOR]).to_numpy()
    return values.astype(np.float64).reshape(len(rows), -1)


def count_by_partition(rows: DataFrame, parts: int) -> np.ndarray:
    """Return the row count of each index partition."""
    counts = dict(rows.groupBy("part").count().collect())
    return np.array([counts.get(part, 0) for part in range(parts)])


@dataclass(frozen=True)
class CellRouters:
    """A DataFrame with one ``router`` per non-empty ``part``, and the partition count ``parts``."""

    routers: DataFrame
    parts: int

    @classmethod
    def learn(
        cls,
        rows: DataFrame,
        part_sizes: np.ndarray,
        holdout_ids: np.ndarray,
        rows_per_cell: int,
        sample_rows: int,
        seed: int,
    ) -> CellRouters:
        """Train each partition's router on at most ``sample_rows`` of its rows.

        Rows in ``holdout_ids`` are excluded from training unless the partition has no other rows.
        """

        def train_router(sample: pa.Table) -> pa.Table:
            part = sample["part"][0].as_py()
            is_holdout = np.isin(sample[VEC_ID], holdout_ids)
            vectors = to_vector_matrix(sample)[~is_holdout | is_holdout.all()]
            rng = np.random.default_rng([seed, part])
            router = Router.learn(vectors, int(part_sizes[part]) // rows_per_cell, rng)
            return pa.table({"part": sample["part"][:1], "router": [router.to_bytes()]})

        # Pre-filter so that only about twice the sample size is sorted, whatever the partition size.
        fractions = F.lit((2 * sample_rows + 100) / np.maximum(part_sizes, 1))
        candidates = rows.filter(hash_uniform(VEC_ID, seed) <= fractions[F.col("part")])
        # Training is CPU-heavy relative to its input size, so AQE must not coalesce these tasks.
        num_tasks = min(
            len(part_sizes), 4 * rows.sparkSession.sparkContext.defaultParallelism
        )
        partitioned = candidates.repartition(num_tasks, "part")
        sample = top_n_per_group(
            partitioned,
            ["part"],
            [hash_uniform(VEC_ID, seed), VEC_ID],
            sample_rows,
            "place",
        )
        routers = sample.groupBy("part").applyInArrow(
            train_router, "part int, router binary"
        )
        return cls(materialize(routers), len(part_sizes))

    def place(self, rows: DataFrame) -> DataFrame:
        """Add each row's most probable ``cell`` within its partition."""

        def predict_cell(tile: pa.Table, router: Router, _: dict) -> pa.Array:
            return pa.array(
                router.log_chances(to_vector_matrix(tile)).argmax(axis=1), pa.int32()
            )

        return self._with_column(rows, self.routers, "cell", "int", predict_cell)

    def chances(self, pairs: DataFrame) -> DataFrame:
        """Add the log probability ``cell_chance`` to queries with ``part``, ``chance`` and ``cell``."""

        def score_cell(tile: pa.Table, router: Router, _: dict) -> pa.Array:
            return pa.array(
                _cell_log_probs(tile, router)[
                    np.arange(len(tile)), tile["cell"].to_numpy()
                ]
            )

        return self._with_column(
            pairs, self.routers, "cell_chance", "double", score_cell
        )

    def probe(
        self,
        queries: DataFrame,
        cell_sizes: DataFrame,
        min_log_prob: float,
        min_rows: int,
    ) -> DataFrame:
        """Add the ``cells`` to search for each query, given its ``part`` and that part's ``chance``.

        A cell is selected if its log probability is at least ``min_log_prob``, or if the
        higher-ranked cells in the partition contain fewer than ``min_rows`` rows in total.
        """

        def select_cells(tile: pa.Table, router: Router, router_row: dict) -> pa.Array:
            size_by_cell = dict(router_row["sizes"])
            log_probs = _cell_log_probs(tile, router)
            ranked = np.argsort(-log_probs, kind="stable").astype(np.int32)
            ranked_sizes = np.array(
                [size_by_cell.get(cell, 0) for cell in range(router.parts)]
            )[ranked]
            selected = np.take_along_axis(log_probs, ranked, axis=1) >= min_log_prob
            selected |= ranked_sizes.cumsum(axis=1) - ranked_sizes < min_rows
            return to_list_array(
                ranked[selected], lengths_to_offsets(selected.sum(axis=1))
            )

        size_map = F.map_from_entries(F.collect_list(F.struct("cell", "count"))).alias(
            "sizes"
        )
        routers = disable_broadcast(self.routers).join(
            cell_sizes.groupBy("part").agg(size_map), "part"
        )
        return self._with_column(queries, routers, "cells", "array<int>", select_cells)

    def _with_column(
        self,
        rows: DataFrame,
        routers: DataFrame,
        name: str,
        kind: str,
        compute: Callable[[pa.Table, Router, dict], pa.Array],
    ) -> DataFrame:
        """Add a column computed per tile, replicating each partition's router to all its tiles."""

        def process_tile(tile: pa.Table, router_table: pa.Table) -> pa.Table:
            if not len(tile):
                return pa.table({})
            [router_row] = router_table.to_pylist()
            values = compute(tile, Router.from_bytes(router_row["router"]), router_row)
            return tile.drop_columns("tile").append_column(name, values)

        counts = count_by_partition(rows, self.parts)
        num_tiles = F.lit(-(-counts // ROWS_PER_COPY))[F.col("part")]
        tiled_rows = rows.withColumn("tile", F.pmod(F.xxhash64(VEC_ID), num_tiles))
        tile_ids = F.explode(F.sequence(F.lit(0), num_tiles - 1))
        tiled_routers = routers.filter(num_tiles > 0).withColumn("tile", tile_ids)
        cogrouped = tiled_rows.groupBy("part", "tile").cogroup(
            tiled_routers.groupBy("part", "tile")
        )
        return cogrouped.applyInArrow(
            process_tile, f"{rows.schema.toDDL()}, {name} {kind}"
        )


def _cell_log_probs(queries: pa.Table, router: Router) -> np.ndarray:
    return queries["chance"].to_numpy()[:, None] + router.log_chances(
        to_vector_matrix(queries)
    )
