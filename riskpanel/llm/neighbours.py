"""Approximate maximum inner product search using learned partitions.

A learned router assigns each row to its most probable partition. A query probes several of its most
probable partitions, whose rows are reranked by exact inner product. The number of probes needed for
the target recall is calibrated against brute force when the index is built. If a table needs more
partitions than one sample supports, each is subdivided into cells; otherwise each is a single cell.

Inputs have the columns ``vec_id`` and ``embedding``; others are ignored. A row is dropped if its id
or vector is null, or the vector is zero or contains a null or non-finite value. Rows are deduplicated
by id, keeping the vector that sorts last. Only vectors of the same dimension are compared.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskpanel.llm.arrays import lengths_to_offsets, positions_in_runs
from riskpanel.llm.cells import (
    VEC_ID,
    VECTOR,
    CellRouters,
    count_by_partition,
    to_vector_matrix,
)
from riskpanel.llm.documents import (
    deterministic_sample,
    replicate_to_tiles,
    deduplicate_by_id,
)
from riskpanel.llm.learned_partitions import Router
from riskpanel.llm.tasks import map_batches
from riskpanel.llm.texts import to_binary_array, to_list_array
from riskpanel.operators.ordering import top_n_per_group
from riskpanel.operators.skew import lookup_join, disable_broadcast
from riskpanel.sources.scratch import materialize
from riskpanel.sources.tables import union_tables

log = logging.getLogger(__name__)

_CELL_KEYS = ["part", "cell"]
_PAIRS_SCHEMA = "query_id long, vec_id long, score double"


@dataclass(frozen=True)
class IndexConfig:
    """Parameters for building and searching a vector index.

    The index has ``parts`` partitions, or one per ``rows_per_part`` rows if that is more, so query
    cost need not grow with the table. Each partition needs ten sample rows, which caps their number.
    Beyond that cap, each is subdivided into cells of ``rows_per_part`` rows using its own sample.

    At most ``sample_rows`` vectors are collected. Up to ``trial_queries`` of them are held out from
    router training and searched by brute force, to calibrate the number of probes needed for
    ``target_recall`` on the top ``neighbours`` results. A task compares about ``tile_queries``
    queries with ``tile_rows`` rows at a time.
    """

    parts: int = 64
    rows_per_part: int = 1_024
    neighbours: int = 20
    target_recall: float = 0.96
    sample_rows: int = 16_384
    trial_queries: int = 400
    tile_queries: int = 1_024
    tile_rows: int = 4_096
    seed: int = 0


@dataclass(frozen=True)
class VectorIndex:
    """Indexed rows with their ``part`` and ``cell`` assignments.

    Attributes:
        sizes: Row count per partition. ``cell_sizes`` holds the ``count`` per cell.
        recall: Recall measured when probing ``probes`` partitions and, within them, the cells with
            a log probability of at least ``least_chance``.
    """

    settings: IndexConfig
    rows: DataFrame
    router: Router | None
    sizes: np.ndarray
    probes: int
    recall: float
    cell_sizes: DataFrame | None = None
    cells: CellRouters | None = None
    least_chance: float = -math.inf


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, settings: IndexConfig = IndexConfig()
) -> DataFrame:
    """Build one index per vector dimension and ``search`` the matching index for each query."""
    valid_vectors = _filter_valid_vectors(vectors)
    indexes = (
        _index(valid_vectors, *dim_and_count, settings)
        for dim_and_count in _count_by_dimension(valid_vectors)
    )
    return union_tables(search(index, queries) for index in indexes)


def build_index(
    vectors: DataFrame, settings: IndexConfig = IndexConfig()
) -> VectorIndex:
    """Train a router on a deterministic sample and assign every row to a partition.

    Raises ``ValueError`` for vectors of mixed dimensions; use ``nearest_neighbours`` for those.
    """
    valid_vectors = _filter_valid_vectors(vectors)
    dim_and_count, *other_dims = _count_by_dimension(valid_vectors)
    if other_dims:
        raise ValueError(
            f"one index cannot hold vectors of {1 + len(other_dims)} different lengths"
        )
    return _index(valid_vectors, *dim_and_count, settings)


def _count_by_dimension(vectors: DataFrame) -> list[tuple[int, int]]:
    return sorted(vectors.groupBy(F.size(VECTOR)).count().collect()) or [(0, 0)]


def _index(
    vectors: DataFrame, dimension: int, num_rows: int, settings: IndexConfig
) -> VectorIndex:
    if not num_rows:
        return VectorIndex(settings, vectors, None, np.zeros(0, np.int64), 0, 1.0)
    vectors = vectors.filter(F.size(VECTOR) == dimension)
    sample = deterministic_sample(
        vectors, VEC_ID, settings.sample_rows, num_rows, settings.seed
    ).toArrow()
    holdout = sample[: min(settings.trial_queries, len(sample) // 5)]
    rng = np.random.default_rng(settings.seed)
    required_parts = num_rows // settings.rows_per_part
    router = Router.learn(
        to_vector_matrix(sample[len(holdout) :]),
        max(settings.parts, required_parts),
        rng,
    )

    def assign_partitions(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column(
                "part", pa.array(router.rank(to_vector_matrix(batch))[:, 0])
            )

    rows = materialize(
        map_batches(vectors, assign_partitions, f"{vectors.schema.toDDL()}, part int")
    )
    sizes = count_by_partition(rows, router.parts)
    cell_routers = None
    if required_parts >= 2 * router.parts:
        cell_params = settings.rows_per_part, settings.sample_rows, settings.seed
        cell_routers = CellRouters.learn(
            rows, sizes, holdout[VEC_ID].to_numpy(), *cell_params
        )
    rows = (
        materialize(cell_routers.place(rows))
        if cell_routers
        else rows.withColumn("cell", F.lit(0))
    )
    num_probes, min_log_prob, recall = _calibrate(
        rows, router, cell_routers, holdout, settings
    )
    cell_sizes = materialize(rows.groupBy(_CELL_KEYS).count())
    return VectorIndex(
        settings,
        rows,
        router,
        sizes,
        num_probes,
        recall,
        cell_sizes,
        cell_routers,
        min_log_prob,
    )


def search(index: VectorIndex, queries: DataFrame) -> DataFrame:
    """Return each query's top matches as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    The score is the double-precision inner product, with ties broken by ascending id. A query never
    matches the row with its own id, and gets fewer than ``neighbours`` rows only if the index has no
    more of its dimension. An empty index or query table returns no rows. Neither side is broadcast:
    each cell is tiled by its actual row and query counts, so even a skewed cell holding a third of
    all rows is spread over many tasks. The number of candidate pairs is logged.
    """
    settings = index.settings
    if index.router is None:
        return _rank_pairs(
            queries.sparkSession.createDataFrame([], _PAIRS_SCHEMA), settings.neighbours
        )

    def rerank(query_tile: pa.Table, row_tile: pa.Table) -> pa.Table:
        return _top_k_pairs(query_tile, row_tile, settings.neighbours)

    routed_queries = _route_queries(index, queries)
    cell_load = materialize(_compute_cell_load(index, routed_queries))
    log.info(
        "scoring %d pairs with %d indexed rows",
        _count_pairs(cell_load),
        index.sizes.sum(),
    )
    grid = cell_load.selectExpr(
        *_CELL_KEYS,
        f"ceil(asking / {settings.tile_queries}) AS across",
        f"ceil(count / {settings.tile_rows}) AS down",
    )
    tiled_queries = replicate_to_tiles(
        lookup_join(routed_queries, grid, _CELL_KEYS, "inner"), VEC_ID, "across", "down"
    )
    tiled_rows = replicate_to_tiles(
        lookup_join(index.rows, grid, _CELL_KEYS, "inner"), VEC_ID, "down", "across"
    )
    tile_keys = grid.columns
    pairs = (
        tiled_queries.groupBy(tile_keys)
        .cogroup(tiled_rows.groupBy(tile_keys))
        .applyInArrow(rerank, _PAIRS_SCHEMA)
    )
    return _rank_pairs(pairs, settings.neighbours)


def count_candidate_pairs(index: VectorIndex, queries: DataFrame) -> int:
    """Count the query-row pairs that ``search`` would score, without scoring them."""
    return (
        _count_pairs(_compute_cell_load(index, _route_queries(index, queries)))
        if index.router
        else 0
    )


def _route_queries(index: VectorIndex, queries: DataFrame) -> DataFrame:
    """Return one row per query and probed cell."""
    router = index.router
    sizes = index.sizes
    num_probes = index.probes
    min_rows = index.settings.neighbours + 1

    def route_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            log_probs = router.log_chances(to_vector_matrix(batch))
            ranked_parts = np.argsort(-log_probs, kind="stable").astype(np.int32)
            rows_before = sizes[ranked_parts].cumsum(axis=1) - sizes[ranked_parts]
            probe_mask = (np.arange(router.parts) < num_probes) | (
                rows_before < min_rows
            )
            offsets = lengths_to_offsets(probe_mask.sum(axis=1))
            log_probs = np.take_along_axis(log_probs, ranked_parts, 1)
            batch = batch.append_column(
                "part", to_list_array(ranked_parts[probe_mask], offsets)
            )
            yield batch.append_column(
                "chance", to_list_array(log_probs[probe_mask], offsets)
            )

    valid_queries = _filter_valid_vectors(queries).filter(
        F.size(VECTOR) == router.dimensions
    )
    schema = f"{valid_queries.schema.toDDL()}, part array<int>, chance array<double>"
    routed = materialize(map_batches(valid_queries, route_batches, schema))
    partition_probes = routed.select(
        VEC_ID, VECTOR, F.inline(F.arrays_zip("part", "chance"))
    )
    partition_probes = partition_probes.filter(F.lit(sizes)[F.col("part")] > 0)
    if index.cells is None:
        return partition_probes.select(VEC_ID, VECTOR, "part", F.lit(0).alias("cell"))
    cell_probes = index.cells.probe(
        partition_probes, index.cell_sizes, index.least_chance, min_rows
    )
    return materialize(cell_probes).select(
        VEC_ID, VECTOR, "part", F.explode("cells").alias("cell")
    )


def _compute_cell_load(index: VectorIndex, routed_queries: DataFrame) -> DataFrame:
    """Return the query count (``asking``) and row ``count`` of each non-empty probed cell."""
    query_counts = routed_queries.groupBy(_CELL_KEYS).agg(F.count("*").alias("asking"))
    return query_counts.join(disable_broadcast(index.cell_sizes), _CELL_KEYS)


def _count_pairs(cell_load: DataFrame) -> int:
    return cell_load.selectExpr("coalesce(sum(asking * count), 0)").first()[0]


def _calibrate(
    rows: DataFrame,
    router: Router,
    cell_routers: CellRouters | None,
    holdout: pa.Table,
    settings: IndexConfig,
) -> tuple[int, float, float]:
    """Return the probe count, minimum cell log probability and recall calibrated on ``holdout``.

    In a two-level index, each level may use half of the recall loss that the target allows.
    """
    if not len(holdout):
        return router.parts, -math.inf, 1.0
    ground_truth = _exact_neighbours(rows, holdout, settings.neighbours)
    position_by_id = {
        query_id: position
        for position, query_id in enumerate(holdout[VEC_ID].to_pylist())
    }
    query_idx = np.array(
        [position_by_id[query_id] for query_id in ground_truth["query_id"].to_pylist()]
    )
    true_parts = ground_truth["part"].to_numpy()
    probe_ranks = np.argsort(router.rank(to_vector_matrix(holdout)))[
        query_idx, true_parts
    ]
    recalls = np.bincount(probe_ranks, minlength=router.parts).cumsum() / len(
        ground_truth
    )
    target = (
        (1 + settings.target_recall) / 2 if cell_routers else settings.target_recall
    )
    num_probes = min(int(np.searchsorted(recalls, target)) + 1, router.parts)
    if cell_routers is None:
        return num_probes, -math.inf, float(recalls[num_probes - 1])

    pairs = ground_truth.append_column(VECTOR, holdout[VECTOR].take(query_idx))
    pairs = pairs.append_column(
        "chance", [router.log_chances(to_vector_matrix(holdout))[query_idx, true_parts]]
    )
    probed_pairs = rows.sparkSession.createDataFrame(
        pairs.filter(probe_ranks < num_probes)
    )
    log_probs = np.sort(
        cell_routers.chances(probed_pairs).select("cell_chance").toArrow()[0].to_numpy()
    )
    min_log_prob = float(
        log_probs[
            max(
                len(log_probs) - math.ceil(settings.target_recall * len(ground_truth)),
                0,
            )
        ]
    )
    return (
        num_probes,
        min_log_prob,
        float((log_probs >= min_log_prob).sum() / len(ground_truth)),
    )


def _exact_neighbours(rows: DataFrame, queries: pa.Table, k: int) -> pa.Table:
    """Find each query's top ``k`` rows by brute force, with their partitions and cells."""
    broadcast_queries = rows.sparkSession.sparkContext.broadcast(
        queries.take(np.arange(len(queries)))
    )

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _top_k_pairs(
                broadcast_queries.value, batch, k, *_CELL_KEYS
            ).to_batches()

    return _rank_pairs(
        map_batches(rows, score_batches, f"{_PAIRS_SCHEMA}, part int, cell int"), k
    ).toArrow()


def _top_k_pairs(
    queries: pa.Table, rows: pa.Table, k: int, *passthrough_cols: str
) -> pa.Table:
    """Return each query's top ``k`` rows within one tile, with their ``passthrough_cols``."""
    # Keep one extra duplicate, because one of them may be the query's own row.
    rows = _limit_duplicate_vectors(rows, k + 1)
    query_ids = queries[VEC_ID].to_numpy()
    row_ids = rows[VEC_ID].to_numpy()
    query_idx, row_idx, scores = np.zeros(0, np.intp), np.zeros(0, np.intp), np.zeros(0)
    if len(queries) and len(rows):
        query_matrix = to_vector_matrix(queries)
        row_matrix = to_vector_matrix(rows)
        approx_scores = query_matrix @ row_matrix.T
        # Matmul rounding depends on position, which would break ties nondeterministically. Use it
        # only to shortlist candidates within that error, then sum their scores in a fixed order.
        tolerance = (
            np.abs(query_matrix).sum(axis=1)
            * np.abs(row_matrix).max()
            * query_matrix.shape[1]
            * 2.0**-50
        )
        kth = max(len(rows) - k - 1, 0)
        query_idx, row_idx = np.nonzero(
            approx_scores
            >= (np.partition(approx_scores, kth)[:, kth] - tolerance)[:, None]
        )
        not_self = query_ids[query_idx] != row_ids[row_idx]
        query_idx, row_idx = query_idx[not_self], row_idx[not_self]
        scores = sum(
            a[query_idx] * b[row_idx]
            for a, b in zip(query_matrix.T.copy(), row_matrix.T.copy())
        )
    order = np.lexsort((row_ids[row_idx], -scores, query_idx))[
        positions_in_runs(query_idx) < k
    ]
    query_idx, row_idx = query_idx[order], row_idx[order]
    columns = {
        "query_id": query_ids[query_idx],
        VEC_ID: row_ids[row_idx],
        "score": scores[order],
    }
    return pa.table(
        columns | {name: rows[name].take(row_idx) for name in passthrough_cols}
    )


def _limit_duplicate_vectors(rows: pa.Table, max_copies: int) -> pa.Table:
    """Keep the ``max_copies`` smallest ids per distinct vector; the rest always lose the tie-break."""
    if len(rows) <= max_copies:
        return rows
    matrix = to_vector_matrix(rows)
    vector_bytes = to_binary_array(
        matrix.ravel(), np.arange(len(rows) + 1) * matrix.shape[1]
    )
    codes = vector_bytes.dictionary_encode().indices.to_numpy()
    order = np.lexsort((rows[VEC_ID].to_numpy(), codes))
    return rows.take(order[positions_in_runs(codes[order]) < max_copies])


def _rank_pairs(pairs: DataFrame, k: int) -> DataFrame:
    top_pairs = top_n_per_group(
        pairs, ["query_id"], [F.desc("score"), VEC_ID], k, "rank"
    )
    return top_pairs.select("query_id", "rank", *pairs.columns[1:])


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = F.forall(VECTOR, lambda value: F.abs(value) < float("inf"))
    is_non_zero = F.exists(VECTOR, lambda value: value != 0)
    rows = vectors.select(F.col(VEC_ID).cast("long"), VECTOR)
    return deduplicate_by_id(rows.dropna(subset=VEC_ID), VEC_ID, VECTOR).filter(
        is_finite & is_non_zero
    )
