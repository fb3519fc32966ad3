"""Task-level nearest-neighbour search: probe each query's cells and rerank the candidates."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from hoopstar.llm import arrays
from hoopstar.llm.multi_index import MultiIndex

RESULT_SCHEMA = pa.schema(
    {
        "query_id": pa.int64(),
        "vec_id": pa.int64(),
        "score": pa.float64(),
        "cell": pa.int32(),
    }
)

_QUERY_BATCH_SIZE = 256


def as_matrix(embeddings: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    """Convert embeddings to a zero-padded float64 matrix with one row per vector."""
    values, lengths = arrays.from_lists(embeddings)
    matrix = np.zeros((len(lengths), dimensions))
    matrix[np.arange(dimensions) < lengths[:, None]] = values.to_numpy()
    return matrix


@dataclass(frozen=True)
class ShardedSearch:
    """Search over a sharded multi-index. Cell sizes determine which shards each cell spans."""

    index: MultiIndex
    sizes: np.ndarray
    shard_rows: int
    block_queries: int
    k: int

    def depth_for(
        self, recall: float, query_sample: pa.Table, ground_truth: pa.Table
    ) -> int:
        """Estimate how many candidates to scan per query to reach the target ``recall``."""
        query_ids = ground_truth["query_id"].to_numpy()
        cells = ground_truth["cell"].to_numpy()
        queries = as_matrix(query_sample["embedding"], self.index.dimensions)
        depths = []
        for query_id, query in zip(query_sample["vec_id"].to_numpy(), queries):
            order = np.fromiter(self.index.traverse(query), np.int64)
            cell_depths = arrays.lengths_to_offsets(self.sizes[order])[
                np.argsort(order)
            ]
            depths.extend(cell_depths[cells[query_ids == query_id]])
        return max(self.k, int(np.quantile(depths or [0], recall, method="higher")))

    def route(
        self, depth: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Emit one row per query and probed shard, listing the cells to rerank in that shard."""
        sizes = self.sizes.tolist()
        offsets = arrays.lengths_to_offsets(self.sizes)
        first_shard = offsets[:-1] // self.shard_rows
        n_shards = (offsets[1:] - 1) // self.shard_rows - first_shard + 1
        for batch in batches:
            for i, query in enumerate(
                as_matrix(batch["embedding"], self.index.dimensions)
            ):
                cells = np.sort(self.index.probe(query, sizes, depth))
                probed_shards = arrays.concat_ranges(
                    first_shard[cells], n_shards[cells]
                )
                shards, counts = np.unique(probed_shards, return_counts=True)
                lists = arrays.to_lists(
                    np.repeat(cells, n_shards[cells]).astype(np.int32), counts
                )
                rows = batch.take(np.full(len(shards), i))
                yield rows.append_column("shard", pa.array(shards)).append_column(
                    "cells", lists
                )

    def rerank(self, probes: pa.Table, shard: pa.Table) -> pa.Table:
        """Return each query's top ``k`` candidates from its probed cells in this shard."""
        shard = shard.sort_by("cell")
        ids = shard["vec_id"].to_numpy()
        cells = shard["cell"].to_numpy()
        vectors = as_matrix(shard["embedding"], self.index.dimensions)
        bounds = np.searchsorted(cells, np.arange(len(self.sizes) + 1))
        results = []
        for batch in probes.to_batches(_QUERY_BATCH_SIZE) if len(shard) else []:
            query_ids = batch["vec_id"].to_numpy()
            queries = as_matrix(batch["embedding"], self.index.dimensions)
            scores = np.full((len(batch), len(shard)), -np.inf)
            for cell, query_rows in _group_queries_by_cell(batch["cells"]):
                cell_rows = slice(bounds[cell], bounds[cell + 1])
                scores[query_rows, cell_rows] = (
                    queries[query_rows] @ vectors[cell_rows].T
                )
            scores[query_ids[:, None] == ids] = -np.inf
            query_idx, vector_idx, top_scores = self._best(
                scores, queries, vectors, ids
            )
            columns = [
                query_ids[query_idx],
                ids[vector_idx],
                top_scores,
                cells[vector_idx],
            ]
            results.append(pa.record_batch(columns, schema=RESULT_SCHEMA))
        return pa.Table.from_batches(results, RESULT_SCHEMA)

    def _best(
        self,
        scores: np.ndarray,
        queries: np.ndarray,
        vectors: np.ndarray,
        ids: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query indices, vector indices and scores of each query's top ``k``.

        Matrix multiplication may round identical vectors differently. Candidates in or within
        rounding error of the top ``k`` are rescored in a fixed summation order to preserve ties.
        """
        k = min(self.k, len(ids))
        score_bound = np.abs(queries).sum(axis=1) * np.abs(vectors).max()
        threshold = np.partition(scores, -k, axis=1)[:, -k] - 1e-12 * score_bound
        query_idx, vector_idx = np.nonzero(
            (scores >= threshold[:, None]) & (scores > -np.inf)
        )
        stable_scores = np.zeros(len(query_idx))
        for query_component, vector_component in zip(queries.T, vectors.T):
            stable_scores += query_component.take(query_idx) * vector_component.take(
                vector_idx
            )
        order = np.lexsort((ids[vector_idx], -stable_scores, query_idx))
        top_k = order[arrays.concat_ranges(0, np.bincount(query_idx)) < self.k]
        return query_idx[top_k], vector_idx[top_k], stable_scores[top_k]


def _group_queries_by_cell(cell_lists: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    cells, counts = arrays.from_lists(cell_lists)
    order = np.argsort(cells.to_numpy())
    unique_cells, group_starts = np.unique(cells.to_numpy()[order], return_index=True)
    return zip(
        unique_cells, np.split(arrays.row_indices(counts)[order], group_starts[1:])
    )
