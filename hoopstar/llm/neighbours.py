"""Approximate nearest neighbour search by inner product, using an inverted multi-index.

Each vector is assigned to a cell, and consecutive cells form equal-sized shards. A query probes
cells nearest first and is routed only to the shards that contain them. Within a shard, each block
of queries reranks the entries in its cells, and the top results are then merged across shards.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    count,
    desc,
    exists,
    explode,
    floor,
    forall,
    from_json,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from hoopstar.llm import arrays
from hoopstar.llm.cell_search import RESULT_SCHEMA, ShardedSearch, as_matrix
from hoopstar.llm.frames import bounded_sample
from hoopstar.llm.multi_index import MultiIndex
from hoopstar.operators.frames import create_literal_df
from hoopstar.operators.joins import broadcast_lookup_join
from hoopstar.operators.ranking import top_k_per_group
from hoopstar.runtime.scratch import materialize

_SMALLEST_USEFUL_SHARD = 512


def find_nearest_neighbours(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 20,
    recall: float = 0.97,
    centroids: int | None = None,
    sample_size: int = 16_384,
    trial_queries: int = 128,
    shard_rows: int = 8_192,
) -> DataFrame:
    """Find the approximate top ``k`` rows of ``vectors`` by inner product for each query.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. Returns
    ``query_id``, a one-based ``rank``, ``vec_id`` and the exact ``score`` in double precision. Ties
    go to the smaller ``vec_id``, and a query's own id is excluded from its results.

    ``centroids`` is the codebook size for each half, by default the cube root of the row count
    clamped to between 64 and 1,024. Codebooks are fitted on at most ``sample_size`` vectors, and
    all vectors are indexed. A brute-force search of up to ``trial_queries`` queries calibrates how
    many entries to rerank to reach the target ``recall``: few for clustered vectors, and about half
    for unstructured ones. A task holds about ``shard_rows`` vectors and at most as many queries.

    Rows with a null id are ignored, as are vectors that are null, empty or zero or have a null or
    non-finite component. Shorter vectors are zero-padded. Rows of ``vectors`` that share an id are
    separate candidates; queries are deduplicated by id, keeping the lexicographically smallest
    vector. The result is empty if there are no valid queries or vectors.
    """
    spark = vectors.sparkSession
    vectors = _filter_valid_vectors(vectors)
    queries = (
        _filter_valid_vectors(queries)
        .groupBy("vec_id")
        .agg(F.min("embedding").alias("embedding"))
    )
    queries = materialize(queries)
    shape_aggs = [count("*"), F.max(size("embedding"))]
    n_vectors, vector_dim = vectors.agg(*shape_aggs).first()
    n_queries, query_dim = queries.agg(*shape_aggs).first()
    if not (n_vectors and n_queries):
        schema = "query_id long, rank int, vec_id long, score double"
        return create_literal_df(spark, [], schema)

    sample = bounded_sample(vectors, "vec_id", n_vectors, sample_size)
    centroids = centroids or min(max(round(n_vectors ** (1 / 3)), 64), 1_024)
    index = MultiIndex(
        as_matrix(sample["embedding"], max(vector_dim, query_dim)), centroids
    )

    @arrow_udf("int")
    def assign_cells(embeddings: pa.Array) -> pa.Array:
        return pa.array(
            index.cells(as_matrix(embeddings, index.dimensions)), pa.int32()
        )

    entries = materialize(vectors.withColumn("cell", assign_cells("embedding")))
    cell_counts = entries.groupBy("cell").count().toArrow()
    cell_sizes = np.zeros(index.side**2, np.int64)
    cell_sizes[cell_counts["cell"].to_numpy()] = cell_counts["count"].to_numpy()
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows_per_partition = max(
        math.ceil(n_vectors / n_partitions), _SMALLEST_USEFUL_SHARD
    )
    search = ShardedSearch(
        index, cell_sizes, min(shard_rows, rows_per_partition), shard_rows, k
    )

    query_sample = bounded_sample(queries, "vec_id", n_queries, trial_queries)
    ground_truth = _best_entries(
        search, spark.createDataFrame(query_sample), entries, depth=n_vectors
    )
    depth = search.depth_for(
        recall, query_sample, ground_truth.select("query_id", "cell").toArrow()
    )
    return _best_entries(
        search, queries.repartition(n_partitions, "vec_id"), entries, depth
    ).drop("cell")


def _filter_valid_vectors(rows: DataFrame) -> DataFrame:
    is_finite = forall("embedding", lambda x: F.abs(x) < math.inf)
    is_nonzero = exists("embedding", lambda x: x != 0)
    valid_rows = rows.where(col("vec_id").isNotNull() & is_finite & is_nonzero)
    return valid_rows.select(col("vec_id").cast("long"), "embedding")


def _best_entries(
    search: ShardedSearch, queries: DataFrame, entries: DataFrame, depth: int
) -> DataFrame:
    """Return each query's top-k entries among more than ``depth`` from its nearest cells."""
    route_schema = f"{queries.schema.toDDL()}, shard long, cells array<int>"
    routed_queries = materialize(
        queries.mapInArrow(partial(search.route, depth), route_schema)
    )
    cell_offsets = from_json(
        lit(str(arrays.lengths_to_offsets(search.sizes).tolist())), "array<long>"
    )
    start = cell_offsets[col("cell")]
    end = cell_offsets[col("cell") + 1]
    # Hash each entry to an offset within its cell, so a skewed cell is spread over many shards.
    shard = floor((start + pmod(xxhash64("vec_id"), end - start)) / search.shard_rows)

    # Replicate each shard once per query block routed to it. Shards with no queries are skipped.
    n_blocks = ceil(count("*") / search.block_queries).alias("blocks")
    blocks_per_shard = routed_queries.groupBy("shard").agg(n_blocks)

    def group_by_block(rows: DataFrame, block: Column) -> GroupedData:
        joined = broadcast_lookup_join(
            rows, blocks_per_shard, "shard", "inner"
        ).withColumn("block", block)
        return joined.drop("blocks").groupBy("shard", "block")

    query_groups = group_by_block(
        routed_queries, pmod(xxhash64("vec_id", "shard"), "blocks")
    )
    all_blocks = explode(sequence(lit(0), col("blocks") - 1))
    cogrouped = query_groups.cogroup(
        group_by_block(entries.withColumn("shard", shard), all_blocks)
    )
    candidates = cogrouped.applyInArrow(
        lambda left, right: search.rerank(left, right), from_arrow_schema(RESULT_SCHEMA)
    )
    top_k = top_k_per_group(
        candidates, ["query_id"], [desc("score"), "vec_id"], search.k
    )
    return top_k.select("query_id", "rank", "vec_id", "score", "cell")
