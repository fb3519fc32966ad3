"""Exact n-gram Jaccard self-join using signature trees, and near-duplicate grouping of its pairs.

1. Count shingles across the corpus and sort each set by ascending shingle frequency.
2. Deduplicate identical sets, keeping one *representative*.
3. Apply prefix filtering: similar sets must share one of their first few shingles. All sets with a
   given prefix shingle are assigned to the candidate group of one *leader* among them, so a
   cluster of near-duplicates is grouped once or twice rather than once per shingle.
4. Partition the groups into blocks of bounded size and self-join each block with a signature tree.
5. Join the blocks of each large group with one another, skipping sets already known to be
   connected. The work stays linear even if a third of the corpus is near-duplicates of one text.
"""

from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    posexplode,
    sequence,
    shiftleft,
    shiftright,
    struct,
    when,
    xxhash64,
)

from hoopstar.llm import arrays
from hoopstar.llm.components import connected_components
from hoopstar.llm.frames import arrow_schema, allow_skew_join
from hoopstar.llm.shingles import build_ordered_shingle_sets
from hoopstar.llm.signature_tree import SignatureTree
from hoopstar.operators.joins import lookup_join
from hoopstar.runtime.scratch import materialize, staged
from hoopstar.runtime.session import releasing_shuffles

BLOCK_SHINGLES = 300_000

# Fixed per-set overhead added to the shingle count, to limit the number of small sets in a block.
_SET_WEIGHT = 1_000
_LINKS = "left_id long, right_id long, similarity double"


class SimilarPairs(NamedTuple):
    """Result of a similarity join, with identical sets collapsed into one representative.

    ``pairs`` has ``left_id < right_id`` and ``similarity`` for each matching pair of
    representatives. ``copies`` maps each duplicate set's ``doc_id`` to its ``representative_id``.
    """

    pairs: DataFrame
    copies: DataFrame


def find_near_duplicate_groups(
    docs: DataFrame,
    width: int = 5,
    percent: int = 80,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Group near-duplicates, returning only ``doc_id``, ``n_shingles`` and ``component_id`` per row.

    Text is split on ASCII whitespace, with A-Z lowercased. A document's shingle set holds the
    distinct ``width``-word n-grams of its full text, or a single shingle if it has fewer words.
    Shingles are compared by 64-bit hash. Two documents match if their Jaccard similarity is at
    least ``percent`` percent, and ``component_id`` is the smallest id in the connected component.

    Null texts and texts without words have an empty set and match nothing. Rows that share an id
    are treated as one document with the matches of all their texts. Rows with a null id have no
    matches and a null component. ``block_shingles`` limits task memory without changing the result.
    """
    with releasing_shuffles(docs.sparkSession):
        shingle_sets = materialize(build_ordered_shingle_sets(docs, width, percent))
        with (
            staged(_select_representatives(shingle_sets)) as distinct,
            staged(
                _assign_candidate_groups(distinct, percent, block_shingles)
            ) as members,
        ):
            join_blocks = partial(_join_blocks, distinct, percent, spanning=True)
            edges = (
                join_blocks(_build_local_blocks(members))
                .drop("similarity")
                .union(_find_duplicate_sets(shingle_sets, distinct))
            )
            components = connected_components(edges)
            large_groups = members.filter("parts > 1")
            if not large_groups.isEmpty():
                cross_blocks = _build_cross_blocks(
                    _flag_largest_component(large_groups, components), block_shingles
                )
                with staged(
                    join_blocks(cross_blocks).drop("similarity")
                ) as cross_edges:
                    if not cross_edges.isEmpty():
                        components = connected_components(components.union(cross_edges))
    return _with_components(
        shingle_sets.filter("NOT stand_in").select("doc_id", "n_shingles"), components
    )


def find_similar_pairs(
    docs: DataFrame,
    width: int = 5,
    percent: int = 80,
    block_shingles: int = BLOCK_SHINGLES,
) -> SimilarPairs:
    """Return all matching pairs, using the same rules as :func:`find_near_duplicate_groups`.

    A cluster of ``n`` distinct near-duplicates produces up to ``n * (n - 1) / 2`` pairs, so prefer
    the groups unless you need the individual pairs.
    """
    with releasing_shuffles(docs.sparkSession):
        shingle_sets = materialize(build_ordered_shingle_sets(docs, width, percent))
        distinct = materialize(_select_representatives(shingle_sets))
        members = materialize(
            _assign_candidate_groups(distinct, percent, block_shingles)
        )
    singletons = members.withColumns(
        {"component_id": col("doc_id"), "settled": lit(False)}
    )
    pairs = _join_blocks(
        distinct,
        percent,
        _build_cross_blocks(singletons, block_shingles),
        spanning=False,
    )
    return SimilarPairs(pairs.distinct(), _find_duplicate_sets(shingle_sets, distinct))


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 80
) -> DataFrame:
    """Keep one row, with all its columns, per group from :func:`find_near_duplicate_groups`.

    The row with the smallest id is kept, with ties broken by the lowest row hash. Rows with a
    null id belong to no group and are always kept.
    """
    groups = find_near_duplicate_groups(docs, width, percent).filter(
        "doc_id IS NOT NULL"
    )
    affected_ids = materialize(
        groups.groupBy("doc_id")
        .agg(
            (F.min("component_id") < col("doc_id")).alias("goes"),
            count("*").alias("rows"),
        )
        .filter("goes OR rows > 1")
    )
    unaffected_docs = docs.join(
        affected_ids, docs["doc_id"] == affected_ids["doc_id"], "anti"
    )
    repeated_ids = affected_ids.filter("NOT goes")
    if repeated_ids.isEmpty():
        return unaffected_docs
    row_struct = struct("*")
    tied_docs = docs.join(
        repeated_ids, docs["doc_id"] == repeated_ids["doc_id"], "semi"
    )
    deduplicated_docs = (
        tied_docs.select("doc_id", row_struct.alias("row"))
        .groupBy("doc_id")
        .agg(min_by("row", xxhash64(col("row").cast("string"))).alias("row"))
    )
    return unaffected_docs.union(deduplicated_docs.select("row.*"))


def _filter_candidate_sets(shingle_sets: DataFrame) -> DataFrame:
    return shingle_sets.filter("doc_id IS NOT NULL AND n_shared > 0")


def _select_representatives(shingle_sets: DataFrame) -> DataFrame:
    set_columns = [
        any_value(name).alias(name) for name in ("n_shingles", "n_shared", "shared")
    ]
    return (
        _filter_candidate_sets(shingle_sets)
        .groupBy("fingerprint")
        .agg(F.min("doc_id").alias("doc_id"), *set_columns)
    )


def _find_duplicate_sets(shingle_sets: DataFrame, distinct: DataFrame) -> DataFrame:
    representatives = distinct.select(
        "fingerprint", col("doc_id").alias("representative_id")
    )
    matches = lookup_join(
        _filter_candidate_sets(shingle_sets).select("fingerprint", "doc_id"),
        representatives,
        "fingerprint",
        "inner",
    )
    return matches.select("doc_id", "representative_id").filter(
        "doc_id != representative_id"
    )


def _assign_candidate_groups(
    distinct: DataFrame, percent: int, block_shingles: int
) -> DataFrame:
    """Assign sets to candidate groups so that every matching pair shares at least one group.

    For two matching sets, the suffix of each that starts at their first common shingle must be
    long enough to hold their overlap. This bounds that shingle's position in each set, with a
    tighter bound for the smaller set.
    """
    size = col("n_shingles")
    suffix_length = col("n_shared") - col("place")
    prefix_length = expr(f"n_shared + 1 - (n_shingles * {percent} + 99) DIV 100")
    # The leader is the set with the longest prefix, as it likely has its cluster's other shingles.
    rank = shiftleft(prefix_length, 32) + pmod(xxhash64("doc_id"), lit(1 << 32))
    postings = distinct.select(
        "doc_id",
        "n_shingles",
        "n_shared",
        rank.alias("rank"),
        posexplode(F.slice("shared", 1, prefix_length.cast("int"))).alias(
            "place", "shingle"
        ),
    )

    def can_reach_threshold(other_size: Column) -> Column:
        return (100 + percent) * suffix_length >= percent * (size + other_size)

    shingle_stats = postings.groupBy("shingle").agg(
        F.max("rank").alias("leader"),
        F.min(when(can_reach_threshold(size), size)).alias("smallest"),
        count("*").alias("holders"),
    )
    members = (
        postings.join(allow_skew_join(shingle_stats.filter("holders > 1")), "shingle")
        .filter((size >= col("smallest")) & can_reach_threshold(col("smallest")))
        .groupBy("leader", "doc_id")
        .agg((F.max("n_shared") + _SET_WEIGHT).alias("weight"))
    )
    group_stats = members.groupBy("leader").agg(
        _num_partitions(col("weight"), block_shingles).alias("parts"),
        count("*").alias("sets"),
    )
    return members.join(
        allow_skew_join(group_stats.filter("sets > 1").drop("sets")), "leader"
    )


def _num_partitions(weight: Column, block_shingles: int) -> Column:
    return least(ceil(F.sum(weight) / block_shingles), count(weight))


def _build_local_blocks(members: DataFrame) -> DataFrame:
    """Hash-partition each candidate group into blocks.

    About one set in eight is also replicated to its parent partition (``partition // 2``). The
    partitions thus form a tree that connects a large cluster without pairwise partition joins.
    """
    partition = pmod(xxhash64("doc_id"), "parts")
    replica_partition = when(
        xxhash64("doc_id", "leader") % 8 == 0, shiftright(partition, 1)
    ).otherwise(partition)
    return members.select(
        "leader",
        explode(array_distinct(array(partition, replica_partition))).alias("block"),
        "doc_id",
        col("doc_id").alias("component_id"),
    )


def _with_components(rows: DataFrame, components: DataFrame) -> DataFrame:
    joined = rows.join(components, "doc_id", "left")
    return joined.withColumn("component_id", coalesce("component_id", "doc_id"))


def _flag_largest_component(members: DataFrame, components: DataFrame) -> DataFrame:
    """Flag the members of each group's largest component, by total weight, as ``settled``."""
    members = _with_components(members, components)
    largest_components = (
        members.groupBy("leader", "component_id")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("leader")
        .agg(F.max(struct("weight", "component_id"))["component_id"].alias("heaviest"))
    )
    joined = members.join(allow_skew_join(largest_components), "leader")
    return joined.withColumn("settled", col("component_id") == col("heaviest"))


def _build_cross_blocks(members: DataFrame, block_shingles: int) -> DataFrame:
    """Pair up partitions so any two group members share a block, unless both are ``settled``."""
    is_settled = col("settled")
    weight = col("weight")
    partition_counts = members.groupBy("leader").agg(
        _num_partitions(when(~is_settled, weight), block_shingles).alias("open_parts"),
        _num_partitions(when(is_settled, weight), block_shingles).alias(
            "settled_parts"
        ),
    )
    n_open_parts = col("open_parts")
    n_parts = col("open_parts") + col("settled_parts")
    doc_hash = xxhash64("doc_id")
    partition = when(
        is_settled, n_open_parts + pmod(doc_hash, "settled_parts")
    ).otherwise(pmod(doc_hash, n_open_parts))
    paired_partitions = sequence(
        lit(0), when(is_settled, n_open_parts).otherwise(n_parts) - 1
    )
    block_id = least(partition, "partner") * n_parts + greatest(partition, "partner")
    return (
        members.join(
            allow_skew_join(partition_counts.filter(n_open_parts > 0)), "leader"
        )
        .withColumn("partner", explode(paired_partitions))
        .select("leader", block_id.alias("block"), "doc_id", "component_id")
    )


def _join_blocks(
    distinct: DataFrame, percent: int, blocks: DataFrame, spanning: bool
) -> DataFrame:
    def join_block(block: pa.Table) -> pa.Table:
        block = block.sort_by([("n_shingles", "ascending"), ("doc_id", "ascending")])
        shared_shingles, lengths = arrays.from_lists(block["shared"])
        tree = SignatureTree(
            shared_shingles.to_numpy(), lengths, block["n_shingles"].to_numpy()
        )
        doc_ids = block["doc_id"].to_pylist()
        matches = tree.links(percent, block["component_id"].to_numpy(), spanning)
        edges = [
            (*sorted((doc_ids[left], doc_ids[right])), similarity)
            for left, right, similarity in matches
        ]
        return pa.Table.from_struct_array(pa.array(edges, edge_type))

    edge_type = pa.struct(arrow_schema(_LINKS))
    blocks_with_shingles = blocks.join(
        distinct.select("doc_id", "n_shingles", "shared"), "doc_id"
    )
    return blocks_with_shingles.groupBy("leader", "block").applyInArrow(
        join_block, _LINKS
    )
