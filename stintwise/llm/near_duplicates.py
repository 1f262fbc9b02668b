"""Near-duplicate detection using bottom-k MinHash sketches with a single hash function.

1. Each text is sketched by its smallest shingle hashes, and identical shingle sets are deduplicated into one node.
2. Each node is added to the posting lists of its rarest sketch values, enough that linked nodes share at least one
   list. Boilerplate is frequent, so it is only indexed for texts that contain little else.
3. Posting lists are compared in tiles of bounded size. The union-sketch estimate filters them to candidate groups.
4. Only candidate texts are shingled again and verified with exact Jaccard similarity. Large groups are verified two
   chunks at a time, across several tasks. Each group emits a spanning tree of its links rather than all pairs.

A posting list too long for one tile is first split into families by exact prefix filtering on the full shingle sets.
This separates pages that share only a template, which sketches cannot distinguish from duplicates. A list still longer
than one chunk is first compared only with its leader, the most typical member. Nodes connected this way are not
compared with each other again, so a large family of near-identical texts takes linear work. The remaining nodes are
compared with the whole list, tile by tile.
"""

from collections.abc import Iterator
from functools import partial
from itertools import batched, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stintwise.llm.batches import Ragged, apply_in_slices, split_batches, sorted_unique
from stintwise.llm.components import (
    EDGE_SCHEMA,
    connected_components,
    contract_edges,
    find_local_components,
)
from stintwise.llm.corpus import (
    ROW_KEY,
    broadcast_if_small,
    select_key_and_text,
    semi_join_findings,
    anti_join_findings,
)
from stintwise.llm.sketches import SimilarityConfig, intersection_sizes
from stintwise.operators.joins import join_null_safe
from stintwise.session import get_shuffle_partitions
from stintwise.sources.scratch import frees_scratch, materialize, release

# Shingles per block slot. Larger nodes take more slots, which bounds a block's size in bytes as well as in nodes.
_SHINGLES_PER_PLACE = 1024
# Number of nodes verified together against a leader. The leader's shingle set is replicated for each group.
_FOLLOWERS_PER_GROUP = 16
# Full shingle sets are much larger than sketches, so they are compared in chunks smaller than a tile's blocks.
_NODES_PER_PART = 128


def _sketch_rows(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "text"):
        shingle_sets = similarity.shingle_sets(batch["text"])
        yield pa.record_batch(
            {
                **{name: batch[name] for name in ROW_KEY},
                "n_shingles": pa.array(map(len, shingle_sets), pa.int64()),
                "digest": pa.array(
                    map(xxhash.xxh3_128_digest, shingle_sets), pa.binary()
                ),
                "sketch": pa.array(
                    [shingles[: similarity.sketch_size] for shingles in shingle_sets],
                    pa.list_(pa.int64()),
                ),
            }
        )


def _compute_sketches(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each row's key, shingle count, digest, sketch and node id. The id is only stable once materialized."""
    texts = select_key_and_text(docs).withColumn("doc_id", F.col("doc_id").cast("long"))
    schema = "doc_id long, text_hash long, n_shingles long, digest binary, sketch array<long>"
    sketches = texts.mapInArrow(partial(_sketch_rows, similarity), schema)
    return sketches.withColumn("node", F.monotonically_increasing_id())


def _deduplicate_sets(rows: DataFrame) -> DataFrame:
    """Return one node per distinct non-empty shingle set, keeping the row with the smallest id."""
    first_row = F.min(
        F.struct(
            F.isnull("doc_id").alias("no_id"), *ROW_KEY, "node", "n_shingles", "sketch"
        )
    )
    return (
        rows.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(first_row.alias("first"))
        .select("digest", "first.*")
    )


def _min_overlap(similarity: SimilarityConfig) -> Column:
    """Return the minimum number of its ``n_shingles`` that a set must share with another to be linked."""
    return F.expr(f"(n_shingles * {similarity.percent} + 99) div 100")


def _find_shared_values(nodes: DataFrame, values: str, needed: Column) -> DataFrame:
    """Return the shared ``values``, rarest first, of each node that shares at least ``needed`` with other nodes.

    ``nodes`` must be materialized. Counting value frequencies also shows how many values are unique to each node, so
    most nodes are pruned before the frequency lookup.
    """

    def explode_values(df: DataFrame) -> DataFrame:
        return df.select("node", F.explode(values).alias("value"))

    value_counts = (
        explode_values(nodes)
        .groupBy("value")
        .agg(F.count("*").alias("frequency"), F.min("node").alias("node"))
    )
    group_keys = map(
        F.expr,
        [
            "IF(frequency = 1, node, NULL) AS node",
            "IF(frequency > 1, value, NULL) AS value",
        ],
    )
    frequencies = materialize(
        value_counts.groupBy(*group_keys).agg(F.sum("frequency").alias("frequency"))
    )
    unique_limits = nodes.select("node", (F.size(values) - needed).alias("leeway"))
    candidates = (
        unique_limits.join(frequencies, "node", "left")
        .filter(F.zeroifnull("frequency") <= F.col("leeway"))
        .select("node")
    )
    shared_values = explode_values(
        nodes.join(materialize(candidates), "node", "left_semi")
    ).join(frequencies.drop("node"), "value")
    return shared_values.groupBy("node").agg(
        F.sort_array(F.collect_list(F.struct("frequency", "value"))).alias("shared")
    )


@frees_scratch
def _index(nodes: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return the nodes that could have a near-duplicate, with their ``indexed`` sketch values, rarest first.

    This is a prefix filter: two sketches that share ``needed`` values must share one that is not among the
    ``needed - 1`` most frequent of either. Values unique to one node count towards the prefix but need no posting list.
    """
    min_set_overlap = _min_overlap(similarity)
    matches_fit_in_sketch = (
        F.col("n_shingles") * 100 <= similarity.percent * similarity.sketch_size
    )
    needed = F.when(matches_fit_in_sketch, min_set_overlap).otherwise(
        F.least(min_set_overlap, F.lit(similarity.min_shared_values))
    )
    return materialize(
        nodes.join(_find_shared_values(nodes, "sketch", needed), "node").select(
            *ROW_KEY,
            "node",
            "n_shingles",
            "sketch",
            F.slice(
                "shared.value", 1, (F.size("shared") - needed + 1).cast("int")
            ).alias("indexed"),
            F.expr(
                "aggregate(shared.frequency, 0D, (total, n) -> total + ln(n)) / size(sketch)"
            ).alias("typicality"),
        )
    )


def _build_postings(index: DataFrame) -> DataFrame:
    """Build the posting lists, one row per value and node. Each member includes its ``earlier`` indexed values."""
    exploded = index.select("*", F.posexplode("indexed").alias("rank", "value"))
    member = F.struct(
        "node",
        "n_shingles",
        "sketch",
        F.slice("indexed", 1, F.col("rank")).alias("earlier"),
    )
    n_slots = F.ceil(F.col("n_shingles") / _SHINGLES_PER_PLACE)
    return exploded.select(
        "value", "node", "typicality", n_slots.alias("places"), member.alias("member")
    )


def _block_count(block_size: int, condition: Column) -> Column:
    return F.ceil(
        F.sum(F.when(condition, F.least("places", F.lit(block_size))).otherwise(0))
        / block_size
    )


def _find_long_posting_lists(postings: DataFrame, block_size: int) -> DataFrame:
    """Return the posting lists that span multiple blocks, each with its most typical node as ``leader``."""
    list_stats = postings.groupBy("value").agg(
        _block_count(block_size, F.lit(True)).alias("n_blocks"),
        F.max(F.struct("typicality", "node"))["node"].alias("leader"),
    )
    return list_stats.filter("n_blocks > 1")


def _compute_shingle_sets(
    docs: DataFrame, node_keys: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Compute the ``shingles`` of each node in ``node_keys``, a materialized table of nodes and their row keys."""

    def compute_shingles(texts: pa.Array) -> pa.Array:
        return pa.array(similarity.shingle_sets(texts), pa.list_(pa.int64()))

    @F.arrow_udf("array<long>")
    def shingles_udf(texts: pa.Array) -> pa.Array:
        return apply_in_slices(compute_shingles, texts)

    texts = join_null_safe(
        select_key_and_text(docs), broadcast_if_small(node_keys), ROW_KEY, "inner"
    ).dropDuplicates(["node"])
    return texts.select("node", shingles_udf("text").alias("shingles"))


def _assign_candidate_groups(
    shingle_sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Assign a ``family`` to each node that could have a link, given materialized full shingle sets.

    Two linked sets must share a shingle in their prefixes, where a prefix holds a set's rarest shingles and is one
    longer than the number it may leave unshared. A family is a connected component over shared prefix shingles, so
    links never cross families.
    """
    shingle_sets = shingle_sets.withColumn(
        "n_shingles", F.size("shingles").cast("long")
    )
    min_overlap = _min_overlap(similarity)
    shared = _find_shared_values(shingle_sets, "shingles", min_overlap).join(
        shingle_sets.select("node", "n_shingles"), "node"
    )
    prefix_length = (F.size("shared") - min_overlap + 1).cast("int")
    prefixes = materialize(
        shared.select(
            "node", F.explode(F.slice("shared.value", 1, prefix_length)).alias("value")
        )
    )
    roots = materialize(prefixes.groupBy("value").agg(F.min("node").alias("root")))
    members = connected_components(
        prefixes.join(roots, "value").filter("node > root").select("node", "root")
    )
    return members.union(members.select("root", "root").distinct()).toDF(
        "node", "family"
    )


@frees_scratch
def _split_long_posting_lists(
    docs: DataFrame,
    index: DataFrame,
    long_lists: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Return the index with each long posting list split by family. Nodes without a family are dropped from them."""
    long_postings = index.select(
        "node", *ROW_KEY, F.explode("indexed").alias("value")
    ).join(long_lists, "value")
    affected_nodes = materialize(
        long_postings.groupBy("node", *ROW_KEY).agg(
            F.collect_list("value").alias("long_values")
        )
    )
    families = _assign_candidate_groups(
        materialize(
            _compute_shingle_sets(docs, affected_nodes.drop("long_values"), similarity)
        ),
        similarity,
    )

    def rekey_by_family(value: Column) -> Column:
        family_key = F.when(F.isnotnull("family"), F.xxhash64(value, "family"))
        return F.when(F.array_contains("long_values", value), family_key).otherwise(
            value
        )

    with_families = index.join(
        affected_nodes.select("node", "long_values").join(families, "node", "left"),
        "node",
        "left",
    )
    return materialize(
        with_families.withColumn(
            "indexed", F.array_compact(F.transform("indexed", rekey_by_family))
        )[index.columns]
    )


def _build_initial_tiles(postings: DataFrame, long_lists: DataFrame) -> DataFrame:
    """Build tiles comparing each short list with itself (``right`` is null) and each long list's blocks with its leader."""
    is_leader = F.col("node").eqNullSafe(F.col("leader"))
    assigned_block = F.zeroifnull(F.pmod(F.xxhash64("node"), "n_blocks"))
    blocks = F.when(is_leader, F.sequence(F.lit(0), F.col("n_blocks") - 1)).otherwise(
        F.array(assigned_block)
    )
    return (
        postings.join(long_lists, "value", "left")
        .withColumn("block", F.explode(blocks))
        .groupBy("value", "block")
        .agg(
            F.collect_list(F.when(~is_leader, F.col("member"))).alias("left"),
            F.when(
                F.bool_or(is_leader), F.collect_list(F.when(is_leader, F.col("member")))
            ).alias("right"),
        )
        .filter(F.size("left") + F.isnotnull("right").cast("int") > 1)
        .select("left", "right")
    )


def _merge_postings_by_leader(
    index: DataFrame, long_lists: DataFrame, components: DataFrame
) -> DataFrame:
    """Return the postings of the long lists, merging lists that share a leader since their nodes largely overlap.

    ``value`` holds the leader, and ``outside`` is true for nodes that are not yet in the leader's component.
    """
    leaders_by_node = (
        index.select("node", F.explode("indexed").alias("value"))
        .join(long_lists, "value")
        .groupBy("node")
        .agg(F.sort_array(F.collect_set("leader")).alias("indexed"))
    )
    return (
        _build_postings(index.drop("indexed").join(leaders_by_node, "node"))
        .join(components, "node", "left")
        .join(components.toDF("value", "core"), "value", "left")
        .withColumn(
            "outside", F.coalesce("root", "node") != F.coalesce("core", "value")
        )
    )


def _remaining_tiles(marked: DataFrame, block_size: int) -> DataFrame:
    """Build tiles comparing each block of ``outside`` nodes with every block in its posting list.

    ``marked`` is the materialized output of ``_merge_postings_by_leader``.
    """
    is_outside = F.col("outside")
    block_counts = marked.groupBy("value").agg(
        _block_count(block_size, is_outside).alias("n_outside"),
        _block_count(block_size, ~is_outside).alias("n_core"),
    )
    node_hash = F.xxhash64("node")
    block = F.when(is_outside, F.pmod(node_hash, "n_outside")).otherwise(
        F.col("n_outside") + F.pmod(node_hash, "n_core")
    )
    blocks = (
        join_null_safe(marked, block_counts.filter("n_outside > 0"), ["value"], "inner")
        .groupBy("value", "n_outside", "n_core", is_outside, block.alias("block"))
        .agg(F.collect_list("member").alias("members"))
    )
    n_partners = F.col("n_outside") + F.when(is_outside, F.col("n_core")).otherwise(0)
    tile_sides = blocks.withColumn(
        "partner", F.explode(F.sequence(F.lit(0), n_partners - 1))
    ).withColumns(
        {"low": F.least("block", "partner"), "high": F.greatest("block", "partner")}
    )
    is_left = F.col("block") == F.col("low")
    return (
        tile_sides.repartition(
            get_shuffle_partitions(marked.sparkSession), "value", "low", "high"
        )
        .groupBy("value", "low", "high")
        .agg(
            F.first(F.when(is_left, F.col("members")), ignorenulls=True).alias("left"),
            F.first(F.when(~is_left, F.col("members")), ignorenulls=True).alias(
                "right"
            ),
        )
        .filter("left IS NOT NULL AND (right IS NOT NULL OR low = high)")
        .select("left", "right")
    )


class _TileSide(NamedTuple):
    nodes: np.ndarray
    sizes: np.ndarray
    sketches: list[np.ndarray]
    earlier: list[np.ndarray]


def _iter_tile_sides(column: pa.ListArray) -> Iterator[_TileSide]:
    members = column.values
    nodes, sizes = (members.field(name).to_numpy() for name in ("node", "n_shingles"))
    sketches, earlier = (
        Ragged.from_lists(members.field(name)) for name in ("sketch", "earlier")
    )
    for start, end in pairwise(column.offsets.to_pylist()):
        yield _TileSide(
            nodes[start:end],
            sizes[start:end],
            sketches.rows(start, end),
            earlier.rows(start, end),
        )


def _iter_covering_groups(n_nodes: int, pairs: np.ndarray) -> Iterator[np.ndarray]:
    """Yield groups of at most two chunks that together cover every pair. Components that fit are not split."""
    roots = find_local_components(n_nodes, *pairs)
    for root in np.flatnonzero(np.bincount(roots) > 1):
        component = np.flatnonzero(roots == root)
        if len(component) <= 2 * _NODES_PER_PART:
            yield component
            continue
        component_pairs = pairs[:, roots[pairs[0]] == root]
        left_chunk, right_chunk = (
            np.searchsorted(component, component_pairs) // _NODES_PER_PART
        )
        group_ids = left_chunk * len(component) + right_chunk
        yield from (
            sorted_unique(component_pairs[:, group_ids == group_id].ravel())
            for group_id in sorted_unique(group_ids)
        )


def _find_candidate_groups(
    similarity: SimilarityConfig, left: _TileSide, right: _TileSide
) -> list[np.ndarray]:
    """Group a tile's nodes by the pairs that pass the sketch estimate. Each pair counts only in its first shared list."""
    other = right if len(right.nodes) else left
    pair_mask = similarity.sizes_allow(left.sizes, other.sizes)
    if other is left:
        pair_mask = np.triu(pair_mask, 1)
    if not pair_mask.any():
        return []
    left_idx, right_idx = np.nonzero(
        pair_mask & (intersection_sizes(left.earlier, other.earlier) == 0)
    )
    if not len(left_idx):
        return []
    nodes = np.concatenate([left.nodes, right.nodes])
    right_idx += len(nodes) - len(other.nodes)
    is_candidate = similarity.estimates_allow(
        left.sketches + right.sketches, left_idx, right_idx
    )
    if len(right.nodes) == 1:
        return [
            np.append(followers, right.nodes)
            for followers in batched(
                nodes[left_idx[is_candidate]], _FOLLOWERS_PER_GROUP
            )
        ]
    return [
        nodes[group]
        for group in _iter_covering_groups(
            len(nodes), np.stack([left_idx[is_candidate], right_idx[is_candidate]])
        )
    ]


def _generate_candidates(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        tiles = zip(_iter_tile_sides(batch["left"]), _iter_tile_sides(batch["right"]))
        groups = [
            group
            for left, right in tiles
            for group in _find_candidate_groups(similarity, left, right)
        ]
        yield pa.record_batch({"nodes": pa.array(groups, pa.list_(pa.int64()))})


def _verify_candidates(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[np.ndarray]:
    for batch in batches:
        members = batch["members"].values
        all_nodes = members.field("node").to_numpy()
        shingle_sets = Ragged.from_lists(members.field("shingles"))
        for start, end in pairwise(batch["members"].offsets.to_pylist()):
            nodes = all_nodes[start:end]
            adjacency = similarity.links(shingle_sets.rows(start, end))
            yield np.stack(
                [
                    nodes,
                    nodes[
                        find_local_components(
                            len(nodes), *np.nonzero(np.triu(adjacency, 1))
                        )
                    ],
                ]
            )


def _links(
    docs: DataFrame, index: DataFrame, tiles: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return edges that form the same connected components as the verified links within the tiles."""
    groups = tiles.mapInArrow(
        partial(_generate_candidates, similarity), "nodes array<long>"
    )
    groups_with_id = groups.withColumn("group", F.monotonically_increasing_id())
    members = materialize(
        groups_with_id.select("group", F.explode("nodes").alias("node"))
    )
    node_keys = materialize(
        index.select("node", *ROW_KEY).join(
            members.select("node").distinct(), "node", "left_semi"
        )
    )
    return (
        _compute_shingle_sets(docs, node_keys, similarity)
        .join(broadcast_if_small(members), "node")
        .repartition(get_shuffle_partitions(docs.sparkSession), "group")
        .groupBy("group")
        .agg(F.collect_list(F.struct("node", "shingles")).alias("members"))
        .mapInArrow(
            lambda batches: contract_edges(_verify_candidates(similarity, batches)),
            EDGE_SCHEMA,
        )
    )


def _compute_node_components(
    docs: DataFrame, nodes: DataFrame, similarity: SimilarityConfig, block_size: int
) -> DataFrame:
    index = _index(nodes, similarity)
    long_lists = materialize(
        _find_long_posting_lists(_build_postings(index), block_size)
    )
    if not long_lists.isEmpty():
        previous_index = index
        index = _split_long_posting_lists(docs, index, long_lists, similarity)
        release(previous_index)
    leader_lists = materialize(
        _find_long_posting_lists(
            _build_postings(index), min(block_size, _NODES_PER_PART)
        )
    )
    components = connected_components(
        _links(
            docs,
            index,
            _build_initial_tiles(_build_postings(index), leader_lists),
            similarity,
        )
    )
    if leader_lists.isEmpty():
        return components
    merged_postings = materialize(
        _merge_postings_by_leader(index, leader_lists, broadcast_if_small(components))
    )
    tiles = _remaining_tiles(merged_postings, block_size)
    return connected_components(
        components.union(_links(docs, index, tiles, similarity))
    )


def _assign_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig, block_size: int
) -> DataFrame:
    """Return each row's key, ``n_shingles`` and the key of its group's ``first`` row (null if it has no shingles)."""
    sketches = materialize(_compute_sketches(docs, similarity))
    nodes = materialize(_deduplicate_sets(sketches))
    node_roots = nodes.join(
        _compute_node_components(docs, nodes, similarity, block_size), "node", "left"
    ).select(
        "digest",
        F.coalesce("root", "node").alias("root"),
        F.struct("no_id", *ROW_KEY).alias("row"),
    )
    first_rows = join_null_safe(
        node_roots,
        node_roots.groupBy("root").agg(F.min("row").alias("first")),
        ["root"],
    ).select("digest", "first")
    return sketches.join(first_rows, "digest", "left").select(
        *ROW_KEY, "n_shingles", "first"
    )


@frees_scratch
def group_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_size: int = 768,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in its component) and ``kept``.

    ``kept`` is true if the row's id equals its component id. Null texts and texts without words are never linked. Each
    row is matched on its own text, even if its id is duplicated. ``component_id`` is null only if every id in the
    component is null. Other columns are ignored, and empty input gives empty output. ``block_size`` is the number of
    nodes on one side of a tile. It bounds task memory and does not affect the result.
    """
    component_id = F.when(F.col("n_shingles") > 0, F.col("first.doc_id")).otherwise(
        F.col("doc_id")
    )
    groups = _assign_duplicate_groups(docs, similarity, block_size).select(
        "doc_id", "n_shingles", component_id.alias("component_id")
    )
    return materialize(
        groups.withColumn("kept", F.equal_null("doc_id", "component_id"))
    )


@frees_scratch
def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_size: int = 768,
) -> DataFrame:
    """Keep the row with the smallest id in each ``group_near_duplicates`` group, with all its columns.

    Ties are broken by the text hash and then by a hash of the whole row. Rows without words are always kept.
    """
    is_first = F.equal_null("doc_id", "first.doc_id") & (
        F.col("text_hash") == F.col("first.text_hash")
    )
    duplicate_keys = materialize(
        _assign_duplicate_groups(docs, similarity, block_size)
        .filter("n_shingles > 0")
        .groupBy(*ROW_KEY, is_first.alias("is_first"))
        .count()
        .filter("NOT is_first OR count > 1")
    )
    unique_docs = anti_join_findings(docs, duplicate_keys)
    tied_keys = duplicate_keys.filter("is_first")
    if tied_keys.isEmpty():
        return unique_docs
    tied_rows = (
        semi_join_findings(docs, tied_keys)
        .select("doc_id", F.xxhash64("text"), F.struct("*"))
        .toDF(*ROW_KEY, "row")
    )
    deduplicated = tied_rows.groupBy(*ROW_KEY).agg(
        F.min_by("row", F.xxhash64(F.to_json("row"))).alias("row")
    )
    return unique_docs.union(deduplicated.select("row.*"))
