"""Exact Jaccard self-join on word shingles, using prefix filtering with multiple global orderings.

When shingles are sorted by a global ordering, two similar sets must share one of their first few
shingles (their prefixes). This holds for any ordering, so the filters of several orderings can be
intersected without losing a match (Rong et al., "Efficient and scalable processing of string
similarity join", 2013). Three kinds of ordering are used, cheapest first:

1. Shingles that fall in a fixed hash range and are unique to one document, then all others. A
   prefix containing only the former cannot match, which prunes most documents in a corpus.
2. Ascending frequency, counted exactly over the remaining sets. These prefixes generate candidates.
3. Frequency bands, with a different permutation within each band for each ordering. A candidate
   pair must share a prefix shingle under all of these before it is verified.

A cluster of near duplicates has quadratically many edges but needs only linearly many to be
connected. Each set is therefore first compared with pivots, the most representative sets containing
its prefix shingles. Sets that match the same pivot need not be compared with each other. Remaining
candidate pairs are never materialised: a set probes each block that contains a candidate and is
verified there.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    isnull,
    least,
    lit,
    log2,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from revmatch.llm.frames import (
    AliasedFrame,
    null_safe_join,
    join_to_texts,
    stored,
    stores_result,
)
from revmatch.llm.shingles import ShingleLists, with_shingles
from revmatch.operators.components import connected_components
from revmatch.operators.dedup import dedup_earliest, dedup_latest

# Target load for each side of a tile. A set's load is its size plus a fixed overhead.
TILE_LOAD = 64_000
_SET_OVERHEAD = 400

# Target number of a shingle's postings per salt bucket in the block lookup join.
_ROWS_PER_SALT_BUCKET = 256

# The prefilter's hash range exceeds the prefix fraction by this margin, to allow for boilerplate.
_PREFILTER_MARGIN = 0.08


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle `width` in words and the minimum Jaccard similarity for a match, in `percent`."""

    width: int = 5
    percent: int = 75

    def __post_init__(self):
        if self.width < 1 or not 0 < self.percent <= 100:
            raise ValueError("width must be positive and percent from 1 to 100")

    def prefix_length(self, size: Column) -> Column:
        """Return the maximum number of a set's shingles that a similar set can lack, plus one."""
        return floor(size * (100 - self.percent) / 100) + 1

    def holds(self, overlap, size, other_size):
        """Check whether `overlap` meets the Jaccard threshold. Accepts columns or numbers."""
        return 100 * overlap >= self.percent * (size + other_size - overlap)


class SimilarityJoinResult(NamedTuple):
    """Matching `pairs` of representatives, and the row-to-representative `membership` mapping."""

    pairs: DataFrame
    membership: DataFrame


@stores_result
def near_duplicate_components(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    further_orders: int = 2,
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles` and `component_id` (its component's minimum id).

    Texts that are null or have no words match nothing. Repeated rows are treated as duplicates.
    Rows with a null id match normally but never provide the component id. Shingles are compared by
    their 64-bit hashes.
    """
    singletons, members, nodes = _prefilter_documents(docs, similarity)
    sets = stored(_order_shingle_sets(nodes, similarity, further_orders))
    components = connected_components(_find_spanning_edges(sets, similarity))

    labelled = _with_component(nodes.select("node", "digest", "doc_id"), components)
    min_ids = labelled.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    by_digest = null_safe_join(labelled, min_ids, ["component"]).select(
        "digest", "component_id"
    )
    assigned = null_safe_join(
        members.select("doc_id", "size", "digest"), by_digest, ["digest"]
    )
    return assigned.unionByName(singletons, allowMissingColumns=True).select(
        "doc_id",
        col("size").alias("n_shingles"),
        coalesce("component_id", "doc_id").alias("component_id"),
    )


def find_similar_pairs(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    further_orders: int = 2,
) -> SimilarityJoinResult:
    """Find all matching pairs of distinct shingle sets, each represented by its minimum id.

    `pairs` has `doc_id`, the larger `other_id` and `jaccard`; `membership` has `doc_id` and
    `representative`. Near duplicates produce quadratically many pairs, so for deduplication use
    `near_duplicate_components`, which never enumerates them. Both handle edge cases the same way.
    """
    singletons, members, nodes = _prefilter_documents(docs, similarity)
    sets = stored(_order_shingle_sets(nodes, similarity, further_orders))
    unclustered = sets.withColumn("component", col("node"))
    probes, blocks = _build_block_probes(
        stored(
            _find_unresolved_postings(_build_prefix_postings(unclustered), similarity)
        ),
        similarity,
    )
    edges = _verified(probes, blocks, unclustered, similarity, spanning=False)
    pairs = edges.selectExpr(
        "least(node, other) a", "greatest(node, other) b", "shared"
    ).distinct()
    for side in ("a", "b"):
        node_info = nodes.select("node", struct("doc_id", "size")).toDF(
            side, f"set_{side}"
        )
        pairs = null_safe_join(pairs, node_info, [side])

    representatives = nodes.selectExpr("digest", "doc_id AS representative")
    assigned = null_safe_join(
        members.select("doc_id", "digest"), representatives, ["digest"]
    )
    return SimilarityJoinResult(
        pairs.selectExpr(
            "least(set_a.doc_id, set_b.doc_id) AS doc_id",
            "greatest(set_a.doc_id, set_b.doc_id) AS other_id",
            "shared / (set_a.size + set_b.size - shared) AS jaccard",
        ),
        assigned.unionByName(singletons, allowMissingColumns=True).selectExpr(
            "doc_id", "coalesce(representative, doc_id) AS representative"
        ),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the document with the minimum id in each component, preserving all columns.

    Rows with a null id are dropped. Among rows that share an id, the text that sorts last is kept.
    """
    components = near_duplicate_components(docs, similarity)
    canonical_ids = components.filter(col("doc_id") == col("component_id")).select(
        "doc_id"
    )
    aliased = AliasedFrame(docs)
    keyed = aliased.rows.withColumn("doc_id", aliased["doc_id"]).filter(
        "doc_id IS NOT NULL"
    )
    deduplicated = dedup_latest(keyed, ["doc_id"], [aliased.name_of("text")])
    return aliased.restore(deduplicated.join(canonical_ids, "doc_id", "left_semi"))


def _prefilter_documents(
    docs: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return rows that cannot match, the other rows with their shingles, and the distinct sets."""
    rows = docs.select("doc_id", F.hash("text").alias("variant"), "text")
    singletons = stored(_find_unique_prefix_rows(rows, similarity))
    candidates = join_to_texts(
        rows, singletons, ["doc_id", "variant"], "left_anti"
    ).drop("variant")
    members = stored(with_shingles(candidates, similarity.width))

    # Collapse identical sets into one node, so exact duplicates are never compared.
    non_empty = members.filter("size > 0").withColumn("no_id", isnull("doc_id"))
    distinct = dedup_earliest(non_empty, ["digest"], ["no_id", "doc_id"])
    return (
        singletons,
        members,
        stored(distinct.withColumn("node", monotonically_increasing_id())),
    )


def _find_unique_prefix_rows(
    rows: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return rows whose prefix under the first ordering contains only unique shingles."""
    hash_fraction = min(1 - similarity.percent / 100 + _PREFILTER_MARGIN, 1.0)
    row_key = ["doc_id", "variant", "size"]
    return (
        with_shingles(rows, similarity.width, hash_fraction)
        .select(*row_key, explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(
            count("*").alias("holders"), *[F.min(name).alias(name) for name in row_key]
        )
        .filter("holders = 1")
        .groupBy(*row_key)
        .count()
        .filter(col("count") >= similarity.prefix_length(col("size")))
        .select(*row_key)
    )


def _order_shingle_sets(
    nodes: DataFrame, similarity: SimilarityConfig, further_orders: int
) -> DataFrame:
    """Sort each node's `shared` shingles rarest first and build a prefix for each extra ordering.

    Shingles unique to a node sort first in every ordering and cannot match, so they are only
    counted. `in_prefix` is the number of prefix positions left for shared shingles; nodes with none
    are dropped.
    """
    postings = nodes.select("node", "size", explode("shingles").alias("shingle"))
    counts = (
        postings.groupBy("shingle")
        .agg(count("*").alias("holders"))
        .filter("holders > 1")
    )
    n_unique = col("size") - F.size("counted")
    regrouped = (
        null_safe_join(postings, counts, ["shingle"], "inner")
        .groupBy("node", "size")
        .agg(collect_list(struct("holders", "shingle")).alias("counted"))
        .withColumn(
            "in_prefix", (similarity.prefix_length(col("size")) - n_unique).cast("int")
        )
        .filter("in_prefix > 0")
    )

    def build_prefix(order: int) -> Column:
        def sort_key(entry: Column) -> Column:
            band = floor(log2(entry["holders"]))
            shingle = entry["shingle"]
            return struct(band, xxhash64(lit(order), shingle), shingle.alias("shingle"))

        return F.slice(
            sort_array(transform("counted", sort_key))["shingle"], 1, "in_prefix"
        )

    return regrouped.select(
        "node",
        "size",
        "in_prefix",
        sort_array("counted")["shingle"].alias("shared"),
        *[
            build_prefix(order).alias(f"prefix_{order}")
            for order in range(further_orders)
        ],
    )


def _find_spanning_edges(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return a subset of the similarity graph's edges with the same connected components."""
    unclustered = sets.withColumn("component", col("node"))
    pivot_edges = stored(
        _verified(
            *_build_pivot_probes(_build_prefix_postings(unclustered), similarity),
            unclustered,
            similarity,
        )
    )

    # Sets with the same highest-load pivot are guaranteed to be connected.
    endpoints = pivot_edges.withColumn("node", explode(array("node", "other")))
    pivot_clusters = endpoints.groupBy("node").agg(
        F.max(struct("load", "other"))["other"].alias("component")
    )
    clustered = _with_component(sets, pivot_clusters)
    unresolved = stored(
        _find_unresolved_postings(_build_prefix_postings(clustered), similarity)
    )
    block_edges = _verified(
        *_build_block_probes(unresolved, similarity), clustered, similarity
    )
    return pivot_edges.union(block_edges).select("node", "other")


def _build_prefix_postings(sets: DataFrame) -> DataFrame:
    """Explode prefixes into postings. `rest` bounds the overlap if no earlier shingle is shared."""
    prefix = posexplode(F.slice("shared", 1, "in_prefix")).alias("place", "shingle")
    postings = sets.select(
        "node", "component", "size", F.size("shared").alias("rest"), prefix
    )
    return postings.withColumn("rest", col("rest").cast("long") - col("place")).drop(
        "place"
    )


def _build_pivot_probes(
    postings: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Route each posting to its shingle's pivot, the set with the fewest rarer shingles.

    Each pivot forms its own block.
    """
    pivot_key = struct(col("size") - col("rest"), "node", "size", "rest")
    pivots = postings.groupBy("shingle").agg(F.min(pivot_key).alias("target"))
    candidates = null_safe_join(postings, pivots, ["shingle"], "inner").filter(
        "node != target.node"
    )
    probes = candidates.filter(_passes_positional_filter(similarity)).selectExpr(
        "node", "size", "target.node AS block"
    )
    return probes, pivots.selectExpr("target.node", "target.node AS block").distinct()


def _find_unresolved_postings(
    postings: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return candidate postings for shingles that span multiple components.

    `outsiders` counts a shingle's postings outside its largest component.
    """
    largest = F.max(struct("count", "component"))
    shingle_stats = (
        postings.groupBy("shingle", "component")
        .agg(count("*").alias("count"), _estimated_load(), F.min("size").alias("size"))
        .groupBy("shingle")
        .agg(
            F.sum("load").alias("load"),
            (F.sum("count") - largest["count"]).alias("outsiders"),
            largest["component"].alias("largest"),
            F.min("size").alias("least_size"),
        )
        .filter("outsiders > 0")
    )
    return (
        null_safe_join(postings, shingle_stats, ["shingle"], "inner")
        .filter(similarity.holds(col("rest"), col("size"), col("least_size")))
        .withColumn("outside", col("component") != col("largest"))
        .drop("component", "largest", "least_size")
    )


def _build_block_probes(
    postings: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Route postings outside a shingle's largest component to the blocks containing that shingle.

    Sets are blocked by their highest-load shingle, so those sharing a hot shingle span few blocks.
    """
    bucket = _assign_bucket(col("busiest.load"), TILE_LOAD)
    members = (
        postings.groupBy("node")
        .agg(F.max(struct("load", "shingle")).alias("busiest"))
        .select("node", xxhash64("busiest.shingle", bucket).alias("block"))
    )
    targets = (
        postings.join(members, "node")
        .groupBy("shingle", "outsiders", "block")
        .agg(
            struct(F.min("size").alias("size"), F.max("rest").alias("rest")).alias(
                "target"
            )
        )
        .withColumn("lane", _explode_buckets(col("outsiders"), _ROWS_PER_SALT_BUCKET))
    )
    salt = _assign_bucket(col("outsiders"), _ROWS_PER_SALT_BUCKET)
    candidates = (
        postings.filter("outside")
        .withColumn("lane", salt)
        .join(targets, ["shingle", "lane"])
    )
    return (
        candidates.filter(_passes_positional_filter(similarity)).select(
            "node", "size", "block"
        ),
        members,
    )


def _verified(
    probes: DataFrame,
    members: DataFrame,
    sets: DataFrame,
    similarity: SimilarityConfig,
    spanning: bool = True,
) -> DataFrame:
    """Return verified edges from a probe `node` to a member `other`, with the block's probe `load`.

    If `spanning` is true, each tile skips pairs already connected by its earlier edges.
    """
    probes = probes.distinct()
    loads = probes.groupBy("block").agg(_estimated_load())

    def assign_tiles(nodes: DataFrame, tile: Column, is_probe: bool) -> DataFrame:
        with_load = null_safe_join(
            nodes.select("node", "block"), loads, ["block"], "inner"
        )
        return with_load.withColumn("tile", tile).withColumn("is_probe", lit(is_probe))

    def find_edges(tile: pa.Table) -> pa.Table:
        return _match_tile(tile, similarity, spanning)

    return (
        assign_tiles(probes, _assign_bucket(col("load"), TILE_LOAD), True)
        .union(assign_tiles(members, _explode_buckets(col("load"), TILE_LOAD), False))
        .join(sets.withColumn("prefix", F.slice("shared", 1, "in_prefix")), "node")
        .groupBy("block", "tile")
        .applyInArrow(find_edges, "node long, other long, shared long, load long")
    )


def _match_tile(
    tile: pa.Table, similarity: SimilarityConfig, spanning: bool
) -> pa.Table:
    """Compare each probe with the members of other components that pass every prefix filter."""
    nodes, sizes, is_probe = (
        tile[name].to_numpy() for name in ("node", "size", "is_probe")
    )
    components = tile["component"].to_numpy().copy()
    load = tile["load"][0].as_py()
    prefix_lists = [
        ShingleLists(tile[name])
        for name in tile.column_names
        if name.startswith("prefix")
    ]
    sets, edges = ShingleLists(tile["shared"]), []
    for probe in np.flatnonzero(is_probe):
        candidates = np.flatnonzero(~is_probe & (components != components[probe]))
        for prefixes in prefix_lists:
            candidates = candidates[prefixes.overlaps(probe, candidates) > 0]
        overlaps = sets.overlaps(probe, candidates)
        is_match = similarity.holds(overlaps, sizes[probe], sizes[candidates])
        for other, overlap in zip(candidates[is_match], overlaps[is_match]):
            if components[other] != components[probe]:
                edges.append((nodes[probe], nodes[other], overlap, load))
                if spanning:
                    components[components == components[other]] = components[probe]
    columns = np.array(edges, np.int64).reshape(-1, 4).T
    return pa.table(list(columns), ["node", "other", "shared", "load"])


def _passes_positional_filter(similarity: SimilarityConfig) -> Column:
    return similarity.holds(
        least("rest", "target.rest"), col("size"), col("target.size")
    )


def _estimated_load() -> Column:
    return F.sum(col("size") + _SET_OVERHEAD).alias("load")


def _assign_bucket(total: Column, bucket_size: int) -> Column:
    """Hash each node into one of `ceil(total / bucket_size)` buckets."""
    return pmod(xxhash64("node"), ceil(total / bucket_size))


def _explode_buckets(total: Column, bucket_size: int) -> Column:
    return explode(sequence(lit(0), ceil(total / bucket_size) - 1))


def _with_component(rows: DataFrame, components: DataFrame) -> DataFrame:
    labelled = rows.join(components, "node", "left")
    return labelled.withColumn("component", coalesce("component", "node"))
