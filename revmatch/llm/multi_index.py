"""Approximate nearest neighbour search by cosine similarity, using an inverted multi-index.

The method is from Babenko and Lempitsky, "The inverted multi-index" (2012). Each half of a unit
vector is quantised with its own codebook, and the two codes identify the vector's cell. A query
probes cells in order of the summed distances to their two centroids, and their entries are ranked
exactly.

Vectors that are null or zero, or contain a null or non-finite component, are ignored. Shorter
vectors are zero-padded. Duplicate rows count once, and rows with a null id are dropped because
results could not reference them.
"""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    approx_count_distinct,
    arrow_udf,
    broadcast,
    ceil,
    col,
    count,
    dense_rank,
    desc,
    expr,
    inline,
    lit,
    udf,
    xxhash64,
)

from revmatch.llm.frames import null_safe_join, stored
from revmatch.sources.tables import small_table

# Approximate number of entries and queries that one task compares at a time.
TILE_ENTRIES = 4096
TILE_QUERIES = 512

_KMEANS_ITERATIONS = 15
_TUNING_QUERIES = 300
_EPSILON = 1e-9


@dataclass(frozen=True)
class Quantiser:
    """Two codebooks and the fraction of entries a query must scan to reach the target recall."""

    first: np.ndarray
    second: np.ndarray
    probe_share: float = 1.0

    @property
    def width(self) -> int:
        """The vector dimension."""
        return self.first.shape[1] + self.second.shape[1]

    def distances(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return squared distances from each half of each unit vector to that half's centroids."""
        left, right = np.hsplit(_normalise(vectors), [self.first.shape[1]])
        return _squared_distances(left, self.first), _squared_distances(
            right, self.second
        )

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        """Return the cell id of each vector."""
        left, right = self.distances(vectors)
        return left.argmin(axis=1) * len(self.second) + right.argmin(axis=1)


def iter_cells_by_distance(left: np.ndarray, right: np.ndarray) -> Iterator[int]:
    """Yield cells by ascending `left[i] + right[j]`. Cost scales with the number consumed."""
    rows, columns = (np.argsort(half, kind="stable").tolist() for half in (left, right))
    a = left[rows].tolist()
    b = right[columns].tolist()
    frontier = [(a[0] + b[0], 0, 0)]
    while frontier:
        _, i, j = heapq.heappop(frontier)
        yield rows[i] * len(columns) + columns[j]
        if j == 0 and i + 1 < len(rows):
            heapq.heappush(frontier, (a[i + 1] + b[0], i + 1, 0))
        if j + 1 < len(columns):
            heapq.heappush(frontier, (a[i] + b[j + 1], i, j + 1))


def fit_quantiser(
    vectors: DataFrame,
    centroids: int = 64,
    k: int = 5,
    target_recall: float = 0.98,
    sample_rows: int = 20_000,
) -> Quantiser:
    """Train the codebooks on at most `sample_rows` distinct values of `embedding`.

    The probe fraction is tuned on the same sample, against brute-force search, to reach
    `target_recall` at `k`. This is conservative, since neighbours are closer in the full table than
    in a sample. Clustered vectors need a small fraction and unstructured ones a large fraction.
    """
    embeddings = _filter_valid_vectors(vectors).select("embedding")
    embedding_hash = xxhash64("embedding")
    stats = embeddings.agg(
        F.max(F.size("embedding")), approx_count_distinct(embedding_hash)
    )
    max_width, n_distinct = stats.first()
    width = max(max_width or 0, 2)
    # Downsample by hash first, so that little more than the final sample is shuffled.
    downsampled = embeddings.filter(
        embedding_hash % max(n_distinct // sample_rows, 1) == 0
    )
    sample_table = (
        downsampled.distinct().orderBy(embedding_hash).limit(sample_rows).toArrow()
    )
    sample = _normalise(
        _to_matrix(sample_table["embedding"], width)
        if sample_table.num_rows
        else np.ones((1, width))
    )
    codebooks = [
        _fit_kmeans(half, centroids) for half in np.hsplit(sample, [width // 2])
    ]
    return Quantiser(
        *codebooks,
        _tune_probe_fraction(Quantiser(*codebooks), sample, k, target_recall),
    )


def build_index(vectors: DataFrame, quantiser: Quantiser) -> DataFrame:
    """Return `vec_id`, `embedding` and the assigned `cell` for each valid vector."""
    valid_vectors = _filter_valid_vectors(vectors)

    @arrow_udf("long")
    def assign_cells(embeddings: pa.Array) -> pa.Array:
        return pa.array(quantiser.cells(_to_matrix(embeddings, quantiser.width)))

    return valid_vectors.withColumn("cell", assign_cells("embedding"))


def search(
    index: DataFrame, quantiser: Quantiser, queries: DataFrame, k: int = 5
) -> DataFrame:
    """Find each query's approximate `k` nearest neighbours, excluding entries with its own id.

    Returns `query_id`, one-based `rank`, `vec_id` and `score` (double-precision cosine similarity).
    Ties go to the smaller id. The driver collects one count per cell. Cells are packed into blocks,
    with large cells split across several, and each block is compared with the queries that probe it
    in tiles of bounded size.
    """
    # Among identical vectors, only the k + 1 smallest ids can appear in a result.
    duplicate_rank = dense_rank().over(
        Window.partitionBy("embedding").orderBy("vec_id")
    )
    pruned = index.withColumn("place", duplicate_rank).filter(col("place") <= k + 1)
    entries = stored(pruned.dropDuplicates(["embedding", "vec_id"]).drop("place"))

    sizes = dict(entries.groupBy("cell").count().collect())
    blocks = _assign_cells_to_blocks(sizes)
    min_candidates = max(quantiser.probe_share * sum(sizes.values()), k + 1)
    probes = stored(
        _build_probes(
            _filter_valid_vectors(queries), quantiser, sizes, blocks, min_candidates
        )
    )

    layout = [(cell, span.start, len(span)) for cell, span in blocks.items()]
    layout = small_table(
        index.sparkSession, layout, "cell long, first long, blocks long"
    )
    block_entries = entries.join(broadcast(layout), "cell").selectExpr(
        "vec_id", "embedding", "cell", "first + pmod(xxhash64(vec_id), blocks) AS block"
    )
    tile_counts = probes.groupBy("block").agg(
        ceil(count("*") / TILE_QUERIES).alias("tiles")
    )

    def assign_tiles(df: DataFrame, tile_expr: str) -> DataFrame:
        return null_safe_join(df, tile_counts, ["block"], "inner").withColumn(
            "tile", expr(tile_expr)
        )

    def rank_tile(tile: pa.Table) -> pa.Table:
        is_entry = tile["cell"].is_valid()
        tile_queries = tile.filter(tile["cell"].is_null())
        return _rank_candidates(
            tile.filter(is_entry).sort_by("cell"), tile_queries, quantiser.width, k
        )

    candidates = (
        assign_tiles(block_entries, "explode(sequence(0, tiles - 1))")
        .unionByName(
            assign_tiles(probes, "pmod(xxhash64(vec_id), tiles)"),
            allowMissingColumns=True,
        )
        .groupBy("block", "tile")
        .applyInArrow(rank_tile, "query_id long, vec_id long, score double")
    )
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    ranked = candidates.withColumn("rank", dense_rank().over(rank_window)).filter(
        col("rank") <= k
    )
    return ranked.select("query_id", "rank", "vec_id", "score").distinct()


def measure_recall(
    index: DataFrame, quantiser: Quantiser, queries: DataFrame, k: int = 5
) -> float:
    """Return the recall@k of `search`, using an exhaustive search as ground truth."""
    exact = search(index, Quantiser(quantiser.first, quantiser.second), queries, k)
    approximate = search(index, quantiser, queries, k).select(
        "query_id", "vec_id", lit(1).alias("hit")
    )
    hits = exact.join(approximate, ["query_id", "vec_id"], "left")
    return hits.selectExpr("coalesce(avg(coalesce(hit, 0)), 1)").first()[0]


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    def add_square(acc: Column, component: Column) -> Column:
        return acc + component.cast("double") * component.cast("double")

    squared_norm = aggregate("embedding", lit(0.0), add_square)
    is_valid = (
        (squared_norm > 0) & (squared_norm < float("inf")) & col("vec_id").isNotNull()
    )
    return vectors.filter(is_valid).select(col("vec_id").cast("long"), "embedding")


def _assign_cells_to_blocks(sizes: dict[int, int]) -> dict[int, range]:
    """Map each cell to a range of blocks. Small cells share a block; large cells span several."""
    blocks, block, block_size = {}, 0, 0
    for cell, size in sorted(sizes.items()):
        if block_size and block_size + size > TILE_ENTRIES:
            block, block_size = block + 1, 0
        blocks[cell] = range(block, block + -(-size // TILE_ENTRIES))
        block = blocks[cell][-1]
        block_size = block_size + size
    return blocks


def _build_probes(
    queries: DataFrame,
    quantiser: Quantiser,
    sizes: dict[int, int],
    blocks: dict[int, range],
    min_candidates: float,
) -> DataFrame:
    """Return the `cells` each query probes per `block` to scan `min_candidates` entries overall."""

    def select_cells(
        left: np.ndarray, right: np.ndarray
    ) -> list[tuple[int, list[int]]]:
        cells_by_block, n_candidates = {}, 0
        for cell in iter_cells_by_distance(left, right):
            for block in blocks.get(cell, ()):
                cells_by_block.setdefault(block, []).append(cell)
            n_candidates += sizes.get(cell, 0)
            if n_candidates >= min_candidates:
                break
        return list(cells_by_block.items())

    @udf("array<struct<block long, cells array<int>>>", useArrow=True)
    def plan_probes(embedding: list[float]) -> list[tuple[int, list[int]]]:
        left, right = quantiser.distances(
            _to_matrix(pa.array([embedding]), quantiser.width)
        )
        return select_cells(left[0], right[0])

    return queries.select("vec_id", "embedding", inline(plan_probes("embedding")))


def _rank_candidates(
    entries: pa.Table, queries: pa.Table, width: int, k: int
) -> pa.Table:
    """Return each query's top `k` entries in its probed cells. `entries` must be sorted by cell."""
    ids = entries["vec_id"].to_numpy()
    query_ids = queries["vec_id"].to_numpy()
    vectors, query_vectors = (
        _to_matrix(table["embedding"], width) for table in (entries, queries)
    )
    cells, starts = np.unique(entries["cell"].to_numpy(), return_index=True)
    probed_cells = queries["cells"].to_numpy()
    probe_mask = np.array(
        [np.isin(cells, query_cells) for query_cells in probed_cells]
    ).reshape(len(query_vectors), len(cells))

    approx_scores = np.full((len(query_vectors), len(vectors)), -np.inf)
    unit_vectors = _normalise(vectors)
    unit_queries = _normalise(query_vectors)
    for query_mask, (start, end) in zip(
        probe_mask.T, pairwise([*starts, len(vectors)])
    ):
        approx_scores[query_mask, start:end] = (
            unit_queries[query_mask] @ unit_vectors[start:end].T
        )

    # Rounding in a matrix product depends on position, so rescore the top candidates individually.
    results = []
    for query_id, query, scores in zip(query_ids, query_vectors, approx_scores):
        candidates = np.flatnonzero((scores > -np.inf) & (ids != query_id))
        if len(candidates) > k:
            candidates = candidates[
                scores[candidates]
                >= np.partition(scores[candidates], -k)[-k] - _EPSILON
            ]
        exact_scores = (vectors[candidates] * query).sum(axis=1) / (
            _norms(vectors[candidates]) * _norms(query)
        )
        top_k = np.lexsort((ids[candidates], -exact_scores))[:k]
        results += [(query_id, ids[candidates[i]], exact_scores[i]) for i in top_k]
    fields = {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
    return pa.Table.from_struct_array(pa.array(results, pa.struct(fields)))


def _fit_kmeans(points: np.ndarray, n_clusters: int) -> np.ndarray:
    """Run Lloyd's algorithm, initialised from the first points, which are in random order."""
    centroids = points[:n_clusters].copy()
    for _ in range(_KMEANS_ITERATIONS):
        nearest = _squared_distances(points, centroids).argmin(axis=1)
        for code in np.unique(nearest):
            centroids[code] = points[nearest == code].mean(axis=0)
    return centroids


def _tune_probe_fraction(
    quantiser: Quantiser, sample: np.ndarray, k: int, target_recall: float
) -> float:
    """Return the fraction of `sample` that queries drawn from it must scan for `target_recall`."""
    if len(sample) <= k + 1:
        return 1.0
    codes = np.divmod(quantiser.cells(sample), len(quantiser.second))
    fractions = []
    for query_index, (left, right) in enumerate(
        zip(*quantiser.distances(sample[:_TUNING_QUERIES]))
    ):
        cosines = sample @ sample[query_index]
        cosines[query_index] = -np.inf
        cell_distances = left[codes[0]] + right[codes[1]]
        fractions += [
            np.mean(cell_distances <= cell_distances[i])
            for i in np.argpartition(cosines, -k)[-k:]
        ]
    return float(np.quantile(fractions, target_recall))


def _to_matrix(embeddings: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    if isinstance(embeddings, pa.ChunkedArray):
        embeddings = embeddings.combine_chunks()
    lengths = embeddings.value_lengths().to_numpy()
    if lengths.max(initial=0) > width:
        raise ValueError(
            f"A vector is longer than the {width} components of the quantiser"
        )
    matrix = np.zeros((len(embeddings), width))
    matrix[np.arange(width) < lengths[:, None]] = embeddings.flatten().to_numpy()
    return matrix


def _norms(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt((vectors * vectors).sum(axis=-1))


def _normalise(vectors: np.ndarray) -> np.ndarray:
    return vectors / _norms(vectors)[:, None]


def _squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (
        _norms(points)[:, None] ** 2 - 2 * points @ centroids.T + _norms(centroids) ** 2
    )
