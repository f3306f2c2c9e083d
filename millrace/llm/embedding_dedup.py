"""Near-duplicate vector detection using a forest of random-projection spill trees.

Each tree recursively splits its vectors by random hyperplanes; vectors close to a plane spill to both sides.
Vectors that share a leaf in any tree are compared exactly, and matches are merged into connected components.

Matching pairs are counted in place and never materialized. To avoid double counting, each pair is assigned to
the lowest-numbered leaf containing both vectors. Groups that no hyperplane can split are still processed exactly
and in parallel: identical vectors are deduplicated first, vectors within half the threshold angle of an oversized
leaf's center form a *clique* that needs no pairwise comparison, and the rest is compared in tiles of bounded size.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.llm.components import connected_components, build_star_edges
from millrace.llm.documents import let
from millrace.llm.staging import materialize
from millrace.llm.tasks import Batches, Columns, map_batches, run_starts, rebatch_by_key

_NUM_HYPERPLANES = 1024
_PROJECTION_BATCH_SIZE = 2048
_SPLIT_PASSES = 3
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class ForestConfig:
    """Configuration for the spill tree forest.

    ``spill`` is the half-width of the overlap band routed to both children, as a fraction of the distance between
    two unit vectors at the threshold. At a cosine similarity of 0.98 the default misses 1.3% of such pairs per level
    and tree, and adds 8% more rows. ``leaf_size`` is the target leaf size; a tile holds about twice ``tile_size``
    vectors.
    """

    trees: int = 8
    spill: float = 0.5
    leaf_size: int = 128
    tile_size: int = 512
    seed: int = 0


def find_near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.98,
    within: Sequence[str] = (),
    forest: ForestConfig = ForestConfig(),
) -> DataFrame:
    """Return ``(vec_id, n_links, component_id, kept)`` for every ``(vec_id, embedding)`` row.

    Two rows match if their double-precision cosine similarity is at least ``threshold`` and they have the same
    dimension and the same non-null values in the ``within`` columns. The smallest id in each component is kept.
    Vectors that are null, empty or zero, or contain a null or non-finite element, never match. Duplicate rows
    match each other and get the same result. ``component_id`` is null only if all ids in the component are null.
    Other columns are ignored, and empty input produces empty output.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    vector = F.col("embedding")
    scope = F.struct(
        F.size(vector).alias("width"),
        *(F.col(name).alias(f"by_{i}") for i, name in enumerate(within)),
    )
    is_valid = F.forall(vector, lambda x: F.abs(x) < math.inf) & F.exists(
        vector, lambda x: x != 0
    )
    for name in within:
        is_valid &= F.isnotnull(name)
    df = vectors.select(
        F.col("vec_id").cast("long"),
        vector,
        scope.alias("scope"),
        is_valid.alias("usable"),
    )

    grouped = df.filter("usable").groupBy("scope", "embedding")
    points = grouped.agg(
        F.min("vec_id").alias("first_id"), F.count("*").alias("copies")
    )
    points = materialize(
        points.withColumn("node", F.monotonically_increasing_id()), "points"
    )
    matches = materialize(_find_matches(points, threshold, forest), "links")
    components = connected_components(
        points.select("node", "first_id"), matches.filter("node != other")
    )
    match_counts = matches.groupBy("node").agg(F.sum("links").alias("links"))

    n_links = F.col("copies") - 1 + F.coalesce("links", F.lit(0))
    results = (
        points.join(components, "node")
        .join(match_counts, "node", "left")
        .withColumn("n_links", n_links)
    )
    valid_df = (
        df.filter("usable")
        .join(results, ["scope", "embedding"])
        .select("vec_id", "n_links", "component_id")
    )
    invalid_df = df.filter("usable IS NOT TRUE").select("vec_id", F.lit(0), "vec_id")
    return valid_df.union(invalid_df).withColumn(
        "kept", F.col("vec_id").eqNullSafe(F.col("component_id"))
    )


def _find_matches(
    points: DataFrame, threshold: float, forest: ForestConfig
) -> DataFrame:
    """Return ``(node, other, links)``: a point, a point in the same component, and a partial count of matching rows."""
    members, sizes = _build_forest(points, threshold, forest)
    oversized = members.join(
        sizes.filter(F.col("size") > forest.tile_size), "leaf", "left_semi"
    )
    cliques = materialize(
        _find_cliques(oversized.join(points, "node"), threshold), "cliques"
    )
    totals = cliques.groupBy("scope", "clique").agg(
        F.sum("copies").alias("rows"), F.min("node").alias("other")
    )
    clique_matches = cliques.join(
        materialize(totals, "clique-sizes"), ["scope", "clique"]
    )

    clique_ids = cliques.select("node", "clique")
    layouts = materialize(
        _plan_leaf_blocks(oversized.join(clique_ids, "node", "left"), forest.tile_size),
        "leaf-layouts",
    )
    tiles = _assign_tiles(
        points.join(clique_ids, "node", "left"), members.join(layouts, "leaf", "left")
    )
    sorted_tiles = tiles.repartition("tile").sortWithinPartitions("tile", "scope")
    tile_matches = map_batches(
        sorted_tiles, _compare, "node long, other long, links long", threshold=threshold
    )
    return tile_matches.union(
        clique_matches.select("node", "other", F.col("rows") - F.col("copies"))
    )


def _build_forest(
    points: DataFrame, threshold: float, forest: ForestConfig
) -> tuple[DataFrame, DataFrame]:
    """Return ``(node, leaf)`` and ``(leaf, size)``. Each pass splits large leaves to a depth based on their size."""
    roots = F.array(
        *(
            F.xxhash64(F.lit(forest.seed), F.lit(tree), "scope")
            for tree in range(forest.trees)
        )
    )
    members = points.select("node", F.explode(roots).alias("leaf"))
    band = forest.spill * math.sqrt(2 - 2 * threshold)
    for pass_idx in range(_SPLIT_PASSES + 1):
        sizes = materialize(
            members.groupBy("leaf").agg(F.count("*").alias("size")), "leaf-sizes"
        )
        levels = F.ceil(F.log2(F.col("size") / forest.leaf_size))
        large_leaves = sizes.filter(
            F.col("size") > (forest.tile_size if pass_idx else forest.leaf_size)
        )
        if pass_idx == _SPLIT_PASSES or large_leaves.isEmpty():
            break
        split_specs = F.collect_list(F.struct("leaf", levels.alias("levels"))).alias(
            "orders"
        )
        to_route = members.join(large_leaves, "leaf").groupBy("node").agg(split_specs)
        to_route = to_route.join(points.select("node", "embedding"), "node")
        routed = map_batches(
            to_route, _descend, "node long, leaf long", band=band, seed=forest.seed
        )
        members = materialize(
            members.join(large_leaves, "leaf", "left_anti").unionByName(routed),
            "leaves",
        )
    return members, sizes


def _find_cliques(members: DataFrame, threshold: float) -> DataFrame:
    """Return ``(scope, node, copies, clique)`` for points so close to a leaf's center that all pairs match."""
    normalized = members.withColumn("unit", _normalize_vector(F.col("embedding")))
    centers = (
        normalized.select("leaf", F.posexplode("unit"))
        .groupBy("leaf", "pos")
        .agg(F.sum("col").alias("total"))
        .groupBy("leaf")
        .agg(
            _normalize_vector(
                F.sort_array(F.collect_list(F.struct("pos", "total")))["total"]
            ).alias("center")
        )
    )
    cosine = _array_sum(F.zip_with("unit", "center", lambda left, right: left * right))
    return (
        normalized.join(materialize(centers, "leaf-centers"), "leaf")
        .filter(cosine >= math.cos(math.acos(threshold) / 2) + _ROUNDING_TOLERANCE)
        .groupBy("scope", "node", "copies")
        .agg(F.min("leaf").alias("clique"))
    )


def _plan_leaf_blocks(members: DataFrame, tile_size: int) -> DataFrame:
    """Compute the number of blocks for each oversized leaf's largest clique and for its remaining points."""
    largest_clique = F.max(F.when(F.isnotnull("clique"), F.struct("count", "clique")))
    clique_size = F.coalesce(largest_clique["count"], F.lit(0))
    by_leaf = members.groupBy("leaf", "clique").count().groupBy("leaf")
    return by_leaf.agg(
        largest_clique["clique"].alias("main_clique"),
        F.ceil((F.sum("count") - clique_size) / tile_size).alias("loose_blocks"),
        F.ceil(clique_size / tile_size).alias("clique_blocks"),
    )


def _assign_tiles(points: DataFrame, members: DataFrame) -> DataFrame:
    """Replicate each point to its tiles. A tile is a pair of blocks within a leaf; most leaves have one block.

    Blocks of a leaf's largest clique are paired only with blocks outside that clique.
    """
    membership = F.struct("leaf", "main_clique", "loose_blocks", "clique_blocks")
    memberships = members.groupBy("node").agg(F.collect_list(membership).alias("seats"))
    loose_blocks = F.coalesce("loose_blocks", F.lit(1))
    clique_blocks = F.coalesce("clique_blocks", F.lit(0))
    in_main_clique = F.col("clique") == F.col("main_clique")
    node_hash = F.xxhash64("node")
    partner = F.col("partner")
    block = F.when(
        in_main_clique, loose_blocks + F.pmod(node_hash, clique_blocks)
    ).otherwise(F.pmod(node_hash, loose_blocks))
    num_partners = F.when(in_main_clique, loose_blocks).otherwise(
        loose_blocks + clique_blocks
    )
    return (
        points.join(memberships, "node")
        .select("*", F.col("seats.leaf").alias("leaves"), F.inline("seats"))
        .withColumn(
            "partner",
            F.explode(F.when(num_partners > 0, F.sequence(F.lit(0), num_partners - 1))),
        )
        .withColumn(
            "tile",
            F.xxhash64("leaf", F.least(block, partner), F.greatest(block, partner)),
        )
        .withColumn("side", F.signum(block - partner).cast("byte"))
        .select(
            "tile",
            "scope",
            "leaf",
            "side",
            "node",
            "copies",
            "clique",
            "leaves",
            "embedding",
        )
    )


def _normalize_vector(vector: Column) -> Column:
    def divide_elements(values: Column, divisor: Column) -> Column:
        return let(
            divisor, lambda bound: F.transform(values, lambda x: F.try_divide(x, bound))
        )

    def l2_normalize(values: Column) -> Column:
        return divide_elements(
            values, F.sqrt(_array_sum(F.transform(values, lambda x: x * x)))
        )

    doubles = vector.cast("array<double>")
    return let(
        divide_elements(
            doubles, F.greatest(F.array_max(doubles), -F.array_min(doubles))
        ),
        l2_normalize,
    )


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def _to_normalized_matrix(vectors: pa.Array) -> np.ndarray:
    """Stack vectors of equal dimension as L2-normalized rows, rescaling first so that squaring cannot overflow."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _descend(batches: Batches, band: float, seed: int) -> Columns:
    for input_batch in batches:
        widths = input_batch["embedding"].value_lengths().to_numpy()
        for width in np.unique(widths):
            batch = input_batch.filter(widths == width)
            vectors, planes = _to_normalized_matrix(
                batch["embedding"]
            ), _generate_hyperplanes(int(width), seed)
            row = np.repeat(np.arange(len(batch)), batch["orders"].value_lengths())
            leaf, levels = (
                field.to_numpy() for field in batch["orders"].flatten().flatten()
            )
            while len(row):
                slices = [
                    slice(i, i + _PROJECTION_BATCH_SIZE)
                    for i in range(0, len(row), _PROJECTION_BATCH_SIZE)
                ]
                projection = np.concatenate(
                    [
                        np.vecdot(vectors[row[s]], planes[leaf[s] % _NUM_HYPERPLANES])
                        for s in slices
                    ]
                )
                side, parent = np.nonzero([projection <= band, projection > -band])
                row, leaf, levels = (
                    row[parent],
                    _child_branch_id(leaf[parent], side),
                    levels[parent] - 1,
                )
                at_leaf = levels <= 0
                yield batch["node"].take(row[at_leaf]), leaf[at_leaf]
                row, leaf, levels = row[~at_leaf], leaf[~at_leaf], levels[~at_leaf]


@lru_cache(maxsize=2)
def _generate_hyperplanes(width: int, seed: int) -> np.ndarray:
    """Generate hyperplane normals. Each branch selects one by its id, so trees need not be stored or broadcast."""
    return np.random.default_rng(seed).standard_normal((_NUM_HYPERPLANES, width))


def _child_branch_id(parent_id: np.ndarray, side: np.ndarray) -> np.ndarray:
    """Derive a child branch id from its parent id and side, using the SplitMix64 mixing function."""
    mixed = (
        parent_id.view(np.uint64) + (side.astype(np.uint64) + 1) * 0x9E3779B97F4A7C15
    )
    mixed = (mixed ^ mixed >> 30) * 0xBF58476D1CE4E5B9
    mixed = (mixed ^ mixed >> 27) * 0x94D049BB133111EB
    return (mixed ^ mixed >> 31).view(np.int64)


def _compare(batches: Batches, threshold: float) -> Columns:
    for batch in rebatch_by_key(batches, "tile", _PROJECTION_BATCH_SIZE):
        keys = [batch["tile"], batch["leaf"], *batch["scope"].flatten()]
        starts = run_starts(*(key.to_numpy(zero_copy_only=False) for key in keys))
        tiles = map(batch.slice, starts, np.diff(starts, append=len(batch)))
        yield np.hstack([_find_tile_matches(tile, threshold) for tile in tiles])


def _find_tile_matches(tile: pa.RecordBatch, threshold: float) -> np.ndarray:
    vectors = _to_normalized_matrix(tile["embedding"])
    side = tile["side"].to_numpy()
    rows = np.flatnonzero(side <= 0)
    columns = np.flatnonzero(side >= 0)
    is_match = vectors[rows] @ vectors[columns].T >= threshold
    if not side.any():
        is_match = np.triu(is_match, 1)
    if is_match.any():
        prior_membership = _build_prior_membership_matrix(tile)
        is_match &= prior_membership[rows] @ prior_membership[columns].T == 0
    left, right = np.nonzero(is_match)
    left, right = rows[left], columns[right]

    node_ids = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    match_counts = np.bincount(left, copies[right], len(tile)) + np.bincount(
        right, copies[left], len(tile)
    )
    root = np.arange(len(tile))
    sources, targets = build_star_edges(left, right)
    root[sources] = targets
    return np.stack([node_ids, node_ids[root], match_counts.astype(np.int64)])[
        :, match_counts > 0
    ]


def _build_prior_membership_matrix(tile: pa.RecordBatch) -> np.ndarray:
    """Build an indicator matrix of each point's membership in lower-numbered leaves and in its clique."""
    leaves = tile["leaves"].flatten().to_numpy()
    is_prior = leaves < tile["leaf"][0].as_py()
    point_idx = np.repeat(np.arange(len(tile)), tile["leaves"].value_lengths())[
        is_prior
    ]
    leaf_ids, leaf_idx = np.unique(leaves[is_prior], return_inverse=True)
    cliques = tile["clique"].dictionary_encode()
    in_clique = cliques.is_valid().to_numpy(zero_copy_only=False)

    membership = np.zeros(
        (len(tile), len(leaf_ids) + len(cliques.dictionary)), np.float32
    )
    membership[point_idx, leaf_idx] = 1
    membership[in_clique, len(leaf_ids) + cliques.indices.drop_null().to_numpy()] = 1
    return membership
