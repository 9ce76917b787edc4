"""Exact k-nearest-neighbour search over system profiles, without a cross join.

Spark partitions the profile space into cells, recursively splitting any cell with too many
systems. Each system's own cell is searched first, which gives an upper bound on the distance to
its neighbours. Other cells are searched only if they are within that radius. A cell's ID is its
parent's ID plus one digit, and the root cell's ID is the empty string.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aquatally.models.profiles import array_over_axes, sum_over_axes
from aquatally.models.vectors import squared_distances, to_numpy
from aquatally.operators.joins import join_lookup
from aquatally.workspace import materialize, release_materialized

# Maximum number of systems per cell, which bounds the size of each comparison in a task.
MAX_CELL_SIZE = 1_024

# Approximate limit on queries from other cells per comparison, as a multiple of the max cell size.
_QUERIES_PER_MEMBER = 4

# A cell is split on its highest-variance axis at these z-scores.
_SPLIT_Z_SCORES = (-0.67, 0.0, 0.67)

# Profiles are snapped to this grid, so that those differing only by rounding error become equal.
_GRID = 2.0**-36

# Distances are computed for this many systems at a time, so that they fit in the CPU cache.
_CHUNK_SIZE = 64

_CANDIDATE_SCHEMA = pa.schema(
    {"pwsid": "string", "neighbour_pwsid": "string", "distance": "double"}
)


def find_nearest_systems(
    profiles: DataFrame, num_neighbours: int = 5, max_cell_size: int = MAX_CELL_SIZE
) -> DataFrame:
    """Return each system's nearest neighbours, ranked by Euclidean distance on ``profile``."""
    if max_cell_size <= 2 * num_neighbours + 2:
        raise ValueError(
            "A cell must hold more than twice a system and its neighbours."
        )
    snapped = array_over_axes(f"rint(profile[{{axis}}] / {_GRID}D) * {_GRID}D")
    root_cell = F.lit("").alias("cell")
    systems = materialize(profiles.select("pwsid", snapped.alias("profile"), root_cell))

    # Only k + 1 duplicates of a profile need to be searched; the rest use those as neighbours.
    duplicate_rank = F.row_number().over(Window.partitionBy("profile").orderBy("pwsid"))
    within_limit = F.col("copy") <= num_neighbours + 1
    points = materialize(
        systems.withColumn("copy", duplicate_rank).filter(within_limit).drop("copy")
    )
    exact_matches = points.selectExpr(
        "profile", "pwsid AS neighbour_pwsid", "0D AS distance"
    )
    duplicate_pairs = join_lookup(
        systems.join(points, "pwsid", "left_anti"), exact_matches, ["profile"]
    )

    candidates = _find_candidates(points, num_neighbours, max_cell_size)
    distance_window = Window.partitionBy("pwsid").orderBy("distance", "neighbour_pwsid")
    return (
        candidates.unionByName(duplicate_pairs.drop("profile", "cell"))
        .withColumn("neighbour_rank", F.row_number().over(distance_window))
        .filter(F.col("neighbour_rank") <= num_neighbours)
        .select(
            "pwsid", F.col("neighbour_rank").cast("long"), "neighbour_pwsid", "distance"
        )
    )


def _find_candidates(
    points: DataFrame, num_neighbours: int, max_cell_size: int
) -> DataFrame:
    """Return candidate pairs that include every point's true nearest neighbours."""
    indexed_points, depth = _assign_cells(points, max_cell_size)
    local_candidates = _search_within_cells(
        indexed_points, indexed_points, num_neighbours
    )
    if depth == 0:
        return local_candidates
    local_candidates = materialize(local_candidates)
    kth_distance = F.when(F.count("*") == num_neighbours, F.max("distance")).alias(
        "worst"
    )
    queries = indexed_points.join(
        local_candidates.groupBy("pwsid").agg(kth_distance), "pwsid", "left"
    ).selectExpr("pwsid", "profile", "cell AS home", "least(radius, worst) AS radius")
    cell_queries = _find_other_cells_in_radius(
        queries.filter("radius > 0"), indexed_points, depth
    )
    salted_queries, salted_points = _salt_skewed_cells(
        cell_queries, indexed_points, _QUERIES_PER_MEMBER * max_cell_size
    )
    return local_candidates.union(
        _search_within_cells(salted_queries, salted_points, num_neighbours)
    )


def _assign_cells(points: DataFrame, max_cell_size: int) -> tuple[DataFrame, int]:
    """Return the points with a ``cell`` and an initial search ``radius``, and the tree depth.

    For any point, at least half of a split cell lies within sqrt(2 * mean squared distance). This
    radius is the fallback for points whose own cell has too few neighbours.
    """
    child_index = " + ".join(
        f"int(profile[axis] > cuts[{i}])" for i in range(len(_SPLIT_Z_SCORES))
    )
    mean_sq_distance = sum_over_axes(
        "pow(profile[{axis}] - means[{axis}], 2) + variances[{axis}]"
    )
    indexed_points = points.withColumn("radius", F.lit(float("inf")))
    depth = 0
    while not (
        splits := materialize(_split_large_cells(indexed_points, max_cell_size))
    ).isEmpty():
        reassigned = join_lookup(indexed_points, splits, ["cell"], "left").select(
            "pwsid",
            "profile",
            F.expr(f"concat_ws('', cell, string({child_index}))").alias("cell"),
            F.least("radius", F.sqrt(2 * mean_sq_distance)).alias("radius"),
        )
        previous = indexed_points
        indexed_points = materialize(reassigned)
        depth = depth + 1
        release_materialized(previous, splits)
    return indexed_points, depth


def _split_large_cells(indexed_points: DataFrame, max_cell_size: int) -> DataFrame:
    cell_stats = indexed_points.groupBy("cell").agg(
        F.count("*").alias("size"),
        array_over_axes("avg(profile[{axis}])").alias("means"),
        array_over_axes("var_pop(profile[{axis}])").alias("variances"),
    )
    thresholds = (
        F.expr(f"means[axis] + {z}D * sqrt(variances[axis])") for z in _SPLIT_Z_SCORES
    )
    return (
        cell_stats.filter(F.col("size") > max_cell_size)
        .withColumn(
            "axis", F.expr("int(array_position(variances, array_max(variances))) - 1")
        )
        .withColumn("cuts", F.array(*thresholds))
    )


def _find_other_cells_in_radius(
    queries: DataFrame, indexed_points: DataFrame, depth: int
) -> DataFrame:
    """Traverse the tree to find the other cells whose bounding box is within each query's radius.

    Each level is materialized, because fusing them into one stage generates code that is too
    large for the JVM to compile.
    """
    bounds = (
        array_over_axes("min(low[{axis}])").alias("low"),
        array_over_axes("max(high[{axis}])").alias("high"),
    )
    point_bounds = indexed_points.selectExpr(
        "cell", "profile AS low", "profile AS high"
    )
    bounding_boxes = materialize(point_bounds.groupBy("cell").agg(*bounds))
    axis_distance = (
        "greatest(low[{axis}] - profile[{axis}], profile[{axis}] - high[{axis}], 0)"
    )
    within_radius = F.sqrt(sum_over_axes(f"pow({axis_distance}, 2)")) <= F.col("radius")

    cell_queries = queries.withColumn("cell", F.substring("home", 1, 0))
    for level in range(depth):
        parent = F.substring("cell", 1, level)
        child = F.substring("cell", 1, level + 1)
        child_boxes = bounding_boxes.groupBy(
            parent.alias("cell"), child.alias("part")
        ).agg(*bounds)
        matched = join_lookup(cell_queries, child_boxes, ["cell"]).filter(within_radius)
        previous = cell_queries
        cell_queries = materialize(matched.selectExpr(*queries.columns, "part AS cell"))
        release_materialized(previous)
    return cell_queries.filter("cell <> home").drop("home")


def _salt_skewed_cells(
    queries: DataFrame, indexed_points: DataFrame, max_queries: int
) -> tuple[DataFrame, DataFrame]:
    """Salt the cell key, spreading a skewed cell's queries across replicas of its points."""
    num_salts = F.ceil(F.count("*") / max_queries).alias("copies")
    salt_counts = materialize(queries.groupBy("cell").agg(num_salts))

    def add_salt(df: DataFrame, salt_expr: str) -> DataFrame:
        salted = join_lookup(df, salt_counts, ["cell"]).withColumn(
            "salt", F.expr(salt_expr)
        )
        return salted.withColumn("cell", F.concat_ws("/", "cell", "salt")).select(
            *df.columns
        )

    return (
        add_salt(queries, "pmod(xxhash64(pwsid), copies)"),
        add_salt(indexed_points, "explode(sequence(0, copies - 1))"),
    )


def _search_within_cells(
    queries: DataFrame, indexed_points: DataFrame, num_neighbours: int
) -> DataFrame:
    """Find each query's nearest neighbours in its assigned cell, limited to its search radius."""

    def search_cell(cell_queries: pa.Table, cell_points: pa.Table) -> pa.Table:
        if not len(cell_queries):
            return _CANDIDATE_SCHEMA.empty_table()
        cell_points = cell_points.sort_by("pwsid")
        self_indices = (
            pc.index_in(cell_queries["pwsid"], cell_points["pwsid"])
            .fill_null(-1)
            .to_numpy()
        )
        query_vectors = to_numpy(cell_queries["profile"])
        cell_vectors = to_numpy(cell_points["profile"])
        indices, distances = _nearest_neighbours(
            query_vectors, cell_vectors, self_indices, num_neighbours
        )
        is_match = np.isfinite(distances) & (
            distances <= to_numpy(cell_queries["radius"])[:, np.newaxis]
        )
        pair_ids = cell_queries["pwsid"].take(is_match.nonzero()[0]), cell_points[
            "pwsid"
        ].take(indices[is_match])
        return pa.table([*pair_ids, distances[is_match]], schema=_CANDIDATE_SCHEMA)

    # Re-alias the columns to avoid ambiguous references when cogrouping a DataFrame with itself.
    aliased_points = indexed_points.selectExpr(
        "cell AS cell", "pwsid AS pwsid", "profile AS profile"
    )
    cogrouped = queries.groupBy("cell").cogroup(aliased_points.groupBy("cell"))
    return cogrouped.applyInArrow(
        search_cell, "pwsid string, neighbour_pwsid string, distance double"
    )


def _nearest_neighbours(
    queries: np.ndarray, points: np.ndarray, self_indices: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and distances of each query's ``k`` nearest points, excluding itself.

    Ties are broken by the lowest index.
    """
    indices = np.empty((len(queries), k), int)
    distances = np.empty((len(queries), k))
    for start in range(0, len(queries), _CHUNK_SIZE):
        chunk = slice(start, start + _CHUNK_SIZE)
        sq_distances = squared_distances(queries[chunk], points)
        rows = np.arange(len(sq_distances))
        self_cols = self_indices[chunk]
        sq_distances[rows[self_cols >= 0], self_cols[self_cols >= 0]] = np.inf
        for rank in range(k):
            indices[chunk, rank] = nearest = sq_distances.argmin(1)
            distances[chunk, rank] = np.sqrt(sq_distances[rows, nearest])
            sq_distances[rows, nearest] = np.inf
    return indices, distances
