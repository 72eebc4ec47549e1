"""Exact k-nearest-neighbour search for low-dimensional data.

A k-d tree built on a bounded sample partitions the space into cells with similar point counts.
Oversized cells are then split in Spark, level by level, with the splits stored in tables. Each
query point first searches its own cell to bound its search radius, and then only the cells within
that radius.

Adjacent cells form a *region*. One task receives a region's rows and a copy of the cells within
their radius, and completes their search, so neighbour lists are never shuffled. Large regions are
split across tasks, and each task deduplicates its query points, so the search tolerates heavy skew
towards a single point.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    col,
    collect_list,
    concat,
    concat_ws,
    explode,
    get,
    lit,
    percentile_approx,
    pmod,
    posexplode,
    regexp_replace,
    row_number,
    struct,
    substring_index,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructType

from riskloom.operators.joins import Lookup, salted_join
from riskloom.session import broadcast_object, checkpoint

POINT = "point"
NEIGHBOURS = "neighbours"

_MIN_SAMPLES_PER_CELL = 16
# A cell is oversized once it exceeds this multiple of the target size.
_CELL_OVERFLOW_FACTOR = 4
# A region holds up to this many cells' worth of candidates, and a task twice as many query rows.
_CELLS_PER_REGION = 32
_DISTANCES_PER_BATCH = 1 << 16
_POINT_TYPE = pa.list_(pa.float64())
_VISITS_SCHEMA = f"{POINT} array<double>, cell long, reach double, region string"


def nearest_neighbours(
    rows: DataFrame,
    candidates: DataFrame,
    key: str,
    count: int,
    cell_size: int = 512,
    max_sample: int = 1_000_000,
) -> DataFrame:
    """Add ``NEIGHBOURS``: the ``count`` nearest candidates with a different ``key``, nearest first.

    Both tables must have a unique ``key`` and a ``POINT``, an array of finite doubles. A neighbour
    is a struct of its Euclidean ``distance`` and the candidate's other columns. Tie-breaking
    depends only on points and keys. Cells hold one to four times ``cell_size`` candidates
    regardless of input size, and the initial splits come from a sample of at most about
    ``max_sample`` points. Neither parameter affects the resulting distances.
    """
    # Keep one extra neighbour throughout, since a row may match itself.
    k = count + 1
    point_window = Window.partitionBy(POINT).orderBy(key)
    details = struct(key, *candidates.drop(POINT, key).columns).alias("details")
    capped_df = candidates.select(
        POINT, details, row_number().over(point_window).alias("copy")
    )
    capped_df = checkpoint(capped_df.where(col("copy") <= k).drop("copy"))

    fraction = min(max_sample / max(capped_df.count(), 1), 1.0)
    sample = _points_to_matrix(
        capped_df.select(POINT).sample(fraction=fraction, seed=1).toArrow()[POINT]
    )
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    region_size = min(
        fraction * cell_size * _CELLS_PER_REGION, len(sample) / parallelism
    )
    tree = _Tree.fit(
        sample, max(round(fraction * cell_size), _MIN_SAMPLES_PER_CELL), region_size
    )
    tree = broadcast_object(rows.sparkSession, tree)

    def find_cells(points: pa.Array) -> pa.Array:
        return pa.array(tree.value.cells_of(_points_to_matrix(points)))

    cell = _cell_name(arrow_udf(find_cells, "long")(POINT)).alias("cell")
    # Without a fresh alias, Spark confuses this point column with that of ``rows`` and prunes it.
    indexed_df = checkpoint(capped_df.select(col(POINT).alias(POINT), "details", cell))
    queries = checkpoint(rows.select(struct("*").alias("row"), POINT, cell))
    split_levels = []
    while not (
        splits := _find_oversized_cell_splits(
            indexed_df, _CELL_OVERFLOW_FACTOR * cell_size
        )
    ).table.isEmpty():
        indexed_df = _assign_to_child_cells(indexed_df, splits)
        queries = _assign_to_child_cells(queries, splits)
        split_levels.append(splits)
    queries = queries.withColumn("region", _region_name(tree))

    points = queries.select(POINT, "cell", "region").distinct()
    cell_groups = points.groupBy("cell").cogroup(indexed_df.groupBy("cell"))
    visits = cell_groups.applyInArrow(
        partial(_plan_cell_visits, tree, k), _VISITS_SCHEMA
    )
    visits = visits.withColumn("cell", _cell_name(col("cell")))
    for splits in split_levels:
        visits = _assign_to_child_cells(visits, splits, col("reach"))

    num_buckets = ceil(F.count("*") / (2 * _CELLS_PER_REGION * cell_size)).alias(
        "parts"
    )
    region_buckets = Lookup.of(queries.groupBy("region").agg(num_buckets))
    salt = pmod(xxhash64(col("row")[key]), "parts").alias("part")
    salted_df = region_buckets.attach(queries, ["region"]).select(
        "region", salt, "cell", "row"
    )
    routes = region_buckets.attach(
        visits.select("region", "cell").distinct(), ["region"]
    ).selectExpr(
        "cell", "region AS to_region", "explode(sequence(0, parts - 1)) AS to_part"
    )
    cells = indexed_df.groupBy("cell").agg(
        collect_list(struct(POINT, "details")).alias("members")
    )
    replicas = salted_join(checkpoint(routes), cells, ["cell"])

    details = capped_df.schema["details"].dataType
    neighbour_type = StructType([*StructType().add("distance", "double"), *details])
    schema = (
        StructType()
        .add("row", rows.schema)
        .add(NEIGHBOURS, ArrayType(neighbour_type))
        .toNullable()
    )
    region_groups = salted_df.groupBy("region", "part").cogroup(
        replicas.groupBy("to_region", "to_part")
    )
    results = region_groups.applyInArrow(
        partial(_search_region, k, to_arrow_schema(schema)), schema
    )
    without_self = F.filter(
        NEIGHBOURS, lambda neighbour: neighbour[key] != col("row")[key]
    )
    return results.select("row.*", F.slice(without_self, 1, count).alias(NEIGHBOURS))


def _cell_name(node: Column) -> Column:
    """Build the cell name for a leaf node. Each further split appends a digit."""
    return concat(node.cast("string"), lit("/"))


def _region_name(tree: Broadcast) -> Column:
    """Return the region of ``cell``. Split cells share one if only their last digits differ."""

    def find_regions(nodes: pa.Array) -> pa.Array:
        return pa.array(tree.value.regions[nodes.to_numpy()])

    root = arrow_udf(find_regions, "long")(substring_index("cell", "/", 1).cast("long"))
    ancestor_cell = regexp_replace("cell", "[01]{1,4}$", "")
    return when(col("cell").endswith("/"), root.cast("string")).otherwise(ancestor_cell)


def _find_oversized_cell_splits(indexed_df: DataFrame, limit: int) -> Lookup:
    """Find the widest ``axis`` and its median, ``cut``, for each cell with over ``limit`` points.

    Width is the range between the 10th and 90th percentiles, and ``high`` is the 90th. The two go
    to different child cells even with ties, so each child gets at least a tenth of the points.
    """
    oversized = Lookup.of(
        indexed_df.groupBy("cell").count().where(col("count") > limit).select("cell")
    )
    coordinates = oversized.attach(indexed_df, ["cell"], "left_semi").select(
        "cell", posexplode(POINT).alias("axis", "value")
    )
    deciles = percentile_approx("value", [0.1, 0.5, 0.9], 200)
    axis_stats = coordinates.groupBy("cell", "axis").agg(
        (deciles[2] - deciles[0]).alias("width"),
        deciles[1].alias("cut"),
        deciles[2].alias("high"),
    )
    best_split = F.max(struct("width", "axis", "cut", "high")).alias("split")
    return Lookup.of(axis_stats.where("width > 0").groupBy("cell").agg(best_split))


def _assign_to_child_cells(
    rows: DataFrame, splits: Lookup, reach: Column | float = -1.0
) -> DataFrame:
    """Assign rows of split cells to their child, or to both if the split is within ``reach``."""
    split = col("split")
    value = get(POINT, split["axis"])
    side = ((value > split["cut"]) | (value >= split["high"])).cast("int")
    sides = when(F.abs(value - split["cut"]) <= reach, lit([0, 1])).otherwise(
        array(side)
    )
    exploded_df = splits.attach(rows, ["cell"]).withColumn("side", explode(sides))
    assigned_df = exploded_df.withColumn("cell", concat_ws("", "cell", "side"))
    return checkpoint(assigned_df.select(*rows.columns))


@dataclass(frozen=True)
class _Tree:
    """An array-backed k-d tree. Node ``n`` routes a point to ``children[n]``, or to the next node
    if its coordinate on ``axes[n]`` exceeds ``cuts[n]``. A cell is a leaf, marked by a ``children``
    entry of 0. ``regions[n]`` is the root node of the region containing ``n``."""

    axes: np.ndarray
    cuts: np.ndarray
    children: np.ndarray
    regions: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, min_leaf_size: int, region_size: float) -> "_Tree":
        """Build the tree, splitting while both children keep at least ``min_leaf_size`` points."""
        subsets, nodes, regions = [sample], [], [0]
        for node, subset in enumerate(subsets):
            axis, threshold = _find_balanced_split(subset, min_leaf_size) or (0, None)
            nodes.append(
                (axis, threshold or 0.0, 0 if threshold is None else len(subsets))
            )
            if threshold is not None:
                fits_region = len(subset) <= region_size
                regions += (
                    [regions[node]] * 2
                    if fits_region
                    else [len(subsets), len(subsets) + 1]
                )
                subsets += [
                    subset[subset[:, axis] <= threshold],
                    subset[subset[:, axis] > threshold],
                ]
            subsets[node] = None
        return cls(*map(np.array, zip(*nodes, strict=True)), np.array(regions))

    def cells_of(self, points: np.ndarray) -> np.ndarray:
        """Return the cell containing each point."""
        nodes = np.zeros(len(points), np.int64)
        while len(active := np.flatnonzero(self.children[nodes])):
            current = nodes[active]
            nodes[active] = self.children[current] + (
                points[active, self.axes[current]] > self.cuts[current]
            )
        return nodes

    def cells_within(self, points: np.ndarray, radii: np.ndarray) -> np.ndarray:
        """Return a 2 x N array of (point index, cell) pairs for cells within a point's radius."""
        rows = np.arange(len(points))
        nodes = np.zeros(len(points), np.int64)
        offsets = np.zeros_like(points)
        visits = [np.empty((2, 0), np.int64)]
        while len(rows):
            is_internal = self.children[nodes] > 0
            visits.append(np.stack([rows[~is_internal], nodes[~is_internal]]))
            rows = rows[is_internal]
            nodes = nodes[is_internal]
            offsets = offsets[is_internal]
            split_offsets = points[rows, self.axes[nodes]] - self.cuts[nodes]
            far_offsets = offsets.copy()
            far_offsets[np.arange(len(rows)), self.axes[nodes]] = split_offsets
            visit_far = np.linalg.norm(far_offsets, axis=1) <= radii[rows]
            left = self.children[nodes]
            is_right = split_offsets > 0
            rows = np.append(rows, rows[visit_far])
            nodes = np.append(left + is_right, (left + ~is_right)[visit_far])
            offsets = np.vstack([offsets, far_offsets[visit_far]])
        return np.hstack(visits)


def _find_balanced_split(
    points: np.ndarray, min_leaf_size: int
) -> tuple[int, float] | None:
    """Find the most balanced split on the widest axis that leaves ``min_leaf_size`` per side."""
    if len(points) < 2 * min_leaf_size:
        return None
    for axis in np.argsort(-points.std(axis=0)):
        values, counts = np.unique(points[:, axis], return_counts=True)
        min_child_sizes = np.minimum(counts.cumsum(), len(points) - counts.cumsum())
        if min_child_sizes.max() >= min_leaf_size:
            return axis, values[min_child_sizes.argmax()]
    return None


def _points_to_matrix(points: pa.Array | pa.ChunkedArray) -> np.ndarray:
    values = pc.list_flatten(points).to_numpy()
    return values.reshape(len(points), len(values) // max(len(points), 1))


def _search(
    count: int, queries: np.ndarray, points: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the unsorted distances and indices of each query's nearest points, by brute force.

    Distances are padded with infinity if there are fewer than ``count`` points.
    """
    distances = np.full((len(queries), count), np.inf)
    indices = np.zeros(distances.shape, np.int64)
    count = min(count, len(points))
    batch_size = _DISTANCES_PER_BATCH // max(len(points), 1) + 1
    for start in range(0, len(queries) if count else 0, batch_size):
        batch = slice(start, start + batch_size)
        sq_dists = sum(
            (q[:, None] - p) ** 2
            for q, p in zip(queries[batch].T, points.T, strict=True)
        )
        indices[batch, :count] = nearest = np.argpartition(sq_dists, count - 1, axis=1)[
            :, :count
        ]
        distances[batch, :count] = np.sqrt(
            np.take_along_axis(sq_dists, nearest, axis=1)
        )
    return distances, indices


def _plan_cell_visits(
    tree: Broadcast, count: int, queries: pa.Table, candidates: pa.Table
) -> pa.Table:
    """List the cells one cell's queries must search, bounding their radii with its own candidates.

    The queries are represented by their bounding-box midpoint, with a radius (``reach``) that
    covers all of their search radii along every axis.
    """
    points = _points_to_matrix(queries[POINT])
    cells = []
    midpoint = None
    radius = 0.0
    if len(points):
        radii = _search(count, points, _points_to_matrix(candidates[POINT]))[0].max(
            axis=1
        )
        cells = np.unique(tree.value.cells_within(points, radii)[1])
        midpoint = (points.min(axis=0) + points.max(axis=0)) / 2
        radius = (np.abs(points - midpoint).max(axis=1) + radii).max() * (1 + 1e-9)
    return pa.table(
        {
            POINT: pa.array([midpoint] * len(cells), _POINT_TYPE),
            "cell": pa.array(cells, pa.int64()),
            "reach": np.full(len(cells), radius),
            "region": queries["region"].take(np.zeros(len(cells), np.int64)),
        }
    )


def _search_region(
    count: int, schema: pa.Schema, asking: pa.Table, cells: pa.Table
) -> pa.Table:
    """Return each query row with its nearest candidates, given all cells that may contain them."""
    if not len(asking) or not len(cells):
        empty_lists = pa.array([[]] * len(asking), schema.field(NEIGHBOURS).type)
        return pa.table({"row": asking["row"], NEIGHBOURS: empty_lists}).cast(schema)
    points, details = pc.list_flatten(cells["members"]).combine_chunks().flatten()
    key_order = pc.sort_indices(details.field(0)).to_numpy()
    points, details = _points_to_matrix(points)[key_order], details.take(key_order)
    cell_ends = pc.list_value_length(cells["members"]).to_numpy().cumsum()
    members = [np.sort(idx) for idx in np.split(np.argsort(key_order), cell_ends[:-1])]
    bboxes = np.array(
        [(points[idx].min(axis=0), points[idx].max(axis=0)) for idx in members]
    )

    results = []
    for query_cell in asking["cell"].unique():
        rows = asking["row"].filter(pc.equal(asking["cell"], query_cell))
        query_points = _points_to_matrix(pc.struct_field(rows, POINT))
        queries, inverse = np.unique(query_points, axis=0, return_inverse=True)
        sizes, distances, indices = _search_cells(
            count, queries, points, members, bboxes
        )
        columns = [distances, *details.take(indices).flatten()]
        neighbours = pa.StructArray.from_arrays(
            columns, ["distance", *details.type.names]
        )
        lists = pa.ListArray.from_arrays(
            pa.array(np.append(0, sizes.cumsum()), pa.int32()), neighbours
        )
        results.append(pa.table({"row": rows, NEIGHBOURS: lists.take(inverse.ravel())}))
    return pa.concat_tables(results).cast(schema)


def _search_cells(
    count: int,
    queries: np.ndarray,
    points: np.ndarray,
    cells: list[np.ndarray],
    bboxes: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return per-query neighbour counts and the flattened distances and indices, nearest first.

    Closer cells are searched first, which shrinks the search radius and prunes farther cells.
    """
    axes = zip(
        queries.T, bboxes[:, 0].T[..., None], bboxes[:, 1].T[..., None], strict=True
    )
    bbox_distances = np.sqrt(
        sum((axis - axis.clip(low, high)) ** 2 for axis, low, high in axes)
    )
    top_k = np.full((len(queries), count), np.inf)
    matches = []
    radii = np.full(len(queries), np.inf)
    for cell in np.argsort(bbox_distances.sum(axis=1)):
        if len(active := np.flatnonzero(bbox_distances[cell] <= radii)):
            distances, indices = _search(count, queries[active], points[cells[cell]])
            merged = np.partition(
                np.hstack([top_k[active], distances]), count - 1, axis=1
            )
            top_k[active], radii[active] = merged[:, :count], merged[:, count - 1]
            in_radius = np.isfinite(distances) & (distances <= radii[active, None])
            query_ids = np.repeat(active, in_radius.sum(axis=1))
            matches.append(
                (query_ids, distances[in_radius], cells[cell][indices[in_radius]])
            )
    query_ids, distances, indices = map(np.concatenate, zip(*matches, strict=True))
    nearest = np.flatnonzero(distances <= radii[query_ids])
    nearest = nearest[
        np.lexsort((indices[nearest], distances[nearest], query_ids[nearest]))
    ]
    sizes = np.bincount(query_ids[nearest], minlength=len(queries))
    nearest = nearest[
        np.arange(len(nearest)) - np.repeat(sizes.cumsum() - sizes, sizes) < count
    ]
    return np.minimum(sizes, count), distances[nearest], indices[nearest]
