"""Exact neighbour searches on the sphere that scale near-linearly regardless of point density.

Points are ``x, y, z`` structs on the unit sphere, grouped into cubic grid cells. Each cell is
summarised by its bounding box, which gives a lower bound on distance, and a representative point,
which gives an upper bound. Cells are subdivided only where those bounds are inconclusive, and
points are compared only within cells of bounded size.
"""

import math
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    posexplode,
    struct,
    when,
)

from gradatlas.functions.geo import km_to_chord_length, great_circle_km
from gradatlas.operators.graph import connected_components
from gradatlas.operators.joins import skew_join
from gradatlas.runtime.scratch import materialize
from gradatlas.runtime.sizing import repartition_for_parallelism

MILLIMETRE_KM = 1e-6

# Stop subdividing at this many points per cell, or this many point pairs per cell pair.
POINTS_PER_CELL = 64
PAIRS_PER_CELL_PAIR = 1_024

# A cell summary is about 130 bytes, so this limit keeps a broadcast under 10 MB.
CELLS_PER_BROADCAST = 65_536

# Cell width shrinks by a factor of four per level of the nearest-neighbour search, down to 12 mm.
_MAX_GRID_LEVELS = 15
_AXES = ("x", "y", "z")


def nearest_neighbour(
    queries: DataFrame,
    targets: DataFrame,
    tie_tolerance_km: float = MILLIMETRE_KM,
    points_per_cell: int = POINTS_PER_CELL,
    cells_per_broadcast: int = CELLS_PER_BROADCAST,
) -> DataFrame:
    """Add the ``nearest`` target id and ``distance_km`` to each query, or nulls if there are no targets.

    Both inputs need a unique ``id`` and a ``point``. Targets within ``tie_tolerance_km`` of the
    minimum distance are tied, and the smallest id is chosen. The search moves from coarse to fine
    grid levels, pruning cells that cannot contain a point closer than the best found so far.
    """
    unique_points = materialize(
        targets.groupBy("point").agg(F.min("id").alias("nearest"))
    )
    cell_counts = _count_cells_per_level(unique_points, points_per_cell)
    if not cell_counts:
        null_id = lit(None).cast(unique_points.schema["nearest"].dataType)
        return queries.withColumns(
            {"nearest": null_id, "distance_km": lit(None).cast("double")}
        )

    query_window = Window.partitionBy("id")
    chord_tolerance = 2 * km_to_chord_length(tie_tolerance_km)
    candidate_cells = repartition_for_parallelism(queries, "id").withColumns(
        {"parent": _cell("point", _cell_width(0)), "reach": lit(math.inf)}
    )
    for level, cell_count in enumerate(cell_counts, start=1):
        cells = _compute_bounding_boxes(unique_points, _cell_width(level)).withColumn(
            "parent", _cell("box.any", _cell_width(level - 1))
        )
        if cell_count <= cells_per_broadcast:
            child_cells = candidate_cells.join(broadcast(cells), "parent")
        else:
            child_cells = skew_join(
                candidate_cells, cells, ["parent"], costly_rows=True
            )
        within_search_radius = col("gap") <= col("reach")
        candidate_cells = (
            child_cells.withColumn(
                "gap", _min_box_distance("point", "point", "box.low", "box.high")
            )
            .filter(within_search_radius)
            .select(
                *queries.columns,
                "gap",
                col("box.cell").alias("parent"),
                _chord_distance("point", "box.any").alias("seen"),
            )
            .withColumn("reach", F.min("seen").over(query_window) + chord_tolerance)
            .filter(within_search_radius)
            .drop("gap", "seen")
        )

    leaf_points = unique_points.select(
        "nearest",
        col("point").alias("spot"),
        _cell("point", _cell_width(len(cell_counts))).alias("parent"),
    )
    return (
        skew_join(candidate_cells, leaf_points, ["parent"], costly_rows=True)
        .filter(_chord_distance("point", "spot") <= col("reach"))
        .withColumn("km", great_circle_km(col("point"), col("spot")))
        .withColumn("distance_km", F.min("km").over(query_window))
        .filter(col("km") <= col("distance_km") + tie_tolerance_km)
        .withColumn("winner", F.min("nearest").over(query_window))
        .filter(col("nearest") == col("winner"))
        .select(*queries.columns, "nearest", "distance_km")
    )


def cluster_by_radius(
    points: DataFrame, radius_km: float, pairs_per_cell_pair: int = PAIRS_PER_CELL_PAIR
) -> DataFrame:
    """Add a ``cluster`` label using single-linkage clustering with links of at most ``radius_km``.

    ``points`` needs a ``point`` column and is read more than once. Cells are small enough that all
    points in a cell are linked, so the graph is built over cells and a dense cell is just one node.
    """
    chord_radius = km_to_chord_length(radius_km)
    cell_width = chord_radius / math.sqrt(3)
    unique_points = materialize(points.select("point").distinct())
    edges = materialize(
        _find_linked_cells(unique_points, cell_width, chord_radius, pairs_per_cell_pair)
    )
    points_with_node = points.withColumn(
        "node", _cell("point", cell_width).cast("string")
    )
    return skew_join(
        points_with_node, connected_components(edges), ["node"], "left"
    ).select(*points.columns, coalesce("component", "node").alias("cluster"))


def _find_linked_cells(
    points: DataFrame, cell_width: float, chord_radius: float, max_pairs: int
) -> DataFrame:
    """Return ``src, dst`` edges between cells that have points within ``chord_radius`` of each other."""
    is_candidate = (
        _min_box_distance("a.low", "a.high", "b.low", "b.high") <= chord_radius
    )
    pair_status = (
        when(_chord_distance("a.any", "b.any") <= chord_radius, "linked")
        .when(col("a.size") <= max_pairs / col("b.size"), "compare")
        .otherwise("split")
    )
    is_linked, needs_comparison, needs_split = (
        col("verdict") == v for v in ("linked", "compare", "split")
    )

    edge_dfs = []
    pairs = _find_neighbouring_cells(
        materialize(_compute_bounding_boxes(points, cell_width))
    )
    while True:
        pairs = materialize(
            pairs.filter(is_candidate).withColumn("verdict", pair_status)
        )
        cell_points = points.select(
            _cell("point", cell_width).alias("parent"), col("point").alias("part")
        )
        matched_pairs = _expand_to_child_pairs(
            pairs.filter(needs_comparison), cell_points
        ).filter(_chord_distance("a", "b") <= chord_radius)
        edge_dfs += [
            pairs.filter(is_linked).select("src", "dst"),
            matched_pairs.select("src", "dst"),
        ]
        if pairs.filter(needs_split).isEmpty():
            return reduce(DataFrame.unionByName, edge_dfs).distinct()

        child_boxes = _compute_bounding_boxes(points, cell_width / 2).select(
            _cell("box.any", cell_width).alias("parent"), col("box").alias("part")
        )
        confirmed_edges = pairs.filter(is_linked).select("src", "dst").distinct()
        unresolved_pairs = skew_join(
            pairs.filter(needs_split), confirmed_edges, ["src", "dst"], "left_anti"
        )
        pairs = _expand_to_child_pairs(unresolved_pairs, child_boxes)
        cell_width = cell_width / 2


def _find_neighbouring_cells(boxes: DataFrame) -> DataFrame:
    """Return all distinct box pairs ``a, b`` at most two cells apart, plus some more distant pairs.

    A cell's two-cell neighbourhood spans at most eight blocks of 4 x 4 x 4 cells.
    """

    def build_block_key(box_col: str, offsets: tuple[int, ...]) -> str:
        coordinates = (
            f"shiftright({box_col}.cell[{axis}] + {offset}, 2)"
            for axis, offset in enumerate(offsets)
        )
        return f"array({', '.join(coordinates)})"

    corner_keys = ", ".join(
        build_block_key("a", offsets) for offsets in product((-2, 2), repeat=3)
    )
    block_keys = array_distinct(expr(f"array({corner_keys})"))
    left_boxes = boxes.toDF("a").withColumn("block", explode(block_keys))
    right_boxes = boxes.toDF("b").withColumn(
        "block", expr(build_block_key("b", (0, 0, 0)))
    )
    return (
        left_boxes.join(right_boxes, "block")
        .filter(col("a.cell") < col("b.cell"))
        .select(
            col("a.cell").cast("string").alias("src"),
            col("b.cell").cast("string").alias("dst"),
            "a",
            "b",
        )
    )


def _expand_to_child_pairs(pairs: DataFrame, children: DataFrame) -> DataFrame:
    """Expand each box pair ``a, b`` into all pairs of their children (``part``), joined on ``parent``."""
    for box_col in ("a", "b"):
        keyed_pairs = pairs.withColumn("parent", col(f"{box_col}.cell")).drop(box_col)
        pairs = skew_join(keyed_pairs, children, ["parent"], costly_rows=True)
        pairs = pairs.drop("parent").withColumnRenamed("part", box_col)
    return pairs


def _count_cells_per_level(points: DataFrame, points_per_cell: int) -> list[int]:
    """Count occupied cells per level, from 1 to the first where none exceeds ``points_per_cell``."""
    cells_by_level = array(
        *(
            _cell("point", _cell_width(level))
            for level in range(1, _MAX_GRID_LEVELS + 1)
        )
    )
    level_stats = (
        points.select(posexplode(cells_by_level).alias("depth", "cell"))
        .groupBy("depth", "cell")
        .count()
        .groupBy("depth")
        .agg(count("*").alias("cells"), F.max("count").alias("fullest"))
    )
    cell_counts = []
    for level in sorted(level_stats.collect()):
        cell_counts.append(level.cells)
        if level.fullest <= points_per_cell:
            break
    return cell_counts


def _cell_width(level: int) -> float:
    """Return the cell width at a grid level. Level 0 is a single cell enclosing the sphere."""
    return 2.0 ** (1 - 2 * level) if level else 4.0


def _cell(point_col: str, cell_width: float) -> Column:
    coordinates = (
        f"floor(({point_col}.{axis} + 1) / {cell_width!r}D)" for axis in _AXES
    )
    return expr(f"array({', '.join(coordinates)})")


def _compute_bounding_boxes(points: DataFrame, cell_width: float) -> DataFrame:
    """Return a ``box`` per occupied ``cell`` with its ``size``, corners and a representative point (``any``)."""

    def aggregate_per_axis(agg_template: str) -> Column:
        return expr(
            f"struct({', '.join(f'{agg_template.format(a)} AS {a}' for a in _AXES)})"
        )

    return (
        points.groupBy(_cell("point", cell_width).alias("cell"))
        .agg(
            count("*").alias("size"),
            aggregate_per_axis("min(point.{})").alias("low"),
            aggregate_per_axis("max(point.{})").alias("high"),
            aggregate_per_axis("min_by(point.{}, xxhash64(point))").alias("any"),
        )
        .select(struct("cell", "size", "low", "high", "any").alias("box"))
    )


def _chord_distance(a: str, b: str) -> Column:
    return _length(f"{a}.{axis} - {b}.{axis}" for axis in _AXES)


def _min_box_distance(low_a: str, high_a: str, low_b: str, high_b: str) -> Column:
    """Return the minimum Euclidean distance between two bounding boxes."""
    return _length(
        f"greatest({low_a}.{axis} - {high_b}.{axis}, {low_b}.{axis} - {high_a}.{axis}, 0)"
        for axis in _AXES
    )


def _length(components) -> Column:
    return expr(
        f"sqrt({' + '.join(f'({component}) * ({component})' for component in components)})"
    )
