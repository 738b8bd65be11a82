"""Point-in-polygon assignment of geocoded orders to warehouse delivery zones.

Zones arrive as WKT text (POLYGON or MULTIPOLYGON, longitude first, holes
allowed).  The text is turned into ring arrays with built-in string and JSON
functions.  Each piece's bounding box is cut into grid cells, so matching a
point to candidate zones is an equi-join on the point's cell (one cell per
point, so no pair repeats); the exact test is an even-odd crossing count over
the ring edges, evaluated with ``aggregate`` inside generated code.  Points on
an edge are outside.  Edges are planar, which suits city-sized zones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RING = "array<array<double>>"
POLYGON_JSON = f"array<{RING}>"
MULTIPOLYGON_JSON = f"array<array<{RING}>>"
EDGE_TOLERANCE = 1e-12


def wkt_pieces(wkt: Column) -> Column:
    """WKT polygon or multipolygon as ``array<piece>``, a piece being
    ``array<ring>`` (outer ring first, then holes), a ring ``array<[x, y]>``."""
    body = F.regexp_replace(F.trim(wkt), r"^[A-Za-z]+\s*", "")
    as_json = F.regexp_replace(
        F.regexp_replace(F.regexp_replace(body, r"(-?[0-9.]+(?:[eE][-+]?[0-9]+)?)\s+(-?[0-9.]+(?:[eE][-+]?[0-9]+)?)",
                                          "[$1,$2]"), r"\(", "["), r"\)", "]")
    is_multi = F.upper(F.trim(wkt)).startswith("MULTIPOLYGON")
    return F.when(is_multi, F.from_json(as_json, MULTIPOLYGON_JSON)) \
        .otherwise(F.array(F.from_json(as_json, POLYGON_JSON)))


def _edges(ring: Column) -> Column:
    n = F.size(ring)
    return F.arrays_zip(F.slice(ring, 1, n - 1).alias("a"), F.slice(ring, 2, n - 1).alias("b"))


def ring_position(ring: Column, px: Column, py: Column) -> Column:
    """1 if (px, py) is strictly inside the closed ring, 0 outside, -1 on an edge."""
    def step(acc, e):
        x1, y1 = e["a"][0], e["a"][1]
        x2, y2 = e["b"][0], e["b"][1]
        cross = (x2 - x1) * (py - y1) - (y2 - y1) * (px - x1)
        on_edge = ((F.abs(cross) <= EDGE_TOLERANCE) & (px >= F.least(x1, x2)) & (px <= F.greatest(x1, x2))
                   & (py >= F.least(y1, y2)) & (py <= F.greatest(y1, y2)))
        straddles = (y1 > py) != (y2 > py)
        crosses = F.when(straddles, px < (x2 - x1) * (py - y1) / (y2 - y1) + x1).otherwise(F.lit(False))
        return F.struct((acc["edge"] | on_edge).alias("edge"),
                        (acc["odd"] != crosses).alias("odd"))

    res = F.aggregate(_edges(ring), F.struct(F.lit(False).alias("edge"), F.lit(False).alias("odd")), step)
    return F.when(res["edge"], F.lit(-1)).when(res["odd"], F.lit(1)).otherwise(F.lit(0))


def zone_pieces(polygons: DataFrame, cell_size: float) -> DataFrame:
    """One row per (zone piece, grid cell) its bounding box touches."""
    pieces = (polygons
              .select("wh_code", F.posexplode(wkt_pieces(F.col("polygon"))).alias("piece_id", "rings"))
              .where(F.size("rings") > 0))
    outer = F.col("rings")[0]
    xs = F.transform(outer, lambda p: p[0])
    ys = F.transform(outer, lambda p: p[1])
    boxed = pieces.select("wh_code", "piece_id", "rings",
                          F.array_min(xs).alias("min_x"), F.array_max(xs).alias("max_x"),
                          F.array_min(ys).alias("min_y"), F.array_max(ys).alias("max_y"))
    c = F.lit(cell_size)
    return (boxed
            .withColumn("cell_x", F.explode(F.sequence(F.floor(F.col("min_x") / c), F.floor(F.col("max_x") / c))))
            .withColumn("cell_y", F.explode(F.sequence(F.floor(F.col("min_y") / c), F.floor(F.col("max_y") / c)))))


def assign_points(points: DataFrame, polygons: DataFrame, x_col: str = "lng", y_col: str = "lat",
                  cell_size: float = 0.02) -> DataFrame:
    """Pair each point with every zone strictly containing it.

    ``points`` keeps its own columns; zone columns added are ``wh_code``.
    A point counts for a piece when it is inside the outer ring and not
    inside or on any hole; edge points are outside.  The zone-cell table is
    small (zones × cells of their boxes) and is joined by equality on the
    cell, so Spark broadcasts it when its measured size allows.
    """
    cells = zone_pieces(polygons, cell_size)
    c = F.lit(cell_size)
    px, py = F.col(x_col), F.col(y_col)
    keyed = (points.where(px.isNotNull() & py.isNotNull())
             .withColumn("cell_x", F.floor(px / c)).withColumn("cell_y", F.floor(py / c)))
    cand = keyed.join(cells, ["cell_x", "cell_y"], "inner").where(
        (px > F.col("min_x")) & (px < F.col("max_x")) & (py > F.col("min_y")) & (py < F.col("max_y")))
    holes = F.slice(F.col("rings"), 2, F.greatest(F.size("rings") - 1, F.lit(0)))
    inside_outer = ring_position(F.col("rings")[0], px, py) == 1
    clear_of_holes = F.forall(holes, lambda h: ring_position(h, px, py) == 0)
    return cand.where(inside_outer & clear_of_holes).drop("cell_x", "cell_y", "piece_id", "rings", "min_x",
                                                          "max_x", "min_y", "max_y")
