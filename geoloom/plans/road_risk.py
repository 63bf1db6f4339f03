"""Road risk per hexagonal cell along the study area's motorways.

The pipeline, as Spark jobs:

1. Study-area selections: places, motorways and residential buildings that
   share a point with the study-area country (grid joins against its shape).
2. Road cells: every motorway segment is covered by candidate hexagons
   (row-clipped, so candidates grow with segment length) and each candidate is
   tested exactly; cells are the distinct (q, r) keys, aggregated with the
   highest posted speed.
3. Features per cell: places and building centroids are assigned to the one
   cell nearest them by arithmetic (no join), tested strictly inside the
   outline, counted with map-side partial aggregation and left-joined to the
   road cells on (q, r).
4. Raster features: rasters are split into tiles, tiles spread over tasks,
   and pixel centres assigned to cells by arithmetic; per-cell maxima and
   counts aggregate map-side before the only shuffle.
5. Score: a weighted sum from a table of (feature, bounds, weight), then
   rescaling to 0-1 with the observed range; the scores are written once so
   the range and the final table read the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoloom.functions import geometry as G
from geoloom.functions.hexgrid import DEFAULT_GRID, HexGrid
from geoloom.operators.spatial_join import points_in_polygons, shapes_intersecting
from geoloom.session import dealt_out, table, work_path
from geoloom.sources import geoparquet
from geoloom.sources import rasters as R
from geoloom.sources import zones as Z

# Primary place categories counted as vehicle service stations.
SERVICE_CATEGORIES = (
    "truck_repair_and_services_for_businesses",
    "truck_repair",
    "transmission_repair",
    "oil_change_station",
    "brake_service_and_repair",
    "automotive_services_and_repair",
    "automotive_repair",
    "auto_glass_service",
    "auto_body_shop",
)

# Primary place categories counted as emergency services.
EMERGENCY_CATEGORIES = (
    "law_enforcement",
    "police_department",
    "air_ambulance",
    "disaster_response_services",
    "emergency_medicine",
    "emergency_roadside_service",
    "emergency_room",
    "fire_department",
    "hospital",
    "towing_service",
    "urgent_care_clinic",
)

# Building classes counted as residential.
RESIDENTIAL_CLASSES = ("residential", "apartments")

# Flood return periods (years) scored, with the output column of each.
FLOOD_PERIODS = ((10, "ten_year"), (50, "fifty"), (100, "one_hundred"))

# Score terms: (feature, lo, hi, weight, inverted).  A term adds
# weight * n, or 1 - weight * n when inverted, with n = (x - lo) / (hi - lo)
# and n = 0 for a missing value; nothing is clamped.
SCORE_TERMS = (
    ("res_building", 0.0, 21042.0, 0.3, False),
    ("emergency_services", 0.0, 113.0, 0.5, True),
    ("service_stations", 0.0, 59.0, 0.5, True),
    ("speed_limit", 30.0, 130.0, 0.3, False),
    ("max_landslide_class", 1.0, 5.0, 0.6, False),
    ("ten_year_tiles", 0.0, 4.0, 0.4, False),
    ("fifty_tiles", 0.0, 4.0, 0.09, False),
    ("one_hundred_tiles", 0.0, 4.0, 0.07, False),
)

PROFILE_FEATURES = (
    "speed_limit",
    "service_stations",
    "res_building",
    "emergency_services",
    "max_landslide_class",
    "ten_year",
    "fifty",
    "one_hundred",
)


# ------------------------------------------------------------ study area


def _area_polygon(spark: SparkSession, data_dir: str) -> DataFrame:
    return Z.study_area(Z.zones(spark, data_dir))


def places_in_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places whose point lies in the study area (boundary in, hole out)."""
    p = Z.with_geometry(dealt_out(table(spark, data_dir, "places").select("place_id", "categories", "geometry_wkt")))
    g = F.col("geometry")
    pts = p.where((g["kind"] == "POINT") & G.is_nonempty(g)).select(
        "place_id", F.col("categories.primary").alias("primary"), g["xmin"].alias("longitude"), g["ymin"].alias("latitude")
    )
    area = _area_polygon(spark, data_dir).withColumnRenamed("area_geometry", "geometry")
    hits = points_in_polygons(pts, area, keep=[], x="longitude", y="latitude", boundary=True)
    return hits.select("place_id", "primary", "longitude", "latitude")


def service_stations_in_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicle service places in the study area, by exact primary category."""
    return places_in_region(spark, data_dir).where(F.col("primary").isin(*SERVICE_CATEGORIES))


def emergency_services_in_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emergency service places in the study area, by exact primary category."""
    return places_in_region(spark, data_dir).where(F.col("primary").isin(*EMERGENCY_CATEGORIES))


def max_speed(speed_limits: str = "speed_limits"):
    """Largest ``max_speed.value`` over a speed-limit list; null when none."""
    return F.array_max(F.transform(F.col(speed_limits), lambda e: e["max_speed"]["value"]))


def road_max_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each segment's highest posted speed (units ignored) and number of limits."""
    r = table(spark, data_dir, "road_segments")
    return r.select(
        "segment_id",
        "class",
        max_speed().alias("max_speed"),
        F.coalesce(F.size("speed_limits"), F.lit(0)).cast("int").alias("n_limits"),
    )


def _motorways(spark: SparkSession, data_dir: str) -> DataFrame:
    r = table(spark, data_dir, "road_segments").where(F.col("class") == "motorway")
    r = Z.with_geometry(dealt_out(r.select("segment_id", "geometry_wkt", "speed_limits")))
    g = F.col("geometry")
    r = r.where(g["kind"].isin("LINESTRING", "MULTILINESTRING") & G.is_nonempty(g))
    return r.select("segment_id", "geometry", max_speed().alias("max_speed"))


def motorway_lines_in_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """segment_id, geometry and max_speed of the motorway segments that share a point with the study area."""
    return shapes_intersecting(_motorways(spark, data_dir), _area_polygon(spark, data_dir), keep=[])


def motorways_in_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Motorway segments sharing a point with the study area."""
    m = motorway_lines_in_area(spark, data_dir)
    return m.select("segment_id", G.vertex_count(F.col("geometry")).alias("vertex_count"), "max_speed")


def _footprints_in_area(spark: SparkSession, data_dir: str, buildings: DataFrame, *columns: str) -> DataFrame:
    """``columns`` of the buildings that share a point with the study area, with area and centroid."""
    b = Z.with_geometry(dealt_out(buildings.select(*columns, "geometry_wkt")))
    g = F.col("geometry")
    b = b.where(G.is_areal(g) & G.is_nonempty(g)).select(*columns, "geometry")
    hits = shapes_intersecting(b, _area_polygon(spark, data_dir), keep=[])
    return _with_centroid(hits).select(*columns, "area", "cx", "cy")


def _residential_in_area(spark: SparkSession, data_dir: str) -> DataFrame:
    b = table(spark, data_dir, "buildings").where(F.col("class").isin(*RESIDENTIAL_CLASSES))
    return _footprints_in_area(spark, data_dir, b, "building_id", "class")


def _with_centroid(df: DataFrame) -> DataFrame:
    """Add area, cx, cy of the ``geometry`` column, computed once per row."""
    return G.materialize(df, {"_centre": G.area_centroid("geometry")}).select("*", "_centre.*").drop("_centre")


def residential_buildings_in_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Residential footprints sharing a point with the study area, with centroids."""
    return _residential_in_area(spark, data_dir).select("building_id", "class", "cx", "cy")


def building_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Planar area and area-weighted centre of every (multi)polygon footprint."""
    b = Z.with_geometry(table(spark, data_dir, "buildings"))
    g = F.col("geometry")
    b = b.where(G.is_areal(g) & G.is_nonempty(g))
    return _with_centroid(b).select("building_id", "area", "cx", "cy")


def residential_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """building_id, area, cx, cy of every residential footprint, wherever it lies."""
    b = table(spark, data_dir, "buildings").where(F.col("class").isin(*RESIDENTIAL_CLASSES))
    b = Z.with_geometry(dealt_out(b.select("building_id", "geometry_wkt")))
    g = F.col("geometry")
    return _with_centroid(b.where(G.is_areal(g) & G.is_nonempty(g))).select("building_id", "area", "cx", "cy")


def buildings_per_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Residential buildings per study-area region, by centroid strictly inside."""
    cents = residential_centroids(spark, data_dir)
    regions = Z.regions(Z.zones(spark, data_dir)).select("zone_id", "name", "geometry")
    hits = points_in_polygons(cents.where(F.col("cx").isNotNull()), regions.select("zone_id", "geometry"), keep=["zone_id"], x="cx", y="cy", boundary=False)
    agg = hits.groupBy("zone_id").agg(F.count(F.lit(1)).alias("res_building"), F.sum("area").alias("total_area"))
    return regions.select("zone_id", "name").join(agg, "zone_id", "left").select(
        "zone_id",
        "name",
        F.coalesce("res_building", F.lit(0)).cast("bigint").alias("res_building"),
        F.coalesce("total_area", F.lit(0.0)).alias("total_area"),
    )


# ------------------------------------------------------------- road cells


def _road_cell_speeds(spark: SparkSession, data_dir: str, grid: HexGrid) -> DataFrame:
    """(q, r, speed_limit) for every cell a motorway in the area touches."""
    m = motorway_lines_in_area(spark, data_dir)
    segs = m.select("max_speed", F.explode(F.expr(G.edges_sql("geometry.parts", closed=False))).alias("seg"))
    cand = segs.select("max_speed", "seg", F.explode(F.expr(grid.segment_cells_sql("seg"))).alias("cell"))
    cand = cand.select("max_speed", "seg", F.col("cell.q").alias("q"), F.col("cell.r").alias("r"))
    return grid.touched(cand, "seg").groupBy("q", "r").agg(F.max("max_speed").alias("speed_limit"))


def road_cells(spark: SparkSession, data_dir: str, grid: HexGrid = DEFAULT_GRID, cells: DataFrame | None = None) -> DataFrame:
    """Distinct (q, r) of the cells along the study area's motorways."""
    src = cells if cells is not None else _road_cell_speeds(spark, data_dir, grid)
    return src.select("q", "r")


def saved_road_cells(spark: SparkSession, data_dir: str, grid: HexGrid = DEFAULT_GRID, out: str | None = None) -> DataFrame:
    """Road cells with their speed limit, written once to the shared folder and read back.

    Jobs that combine several per-cell features read this small table instead
    of rebuilding the motorway cover for each feature.
    """
    path = out or work_path(spark, "road_cells")
    _road_cell_speeds(spark, data_dir, grid).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def road_hex_cells(spark: SparkSession, data_dir: str, grid: HexGrid = DEFAULT_GRID) -> DataFrame:
    """Road cells with their centre and six-vertex outline."""
    c = road_cells(spark, data_dir, grid)
    return c.select(
        "q",
        "r",
        F.expr(grid.center_lon_sql("q", "r")).alias("center_lon"),
        F.expr(grid.center_lat_sql("q", "r")).alias("center_lat"),
        grid.hexagon().alias("hexagon"),
    )


def cell_speed_limits(spark: SparkSession, data_dir: str, grid: HexGrid = DEFAULT_GRID, cells: DataFrame | None = None) -> DataFrame:
    """Highest posted motorway speed crossing each road cell (null when none posted)."""
    src = cells if cells is not None else _road_cell_speeds(spark, data_dir, grid)
    return src.select("q", "r", F.col("speed_limit").cast("int").alias("speed_limit"))


def _points_in_cells(pts: DataFrame, lon: str, lat: str, grid: HexGrid) -> DataFrame:
    """Points with the (q, r) of the cell strictly containing them (border points dropped)."""
    return grid.assign(pts, lon, lat, with_location=True).where(F.col("loc") == 1).drop("loc")


def _cell_counts(cells: DataFrame, pts: DataFrame, lon: str, lat: str, name: str, grid: HexGrid) -> DataFrame:
    counts = _points_in_cells(pts, lon, lat, grid).groupBy("q", "r").agg(F.count(F.lit(1)).alias(name))
    return cells.join(counts, ["q", "r"], "left").select("q", "r", F.coalesce(name, F.lit(0)).cast("bigint").alias(name))


def cell_service_station_counts(spark: SparkSession, data_dir: str, grid: HexGrid = DEFAULT_GRID) -> DataFrame:
    """Vehicle service places strictly inside each road cell (0 when none)."""
    return _cell_counts(road_cells(spark, data_dir, grid), service_stations_in_region(spark, data_dir), "longitude", "latitude", "service_stations", grid)


def cell_emergency_service_counts(spark: SparkSession, data_dir: str, grid: HexGrid = DEFAULT_GRID) -> DataFrame:
    """Emergency service places strictly inside each road cell (0 when none)."""
    return _cell_counts(road_cells(spark, data_dir, grid), emergency_services_in_region(spark, data_dir), "longitude", "latitude", "emergency_services", grid)


def cell_residential_building_counts(spark: SparkSession, data_dir: str, grid: HexGrid = DEFAULT_GRID) -> DataFrame:
    """Residential buildings per road cell by centroid strictly inside (0 when none)."""
    b = _residential_in_area(spark, data_dir).where(F.col("cx").isNotNull())
    return _cell_counts(road_cells(spark, data_dir, grid), b, "cx", "cy", "res_building", grid)


def cell_building_height_profile(spark: SparkSession, data_dir: str, grid: HexGrid = DEFAULT_GRID) -> DataFrame:
    """Buildings of any class with a height, their mean and their greatest height, per road cell."""
    b = table(spark, data_dir, "buildings").where(F.abs("height") < float("inf"))  # NaN counts as larger
    b = _footprints_in_area(spark, data_dir, b, "height").where(F.col("cx").isNotNull())
    heights = _points_in_cells(b, "cx", "cy", grid).groupBy("q", "r").agg(
        F.count("height").alias("n"), F.avg("height").alias("mean_height"), F.max("height").alias("max_height")
    )
    return road_cells(spark, data_dir, grid).join(heights, ["q", "r"], "left").select(
        "q", "r", F.coalesce("n", F.lit(0)).alias("num_heights"), "mean_height", "max_height"
    )


def footprints_in_window(spark: SparkSession, path: str, window: tuple[float, float, float, float] = (3.4, 50.1, 3.7, 50.3)) -> DataFrame:
    """Footprints of a polygon GeoParquet copy that share a point with a window, with bounds and centre.

    The stored bounds are compared in the Parquet scan, so row groups outside
    the window (xmin, ymin, xmax, ymax) are not read.
    """
    view = spark.range(1).select(G.box_geometry(*map(F.lit, window)).alias("area_geometry"))
    hits = shapes_intersecting(geoparquet.read(spark, path, window=window), view, keep=[])
    bounds = [F.col("geometry")[side].alias(side) for side in ("xmin", "ymin", "xmax", "ymax")]
    return _with_centroid(hits).select("building_id", "class", *bounds, "cx", "cy")


def places_per_cell_category(spark: SparkSession, data_dir: str, grid: HexGrid = DEFAULT_GRID) -> DataFrame:
    """Places of every primary category strictly inside each road cell."""
    p = places_in_region(spark, data_dir).where(F.col("primary").isNotNull())
    inside = _points_in_cells(p, "longitude", "latitude", grid)
    counts = inside.groupBy("q", "r", F.col("primary").alias("category")).agg(F.count(F.lit(1)).alias("num"))
    return counts.join(road_cells(spark, data_dir, grid), ["q", "r"], "left_semi")


def cell_feature_table(spark: SparkSession, data_dir: str, grid: HexGrid = DEFAULT_GRID, cells: DataFrame | None = None) -> DataFrame:
    """Speed limit, service stations, residential buildings and emergency services per road cell.

    Places in the area are assigned to cells once and both place categories
    are counted in the same aggregate; building centroids are counted in a
    second one; both are left-joined to the road cells on (q, r).
    """
    speeds = cell_speed_limits(spark, data_dir, grid, cells)
    p = _points_in_cells(places_in_region(spark, data_dir), "longitude", "latitude", grid)
    place_counts = p.groupBy("q", "r").agg(
        F.count(F.when(F.col("primary").isin(*SERVICE_CATEGORIES), 1)).alias("_service"),
        F.count(F.when(F.col("primary").isin(*EMERGENCY_CATEGORIES), 1)).alias("_emergency"),
    )
    b = _points_in_cells(_residential_in_area(spark, data_dir).where(F.col("cx").isNotNull()), "cx", "cy", grid)
    res_counts = b.groupBy("q", "r").agg(F.count(F.lit(1)).alias("_res"))
    return (
        speeds.join(place_counts, ["q", "r"], "left")
        .join(res_counts, ["q", "r"], "left")
        .select(
            "q",
            "r",
            "speed_limit",
            F.coalesce("_service", F.lit(0)).cast("bigint").alias("service_stations"),
            F.coalesce("_res", F.lit(0)).cast("bigint").alias("res_building"),
            F.coalesce("_emergency", F.lit(0)).cast("bigint").alias("emergency_services"),
        )
    )


# ----------------------------------------------------------- raster features


def flood_files(spark: SparkSession, data_dir: str, periods: tuple[int, ...] | None = None) -> DataFrame:
    """Flood rasters with their return period, of the given periods or of any."""
    c = R.tif_only(R.catalog(spark, data_dir))
    c = c.where(F.col("path").startswith("hazard/flood/") | F.col("path").contains("/hazard/flood/"))
    chosen = F.col("return_period").isin(*periods) if periods else F.col("return_period").isNotNull()
    return c.withColumn("return_period", R.return_period()).where(chosen)


def in_every_period(rows: DataFrame, files: DataFrame) -> DataFrame:
    """Each row once for every return period among the rasters."""
    periods = files.agg(F.collect_set("return_period").alias("_periods"))  # one row
    return rows.crossJoin(F.broadcast(periods)).select(*rows.columns, F.explode("_periods").alias("return_period"))


def _landslide_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.tif_only(R.catalog(spark, data_dir)).where(F.col("path").contains("/landslide/"))


def _tiles_near_cells(files: DataFrame, cells: DataFrame, grid: HexGrid, side: float = 0.25) -> DataFrame:
    """Rasters with ``near``: their tiles that share a square, ``side`` degrees wide, with a cell; without any they are dropped."""

    def squares(df: DataFrame) -> DataFrame:
        for name, low, high in (("sx", "xmin", "xmax"), ("sy", "ymin", "ymax")):
            df = df.withColumn(name, F.explode(F.sequence(F.floor(F.col(low) / side), F.floor(F.col(high) / side))))
        return df

    reach = grid.size / grid.k  # no corner is further from the centre, either way
    x, y = F.expr(grid.center_lon_sql("q", "r")), F.expr(grid.center_lat_sql("q", "r"))
    met = squares(cells.select((x - reach).alias("xmin"), (x + reach).alias("xmax"), (y - reach).alias("ymin"), (y + reach).alias("ymax")))
    heads = files.select("path", "width", "height", "x0", "y0", "pixel_width", "pixel_height")
    near = squares(R.tile_boxes(heads)).join(met.select("sx", "sy").distinct(), ["sx", "sy"], "left_semi")
    return files.join(near.groupBy("path").agg(F.collect_set(F.struct("tile_x", "tile_y")).alias("near")), "path")


def _pixel_cells(files: DataFrame, cells: DataFrame, grid: HexGrid, keep: tuple[str, ...] = (), zero_is_nodata: bool = False) -> DataFrame:
    """Pixels with the cell that holds their centre; tiles away from all of ``cells`` are left out before pixels become rows."""
    px = R.tile_pixels(R.tiles(_tiles_near_cells(files, cells, grid), keep=keep, only="near"), keep=keep)
    px = px.withColumn("valid", R.valid_pixel(F.col("value"), F.col("nodata"), zero_is_nodata))
    return grid.assign(px, "lon", "lat")


def cell_landslide_max(spark: SparkSession, data_dir: str, grid: HexGrid = DEFAULT_GRID, cells: DataFrame | None = None) -> DataFrame:
    """Largest valid landslide class among the pixels whose centre lies in each road cell."""
    cells = road_cells(spark, data_dir, grid, saved_road_cells(spark, data_dir, grid) if cells is None else cells)
    px = _pixel_cells(_landslide_files(spark, data_dir), cells, grid, zero_is_nodata=True).where(F.col("valid"))
    per_cell = px.groupBy("q", "r").agg(F.max("value").alias("max_landslide_class"))
    return cells.join(per_cell, ["q", "r"], "left").select(
        "q", "r", F.col("max_landslide_class").cast("double").alias("max_landslide_class")
    )


def cell_flood_counts(
    spark: SparkSession,
    data_dir: str,
    grid: HexGrid = DEFAULT_GRID,
    periods: tuple[int, ...] = tuple(p for p, _ in FLOOD_PERIODS),
    cells: DataFrame | None = None,
) -> DataFrame:
    """Valid flood pixels and 256-pixel tiles holding them, per road cell and return period.

    A road cell with no pixel centre of a kept period gets one row with a null
    period and zero counts.
    """
    cells = road_cells(spark, data_dir, grid, saved_road_cells(spark, data_dir, grid) if cells is None else cells)
    px = _pixel_cells(flood_files(spark, data_dir, periods), cells, grid, keep=("return_period",))
    per_tile = px.groupBy("q", "r", "return_period", "path", "tile_x", "tile_y").agg(
        F.sum(F.col("valid").cast("long")).alias("n")
    )
    per_cell = per_tile.groupBy("q", "r", "return_period").agg(
        F.sum("n").cast("bigint").alias("flood_pixels"), F.count(F.when(F.col("n") > 0, 1)).cast("bigint").alias("flood_tiles")
    )
    hit = per_cell.join(cells, ["q", "r"], "left_semi")
    empty = cells.join(hit.select("q", "r"), ["q", "r"], "left_anti").select(
        "q", "r", F.lit(None).cast("int").alias("return_period"), F.lit(0).cast("bigint").alias("flood_pixels"), F.lit(0).cast("bigint").alias("flood_tiles")
    )
    return hit.select("q", "r", F.col("return_period").cast("int"), "flood_pixels", "flood_tiles").unionByName(empty)


def _flood_features(spark: SparkSession, data_dir: str, grid: HexGrid, cells: DataFrame | None = None) -> DataFrame:
    """Valid flood pixels and the tiles that hold them, as columns per scored return period."""
    counts = cell_flood_counts(spark, data_dir, grid, cells=cells)
    wide = counts.groupBy("q", "r").pivot("return_period", [p for p, _ in FLOOD_PERIODS]).agg(F.sum("flood_pixels").alias("pixels"), F.sum("flood_tiles").alias("tiles"))
    features = [F.col(f"{p}_{kind}").cast("bigint").alias(name + end) for kind, end in (("pixels", ""), ("tiles", "_tiles")) for p, name in FLOOD_PERIODS]
    return wide.select("q", "r", *features)


def cell_flood_pivot(spark: SparkSession, data_dir: str, grid: HexGrid = DEFAULT_GRID) -> DataFrame:
    """One column of valid flood pixels per scored return period, per road cell."""
    return _flood_features(spark, data_dir, grid).select("q", "r", *[name for _, name in FLOOD_PERIODS])


# ------------------------------------------------------------------ scoring


def cell_features(spark: SparkSession, data_dir: str, grid: HexGrid = DEFAULT_GRID) -> DataFrame:
    """Every road-risk feature per road cell, keyed by (q, r); the road cells are built once."""
    cells = saved_road_cells(spark, data_dir, grid)
    return (
        cell_feature_table(spark, data_dir, grid, cells)
        .join(cell_landslide_max(spark, data_dir, grid, cells), ["q", "r"], "left")
        .join(_flood_features(spark, data_dir, grid, cells), ["q", "r"], "left")
    )


def risk_feature_profile(spark: SparkSession, data_dir: str, grid: HexGrid = DEFAULT_GRID) -> DataFrame:
    """Smallest and largest non-null value of every feature over the road cells."""
    f = cell_features(spark, data_dir, grid)
    aggs = []
    for name in PROFILE_FEATURES:
        aggs += [F.min(F.col(name).cast("double")).alias(f"min_{name}"), F.max(F.col(name).cast("double")).alias(f"max_{name}")]
    return f.agg(*aggs)


def score_expr(terms=SCORE_TERMS):
    total = F.lit(0.0)
    for name, lo, hi, weight, inverted in terms:
        n = F.coalesce((F.col(name).cast("double") - lo) / (hi - lo), F.lit(0.0))
        total = total + ((F.lit(1.0) - weight * n) if inverted else (weight * n))
    return total


def weighted_risk_score(spark: SparkSession, data_dir: str, grid: HexGrid = DEFAULT_GRID) -> DataFrame:
    """Weighted risk score per road cell from fixed bounds and weights."""
    return cell_features(spark, data_dir, grid).select("q", "r", score_expr().alias("risk_score"))


def _scored(spark: SparkSession, data_dir: str, grid: HexGrid, out: str | None) -> DataFrame:
    """Features and scores of every road cell, normalized to 0-1 by their range.

    The scored cells are written once to the shared folder and read back, so
    the range and the rescaled table come from the same rows and the lineage
    is cut before the final steps.
    """
    path = out or work_path(spark, "road_risk_scores")
    f = cell_features(spark, data_dir, grid).withColumn("risk_score", score_expr())
    f.write.mode("overwrite").parquet(path)
    scored = spark.read.parquet(path)
    b = scored.agg(F.min("risk_score").alias("lo"), F.max("risk_score").alias("hi")).first()
    lo, hi = b["lo"], b["hi"]
    if lo is None or hi is None or hi == lo:
        norm = F.lit(0.0)
    else:
        norm = (F.col("risk_score") - F.lit(lo)) / F.lit(hi - lo)
    return scored.withColumn("norm_risk_score", norm)


def normalized_risk_score(
    spark: SparkSession, data_dir: str, grid: HexGrid = DEFAULT_GRID, out: str | None = None
) -> DataFrame:
    """Risk scores rescaled to 0-1 with their observed range, with cell outlines.

    The scored cells are also written as GeoParquet with the hexagon as polygon
    geometry.
    """
    s = _scored(spark, data_dir, grid, None).select("q", "r", grid.hexagon().alias("hexagon"), "norm_risk_score")
    out = out or work_path(spark, "normalized_risk_score")
    closed = F.concat("hexagon", F.array(F.col("hexagon")[0]))
    geo = s.select(
        "q",
        "r",
        "norm_risk_score",
        F.struct(
            F.lit("POLYGON").alias("kind"),
            F.array(F.array(closed)).alias("parts"),
            F.array_min(F.transform("hexagon", lambda v: v["x"])).alias("xmin"),
            F.array_min(F.transform("hexagon", lambda v: v["y"])).alias("ymin"),
            F.array_max(F.transform("hexagon", lambda v: v["x"])).alias("xmax"),
            F.array_max(F.transform("hexagon", lambda v: v["y"])).alias("ymax"),
        ).alias("geometry"),
    )
    geoparquet.write(geo, out)
    return s


def road_risk(spark: SparkSession, data_dir: str, grid: HexGrid = DEFAULT_GRID) -> DataFrame:
    """Every road cell with its centre, outline, features, score and rescaled score."""
    s = _scored(spark, data_dir, grid, None)
    return s.select(
        "q",
        "r",
        F.expr(grid.center_lon_sql("q", "r")).alias("center_lon"),
        F.expr(grid.center_lat_sql("q", "r")).alias("center_lat"),
        grid.hexagon().alias("hexagon"),
        *PROFILE_FEATURES,
        "risk_score",
        "norm_risk_score",
    )


# Reference SQL (DuckDB dialect) for the speed-limit extraction.
ROAD_MAX_SPEED_SQL = """
SELECT segment_id, class, list_max(list_transform(speed_limits, lambda e: e.max_speed.value)) AS max_speed,
       CAST(coalesce(len(speed_limits), 0) AS INTEGER) AS n_limits
FROM road_segments
"""
