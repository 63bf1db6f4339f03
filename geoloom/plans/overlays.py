"""How areas share ground: states within countries, zones over raster tiles and hexagons."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoloom.functions import geometry as G
from geoloom.functions.hexgrid import DEFAULT_GRID, HexGrid
from geoloom.operators.overlay import common_areas, hexagon_shares
from geoloom.session import stored
from geoloom.sources import rasters as R
from geoloom.sources import zones as Z

#: Common areas in squared degrees, and shares, up to this count as touching.
LEAST = 1e-9


def _with_area(zones: DataFrame) -> DataFrame:
    """Zones whose text is a (multi)polygon with an area above 0, with geometry and zone_area."""
    g = F.col("geometry")
    shapes = Z.with_geometry(zones).where(G.is_areal(g) & G.is_nonempty(g))
    return G.materialize(shapes, {"zone_area": G.area_centroid("geometry")["area"]}).where("zone_area > 0")


def zone_area_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of every country's area that each state covers; a country without a state has one row with share 0."""
    zones = _with_area(Z.zones(spark, data_dir).where(F.col("subtype").isin("country", "state")))
    countries = zones.where("subtype = 'country'").select(F.col("zone_id").alias("country_id"), "geometry", "zone_area")
    states = zones.where("subtype = 'state'").select(F.col("zone_id").alias("state_id"), "geometry", F.col("iso_code").alias("state"))
    common = common_areas(countries, states, "country_id", "state_id").join(countries.select("country_id", "zone_area"), "country_id")
    shares = common.withColumn("share", F.col("area") / F.col("zone_area")).where(F.col("share") > LEAST).join(states.select("state_id", "state"), "state_id")
    found = countries.select("country_id").join(shares, "country_id", "left")
    return found.select("country_id", "state_id", "state", F.coalesce("share", F.lit(0.0)).alias("share"))


def zone_partial_tiles(spark: SparkSession, data_dir: str, size: int = R.TILE) -> DataFrame:
    """Hazard raster tiles that overlap each zone only in part: neither holds the other.  Zones without one have a row of nulls."""
    zones = _with_area(Z.zones(spark, data_dir)).select("zone_id", "geometry", "zone_area")
    heads = R.tif_only(R.catalog(spark, data_dir)).where(F.col("path").startswith("hazard/"))
    heads = heads.select("path", "width", "height", "x0", "y0", "pixel_width", "pixel_height").dropna()
    tiles = R.tile_boxes(heads, size).select(
        F.struct("path", "tile_x", "tile_y").alias("tile"), G.box_geometry("xmin", "ymin", "xmax", "ymax").alias("geometry"),
        ((F.col("xmax") - F.col("xmin")) * (F.col("ymax") - F.col("ymin"))).alias("tile_area"),
    )
    common = common_areas(zones, tiles, "zone_id", "tile").where(F.col("area") > LEAST)
    partial = common.join(zones.drop("geometry"), "zone_id").join(tiles.drop("geometry"), "tile")
    partial = partial.where((F.col("zone_area") - F.col("area") > LEAST) & (F.col("tile_area") - F.col("area") > LEAST))
    return zones.select("zone_id").join(partial.select("zone_id", "tile"), "zone_id", "left").select("zone_id", "tile.path", "tile.tile_x", "tile.tile_y")


def zone_hex_shares(spark: SparkSession, data_dir: str, grid: HexGrid = DEFAULT_GRID) -> DataFrame:
    """Hexagons that every zone covers, and the part of each hexagon that it covers."""
    return hexagon_shares(stored(_with_area(Z.zones(spark, data_dir)).select("zone_id", "geometry"), "zones"), "zone_id", grid, least=LEAST)
