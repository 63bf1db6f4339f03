"""What planners ask about homes: which ones flood, and how far help is."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoloom.operators.proximity import nearest
from geoloom.operators.spatial_join import points_in_polygons
from geoloom.plans import road_risk
from geoloom.session import stored
from geoloom.sources import rasters as R
from geoloom.sources import zones as Z


def region_flood_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Homes, flooded homes and their flood depth, per region and return period.

    A home stands in the region strictly around its centre, and floods if a raster
    of the period has a depth above 0 there.  Regions without homes, and periods
    in which none floods, have a row as well.
    """
    regions = Z.regions(Z.zones(spark, data_dir)).select("zone_id", "name", "geometry")
    centres = road_risk.residential_centroids(spark, data_dir)
    homes = stored(points_in_polygons(centres, regions, keep=["zone_id"], x="cx", y="cy"), "homes")
    files = road_risk.flood_files(spark, data_dir).dropna(subset=["width", "height", "x0", "y0", "pixel_width", "pixel_height"])
    depths = R.values_at(homes, files, ("cx", "cy"), keep=("return_period",))
    depths = depths.where(R.valid_pixel(F.col("value"), F.col("nodata")) & (F.col("value") > 0) & ~F.isnan("value"))
    depths = depths.groupBy("zone_id", "building_id", "return_period").agg(F.max("value").alias("depth"))
    flooded = depths.groupBy("zone_id", "return_period").agg(F.count("*").alias("flooded"), F.avg("depth").alias("mean_depth"), F.max("depth").alias("max_depth"))
    counts = homes.groupBy("zone_id").agg(F.count("*").alias("homes"))
    every = road_risk.in_every_period(regions.select("zone_id", "name"), files)
    return every.join(counts, "zone_id", "left").join(flooded, ["zone_id", "return_period"], "left").select(
        "zone_id", "return_period", "name", F.coalesce("homes", F.lit(0)).alias("homes"), F.coalesce("flooded", F.lit(0)).alias("flooded"), "mean_depth", "max_depth"
    )


def nearest_emergency_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every home of the study area with its nearest emergency service, however far; of equally near ones the smallest id."""
    homes = road_risk.residential_buildings_in_region(spark, data_dir).select("building_id", "cx", "cy")
    services = stored(road_risk.emergency_services_in_region(spark, data_dir), "services")
    found = nearest(stored(homes, "homes"), services, ["building_id"], ["place_id"], ("cx", "cy"), ("longitude", "latitude"))
    return found.select("building_id", "place_id", "primary", "distance_m")
