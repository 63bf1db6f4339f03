"""Tables built from delivered files, and reads that skip by bounds."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import functions as F

from geoloom.functions import geometry as G
from geoloom.plans import imports, sightings
from geoloom.session import work_path
from geoloom.sources import csv as csv_io
from geoloom.sources import geoparquet
from geoloom.sources import sightings as S
from geoloom.sources import zones as Z


def test_sightings_from_a_csv_export(spark, sf_small):
    out, export = work_path(spark, "imported"), work_path(spark, "export")
    csv_io.write_text_table(S.raw(spark, sf_small), export)
    imports.import_sightings(spark, out, export, line_breaks=True)
    assert sightings.sightings_global_count(spark, out).first() == sightings.sightings_global_count(spark, sf_small).first()
    old, new = S.raw(spark, sf_small), S.raw(spark, out)
    assert old.exceptAll(new).count() == 0 == new.exceptAll(old).count()


def test_areal_text_reads_back(spark, sf_small):
    text = Z.countries(Z.zones(spark, sf_small)).select("geometry", G.areal_wkt("geometry").alias("text"))
    shapes = Z.with_geometry(text, "text", "back")
    assert shapes.count() == shapes.where(F.col("geometry.parts") == F.col("back.parts")).count() > 0


def test_window_read_is_pushed_to_the_scan(spark, sf_small):
    out, window = work_path(spark, "windowed"), (-100.0, 30.0, -95.0, 35.0)
    shapes = Z.areal(Z.zones(spark, sf_small), "state").select("zone_id", "geometry")
    geoparquet.write(shapes, out, files=1)
    g = F.col("geometry")
    want = shapes.where((g["xmin"] <= -95) & (g["xmax"] >= -100) & (g["ymin"] <= 35) & (g["ymax"] >= 30))
    spark.conf.set("spark.sql.maxMetadataStringLength", 2000)  # show all pushed filters
    found = geoparquet.read(spark, out, window=window)
    assert {r[0] for r in found.select("zone_id").collect()} == {r[0] for r in want.select("zone_id").collect()} != set()
    assert "LessThanOrEqual(geometry_bbox.xmin,-95.0)" in found._jdf.queryExecution().executedPlan().toString()
    spark.conf.unset("spark.sql.maxMetadataStringLength")
