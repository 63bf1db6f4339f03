"""Jobs on delivered files, the feature table and duplicate footprints, against plain recomputation."""

from __future__ import annotations

import json
import random
import uuid

import pandas as pd
from pyspark.sql import functions as F
from test_homes_and_overlays import _common
from test_jobs import _location, _rings, _valid_points

from geoloom.plans import deliveries, footprints
from geoloom.session import work_path
from geoloom.sources import csv as csv_io
from geoloom.sources import sightings as S


def test_watershed_species(spark, sf_small, tmp_path):
    docs = pd.read_parquet(f"{sf_small}/basin_docs.parquet")
    areas: dict[str, list] = {}
    for i, r in enumerate(docs.itertuples()):
        (tmp_path / str(i % 3)).mkdir(exist_ok=True)
        (tmp_path / str(i % 3) / f"{r.doc_id}.geojson").write_text(r.body)
        try:
            features = json.loads(r.body)["features"]
        except ValueError:
            continue
        for f in features:
            if f["properties"].get("huc6") is not None and f.get("geometry"):
                c = f["geometry"]["coordinates"]
                parts = c if f["geometry"]["type"] == "MultiPolygon" else [c]
                areas.setdefault(f["properties"]["huc6"], []).append([[tuple(v[:2]) for v in ring] for p in parts for ring in p])
    (tmp_path / "broken.geojson").write_text('{"features": [')  # made up for the test
    export, rejects = work_path(spark, "export"), work_path(spark, "rejects")
    csv_io.write_text_table(S.raw(spark, sf_small), export)
    got = {r["huc6"]: (r["num"], r["num_species"]) for r in deliveries.watershed_species(spark, str(tmp_path), export, rejects).collect()}
    points = S.with_species(S.valid_points(S.raw(spark, sf_small), ["common_name"])).select("longitude", "latitude", "species").collect()
    want = {}
    for huc6, shapes in areas.items():
        held = [p["species"] for p in points if any(_location(p["longitude"], p["latitude"], rings) == 1 for rings in shapes)]
        want[huc6] = (len(held), len({s for s in held if s is not None}))
    assert got == want and any(n for n, _ in want.values())
    assert any(r["source_path"].endswith("broken.geojson") for r in spark.read.parquet(rejects).collect())


def test_feature_table_does_not_depend_on_the_order_of_deliveries(spark):
    """Three deliveries made up for the test, in two orders and again."""
    columns = "layer string, id long, class string, updated_at timestamp, geometry_wkt string"

    def delivery(*rows):
        return spark.createDataFrame(rows, "layer string, id long, class string, day string, geometry_wkt string").withColumn("day", F.col("day").cast("timestamp")).toDF(*[c.split()[0] for c in columns.split(", ")])

    first = delivery(("places", 1, None, "2026-01-01", "POINT (1 2)"), ("buildings", 1, "a", "2026-01-03", "POLYGON ((0 0, 1 0, 0 1, 0 0))"), ("places", 2, "x", "2026-01-01", "POINT (oops)"))
    second = delivery(("places", 1, "cafe", "2026-01-02", "POINT (1 3)"), ("places", 3, "x", "2026-01-02", "POINT EMPTY"), ("places", 4, "x", "2026-01-02", None))
    same_time = delivery(("places", 1, "bar", "2026-01-02", "POINT (1 4)"), ("buildings", 1, None, "2026-01-01", "POINT (5 5)"))
    results = []
    for order in ([first, second, same_time], [same_time, first, second, first, same_time]):
        name, rejects = f"features_{uuid.uuid4().hex}", work_path(spark, "rejects")
        for d in order:
            rows = deliveries.load_features(spark, name, d, rejects)
        results.append(sorted(map(str, rows.collect())))
        assert {r["id"] for r in spark.read.parquet(rejects).collect()} == {2, 3, 4}
        assert dict(spark.table(name).dtypes)["geometry"] == "array<array<array<struct<x:double,y:double>>>>"
    assert results[0] == results[1] and len(results[0]) == 2
    assert "kind='POLYGON'" in results[0][0] and "class='a'" in results[0][0]


def test_outranked_equals_working_down_the_list(spark):
    rng = random.Random(3)
    pairs = {tuple(sorted(rng.sample(range(300), 2))) for _ in range(400)} | {(i, i + 1) for i in range(400, 412)}
    kept, gone = set(), set()
    for node in range(420):
        (gone if any((a, node) in pairs for a in kept) else kept).add(node)
    assert {r[0] for r in footprints.outranked(spark.createDataFrame(sorted(pairs), "a long, b long")).collect()} == gone


def test_duplicate_footprints(spark):
    """Rectangles made up for the test: moved copies, the same text many times, and equal times."""
    rng, rows = random.Random(8), []
    for i in range(160):
        x, y = 3 + (i % 16) * 0.0004, 50 + rng.randrange(3) * 0.001
        w, h = rng.choice([0.0005, 0.0006, 0.001]), rng.choice([0.0004, 0.0006])
        ring = [(x, y), (x + w, y), (x + w, y + h), (x, y + h), (x, y)]
        text = ", ".join(f"{a:.6f} {b:.6f}" for a, b in (ring if i % 2 else ring[::-1]))
        rows.append((i * 7 % 160, f"2026-01-{1 + rng.randrange(9):02d}", f"POLYGON (({text}))"))
    rows += [(1000 + i, "2026-02-01", rows[5][2]) for i in range(30)] + [(2000, "2026-02-01", None), (2001, "2026-02-01", "POLYGON ((0 0, 1 1, 0 0))")]
    tables, out = work_path(spark, "tables"), work_path(spark, "clean")
    spark.createDataFrame(rows, "building_id long, day string, geometry_wkt string").withColumn("updated_at", F.col("day").cast("timestamp")).write.parquet(f"{tables}/buildings.parquet")
    got = {r["building_id"]: r for r in footprints.footprint_conflation(spark, tables, out=out).collect()}

    def overlap(a, b):
        both = _common(a, b)
        return both / (_common(a, a) + _common(b, b) - both)

    shapes, kept = {i: _rings(t) for i, _, t in rows if i < 2000}, []
    days = {i: d for i, d, _ in rows}
    assert set(got) == set(shapes)
    for i in sorted(sorted(shapes), key=lambda i: days[i], reverse=True):
        first = next(((k, o) for k in kept if (o := overlap(shapes[k], shapes[i])) >= 0.5), None)
        if first is None:
            kept.append(i)
            assert tuple(got[i]) == (i, True, None, None)
        else:
            assert (got[i]["kept"], got[i]["duplicate_of"]) == (False, first[0]) and abs(got[i]["overlap"] - first[1]) < 1e-6
    clean = spark.read.parquet(out)
    assert {r["building_id"] for r in clean.collect()} == set(kept) and "day" in clean.columns and 10 < len(kept) < 150


def test_country_ranking_reads_only_files(spark, sf_small, monkeypatch):
    """The shapefile reader is tested on its own; here its rows come from the zones."""
    from geoloom.plans import observations
    from geoloom.sources import zones as Z

    shapes = Z.countries(Z.zones(spark, sf_small)).select("geometry", F.create_map(F.lit("zone_id"), F.col("zone_id").cast("string"), F.lit("name"), F.concat("name", F.lit("  "))).alias("attributes"))
    monkeypatch.setattr(deliveries.shapefile, "read", lambda spark, folder: shapes)
    export, out = work_path(spark, "export"), work_path(spark, "ranking")
    csv_io.write_text_table(S.raw(spark, sf_small), export)
    want = [tuple(r)[:3] for r in observations.observations_per_country(spark, sf_small).collect()]
    for _ in range(2):  # a rerun replaces the file
        assert [tuple(r) for r in deliveries.country_ranking(spark, export, "unused", out).collect()] == want
    assert sum(n for _, _, n in want) <= len(_valid_points(sf_small))
