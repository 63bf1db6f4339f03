"""Run one job from the command line.

    python -m geoloom observations_per_country /data/tables --out /shared/ranking
    python -m geoloom road_risk /data/tables --show 20
    python -m geoloom import_sightings /data/tables --source /exports/sightings.csv

The default job is the country ranking.  The session comes from
``SparkSession.builder.getOrCreate()``, so ``spark-submit`` settings apply;
jobs that write use ``--out`` when they take one, else a fresh folder under
``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from geoloom.plans import basins, footprints, homes, imports, layouts, observations, overlays, rasters, road_risk, routes, sightings, species, zones

MODULES = (observations, sightings, species, zones, basins, routes, rasters, road_risk, homes, footprints, overlays, layouts, imports)

# Building blocks with the job signature that are not jobs of their own.
HELPERS = {"basin_docs", "typed_points", "located_in"}


def jobs() -> dict:
    """Every public job taking (spark, data folder, ...) in the plan modules."""
    out = {}
    for m in MODULES:
        for name, fn in vars(m).items():
            if name.startswith("_") or name in HELPERS or not inspect.isfunction(fn) or fn.__module__ != m.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                out[name] = fn
    return out


def main(argv: list[str] | None = None) -> None:
    ap = argparse.ArgumentParser(prog="geoloom", description="Run a geoloom job on a folder of Parquet tables.")
    ap.add_argument("job", nargs="?", default="observations_per_country", help="job name (default: the country ranking)")
    ap.add_argument("data_dir", nargs="?", help="folder holding the tables")
    ap.add_argument("--out", help="output path for jobs that write one")
    ap.add_argument("--source", help="delivered files, for jobs that import them")
    ap.add_argument("--show", type=int, default=20, help="rows to print")
    ap.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = ap.parse_args(argv)
    table = jobs()
    if args.list or not args.data_dir:
        print("\n".join(sorted(table)))
        return
    fn = table[args.job]
    spark = SparkSession.builder.appName(f"geoloom-{args.job}").getOrCreate()
    given = {"out": args.out, "source": args.source}
    kwargs = {k: v for k, v in given.items() if v and k in inspect.signature(fn).parameters}
    fn(spark, args.data_dir, **kwargs).show(args.show, truncate=80)


if __name__ == "__main__":
    main()
