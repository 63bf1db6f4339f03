"""Physical plans: pruned scans, pushed filters, and equi-joins instead of nested loops."""

from __future__ import annotations

import re

from geoloom.plans import observations, road_risk


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_plan_prunes_and_joins_on_cells(spark, sf_small):
    plan = _plan(observations.country_counts(spark, sf_small))
    scans = re.findall(r"FileScan parquet \[([^\]]*)\].*?ReadSchema: (struct<[^>]*>)", plan)
    sightings = [cols for cols, schema in scans if "anonymized_longitude" in cols]
    assert sightings and all(c.count(",") == 2 for c in sightings)  # three columns read
    assert "EqualTo(subtype,country)" in plan
    assert "BroadcastHashJoin" in plan
    assert "NestedLoop" not in plan and "CartesianProduct" not in plan


def test_region_jobs_have_no_nested_loops(spark, sf_small):
    for job in (road_risk.motorways_in_region, road_risk.residential_buildings_in_region, road_risk.places_in_region):
        plan = _plan(job(spark, sf_small))
        assert "NestedLoop" not in plan and "CartesianProduct" not in plan, job.__name__
