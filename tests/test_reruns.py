"""Jobs run again: outputs are replaced, samples and streams come out alike."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from geoloom.functions import geometry as G
from geoloom.plans import observations, sightings
from geoloom.session import dealt_out, work_path
from geoloom.sources import geoparquet
from geoloom.sources import sightings as S


def test_one_file_outputs_are_replaced(spark, sf_small):
    out = work_path(spark, "ranking")
    first = observations.observations_per_country(spark, sf_small, out).collect()
    assert observations.observations_per_country(spark, sf_small, out).collect() == first
    points = spark.range(3).select("id", G.point(F.lit(1.0), F.lit(2.0)).alias("geometry"))
    for n in (3, 0, 2):
        geoparquet.write(points.limit(n), out, files=1)
        assert geoparquet.read(spark, out).count() == n
    geoparquet.write(points, f"{out}/more", files=2)
    with pytest.raises(FileExistsError):
        geoparquet.write(points, out, files=1)


def test_one_file_is_written_by_many_tasks(spark):
    out = work_path(spark, "one_file")
    x, y = F.col("id") * 1e-3, F.col("id") * -1e-4
    rows = spark.range(300_000).select("id", F.sha1(F.col("id").cast("string")).alias("text"), G.point(x, y).alias("geometry"))
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "4m")
    spark.sparkContext.setJobGroup("one_file", "")
    geoparquet.write(rows, out, files=1)
    spark.sparkContext._jsc.clearJobGroup()
    spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    tracker = spark.sparkContext.statusTracker()
    stages = [tracker.getStageInfo(s) for job in tracker.getJobIdsForGroup("one_file") for s in tracker.getJobInfo(job).stageIds]
    assert min(s.numTasks for s in stages) > 1
    assert os.listdir(out.removeprefix("file:")) == [geoparquet.SINGLE_FILE]
    (footer,) = geoparquet.inventory(spark, out).collect()
    assert footer.bbox == [0.0, 299_999 * -1e-4, 299_999 * 1e-3, 0.0] and footer.geometry_types == ["Point"]
    want = rows.select("id", "text", x.alias("longitude"), y.alias("latitude"))
    back = geoparquet.read_points(spark, out)
    assert back.count() == 300_000 and back.exceptAll(want).count() == 0
    assert pq.read_table(f"{out.removeprefix('file:')}/{geoparquet.SINGLE_FILE}").num_rows == 300_000


def test_sample_does_not_follow_the_files(spark, data_root):
    d, out = f"{data_root}/sf0.01", work_path(spark, "tables")
    raw = S.raw(spark, d)
    raw.repartition(7).sortWithinPartitions(F.desc("common_name")).write.parquet(f"{out}/sightings.parquet")
    first, other = (sorted(map(str, sightings.sightings_sample(spark, p, 0.05, 3).collect())) for p in (d, out))
    assert first == other != sorted(map(str, sightings.sightings_sample(spark, d, 0.05, 4).collect()))
    n = raw.count()
    assert abs(len(first) - n * 0.05) <= 4 * (n * 0.05 * 0.95) ** 0.5 + 1
    assert sightings.sightings_sample(spark, d, 1.0).exceptAll(raw).count() == 0 and sightings.sightings_sample(spark, d, 1.0).count() == n


def test_only_small_scans_are_dealt_out(spark):
    cores = spark.sparkContext.defaultParallelism
    assert dealt_out(spark.range(9, numPartitions=cores)).rdd.getNumPartitions() == cores
    assert dealt_out(spark.range(0, 9, 1, 1)).rdd.getNumPartitions() == (cores if cores > 4 else 1)
