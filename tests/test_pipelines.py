"""End-to-end jobs: quality scan report, daily refresh, resume from the export,
bulk export, and the JDBC helpers' interval handling."""

import datetime as dt
import glob
import json
import os

import pytest

from reelhouse.operators.snapshots import applied_files
from reelhouse.plans import pipeline_jobs
from reelhouse.sources import jdbc
from reelhouse.sources.tables import read_table

from conftest import data_dir

ROOT_NAME = "sf0.001"


def root():
    return os.path.join(data_dir(), ROOT_NAME)


def test_daily_refresh_applies_new_extraction(spark):
    out = pipeline_jobs.daily_refresh(spark, root()).first()
    assert out["checks_evaluated"] == 54
    assert out["warehouse_run"] == 2 and out["files_applied"] >= 1


def test_resume_from_export_continues(spark):
    rows = pipeline_jobs.resume_from_export(spark, root()).collect()
    applied = applied_files(read_table(spark, root(), "snapshot_files")).count()
    # The export ends before the archive starts, so every applied file continues it.
    assert len(rows) == applied
    first = min(rows, key=lambda r: r["extraction_time"])
    assert first["updated"] > 0


def test_export_writes_all_rows_with_seconds(spark):
    out = {r["table_name"]: r for r in pipeline_jobs.warehouse_export(spark, root()).collect()}
    assert out["video_dimension"]["rows"] == read_table(spark, root(), "warehouse_videos").count()
    assert out["video_statistics"]["rows"] == read_table(spark, root(), "warehouse_stats").count()
    dims = spark.read.parquet(out["video_dimension"]["target"])
    assert dict(dims.dtypes)["duration_seconds"] == "bigint"


def test_intervals_as_seconds(spark):
    df = spark.createDataFrame([(dt.timedelta(seconds=3912.7),)], "d interval day to second")
    assert jdbc.intervals_as_seconds(df).first()["d"] == 3912
