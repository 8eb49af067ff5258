"""Jobs write the side outputs their purpose needs: archives, reports, quarantines."""

import glob
import os

from reelhouse.plans import archive_jobs, warehouse_jobs
from reelhouse.sources.tables import read_table

from conftest import data_dir


def root():
    return os.path.join(data_dir(), "sf0.01")


def test_failed_rows_are_quarantined_per_rule(spark, scratch_dir):
    keys = warehouse_jobs.quality_failed_rows(spark, root(), quarantine_root=scratch_dir).collect()
    per_rule = {}
    for k in keys:
        per_rule[k["check_id"]] = per_rule.get(k["check_id"], 0) + 1
    for rule, count in per_rule.items():
        assert spark.read.parquet(f"{scratch_dir}/{rule}").count() == count


def test_import_writes_clean_tables_and_quarantine(spark, scratch_dir):
    violations = warehouse_jobs.warehouse_import(spark, root(), out_root=scratch_dir)
    videos = read_table(spark, root(), "warehouse_videos")
    dimension = spark.read.parquet(f"{scratch_dir}/dimension")
    quarantined = spark.read.parquet(f"{scratch_dir}/quarantine/dimension")
    assert dimension.count() + quarantined.count() == videos.count()
    assert dict(dimension.dtypes)["duration_seconds"].startswith("interval day to second")
    bad_keys = {r["row_key"] for r in violations.where("table_name = 'dimension'").collect()}
    assert {r["video_id"] for r in dimension.select("video_id").collect()}.isdisjoint(bad_keys)


def test_snapshot_rows_quarantine_unusable_files(spark, scratch_dir):
    odd = os.path.join(data_dir(), "odd")
    archive_jobs.snapshot_rows(spark, odd, quarantine_path=f"{scratch_dir}/q").count()
    reasons = {r["quarantine_reason"] for r in spark.read.parquet(f"{scratch_dir}/q").collect()}
    assert reasons and all(r.startswith(("null", "unparseable")) for r in reasons)
