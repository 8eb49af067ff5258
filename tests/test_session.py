"""Session helpers: shuffle sizing from input volume, shared checkpoint folder."""

from reelhouse.session import cluster_conf, ensure_checkpoint_dir, job_folder


def test_cluster_conf_scales_with_input():
    small = cluster_conf(10 * 1024 ** 2)
    large = cluster_conf(100 * 1024 ** 4)
    assert int(small["spark.sql.shuffle.partitions"]) == 200
    assert int(large["spark.sql.shuffle.partitions"]) == 409_600
    assert int(cluster_conf(1024 ** 4)["spark.sql.shuffle.partitions"]) == 4096


def test_job_folders_live_under_the_checkpoint_folder(spark):
    root = ensure_checkpoint_dir(spark)
    a, b = job_folder(spark, "x"), job_folder(spark, "x")
    assert a.startswith(root) and b.startswith(root) and a != b
