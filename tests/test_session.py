"""Session helpers: the shared work folder and cluster sizing."""

from parkline.session import checkpoint_root, cluster_settings, run_folder


def test_run_folders_are_new_and_under_the_checkpoint_root(spark):
    root = checkpoint_root(spark)
    a, b = run_folder(spark, "job"), run_folder(spark, "job")
    assert a != b
    plain = root[len("file:"):] if root.startswith("file:") else root
    assert a.startswith(plain) and b.startswith(plain)
    assert spark.sparkContext.getCheckpointDir()


def test_cluster_settings_scale_with_cores():
    small, large = cluster_settings(8), cluster_settings(8000)
    assert small["spark.sql.shuffle.partitions"] == "200"
    assert large["spark.sql.shuffle.partitions"] == "24000"
    assert large["spark.sql.adaptive.enabled"] == "true"
    assert large["spark.sql.adaptive.skewJoin.enabled"] == "true"
