from shopflow.session import cluster_settings


def test_cluster_settings_size_shuffles_to_the_input():
    big = cluster_settings(100 * 1024**4, cores=8000)
    assert int(big["spark.sql.shuffle.partitions"]) == 100 * 1024**4 // (256 << 20)
    small = cluster_settings(1024, cores=8)
    assert small["spark.sql.shuffle.partitions"] == "16"
    assert big["spark.sql.adaptive.skewJoin.enabled"] == "true"
