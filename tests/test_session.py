from refinery.session import new_work_dir, scale_conf, shared_root


def test_scale_conf_sizes_partitions():
    conf = scale_conf(100 << 40, total_cores=8000)
    assert int(conf["spark.sql.shuffle.partitions"]) == 409600
    small = scale_conf(1 << 20, total_cores=8)
    assert small["spark.sql.shuffle.partitions"] == "16"


def test_work_dirs_live_below_the_shared_folder(spark):
    root = shared_root(spark)
    a, b = new_work_dir(spark, "job"), new_work_dir(spark, "job")
    assert a.startswith(root) and b.startswith(root) and a != b
