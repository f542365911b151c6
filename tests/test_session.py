"""Session helpers: the checkpoint root and streaming partition counts."""

from __future__ import annotations

from infolens.session import checkpoint_root, stream_state_partitions, work_folder
from infolens.streaming.runner import _shuffle_partitions


def test_checkpoint_root_is_read_from_the_session(spark):
    root = spark.conf.get("spark.checkpoint.dir")
    assert checkpoint_root(spark) == root
    a, b = work_folder(spark, "x"), work_folder(spark, "x")
    assert a != b and a.startswith(root) and b.startswith(root)


def test_stream_partitions_are_bounded_by_cores_and_restored(spark):
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, "500")
    try:
        assert stream_state_partitions(spark) == 2 * spark.sparkContext.defaultParallelism
        with _shuffle_partitions(spark, 3):
            assert spark.conf.get(key) == "3"
        assert spark.conf.get(key) == "500"
    finally:
        spark.conf.set(key, before)
