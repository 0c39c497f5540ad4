from unittest import mock

import pytest

from marquee.workspace import new_scratch_path, run_concurrently, get_checkpoint_dir


def session(master: str, checkpoint_dir: str | None) -> mock.Mock:
    spark = mock.Mock()
    spark.conf.get.return_value = checkpoint_dir
    spark.sparkContext.master = master
    spark.sparkContext.getCheckpointDir.return_value = None
    return spark


def test_scratch_path_uses_configured_checkpoint_dir():
    spark = session("yarn", "hdfs:///shared/")
    assert new_scratch_path(spark, "work").startswith("hdfs:///shared/work-")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(session(master, None))


def test_failed_action_does_not_cancel_concurrent_actions(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(3).count())
        )
    assert results == [3]
