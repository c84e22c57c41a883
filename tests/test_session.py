"""Where jobs may put shared files."""

import pytest

from matchcast.session import cluster_folder


def test_a_cluster_needs_a_shared_folder():
    assert cluster_folder("local[8]", "file:/home/me/warehouse") == "file:/home/me/warehouse"
    assert cluster_folder("yarn", "hdfs://store/warehouse") == "hdfs://store/warehouse"
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        cluster_folder("spark://host:7077", "file:/home/me/warehouse")
