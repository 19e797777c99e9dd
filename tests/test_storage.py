"""Where jobs keep their output, and how locations are compared."""

import pytest

from comanda.sources.sinks import choose_work_dir, path_overlaps


def test_a_cluster_needs_a_shared_folder():
    assert choose_work_dir("spark://host:7077", "hdfs://store/checkpoints/", "file:/app/spark-warehouse") == "hdfs://store/checkpoints"
    assert choose_work_dir("yarn", None, "hdfs://store/warehouse") == "hdfs://store/warehouse"
    assert choose_work_dir("local[4]", None, "file:/app/spark-warehouse") == "file:/app/spark-warehouse"
    for master in ("yarn", "spark://host:7077", "local-cluster[2,1,1024]"):
        with pytest.raises(ValueError, match="spark.checkpoint.dir"):
            choose_work_dir(master, None, "file:/app/spark-warehouse")


@pytest.mark.parametrize(("a", "b", "overlap"), [
    ("/a/b", "file:/a/b/c", True),
    ("/a/b", "/a/./b", True),
    ("/a/b/../c", "/a/c/d", True),
    ("/a/b", "/a/bc", False),
    ("/a/b", "/a/c", False),
])
def test_locations_overlap_however_written(spark, a, b, overlap):
    assert path_overlaps(spark, a, b) == overlap
    assert path_overlaps(spark, b, a) == overlap
