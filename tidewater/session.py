"""Session-level settings the jobs rely on."""

from __future__ import annotations

from pyspark.sql import SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder where jobs cut lineage, from ``spark.checkpoint.dir``.

    The folder must be visible to every executor (HDFS, object store or a
    shared mount); checkpointed data and staged warehouse versions live there.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    conf = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if current is None:
        if not conf:
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
            )
        sc.setCheckpointDir(conf)
    return conf or sc.getCheckpointDir()


def shuffle_partitions(spark: SparkSession) -> int:
    """The session's shuffle width, used to size range partitions."""
    return max(1, int(spark.conf.get("spark.sql.shuffle.partitions", "200")))
