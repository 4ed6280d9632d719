"""Intermediate tables on the session's shared storage."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from ordermill.session import checkpoint_dir

_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stage(df: DataFrame) -> DataFrame:
    """Write ``df`` once as Parquet below ``spark.checkpoint.dir`` and read it back.

    Later steps then start from files that outlive any executor, and a plan
    that uses the table several times computes it once.  The shuffle files of
    this write are deleted at its end, so a chain of steps needs disk for one step
    at a time.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/stage-{uuid.uuid4().hex}"
    before = spark.conf.get(_CLEANUP)
    spark.conf.set(_CLEANUP, "true")
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        spark.conf.set(_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)
