"""Writing results, and the shared folder that jobs use for their own tables.

Jobs that persist state (models, policies, histories, checkpoints) put it in
the cluster's shared checkpoint folder, ``spark.checkpoint.dir``. Nothing is
written to a machine-local temporary folder.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder, as named by ``spark.checkpoint.dir``."""
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder (for example on HDFS or S3)"
        )
    spark.sparkContext.setCheckpointDir(path)
    return path


def work_path(spark: SparkSession, *parts: str, fresh: bool = False) -> str:
    """A path under the shared folder; ``fresh`` adds a unique run folder."""
    base = os.path.join(shared_dir(spark), "kilowatt")
    if fresh:
        base = os.path.join(base, f"run-{uuid.uuid4().hex[:12]}")
    return os.path.join(base, *parts)


def dated_layout(df: DataFrame, partition_by: list[str], sort_within: list[str] | None = None) -> DataFrame:
    """Rows ready to be written by partition value, a large one spread over several files.

    With ``sort_within`` the files of a partition value hold ranges of these keys
    that don't overlap, each in order.
    """
    if sort_within:
        keys = partition_by + sort_within
        return df.repartitionByRange(*keys).sortWithinPartitions(*keys)
    return df.hint("rebalance", *partition_by)


def write_table(
    df: DataFrame,
    path: str,
    fmt: str = "parquet",
    partition_by: list[str] | None = None,
    mode: str = "overwrite",
    sort_within: list[str] | None = None,
) -> None:
    """Write a table; with ``overwrite`` the output replaces earlier output at ``path``.

    With ``partition_by`` the rows are laid out as ``dated_layout`` does.
    """
    if partition_by:
        df = dated_layout(df, partition_by, sort_within)
    elif sort_within:
        df = df.sortWithinPartitions(*sort_within)
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if fmt == "csv":
        writer.option("header", True).csv(path)
    else:
        writer.parquet(path)
