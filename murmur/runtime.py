"""Session-level helpers: table access, scratch space and lineage cuts."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, tables_dir: str, name: str, row_key: bool = False) -> DataFrame:
    """Read one Parquet table ``<tables_dir>/<name>.parquet``.

    With ``row_key`` the frame gains ``_rk``, a stable 64-bit key built from
    the file name and the row's position inside it. It tells exact repeated
    rows apart without depending on how Spark splits the files, so seeded
    sampling can treat each copy of a repeated row on its own.
    """
    df = spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))
    if row_key:
        df = df.select(
            "*",
            F.xxhash64(F.col("_metadata.file_name"), F.col("_metadata.row_index")).alias("_rk"),
        )
    return df


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A fresh folder under the cluster's shared checkpoint directory.

    The location comes from ``spark.checkpoint.dir`` (or the context's
    checkpoint directory); jobs that must cut lineage or keep stream state
    write there, so the data survives the loss of any executor.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder before running this job"
        )
    if base.startswith("file:"):
        base = base[len("file:"):]
    return os.path.join(base, *parts, uuid.uuid4().hex)


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` use the configured shared folder."""
    if spark.sparkContext.getCheckpointDir() is None:
        base = spark.conf.get("spark.checkpoint.dir", None)
        if not base:
            raise RuntimeError("spark.checkpoint.dir is not set")
        spark.sparkContext.setCheckpointDir(base)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` as a Parquet table under the checkpoint directory.

    Used inside iterative loops and before a frame is read twice with a
    numbering that must not change between the reads. A written table
    (rather than ``checkpoint()``) also resets the optimizer's size
    estimates, which otherwise compound across the rounds of a loop.
    """
    spark = df.sparkSession
    path = work_dir(spark, "tables")
    df.write.parquet(path)
    return spark.read.parquet(path)


def number_rows(df: DataFrame, order: list, pos_col: str = "pos") -> DataFrame:
    """Add a dense 1-based position following a global order.

    A range-partitioned sort followed by per-partition offsets: no single task
    ever sees all rows, unlike a window without a partition key.
    """
    sorted_df = df.orderBy(*order).select(
        "*",
        F.spark_partition_id().alias("_pid"),
        F.monotonically_increasing_id().alias("_mid"),
    )
    sorted_df = cut_lineage(sorted_df)
    counts = sorted_df.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    # One row per partition: a tiny table, safe to broadcast.
    offsets = counts.select(
        "_pid",
        "_first",
        (F.sum("_n").over(_all_partitions_window()) - F.col("_n")).alias("_offset"),
    )
    return (
        sorted_df.join(F.broadcast(offsets), "_pid")
        .withColumn(pos_col, F.col("_offset") + F.col("_mid") - F.col("_first") + 1)
        .drop("_pid", "_mid", "_first", "_offset")
    )


def _all_partitions_window():
    from pyspark.sql import Window

    # Runs over the per-partition count table only (one row per partition).
    return Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, Window.currentRow)
