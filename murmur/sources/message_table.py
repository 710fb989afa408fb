"""The stored message table: compacted copies that replace each other as a whole.

A folder holds complete copies of the table and a log that names them. A copy
enters the log after it is written, so readers see the old one until then, and
a copy cut short by a stop is never read. Old copies stay until an operator
removes them.
"""

from __future__ import annotations

import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from murmur.operators.audience import utc_day

LOG = "copy long, name string"


def compact_messages(messages: DataFrame) -> DataFrame:
    """One row per message, the write with the smallest ``doc_id``, with its UTC day and number of writes.

    Rows equal in all other columns are writes of one message. A table that
    was compacted before gives the same rows.
    """
    messages = messages.drop("event_date", "n_writes")
    same = [c for c in messages.columns if c != "doc_id"]
    # Grouping turns -0.0 into 0.0, so numbers are taken from the row that is kept.
    numbers = [name for name, kind in messages.dtypes if kind in ("float", "double")]
    rows = messages.groupBy(*same).agg(F.min(F.struct("doc_id", *numbers)).alias("first"), F.count(F.lit(1)).alias("n_writes"))
    kept = [F.col(f"first.{c}") if c == "doc_id" or c in numbers else F.col(c) for c in messages.columns]
    return rows.select(*kept, utc_day(F.col("timestamp")).alias("event_date"), "n_writes")


def _log(spark: SparkSession, folder: str) -> DataFrame | None:
    try:
        return spark.read.schema(LOG).parquet(os.path.join(folder, "log"))
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return None  # nothing was published yet


def publish(table: DataFrame, folder: str) -> None:
    """Write a new copy by ``event_date`` and make it the current one.

    Rows are dealt by date into files of Spark's advisory size: a quiet day has
    one file, a busy one several.
    """
    spark, name = table.sparkSession, uuid.uuid4().hex
    table.hint("rebalance", F.col("event_date")).write.partitionBy("event_date").parquet(os.path.join(folder, name))
    log = _log(spark, folder)
    latest = log.agg(F.max("copy")).first()[0] if log else None
    spark.createDataFrame([((latest or 0) + 1, name)], LOG).coalesce(1).write.mode("append").parquet(os.path.join(folder, "log"))


def current(spark: SparkSession, folder: str, columns: str) -> DataFrame:
    """The latest complete copy; ``columns`` is its schema."""
    log = _log(spark, folder)
    if log is None:
        raise FileNotFoundError(f"no message table was published in {folder}")
    name = log.agg(F.max_by("name", "copy")).first()[0]
    schema = StructType.fromDDL(columns)  # reading alone would put the partition column last
    return spark.read.schema(schema).parquet(os.path.join(folder, name)).select(*schema.names)
