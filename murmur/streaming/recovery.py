"""Does a stream job lose or repeat rows when it is stopped and started again?"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from murmur.sources import chat

#: Sets up a job that reads a stream and appends Parquet files: (source, sink, checkpoint) -> writer.
Job = Callable[[DataFrame, str, str], DataStreamWriter]


def decoded_messages(records: DataFrame) -> DataFrame:
    """Chat messages from streamed bus records, each redelivery dropped however late it comes.

    The state holds a digest of each message, not its text.
    """
    valid = chat.decode_records(records).filter("reason is null").withColumn("_digest", chat.record_digest()).dropDuplicates(["_digest"])
    return valid.select(F.col("offset").alias("seq"), F.col("key").alias("channel"), F.timestamp_millis("_millis").alias("ts"),
                        "username", "message", "engagement", "source")


def append_messages(records: DataFrame, sink: str, checkpoint: str) -> DataStreamWriter:
    return decoded_messages(records).writeStream.format("parquet").option("path", sink).option("checkpointLocation", checkpoint)


def stop_after(writer: DataStreamWriter, batches: int, of: int, patience_s: float = 600) -> None:
    """Start a stream and stop it once ``batches`` of its ``of`` micro-batches are done."""
    query = writer.trigger(processingTime="0 seconds").start()
    done, deadline = 0, time.monotonic() + patience_s
    try:
        while done < batches and query.isActive and time.monotonic() < deadline:
            time.sleep(0.02)
            done = query.lastProgress["batchId"] + 1 if query.lastProgress else 0
    finally:
        query.stop()
    if error := query.exception():
        raise error
    if not batches <= done < of:
        raise RuntimeError(f"the stream was stopped after {done} of {of} micro-batches; {batches} were asked for")


def written_difference(whole: DataFrame, restarted: DataFrame, group: str, ignored: tuple[str, ...] = ()) -> DataFrame:
    """Rows of two tables per value of ``group``, and those without a partner in the other table.

    Rows are compared in all columns but ``ignored``, nulls equal and repeats
    counted. Each side is counted before they meet, so repeats never pile up.
    """
    columns = [c for c in whole.columns if c not in ignored]
    counted = [df.groupBy(columns).agg(F.count(F.lit(1)).alias("n")).select(*columns, *[(F.col("n") * int(side == i)).alias(name) for i, name in enumerate("ab")])
               for side, df in enumerate((whole, restarted))]
    both = counted[0].unionByName(counted[1]).groupBy(columns).agg(F.sum("a").alias("a"), F.sum("b").alias("b"))
    return both.groupBy(group).agg(
        F.sum("a").alias("n_uninterrupted"), F.sum("b").alias("n_restarted"),
        F.sum(F.greatest(F.col("a") - F.col("b"), F.lit(0))).alias("n_missing"), F.sum(F.greatest(F.col("b") - F.col("a"), F.lit(0))).alias("n_extra"))


def restart_check(spark: SparkSession, source: Callable[[], DataFrame], batches: int, folder: str, job: Job = append_messages,
                  group: str = "channel", ignored: tuple[str, ...] = ("seq",)) -> DataFrame:
    """Run a job over a source of ``batches`` micro-batches twice, the second time with a stop in between, and compare."""
    def finish(name: str) -> DataFrame:
        query = job(source(), f"{folder}/{name}", f"{folder}/{name}_checkpoint").trigger(availableNow=True).start()
        query.awaitTermination()
        return spark.read.parquet(f"{folder}/{name}")

    whole = finish("whole")
    stop_after(job(source(), f"{folder}/restarted", f"{folder}/restarted_checkpoint"), max(1, batches // 4), batches)
    return written_difference(whole, finish("restarted"), group, ignored)
