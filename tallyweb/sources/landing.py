"""Restart-safe landing of raw tables with Structured Streaming.

A landing job reads its source as a stream with ``trigger(availableNow=True)``, writes
through the file sink and keeps its progress in a checkpoint folder. The file sink
commits each micro-batch atomically in its metadata log, so:

* rerunning with the same checkpoint processes nothing new and the table is unchanged;
* resuming after a stop continues from the last committed batch, with no row lost or
  written twice.

Keyed deduplication across batches uses streaming ``dropDuplicates`` (state in the
checkpoint), so a row delivered again in a later batch is still written once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import LongType, StructField, StructType

from tallyweb.operators.relational import best_by

# Files per micro-batch: a backlog is landed in steps, and a failure repeats only one.
BATCH_FILES = 500


def stream_reader(spark: SparkSession, path: str, schema: StructType, max_files: int = BATCH_FILES) -> DataFrame:
    """Stream a parquet table, stored either as one file or as a folder of part files.

    A stream can't start from a single file, but it can from a pattern; this one matches
    only ``path`` itself. ``path`` may also be a pattern that ends with a wildcard.
    """
    reader: DataStreamReader = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files)
    path = path.rstrip("/")
    return reader.parquet(f"{path[:-1]}[{path[-1]}]" if path[-1].isalnum() else path)


def land(df: DataFrame, target: str, checkpoint: str, partition_by: list[str] | None = None) -> None:
    """Write a streaming DataFrame to a parquet table until the source is drained."""
    w = df.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    if partition_by:
        w = w.partitionBy(*partition_by)
    q = w.trigger(availableNow=True).start(target)
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))


def land_checked(df: DataFrame, folder: str) -> None:
    """Land a stream and what is wrong with it in ``folder`` until the source is drained.

    ``df`` holds the table's columns, ``problems``, an array of (column, raw_text) or null, and ``is_row``, false
    for input that gives no row of the table. One query reads the source once and writes rows and
    problems in the same commit, so neither can be ahead of the other after a stop. Calling this again
    with the same folder goes on where the last call ended.
    """
    columns = [c for c in df.columns if c not in ("problems", "is_row")]
    kinds = df.select(*columns, "is_row", F.posexplode(F.concat(F.array(F.lit(None)), F.coalesce("problems", F.array()))).alias("n", "p")).where("is_row or n > 0")
    kind = F.when(F.col("n") == 0, "row").otherwise("problem").alias("kind")
    land(kinds.select(*columns, F.col("p.column").alias("column"), F.col("p.raw_text").alias("raw_text"), kind), f"{folder.rstrip('/')}/landed", f"{folder.rstrip('/')}/_progress", ["kind"])


def read_landed(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """The table that ``land_checked`` wrote to ``folder``; ``schema`` names its columns."""
    full = spark.createDataFrame([], f"{schema}, kind string")
    return spark.read.schema(full.schema).parquet(f"{folder.rstrip('/')}/landed").where("kind = 'row'").drop("kind")


def read_problems(spark: SparkSession, folder: str, keys: str) -> DataFrame:
    """The quarantine beside it: ``keys``, the failing column and its original text."""
    full = spark.createDataFrame([], f"{keys}, column string, raw_text string, kind string")
    return spark.read.schema(full.schema).parquet(f"{folder.rstrip('/')}/landed").where("kind = 'problem'").drop("kind")


def land_updates(df: DataFrame, log: str, checkpoint: str) -> None:
    """Write the rows an aggregation changed in each micro-batch to an append-only log.

    Every row carries the micro-batch id; a batch replayed after a failure writes the
    same values under the same id, so readers that keep the row with the greatest id
    per key see each key exactly once.
    """
    def write(batch: DataFrame, epoch: int) -> None:
        batch.withColumn("epoch", F.lit(epoch).cast("long")).write.mode("append").parquet(log)

    # A source without rows has no batch; the log then still exists, with its columns.
    columns = StructType([*df.schema.fields, StructField("epoch", LongType())])
    df.sparkSession.createDataFrame([], columns).write.mode("append").parquet(log)
    q = (df.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
         .foreachBatch(write).trigger(availableNow=True).start())
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))


def read_latest(spark: SparkSession, log: str, keys: list[str]) -> DataFrame:
    """Current value per key from an update log: the row with the greatest batch id."""
    df = spark.read.parquet(log)
    cols = [c for c in df.columns if c not in keys and c != "epoch"]
    return best_by(df, keys, F.col("epoch"), cols)
