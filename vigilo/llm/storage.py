"""Intermediate tables in the shared work folder, and the size of batches sent to Python."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vigilo.session import work_dir

#: Bytes of rows handed to a Python worker at once (a longer row is a batch of its own).
BATCH_BYTES = 6 << 20


def small_batches(spark: SparkSession) -> None:
    """Bounds what a task hands to Python by bytes: 10,000 rows, Spark's own bound, can be hundreds of megabytes of text."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Writes a table to the shared work folder and reads it back, so that later steps and retries start from it."""
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
