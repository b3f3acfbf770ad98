"""Tables that are loaded batch by batch: one partition per batch.

Writing a batch again, after a lost executor or a restart from a streaming
checkpoint, replaces its partition, so no row is lost or applied twice.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from vigilo.sources.io import not_there

__all__ = ["put_batch", "read_batches"]


def put_batch(rows: DataFrame, path: str, batch: int) -> None:
    """Writes ``rows`` as partition ``batch`` of the table at ``path``, in place of what it held."""
    (rows.withColumn("batch", F.lit(int(batch)).cast("bigint")).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(path))


def read_batches(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """All rows with their ``batch``; none before the first load."""
    schema = StructType([*schema.fields, StructField("batch", LongType())])
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if not not_there(error):
            raise
        return spark.createDataFrame([], schema)
