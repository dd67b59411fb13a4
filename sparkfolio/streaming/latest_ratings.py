"""Each user's latest rating of each product, kept up to date while ratings arrive.

Every micro-batch appends its own latest rating of each pair; reading takes the latest over all
batches. As "latest" is a maximum, neither late or repeated ratings nor a batch that is written
twice after a restart change the result, and no state has to be held between batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def latest_per_pair(ratings: DataFrame) -> DataFrame:
    """The rating with the largest ``ts`` of each (user_id, product_id); of equal ones the highest."""
    last = F.max(F.struct("ts", "rating")).alias("last")
    return ratings.groupBy("user_id", "product_id").agg(last).select("user_id", "product_id", "last.rating", "last.ts")


def follow_ratings(spark: SparkSession, source: str, schema: str, table: str, progress: str, files_per_batch: int = 1000) -> DataFrame:
    """Take in all files that arrived at ``source`` since the last call and return the current ratings.

    ``table`` is the folder of batch results, ``progress`` that of the stream's checkpoint; with the
    same two folders a later call goes on where this one stopped.
    """
    spark.createDataFrame([], schema).write.mode("append").parquet(table)
    arriving = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(source)

    def append(batch: DataFrame, _: int) -> None:
        latest_per_pair(batch).write.mode("append").parquet(table)

    arriving.writeStream.foreachBatch(append).option("checkpointLocation", progress).trigger(availableNow=True).start().awaitTermination()
    return latest_per_pair(spark.read.schema(schema).parquet(table))
