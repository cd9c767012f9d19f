"""Incremental ingest of landed files with Structured Streaming.

A file source with a declared schema and a checkpoint processes every landed
file exactly once; ``foreachBatch`` writes each micro-batch to a folder named
by its batch id in overwrite mode, so a retried batch replaces its own output
instead of duplicating it.  ``availableNow`` drains what has landed and stops,
which suits a scheduled run.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def ingest_landing(
    spark: SparkSession,
    landing_dir: str,
    schema: StructType,
    transform: Callable[[DataFrame], tuple[DataFrame, DataFrame]],
    out_dir: str,
    quarantine_dir: str,
    checkpoint_dir: str,
    file_glob: str = "*.parquet",
    fmt: str = "parquet",
) -> None:
    """Process every new file under ``landing_dir`` once; ``transform`` returns (good, quarantine)."""
    stream = (spark.readStream.schema(schema).format(fmt)
              .option("pathGlobFilter", file_glob)
              .option("maxFilesPerTrigger", 100)
              .load(landing_dir))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        good, bad = transform(batch)
        good.write.mode("overwrite").parquet(f"{out_dir}/batch_id={batch_id}")
        bad.write.mode("overwrite").parquet(f"{quarantine_dir}/batch_id={batch_id}")

    query = (stream.writeStream.foreachBatch(write_batch)
             .option("checkpointLocation", checkpoint_dir)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
