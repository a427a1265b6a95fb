"""Reading file events as a stream and running a stream to the end of its input."""

from __future__ import annotations

import posixpath
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter


def stream_table(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """``path`` (a Parquet folder, or one Parquet file) as a streaming source.

    New files added to the folder are picked up by later runs.  A single file
    is read through its parent folder with a file-name filter, because the
    file source watches folders.
    """
    static = spark.read.parquet(path)
    reader = spark.readStream.schema(static.schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    bare = path.rstrip("/")
    # One row tells whether the path is itself the data file (no file list
    # is brought to the driver).
    first = static.select(F.col("_metadata.file_path").alias("f")).limit(1).collect()
    if first and first[0]["f"].rstrip("/").endswith(bare.split(":", 1)[-1]):
        return reader.option("pathGlobFilter", posixpath.basename(bare)).parquet(posixpath.dirname(bare))
    return reader.parquet(path)


def run_until_caught_up(writer: DataStreamWriter, checkpoint: str) -> None:
    """Run the stream over everything available now, then stop.

    The checkpoint records source offsets and operator state, so a later run
    with the same ``checkpoint`` continues after the last finished batch.
    """
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error


BatchFunction = Callable[[DataFrame, int], None]
