"""The order stream: a folder where one JSON file lands per order."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gemline.session import session_with

#: Longer than any file can be behind the newest one.
EVERY_AGE = "36500d"

LOOKUP_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def relative_path(path: Column, root: str) -> Column:
    """The part of a file URI after ``root``; the whole URI when ``root`` is absent."""
    root_path = re.sub(r"^[a-z]+:/*", "/", root.rstrip("/"))
    return F.element_at(F.split(path, re.escape(root_path) + "/"), -1)


def read_order_stream(
    spark: SparkSession,
    folder: str,
    max_files_per_trigger: int = 1,
    relative_to: str | None = None,
    max_file_age: str = EVERY_AGE,
) -> DataFrame:
    """Streams landed order files, each file whole, a bounded number per trigger.

    Columns: ``file_path`` (relative to ``relative_to`` when given),
    ``arrived_at`` (the file's modification time) and ``body``. The file
    source takes every file once, so a file listed twice is read once while
    a re-sent copy under a new name is a new file. No schema is inferred:
    bodies are parsed later by the fixed order schema.

    Files count however old they are. Spark then remembers every file it has
    taken; where that list grows too long, archive taken files and lower
    ``max_file_age``, beyond which files older than the newest are ignored.

    The stream runs in a session of its own. There each trigger looks up its files
    in one task per core; by default it would start a task for every file.
    """
    cores = str(spark.sparkContext.defaultParallelism)
    raw = (
        session_with(spark, {LOOKUP_TASKS: cores})
        .readStream.format("text")
        .option("wholetext", "true")
        .option("maxFileAge", max_file_age)
        .option("maxFilesPerTrigger", str(max_files_per_trigger))
        .load(folder)
    )
    path = F.col("_metadata.file_path")
    if relative_to:
        path = relative_path(path, relative_to)
    return raw.select(
        path.alias("file_path"),
        F.col("_metadata.file_modification_time").alias("arrived_at"),
        F.col("value").alias("body"),
    )

