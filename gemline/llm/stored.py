"""Intermediate tables kept in the shared folder of a job."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from gemline.session import shared_root

#: Rows that go to a Python worker at a time. Spark's default of 10,000 long texts takes hundreds of megabytes there.
BATCH_ROWS = 500
_BATCH_CONF = "spark.sql.execution.arrow.maxRecordsPerBatch"
#: Bytes that go there at a time, so that a run of very long texts is divided further.
BATCH_BYTES = 4 << 20
_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
#: Spark keeps Python workers with short and with full tracebacks apart, and starts both kinds while this is on.
_SHORT_TRACEBACKS = "spark.sql.execution.pyspark.udf.simplifiedTraceback.enabled"


def unused_name(documents: DataFrame, name: str) -> str:
    """``name``, with underscores in front as long as ``documents`` has such a column."""
    taken = {column.lower() for column in documents.columns}
    while name in taken:
        name = f"_{name}"
    return name


def use_small_batches(spark: SparkSession) -> None:
    """Lowers the session's rows and bytes for each Arrow batch to what suits whole texts.

    All steps then share one set of Python workers too, instead of leaving a second
    one idle with its memory.
    """
    spark.conf.set(_SHORT_TRACEBACKS, "false")
    if int(spark.conf.get(_BATCH_CONF, "10000")) > BATCH_ROWS:
        spark.conf.set(_BATCH_CONF, str(BATCH_ROWS))
        spark.conf.set(_BYTES_CONF, str(BATCH_BYTES))


def new_folder(spark: SparkSession, name: str) -> str:
    """Path of a folder of its own for a table in parts; Spark makes it on the first write."""
    return f"{shared_root(spark)}/gemline/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str, by: str | None = None) -> DataFrame:
    """Writes ``df`` once and returns a reader of the written table.

    Later steps then start from files that every executor can read, so a lost
    executor costs only its own tasks and nothing is computed twice. The files
    stay until the folder in ``spark.checkpoint.dir`` is cleaned. With ``by``,
    each value of that column has a folder, and a filter on it reads no other.
    """
    spark = df.sparkSession
    folder = new_folder(spark, name)
    writer = df.write if by is None else df.write.partitionBy(by)
    writer.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)
