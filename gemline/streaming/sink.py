"""Replay-safe micro-batch writers into Parquet tables.

Appending a stream to a populated Parquet table with the built-in file sink
hides the table's earlier rows, and a plain append in ``foreachBatch`` doubles
a micro-batch that is replayed after a crash. Instead each micro-batch writes
its own ``load_id`` partition with dynamic partition overwrite: a replay
rewrites the same partition, so it adds nothing, and the batch history
(``load_id='batch'``) is never touched. One stream can feed several tables this
way: after a stop between two of them the micro-batch is replayed into all.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gemline.sinks.datasets import check_append

DYNAMIC = "spark.sql.sources.partitionOverwriteMode"


def stream_id(spark: SparkSession, checkpoint: str) -> str:
    """The id a streaming query keeps in its checkpoint across restarts."""
    meta = spark.read.text(f"{checkpoint.rstrip('/')}/metadata").first()
    return json.loads(meta["value"])["id"]


def load_id(query: str, batch_id: int) -> str:
    """Partition value of one micro-batch of one query."""
    return f"{query[:8]}-{batch_id:010d}"


#: Turns a micro-batch into the rows of one table.
Rows = Callable[[DataFrame], DataFrame]


def create_load_table(spark: SparkSession, table: str, columns: str) -> None:
    """Creates an empty table for micro-batches unless it exists."""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({columns}, load_id string) USING parquet PARTITIONED BY (load_id)")


class TableAppender:
    """``foreachBatch`` callback that appends a micro-batch to each of its target tables.

    ``targets`` maps a table to the function that makes its rows. Their
    columns must match the table's (names and types, in any order, without
    ``load_id``). Tables are written in their order, or ``at_once`` where readers
    need none: small writes spend most of their time between jobs. The callback
    sets dynamic partition overwrite on the micro-batch's own session, which
    streaming keeps apart from the caller's.
    """

    def __init__(self, targets: dict[str, Rows], checkpoint: str, at_once: bool = False):
        self.targets = targets
        self.checkpoint = checkpoint
        self.writers = len(targets) if at_once else 1
        self._query: str | None = None

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if self._query is None:
            self._query = stream_id(spark, self.checkpoint)
        spark.conf.set(DYNAMIC, "dynamic")
        load = load_id(self._query, batch_id)
        if len(self.targets) > 1:
            batch = batch.persist()
        try:
            if self.writers == 1:
                for table, to_rows in self.targets.items():
                    self._append(batch, to_rows, table, load)
                return
            with ThreadPoolExecutor(self.writers) as pool:
                written = [
                    pool.submit(inheritable_thread_target(spark)(self._append), batch, to_rows, table, load)
                    for table, to_rows in self.targets.items()
                ]
            for one in written:
                one.result()
        finally:
            if len(self.targets) > 1:
                batch.unpersist()

    def _append(self, batch: DataFrame, to_rows: Rows, table: str, load: str) -> None:
        rows = to_rows(batch)
        target = rows.sparkSession.table(table)
        check_append(rows, target.drop("load_id").schema)
        rows.withColumn("load_id", F.lit(load)).select(*target.columns).write.insertInto(table, overwrite=True)


def start_append(
    stream: DataFrame,
    targets: str | dict[str, Rows],
    checkpoint: str,
    query_name: str,
    available_now: bool = True,
    at_once: bool = False,
):
    """Starts a query that appends ``stream`` batch by batch, to one table as it is or to several."""
    if isinstance(targets, str):
        targets = {targets: lambda rows: rows}
    writer = (
        stream.writeStream.queryName(query_name)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(TableAppender(targets, checkpoint, at_once))
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
