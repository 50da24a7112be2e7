"""Mixes sources to target weights by weighted fair queueing.

Every source is a queue of shuffled documents. A document's virtual finish time is
the number of words that its source has given up to its end, divided by the
source's target. Sorted by that time, the documents of all sources pass at the
rates of their targets, and the mix is what passes before the budget is spent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gemline.llm.stored import stored
from gemline.operators.joins import small_side

#: Runs of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
#: A document longer than this part of its source's target waits in several turns.
TURN_SHARE = 1 / 1000
#: Documents of a source whose running total one task forms, on average.
STRETCH = 1 << 16


def _running(value: str, within: list[str], order: list[str | Column]) -> Column:
    """Sum of ``value`` over the rows before this one."""
    before = Window.partitionBy(*within).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum(value).over(before), F.lit(0))


def source_targets(sources: DataFrame, share: float, most: float) -> DataFrame:
    """Adds ``target`` to ``source, weight, source_size``: the words that the mix should take.

    ``share`` times all words are dealt out by weight. No target exceeds ``most``
    times the size of its source; what is cut off goes to the others by weight.
    """
    cap = F.col("source_size") * F.lit(float(most))
    budget = share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    rate, full = 0.0, -1
    while True:
        # The words for each unit of weight grow with every source that is full.
        is_full = cap <= F.col("weight") * F.lit(rate)
        n, capped, weight = sources.agg(
            F.count_if(is_full), F.sum(F.when(is_full, cap)), F.sum(F.when(~is_full, F.col("weight")))
        ).first()
        if n == full or not weight:
            dealt = F.least(cap, F.col("weight") * F.lit(rate)) if weight else cap
            return sources.withColumn("target", F.when(F.col("weight") > 0, dealt).otherwise(0.0))
        rate, full = (budget - (capped or 0.0)) / weight, n


def mix_sources(
    documents: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    most: float = 2.0,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """How much of every document a mix of given proportions takes, and when.

    ``weights`` has the columns ``source`` and ``weight``, one row for each
    source; null is a source too, and one without a positive weight gives nothing.
    The mix holds ``share`` times all words, at most ``most`` times those
    of each source. A document is repeated only after all others of its source.

    Returns one row for each row of ``documents``: ``doc_id, source, size,
    source_size, target, taken, first``. ``size`` is its number of words (0 for
    null), ``taken`` the number that the mix takes, repeats counted, and
    ``first`` how many words of the mix come before it, null if it isn't taken.
    What a source gives differs from its target by about a thousandth at most,
    as longer documents are taken in turns, and only the last one may be cut.
    The order follows from a hash of id, so another run gives the same mix.
    Repeated rows count one by one.
    """
    rows = documents.select(
        F.col(f"`{id_column}`").alias("doc_id"),
        F.col(f"`{source_column}`").cast("string").alias("source"),
        F.coalesce(F.regexp_count(F.col(f"`{text_column}`"), F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
    )
    rows = stored(rows.withColumn("row", F.monotonically_increasing_id()), "document-sizes")
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("documents"))
    weight = F.greatest(F.coalesce(F.col("weight").cast("double"), F.lit(0.0)), F.lit(0.0))
    weighed = sizes.join(
        weights.select(F.col("source").alias("named"), "weight"), F.col("source").eqNullSafe(F.col("named")), "left"
    ).select("source", "source_size", "documents", weight.alias("weight"))
    sources = stored(source_targets(stored(weighed, "source-weights"), share, most), "source-targets")
    budget = round(sources.agg(F.sum("target")).first()[0] or 0)

    # Place of each document in its source's queue, which stretches of about equal length share out.
    named = small_side(sources.withColumnRenamed("source", "named"))
    queued = rows.join(named, F.col("source").eqNullSafe(F.col("named"))).drop("named")
    stretch = F.floor((F.col("key") / 2.0**64 + 0.5) * F.ceil(F.col("documents") / STRETCH))
    queued = queued.withColumn("key", F.xxhash64("doc_id", "size")).withColumn("stretch", stretch)
    ahead = queued.groupBy("source", "stretch").agg(F.sum("size").alias("n"))
    ahead = ahead.select(F.col("source").alias("named"), F.col("stretch").alias("at"), _running("n", ["source"], ["stretch"]).alias("ahead"))
    same = F.col("source").eqNullSafe(F.col("named")) & (F.col("stretch") == F.col("at"))
    begin = F.col("ahead") + _running("size", ["source", "stretch"], ["key", "doc_id", "row"])
    queued = stored(queued.join(small_side(stored(ahead, "queue-stretches")), same).withColumn("begin", begin), "queued-documents")

    # One row for each time that a turn of a document may pass, which is before its source has reached its target.
    zero, size, turn = F.lit(0).cast("long"), F.col("size"), F.col("turn")
    begin = F.col("round") * F.col("source_size") + F.col("begin")
    turns = (
        queued.filter("size > 0 and target > 0")
        .withColumn("turn", F.greatest(F.ceil(F.col("target") * TURN_SHARE), F.lit(1)))
        .withColumn("round", F.explode(F.sequence(zero, F.ceil(F.col("target") / F.col("source_size")) - 1)))
        .withColumn("offered", F.least(size, F.col("target") - begin))
        .filter("offered > 0")
        .withColumn("part", F.explode(F.sequence(zero, F.ceil(F.col("offered") / turn) - 1)))
        .withColumn("words", F.least(turn, size - F.col("part") * turn))
        .withColumn("finish", (begin + F.col("part") * turn + F.col("words")) / F.col("target"))
        .select("row", "key", "doc_id", "words", "finish")
    )
    order = ["finish", "key", "doc_id", "row"]
    passing = stored(turns.orderBy(*order).withColumn("slice", F.spark_partition_id()), "queue-turns")
    slices = passing.groupBy("slice").agg(F.sum("words").alias("n")).select("slice", _running("n", [], ["slice"]).alias("earlier"))
    placed = passing.join(F.broadcast(slices), "slice").withColumn("place", F.col("earlier") + _running("words", ["slice"], order))
    taken = placed.filter(F.col("place") < budget).groupBy("row").agg(
        F.sum(F.least("words", budget - F.col("place"))).alias("taken"), F.min("place").alias("first")
    )
    columns = ["doc_id", "source", "size", "source_size", "target"]
    return queued.join(taken, "row", "left").select(*columns, F.coalesce("taken", F.lit(0)).cast("long").alias("taken"), "first")
