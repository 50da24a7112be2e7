"""A trie of conversations that share their first turns, built by peeling off last turns.

Every conversation is a path of turn digests. The build starts at the greatest
depth. At each depth, the conversations that end there meet the nodes that survive
from below; equal paths are one node. Then every node loses its last turn, and the
shorter paths are grouped again, down to the root. Counts travel with the nodes,
so each node is complete in the very step that discovers it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gemline.llm.stored import new_folder, stored
from gemline.operators.joins import join_dimension

#: Bytes of a turn's digest in a path.
DIGEST = 16
#: Conversation ids that agree in all but so many low bits are written out together.
BLOCK_BITS = 9
#: Runs of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
NODE_COLUMNS = (
    "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
)


def _paths(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Every conversation with its path and the number of words in each turn."""
    written = F.concat(F.octet_length("role").cast("string"), F.lit(":"), "role", "text")
    steps = turns.select(
        "conv_id",
        F.struct(
            F.col("turn").isNotNull().alias("numbered"),
            "turn",
            "role",
            F.substring(F.sha2(written, 256), 1, 2 * DIGEST).alias("digest"),
            F.regexp_count("text", F.lit(WORD)).alias("words"),
        ).alias("step"),
    )
    if conversations is not None:
        steps = steps.unionByName(conversations.select("conv_id"), allowMissingColumns=True)
    found = steps.filter("conv_id is not null").groupBy("conv_id").agg(F.array_sort(F.collect_list("step")).alias("steps"))
    return found.select(
        "conv_id",
        F.unhex(F.array_join("steps.digest", "")).alias("path"),
        F.col("steps.words").alias("words"),
    )


def _digested(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row for each path from its blocks of ids, which come in order."""
    columns = ["path", "words", "conv_id", "n_convs", "ends_sha256"]
    path, row, digest = None, [], hashlib.sha256()
    for batch in batches:
        done = []
        for now, words, ids, first, n in batch.itertuples(index=False):
            if now != path:
                if row:
                    done.append([*row, digest.hexdigest()])
                path, row, digest = now, [now, words, first, 0], hashlib.sha256()
            else:
                digest.update(b",")
            digest.update(ids.encode())
            row[3] += n
        yield pd.DataFrame(done, columns=columns)
    yield pd.DataFrame([[*row, digest.hexdigest()]] if row else [], columns=columns)


def _ends(paths: DataFrame) -> DataFrame:
    """Equal conversations as one row: least id, number, and digest of all ids in order.

    A digest needs its ids one after another. They are written out in small
    blocks first, so that the last step only streams finished text, however many
    copies a conversation has.
    """
    ids = F.transform(F.array_sort(F.collect_list("conv_id")), lambda x: x.cast("string"))
    blocks = paths.groupBy("path", "words", F.shiftright("conv_id", BLOCK_BITS).alias("block")).agg(
        F.array_join(ids, ",").alias("ids"), F.min("conv_id").alias("first"), F.count("*").alias("n")
    )
    in_order = blocks.repartition("path").sortWithinPartitions("path", "block").select("path", "words", "ids", "first", "n")
    return in_order.mapInPandas(_digested, "path binary, words array<int>, conv_id long, n_convs long, ends_sha256 string")


def conversation_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    id_column: str = "conv_id",
    turn_column: str = "turn",
    role_column: str = "role",
    text_column: str = "text",
) -> DataFrame:
    """The nodes of the trie: one for each distinct sequence of first turns.

    A turn is its role and text; null counts as empty. Turns are ordered by
    number, null first; those with the same number by role and a digest of
    their text. ``conversations`` may list more ids, so that conversations
    without turns count in the root. Rows without an id take no part, and other
    columns are ignored. Without any conversation there are no nodes.

    ``conv_id`` is the least id of the conversations that start with the node's
    turns, and names the node together with its ``depth``. ``parent_conv_id``
    names the node above (null for the root), ``n_convs`` counts the
    conversations, ``n_children`` the nodes right below and ``n_leaves`` the
    childless nodes of the subtree. ``saved_tokens`` sums, over the subtree, the
    words that need not be read again: ``n_convs - 1`` times those of the node's
    last turn. ``ends_sha256`` digests the ids of the conversations that end
    here, in ascending order with commas between.

    A path takes 20 bytes for each turn at each depth.
    """
    spark = turns.sparkSession
    rows = turns.select(
        F.col(f"`{id_column}`").cast("long").alias("conv_id"),
        F.col(f"`{turn_column}`").cast("long").alias("turn"),
        *(F.coalesce(F.col(f"`{c}`").cast("string"), F.lit("")).alias(name) for name, c in (("role", role_column), ("text", text_column))),
    )
    others = None if conversations is None else conversations.select(F.col(f"`{id_column}`").cast("long").alias("conv_id"))
    ends, tails = _without_tails(stored(_ends(_paths(rows, others)).withColumn("depth", F.size("words")), "conversations"))
    ends = stored(ends, "conversation-ends", by="depth")
    deepest = ends.agg(F.max("depth")).first()[0]
    if deepest is None:
        return spark.createDataFrame([], NODE_COLUMNS)

    folder, nodes = new_folder(spark, "conversation-nodes"), None
    for depth in range(deepest, -1, -1):
        arrived = ends.filter(F.col("depth") == depth).drop("depth")
        if nodes is not None:
            arrived = arrived.unionByName(_peeled(nodes, depth), allowMissingColumns=True)
        _merged(arrived).write.parquet(f"{folder}/depth={depth}")
        nodes = spark.read.schema(arrived.schema).parquet(f"{folder}/depth={depth}")

    found = spark.read.schema(f"{_ddl(nodes)}, depth int").parquet(folder).unionByName(tails)
    found = found.withColumn("above", F.when(F.col("depth") > 0, _shortened(F.col("depth") - 1)))
    parents = found.filter("n_children > 0").select(F.col("path").alias("above"), F.col("conv_id").alias("parent_conv_id"))
    return join_dimension(found.drop("words"), parents, "above", "left").select(
        "conv_id",
        F.col("depth").cast("long").alias("depth"),
        "parent_conv_id",
        "n_convs",
        "n_children",
        "n_leaves",
        "saved_tokens",
        F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"),
    )


def _without_tails(ends: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Conversations cut where nobody else follows them any more, and the nodes below the cuts.

    A long conversation would otherwise need a step for each of its turns.
    """
    prefix = F.transform(F.sequence(F.lit(1), "depth"), lambda d: F.struct(d.alias("at"), F.md5(_shortened(d)).alias("id")))
    prefixes = ends.filter("depth > 0").select("conv_id", F.explode(prefix).alias("prefix")).select("conv_id", "prefix.*")
    lone = prefixes.groupBy("id").agg(F.count("*").alias("n"), F.min("conv_id").alias("conv_id"), F.min("at").alias("at")).filter("n = 1")
    ends = ends.join(lone.groupBy("conv_id").agg(F.min("at").alias("cut")), "conv_id", "left")
    ends = stored(ends.withColumn("cut", F.coalesce("cut", "depth")), "conversation-cuts")

    def columns(at: Column) -> list[Column]:
        """The node at a depth that only copies of one conversation reach."""
        below = F.slice("words", at + 1, F.greatest(F.col("depth") - at, F.lit(0)))
        saved = (F.col("n_convs") - 1) * F.aggregate(below, F.lit(0).cast("long"), lambda total, n: total + n)
        return [
            _shortened(at).alias("path"),
            F.slice("words", 1, at).alias("words"),
            "conv_id",
            "n_convs",
            (at < F.col("depth")).cast("long").alias("n_children"),
            (at < F.col("depth")).cast("long").alias("n_leaves"),
            saved.alias("saved_tokens"),
            F.when(at == F.col("depth"), F.col("ends_sha256")).alias("ends_sha256"),
            at.alias("depth"),
        ]

    deeper = ends.filter("cut < depth").withColumn("at", F.explode(F.sequence(F.col("cut") + 1, F.col("depth"))))
    own = (F.col("n_convs") - 1) * F.get("words", F.col("depth") - 1)
    tails = deeper.select(*columns(F.col("at"))).withColumns({"n_leaves": F.lit(1).cast("long"), "saved_tokens": F.col("saved_tokens") + own})
    return ends.select(*columns(F.col("cut"))), tails


def _ddl(df: DataFrame) -> str:
    return ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in df.schema)


def _shortened(depth: Column) -> Column:
    return F.substring(F.col("path"), F.lit(1), depth * DIGEST)


def _peeled(nodes: DataFrame, depth: int) -> DataFrame:
    """The nodes without their last turn, each as one child of a node at ``depth``."""
    return nodes.select(
        _shortened(F.lit(depth)).alias("path"),
        F.slice("words", 1, depth).alias("words"),
        "conv_id",
        "n_convs",
        F.lit(1).cast("long").alias("n_children"),
        "n_leaves",
        "saved_tokens",
    )


def _merged(arrived: DataFrame) -> DataFrame:
    """One row for each path, with what its subtree adds up to."""
    counts = ("n_convs", "n_children", "n_leaves", "saved_tokens")
    merged = arrived.groupBy("path", "words").agg(
        F.min("conv_id").alias("conv_id"), *(F.sum(c).alias(c) for c in counts), F.max("ends_sha256").alias("ends_sha256")
    )
    last = F.coalesce(F.get("words", F.size("words") - 1), F.lit(0))
    return merged.withColumns(
        {
            "n_leaves": F.greatest("n_leaves", (F.col("n_children") == 0).cast("long")),
            "saved_tokens": F.col("saved_tokens") + (F.col("n_convs") - 1) * last,
        }
    )
