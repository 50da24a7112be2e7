"""Near-duplicate documents: similarity sketches, banding and exact verification.

Texts with equal shingle sets are one node, however many copies there are.
Nodes that agree in a band of their sketches meet in a bucket, and links are
confirmed on the full sets. Every node is first tested against the leaders of its
buckets, so that a large group of near copies grows together in a number of tests
that is proportional to its size. Nodes that still meet others of a different
component are then tested against all of them: pair by pair in small buckets, and
in large ones a block of nodes against a block at a time, which returns links only.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gemline.llm.components import joined_components
from gemline.llm.sketching import band_keys, linked, shingle_set, sketch
from gemline.llm.stored import stored, unused_name, use_small_batches
from gemline.llm.word_hashes import word_hashes
from gemline.operators.joins import small_side

#: Words in a shingle, and the least Jaccard similarity of a link in percent.
WIDTH, PERCENT = 5, 80
#: Bands of a sketch and coordinates in a band. Two sets of similarity 0.8
#: share no band with a probability of 5e-7.
BANDS, ROWS = 48, 6
#: Rounds of tests against bucket leaders, and leaders that a node is tested against in a round.
ROUNDS, PARTNERS = 2, 5
#: Buckets of more nodes are tested in blocks of about so many nodes and shingles at most.
SMALL_BUCKET, BLOCK_NODES, BLOCK_SHINGLES = 32, 2048, 1 << 20


def _profiles(documents: DataFrame, width: int) -> DataFrame:
    """Set size, set digest and band keys of every document."""

    def profile(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for words in word_hashes(batch["text"]):
                shingles = shingle_set(words, width)
                if len(shingles):
                    keys = band_keys(sketch(shingles, BANDS * ROWS), ROWS).view(np.int64)
                    rows.append((len(shingles), hashlib.blake2b(shingles, digest_size=16).digest(), keys))
                else:
                    rows.append((0, None, None))
            yield pd.DataFrame(rows, columns=["n_shingles", "digest", "bands"]).assign(doc_id=batch["doc_id"].array)

    # Ids travel as text: pandas turns whole numbers beside nulls into floats.
    found = documents.select(F.col("doc_id").cast("string"), "text").mapInPandas(
        profile, "n_shingles long, digest binary, bands array<long>, doc_id string"
    )
    return found.withColumn("doc_id", F.col("doc_id").cast("long"))


def _shingle_sets(documents: DataFrame, nodes: DataFrame, width: int) -> DataFrame:
    """The full shingle set of every node."""

    def sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [shingle_set(words, width).view(np.int64) for words in word_hashes(batch["text"])]
            yield pd.DataFrame({"node": batch["doc_id"], "shingles": found})

    wanted = documents.select("doc_id", "text").join(
        small_side(nodes.withColumnRenamed("node", "doc_id")), "doc_id", "left_semi"
    )
    return wanted.mapInPandas(sets, "node long, shingles array<long>")


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets are similar enough."""
    left = sets.select(F.col("node").alias("a"), F.col("shingles").alias("of_a"))
    right = sets.select(F.col("node").alias("b"), F.col("shingles").alias("of_b"))
    shared = F.size(F.array_intersect("of_a", "of_b"))
    return (
        pairs.join(right, "b")
        .join(left, "a")
        .withColumn("shared", shared)
        .filter(100 * F.col("shared") >= percent * (F.size("of_a") + F.size("of_b") - F.col("shared")))
        .select("a", "b")
    )


def _open_members(members: DataFrame, labels: DataFrame | None) -> DataFrame:
    """Bucket members with their component; buckets of one component are done."""
    if labels is None:
        known = members.withColumn("component", F.col("node"))
    else:
        known = members.drop("component").join(small_side(labels), "node", "left").withColumn(
            "component", F.coalesce("component", "node")
        )
    spans = known.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    still = spans.filter("low < high").select("bucket")
    return known.join(small_side(still), "bucket", "left_semi")


def _leader_pairs(members: DataFrame, turn: int) -> DataFrame:
    """For every node the bucket leaders of other components that it meets most often.

    The first leaders are the nodes with the most company in all their buckets:
    the text that a group of near copies was made from is closer to each copy
    than the copies are to each other. Later leaders are any nodes.
    """
    if turn == 0:
        sizes = members.groupBy("bucket").agg(F.count("*").alias("size"))
        company = members.join(sizes, "bucket").groupBy("node").agg((-F.sum("size")).alias("place"))
        members = members.join(company, "node")
    else:
        members = members.withColumn("place", F.xxhash64("node", "bucket", F.lit(turn)))
    leaders = members.groupBy("bucket").agg(F.min(F.struct("place", "node", "component")).alias("leader"))
    met = members.join(leaders, "bucket").filter(F.col("component") != F.col("leader.component"))
    counts = met.groupBy(F.col("node").alias("a"), F.col("leader.node").alias("b")).count()
    often = Window.partitionBy("a").orderBy(F.desc("count"), "b")
    return counts.withColumn("place", F.row_number().over(often)).filter(F.col("place") <= PARTNERS).select("a", "b")


def _small_bucket_pairs(members: DataFrame) -> DataFrame:
    """Every pair from different components that agrees in two bands or more.

    Two sets of similarity 0.8 agree in fewer with a probability of 8e-6.
    """
    other = members.select("bucket", F.col("node").alias("b"), F.col("component").alias("component_b"))
    met = members.withColumnRenamed("node", "a").join(other, "bucket")
    met = met.filter((F.col("a") < F.col("b")) & (F.col("component") != F.col("component_b")))
    return met.groupBy("a", "b").count().filter("count >= 2").select("a", "b")


def _large_bucket_links(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """A link (a, b) for every two components that have one in a bucket, from all pairs of its nodes."""

    def links(cell: pd.DataFrame) -> pd.DataFrame:
        left, right = (cell[cell["block"] == cell[side].iloc[0]] for side in ("low", "high"))
        if left.empty or right.empty:
            return pd.DataFrame({"a": [], "b": []}, dtype="int64")
        similar = linked(list(left["shingles"]), list(right["shingles"]), percent)
        components = left["component"].to_numpy(), right["component"].to_numpy()
        a, b = np.nonzero(similar & (components[0][:, None] != components[1]))
        _, first = np.unique(np.stack([components[0][a], components[1][b]]), axis=1, return_index=True)
        return pd.DataFrame({"a": left["node"].to_numpy()[a[first]], "b": right["node"].to_numpy()[b[first]]})

    blocks = F.ceil(F.greatest(F.count("*") / BLOCK_NODES, F.sum("n_shingles") / BLOCK_SHINGLES)).cast("int")
    buckets = members.groupBy("bucket").agg(blocks.alias("blocks"))
    cells = (
        members.join(buckets, "bucket")
        .withColumn("block", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("bucket", "node", "component", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    )
    return cells.join(sets, "node").groupBy("bucket", "low", "high").applyInPandas(links, "a long, b long")


def _remaining_links(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between all components that still meet in a bucket."""
    large = members.groupBy("bucket").count().filter(F.col("count") > SMALL_BUCKET).select("bucket")
    small = members.join(small_side(large), "bucket", "left_anti")
    found = _confirmed(_small_bucket_pairs(small), sets, percent)
    return found.unionByName(_large_bucket_links(members.join(small_side(large), "bucket", "left_semi"), sets, percent))


def near_duplicates(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    width: int = WIDTH,
    percent: int = PERCENT,
) -> DataFrame:
    """Groups documents whose word shingles have a Jaccard similarity of ``percent`` or more.

    Returns ``doc_id, n_shingles, component_id, kept`` for every input row:
    the size of its set of distinct shingles, the least id that a chain of
    links reaches from it (its own included) and whether that is its own id.
    A text of fewer than ``width`` words has its whole sequence as one
    shingle. Null and blank texts have none and stand alone. Rows that repeat
    an id keep their number, but their texts count as linked. Without an id, a row
    is in the group of texts equal to its own, and ``kept`` is null. Other columns
    are ignored.
    """
    texts = documents.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    use_small_batches(documents.sparkSession)
    profiles = stored(_profiles(texts, width), "shingle-profiles")
    copies = profiles.filter("digest is not null").groupBy("digest")
    nodes = copies.agg(F.min("doc_id").alias("node"), F.max("n_shingles").alias("n_shingles"), F.min_by("bands", "doc_id").alias("bands"))
    banded = nodes.select("node", "n_shingles", F.explode("bands").alias("bucket"))
    shared = banded.groupBy("bucket").agg(F.min("node").alias("low"), F.max("node").alias("high"))
    shared = stored(shared.filter("low < high").select("bucket"), "shared-buckets")
    members = stored(banded.join(small_side(shared), "bucket", "left_semi"), "bucket-members")
    sets = stored(_shingle_sets(texts, members.select("node").distinct(), width), "shingle-sets")

    labels = None
    for turn in range(ROUNDS + 1):
        members = stored(_open_members(members, labels), "open-members")
        if turn < ROUNDS:
            links = _confirmed(_leader_pairs(members, turn), sets, percent)
        else:
            links = _remaining_links(members, sets, percent)
        labels = joined_components(labels, stored(links, "links"))

    repeated = copies.agg(F.min("doc_id").alias("node"), F.count("*").alias("n")).filter("n > 1").drop("n")
    return (
        profiles.drop("bands")
        .join(small_side(repeated), "digest", "left")
        .withColumn("node", F.coalesce("node", "doc_id"))
        .join(small_side(labels), "node", "left")
        .withColumn("component_id", F.coalesce("component", "node"))
        .select("doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept"))
    )


def without_near_duplicates(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", **options) -> DataFrame:
    """``documents`` with one row of each group: the one with the least id, or any of several such.

    Rows are told apart by their place, so repeated and null ids do no harm. All
    columns are kept as they are.
    """
    place = unused_name(documents, "row")
    numbered = stored(documents.withColumn(place, F.monotonically_increasing_id()), "numbered-documents")
    texts = numbered.select(F.col(place).alias("row"), F.col(f"`{text_column}`").alias("text"))
    found = near_duplicates(texts, "row", "text", **options)
    copies = stored(found.filter(~F.col("kept")).select(F.col("doc_id").alias("row"), F.col("component_id").alias("group")), "copies")
    members = copies.union(copies.select("group", "group").distinct())
    key = F.col(f"`{id_column}`")
    named = numbered.select(F.col(place).alias("row"), key.isNull().alias("unnamed"), key.alias("id")).join(small_side(members), "row")
    first = named.groupBy("group").agg(F.min(F.struct("unnamed", "id", "row")).alias("first"))
    others = members.join(first, "group").filter("row <> first.row").select(F.col("row").alias(place))
    return numbered.join(small_side(stored(others, "dropped-copies")), place, "left_anti").drop(place)
