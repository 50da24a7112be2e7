"""Mixture-controlled packing of documents into token sequences of fixed length.

Every source is a queue of tokens, however many there are, and the queues take turns
by deficit round-robin. In each round a queue earns its share of one sequence. It
spends what it has earned on whole turns and carries the rest, its deficit, to the next
round. What a queue has earned by a round is known in advance, so the round of a
turn follows from its place in the queue, and Spark lays out all rounds at once.
"""

from __future__ import annotations

import os
import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gemline.llm.stored import stored, use_small_batches
from gemline.llm.tokens import WordTokenizer
from gemline.operators.joins import small_side

#: Tokens in a sequence, and in a turn at least. A queue that earns more in a round takes longer turns.
LENGTH, TURN = 4096, 128
#: Tokens in a stretch of rounds, about. Stretches are laid out independently.
STRETCH_TOKENS = 1 << 20


def credit(source: str) -> Column:
    """Part of a turn that a queue may spend before it has earned it, from a hash of its name."""
    return F.pmod(F.xxhash64(source), F.lit(1 << 20)) / (1 << 20)


def sequence_starts(total: int, length: int) -> np.ndarray:
    """Starts of the short sequences after the last full one, and the end.

    The rest is cut into powers of two, the largest first, which need no padding.
    """
    at, starts = total - total % length, []
    while at < total:
        starts.append(at)
        at += 1 << ((total - at).bit_length() - 1)
    return np.array([*starts, total], np.int64)


def _shares(texts: DataFrame, weights: DataFrame | None, length: int, turn: int) -> DataFrame:
    """``source, share, turn``: what each queue earns of a sequence, and how many tokens a turn has."""
    sizes = stored(texts.groupBy("source").agg((F.sum(F.coalesce(F.octet_length("text"), F.lit(0))) + F.count("*")).alias("weight")), "source-sizes")
    if weights is not None:
        given = weights.select(F.coalesce(F.col("source").cast("string"), F.lit("")).alias("source"), F.col("weight").cast("double").alias("weight"))
        given = given.filter("weight > 0").groupBy("source").agg(F.sum("weight").alias("weight"))
        least = given.agg(F.min("weight")).first()[0] or 1.0
        sizes = sizes.drop("weight").join(given, "source", "left").fillna(least, ["weight"])
    total = sizes.agg(F.sum("weight")).first()[0] or 1
    share = F.col("weight") / F.lit(float(total))
    return sizes.select("source", share.alias("share"), F.greatest(F.lit(turn), F.round(share * length)).cast("int").alias("turn"))


def _tokenized(documents: DataFrame, tokenizer_file: str, end_id: int) -> DataFrame:
    """Token ids in turns, and the place of each in the part of its queue that its partition holds."""

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer, part = WordTokenizer(tokenizer_file), TaskContext.get().partitionId()
        ahead: dict[str, int] = defaultdict(int)
        end = np.array([end_id], "<u2").tobytes()
        for batch in batches:
            rows = []
            encoded_texts = tokenizer.encode(batch["text"])
            for doc_id, source, turn, encoded in zip(batch["doc_id"], batch["source"], batch["turn"], encoded_texts, strict=True):
                ids, begin = encoded + end, 0
                n = len(ids) // 2
                while begin < n:
                    size = min(turn - ahead[source] % turn, n - begin)
                    rows.append((doc_id, source, part, ahead[source], begin, size, n, ids[2 * begin : 2 * (begin + size)]))
                    begin, ahead[source] = begin + size, ahead[source] + size
            yield pd.DataFrame(rows, columns=["doc_id", "source", "part", "ahead", "begin", "size", "doc_tokens", "ids"])

    schema = "doc_id string, source string, part int, ahead long, begin long, size long, doc_tokens long, ids binary"
    return documents.mapInPandas(encode, schema)


def pack(
    documents: DataFrame,
    tokenizer_file: str | None = None,
    weights: DataFrame | None = None,
    length: int = LENGTH,
    turn: int = TURN,
    end_id: int = 2,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """Packs all documents; every sequence holds the sources in target proportions, while they last.

    ``weights`` gives the targets as ``source, weight``; a source that it leaves out
    has the least of its weights. Without it, the proportions are those of
    the whole corpus. After any round, a queue with tokens left is at most one
    turn off what it has earned; queues start with part of a turn as credit, so
    that small sources spread over all sequences.

    A document is its token ids and then ``end_id``; null and empty texts have
    only that. Returns one row for each piece of a document: ``doc_id, start,
    length, ids_crc32, doc_tokens, sequence_id, offset``. Each token is in one
    piece. Sequences are full, except for a few of powers of two at the end,
    so nothing is padded. Repeated rows are packed as often as they occur, and so are rows with a null id.
    The tokenizer has at most 65,536 ids; its file defaults to
    ``word_bpe_49k.json`` in the folder ``TOKENIZER_DIR``.
    """
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = documents.select(
        # Ids travel as text: pandas turns whole numbers beside nulls into floats.
        F.col(f"`{id_column}`").cast("long").cast("string").alias("doc_id"),
        F.col(f"`{text_column}`").alias("text"),
        F.coalesce(F.col(f"`{source_column}`").cast("string"), F.lit("")).alias("source"),
    )
    use_small_batches(documents.sparkSession)
    shares = _shares(texts, weights, length, turn)
    if weights is None:
        # The tokens themselves tell what each queue has to earn.
        shares = shares.drop("share")
    shares = stored(shares, "source-shares")
    tokens = stored(_tokenized(texts.join(small_side(shares), "source"), path, end_id), "document-tokens")
    parts = stored(tokens.groupBy("source", "part").agg(F.sum("size").alias("n")), "queue-parts")
    total = parts.agg(F.sum("n")).first()[0] or 0
    short = sequence_starts(total, length)

    queue = Window.partitionBy("source")
    before = queue.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    earned = F.col("share") * length if weights is not None else F.col("queued") * length / F.lit(max(total, length))
    queues = parts.select(
        "source", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"), F.sum("n").over(queue).alias("queued")
    ).join(small_side(shares), "source")
    queues = stored(queues.withColumns({"earned": earned, "credit": credit("source") * F.least("turn", "queued")}), "queues")
    rounds = queues.agg(F.max(F.ceil(F.col("queued") / F.col("earned")))).first()[0] or 1
    stretches = min(rounds, max(1, total // STRETCH_TOKENS))

    start = F.col("ahead") + F.col("earlier")
    turn_round = F.greatest(F.ceil((start + F.col("size") - F.col("credit")) / F.col("earned")) - 1, F.lit(0))
    turns = (
        tokens.join(small_side(queues.select("source", "part", "earlier", "earned", "credit")), ["source", "part"])
        .withColumns({"start": start, "round": turn_round})
        .withColumn("stretch", F.floor(F.col("round") / rounds * stretches))
    )
    lengths = stored(turns.groupBy("stretch").agg(F.sum("size").alias("n")), "stretch-lengths")
    opens = F.coalesce(F.sum("n").over(Window.orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    turns = turns.join(small_side(lengths.select("stretch", opens.alias("opens"))), "stretch")

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, at, following, rows = -1, 0, None, []
        for batch in batches:
            for stretch, opens, source, start, doc_id, begin, n, data in batch.itertuples(index=False):
                if stretch != current:
                    current, at, following = stretch, opens, None
                ids, done = np.frombuffer(data, "<u2").astype("<u4"), 0
                continues = begin > 0 and following == (source, start)
                while done < len(ids):
                    if at < short[0]:
                        sequence, offset = divmod(at, length)
                        room = length - offset
                    else:
                        k = int(np.searchsorted(short, at, "right")) - 1
                        sequence, offset, room = short[0] // length + k, at - short[k], short[k + 1] - at
                    size = min(room, len(ids) - done)
                    piece = ids[done : done + size]
                    if continues and done == 0 and offset > 0:
                        _, first, so_far, check, *rest = rows.pop()
                        rows.append((doc_id, first, so_far + size, zlib.crc32(piece, check), *rest))
                    else:
                        rows.append((doc_id, begin + done, size, zlib.crc32(piece), n, sequence, offset))
                    done, at = done + size, at + size
                following = source, start + len(ids)
            yield pd.DataFrame(rows[:-1], columns=names)
            rows = rows[-1:]
        yield pd.DataFrame(rows, columns=names)

    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    in_order = turns.repartition("stretch").sortWithinPartitions("stretch", "round", "source", "start")
    pieces = in_order.select("stretch", "opens", "source", "start", "doc_id", "begin", "doc_tokens", "ids").mapInPandas(
        place, "doc_id string, " + ", ".join(f"{name} long" for name in names[1:])
    )
    return pieces.withColumn("doc_id", F.col("doc_id").cast("long"))
