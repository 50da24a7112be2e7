"""Document quality: a text classifier combined with the record of its site.

Each site (host) and each path below it has a share of good documents. Sparse
ones say little by themselves, so their shares are shrunk: a path's towards its
host, a host's towards the corpus. How strongly follows from how much sites
really differ, estimated from all documents (hierarchical empirical Bayes).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gemline.llm.stored import stored, use_small_batches
from gemline.llm.word_hashes import word_hashes
from gemline.operators.joins import small_side

#: Labelled documents that the text classifier learns from, at most about so many.
EXAMPLES = 20_000
#: Documents with a smaller chance of being good are rejected.
THRESHOLD = 0.5

_GROUPS = (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,;:'\"-()?", b"!", b"|", b"#$%&*+<=>@[\\]^_`{}~/", b"\n")


def _features(texts: pd.Series) -> np.ndarray:
    """Shares of kinds of characters, repeated words and word lengths, one row for each text."""
    rows = []
    for text, words in zip(texts, word_hashes(texts), strict=True):
        data = np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)
        counts, n = np.bincount(data, minlength=256), max(1, len(words))
        shares = [counts[list(group)].sum() / n for group in _GROUPS]
        ordered = np.sort(words)
        distinct = np.count_nonzero(ordered[1:] != ordered[:-1]) + 1
        again = [np.count_nonzero(words[k:] == words[:-k]) / n for k in (1, 2)]
        rows.append([*shares, *again, distinct / n, len(data) / n, np.log1p(n)])
    x = np.array(rows, float).reshape(len(rows), len(_GROUPS) + 5)
    x[:, -2] = np.minimum(x[:, -2], 50)
    return np.hstack([x, np.sqrt(x), np.ones((len(x), 1))])


class TextClassifier:
    """Logistic regression on the features of a text, fitted by Newton's method."""

    def __init__(self, x: np.ndarray, good: np.ndarray, penalty: float = 1e-3) -> None:
        self.middle, self.scale = x.mean(0), x.std(0) + 1e-6
        self.middle[-1], self.scale[-1] = 0, 1
        z, self.weights = (x - self.middle) / self.scale, np.zeros(x.shape[1])
        for _ in range(25):
            p = 1 / (1 + np.exp(-np.clip(z @ self.weights, -30, 30)))
            curve = (z * (p * (1 - p))[:, None]).T @ z / len(z) + penalty * np.eye(z.shape[1])
            self.weights += np.linalg.solve(curve, z.T @ (good - p) / len(z) - penalty * self.weights)

    def chance(self, texts: pd.Series) -> np.ndarray:
        score = (_features(texts) - self.middle) / self.scale @ self.weights
        return 1 / (1 + np.exp(-np.clip(score, -12, 12)))


def train(documents: DataFrame, labels: DataFrame, examples: int = EXAMPLES) -> TextClassifier | None:
    """Learns from documents (doc_id, text) with a label (doc_id, quality 0 or 1).

    If there are more than ``examples`` labels, a hash of the id chooses about
    so many. Features are computed on the executors; only they are collected.
    None if no document has a label; an error if all have the same.
    """
    use_small_batches(documents.sparkSession)
    known = labels.filter("doc_id is not null and quality in (0, 1)").select("doc_id", "quality")
    share = int(min(1.0, examples / max(1, known.count())) * (1 << 20))
    chosen = known.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share).distinct()
    texts = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"x": list(_features(batch["text"])), "good": batch["quality"], "doc_id": batch["doc_id"]})

    rows = texts.mapInPandas(measure, "x array<double>, good double, doc_id long").toPandas()
    if rows.empty:
        return None
    if rows["good"].nunique() < 2:
        raise ValueError("labels must hold good and bad documents")
    rows = rows.sort_values("doc_id", kind="stable")
    return TextClassifier(np.stack(rows["x"]), rows["good"].to_numpy())


def _strength(groups: DataFrame, rate: str, parent: Column) -> float:
    """How many documents the parent's share counts for: the moment estimate of a beta-binomial.

    ``groups`` has the count ``n`` and the sum ``good``. What their shares vary
    beyond chance is the real difference between groups.
    """
    seen = F.sum(F.col("n") * F.pow(F.col(rate) - parent, 2))
    chance = F.sum(parent * (1 - parent))
    total, spread, by_chance, even = groups.agg(F.sum("n"), seen, chance, F.sum(F.col("n") * parent * (1 - parent))).first()
    if not total or not even:
        return 1.0
    real = max((spread - by_chance) / even, 1e-4)
    return min(max(1 / real - 1, 1.0), 1e4)


def _site_records(scored: DataFrame) -> DataFrame:
    """For each host and path: its documents, their summed chances and the host's shrunk share."""
    sums = [F.count("*").alias("n"), F.sum("text_score").alias("good")]
    paths = stored(scored.groupBy("host", "path").agg(*sums), "site-paths")
    total, good = paths.agg(F.sum("n"), F.sum("good")).first()
    paths = paths.filter("host is not null")
    hosts = paths.groupBy("host").agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
    middle = F.lit((good or 0.0) / total if total else 0.5)
    weight = _strength(hosts.withColumn("rate", F.col("good") / F.col("n")), "rate", middle)
    hosts = hosts.select("host", F.col("n").alias("host_n"), F.col("good").alias("host_good"))
    sites = paths.join(small_side(hosts), "host").withColumn(
        "host_share", (F.col("host_good") + weight * middle) / (F.col("host_n") + weight)
    )
    narrow = _strength(sites.withColumn("rate", F.col("good") / F.col("n")), "rate", F.col("host_share"))
    return sites.select("host", "path", "n", "good", "host_n", "host_good").withColumns(
        {"middle": middle, "host_weight": F.lit(weight), "path_weight": F.lit(narrow)}
    )


def judge_quality(documents: DataFrame, classifier: TextClassifier | None, threshold: float = THRESHOLD) -> DataFrame:
    """Adds ``text_score, site_score, score, good`` to documents (text, source).

    ``source`` is a site: a host, or a host and a path with ``/`` between. A
    document's own text takes no part in its site's share. A null source has
    no record, so the text decides alone. Null and empty texts are rejected.
    Without a classifier every text has an even chance. Columns of the input
    with these names are replaced; repeated rows stay.
    """
    use_small_batches(documents.sparkSession)
    chance = F.pandas_udf(lambda texts: pd.Series(classifier.chance(texts)), "double")("text") if classifier else F.lit(0.5)
    added = ("text_score", "site_score", "score", "good")
    plain = documents.drop(*added)
    # Names that no column of the input begins with.
    mark = "_site_"
    while any(column.lower().startswith(mark) for column in plain.columns):
        mark = f"_{mark}"
    site = F.col("source")
    keys = [f"{mark}host", f"{mark}path"]
    scored = plain.withColumns({"text_score": chance, keys[0]: F.substring_index(site, "/", 1), keys[1]: site})
    records = scored.select(F.col(keys[0]).alias("host"), F.col(keys[1]).alias("path"), "text_score")
    sites = stored(_site_records(records), "site-records")
    n, good, host_n, host_good, middle, host_weight, path_weight = (F.col(f"{mark}{c}") for c in sites.columns[2:])
    sites = sites.select(*[F.col(c).alias(f"{mark}{c}") for c in sites.columns])

    own = F.col("text_score")
    host = (host_good - own + host_weight * middle) / (host_n - 1 + host_weight)
    path = (good - own + path_weight * host) / (n - 1 + path_weight)
    logit = lambda p: F.log(p / (1 - p))
    shift = F.coalesce(logit(path) - logit(middle), F.lit(0.0))
    return (
        scored.join(small_side(sites), keys, "left")
        .withColumns({"site_score": path, "score": 1 / (1 + F.exp(-(logit(own) + shift)))})
        .withColumn("good", (F.col("score") >= threshold) & (F.length(F.trim(F.coalesce("text", F.lit("")))) > 0))
        .select(*plain.columns, *added)
    )
