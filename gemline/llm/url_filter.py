"""URL filter: host and path rules, then a linear model over character n-grams.

Everything runs as Spark SQL expressions and Spark ML inside the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gemline.llm.labelled_urls import ALLOWED, BLOCKED


class Rule(NamedTuple):
    """A verdict for a host with its subdomains and all paths with a prefix."""

    verdict: str
    host: str
    path: str


#: Lengths of the character n-grams and the number of hashed features.
GRAMS, FEATURES = (3, 4, 5), 1 << 14
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path of a URL; both empty without ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    host = F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), UPPER, LOWER)
    return host, F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def _grams(text: Column) -> Column:
    """All character n-grams; shorter texts give none of that length."""

    def of_length(n: int) -> Column:
        starts = F.when(F.length(text) >= n, F.sequence(F.lit(1), F.length(text) - n + 1))
        return F.transform(F.coalesce(starts, F.array().cast("array<int>")), lambda i: F.substring(text, i, F.lit(n)))

    return F.concat(*[of_length(n) for n in GRAMS])


def _with_grams(urls: DataFrame, url: str) -> DataFrame:
    """The rows as ``_row``, with ``_host``, ``_path`` and ``_grams``; digits count as one character class."""
    host, path = host_and_path(F.col(f"`{url}`"))
    parts = urls.select(F.struct("*").alias("_row"), host.alias("_host"), path.alias("_path"))
    words = F.regexp_replace(F.concat(F.lit("."), "_host", F.lower("_path")), "[0-9]+", "0")
    return parts.withColumn("_grams", _grams(words))


def train(labelled: DataFrame) -> PipelineModel:
    """Fits the model to a small table of ``url, label`` with 1 for blocked URLs."""
    model = LogisticRegression(featuresCol="_features", labelCol="label", regParam=0.01, maxIter=40)
    hashing = HashingTF(inputCol="_grams", outputCol="_features", numFeatures=FEATURES, binary=True)
    return Pipeline(stages=[hashing, model]).fit(_with_grams(labelled, "url").withColumn("label", F.col("_row.label")).coalesce(1))


def labelled_urls(urls: DataFrame) -> DataFrame:
    """The labelled URLs that come with the library."""
    rows = [(url, 1.0) for url in BLOCKED] + [(url, 0.0) for url in ALLOWED]
    return urls.sparkSession.createDataFrame(rows, "url string, label double")


def _first_fit(rules: Sequence[Rule]) -> tuple[Column, Column]:
    """Name and verdict of the longest rule that fits, null where none does."""
    name = verdict = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r.host + r.path), r)):
        fits = (F.col("_host") == rule.host) | F.col("_host").endswith("." + rule.host)
        fits &= F.col("_path").startswith(rule.path)
        name = F.when(fits, rule.host + rule.path).otherwise(name)
        verdict = F.when(fits, rule.verdict).otherwise(verdict)
    return name, verdict


def judge_urls(
    pages: DataFrame, rules: Sequence[Rule], url: str = "url", model: PipelineModel | None = None, threshold: float = 0.5
) -> DataFrame:
    """Adds ``host, path, rule, verdict, blocked_score`` to every row.

    The longest rule that fits decides. Without one, the model blocks a URL
    whose score reaches ``threshold``. A null URL and one without ``://`` have
    an empty host and path and are allowed. Columns of the input with these
    names are replaced; repeated rows stay.
    """
    model = model or train(labelled_urls(pages))
    scored = model.transform(_with_grams(pages, url))
    name, verdict = _first_fit(rules)
    score = F.when(F.col("_host") == "", 0.0).otherwise(vector_to_array("probability")[1])
    by_model = F.when(score >= threshold, "block").otherwise("allow")
    added = {
        "host": F.col("_host"),
        "path": F.col("_path"),
        "rule": name,
        "verdict": F.coalesce(verdict, by_model),
        "blocked_score": score,
    }
    kept = [F.col("_row").getField(column).alias(column) for column in pages.columns if column not in added]
    return scored.select(*kept, *[value.alias(column) for column, value in added.items()])
